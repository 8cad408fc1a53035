"""Token alignment against a plain version that compares all pairs of tokens."""

import os
from collections import Counter
from hashlib import sha256

import sentencepiece
from tokenizers import Tokenizer

from shelfline.llm.token_alignment import align_documents


def plain_alignment(texts):
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))

    def spans(ids, tokens):
        at, found = 0, []
        for number, token in zip(ids, tokens):
            found.append((number, at, at + len(token)))
            at += len(token)
        return found

    def byte_of(letter):
        rest = [b for b in range(256) if not (33 <= b < 127 or 161 <= b < 173 or b >= 174)]
        return ord(letter) if ord(letter) < 256 else rest[ord(letter) - 256]

    linked, groups = [], []
    for text in texts:
        whole = f" {text}".encode()
        a_ids, b_ids = (first.encode(f" {text}", add_special_tokens=False).ids, second.encode(text)) if text else ([], [])
        a_tokens = [bytes(byte_of(letter) for letter in first.id_to_token(i)) for i in a_ids]
        b_tokens = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b_ids]
        if b"".join(a_tokens) != whole or b"".join(b_tokens) != whole:
            linked.append([])
            groups.append(([], []))
            continue
        a, b = spans(a_ids, a_tokens), spans(b_ids, b_tokens)
        linked.append([(x[0], y[0]) for x in a for y in b if x[1] < y[2] and y[1] < x[2]])
        groups.append((a, b))
    counts = Counter(pair for pairs in linked for pair in pairs)
    most = {}
    for (_, b), n in counts.items():
        most[b] = max(most.get(b, 0), n)
    for pairs, (a, b) in zip(linked, groups):
        ends = sorted({x[2] for x in a} & {y[2] for y in b})
        cut = [[",".join(str(t[0]) for t in side if low < t[2] <= high) for side in (a, b)] for low, high in zip([0, *ends], ends)]
        digest = sha256(";".join("|".join(sides) for sides in cut).encode()).hexdigest() if ends else ""
        yield len(a), len(b), len(ends), len(pairs), digest, sum(counts[p] == most[p[1]] for p in pairs), sum(counts[p] for p in pairs)


def test_equals_plain_alignment(make_docs, odd_texts):
    # Made up for the test: runs of spaces, strings of special tokens, byte pieces, and a character that stands for a space in one vocabulary.
    texts = [t for t in odd_texts if t is None or len(t) < 1000] + [
        "two  spaces and   three ", " leading", "<s> and </s> <0x41> <|endoftext|>", "a ▁ b", "日本語 テキスト 🙂🙂 ñandú", "tab\tand\r\nline  \n end", "the the the the other the", "naïve café — déjà vu",
    ] * 2
    rows = align_documents(make_docs(enumerate(texts))).collect()
    assert {r.doc_id: tuple(r)[1:] for r in rows} == dict(enumerate(plain_alignment(texts)))


def test_equals_plain_alignment_on_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").where("length(text) < 2000")
    given = docs.select("doc_id", "text").collect()
    rows = align_documents(docs).collect()
    assert {r.doc_id: tuple(r)[1:] for r in rows} == dict(zip([g.doc_id for g in given], plain_alignment([g.text for g in given])))


def test_long_texts_missing_ids_and_no_rows(make_docs):
    long = "word " * 40_000 + "x" * 30_000
    rows = align_documents(make_docs([(None, long), (None, None), (7, "word"), (7, "word")])).collect()
    assert sorted((r.doc_id or 0, r.n_links > 30_000, r.n_links) for r in rows)[0] == (0, False, 0)
    assert [r.n_groups for r in rows if r.doc_id == 7] == [1, 1]
    assert [r.count_sum for r in rows if r.doc_id == 7] == [40_002, 40_002]
    assert align_documents(make_docs([])).collect() == []
