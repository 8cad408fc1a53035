"""Repeated passages against a plain version that lists every run of 35 words."""

import random
import re
from collections import Counter

from shelfline.llm.repeated_passages import remove_repeated_passages


def plain_removal(texts):
    split = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in texts]
    runs = Counter(tuple(words[i : i + 35]) for words in split for i in range(len(words) - 34))
    for words in split:
        gone = {j for i in range(len(words) - 34) if runs[tuple(words[i : i + 35])] > 1 for j in range(i, i + 35)}
        yield len(words), len(gone), " ".join(word for j, word in enumerate(words) if j not in gone)


def check(docs, texts):
    rows = {row.doc_id: tuple(row)[1:] for row in remove_repeated_passages(docs).collect()}
    assert rows == dict(enumerate(plain_removal(texts)))
    return rows


def test_equals_plain_removal(make_docs, odd_texts):
    draw = random.Random(11)
    word = lambda: draw.choice(["a", "bb", "Ccc", "déjà", "e.", "日本"]) + str(draw.randrange(40))
    passages = [[word() for _ in range(size)] for size in (34, 35, 36, 52, 53, 120)]
    texts = [t for t in odd_texts if t is None or len(t) < 100_000]
    for _ in range(300):
        parts = [[word() for _ in range(draw.randrange(30))]]
        for _ in range(draw.randrange(4)):
            passage = draw.choice(passages)
            low = draw.randrange(20) if draw.random() < 0.3 else 0
            parts += [passage[low:], [word() for _ in range(draw.randrange(25))]]
        texts.append(draw.choice([" ", "\n", "  \t"]).join(w for part in parts for w in part))
    rows = check(make_docs(enumerate(texts)), texts)
    assert 100 < sum(removed > 0 for _, removed, _ in rows.values()) < 300


def test_equals_plain_removal_on_documents(spark, data_dir):
    given = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("text").collect()
    texts = [row.text for row in given]
    check(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), texts)


def test_repeats_within_one_text_repeated_rows_and_no_rows(make_docs):
    once = " ".join(f"w{i}" for i in range(40))
    rows = remove_repeated_passages(make_docs([(1, f"{once} between {once}"), (None, "x " * 20_000), (3, "tail " + "y " * 34), (3, "tail " + "y " * 34)])).collect()
    assert sorted((row.doc_id or 0, row.n_words, row.n_removed, row.kept) for row in rows) == [(0, 20_000, 20_000, ""), (1, 81, 80, "between"), (3, 35, 35, ""), (3, 35, 35, "")]
    assert remove_repeated_passages(make_docs([])).collect() == []
