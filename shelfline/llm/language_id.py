"""Language identification by prediction by partial matching (PPM).

Each language has a tree of byte contexts of up to three bytes. A text's code length under a tree
is the sum over its bytes of ``-log2 p(byte | longest known context)``; a byte that a context has
never seen costs that context's escape probability and is then coded by the next shorter context.
Escapes follow PPM's method C: a context seen n times with d different successors escapes with
probability d / (n + d). The statistics are frozen after training, so code lengths are exact and
do not depend on the order of texts. The language with the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfline.llm.tables import batch_of, rows_of

ORDER = 3
UNKNOWN = "und"
_PARTS = 256  # of a language's texts, when some are chosen for training
_PREDICTED = pa.schema([("doc_id", pa.int64()), ("lang_pred", pa.string()), ("score", pa.float64())])


def _grams(text: str) -> np.ndarray:
    """Each byte of the lower-cased text behind the three bytes before it, packed into 32 bits."""
    data = np.frombuffer(b" " * ORDER + text.lower().encode(), np.uint8).astype(np.uint32)
    size = len(data) - ORDER
    packed = data[:size].copy()
    for k in range(1, ORDER + 1):
        packed = (packed << np.uint32(8)) | data[k : k + size]
    return packed


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    found, at = np.unique(keys, return_inverse=True)
    return found, np.bincount(at, counts, len(found)).astype(np.int64)


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        by_lang: dict[str, list[np.ndarray]] = {}
        for lang, text in rows_of(batch):
            by_lang.setdefault(lang, []).append(_grams(text))
        for lang, parts in by_lang.items():
            keys, counts = np.unique(np.concatenate(parts), return_counts=True)
            if lang in totals:
                keys, counts = _summed(np.concatenate([totals[lang][0], keys]), np.concatenate([totals[lang][1], counts]))
            totals[lang] = keys, counts
    for lang, (keys, counts) in totals.items():
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(keys), pa.string()), pa.array(keys.astype(np.int64)), pa.array(counts.astype(np.int64))],
            names=["lang", "gram", "n"],
        )


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted key stands in the sorted keys, and whether it is there."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


class ContextTrees:
    """Frozen context statistics of all languages, as sorted arrays of code lengths in bits.

    ``grams`` (lang, k, key, n) holds bytes behind their k bytes of context, ``contexts`` (lang, k, key,
    n, kinds) how often each context occurs and with how many different successors.
    """

    def __init__(self, langs: list[str], grams: pa.Table, contexts: pa.Table):
        self.langs, self.levels = langs, []
        for k in range(ORDER + 1):
            keys, seen = self._by_key(grams, k, "n")
            known, total, kinds = self._by_key(contexts, k, "n", "kinds")
            of = np.searchsorted(known, keys >> np.uint32(8))
            escape = np.log2((total + kinds) / np.maximum(kinds, 1), where=total > 0, out=np.zeros_like(total))
            bits = escape[of] + self._bits(keys, k - 1)
            np.log2((total + kinds)[of] / np.maximum(seen, 1), where=seen > 0, out=bits)
            self.levels.append((keys, bits, known, escape))

    def _by_key(self, table: pa.Table, k: int, *columns: str) -> list[np.ndarray]:
        """The sorted keys of one level, and each column with a row per key and a column per language."""
        rows = table.filter(pc.equal(table["k"], k))
        keys, at = np.unique(rows["key"].to_numpy().astype(np.uint32), return_inverse=True)
        lang = pc.index_in(rows["lang"], pa.array(self.langs, pa.string())).to_numpy()
        values = np.zeros((len(columns), len(keys), len(self.langs)))
        for filled, column in zip(values, columns):
            filled[at, lang] = rows[column].to_numpy()
        return [keys, *values]

    @staticmethod
    def _mask(k: int) -> np.uint32:
        return np.uint32((1 << 8 * (k + 1)) - 1)

    def _bits(self, grams: np.ndarray, k: int) -> np.ndarray:
        """Bits of each gram's last byte behind its k bytes of context: one column per language."""
        if k < 0:
            return np.full((len(grams), len(self.langs)), 8.0)
        keys, bits, contexts, escape = self.levels[k]
        wanted = grams & self._mask(k)
        at, hit = _find(keys, wanted)
        out = bits[at]
        if not hit.all():
            miss = wanted[~hit]
            at, known = _find(contexts, miss >> np.uint32(8))
            out[~hit] = escape[at] * known[:, None] + self._bits(miss, k - 1)
        return out

    def code_lengths(self, text: str) -> np.ndarray:
        """The text's code length in bits under each language's tree."""
        grams, counts = np.unique(_grams(text), return_counts=True)
        return counts @ self._bits(grams, ORDER)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its posterior probability; ``und`` and 0 for texts without letters."""
        if not self.langs or text is None or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        bits = self.code_lengths(text)
        best = int(bits.argmin())
        return self.langs[best], float(1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum())


def _sample(docs: DataFrame, most: int) -> DataFrame:
    """lang and text of ``most`` different texts of each language, or all of them: those with the smallest hashes."""
    rows = docs.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("lang", "text", F.xxhash64("text").alias("hash"))
    first = lambda found, *group: found.withColumn("rank", F.dense_rank().over(Window.partitionBy(*group).orderBy("hash"))).where(F.col("rank") <= most)
    # Part by part at first, so that the last choice within a language is among a fixed number of hashes.
    parted = first(rows.select("lang", "hash", F.pmod("hash", F.lit(_PARTS)).alias("part")), "lang", "part").select("lang", "hash").distinct()
    last = first(parted, "lang").groupBy("lang").agg(F.max("hash").alias("last"))
    # One row for each language.
    return rows.join(F.broadcast(last), "lang").where("hash <= last").dropDuplicates(["lang", "hash"]).select("lang", "text")


def train(docs: DataFrame, texts_per_language: int = 5000) -> ContextTrees:
    """Learn the languages from ``docs`` (text, lang); rows without either are ignored.

    The trees are fitted on at most ``texts_per_language`` different texts of each language, so that their
    size does not follow that of the corpus. They hold every context and every successor of these texts.
    The choice follows the texts' hashes alone. Without rows the trees know no language.
    """
    counted = (
        _sample(docs, texts_per_language)
        .mapInArrow(_count_grams, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
    )
    levels = F.explode(F.array(*(F.struct(F.lit(k).alias("k"), F.col("gram").bitwiseAND(F.lit((1 << 8 * (k + 1)) - 1)).alias("key")) for k in range(ORDER + 1))))
    grams = counted.select("lang", "n", levels.alias("level")).groupBy("lang", "level.k", "level.key").agg(F.sum("n").alias("n")).checkpoint()
    contexts = grams.groupBy("lang", "k", F.shiftright("key", 8).alias("key")).agg(F.sum("n").alias("n"), F.count("*").alias("kinds"))
    kept = grams.toArrow()
    return ContextTrees(sorted(set(kept["lang"].to_pylist())), kept, contexts.toArrow())


def identify(docs: DataFrame, trees: ContextTrees) -> DataFrame:
    """Predict the language of every row of ``docs`` (doc_id, text): doc_id, lang_pred, score.

    Rows with null text or without a letter get ``und`` and score 0. Repeated rows are kept, ties go
    to the first language in alphabetical order, and other columns of ``docs`` are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch_of(((doc, *shared.value.predict(text)) for doc, text in rows_of(batch)), _PREDICTED)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(predict, "doc_id long, lang_pred string, score double")
