"""Quality rules whose thresholds adapt to each language and source.

Fixed base rules reject very short and very repetitive texts. For all other measures the cutoffs are
not constants: quantile sketches per language and source describe what is usual there, and a
document is rejected where it lies far outside that range. A source can shift the limits of its
language only a little, so that one full of junk doesn't make junk usual.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.llm.tables import batch_of, rows_of

WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
_SYMBOLS = b"#*$%&|<>"
_MEASURED = "doc_id long, lang string, source string, n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, n_repeat_words long"
_SCHEMA = pa.schema([(name, pa.string() if kind == "string" else pa.int64()) for name, kind in (c.split() for c in _MEASURED.split(", "))])

#: Measures with adaptive limits: name, expression, and the least distance from the quartiles that counts as unusual.
MEASURES = [
    ("symbol_rate", "n_symbols / n_words", 0.2),
    ("dup_line_share", "n_dup_lines / n_lines", 0.4),
    ("word_length", "word_chars / n_words", 1.5),
]


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in an 8-word window which occurs at least twice in the text."""
    number = {word: i for i, word in enumerate(dict.fromkeys(words))}
    if len(words) <= WINDOW or len(number) == len(words):
        return 0
    code = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
    span = 1
    while span < WINDOW:  # number the distinct windows of 2, 4 and 8 words
        found, code = np.unique(code[:-span] * (code.max() + 1) + code[span:], return_inverse=True)
        if len(found) == len(code):
            return 0
        span *= 2
    starts = np.flatnonzero(np.bincount(code)[code] > 1)
    edge = np.zeros(len(words) + 1, np.int64)
    np.add.at(edge, starts, 1)
    np.add.at(edge, starts + WINDOW, -1)
    return int((np.cumsum(edge) > 0).sum())


def measure_text(text: str | None) -> tuple[int, ...]:
    """n_words, word_chars, n_symbols, n_lines, n_dup_lines and n_repeat_words of one text; null counts as empty."""
    data = (text or "").encode()
    words = data.split()  # of bytes: splits at ASCII white space only
    joined = b"".join(words)
    chars = len(joined.decode())
    lines = [line for line in data.split(b"\n") if line.split()]
    return len(words), chars, len(joined) - len(joined.translate(None, _SYMBOLS)), len(lines), len(lines) - len(set(lines)), repeated_words(words)


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch_of(((doc, lang, source, *measure_text(text)) for doc, lang, source, text in rows_of(batch)), _SCHEMA)


def _quartiles(rows: DataFrame, keys: list[str], tag: str) -> DataFrame:
    return rows.where("NOT base_failed").groupBy(*keys).agg(
        F.count("*").alias(f"rows_{tag}"),
        *(F.percentile_approx(name, [0.25, 0.5, 0.75], 2000).alias(f"{name}_{tag}") for name, _, _ in MEASURES),
    ).select(*(F.col(k).alias(f"{k}_{tag}") for k in keys), *(f"{name}_{tag}" for name, _, _ in MEASURES), f"rows_{tag}")


def _room(quartiles: Column, spread: float, least: float) -> Column:
    """How far from the median is still usual.

    Outliers on one side stretch only that side's quartile, so the nearer quartile tells the width.
    """
    return F.least(quartiles[1] - quartiles[0], quartiles[2] - quartiles[1]) * (2 * spread + 1) + least


def apply_rules(docs: DataFrame, spread: float = 4.0, language_weight: int = 50) -> DataFrame:
    """Judge every row of ``docs`` (doc_id, text, lang, source): its measures, base_failed and kept.

    A measure is unusual beyond its group's quartiles by ``spread`` interquartile ranges plus the
    measure's own least distance. The limits are a mean of those of the source and of the whole
    language, which counts as much as ``language_weight`` documents of the source, and a source moves
    them by at most half the language's distance from median to limit. So a source full of junk is
    judged by its language, as long as less than half of the language is junk. Documents that fail
    the base rules don't count towards the quartiles.

    Null languages and sources are groups of their own, null and empty texts fail the base rules,
    repeated rows are kept and judged alike, and other columns of ``docs`` are ignored.
    """
    measured = docs.select(F.col("doc_id").cast("long"), "lang", "source", "text").mapInArrow(_measure, _MEASURED).checkpoint()
    rows = measured.select(
        "*",
        F.expr(f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words").alias("base_failed"),
        *(F.expr(f"CASE WHEN n_words > 0 THEN {rule} END").alias(name) for name, rule, _ in MEASURES),
    )
    by_source = _quartiles(rows, ["lang", "source"], "source")
    by_lang = _quartiles(rows, ["lang"], "lang")
    joined = rows.join(by_source, F.expr("lang <=> lang_source AND source <=> source_source"), "left").join(by_lang, F.expr("lang <=> lang_lang"), "left")
    share = F.col("rows_source") / (F.col("rows_source") + language_weight)
    usual = F.lit(True)
    for name, _, least in MEASURES:
        source, lang = F.col(f"{name}_source"), F.col(f"{name}_lang")
        room, own_room = _room(lang, spread, least), _room(source, spread, least)
        limits = []
        for side in (-1, 1):
            limit = lang[1] + side * room
            moved = (source[1] + side * own_room - limit) * share
            limits.append(limit + F.greatest(-room / 2, F.least(room / 2, moved)))
        usual &= F.col(name).between(*limits)
    return joined.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        F.coalesce(~F.col("base_failed") & usual, F.lit(False)).alias("kept"),
    )
