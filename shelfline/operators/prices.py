"""Prices over time: the captures that show one, an index of their weekly moves, and every new low."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.functions import columns as C
from shelfline.operators import pages as P

LOWS = "url string, currency string, snapshot_id bigint, fetched_us bigint, cents bigint, cents_before bigint"
LOWS_STATE = "fetched_us array<bigint>, cents array<bigint>, snapshot_id array<bigint>"


def priced_captures(product_pages: DataFrame) -> DataFrame:
    """snapshot_id, url, fetched_at, currency and price_amount of usable captures with a price; copies are not removed."""
    fields = P.apply_overrides(P.product_fields(P.kept(P.product_rows(product_pages, usable_only=True))))
    typed = fields.select("snapshot_id", "url", "fetched_at", C.price_currency(F.col("price")).alias("currency"), C.price_amount(F.col("price")).alias("price_amount"))
    return typed.where("currency IS NOT NULL AND price_amount IS NOT NULL")


def _solve_weeks(cells: pd.DataFrame) -> pd.DataFrame:
    """The index of each week of one group, from the sums over pairs of weeks that ``weekly_index`` makes."""
    weeks = np.unique(cells["week"])
    at, other = np.searchsorted(weeks, cells["week"]), np.searchsorted(weeks, cells["other"])
    shared = np.zeros((len(weeks), len(weeks)))
    shared[at, other] = cells["share"]
    own = cells[at == other].sort_values("week")
    # Weeks that a chain of products connects with the first one.
    linked = np.arange(len(weeks)) == 0
    while (wider := linked | (shared[linked] > 0).any(axis=0)).sum() > linked.sum():
        linked = wider
    rest = np.flatnonzero(linked)[1:]
    level = np.where(linked, 0.0, np.nan)
    equations = np.diag(own["products"].to_numpy(float)) - shared
    level[rest] = np.linalg.solve(equations[np.ix_(rest, rest)], own["moved"].to_numpy()[rest])
    return own[["category", "currency", "week", "products"]].assign(log_index=level)


def weekly_index(priced: DataFrame, categories: DataFrame) -> DataFrame:
    """How prices moved from week to week per category and currency: 100 in a group's first week.

    Each product has its own price level and each week its own, fitted by least squares to the mean
    logarithms of the product's prices in the week. So an expensive product that happens to be captured
    in one week only moves nothing. The index is null for weeks that no chain of products links with
    the first. ``priced`` is as ``priced_captures`` returns it, ``categories`` has category and url.

    The products' levels are eliminated where their few weekly means stand. What remains is summed over
    pairs of weeks, so a group's equations grow with the calendar and not with its products.
    """
    monday = F.unix_date(F.trunc(C.utc_day(F.col("fetched_at")), "week"))
    amounts = priced.where("price_amount > 0").select("snapshot_id", "url", "currency", monday.alias("week"), F.ln(F.col("price_amount").cast("double")).alias("y"))
    weekly = amounts.dropDuplicates(["snapshot_id"]).groupBy("url", "currency", "week").agg(F.avg("y").alias("y"))
    products = weekly.groupBy("url", "currency").agg(F.avg("y").alias("level"), F.collect_list(F.struct("week", "y")).alias("seen"))
    rows = products.join(categories.select("category", "url").distinct(), "url")
    pairs = rows.select("category", "currency", "level", "seen", F.explode("seen").alias("at")).select("*", F.explode("seen.week").alias("other"))
    same = F.col("at.week") == F.col("other")
    cells = pairs.groupBy("category", "currency", F.col("at.week").alias("week"), "other").agg(
        F.sum(1 / F.size("seen")).alias("share"), F.count(F.when(same, 1)).alias("products"), F.sum(F.when(same, F.col("at.y") - F.col("level"))).alias("moved")
    )
    solved = cells.groupBy("category", "currency").applyInPandas(_solve_weeks, "category string, currency string, week int, products bigint, log_index double")
    index = F.when(~F.isnan("log_index"), 100 * F.exp("log_index"))
    return solved.select("category", "currency", F.date_from_unix_date("week").alias("week"), "products", index.alias("price_index"))


def lows(captures: Iterable[tuple[int, int, int]]) -> list[tuple[int, int, int, int]]:
    """Of (time, price, number), those below every price of an earlier time, with the lowest of these.

    The captures of the first time are among them, with 0, below which no price can be. A capture that
    is left out stays out whatever else arrives, so the rest is all that has to be remembered.
    """
    found, best, best_before, last = [], None, None, None
    for at, price, number in sorted(set(captures)):
        if at != last:
            best_before, last = best, at
        if best_before is None or price < best_before:
            found.append((at, price, number, best_before or 0))
        best = price if best is None else min(best, price)
    return found


def update_lows(key: tuple[str, str], batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """All lows known of one product and currency after new captures, for ``applyInPandasWithState``."""
    known = list(zip(*state.get)) if state.exists else []
    for batch in batches:
        known = [low[:3] for low in lows([*known, *zip(batch["fetched_us"].tolist(), batch["cents"].tolist(), batch["snapshot_id"].tolist())])]
    found = lows(known)
    state.update(tuple(list(column) for column in zip(*known)))
    rows = [(*key, number, at, price, before) for at, price, number, before in found]
    yield pd.DataFrame(rows, columns=["url", "currency", "snapshot_id", "fetched_us", "cents", "cents_before"])
