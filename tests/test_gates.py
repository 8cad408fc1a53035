"""Jobs that skip parsing pages which cannot match give the same rows as parsing every page."""

import os

import pytest
from pyspark.sql import functions as F

from shelfline.operators import pages as P
from shelfline.operators import passes
from shelfline.plans import captures
from shelfline.plans.common import Tables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_interstitial_gate(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    t = Tables(spark, root)
    html = F.col("html")
    full_p = P.one_per_capture(passes.product_pass(t.product_pages.where(html.isNotNull())))
    full_l = P.one_per_capture(passes.listing_pass(t.listing_pages.where(html.isNotNull())))
    expected = sorted(
        [("product", r[0], r[1]) for r in full_p.select("snapshot_id", P.interstitial_flag(F.col("buttons"))).collect()]
        + [("listing", r[0], r[1]) for r in full_l.select("snapshot_id", P.interstitial_flag(F.col("buttons"))).collect()]
    )
    assert sorted(tuple(r) for r in captures.interstitial_flag(spark, root).collect()) == expected
