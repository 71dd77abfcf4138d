"""Approximate and sampled reports, checked against exact answers."""

from __future__ import annotations

import itertools
import math
import random

import pytest
from pyspark.sql import functions as F

from manchete.operators import approx
from manchete.sources import tables


@pytest.fixture(scope="module")
def roots(data_root):
    return [f"{data_root}/sf0.01", f"{data_root}/odd"]


def test_distinct_articles_within_five_percent(spark, roots):
    for root in roots:
        raw = tables.raw_hits(spark, root)
        est = {(r.stock, r.month): r.est_articles for r in approx.approx_distinct_articles(raw).collect()}
        link = F.trim("link")
        exact = raw.where(link.isNotNull() & (link != "")).groupBy(
            "stock", F.trunc("extract_date", "month").alias("month")
        ).agg(F.count_distinct(link).alias("n"))
        truth = {(r.stock, r.month): r.n for r in exact.collect()}
        assert est.keys() == truth.keys()
        assert all(abs(est[k] - n) <= 0.05 * n for k, n in truth.items())


def test_lag_quantiles_within_rank_tolerance(spark, roots):
    for root in roots:
        processed = tables.processed_headlines(spark, root)
        got = {r.stock: r for r in approx.approx_publication_lag_quantiles(processed).collect()}
        lags = processed.where(
            F.col("Formatted_Date").isNotNull() & (F.col("Formatted_Date") <= F.col("process_date"))
        ).groupBy("stock").agg(F.sort_array(F.collect_list(F.datediff("process_date", "Formatted_Date"))).alias("l"))
        for r in lags.collect():
            values, n = r.l, len(r.l)
            row = got[r.stock]
            assert row.n == n
            for q, v in ((0.5, row.p50), (0.9, row.p90)):
                target = math.ceil(q * n)
                ranks = [i + 1 for i, x in enumerate(values) if x == v]
                assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_top_media_covers_the_clear_leaders(spark, roots):
    for root in roots:
        raw = tables.raw_hits(spark, root)
        got = {r.media: r.est_rows for r in approx.approx_top_media(raw, 10).collect()}
        m = F.trim("media")
        exact = sorted(
            ((r.n, r.media) for r in raw.where(m.isNotNull() & (m != "")).groupBy(m.alias("media"))
             .agg(F.count(F.lit(1)).alias("n")).collect()),
            reverse=True,
        )
        kth = exact[min(9, len(exact) - 1)][0]
        truth = {media: n for n, media in exact}
        assert len(got) <= 10
        assert all(media in got for n, media in exact if n >= 1.05 * kth)
        assert all(abs(est - truth[media]) <= 0.01 * truth[media] for media, est in got.items())


def test_review_sample_is_reproducible_and_sized(spark, data_root):
    processed = tables.processed_headlines(spark, f"{data_root}/sf0.1")
    f = 0.01
    first = approx.review_sample(processed, f, seed=5)
    assert sorted(first.collect()) == sorted(approx.review_sample(processed.repartition(16), f, seed=5).collect())
    counts = {r.stock: r.c for r in first.groupBy("stock").agg(F.count(F.lit(1)).alias("c")).collect()}
    for r in processed.groupBy("stock").agg(F.count(F.lit(1)).alias("n")).collect():
        bound = 4 * math.sqrt(r.n * f * (1 - f)) + 1
        assert abs(counts.get(r.stock, 0) - f * r.n) <= bound
