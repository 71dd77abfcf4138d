"""Approximate and sampled reports with bounded per-group state.

Distinct counts use HyperLogLog++ sketches and quantiles use Greenwald-Khanna
summaries, both merged map-side, so memory per group stays fixed however
many rows a hot ticker has. The top outlets are an exact grouped count
(which spills rather than grows) followed by a top-k that keeps only k rows
per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from manchete.functions import text
from manchete.operators.analytics import _lags

DISTINCT_RSD = 0.01
"""Relative standard deviation of the distinct-count sketch (about 12 KB per group)."""

QUANTILE_ACCURACY = 10_000
"""Quantile summaries keep rank error below n / QUANTILE_ACCURACY."""


def approx_distinct_articles(raw: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct trimmed links per ticker and month of extract day."""
    links = raw.select(
        "stock",
        F.trunc("extract_date", "month").alias("month"),
        text.trim_spaces(F.col("link")).alias("link"),
    ).where(F.col("link").isNotNull() & (F.col("link") != ""))
    return links.groupBy("stock", "month").agg(
        F.approx_count_distinct("link", rsd).cast("double").alias("est_articles")
    )


def approx_publication_lag_quantiles(processed: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median and 90th percentile of publication lag per ticker."""
    q = F.percentile_approx("lag", F.array(F.lit(0.5), F.lit(0.9)), accuracy)
    return _lags(processed).groupBy("stock").agg(
        q.alias("q"), F.count(F.lit(1)).alias("n")
    ).select(
        "stock",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
        "n",
    )


def approx_top_media(raw: DataFrame, k: int = 10) -> DataFrame:
    """The k outlets with the most landed hits (trimmed names, case kept)."""
    media = text.trim_spaces(F.col("media"))
    counts = raw.where(media.isNotNull() & (media != "")).groupBy(media.alias("media")).agg(
        F.count(F.lit(1)).cast("double").alias("est_rows")
    )
    return counts.orderBy(F.desc("est_rows"), F.asc("media")).limit(k)


def review_sample(processed: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Each row kept independently with probability ``fraction``.

    Copies of a row are numbered, and each copy's own hash decides, so the same
    seed gives the same sample however the rows are stored or split.
    """
    copies = processed.groupBy(*processed.columns).agg(F.count(F.lit(1)).alias("_copies"))
    each = copies.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "_copies")))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "_copy", *processed.columns), 11)
    return each.where(draw / F.lit(2.0**53) < fraction).select(*processed.columns)
