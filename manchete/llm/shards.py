"""Sharding by proportional stratified interleaving.

Rows of each source are put in a seeded random order and get their fractional
rank in it. Sorted by that fraction, all sources advance at the same pace, so
every contiguous cut of the order holds the sources in their overall shares.

No rank is computed in one task: rows are spread over buckets of the ordering
value, numbered inside their bucket, and moved on by the rows of the buckets
before. A source that holds most rows is spread like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_ROWS = 20_000
"""Rows aimed at in one bucket of an order; a bucket is sorted by one task."""


def _ranked(
    df: DataFrame, group: list[str], unit: Column, ties: list[Column], buckets: int, rank: str
) -> DataFrame:
    """Number the rows of each group from 0 in the order of ``unit`` (in [0, 1))."""
    spread = df.withColumn("_bucket", F.least(F.floor(unit * buckets), F.lit(buckets - 1)))
    key = [*group, "_bucket"]
    counts = spread.groupBy(*key).agg(F.count("*").alias("_rows"))
    earlier = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.select(
        *key, F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset")
    )
    place = F.row_number().over(Window.partitionBy(*key).orderBy(unit, *ties)) - 1
    return (
        spread.withColumn("_place", place)
        .join(offsets, key)
        .withColumn(rank, F.col("_offset") + F.col("_place"))
        .drop("_bucket", "_place", "_offset")
    )


def assign_shards(
    df: DataFrame,
    shards: int = 8,
    key: str = "doc_id",
    source: str = "source",
    seed: int = 17,
    rows: int | None = None,
) -> DataFrame:
    """``df`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (place in the shard, from 0).

    Shard sizes differ by one row at most, and each shard holds every source in
    its overall share. Rows without a source form a source of their own. Rows
    that repeat a key are ordered by their other columns, so copies of a whole
    row trade places without effect. ``rows`` is the table's row count, if known;
    otherwise one count of the keys finds it. Existing columns named ``shard``
    or ``slot`` are replaced.
    """
    df = df.drop("shard", "slot")
    total = df.count() if rows is None else rows
    if not total:
        return df.withColumns({"shard": F.lit(0), "slot": F.lit(0).cast("long")})
    buckets = max(1, total // BUCKET_ROWS)
    plain = [F.col(name) for name, kind in df.dtypes if "map" not in kind and "variant" not in kind]
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11) / F.lit(float(2**53))
    named = df.withColumn("_source", F.coalesce(F.col(source).cast("string"), F.lit("")))
    named = named.withColumn("_none", F.col(source).isNull()).withColumn("_draw", draw)
    strata = ["_source", "_none"]
    within = _ranked(named, strata, F.col("_draw"), plain, buckets, "_rank")
    sizes = named.groupBy(*strata).agg(F.count("*").alias("_size"))
    mixed = within.join(sizes, strata).withColumn(
        "_unit", (F.col("_rank") + 0.5) / F.col("_size")
    )
    placed = _ranked(
        mixed, [], F.col("_unit"), [F.col("_source"), F.col("_none"), F.col("_rank")], buckets, "_at"
    )
    # Cutting at total * shard / shards, rounded up, keeps counts at most one apart.
    shard = F.expr(f"cast((_at * {shards}) div {total} as int)")
    first = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return (
        placed.withColumn("shard", shard)
        .withColumn("slot", F.col("_at") - first)
        .select(*df.columns, "shard", "slot")
    )


def write_shards(df: DataFrame, path: str) -> None:
    """Write one folder of Parquet files per shard, each in the order of its slots."""
    df.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)
