"""Read the lake's tables with their declared schemas.

A lake root holds one Parquet dataset per table, ``<root>/<name>.parquet``
(a file or a folder of files). Every reader applies the declared schema, so
Spark prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from manchete import schemas


class MissingSnapshotError(RuntimeError):
    """A day that a job needs has no rows in the store."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one lake table with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))


def watchlist(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "watchlist")


def fetch_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "fetch_log")


def raw_hits(spark: SparkSession, root: str) -> DataFrame:
    """The whole landed hit table, repeats kept, in its declared types."""
    return read_table(spark, root, "raw_hits")


def search_responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "search_responses")


def processed_headlines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "processed_headlines")


def listed_tickers(watch: DataFrame) -> DataFrame:
    """The watchlist as a set of tickers with their company.

    A ticker listed twice is an identical copy, so one row per stock remains.
    """
    return watch.groupBy("stock").agg(F.min("company").alias("company"))


def ticker_day(raw: DataFrame, watch: DataFrame, day) -> DataFrame:
    """One extract day's landed hits for the watched tickers only.

    The day filter reaches the scan; the watchlist becomes a semi-join key
    set, so a ticker listed twice does not double rows.
    """
    tickers = watch.select("stock").distinct()
    return raw.where(F.col("extract_date") == F.lit(as_date(day))).join(
        tickers, "stock", "left_semi"
    ).select(*raw.columns)


def day_snapshot(processed: DataFrame, day) -> DataFrame:
    """One process day's snapshot; raises when the day has no rows.

    A partition filter alone would return an empty table for an absent day,
    which would let a missing snapshot pass unnoticed downstream.
    """
    snapshot = processed.where(F.col("process_date") == F.lit(as_date(day)))
    if snapshot.select(F.lit(1)).limit(1).count() == 0:
        raise MissingSnapshotError(f"no processed snapshot for {day}")
    return snapshot


def as_date(day) -> _dt.date:
    if isinstance(day, _dt.datetime):
        return day.date()
    if isinstance(day, _dt.date):
        return day
    return _dt.date.fromisoformat(str(day))


def latest_day(df: DataFrame, column: str = "extract_date") -> _dt.date | None:
    """The latest value of a date column (a single small aggregate)."""
    return df.agg(F.max(column)).first()[0]
