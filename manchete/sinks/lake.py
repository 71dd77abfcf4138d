"""Writers of the lake's stores.

Every writer uses Spark's own write modes; nothing here deletes a path by
hand. A store that is replaced by day (or by ticker-day) is written with
dynamic partition overwrite, which swaps exactly the partitions present in
the output. A requested day that has rows in the store but none in the output
is then overwritten with an empty table. The stores hold data rows only, so any
Parquet reader sees what the readers here return.

Layout under a store root (any URI the cluster can write):

- ``raw/extract_date=D/stock=T/``  landed hits of the standing run
- ``fetched/``  one appended row per landing of a ticker-day, with its hit count
- ``searches/batch=B/``  the answers of one fetch, as received
- ``fetch_log/``  one appended row per search run
- ``quarantine/extract_date=D/``  responses without a readable hit array
- ``combined/extract_date=D/``  the day's combined snapshot
- ``processed/process_date=D/``  the day's processed snapshot
- ``quality/run_date=D/``  appended rule reports, with ``run_ts``
- ``violations/run_date=D/``  violating rows of the latest check of a day
- ``digest/process_date=D/``  the headlines that were new on a day
"""

from __future__ import annotations

import datetime as _dt
import re
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from manchete import schemas
from manchete.functions.times import local_timestamp


def _fmt(value) -> str:
    return value.isoformat() if isinstance(value, (_dt.date, _dt.datetime)) else str(value)


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Replace ``path`` with ``df`` and return the table read back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _partition_folder(root: str, **values) -> str:
    """The folder of one partition, its values escaped as Spark writes them."""

    def escaped(value) -> str:
        return re.sub(r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""", lambda m: f"%{ord(m[0]):02X}", _fmt(value))

    return "/".join([root, *[f"{name}={escaped(value)}" for name, value in values.items()]])


def _clear_partition(spark: SparkSession, schema: T.StructType, root: str, **values) -> None:
    """Overwrite one partition of a store with an empty table."""
    empty = spark.createDataFrame([], schema).drop(*values)
    empty.write.mode("overwrite").parquet(_partition_folder(root, **values))


def _first_files(spark: SparkSession, root: str, schema: T.StructType, column: str, values) -> dict:
    """One file name for each of the ``values`` that has rows in the store."""
    try:
        store = spark.read.schema(schema).parquet(root)
    except AnalysisException:
        return {}
    held = store.where(F.col(column).isin(values)).groupBy(column)
    return {r[0]: r[1] for r in held.agg(F.min("_metadata.file_name")).collect()}


def replace_partitions(df: DataFrame, root: str, column: str, values=None) -> None:
    """Replace the ``column`` partitions of ``root`` that ``df`` holds.

    ``values`` lists partitions that must be replaced even when ``df`` has no
    rows for them. Those still holding their earlier files after the write are
    cleared one by one. Other partitions are left as they are.
    """
    spark, schema, values = df.sparkSession, df.schema, sorted(set(values or []))
    before = _first_files(spark, root, schema, column, values) if values else {}
    # Rebalancing by the partition column lets adaptive execution pack each
    # partition into few files of the advisory size, and split a large one
    # over several tasks instead of sending it to a single task.
    (
        df.hint("rebalance", column).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(column)
        .parquet(root)
    )
    if before:
        # Names of files are unique to a write.
        after = _first_files(spark, root, schema, column, list(before))
        for value, name in before.items():
            if after.get(value) == name:
                _clear_partition(spark, schema, root, **{column: value})


def write_processed(df: DataFrame, root: str, days=None) -> None:
    """Store processed rows as one partition per process day.

    ``days`` are the process days being (re)written; any of them without
    rows in ``df`` is cleared.
    """
    replace_partitions(df.select(*schemas.PROCESSED_COLUMNS), f"{root}/processed", "process_date", days)


def read_processed(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(schemas.PROCESSED).parquet(f"{root}/processed").select(*schemas.PROCESSED_COLUMNS)


COMBINED = T.StructType(
    [
        T.StructField("stock", T.StringType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("hit_rank", T.IntegerType()),
        *[T.StructField(c, T.StringType()) for c in schemas.TEXT_COLUMNS],
        T.StructField("extract_date", T.DateType()),
    ]
)


def write_combined(df: DataFrame, root: str, days=None) -> None:
    """Store combined snapshots, one partition per extract day."""
    replace_partitions(df.select(*COMBINED.fieldNames()), f"{root}/combined", "extract_date", days)


def read_combined(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(COMBINED).parquet(f"{root}/combined").select(*schemas.COMBINED_COLUMNS)


RAW_STORE = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("hit_rank", T.IntegerType()),
        *[T.StructField(c, T.StringType()) for c in schemas.TEXT_COLUMNS],
        T.StructField("landed_at", T.TimestampNTZType()),
        T.StructField("extract_date", T.DateType()),
        T.StructField("stock", T.StringType()),
    ]
)

FETCHED = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("hits", T.LongType()),
        T.StructField("extract_date", T.DateType()),
        T.StructField("stock", T.StringType()),
    ]
)


def write_raw(hits: DataFrame, fetched: DataFrame, root: str) -> None:
    """Land hits per (extract day, ticker), replacing each landed ticker-day.

    ``fetched`` has one row per ticker-day landed now (run_id, extract_date,
    stock), those without hits included. Hits are written once and counted in the
    store. A ticker-day that then still holds another run's hits had none in this
    landing, and is cleared. The counts are recorded last, so a stopped landing
    can be repeated.
    """
    spark, path = hits.sparkSession, f"{root}/raw"
    (
        hits.select(*RAW_STORE.fieldNames())
        .hint("rebalance", "extract_date", "stock").write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("extract_date", "stock")
        .parquet(path)
    )
    landed = fetched.select("run_id", "extract_date", "stock")
    days = [r.extract_date for r in landed.select("extract_date").distinct().collect()]

    def stored_runs() -> DataFrame:
        store = spark.read.schema(RAW_STORE).parquet(path).where(F.col("extract_date").isin(days))
        return store.groupBy("extract_date", "stock", "run_id").agg(F.count(F.lit(1)).alias("hits"))

    others = stored_runs().withColumnRenamed("run_id", "stored_run")
    stale = landed.join(others, ["extract_date", "stock"]).where("stored_run <> run_id")
    for r in stale.select("extract_date", "stock").distinct().collect():
        _clear_partition(spark, RAW_STORE, path, extract_date=r.extract_date, stock=r.stock)
    landed.join(stored_runs(), ["extract_date", "stock", "run_id"], "left").select(
        "run_id", F.coalesce("hits", F.lit(0)).cast("bigint").alias("hits"), "extract_date", "stock",
        F.current_timestamp().alias("recorded_at"),
    ).coalesce(1).write.mode("append").parquet(f"{root}/fetched")


def read_raw(spark: SparkSession, root: str) -> DataFrame:
    """Landed hits of the store, in the columns of the raw hit table."""
    return spark.read.schema(RAW_STORE).parquet(f"{root}/raw").select(*schemas.RAW_HITS.fieldNames())


def read_fetched(spark: SparkSession, root: str) -> DataFrame:
    """One row per landed ticker-day: the run and hit count of its last landing."""
    log = spark.read.parquet(f"{root}/fetched")
    last = F.max_by(F.struct("run_id", "hits"), "recorded_at").alias("last")
    return log.groupBy("extract_date", "stock").agg(last).select(
        "last.run_id", "last.hits", "extract_date", "stock"
    )


def append_runs(log: DataFrame, root: str) -> None:
    """Append search runs to the store's fetch log."""
    log.select(*schemas.FETCH_LOG.fieldNames()).write.mode("append").parquet(f"{root}/fetch_log")


def read_runs(spark: SparkSession, root: str) -> DataFrame:
    """Every search run logged in the store; none before the first fetch."""
    try:
        return spark.read.schema(schemas.FETCH_LOG).parquet(f"{root}/fetch_log")
    except AnalysisException:
        return spark.createDataFrame([], schemas.FETCH_LOG)


def write_quarantine(df: DataFrame, root: str, days=None) -> None:
    replace_partitions(df, f"{root}/quarantine", "extract_date", days)


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined responses: response_id, stock, extract_date, http_status, reason."""
    schema = "response_id bigint, stock string, http_status int, reason string, extract_date date"
    return spark.read.schema(schema).parquet(f"{root}/quarantine")


def append_quality(report: DataFrame, root: str, run_ts: _dt.datetime) -> str:
    """Append a rule report (with ``run_date``) to the quality history.

    Returns the run's own id, by which its rows can be read back even if
    another run had the same timestamp.
    """
    run_id = uuid.uuid4().hex
    stamped = report.withColumns({"run_ts": local_timestamp(run_ts), "run_id": F.lit(run_id)})
    stamped.write.mode("append").partitionBy("run_date").parquet(f"{root}/quality")
    return run_id


def read_quality(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/quality")


def write_violations(df: DataFrame, root: str, days) -> None:
    replace_partitions(df, f"{root}/violations", "run_date", days)


def read_violations(spark: SparkSession, root: str) -> DataFrame:
    """Violating rows of the latest check of each day, with the rule and value."""
    rule = "rule_id string, column_name string, value string, run_date date"
    schema = T.StructType([*schemas.PROCESSED.fields, *T.StructType.fromDDL(rule).fields])
    return spark.read.schema(schema).parquet(f"{root}/violations").select(
        "rule_id", "column_name", "value", *schemas.PROCESSED_COLUMNS, "run_date"
    )


DIGEST = "headline string, process_date date, stocks array<string>, outlets bigint, link string, position int"


def write_digest(df: DataFrame, root: str, days) -> None:
    replace_partitions(df, f"{root}/digest", "process_date", days)


def read_digest(spark: SparkSession, root: str) -> DataFrame:
    """Every day's new headlines; none before the first digest."""
    try:
        stored = spark.read.schema(DIGEST).parquet(f"{root}/digest")
    except AnalysisException:
        stored = spark.createDataFrame([], DIGEST)
    return stored.select("headline", "process_date", "stocks", "outlets", "link", "position")


def publish_table(df: DataFrame, name: str, location: str, day=None) -> DataFrame:
    """Expose processed rows as a catalog table partitioned by process day.

    Without ``day`` the table is (re)created with all of ``df``; with a day,
    only that day's partition is overwritten (and cleared when ``df`` has
    no rows for it). Returns the table as SQL users see it.
    """
    spark = df.sparkSession
    rows = df.select(*schemas.PROCESSED_COLUMNS)
    if day is None:
        (
            rows.write.mode("overwrite")
            .partitionBy("process_date")
            .option("path", location)
            .saveAsTable(name)
        )
    else:
        view = f"{name}_day_input"
        rows.where(F.col("process_date") == F.lit(day)).drop("process_date").createOrReplaceTempView(view)
        spark.sql(
            f"INSERT OVERWRITE TABLE {name} PARTITION (process_date = DATE'{_fmt(day)}') "
            f"SELECT * FROM {view}"
        )
        spark.catalog.dropTempView(view)
    return spark.table(name)


def _latest_version(spark: SparkSession, log_path: str) -> int:
    try:
        log = spark.read.parquet(log_path)
    except AnalysisException:
        return 0
    return log.agg(F.max("version")).first()[0] or 0


def merge_articles(batch: DataFrame, root: str) -> DataFrame:
    """Upsert processed rows into the article table of ``root``.

    Each merge writes a new version of the table next to the previous one
    (a table cannot be overwritten while it is being read) and records it in
    a small version log; readers take the latest recorded version.
    """
    from manchete.operators import articles

    spark = batch.sparkSession
    log_path = f"{root}/articles_versions"
    current = _latest_version(spark, log_path)
    existing = spark.read.parquet(f"{root}/articles/version={current}") if current else None
    merged = articles.merge(existing, articles.summarize(batch))
    target = f"{root}/articles/version={current + 1}"
    merged.write.mode("overwrite").parquet(target)
    spark.createDataFrame([(current + 1,)], "version int").write.mode("append").parquet(log_path)
    return read_articles(spark, root)


def read_articles(spark: SparkSession, root: str) -> DataFrame:
    from manchete.operators import articles

    current = _latest_version(spark, f"{root}/articles_versions")
    return articles.view(spark.read.parquet(f"{root}/articles/version={current}"))
