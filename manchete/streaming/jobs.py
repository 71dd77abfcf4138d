"""Structured Streaming jobs over landed hits and fetch runs.

Sources are file streams over a landing folder (new Parquet files are new
rows). Every job checkpoints its progress, so a restart resumes after the
last committed micro-batch, and every sink write is idempotent per batch, so
a batch replayed after a failure replaces its own output instead of adding
to it.

Streams over landed hits never drop late rows: each micro-batch appends its
rows to a landed store, then recomputes the result of exactly the extract
days it touched, from everything landed so far, and replaces those days. The
final state therefore equals one batch job over all rows, whatever the
arrival order or batch boundaries. The stream of fetch runs keeps one state
row per ticker-day and replaces its small result in each batch.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from manchete import schemas
from manchete.functions import dates, text
from manchete.operators import clean, runs
from manchete.sinks import lake

ACCEPT_DAYS = 3
"""A hit counts when landed before midnight starting extract_date + 3 days."""


def stage_for_replay(df: DataFrame, folder: str, order: str, chunks: int = 4) -> None:
    """Write ``df`` as ``chunks`` successive ranges of ``order`` under ``folder``.

    Each range is written by its own job, oldest first, so a file stream
    (which takes the oldest files first) replays the table in ``order``;
    used to seed a streaming job with history. Range bounds come from one
    approximate-quantile aggregate. An empty table gives one range without rows.
    """
    qs = [i / chunks for i in range(1, chunks)]
    bounds = df.agg(F.percentile_approx(order, qs, 10_000)).first()[0] if qs else []
    edges = [None, *sorted(set(bounds or [])), None]
    for i, (lo, hi) in enumerate(zip(edges, edges[1:])):
        part = df
        if lo is not None:
            part = part.where(F.col(order) > F.lit(lo))
        if hi is not None:
            part = part.where(F.col(order) <= F.lit(hi))
        part.sortWithinPartitions(order).write.mode("overwrite").parquet(f"{folder}/chunk={i:05d}")


def files_per_chunk(spark: SparkSession, folder: str) -> int:
    """The most files that :func:`stage_for_replay` wrote for one range (2 at least).

    Every file of a range may hold any of its days. Batches of whole ranges
    recompute such a day once, not again for each few files.
    """
    files = Counter(path.rsplit("/", 2)[-2] for path in spark.read.parquet(folder).inputFiles())
    return max(2, *files.values())


def file_stream(spark: SparkSession, folder: str, schema: T.StructType, files_per_batch: int = 2) -> DataFrame:
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def _overwrite_each_batch(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def _run(query_writer, checkpoint: str) -> None:
    q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def ticker_counts(landed: DataFrame) -> DataFrame:
    """Per (stock, extract_date): distinct hits accepted in time, and dropped."""
    deadline = F.to_timestamp(F.date_add("extract_date", ACCEPT_DAYS)).cast("timestamp_ntz")
    hits = runs.distinct_hits(landed).withColumn("accepted", F.col("landed_at") < deadline)
    return hits.groupBy("stock", "extract_date").agg(
        F.count_if("accepted").alias("hits"),
        F.count_if(~F.col("accepted")).alias("dropped"),
    )


def quality_counts(landed: DataFrame) -> DataFrame:
    """Per extract day: distinct hits, blank titles, non-https links, blank labels."""
    # Marks take the place of the texts before copies of a hit are found, which moves far less.
    hits = runs.distinct_hits(landed.select(
        "run_id", "hit_rank", "extract_date",
        (~text.has_title(F.col("title"))).alias("null_title"),
        (F.col("link").isNotNull() & ~F.col("link").contains("https://")).alias("bad_link"),
        (dates.clean_label(F.col("date")) == "").alias("null_label"),
    ))
    marks = ("null_title", "bad_link", "null_label")
    return hits.groupBy("extract_date").agg(
        F.count(F.lit(1)).alias("rows"), *[F.count_if(F.col(mark)).alias(mark) for mark in marks]
    )


def fetch_status_stream(log: DataFrame) -> DataFrame:
    """Per ticker-day: the latest run and its status, attempts, and completion."""
    return log.groupBy("stock", "extract_date").agg(
        F.max(F.struct("started_at", "run_id", "status")).alias("w"),
        F.count(F.lit(1)).alias("attempts"),
        F.max(F.col("status").isin(*runs.COMPLETED)).alias("completed"),
    ).select(
        "stock", "extract_date",
        F.col("w.run_id").alias("current_run_id"),
        F.col("w.status").alias("current_status"),
        "attempts", "completed",
    )


def run_aggregate(stream: DataFrame, result_path: str, checkpoint: str) -> DataFrame:
    """Run a streaming aggregate to the end of its input; return the result."""
    writer = stream.writeStream.outputMode("complete").foreachBatch(_overwrite_each_batch(result_path))
    _run(writer, checkpoint)
    return stream.sparkSession.read.parquet(result_path)


def land_batch(batch: DataFrame, batch_id: int, store: str) -> tuple[list, DataFrame | None]:
    """Land a micro-batch's rows; return its extract days and all their rows so far.

    Rows land under (extract day, batch id), so a replayed batch replaces its
    earlier attempt.
    """
    spark = batch.sparkSession
    rows = batch.withColumn("batch_id", F.lit(batch_id)).cache()
    days = sorted({r.extract_date for r in rows.select("extract_date").distinct().collect()})
    if days:
        (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("extract_date", "batch_id")
            .parquet(f"{store}/landed")
        )
    rows.unpersist()
    if not days:
        return [], None
    landed = spark.read.schema(_LANDED).parquet(f"{store}/landed")
    return days, landed.where(F.col("extract_date").isin(days)).drop("batch_id")


def counts_stream(landed: DataFrame, count, store: str, checkpoint: str) -> DataFrame:
    """Keep ``count`` (hits to rows with an ``extract_date``) current as hits land."""

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        days, so_far = land_batch(batch, batch_id, store)
        if days:
            lake.replace_partitions(count(so_far), f"{store}/counts", "extract_date", days)

    _run(landed.writeStream.foreachBatch(per_batch), checkpoint)
    return landed.sparkSession.read.parquet(f"{store}/counts")


def process_batch(batch: DataFrame, batch_id: int, log: DataFrame, watch: DataFrame, store: str) -> None:
    """One micro-batch of the processing stream; replaying it changes nothing.

    The batch's rows land under (extract day, batch id), replacing any
    earlier attempt of the same batch; then every extract day it touched is
    recomputed from all rows landed so far and replaced in the processed store.
    """
    days, so_far = land_batch(batch, batch_id, store)
    if days:
        combined = runs.combined_input(
            so_far, log.where(F.col("extract_date").isin(days)), watch, each_hit_once=False
        )
        lake.write_processed(clean.transform_news(combined, F.col("extract_date")), store, days)


def process_stream(landed: DataFrame, log: DataFrame, watch: DataFrame, store: str, checkpoint: str) -> DataFrame:
    """Keep each extract day's processed snapshot up to date as hits land."""

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        process_batch(batch, batch_id, log, watch, store)

    _run(landed.writeStream.foreachBatch(per_batch), checkpoint)
    return lake.read_processed(landed.sparkSession, store)


_LANDED = T.StructType(
    [f for f in schemas.RAW_HITS.fields if f.name != "extract_date"]
    + [T.StructField("extract_date", T.DateType()), T.StructField("batch_id", T.LongType())]
)
