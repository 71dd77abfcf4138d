"""Streams: a stopped and restarted job ends where one batch job would."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from manchete import schemas
from manchete.plans import catalog, jobs
from manchete.sinks import lake
from manchete.streaming import jobs as stream_jobs
from manchete.sources import tables
from oracle import normalized


@pytest.fixture(scope="module")
def lake_root(data_root):
    return f"{data_root}/odd"


def test_processing_stream_survives_a_restart(spark, lake_root, tmp_path):
    raw = tables.raw_hits(spark, lake_root)
    log, watch = tables.fetch_log(spark, lake_root), tables.watchlist(spark, lake_root)
    cut = raw.agg(F.percentile_approx("landed_at", 0.6)).first()[0]
    source, store, checkpoint = (str(tmp_path / n) for n in ("source", "store", "checkpoint"))
    stream_jobs.stage_for_replay(raw.where(F.col("landed_at") <= cut), f"{source}/part=1", "landed_at", 3)
    stream = stream_jobs.file_stream(spark, source, schemas.RAW_HITS)
    stream_jobs.process_stream(stream, log, watch, store, checkpoint)
    # The rest lands later, including late rows of days already processed.
    stream_jobs.stage_for_replay(raw.where(F.col("landed_at") > cut), f"{source}/part=2", "landed_at", 3)
    stream = stream_jobs.file_stream(spark, source, schemas.RAW_HITS)
    result = stream_jobs.process_stream(stream, log, watch, store, checkpoint)
    lo, hi = raw.agg(F.min("extract_date"), F.max("extract_date")).first()
    expected = jobs.backfill_rows(raw, log, watch, lo, hi)
    assert normalized(result.collect()) == normalized(expected.collect())


def test_ticker_counts_of_many_files_in_any_order_survive_a_restart(spark, lake_root, tmp_path):
    raw = tables.raw_hits(spark, lake_root)
    source, store, checkpoint = (str(tmp_path / n) for n in ("source", "store", "checkpoint"))
    # Every file spans the whole time range, so most rows arrive late.
    parts = raw.repartition(16, "run_id", "hit_rank").withColumn("part", F.spark_partition_id())
    for half in ("part < 8", "part >= 8"):
        parts.where(half).drop("part").write.mode("append").parquet(source)
        stream = stream_jobs.file_stream(spark, source, schemas.RAW_HITS, files_per_batch=5)
        final = stream_jobs.counts_stream(stream, stream_jobs.ticker_counts, store, checkpoint)
    hits = raw.dropDuplicates(["run_id", "hit_rank"]).withColumn(
        "ok", F.col("landed_at") < F.to_timestamp(F.date_add("extract_date", 3)).cast("timestamp_ntz")
    )
    expected = hits.groupBy("stock", "extract_date").agg(
        F.count_if("ok").alias("hits"), F.count_if(~F.col("ok")).alias("dropped")
    )
    assert normalized(final.select(*expected.columns).collect()) == normalized(expected.collect())


def test_replaying_a_batch_changes_nothing(spark, lake_root, tmp_path):
    raw = tables.raw_hits(spark, lake_root)
    log, watch = tables.fetch_log(spark, lake_root), tables.watchlist(spark, lake_root)
    cut = raw.agg(F.percentile_approx("landed_at", 0.5)).first()[0]
    first, second = raw.where(F.col("landed_at") <= cut), raw.where(F.col("landed_at") > cut)
    store = str(tmp_path / "store")
    stream_jobs.process_batch(first, 0, log, watch, store)
    stream_jobs.process_batch(second, 1, log, watch, store)
    once = normalized(lake.read_processed(spark, store).collect())
    # A crash after batch 1 landed but before it was committed replays it.
    stream_jobs.process_batch(second, 1, log, watch, store)
    assert normalized(lake.read_processed(spark, store).collect()) == once
    lo, hi = raw.agg(F.min("extract_date"), F.max("extract_date")).first()
    assert once == normalized(jobs.backfill_rows(raw, log, watch, lo, hi).collect())


def test_a_replay_takes_as_many_batches_for_many_files_as_for_few(spark, lake_root, tmp_path):
    sizes = []
    stream = catalog._replayed(spark, tables.raw_hits(spark, lake_root).repartition(6), "landed_at", schemas.RAW_HITS)
    query = stream.writeStream.foreachBatch(lambda batch, number: sizes.append(batch.count()))
    query.option("checkpointLocation", str(tmp_path)).trigger(availableNow=True).start().awaitTermination()
    assert len(sizes) == 4
    assert sum(sizes) == tables.raw_hits(spark, lake_root).count()


def test_quality_counts_drop_copies_without_moving_texts(spark, lake_root):
    counts = stream_jobs.quality_counts(tables.raw_hits(spark, lake_root))
    plan = counts._jdf.queryExecution().optimizedPlan().toString()
    copies = next(line for line in plan.splitlines() if "Aggregate [run_id" in line)
    assert "first(null_title" in copies and "first(title" not in copies and "first(link" not in copies
