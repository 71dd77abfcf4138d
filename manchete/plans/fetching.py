"""Fetch jobs: search the watched tickers, land the answers and log every run.

The search is a function from the wanted ticker-days (``stock``,
``extract_date``) to response rows, such as a replay of stored responses or
``sources.fetch.fetch_responses`` with an extract day and ids added. Its answers are
stored before anything is derived from them, since Spark may evaluate a plan twice.

Runs are logged last. A fetch that stops earlier leaves its ticker-days without a
completed run, and a restart searches them again.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from manchete.functions.times import local_timestamp
from manchete.operators import runs
from manchete.sinks import lake
from manchete.sources import payloads
from manchete.sources.tables import as_date

Search = Callable[[DataFrame], DataFrame]


def ticker_days(watch: DataFrame, first, last) -> DataFrame:
    """Every distinct watched ticker on every day from ``first`` to ``last``."""
    days = F.sequence(F.lit(as_date(first)), F.lit(as_date(last)))
    return watch.select("stock").distinct().select("stock", F.explode(days).alias("extract_date"))


def latest_answers(wanted: DataFrame, search: Search) -> DataFrame:
    """The latest response with status 200 to each wanted ticker-day that has one."""
    latest = F.max(F.struct("fetched_at", "response_id", "payload")).alias("answer")
    return search(wanted).where("http_status = 200").groupBy("stock", "extract_date").agg(latest)


def found_hits(wanted: DataFrame, search: Search) -> DataFrame:
    """The hits of the latest answers, without storing anything."""
    answers = latest_answers(wanted, search).select("stock", "extract_date", "answer.payload")
    keep = ["stock", "extract_date"]
    return payloads.bind_fields(payloads.elements(answers, keep), keep)


def fetch(wanted: DataFrame, search: Search, store: str, lang: str = "pt", region: str = "BR") -> DataFrame:
    """Search each wanted ticker-day once; returns the new runs as logged.

    The answer is the latest response with status 200. Without one, or if its
    payload is no JSON array, the run is an ``error`` and the ticker-day's landed
    hits stay as they were.
    """
    spark, started = wanted.sparkSession, _dt.datetime.now()
    last_id = lake.read_runs(spark, store).agg(F.max("run_id")).first()[0] or 0
    answers = latest_answers(wanted, search)
    path = f"{store}/searches/batch={uuid.uuid4().hex}"
    wanted.join(answers, ["stock", "extract_date"], "left").select(
        (F.lit(last_id + 1) + F.monotonically_increasing_id()).alias("run_id"),
        "stock", "extract_date", "answer.fetched_at", "answer.payload",
    ).write.parquet(path)

    searched = spark.read.parquet(path)
    readable = searched.where(payloads.is_json_array(F.col("payload")))
    keep = ["run_id", "stock", "extract_date", "fetched_at"]
    hits = payloads.bind_fields(payloads.elements(searched, keep), keep)
    lake.write_raw(hits.withColumnRenamed("fetched_at", "landed_at"), readable, store)

    found = F.when(
        payloads.is_json_array(F.col("payload")),
        F.size(F.filter(payloads.are_objects(F.col("payload")), lambda is_object: is_object)),
    )
    status = F.when(F.col("hits_reported").isNull(), "error").when(F.col("hits_reported") == 0, "empty")
    new_runs = searched.withColumn("hits_reported", found).withColumns({
        "started_at": local_timestamp(started),
        "finished_at": local_timestamp(_dt.datetime.now()),
        "status": status.otherwise("ok"),
        "lang": F.lit(lang),
        "region": F.lit(region),
    })
    lake.append_runs(new_runs, store)
    return new_runs.select(
        "run_id", "stock", "extract_date", "started_at", "finished_at", "status", "hits_reported", "lang", "region"
    )


def fetch_job(watch: DataFrame, search: Search, first, last, store: str) -> DataFrame:
    """Search every watched ticker for each day from ``first`` to ``last``."""
    return fetch(ticker_days(watch, first, last), search, store)


def restart_fetch_job(watch: DataFrame, search: Search, first, last, store: str) -> DataFrame:
    """Search only the ticker-days without a completed run in the store's log.

    Returns each ticker-day's state: whether it was searched now, and the status
    and hits of its new run or else of its latest completed one.
    """
    wanted = ticker_days(watch, first, last)
    # The log grows below, so what was complete before is settled first.
    logged = lake.read_runs(watch.sparkSession, store)
    done = runs.completed(logged).join(wanted, ["stock", "extract_date"], "left_semi")
    latest = F.max_by(F.struct("status", "hits_reported"), F.struct("started_at", "run_id")).alias("run")
    complete = done.groupBy("stock", "extract_date").agg(latest).select(
        "stock", "extract_date", F.lit(False).alias("searched"), "run.status", "run.hits_reported"
    )
    new_runs = fetch(wanted.join(complete, ["stock", "extract_date"], "left_anti"), search, store)
    return complete.unionByName(
        new_runs.select("stock", "extract_date", F.lit(True).alias("searched"), "status", "hits_reported")
    )
