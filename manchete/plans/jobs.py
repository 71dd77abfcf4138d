"""The daily pipeline's jobs: extract, combine, process and check.

Each job takes its inputs as DataFrames, one explicit run date, and a store
root to write to; it returns what it wrote as a DataFrame read back from the
store. Reruns are idempotent: every job replaces exactly the partitions it
owns (a ticker-day, or a day) and leaves every other partition alone.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from manchete import schemas
from manchete.functions.times import as_local_datetime, local_timestamp
from manchete.operators import clean, digests, quality, runs
from manchete.session import cut_lineage
from manchete.sinks import lake
from manchete.sources import file_lake, payloads
from manchete.sources.tables import MissingSnapshotError, as_date


class MissingTickersError(RuntimeError):
    """A listed ticker has no completed fetch for the day being combined."""


def _day(day) -> F.Column:
    return F.lit(as_date(day))


# Extract: land one day's search responses.


def latest_responses(responses: DataFrame, watch: DataFrame, day) -> DataFrame:
    """Each listed ticker's latest status-200 response of the day."""
    ok = payloads.distinct_responses(responses).where(
        (F.col("extract_date") == _day(day)) & (F.col("http_status") == 200)
    ).join(runs.listed(watch), "stock", "left_semi")
    winner = F.max(F.struct("fetched_at", "response_id", "payload")).alias("w")
    return ok.groupBy("stock", "extract_date").agg(winner).select(
        "stock", "extract_date", "w.fetched_at", "w.response_id", "w.payload"
    )


def extracted(responses: DataFrame, watch: DataFrame, day):
    """(hits, fetched): the day's hit rows and its fetched ticker-days.

    Only a response whose payload is a JSON array counts as fetched; an
    empty array is fetched with zero hits.
    """
    latest = latest_responses(responses, watch, day)
    keep = ["stock", "extract_date", "response_id", "fetched_at"]
    elems = payloads.elements(latest, keep)
    hits = payloads.bind_fields(elems, keep)
    fetched = latest.where(payloads.is_json_array(F.col("payload"))).select(*keep)
    return hits, fetched


def extract_job(responses: DataFrame, watch: DataFrame, day, store: str) -> DataFrame:
    """Land one day's responses for the listed tickers; returns the hit rows.

    Hits are written per (extract day, ticker), each fetched ticker-day
    replacing its partition; fetched ticker-days are recorded with their hit
    counts (zero included); unreadable responses of the day are quarantined.
    """
    hits, fetched = extracted(responses, watch, day)
    landed_at = F.col("fetched_at")
    lake.write_raw(
        hits.select(
            F.col("response_id").alias("run_id"), "hit_rank", *schemas.TEXT_COLUMNS,
            landed_at.alias("landed_at"), "extract_date", "stock",
        ),
        fetched.select(F.col("response_id").alias("run_id"), "extract_date", "stock"),
        store,
    )
    day_responses = responses.where(F.col("extract_date") == _day(day))
    lake.write_quarantine(payloads.quarantine(day_responses), store, [as_date(day)])
    return lake.read_raw(hits.sparkSession, store).where(F.col("extract_date") == _day(day)).select(
        "stock", "extract_date", "hit_rank", *schemas.TEXT_COLUMNS
    )


def import_file_lake(spark: SparkSession, files: str, store: str) -> DataFrame:
    """Land all files of an older lake under ``files``; returns their rows as stored.

    Every file replaces its ticker-day in the raw store, and is recorded with its hit
    count, zero included. An import is one run, whose negative id no logged run has.
    """
    found = file_lake.files(spark, files)
    run = F.lit(-int(_dt.datetime.now().timestamp() * 1e6)).alias("run_id")
    lake.write_raw(file_lake.hits(found).select("*", run), found.select("stock", "extract_date", run), store)
    imported = found.select("stock", "extract_date").distinct()
    return lake.read_raw(spark, store).join(imported, ["stock", "extract_date"], "left_semi").select(
        "stock", "extract_date", *schemas.TEXT_COLUMNS
    )


# Combine: one day's standing landings of all listed tickers.


def check_missing(watch: DataFrame, standing: DataFrame, day) -> None:
    """Raise when a listed ticker has no standing run for the day."""
    missing = runs.listed(watch).join(standing.select("stock"), "stock", "left_anti")
    names = [r.stock for r in missing.collect()]
    if names:
        raise MissingTickersError(f"no completed fetch on {as_date(day)} for: {', '.join(sorted(names))}")


def combine_job(raw: DataFrame, log: DataFrame, watch: DataFrame, day, store: str,
                allow_missing: bool = False) -> DataFrame:
    """Write the day's combined snapshot and return it.

    Fails before writing anything when a listed ticker lacks a completed run
    and ``allow_missing`` is false.
    """
    if not allow_missing:
        check_missing(watch, runs.standing_runs(log, day), day)
    combined = runs.combined_input(raw, log, watch, day).select(*schemas.COMBINED_COLUMNS)
    lake.write_combined(combined, store, [as_date(day)])
    return lake.read_combined(raw.sparkSession, store).where(F.col("extract_date") == _day(day))


# Process: clean, date and deduplicate, replacing the day's snapshot.


def process_rows(raw: DataFrame, log: DataFrame, watch: DataFrame, day) -> DataFrame:
    """The processed rows of one day (missing tickers allowed)."""
    combined = runs.combined_input(raw, log, watch, day, each_hit_once=False)
    return clean.transform_news(combined, as_date(day))


def process_job(raw: DataFrame, log: DataFrame, watch: DataFrame, day, store: str) -> DataFrame:
    """Replace the day's processed snapshot; an empty input clears the day."""
    rows = process_rows(raw, log, watch, day)
    lake.write_processed(rows, store, [as_date(day)])
    return lake.read_processed(raw.sparkSession, store).where(F.col("process_date") == _day(day))


def backfill_rows(raw: DataFrame, log: DataFrame, watch: DataFrame, first, last) -> DataFrame:
    """Processed rows of every extract day in [first, last], in one job.

    Each row resolves its relative label against its own extract day.
    """
    in_range = F.col("extract_date").between(_day(first), _day(last))
    combined = runs.combined_input(raw.where(in_range), log.where(in_range), watch, each_hit_once=False)
    return clean.transform_news(combined, F.col("extract_date"))


def days_between(first, last) -> list[_dt.date]:
    first, last = as_date(first), as_date(last)
    return [first + _dt.timedelta(days=i) for i in range((last - first).days + 1)]


def backfill_days(raw: DataFrame, log: DataFrame, watch: DataFrame, first, last, store: str) -> DataFrame:
    """Reprocess a range of days, replacing each day's snapshot (empty ones cleared)."""
    rows = backfill_rows(raw, log, watch, first, last)
    lake.write_processed(rows, store, days_between(first, last))
    stored = lake.read_processed(raw.sparkSession, store)
    return stored.where(F.col("process_date").between(_day(first), _day(last)))


def rerun_day(history: DataFrame, raw: DataFrame, log: DataFrame, watch: DataFrame, day, store: str) -> DataFrame:
    """Load a processed history into the store, then rerun one day over it."""
    lake.write_processed(history, store)
    process_job(raw, log, watch, day, store)
    return lake.read_processed(raw.sparkSession, store)


def incremental_process(raw: DataFrame, log: DataFrame, watch: DataFrame, since, until, store: str) -> DataFrame:
    """Reprocess every extract day touched by landings in (since, until].

    Touched days are those of hits landed in the interval and of empty runs
    finished in it; each is recomputed from everything landed by ``until``,
    so late rows join their day. The new checkpoint is stored only after
    the snapshots are written, so a stopped step can simply be repeated.
    """
    since = as_local_datetime(since) if since is not None else None
    until = as_local_datetime(until)
    lo = local_timestamp(since) if since is not None else None
    hi = local_timestamp(until)

    def window(ts):
        cond = F.col(ts) <= hi
        return cond if lo is None else cond & (F.col(ts) > lo)

    touched = raw.where(window("landed_at")).select("extract_date").union(
        log.where((F.col("status") == "empty") & window("finished_at")).select("extract_date")
    ).distinct()
    days = sorted(r.extract_date for r in touched.collect())
    # The touched days are a short list of dates: filter by value so the
    # condition reaches the scan (and prunes day partitions of a lake).
    in_days = F.col("extract_date").isin(days)
    visible_raw = raw.where((F.col("landed_at") <= hi) & in_days)
    visible_log = log.where((F.col("started_at") <= hi) & in_days)
    combined = runs.combined_input(visible_raw, visible_log, watch, each_hit_once=False)
    rows = clean.transform_news(combined, F.col("extract_date"))
    lake.write_processed(rows, store, days)
    spark = raw.sparkSession
    spark.createDataFrame([(until,)], "checkpoint timestamp_ntz").write.mode("overwrite").parquet(
        f"{store}/checkpoints/incremental"
    )
    return lake.read_processed(spark, store).where(F.col("process_date").isin(days))


def last_checkpoint(spark, store: str):
    """The stored incremental checkpoint, or None before the first step."""
    try:
        row = spark.read.parquet(f"{store}/checkpoints/incremental").first()
    except AnalysisException:
        return None
    return row[0] if row else None


# Mend: repair the stored history, day by day.


def mend_history(spark: SparkSession, store: str, mend: Callable[[DataFrame], DataFrame]) -> list[_dt.date]:
    """Apply ``mend`` to the stored history; returns the days that it changed.

    ``mend`` adds a column ``mended`` to the processed rows. Only days with mended
    rows are written, so mending again writes nothing.
    """
    made = mend(lake.read_processed(spark, store))
    days = sorted(r.process_date for r in made.where("mended").select("process_date").distinct().collect())
    if days:
        # The store can't be read while its days are being replaced.
        changed = cut_lineage(made.where(F.col("process_date").isin(days)).drop("mended"))
        lake.write_processed(changed, store, days)
    return days


# Tell: each day's new headlines.


def digest_job(processed: DataFrame, store: str, since=None) -> DataFrame:
    """Write the digest of every process day from ``since`` on (default: of all days).

    Headlines of earlier days are known from their stored digests, so adding a day reads
    that day's snapshot alone. Only the digests of days from ``since`` on are replaced.
    """
    spark = processed.sparkSession
    if since is None:
        new = digests.first_headlines(processed)
    else:
        start = F.lit(as_date(since))
        told = lake.read_digest(spark, store).where(F.col("process_date") < start)
        new = digests.first_headlines(processed.where(F.col("process_date") >= start)).join(
            told.select("headline"), "headline", "left_anti"
        )
        processed = processed.where(F.col("process_date") >= start)
    days = [r.process_date for r in processed.select("process_date").distinct().collect() if r.process_date]
    lake.write_digest(digests.with_positions(new), store, days)
    return lake.read_digest(spark, store)


# Check: the nine-rule suite over one processed day.


def quality_job(processed: DataFrame, day, store: str, run_ts: _dt.datetime | None = None,
                raise_on_failure: bool = True) -> DataFrame:
    """Check one process day: append its report, store violations, then gate.

    Fails first when the day has no snapshot. The gate raises only after the
    report and violations are written, and never touches the snapshot.
    """
    day = as_date(day)
    snapshot = processed.where(F.col("process_date") == F.lit(day))
    if snapshot.select(F.lit(1)).limit(1).count() == 0:
        raise MissingSnapshotError(f"no processed snapshot for {day}")
    run_ts = run_ts or _dt.datetime.now()
    report = quality.report(snapshot).withColumn("run_date", F.lit(day))
    run_id = lake.append_quality(report, store, run_ts)
    violations = quality.quality_violations(snapshot).withColumn("run_date", F.lit(day))
    lake.write_violations(violations, store, [day])
    spark = processed.sparkSession
    written = lake.read_quality(spark, store).where(
        (F.col("run_date") == F.lit(day)) & (F.col("run_id") == run_id)
    ).select(*quality.REPORT_COLUMNS)
    if raise_on_failure:
        quality.enforce(written)
    return written


# The whole day.


def daily_run(responses: DataFrame, raw: DataFrame, log: DataFrame, watch: DataFrame, day, store: str,
              allow_missing: bool = False, with_checks: bool = False) -> DataFrame:
    """Land, combine and process one day in order on one session.

    Each readable response of the day becomes a completed run of its
    ticker-day, started at its receipt time, and competes with the logged
    runs: the latest start wins, a logged run winning a tie. Stops at the
    first failing step; checks run only when asked.
    """
    day = as_date(day)
    extract_job(responses, watch, day, store)
    spark = raw.sparkSession
    _, fetched = extracted(responses, watch, day)
    landed = lake.read_raw(spark, store).where(F.col("extract_date") == F.lit(day))
    response_runs = fetched.select(
        "stock", "extract_date", F.col("response_id").alias("run_id"),
        F.col("fetched_at").alias("started_at"), F.lit(0).alias("source"),
    )
    logged = runs.completed(log).where(F.col("extract_date") == F.lit(day)).select(
        "stock", "extract_date", "run_id", "started_at", F.lit(1).alias("source")
    )
    candidates = logged.unionByName(response_runs).join(runs.listed(watch), "stock", "left_semi")
    winners = candidates.groupBy("stock", "extract_date").agg(
        F.max(F.struct("started_at", "source", "run_id")).alias("w")
    ).select("stock", "extract_date", "w.source", "w.run_id")
    if not allow_missing:
        check_missing(watch, winners, day)
    from_log = raw.where(F.col("extract_date") == F.lit(day)).join(
        winners.where(F.col("source") == 1).select("run_id"), "run_id", "left_semi"
    ).dropDuplicates(["run_id", "hit_rank"])
    from_responses = landed.join(
        winners.where(F.col("source") == 0).select("run_id", "stock"), ["run_id", "stock"], "left_semi"
    )
    cols = schemas.COMBINED_COLUMNS
    combined = from_log.select(*cols).unionByName(from_responses.select(*cols))
    lake.write_combined(combined, store, [day])
    rows = clean.transform_news(lake.read_combined(spark, store).where(F.col("extract_date") == F.lit(day)), day)
    lake.write_processed(rows, store, [day])
    result = lake.read_processed(spark, store).where(F.col("process_date") == F.lit(day))
    if with_checks:
        quality_job(result, day, store)
    return result


def quality_gate_job(processed: DataFrame, store: str, run_ts: _dt.datetime | None = None,
                     raise_on_failure: bool = True) -> DataFrame:
    """Check every process day of ``processed`` and gate on the result.

    Appends each day's nine-rule report to the quality history first; then
    raises, naming the failing days and rules, when any day failed. The
    processed snapshots are never touched. Returns the per-day verdicts.
    """
    run_ts = run_ts or _dt.datetime.now()
    run_id = lake.append_quality(quality.quality_history(processed), store, run_ts)
    spark = processed.sparkSession
    written = lake.read_quality(spark, store).where(F.col("run_id") == run_id)
    verdicts = written.groupBy(F.col("run_date").alias("process_date")).agg(
        F.array_sort(F.collect_list(F.when(~F.col("success"), F.col("rule_id")))).alias("failed_rules")
    ).select("process_date", (F.size("failed_rules") == 0).alias("passed"), "failed_rules")
    if raise_on_failure:
        failing = verdicts.where(~F.col("passed")).orderBy("process_date").collect()
        if failing:
            detail = "; ".join(f"{r.process_date}: {', '.join(r.failed_rules)}" for r in failing)
            raise quality.QualityGateError(f"quality rules failed on {detail}")
    return verdicts
