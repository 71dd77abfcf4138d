"""Fetch runs: which run stands for each ticker-day, and what it landed.

A ticker-day can have several runs: an ``ok`` retry after an ``error`` or a
``killed`` run, and sometimes a manual rerun. The run that stands is the
latest completed one (status ``ok`` or ``empty``) by ``started_at``, ties
going to the larger ``run_id``; its landing replaces earlier ones.

The fetch log has one row per run, so it is far smaller than the hits, but
it still grows with the data: joins against it are left to the planner
(adaptive execution broadcasts it when its measured size is small). Joins
between hits and runs are keyed by ``run_id``, which has no hot values even
when one ticker holds a third of all hits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from manchete.functions import text
from manchete.sources.tables import as_date

COMPLETED = ("ok", "empty")


def completed(log: DataFrame) -> DataFrame:
    return log.where(F.col("status").isin(*COMPLETED))


def _latest(runs: DataFrame, keys=("stock", "extract_date"), carry=("status", "hits_reported")) -> DataFrame:
    """Per key, the run with the latest started_at (ties: larger run_id)."""
    winner = F.max(F.struct("started_at", "run_id", *carry)).alias("w")
    return runs.groupBy(*keys).agg(winner).select(
        *keys, "w.run_id", *[f"w.{c}" for c in carry]
    )


def standing_runs(log: DataFrame, day=None) -> DataFrame:
    """stock, extract_date, run_id, status, hits_reported of each standing run."""
    runs = completed(log)
    if day is not None:
        runs = runs.where(F.col("extract_date") == F.lit(as_date(day)))
    return _latest(runs)


def listed(watch: DataFrame) -> DataFrame:
    """Distinct watched tickers (a ticker listed twice counts once)."""
    return watch.select("stock").distinct()


def distinct_hits(raw: DataFrame) -> DataFrame:
    """Each (run_id, hit_rank) once; copies of a hit are identical rows.

    The dedup aggregates map-side before its shuffle, so even a hit copied
    into a third of all rows reaches the reducer once per map task.
    """
    return raw.dropDuplicates(["run_id", "hit_rank"])


def combined_input(raw: DataFrame, log: DataFrame, watch: DataFrame, day=None,
                   each_hit_once: bool = True) -> DataFrame:
    """The hits of each listed ticker's standing run (of one day, or all days).

    Rows of killed, errored or superseded runs and of unlisted tickers are
    excluded, and each (run_id, hit_rank) appears once. Processing may pass
    ``each_hit_once=False``: copies of a hit are identical rows, so the
    transform's own deduplication removes them and this shuffle is saved.
    """
    runs = standing_runs(log, day).join(listed(watch), "stock", "left_semi")
    hits = raw
    if day is not None:
        hits = hits.where(F.col("extract_date") == F.lit(as_date(day)))
    chosen = hits.join(runs.select("run_id"), "run_id", "left_semi")
    return chosen.dropDuplicates(["run_id", "hit_rank"]) if each_hit_once else chosen


def union_tickers(raw: DataFrame, log: DataFrame, day) -> DataFrame:
    """All landed rows (repeats kept) of every ticker's standing run for a day."""
    runs = standing_runs(log, day).select("run_id")
    hits = raw.where(F.col("extract_date") == F.lit(as_date(day)))
    return hits.join(runs, "run_id", "left_semi").select(*raw.columns)


def tag_ticker(raw: DataFrame, log: DataFrame) -> DataFrame:
    """Each landed hit with the ticker its run searched for."""
    runs = log.select("run_id", F.col("stock").alias("search_ticker"))
    return raw.join(runs, "run_id", "left").select(
        "run_id", "hit_rank", "stock", "search_ticker",
        (F.col("search_ticker") == F.col("stock")).alias("matches"),
    )


def _run_hit_counts(raw: DataFrame) -> DataFrame:
    """Per run: distinct hits landed and how many of them have no title."""
    hits = distinct_hits(raw.select("run_id", "hit_rank", "title"))
    return hits.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_if(~text.has_title(F.col("title"))).alias("blank_titles"),
    )


def ticker_day_counts(raw: DataFrame, log: DataFrame, watch: DataFrame) -> DataFrame:
    """Per listed ticker and day with a standing run: its hits and blank titles."""
    runs = standing_runs(log).join(listed(watch), "stock", "left_semi")
    counts = _run_hit_counts(raw)
    return runs.join(counts, "run_id", "left").select(
        "stock", "extract_date", "run_id",
        F.coalesce("hits", F.lit(0)).cast("bigint").alias("hits"),
        F.coalesce("blank_titles", F.lit(0)).cast("bigint").alias("blank_titles"),
    )


def latest_run_per_ticker_day(log: DataFrame, raw: DataFrame) -> DataFrame:
    """The standing run of each ticker-day, what it landed and what it replaced."""
    runs = standing_runs(log)
    totals = log.groupBy("stock", "extract_date").agg(F.count(F.lit(1)).alias("n_runs"))
    landed = distinct_hits(raw.select("run_id", "hit_rank")).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("landed_rows")
    )
    return (
        runs.join(totals, ["stock", "extract_date"])
        .join(landed, "run_id", "left")
        .select(
            "stock", "extract_date", "run_id", "status", "hits_reported",
            F.coalesce("landed_rows", F.lit(0)).cast("bigint").alias("landed_rows"),
            (F.col("n_runs") - 1).cast("bigint").alias("superseded_runs"),
        )
    )


def missing_tickers(watch: DataFrame, log: DataFrame, day) -> DataFrame:
    """Listed tickers with no completed run for the day (empty counts as done)."""
    done = standing_runs(log, day).select("stock")
    return listed(watch).join(done, "stock", "left_anti")


def resume_fetch_run(watch: DataFrame, log: DataFrame, day) -> DataFrame:
    """Listed tickers still to fetch for a day, with their attempts so far."""
    todo = missing_tickers(watch, log, day)
    runs = log.where(F.col("extract_date") == F.lit(as_date(day))).join(todo, "stock", "left_semi")
    tried = runs.groupBy("stock").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max(F.struct("started_at", "run_id", "status")).alias("w"),
    )
    return todo.join(tried, "stock", "left").select(
        "stock",
        F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"),
        F.col("w.status").alias("last_status"),
    )


def fetch_coverage(watch: DataFrame, log: DataFrame) -> DataFrame:
    """Per day in the log's range: listed tickers with hits, empty, missing."""
    tickers = listed(watch)
    n_listed = tickers.agg(F.count(F.lit(1))).scalar()
    days = log.agg(
        F.explode(F.sequence(F.min("extract_date"), F.max("extract_date"))).alias("extract_date")
    )
    states = standing_runs(log).join(tickers, "stock", "left_semi").groupBy("extract_date").agg(
        F.count_if(F.col("status") == "ok").alias("with_hits"),
        F.count_if(F.col("status") == "empty").alias("empty"),
    )
    out = days.join(states, "extract_date", "left").withColumn("listed", n_listed)
    return out.select(
        "extract_date",
        F.col("listed").cast("bigint").alias("listed"),
        F.coalesce("with_hits", F.lit(0)).cast("bigint").alias("with_hits"),
        F.coalesce("empty", F.lit(0)).cast("bigint").alias("empty"),
        (F.col("listed") - F.coalesce("with_hits", F.lit(0)) - F.coalesce("empty", F.lit(0)))
        .cast("bigint").alias("missing"),
    )


def fetch_reconciliation(log: DataFrame, raw: DataFrame) -> DataFrame:
    """Completed ``ok`` runs whose landed rows differ from the reported hits."""
    landed = distinct_hits(raw.select("run_id", "hit_rank")).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("landed_rows")
    )
    runs = log.where(F.col("status") == "ok").select("run_id", "stock", "extract_date", "hits_reported")
    out = runs.join(landed, "run_id", "left").withColumn(
        "landed_rows", F.coalesce("landed_rows", F.lit(0)).cast("bigint")
    )
    return out.where(F.col("landed_rows") != F.col("hits_reported").cast("bigint"))


def duplicate_landings(raw: DataFrame) -> DataFrame:
    """Hits landed more than once by the same run, with the number of copies."""
    return raw.groupBy("run_id", "hit_rank").agg(
        F.first("stock").alias("stock"),
        F.first("extract_date").alias("extract_date"),
        F.count(F.lit(1)).alias("copies"),
    ).where(F.col("copies") > 1)


def late_landings(raw: DataFrame, days: int = 1) -> DataFrame:
    """Hits landed more than ``days`` calendar days after their extract day."""
    late = raw.select(
        "run_id", "hit_rank", "stock", "extract_date", "landed_at",
        F.datediff(F.to_date("landed_at"), F.col("extract_date")).alias("lateness_days"),
    ).where(F.col("lateness_days") > days)
    return late.dropDuplicates(["run_id", "hit_rank"])


def retired_ticker_hits(log: DataFrame, raw: DataFrame, watch: DataFrame) -> DataFrame:
    """Fetch runs and landed hits of tickers that are not on the watchlist."""
    runs = log.join(listed(watch), "stock", "left_anti")
    per_run = distinct_hits(raw.select("run_id", "hit_rank")).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("hits")
    )
    return runs.join(per_run, "run_id", "left").groupBy("stock").agg(
        F.count(F.lit(1)).alias("runs"),
        F.coalesce(F.sum("hits"), F.lit(0)).cast("bigint").alias("hits"),
        F.min("extract_date").alias("first_day"),
        F.max("extract_date").alias("last_day"),
    )


def stack_ticker_tables(frames) -> DataFrame:
    """UNION ALL of separately held per-ticker tables, tagged with their ticker.

    ``frames`` maps ticker to table. Columns align by name and a column
    missing from some tables is NULL there; every row is kept. Tables that
    live in one partitioned store should be read with one scan instead.
    """
    tagged = [df.withColumn("stock", F.lit(ticker)) for ticker, df in frames.items()]
    stacked = tagged[0]
    for df in tagged[1:]:
        stacked = stacked.unionByName(df, allowMissingColumns=True)
    return stacked


def fetch_settings_drift(log: DataFrame, raw: DataFrame, lang: str = "pt", region: str = "BR") -> DataFrame:
    """Runs searched with other settings than the pipeline's, and what they landed."""
    odd = log.where((F.col("lang") != lang) | (F.col("region") != region))
    landed = distinct_hits(raw.select("run_id", "hit_rank")).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("landed_rows")
    )
    return odd.join(landed, "run_id", "left").select(
        "run_id", "stock", "extract_date", "status", "lang", "region",
        F.coalesce("landed_rows", F.lit(0)).cast("bigint").alias("landed_rows"),
    )


def ticker_coverage_gaps(watch: DataFrame, log: DataFrame) -> DataFrame:
    """Per listed ticker: days fetched, days missed, longest and current gap.

    Days span the log's first to last extract day. Gaps are computed between
    consecutive completed days of a ticker (a window over its completed days,
    at most one row per day), so no ticker-by-day grid is built.
    """
    lo_day, hi_day = log.agg(F.min("extract_date"), F.max("extract_date")).first()
    lo, hi = F.lit(lo_day), F.lit(hi_day)
    tickers = listed(watch)
    done = completed(log).join(tickers, "stock", "left_semi").select("stock", "extract_date").distinct()
    order = Window.partitionBy("stock").orderBy("extract_date")
    gaps = done.select(
        "stock", "extract_date",
        (F.datediff("extract_date", F.coalesce(F.lag("extract_date").over(order), F.date_sub(lo, 1))) - 1)
        .alias("gap_before"),
    )
    per_ticker = gaps.groupBy("stock").agg(
        F.count(F.lit(1)).alias("completed_days"),
        F.max("gap_before").alias("longest_inner"),
        F.max("extract_date").alias("last_completed"),
    )
    total = F.datediff(hi, lo) + 1
    out = tickers.join(per_ticker, "stock", "left")
    current = F.coalesce(F.datediff(hi, "last_completed"), total)
    return out.select(
        "stock",
        F.coalesce("completed_days", F.lit(0)).cast("bigint").alias("completed_days"),
        (total - F.coalesce("completed_days", F.lit(0))).cast("bigint").alias("missing_days"),
        F.greatest(F.coalesce("longest_inner", total), current).cast("int").alias("longest_gap"),
        current.cast("int").alias("current_gap"),
        "last_completed",
    )
