"""Named reports over a lake root: each takes ``(spark, root)``.

Every report reads the lake's tables under ``root`` and returns a
DataFrame. Only small aggregates reach the driver (a latest day, a size
check); reports that write run their jobs and return the stored result read
back. Parameters such as the run date have defaults derived from the data
(the latest extract or process day), so each report can run unattended, and
every default can be overridden.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from manchete import schemas
from manchete.operators import (
    analytics, approx, attribution, clean, digests, labels, mending, mentions, quality, runs, similarity,
)
from manchete.plans import fetching, jobs
from manchete.session import cut_lineage, fresh_dir
from manchete.sinks import lake
from manchete.sources import payloads, tables
from manchete.streaming import jobs as stream_jobs


def _latest_extract(raw: DataFrame):
    """The latest extract day, computed once as a literal.

    A literal (rather than a subquery) is folded by the optimizer, e.g. the
    run year of yearless labels becomes a constant, and the day column is
    scanned once however often the date is used.
    """
    return tables.latest_day(raw, "extract_date")


def transform_news(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """Flagship: clean, date and deduplicate the whole landed hit table.

    Relative labels resolve against ``run_date`` (default: the latest extract
    day in the table).
    """
    raw = tables.raw_hits(spark, root)
    run = _latest_extract(raw) if run_date is None else run_date
    return clean.transform_news(raw, run)


def _day_or_latest(df: DataFrame, column: str, day):
    """A concrete day: the one given, or the latest in ``column``."""
    return tables.as_date(day) if day is not None else tables.latest_day(df, column)


# Row-level cleaning steps over the landed hits.


def scan_raw_hits(spark: SparkSession, root: str) -> DataFrame:
    """The whole landed hit table in its declared types."""
    return tables.raw_hits(spark, root)


def filter_titles(spark: SparkSession, root: str) -> DataFrame:
    """Landed hits without the rows whose title is NULL or ''."""
    return clean.filter_titles(tables.raw_hits(spark, root))


def trim_text(spark: SparkSession, root: str) -> DataFrame:
    """Landed hits with U+0020 trimmed from the six text columns."""
    return clean.trim_text(tables.raw_hits(spark, root))


def fill_null_text(spark: SparkSession, root: str) -> DataFrame:
    """Landed hits with NULL text replaced by ''."""
    return clean.fill_null_text(tables.raw_hits(spark, root))


def dedup_rows(spark: SparkSession, root: str) -> DataFrame:
    """Distinct rows of the processed history."""
    return clean.dedup_rows(tables.processed_headlines(spark, root))


def watchlist(spark: SparkSession, root: str) -> DataFrame:
    """The distinct watched tickers with their company."""
    return tables.listed_tickers(tables.watchlist(spark, root))


# Date labels: one row per distinct landed label.


def date_parts(spark: SparkSession, root: str) -> DataFrame:
    """Per distinct landed label: the day, month token and year it writes."""
    return labels.date_parts(tables.raw_hits(spark, root))


def default_year(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """Per distinct landed label: its written year, else the run date's year."""
    raw = tables.raw_hits(spark, root)
    return labels.default_year(raw, _latest_extract(raw) if run_date is None else run_date)


def month_number(spark: SparkSession, root: str) -> DataFrame:
    """Per distinct landed label: the two-digit number of its month abbreviation."""
    return labels.month_number(tables.raw_hits(spark, root))


def absolute_date(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """Per distinct landed label: the calendar date it writes, NULL when not a real date."""
    raw = tables.raw_hits(spark, root)
    return labels.absolute_date(raw, _latest_extract(raw) if run_date is None else run_date)


def yesterday_offset(spark: SparkSession, root: str) -> DataFrame:
    """Per distinct landed label: 1 when it is exactly 'Ontem', else NULL."""
    return labels.yesterday_offset(tables.raw_hits(spark, root))


def days_ago_offset(spark: SparkSession, root: str) -> DataFrame:
    """Per distinct landed label: N of 'N dias atrás', else NULL."""
    return labels.days_ago_offset(tables.raw_hits(spark, root))


def same_day_offset(spark: SparkSession, root: str) -> DataFrame:
    """Per distinct landed label: the relative day offset (hours 0, yesterday 1, N days N)."""
    return labels.same_day_offset(tables.raw_hits(spark, root))


def resolve_date(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """Per distinct landed label: its publication date for one run date."""
    raw = tables.raw_hits(spark, root)
    return labels.resolve_date(raw, _latest_extract(raw) if run_date is None else run_date)


def date_label_profile(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """Landed rows and undated rows per date-label rule, for one run date."""
    raw = tables.raw_hits(spark, root)
    return labels.date_label_profile(raw, _latest_extract(raw) if run_date is None else run_date)


def unresolved_date_labels(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """Every trimmed landed label that resolves to no date, with its row count."""
    raw = tables.raw_hits(spark, root)
    return labels.unresolved_date_labels(raw, _latest_extract(raw) if run_date is None else run_date)


# Quality rules.


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts of the six text columns of the landed hits."""
    return quality.check_not_null(tables.raw_hits(spark, root))


def check_regex(spark: SparkSession, root: str) -> DataFrame:
    """The link, image and title rules applied to raw landed values, before cleaning."""
    return quality.check_regex(tables.raw_hits(spark, root))


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """The nine-rule suite over the whole processed history."""
    return quality.quality_report(tables.processed_headlines(spark, root))


def quality_report_raw(spark: SparkSession, root: str) -> DataFrame:
    """The rules that apply to landed hits, over raw values where NULLs can occur."""
    return quality.quality_report_raw(tables.raw_hits(spark, root))


def quality_violations(spark: SparkSession, root: str) -> DataFrame:
    """Every rule violation of the processed history, with the value and the row."""
    return quality.quality_violations(tables.processed_headlines(spark, root))


def quality_gate(spark: SparkSession, root: str) -> DataFrame:
    """Per process day: whether all nine rules pass, and which fail."""
    return quality.quality_gate(tables.processed_headlines(spark, root))


def quality_by_ticker(spark: SparkSession, root: str) -> DataFrame:
    """Rule failures per process day and ticker."""
    return quality.quality_by_ticker(tables.processed_headlines(spark, root))


def quality_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per process day: the share of processed rows failing at least one rule."""
    return quality.quality_trend(tables.processed_headlines(spark, root))


def future_dated_headlines(spark: SparkSession, root: str) -> DataFrame:
    """Processed rows dated after their process day (such as yearless labels)."""
    return quality.future_dated_headlines(tables.processed_headlines(spark, root))


# Fetch runs and landings.


def latest_run_per_ticker_day(spark: SparkSession, root: str) -> DataFrame:
    """The standing run of each ticker-day, what it landed and how many runs it replaced."""
    return runs.latest_run_per_ticker_day(tables.fetch_log(spark, root), tables.raw_hits(spark, root))


def union_tickers(spark: SparkSession, root: str, day=None) -> DataFrame:
    """One extract day's standing landings (default: the latest day logged)."""
    log = tables.fetch_log(spark, root)
    return runs.union_tickers(tables.raw_hits(spark, root), log, _day_or_latest(log, "extract_date", day))


def tag_ticker(spark: SparkSession, root: str) -> DataFrame:
    """Each landed hit with the ticker its run searched for, and whether it matches."""
    return runs.tag_ticker(tables.raw_hits(spark, root), tables.fetch_log(spark, root))


def ticker_day_counts(spark: SparkSession, root: str) -> DataFrame:
    """Hits and blank titles of each watched ticker's standing run per day."""
    return runs.ticker_day_counts(
        tables.raw_hits(spark, root), tables.fetch_log(spark, root), tables.watchlist(spark, root)
    )


def missing_tickers(spark: SparkSession, root: str, day=None) -> DataFrame:
    """Watched tickers without a completed fetch on one day (default: the latest logged)."""
    log = tables.fetch_log(spark, root)
    return runs.missing_tickers(tables.watchlist(spark, root), log, _day_or_latest(log, "extract_date", day))


def resume_fetch_run(spark: SparkSession, root: str, day=None) -> DataFrame:
    """Watched tickers still to fetch on one day, with attempts and last status."""
    log = tables.fetch_log(spark, root)
    return runs.resume_fetch_run(tables.watchlist(spark, root), log, _day_or_latest(log, "extract_date", day))


def fetch_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per extract day: watched tickers fetched with hits, fetched empty, and missing."""
    return runs.fetch_coverage(tables.watchlist(spark, root), tables.fetch_log(spark, root))


def fetch_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Completed runs whose landed hits differ from the count the search reported."""
    return runs.fetch_reconciliation(tables.fetch_log(spark, root), tables.raw_hits(spark, root))


def duplicate_landings(spark: SparkSession, root: str) -> DataFrame:
    """Hits that one run landed more than once, with the number of copies."""
    return runs.duplicate_landings(tables.raw_hits(spark, root))


def late_landings(spark: SparkSession, root: str, days: int = 1) -> DataFrame:
    """Hits landed more than N days after their extract day, which snapshot jobs miss."""
    return runs.late_landings(tables.raw_hits(spark, root), days)


def retired_ticker_hits(spark: SparkSession, root: str) -> DataFrame:
    """Runs and hits of fetched tickers that are no longer on the watchlist."""
    return runs.retired_ticker_hits(
        tables.fetch_log(spark, root), tables.raw_hits(spark, root), tables.watchlist(spark, root)
    )


def scan_ticker_day(spark: SparkSession, root: str, day=None) -> DataFrame:
    """One extract day's hits of watched tickers (default: the latest day landed)."""
    raw = tables.raw_hits(spark, root)
    return tables.ticker_day(raw, tables.watchlist(spark, root), _day_or_latest(raw, "extract_date", day))


def scan_day_snapshot(spark: SparkSession, root: str, day=None) -> DataFrame:
    """One process day's snapshot (default: the latest); fails when absent."""
    processed = tables.processed_headlines(spark, root)
    return tables.day_snapshot(processed, _day_or_latest(processed, "process_date", day))


# Analytics.


def daily_headlines_per_ticker(spark: SparkSession, root: str) -> DataFrame:
    """Rows and distinct articles per ticker and publication date."""
    return analytics.daily_headlines_per_ticker(tables.processed_headlines(spark, root))


def company_headlines(spark: SparkSession, root: str) -> DataFrame:
    """Distinct articles per company and publication date, merging its share classes."""
    return analytics.company_headlines(tables.processed_headlines(spark, root), tables.watchlist(spark, root))


def top_media_per_ticker(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Per ticker, the k outlets with the most distinct articles."""
    return analytics.top_media_per_ticker(tables.processed_headlines(spark, root), k)


def ticker_co_mentions(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of tickers whose searches returned the same links, with how many."""
    return analytics.ticker_co_mentions(tables.processed_headlines(spark, root))


def trending_tickers(spark: SparkSession, root: str) -> DataFrame:
    """Rows per ticker and process day against the previous day, ranked by change."""
    return analytics.trending_tickers(tables.processed_headlines(spark, root))


def publication_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker: how many days old headlines are when processed."""
    return analytics.publication_lag(tables.processed_headlines(spark, root))


def link_host_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows, https rows and tickers per link host of the processed history."""
    return analytics.link_host_profile(tables.processed_headlines(spark, root))


def article_first_seen(spark: SparkSession, root: str) -> DataFrame:
    """Per distinct landed link: first landing, first extract day, tickers and runs."""
    return analytics.article_first_seen(tables.raw_hits(spark, root))


def reporter_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per byline: rows, distinct articles and tickers, first and last date."""
    return analytics.reporter_activity(tables.processed_headlines(spark, root))


def headline_terms(spark: SparkSession, root: str) -> DataFrame:
    """Rows per ticker and headline word of three or more letters."""
    return analytics.headline_terms(tables.processed_headlines(spark, root))


def title_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Landed titles that will be blank, multi-line, oddly padded or very long."""
    return analytics.title_anomalies(tables.raw_hits(spark, root))


def clean_step_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per extract day: rows into processing, title drops, output rows and repeats removed."""
    return analytics.clean_step_counts(
        tables.raw_hits(spark, root), tables.fetch_log(spark, root), tables.watchlist(spark, root)
    )


# Search payloads.


def records_to_table(spark: SparkSession, root: str) -> DataFrame:
    """Every hit object of every readable payload, bound by key name."""
    return payloads.records_to_table(tables.search_responses(spark, root))


def quarantine_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Responses without a readable hit array, with the reason."""
    return payloads.quarantine(tables.search_responses(spark, root))


def payload_key_drift(spark: SparkSession, root: str) -> DataFrame:
    """Keys seen in hit objects against the nine expected ones."""
    return payloads.payload_key_drift(tables.search_responses(spark, root))


# Jobs and stores. Each report writes into a fresh store under the session's
# shared folder and returns what it wrote, read back from that store.


def extract_job(spark: SparkSession, root: str, day=None) -> DataFrame:
    """Land one day's responses (default: the latest day with responses)."""
    responses = tables.search_responses(spark, root)
    day = _day_or_latest(responses, "extract_date", day)
    return jobs.extract_job(responses, tables.watchlist(spark, root), day, fresh_dir(spark, "store"))


def combine_job(spark: SparkSession, root: str, day=None, allow_missing: bool = True) -> DataFrame:
    """One day's combined snapshot (default: the latest day logged).

    Missing tickers are allowed here because a report over historical data
    should describe the day rather than stop; the job itself defaults to
    failing on them.
    """
    log = tables.fetch_log(spark, root)
    day = _day_or_latest(log, "extract_date", day)
    return jobs.combine_job(
        tables.raw_hits(spark, root), log, tables.watchlist(spark, root), day,
        fresh_dir(spark, "store"), allow_missing=allow_missing,
    )


def process_job(spark: SparkSession, root: str, day=None) -> DataFrame:
    """One day's processed snapshot (default: the latest day logged)."""
    log = tables.fetch_log(spark, root)
    day = _day_or_latest(log, "extract_date", day)
    return jobs.process_job(
        tables.raw_hits(spark, root), log, tables.watchlist(spark, root), day, fresh_dir(spark, "store")
    )


def backfill_days(spark: SparkSession, root: str, first=None, last=None) -> DataFrame:
    """Reprocess a range of days (default: the whole logged range)."""
    log = tables.fetch_log(spark, root)
    if first is None or last is None:
        lo, hi = log.agg(F.min("extract_date"), F.max("extract_date")).first()
        first, last = first or lo, last or hi
    return jobs.backfill_days(
        tables.raw_hits(spark, root), log, tables.watchlist(spark, root), first, last,
        fresh_dir(spark, "store"),
    )


def rerun_day(spark: SparkSession, root: str, day=None) -> DataFrame:
    """The processed history after rerunning one day (default: the latest processed)."""
    history = tables.processed_headlines(spark, root)
    day = _day_or_latest(history, "process_date", day)
    return jobs.rerun_day(
        history, tables.raw_hits(spark, root), tables.fetch_log(spark, root),
        tables.watchlist(spark, root), day, fresh_dir(spark, "store"),
    )


def incremental_process(spark: SparkSession, root: str, since=None, until=None) -> DataFrame:
    """Process landings after ``since`` up to ``until`` (default: all landed so far)."""
    raw = tables.raw_hits(spark, root)
    if until is None:
        until = raw.agg(F.max("landed_at")).first()[0]
    return jobs.incremental_process(
        raw, tables.fetch_log(spark, root), tables.watchlist(spark, root), since, until,
        fresh_dir(spark, "store"),
    )


def quality_job(spark: SparkSession, root: str, day=None) -> DataFrame:
    """Check one process day (default: the latest) and return its report.

    The report and violations are stored and the verdict is in ``success``;
    this report does not raise, so that a failing day can be inspected.
    """
    processed = tables.processed_headlines(spark, root)
    day = _day_or_latest(processed, "process_date", day)
    return jobs.quality_job(processed, day, fresh_dir(spark, "store"), raise_on_failure=False)


def daily_run(spark: SparkSession, root: str, day=None, allow_missing: bool = True,
              with_checks: bool = False) -> DataFrame:
    """Land, combine and process one day (default: the latest day with responses)."""
    responses = tables.search_responses(spark, root)
    day = _day_or_latest(responses, "extract_date", day)
    return jobs.daily_run(
        responses, tables.raw_hits(spark, root), tables.fetch_log(spark, root),
        tables.watchlist(spark, root), day, fresh_dir(spark, "store"),
        allow_missing=allow_missing, with_checks=with_checks,
    )


def write_parquet(spark: SparkSession, root: str) -> DataFrame:
    """The processed history written to a fresh path and read back."""
    return lake.write_parquet(tables.processed_headlines(spark, root), fresh_dir(spark, "copy"))


def write_processed(spark: SparkSession, root: str) -> DataFrame:
    """The processed history stored by process day and read back."""
    store = fresh_dir(spark, "store")
    lake.write_processed(tables.processed_headlines(spark, root), store)
    return lake.read_processed(spark, store)


def write_raw(spark: SparkSession, root: str) -> DataFrame:
    """Every standing run's landing stored by ticker-day and read back."""
    raw, log = tables.raw_hits(spark, root), tables.fetch_log(spark, root)
    standing = runs.standing_runs(log)
    hits = raw.join(standing.select("run_id"), "run_id", "left_semi").dropDuplicates(["run_id", "hit_rank"])
    store = fresh_dir(spark, "store")
    lake.write_raw(hits, standing, store)
    return lake.read_raw(spark, store)


def write_combined(spark: SparkSession, root: str) -> DataFrame:
    """Every logged day's combined snapshot stored by day and read back."""
    raw, log, watch = tables.raw_hits(spark, root), tables.fetch_log(spark, root), tables.watchlist(spark, root)
    store = fresh_dir(spark, "store")
    days = [r.extract_date for r in log.select("extract_date").distinct().collect()]
    lake.write_combined(runs.combined_input(raw, log, watch), store, days)
    return lake.read_combined(spark, store)


def publish_sql_table(spark: SparkSession, root: str, name: str = "published_headlines") -> DataFrame:
    """The processed history published as a catalog table, read back by name."""
    return lake.publish_table(tables.processed_headlines(spark, root), name, fresh_dir(spark, "table"))


def quality_history(spark: SparkSession, root: str) -> DataFrame:
    """Per process day, its nine-rule report, appended to a fresh history."""
    store = fresh_dir(spark, "store")
    report = quality.quality_history(tables.processed_headlines(spark, root))
    lake.append_quality(report, store, _dt.datetime.now().replace(microsecond=0))
    return lake.read_quality(spark, store).select("run_date", *quality.REPORT_COLUMNS)


def merge_processed_history(spark: SparkSession, root: str) -> DataFrame:
    """The processed history upserted into a fresh article table."""
    return lake.merge_articles(tables.processed_headlines(spark, root), fresh_dir(spark, "store"))


# Approximate and sampled reports.


def approx_distinct_articles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct landed links per ticker and month (HyperLogLog++, within a few percent)."""
    return approx.approx_distinct_articles(tables.raw_hits(spark, root))


def approx_publication_lag_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of publication lag per ticker."""
    return approx.approx_publication_lag_quantiles(tables.processed_headlines(spark, root))


def approx_top_media(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k outlets with the most landed hits, using a spilling count and a top-k."""
    return approx.approx_top_media(tables.raw_hits(spark, root), k)


def review_sample(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """A reproducible Bernoulli sample of processed headlines for manual review."""
    return approx.review_sample(tables.processed_headlines(spark, root), fraction, seed)


# Similar headlines and stories.


def near_duplicate_titles(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of different headlines of one ticker with word Jaccard of 0.8 or more."""
    return similarity.near_duplicate_titles(tables.processed_headlines(spark, root))


def story_groups(spark: SparkSession, root: str) -> DataFrame:
    """Links grouped into stories through shared headlines, with each story's size."""
    return similarity.story_groups(tables.processed_headlines(spark, root))


# Streams. Each replays a stored table into a fresh landing folder, runs the
# streaming job until that input is consumed, and returns its result.


def _replayed(spark: SparkSession, df: DataFrame, order: str, schema) -> DataFrame:
    source = fresh_dir(spark, "landing")
    stream_jobs.stage_for_replay(df, source, order)
    return stream_jobs.file_stream(spark, source, schema, stream_jobs.files_per_chunk(spark, source))


def stream_transform_news(spark: SparkSession, root: str) -> DataFrame:
    """Processed snapshots kept current while the landed hits stream in."""
    landed = _replayed(spark, tables.raw_hits(spark, root), "landed_at", schemas.RAW_HITS)
    return stream_jobs.process_stream(
        landed, tables.fetch_log(spark, root), tables.watchlist(spark, root),
        fresh_dir(spark, "store"), fresh_dir(spark, "checkpoint"),
    )


def stream_ticker_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker-day: hits landed within two days after the day, and later ones."""
    landed = _replayed(spark, tables.raw_hits(spark, root), "landed_at", schemas.RAW_HITS)
    counts = stream_jobs.counts_stream(
        landed, stream_jobs.ticker_counts, fresh_dir(spark, "store"), fresh_dir(spark, "checkpoint")
    )
    return counts.where(F.col("hits") > 0).select("stock", "extract_date", "hits", "dropped")


def stream_quality_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per extract day: running quality counts of the landed hits."""
    landed = _replayed(spark, tables.raw_hits(spark, root), "landed_at", schemas.RAW_HITS)
    counts = stream_jobs.counts_stream(
        landed, stream_jobs.quality_counts, fresh_dir(spark, "store"), fresh_dir(spark, "checkpoint")
    )
    return counts.select("extract_date", "rows", "null_title", "bad_link", "null_label")


def stream_fetch_status(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker-day: current fetch state from the stream of run records."""
    log = _replayed(spark, tables.fetch_log(spark, root), "started_at", schemas.FETCH_LOG)
    return stream_jobs.run_aggregate(
        stream_jobs.fetch_status_stream(log), fresh_dir(spark, "result"), fresh_dir(spark, "checkpoint")
    )


# Reports added for monitoring the feed.


def outlet_quality_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per outlet of the processed history: volume and quality shares."""
    return analytics.outlet_quality_profile(tables.processed_headlines(spark, root))


def label_drift_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per extract day: landed rows per date-label rule and how many stay undated."""
    return labels.label_drift_by_day(tables.raw_hits(spark, root))


def fetch_settings_drift(spark: SparkSession, root: str) -> DataFrame:
    """Fetch runs that searched with other settings than pt / BR."""
    return runs.fetch_settings_drift(tables.fetch_log(spark, root), tables.raw_hits(spark, root))


def snapshot_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per process day: the stored snapshot against a recomputation from the landings."""
    raw, log, watch = tables.raw_hits(spark, root), tables.fetch_log(spark, root), tables.watchlist(spark, root)
    combined = runs.combined_input(raw, log, watch, each_hit_once=False)
    recomputed = clean.transform_news(combined, F.col("extract_date"))
    return analytics.snapshot_drift(tables.processed_headlines(spark, root), recomputed)


def ticker_coverage_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Per watched ticker: days fetched and missed, longest and current run of missed days."""
    return runs.ticker_coverage_gaps(tables.watchlist(spark, root), tables.fetch_log(spark, root))


def _stored_answers(spark: SparkSession, root: str):
    """A search that answers from the stored responses."""
    responses = tables.search_responses(spark, root)
    return lambda wanted: responses.join(wanted, ["stock", "extract_date"], "left_semi")


def _first_and_last(df: DataFrame):
    return df.agg(F.min("extract_date"), F.max("extract_date")).first()


def fetch_news(spark: SparkSession, root: str) -> DataFrame:
    """Hits of every watched ticker on every searched day, answered from the stored responses."""
    first, last = _first_and_last(tables.search_responses(spark, root))
    wanted = fetching.ticker_days(tables.watchlist(spark, root), first, last)
    return fetching.found_hits(wanted, _stored_answers(spark, root))


def company_mentions(spark: SparkSession, root: str) -> DataFrame:
    """Watched companies that each headline names, whichever search found it."""
    return mentions.company_mentions(tables.processed_headlines(spark, root), tables.watchlist(spark, root))


def daily_tone(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker and publication date: whether headlines speak of rising or of falling."""
    return digests.daily_tone(tables.processed_headlines(spark, root))


def daily_digest(spark: SparkSession, root: str) -> DataFrame:
    """Each headline once, on the day it was new, with its tickers and its place that day."""
    return jobs.digest_job(tables.processed_headlines(spark, root), fresh_dir(spark, "store"))


def attribute_headlines(spark: SparkSession, root: str) -> DataFrame:
    """The ticker each headline is most likely about, by a stored model of past searches."""
    watch = tables.watchlist(spark, root)
    headlines = attribution.headline_words(tables.processed_headlines(spark, root), watch)
    model = lake.write_parquet(attribution.learn(headlines, watch), f"{fresh_dir(spark, 'store')}/headline_model")
    return attribution.attribute(headlines, model)


def _mended(spark: SparkSession, history: DataFrame, mend) -> DataFrame:
    """The history as mended; a stored copy of it is mended day by day."""
    store = fresh_dir(spark, "store")
    lake.write_processed(history, store)
    jobs.mend_history(spark, store, mend)
    return mend(history)


def mend_publication_dates(spark: SparkSession, root: str) -> DataFrame:
    """Undated and future-dated headlines with the dates of other sightings."""
    return _mended(spark, tables.processed_headlines(spark, root), mending.mend_publication_dates)


def mend_links(spark: SparkSession, root: str) -> DataFrame:
    """Broken article links with the addresses of other sightings."""
    raw = tables.raw_hits(spark, root)
    history = tables.processed_headlines(spark, root)
    # The history is mended in several steps; all landed hits are searched once, before them.
    fixes = cut_lineage(mending.link_fixes(history, raw))
    return _mended(spark, history, lambda rows: mending.mend_links(rows, raw, fixes))


def fetch_job(spark: SparkSession, root: str) -> DataFrame:
    """One logged run for each watched ticker and day of the stored responses."""
    first, last = _first_and_last(tables.search_responses(spark, root))
    watch = tables.watchlist(spark, root)
    return fetching.fetch_job(watch, _stored_answers(spark, root), first, last, fresh_dir(spark, "store"))


def restart_fetch_job(spark: SparkSession, root: str) -> DataFrame:
    """The logged fetches finished: only ticker-days without a completed run are searched."""
    log, store = tables.fetch_log(spark, root), fresh_dir(spark, "store")
    first, last = _first_and_last(log)
    lake.append_runs(log, store)
    return fetching.restart_fetch_job(tables.watchlist(spark, root), _stored_answers(spark, root), first, last, store)
