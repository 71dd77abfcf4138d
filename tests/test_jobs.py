"""Jobs and stores: replacement by partition, reruns, gates and merges."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from manchete import schemas
from manchete.operators import quality, runs
from manchete.plans import jobs
from manchete.sinks import lake
from manchete.sources import tables

D1, D2, D3, D4 = (dt.date(2024, 7, d) for d in (10, 11, 12, 13))
T = dt.datetime


@pytest.fixture
def lake_tables(spark):
    watch = spark.createDataFrame(
        [("TK01", "ACME"), ("TK01", "ACME"), ("TK02", "BETA")], schemas.WATCHLIST
    )
    log = spark.createDataFrame(
        [
            (1, "TK01", D1, T(2024, 7, 10, 8), None, "killed", None, "pt", "BR"),
            (2, "TK01", D1, T(2024, 7, 10, 9), T(2024, 7, 10, 9, 5), "ok", 2, "pt", "BR"),
            (3, "TK02", D1, T(2024, 7, 10, 9), T(2024, 7, 10, 9, 1), "empty", 0, "pt", "BR"),
            (4, "TK01", D2, T(2024, 7, 11, 9), T(2024, 7, 11, 9, 5), "ok", 1, "pt", "BR"),
        ],
        schemas.FETCH_LOG,
    )

    def hit(run, rank, stock, day, title, label, landed):
        return (run, rank, stock, day, title, label, "https://x/" + title, "", "M", "R", landed)

    raw = spark.createDataFrame(
        [
            hit(1, 1, "TK01", D1, "Old", "Ontem", T(2024, 7, 10, 8, 1)),
            hit(2, 1, "TK01", D1, "A", "2 horas atrás", T(2024, 7, 10, 9, 2)),
            hit(2, 1, "TK01", D1, "A", "2 horas atrás", T(2024, 7, 10, 9, 2)),
            hit(2, 2, "TK01", D1, "B", "Ontem", T(2024, 7, 13, 9, 2)),
            hit(4, 1, "TK01", D2, "C", "1 dia atrás", T(2024, 7, 11, 9, 2)),
        ],
        schemas.RAW_HITS,
    )
    return raw, log, watch


def titles(df):
    return sorted((r.title, r.process_date) for r in df.collect())


def test_process_job_rerun_is_idempotent_and_empty_rerun_clears_day(spark, lake_tables, tmp_path):
    raw, log, watch = lake_tables
    store = str(tmp_path)
    first = titles(jobs.process_job(raw, log, watch, D1, store))
    assert first == [("A", D1), ("B", D1)]
    jobs.process_job(raw, log, watch, D2, store)
    assert titles(jobs.process_job(raw, log, watch, D1, store)) == first
    empty = jobs.process_job(raw.where("run_id <> 4"), log, watch, D2, store)
    assert empty.count() == 0
    assert titles(lake.read_processed(spark, store)) == first


def test_combine_fails_before_writing_when_a_ticker_is_missing(spark, lake_tables, tmp_path):
    raw, log, watch = lake_tables
    with pytest.raises(jobs.MissingTickersError):
        jobs.combine_job(raw, log, watch, D2, str(tmp_path))
    assert not (tmp_path / "combined").exists()
    combined = jobs.combine_job(raw, log, watch, D1, str(tmp_path))
    assert sorted((r.run_id, r.hit_rank) for r in combined.collect()) == [(2, 1), (2, 2)]


def test_quality_gate_raises_after_writing(spark, tmp_path):
    processed = spark.createDataFrame(
        [("t", "http://a", "", "M", "R", "TK01", D1, D1)], schemas.PROCESSED
    )
    with pytest.raises(quality.QualityGateError, match="R6"):
        jobs.quality_job(processed, D1, str(tmp_path))
    history = lake.read_quality(spark, str(tmp_path))
    assert history.count() == 9
    assert [(r.rule_id, r.value) for r in lake.read_violations(spark, str(tmp_path)).collect()] == [
        ("R6", "http://a")
    ]
    assert history.where("rule_id = 'R6' AND NOT success").count() == 1
    with pytest.raises(tables.MissingSnapshotError):
        jobs.quality_job(processed, D2, str(tmp_path))


def test_day_snapshot_fails_on_absent_day(spark):
    processed = spark.createDataFrame([("t", "l", "", "M", "R", "TK01", D1, D1)], schemas.PROCESSED)
    assert tables.day_snapshot(processed, D1).count() == 1
    with pytest.raises(tables.MissingSnapshotError):
        tables.day_snapshot(processed, D2)


def test_raw_store_replaces_ticker_days(spark, lake_tables, tmp_path):
    raw, log, _ = lake_tables
    store = str(tmp_path)
    run2 = raw.where("run_id = 2").dropDuplicates(["run_id", "hit_rank"])
    fetched = spark.createDataFrame([(2, 2, D1, "TK01")], lake.FETCHED)
    lake.write_raw(run2, fetched, store)
    other = raw.where("run_id = 4")
    lake.write_raw(other, spark.createDataFrame([(4, 1, D2, "TK01")], lake.FETCHED), store)
    assert lake.read_raw(spark, store).count() == 3
    # A later completed run with no hits replaces TK01 on D1 and leaves D2 alone.
    empty = raw.where("1 = 0")
    lake.write_raw(empty, spark.createDataFrame([(9, 0, D1, "TK01")], lake.FETCHED), store)
    assert [(r.run_id, r.extract_date) for r in lake.read_raw(spark, store).collect()] == [(4, D2)]
    assert spark.read.parquet(f"{store}/raw").count() == 1
    recorded = {(r.run_id, r.hits) for r in lake.read_fetched(spark, store).collect()}
    assert recorded == {(9, 0), (4, 1)}


def test_backfill_clears_empty_days_in_range_only(spark, lake_tables, tmp_path):
    raw, log, watch = lake_tables
    store = str(tmp_path)
    stale = spark.createDataFrame(
        [("stale", "l", "", "M", "R", "TK01", D3, D3), ("keep", "l", "", "M", "R", "TK01", D4, D4)],
        schemas.PROCESSED,
    )
    lake.write_processed(stale, store)
    out = jobs.backfill_days(raw, log, watch, D1, D3, store)
    assert titles(out) == [("A", D1), ("B", D1), ("C", D2)]
    assert titles(lake.read_processed(spark, store)) == [("A", D1), ("B", D1), ("C", D2), ("keep", D4)]
    assert spark.read.parquet(f"{store}/processed").count() == 4
    by_day = {r.process_date: r.Formatted_Date for r in out.collect() if r.title == "C"}
    assert by_day == {D2: None}


def test_incremental_step_repeats_safely(spark, lake_tables, tmp_path):
    raw, log, watch = lake_tables
    store = str(tmp_path)
    since, until = T(2024, 7, 11), T(2024, 7, 13, 12)
    first = titles(jobs.incremental_process(raw, log, watch, since, until, store))
    again = titles(jobs.incremental_process(raw, log, watch, since, until, store))
    assert first == again == [("A", D1), ("B", D1), ("C", D2)]
    assert jobs.last_checkpoint(spark, store) == until
    # Only the late row of D1 landed after the first cut-off: D1 is redone in full.
    late_only = jobs.incremental_process(raw, log, watch, T(2024, 7, 12), until, store)
    assert titles(late_only) == [("A", D1), ("B", D1)]


def test_article_merge_is_order_independent(spark, tmp_path):
    rows = spark.createDataFrame(
        [
            ("t1", "L1", "", "M", "R", "TK01", None, D1),
            ("t2", "L1", "", "M", "R", "TK01", None, D2),
            ("t0", "L1", "", "M", "R", "TK01", None, D2),
            ("t3", "L2", "", "M", "R", "TK02", None, D1),
            ("t4", "", "", "M", "R", "TK02", None, D1),
        ],
        schemas.PROCESSED,
    )
    whole = sorted(lake.merge_articles(rows, str(tmp_path / "whole")).collect())
    store = str(tmp_path / "daily")
    for day in (D2, D1, D2):
        lake.merge_articles(rows.where(F.col("process_date") == day), store)
    assert sorted(lake.read_articles(spark, store).collect()) == whole
    l1 = [r for r in whole if r.link == "L1"][0]
    assert (l1.first_seen, l1.last_seen, l1.days_seen, l1.title) == (D1, D2, 2, "t2")


def test_publish_replaces_only_one_day(spark, tmp_path):
    rows = spark.createDataFrame(
        [("a", "l", "", "M", "R", "TK01", None, D1), ("b", "l", "", "M", "R", "TK01", None, D2)],
        schemas.PROCESSED,
    )
    lake.publish_table(rows, "published_test", str(tmp_path / "t"))
    changed = spark.createDataFrame([("c", "l", "", "M", "R", "TK01", None, D2)], schemas.PROCESSED)
    lake.publish_table(changed, "published_test", str(tmp_path / "t"), day=D2)
    got = spark.sql("SELECT title, process_date FROM published_test").collect()
    assert sorted((r.title, r.process_date) for r in got) == [("a", D1), ("c", D2)]
    lake.publish_table(changed.where("1 = 0"), "published_test", str(tmp_path / "t"), day=D2)
    assert [r.title for r in spark.table("published_test").collect()] == ["a"]


def test_standing_run_prefers_latest_then_larger_id(spark):
    log = spark.createDataFrame(
        [
            (1, "TK01", D1, T(2024, 7, 10, 9), None, "ok", 1, "pt", "BR"),
            (2, "TK01", D1, T(2024, 7, 10, 9), None, "empty", 0, "pt", "BR"),
            (3, "TK01", D1, T(2024, 7, 10, 10), None, "error", None, "pt", "BR"),
        ],
        schemas.FETCH_LOG,
    )
    assert [(r.run_id, r.status) for r in runs.standing_runs(log).collect()] == [(2, "empty")]


def test_daily_run_lets_the_latest_source_win(spark, lake_tables, tmp_path):
    raw, log, watch = lake_tables
    hits = [{"title": "Fresh", "date": "Ontem", "link": "https://x/f", "img": "", "media": "M"}]
    responses = spark.createDataFrame(
        [
            # Later than TK01's logged run: the response wins.
            (10, "TK01", D1, T(2024, 7, 10, 10), "pt", "BR", 200, json.dumps(hits)),
            # Same start as TK02's logged empty run: the logged run wins.
            (11, "TK02", D1, T(2024, 7, 10, 9), "pt", "BR", 200, json.dumps(hits)),
            # Unreadable payloads never become runs.
            (12, "TK02", D1, T(2024, 7, 10, 11), "pt", "BR", 500, None),
        ],
        schemas.SEARCH_RESPONSES,
    )
    out = jobs.daily_run(responses, raw, log, watch, D1, str(tmp_path))
    assert sorted((r.title, r.stock, r.Formatted_Date) for r in out.collect()) == [
        ("Fresh", "TK01", dt.date(2024, 7, 9))
    ]
    fetched = {(r.stock, r.hits) for r in lake.read_fetched(spark, str(tmp_path)).collect()}
    assert fetched == {("TK01", 1), ("TK02", 1)}


def test_extract_lands_hits_and_quarantines_bad_payloads(spark, lake_tables, tmp_path):
    _, _, watch = lake_tables
    responses = spark.createDataFrame(
        [
            (1, "TK01", D1, T(2024, 7, 10, 9), "pt", "BR", 200, json.dumps([{"title": "A", "date": "Ontem"}])),
            (2, "TK02", D1, T(2024, 7, 10, 9), "pt", "BR", 200, "[]"),
            (3, "TK09", D1, T(2024, 7, 10, 9), "pt", "BR", 200, '[{"title": "cut'),
        ],
        schemas.SEARCH_RESPONSES,
    )
    hits = jobs.extract_job(responses, watch, D1, str(tmp_path))
    assert [(r.stock, r.hit_rank, r.title) for r in hits.collect()] == [("TK01", 1, "A")]
    assert {(r.stock, r.hits) for r in lake.read_fetched(spark, str(tmp_path)).collect()} == {
        ("TK01", 1), ("TK02", 0)
    }
    quarantined = lake.read_quarantine(spark, str(tmp_path)).collect()
    assert [(r.response_id, r.reason) for r in quarantined] == [(3, "invalid_json")]


def test_gate_job_writes_every_day_before_failing(spark, tmp_path):
    rows = spark.createDataFrame(
        [("t", "https://a", "", "M", "R", "TK01", D1, D1), ("t", "http://a", "", "M", "R", "TK01", D2, D2)],
        schemas.PROCESSED,
    )
    with pytest.raises(quality.QualityGateError, match=f"{D2}: R6"):
        jobs.quality_gate_job(rows, str(tmp_path))
    history = lake.read_quality(spark, str(tmp_path))
    assert history.count() == 18
    verdicts = jobs.quality_gate_job(rows, str(tmp_path), raise_on_failure=False)
    assert sorted((r.process_date, r.passed, r.failed_rules) for r in verdicts.collect()) == [
        (D1, True, []), (D2, False, ["R6"])
    ]
    assert lake.read_quality(spark, str(tmp_path)).count() == 36


def test_coverage_gaps_by_brute_force(spark):
    days = [dt.date(2024, 7, d) for d in range(1, 6)]
    watch = spark.createDataFrame([("TK01", "A"), ("TK02", "B")], schemas.WATCHLIST)
    log = spark.createDataFrame(
        [
            (1, "TK01", days[0], T(2024, 7, 1, 9), None, "ok", 1, "pt", "BR"),
            (2, "TK01", days[2], T(2024, 7, 3, 9), None, "empty", 0, "pt", "BR"),
            (3, "TK01", days[3], T(2024, 7, 4, 9), None, "error", None, "pt", "BR"),
            (4, "TK09", days[4], T(2024, 7, 5, 9), None, "ok", 1, "pt", "BR"),
        ],
        schemas.FETCH_LOG,
    )
    got = {r.stock: (r.completed_days, r.missing_days, r.longest_gap, r.current_gap, r.last_completed)
           for r in runs.ticker_coverage_gaps(watch, log).collect()}

    def brute(done):
        flags = [d in done for d in days]
        runs_of_missing, current = [], 0
        for f in flags:
            current = 0 if f else current + 1
            runs_of_missing.append(current)
        return (sum(flags), len(days) - sum(flags), max(runs_of_missing), runs_of_missing[-1],
                max(done) if done else None)

    assert got == {"TK01": brute({days[0], days[2]}), "TK02": brute(set())}


def test_two_days_and_a_rerun_read_through_sql(spark, lake_tables, tmp_path):
    raw, log, watch = lake_tables
    store = str(tmp_path / "store")
    jobs.process_job(raw, log, watch, D1, store)
    jobs.process_job(raw, log, watch, D2, store)
    lake.publish_table(lake.read_processed(spark, store), "headlines_two_days", str(tmp_path / "table"))
    rerun = jobs.process_job(raw, log, watch, D1, store)
    lake.publish_table(rerun, "headlines_two_days", str(tmp_path / "table"), day=D1)
    got = spark.sql(
        "SELECT process_date, count(*) AS n FROM headlines_two_days GROUP BY process_date ORDER BY process_date"
    ).collect()
    assert [(r.process_date, r.n) for r in got] == [(D1, 2), (D2, 1)]


def test_incremental_cut_off_ignores_the_session_zone(spark, lake_tables, tmp_path):
    raw, log, watch = lake_tables
    until = T(2024, 7, 13, 9, 2)  # the late row of D1 landed exactly then
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        out = jobs.incremental_process(raw, log, watch, T(2024, 7, 13), until, str(tmp_path))
        got = titles(out)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == [("A", D1), ("B", D1)]
