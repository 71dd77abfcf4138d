"""A fetch that stops midway is finished by searching only what is missing."""

from __future__ import annotations

import datetime as dt

from manchete import schemas
from manchete.plans import fetching
from manchete.sinks import lake

D1, D2 = dt.date(2024, 7, 10), dt.date(2024, 7, 11)
AT = dt.datetime(2024, 7, 11, 9)


def test_restart_searches_only_unfinished_ticker_days(spark, tmp_path):
    store = str(tmp_path)
    watch = spark.createDataFrame([("TK01", "A"), ("TK01", "A"), ("TK02", "B")], schemas.WATCHLIST)
    # Answers made up for the test; TK02 fails on both days at first.
    answers = [
        (1, "TK01", D1, AT, "pt", "BR", 200, '[{"title":"old"}]'),
        (2, "TK01", D1, AT, "pt", "BR", 200, '[{"title":"a"},{"title":"b"},7]'),
        (3, "TK01", D2, AT, "pt", "BR", 200, "[]"),
        (4, "TK02", D1, AT, "pt", "BR", 500, None),
        (5, "TK02", D2, AT, "pt", "BR", 200, '[{"title":"cut'),
        (6, "TK09", D1, AT, "pt", "BR", 200, '[{"title":"unlisted"}]'),
    ]
    asked = []

    def search_in(rows):
        def search(wanted):
            asked.append(sorted((r.stock, r.extract_date) for r in wanted.collect()))
            responses = spark.createDataFrame(rows, schemas.SEARCH_RESPONSES)
            return responses.join(wanted, ["stock", "extract_date"], "left_semi")
        return search

    def titles():
        return sorted(r.title for r in spark.read.parquet(f"{store}/raw").collect())

    first = fetching.fetch_job(watch, search_in(answers), D1, D2, store).collect()
    assert sorted((r.stock, r.extract_date, r.status, r.hits_reported) for r in first) == [
        ("TK01", D1, "ok", 2), ("TK01", D2, "empty", 0), ("TK02", D1, "error", None), ("TK02", D2, "error", None),
    ]
    assert titles() == ["a", "b"]

    later = [*answers[:3], (7, "TK02", D1, AT, "pt", "BR", 200, '[{"title":"c"}]')]
    state = fetching.restart_fetch_job(watch, search_in(later), D1, D2, store).collect()
    assert asked[1] == [("TK02", D1), ("TK02", D2)]
    assert sorted((r.stock, r.extract_date, r.searched, r.status, r.hits_reported) for r in state) == [
        ("TK01", D1, False, "ok", 2), ("TK01", D2, False, "empty", 0),
        ("TK02", D1, True, "ok", 1), ("TK02", D2, True, "error", None),
    ]
    assert titles() == ["a", "b", "c"]
    fetching.restart_fetch_job(watch, search_in(later), D1, D2, store)
    assert asked[2] == [("TK02", D2)]
    log = lake.read_runs(spark, store)
    assert log.count() == log.select("run_id").distinct().count() == 7
