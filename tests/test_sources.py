"""Table readers and payload profiles on small tables built here."""

from __future__ import annotations

import datetime as dt
import json

from manchete import schemas
from manchete.sources import payloads, tables

D = dt.date(2024, 7, 12)


def test_ticker_day_keeps_repeats_but_not_double_listing(spark):
    watch = spark.createDataFrame([("TK01", "A"), ("TK01", "A")], schemas.WATCHLIST)
    hit = (1, 1, "TK01", D, "t", "Ontem", "l", "", "M", "R", dt.datetime(2024, 7, 12, 9))
    raw = spark.createDataFrame(
        [hit, hit, (2, 1, "TK99", D, "t", "", "l", "", "M", "R", dt.datetime(2024, 7, 12, 9)),
         (3, 1, "TK01", dt.date(2024, 7, 11), "t", "", "l", "", "M", "R", dt.datetime(2024, 7, 11, 9))],
        schemas.RAW_HITS,
    )
    out = tables.ticker_day(raw, watch, D)
    assert out.columns == schemas.RAW_HITS.fieldNames()
    assert [(r.run_id, r.stock) for r in out.collect()] == [(1, "TK01"), (1, "TK01")]


def test_key_drift_lists_unseen_expected_keys(spark):
    # Made-up hit objects: one unknown key, one expected key in another case.
    payload = json.dumps([{"title": "a", "Link": "x", "source_rank": 2}, {"title": "b"}, 7])
    responses = spark.createDataFrame(
        [(1, "TK01", D, payload), (1, "TK01", D, payload), (2, "TK01", D, '{"results": []}')],
        "response_id bigint, stock string, extract_date date, payload string",
    )
    got = {r.key_name: (r.objects, r.responses, r.expected)
           for r in payloads.payload_key_drift(responses).collect()}
    assert got["title"] == (2, 1, True)
    assert got["Link"] == (1, 1, False)
    assert got["source_rank"] == (1, 1, False)
    assert got["site"] == (0, 0, True)
    assert len(got) == 11


def test_reads_a_lake_whose_tables_are_folders(spark, tmp_path):
    rows = [("TK01", "A"), ("TK02", "B")]
    spark.createDataFrame(rows, schemas.WATCHLIST).repartition(2).write.parquet(str(tmp_path / "watchlist.parquet"))
    got = sorted((r.stock, r.company) for r in tables.watchlist(spark, str(tmp_path)).collect())
    assert got == rows
