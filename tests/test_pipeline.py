"""From the watchlist to processed snapshots, through the fetch fan-out."""

from __future__ import annotations

import datetime as dt

from manchete import schemas
from manchete.plans import jobs
from manchete.sinks import lake
from manchete.sources import fetch

DAY = dt.date(2024, 7, 12)


def made_up_search():
    """A stand-in search client; its records are made up for the test."""

    def search(term, lang, region):
        if term == "FAIL3":
            raise ConnectionError("made-up outage")
        return [
            {"date": "2 horas atrás", "title": f"  {term} sobe  ", "link": f"https://n/{term}", "img": "",
             "media": "Agência", "reporter": None, "desc": "None", "datetime": "nan", "site": "n"},
            {"title": f"{term} cai", "date": "Ontem", "link": f"https://n/{term}/2", "media": "Agência"},
        ] if term != "NONE3" else []

    return search


def test_fetch_land_extract_and_process(spark, tmp_path):
    watch = spark.createDataFrame(
        [("ABCD3", "A"), ("ABCD3", "A"), ("NONE3", "N"), ("FAIL3", "F")], schemas.WATCHLIST
    )
    responses = fetch.fetch_responses(watch, made_up_search(), tasks=2)
    stored = fetch.land_responses(responses, DAY, str(tmp_path / "responses"))
    assert stored.count() == 3
    raw = spark.createDataFrame([], schemas.RAW_HITS)
    log = spark.createDataFrame([], schemas.FETCH_LOG)
    out = jobs.daily_run(stored, raw, log, watch, DAY, str(tmp_path / "store"), allow_missing=True)
    got = sorted((r.title, r.stock, r.Formatted_Date, r.reporter) for r in out.collect())
    assert got == [("ABCD3 cai", "ABCD3", dt.date(2024, 7, 11), ""), ("ABCD3 sobe", "ABCD3", DAY, "")]
    quarantine = lake.read_quarantine(spark, str(tmp_path / "store"))
    assert [(r.stock, r.reason) for r in quarantine.collect()] == [("FAIL3", "http_error")]
