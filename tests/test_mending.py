"""Mending of dates and links on a small invented history, and of a stored one."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest

from manchete import schemas
from manchete.operators import mending
from manchete.plans import catalog, jobs
from manchete.sinks import lake

DAY = {n: dt.date(2024, 7, n) for n in range(1, 20)}


def history(spark, rows):
    """Processed rows from (title, link, publication day, process day)."""
    made = [(t, link, "", "m", "", "ABCD3", DAY.get(dated), DAY[day]) for t, link, dated, day in rows]
    return spark.createDataFrame(made, schemas.PROCESSED)


DATED = [
    ("a", "l1", None, 9), ("a", "l1", 7, 8), ("a", "l1", 5, 8), ("a", "l1", 12, 9), ("a", "l1", 11, 10),
    ("late", "l2", 9, 9), ("late", "l2", None, 8), ("no link", "", 3, 9), ("no link", "", None, 9),
    ("alone", "l3", None, 9), ("alone", "l3", 19, 9), ("a", "l1", None, 9), ("kept", "l4", 2, 12),
]


def test_misdated_rows_take_the_earliest_sound_date(spark):
    got = mending.mend_publication_dates(history(spark, DATED)).collect()
    assert len(got) == len(DATED)
    mended = sorted((r.link, r.Formatted_Date, r.process_date) for r in got if r.mended)
    assert mended == [("l1", DAY[5], DAY[9])] * 3 + [("l1", DAY[5], DAY[10])]
    left = sorted((r.title, str(r.Formatted_Date)) for r in got if not r.mended and r.title in ("late", "alone"))
    assert left == [("alone", "2024-07-19"), ("alone", "None"), ("late", "2024-07-09"), ("late", "None")]
    again = mending.mend_publication_dates(spark.createDataFrame(got).drop("mended"))
    assert again.where("mended").count() == 0


LINKS = [
    ("http://a.example/1", "https://a.example/1"), ("http://A.example/1", None), ("/2?x", "https://b.example/2?x"),
    ("/1", None), ("/3", None), ("", None), ("https://a.example/1", None), ("ftp://a.example/1", None),
    ("https://b.example/1", None), ("//a.example/1", None), (" http://a.example/1", None), ("/", None),
    ("http://r.example/?u=https://a.example/1", None),
]


def test_broken_links_take_the_only_address_that_fits(spark):
    rows = history(spark, [(str(n), link, 1, 2) for n, (link, _) in enumerate(LINKS)])
    raw = spark.createDataFrame([(" https://b.example/2?x ",), (None,), ("/3",)], "link string")
    got = {int(r.title): (r.link, r.mended) for r in mending.mend_links(rows, raw).collect()}
    assert got == {n: (fixed or link, fixed is not None) for n, (link, fixed) in enumerate(LINKS)}


def test_landed_hits_are_searched_once_for_addresses(spark, tmp_path):
    links = [*LINKS, (None, None), *LINKS[:4]]
    rows = history(spark, [(str(n), link, 1, 2 + n % 3) for n, (link, _) in enumerate(links)])
    raw = spark.createDataFrame([(" https://b.example/2?x ",), (None,), ("/3",)], "link string")
    rows.write.parquet(f"{tmp_path}/processed_headlines.parquet")
    raw.write.parquet(f"{tmp_path}/raw_hits.parquet")
    mended = catalog.mend_links(spark, str(tmp_path))
    assert not [path for path in mended.inputFiles() if "raw_hits" in path]
    got = {int(r.title): (r.link, r.mended) for r in mended.collect()}
    assert got == {n: (fixed or link, fixed is not None) for n, (link, fixed) in enumerate(links)}


@pytest.mark.parametrize("empty", [False, True])
def test_only_changed_days_are_written(spark, tmp_path, empty):
    store = str(tmp_path)
    rows = history(spark, [] if empty else DATED)
    lake.write_processed(rows, store)

    def files():
        return {path: path.stat().st_mtime_ns for path in Path(store).rglob("*.parquet")}

    before = files()
    days = jobs.mend_history(spark, store, mending.mend_publication_dates)
    after = files()
    assert days == ([] if empty else [DAY[9], DAY[10]])
    changed = {path.parent.name for path in before.keys() ^ after.keys()}
    assert changed == {f"process_date={day}" for day in days}
    expected = mending.mend_publication_dates(rows).drop("mended")
    assert sorted(map(str, lake.read_processed(spark, store).collect())) == sorted(map(str, expected.collect()))
    assert jobs.mend_history(spark, store, mending.mend_publication_dates) == [] and files() == after
