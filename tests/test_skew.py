"""Hot keys: one ticker with a third of the rows, one hit copied many times."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from manchete import schemas
from manchete.operators import analytics, clean, runs

D = dt.date(2024, 7, 12)


@pytest.fixture(scope="module")
def skewed(spark):
    rows = []
    for i in range(900):
        stock = "HOT3" if i % 3 == 0 else f"TK{i % 7:02d}"
        rows.append((i, 1, stock, D, f"title {i % 50}", "Ontem", f"https://x/{i % 40}", "", "M", "R",
                     dt.datetime(2024, 7, 12, 10)))
    # One landed hit copied into a third of the table.
    copy = (5000, 1, "HOT3", D, "copied", "2 horas atrás", "https://x/copy", "", "M", "R",
            dt.datetime(2024, 7, 12, 11))
    rows += [copy] * 450
    log = [(i, r, D, dt.datetime(2024, 7, 12, 9), None, "ok", 1, "pt", "BR")
           for i, r in {(r[0], r[2]) for r in rows}]
    raw = spark.createDataFrame(rows, schemas.RAW_HITS).repartition(6)
    return rows, raw, spark.createDataFrame(log, schemas.FETCH_LOG)


def test_duplicate_landings_under_skew(skewed):
    rows, raw, _ = skewed
    got = {(r.run_id, r.hit_rank): r.copies for r in runs.duplicate_landings(raw).collect()}
    assert got == {(5000, 1): 450}


def test_transform_under_skew(skewed):
    rows, raw, _ = skewed
    got = Counter(r.title for r in clean.transform_news(raw, D).collect())
    distinct = {(r[4], r[6], r[2], r[5]) for r in rows}
    assert sum(got.values()) == len({(t, link, s) for t, link, s, _ in distinct})
    assert got["copied"] == 1


def test_first_seen_under_skew(skewed):
    rows, raw, _ = skewed
    out = {r.link: r for r in analytics.article_first_seen(raw).collect()}
    assert out["https://x/copy"].runs == 1 and out["https://x/copy"].tickers == ["HOT3"]
    hot_link = [r for r in rows if r[6] == "https://x/0"]
    assert out["https://x/0"].runs == len({r[0] for r in hot_link})


def test_dedup_combines_map_side_before_its_shuffle(skewed):
    _, raw, log = skewed
    plan = runs.ticker_day_counts(raw, log, raw.select("stock").distinct())._jdf.queryExecution() \
        .executedPlan().toString()
    dedup = plan[plan.index("Exchange hashpartitioning(run_id"):]
    assert "partial_first" in dedup or "keys=[run_id" in dedup
