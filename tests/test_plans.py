"""Physical plans: pushdown, pruning, one shuffle, no Python in the hot path."""

from __future__ import annotations

import datetime as dt

from manchete.plans import catalog


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_transform_is_one_shuffle_with_pushed_title_filter(spark, data_root):
    df = catalog.transform_news(spark, f"{data_root}/sf0.001", run_date=dt.date(2024, 7, 12))
    plan = plan_of(df)
    assert plan.count("Exchange hashpartitioning") == 1
    assert "PushedFilters: [IsNotNull(title), Not(EqualTo(title,))]" in plan
    assert "landed_at" not in plan.split("ReadSchema:")[1].split("\n")[0]
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan


def test_day_scan_pushes_its_day_filter(spark, data_root):
    df = catalog.scan_ticker_day(spark, f"{data_root}/sf0.001", day="2024-07-12")
    assert "EqualTo(extract_date,2024-07-12)" in plan_of(df)


def test_label_reports_evaluate_patterns_after_reducing_to_labels(spark, data_root):
    plan = plan_of(catalog.resolve_date(spark, f"{data_root}/sf0.001", run_date="2024-07-12"))
    below_shuffle = plan.split("Exchange", 1)[1]
    assert plan.count("Exchange") == 1
    assert "ReadSchema: struct<date:string>" in below_shuffle
    assert "regexp" not in below_shuffle


def test_day_snapshot_pushes_its_day_filter(spark, data_root):
    df = catalog.scan_day_snapshot(spark, f"{data_root}/sf0.001", day="2024-07-12")
    assert "EqualTo(process_date,2024-07-12)" in plan_of(df)


def test_counts_use_partial_aggregation_before_the_shuffle(spark, data_root):
    plan = plan_of(catalog.daily_headlines_per_ticker(spark, f"{data_root}/sf0.001"))
    first_exchange = plan.index("Exchange")
    assert "partial_count" in plan[first_exchange:] or "HashAggregate(keys=[stock" in plan[first_exchange:]
