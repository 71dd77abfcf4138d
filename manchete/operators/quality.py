"""Data-quality reports built from the rule suite.

Every report evaluates all of its rules in one aggregation, so one scan of
the data serves the whole suite; per-rule rows are produced afterwards by
unpivoting the aggregated counters (a handful of rows), never by rescanning.
Violations are exploded per row on the executors and never collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from manchete.functions import rules as R
from manchete.functions.rules import RULES, SUITE

REPORT_COLUMNS = [
    "rule_id", "rule_type", "column_name",
    "element_count", "missing_count", "unexpected_count", "success",
]


def _counters(suite) -> list:
    aggs = [F.count(F.lit(1)).alias("element_count")]
    for r in suite:
        aggs.append(F.count_if(R.is_missing(r)).alias(f"{r.rule_id}_missing"))
        aggs.append(F.count_if(R.fails(r)).alias(f"{r.rule_id}_unexpected"))
    return aggs


def _unpivot(suite) -> list:
    """Turn one row of counters into one row per rule (an ``inline``)."""
    structs = [
        F.struct(
            F.lit(r.rule_id).alias("rule_id"),
            F.lit(r.rule_type).alias("rule_type"),
            F.lit(r.column).alias("column_name"),
            F.col("element_count").cast("bigint").alias("element_count"),
            F.col(f"{r.rule_id}_missing").cast("bigint").alias("missing_count"),
            F.col(f"{r.rule_id}_unexpected").cast("bigint").alias("unexpected_count"),
        )
        for r in suite
    ]
    return [F.inline(F.array(*structs))]


def report(df: DataFrame, suite=SUITE, by=()) -> DataFrame:
    """One row per rule (per group of ``by``) with counts and success."""
    grouped = df.groupBy(*by).agg(*_counters(suite)) if by else df.agg(*_counters(suite))
    out = grouped.select(*by, *_unpivot(suite))
    return out.withColumn("success", F.col("unexpected_count") == 0)


def quality_report(processed: DataFrame) -> DataFrame:
    """The nine-rule suite over all rows: nine report rows."""
    return report(processed)


def quality_report_raw(raw: DataFrame) -> DataFrame:
    """The rules that apply to landed hits, over raw untrimmed values."""
    return report(raw, [RULES[i] for i in R.RAW_RULE_IDS])


def check_not_null(raw: DataFrame, columns=("title", "date", "link", "img", "media", "reporter")) -> DataFrame:
    """NULL count of each text column of the landed hits."""
    suite = [R.Rule(c, "not_null", c) for c in columns]
    out = report(raw, suite)
    return out.select(
        "column_name", "element_count",
        F.col("unexpected_count").alias("null_count"), "success",
    )


def check_regex(raw: DataFrame) -> DataFrame:
    """Regex rules R6-R8 on raw landed values, before any cleaning."""
    out = report(raw, [RULES[i] for i in ("R6", "R7", "R8")])
    return out.select(
        "rule_id", "column_name", "element_count", "missing_count",
        "unexpected_count", "success",
    )


def quality_history(processed: DataFrame) -> DataFrame:
    """Per process day, the nine report rows of that day's snapshot."""
    out = report(processed, by=("process_date",))
    return out.withColumnRenamed("process_date", "run_date")


def quality_gate(processed: DataFrame) -> DataFrame:
    """Per process day: whether all nine rules pass, and which failed."""
    failed = [F.when(F.count_if(R.fails(r)) > 0, F.lit(r.rule_id)) for r in SUITE]
    return processed.groupBy("process_date").agg(
        F.array_compact(F.array(*failed)).alias("failed_rules")
    ).select(
        "process_date",
        (F.size("failed_rules") == 0).alias("passed"),
        "failed_rules",
    )


def quality_violations(processed: DataFrame) -> DataFrame:
    """Every (row occurrence, failed rule), with the value and the whole row."""
    cols = processed.columns
    hits = [
        F.when(
            R.fails(r),
            F.struct(
                F.lit(r.rule_id).alias("rule_id"),
                F.lit(r.column).alias("column_name"),
                (F.lit(None).cast("string") if r.rule_type == "not_null" else R.value_text(r)).alias("value"),
            ),
        )
        for r in SUITE
    ]
    exploded = processed.select(
        F.explode(F.array_compact(F.array(*hits))).alias("v"), *cols
    )
    return exploded.select("v.rule_id", "v.column_name", "v.value", *cols)


def quality_by_ticker(processed: DataFrame) -> DataFrame:
    """Rule failures per process day and ticker."""
    return processed.groupBy("process_date", "stock").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(R.fails(RULES["R2"])).alias("undated"),
        F.count_if(R.fails(RULES["R6"])).alias("bad_link"),
        F.count_if(R.fails(RULES["R7"])).alias("bad_img"),
        F.count_if(R.fails(RULES["R8"])).alias("bad_title"),
    )


def quality_trend(processed: DataFrame) -> DataFrame:
    """Per process day, the share of rows failing at least one rule."""
    any_fail = F.lit(False)
    for r in SUITE:
        any_fail = any_fail | R.fails(r)
    return processed.groupBy("process_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(any_fail).alias("failing_rows"),
    ).withColumn("fail_rate", F.col("failing_rows") / F.col("rows"))


def future_dated_headlines(processed: DataFrame) -> DataFrame:
    """Rows dated after the day they were processed, with how far ahead."""
    return processed.where(F.col("Formatted_Date") > F.col("process_date")).withColumn(
        "days_ahead", F.datediff("Formatted_Date", "process_date")
    )


class QualityGateError(RuntimeError):
    """A checked snapshot failed at least one rule."""


def enforce(report_df: DataFrame) -> None:
    """Raise when any report row failed (one small aggregate on the driver)."""
    failed = report_df.where(~F.col("success")).select("rule_id").distinct()
    ids = sorted(r.rule_id for r in failed.collect())
    if ids:
        raise QualityGateError(f"quality rules failed: {', '.join(ids)}")
