"""Reports over the distinct date labels of the landed hits.

Labels repeat heavily (a handful of phrasings times a few hundred numbers),
so these reports first reduce the hits to distinct labels, with a map-side
partial aggregate, and evaluate the regular expressions once per label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from manchete.functions import dates


def _labels(raw: DataFrame) -> DataFrame:
    return raw.select(F.col("date").alias("label")).distinct()


def _clean():
    return dates.clean_label(F.col("label"))


def date_parts(raw: DataFrame) -> DataFrame:
    """Day, month token and year written in each distinct label."""
    lbl = _clean()
    return _labels(raw).select(
        "label",
        dates.day_text(lbl).alias("day"),
        dates.month_token(lbl).alias("month"),
        dates.year_text(lbl).alias("year"),
    )


def default_year(raw: DataFrame, run_date) -> DataFrame:
    return _labels(raw).select("label", dates.default_year(_clean(), run_date).alias("year"))


def month_number(raw: DataFrame) -> DataFrame:
    return _labels(raw).select(
        "label", dates.month_number(dates.month_token(_clean())).alias("month_num")
    )


def absolute_date(raw: DataFrame, run_date) -> DataFrame:
    return _labels(raw).select("label", dates.absolute_date(_clean(), run_date).alias("abs_date"))


def yesterday_offset(raw: DataFrame) -> DataFrame:
    return _labels(raw).select("label", dates.yesterday_offset(_clean()).alias("offset"))


def days_ago_offset(raw: DataFrame) -> DataFrame:
    return _labels(raw).select("label", dates.days_ago_offset(_clean()).alias("offset"))


def same_day_offset(raw: DataFrame) -> DataFrame:
    return _labels(raw).select("label", dates.same_day_offset(_clean()).alias("offset"))


def resolve_date(raw: DataFrame, run_date) -> DataFrame:
    return _labels(raw).select(
        "label", dates.resolve_date(_clean(), run_date).alias("Formatted_Date")
    )


def _label_counts(raw: DataFrame) -> DataFrame:
    """Rows per cleaned label (U+0020 trimmed, NULL read as '')."""
    return raw.groupBy(dates.clean_label(F.col("date")).alias("label")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def date_label_profile(raw: DataFrame, run_date) -> DataFrame:
    """Rows and undated rows per resolution rule."""
    per_label = _label_counts(raw).select(
        dates.label_case(F.col("label")).alias("label_case"),
        "rows",
        dates.resolve_date(F.col("label"), run_date).isNull().alias("undated"),
    )
    return per_label.groupBy("label_case").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.sum(F.when(F.col("undated"), F.col("rows")).otherwise(0)).cast("bigint").alias("undated"),
    )


def unresolved_date_labels(raw: DataFrame, run_date) -> DataFrame:
    """Every cleaned label that resolves to no date, with its row count."""
    counts = _label_counts(raw)
    return counts.where(dates.resolve_date(F.col("label"), run_date).isNull()).select(
        "label", "rows"
    )


def label_drift_by_day(raw: DataFrame) -> DataFrame:
    """Per extract day and resolution rule: landed rows and rows left undated.

    Each row is resolved against its own extract day, as processing does, so
    a new phrasing of the site shows up as a jump in 'other' or in undated
    rows on the day it appears.
    """
    per_label = raw.groupBy("extract_date", dates.clean_label(F.col("date")).alias("label")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    scored = per_label.select(
        "extract_date",
        dates.label_case(F.col("label")).alias("label_case"),
        "rows",
        dates.resolve_date(F.col("label"), F.col("extract_date")).isNull().alias("undated"),
    )
    return scored.groupBy("extract_date", "label_case").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.sum(F.when(F.col("undated"), F.col("rows")).otherwise(0)).cast("bigint").alias("undated"),
    )
