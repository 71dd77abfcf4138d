"""Rule semantics: anchors, line terminators and NULL handling."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from manchete.functions import rules
from manchete.functions.rules import RULES


def fails(spark, rule_id, values):
    column = RULES[rule_id].column
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, {column} string")
    out = df.select("i", rules.fails(RULES[rule_id]).alias("f")).orderBy("i").collect()
    return [r.f for r in out]


@pytest.mark.parametrize(
    "value, failed",
    [
        ("a", False), ("a\n", False), ("a\r\n", False), ("a ", False),
        ("a\nb", True), ("a\rb", True), ("a\u0085b", True), ("\n", True), ("", True),
        (" ", False), (None, False),
    ],
)
def test_title_rule(spark, value, failed):
    assert fails(spark, "R8", [value]) == [failed]


@pytest.mark.parametrize(
    "value, failed",
    [
        ("", False), ("https://x", False), ("https://x\n", False), ("\n", False),
        ("https://x y", True), ("http://x", True), ("/img/1", True), (" https://x", True),
        ("data:image/png;base64,AAAA", True), (None, False),
    ],
)
def test_image_rule(spark, value, failed):
    assert fails(spark, "R7", [value]) == [failed]


def test_link_rule_is_a_substring_search(spark):
    assert fails(spark, "R6", ["http://a/?u=https://b", "http://a", "", None]) == [False, True, True, False]


def test_not_null_rules_fail_only_on_null(spark):
    assert fails(spark, "R1", [None, "", "None"]) == [True, False, False]


def test_date_rule_reads_dates_as_iso_text(spark):
    df = spark.createDataFrame([(1, None)], "i int, d string").select(
        "i", F.to_date(F.lit("2024-07-12")).alias("Formatted_Date")
    )
    assert df.select(rules.fails(RULES["R9"])).first()[0] is False
