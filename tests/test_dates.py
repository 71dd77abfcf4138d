"""Date-label resolution: fixed cases and properties, with ANSI on and off."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from manchete.functions import dates

RUN = dt.date(2024, 7, 12)
D = dt.date.fromisoformat

# Labels as the site writes them (before trimming) and the expected date.
CASES = [
    ("9 de dez. de 2023", D("2023-12-09")),
    ("10 dias atrás", D("2024-07-02")),
    ("10 horas atrás", D("2024-07-12")),
    ("Ontem", D("2024-07-11")),
    ("  Ontem ", D("2024-07-11")),
    ("1 hora atrás", D("2024-07-12")),
    ("45 minutos atrás", D("2024-07-12")),
    ("30 horas atrás", D("2024-07-12")),
    ("0 dias atrás", D("2024-07-12")),
    ("200 dias atrás", D("2023-12-25")),
    ("5 de mar.", D("2024-03-05")),
    ("25 de dez.", D("2024-12-25")),
    ("29 de fev.", D("2024-02-29")),
    ("9 de dez. 2023", D("2024-12-09")),
    ("123 de jan.", D("2024-01-23")),
    ("Publicado em 09 de set. de 2022 às 10h", D("2022-09-09")),
    ("9 de dez. de 2023, 3 dias atrás", D("2024-07-09")),
    ("3 dias atrás, 2 horas atrás", D("2024-07-12")),
    ("29 de fev. de 2023", None),
    ("31 de abr.", None),
    ("0 de jan.", None),
    ("9 de dez. de 23", None),
    ("9 de Dez. de 2023", None),
    ("9 de maio de 2023", None),
    ("9 de xyz. de 2023", None),
    ("1 dia atrás", None),
    ("1 minuto atrás", None),
    ("2 semanas atrás", None),
    ("há 2 dias", None),
    ("ontem", None),
    ("Hoje", None),
    ("2024-07-12", None),
    ("9 of Dec. of 2023", None),
    ("99999999999 dias atrás", None),
    ("", None),
    (None, None),
]


def resolve_all(spark, labels):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(labels)], "i int, label string")
    out = df.select("i", dates.resolve_date(dates.clean_label(F.col("label")), RUN).alias("d"))
    return [r.d for r in sorted(out.collect(), key=lambda r: r.i)]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_label_cases(spark, ansi):
    previous = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        got = resolve_all(spark, [c[0] for c in CASES])
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)
    assert got == [c[1] for c in CASES]


def test_label_case_names(spark):
    labels = ["2 horas atrás", "Ontem", "3 dias atrás", "9 de dez. de 2023", "9 de dez.", "Hoje"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(labels)], "i int, label string")
    got = [r.c for r in df.orderBy("i").select(dates.label_case(F.col("label")).alias("c")).collect()]
    assert got == dates.LABEL_CASES


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(max_size=30), min_size=1, max_size=20))
def test_no_label_makes_resolution_fail(spark, labels):
    previous = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "true")
    try:
        resolve_all(spark, labels)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)


@settings(max_examples=25, deadline=None)
@given(st.dates(min_value=dt.date(1000, 1, 1), max_value=dt.date(9999, 12, 31)))
def test_absolute_label_round_trip(spark, day):
    month = dates.MONTH_ABBREVIATIONS[day.month - 1]
    label = f"{day.day} de {month}. de {day.year:04d}"
    assert resolve_all(spark, [label]) == [day]
