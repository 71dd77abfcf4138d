"""Cleaning, binding and stacking on small tables built here."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from manchete.operators import clean, runs
from manchete.sources import payloads

RUN = dt.date(2024, 7, 12)
HIT = "title string, date string, link string, img string, media string, reporter string"


def rows_of(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_transform_reads_padded_labels_and_keeps_undated_rows(spark):
    page = "https://jornal.example/"
    rows = [
        ("Lucro sobe", "  29 de fev. de 2024 ", page + "1"),
        ("Lucro cai", "30 de fev. de 2024", page + "2"),
        ("Dividendos", " 3 dias atrás  ", page + "3"),
        ("Dividendos ", "9 de jul.", page + "3"),  # the same day, written out
        ("Fusão", "1 dia atrás", page + "4"),
        ("", "Ontem", page + "5"),
    ]
    df = spark.createDataFrame([(*row, None, "Jornal", "") for row in rows], HIT)
    out = clean.transform_news(df, RUN)
    dated = {(r.title, r.link[-1]): r.Formatted_Date for r in out.collect()}
    assert dated == {
        ("Lucro sobe", "1"): dt.date(2024, 2, 29),
        ("Lucro cai", "2"): None,
        ("Dividendos", "3"): dt.date(2024, 7, 9),
        ("Fusão", "4"): None,
    }
    assert out.count() == 4 and "date" not in out.columns


def test_transform_edge_rows(spark):
    nbsp = "\u00a0"
    df = spark.createDataFrame(
        [
            ("   ", "Ontem", "https://a/1", None, "M", None, "TK01"),
            (f"\tPadded{nbsp}", "Ontem", "https://a/2", "", "M", "R", "TK01"),
            ("Same", "2 horas atrás", None, None, "M", "R", "TK01"),
            ("Same", "5 horas atrás ", None, None, "M", "R", "TK01"),
            ("Same", "2 horas atrás", None, None, "M", "R", "TK02"),
            (None, "Ontem", "https://a/3", None, "M", "R", "TK01"),
        ],
        HIT + ", stock string",
    )
    out = clean.transform_news(df, RUN)
    got = rows_of(out, "title", "link", "img", "reporter", "stock")
    assert got == sorted([
        ("", "https://a/1", "", "", "TK01"),
        ("Same", "", "", "R", "TK01"),
        ("Same", "", "", "R", "TK02"),
        (f"\tPadded{nbsp}", "https://a/2", "", "R", "TK01"),
    ])


def test_trim_and_fill_only_touch_spaces_and_nulls(spark):
    df = spark.createDataFrame([("  a  ", None, "None", " \tb\t ", "x", None)], HIT)
    trimmed = clean.trim_text(df).first()
    assert (trimmed.title, trimmed.date, trimmed.img) == ("a", None, "\tb\t")
    filled = clean.fill_null_text(df).first()
    assert (filled.date, filled.link, filled.reporter) == ("", "None", "")


def test_records_bind_by_key_name(spark):
    # Made-up search records: keys reordered, one missing, one unknown, one null.
    records = [
        {"link": "L1", "title": "T1", "date": "Ontem", "img": "I1", "media": "M1",
         "reporter": "R1", "desc": "None", "datetime": "nan", "site": "s"},
        {"title": "T2", "media": "M2", "source_rank": 3, "reporter": None, "link": "L2", "img": "I2"},
        "not an object",
        {"title": 5, "date": "1 hora atrás"},
    ]
    responses = spark.createDataFrame(
        [(1, "TK01", dt.date(2024, 7, 12), json.dumps(records)),
         (2, "TK02", dt.date(2024, 7, 12), "[]"),
         (3, "TK03", dt.date(2024, 7, 12), '[{"title": "cut'),
         (1, "TK01", dt.date(2024, 7, 12), json.dumps(records))],
        "response_id bigint, stock string, extract_date date, payload string",
    )
    out = payloads.records_to_table(responses)
    got = rows_of(out, "response_id", "hit_rank", "title", "date", "link", "reporter")
    assert got == [
        (1, 1, "T1", "Ontem", "L1", "R1"),
        (1, 2, "T2", None, "L2", None),
        (1, 4, "5", "1 hora atrás", None, None),
    ]


def test_quarantine_reasons(spark):
    df = spark.createDataFrame(
        [(1, 500, '{"error": 1}'), (2, 200, None), (3, 200, '[{"a": "cut'),
         (4, 200, '{"results": []}'), (5, 200, "[]"), (6, 200, '"text"')],
        "response_id bigint, http_status int, payload string",
    ).withColumn("stock", F.lit("TK01")).withColumn("extract_date", F.lit(RUN))
    got = rows_of(payloads.quarantine(df), "response_id", "reason")
    assert got == [(1, "http_error"), (2, "null_payload"), (3, "invalid_json"), (4, "not_array"), (6, "not_array")]


def test_stacked_tickers_align_by_name_and_fill_missing_columns(spark):
    full = spark.createDataFrame([("Alta", "Ana"), ("Alta", "Ana")], "title string, reporter string")
    short = spark.createDataFrame([("Queda",)], "title string")
    out = runs.stack_ticker_tables({"TK03": full, "TK04": short})
    got = sorted((r.stock, r.title, r.reporter or "none") for r in out.collect())
    assert got == [("TK03", "Alta", "Ana"), ("TK03", "Alta", "Ana"), ("TK04", "Queda", "none")]
