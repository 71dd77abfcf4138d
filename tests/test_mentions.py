"""Company mentions against hand-set titles (invented companies)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from manchete import schemas
from manchete.functions.text import folded
from manchete.operators.mentions import company_mentions

WATCH = [
    ("ABCD3", "PETRÓLEO AÇU"), ("ABCD4", "PETRÓLEO AÇU"), ("ABCD4", "PETRÓLEO AÇU"),
    ("VVVV3", "VIA"), ("EEEE3", "D'OESTE & FILHOS"), ("SSSS3", "(+) SIM"), ("QQQQ3", r"A.B\Q"), ("BBBB3", "  "),
]
CASES = [
    ("Petroleo  Acu sobe", {("ABCD3", False, True), ("ABCD4", False, True)}),
    ("PETRÓLEO \tAÇU, e abcd3!", {("ABCD3", True, True), ("ABCD4", False, True)}),
    ("petróleo açucarado", set()),
    ("viaduto; ávia; via2", set()),
    ("Aviação e viaduto pela VIA", {("VVVV3", False, True)}),
    ("x d'oeste & filhos", {("EEEE3", False, True)}),
    ("agora(+) sim", set()),
    ("agora (+) sim", {("SSSS3", False, True)}),
    (r"o a.b\q e axb\q", {("QQQQ3", False, True)}),
    ("XABCD3 ABCD33", set()),
    ("", set()),
]


def test_titles_name_companies_as_whole_words(spark):
    day = dt.date(2024, 7, 10)
    rows = [(title, "", "", "", "", "ABCD3", day, day) for title, _ in CASES] * 2
    rows.append((CASES[0][0], "", "", "", "", "OLDX3", day, day))
    processed = spark.createDataFrame(rows, schemas.PROCESSED)
    got = company_mentions(processed, spark.createDataFrame(WATCH, schemas.WATCHLIST)).collect()
    found = {title: set() for title, _ in CASES}
    for r in got:
        found[r.title].add((r.stock, r.by_code, r.by_company))
    assert found == dict(CASES) and len(got) == sum(len(named) for _, named in CASES)
    counts = {(r.title, r.stock): (r.rows, r.searched_rows) for r in got}
    assert counts[CASES[0][0], "ABCD3"] == (3, 2) and counts[CASES[0][0], "ABCD4"] == (3, 0)
    assert company_mentions(processed.limit(0), spark.createDataFrame(WATCH, schemas.WATCHLIST)).count() == 0


@pytest.mark.parametrize(("text", "expected"), [
    ("  Ação  É\n", "acao e"), ("ＡŃǅ 각", "ａnǆ 각"), ("İ́", "i"), (None, None),
])
def test_folded_text(spark, text, expected):
    row = spark.createDataFrame([(text,)], "t string").select(folded(F.col("t"))).first()
    assert row[0] == expected
