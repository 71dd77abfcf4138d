"""Tone, daily digest and attribution of headlines, on titles made up for the tests."""

from __future__ import annotations

import datetime as dt

from manchete.operators import attribution, digests
from manchete.plans import catalog, jobs
from manchete.schemas import PROCESSED
from manchete.session import fresh_dir


def processed(spark, rows):
    """Rows of (title, stock, process day), and optionally media, link and published day."""
    full = [
        (title, link, "", media, "", stock, published and dt.date(2024, 1, published), dt.date(2024, 1, day))
        for title, stock, day, media, link, published in (tuple(r) + ("", "", 1)[len(r) - 3:] for r in rows)
    ]
    by_name = ["title", "link", "img", "media", "reporter", "stock", "Formatted_Date", "process_date"]
    return spark.createDataFrame(full, "title string, link string, img string, media string, reporter string, "
                                 "stock string, Formatted_Date date, process_date date").toDF(*by_name).select(
        *PROCESSED.fieldNames())


def test_tone_counts_whole_words_and_articles_once(spark):
    df = processed(spark, [
        ("Ações em ALTA, alta e queda", "AAAA3", 2), ("Ações em ALTA, alta e queda", "AAAA3", 3),
        ("Quedas e prejuizo", "AAAA3", 2), ("Lucros caem", "AAAA3", 2), ("", "AAAA3", 2),
        ("Bolsa sobe", "BBBB3", 2, "", "", None),
    ])
    got = [tuple(r) for r in digests.daily_tone(df).collect()]
    assert got == [("AAAA3", dt.date(2024, 1, 1), 3, 1, 1, 0.0)]
    swapped = digests.daily_tone(df.where("title like 'Lucros%'"), digests.FALLING, digests.RISING).first()
    assert (swapped.positive, swapped.negative, swapped.tone) == (1, 0, 1.0)


DAYS = [
    ("Um  acordo", "BBBB3", 1, "Folha", "l2"), (" Um acordo ", "AAAA3", 1, "FOLHA", "l1"),
    ("Outro acordo", "AAAA3", 1, "Folha", ""), ("Sem jornal", "AAAA3", 1), (" \t", "AAAA3", 1),
    ("Mais um", "AAAA3", 1, "Jornal", "l3"),
    ("Um acordo", "CCCC3", 2, "Jornal", "l4"), ("Novo", "CCCC3", 2, "Jornal", "l5"),
]
TOLD = {
    ("Um acordo", 1, ("AAAA3", "BBBB3"), 1, "l1", 1), ("Outro acordo", 1, ("AAAA3",), 1, None, 2),
    ("Mais um", 1, ("AAAA3",), 1, "l3", 2), ("Sem jornal", 1, ("AAAA3",), 0, None, 4),
    ("Novo", 2, ("CCCC3",), 1, "l5", 1),
}


def told(df):
    return {(r.headline, r.process_date.day, tuple(r.stocks), r.outlets, r.link, r.position) for r in df.collect()}


def test_digest_tells_each_headline_once(spark):
    assert told(jobs.digest_job(processed(spark, DAYS), fresh_dir(spark, "store"))) == TOLD


def test_a_day_is_added_from_its_own_snapshot(spark):
    store = fresh_dir(spark, "store")
    jobs.digest_job(processed(spark, DAYS[:6]), store)
    # The earlier snapshot isn't given again.
    added = jobs.digest_job(processed(spark, DAYS[6:]), store, since="2024-01-02")
    assert told(added) == TOLD
    again = jobs.digest_job(processed(spark, DAYS[6:7]), store, since="2024-01-02")
    assert told(again) == {row for row in TOLD if row[1] == 1}


def test_headlines_are_attributed_by_their_other_words(spark):
    watch = spark.createDataFrame([("AAAA3", "Aroeira"), ("BBBB3", "Bromélia"), (" ", "")], "stock string, company string")
    rows = [(f"Aroeira anuncia plano {n}", "AAAA3", 1) for n in range(9)]
    rows += [(f"Bromélia anuncia plano {n}", "BBBB3", 1) for n in range(6)]
    rows += [("Aroeira anuncia nada", "BBBB3", 1), ("BBBB3: Aroeira cresce", "BBBB3", 1), ("AAAA3: Aroeira cresce", "BBBB3", 1),
             ("AAAA3 e BBBB3", "BBBB3", 1), ("AAAA33 e bbbb3", "ZZZZ3", 1), ("", "AAAA3", 1)]
    headlines = attribution.headline_words(processed(spark, rows), watch)
    got = {r.title: r for r in attribution.attribute(headlines, attribution.learn(headlines, watch)).collect()}
    assert len(got) == len(rows) - 1
    assert all(r.stock == "AAAA3" for title, r in got.items() if "Aroeira" in title)
    assert all(r.stock == "BBBB3" for title, r in got.items() if "Bromélia" in title)
    assert got["BBBB3: Aroeira cresce"].named_stock == "BBBB3"
    assert got["AAAA3 e BBBB3"].named_stock is None and got["AAAA3 e BBBB3"].stock == "AAAA3"
    assert got["AAAA33 e bbbb3"].named_stock is None
    assert all(0 <= r.score <= 1 for r in got.values())


def test_nothing_to_learn_from_leaves_headlines_open(spark):
    watch = spark.createDataFrame([("AAAA3", "")], "stock string, company string")
    headlines = attribution.headline_words(processed(spark, [("AAAA3 sobe", "AAAA3", 1)]), watch)
    got = attribution.attribute(headlines, attribution.learn(headlines, watch)).first()
    assert tuple(got) == ("AAAA3 sobe", "AAAA3", None, None)


def test_attribution_agrees_with_most_named_tickers(spark, data_root):
    got = catalog.attribute_headlines(spark, f"{data_root}/sf0.01").where("named_stock is not null")
    right, known = got.selectExpr("count_if(stock = named_stock)", "count(*)").first()
    assert right >= 0.4 * known, (right, known)
