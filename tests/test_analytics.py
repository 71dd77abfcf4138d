"""Analytics semantics on small rows built here, including odd ones."""

from __future__ import annotations

import datetime as dt

from manchete import schemas
from manchete.operators import analytics

D1, D2, D3 = dt.date(2024, 7, 10), dt.date(2024, 7, 11), dt.date(2024, 7, 12)


def processed(spark, rows):
    """Rows of (title, link, media, reporter, stock, Formatted_Date, process_date)."""
    full = [(t, link, "", m, r, s, f, p) for t, link, m, r, s, f, p in rows]
    return spark.createDataFrame(full, schemas.PROCESSED)


def test_link_hosts_follow_exact_scheme_case(spark):
    df = processed(spark, [
        ("a", "https://Sub.Example.com?q=1", "M", "", "TK01", None, D1),
        ("b", "http://a.com#frag", "M", "", "TK02", None, D1),
        ("c", "HTTPS://A.com/x", "M", "", "TK01", None, D1),
        ("d", "/relative", "M", "", "TK01", None, D1),
        ("e", "https://sub.example.com/p", "M", "", "TK01", None, D1),
    ])
    got = {r.host: (r.rows, r.https_rows, r.tickers) for r in analytics.link_host_profile(df).collect()}
    assert got == {"sub.example.com": (2, 2, 1), "a.com": (1, 0, 1), "": (2, 0, 1)}


def test_trending_fills_missing_previous_day_and_ranks_ties(spark):
    df = processed(spark, [
        ("a", "l1", "M", "", "TK01", None, D1),
        ("a", "l1", "M", "", "TK01", None, D1),
        ("b", "l2", "M", "", "TK01", None, D3),
        ("c", "l3", "M", "", "TK02", None, D3),
        ("d", "l4", "M", "", "TK03", None, D2),
        ("d", "l4", "M", "", "TK03", None, D3),
        ("d", "l5", "M", "", "TK03", None, D3),
    ])
    got = {(r.stock, r.process_date): (r.rows, r.prev_rows, r.change, r.day_rank)
           for r in analytics.trending_tickers(df).collect()}
    assert got[("TK01", D3)] == (1, 0, 1, 1)
    assert got[("TK02", D3)] == (1, 0, 1, 1)
    assert got[("TK03", D3)] == (2, 1, 1, 1)
    assert got[("TK01", D1)] == (2, 0, 2, 1)


def test_top_media_ranks_by_articles_then_code_point(spark):
    df = processed(spark, [
        ("t", "l1", "b", "", "TK01", None, D1),
        ("t", "l2", "b", "", "TK01", None, D1),
        ("t", "l1", "B", "", "TK01", None, D1),
        ("t", "l2", "B", "", "TK01", None, D1),
        ("t", "l3", "a", "", "TK01", None, D1),
        ("t", "", "z", "", "TK01", None, D1),
        ("t", "l9", "", "", "TK01", None, D1),
    ])
    got = [(r.rank, r.media, r.articles) for r in analytics.top_media_per_ticker(df, 3).orderBy("rank").collect()]
    assert got == [(1, "B", 2), (2, "b", 2), (3, "a", 1)]


def test_co_mentions_pair_each_shared_link_once(spark):
    df = processed(spark, [
        ("t", "l1", "M", "", "TK02", None, D1),
        ("t", "l1", "M", "", "TK01", None, D2),
        ("t", "l1", "M", "", "TK01", None, D1),
        ("t", "", "M", "", "TK03", None, D1),
        ("t", "", "M", "", "TK01", None, D1),
        ("t", "l2", "M", "", "TK03", None, D1),
    ])
    got = [(r.stock_a, r.stock_b, r.shared_links) for r in analytics.ticker_co_mentions(df).collect()]
    assert got == [("TK01", "TK02", 1)]


def test_headline_terms_are_unicode_words_counted_once_per_row(spark):
    df = processed(spark, [
        ("Ações sobem; AÇÕES e acoes de 2024", "l", "M", "", "TK01", None, D1),
        ("ações caem", "l", "M", "", "TK01", None, D1),
    ])
    got = {(r.term, r.rows) for r in analytics.headline_terms(df).collect()}
    assert got == {("ações", 2), ("sobem", 1), ("acoes", 1), ("caem", 1)}


def test_company_counts_share_classes_once(spark):
    watch = spark.createDataFrame(
        [("PETR3", "PETRO"), ("PETR4", "PETRO"), ("PETR4", "PETRO")], schemas.WATCHLIST
    )
    df = processed(spark, [
        ("t", "l1", "M", "", "PETR3", D1, D1),
        ("t", "l1", "M", "", "PETR4", D1, D1),
        ("t", "", "M", "", "PETR4", D1, D1),
        ("t", "l2", "M", "", "GONE3", D1, D1),
        ("t", "l3", "M", "", "PETR3", None, D1),
    ])
    got = [(r.company, r.Formatted_Date, r.articles, r.tickers)
           for r in analytics.company_headlines(df, watch).collect()]
    assert got == [("PETRO", D1, 1, 2)]


def test_publication_lag_skips_future_and_undated_rows(spark):
    df = processed(spark, [
        ("t", "l", "M", "", "TK01", D3, D3),
        ("t", "l", "M", "", "TK01", D1, D3),
        ("t", "l", "M", "", "TK01", dt.date(2024, 12, 25), D3),
        ("t", "l", "M", "", "TK01", None, D3),
    ])
    r = analytics.publication_lag(df).first()
    assert (r.dated_rows, r.mean_lag, r.max_lag, r.same_day_share) == (2, 1.0, 2, 0.5)


def test_title_anomalies_flags(spark):
    nbsp = "\u00a0"
    rows = [
        (1, 1, "   "), (1, 2, "one\nline"), (1, 3, f"pad{nbsp}"), (1, 4, "x" * 301),
        (1, 5, "fine title"), (1, 6, ""), (1, 7, None), (1, 3, f"pad{nbsp}"),
    ]
    raw = spark.createDataFrame(
        [(r, k, "TK01", D1, t, "Ontem", "l", "", "M", "R", dt.datetime(2024, 7, 10)) for r, k, t in rows],
        schemas.RAW_HITS,
    )
    got = {r.hit_rank: (r.blank, r.line_break, r.odd_space, r.too_long, r.length)
           for r in analytics.title_anomalies(raw).collect()}
    assert got == {
        1: (True, False, False, False, 0),
        2: (False, True, False, False, 8),
        3: (False, False, True, False, 4),
        4: (False, False, False, True, 301),
    }
