"""Which ticker a headline is about, learned from the searches that found others.

A search for a ticker also returns headlines about something else, so its results are
partly wrong answers. Words that turn up under one ticker far more often than under
all of them still point to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from manchete.functions.text import alnum_words, any_standing, single_spaced
from manchete.operators.mentions import TOKEN

CAUTION = 3.0
"""Imagined sightings of every word, spread over the tickers as all sightings are."""

POINTING = 2.0
"""How many times better than usual a word makes the odds of a ticker, at least, to point to it."""

SCALE = 1_000_000
"""Weights are whole numbers of this fraction, so that sums don't depend on their order."""


def headline_words(processed: DataFrame, watch: DataFrame) -> DataFrame:
    """Per distinct title: tickers searched for, listed tickers named, and its other words.

    A ticker is named if it stands in the title in exact case with no letter or digit
    directly around it.
    """
    titles = processed.where("title <> ''").groupBy("title").agg(F.collect_set("stock").alias("searched"))
    codes = watch.select("stock").distinct().where(single_spaced(F.col("stock")) != "").withColumn(
        "token", F.regexp_extract("stock", TOKEN, 0)
    )
    tokens = F.explode(F.array_distinct(F.regexp_extract_all("title", F.lit(f"({TOKEN})"), 1)))
    met = titles.select("title", tokens.alias("token")).join(codes, "token")
    named = met.where(F.regexp_like("title", any_standing(F.array("stock")))).groupBy("title").agg(
        F.collect_set("stock").alias("named")
    )
    other = F.when(F.col("named").isNull(), F.col("title")).otherwise(
        F.regexp_replace("title", any_standing(F.col("named")), F.lit(" "))
    )
    return titles.join(named, "title", "left").select(
        "title", "searched", F.coalesce("named", F.array().cast("array<string>")).alias("named"),
        F.array_distinct(alnum_words(other)).alias("words"),
    )


def learn(headlines: DataFrame, watch: DataFrame) -> DataFrame:
    """Words that point to tickers, from the headlines that name none.

    Returns ``word``, ``stock``, ``weight`` (the logarithm of how much likelier the word
    makes the ticker) and ``share`` (the ticker's part of all sightings). The word ''
    stands for every ticker's share alone. Empty if no listed ticker was searched for.
    """
    seen = headlines.where(F.size("named") == 0).select("words", F.explode("searched").alias("stock")).join(
        watch.select("stock").distinct(), "stock", "left_semi"
    )
    everywhere = Window.partitionBy(F.lit(1))  # one row a ticker
    shares = seen.groupBy("stock").agg(F.count("*").alias("n")).select(
        "stock", (F.col("n") / F.sum("n").over(everywhere)).alias("share")
    )
    met = seen.select("stock", F.explode("words").alias("word")).groupBy("word", "stock").agg(F.count("*").alias("n"))
    likelier = (F.col("n") / F.col("share") + CAUTION) / (F.sum("n").over(Window.partitionBy("word")) + CAUTION)
    pointing = met.join(shares, "stock").withColumn("likelier", likelier).where(
        F.col("likelier") * (1 - F.col("share")) >= POINTING * (1 - F.col("likelier") * F.col("share"))
    )
    weight = F.round(F.log("likelier") * SCALE).cast("bigint")
    return pointing.select("word", "stock", weight.alias("weight"), "share").union(
        shares.select(F.lit(""), "stock", F.lit(0).cast("bigint"), "share")
    )


def attribute(headlines: DataFrame, model: DataFrame) -> DataFrame:
    """The ticker that each headline is most likely about, with a score from 0 to 1.

    Named tickers have no say. Without a pointing word the most searched ticker is
    taken; if the model is empty, ``stock`` and ``score`` are NULL.
    """
    usual = model.where("word = ''").orderBy(F.desc("share"), "stock").first()
    pointers = model.where("word <> ''")
    by_stock = (
        headlines.select("title", F.explode("words").alias("word")).join(pointers, "word")
        .groupBy("title", "stock").agg(F.sum("weight").alias("weight"), F.min("share").alias("share"))
    )
    total = F.col("weight") + F.round(F.log("share") * SCALE).cast("bigint")
    # Powers stay finite for titles of any length.
    odds = F.exp(F.least(F.col("weight") / SCALE, F.lit(600.0))) * F.col("share")
    best = by_stock.withColumns({"total": total, "odds": odds}).groupBy("title").agg(
        F.max(F.struct("total", "stock", "odds")).alias("best"),
        (F.sum("odds") + F.greatest(1 - F.sum("share"), F.lit(0.0))).alias("all"),
    )
    return headlines.join(best, "title", "left").select(
        "title",
        F.when(F.size("named") == 1, F.col("named")[0]).alias("named_stock"),
        F.coalesce("best.stock", F.lit(usual and usual.stock).cast("string")).alias("stock"),
        F.coalesce(F.col("best.odds") / F.col("all"), F.lit(usual and usual.share).cast("double")).alias("score"),
    )
