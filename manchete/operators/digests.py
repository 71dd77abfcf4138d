"""What the headlines of a day say: their tone, and which of them are new."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from manchete.functions.text import single_spaced

RISING = ("alta", "avançam", "disparam", "lucra", "sobem")
FALLING = ("caem", "despencam", "prejuízo", "queda", "recuam")


def _hits(words: Column, listed: Sequence[str]) -> Column:
    return F.size(F.filter(words, lambda word: word.isin([w.lower() for w in listed])))


def daily_tone(
    processed: DataFrame, rising: Sequence[str] = RISING, falling: Sequence[str] = FALLING
) -> DataFrame:
    """Per ticker and publication date, how far rising headlines outweigh falling ones.

    An article seen on several days counts once. A headline is rising if more of its
    words are in ``rising`` than in ``falling``; ``tone`` is from -1 to 1. Undated rows
    and rows without a title are left out.
    """
    titles = processed.where("title <> '' and Formatted_Date is not null").select(
        "stock", "Formatted_Date", "title"
    ).distinct()
    words = F.transform(F.regexp_extract_all("title", F.lit(r"(\p{L}+)"), 1), F.lower)
    lean = titles.withColumn("words", words).select(
        "stock", "Formatted_Date", (_hits(F.col("words"), rising) - _hits(F.col("words"), falling)).alias("lean")
    )
    counted = lean.groupBy("stock", "Formatted_Date").agg(
        F.count("*").alias("headlines"), F.count_if(F.col("lean") > 0).alias("positive"),
        F.count_if(F.col("lean") < 0).alias("negative"),
    )
    return counted.withColumn("tone", (F.col("positive") - F.col("negative")) / F.col("headlines"))


def first_headlines(processed: DataFrame) -> DataFrame:
    """Each distinct headline on its first process day, with that day's tickers and outlets.

    White space is evened out before comparing; blank headlines are left out.
    """
    rows = processed.withColumn("headline", single_spaced(F.col("title"))).where("headline <> ''")
    by_day = rows.groupBy("headline", "process_date").agg(
        F.array_sort(F.collect_set("stock")).alias("stocks"),
        F.size(F.collect_set(F.when(F.col("media") != "", F.lower("media")))).cast("bigint").alias("outlets"),
        F.min(F.when(F.col("link") != "", F.col("link"))).alias("link"),
    )
    day = F.struct("process_date", "stocks", "outlets", "link")
    return by_day.groupBy("headline").agg(F.min(day).alias("day")).select("headline", "day.*")


def with_positions(headlines: DataFrame) -> DataFrame:
    """Rank each day's headlines by outlets, then by tickers, most first; ties share a rank.

    Only the few distinct pairs of both counts are put in order, never a day's headlines.
    """
    wide = headlines.withColumn("tickers", F.size("stocks"))
    carried = ["process_date", "outlets", "tickers"]
    order = Window.partitionBy("process_date").orderBy(F.desc("outlets"), F.desc("tickers"))
    places = wide.groupBy(*carried).agg(F.count("*").alias("n")).withColumn(
        "position", (F.sum("n").over(order) - F.col("n") + 1).cast("int")
    )
    return wide.join(places, carried).select("headline", "process_date", "stocks", "outlets", "link", "position")
