"""An article table keyed by (ticker, link), upserted one batch of days at a time.

Each article keeps the set of process days it was seen on, so merging a day
twice, or merging days in any order, gives the same table as merging the
whole history at once. The title kept is the greatest title among the rows
of the article's latest day, which makes the choice independent of merge
order. The day set of one article is bounded by the number of process days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ARTICLE_COLUMNS = ["stock", "link", "first_seen", "last_seen", "days_seen", "title"]


def summarize(processed: DataFrame) -> DataFrame:
    """Per (stock, link) of a batch of processed rows: seen days and title."""
    rows = processed.where(F.col("link") != "")
    return rows.groupBy("stock", "link").agg(
        F.array_sort(F.collect_set("process_date")).alias("seen_days"),
        F.max(F.struct("process_date", "title")).alias("latest"),
    ).select("stock", "link", "seen_days", F.col("latest.process_date").alias("last_seen"),
             F.col("latest.title").alias("title"))


def merge(existing: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert a batch summary into the article table (a full outer join)."""
    if existing is None:
        merged = batch
    else:
        a, b = existing.alias("a"), batch.alias("b")
        joined = a.join(b, ["stock", "link"], "full_outer")
        a_last, b_last = F.col("a.last_seen"), F.col("b.last_seen")
        merged = joined.select(
            "stock", "link",
            F.array_sort(F.array_union(
                F.coalesce("a.seen_days", F.array().cast("array<date>")),
                F.coalesce("b.seen_days", F.array().cast("array<date>")),
            )).alias("seen_days"),
            F.greatest(a_last, b_last).alias("last_seen"),
            F.when(b_last.isNull() | (a_last > b_last), F.col("a.title"))
            .when(a_last.isNull() | (b_last > a_last), F.col("b.title"))
            .otherwise(F.greatest("a.title", "b.title")).alias("title"),
        )
    return merged.select("stock", "link", "seen_days", "last_seen", "title")


def view(table: DataFrame) -> DataFrame:
    """The article table as users read it."""
    return table.select(
        "stock", "link",
        F.array_min("seen_days").alias("first_seen"),
        "last_seen",
        F.size("seen_days").cast("bigint").alias("days_seen"),
        "title",
    )
