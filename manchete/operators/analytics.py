"""Analytical reports over processed headlines and landed hits.

All are declarative aggregations. Distinct counts are planned by Spark as a
two-level aggregate whose first shuffle is keyed by (group, distinct value),
so a ticker holding a third of all rows is spread over many tasks; windows
only run after aggregation, over at most one row per (ticker, outlet) or
(ticker, day).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from manchete.functions import text
from manchete.operators import clean, runs
from manchete.sources.tables import listed_tickers

LONG_TITLE = 300
"""Titles longer than this many code points are flagged as too long."""


def _non_empty_link():
    return F.when(F.col("link") != "", F.col("link"))


def daily_headlines_per_ticker(processed: DataFrame) -> DataFrame:
    """Rows and distinct non-'' links per ticker and publication date."""
    return processed.where(F.col("Formatted_Date").isNotNull()).groupBy(
        "stock", "Formatted_Date"
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(_non_empty_link()).alias("articles"),
    )


def company_headlines(processed: DataFrame, watch: DataFrame) -> DataFrame:
    """Distinct articles per company and date, merging its share classes."""
    companies = listed_tickers(watch)
    dated = processed.where(F.col("Formatted_Date").isNotNull()).join(companies, "stock")
    return dated.groupBy("company", "Formatted_Date").agg(
        F.count_distinct(_non_empty_link()).alias("articles"),
        F.count_distinct("stock").alias("tickers"),
    )


def top_media_per_ticker(processed: DataFrame, k: int = 3) -> DataFrame:
    """Per ticker, the k outlets with the most distinct articles."""
    pairs = processed.where((F.col("media") != "") & (F.col("link") != "")).select(
        "stock", "media", "link"
    ).distinct()
    counts = pairs.groupBy("stock", "media").agg(F.count(F.lit(1)).alias("articles"))
    order = Window.partitionBy("stock").orderBy(F.desc("articles"), F.asc("media"))
    ranked = counts.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("stock", "rank", "media", "articles")


def ticker_co_mentions(processed: DataFrame) -> DataFrame:
    """Pairs of tickers whose searches returned the same links.

    Pairs are formed only among the distinct tickers of one link, which is
    bounded by the number of tickers, never by the number of rows.
    """
    owners = processed.where(F.col("link") != "").select("link", "stock").distinct()
    a = owners.select("link", F.col("stock").alias("stock_a"))
    b = owners.select("link", F.col("stock").alias("stock_b"))
    pairs = a.join(b, "link").where(F.col("stock_a") < F.col("stock_b"))
    return pairs.groupBy("stock_a", "stock_b").agg(F.count(F.lit(1)).alias("shared_links"))


def trending_tickers(processed: DataFrame) -> DataFrame:
    """Rows per ticker and process day against the previous calendar day."""
    daily = processed.groupBy("stock", "process_date").agg(F.count(F.lit(1)).alias("rows"))
    prev = daily.select(
        "stock",
        F.date_add("process_date", 1).alias("process_date"),
        F.col("rows").alias("prev_rows"),
    )
    joined = daily.join(prev, ["stock", "process_date"], "left").withColumn(
        "prev_rows", F.coalesce("prev_rows", F.lit(0)).cast("bigint")
    ).withColumn("change", F.col("rows") - F.col("prev_rows"))
    order = Window.partitionBy("process_date").orderBy(F.desc("change"))
    return joined.withColumn("day_rank", F.rank().over(order)).select(
        "stock", "process_date", "rows", "prev_rows", "change", "day_rank"
    )


def _lags(processed: DataFrame) -> DataFrame:
    dated = processed.where(
        F.col("Formatted_Date").isNotNull() & (F.col("Formatted_Date") <= F.col("process_date"))
    )
    return dated.select("stock", F.datediff("process_date", "Formatted_Date").alias("lag"))


def publication_lag(processed: DataFrame) -> DataFrame:
    """Per ticker: how many days old headlines are when processed."""
    return _lags(processed).groupBy("stock").agg(
        F.count(F.lit(1)).alias("dated_rows"),
        F.avg("lag").alias("mean_lag"),
        F.max("lag").alias("max_lag"),
        F.avg((F.col("lag") == 0).cast("double")).alias("same_day_share"),
    )


def link_host_profile(processed: DataFrame) -> DataFrame:
    """Rows, https rows and tickers per link host ('' for non-http links)."""
    return processed.groupBy(text.link_host(F.col("link")).alias("host")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("link").startswith("https://")).alias("https_rows"),
        F.count_distinct("stock").alias("tickers"),
    )


def article_first_seen(raw: DataFrame) -> DataFrame:
    """Per distinct landed link: first landing, first day, tickers and runs.

    The ticker set of one link is bounded by the number of tickers.
    """
    links = raw.select(
        text.trim_spaces(F.col("link")).alias("link"), "landed_at", "extract_date", "stock", "run_id"
    ).where(F.col("link").isNotNull() & (F.col("link") != ""))
    return links.groupBy("link").agg(
        F.min("landed_at").alias("first_landed"),
        F.min("extract_date").alias("first_extract"),
        F.sort_array(F.collect_set("stock")).alias("tickers"),
        F.count_distinct("run_id").alias("runs"),
    )


def reporter_activity(processed: DataFrame) -> DataFrame:
    """Per byline: rows, distinct articles and tickers, first and last date."""
    return processed.where(F.col("reporter") != "").groupBy("reporter").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(_non_empty_link()).alias("articles"),
        F.count_distinct("stock").alias("tickers"),
        F.min("Formatted_Date").alias("first_date"),
        F.max("Formatted_Date").alias("last_date"),
    )


def headline_terms(processed: DataFrame, min_letters: int = 3) -> DataFrame:
    """Rows per (ticker, term) whose title contains the term."""
    words = F.regexp_extract_all(F.col("title"), F.lit(r"(\p{L}+)"), 1)
    kept = F.filter(words, lambda w: F.char_length(w) >= min_letters)
    terms = F.array_distinct(F.transform(kept, lambda w: F.lower(w)))
    exploded = processed.select("stock", F.explode(terms).alias("term"))
    return exploded.groupBy("stock", "term").agg(F.count(F.lit(1)).alias("rows"))


def title_anomalies(raw: DataFrame, long_title: int = LONG_TITLE) -> DataFrame:
    """Landed titles that will be blank, multi-line, oddly padded or long."""
    t = text.trim_spaces(F.col("title"))
    flagged = raw.where(text.has_title(F.col("title"))).select(
        "run_id", "hit_rank", "stock", "extract_date",
        (t == "").alias("blank"),
        t.rlike("[\\n\\r]").alias("line_break"),
        t.rlike("[\\t\\u00A0]").alias("odd_space"),
        (F.char_length(t) > long_title).alias("too_long"),
        F.char_length(t).alias("length"),
    ).where(F.col("blank") | F.col("line_break") | F.col("odd_space") | F.col("too_long"))
    return flagged.dropDuplicates(["run_id", "hit_rank"])


def clean_step_counts(raw: DataFrame, log: DataFrame, watch: DataFrame) -> DataFrame:
    """Per extract day: combined input rows, title drops, output and repeats."""
    combined = runs.combined_input(raw, log, watch)
    inputs = combined.groupBy("extract_date").agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(~text.has_title(F.col("title"))).alias("dropped_title"),
    )
    processed = clean.transform_news(combined, F.col("extract_date"))
    outputs = processed.groupBy(F.col("process_date").alias("extract_date")).agg(
        F.count(F.lit(1)).alias("rows_out"),
        F.count_if(F.col("Formatted_Date").isNull()).alias("undated_out"),
    )
    joined = inputs.join(outputs, "extract_date", "left").select(
        "extract_date", "rows_in", "dropped_title",
        F.coalesce("rows_out", F.lit(0)).cast("bigint").alias("rows_out"),
        F.coalesce("undated_out", F.lit(0)).cast("bigint").alias("undated_out"),
    )
    return joined.select(
        "extract_date", "rows_in", "dropped_title", "rows_out",
        (F.col("rows_in") - F.col("dropped_title") - F.col("rows_out")).alias("duplicates_removed"),
        "undated_out",
    )


def outlet_quality_profile(processed: DataFrame) -> DataFrame:
    """Per outlet: rows, tickers, and the shares of https links, undated rows
    and blank titles, to find the outlets that degrade the data."""
    rows = F.count(F.lit(1))
    return processed.where(F.col("media") != "").groupBy("media").agg(
        rows.alias("rows"),
        F.count_distinct("stock").alias("tickers"),
        (F.count_if(F.col("link").startswith("https://")) / rows).alias("https_share"),
        (F.count_if(F.col("Formatted_Date").isNull()) / rows).alias("undated_share"),
        (F.count_if(F.col("title") == "") / rows).alias("blank_title_share"),
    )


def snapshot_drift(stored: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Per process day: stored rows against rows recomputed from the landings.

    ``only_stored`` and ``only_recomputed`` are multiset differences (repeats
    count), so a day whose snapshot is stale, partial or duplicated shows up
    even when its row count happens to match. Both sides are tagged and
    counted per distinct row in one aggregation (NULLs compare equal), which
    takes a single shuffle.
    """
    cols = stored.columns
    both = stored.select(*cols, F.lit(1).alias("s"), F.lit(0).alias("r")).unionByName(
        recomputed.select(*cols, F.lit(0).alias("s"), F.lit(1).alias("r"))
    )
    per_row = both.groupBy(*cols).agg(F.sum("s").alias("s"), F.sum("r").alias("r"))
    return per_row.groupBy("process_date").agg(
        F.sum("s").cast("bigint").alias("stored_rows"),
        F.sum("r").cast("bigint").alias("recomputed_rows"),
        F.sum(F.greatest(F.col("s") - F.col("r"), F.lit(0))).cast("bigint").alias("only_stored"),
        F.sum(F.greatest(F.col("r") - F.col("s"), F.lit(0))).cast("bigint").alias("only_recomputed"),
    )
