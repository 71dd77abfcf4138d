"""Declared schemas of the lake's tables.

Reading with a declared schema (rather than trusting each file footer) keeps
types stable when a day has only NULLs in a column, and lets Spark prune
columns before it opens the files.
"""

from pyspark.sql import types as T

TEXT_COLUMNS = ["title", "date", "link", "img", "media", "reporter"]
"""The six text fields of a search hit that the lake keeps."""

WATCHLIST = T.StructType(
    [
        T.StructField("stock", T.StringType()),
        T.StructField("company", T.StringType()),
    ]
)

FETCH_LOG = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("stock", T.StringType()),
        T.StructField("extract_date", T.DateType()),
        T.StructField("started_at", T.TimestampNTZType()),
        T.StructField("finished_at", T.TimestampNTZType()),
        T.StructField("status", T.StringType()),
        T.StructField("hits_reported", T.IntegerType()),
        T.StructField("lang", T.StringType()),
        T.StructField("region", T.StringType()),
    ]
)

RAW_HITS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("hit_rank", T.IntegerType()),
        T.StructField("stock", T.StringType()),
        T.StructField("extract_date", T.DateType()),
        *[T.StructField(c, T.StringType()) for c in TEXT_COLUMNS],
        T.StructField("landed_at", T.TimestampNTZType()),
    ]
)

SEARCH_RESPONSES = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("stock", T.StringType()),
        T.StructField("extract_date", T.DateType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("lang", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("payload", T.StringType()),
    ]
)

PROCESSED = T.StructType(
    [
        T.StructField("title", T.StringType()),
        T.StructField("link", T.StringType()),
        T.StructField("img", T.StringType()),
        T.StructField("media", T.StringType()),
        T.StructField("reporter", T.StringType()),
        T.StructField("stock", T.StringType()),
        T.StructField("Formatted_Date", T.DateType()),
        T.StructField("process_date", T.DateType()),
    ]
)

PROCESSED_COLUMNS = PROCESSED.fieldNames()

COMBINED_COLUMNS = ["stock", "extract_date", "run_id", "hit_rank", *TEXT_COLUMNS]
"""Columns of a combined daily snapshot: the chosen run's hits, tagged."""

TABLES = {
    "watchlist": WATCHLIST,
    "fetch_log": FETCH_LOG,
    "raw_hits": RAW_HITS,
    "search_responses": SEARCH_RESPONSES,
    "processed_headlines": PROCESSED,
}
