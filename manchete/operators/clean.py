"""Cleaning, dating and deduplicating landed headlines.

``transform_news`` is the processing step of the daily pipeline. It is one
filter, one projection and one hash aggregate: Catalyst pushes the title
filter into the Parquet scan, fuses every text and date expression into a
single whole-stage-generated projection, and deduplicates with a partial
(map-side) aggregate before the only shuffle. The dedup key is the whole row,
so a ticker holding a third of all hits still spreads over many partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from manchete.functions import dates, text
from manchete.schemas import TEXT_COLUMNS


def filter_titles(df: DataFrame) -> DataFrame:
    """Drop rows whose title is NULL or exactly '' (before any trimming)."""
    return df.where(text.has_title(F.col("title")))


def trim_text(df: DataFrame, columns=TEXT_COLUMNS) -> DataFrame:
    """Trim U+0020 from both ends of the text columns; NULL stays NULL."""
    return df.withColumns({c: text.trim_spaces(F.col(c)) for c in columns})


def fill_null_text(df: DataFrame, columns=TEXT_COLUMNS) -> DataFrame:
    """Replace NULL by '' in the text columns."""
    return df.withColumns({c: text.empty_if_null(F.col(c)) for c in columns})


def dedup_rows(df: DataFrame) -> DataFrame:
    """One row per distinct combination of all columns (NULLs compare equal)."""
    return df.dropDuplicates()


def transform_news(df: DataFrame, run_date, keep=("stock",)) -> DataFrame:
    """Clean, date and deduplicate hits for one run date.

    ``df`` needs the six text columns; the columns named in ``keep`` that it
    has (by default ``stock``) pass through unchanged. ``run_date`` is a date,
    ISO text or a DATE column, so many extract days can be processed in one
    job, each against its own day.

    Output columns: title, link, img, media, reporter, [kept columns],
    Formatted_Date, process_date.
    """
    run = dates.as_date_column(run_date)
    kept = [c for c in keep if c in df.columns]
    cleaned = {c: text.empty_if_null(text.trim_spaces(F.col(c))) for c in TEXT_COLUMNS}
    out = filter_titles(df).select(
        *[cleaned[c].alias(c) for c in ["title", "link", "img", "media", "reporter"]],
        *[F.col(c) for c in kept],
        dates.resolve_date(cleaned["date"], run).alias("Formatted_Date"),
        run.alias("process_date"),
    )
    return out.dropDuplicates()
