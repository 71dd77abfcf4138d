"""Mend processed headlines with what other sightings of the same article say."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def mend_publication_dates(processed: DataFrame) -> DataFrame:
    """Undated and future-dated rows take their article's date; ``mended`` marks them.

    Sightings of an article have the same link (not ``''``). Its date is the earliest
    one among sightings dated no later than their process day. A row keeps its date
    if that one is missing or later than the row's own process day. Only misdated
    rows are joined with the dates, so the bulk of the history isn't shuffled.
    """
    misdated = F.col("Formatted_Date").isNull() | (F.col("Formatted_Date") > F.col("process_date"))
    dates = processed.where(~misdated & (F.col("link") != "")).groupBy("link").agg(
        F.min("Formatted_Date").alias("article_date")
    )
    found = processed.where(misdated).join(dates, "link", "left")
    mended = F.coalesce(F.col("article_date") <= F.col("process_date"), F.lit(False))
    changed = found.withColumn("mended", mended).withColumn(
        "Formatted_Date", F.when(F.col("mended"), F.col("article_date")).otherwise(F.col("Formatted_Date"))
    )
    columns = [*processed.columns, "mended"]
    return processed.where(~misdated).withColumn("mended", F.lit(False)).select(columns).union(changed.select(columns))


def _broken() -> Column:
    return (F.col("link") != "") & ~F.col("link").contains("https://")


def link_fixes(processed: DataFrame, raw: DataFrame) -> DataFrame:
    """Each broken link of ``processed`` that one known https address fits, with that ``address``."""
    addresses = processed.select("link").union(raw.select(F.trim("link").alias("link"))).where(
        F.col("link").startswith("https://")
    ).distinct()
    fits = F.array(
        F.concat(F.lit("http"), F.substring("link", 6, 1 << 30)),
        F.regexp_extract("link", r"(?s)^https://[^/]+(/.*)$", 1),
    )
    wanted = processed.where(_broken()).select("link").distinct()
    return (
        addresses.select(F.col("link").alias("address"), F.explode(fits).alias("link"))
        .join(wanted, "link", "left_semi")
        .groupBy("link").agg(F.min("address").alias("address"), F.max("address").alias("other"))
        .where("address = other").select("link", "address")
    )


def mend_links(processed: DataFrame, raw: DataFrame, fixes: DataFrame | None = None) -> DataFrame:
    """Broken links take the one known https address that fits; ``mended`` marks them.

    A link is broken if it is not ``''`` and holds no ``https://``. An ``http://`` link fits
    the address that differs in the scheme alone, a link from ``/`` on an address
    that has it after the host. Where several addresses fit, the link stays.
    ``fixes`` may hold the :func:`link_fixes` of these tables if they are known already.
    """
    fixes = link_fixes(processed, raw) if fixes is None else fixes
    columns = [*processed.columns, "mended"]
    changed = processed.where(_broken()).join(fixes, "link", "left").withColumns({
        "mended": F.col("address").isNotNull(), "link": F.coalesce("address", "link"),
    })
    kept = processed.where(F.coalesce(~_broken(), F.lit(True))).withColumn("mended", F.lit(False))
    return kept.select(columns).union(changed.select(columns))
