"""Which watched companies a headline names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from manchete.functions.text import folded

TOKEN = r"[\p{L}\p{Nd}]+|[^\p{L}\p{Nd} ]"
"""A word, or a single sign outside of words."""


def _names(watch: DataFrame) -> DataFrame:
    """Each folded ticker and company name once per ticker, with its first token."""
    kinds = F.explode(F.array(*[
        F.struct(folded(F.col(column)).alias("name"), F.lit(column == "stock").alias("is_code"))
        for column in ("stock", "company")
    ]))
    named = watch.select("stock", kinds.alias("n")).select("stock", "n.name", "n.is_code").where("name <> ''")
    return named.distinct().withColumn("token", F.regexp_extract("name", TOKEN, 0))


def _stands_in(name: Column, title: Column) -> Column:
    """Whether the name occurs in the title with no letter or digit directly around it."""
    # Folded names are in lower case, so none ends the quotation.
    border = F.lit(r"[\p{L}\p{Nd}]")
    return F.regexp_like(title, F.concat(F.lit("(?<!"), border, F.lit(r")\Q"), name, F.lit(r"\E(?!"), border, F.lit(")")))


def company_mentions(processed: DataFrame, watch: DataFrame) -> DataFrame:
    """One row per distinct title and watched ticker that it names, by code or company.

    Names are compared without accents, case or extra white space, and only as whole
    words. A title meets the names that begin with one of its words, and these are
    then looked for as a whole, so titles and names are never all paired. ``rows``
    counts the headlines with the title, ``searched_rows`` those found under the ticker.
    """
    searched = processed.where("title <> ''").groupBy("title", "stock").agg(F.count("*").alias("n"))
    titles = searched.groupBy("title").agg(
        F.sum("n").alias("rows"), F.map_from_entries(F.collect_list(F.struct("stock", "n"))).alias("by_stock")
    ).withColumn("plain", folded(F.col("title")))
    tokens = F.explode(F.array_distinct(F.regexp_extract_all("plain", F.lit(f"({TOKEN})"), 1)))
    met = titles.select("title", "plain", tokens.alias("token")).join(_names(watch), "token")
    named = met.where(_stands_in(F.col("name"), F.col("plain"))).groupBy("title", "stock").agg(
        F.bool_or("is_code").alias("by_code"), F.bool_or(~F.col("is_code")).alias("by_company")
    )
    return named.join(titles, "title").select(
        "title", "stock", "by_code", "by_company", "rows",
        F.coalesce(F.try_element_at("by_stock", F.col("stock")), F.lit(0)).cast("bigint").alias("searched_rows"),
    )
