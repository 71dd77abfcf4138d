"""Bounded samples for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """At most ``rows`` rows, those whose keys have the least hashes.

    Only hashes are sorted; the rows themselves are filtered where they lie, so
    no task and not the driver sees more of them than the sample.
    """
    draw = F.xxhash64(key)
    last = df.select(draw.alias("d")).orderBy("d").limit(rows).agg(F.max("d")).first()[0]
    return df.where(draw <= last).limit(rows) if last is not None else df.limit(0)
