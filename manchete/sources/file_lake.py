"""Read a lake of one Parquet file per ticker and day, as single-machine tools write it.

Files lie at ``{root}/{ticker}/{day}/{ticker}-{day}`` and hold the six text fields of a
day's hits. A column without any value is stored there with no type or another one,
so the files have no common schema. Each is decoded by itself, in Arrow, and cast.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from manchete.schemas import TEXT_COLUMNS

PLACE = r"([^/]+)/(\d{4}-\d{2}-\d{2})/[^/]+$"
"""Ticker and day in a file's path."""


def files(spark: SparkSession, root: str) -> DataFrame:
    """``stock``, ``extract_date``, ``landed_at`` (when it was written) and ``content`` of each file."""
    found = spark.read.format("binaryFile").load(f"{root.rstrip('/')}/*/*/*")
    return found.select(
        F.regexp_extract("path", PLACE, 1).alias("stock"),
        F.to_date(F.regexp_extract("path", PLACE, 2)).alias("extract_date"),
        F.col("modificationTime").cast("timestamp_ntz").alias("landed_at"),
        "content",
    )


def hits(found: DataFrame) -> DataFrame:
    """One row per row of the files, with its ``hit_rank`` in the file (from 1).

    Text stays as it is. A field that a file lacks is NULL, fields besides the six are ignored.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, content in enumerate(batch.column("content")):
                rows = pq.read_table(pa.BufferReader(content.as_buffer()))
                count = rows.num_rows
                fields = [
                    rows.column(name).cast(pa.string()) if name in rows.column_names else pa.nulls(count, pa.string())
                    for name in TEXT_COLUMNS
                ]
                place = [pa.array([batch.column(name)[at].as_py()] * count, batch.column(name).type) for name in kept]
                table = pa.table([*place, pa.array(range(1, count + 1), pa.int32()), *fields], names)
                yield from table.combine_chunks().to_batches()

    kept = ["stock", "extract_date", "landed_at"]
    names = [*kept, "hit_rank", *TEXT_COLUMNS]
    text = ", ".join(f"`{name}` string" for name in TEXT_COLUMNS)
    schema = f"stock string, extract_date date, landed_at timestamp_ntz, hit_rank int, {text}"
    return found.mapInArrow(decode, schema)
