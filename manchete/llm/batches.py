"""Arrow helpers: add columns computed from a text column, in slices of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructField, StructType

SLICE_BYTES = 2_000_000
"""Text handled at once by one task; a longer text forms a slice of its own."""


def text_slices(
    batches: Iterable[pa.RecordBatch], column: str, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of a slice hold about ``slice_bytes`` at most."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        ends = np.cumsum(np.asarray(sizes, dtype=np.int64))
        start = 0
        while start < batch.num_rows:
            done = int(ends[start - 1]) if start else 0
            stop = int(np.searchsorted(ends, done + slice_bytes, side="right"))
            stop = max(stop, start + 1)
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one UTF-8 byte array and the offsets between them (null: empty)."""
    texts = pc.fill_null(texts, b"" if pa.types.is_binary(texts.type) else "")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    joined = np.frombuffer(data, np.uint8)[ends[0] : ends[-1]]
    return joined, ends.astype(np.int64) - int(ends[0])


def add_text_columns(
    df: DataFrame,
    text: str | tuple[str, ...],
    fields: dict[str, DataType],
    start: Callable[[], Callable[..., list[pa.Array]]],
    slice_bytes: int = SLICE_BYTES,
    drop: tuple[str, ...] = (),
) -> DataFrame:
    """``df`` with columns that Python computes from its column ``text`` (or several).

    ``start`` runs once per task and returns the function that turns a slice of
    each text column into one Arrow array per field. A column of ``df`` that has the name
    of a new field is replaced; those in ``drop`` are read but not returned.
    """
    texts = (text,) if isinstance(text, str) else text
    new = {name.lower() for name in (*fields, *drop)}
    kept = [field for field in df.schema.fields if field.name.lower() not in new]
    names = [field.name for field in kept]
    schema = StructType(kept + [StructField(name, kind) for name, kind in fields.items()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for part in text_slices(batches, texts[0], slice_bytes):
            made = work(*map(part.column, texts))
            yield pa.RecordBatch.from_arrays(
                [part.column(name) for name in names] + made, names=names + list(fields)
            )

    return df.mapInArrow(run, schema)
