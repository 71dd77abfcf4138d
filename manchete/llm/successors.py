"""Each row together with the next one in key order, without a global sort in one task."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 5_000


def with_next(
    df: DataFrame, key: str, value: str, name: str, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """``df`` with ``name``: the ``value`` of the row with the next larger ``key``.

    The last row gets the first row's value. Keys have to be unique whole
    numbers. Rows are dealt into blocks of neighbouring keys; the first row of
    each block also goes to the block before, so no block needs another. The
    driver sees one bound and one first key per block.
    """
    keys = df.select(F.col(key).alias("_key"))
    total = keys.count()
    if not total:
        return df.withColumn(name, F.col(value))
    blocks = -(-total // block_rows)
    shares = [at / blocks for at in range(1, blocks)] or [1.0]
    bounds = np.unique(keys.approxQuantile("_key", shares, 0.1 / blocks))

    @F.pandas_udf("int")
    def block_of(column: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, column.to_numpy(), side="right"))

    firsts = {
        row["_block"]: row["_first"]
        for row in keys.groupBy(block_of("_key").alias("_block"))
        .agg(F.min("_key").alias("_first"))
        .collect()
    }
    order = sorted(firsts)
    heads = pd.Series({firsts[b]: order[i - 1] for i, b in enumerate(order)}, dtype="float64")

    @F.pandas_udf("array<int>")
    def blocks_of(column: pd.Series) -> pd.Series:
        own = np.searchsorted(bounds, column.to_numpy(), side="right")
        before = heads.reindex(column).to_numpy()
        return pd.Series(
            [[a] if np.isnan(b) else [a, -int(b) - 1] for a, b in zip(own, before, strict=True)]
        )

    dealt = df.withColumn("_to", F.explode(blocks_of(key))).withColumns(
        {"_block": F.expr("if(_to < 0, -_to - 1, _to)"), "_guest": F.col("_to") < 0}
    )
    order_by_key = Window.partitionBy("_block").orderBy("_guest", key)
    return (
        dealt.withColumn(name, F.lead(value).over(order_by_key))
        .where(~F.col("_guest"))
        .drop("_to", "_block", "_guest")
    )
