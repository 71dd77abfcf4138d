"""Whitening against an eigenvalue solver, on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from manchete.llm import whitening

COLUMNS = "vec_id long, v array<long>, whitened string, deviation string"


def whitened(spark, rows, components=8):
    table = spark.createDataFrame([(n, v, "mine", "mine") for n, v in enumerate(rows)], COLUMNS).repartition(3)
    table = whitening.usable_vectors(table, "v")
    fitted = whitening.fit(table, "v", components)
    return fitted, whitening.add_whitened(table, "v", fitted).orderBy("vec_id").collect(), table


@pytest.mark.parametrize("dependent", [False, True])
def test_components_are_those_of_the_covariance(spark, dependent):
    draw = np.random.default_rng(3)
    values = np.floor(draw.normal(size=(500, 6)) * [900, 500, 300, 200, 100, 50]).astype(np.int64) + 100_000
    if dependent:
        values[:, 4], values[:, 5] = values[:, 0] + values[:, 1], 7
    fitted, got, table = whitened(spark, [*values.tolist(), None, [1, 2], [None] * 6], 3)
    assert len(got) == fitted.rows == 500 and got[0].asDict().keys() == {"vec_id", "v", "whitened", "deviation"}
    centred = values - values.mean(axis=0)
    variances, axes = np.linalg.eigh(centred.T @ centred / 500)
    expected = centred @ axes[:, :-4:-1] / np.sqrt(variances[:-4:-1])
    assert np.allclose(np.abs(expected), np.abs([r.whitened for r in got]), atol=1e-7)
    assert np.allclose(fitted.variances / fitted.total, variances[:-4:-1] / variances.sum())
    assert whitening.identity_error(table, "v", fitted) < 1e-8
    exact = ((500 * values - values.sum(axis=0)) ** 2).sum(axis=1)
    assert [r.deviation for r in got] == exact.tolist()


def test_equal_vectors_and_empty_tables_have_no_components(spark):
    for rows in ([], [[3, 4]], [[3, 4], [3, 4]]):
        fitted, got, table = whitened(spark, rows)
        assert not len(fitted.variances) and all(r.whitened == [] and r.deviation == 0 for r in got)
        assert whitening.identity_error(table, "v", fitted) == 0.0
