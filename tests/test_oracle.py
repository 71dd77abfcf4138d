"""Each named report equals its DuckDB statement over the same tables."""

from __future__ import annotations

import pytest

from manchete.plans import catalog

from oracle import SQL_DIR, assert_same_rows, sql_text

NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_report_matches_sql(spark, data_root, name, folder):
    root = f"{data_root}/{folder}"
    df = getattr(catalog, name)(spark, root)
    assert_same_rows(df, root, sql_text(name))
