"""Import of an older lake: files of differing types, repeated imports, emptied days."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq

from manchete.plans import jobs
from manchete.sinks import lake


def test_files_of_any_types_are_imported_whole(spark, tmp_path):
    files, store = tmp_path / "files", str(tmp_path / "store")

    def write(stock, day, **columns):
        folder = files / stock / day
        folder.mkdir(parents=True, exist_ok=True)
        pq.write_table(pa.table(columns), folder / f"{stock}-{day}")

    none = {name: [None, None] for name in ("link", "img", "media", "reporter")}
    write("ABCD3", "2024-07-10", title=["a ", "a "], date=["Ontem", None], **none)
    write("ABCD3", "2024-07-11", title=[None], date=[""], link=[5], desc=["x"])
    write("OLD F.11", "2024-07-10", title=[], date=[])
    rows = [
        ("ABCD3", dt.date(2024, 7, 10), "a ", "Ontem", None), ("ABCD3", dt.date(2024, 7, 10), "a ", None, None),
        ("ABCD3", dt.date(2024, 7, 11), None, "", "5"),
    ]

    def imported():
        got = jobs.import_file_lake(spark, str(files), store).select("stock", "extract_date", "title", "date", "link")
        counts = {(r.stock, str(r.extract_date)): r.hits for r in lake.read_fetched(spark, store).collect()}
        return sorted(map(tuple, got.collect()), key=str), counts

    counts = {("ABCD3", "2024-07-10"): 2, ("ABCD3", "2024-07-11"): 1, ("OLD F.11", "2024-07-10"): 0}
    assert imported() == (sorted(rows, key=str), counts) == imported()
    write("ABCD3", "2024-07-11", title=[])
    assert imported() == (sorted(rows[:2], key=str), counts | {("ABCD3", "2024-07-11"): 0})
