"""The command line runs reports and jobs against a lake folder."""

from __future__ import annotations

from manchete.__main__ import main
from manchete.sinks import lake


def test_report_and_process_commands(spark, data_root, tmp_path):
    root = f"{data_root}/sf0.001"
    main(["report", "watchlist", "--lake", root, "--out", str(tmp_path / "wl")])
    assert spark.read.parquet(str(tmp_path / "wl")).count() == 80
    main(["process", "--lake", root, "--store", str(tmp_path / "store"), "--date", "2024-07-12"])
    days = {r.process_date.isoformat() for r in lake.read_processed(spark, str(tmp_path / "store")).collect()}
    assert days <= {"2024-07-12"}
    main(["digest", "--lake", root, "--store", str(tmp_path / "store"), "--since", "2024-07-12"])
    told = {r.process_date.isoformat() for r in lake.read_digest(spark, str(tmp_path / "store")).collect()}
    assert told == days
