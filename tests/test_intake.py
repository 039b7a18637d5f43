"""Ingestion tests on real folders written without the library: no file is lost, renamed or wrongly marked corrupt.

All records and file corruption are synthetic.
"""

import os
import time
import zipfile
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from adlog.cli import main
from adlog.defaults import RUN_DATE, RUN_TIME
from adlog.feeds import STANDARD
from adlog.plans import daily
from adlog.plans.daily import run_daily
from adlog.plans.loading import load_folder
from adlog.plans.upkeep import reload_folder
from adlog.sources import archives, splits
from adlog.sources.landing import list_entries
from adlog.sources.text_files import read_folder
from adlog.storage.scratch import Scratch
from adlog.storage.warehouse import Warehouse
from adlog.streaming.ingest import follow_landing
from adlog.streaming.sinks import Progress
from tests.compare import assert_same_rows, rows_of
from tests.snapshots import make_line_rows, make_csv_text, make_zip

FILE_STEMS = [
    "_MM_Standard_1",
    ".MM_Standard_2",
    "MM_Standard_c%20d",
    "MM_Standard_c d",
    "MM_Standard 12:30 {a}",
]
DAY = date(2024, 7, 4)


def deliver_archive(landing: Path, stem: str, *records: dict) -> None:
    landing.mkdir(exist_ok=True)
    (landing / f"{stem}.zip").write_bytes(
        make_zip(
            [(f"{stem}.csv", make_csv_text(STANDARD, *records or [{"EventID": stem}]))]
        )
    )


def collect_sorted_column(table, column: str) -> list:
    return sorted(value for (value,) in table.read().select(column).collect())


def test_special_file_names_are_loaded_once_and_recorded_verbatim(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    folder = tmp_path / "in"
    folder.mkdir()
    for stem in FILE_STEMS:
        (folder / f"{stem}.csv").write_text(make_csv_text(STANDARD, {"EventID": stem}))
    for ignored_file in (
        "_SUCCESS",
        ".other_Standard.csv.crc",
        "Standard.csv._COPYING_",
    ):
        (folder / ignored_file).write_text("no data")
    for _ in range(2):
        load_folder(warehouse, STANDARD.name, folder, RUN_TIME)
    assert collect_sorted_column(warehouse.standard, "event_id") == sorted(FILE_STEMS)
    assert collect_sorted_column(warehouse.ledger, "file_name") == sorted(
        f"{stem}.csv" for stem in FILE_STEMS
    )


def test_hidden_file_lines_are_numbered_across_splits(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(splits, "SPLIT_BYTES", 10)
    text = "".join(f"{'é' * (number % 13)}\r\n" for number in range(100)) + "\nlast"
    (tmp_path / "_a%.csv").write_bytes(text.encode())
    with Scratch(spark) as scratch:
        assert_same_rows(
            read_folder(scratch, tmp_path).lines,
            [row.values() for row in make_line_rows("_a%.csv", text)],
        )


@pytest.mark.parametrize("size", [5_000, 10_000_000])
def test_storage_error_fails_task_for_any_archive_size(
    spark, tmp_path, monkeypatch, size
):
    class FailingFileSystem:
        def open_input_file(self, path):
            self.size = lambda: os.path.getsize(path)
            return self

        def read_at(self, *_):
            raise ConnectionResetError("connection reset")

        def close(self):
            pass

    (tmp_path / "Rich.zip").write_bytes(
        make_zip([("a.csv", "x" * size)], zipfile.ZIP_STORED)
    )
    assert (
        archives.verify_archives(list_entries(spark, tmp_path)).first().status == "ok"
    )
    monkeypatch.setattr(
        archives,
        "open_file_system",
        lambda uri: (FailingFileSystem(), uri.removeprefix("file:")),
    )
    with pytest.raises(PySparkException, match="StorageError"):
        archives.verify_archives(list_entries(spark, tmp_path)).collect()


def test_stream_ingests_backlog_redelivered_archive_and_new_advertiser(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(daily, "ARCHIVES_PER_LOAD", 4)
    landing = tmp_path / "landing"
    warehouse = Warehouse(spark, tmp_path / "warehouse", "streamed").create()
    for stem in FILE_STEMS:
        deliver_archive(landing, stem)
    (landing / "Standard_late.zip").touch()

    def await_two_triggers() -> None:
        initial_count = len(stream.recentProgress)
        while len(
            stream.recentProgress
        ) < initial_count + 2 and not stream.awaitTermination(0.2):
            time.sleep(0.1)

    stream = follow_landing(
        warehouse.reopened(),
        landing,
        Progress(tmp_path / "progress", "1 second"),
        lambda: RUN_DATE,
    )
    try:
        await_two_triggers()
        assert collect_sorted_column(warehouse.standard, "event_id") == sorted(
            FILE_STEMS
        )
        assert collect_sorted_column(warehouse.corrupt_archives, "file_name") == [
            "Standard_late.zip"
        ]

        (landing / "Match.zip").write_bytes(
            make_zip([("MM_CLD_Match_AdvertisersMatchFile.csv", "Id,Name\n7,New Co\n")])
        )
        await_two_triggers()
        deliver_archive(
            landing, "Standard_late", {"EventID": "late", "AdvertiserID": "7"}
        )
        await_two_triggers()
    finally:
        stream.stop()
    assert rows_of(spark.table("streamed.Std_New_Co").select("event_id")) == [("late",)]
    assert len(collect_sorted_column(warehouse.ledger, "file_name")) == 2 * (
        len(FILE_STEMS) + 2
    )


def test_reload_reproduces_rows_or_raises_on_invalid_source(spark, tmp_path):
    landing = tmp_path / "landing"
    root = tmp_path / "warehouse"
    deliver_archive(
        landing,
        "Standard_1",
        {"EventID": "a"},
        {"EventID": "b"},
        {"EventDate": "never"},
    )
    deliver_archive(landing, "Standard_test", {"EventID": "unwanted"})
    (landing / "Standard_2.zip").write_bytes(b"PK")
    (landing / "Standard").mkdir()
    (landing / "Standard" / "_Standard.csv").write_text(
        make_csv_text(STANDARD, {"EventID": "c"})
    )
    warehouse = run_daily(spark, landing, root, RUN_DATE)
    loaded_rows = rows_of(warehouse.standard.read())

    reload_folder(warehouse, landing, DAY, DAY)
    assert rows_of(warehouse.standard.read()) == loaded_rows and len(loaded_rows) == 3
    assert collect_sorted_column(warehouse.quarantine, "reason") == ["bad_time"]

    main(
        ["cleanup", f"--warehouse={root}", f"--landing={landing}", "--date=2024-07-14"]
    )
    assert rows_of(
        warehouse.to_delete.read().filter("reason = 'corrupt'").select("path")
    ) == [(f"file:{landing}/Standard_2.zip",)]

    (tmp_path / "other").mkdir()
    (tmp_path / "other" / "Standard.csv").write_text("no,such,columns\n1,2,3\n")
    (landing / "Standard_1.zip").write_bytes(b"PK")
    for folder, expected_error in [
        (tmp_path / "other", FileNotFoundError),
        (landing, ValueError),
    ]:
        with pytest.raises(expected_error):
            reload_folder(warehouse, folder, DAY, DAY)
    assert rows_of(warehouse.standard.read()) == loaded_rows
