"""Tests for load guarantees: idempotency, batching and recovery from interruption."""

from datetime import datetime

from adlog.dataset import Dataset
from adlog.defaults import RUN_TIME
from adlog.feeds import CONVERSION, FEED_NAMES, MATCH, STANDARD
from adlog.plans import loading
from adlog.plans.loading import (
    load_and_record,
    load_files,
    load_folder,
    refresh_current_lookups,
)
from adlog.sources.landing import land_lines
from adlog.sources.text_files import LINES_SCHEMA, TextFiles, read_folder
from adlog.storage.scratch import Scratch
from adlog.storage.warehouse import Warehouse
from adlog.trials.loads import standard_load, count_table_rows
from tests.compare import (
    assert_same_rows,
    connect_duckdb,
    query_expected_rows,
    get_file_mtimes,
    get_physical_plan,
    rows_of,
)
from tests.snapshots import make_line_rows, make_csv_text


def write_files(folder, files: dict[str, str]):
    folder.mkdir(exist_ok=True)
    for name, text in files.items():
        (folder / name).write_bytes(text.encode())
    return folder


def test_retry_of_load_interrupted_before_ledger_write_is_idempotent(
    spark, awkward, tmp_path
):
    files = {feed: Dataset(spark, awkward).files(feed) for feed in FEED_NAMES}
    with Scratch(spark) as scratch:
        load_files(Warehouse(spark, tmp_path).create(), files, scratch)
    initial_counts = dict(rows_of(count_table_rows(Warehouse(spark, tmp_path))))
    assert "ledger" not in initial_counts and initial_counts["quarantine"] > 0

    load_and_record(Warehouse(spark, tmp_path), files, RUN_TIME)
    retry_counts = dict(rows_of(count_table_rows(Warehouse(spark, tmp_path))))
    assert retry_counts.pop("ledger") > 0 and retry_counts == initial_counts

    mtimes_before = get_file_mtimes(tmp_path)
    load_and_record(Warehouse(spark, tmp_path), files, datetime(2024, 7, 15))
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_batched_backlog_load_matches_single_load(spark, awkward, tmp_path):
    dataset = Dataset(spark, awkward)
    warehouse = dataset.trial_warehouse("conversion_store", "handled_files")
    initial_version = warehouse.conversions.version
    land_lines(dataset.table("conversion_lines"), tmp_path, lines_per_part=7)

    load_folder(warehouse, CONVERSION.name, tmp_path, RUN_TIME, files_per_load=3)

    database = connect_duckdb(awkward)
    assert len(warehouse.conversions.manifest.batches) > 1
    added_df = warehouse.conversions.added_since(initial_version).select(
        CONVERSION.columns
    )
    assert_same_rows(added_df, query_expected_rows(database, "conversion_load"))
    reconciliation = [
        row
        for row in query_expected_rows(database, "load_reconciliation")
        if row[0] == CONVERSION.name
    ]
    assert_same_rows(
        warehouse.ledger.added_since(1), [(row[1], RUN_TIME) for row in reconciliation]
    )
    assert warehouse.quarantine.read().count() == sum(row[3] for row in reconciliation)


def test_days_exceeding_bloom_filter_capacity_use_full_duplicate_check(
    spark, awkward, monkeypatch
):
    monkeypatch.setattr(loading, "FILTER_CAPACITY", 20)
    assert_same_rows(
        standard_load(spark, awkward),
        query_expected_rows(connect_duckdb(awkward), "standard_load"),
    )


def test_lines_are_numbered_across_splits(spark, tmp_path):
    long_text = "".join(f"line {n}\rx\r\n" for n in range(2000))
    files = {"long [1].csv": long_text, "a+b.csv": "head\n\nlast", "empty.csv": ""}
    spark.conf.set("spark.sql.files.maxPartitionBytes", 1000)
    try:
        with Scratch(spark) as scratch:
            result = read_folder(scratch, write_files(tmp_path / "in box", files))
            assert_same_rows(
                result.lines,
                [
                    row.values()
                    for name in files
                    for row in make_line_rows(name, files[name])
                ],
            )
            index_rows = rows_of(result.index.select("file_name", "header", "records"))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert index_rows == [
        ("a+b.csv", "head", 2),
        ("empty.csv", None, 0),
        ("long [1].csv", "line 0\rx", 1999),
    ]


def test_load_skips_existing_keys_and_processed_file_names(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    folder = write_files(
        tmp_path / "in",
        {"1.csv": make_csv_text(CONVERSION, {"ConversionID": "c", "Revenue": "5"})},
    )
    load_folder(warehouse, CONVERSION.name, folder, RUN_TIME)

    resent_csv = make_csv_text(
        CONVERSION,
        {"ConversionID": "C ", "Revenue": "6"},
        {"ConversionID": "d", "Revenue": "7"},
    )
    write_files(
        folder,
        {
            "1.csv": make_csv_text(CONVERSION, {"ConversionID": "ignored"}),
            "0.csv": resent_csv,
        },
    )
    load_folder(warehouse, CONVERSION.name, folder, datetime(2024, 7, 15))

    assert rows_of(warehouse.conversions.read().select("conversion_id", "revenue")) == [
        ("c", 5),
        ("d", 7),
    ]
    assert rows_of(warehouse.ledger.read()) == [
        ("0.csv", datetime(2024, 7, 15)),
        ("1.csv", RUN_TIME),
    ]


def test_later_load_renames_advertiser_regardless_of_file_name(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    for number, name in [(9, "Old"), (1, "New Name")]:
        lookup_files = {
            f"MM_CLD_Match_AdvertisersMatchFile_{number}.csv": f"ID,AdvertiserName\n7x,{name}\n"
        }
        event_files = {
            f"Standard_{number}": make_csv_text(
                STANDARD, {"AdvertiserID": "7"}, {"AdvertiserID": "99"}
            )
        }
        load_folder(
            warehouse, MATCH, write_files(tmp_path / "Match", lookup_files), RUN_TIME
        )
        load_folder(
            warehouse,
            STANDARD.name,
            write_files(tmp_path / "Standard", event_files),
            RUN_TIME,
        )
        refresh_current_lookups(warehouse)

    stored_df = warehouse.standard.read().select("adv_table", "advertiser_id")
    assert rows_of(stored_df) == [
        ("Std_New_Name", 7),
        ("Std_Old", 7),
        ("Std_Unknown", 99),
    ]
    assert warehouse.lookups.tables()["Advertisers"].read().dtypes[:2] == [
        ("ID", "int"),
        ("AdvertiserName", "string"),
    ]
    current = warehouse.lookups.current
    assert rows_of(current.read().select("cells", "versions", "changed")) == [
        (["7", "New Name"], 2, True)
    ]

    rows_written = current.read_with_batch().count()
    refresh_current_lookups(warehouse)
    assert current.read_with_batch().count() == rows_written


def test_rejected_and_skipped_lookup_files_are_recorded(spark, awkward):
    dataset = Dataset(spark, awkward)
    warehouse = dataset.trial_warehouse("handled_files")
    load_and_record(warehouse, {MATCH: dataset.files(MATCH)}, RUN_TIME)

    statuses = query_expected_rows(connect_duckdb(awkward), "match_file_status")
    rejected_df = (
        warehouse.lookups.rejected.read()
        .select("file_name", "first_bad_line")
        .distinct()
    )
    assert_same_rows(
        rejected_df, [(row[0], row[4]) for row in statuses if row[1] == "rejected"]
    )
    assert_same_rows(
        warehouse.ledger.added_since(1),
        [(row[0], RUN_TIME) for row in statuses if row[1] != "handled"],
    )


def test_file_index_sorts_only_header_rows(spark):
    rows = [
        ("a", 9, "x"),
        ("a", 3, "z\r"),
        ("a", 3, "z\r"),
        ("a", None, "y"),
        (None, 1, "h"),
        ("b", None, "y"),
    ]
    index_df = TextFiles.from_lines(spark.createDataFrame(rows, LINES_SCHEMA)).index
    plan_tree = get_physical_plan(index_df).partition("\n\n")[0]
    assert plan_tree.rindex("Sort") < plan_tree.find("BroadcastHashJoin")
    assert sorted(map(tuple, index_df.collect()), key=repr) == [
        ("a", 3, "z", 3),
        ("b", None, None, 0),
        (None, 1, "h", 0),
    ]
