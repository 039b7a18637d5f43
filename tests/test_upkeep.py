"""Tests for the output and idempotency of table maintenance, aggregate refreshes and exports."""

from datetime import date
from pathlib import Path

import pytest

from adlog.catalog import get_reference_sql
from adlog.dataset import Dataset
from adlog.defaults import RUN_DATE, RUN_TIME
from adlog.feeds import STANDARD
from adlog.plans.loading import load_and_record
from adlog.plans.retention import run_cleanup
from adlog.plans.upkeep import (
    compact_days,
    merge_advertiser_tables,
    refresh_daily_counts,
    reload_days,
)
from adlog.reports.audiences import get_audience_table, retargeting_audience_export
from tests.compare import assert_same_rows, connect_duckdb, get_file_mtimes, rows_of


@pytest.fixture
def data(spark, awkward):
    return Dataset(spark, awkward)


@pytest.fixture(params=["adopted", "partitioned"])
def warehouse(request, data):
    if request.param == "adopted":
        return data.trial_warehouse("standard_store", "advertisers")
    warehouse = data.trial_warehouse("advertisers")
    warehouse.standard.append(data.standard)
    return warehouse


def stored(warehouse) -> list[tuple]:
    return rows_of(warehouse.standard.read().select(*STANDARD.stored_columns))


def test_merge_moves_complete_rows_and_is_idempotent(warehouse, awkward):
    merge_advertiser_tables(warehouse)

    expected = connect_duckdb(awkward).execute(
        f"""SELECT {", ".join(f"s.{column}" for column in STANDARD.columns)}, coalesce(new_table, adv_table)
            FROM standard_store s LEFT JOIN ({get_reference_sql("advertiser_table_merge")}) m
                ON old_table = adv_table AND m.event_id = s.event_id AND m.event_date = s.event_date
            WHERE outcome IS DISTINCT FROM 'dropped'"""
    )
    assert_same_rows(stored(warehouse), expected.fetchall())
    mtimes = get_file_mtimes(warehouse.root)
    assert merge_advertiser_tables(warehouse).count() == 0
    assert get_file_mtimes(warehouse.root) == mtimes


def test_reload_is_idempotent_and_leaves_other_days_unchanged(warehouse, data):
    days = date(2024, 5, 31), date(2024, 6, 1)
    other_mtimes = {
        p: t
        for p, t in get_file_mtimes(warehouse.root).items()
        if not any(str(d) in str(p) for d in days)
    }
    reload_days(warehouse, data.files(STANDARD.name), *days)
    first_reload_rows = stored(warehouse)
    reload_days(warehouse, data.files(STANDARD.name), *days)
    assert stored(warehouse) == first_reload_rows
    assert other_mtimes.items() <= get_file_mtimes(warehouse.root).items()


def test_compaction_preserves_rows_and_reduces_file_count(data):
    warehouse = data.trial_warehouse()
    for predicate in ("= 1", "= 2", "NOT IN (1, 2)"):
        warehouse.standard.append(data.standard.filter(f"event_type_id {predicate}"))
    rows_before = stored(warehouse)
    file_count_before = len(warehouse.standard.read().inputFiles())
    compact_days(warehouse, date(2024, 1, 1), date(2024, 12, 31))
    assert stored(warehouse) == rows_before
    assert len(warehouse.standard.read().inputFiles()) < file_count_before


def test_daily_counts_reflect_loads_and_retention(spark, warehouse, data):
    def refresh_and_check_counts():
        for _ in range(2):
            refresh_daily_counts(warehouse)
        counts = warehouse.daily_counts
        assert_same_rows(
            counts.read(), warehouse.standard.read().groupBy(*counts.key).count()
        )

    refresh_and_check_counts()
    load_and_record(warehouse, {STANDARD.name: data.files(STANDARD.name)}, RUN_TIME)
    refresh_and_check_counts()
    run_cleanup(spark, warehouse, RUN_DATE)
    refresh_and_check_counts()


def test_export_overwrites_previous_export(spark, awkward, tmp_path):
    assert (
        retargeting_audience_export(spark, awkward, tmp_path)
        .select("advertiser_id")
        .distinct()
        .count()
        > 2
    )
    new_rows = rows_of(
        retargeting_audience_export(
            spark, awkward, tmp_path, last_day=date(2999, 1, 1), days=1
        )
    )

    (export_dir,) = get_audience_table(spark, tmp_path).current_folders()
    paths = Path(export_dir.removeprefix("file:")).iterdir()
    partitions = {path.name: rows_of(spark.read.parquet(str(path))) for path in paths}
    assert new_rows and all(row[3].year == 2999 for row in new_rows)
    assert partitions == {
        f"advertiser_id={row[0]}": [r[1:] for r in new_rows if r[0] == row[0]]
        for row in new_rows
    }
