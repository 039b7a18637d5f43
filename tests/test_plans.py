"""Check the physical plan properties that keep read-only queries fast on tables far larger than the test data."""

import re

import pytest

from adlog.catalog import all_queries
from adlog.operators import sequences
from tests.compare import get_physical_plan

QUERIES = all_queries()
READ_ONLY_QUERIES = [
    name
    for name, query in QUERIES.items()
    if query.__module__.split(".")[1] in ("audits", "reports")
]
PYTHON_EXECUTION_QUERIES = {
    "archive_status",
    "corrupt_archive_detect",
    "markov_attribution",
}


@pytest.mark.parametrize("name", READ_ONLY_QUERIES)
def test_plan_avoids_nested_loop_joins_global_windows_and_unexpected_python(
    spark, small, name
):
    plan = get_physical_plan(QUERIES[name](spark, small))
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )
    assert not re.search(
        r"windowspecdefinition\((\w+#\w+ (ASC|DESC)|specifiedwindowframe)", plan
    )
    assert bool(re.search("InArrow|InPandas|EvalPython", plan)) == (
        name in PYTHON_EXECUTION_QUERIES
    )


@pytest.mark.parametrize(
    ("name", "columns", "pushed"),
    [
        (
            "reach_frequency",
            {"user_id", "event_type_id", "campaign_id"},
            "EqualTo(event_type_id,1)",
        ),
        (
            "approx_top_referrers",
            {"event_type_id", "referrer"},
            "Not(EqualTo(referrer,))",
        ),
        (
            "video_completion",
            {"event_id", "user_id", "event_type_id", "video_asset_id"},
            "GreaterThanOrEqual",
        ),
    ],
)
def test_scans_use_column_pruning_and_predicate_pushdown(
    spark, small, name, columns, pushed
):
    plan = get_physical_plan(QUERIES[name](spark, small))
    (schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert set(re.findall(r"(\w+):", schema)) == columns
    assert pushed in re.search("PushedFilters: .*", plan)[0]


@pytest.mark.parametrize(
    "name",
    [
        "last_touch_attribution",
        "multi_touch_attribution",
        "conversion_paths",
        "click_impression_match",
        "double_fired_conversions",
        "frequency_cap_excess",
    ],
)
def test_windows_over_skewed_users_are_partitioned_by_time_slice(
    spark, small, monkeypatch, name
):
    monkeypatch.setattr(sequences, "HEAVY_FACTOR", 0)
    windows = re.findall(
        r"windowspecdefinition\((user_id.*?) (?:ASC|DESC)",
        get_physical_plan(QUERIES[name](spark, small)),
    )
    assert windows and all("slice#" in window for window in windows)


def test_lines_are_split_once_and_not_shuffled(spark, small):
    plan = get_physical_plan(QUERIES["conversion_project"](spark, small))
    assert len(re.findall(r"split\(if \(EndsWith\(line#", plan)) == 1
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
