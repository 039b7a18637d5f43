"""Check that sketch estimates and samples stay within their stated error bounds of the exact results."""

import math
from datetime import datetime, timedelta

import pytest

from adlog.reports import sketches
from adlog.reports.audiences import user_panel_sample
from adlog.reports.engagement import approx_dwell_quantiles
from tests.compare import connect_duckdb, rows_of
from tests.snapshots import make_event, write_snapshot

USER_IMPRESSIONS_SQL = "(SELECT *, lower(user_id) AS person FROM standard_store WHERE event_type_id = 1 AND user_id <> '')"


@pytest.fixture(scope="module")
def crowded(tmp_path_factory) -> str:
    """Write a high-cardinality snapshot with more users and pages than any sketch can represent exactly."""
    start = datetime(2024, 1, 25)
    events = [
        make_event(
            str(n),
            f"u{n % 330_001}",
            start + timedelta(seconds=2 * n),
            advertiser_id=n % 2,
            referrer=f"rare{n}" if n % 3 else f"page{int(300 * (n * 0.618 % 1) ** 2)}",
        )
        for n in range(600_000)
    ]
    interactions = [
        {"entity_id": n % 2, "interaction_duration": str(n * n % 9973)}
        for n in range(60_000)
    ]
    interactions = [
        row | {"event_id": "", "user_id": "", "interaction_date": start}
        for row in interactions
    ]
    return write_snapshot(
        tmp_path_factory.mktemp("crowded"),
        standard_store=events,
        rich_store=interactions,
    )


@pytest.fixture(scope="module", params=["medium", "awkward", "crowded"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def exact(folder):
    database = connect_duckdb(folder)
    return lambda sql: database.execute(sql).fetchall()


def is_within_tolerance(estimate: int, true_value: int, tolerance: float) -> bool:
    return abs(estimate - true_value) <= max(tolerance, 2)


def assert_reach_estimates(result_df, expected):
    estimates = {row[:3]: row[3:] for row in rows_of(result_df)}
    assert estimates.keys() == {row[:3] for row in expected}
    for row in expected:
        assert all(
            is_within_tolerance(estimate, true_value, 0.05 * true_value)
            for estimate, true_value in zip(estimates[row[:3]], row[3:])
        )


def test_reach_rollup(spark, folder, exact):
    expected = exact(
        f"""SELECT advertiser_id, period, count(*), count(DISTINCT person)
            FROM (SELECT *, unnest([strftime(event_date, '%Y-%m'), 'all']) AS period FROM {USER_IMPRESSIONS_SQL}) GROUP BY ALL"""
    )
    assert_reach_estimates(sketches.approx_reach_rollup(spark, folder), expected)


def test_rolling_reach(spark, folder, exact):
    expected = exact(
        f"""SELECT campaign_id, day, count(*) FILTER (event_date::DATE = day),
                   count(DISTINCT person) FILTER (event_date::DATE > day - 7), count(DISTINCT person)
            FROM (SELECT DISTINCT campaign_id, event_date::DATE AS day FROM {USER_IMPRESSIONS_SQL}) JOIN {USER_IMPRESSIONS_SQL} USING (campaign_id)
            WHERE event_date::DATE BETWEEN day - 29 AND day GROUP BY ALL"""
    )
    assert_reach_estimates(sketches.approx_rolling_reach(spark, folder), expected)


def test_advertiser_overlap(spark, folder, exact):
    audiences = {
        key: set(users)
        for key, users in exact(
            f"SELECT advertiser_id, list(person) FROM {USER_IMPRESSIONS_SQL} GROUP BY 1"
        )
    }
    rows = rows_of(sketches.approx_advertiser_overlap(spark, folder))
    assert sorted(row[:2] for row in rows) == sorted(
        (a, b) for a in audiences for b in audiences if a < b
    )
    for a, b, approx_union, approx_overlap in rows:
        union_size = len(audiences[a] | audiences[b])
        assert is_within_tolerance(
            approx_union, union_size, 0.03 * union_size
        ) and is_within_tolerance(
            approx_overlap, len(audiences[a] & audiences[b]), 0.01 * union_size
        )
        assert 0 <= approx_overlap <= approx_union


def test_top_referrers(spark, folder, exact):
    counts = dict(
        exact(
            "SELECT referrer, count(*) FROM standard_store WHERE event_type_id = 1 GROUP BY 1"
        )
    )
    counts.pop("", None)
    total = sum(counts.values())
    estimates = dict(rows_of(sketches.approx_top_referrers(spark, folder)))
    assert {
        page for page, count in counts.items() if count >= 0.001 * total
    } <= estimates.keys()
    for page, estimate in estimates.items():
        assert (
            counts[page] >= 0.0005 * total
            and abs(estimate - counts[page]) <= 0.0005 * total
        )


def test_dwell_quantiles(spark, folder, exact):
    durations = dict(
        exact(
            """SELECT entity_id, list_sort(list(interaction_duration::INT)) FROM rich_store
               WHERE entity_id IS NOT NULL AND regexp_full_match(interaction_duration, '[0-9]{1,4}') GROUP BY 1"""
        )
    )
    rows = rows_of(approx_dwell_quantiles(spark, folder))
    assert {row[:2] for row in rows} == {
        (ad, len(values)) for ad, values in durations.items()
    }
    for ad, n, *estimates in rows:
        assert estimates == sorted(estimates)
        for q, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert (
                estimate
                in durations[ad][
                    max(math.floor((q - 0.005) * n) - 1, 0) : math.ceil((q + 0.005) * n)
                ]
            )


def test_panel_samples_ten_percent_of_users_with_all_their_rows(spark, folder, exact):
    population = exact(
        """SELECT lower(user_id), count(*) FILTER (feed = 1), count(*) FILTER (feed = 2), count(*) FILTER (feed = 3)
           FROM (SELECT user_id, 1 AS feed FROM standard_store UNION ALL SELECT user_id, 2 FROM conversion_store
                 UNION ALL SELECT user_id, 3 FROM rich_store) WHERE user_id <> '' GROUP BY 1"""
    )
    panel = rows_of(user_panel_sample(spark, folder))
    assert set(panel) <= set(population)
    assert abs(len(panel) - 0.1 * len(population)) <= 1.5 * math.sqrt(len(population))


def test_panel_sampling_depends_only_on_user_id(spark, medium, tmp_path):
    users = (
        connect_duckdb(medium)
        .execute("SELECT DISTINCT upper(user_id) FROM standard_store")
        .fetchall()
    )
    other_folder = write_snapshot(
        tmp_path,
        standard_store=[
            make_event(user, user, datetime(2020, 1, 1)) for (user,) in users
        ],
    )
    panels = [user_panel_sample(spark, folder) for folder in (medium, other_folder)]
    sampled_users = [
        panel.filter("standard_rows > 0").select("user_id") for panel in panels
    ]
    assert rows_of(sampled_users[0]) == rows_of(sampled_users[1])
