"""Evaluate models on holdout data and on known effects injected into synthetic logs."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from adlog.models.clicks import click_prediction
from adlog.models.forecast import delivery_forecast, forecast_daily_totals
from adlog.models.lift import exposure_lift
from adlog.models.lookalikes import MIN_SCORE, lookalike_audience
from adlog.models.propensity import conversion_propensity
from adlog.models.segments import audience_segments
from tests.compare import assert_same_rows, connect_duckdb, rows_of
from tests.snapshots import conversion, make_event, read_snapshot, write_snapshot


def area_under_curve(rows: list[tuple]) -> float:
    """Compute ROC AUC for rows whose last two fields are the label and the prediction."""
    labels = np.array([row[-2] for row in rows])
    ranks = pd.Series([row[-1] for row in rows]).rank()
    positives = labels.sum()
    return (ranks[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


@pytest.mark.parametrize("snapshot", ["awkward", "medium"])
def test_click_prediction_has_exact_labels_and_matches_training_click_rate(
    spark, request, snapshot
):
    folder = request.getfixturevalue(snapshot)
    labels_sql = """
        WITH period AS (FROM standard_store WHERE event_date {} '2024-05-01')
        SELECT adv_table, event_id, event_date, EXISTS (
            FROM period c
            WHERE c.event_type_id = 2 AND lower(c.user_id) = lower(i.user_id) AND c.placement_id = i.placement_id
              AND c.entity_id = i.entity_id AND date_diff('second', i.event_date, c.event_date) BETWEEN 0 AND 600)
        FROM period i WHERE event_type_id = 1 AND user_id <> ''
    """
    train, holdout = (
        connect_duckdb(folder).execute(labels_sql.format(op)).fetchall()
        for op in ("<", ">=")
    )
    rows = rows_of(click_prediction(spark, folder))
    assert_same_rows([row[:-1] for row in rows], holdout)
    assert all(0 < row[-1] < 1 for row in rows)
    assert np.mean([row[-1] for row in rows]) == pytest.approx(
        np.mean([row[-1] for row in train]), rel=0.1
    )


@pytest.mark.parametrize(("snapshot", "least_area"), [("medium", 0.65), ("large", 0.7)])
def test_click_prediction_generalizes_to_holdout_impressions(
    spark, request, snapshot, least_area
):
    rows = rows_of(click_prediction(spark, request.getfixturevalue(snapshot)))
    assert area_under_curve(rows) >= least_area
    assert 0.5 < sum(row[-1] for row in rows) / sum(row[-2] for row in rows) < 2


@pytest.mark.parametrize(
    ("snapshot", "least_area"), [("awkward", 0), ("medium", 0.7), ("large", 0.75)]
)
def test_conversion_propensity(spark, request, snapshot, least_area):
    folder = request.getfixturevalue(snapshot)
    labels = connect_duckdb(folder).execute(
        """SELECT DISTINCT lower(user_id), advertiser_id, EXISTS (
               FROM conversion_store c WHERE lower(c.user_id) = lower(s.user_id) AND c.advertiser_id = s.advertiser_id
                 AND conversion_date::DATE BETWEEN '2024-05-18' AND '2024-05-31')
           FROM standard_store s
           WHERE event_type_id IN (1, 2) AND user_id <> '' AND event_date::DATE BETWEEN '2024-04-18' AND '2024-05-17'"""
    )
    rows = rows_of(conversion_propensity(spark, folder))
    assert_same_rows([row[:-1] for row in rows], labels.fetchall())
    assert all(0 <= row[-1] <= 1 for row in rows)
    assert area_under_curve(rows) >= least_area


@pytest.mark.parametrize(
    ("snapshot", "most_error"), [("awkward", np.inf), ("medium", 1.0), ("large", 0.8)]
)
def test_delivery_forecast_beats_trailing_mean_baseline(
    spark, request, snapshot, most_error
):
    folder = request.getfixturevalue(snapshot)
    cursor = connect_duckdb(folder).execute(
        """SELECT advertiser_id, day, count(*) FILTER (event_date::DATE = day),
                  count(*) FILTER (event_date::DATE BETWEEN '2024-04-20' AND '2024-05-17') / 28
           FROM (SELECT *, DATE '2024-05-18' + unnest(range(14))::INT AS day FROM standard_store)
           WHERE event_type_id = 1
           GROUP BY ALL HAVING min(event_date) < '2024-05-18'"""
    )
    baseline = cursor.fetchall()
    rows = rows_of(delivery_forecast(spark, folder))
    assert_same_rows([row[:-1] for row in rows], [row[:-1] for row in baseline])
    assert all(0 <= row[-1] < np.inf for row in rows)
    assert sum(abs(row[2] - row[3]) for row in rows) <= most_error * sum(
        abs(row[2] - row[3]) for row in baseline
    )


def test_forecast_is_robust_to_outages_and_spikes():
    days = np.arange(70)
    true_totals = (1000 + 5 * days) * np.array([1.0, 1.2, 1.1, 1.0, 0.9, 0.5, 0.6])[
        days % 7
    ]
    history = true_totals[:56].copy()
    history[[20, 54]] = 0
    history[50] *= 3
    assert forecast_daily_totals(history, 14) == pytest.approx(
        true_totals[56:], rel=0.03
    )
    assert not forecast_daily_totals(np.zeros(56), 14).any()


@pytest.mark.parametrize(
    ("model", "split", "key_length"),
    [
        (click_prediction, datetime(2024, 5, 1), 3),
        (conversion_propensity, datetime(2024, 5, 18), 2),
        (delivery_forecast, datetime(2024, 5, 18), 2),
    ],
)
def test_holdout_rows_do_not_leak_into_predictions(
    spark, medium, tmp_path, model, split, key_length
):
    tables = read_snapshot(medium)
    tables["standard_store"] = [
        row
        for row in tables["standard_store"]
        if row["event_date"] < split or row["event_date"].minute % 2
    ]
    tables["conversion_store"] = [
        row for row in tables["conversion_store"] if row["conversion_date"] < split
    ]
    full_scores, sampled_scores = (
        {row[:key_length]: row[-1] for row in rows_of(model(spark, folder))}
        for folder in (medium, write_snapshot(tmp_path, **tables))
    )
    assert sampled_scores and sampled_scores == pytest.approx(
        {key: full_scores[key] for key in sampled_scores}, rel=1e-9
    )


@pytest.mark.parametrize("snapshot", ["awkward", "medium", "large"])
def test_audience_segments(spark, request, snapshot):
    folder = request.getfixturevalue(snapshot)
    impression_counts = defaultdict(Counter)
    for row in read_snapshot(folder)["standard_store"]:
        if row["user_id"] and row["event_type_id"] == 1:
            impression_counts[row["user_id"].lower()][row["site_id"]] += 1
    rows = rows_of(audience_segments(spark, folder))
    assert_same_rows(
        [row[:2] for row in rows],
        [(user, sites.total()) for user, sites in impression_counts.items()],
    )

    sites = sorted(set().union(*impression_counts.values()))
    profiles = np.array(
        [
            [impression_counts[user][site] / total for site in sites]
            for user, total, _, _ in rows
        ]
    )
    segments = np.array([row[2] for row in rows])
    assert set(segments) == set(range(6))
    distances = np.array(
        [
            ((profiles - profiles[segments == k].mean(axis=0)) ** 2).sum(axis=1)
            for k in range(6)
        ]
    )
    assigned_distances = distances[segments, np.arange(len(rows))]
    assert [row[3] for row in rows] == pytest.approx(assigned_distances, abs=1e-9)
    assert (assigned_distances <= distances.min(axis=0) + 1e-12).mean() >= 0.95
    assert (
        assigned_distances.sum()
        <= 0.85 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
    )


def test_lookalikes_are_unreached_users_similar_to_converters(spark, tmp_path):
    """Half of the users visit niche sites, and only that half can convert. Only even-numbered users are reached."""
    rng, day = random.Random(2), datetime(2024, 3, 1)
    events, conversions = [], []
    for number in range(400):
        is_niche = number < 200
        is_reached = number % 2 == 0
        user = f"{'niche' if is_niche else 'other'}{number}"
        for site in [
            0,
            rng.randrange(20, 30),
            rng.choice([1, 2, 3] if is_niche else [4, 5, 6]),
        ]:
            events.append(
                make_event(f"{user}-{site}", user, day, site_id=site, advertiser_id=2)
            )
        if is_reached:
            events.append(make_event(user, user.upper(), day, site_id=99))
        if is_reached and is_niche and number % 4 == 0:
            conversions.append(conversion(user, user, day))
    events += [make_event("anonymous", "", day, advertiser_id=2)]
    conversions += [
        conversion("x", "", day),
        conversion("y", "other201", day, advertiser_id=None),
    ]
    folder = write_snapshot(
        tmp_path, standard_store=events, conversion_store=conversions
    )

    rows = lookalike_audience(spark, folder, audience_size=80).collect()

    assert sorted(row.audience_rank for row in rows) == list(range(1, 81))
    assert {row.advertiser_id for row in rows} == {1}
    assert {row.user_id for row in rows} <= {
        f"niche{number}" for number in range(1, 200, 2)
    }
    assert {row.best_trait for row in rows} <= {
        f"seen on site {site}" for site in (1, 2, 3)
    }


def test_lookalikes_use_only_score_threshold_when_size_is_unset(spark, large):
    candidates = lookalike_audience(spark, large, min_score=0).collect()
    assert max(Counter(row.advertiser_id for row in candidates).values()) > 1000
    expected = [row for row in candidates if row.score >= MIN_SCORE]
    assert 0 < len(expected) < len(candidates)
    assert_same_rows(lookalike_audience(spark, large), expected)


def test_lift_recovers_injected_effect_and_controls_for_targeting_bias(spark, tmp_path):
    """Campaign 1 adds 0.2 conversions per visit. Campaign 2 adds none, but targets heavy users, who convert more."""
    rng = random.Random(4)
    day = datetime(2024, 3, 1, 12)
    events = [make_event("anonymous", "", day)]
    conversions = [conversion("unseen", "stranger", day)]
    for number in range(8000):
        user, is_heavy_user = f"u{number}", rng.random() < 0.5
        effective = rng.random() < 0.3
        targeted = rng.random() < (0.8 if is_heavy_user else 0.1)
        campaigns = [1 if effective else 3, 2 if targeted else 3] + [3] * (
            7 if is_heavy_user else 1
        )
        events += [
            make_event(f"{user}-{n}", user, day, campaign_id=campaign)
            for n, campaign in enumerate(campaigns)
        ]
        if rng.random() < (0.4 if is_heavy_user else 0.05) + 0.2 * effective:
            conversions.append(conversion(user, user, day + timedelta(days=2)))
    folder = write_snapshot(
        tmp_path, standard_store=events, conversion_store=conversions
    )

    effective, targeted, full_reach = (
        exposure_lift(spark, folder).orderBy("campaign_id").collect()
    )

    assert (
        abs(effective.incremental_conversions - 0.2 * effective.matched_visits)
        < 2 * effective.standard_error
    )
    assert effective.incremental_conversions > 5 * effective.standard_error
    assert abs(targeted.incremental_conversions) < 2 * targeted.standard_error
    assert (full_reach.exposed_visits, full_reach.matched_visits, full_reach.lift) == (
        8000,
        0,
        None,
    )
