"""Test the operators that handle key skew against single-machine reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import udf

from adlog.catalog import all_queries
from adlog.operators import chains, joins, sequences, sizing
from adlog.operators.components import connected_components
from adlog.operators.sequences import (
    SLICE_SECONDS,
    after,
    before,
    with_lookback_window,
    with_running_aggregates,
)
from adlog.reports.attribution import markov_attribution
from adlog.reports.households import household_components
from tests.compare import (
    assert_same_rows,
    connect_duckdb,
    query_expected_rows,
    get_physical_plan,
    rows_of,
)
from tests.snapshots import read_snapshot


@pytest.fixture(scope="module")
def sequence(spark):
    rng = random.Random(5)
    seconds = [
        rng.randrange(-6, 6) * SLICE_SECONDS + rng.choice([-1, 0, 1, 40])
        for _ in range(400)
    ]
    rows = [
        (rng.choice("aaaabcdefgh"), time, tie, rng.choice([None, 1, 2, 30]))
        for tie, time in enumerate(seconds)
    ]
    return rows, spark.createDataFrame(
        rows, "key STRING, second BIGINT, tie INT, value INT"
    )


@pytest.mark.parametrize("crowded_rows", [sequences.CROWDED_ROWS, 20, 8, 0])
def test_running_aggregates_span_time_slices(sequence, monkeypatch, crowded_rows):
    rows, df = sequence
    monkeypatch.setattr(sequences, "CROWDED_ROWS", crowded_rows)

    def get_values(row, preceding):
        window_rows = [
            other for other in rows if other != row and (other < row) == preceding
        ]
        return [value for key, _, _, value in window_rows if key == row[0] and value]

    result_df = with_running_aggregates(
        df,
        ["key"],
        ["tie"],
        total=before("sum", "value"),
        high=before("max", "value"),
        low=after("min", "value"),
    )
    expected = [
        (
            *row,
            sum(get_values(row, True)),
            max(get_values(row, True), default=None),
            min(get_values(row, False), default=None),
        )
        for row in rows
    ]
    assert_same_rows(result_df, expected)


def test_duplicate_burst_in_one_second_is_distributed_across_tasks(spark):
    skewed_df = spark.range(60_000).selectExpr(
        "'a' AS key", "if(id % 3 = 0, id * 100, 7) AS second"
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        numbered_df = with_running_aggregates(
            skewed_df, ["key"], [], earlier=before("sum", "1")
        )
        rows = numbered_df.selectExpr(
            "earlier", "second", "spark_partition_id() AS task"
        ).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert [(row.earlier, row.second) for row in sorted(rows)] == list(
        enumerate(sorted(row.second for row in rows))
    )
    assert max(Counter(row.task for row in rows).values()) < 20_000


def test_hundreds_of_equally_skewed_slices_are_all_split(spark, monkeypatch):
    monkeypatch.setattr(sequences, "CROWDED_ROWS", 20)
    skewed_df = spark.range(300 * 50).selectExpr(
        "'a' AS key", f"id DIV 50 * {SLICE_SECONDS} AS second"
    )
    part_counts_df = (
        sequences._with_time_slices(skewed_df, ["key"], ["second"])
        .groupBy("slice", "part")
        .count()
    )
    assert part_counts_df.selectExpr("max(count)", "sum(count)").first() == (
        20,
        300 * 50,
    )


@pytest.mark.parametrize("crowded_rows", [sequences.CROWDED_ROWS, 10])
def test_running_aggregates_evaluate_input_once(spark, monkeypatch, crowded_rows):
    monkeypatch.setattr(sequences, "CROWDED_ROWS", crowded_rows)
    udf_calls = spark.sparkContext.accumulator(0)
    value_col = udf(lambda _: udf_calls.add(1) or 1, "INT")("second")
    df = (
        spark.range(300)
        .selectExpr("if(id % 3 = 0, 0, id) AS key", "id AS second")
        .withColumn("value", value_col)
    )
    assert (
        max(
            row.total
            for row in with_running_aggregates(
                df, ["key"], [], total=before("sum", "value")
            ).collect()
        )
        == 99
    )
    assert udf_calls.value == 300


@pytest.mark.parametrize(
    "name",
    [
        "user_timeline",
        "last_touch_attribution",
        "multi_touch_attribution",
        "conversion_paths",
        "click_impression_match",
        "double_fired_conversions",
        "user_sessions",
    ],
)
def test_splitting_skewed_slices_preserves_results(spark, awkward, monkeypatch, name):
    monkeypatch.setattr(sequences, "CROWDED_ROWS", 10)
    assert_same_rows(
        all_queries()[name](spark, awkward),
        query_expected_rows(connect_duckdb(awkward), name),
    )


def test_lookback_window_spans_time_slices(sequence):
    rows, df = sequence
    lookback = SLICE_SECONDS // 6
    result_df = with_lookback_window(
        df.select("key", "second").distinct(), ["key"], lookback, previous="lag(second)"
    )
    adjacent_pairs = pairwise(sorted({row[:2] for row in rows}))
    expected = [
        (*b, a[1])
        for a, b in adjacent_pairs
        if a[0] == b[0] and b[1] - a[1] <= lookback
    ]
    assert_same_rows(result_df.filter(f"second - previous <= {lookback}"), expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_too_large_to_broadcast_uses_salted_join(
    spark, sequence, monkeypatch, how
):
    _, df = sequence
    lookup_df = spark.createDataFrame(
        [("a", "hot"), ("b", "cold"), ("z", "unused")], "key STRING, name STRING"
    )
    assert "BroadcastHashJoin" in get_physical_plan(
        joins.join_lookup(df, lookup_df, ["key"], how)
    )

    monkeypatch.setattr(joins, "MAX_ESTIMATED_BYTES", 0)
    monkeypatch.setattr(joins, "MAX_MEASURED_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 60)
    salted_df = joins.join_lookup(df, lookup_df, ["key"], how)
    assert "SortMergeJoin" in get_physical_plan(salted_df)
    assert_same_rows(salted_df, df.join(lookup_df, "key", how))


@pytest.mark.parametrize(
    ("words", "most_passed"), [(joins.FILTER_WORDS, 1010), (64, 3000), (1, 10_000)]
)
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, words, most_passed
):
    monkeypatch.setattr(joins, "FILTER_WORDS", words)
    candidates = joins.bloom_prefilter(
        spark.range(10_000), spark.range(0, 10_000, 10), ["string(id)"]
    ).collect()
    assert {row.id for row in candidates} >= set(range(0, 10_000, 10))
    assert len(set(candidates)) == len(candidates) <= most_passed


def test_scan_is_rebalanced_only_when_it_has_too_few_splits(spark, large, monkeypatch):
    lines_df = spark.read.parquet(f"{large}/standard_lines.parquet")
    by_task = (
        sizing.rebalance_small_scan(lines_df, "file_name", "line_no")
        .selectExpr("spark_partition_id() AS task")
        .groupBy("task")
    )
    counts = [count for _, count in by_task.count().collect()]
    assert (
        sum(counts) == lines_df.count()
        and max(counts) < 1.2 * sum(counts) / spark.sparkContext.defaultParallelism
    )

    monkeypatch.setattr(sizing, "SPLIT_BYTES", 1000)
    assert sizing.rebalance_small_scan(lines_df, "file_name", "line_no") is lines_df


def reference_components(nodes, edges) -> set[frozenset]:
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(map(frozenset, component_by_node.values()))


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(3)
    edges = list(pairwise(f"chain{n:04d}" for n in range(400))) + [
        ("hub", f"spoke{n}") for n in range(300)
    ]
    edges += [
        (f"s{rng.randrange(150)}", f"t{rng.randrange(150)}") for _ in range(120)
    ] + [("x", "y"), ("y", "x")]
    rng.shuffle(edges)

    actual = defaultdict(set)
    for node, label in connected_components(
        spark.createDataFrame(edges, "a STRING, b STRING"), 20
    ).collect():
        actual[label].add(node)
    assert set(map(frozenset, actual.values())) == reference_components(
        {node for edge in edges for node in edge}, edges
    )


@pytest.mark.parametrize(
    ("snapshot", "gateway_users"),
    [("medium", 10), ("small", 2), ("awkward", 10), ("awkward", 60)],
)
def test_household_components_match_reference(spark, request, snapshot, gateway_users):
    folder = request.getfixturevalue(snapshot)
    users_by_ip = defaultdict(set)
    for row in read_snapshot(folder)["standard_store"]:
        users_by_ip[row["ip"]] |= {row["user_id"].lower()} - {""}
    edges = [
        edge
        for ip, users in users_by_ip.items()
        if ip and len(users) <= gateway_users
        for edge in pairwise(users)
    ]
    components = reference_components(set().union(*users_by_ip.values()), edges)
    expected = [
        (user, min(component), len(component))
        for component in components
        for user in component
    ]
    assert_same_rows(household_components(spark, folder, gateway_users), expected)


def count_journey_transitions(tables: dict) -> dict[int, Counter]:
    first_conversion = {}
    touches = defaultdict(list)
    transitions = defaultdict(Counter)
    for row in sorted(
        tables["conversion_store"], key=lambda row: row["conversion_date"]
    ):
        first_conversion.setdefault(
            (row["user_id"].lower(), row["advertiser_id"]), row["conversion_date"]
        )
    for row in tables["standard_store"]:
        journey_key = (row["user_id"].lower(), row["advertiser_id"])
        time = row["event_date"]
        if (
            journey_key[0]
            and row["event_type_id"] in (1, 2)
            and time <= first_conversion.get(journey_key, time)
        ):
            touches[journey_key].append((time, row["site_id"]))
    for journey_key, steps in touches.items():
        end_state = "WON" if journey_key in first_conversion else "LOST"
        transitions[journey_key[1]].update(
            pairwise(["START", *(site for _, site in sorted(steps)), end_state])
        )
    return transitions


def reference_conversion_probability(transitions: Counter, removed_state=None) -> float:
    state_index = {
        state: index
        for index, state in enumerate(
            {"START", "WON", *(target for _, target in transitions)}
        )
    }
    matrix = np.zeros((len(state_index), len(state_index)))
    for (source, target), count in transitions.items():
        matrix[state_index[source], state_index[target]] = count * (
            source != removed_state
        )
    matrix[state_index["WON"], state_index["WON"]] = 1
    matrix /= np.maximum(matrix.sum(axis=1, keepdims=True), 1)
    return float(
        np.linalg.matrix_power(matrix, 2**20)[state_index["START"], state_index["WON"]]
    )


@pytest.mark.parametrize(
    ("snapshot", "states"),
    [("medium", 256), ("awkward", 256), ("awkward", 1), ("small", 8)],
)
def test_markov_attribution_matches_matrix_power_reference(
    spark, request, monkeypatch, snapshot, states
):
    monkeypatch.setattr(chains, "STATES_PER_TASK", states)
    folder = request.getfixturevalue(snapshot)
    expected = []
    for advertiser, transitions in count_journey_transitions(
        read_snapshot(folder)
    ).items():
        base_prob = reference_conversion_probability(transitions)
        for site in {target for _, target in transitions} - {"WON", "LOST"}:
            removal_prob = reference_conversion_probability(transitions, site)
            expected.append(
                (
                    advertiser,
                    site,
                    base_prob,
                    removal_prob,
                    1 - removal_prob / base_prob if base_prob else None,
                )
            )
    assert_same_rows(rows_of(markov_attribution(spark, folder)), expected)


TRANSITIONS_SCHEMA = "chain INT, source BIGINT, target BIGINT, chance DOUBLE"


def test_large_slowly_absorbing_chain_matches_dense_inverse(spark):
    rng = np.random.default_rng(1)
    states = [chains.START, chains.GOAL, *range(1_100)]
    matrix = np.zeros((len(states), len(states)))
    matrix[0, 2:] = 1
    for row in matrix[2:]:
        row[rng.integers(2, len(states), 4)], row[1] = 1, rng.random() / 1000
    matrix *= 0.9995 / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
    transitions = [
        (1, states[a], states[b], float(matrix[a, b]))
        for a, b in zip(*matrix.nonzero())
    ]

    visits = np.linalg.inv(np.eye(len(states)) - matrix)
    removal_probs = visits[0, 1] - visits[0] / visits.diagonal() * visits[:, 1]
    expected = [
        (1, site, float(visits[0, 1]), float(removal_probs[site + 2]))
        for site in states[2:]
    ]
    assert_same_rows(
        chains.compute_absorption_probabilities(
            spark.createDataFrame(transitions, TRANSITIONS_SCHEMA)
        ),
        expected,
    )


def test_non_absorbing_chain_raises_convergence_error(spark, monkeypatch):
    monkeypatch.setattr(chains, "MAX_LEAPS", 20)
    cyclic_df = spark.createDataFrame(
        [(1, chains.START, 1, 1.0), (1, 1, 2, 1.0), (1, 2, 1, 1.0)], TRANSITIONS_SCHEMA
    )
    with pytest.raises(PySparkException, match="not converged"):
        chains.compute_absorption_probabilities(cyclic_df).collect()
