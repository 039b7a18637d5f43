"""Distributed solver for multiple absorbing Markov chains with any number of states.

All results derive from a chain's fundamental matrix N = (I - Q)^-1, whose entry (i, j) is the expected number
of visits to state j from state i (Kemeny and Snell, "Finite Markov Chains"). The probability of reaching the goal
is N[start, goal], and the probability of reaching it via state s is N[start, s] / N[s, s] * N[s, goal].

N is dense, so it is never materialized. Each column solves x = Qx + e, which is iterated over the sparse transitions
until the residual is within tolerance. A chain's states are sharded across tasks, each of which holds the chain's
distinct transitions and a few columns at a time.
"""

import sys
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from adlog.operators.aggregates import aggregate_by
from adlog.session import get_parallelism
from adlog.storage.scratch import checkpoint

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# All other state ids must be greater than these two sentinels.
START = -(2**33)
GOAL = -(2**32)

STATES_PER_TASK = 256
VALUES_PER_STEP = 1 << 21

# The error is bounded by a small multiple of this tolerance times the expected path length.
MAX_RESIDUAL = 1e-13
STEPS_PER_EXTRAPOLATION = 12
MAX_LEAPS = 20_000


def compute_absorption_probabilities(moves: DataFrame) -> DataFrame:
    """Compute the probability of reaching GOAL from START, both ``overall`` and ``avoiding`` each other ``state``.

    ``moves`` holds the transitions, with columns ``chain``, ``source``, ``target`` and ``chance``. If a state's
    outgoing probabilities sum to less than 1, the remaining mass never reaches GOAL. The job fails if a chain
    does not converge.
    """
    num_partitions = get_parallelism(moves.sparkSession)
    moves = checkpoint(moves.select("chain", "source", "target", "chance"))
    shard_counts = aggregate_by(
        moves,
        ["chain"],
        f"least(ceil(count(DISTINCT target) / {STATES_PER_TASK}), {num_partitions}) AS shares",
    )
    replicated = moves.join(shard_counts, "chain").selectExpr(
        "*", "explode(sequence(0, shares - 1)) AS share"
    )
    shards = replicated.repartition(num_partitions, "chain", "share").groupBy(
        "chain", "share"
    )
    probabilities = shards.applyInPandas(
        _solve_state_shard, "chain INT, state BIGINT, overall DOUBLE, through DOUBLE"
    )
    return probabilities.selectExpr(
        "chain", "state", "overall", "greatest(overall - through, 0) AS avoiding"
    )


def _solve_state_shard(moves: pd.DataFrame) -> pd.DataFrame:
    chain_id, shard_id, num_shards = (
        int(moves[name].iloc[0]) for name in ("chain", "share", "shares")
    )
    moves = moves.sort_values(["source", "target"])
    states = np.union1d([START, GOAL], moves["target"])
    source, target, probs = (
        states.searchsorted(moves["source"]),
        states.searchsorted(moves["target"]),
        moves["chance"],
    )

    # Remove self-loops and renormalize: they do not affect hitting probabilities, but they slow convergence.
    changes_state = source != target
    self_loop_probs = np.bincount(
        source[~changes_state], probs[~changes_state], len(states)
    )
    source, target = source[changes_state], target[changes_state]
    probs = probs[changes_state].to_numpy() / (1 - self_loop_probs[source])
    unique_sources, source_offsets = np.unique(source, return_index=True)

    def apply_transitions(values: np.ndarray) -> np.ndarray:
        result = np.zeros_like(values)
        result[:, unique_sources] = np.add.reduceat(
            values[:, target] * probs, source_offsets, axis=1
        )
        return result

    (goal_probs,) = _compute_expected_visits(
        apply_transitions, np.array([1]), len(states)
    )
    state_indices = np.arange(2 + shard_id, len(states), num_shards)
    via_probs = []
    for batch in np.array_split(
        state_indices,
        max(
            1,
            min(len(state_indices), len(state_indices) * len(moves) // VALUES_PER_STEP),
        ),
    ):
        visits = _compute_expected_visits(apply_transitions, batch, len(states))
        via_probs += list(
            visits[:, 0] / visits[np.arange(len(batch)), batch] * goal_probs[batch]
        )
    return pd.DataFrame(
        {
            "chain": chain_id,
            "state": states[state_indices],
            "overall": goal_probs[0],
            "through": via_probs,
        }
    )


def _compute_expected_visits(
    step_fn: Callable[[np.ndarray], np.ndarray], targets: np.ndarray, num_states: int
) -> np.ndarray:
    """Return one row per state in ``targets``, with the expected number of visits to it from every state.

    With long paths, the updates decay slowly but at a steady rate, so the tail of that geometric series can be added
    in one step (Lyusternik's acceleration). An extrapolation is accepted only if it lowers the residual.
    """
    unit_vectors = (np.arange(num_states) == targets[:, None]).astype(float)

    def compute_residual(values: np.ndarray) -> np.ndarray:
        return np.abs(step_fn(values) + unit_vectors - values).max(
            axis=1, keepdims=True
        )

    def iterate(values: np.ndarray) -> np.ndarray:
        for _ in range(STEPS_PER_EXTRAPOLATION):
            values = step_fn(values) + unit_vectors
        return values

    values = unit_vectors
    for _ in range(MAX_LEAPS):
        if (
            compute_residual(values) <= MAX_RESIDUAL * values.max(axis=1, keepdims=True)
        ).all():
            return values
        previous = iterate(values)
        current = iterate(previous)
        prev_norm, curr_norm = (
            np.abs(delta).sum(axis=1, keepdims=True)
            for delta in (previous - values, current - previous)
        )
        tail_factor = np.divide(
            curr_norm,
            prev_norm - curr_norm,
            out=np.zeros_like(curr_norm),
            where=prev_norm > curr_norm * (1 + 1e-9),
        )
        extrapolated = current + tail_factor * (current - previous)
        values = np.where(
            compute_residual(extrapolated) < compute_residual(current),
            extrapolated,
            current,
        )
    raise ArithmeticError(
        f"a chain of {num_states} states has not converged after {2 * STEPS_PER_EXTRAPOLATION * MAX_LEAPS} steps"
    )
