"""A linear-chain conditional random field with two tags (Lafferty, McCallum and Pereira, 2001).

Scores are relative to the fully untagged sequence. A tagged word adds its hashed feature weights and a bias, and
two adjacent tagged words add a transition weight; with two tags, this can express any transition matrix. Forward
and backward messages then reduce to odds, and each step transforms the odds by a 2x2 matrix, so a long chain can be
scanned in blocks.
"""

import math
from typing import NamedTuple

import numpy as np

from adlog.llm.arrays import mix64
from adlog.llm.characters import Words

FEATURE_BITS = 22
# The features of a word are the word itself and its prefixes, which generalize to other forms of the same stem.
PREFIX_LENGTHS = (3, 4, 5, 6, 7)

MAX_SCORE = 30.0
EPOCHS = 4
LEARNING_RATE = 1.0
L2_PENALTY = 0.01


class Chain(NamedTuple):
    """Featurized words: one row of weight indices per feature type, and a mask marking each text's first word."""

    features: np.ndarray
    is_first: np.ndarray

    @classmethod
    def of(cls, words: Words) -> "Chain":
        starts, ends = words.starts, words.ends
        stops = [
            ends,
            *(np.minimum(starts + length, ends) for length in PREFIX_LENGTHS),
        ]
        salts = mix64(np.arange(len(stops), dtype=np.uint64))
        hashes = np.stack(
            [words.hasher(starts, stop) ^ salt for salt, stop in zip(salts, stops)]
        )
        is_first = np.zeros(len(starts) + 1, bool)
        is_first[words.offsets] = True
        return cls((hashes >> 64 - FEATURE_BITS).astype(np.int32), is_first[:-1])


class Tagger(NamedTuple):
    weights: np.ndarray
    bias: float
    transition: float

    def marginals(self, chain: Chain) -> tuple[np.ndarray, np.ndarray]:
        """Run forward-backward to get P(word is tagged) and P(word and its predecessor are both tagged)."""
        scores = self.weights[chain.features].sum(0, dtype=np.float64) + self.bias
        emissions = np.exp(np.clip(scores, -MAX_SCORE, MAX_SCORE))
        transitions = np.where(chain.is_first, 1.0, math.exp(self.transition))
        forward = _solve_odds(emissions, transitions)
        backward = _solve_odds(emissions[::-1], np.roll(transitions, -1)[::-1])[::-1]
        odds = forward * backward / emissions
        prev_odds = np.roll(forward, 1) * transitions
        unary_probs = odds / (1 + odds)
        return unary_probs, np.where(
            chain.is_first, 0, unary_probs * prev_odds / (1 + prev_odds)
        )


def train(batches: list[tuple[Chain, np.ndarray]]) -> Tagger:
    """Fit a tagger by maximizing the conditional likelihood of the tags with mini-batch AdaGrad."""
    n_tagged = sum(int(tags.sum()) for _, tags in batches)
    words = sum(len(tags) for _, tags in batches)
    # The last two parameters are the bias and the transition weight.
    parameters = np.zeros((1 << FEATURE_BITS) + 2, np.float32)
    parameters[-2] = math.log((n_tagged + 1) / (words - n_tagged + 100))
    squared_grad_sum = np.ones_like(parameters)
    gradient = np.zeros_like(parameters)
    for chain, tags in batches * EPOCHS:
        unary_probs, pairwise_probs = Tagger(
            parameters, *parameters[-2:].tolist()
        ).marginals(chain)
        error = (unary_probs - tags).astype(np.float32)
        indices = np.append(chain.features, [-2, -1])
        n_tagged_pairs = np.count_nonzero(tags & np.roll(tags, 1) & ~chain.is_first)
        gradient[indices] = L2_PENALTY * parameters[indices]
        np.add.at(gradient, indices[:-2], np.tile(error, len(chain.features)))
        gradient[-2:] = error.sum(), pairwise_probs.sum() - n_tagged_pairs
        # Duplicate indices are safe here: each occurrence is assigned the same value.
        squared_grad_sum[indices] += gradient[indices] ** 2
        parameters[indices] -= (
            LEARNING_RATE * gradient[indices] / np.sqrt(squared_grad_sum[indices])
        )
    return Tagger(parameters[:-2], *parameters[-2:].tolist())


def _solve_odds(emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Solve the odds recurrence with a scan vectorized across blocks.

    The recurrence is ``odds[t] = emissions[t] * (1 + transitions[t] * odds[t - 1]) / (1 + odds[t - 1])``.
    """
    count = len(emissions)
    block_size = max(1, math.isqrt(count // 16))
    n_blocks = -(-count // block_size)
    emissions, transitions = (
        np.resize(values, (n_blocks, block_size)).T.copy()
        for values in (emissions, transitions)
    )

    # Compose each block's steps: odds -> (numer[0] * odds + numer[1]) / (denom[0] * odds + denom[1]).
    numer, denom = np.eye(2)[:, :, None].repeat(n_blocks, 2)
    for emission, transition in zip(emissions, transitions):
        numer, denom = emission * (transition * numer + denom), numer + denom
        scale = 1 / (denom[0] + denom[1])
        numer *= scale
        denom *= scale

    initial_odds = [0.0]
    for a, b, c, d in zip(*numer.tolist(), *denom.tolist()):
        initial_odds.append((a * initial_odds[-1] + b) / (c * initial_odds[-1] + d))

    odds = np.empty_like(emissions)
    prev_odds = np.array(initial_odds[:-1])
    for step in range(block_size):
        odds[step] = prev_odds = (
            emissions[step] * (1 + transitions[step] * prev_odds) / (1 + prev_odds)
        )
    return odds.T.ravel()[:count]
