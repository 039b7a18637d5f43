import re
import subprocess
import sys
from itertools import combinations

import numpy as np
import pytest
from pyspark import cloudpickle

from adlog.llm.arrays import sizes_to_offsets
from adlog.llm.near_duplicates import (
    _Matcher,
    drop_near_duplicates,
    find_near_duplicates,
)
from adlog.llm.queries import near_duplicate_groups
from adlog.llm.set_sketch import (
    NUM_REGISTERS,
    Sets,
    estimate_similarity,
    compute_sketches,
)
from tests.llm.corpora import (
    documents,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
    words,
)


def brute_force_near_duplicates(rows, shingle_size: int) -> list[tuple]:
    shingles = {}
    for doc_id, text in rows:
        tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        shingles[doc_id] = {
            tuple(tokens[i : i + shingle_size])
            for i in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        }
    components = {doc_id: doc_id for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= 80 * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            min_root, max_root = sorted([components[a], components[b]])
            components = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in components.items()
            }
    return sorted(
        (doc_id, len(shingles[doc_id]), root, root == doc_id)
        for doc_id, root in components.items()
    )


def sketches(*sets: np.ndarray) -> np.ndarray:
    return compute_sketches(
        Sets(np.concatenate(sets), sizes_to_offsets(list(map(len, sets))))
    )


def generate_random_hashes(count: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(1 << 64, size=count, dtype=np.uint64)


def test_sketches_merge_by_elementwise_maximum():
    hashes = generate_random_hashes(150_000, 1)
    first, second, union = sketches(hashes[:90_000], hashes[50_000:], hashes)
    assert (np.maximum(first, second) == union).all()


@pytest.mark.parametrize(
    ("size", "other", "common"),
    [(900, 900, 800), (1000, 800, 800), (1000, 300, 150), (50, 50, 0)],
)
def test_jaccard_estimate_is_unbiased_with_low_variance(size, other, common):
    estimates = []
    for seed in range(60):
        hashes = generate_random_hashes(size + other - common, seed)
        registers = sketches(hashes[:size], hashes[-other:])
        estimates.append(
            estimate_similarity(registers[0], size, registers[1:], np.array([other]))[0]
        )
    similarity = common / (size + other - common)
    assert np.mean(estimates) == pytest.approx(similarity, abs=0.015)
    assert (
        np.std(estimates)
        <= 1.3 * np.sqrt(similarity * (1 - similarity) / NUM_REGISTERS) + 0.002
    )


@pytest.mark.parametrize("block_shingles", [1 << 18, 4_000])
def test_groups_match_brute_force_regardless_of_block_size(spark, block_shingles):
    base_text = generate_text(120, 1)
    tokens = words(400, 2)
    passage = generate_text(60, 3)
    texts = [replace_random_words(base_text, 1 + seed % 12, seed) for seed in range(90)]
    texts += [
        replace_random_words(text, 2, 500 + seed)
        for seed, text in enumerate(texts[8::3])
    ]
    texts += [" ".join(tokens[i : i + 100]) for i in range(0, 300, 10)]
    texts += [f"{passage} {generate_text(25, 100 + seed)}" for seed in range(60)] + [
        generate_text(50, 4)
    ] * 40
    rows = list(enumerate(texts))
    actual = find_near_duplicates(
        documents(spark, rows), 2, block_shingles=block_shingles
    ).collect()
    assert sorted(actual) == brute_force_near_duplicates(rows, 2)


def test_threshold_is_inclusive_and_short_texts_form_one_shingle(spark):
    tokens = [f"w{i}" for i in range(15)]
    texts = [
        " ".join(tokens[:14]),
        " ".join(tokens[:12]),
        " ".join(tokens[3:]),
        "One\ttwo",
        "ONE two\n",
        "one",
        "É",
        "é",
        " ",
        " ",
    ]
    rows = [
        *enumerate(texts),
        (20, None),
        (21, None),
        (22, ""),
        (23, long_text := generate_text(150_000, 1)),
        (24, long_text + " more"),
    ]
    assert sorted(
        find_near_duplicates(documents(spark, rows)).collect()
    ) == brute_force_near_duplicates(rows, 5)


def test_handles_null_and_duplicate_ids_and_conflicting_columns(spark):
    first = generate_text(50, 1)
    second = generate_text(50, 2)
    rows = [
        (None, first),
        (1, first),
        (1, first),
        (2, first),
        (2, second),
        (3, second),
        (4, generate_text(50, 3)),
    ]
    input_df = with_conflicting_columns(
        documents(spark, rows), "kept", "version", "bytes", "pivot"
    )
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert sorted(str(row.doc_id) for row in deduplicated_df.collect()) == [
        "1",
        "1",
        "4",
        "None",
    ]


def test_matcher_unpickles_without_package_installed(tmp_path):
    unpickle_command = [
        sys.executable,
        "-E",
        "-c",
        "import pickle, sys; pickle.load(sys.stdin.buffer)",
    ]
    subprocess.run(
        unpickle_command,
        input=cloudpickle.dumps(_Matcher(2, 80)),
        cwd=tmp_path,
        check=True,
    )


def test_handles_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


def test_query_matches_brute_force_on_sample_data(spark, small):
    rows = (
        spark.read.parquet(f"{small}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    assert sorted(
        near_duplicate_groups(spark, small).collect()
    ) == brute_force_near_duplicates(rows, 2)
