"""Tests for chat deduplication and formatting. All chat turns are synthetic."""

import random
from collections import defaultdict

import pytest

from adlog.llm.__main__ import main
from adlog.llm.chats import ChatTemplate, format_chats
from adlog.llm.frames import Stages
from tests.llm.corpora import with_conflicting_columns

TURNS_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"


def brute_force_maximal_conversations(rows) -> dict[int, tuple[int, str]]:
    """Return the copy count and text of each distinct conversation that is not a prefix of a longer one."""
    conversations = defaultdict(list)
    for conv_id, _, role, text in sorted(set(map(tuple, rows))):
        conversations[conv_id].append((role, text))
    expected = {}
    for conv_id, turns in conversations.items():
        prefix_matches = [
            other_id
            for other_id in conversations
            if conversations[other_id][: len(turns)] == turns
        ]
        if conv_id == prefix_matches[0] and all(
            conversations[other_id] == turns for other_id in prefix_matches
        ):
            expected[conv_id] = len(prefix_matches), "".join(
                f"<|im_start|>{r}\n{t}<|im_end|>\n" for r, t in turns
            )
    return expected


def reassemble_conversations(parts) -> dict[int, tuple[int, str]]:
    conversations = {}
    for row in sorted(parts):
        conversations[row.conv_id] = (
            row.n_copies,
            (conversations[row.conv_id][1] if row.part else "") + row.text,
        )
    return conversations


@pytest.mark.parametrize("turns_per_part", [1024, 3])
def test_keeps_only_maximal_conversations_regardless_of_turn_numbering(
    spark, turns_per_part
):
    rng, rows = random.Random(1), []
    for conv_id in range(150):
        turn_numbers = sorted(rng.sample(range(-4, 12), rng.randint(1, 6)))
        rows += [
            (conv_id, turn, ["user", "assistant"][i % 2], rng.choice("aab"))
            for i, turn in enumerate(turn_numbers)
        ]
    rng.shuffle(rows)
    actual = format_chats(
        spark.createDataFrame(rows, TURNS_SCHEMA), turns_per_part=turns_per_part
    ).collect()
    assert reassemble_conversations(actual) == brute_force_maximal_conversations(rows)


def test_trained_spans_cover_trained_role_messages(spark):
    rows = [
        (1, 0, "user", "héllo 👋"),
        (1, 1, "bot", "ça va"),
        (1, 2, "user", "x" * 500_000),
        (1, 3, "bot", ""),
    ]
    chat = format_chats(
        spark.createDataFrame(rows, TURNS_SCHEMA),
        ChatTemplate("[", "'s] ", "\\n", "bot"),
    ).first()
    assert chat.text.startswith("[user's] héllo 👋\\n[bot's] ça va\\n")
    assert [chat.text[start:end] for start, end in chat.trained_spans] == [
        "ça va\\n",
        "\\n",
    ]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    null_rows = [
        (1, 0, None, None),
        (1, None, "user", "lost"),
        (None, 0, "user", "lost"),
    ]
    valid_rows = [
        (2, 0, "user", "b"),
        (2, 0, "user", "b"),
        (2, 1, "user", "a"),
        (3, 5, "use", "rb"),
        (4, 9, "user", "b"),
    ]
    turns = with_conflicting_columns(
        spark.createDataFrame(null_rows + valid_rows, TURNS_SCHEMA),
        "t",
        "block",
        "part",
        "hash_a",
    )
    assert reassemble_conversations(
        format_chats(turns).collect()
    ) == brute_force_maximal_conversations([(1, 0, "unknown", ""), *valid_rows])
    assert format_chats(turns.limit(0)).collect() == []


def test_part_size_is_bounded_with_duplicate_turn_numbers(spark):
    turns = spark.createDataFrame(
        [(1, i % 2, "user", f"{i % 2}-{i}") for i in range(600)], TURNS_SCHEMA
    )
    (full_chat,), parts = (
        format_chats(turns).collect(),
        format_chats(turns, turns_per_part=30).collect(),
    )
    assert full_chat.n_turns == 600 and full_chat.text.rindex(
        "\n0-"
    ) < full_chat.text.index("\n1-")
    assert (
        reassemble_conversations(parts) == reassemble_conversations([full_chat])
        and max(part.n_turns for part in parts) < 60
    )


def test_texts_are_never_staged_in_the_shared_folder(spark, monkeypatch):
    staged_schemas, original_stage = [], Stages.stage

    def spy_on_stage(self, df, purpose):
        staged_schemas.append(df.schema.simpleString())
        return original_stage(self, df, purpose)

    monkeypatch.setattr(Stages, "stage", spy_on_stage)
    rows = [
        (length, turn, "user", f"turn {turn}")
        for length in range(1, 30)
        for turn in range(length)
    ]
    assert reassemble_conversations(
        format_chats(spark.createDataFrame(rows, TURNS_SCHEMA)).collect()
    ) == brute_force_maximal_conversations(rows)
    assert staged_schemas and not any("string" in schema for schema in staged_schemas)


def test_texts_are_shuffled_once(spark, capsys):
    format_chats(spark.createDataFrame([(1, 0, "user", "a")], TURNS_SCHEMA)).explain()
    downstream_plan, aggregate_match, _ = capsys.readouterr().out.partition(
        "collect_set"
    )
    assert (
        aggregate_match
        and "Join" in downstream_plan
        and "Exchange" not in downstream_plan
    )


def test_cli_query_matches_brute_force_on_sample_data(spark, medium, tmp_path):
    main(["maximal_chats", f"--data={medium}", f"--output={tmp_path}/chats"])
    rows = spark.read.parquet(f"{medium}/conversations.parquet").collect()
    assert reassemble_conversations(
        spark.read.parquet(f"{tmp_path}/chats").collect()
    ) == brute_force_maximal_conversations(rows)
