"""Format logged conversations as training text, dropping snapshots that are a prefix of a longer conversation.

A chat service logs the full history with every request. Each turn is hashed by position, role and text, and a
prefix hash is the cumulative XOR of its turn hashes. A conversation whose hash matches a proper prefix of another
is a snapshot and is removed by an anti-join. The remaining conversations are rendered.

Turns are processed in parts of bounded length that exchange only counts and hashes. Both sides of the anti-join
are deduplicated first, so a prefix shared by most conversations is a single row and causes no skew. Selection uses
only digests; texts are shuffled once, for rendering, after a Bloom filter has pruned the snapshots.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    concat,
    expr,
    length,
    lit,
    struct,
    transform,
    when,
)

from adlog.llm.frames import Stages, stored
from adlog.operators.aggregates import aggregate_by
from adlog.operators.joins import join_lookup, bloom_prefilter_if_small
from adlog.storage.scratch import checkpoint

TURNS_PER_PART = 1024

# Two independent 64-bit hashes form one 128-bit hash.
HASH_COLUMNS = ["hash_a", "hash_b"]
# Use flat columns: a struct join key read back from Parquet gets cast, which forces a shuffle of the other side.
BLOCK_KEY = ["range", "number", "cut"]
PART_KEY = ["conv_id", *BLOCK_KEY]
CONVERSATION_WINDOW = f"OVER (PARTITION BY conv_id ORDER BY {', '.join(BLOCK_KEY)})"
PART_WINDOW = f"OVER (PARTITION BY {', '.join(PART_KEY)} ORDER BY place)"
DIGEST = "unhex(md5(concat(length(role), ':', role, text)))"


@dataclass(frozen=True)
class ChatTemplate:
    """The format of a turn: ``turn_start``, role, ``after_role``, text, ``turn_end``. Defaults to ChatML."""

    turn_start: str = "<|im_start|>"
    after_role: str = "\n"
    turn_end: str = "<|im_end|>\n"
    trained_role: str = "assistant"


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render conversations from ``conv_id, turn, role, text`` rows, dropping any that is a prefix of a longer one.

    Prefix matching uses the order of turn numbers, not their values. Identical conversations are deduplicated to
    the smallest id and counted in ``n_copies``. The output has one row per zero-based ``part``, covering a range of
    ``turns_per_part`` turn numbers; most conversations fit in one part. Each row has ``n_turns``, ``text`` and
    ``trained_spans``, the character offsets of the trained role's messages, including their ``turn_end``.

    Rows with a null ``conv_id`` or ``turn`` are dropped. A null role becomes "unknown" and a null text becomes
    empty. Duplicate rows count once; distinct rows with the same turn number are ordered by a hash of role and
    text. Text is never truncated. Other columns are ignored, and empty input gives empty output.
    """
    blocked_turns = _assign_blocks(turns, turns_per_part)
    with Stages(turns.sparkSession) as stages:
        digests = stages.stage(
            _collect_parts(blocked_turns, f"{DIGEST} AS digest"), "digests"
        )
        offsets = stages.stage(_part_offsets(digests), "places")
        maximal_chats = _drop_prefix_conversations(
            stages.stage(_turn_hashes(digests, offsets), "hashes")
        )
        retained = stored(
            offsets.drop("turns_before").join(maximal_chats, "conv_id"), "maximal-chats"
        )
    parts = _collect_parts(
        bloom_prefilter_if_small(blocked_turns, retained, ["conv_id"]), "role, text"
    ).join(retained.hint("merge"), PART_KEY)
    return parts.select(
        "conv_id", "part", "n_turns", "n_copies", *_render_columns(template)
    )


def _assign_blocks(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Assign turns to blocks by turn number range. Split blocks skewed by repeated numbers by number and hash."""
    valid_turns = turns.filter("conv_id IS NOT NULL AND turn IS NOT NULL").selectExpr(
        "conv_id",
        f"turn DIV {turns_per_part} AS range",
        "turn",
        "coalesce(role, 'unknown') AS role",
        "coalesce(text, '') AS text",
    )
    skewed_blocks = aggregate_by(
        valid_turns, ["conv_id", "range"], f"count(*) DIV {turns_per_part} AS cuts"
    ).filter("cuts > 1")
    annotated_turns = join_lookup(
        valid_turns, checkpoint(skewed_blocks), ["conv_id", "range"], "left"
    ).selectExpr("*", "shiftrightunsigned(xxhash64(role, text), 11) AS tie")
    block_exprs = [
        "range",
        "if(cuts > 1, turn, 0) AS number",
        f"coalesce(floor(tie / {1 << 53} * cuts), 0) AS cut",
    ]
    return annotated_turns.selectExpr(
        "conv_id", *block_exprs, "turn", "tie", "role", "text"
    )


def _collect_parts(blocked_turns: DataFrame, fields: str) -> DataFrame:
    """Collect each part's distinct turns, with the given fields, into a sorted ``turns`` array."""
    return aggregate_by(
        blocked_turns,
        PART_KEY,
        f"sort_array(collect_set(struct(turn, tie, {fields}))) AS turns",
    )


def _part_offsets(parts: DataFrame) -> DataFrame:
    sizes = parts.selectExpr(*PART_KEY, "size(turns) AS n_turns")
    turns_before = f"sum(n_turns) {CONVERSATION_WINDOW} - n_turns AS turns_before"
    return sizes.selectExpr(
        "*", f"row_number() {CONVERSATION_WINDOW} - 1 AS part", turns_before
    )


def _turn_hashes(digests: DataFrame, offsets: DataFrame) -> DataFrame:
    with_offsets = digests.selectExpr(*PART_KEY, "turns.digest AS digests").join(
        offsets, PART_KEY
    )
    turns = with_offsets.selectExpr(
        *PART_KEY, "turns_before", "posexplode(digests) AS (place, digest)"
    )
    return turns.selectExpr(
        *PART_KEY,
        "place",
        *(
            f"xxhash64('{column}', turns_before + place, digest) AS {column}"
            for column in HASH_COLUMNS
        ),
    )


def _drop_prefix_conversations(hashes: DataFrame) -> DataFrame:
    """Return one ``conv_id`` for each distinct conversation that is not a proper prefix of another."""
    xor_aggs = [f"bit_xor({column}) AS {column}" for column in HASH_COLUMNS]
    part_hashes = aggregate_by(hashes, PART_KEY, *xor_aggs)
    part_prefixes = part_hashes.selectExpr(
        *PART_KEY,
        *(
            f"{_before(column, CONVERSATION_WINDOW)} AS carried_{column}"
            for column in HASH_COLUMNS
        ),
    )
    prefix_exprs = [
        f"carried_{column} ^ {_before(column, PART_WINDOW)} AS {column}"
        for column in HASH_COLUMNS
    ]
    proper_prefixes = (
        hashes.join(part_prefixes, PART_KEY).selectExpr(*prefix_exprs).distinct()
    )

    conversation_hashes = aggregate_by(part_hashes, ["conv_id"], *xor_aggs)
    deduplicated = aggregate_by(
        conversation_hashes,
        HASH_COLUMNS,
        "min(conv_id) AS conv_id",
        "count(*) AS n_copies",
    )
    return deduplicated.join(proper_prefixes, HASH_COLUMNS, "left_anti").drop(
        *HASH_COLUMNS
    )


def _before(column: str, window: str) -> str:
    """Return the cumulative XOR of ``column`` over the window, excluding the current row."""
    return f"(bit_xor({column}) {window} ^ {column})"


def _render_columns(template: ChatTemplate) -> list[Column]:
    def render_header(turn: Column) -> Column:
        return concat(lit(template.turn_start), turn["role"], lit(template.after_role))

    def render_body(turn: Column) -> Column:
        return concat(turn["text"], lit(template.turn_end))

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["end"] + length(render_header(turn))
        end = start + length(render_body(turn))
        extended_spans = array_append(
            acc["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(turn["role"] == template.trained_role, extended_spans).otherwise(
            acc["spans"]
        )
        return struct(end.alias("end"), spans.alias("spans"))

    initial_acc = expr(
        "struct(0L AS end, CAST(array() AS ARRAY<STRUCT<start: BIGINT, end: BIGINT>>) AS spans)"
    )
    return [
        array_join(
            transform(
                "turns", lambda turn: concat(render_header(turn), render_body(turn))
            ),
            "",
        ).alias("text"),
        aggregate("turns", initial_acc, accumulate_spans)["spans"].alias(
            "trained_spans"
        ),
    ]
