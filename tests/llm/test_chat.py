"""Tests for conversation formatting and deduplication, using synthetic chat turns."""

import random
from collections import defaultdict

from orderlake.llm import queries
from orderlake.llm.chat import format_conversations
from tests.comparison import assert_rows_equal
from tests.llm.corpora import read_rows, uses_python_udf, add_conflicting_columns

SCHEMA = "conv_id long, turn long, role string, text string"


def render_conversation(turns) -> str:
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def brute_force_deduplicate(rows: list[tuple]) -> list[tuple]:
    turns_by_id = defaultdict(tuple)
    ids_by_turns = defaultdict(list)
    for conv_id, _, role, text in sorted(set(rows)):
        turns_by_id[conv_id] += ((role, text),)
    for conv_id, turns in turns_by_id.items():
        ids_by_turns[turns].append(conv_id)
    prefixes = {
        turns[:length] for turns in ids_by_turns for length in range(len(turns))
    }
    return [
        (
            min(ids_by_turns[turns]),
            0,
            len(turns),
            len(ids_by_turns[turns]),
            render_conversation(turns),
        )
        for turns in ids_by_turns.keys() - prefixes
    ]


def test_removes_duplicate_and_prefix_conversations(spark):
    rng = random.Random(3)
    rows = [
        (
            conv_id,
            conv_id % 3 + 2 * turn,
            rng.choice(["user"] * 5 + ["assistant"]),
            rng.choice(["yes", "no"]),
        )
        for conv_id in range(300)
        for turn in range(rng.randint(1, 6))
    ]
    rows += rows[::7]
    result = format_conversations(
        add_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    )
    assert 20 < len(brute_force_deduplicate(rows)) < 200
    assert_rows_equal(result.drop("trained_spans"), brute_force_deduplicate(rows))


def test_query_matches_brute_force_without_python_udfs(spark, data_dir):
    result = queries.maximal_conversations(spark, data_dir)
    assert not uses_python_udf(result)
    expected = brute_force_deduplicate(
        read_rows(data_dir, "conversations", "conv_id", "turn", "role", "text")
    )
    assert_rows_equal(result.drop("trained_spans"), expected)


def test_handles_nulls_tied_turns_and_unicode_spans(spark):
    long_text = "🙂 " * 200_000
    rows = [
        (1, None, "user", "last"),
        (1, 0, None, long_text),
        (1, 1, "user", None),
        (1, 1, "assistant", "héllo"),
    ]
    (chat,) = format_conversations(
        spark.createDataFrame([*rows, (None, 0, "user", "lost")], SCHEMA)
    ).collect()
    assert chat.text == render_conversation(
        [("unknown", long_text), ("assistant", "héllo"), ("user", ""), ("user", "last")]
    )
    assert [chat.text[start:end] for start, end in chat.trained_spans] == [
        "héllo<|im_end|>\n"
    ]


def test_splits_long_conversation_and_removes_prefix_duplicate(spark):
    rows = [
        (conv_id, turn, "user", f"turn {turn}")
        for conv_id, n_turns in ((1, 449), (2, 450))
        for turn in range(n_turns)
    ]
    parts = sorted(
        format_conversations(
            spark.createDataFrame(rows, SCHEMA), part_turns=100
        ).collect()
    )
    assert [(part.conv_id, part.part, part.n_turns) for part in parts] == [
        (2, index, 450) for index in range(5)
    ]
    assert "".join(part.text for part in parts) == render_conversation(
        ("user", f"turn {turn}") for turn in range(450)
    )


def test_deduplicates_across_short_and_long_conversations(spark):
    def make_turns(conv_id: int, topic: str, n_turns: int) -> list[tuple]:
        return [(conv_id, turn, "user", f"{topic} {turn}") for turn in range(n_turns)]

    # Duplicate rows make conversations 3 and 5 count as long, although they have few distinct turns.
    rows = (
        make_turns(1, "a", 5)
        + make_turns(2, "a", 6)
        + make_turns(3, "b", 2) * 4
        + make_turns(4, "b", 3)
        + make_turns(5, "b", 3) * 2
    )
    result = format_conversations(spark.createDataFrame(rows, SCHEMA), part_turns=5)
    assert_rows_equal(
        result.select("conv_id", "part", "n_turns", "n_copies"),
        [(2, 0, 6, 1), (2, 1, 6, 1), (4, 0, 3, 2)],
    )


def test_empty_input_returns_no_rows(spark):
    assert format_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
