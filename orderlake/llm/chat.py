"""Format chat logs as training text, dropping conversations that are a prefix of a longer one.

A chat service that logs the full history on every request stores many snapshots of each conversation, each one
turn longer than the last. Training on all of them would overrepresent the opening turns.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.frames import (
    broadcast_if_small,
    checkpoint_to_parquet,
    with_prefix_sums,
)

_HASH_COLUMNS = ("hash_a", "hash_b")
_PREFIX_HASH_TYPE = (
    "struct<n_turns: long, hash_a: decimal(38, 0), hash_b: decimal(38, 0)>"
)


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``opening + role + separator + text + closing``. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    separator: str = "\n"
    closing: str = "<|im_end|>\n"
    trained_role: str = "assistant"


def _build_turn_structs(logs: DataFrame) -> DataFrame:
    """Pack each turn into a struct that sorts in conversation order."""
    return logs.filter(F.col("conv_id").isNotNull()).select(
        "conv_id",
        F.struct(
            F.col("turn").isNull().alias("unnumbered"),
            F.coalesce("turn", F.lit(0)).alias("number"),
            F.coalesce("role", F.lit("unknown")).alias("role"),
            F.coalesce("text", F.lit("")).alias("text"),
        ).alias("turn"),
    )


def _turn_sort_key(turn: Column) -> Column:
    """Build the key that identifies and orders a turn within its conversation, using a digest of its text."""
    return F.struct(
        turn["unnumbered"].alias("unnumbered"),
        turn["number"].alias("number"),
        turn["role"].alias("role"),
        F.unhex(F.md5(turn["text"])).alias("digest"),
    )


def _window_prefix_sums(
    turn_keys: DataFrame, value_cols: Mapping[str, Column]
) -> DataFrame:
    window = (
        Window.partitionBy("conv_id")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return turn_keys.withColumns(
        {name: F.sum(value).over(window) - value for name, value in value_cols.items()}
    )


def _distributed_prefix_sums(
    turn_keys: DataFrame, value_cols: Mapping[str, Column]
) -> DataFrame:
    return with_prefix_sums(turn_keys, ["place"], value_cols, within=["conv_id"])


def _with_rolling_hashes(
    turn_keys: DataFrame,
    prefix_sum_fn: Callable[[DataFrame, Mapping[str, Column]], DataFrame],
) -> DataFrame:
    """Add each turn's ``position`` and the prefix hashes excluding (``before``) and including (``through``) it.

    The rolling hash of a prefix is the sum of its turns' position-keyed hashes, computed for two independent
    64-bit hash functions. Because it is a sum, it can be computed for a conversation that spans many tasks.
    """
    position = F.col("position")
    turn_hashes = {
        name: F.xxhash64(F.lit(name), position, "place.role", "place.digest").cast(
            "decimal(20, 0)"
        )
        for name in _HASH_COLUMNS
    }
    exclusive_hash = F.struct(position, *_HASH_COLUMNS).cast(_PREFIX_HASH_TYPE)
    inclusive_hash = F.struct(
        position + 1, *(F.col(name) + value for name, value in turn_hashes.items())
    ).cast(_PREFIX_HASH_TYPE)
    prefix_sums = prefix_sum_fn(
        prefix_sum_fn(turn_keys, {"position": F.lit(1)}), turn_hashes
    )
    return prefix_sums.select(
        "conv_id",
        "place",
        position,
        exclusive_hash.alias("before"),
        inclusive_hash.alias("through"),
    )


def _prefix_hashes(turns: DataFrame, part_turns: int) -> tuple[DataFrame, DataFrame]:
    """Return the prefix hashes of all turns, and the positions of turns beyond their conversation's first part.

    A conversation with at most ``part_turns`` rows is hashed in one task, after a single shuffle of its digests.
    Only longer ones incur the cost of range partitioning. Both paths produce the same hashes.
    """
    turn_keys = turns.select("conv_id", _turn_sort_key(F.col("turn")).alias("place"))
    long_ids = checkpoint_to_parquet(
        turns.groupBy("conv_id")
        .count()
        .filter(F.col("count") > part_turns)
        .select("conv_id")
    )
    n_long = long_ids.count()
    long_ids = broadcast_if_small(long_ids, n_long)
    short_hashes = _with_rolling_hashes(
        turn_keys.join(long_ids, "conv_id", "anti").repartition("conv_id").distinct(),
        _window_prefix_sums,
    )
    long_keys = turn_keys.join(long_ids, "conv_id", "semi").distinct()
    long_hashes = checkpoint_to_parquet(
        _with_rolling_hashes(long_keys, _distributed_prefix_sums)
        if n_long
        else short_hashes.limit(0)
    )
    return short_hashes.union(long_hashes), long_hashes.filter(
        F.col("position") >= part_turns
    ).select("conv_id", "place", "position")


def _filter_maximal_conversations(hashes: DataFrame) -> DataFrame:
    """Deduplicate conversations by hash and drop those that are a proper prefix of another."""
    prefixes = (
        hashes.filter(F.col("position") > 0)
        .select(F.col("before").alias("whole"))
        .distinct()
    )
    return (
        hashes.groupBy("conv_id")
        .agg(F.max("through").alias("whole"))
        .groupBy("whole")
        .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies"))
        .join(prefixes, "whole", "left_anti")
        .select("conv_id", "whole.n_turns", "n_copies")
    )


def _render_turns(turns: Column, template: ChatTemplate) -> list[Column]:
    def render_header(turn: Column) -> Column:
        return F.concat(
            F.lit(template.opening), turn["role"], F.lit(template.separator)
        )

    def render_body(turn: Column) -> Column:
        return F.concat(turn["text"], F.lit(template.closing))

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["end"] + F.length(render_header(turn))
        end = start + F.length(render_body(turn))
        extended_spans = F.array_append(
            acc["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(turn["role"] == template.trained_role, extended_spans).otherwise(
            acc["spans"]
        )
        return F.struct(end.alias("end"), spans.alias("spans"))

    empty_spans = F.array().cast("array<struct<start: long, end: long>>")
    initial_state = F.struct(
        F.lit(0).cast("long").alias("end"), empty_spans.alias("spans")
    )
    return [
        F.array_join(
            F.transform(
                turns, lambda turn: F.concat(render_header(turn), render_body(turn))
            ),
            "",
        ).alias("text"),
        F.aggregate(
            turns, initial_state, accumulate_spans, lambda acc: acc["spans"]
        ).alias("trained_spans"),
    ]


def format_conversations(
    logs: DataFrame, template: ChatTemplate = ChatTemplate(), part_turns: int = 1024
) -> DataFrame:
    """Render the conversations in ``(conv_id, turn, role, text)`` that are not a prefix of a longer one.

    Returns ``conv_id, part, n_turns, n_copies, text, trained_spans``. Identical conversations are deduplicated to
    the smallest id and counted in ``n_copies``. ``trained_spans`` are the half-open character ranges of ``text``
    written by the trained role, including closing delimiters. Each conversation is one row (part 0), unless it has
    more than ``part_turns`` turns, in which case it is split into parts so that no task has to hold all of it.

    Conversations are compared by their ordered roles and texts, not by their turn numbers. Duplicate rows count
    once. Turns with a null number sort last, and ties are broken by role, then by the text's MD5. A null role becomes
    ``unknown``, a null text becomes empty, and rows with a null ``conv_id`` are dropped. Empty input returns no rows.
    """
    turns = _build_turn_structs(logs)
    hashes, overflow_positions = _prefix_hashes(turns, part_turns)
    last_part = F.floor((F.col("n_turns") - 1) / part_turns).cast("int")
    output_parts = _filter_maximal_conversations(hashes).withColumn(
        "part", F.explode(F.sequence(F.lit(0), last_part))
    )

    # Only turns beyond the first part need a position lookup, so the texts are usually shuffled just once.
    part = F.floor(F.coalesce("position", F.lit(0)) / part_turns).cast("int")
    keyed_turns = F.transform(
        F.collect_set("turn"),
        lambda turn: F.struct(_turn_sort_key(turn).alias("place"), turn.alias("turn")),
    )
    return (
        turns.withColumn("place", _turn_sort_key(F.col("turn")))
        .join(
            broadcast_if_small(overflow_positions, overflow_positions.count()),
            ["conv_id", "place"],
            "left",
        )
        .groupBy("conv_id", part.alias("part"))
        .agg(F.sort_array(keyed_turns)["turn"].alias("turns"))
        .join(output_parts, ["conv_id", "part"])
        .select(
            "conv_id",
            "part",
            "n_turns",
            "n_copies",
            *_render_turns(F.col("turns"), template)
        )
    )
