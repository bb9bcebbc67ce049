"""Streaming deduplication that keeps the *first* occurrence of each event.

``dropDuplicates`` keeps an arbitrary row when duplicates share a micro-batch, and shuffles every row of a
hot key to one task. This module instead keeps a running count per key, which Spark partially aggregates
before the shuffle. The counts are unioned with the data rows, and a key is new if and only if its running
count equals its row count in the batch. The state store holds only keys and counts, never full rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlake.operators.keyed import (
    KEY_HASH,
    null_safe_anti_join,
    key_hash,
    with_key_flags,
)
from orderlake.operators.refine import EVENT_KEY, arrival_order_columns
from orderlake.session import materialize
from orderlake.sources.file_streams import TriggerConfig
from orderlake.sources.location import Location
from orderlake.streaming.runner import BatchHandler, start_foreach_batch


def with_running_counts(
    stream_df: DataFrame, keys_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Union ``stream_df`` with one running count row (``copies_ever``) per key in ``keys_df``, for update mode."""
    counts_df = keys_df.groupBy(*key).agg(F.count("*").alias("copies_ever"))
    return stream_df.unionByName(counts_df, allowMissingColumns=True)


def deduplicate_with_counts(batch_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the first row per key of a ``with_running_counts`` batch, with ``copies_now`` and ``copies_ever``."""
    payload_columns = [
        column for column in batch_df.columns if column not in (*key, "copies_ever")
    ]
    arrival_order = f"if(copies_ever IS NULL, struct({', '.join(arrival_order_columns(batch_df))}), NULL)"
    return (
        batch_df.groupBy(*key)
        .agg(
            F.expr(
                f"min_by(struct({', '.join(payload_columns)}), {arrival_order}) AS first_copy"
            ),
            F.expr("count_if(copies_ever IS NULL) AS copies_now"),
            F.expr("max(copies_ever) AS copies_ever"),
        )
        .select(*key, "first_copy.*", "copies_now", "copies_ever")
    )


def filter_unseen_keys(deduped_df: DataFrame) -> DataFrame:
    """Keep the deduplicated rows whose key did not appear in an earlier batch."""
    return deduped_df.filter("copies_now = copies_ever").drop(
        "copies_now", "copies_ever"
    )


def deduplicate_new_events(batch_df: DataFrame, stored_ids_df: DataFrame) -> DataFrame:
    """Return the first occurrence of each unseen event in the batch, excluding those in ``stored_ids_df``.

    Most rows are resolved by id hash without being shuffled: events that have occurred only once are kept, and
    duplicates of previously seen events are dropped. Only the remainder is shuffled and deduplicated by actual id.
    The batch is materialized first, because each additional pass would reload, update and save its state.
    """
    batch_df = materialize(batch_df)
    hash_column = key_hash(EVENT_KEY)
    key_flags_df = (
        batch_df.select(hash_column, "copies_ever", F.lit(False).alias("is_stored"))
        .unionByName(
            stored_ids_df.select(hash_column, F.lit(True).alias("is_stored")),
            allowMissingColumns=True,
        )
        .groupBy(KEY_HASH)
        .agg(
            F.expr("count_if(copies_ever IS NULL AND NOT is_stored) AS copies_now"),
            F.expr("min(copies_ever) AS fewest_ever"),
            F.expr("bool_or(is_stored OR copies_ever > 1) AS may_repeat"),
        )
        .filter("copies_now > 0")
        .selectExpr(KEY_HASH, "may_repeat", "copies_now >= fewest_ever AS may_be_new")
    )
    flagged_df = with_key_flags(batch_df, EVENT_KEY, key_flags_df)
    ambiguous_df = flagged_df.filter("may_repeat AND may_be_new").select(
        *batch_df.columns
    )
    deduped_df = null_safe_anti_join(
        filter_unseen_keys(deduplicate_with_counts(ambiguous_df, EVENT_KEY)),
        stored_ids_df,
        EVENT_KEY,
    )
    return (
        flagged_df.filter("copies_ever IS NULL AND NOT may_repeat")
        .select(*deduped_df.columns)
        .union(deduped_df)
    )


def start_counted_batches(
    stream_df: DataFrame,
    handler: BatchHandler,
    checkpoint: Location,
    trigger: TriggerConfig,
    seen_ids_df: DataFrame | None = None,
) -> StreamingQuery:
    """Pass each micro-batch to ``handler`` with running counts of its event ids and those in ``seen_ids_df``."""
    ids_df = (
        stream_df
        if seen_ids_df is None
        else stream_df.select(*EVENT_KEY).union(seen_ids_df)
    )
    with_counts_df = with_running_counts(stream_df, ids_df, EVENT_KEY)
    return start_foreach_batch(
        with_counts_df, handler, checkpoint, trigger, mode="update", large_state=True
    )


def start_deduplication(
    stream_df: DataFrame,
    handler: BatchHandler,
    checkpoint: Location,
    trigger: TriggerConfig,
    seen_ids_df: DataFrame | None = None,
) -> StreamingQuery:
    """Pass each event's first occurrence to ``handler``. State never expires, and null ids are treated as equal.

    ``seen_ids_df`` is a stream of additional ids to treat as already seen.
    """

    def deduplicate_batch(batch_df: DataFrame, batch_id: int) -> None:
        handler(
            filter_unseen_keys(deduplicate_with_counts(batch_df, EVENT_KEY)), batch_id
        )

    return start_counted_batches(
        stream_df, deduplicate_batch, checkpoint, trigger, seen_ids_df
    )
