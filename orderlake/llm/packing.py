"""Length-bucketed batching under a token budget, with bucket boundaries chosen to minimise padding."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.frames import checkpoint_to_parquet, with_prefix_sums


@dataclass(frozen=True)
class BatchConfig:
    """Settings for length-bucketed batching.

    Sequences have at most ``max_length`` tokens and are padded to one of at most ``buckets`` lengths.
    A batch holds as many sequences from one bucket as fit in ``token_budget``, including padding.
    """

    max_length: int = 4096
    buckets: int = 16
    token_budget: int = 65_536
    seed: int = 42

    def __post_init__(self):
        if not 1 <= self.max_length <= self.token_budget or self.buckets < 1:
            raise ValueError(
                "There must be a bucket, and the token budget must hold the longest sequence."
            )


def optimal_boundaries(histogram: dict[int, int], max_buckets: int) -> list[int]:
    """Return up to ``max_buckets`` padded lengths that minimise total tokens for a histogram of sequence lengths.

    Uses dynamic programming: ``min_cost[b, j]`` is the cost of the ``j`` shortest lengths in ``b`` buckets. It is the
    minimum, over all starts of the last bucket, of the preceding cost plus that bucket padded to the ``j``-th length.
    """
    lengths = sorted(histogram)
    cumulative_counts = np.cumsum([0, *(histogram[length] for length in lengths)])
    min_cost = np.full((max_buckets + 1, len(lengths) + 1), np.iinfo(np.int64).max // 2)
    min_cost[:, 0] = 0
    bucket_starts = np.zeros_like(min_cost)
    for end, length in enumerate(lengths, start=1):
        costs = (
            min_cost[:-1, :end]
            + (cumulative_counts[end] - cumulative_counts[:end]) * length
        )
        min_cost[1:, end], bucket_starts[1:, end] = costs.min(axis=1), costs.argmin(
            axis=1
        )

    boundaries, end = [], len(lengths)
    while end:
        boundaries.append(lengths[end - 1])
        end = bucket_starts[max_buckets + 1 - len(boundaries), end]
    return boundaries[::-1]


def plan_batches(lengths: DataFrame, config: BatchConfig = BatchConfig()) -> DataFrame:
    """Split ``(doc_id, n_tokens)`` rows into sequences and assign each sequence to a batch.

    Returns one row per sequence: ``doc_id``, the ``start`` and ``n_tokens`` of its span in the document, its
    ``bucket`` and ``padded_length``, and its ``batch_id`` and ``slot`` in that batch. Long documents are split, never
    truncated. Within a bucket, sequences are shuffled using the seed and all batches but the last are full.
    Batch ids are consecutive from 0, and the result is deterministic.

    Duplicate rows, including those with null ids, are each assigned independently. Rows with a null or non-positive
    length are dropped. Empty input returns no rows.
    """
    # Number duplicate rows so that each copy gets its own position in the random order.
    grouped_docs = lengths.filter(F.col("n_tokens") > 0).groupBy(
        "doc_id", F.col("n_tokens").cast("long").alias("total")
    )
    starts = F.sequence(
        F.lit(0).cast("long"), F.col("total") - 1, F.lit(config.max_length).cast("long")
    )
    sequences = (
        checkpoint_to_parquet(grouped_docs.count())
        .withColumn(
            "first_copy",
            F.explode(F.sequence(F.lit(0), F.col("count") - 1, F.lit(1024))),
        )
        .withColumn(
            "copy",
            F.explode(
                F.sequence(
                    "first_copy", F.least(F.col("first_copy") + 1024, "count") - 1
                )
            ),
        )
        .withColumn("start", F.explode(starts))
        .withColumn(
            "n_tokens",
            F.least(F.col("total") - F.col("start"), F.lit(config.max_length)).cast(
                "int"
            ),
        )
    )
    histogram = dict(sequences.groupBy("n_tokens").agg(F.count("*")).collect())
    boundaries = optimal_boundaries(histogram, config.buckets) or [config.max_length]

    rows_per_batch = [config.token_budget // boundary for boundary in boundaries]
    bucket_sizes = np.bincount(
        np.searchsorted(boundaries, list(histogram)),
        list(histogram.values()),
        len(boundaries),
    )
    n_batches = -(-bucket_sizes.astype(np.int64) // rows_per_batch)
    batch_offsets = (np.cumsum(n_batches) - n_batches).tolist()

    bucket = sum((F.col("n_tokens") > boundary).cast("int") for boundary in boundaries)
    sort_key = F.xxhash64(F.lit(config.seed), "doc_id", "total", "start", "copy")
    bucketed_df = sequences.select(
        "doc_id", "start", "n_tokens", bucket.alias("bucket"), sort_key.alias("draw")
    )
    numbered_df = with_prefix_sums(
        bucketed_df,
        ["draw", "doc_id", "start"],
        {"number": F.lit(1)},
        within=["bucket"],
    )
    batch_size = F.lit(rows_per_batch)[F.col("bucket")]
    return numbered_df.select(
        "doc_id",
        "start",
        "n_tokens",
        "bucket",
        F.lit(boundaries)[F.col("bucket")].alias("padded_length"),
        (
            F.lit(batch_offsets)[F.col("bucket")]
            + F.floor(F.col("number") / batch_size)
        ).alias("batch_id"),
        (F.col("number") % batch_size).cast("int").alias("slot"),
    )


def fill_batches(
    tokens: DataFrame, config: BatchConfig = BatchConfig(), pad_id: int = 0
) -> DataFrame:
    """Build padded batches from ``(doc_id, token_ids)``, returning ``batch_id, doc_ids, starts, lengths, input_ids``.

    ``input_ids`` is the batch's padded matrix, so no output row exceeds the token budget. Every input row is batched
    exactly once, even if it is a duplicate, shares its id with another text or has a null id. Rows without tokens
    are dropped.
    """
    # Ids may not be unique, so the join key includes a hash of the tokens. Struct fields are compared null-safely.
    join_key = F.struct(
        F.col("doc_id").alias("id"), F.xxhash64("token_ids").alias("digest")
    )
    keyed_df = checkpoint_to_parquet(
        tokens.select(
            join_key.alias("doc_id"), F.size("token_ids").alias("n_tokens"), "token_ids"
        )
    )
    max_length = F.lit(config.max_length)

    def slice_sequence(start: Column) -> Column:
        return F.struct(
            start.cast("long").alias("start"),
            F.slice("token_ids", start + 1, max_length).alias("ids"),
        )

    chunks = F.transform(
        F.sequence(F.lit(0), F.col("n_tokens") - 1, max_length), slice_sequence
    )
    sequences = (
        keyed_df.filter(F.col("n_tokens") > 0)
        .select("doc_id", F.inline(chunks))
        .dropDuplicates(["doc_id", "start"])
    )
    padded_ids = F.concat(
        "ids", F.array_repeat(F.lit(pad_id), F.col("padded_length") - F.col("n_tokens"))
    )
    batch_rows = F.sort_array(
        F.collect_list(
            F.struct("slot", "doc_id.id", "start", "n_tokens", padded_ids.alias("ids"))
        )
    )
    output_names = {
        "id": "doc_ids",
        "start": "starts",
        "n_tokens": "lengths",
        "ids": "input_ids",
    }
    return (
        plan_batches(keyed_df, config)
        .join(checkpoint_to_parquet(sequences), ["doc_id", "start"])
        .groupBy("batch_id")
        .agg(*(batch_rows[field].alias(name) for field, name in output_names.items()))
    )
