"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and Golay-code blocking keys."""

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.arrays import (
    sizes_to_offsets,
    flatten_lists,
    slice_by_size,
    concat_ranges,
)
from orderlake.llm.components import connected_components, spanning_links
from orderlake.llm.frames import prepare_skew_join_lookup, checkpoint_to_parquet
from orderlake.llm.golay import MAX_DISTANCE, generate_blocking_keys
from orderlake.llm.texts import apply_text_udf

HASH_SEED = 42
TILE_SIZE = 256

_SHINGLE_BATCH_SIZE = 60_000
_COMPARISON_BATCH_SIZE = 1 << 19


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    # On bytes, ``lower`` only affects A-Z and ``split`` only recognises ASCII whitespace.
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def fingerprint(shingle_words: int = 3) -> Column:
    """Return the 64-bit SimHash of ``text`` as a long: the bits set in over half of its word shingles' XXH64 hashes.

    ASCII letters are lowercased, and every occurrence of a shingle counts. A text shorter than ``shingle_words``
    words forms a single shingle. Null texts and texts without words have fingerprint zero.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            _compute_simhash(text, shingle_words)
            for text in texts.cast(pa.large_binary()).to_pylist()
        )
        return pa.array(np.frombuffer(packed, "<i8"))

    return apply_text_udf(compute_fingerprints, "long")


def _explode_blocking_keys(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        for row_idx, keys in generate_blocking_keys(fingerprints):
            yield pa.record_batch({"key": keys, "fingerprint": fingerprints[row_idx]})


def _build_candidate_tiles(blocking_keys: DataFrame, tile_size: int) -> DataFrame:
    """Build tiles: bounded ``left`` and ``right`` lists whose cross products cover all pairs that share a key.

    To avoid skew, a hot key is salted into chunks, and each pair of chunks forms a separate tile.
    """
    key_counts = prepare_skew_join_lookup(
        blocking_keys.groupBy("key")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > 1)
    )
    n_chunks = F.ceil(F.col("size") / tile_size)
    salted_key = F.struct(
        "key", F.pmod(F.xxhash64("fingerprint"), "n_chunks").alias("part")
    )
    chunks = checkpoint_to_parquet(
        blocking_keys.join(key_counts, "key")
        .select("key", n_chunks.alias("n_chunks"), "fingerprint")
        .groupBy(salted_key.alias("chunk"), "n_chunks")
        .agg(F.collect_list("fingerprint").alias("left"))
    )
    hot_chunks = chunks.filter(F.col("n_chunks") > 1)
    later_salts = F.explode(F.sequence(F.col("chunk.part") + 1, F.col("n_chunks") - 1))
    cross_chunk_tiles = (
        hot_chunks.filter(F.col("chunk.part") + 1 < F.col("n_chunks"))
        .select("chunk.key", later_salts.alias("part"), "left")
        .select(F.struct("key", "part").alias("chunk"), "left")
        .join(
            hot_chunks.select("chunk", F.col("left").alias("right")).hint(
                "shuffle_hash"
            ),
            "chunk",
        )
    )
    return chunks.select("left", F.col("left").alias("right")).union(
        cross_chunk_tiles.select("left", "right")
    )


def _verify_candidates(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Filter each tile's pairs by Hamming distance, emitting only the edges needed to preserve connectivity."""
    for batch in batches:
        n_left, n_right = (
            pc.list_value_length(batch[side]).to_numpy().astype(np.int64)
            for side in ("left", "right")
        )
        for tile_slice in slice_by_size(n_left * n_right, _COMPARISON_BATCH_SIZE):
            pair_counts = np.repeat(n_right[tile_slice], n_left[tile_slice])
            left = np.repeat(flatten_lists(batch["left"][tile_slice]), pair_counts)
            right_starts = np.repeat(
                sizes_to_offsets(n_right[tile_slice])[:-1], n_left[tile_slice]
            )
            right = flatten_lists(batch["right"][tile_slice])[
                concat_ranges(right_starts, pair_counts)
            ]
            is_match = (
                np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
            ) & (left != right)
            yield pa.record_batch(
                list(spanning_links(left[is_match], right[is_match])), ["a", "b"]
            )


def cluster_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Assign a ``component_id`` to each distinct ``fingerprint`` in ``(doc_id, fingerprint)``.

    Fingerprints within Hamming distance ``max_distance`` are connected, and each component takes its smallest id.
    Fingerprints are deduplicated first, so exact copies add no search cost. ``tile_size`` does not affect the result.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"Golay keys find all links only up to {MAX_DISTANCE} bits.")
    nodes = checkpoint_to_parquet(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    blocking_keys = nodes.select("fingerprint").mapInArrow(
        _explode_blocking_keys, "key long, fingerprint long"
    )
    edges = _build_candidate_tiles(blocking_keys, tile_size).mapInArrow(
        partial(_verify_candidates, max_distance), "a long, b long"
    )
    roots = connected_components(edges).withColumnRenamed("node", "fingerprint")
    nodes_with_roots = nodes.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    component_ids = prepare_skew_join_lookup(
        nodes_with_roots.groupBy("root").agg(F.min("first_id").alias("component_id"))
    )
    return nodes_with_roots.join(component_ids, "root").select(
        "fingerprint", "component_id"
    )


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for each ``(doc_id, text)`` row.

    Null texts and texts without words have fingerprint zero and are clustered normally. Duplicate rows are preserved.
    Rows with a null id are clustered too, but a cluster containing only such rows has a null ``component_id``. Empty
    input produces empty output.
    """
    fingerprints = checkpoint_to_parquet(
        docs.select("doc_id", fingerprint(shingle_words).alias("fingerprint"))
    )
    clusters = checkpoint_to_parquet(cluster_fingerprints(fingerprints, max_distance))
    return fingerprints.join(clusters, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Keep the row with the smallest id in each ``find_near_duplicates`` cluster, with all its columns.

    Rows that share an id are treated as one document, and the first in text order is kept. Rows with a null id
    cannot represent a cluster and are dropped.
    """
    clusters = find_near_duplicates(docs, shingle_words, max_distance)
    representative_ids = clusters.filter(
        F.col("doc_id") == F.col("component_id")
    ).select("doc_id")
    return (
        docs.select("doc_id", F.struct("*").alias("row"))
        .withColumn(
            "number",
            F.row_number().over(
                Window.partitionBy("doc_id").orderBy(F.asc_nulls_last("row.text"))
            ),
        )
        .filter(F.col("number") == 1)
        .join(representative_ids, "doc_id", "left_semi")
        .select("row.*")
    )
