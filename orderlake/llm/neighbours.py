"""Approximate nearest neighbours with an inverted multi-index (Babenko and Lempitsky, 2012).

A query probes cells in order of distance until it has enough candidates, which are then reranked by exact Euclidean
distance. Cells are partitioned into evenly sized shards, and large cells span several. Each task scores a block of
queries against a shard and emits only the top k per query, so query-candidate pairs are never materialised as rows.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.arrays import (
    sizes_to_offsets,
    flatten_lists,
    to_list_array,
    concat_ranges,
    run_offsets,
    splitmix64,
)
from orderlake.llm.frames import broadcast_if_small, checkpoint_to_parquet
from orderlake.llm.quantizer import Quantizer

_MIN_SHARD_ROWS = 128
_PROBE_SCHEMA = "query_id long, vector array<double>, shard long, cells array<int>"
_CANDIDATE_SCHEMA = "query_id long, vec_id long, score double, cell int"


@dataclass(frozen=True)
class IndexConfig:
    """Settings for building an index.

    Codebooks are fitted on at most ``sample_rows`` vectors, with enough centroids to give about ``cell_rows`` vectors
    per cell. An exhaustive search for ``trial_queries`` sampled vectors then calibrates how many entries a query
    must scan to reach the target ``recall`` on its top ``neighbours``, with ``min_entries`` as a lower bound.
    A shard has at most ``shard_rows`` entries, or fewer if there would be fewer shards than shuffle partitions.
    """

    neighbours: int = 10
    recall: float = 0.97
    min_entries: int = 256
    sample_rows: int = 20_000
    trial_queries: int = 128
    cell_rows: int = 16
    max_centroids: int = 1024
    shard_rows: int = 8192
    query_block_rows: int = 2048
    seed: int = 42


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    return (
        flatten_lists(vectors)
        .reshape(len(vectors), dimensions)
        .astype(np.float64, copy=False)
    )


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    """Return ``(vec_id, vector)`` for finite, non-zero vectors, deduplicated by id.

    Single-precision vectors are not upcast until a task computes with them, and only vectors with duplicate ids
    are grouped.
    """
    is_float32 = df.select("embedding").dtypes[0][1] == "array<float>"
    vector = F.col("embedding").cast("array<float>" if is_float32 else "array<double>")
    max_abs = F.greatest(F.array_max(vector), -F.array_min(vector))
    is_valid = (
        (F.size(F.array_compact(vector)) == F.size(vector))
        & (max_abs > 0)
        & (max_abs < float("inf"))
    )
    keyed_df = df.select(
        F.col("vec_id").cast("long").alias("vec_id"), "embedding"
    ).dropna(subset="vec_id")
    valid_df = keyed_df.filter(is_valid).select("vec_id", vector.alias("vector"))
    duplicate_ids = checkpoint_to_parquet(
        keyed_df.groupBy("vec_id").count().filter(F.col("count") > 1).select("vec_id")
    )
    if not (n_duplicate_ids := duplicate_ids.count()):
        return valid_df
    duplicate_ids = broadcast_if_small(duplicate_ids, n_duplicate_ids)
    deduped_df = (
        valid_df.join(duplicate_ids, "vec_id", "left_semi")
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )
    return valid_df.join(duplicate_ids, "vec_id", "left_anti").union(
        checkpoint_to_parquet(deduped_df)
    )


def _sample_vectors(
    vectors: DataFrame, n_vectors: int, config: IndexConfig
) -> pa.Table:
    """Sample the vectors with the lowest id hashes, in hash order. A prefilter drops high hashes during the scan."""
    id_hash = F.xxhash64(F.lit(config.seed), "vec_id")
    fraction = (1.1 * config.sample_rows + 1000) / max(n_vectors, 1)
    return (
        vectors.filter(id_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(id_hash, "vec_id")
        .limit(config.sample_rows)
        .toArrow()
    )


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return candidates.select(
        "query_id", rank.alias("rank"), "vec_id", "score", "cell"
    ).filter(F.col("rank") <= k)


@dataclass(frozen=True)
class _IndexLayout:
    """Index metadata sent to tasks. With entries sorted by cell, cell ``c`` spans ``bounds[c] : bounds[c + 1]``."""

    quantizer: Quantizer
    bounds: np.ndarray
    plan: IndexConfig
    entries_to_visit: int

    def shards(self, ids: pa.Array, cells: pa.Array) -> pa.Array:
        cells = cells.to_numpy()
        hashes = (splitmix64(ids.to_numpy()) >> 1).astype(np.int64)
        return pa.array(
            (self.bounds[cells] + hashes % np.diff(self.bounds)[cells])
            // self.plan.shard_rows
        )

    def _visited(self, query: np.ndarray, cell_sizes: list[int]) -> np.ndarray:
        cells, n_entries = [], 0
        for cell in self.quantizer.cells_by_distance(query):
            if cell_sizes[cell]:
                cells.append(cell)
                n_entries += cell_sizes[cell]
                if n_entries >= self.entries_to_visit:
                    break
        return np.sort(np.array(cells, np.int32))

    def probe(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the cells to probe, as one row per query and shard."""
        cell_sizes = np.diff(self.bounds).tolist()
        for batch in batches:
            for row, query in enumerate(
                _to_matrix(batch["vector"], self.quantizer.dimensions)
            ):
                cells = self._visited(query, cell_sizes)
                first_shard = self.bounds[cells] // self.plan.shard_rows
                n_shards = (
                    (self.bounds[cells + 1] - 1) // self.plan.shard_rows
                    - first_shard
                    + 1
                )
                shards = concat_ranges(first_shard, n_shards)
                offsets = run_offsets(shards)
                copies = batch.take(np.full(len(offsets) - 1, row))
                yield pa.record_batch(
                    [
                        copies["vec_id"],
                        copies["vector"],
                        shards[offsets[:-1]],
                        to_list_array(np.repeat(cells, n_shards), offsets),
                    ],
                    ["query_id", "vector", "shard", "cells"],
                )

    def rerank(self, probes: pa.Table, entries: pa.Table) -> pa.Table:
        """Return each query's nearest neighbours from its probed cells within one shard."""
        entries, k = entries.sort_by("cell"), self.plan.neighbours
        ids = entries["vec_id"].to_numpy()
        cells = entries["cell"].to_numpy()
        vectors, queries = (
            _to_matrix(table["vector"], self.quantizer.dimensions)
            for table in (entries, probes)
        )
        results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        for query_id, query, probed_cells in zip(
            probes["query_id"].to_numpy(), queries, probes["cells"]
        ):
            starts, ends = (
                np.searchsorted(cells, probed_cells.values.to_numpy(), side)
                for side in ("left", "right")
            )
            rows = concat_ranges(starts, ends - starts)
            rows = rows[ids[rows] != query_id]
            scores = np.sqrt(np.square(vectors[rows] - query).sum(axis=1))
            if len(rows) > k:
                within_cutoff = scores <= np.partition(scores, k - 1)[k - 1]
                rows = rows[within_cutoff]
                scores = scores[within_cutoff]
            top_k = np.lexsort((ids[rows], scores))[:k]
            results.append((np.full(len(top_k), query_id), rows[top_k], scores[top_k]))
        query_ids, rows, scores = map(np.concatenate, zip(*results))
        return pa.table(
            {
                "query_id": query_ids,
                "vec_id": ids[rows],
                "score": scores,
                "cell": cells[rows],
            }
        )

    def rerank_all(
        self, queries: pa.Table, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the nearest neighbours of a small query set within each batch of entries, scanning all cells."""
        for batch in batches:
            cells = np.unique(batch["cell"].to_numpy())
            probed_cells = to_list_array(
                np.tile(cells, len(queries)), np.arange(len(queries) + 1) * len(cells)
            )
            yield from self.rerank(
                queries.append_column("cells", probed_cells), pa.table(batch)
            ).to_batches()

    def entries_before(
        self, vectors: pa.ChunkedArray, cells: pa.ChunkedArray
    ) -> list[int]:
        """Count the entries each query scans before reaching the corresponding cell."""
        cell_sizes, counts = np.diff(self.bounds), []
        for query, cell in zip(
            _to_matrix(vectors, self.quantizer.dimensions), cells.to_numpy()
        ):
            distances = np.add.outer(*self.quantizer.half_distances(query)).ravel()
            counts.append(cell_sizes[distances < distances[cell]].sum())
        return counts


@dataclass(frozen=True)
class MultiIndex:
    """Inverted multi-index. ``entries`` is a stored table of ``(vec_id, vector, cell, shard)`` for all valid vectors."""

    entries: DataFrame
    layout: _IndexLayout

    def _nearest(self, queries: DataFrame, exhaustive: bool) -> DataFrame:
        """Return the top k per query. Probed shards are replicated once per query block; the rest are not shuffled."""
        layout = (
            replace(self.layout, entries_to_visit=int(self.layout.bounds[-1]))
            if exhaustive
            else self.layout
        )
        block_rows = layout.plan.query_block_rows
        n_partitions = max(1, math.ceil(queries.count() / block_rows))
        probes = checkpoint_to_parquet(
            queries.repartition(n_partitions, "vec_id").mapInArrow(
                layout.probe, _PROBE_SCHEMA
            )
        )
        block_counts = checkpoint_to_parquet(
            probes.groupBy("shard").agg(
                F.ceil(F.count("*") / block_rows).alias("n_blocks")
            )
        )
        block_counts = broadcast_if_small(block_counts, block_counts.count())
        probe_side = probes.join(block_counts, "shard").withColumn(
            "block", F.pmod(F.xxhash64("query_id"), "n_blocks")
        )
        index_side = self.entries.join(block_counts, "shard").withColumn(
            "block", F.expr("explode(sequence(0, n_blocks - 1))")
        )
        # A single composite key spreads a hot shard's blocks across partitions, even if the join co-located them.
        sides = (
            side.withColumn("meeting", F.concat_ws("/", "shard", "block"))
            for side in (probe_side, index_side)
        )
        probe_side, index_side = (
            side.drop("shard", "block", "n_blocks").groupBy("meeting") for side in sides
        )
        candidates = probe_side.cogroup(index_side).applyInArrow(
            lambda block, shard: layout.rerank(block, shard), _CANDIDATE_SCHEMA
        )
        return _select_top_k(candidates, layout.plan.neighbours)

    def search(self, queries: DataFrame, exhaustive: bool = False) -> DataFrame:
        """Find the nearest neighbours of each ``(vec_id, embedding)`` row.

        Returns ``query_id, rank, vec_id, score``, where ``score`` is the Euclidean distance. The entry with the
        query's own id is excluded, and ties go to the smaller id. Queries that would be invalid as index entries
        return no rows. An exhaustive search probes every cell and is therefore exact.
        """
        valid_df = _select_valid_vectors(
            queries.filter(F.size("embedding") == self.layout.quantizer.dimensions)
        )
        upcast_df = checkpoint_to_parquet(valid_df).withColumn(
            "vector", F.col("vector").cast("array<double>")
        )
        return self._nearest(upcast_df, exhaustive).drop("cell")

    def recall(self, queries: DataFrame) -> float:
        """Return the fraction of the queries' true neighbours found by an approximate search."""
        approx_df = self.search(queries).select(
            "query_id", "vec_id", F.lit(1).alias("found")
        )
        joined_df = self.search(queries, exhaustive=True).join(
            approx_df, ["query_id", "vec_id"], "left"
        )
        return joined_df.agg(
            F.coalesce(F.try_divide(F.count("found"), F.count("*")), F.lit(1.0))
        ).first()[0]

    def _calibrated(self, queries: pa.Table) -> "MultiIndex":
        """Return a copy of the index with ``entries_to_visit`` calibrated to the target recall.

        The small query set is sent to each task to avoid shuffling the entries.
        """
        layout = self.layout
        queries = queries.rename_columns(["query_id", "vector"])
        candidates = self.entries.drop("shard").mapInArrow(
            partial(layout.rerank_all, queries), _CANDIDATE_SCHEMA
        )
        ground_truth = _select_top_k(candidates, layout.plan.neighbours).toArrow()
        query_vectors = queries["vector"].take(
            pc.index_in(ground_truth["query_id"], queries["query_id"])
        )
        scan_depths = layout.entries_before(query_vectors, ground_truth["cell"]) or [0]
        required_depth = max(
            int(np.quantile(scan_depths, layout.plan.recall)),
            layout.plan.min_entries,
            layout.plan.neighbours,
        )
        return replace(
            self, layout=replace(layout, entries_to_visit=required_depth + 1)
        )


def build_index(
    embeddings: DataFrame, config: IndexConfig = IndexConfig()
) -> MultiIndex:
    """Build an index over ``(vec_id, embedding)`` rows.

    A row is dropped if its id or vector is null, or if the vector is zero, contains a null or non-finite value, or
    does not have the most common length. For duplicate ids, the lexicographically smallest vector is kept.
    Searching an empty index returns no rows.
    """
    vectors = _select_valid_vectors(embeddings)
    length_counts = (
        vectors.groupBy(F.size("vector").alias("length"))
        .count()
        .orderBy(F.desc("count"), "length")
    )
    dimensions, n_vectors = length_counts.first() or (2, 0)
    vectors = vectors.filter(F.size("vector") == dimensions)

    sample = _sample_vectors(vectors, n_vectors, config)
    points = (
        _to_matrix(sample["vector"], dimensions)
        if n_vectors
        else np.zeros((1, dimensions))
    )
    n_centroids = min(
        config.max_centroids, math.isqrt(n_vectors // config.cell_rows) + 1
    )
    quantizer = Quantizer.fit(points, n_centroids, config.seed)

    cell_udf = F.arrow_udf(
        lambda batch: pa.array(
            quantizer.cells(_to_matrix(batch, dimensions)), pa.int32()
        ),
        "int",
    )
    entries = checkpoint_to_parquet(vectors.withColumn("cell", cell_udf("vector")))
    cell_counts = entries.groupBy("cell").count().toArrow()
    cell_sizes = np.zeros(quantizer.n_cells, np.int64)
    cell_sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
    partition_rows = max(
        _MIN_SHARD_ROWS,
        n_vectors
        // int(embeddings.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    layout = _IndexLayout(
        quantizer,
        sizes_to_offsets(cell_sizes),
        replace(config, shard_rows=min(config.shard_rows, partition_rows)),
        n_vectors,
    )

    shard_udf = F.arrow_udf(lambda ids, cells: layout.shards(ids, cells), "long")
    index = MultiIndex(entries.withColumn("shard", shard_udf("vec_id", "cell")), layout)
    return index._calibrated(
        sample.take(np.arange(min(len(sample), config.trial_queries)))
    )
