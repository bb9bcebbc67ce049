"""Executor-side training of one forest level: aggregate binned rows into histograms, then select splits.

A tree is an array of nodes in level order, where node ``n`` has children ``2n + 1`` and ``2n + 2``.
Each node has four sums: weight, weighted label, weighted squared label and row count. Splits need only the
first two; a final pass computes the rest. Sums are paired as complex numbers to accumulate two in one operation.
"""

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_SCHEMA = "part bigint, block bigint, bins binary, labels binary"
HISTOGRAM_SCHEMA = "tree bigint, shard bigint, cells binary, sums binary"
LEVEL_SCHEMA = "tree bigint, nodes binary"

# Sized so that a block's arrays fit in the CPU cache.
BLOCK_ROWS = 25_000

# Lookup table that maps 16 random bits to a Poisson(1) sample.
_POISSON = np.searchsorted(
    np.cumsum([1 / math.e / math.factorial(n) for n in range(9)]),
    np.arange(0.5, 2**16) / 2**16,
)
_POISSON = _POISSON.astype(np.uint8)
_FIRST_NONZERO_POISSON_INDEX = int(np.argmax(_POISSON > 0))
_ROUNDING_TOLERANCE = 1e-12

# Bitmaps route 64 rows per operation but have a cost per node. Beyond this depth, per-row traversal is cheaper.
_BITMAP_LEVELS = 7

Batches = Iterator[pa.RecordBatch]


def level_slice(depth: int) -> slice:
    return slice(2**depth - 1, 2 ** (depth + 1) - 1)


def _single_row_batch(**values: int | bytes) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([values])


def _take_unchecked(table: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Gather values at indices known to be in range. NumPy is twice as fast without raising on out-of-range ones."""
    return table.take(indices, mode="wrap")


def _cells(
    bins: np.ndarray,
    rows: np.ndarray,
    node_offsets: np.ndarray,
    column_offsets: np.ndarray,
) -> np.ndarray:
    """Return each row's node offset plus its bin. ``column_offsets`` locates each node's feature column in ``bins``."""
    cells = _take_unchecked(column_offsets, node_offsets)
    cells += rows
    cells[:] = _take_unchecked(bins, cells)
    cells += node_offsets
    return cells


def _pairs(real: np.ndarray, imag: np.ndarray | int) -> np.ndarray:
    pairs = np.empty(len(real), complex)
    pairs.real, pairs.imag = real, imag
    return pairs


def _group_rows(batches: Batches, *key: str) -> Iterator[tuple[tuple, Iterator[dict]]]:
    return groupby(
        (row for batch in batches for row in batch.to_pylist()),
        lambda row: tuple(map(row.get, key)),
    )


def _rechunk_batches(batches: Batches) -> Iterator[np.ndarray]:
    """Yield blocks of feature and label columns, with boundaries independent of the input batch size."""
    buffer = None
    for batch in filter(len, batches):
        rows = np.column_stack(
            [
                batch["features"].flatten().to_numpy().reshape(len(batch), -1),
                batch["label"],
            ]
        )
        buffer = rows if buffer is None else np.concatenate([buffer, rows])
        while len(buffer) > BLOCK_ROWS:
            yield buffer[:BLOCK_ROWS]
            buffer = buffer[BLOCK_ROWS:]
    if buffer is not None:
        yield buffer


class Shard:
    """Concatenated blocks with column-major ``bins`` and, per feature and bin, a bitmap of the rows at or above it."""

    def __init__(self, blocks: list[dict]):
        self.blocks = blocks
        self.labels = [np.frombuffer(block["labels"]) for block in blocks]
        *self.starts, self.rows = np.cumsum([0, *map(len, self.labels)]).tolist()
        columns = (
            np.frombuffer(b"".join(block["bins"] for block in blocks), np.uint8)
            .reshape(self.rows, -1)
            .T.copy()
        )
        self.bins = columns.ravel()
        self._at_least = [
            [np.packbits(column >= bin_id) for bin_id in range(int(column.max()) + 1)]
            for column in columns
        ]

    def nodes_at(self, nodes: np.ndarray, depth: int) -> np.ndarray:
        """Return each row's node index within the level at ``depth``, which must have at most 256 nodes."""
        all_rows_mask = self._at_least[0][0]
        right_masks = np.zeros((depth, len(all_rows_mask)), np.uint8)
        flips = np.diff(
            nodes["goes_right"][: level_slice(depth).start], prepend=False
        ).tolist()
        stack = [(0, 0, all_rows_mask)] if depth else []
        while stack:
            node, level, node_mask = stack.pop()
            # A row goes right if the split direction flips an odd number of times up to and including its bin.
            flip_masks = [
                mask
                for mask, flipped in zip(
                    self._at_least[nodes["feature"][node]], flips[node]
                )
                if flipped
            ]
            right_mask = node_mask & reduce(np.bitwise_xor, flip_masks or [0])
            right_masks[level] |= right_mask
            if level + 1 < depth:
                stack += [
                    (2 * node + 1, level + 1, node_mask ^ right_mask),
                    (2 * node + 2, level + 1, right_mask),
                ]
        node_indices = np.zeros(self.rows, np.uint8)
        for level_mask in right_masks:
            node_indices += node_indices
            node_indices += np.unpackbits(level_mask, count=self.rows)
        return node_indices


@dataclass(frozen=True)
class ForestTrainer:
    """Level-wise forest trainer. ``thresholds`` holds bin edges, or None for a categorical feature (one bin per value).

    Random draws are seeded per tree, so each tree is independent of the other trees and of the maximum depth.
    """

    thresholds: list[np.ndarray | None]
    bins: int
    max_depth: int
    features_per_node: int
    bootstrap: bool
    seed: int

    @property
    def node_type(self) -> np.dtype:
        """Structured dtype of a node. A node exists if its weight is positive, and is split if its ``gain`` is positive."""
        return np.dtype(
            [
                ("sums", "f8", 4),
                ("gain", "f8"),
                ("feature", "i4"),
                ("goes_right", "?", self.bins),
            ]
        )

    def pack(self, batches: Batches) -> Batches:
        """Bin rows and pack them into blocks, using one byte per feature."""
        for block_id, rows in enumerate(_rechunk_batches(batches)):
            columns = zip(self.thresholds, rows.T)
            bins = np.column_stack(
                [
                    values if edges is None else edges.searchsorted(values)
                    for edges, values in columns
                ]
            )
            partition_id = TaskContext.get().partitionId()
            yield _single_row_batch(
                part=partition_id,
                block=block_id,
                bins=bins.astype(np.uint8).tobytes(),
                labels=rows[:, -1].tobytes(),
            )

    def sum_up(
        self, forest: np.ndarray, depth: int, num_groups: int, batches: Batches
    ) -> Batches:
        """Yield the nonzero histogram cells for each shard and each tree in its group."""
        for (shard_id, group_id), blocks in _group_rows(batches, "shard", "group"):
            shard = Shard(list(blocks))
            for tree in range(group_id, len(forest), num_groups):
                sums = self._histograms(shard, tree, forest[tree], depth).ravel()
                cells = np.flatnonzero(sums != 0).astype(np.int32)
                yield _single_row_batch(
                    tree=tree,
                    shard=shard_id,
                    cells=cells.tobytes(),
                    sums=sums[cells].tobytes(),
                )

    def split(self, forest: np.ndarray, depth: int, batches: Batches) -> Batches:
        """Merge each tree's histograms and yield its best splits and child nodes, or its leaf statistics at max depth."""
        for (tree,), shard_histograms in _group_rows(batches, "tree"):
            sums = np.zeros((self.features_per_node, 2**depth, self.bins), complex)
            for histogram in shard_histograms:
                sums.ravel()[
                    np.frombuffer(histogram["cells"], np.int32)
                ] += np.frombuffer(histogram["sums"], complex)
            if depth == self.max_depth:
                yield _single_row_batch(tree=tree, nodes=sums[0, :, 0].tobytes())
                continue
            if depth:
                sums[:, forest[tree, level_slice(depth - 1)]["gain"].repeat(2) == 0] = 0
            nodes = self._best_splits(
                np.stack([sums.real, sums.imag]), self._candidates(tree, depth)
            )
            yield _single_row_batch(tree=tree, nodes=nodes.tobytes())

    def _candidates(self, tree: int, depth: int) -> np.ndarray:
        """Sample the candidate split features for a level, with one column per node."""
        random_keys = np.random.default_rng([self.seed, 0, tree, depth]).random(
            (len(self.thresholds), 2**depth)
        )
        return random_keys.argsort(axis=0)[: self.features_per_node]

    def _draw(self, tree: int, block: dict, rows: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and weights of the tree's bootstrap sample of a block."""
        if not self.bootstrap:
            return np.arange(rows), np.ones(rows)
        rng = np.random.PCG64([self.seed, 1, tree, block["part"], block["block"]])
        random_bits = rng.random_raw(rows // 4 + 1).view(np.uint16)[:rows]
        sample_indices = (random_bits >= _FIRST_NONZERO_POISSON_INDEX).nonzero()[0]
        return sample_indices, _take_unchecked(
            _POISSON, _take_unchecked(random_bits, sample_indices)
        ).astype(float)

    def _histograms(
        self, shard: Shard, tree: int, nodes: np.ndarray, depth: int
    ) -> np.ndarray:
        # A node's offset is its first histogram cell within the level, so a row's cell is that offset plus its bin.
        bitmap_depth = min(depth, _BITMAP_LEVELS)
        routing_tables = []
        initial_offsets = (
            shard.nodes_at(nodes, bitmap_depth).astype(np.uint16) * self.bins
        )
        for level in (
            nodes[level_slice(parent_depth)]
            for parent_depth in range(bitmap_depth, depth)
        ):
            children = 2 * np.arange(len(level))[:, None] + level["goes_right"]
            routing_tables.append(
                (
                    level["feature"].astype(np.intp).repeat(self.bins) * shard.rows,
                    children.ravel() * self.bins,
                )
            )
        candidate_offsets = (
            self._candidates(tree, depth).repeat(self.bins, axis=1) * shard.rows
        )
        sums = np.zeros(candidate_offsets.shape, complex)
        for block, start, labels in zip(shard.blocks, shard.starts, shard.labels):
            sample_indices, weights = self._draw(tree, block, len(labels))
            bins = shard.bins[start:]
            labels = _take_unchecked(labels, sample_indices)
            node_offsets = _take_unchecked(
                initial_offsets[start:], sample_indices
            ).astype(np.intp)
            for column_offsets, child_offsets in routing_tables:
                node_offsets = _take_unchecked(
                    child_offsets,
                    _cells(bins, sample_indices, node_offsets, column_offsets),
                )
            if depth == self.max_depth:
                np.add.at(sums[0], node_offsets, _pairs(weights * labels**2, 1))
                continue
            labels *= weights
            row_stats = _pairs(weights, labels)
            for histogram, column_offsets in zip(sums, candidate_offsets):
                np.add.at(
                    histogram,
                    _cells(bins, sample_indices, node_offsets, column_offsets),
                    row_stats,
                )
        return sums

    def _best_splits(
        self, sums: np.ndarray, candidate_features: np.ndarray
    ) -> np.ndarray:
        """Select the splits that maximise variance reduction. Category values are ordered by mean label."""
        is_categorical = np.array([edges is None for edges in self.thresholds])[
            candidate_features
        ]
        with np.errstate(divide="ignore", invalid="ignore"):
            bin_order = np.where(
                is_categorical[..., None], sums[1] / sums[0], 0
            ).argsort(kind="stable")
            left = np.take_along_axis(sums, bin_order[None], axis=-1).cumsum(axis=-1)
            total = left[..., -1:]
            right = total - left
            mean_diff = left[1] / left[0] - right[1] / right[0]
            exceeds_tolerance = np.abs(mean_diff) > _ROUNDING_TOLERANCE * np.abs(
                total[1] / total[0]
            )
            gains = np.where(
                exceeds_tolerance, mean_diff**2 * left[0] * right[0] / total[0] ** 2, 0
            )

        node_indices = np.arange(candidate_features.shape[1])
        best_candidate, last_left = np.divmod(
            np.hstack(gains).argmax(axis=1), self.bins
        )
        nodes = np.zeros(3 * len(node_indices), self.node_type)
        parents = nodes[: len(node_indices)]
        children = nodes[len(node_indices) :]
        parents["sums"][:, :2], parents["gain"] = (
            total[:, best_candidate, node_indices, 0].T,
            gains[best_candidate, node_indices, last_left],
        )
        is_split = parents["gain"][:, None] > 0
        parents["feature"] = candidate_features[best_candidate, node_indices]
        parents["goes_right"] = (
            bin_order[best_candidate, node_indices].argsort() > last_left[:, None]
        )
        for side, side_sums in enumerate((left, right)):
            children["sums"][side::2, :2] = (
                side_sums[:, best_candidate, node_indices, last_left].T * is_split
            )
        return nodes
