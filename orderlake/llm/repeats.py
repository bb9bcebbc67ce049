"""Exact substring deduplication across documents, using longest-previous-factor (LPF) arrays.

A corpus-wide suffix array does not fit in memory, so suffixes are partitioned into shards by the anchor of their
leading bytes. Suffixes with a long enough common prefix have the same anchor and land in the same shard.

1. Documents are hash-partitioned into blocks of a few megabytes. This is the only shuffle of full texts.
2. Blocks send their anchor counts, and shards return the anchors that occur more than once. A suffix with a unique
   anchor cannot match anything, which rules out most suffixes.
3. Blocks send excerpts around the remaining anchors. Each shard builds suffix, LCP and LPF arrays over its excerpts
   and returns the matches. Hashes are only used for routing; matches are verified on the bytes.
4. Blocks remove the matched spans from their texts.

Data exchanged between a block and a shard is packed into a message: one row of array columns.
"""

import math
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlake.llm.anchors import Stretches, find_anchored_spans, hash_substrings
from orderlake.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    flatten_bytes,
    flatten_lists,
    to_list_array,
    slice_by_size,
    concat_ranges,
    run_offsets,
)
from orderlake.llm.suffixes import longest_previous_factors

BLOCK_BYTES = 4 * 1024 * 1024
HOT_ANCHOR_THRESHOLD = 10_000

_MAX_DOC_ID = 2**63 - 1
_ROW_BYTES = 64
_SUFFIX_BATCH_SIZE = 50_000
_EXCERPT_BATCH_BYTES = 32 * 1024 * 1024
_NO_SOURCE = -1
_ANCHOR_COUNTS_SCHEMA = "shard int, sender int, anchors array<int>, counts array<int>"
_ANCHOR_STATUS_SCHEMA = (
    "receiver int, shard int, anchors array<int>, hot array<boolean>"
)
# Runs of windows that match an earlier document. A run with a source inherits the matches of the run at that offset.
_RUNS_SCHEMA = "run_starts array<int>, run_windows array<int>, run_sources array<int>"
_EXCERPTS_SCHEMA = (
    "shard int, sender int, bytes binary, sizes array<short>, lanes array<byte>, doc_ids array<long>, "
    f"starts array<int>, {_RUNS_SCHEMA}"
)
_MATCHES_SCHEMA = f"receiver int, {_RUNS_SCHEMA}"
_DEDUP_RESULT_SCHEMA = (
    "n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
)


class _Block(NamedTuple):
    """A block's rows in deterministic order, so byte offsets are stable across stages and task retries."""

    rows: pa.Table
    data: np.ndarray
    bounds: np.ndarray


def _load_block(rows: pa.Table) -> _Block:
    rows = rows.sort_by([("doc_id", "ascending"), ("bytes", "ascending")])
    return _Block(rows, *flatten_bytes(rows["bytes"].combine_chunks()))


def _repeat_per_element(
    messages: pa.Table, value_col: str, list_col: str
) -> np.ndarray:
    """Repeat each row's ``value_col`` once per element of its ``list_col``."""
    return np.repeat(
        messages[value_col].to_numpy().astype(np.int64),
        pc.list_value_length(messages[list_col]).to_numpy(),
    )


def _merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them sorted."""
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = np.ones(len(starts) + 1, bool)
    gaps[1:-1] = starts[1:] > ends[:-1]
    return starts[gaps[:-1]], ends[gaps[1:]]


def _build_run_columns(
    starts: np.ndarray, windows: np.ndarray, sources: np.ndarray, bounds: np.ndarray
) -> dict[str, pa.Array]:
    columns = {"run_starts": starts, "run_windows": windows, "run_sources": sources}
    return {
        name: to_list_array(values.astype(np.int32), bounds)
        for name, values in columns.items()
    }


def _matched_window_mask(matches: pa.Table, size: int) -> np.ndarray:
    """Return a mask of the block positions whose window matches an earlier document."""
    starts, windows, sources = (
        flatten_lists(matches[f"run_{name}"])
        for name in ("starts", "windows", "sources")
    )
    is_direct = sources == _NO_SOURCE
    edges = np.column_stack(
        _merge_spans(starts[is_direct], (starts + windows)[is_direct])
    ).ravel()
    matched = np.repeat(
        np.arange(len(edges) + 1) % 2 == 1, np.diff(edges, prepend=0, append=size)
    )
    starts = starts[~is_direct]
    windows = windows[~is_direct]
    sources = sources[~is_direct]
    for chunk in slice_by_size(windows, 1 << 20):
        matched[concat_ranges(starts[chunk], windows[chunk])] = matched[
            concat_ranges(sources[chunk], windows[chunk])
        ]
    return matched


def _extract_excerpts(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> pa.Array:
    buffers = [
        data[concat_ranges(starts[chunk], sizes[chunk])]
        for chunk in slice_by_size(sizes, 1 << 17)
    ]
    return to_binary_array(
        np.concatenate([data[:0], *buffers]), sizes_to_offsets(sizes)
    )


def _compress_excerpts(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Compress excerpts with zstd. They dominate the shuffle, and Spark's default codec does poorly on short text."""
    compressor = zstandard.ZstdCompressor(level=1)
    return pa.array(
        [compressor.compress(data[start:end]) for start, end in pairwise(bounds)],
        pa.binary(),
    )


def _decompress_excerpts(compressed: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(
        b"".join(map(zstandard.ZstdDecompressor().decompress, compressed.to_pylist())),
        np.uint8,
    )


def _is_duplicate_excerpt(excerpts: pa.Array, doc_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the excerpts that exactly duplicate one with a smaller document id."""
    codes = excerpts.dictionary_encode().indices.to_numpy()
    min_doc_ids = np.full(len(excerpts), _MAX_DOC_ID)
    np.minimum.at(min_doc_ids, codes, doc_ids)
    return doc_ids > min_doc_ids[codes]


@dataclass(frozen=True)
class _RepeatSearch:
    """Executor-side steps of the search. Each call processes one block or one shard."""

    min_length: int
    shards: int
    hot_anchor: int
    whole_characters: bool

    def _address(self, hashes: np.ndarray) -> np.ndarray:
        """Map hashes to routing keys: the shard id in the high 32 bits, the key within that shard in the low 32."""
        return ((hashes >> 32) % self.shards << 32 | hashes & 0xFFFFFFFF).astype(
            np.int64
        )

    def report_anchors(self, rows: pa.Table) -> pa.Table:
        """Emit each distinct anchor with its count (block to shards)."""
        block = _load_block(rows)
        anchors = find_anchored_spans(block.data, block.bounds, self.min_length).anchors
        routing_keys, counts = np.unique(self._address(anchors), return_counts=True)
        bounds = run_offsets(routing_keys >> 32)
        return pa.table(
            {
                "shard": (routing_keys[bounds[:-1]] >> 32).astype(np.int32),
                "sender": pa.repeat(rows["block"][0], len(bounds) - 1),
                "anchors": to_list_array(routing_keys.astype(np.int32), bounds),
                "counts": to_list_array(counts.astype(np.int32), bounds),
            }
        )

    def answer_reports(self, reports: pa.Table) -> pa.Table:
        """Return the anchors that occur more than once, flagging the hot ones (shard to blocks)."""
        anchors = flatten_lists(reports["anchors"])
        sort_keys = np.sort(anchors.astype(np.int64) << 32 | np.arange(len(anchors)))
        order = sort_keys & 0xFFFFFFFF
        group_bounds = run_offsets(sort_keys >> 32)
        totals = np.empty(len(anchors), np.int64)
        totals[order] = np.repeat(
            np.add.reduceat(flatten_lists(reports["counts"])[order], group_bounds[:-1]),
            np.diff(group_bounds),
        )
        is_shared = totals > 1
        receivers = _repeat_per_element(reports, "sender", "anchors")[is_shared]
        bounds = run_offsets(receivers)
        return pa.table(
            {
                "receiver": receivers[bounds[:-1]].astype(np.int32),
                "shard": pa.repeat(reports["shard"][0], len(bounds) - 1),
                "anchors": to_list_array(anchors[is_shared], bounds),
                "hot": to_list_array(totals[is_shared] > self.hot_anchor, bounds),
            }
        )

    def _candidates(self, block: _Block, anchor_status: pa.Table) -> Stretches:
        """Return the spans with a shared anchor, sorted by start offset.

        A hot anchor would skew its shard, so each of its windows is routed separately by the hash of all its bytes.
        """
        spans = find_anchored_spans(block.data, block.bounds, self.min_length)
        shared_keys = _repeat_per_element(
            anchor_status, "shard", "anchors"
        ) << 32 | flatten_lists(anchor_status["anchors"]).view(np.uint32)
        key_idx = (
            pc.index_in(self._address(spans.anchors), pa.array(shared_keys))
            .fill_null(-1)
            .to_numpy()
        )
        spans = spans.take(key_idx >= 0)
        is_hot = flatten_lists(anchor_status["hot"])[key_idx[key_idx >= 0]]
        starts = concat_ranges(spans.starts[is_hot], spans.windows[is_hot])
        hot_windows = Stretches(
            starts,
            np.ones_like(starts),
            hash_substrings(block.data, starts, self.min_length),
        )
        candidates = Stretches(
            *map(np.concatenate, zip(spans.take(~is_hot), hot_windows))
        )
        return candidates.take(np.argsort(candidates.starts, kind="stable"))

    def send_excerpts(self, rows: pa.Table, anchor_status: pa.Table) -> pa.Table:
        """Emit the bytes of the candidate spans (block to shards)."""
        block = _load_block(rows)
        candidates = self._candidates(block, anchor_status)
        chunks = list(
            slice_by_size(candidates.windows + self.min_length, _EXCERPT_BATCH_BYTES)
        ) or [slice(0)]
        return pa.concat_tables(
            self._packets(block, candidates.take(chunk)) for chunk in chunks
        )

    def _packets(self, block: _Block, candidates: Stretches) -> pa.Table:
        """Build per-shard messages, deduplicating excerpts so that a very common passage cannot skew its shard.

        Duplicates in later documents are known matches, and those in the same document inherit the original's
        result. Only their positions are sent, in the first message, and the shard returns them unchanged.
        """
        starts, windows, anchors = candidates
        sizes = windows + self.min_length - 1
        routing_keys = self._address(anchors)
        doc_ids = block.rows["doc_id"].to_numpy()[
            np.searchsorted(block.bounds, starts, side="right") - 1
        ]
        excerpts = _extract_excerpts(block.data, starts, sizes)
        codes = excerpts.dictionary_encode().indices.to_numpy()
        unique_idx = np.flatnonzero(np.diff(np.maximum.accumulate(codes), prepend=-1))
        dup_idx = np.flatnonzero(unique_idx[codes] != np.arange(len(codes)))
        original_idx = unique_idx[codes[dup_idx]]
        sources = np.where(
            doc_ids[dup_idx] > doc_ids[original_idx], _NO_SOURCE, starts[original_idx]
        )

        sender = block.rows["block"][0]
        unique_idx = unique_idx[
            np.argsort(
                ((routing_keys[unique_idx] >> 32) - sender.as_py()) % self.shards,
                kind="stable",
            )
        ]
        bounds = run_offsets(routing_keys[unique_idx] >> 32)
        data, offsets = flatten_bytes(excerpts.take(unique_idx))
        return pa.table(
            {
                "shard": (routing_keys[unique_idx[bounds[:-1]]] >> 32).astype(np.int32),
                "sender": pa.repeat(sender, len(bounds) - 1),
                "bytes": _compress_excerpts(data, offsets[bounds]),
                "sizes": to_list_array(sizes[unique_idx].astype(np.int16), bounds),
                "lanes": to_list_array(
                    routing_keys[unique_idx].astype(np.int8), bounds
                ),
                "doc_ids": to_list_array(doc_ids[unique_idx], bounds),
                "starts": to_list_array(starts[unique_idx].astype(np.int32), bounds),
                **_build_run_columns(
                    starts[dup_idx],
                    windows[dup_idx],
                    sources,
                    np.minimum(np.arange(len(bounds)), 1) * len(dup_idx),
                ),
            }
        )

    def find_matches(self, messages: pa.Table) -> pa.Table:
        """Return the windows that also occur in an earlier document (shard to blocks).

        Suffixes are sorted a few lanes at a time. Lanes sub-partition a shard by further bits of the anchor, so no
        match crosses them. Among identical excerpts only the first document's are sorted, as the rest match in full.
        """
        data = _decompress_excerpts(messages["bytes"])
        sizes = flatten_lists(messages["sizes"]).astype(np.int64)
        doc_ids = flatten_lists(messages["doc_ids"])
        positions = _repeat_per_element(
            messages, "sender", "starts"
        ) << 32 | flatten_lists(messages["starts"])
        offsets = sizes_to_offsets(sizes)
        n_suffixes = sizes - self.min_length + 1
        lanes = flatten_lists(messages["lanes"]).view(np.uint8).astype(np.int64)

        is_duplicate = _is_duplicate_excerpt(to_binary_array(data, offsets), doc_ids)
        runs = [(positions[is_duplicate], (positions + n_suffixes)[is_duplicate])]
        original_idx = np.flatnonzero(~is_duplicate)
        for chunk in slice_by_size(
            np.bincount(lanes[original_idx], n_suffixes[original_idx]),
            _SUFFIX_BATCH_SIZE,
        ):
            chunk_idx = original_idx[
                (lanes[original_idx] >= chunk.start)
                & (lanes[original_idx] < chunk.stop)
            ]
            if len(chunk_idx):
                excerpt_idx = np.repeat(chunk_idx, n_suffixes[chunk_idx])
                shifts = concat_ranges(np.zeros_like(chunk_idx), n_suffixes[chunk_idx])
                lpf = longest_previous_factors(
                    data,
                    offsets[excerpt_idx] + shifts,
                    sizes[excerpt_idx] - shifts,
                    doc_ids[excerpt_idx],
                    self.min_length,
                )
                match_starts = (positions[excerpt_idx] + shifts)[lpf > 0]
                runs.append(
                    _merge_spans(
                        match_starts, match_starts + lpf[lpf > 0] - self.min_length + 1
                    )
                )

        starts, ends = _merge_spans(*map(np.concatenate, zip(*runs)))
        bounds = run_offsets(starts >> 32)
        run_columns = _build_run_columns(
            starts, ends - starts, np.full(len(starts), _NO_SOURCE), bounds
        )
        passthrough = messages.select(["sender", *run_columns]).filter(
            pc.list_value_length(pc.field("run_starts")) > 0
        )
        matches = pa.table(
            {"receiver": (starts[bounds[:-1]] >> 32).astype(np.int32), **run_columns}
        )
        return pa.concat_tables(
            [
                matches,
                passthrough.rename_columns(matches.column_names).cast(matches.schema),
            ]
        )

    def cut(self, rows: pa.Table, matches: pa.Table) -> pa.Table:
        """Remove matches from a block, returning each row with its removed spans and remaining bytes."""
        rows, data, bounds = _load_block(rows)
        transitions = np.flatnonzero(
            np.diff(
                _matched_window_mask(matches, len(data)), prepend=False, append=False
            )
        )
        starts, ends = _merge_spans(
            transitions[::2], transitions[1::2] - 1 + self.min_length
        )
        if self.whole_characters:
            is_continuation = np.append(data & 0xC0 == 0x80, False)
            is_continuation[bounds] = False
            for _ in range(3):
                starts = starts - is_continuation[starts]
                ends = ends + is_continuation[ends]
            starts, ends = _merge_spans(starts, ends)

        # Split the block at every span and text boundary, so each segment is either fully removed or fully kept.
        edges = np.unique(np.concatenate([starts, ends, bounds]))
        is_removed = np.searchsorted(
            starts, edges[:-1], side="right"
        ) > np.searchsorted(ends, edges[:-1], side="right")
        sizes = np.diff(edges)
        doc_edge_idx = np.searchsorted(edges, bounds)
        doc_starts = np.repeat(bounds[:-1], np.diff(doc_edge_idx))[is_removed]
        spans = pa.StructArray.from_arrays(
            [edges[:-1][is_removed] - doc_starts, edges[1:][is_removed] - doc_starts],
            ["start", "end"],
        )
        return pa.table(
            {
                "carried": rows["carried"],
                "n_bytes": np.diff(bounds),
                "spans": to_list_array(
                    spans, sizes_to_offsets(is_removed)[doc_edge_idx]
                ),
                "kept": to_binary_array(
                    data[np.repeat(~is_removed, sizes)],
                    sizes_to_offsets(sizes * ~is_removed)[doc_edge_idx],
                ),
            }
        )


def _run_repeat_search(
    docs: DataFrame,
    min_length: int,
    block_bytes: int,
    hot_anchor: int,
    whole_characters: bool,
) -> DataFrame:
    """Return ``_DEDUP_RESULT_SCHEMA`` rows plus ``carried``: the input row with ``text`` replaced by a not-null flag."""
    if not 16 <= min_length <= 1000:
        raise ValueError("min_length must lie between 16 and 1,000 bytes.")
    prepared = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_DOC_ID)).alias("doc_id"),
        F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("bytes"),
        F.struct("*").withField("text", F.col("text").isNotNull()).alias("carried"),
    )
    total_bytes = (
        prepared.agg(F.sum(F.length("bytes").cast("long") + _ROW_BYTES)).first()[0] or 0
    )
    n_blocks = max(
        math.ceil(total_bytes / block_bytes),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    search = _RepeatSearch(min_length, n_blocks, hot_anchor, whole_characters)

    def group_by_block():
        """Group rows by block. Identical plans let Spark reuse the shuffle; fresh column ids avoid self-join ambiguity."""
        block_id = F.pmod(F.xxhash64("doc_id", "bytes"), F.lit(n_blocks)).cast("int")
        return prepared.select(
            block_id.alias("block"),
            *(F.col(name).alias(name) for name in prepared.columns),
        ).groupBy("block")

    def apply_per_shard(step, messages: DataFrame, schema: str) -> DataFrame:
        return messages.groupBy("shard").applyInArrow(
            lambda received: step(received), schema
        )

    def apply_per_block(
        step, messages: DataFrame, schema: str | StructType
    ) -> DataFrame:
        cogrouped = group_by_block().cogroup(messages.groupBy("receiver"))
        return cogrouped.applyInArrow(
            lambda block, received: step(block, received), schema
        )

    anchor_counts = group_by_block().applyInArrow(
        lambda block: search.report_anchors(block), _ANCHOR_COUNTS_SCHEMA
    )
    anchor_status = apply_per_shard(
        search.answer_reports, anchor_counts, _ANCHOR_STATUS_SCHEMA
    )
    excerpts = apply_per_block(search.send_excerpts, anchor_status, _EXCERPTS_SCHEMA)
    matches = apply_per_shard(search.find_matches, excerpts, _MATCHES_SCHEMA)
    return apply_per_block(
        search.cut,
        matches,
        StructType(
            [prepared.schema["carried"], *StructType.fromDDL(_DEDUP_RESULT_SCHEMA)]
        ),
    )


def find_repeats(
    docs: DataFrame,
    min_length: int = 50,
    block_bytes: int = BLOCK_BYTES,
    hot_anchor: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Find all bytes covered by a ``min_length``-byte substring that also occurs in a document with a smaller id.

    For each ``(doc_id, text)`` row, returns ``doc_id``, ``n_bytes``, the maximal half-open ``spans`` of duplicated
    UTF-8 bytes, and the remaining bytes as ``kept``. Substrings are matched against the original input and never
    cross document boundaries. Text repeated only within one document is kept. ``block_bytes`` and ``hot_anchor``
    affect task sizing, not the result; raise ``block_bytes`` with executor memory to shuffle fewer, larger rows.

    Null text is treated as empty. Rows with the same id are not deduplicated against each other. Null ids sort
    last. Empty input produces empty output.
    """
    result = _run_repeat_search(
        docs.select("doc_id", "text"),
        min_length,
        block_bytes,
        hot_anchor,
        whole_characters=False,
    )
    return result.select("carried.doc_id", "n_bytes", "spans", "kept")


def remove_repeats(
    docs: DataFrame, min_length: int = 50, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return ``docs`` with the spans found by ``find_repeats`` removed from ``text``.

    Spans are widened to character boundaries, so texts remain valid UTF-8. Rows whose entire text is removed are
    dropped, while rows that were already null or empty are preserved. Other columns are unchanged.
    """
    result = _run_repeat_search(
        docs, min_length, block_bytes, HOT_ANCHOR_THRESHOLD, whole_characters=True
    )
    input_row = F.col("carried")
    text = F.when(input_row["text"], F.col("kept").cast("string"))
    return result.filter((F.length("kept") > 0) | (F.col("n_bytes") == 0)).select(
        *(
            (text if name == "text" else input_row[name]).alias(name)
            for name in docs.columns
        )
    )
