"""Compute running line and record counts for each split within the task that reads it.

A window function could do the same, but would require shuffling and sorting every line.
"""

import sys
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

COMPLETE_RECORD_SCHEMA = "file_name string, record_no bigint, line binary"
FRAGMENT_SCHEMA = f"{COMPLETE_RECORD_SCHEMA}, line_no bigint, ends_quoted boolean"
SUMMARY_SCHEMA = (
    f"{FRAGMENT_SCHEMA}, if_quoted boolean, split bigint, split_start bigint, lines bigint, opening_lines bigint, "
    "from_plain boolean, from_quoted boolean, records_if_plain bigint, records_if_quoted bigint"
)

# Maximum number of lines extracted speculatively in case a split starts inside quotes.
MAX_AMBIGUOUS_LINES = 100

_START_STATE_COLUMNS = ("begins_quoted", "lines_before", "records_before")
_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
}
_SUMMARY_ARROW_SCHEMA = pa.schema(
    (name, _ARROW_TYPES[sql_type])
    for name, sql_type in map(str.split, SUMMARY_SCHEMA.split(", "))
)

Batches = Iterable[pa.RecordBatch]
SplitState = tuple[bool, int, int]


def _group_by_split(batches: Batches) -> Iterator[Batches]:
    def slice_at_split_boundaries() -> Batches:
        for batch in batches:
            boundaries = np.flatnonzero(np.diff(batch["split"].to_numpy())) + 1
            yield from (
                batch[start:stop]
                for start, stop in pairwise([0, *boundaries, len(batch)])
            )

    return (
        group
        for _, group in groupby(
            slice_at_split_boundaries(), lambda batch: batch["split"][0].as_py()
        )
    )


def _compute_quote_states(batch: pa.RecordBatch, begins_quoted: bool) -> np.ndarray:
    """Return whether the parser is inside quotes before each line and after the last one.

    A line preserves, toggles or resets the quote state, so the state follows from the last reset and later toggles.
    """
    from_plain, from_quoted = (
        np.append(begins_quoted, batch[name]) for name in ("from_plain", "from_quoted")
    )
    flipped = np.logical_xor.accumulate(from_plain & ~from_quoted)
    last_reset_index = np.maximum.accumulate(
        np.where(from_plain == from_quoted, np.arange(len(from_plain)), 0)
    )
    return (from_plain ^ flipped)[last_reset_index] ^ flipped


def _count_ambiguous_lines(first_batch: pa.RecordBatch) -> int | None:
    """Count the leading lines whose parsing depends on the split's initial quote state.

    Returns None if the two states do not converge within the batch's first ``MAX_AMBIGUOUS_LINES`` lines.
    """
    head = first_batch[:MAX_AMBIGUOUS_LINES]
    converged_indices = np.flatnonzero(
        _compute_quote_states(head, False) == _compute_quote_states(head, True)
    )
    return int(converged_indices[0]) if len(converged_indices) else None


def _to_summary_batch(batch: pa.RecordBatch, **constants: int | None) -> pa.RecordBatch:
    """Conform a batch to ``SUMMARY_SCHEMA``, filling missing columns from ``constants`` or with nulls."""
    columns = [
        (
            batch[name]
            if name in batch.column_names
            else pa.repeat(pa.scalar(constants.get(name), arrow_type), len(batch))
        )
        for name, arrow_type in zip(
            _SUMMARY_ARROW_SCHEMA.names, _SUMMARY_ARROW_SCHEMA.types
        )
    ]
    return pa.record_batch(columns, schema=_SUMMARY_ARROW_SCHEMA)


def summarise(batches: Batches) -> Batches:
    """Summarise each split for both possible initial quote states.

    One summary row, the only row with non-null ``lines``, gives the final state and the number of record starts for
    both cases. The other rows come from ``headers_and_pieces`` and are numbered within the split. They cover the whole
    split assuming an unquoted start, and its ``opening_lines`` assuming a quoted start (flagged ``if_quoted``).
    """
    for split_batches in _group_by_split(batches):
        line_count = 0
        in_quotes = [False, True]
        record_counts = [0, 0]
        ambiguous_count = None
        for batch in split_batches:
            split_id = batch["split"][0].as_py()
            if line_count == 0 and (ambiguous_count := _count_ambiguous_lines(batch)):
                for fragments in headers_and_pieces(
                    [batch[:ambiguous_count]], (True, 0, 0)
                ):
                    yield _to_summary_batch(fragments, split=split_id, if_quoted=True)
            for fragments in headers_and_pieces(
                [batch], (in_quotes[0], line_count, record_counts[0])
            ):
                yield _to_summary_batch(fragments, split=split_id, if_quoted=False)
            line_count += len(batch)
            for case in range(2):
                states = _compute_quote_states(batch, in_quotes[case])
                in_quotes[case], record_counts[case] = bool(states[-1]), record_counts[
                    case
                ] + int((~states[:-1]).sum())
        yield _to_summary_batch(
            batch.select(["file_name", "split_start", "split"])[:1],
            lines=line_count,
            opening_lines=ambiguous_count,
            from_plain=in_quotes[0],
            from_quoted=in_quotes[1],
            records_if_plain=record_counts[0],
            records_if_quoted=record_counts[1],
        )


def _number_lines(
    batches: Batches, start: SplitState | None = None
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batches of numbered lines in ``FRAGMENT_SCHEMA``, each with a mask of its single-line data records.

    Numbering begins at ``start`` if given, otherwise at the state stored in ``_START_STATE_COLUMNS``.
    """
    for split_batches in _group_by_split(batches):
        state = start
        for batch in split_batches:
            in_quotes, line_offset, record_offset = state or (
                batch[name][0].as_py() for name in _START_STATE_COLUMNS
            )
            states = _compute_quote_states(batch, in_quotes)
            record_no = record_offset + np.cumsum(~states[:-1]) - 1
            columns = {
                "file_name": batch["file_name"],
                "record_no": record_no,
                "line": batch["line"],
                "line_no": line_offset + np.arange(len(batch)),
                "ends_quoted": states[1:],
            }
            is_header = (record_no == 0) & (batch["split_start"][0].as_py() == 0)
            yield pa.record_batch(columns), ~states[:-1] & ~states[1:] & ~is_header
            state = states[-1], line_offset + len(batch), record_no[-1] + 1


def whole_lines(batches: Batches) -> Batches:
    for batch, is_single_line_record in _number_lines(batches):
        yield batch.select(["file_name", "record_no", "line"]).filter(
            is_single_line_record
        )


def headers_and_pieces(batches: Batches, start: SplitState | None = None) -> Batches:
    for batch, is_single_line_record in _number_lines(batches, start):
        yield batch.filter(~is_single_line_record)
