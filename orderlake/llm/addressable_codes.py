"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013): variable-length integer encoding with random access.

Each value is split into chunks, least significant first. Level 0 stores the first chunk of every value and a
continuation bitmap. A value that continues has its next chunk in level 1, at the rank of its bit, and so on. A rank
directory limits each level lookup to a few word operations, regardless of the index. All fields are little-endian.
"""

from typing import NamedTuple

import numpy as np

RANK_BLOCK_BITS = 512

_BLOCK_WORDS = RANK_BLOCK_BITS // 64
_BITMAP_COST = 1 + 32 / RANK_BLOCK_BITS


class Level(NamedTuple):
    """One encoding level: ``width``-bit ``chunks``, the ``continues`` bitmap and uint32 ``ranks`` at each block start.

    The last level has no bitmap and no ranks.
    """

    width: int
    chunks: bytes
    continues: bytes
    ranks: bytes


def optimal_chunk_widths(values: np.ndarray, max_levels: int) -> tuple[int, ...]:
    """Return the chunk widths that minimise the encoded size of ``values``."""
    n_bits = max(1, int(values.max(initial=0)).bit_length())
    counts_by_bit = [
        len(values),
        *(np.count_nonzero(values >= 1 << bit) for bit in range(1, n_bits)),
    ]
    # best[low] is the optimal (cost, widths) for all bits from ``low`` up; each pass allows one more level.
    best = [
        (counts_by_bit[low] * (n_bits - low), (n_bits - low,)) for low in range(n_bits)
    ]
    for _ in range(max_levels - 1):
        for low in range(n_bits):
            for high in range(low + 1, n_bits):
                cost = counts_by_bit[low] * (high - low + _BITMAP_COST) + best[high][0]
                if cost < best[low][0]:
                    best[low] = (cost, (high - low, *best[high][1]))
    return best[0][1]


def _pack_chunks(chunks: np.ndarray, width: int) -> bytes:
    """Bit-pack chunks. Each group of 64 fills exactly ``width`` words, so packing is vectorised across groups."""
    groups = (
        np.pad(chunks, (0, -len(chunks) % 64))
        .reshape(-1, 64)
        .T.astype(np.uint64, order="C")
    )
    word_index, shift = np.divmod(np.arange(64) * width, 64)
    shift = shift.astype(np.uint64)[:, None]
    first_in_word = np.flatnonzero(np.diff(word_index, prepend=-1))
    words = np.bitwise_or.reduceat(groups << shift, first_in_word)
    last_in_word = first_in_word[1:] - 1
    words[1:] |= groups[last_in_word] >> 64 - shift[last_in_word]
    # Seven padding bytes let every chunk be read with one eight-byte load.
    return words.T.astype("<u8").tobytes()[: (len(chunks) * width + 7) // 8] + bytes(7)


def _read_chunks(level: Level, indices: np.ndarray) -> np.ndarray:
    words = np.ndarray(len(level.chunks) - 7, "<i8", level.chunks, strides=(1,))
    bit_offsets = indices * level.width
    return words[bit_offsets >> 3] >> (bit_offsets & 7) & (1 << level.width) - 1


def encode(values: np.ndarray, max_levels: int = 3) -> list[Level]:
    """Encode integers in the range 0 to 2^32 - 1."""
    values, levels = values.astype(np.uint32), []
    *inner_widths, last_width = optimal_chunk_widths(values, max_levels)
    for width in inner_widths:
        continues = values >= 1 << width
        bitmap = np.packbits(
            np.pad(continues, (0, -len(values) % RANK_BLOCK_BITS)), bitorder="little"
        )
        popcounts = (
            np.bitwise_count(bitmap.view("<u8")).reshape(-1, _BLOCK_WORDS).sum(axis=1)
        )
        ranks = (np.cumsum(popcounts) - popcounts).astype("<u4")
        levels.append(
            Level(
                width,
                _pack_chunks(values & (1 << width) - 1, width),
                bitmap.tobytes(),
                ranks.tobytes(),
            )
        )
        values = values.compress(continues) >> width
    return [*levels, Level(last_width, _pack_chunks(values, last_width), b"", b"")]


def decode_at(levels: list[Level], indices: np.ndarray) -> np.ndarray:
    """Decode only the values at ``indices``."""
    values = np.zeros(len(indices), np.int64)
    pending = np.arange(len(indices))
    shift = 0
    for level in levels:
        values[pending] |= _read_chunks(level, indices) << shift
        if not level.continues:
            break
        shift += level.width
        continues = (
            np.frombuffer(level.continues, np.uint8)[indices >> 3] >> (indices & 7) & 1
            == 1
        )
        pending, (block, bit_offset) = pending[continues], np.divmod(
            indices[continues], RANK_BLOCK_BITS
        )
        words = np.frombuffer(level.continues, "<u8").reshape(-1, _BLOCK_WORDS)[block]
        ignored_bits = np.clip(
            64 * np.arange(1, _BLOCK_WORDS + 1) - bit_offset[:, None], 0, 64
        ).astype(np.uint64)
        rank_in_block = np.bitwise_count(words << ignored_bits).sum(
            axis=1, dtype=np.int64
        )
        indices = np.frombuffer(level.ranks, "<u4")[block] + rank_in_block
    return values


def decode(levels: list[Level], count: int) -> np.ndarray:
    """Decode all ``count`` values. Sequential decoding does not need the rank directory."""
    level, *remaining_levels = levels
    values = _read_chunks(level, np.arange(count))
    if remaining_levels:
        bitmap = np.unpackbits(
            np.frombuffer(level.continues, np.uint8), count=count, bitorder="little"
        )
        continuation_indices = np.flatnonzero(bitmap.view(bool))
        values[continuation_indices] |= (
            decode(remaining_levels, len(continuation_indices)) << level.width
        )
    return values
