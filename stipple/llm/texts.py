"""Vectorized splitting and hashing of words and lines over a batch of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from stipple.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    from_binary_array,
    mix64,
    concat_ranges,
)

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


class Spans(NamedTuple):
    """Byte ranges in a batch. The spans of text ``i`` are at ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of spans in each text."""
        return np.diff(self.bounds)


class TextBatch:
    """The concatenated UTF-8 bytes of a batch of texts. Null texts are treated as empty."""

    def __init__(self, values: pa.Array | pa.ChunkedArray):
        content, self.bounds = from_binary_array(values)
        padded = np.concatenate([content, np.zeros(8, np.uint8)])
        self.bytes = padded[: len(content)]
        # View the eight bytes starting at each position as a little-endian uint64.
        self.octets = np.ndarray(len(content) + 1, "<u8", padded, strides=1)

    def is_in_word(self) -> np.ndarray:
        """Return a mask of the bytes that match ``WORD_PATTERN``."""
        return (self.bytes != 0x20) & ((self.bytes < 0x09) | (self.bytes > 0x0D))

    def stretches(self, mask: np.ndarray) -> Spans:
        """Find the maximal runs of bytes selected by ``mask``, split at text boundaries."""
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[self.bounds] = False
        starts = np.flatnonzero(mask & ~continues_run[:-1])
        ends = np.flatnonzero(mask & ~continues_run[1:]) + 1
        return Spans(starts, ends, np.searchsorted(starts, self.bounds))

    def words(self) -> Spans:
        """Return the spans that match ``WORD_PATTERN``."""
        return self.stretches(self.is_in_word())

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash over all the bytes in each range."""
        lengths = ends - starts
        sums = mix64(self.octets[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        long_ranges = np.flatnonzero(lengths > 8)
        extra_chunks = (lengths[long_ranges] - 1) // 8
        chunk_idx = concat_ranges(1, extra_chunks)
        positions = np.repeat(starts[long_ranges], extra_chunks) + 8 * chunk_idx
        chunk_sizes = np.minimum(
            np.repeat(ends[long_ranges], extra_chunks) - positions, 8
        )
        chunk_hashes = mix64(
            (self.octets[positions] & _LOW_BYTE_MASKS[chunk_sizes])
            + chunk_idx.view(np.uint64) * GOLDEN_GAMMA
        )
        sums[long_ranges] += np.add.reduceat(
            chunk_hashes, sizes_to_offsets(extra_chunks)[:-1]
        )
        return mix64(sums + lengths.astype(np.uint64))


def window_hashes(
    word_hashes: np.ndarray, bounds: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and start index of every ``width``-word n-gram within a single text."""
    counts = np.maximum(np.diff(bounds) - width + 1, 0)
    starts = concat_ranges(bounds[:-1], counts)
    num_windows = max(len(word_hashes) - width + 1, 0)
    rolling_hashes = word_hashes[:num_windows].copy()
    for step in range(1, width):
        rolling_hashes *= GOLDEN_GAMMA
        rolling_hashes += word_hashes[step : step + num_windows]
    return mix64(rolling_hashes[starts]), starts
