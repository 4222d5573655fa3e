"""Build and compare sparse suffixes that cover every window of a text.

A *window* is a substring of the minimum repeat length. Each window selects an *anchor* position
using only its own bytes (its minimizer; Roberts et al., 2004), so equal windows select the same
offset. The suffix at an anchor starts with its leading *token*. It is truncated at the end of the
last window that selected it, and includes left context back to the start of the first. About 35
windows of 100 bytes share one suffix, which keeps the shuffle size manageable.
"""

from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from stipple.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    mix64,
    segment_ids,
    concat_ranges,
    run_offsets,
    run_start_mask,
    slices_by_weight,
)
from stipple.llm.multikey import multikey_quicksort
from stipple.llm.texts import TextBatch

REPEAT_DTYPE = np.dtype([("block", "<i4"), ("start", "<u4"), ("end", "<u4")])

_POSITIONS_PER_SLICE = 1 << 15
_WINDOWS_PER_SLICE = 1 << 17
_POSITION_MASK = np.uint64(0xFFFFFFFF)


class Anchors(NamedTuple):
    """Anchor positions, each selected by windows starting ``lowest`` to ``highest`` bytes back."""

    places: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray
    texts: np.ndarray

    def take(self, selection: np.ndarray | slice) -> "Anchors":
        """Select anchors by index array, boolean mask or slice."""
        return Anchors(*(field[selection] for field in self))


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def _to_uint64_keys(rows: np.ndarray) -> np.ndarray:
    """Convert rows of bytes to rows of uint64 keys with the same sort order."""
    return np.ascontiguousarray(rows).view(">u8").astype(np.uint64)


def _to_byte_strings(*fields: np.ndarray) -> np.ndarray:
    joined = np.concatenate(fields, axis=1)
    return joined.view(f"S{joined.shape[1]}").ravel()


def _duplicate_mask(order: np.ndarray, is_group_start: np.ndarray) -> np.ndarray:
    """Flag all but the lowest row index in each group of a sorted order."""
    first_rows = np.minimum.reduceat(order, np.flatnonzero(is_group_start))
    return order != first_rows[np.cumsum(is_group_start) - 1]


def _repeat_ranges(
    suffixes: np.ndarray, rows: np.ndarray, left: np.ndarray, right: np.ndarray
):
    """Return the ranges from ``left`` bytes before to ``right`` bytes after each row's anchor."""
    ranges = np.empty(len(rows), REPEAT_DTYPE)
    positions = suffixes["place"][rows].astype(np.int64)
    ranges["block"] = suffixes["block"][rows]
    ranges["start"], ranges["end"] = positions - left, positions + right
    return ranges


class SuffixFormat:
    """Extracts, partitions and compares suffixes for a given window length."""

    def __init__(self, length: int):
        if not 8 <= length <= 4096:
            raise ValueError("a repeat must be from 8 to 4,096 bytes long")
        self.length = length
        self.token = 8 * max(length // 24, 1)
        self.offsets = length - self.token + 1
        self.before = -(-(self.offsets - 1) // 8) * 8
        self.after = -(-length // 8) * 8
        location_fields = [("id", "<i8"), ("block", "<i4"), ("place", "<u4")]
        context = ("context", "u1", (self.before + self.after,))
        self.record = np.dtype(
            [context, *location_fields, ("lowest", "<i2"), ("highest", "<i2")]
        )

    def anchors(self, texts: TextBatch) -> Anchors:
        """Find the anchors of all windows that do not cross a text boundary."""
        num_windows = max(len(texts.bytes) - self.length + 1, 0)
        minimizers = np.empty(num_windows, np.uint32)
        for start in range(0, num_windows, _POSITIONS_PER_SLICE):
            stop = min(start + _POSITIONS_PER_SLICE, num_windows)
            ranks = texts.octets[start : stop + self.offsets - 1] * GOLDEN_GAMMA
            ranks &= ~_POSITION_MASK
            ranks |= np.arange(start, start + len(ranks), dtype=np.uint64)
            minimizers[start:stop] = _sliding_minimum(ranks, self.offsets)
        runs = run_offsets(minimizers).astype(np.int32)
        positions = minimizers[runs[:-1]].astype(np.int32)
        bounds = texts.bounds.astype(np.int32)
        text_ids = np.searchsorted(bounds, positions, "right").astype(np.int32) - 1
        first = np.maximum(runs[:-1], bounds[text_ids])
        last = np.minimum(runs[1:] - 1, bounds[text_ids + 1] - self.length)
        return Anchors(positions, positions - last, positions - first, text_ids).take(
            first <= last
        )

    def token_hashes(self, texts: TextBatch, anchors: Anchors) -> np.ndarray:
        """Hash the leading token at each anchor."""
        chunks = np.array_split(
            anchors.places, len(anchors.places) // _POSITIONS_PER_SLICE + 1
        )
        return np.concatenate(
            [texts.hashes(starts, starts + self.token) for starts in chunks]
        )

    def cut(
        self, texts: TextBatch, anchors: Anchors, ids: np.ndarray, block: int
    ) -> Iterator[np.ndarray]:
        """Yield the suffix records at ``anchors`` in bounded batches, always at least one batch."""
        width = self.before + self.after
        contexts = sliding_window_view(
            np.pad(texts.bytes, (self.before, self.after)), width
        )
        distance = np.arange(-self.before, self.after, dtype=np.int16)
        batch_size = max((16 << 20) // width, 1)
        for start in range(0, max(len(anchors.places), 1), batch_size):
            batch = anchors.take(slice(start, start + batch_size))
            suffixes = np.empty(len(batch.places), self.record)
            suffixes["id"], suffixes["block"] = ids[batch.texts], block
            suffixes["place"], suffixes["lowest"], suffixes["highest"], _ = batch
            in_window = distance >= -suffixes["highest"][:, None]
            in_window &= distance < self.length - suffixes["lowest"][:, None]
            suffixes["context"] = contexts[batch.places] * in_window
            yield suffixes

    def _tokens(self, suffixes: np.ndarray) -> np.ndarray:
        return suffixes["context"][:, self.before : self.before + self.token]

    def _windows(
        self, suffixes: np.ndarray, rows: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        shifted = sliding_window_view(suffixes["context"], self.after, axis=1)
        windows = shifted[rows, self.before - offsets]
        windows[:, self.length :] = 0
        return windows

    def token_keys(self, suffixes: np.ndarray) -> np.ndarray:
        """Return the leading tokens as sortable byte strings."""
        return _to_byte_strings(self._tokens(suffixes))

    def window_keys(self, suffixes: np.ndarray, rows: np.ndarray, offsets: np.ndarray):
        """Build sort keys that order windows by token, offset, content and document id."""
        int_keys = np.stack(
            [offsets, suffixes["id"][rows] ^ np.int64(-(2**63))], axis=1
        )
        offset, doc_id = np.hsplit(int_keys.astype(">i8").view(np.uint8), 2)
        content = self._windows(suffixes, rows, offsets)
        return _to_byte_strings(self._tokens(suffixes)[rows], offset, content, doc_id)

    def route(
        self, suffixes: np.ndarray, splitters: "Splitters"
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Range-partition suffixes by leading token, yielding (bucket ids, suffixes) pairs.

        Each splitter is the inclusive upper bound of a range of buckets. If a splitter falls within
        a token's suffixes, they are partitioned per window, so even a hot token can be spread out.
        """

        def bucketize(
            range_ids: np.ndarray, routed: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            sub_buckets = (
                mix64(_to_uint64_keys(self._tokens(routed)).sum(axis=1))
                % splitters.buckets_per_range
            )
            return (
                range_ids * splitters.buckets_per_range + sub_buckets.astype(np.int64),
                routed,
            )

        tokens = self.token_keys(suffixes)
        range_ids = np.searchsorted(splitters.tokens, tokens)
        is_split = range_ids < np.searchsorted(splitters.tokens, tokens, "right")
        yield bucketize(range_ids[~is_split], suffixes[~is_split])
        to_split = suffixes[is_split]
        sizes = (to_split["highest"] - to_split["lowest"] + 1).astype(np.int64)
        for chunk in slices_by_weight(sizes, _WINDOWS_PER_SLICE):
            rows = segment_ids(sizes[chunk])
            offsets = concat_ranges(to_split["lowest"][chunk], sizes[chunk])
            range_ids = np.searchsorted(
                splitters.keys, self.window_keys(to_split[chunk], rows, offsets)
            )
            runs = run_offsets(rows, range_ids)
            fragments = to_split[chunk][rows[runs[:-1]]]
            fragments["lowest"], fragments["highest"] = (
                offsets[runs[:-1]],
                offsets[runs[1:] - 1],
            )
            yield bucketize(range_ids[runs[:-1]], fragments)

    def sort(self, suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sort and deduplicate suffixes given in corpus order, keeping the first occurrence.

        Returns the retained row indices in suffix order, the longest common prefix (LCP) of each
        with its predecessor in 8-byte words, and the byte ranges of the duplicates.
        """
        keys = np.empty((len(suffixes), (self.before + self.after) // 8 + 1), np.uint64)
        keys[:, :-1] = np.roll(
            _to_uint64_keys(suffixes["context"]), -self.before // 8, axis=1
        )
        keys[:, -1] = suffixes["lowest"].astype(np.int64) << 16 | suffixes["highest"]
        order, lcp = multikey_quicksort(keys)
        is_group_start = lcp < keys.shape[1]
        is_duplicate = _duplicate_mask(order, is_group_start)
        duplicates = order[is_duplicate]
        extents = (
            suffixes["highest"][duplicates],
            self.length - suffixes["lowest"][duplicates],
        )
        return (
            order[~is_duplicate],
            lcp[is_group_start],
            _repeat_ranges(suffixes, duplicates, *extents),
        )

    def repeats(self, suffixes: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the byte ranges of all windows that duplicate an earlier window in ``suffixes``.

        Two windows can be equal only if their suffixes match up to the end of the window, so they
        are adjacent in suffix order. Each candidate group is then sorted by full window content.
        """
        suffixes = suffixes[np.lexsort((suffixes["place"], suffixes["id"]))]
        rows, lcp, duplicate_ranges = self.sort(suffixes)
        yield duplicate_ranges
        is_new_token = lcp < self.token // 8
        shares_token = ~(is_new_token & np.roll(is_new_token, -1))
        rows, lcp = rows[shares_token], lcp[shares_token]
        min_offsets = suffixes["lowest"][rows]
        max_offsets = suffixes["highest"][rows]
        batch_size = max(8 * _WINDOWS_PER_SLICE // max(len(rows), 1), 1)
        for start in range(0, self.offsets, batch_size):
            offsets = np.arange(start, min(start + batch_size, self.offsets))[:, None]
            group_ids = np.cumsum(lcp < (self.length - offsets) // 8)
            candidates = np.flatnonzero(
                (min_offsets <= offsets) & (offsets <= max_offsets)
            )
            is_group_start = run_start_mask(group_ids[candidates])
            candidates = candidates[~(is_group_start & np.roll(is_group_start, -1))]
            offset_idx, row_idx = np.divmod(candidates, max(len(rows), 1))
            yield from self._later_windows(
                suffixes, rows[row_idx], start + offset_idx, group_ids[candidates]
            )

    def _later_windows(
        self,
        suffixes: np.ndarray,
        rows: np.ndarray,
        offsets: np.ndarray,
        group_ids: np.ndarray,
    ) -> Iterator[np.ndarray]:
        bounds = run_offsets(group_ids)
        sizes = np.diff(bounds)
        for group_slice in slices_by_weight(sizes, _WINDOWS_PER_SLICE):
            chunk = slice(bounds[group_slice.start], bounds[group_slice.stop])
            keys = _to_uint64_keys(self._windows(suffixes, rows[chunk], offsets[chunk]))
            order, lcp = multikey_quicksort(keys, sizes_to_offsets(sizes[group_slice]))
            duplicates = order[_duplicate_mask(rows[chunk][order], lcp < keys.shape[1])]
            left = offsets[chunk][duplicates]
            yield _repeat_ranges(
                suffixes, rows[chunk][duplicates], left, self.length - left
            )


class Splitters(NamedTuple):
    """Sorted corpus windows, each the inclusive upper bound of one range of buckets."""

    suffixes: np.ndarray
    keys: np.ndarray
    tokens: np.ndarray
    buckets_per_range: int

    @property
    def buckets(self) -> int:
        """The total number of buckets across all ranges."""
        return (len(self.keys) + 1) * self.buckets_per_range

    @classmethod
    def choose(
        cls,
        fmt: SuffixFormat,
        sample: TextBatch,
        ids: np.ndarray,
        num_ranges: int,
        buckets_per_range: int,
    ) -> Self:
        """Choose splitters for ``num_ranges`` even ranges from a sample of one window per text."""
        suffixes = np.concatenate(
            list(fmt.cut(sample, fmt.anchors(sample), ids, block=-1))
        )
        keys = fmt.window_keys(suffixes, np.arange(len(suffixes)), suffixes["lowest"])
        ranks = np.arange(1, num_ranges if len(keys) else 1) * len(keys) // num_ranges
        selected = np.argsort(keys)[ranks]
        tokens = fmt.token_keys(suffixes[selected])
        return cls(suffixes[selected], keys[selected], tokens, buckets_per_range)
