"""Multikey quicksort (Bentley and Sedgewick, 1997), vectorized across all unsorted ranges."""

import numpy as np

from stipple.llm.arrays import sizes_to_offsets, segment_ids, concat_ranges


def multikey_quicksort(
    keys: np.ndarray, offsets: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Sort matrix rows lexicographically, optionally within segments delimited by ``offsets``.

    Returns the sort order and the longest common prefix (LCP) array: the number of leading columns
    each sorted row shares with the previous one, or 0 at a segment start. Each range is three-way
    partitioned on one column around a random pivot, and only the rows equal to the pivot advance
    to the next column.
    """
    num_rows, num_columns = keys.shape
    flat_keys = keys.ravel()
    rng = np.random.default_rng(0)
    offsets = np.array([0, num_rows]) if offsets is None else offsets
    order = np.arange(num_rows)
    lcp = np.full(num_rows + 1, num_columns)
    lcp[offsets] = 0
    starts, sizes = offsets[:-1], np.diff(offsets)
    columns = np.zeros(len(starts), np.int64)
    while (is_active := (sizes > 1) & (columns < num_columns)).any():
        starts, sizes, columns = starts[is_active], sizes[is_active], columns[is_active]
        range_ids, rows = segment_ids(sizes), order[concat_ranges(starts, sizes)]
        values = flat_keys[rows * num_columns + columns[range_ids]]
        pivots = values[sizes_to_offsets(sizes)[:-1] + rng.integers(sizes)][range_ids]
        masks = values < pivots, values == pivots, values > pivots

        part_sizes = np.stack(
            [np.bincount(range_ids[mask], minlength=len(starts)) for mask in masks]
        )
        part_starts = starts + part_sizes.cumsum(axis=0) - part_sizes
        for mask, part_start, part_size in zip(masks, part_starts, part_sizes):
            order[concat_ranges(part_start, part_size)] = rows[mask]
            is_boundary = (part_size > 0) & (part_start > starts)
            lcp[part_start[is_boundary]] = columns[is_boundary]
        starts, sizes = part_starts.ravel(), part_sizes.ravel()
        columns = np.concatenate([columns, columns + 1, columns])
    return order, lcp[:num_rows]
