"""Approximate nearest neighbour search by inner product, using a random-projection forest.

The forest is fitted on a bounded sample and broadcast, and every vector is assigned to one leaf
per tree. Each query selects leaves to probe from a priority queue shared by all trees. Queries and
vectors are then co-partitioned by leaf, and the candidates are reranked with exact scores. The
number of leaves to probe is tuned by measuring recall against brute-force search.
"""

import logging
import math
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stipple.cluster import MAX_TASKS, repartition_small_input
from stipple.llm.arrays import to_list_array, concat_ranges, run_offsets, run_start_mask
from stipple.llm.frames import column, sample_by_hash, stored, with_computed_columns
from stipple.llm.projection_forest import Forest
from stipple.sources.literals import create_dataframe

RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"

# A leaf with more vectors or queries than this is split into multiple tiles for scoring.
_TILE_ROWS = 1024
_SAMPLES_PER_LEAF = 16
_PAIRS_PER_TASK = 1 << 28
_PARTIAL_SCHEMA = "query_id long, found array<struct<negated: double, vec_id: long>>"

log = logging.getLogger("stipple")


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    list_array = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return (
        list_array.flatten().to_numpy().reshape(len(list_array), -1).astype(np.float64)
    )


def _filter_valid_vectors(
    rows: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Return ``id``, ``vector`` and ``norm`` for rows with an id and a finite, non-zero vector."""
    vector = column(vector_column)
    norm = F.sqrt(F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + F.pow(x, 2)))
    with_norm = rows.select(column(id_column).cast("long"), vector, norm).toDF(
        "id", "vector", "norm"
    )
    return with_norm.filter(
        F.col("id").isNotNull() & F.col("norm").between(1e-150, 1e150)
    )


class _TopKAccumulator:
    """Track the running top ``k`` candidates for each query within one task."""

    def __init__(self, k: int):
        self.k = k
        self._found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        self._held, self._limit = 0, 1 << 14
        self._floors: dict[int, float] = {}

    def add(self, queries: pa.Table, rows: pa.Table) -> None:
        """Score a tile: prefilter pairs with a matrix product, then rescore by sequential sum."""
        query_ids = queries["id"].to_numpy()
        ids = rows["id"].to_numpy()
        left = _to_matrix(queries["vector"])
        right = _to_matrix(rows["vector"])
        approx_scores = np.where(query_ids[:, None] == ids, -np.inf, left @ right.T)
        thresholds = np.array(
            [self._floors.get(query_id, -1e300) for query_id in query_ids.tolist()]
        )
        if len(ids) > self.k and len(set(ids.tolist())) == len(ids):
            thresholds = np.maximum(
                thresholds, np.partition(approx_scores, -self.k, axis=1)[:, -self.k]
            )
        tolerance = (
            1e-12 * np.linalg.norm(left, axis=1) * np.linalg.norm(right, axis=1).max()
        )
        candidate_pairs = np.argwhere(
            approx_scores >= (thresholds - tolerance)[:, None]
        )
        for start in range(0, len(candidate_pairs), 1 << 13):
            query_idx, row_idx = candidate_pairs[start : start + (1 << 13)].T
            scores = np.cumsum(left[query_idx] * right[row_idx], axis=1)[:, -1].copy()
            self._found.append((query_ids[query_idx], ids[row_idx], scores))
        self._held += len(candidate_pairs)
        if self._held > self._limit:
            self._trim()

    def _trim(self) -> None:
        query_ids, ids, scores = map(np.concatenate, zip(*self._found))
        order = np.lexsort((ids, -scores, query_ids))
        order = order[run_start_mask(query_ids[order], ids[order], scores[order])]
        ranks = concat_ranges(0, np.diff(run_offsets(query_ids[order])))
        top_k_idx = order[ranks < self.k]
        kth_idx = order[ranks == self.k - 1]
        self._found = [(query_ids[top_k_idx], ids[top_k_idx], scores[top_k_idx])]
        self._floors = dict(zip(query_ids[kth_idx].tolist(), scores[kth_idx].tolist()))
        self._held, self._limit = len(top_k_idx), max(self._limit, 2 * len(top_k_idx))

    def is_large(self) -> bool:
        """Return whether the accumulator is large enough to be flushed and reset."""
        return self._limit > 1 << 21

    def result(self) -> pa.RecordBatch:
        """Return the top ``k`` candidates as one row per query."""
        self._trim()
        query_ids, ids, scores = self._found[0]
        offsets = run_offsets(query_ids)
        candidates = pa.StructArray.from_arrays(
            [0.0 - scores, ids], ["negated", "vec_id"]
        )
        return pa.record_batch(
            {
                "query_id": query_ids[offsets[:-1]],
                "found": to_list_array(candidates, offsets),
            }
        )


def _compute_top_k(
    tiles: Iterator[tuple[pa.Table, pa.Table]], k: int
) -> Iterator[pa.RecordBatch]:
    accumulator = _TopKAccumulator(k)
    for queries, rows in tiles:
        if len(queries) and len(rows):
            accumulator.add(queries, rows)
        if accumulator.is_large():
            yield accumulator.result()
            accumulator = _TopKAccumulator(k)
    yield accumulator.result()


def _iter_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Table, pa.Table]]:
    """Yield each tile's queries and indexed rows. Input must be sorted by tile, queries last."""

    def split_by_tile(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        offsets = run_offsets(batch["tile"].to_numpy()).tolist()
        return (batch[start:end] for start, end in zip(offsets, offsets[1:]))

    chunks = (chunk for batch in batches for chunk in split_by_tile(batch))
    for _, tile_chunks in groupby(chunks, key=lambda chunk: chunk["tile"][0].as_py()):
        tile = pa.Table.from_batches(list(tile_chunks))
        num_indexed = len(tile) - np.count_nonzero(tile["is_query"].to_numpy())
        yield tile[num_indexed:], tile[:num_indexed]


def _merge_top_k(partial_results: DataFrame, k: int, repeats: int) -> DataFrame:
    """Merge each query's per-task top-k lists. A candidate appears in at most ``repeats`` lists."""

    def merge_by(df: DataFrame, *keys: Column | str) -> DataFrame:
        candidates = F.slice(
            F.sort_array(F.flatten(F.collect_list("found"))), 1, k * repeats
        )
        return df.groupBy(*keys).agg(
            F.slice(F.array_distinct(candidates), 1, k).alias("found")
        )

    # Use a salted two-stage aggregation to handle skew: a query that probes a heavily duplicated
    # vector receives partial results from many tasks.
    salt = F.pmod(F.xxhash64(F.col("found")[0]), F.lit(64)).alias("share")
    top_k = merge_by(merge_by(partial_results, "query_id", salt), "query_id")
    return top_k.select("query_id", F.posexplode("found")).select(
        "query_id",
        (F.col("pos") + 1).alias("rank"),
        "col.vec_id",
        (0.0 - F.col("col.negated")).alias("score"),
    )


def _select_probe_leaves(
    forest: Forest, leaf_sizes: np.ndarray, query: np.ndarray, min_leaves: int, k: int
) -> list[int]:
    """Select ``min_leaves`` non-empty leaves, adding more until one tree yields over ``k`` rows."""
    leaves, rows_by_tree = [], [0] * len(forest.cuts)
    for leaf in forest.walk(query):
        if size := leaf_sizes.item(leaf):
            leaves.append(leaf)
            rows_by_tree[leaf // forest.cuts.shape[1]] += size
            if len(leaves) >= min_leaves and max(rows_by_tree) > k:
                break
    return leaves


def _rows_per_leaf(filed: DataFrame, leaves: int) -> np.ndarray:
    leaf_counts = (
        filed.select(F.explode("leaves").alias("leaf"))
        .groupBy("leaf")
        .count()
        .toArrow()
    )
    leaf_sizes = np.zeros(leaves, np.int64)
    leaf_sizes[leaf_counts["leaf"].to_numpy()] = leaf_counts["count"].to_numpy()
    return leaf_sizes


class Index(NamedTuple):
    """A broadcast forest, all valid vectors with their leaf assignments, and the leaf sizes."""

    forest: Broadcast
    filed: DataFrame
    sizes: np.ndarray

    def _own_kind(self, queries: DataFrame) -> DataFrame:
        """Filter queries to the index's dimension and deduplicate, as copies would share a tile."""
        dim = self.forest.value.planes.shape[2] - 1
        return queries.filter(F.size("vector") == dim).select("id", "vector").distinct()

    def brute_force(self, queries: pa.Table, k: int) -> DataFrame:
        """Find the exact neighbours of a small set of queries in one full scan."""

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            starts = (
                (b, start) for b in batches for start in range(0, len(b), _TILE_ROWS)
            )
            return _compute_top_k(
                ((queries, b.slice(start, _TILE_ROWS)) for b, start in starts), k
            )

        return _merge_top_k(
            self.filed.select("id", "vector").mapInArrow(scan, _PARTIAL_SCHEMA), k, 1
        )

    def leaves_for_recall(
        self, queries: DataFrame, k: int, recall: float, probes: int
    ) -> int:
        """Return the minimum leaf count that reaches ``recall`` on ``probes`` sampled queries."""
        sample = sample_by_hash(self._own_kind(queries), probes, "id").toArrow()
        ground_truth = self.brute_force(sample, k).select(
            "query_id", F.col("vec_id").alias("id")
        )
        neighbour_leaves = (
            self.filed.join(F.broadcast(ground_truth), "id")
            .select("query_id", "leaves")
            .collect()
        )
        if not neighbour_leaves:
            return 1
        leaves_by_query: dict[int, list[set[int]]] = {}
        for query_id, leaves in neighbour_leaves:
            leaves_by_query.setdefault(query_id, []).append(set(leaves))
        hit_ranks = []
        for query_id, query in zip(
            sample["id"].to_pylist(), _to_matrix(sample["vector"])
        ):
            missing, leaf_rank = leaves_by_query.pop(query_id, []), 0
            non_empty_leaves = (
                leaf for leaf in self.forest.value.walk(query) if self.sizes[leaf]
            )
            while missing:
                leaf, leaf_rank = next(non_empty_leaves), leaf_rank + 1
                remaining = [leaves for leaves in missing if leaf not in leaves]
                hit_ranks += [leaf_rank] * (len(missing) - len(remaining))
                missing = remaining
        num_leaves = int(np.quantile(hit_ranks, recall, method="higher"))
        log.info(
            "%d leaves give a recall of %.3f",
            num_leaves,
            np.mean(np.array(hit_ranks) <= num_leaves),
        )
        return num_leaves

    def search(self, queries: DataFrame, k: int, leaves: int) -> DataFrame:
        """Return the top ``k`` vectors found by probing each query's first ``leaves`` leaves."""
        forest = self.forest
        leaf_sizes = self.sizes
        spark = self.filed.sparkSession

        def select_leaves(vectors: pa.ListArray) -> dict[str, list]:
            probe_leaves = (
                _select_probe_leaves(forest.value, leaf_sizes, q, leaves, k)
                for q in _to_matrix(vectors)
            )
            return {"leaves": list(probe_leaves)}

        valid_queries = repartition_small_input(self._own_kind(queries), "id")
        query_leaves = stored(
            with_computed_columns(
                valid_queries, F.col("vector"), select_leaves, "leaves array<int>"
            )
        )
        query_counts = _rows_per_leaf(query_leaves, len(leaf_sizes))
        grid = np.column_stack(
            [
                np.arange(len(leaf_sizes)),
                -(-np.c_[leaf_sizes, query_counts] // _TILE_ROWS),
            ]
        )
        grid = create_dataframe(
            spark, grid[query_counts > 0].tolist(), "leaf int, down int, across int"
        )

        def assign_tiles(df: DataFrame, is_query: bool) -> DataFrame:
            hash_axis, replicate_axis = (
                ("across", "down") if is_query else ("down", "across")
            )
            exploded = df.select("id", "vector", F.explode("leaves").alias("leaf"))
            tiled = (
                exploded.join(F.broadcast(grid), "leaf")
                .withColumn(
                    hash_axis, F.pmod(F.xxhash64("id"), F.col(hash_axis)).cast("int")
                )
                .withColumn(
                    replicate_axis,
                    F.explode(F.sequence(F.lit(0), F.col(replicate_axis) - 1)),
                )
            )
            tile = F.xxhash64("leaf", "down", "across").alias("tile")
            return tiled.select(tile, F.lit(is_query).alias("is_query"), "id", "vector")

        estimated_tasks = math.ceil(
            leaf_sizes.astype(np.float64) @ query_counts / _PAIRS_PER_TASK
        )
        num_partitions = max(
            min(estimated_tasks, MAX_TASKS), spark.sparkContext.defaultParallelism
        )
        partial_results = (
            assign_tiles(self.filed, False)
            .union(assign_tiles(query_leaves, True))
            .repartition(num_partitions, "tile")
            .sortWithinPartitions("tile", "is_query")
            .mapInArrow(
                lambda batches: _compute_top_k(_iter_tiles(batches), k), _PARTIAL_SCHEMA
            )
        )
        return _merge_top_k(partial_results, k, len(forest.value.cuts))


def _build_index(
    valid_vectors: DataFrame, trees: int, sample_rows: int, seed: int
) -> Index | None:
    by_dim = valid_vectors.groupBy(F.size("vector").alias("width"))
    dim_stats = by_dim.agg(F.count("*").alias("rows"), F.max("norm").alias("longest"))
    if (most_common := dim_stats.orderBy(F.desc("rows"), "width").first()) is None:
        return None
    vectors = valid_vectors.filter(F.size("vector") == most_common.width).select(
        "id", "vector"
    )
    # Target about sqrt(n) rows per leaf, and sample only as many rows as that depth requires.
    max_leaves = max(min(sample_rows, most_common.rows) // _SAMPLES_PER_LEAF, 1)
    depth = min(round(math.log2(most_common.rows) / 2), max_leaves.bit_length() - 1)
    sample_size = min(2 * _SAMPLES_PER_LEAF << depth, sample_rows)
    sample = _to_matrix(
        sample_by_hash(vectors, sample_size, "id", "vector").toArrow()["vector"]
    )
    local_forest = Forest.grow(sample, most_common.longest, trees, depth, seed)
    forest = valid_vectors.sparkSession.sparkContext.broadcast(local_forest)

    def assign_leaves(values: pa.ListArray) -> dict[str, pa.Array]:
        leaves = forest.value.leaves_of(_to_matrix(values))
        return {
            "leaves": to_list_array(leaves.ravel(), np.arange(len(leaves) + 1) * trees)
        }

    indexed = stored(
        with_computed_columns(
            vectors.distinct(), F.col("vector"), assign_leaves, "leaves array<int>"
        )
    )
    return Index(forest, indexed, _rows_per_leaf(indexed, local_forest.cuts.size))


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    recall: float = 0.96,
    trees: int = 8,
    sample_rows: int = 262_144,
    probes: int = 256,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return each query's approximate top ``k`` vectors by inner product, as ``RESULT_SCHEMA``.

    All vectors are indexed, but the forest is fitted on at most ``sample_rows`` of them, which also
    bounds its size. The number of leaves to probe is tuned to reach ``recall`` on ``probes``
    sampled queries. Scores are exact in double precision, ties go to the smaller id, and a query is
    never its own neighbour. If there are at most ``k`` candidates, all are returned.

    A row is excluded, as a query or a candidate, if its id is null or its vector is null, empty or
    zero, contains null or non-finite values, or does not have the most common dimension. Rows are
    deduplicated, and queries with the same id share one result. Empty input produces no rows. Only
    the id and vector columns are read.
    """
    index = _build_index(
        _filter_valid_vectors(vectors, id_column, vector_column),
        trees,
        sample_rows,
        seed,
    )
    if index is None:
        return create_dataframe(vectors.sparkSession, [], RESULT_SCHEMA)
    valid_queries = _filter_valid_vectors(queries, id_column, vector_column)
    return index.search(
        valid_queries, k, index.leaves_for_recall(valid_queries, k, recall, probes)
    )
