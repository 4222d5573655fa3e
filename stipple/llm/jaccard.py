"""Near-duplicate detection using an exact Jaccard similarity join on word shingle sets.

Shingles are ranked by document frequency, which also identifies those unique to one document.
Documents with too many unique shingles cannot match and are pruned. The rest are grouped into
equivalence classes of identical sets, which go through the size-aware join in ``set_join``.
Shingles are compared by their 64-bit hashes.
"""

import hashlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stipple.llm import set_join
from stipple.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    segment_ids,
    run_start_mask,
    segment_sums,
)
from stipple.llm.blocks import BLOCK_BYTES, Blocks, log_frequencies
from stipple.llm.components import connected_components
from stipple.llm.frames import (
    column,
    restore_columns,
    stash_columns,
    stored,
    iter_value_slices,
)
from stipple.llm.texts import TextBatch, window_hashes
from stipple.operators.skew import salted_join


class SimilarityConfig(NamedTuple):
    """Settings for the Jaccard similarity join.

    ``words`` is the shingle width, and ``percent`` is the similarity threshold, which must exceed
    50. ``boundary`` is the maximum size of a light set in the join, and ``block_bytes`` is the
    amount of text a task holds at once. The last two do not affect results.
    """

    words: int = 5
    percent: int = 80
    boundary: int | None = None
    block_bytes: int = BLOCK_BYTES


def _hash_slice_shingles(values: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    texts = TextBatch(values)
    texts.bytes |= ((texts.bytes >= ord("A")) & (texts.bytes <= ord("Z"))).view(
        np.uint8
    ) << 5
    words = texts.words()
    # Pad texts shorter than the shingle width so that they produce one shingle.
    padding = np.where(words.counts > 0, np.maximum(width - words.counts, 0), 0)
    hashes = np.insert(
        texts.hashes(words.starts, words.ends), words.bounds[1:].repeat(padding), 0
    )
    shingles, _ = window_hashes(hashes, sizes_to_offsets(words.counts + padding), width)
    counts = np.maximum(words.counts + padding - width + 1, 0)
    offsets = sizes_to_offsets(counts)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    is_first = run_start_mask(shingles, segment_ids(counts))
    return shingles[is_first], segment_sums(is_first, offsets)


def _hash_shingles(block: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, and the count per text."""
    slices = iter_value_slices(block["text"].combine_chunks())
    return tuple(
        map(
            np.concatenate,
            zip(*(_hash_slice_shingles(text_slice, width) for text_slice in slices)),
        )
    )


def _build_shingle_sets(
    block: pa.Table, responses: pa.Table, config: SimilarityConfig, num_blocks: int
) -> pa.Table:
    shingles, sizes = _hash_shingles(block, config.words)
    levels = log_frequencies(shingles, responses, num_blocks)
    offsets = sizes_to_offsets(sizes)
    shared_counts = segment_sums(levels > 0, offsets)
    shared_counts[
        (100 * shared_counts < config.percent * sizes)
        | block["id"].is_null().to_numpy()
    ] = 0
    digests = [None] * len(block)
    tokens = [shingles[:0]]
    for row in np.flatnonzero(shared_counts):
        doc_slice = slice(offsets[row], offsets[row + 1])
        digests[row] = hashlib.blake2b(shingles[doc_slice], digest_size=16).digest()
        tokens.append(
            shingles[doc_slice][
                np.argsort(levels[doc_slice], kind="stable")[-shared_counts[row] :]
            ]
        )
    tokens_by_frequency = to_list_array(
        np.concatenate(tokens).view(np.int64), sizes_to_offsets(shared_counts)
    )
    columns = [block["id"], sizes, pa.array(digests, pa.binary()), tokens_by_frequency]
    return pa.table(columns, ["id", "size", "digest", "tokens"])


def _build_equivalence_classes(
    docs: DataFrame, config: SimilarityConfig, id_column: str, text_column: str
) -> tuple[DataFrame, DataFrame]:
    """Return each document's ``size`` and ``digest``, and one set per digest, keyed by min id."""
    if not 50 < config.percent <= 100 or config.words < 1:
        raise ValueError("percent must be from 51 to 100, and a shingle needs a word")
    text = column(text_column).cast("string").cast("binary")
    input_df = docs.select(
        column(id_column).cast("long").alias("id"), text.alias("text")
    )
    blocks = Blocks(input_df, config.block_bytes)
    num_blocks = blocks.count
    members = blocks.receive(
        blocks.census(lambda block: _hash_shingles(block, config.words)[0]),
        lambda block, responses: _build_shingle_sets(
            block, responses, config, num_blocks
        ),
        "id long, size long, digest binary, tokens array<long>",
    )
    members = stored(members)
    digest_groups = members.filter(F.col("digest").isNotNull()).groupBy("digest")
    agg_exprs = (F.first(name).alias(name) for name in ("size", "tokens"))
    return members.drop("tokens"), stored(
        digest_groups.agg(F.min("id").alias("id"), *agg_exprs)
    )


def _with_class_ids(members: DataFrame, sets: DataFrame, how: str) -> DataFrame:
    class_ids = sets.select("digest", F.col("id").alias("class_id"))
    return salted_join(members, class_ids, "digest", ["id"], how)


def find_similar_classes(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """Return each document's ``class_id`` and all pairs of similar classes.

    A class contains documents with identical shingle sets and is labelled by its minimum id. Pairs
    have the columns ``a``, ``b``, ``overlap`` and ``union``. Edge cases are handled as in
    ``find_duplicate_groups``. Prefer that function for large clusters of near-duplicates, which
    produce many pairs.
    """
    members, sets = _build_equivalence_classes(docs, config, id_column, text_column)
    membership = _with_class_ids(members, sets, "left").select(
        F.col("id").alias(id_column), F.coalesce("class_id", "id").alias("class_id")
    )
    return membership, set_join.find_similar_pairs(
        sets, config.percent, config.boundary
    )


def _find_components(
    members: DataFrame, sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    candidates = members.filter(F.col("digest").isNotNull())
    membership_edges = _with_class_ids(candidates, sets, "inner").select(
        "id", "class_id"
    )
    similarity_edges = set_join.find_spanning_edges(
        sets, config.percent, config.boundary
    )
    return connected_components(similarity_edges.union(membership_edges))


def find_duplicate_groups(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_shingles`` and ``component_id`` (the minimum id in its component).

    Shingles cover the full text, with ASCII letters lowercased. A text shorter than the shingle
    width yields one shingle. A null text, or one without words, yields none and matches nothing.
    The similarity threshold is inclusive. Rows that share an id are treated as one document, which
    can match on any of its texts. A row with a null id matches nothing and has a null component.
    Empty input yields no rows. Only the id and text columns are read.
    """
    members, sets = _build_equivalence_classes(docs, config, id_column, text_column)
    return members.join(_find_components(members, sets, config), "id", "left").select(
        F.col("id").alias(id_column),
        F.col("size").alias("n_shingles"),
        F.coalesce("component", "id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate ``docs``, keeping the minimum id of each group from ``find_duplicate_groups``.

    If several rows share that id, the one whose text sorts first is kept. Rows with a null id are
    always kept. All columns are returned unchanged.
    """
    duplicate_ids = _find_components(
        *_build_equivalence_classes(docs, config, id_column, text_column), config
    ).select("id")
    stashed_df = stash_columns(docs, id=column(id_column).cast("long"))
    text = F.col(
        f"_{[name.lower() for name in docs.columns].index(text_column.lower())}"
    )
    canonical_df = stashed_df.filter(F.col("id").isNotNull()).join(
        duplicate_ids, "id", "left_anti"
    )
    row_number = F.row_number().over(
        Window.partitionBy("id").orderBy(text.asc_nulls_last())
    )
    deduplicated_df = (
        canonical_df.withColumn("place", row_number)
        .filter(F.col("place") == 1)
        .drop("place")
    )
    return restore_columns(
        deduplicated_df.unionByName(stashed_df.filter(F.col("id").isNull())), docs
    )
