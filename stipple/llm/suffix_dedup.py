"""Exact substring deduplication with a distributed suffix sort (based on Lee et al., 2022).

1. Choose splitters from a sample of the corpus.
2. Extract the suffixes of each block of documents (see ``suffixes``). A global frequency count
   identifies leading tokens that occur only once; their suffixes cannot match and are not shuffled.
3. Range-partition the remaining suffixes by leading token. The number of splitters is capped, so
   larger corpora subdivide each range by token into several buckets to keep bucket sizes stable.
4. Sort each bucket with multikey quicksort and compare adjacent suffixes. The previous range's last
   window is its splitter, so comparing across the boundary needs no extra shuffle.
5. Send the duplicate byte ranges back to their source blocks and remove them.

Bytes are compared, not hashes, so the result is exact.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stipple.llm.arrays import (
    to_binary_array,
    to_list_array,
    sizes_to_offsets,
    from_binary_array,
)
from stipple.llm.blocks import (
    BLOCK_BYTES,
    Blocks,
    pack_by_destination,
    group_by_bucket,
    log_frequencies,
    map_groups,
)
from stipple.llm.frames import column, restore_columns, stash_columns
from stipple.llm.suffixes import REPEAT_DTYPE, Splitters, SuffixFormat
from stipple.llm.texts import TextBatch

_SAMPLES_PER_BUCKET = 64
# Limits on the number of broadcast splitters and of sampled windows collected on the driver.
_MAX_RANGES = 200_000
_MAX_SAMPLES = 8 * _MAX_RANGES

_SPANS_SCHEMA = "spans array<struct<start: long, end: long>>"


def _sample_splitters(
    df: DataFrame, fmt: SuffixFormat, total_bytes: int, num_buckets: int
):
    sample_size = min(_SAMPLES_PER_BUCKET * num_buckets, _MAX_SAMPLES)
    stride = F.lit(total_bytes // sample_size + 1)
    first = F.pmod(F.xxhash64("id"), stride) + 1
    last = F.length("text") - fmt.length + 1
    windows = F.transform(
        F.sequence(first, last, stride),
        lambda pos: F.substring("text", pos.cast("int"), fmt.length),
    )
    sample = (
        df.where(F.col("id").isNotNull() & (first <= last))
        .select("id", F.explode_outer(windows).alias("window"))
        .orderBy(F.xxhash64("id", "window"))
        .limit(sample_size)
        .toArrow()
    )
    ids = sample["id"].to_numpy()
    num_ranges = min(num_buckets, _MAX_RANGES)
    return Splitters.choose(
        fmt, TextBatch(sample["window"]), ids, num_ranges, -(-num_buckets // num_ranges)
    )


def _sort_by_id_and_text(block: pa.Table) -> pa.Table:
    return block.sort_by([("id", "ascending"), ("text", "ascending")])


def _get_texts_with_ids(block: pa.Table) -> tuple[TextBatch, np.ndarray]:
    """Return the texts and ids of rows with a non-null id."""
    rows = _sort_by_id_and_text(block.select(["id", "text"]))[
        : len(block) - block["id"].null_count
    ]
    return TextBatch(rows["text"]), rows["id"].to_numpy()


def _partition_suffixes(
    block: pa.Table,
    frequencies: pa.Table,
    fmt: SuffixFormat,
    splitters: Splitters,
    num_blocks: int,
) -> pa.Table:
    """Partition a block's suffixes into buckets, resolving local duplicates so each is sent once."""
    (texts, ids), block_id = _get_texts_with_ids(block), block["block"][0].as_py()
    anchors = fmt.anchors(texts)
    tokens = fmt.token_hashes(texts, anchors)
    shared_indices = np.flatnonzero(log_frequencies(tokens, frequencies, num_blocks))
    sorted_anchors = anchors.take(
        shared_indices[np.argsort(tokens[shared_indices], kind="stable")]
    )
    routed, local_repeats = [], []
    for suffixes in fmt.cut(texts, sorted_anchors, ids, block_id):
        distinct, _, repeats = fmt.sort(suffixes)
        routed += fmt.route(suffixes[distinct], splitters)
        local_repeats.append(repeats)
    buckets, suffixes = map(np.concatenate, zip(*routed))
    bucket_ids, packed = pack_by_destination(buckets, suffixes=suffixes)
    # Pass local duplicates through an arbitrary bucket so that this stage has a single output.
    passthrough_bucket = pa.array([block_id % splitters.buckets], pa.int32())
    repeat_table = pa.table(
        {
            "bucket": passthrough_bucket,
            "repeats": [np.concatenate(local_repeats).tobytes()],
        }
    )
    suffix_table = pa.table({"bucket": bucket_ids, **packed})
    return pa.concat_tables([suffix_table, repeat_table], promote_options="default")


def _find_repeats_in_bucket(
    bucket: pa.Table, fmt: SuffixFormat, splitters: Splitters
) -> pa.Table:
    range_index = bucket["bucket"][0].as_py() // splitters.buckets_per_range
    prev_splitter = splitters.suffixes[max(range_index - 1, 0) : range_index]
    suffixes = np.concatenate(
        [prev_splitter, from_binary_array(bucket["suffixes"], fmt.record)[0]]
    )
    repeats = np.concatenate(
        [from_binary_array(bucket["repeats"], REPEAT_DTYPE)[0], *fmt.repeats(suffixes)]
    )
    block_ids, packed = pack_by_destination(repeats["block"], repeats=repeats)
    return pa.table({"block": block_ids, **packed})


def _with_spans(block: pa.Table, messages: pa.Table) -> pa.Table:
    """Add a ``spans`` column with each row's duplicate byte ranges merged into maximal intervals."""
    block = _sort_by_id_and_text(block)
    _, offsets = from_binary_array(block["text"])
    repeats = from_binary_array(messages["repeats"], REPEAT_DTYPE)[0]
    starts, ends = (
        np.sort(repeats[field]).astype(np.int64) for field in ("start", "end")
    )
    row_indices = np.searchsorted(offsets, starts, "right") - 1
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = (starts[1:] > ends[:-1]) | (row_indices[1:] != row_indices[:-1])
    text_starts = offsets[row_indices[is_span_start]]
    endpoints = [
        starts[is_span_start] - text_starts,
        ends[np.roll(is_span_start, -1)] - text_starts,
    ]
    span_offsets = sizes_to_offsets(
        np.bincount(row_indices[is_span_start], minlength=len(block))
    )
    spans = to_list_array(
        pa.StructArray.from_arrays(endpoints, ["start", "end"]), span_offsets
    )
    return block.append_column("spans", spans)


def _remove_spans(block: pa.Table, whole_characters: bool) -> pa.Array:
    content, offsets = from_binary_array(block["text"])
    spans = block["spans"].combine_chunks()
    text_starts = np.repeat(offsets[:-1], spans.value_lengths().to_numpy())
    endpoints = np.stack(
        [text_starts + field.to_numpy() for field in spans.flatten().flatten()], axis=1
    )
    segment_lengths = np.diff(endpoints.ravel(), prepend=0, append=len(content))
    keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    if whole_characters:
        continuations = np.setdiff1d(
            np.flatnonzero(content & 0xC0 == 0x80), offsets, assume_unique=True
        )
        for _ in range(3):
            split_positions = continuations[
                keep_mask[continuations] != keep_mask[continuations - 1]
            ]
            keep_mask[split_positions] = keep_mask[split_positions - 1] = False
    removed_positions = np.flatnonzero(~keep_mask)
    return to_binary_array(
        content[keep_mask], offsets - np.searchsorted(removed_positions, offsets)
    )


def _deduplicate(
    df: DataFrame, min_bytes: int, block_bytes: int, whole_characters: bool
) -> DataFrame:
    """Add duplicate ``spans`` to rows with ``id`` and binary ``text``, and remove them from ``text``."""
    fmt = SuffixFormat(min_bytes)
    blocks = Blocks(df, block_bytes)
    num_blocks = blocks.count
    sampled_splitters = _sample_splitters(df, fmt, blocks.total_bytes, num_blocks)
    splitters = df.sparkSession.sparkContext.broadcast(sampled_splitters)

    def get_token_hashes(block: pa.Table) -> np.ndarray:
        texts, _ = _get_texts_with_ids(block)
        return fmt.token_hashes(texts, fmt.anchors(texts))

    schema = StructType(
        [*df.schema, *StructType.fromDDL(f"block int, {_SPANS_SCHEMA}")]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def deduplicate_block(block: pa.Table, messages: pa.Table) -> pa.Table:
        annotated = _with_spans(block, messages)
        deduped_text = _remove_spans(annotated, whole_characters)
        return annotated.set_column(
            annotated.column_names.index("text"), "text", deduped_text
        ).cast(arrow_schema)

    suffixes = blocks.receive(
        blocks.census(get_token_hashes),
        lambda block, frequencies: _partition_suffixes(
            block, frequencies, fmt, splitters.value, num_blocks
        ),
        "bucket int, suffixes binary, repeats binary",
    )
    repeats = map_groups(
        group_by_bucket(suffixes, "bucket", num_blocks),
        lambda bucket: _find_repeats_in_bucket(bucket, fmt, splitters.value),
        "block int, repeats binary",
    )
    return blocks.receive(repeats, deduplicate_block, schema)


def _prepared(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Add the working columns and replace the original text column with an ``is_null`` flag."""
    text = column(text_column).cast("string")
    df = stash_columns(
        docs, id=column(id_column).cast("long"), text=text.cast("binary")
    )
    text_index = [name.lower() for name in docs.columns].index(text_column.lower())
    return df.drop(f"_{text_index}").withColumn("is_null", F.col("text").isNull())


def find_repeats(
    docs: DataFrame,
    min_bytes: int = 100,
    *,
    block_bytes: int = BLOCK_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each document's id, duplicate UTF-8 byte ``spans`` and remaining ``kept_bytes``.

    A byte is a duplicate if it is part of a ``min_bytes``-byte substring that also starts earlier,
    either in a document with a smaller id or at a lower offset in the same document. Matches may
    overlap but never cross documents. Spans are maximal half-open intervals ``[start, end)``.

    Null text is treated as empty. Rows with the same id are ordered by text, so the second of two
    identical rows is the duplicate. Rows with a null id are excluded from matching and keep all
    their bytes. Empty input returns no rows. No other input columns are read. Memory per task is a
    small multiple of ``block_bytes`` or of the longest text, whichever is larger.
    """
    df = _prepared(docs, id_column, text_column).select("id", "text")
    deduped = _deduplicate(df, min_bytes, block_bytes, whole_characters=False)
    return deduped.select(
        F.col("id").alias(id_column), "spans", F.col("text").alias("kept_bytes")
    )


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 100,
    *,
    block_bytes: int = BLOCK_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove the spans found by ``find_repeats`` from each text, keeping all rows and columns.

    A character is removed if any of its bytes is, so texts remain valid UTF-8. Null text stays
    null, and fully duplicated text becomes empty. The text column is moved to the end.
    """
    df = _prepared(docs, id_column, text_column)
    deduped = _deduplicate(df, min_bytes, block_bytes, whole_characters=True)
    text = F.when(~F.col("is_null"), F.col("text").cast("string"))
    return restore_columns(deduped, docs, **{text_column: text})
