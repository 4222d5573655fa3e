"""Byte-level BPE encoding and decoding with a given rank table.

A regex splits text into pre-tokens. Those that match a vocabulary entry exactly are looked up in
batches through a minimal perfect hash. The rest are merged pair by pair, lowest rank first, using
a heap over a linked list of their bytes. Encoding and decoding are both map-only stages, and only
the vocabulary is broadcast.
"""

import base64
import os
from array import array
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from stipple.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    to_list_array,
    sizes_to_offsets,
    from_binary_array,
    mix64,
)
from stipple.llm.frames import column, with_computed_columns
from stipple.llm.pre_tokens import pre_tokenize
from stipple.llm.texts import TextBatch

# Matches contractions; letters, digits or symbols with an optional leading space; and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Each worker caches merges for up to this many short pre-tokens, in Arrow columns to save memory.
_MAX_CACHED_PIECES = 400_000
_MAX_CACHED_PIECE_BYTES = 48
_MAX_CACHED_CHUNKS = 256
_MERGES = pa.schema({"piece": pa.large_binary(), "ids": pa.list_(pa.int32())})
_DISPLACEMENTS_PER_TRY = 64
# Flush buffered pre-tokens to Arrow at this count, as Python strings have a high memory overhead.
_MAX_UNINDEXED_PIECES = 1 << 14


def _hash_pieces(pieces: pa.Array) -> np.ndarray:
    texts = TextBatch(pieces)
    return texts.hashes(texts.bounds[:-1], texts.bounds[1:])


class PerfectHash:
    """Minimal perfect hash from n distinct keys to slots 0 to n - 1, using hash and displace.

    Keys are hashed into small buckets. In descending size order, each bucket gets the first
    displacement that maps its keys to free slots (Belazzougui, Botelho and Dietzfelbinger, 2009).
    A single-key bucket stores its slot directly, encoded as a negative number.
    """

    def __init__(self, keys: np.ndarray):
        if len(np.unique(keys)) < len(keys):
            raise ValueError("the keys of a perfect hash must be distinct")
        self.size = len(keys)
        self.displacements = np.zeros(self.size, np.int64)
        buckets = self._bucket(keys)
        sizes = np.bincount(buckets, minlength=self.size)
        keys_by_bucket = keys[np.argsort(buckets)]
        offsets = sizes_to_offsets(sizes)
        is_free = np.ones(self.size, bool)
        for bucket in np.argsort(-sizes, kind="stable")[: np.count_nonzero(sizes > 1)]:
            bucket_keys = keys_by_bucket[offsets[bucket] : offsets[bucket + 1]]
            self.displacements[bucket], slots = self._first_fit(bucket_keys, is_free)
            is_free[slots] = False
        self.displacements[sizes == 1] = ~np.flatnonzero(is_free)

    def _bucket(self, keys: np.ndarray) -> np.ndarray:
        return (keys % self.size).astype(np.int64)

    def _displaced(self, keys: np.ndarray, displacements: np.ndarray) -> np.ndarray:
        return self._bucket(
            mix64(keys + displacements.astype(np.uint64) * GOLDEN_GAMMA)
        )

    def _first_fit(
        self, bucket_keys: np.ndarray, is_free: np.ndarray
    ) -> tuple[int, np.ndarray]:
        candidates = np.arange(_DISPLACEMENTS_PER_TRY)
        while True:
            slots = self._displaced(bucket_keys, candidates[:, None])
            for row in np.flatnonzero(is_free[slots].all(axis=1)):
                if len(set(slots[row].tolist())) == len(bucket_keys):
                    return candidates[row], slots[row]
            candidates += _DISPLACEMENTS_PER_TRY

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key. Unknown keys map to an arbitrary slot."""
        displacements = self.displacements[self._bucket(keys)]
        return np.where(
            displacements < 0, ~displacements, self._displaced(keys, displacements)
        )


class Tokenizer:
    """Byte-level BPE tokenizer whose ranks define both the token ids and the merge order."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError("a byte-level vocabulary needs all 256 single bytes")
        self.ranks = ranks
        self.pattern = regex.compile(pattern)
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            map(tokens_by_id.get, range(max(tokens_by_id) + 1)), pa.large_binary()
        )
        keys = _hash_pieces(pa.array(list(ranks)))
        self.index = PerfectHash(keys)
        self.id_of_slot = np.empty(len(ranks), np.int32)
        self.id_of_slot[self.index.slots(keys)] = list(ranks.values())
        self._remembered = _MERGES.empty_table()

    @classmethod
    def from_file(
        cls, name: str, folder: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> "Tokenizer":
        """Load one base64 token and rank per line. ``folder`` defaults to ``$TOKENIZER_DIR``."""
        path = Path(folder or os.environ["TOKENIZER_DIR"], name)
        entries = (
            line.rpartition(b" ") for line in path.read_bytes().splitlines() if line
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, _, rank in entries}, pattern
        )

    def whole_ids(self, pieces: pa.Array) -> np.ndarray:
        """Return each piece's token id, or -1 if it is not in the vocabulary (fast path)."""
        ids = self.id_of_slot[self.index.slots(_hash_pieces(pieces))]
        is_hit = pc.equal(self.tokens.take(ids), pieces).to_numpy(zero_copy_only=False)
        return np.where(is_hit, ids, -1)

    def merge(self, piece: bytes) -> list[int]:
        """Merge adjacent pairs until none match, lowest rank first, then leftmost (slow path)."""
        get_rank, size = self.ranks.get, len(piece)
        # Linked-list nodes are indexed by start offset. A merged-away node has no successor.
        next_start = [*range(1, size + 1), None]
        prev_start = list(range(-1, size))
        heap = [
            (rank, start, start + 1, start + 2)
            for start in range(size - 1)
            if (rank := get_rank(piece[start : start + 2])) is not None
        ]
        heapify(heap)
        while heap:
            _, start, middle, end = heappop(heap)
            if next_start[start] != middle or next_start[middle] != end:
                continue
            next_start[start], next_start[middle], prev_start[end] = end, None, start
            left, right = prev_start[start], next_start[end]
            if left >= 0 and (rank := get_rank(piece[left:end])) is not None:
                heappush(heap, (rank, left, start, end))
            if right and (rank := get_rank(piece[start:right])) is not None:
                heappush(heap, (rank, start, end, right))
        return [
            get_rank(piece[start:end]) for start, end in enumerate(next_start) if end
        ]

    def _remember(self, merges: pa.Table) -> None:
        cacheable = merges.filter(
            pc.less_equal(pc.binary_length(merges["piece"]), _MAX_CACHED_PIECE_BYTES)
        )
        cache = self._remembered
        if len(cache) >= _MAX_CACHED_PIECES:
            # Evict the newest entries, since frequent pieces tend to be cached early.
            cache = cache[: _MAX_CACHED_PIECES * 7 // 8]
        cache = pa.concat_tables([cache, cacheable])[:_MAX_CACHED_PIECES]
        is_fragmented = cache["piece"].num_chunks > _MAX_CACHED_CHUNKS
        self._remembered = cache.combine_chunks() if is_fragmented else cache

    def _merge_and_remember(self, pieces: pa.Array) -> pa.ListArray:
        cache_hits = self._remembered.filter(
            pc.is_in(self._remembered["piece"], pieces)
        )
        cache_misses = pieces.filter(pc.invert(pc.is_in(pieces, cache_hits["piece"])))
        packed = [
            array("i", self.merge(piece)).tobytes()
            for piece in np.asarray(cache_misses)
        ]
        ids = to_list_array(
            *from_binary_array(pa.array(packed, pa.large_binary()), np.int32)
        )
        new_merges = pa.table([cache_misses, ids], schema=_MERGES)
        self._remember(new_merges)
        all_merges = pa.concat_tables([cache_hits, new_merges])
        return (
            all_merges["ids"]
            .combine_chunks()
            .take(pc.index_in(pieces, all_merges["piece"]))
        )

    def _ids_of_pieces(self, pieces: pa.Array) -> pa.ListArray:
        vocab_ids = self.whole_ids(pieces)
        miss_indices = np.flatnonzero(vocab_ids < 0)
        merged_ids = self._merge_and_remember(pieces.take(miss_indices))
        all_ids = pa.concat_arrays(
            [to_list_array(vocab_ids, np.arange(len(vocab_ids) + 1)), merged_ids]
        )
        indices = np.arange(len(vocab_ids))
        indices[miss_indices] = len(vocab_ids) + np.arange(len(miss_indices))
        return all_ids.take(indices)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        chunks, buffer, offsets = [], [], [0]
        for matches in pre_tokenize(texts, self.pattern):
            buffer += matches
            offsets.append(offsets[-1] + len(matches))
            if len(buffer) >= _MAX_UNINDEXED_PIECES:
                chunks.append(pa.array(buffer, pa.large_binary()))
                buffer = []
        chunks.append(pa.array(buffer, pa.large_binary()))
        dict_encoded = pa.concat_arrays(chunks).dictionary_encode()
        ids = self._ids_of_pieces(dict_encoded.dictionary).take(dict_encoded.indices)
        return to_list_array(ids.values, ids.offsets.to_numpy()[offsets])

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes, or to null if it is null or contains an unknown id."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self.tokens.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self.tokens)))
        )
        offsets = sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        token_bytes, token_offsets = from_binary_array(tokens)
        is_valid = np.array(ids.is_valid())
        is_valid[
            np.searchsorted(offsets, np.flatnonzero(tokens.is_null()), "right") - 1
        ] = False
        return pc.if_else(
            is_valid, to_binary_array(token_bytes, token_offsets[offsets]), None
        )


def encode_texts(
    docs: DataFrame, tokenizer: Tokenizer, text_column: str = "text"
) -> DataFrame:
    """Add a ``token_ids`` column with the encoding of each full text, without special tokens.

    Null or empty text yields no tokens, and invalid UTF-8 is treated as U+FFFD. A pre-token of n
    bytes takes O(n log n) time, so texts may be of any length. Rows are encoded independently,
    including duplicates, and empty input yields no rows. An existing ``token_ids`` column is
    replaced.
    """
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)
    return with_computed_columns(
        docs,
        column(text_column).cast("string"),
        lambda texts: {"token_ids": broadcast_tokenizer.value.encode(texts)},
        "token_ids array<int>",
    )


def round_trip(
    docs: DataFrame, tokenizer: Tokenizer, text_column: str = "text"
) -> DataFrame:
    """Encode and decode in one pass, equivalent to ``encode_texts`` followed by ``decode_ids``."""
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode_and_decode(texts: pa.Array) -> dict[str, pa.Array]:
        ids = broadcast_tokenizer.value.encode(texts)
        return {"token_ids": ids, "decoded": broadcast_tokenizer.value.decode(ids)}

    text = column(text_column).cast("string")
    return with_computed_columns(
        docs, text, encode_and_decode, "token_ids array<int>, decoded binary"
    )


def decode_ids(
    df: DataFrame, tokenizer: Tokenizer, ids_column: str = "token_ids"
) -> DataFrame:
    """Add a ``decoded`` column with the bytes decoded from the token ids.

    The value is empty for an empty list, and null if the list is null or contains a null or
    unknown id. An existing ``decoded`` column is replaced.
    """
    broadcast_tokenizer = df.sparkSession.sparkContext.broadcast(tokenizer)
    return with_computed_columns(
        df,
        column(ids_column).try_cast("array<int>"),
        lambda ids: {"decoded": broadcast_tokenizer.value.decode(ids)},
        "decoded binary",
    )
