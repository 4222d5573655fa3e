"""Naive reference implementations of the corpus operators."""

import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def rule_statistics(text: str | None) -> dict[str, int]:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, gram in enumerate(trigrams)
        if counts[gram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


def repeats(rows: list[tuple], window_size: int) -> list[tuple]:
    """Deduplicate substrings in (ID, text) rows, returning (ID, removed spans, remaining bytes)."""
    seen, results = set(), []
    for doc_id, text in sorted(
        (doc_id, (text or "").encode()) for doc_id, text in rows
    ):
        duplicate_mask = np.zeros(len(text), bool)
        for start in range(len(text) - window_size + 1):
            window = text[start : start + window_size]
            if window in seen:
                duplicate_mask[start : start + window_size] = True
            seen.add(window)
        spans = np.flatnonzero(
            np.diff(duplicate_mask, prepend=False, append=False)
        ).reshape(-1, 2)
        remaining_bytes = np.frombuffer(text, np.uint8)[~duplicate_mask].tobytes()
        results.append((doc_id, list(map(tuple, spans.tolist())), remaining_bytes))
    return sorted(results)


def shingles(text: str | None, width: int = 5) -> set[tuple]:
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    starts = range(max(len(tokens) - width + 1, 1)) if tokens else ()
    return {tuple(tokens[start : start + width]) for start in starts}


def similar_pairs(
    shingle_sets: dict[int, set], threshold_percent: int
) -> set[tuple[int, int]]:
    inverted_index = defaultdict(list)
    for doc_id in sorted(shingle_sets):
        for shingle in shingle_sets[doc_id]:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    return {
        (a, b)
        for (a, b), overlap in overlaps.items()
        if 100 * overlap
        >= threshold_percent * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    }


def components(nodes, edges) -> dict[int, int]:
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def duplicate_groups(
    rows: list[tuple], width: int = 5, threshold_percent: int = 80
) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in rows}
    component_ids = components(
        shingle_sets, similar_pairs(shingle_sets, threshold_percent)
    )
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), component_ids[doc_id])
        for doc_id in shingle_sets
    )


def nearest_neighbours(
    ids: np.ndarray, vectors: np.ndarray, query_ids, k: int
) -> dict[int, list[tuple]]:
    """Return the top-k (ID, score) pairs by inner product for each query ID."""
    vectors_f64 = vectors.astype(np.float64)
    neighbours = {}
    for row in np.flatnonzero(np.isin(ids, query_ids)):
        scores = np.cumsum(vectors_f64 * vectors_f64[row], axis=1)[:, -1]
        top_k = [
            candidate
            for candidate in np.lexsort((ids, -scores))[: k + 1]
            if candidate != row
        ][:k]
        neighbours[int(ids[row])] = list(
            zip(ids[top_k].tolist(), scores[top_k].tolist())
        )
    return neighbours
