"""Document quality filtering with heuristic rules, followed by isolation forests on rule statistics.

Outliers take fewer random splits to isolate than typical documents (Liu, Ting and Zhou, 2008).
Wording and repetition use separate forests, since an anomaly may be harmless in one but not in the
other. Training is unsupervised: labels are only used to calibrate the score thresholds, and all
labelled rows contribute. Texts are scanned once, and only their statistics are retained.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stipple.llm.arrays import mix64, segment_ids, run_start_mask, segment_sums
from stipple.llm.frames import column, sample_by_hash, stored, with_computed_columns
from stipple.llm.texts import Spans, TextBatch, window_hashes

# The characters that count as symbols.
SYMBOLS = b"#*$%&|<>"
STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_non_letters",
    "n_short_words",
)

# Maps each score to its forest's input features, as (numerator, denominator) column pairs.
RATIOS = {
    "wording_anomaly": (
        ("word_chars", "n_words"),
        ("n_symbols", "word_chars"),
        ("n_capitals", "word_chars"),
        ("n_non_letters", "word_chars"),
        ("n_short_words", "n_words"),
    ),
    "repetition_anomaly": (("n_repeat_words", "n_words"), ("n_dup_lines", "n_lines")),
}

_REPEAT_WIDTH = 3
_SHORT_WORD_BYTES = 3
_SCORE_STEPS = 500


def _group_hashes_per_text(
    hashes: np.ndarray, text_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a sort order that groups equal hashes within each text, and a mask of group starts."""
    keys = hashes + mix64(text_indices)
    order = np.argsort(keys)
    return order, run_start_mask(keys[order])


def _line_counts(texts: TextBatch, words: Spans) -> tuple[np.ndarray, np.ndarray]:
    """Count each text's lines that contain a word, and how many of those duplicate an earlier one."""
    lines = texts.stretches(texts.bytes != ord("\n"))
    has_word = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    text_indices = segment_ids(lines.counts)[has_word]
    hashes = texts.hashes(lines.starts[has_word], lines.ends[has_word])
    order, is_first = _group_hashes_per_text(hashes, text_indices)
    duplicate_counts = np.bincount(
        text_indices[order][~is_first], minlength=len(lines.counts)
    )
    return segment_sums(has_word, lines.bounds), duplicate_counts


def _count_repeated_words(texts: TextBatch, words: Spans) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram repeated within that text."""
    hashes = texts.hashes(words.starts, words.ends)
    ngram_hashes, ngram_starts = window_hashes(hashes, words.bounds, _REPEAT_WIDTH)
    order, is_first = _group_hashes_per_text(
        ngram_hashes, segment_ids(words.counts)[ngram_starts]
    )
    repeated_starts = ngram_starts[order][~(is_first & np.roll(is_first, -1))]
    is_covered = np.zeros(len(hashes), bool)
    for offset in range(_REPEAT_WIDTH):
        is_covered[repeated_starts + offset] = True
    return segment_sums(is_covered, words.bounds)


def _compute_statistics(values: pa.Array) -> dict[str, np.ndarray]:
    texts = TextBatch(values)
    content, in_word = texts.bytes, texts.is_in_word()
    words = texts.stretches(in_word)
    is_capital = (content >= ord("A")) & (content <= ord("Z"))
    is_letter = (
        is_capital | (content >= ord("a")) & (content <= ord("z")) | (content >= 0x80)
    )
    is_char_start = content & 0xC0 != 0x80
    is_symbol = np.logical_or.reduce([content == symbol for symbol in SYMBOLS])
    n_lines, n_dup_lines = _line_counts(texts, words)
    return {
        "n_words": words.counts,
        "word_chars": segment_sums(in_word & is_char_start, texts.bounds),
        "n_symbols": segment_sums(is_symbol, texts.bounds),
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": _count_repeated_words(texts, words),
        "n_lines": n_lines,
        "n_capitals": segment_sums(is_capital, texts.bounds),
        "n_non_letters": segment_sums(in_word & ~is_letter, texts.bounds),
        "n_short_words": segment_sums(
            words.ends - words.starts <= _SHORT_WORD_BYTES, words.bounds
        ),
    }


def with_rule_statistics(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add the count columns in ``STATISTICS``, computed over the full text of each document.

    ``word_chars`` counts code points in words and ``n_symbols`` counts characters in ``SYMBOLS``.
    ``n_dup_lines`` counts lines that contain a word and duplicate an earlier line.
    ``n_repeat_words`` counts words in trigrams that occur more than once. All counts are 0 for null
    or empty text. Existing columns with the same names are overwritten.
    """
    schema = ", ".join(f"{name} long" for name in STATISTICS)
    return with_computed_columns(
        docs, column(text_column).cast("string"), _compute_statistics, schema
    )


def _ratios(score: str) -> Column:
    return F.array(
        *(F.col(num) / F.greatest(denom, F.lit(1)) for num, denom in RATIOS[score])
    )


def _average_path_length(rows: int) -> float:
    """Return the expected number of random splits needed to isolate one of ``rows`` rows."""
    return 2 * sum(1 / count for count in range(2, rows + 1))


class IsolationForest(NamedTuple):
    """An isolation forest stored as full binary trees, one per row of each array.

    Node ``n`` has children ``2n`` and ``2n + 1``. Unsplit nodes have an infinite threshold, so
    their rows follow the left branch to a leaf, which stores their path length normalised by the
    average path length.
    """

    features: np.ndarray
    cuts: np.ndarray
    path_lengths: np.ndarray

    @classmethod
    def grow(
        cls, sample: np.ndarray, trees: int, rows: int, seed: int
    ) -> "IsolationForest":
        """Fit each tree on an independent subsample of at most ``rows`` rows."""
        rng = np.random.default_rng(seed)
        rows = min(rows, len(sample))
        height = math.ceil(math.log2(max(rows, 1)))
        shape = trees, 1 << height
        forest = cls(np.zeros(shape, np.int64), np.full(shape, np.inf), np.ones(shape))

        def split_node(tree: int, node: int, points: np.ndarray) -> None:
            depth = node.bit_length() - 1
            mins = points.min(axis=0)
            maxs = points.max(axis=0)
            if depth == height or (mins == maxs).all():
                leaf = (node << height - depth) - (1 << height)
                path_length = depth + _average_path_length(len(points))
                forest.path_lengths[tree, leaf] = path_length / _average_path_length(
                    rows
                )
                return
            feature = rng.choice(np.flatnonzero(mins < maxs))
            threshold = rng.uniform(mins[feature], np.nextafter(maxs[feature], -np.inf))
            forest.features[tree, node], forest.cuts[tree, node] = feature, threshold
            split_node(tree, 2 * node, points[points[:, feature] <= threshold])
            split_node(tree, 2 * node + 1, points[points[:, feature] > threshold])

        for tree in range(trees if rows > 1 else 0):
            split_node(tree, 1, rng.choice(sample, rows, replace=False))
        return forest

    def scores(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores from 0 to 1: near 1 for outliers, 0.5 or less for inliers."""
        num_leaves = self.cuts.shape[1]
        row_indices = np.arange(len(points))
        total_length = np.zeros(len(points))
        for features, thresholds, path_lengths in zip(*self):
            nodes = np.ones(len(points), np.int64)
            for _ in range(num_leaves.bit_length() - 1):
                nodes = 2 * nodes + (
                    points[row_indices, features[nodes]] > thresholds[nodes]
                )
            total_length += path_lengths[nodes - num_leaves]
        return 2 ** -(total_length / len(self.cuts))


def _with_scores(stats: DataFrame, forests: dict[str, IsolationForest]) -> DataFrame:
    def score_batch(ratios: pa.ListArray) -> dict[str, np.ndarray]:
        points = ratios.flatten().to_numpy().reshape(len(ratios), -1)
        feature_groups = np.split(
            points, np.cumsum([len(RATIOS[name]) for name in forests]), axis=1
        )
        return {
            name: forests[name].scores(group)
            for name, group in zip(forests, feature_groups)
        }

    schema = ", ".join(f"{name} double" for name in forests)
    return with_computed_columns(
        stats, F.concat(*map(_ratios, forests)), score_batch, schema
    )


def calibrate_thresholds(scores: DataFrame, fallback: float) -> dict[str, float]:
    """Return the two score thresholds that minimise classification errors against ``is_good``.

    A row is classified as good if both scores are below their thresholds. Thresholds are searched
    on a grid with step 1/500, and ties go to the most central of the best pairs. Both default to
    ``fallback`` unless the input contains both good and bad rows.
    """
    last_bin = F.lit(_SCORE_STEPS - 1)
    bins = [F.least(F.floor(F.col(name) * _SCORE_STEPS), last_bin) for name in RATIOS]
    counts = np.zeros((2, _SCORE_STEPS + 1, _SCORE_STEPS + 1), np.int64)
    for first_bin, second_bin, is_good, count in (
        scores.groupBy(*bins, "is_good").count().collect()
    ):
        counts[int(is_good), first_bin + 1, second_bin + 1] = count
    if not counts.any(axis=(1, 2)).all():
        return dict.fromkeys(RATIOS, fallback)
    false_pos, true_pos = counts.cumsum(axis=1).cumsum(axis=2)
    best_pairs = np.argwhere(false_pos - true_pos == (false_pos - true_pos).min())
    central_pair = best_pairs[
        np.abs(best_pairs - best_pairs.mean(axis=0)).sum(axis=1).argmin()
    ]
    return dict(zip(RATIOS, (central_pair / _SCORE_STEPS).tolist()))


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    trees: int = 128,
    rows_per_tree: int = 256,
    sample_rows: int = 16_384,
    fallback_threshold: float = 0.65,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> DataFrame:
    """Return each document's id, ``STATISTICS``, ``base_failed``, ``RATIOS`` scores and ``kept``.

    A document fails the base rules if it has fewer than ``min_words`` words or more than
    ``max_repeat_percent`` percent repeated words. Other documents are kept if their scores are
    below the calibrated thresholds. All trees subsample one uniform sample of at most
    ``sample_rows`` documents that pass the base rules. ``labels`` contains ids and a label: 1 for
    good, 0 for bad.

    Null or empty text fails the base rules. Calibration ignores other label values, null ids and
    unknown ids, and uses the minimum label per id. Duplicate rows are each evaluated, and identical
    texts get the same result. Empty input returns no rows. No other input columns are read.
    """
    texts = docs.select(
        column(id_column).alias("id"), column(text_column).alias("text")
    )
    too_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < min_words) | too_repetitive
    stats = stored(
        with_rule_statistics(texts).drop("text").withColumn("base_failed", base_failed)
    )
    passing = stats.filter(~F.col("base_failed"))

    sample = sample_by_hash(passing, sample_rows, "id", *STATISTICS)
    sample = sample.select(*(_ratios(name).alias(name) for name in RATIOS)).toArrow()
    forests = {
        name: IsolationForest.grow(
            np.array(sample[name].to_pylist()), trees, rows_per_tree, seed
        )
        for name in RATIOS
    }
    scored = stored(_with_scores(stats, forests))

    label = column(label_column).cast("int")
    labels_by_id = labels.filter(label.isin(0, 1)).groupBy(
        column(id_column).alias("id")
    )
    labelled = scored.join(labels_by_id.agg((F.min(label) == 1).alias("is_good")), "id")
    is_kept = ~F.col("base_failed")
    for name, threshold in calibrate_thresholds(
        labelled.filter(is_kept), fallback_threshold
    ).items():
        is_kept &= F.col(name) < threshold
    return scored.withColumn("kept", is_kept).withColumnRenamed("id", id_column)
