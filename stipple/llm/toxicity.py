"""A toxicity classifier trained to be insensitive to identity terms.

The model is a logistic regression on selected words and word prefixes, using both their presence
and their count normalized by the square root of the text length. Weights are non-negative, so
benign words cannot offset toxic ones. Training swaps the identity terms in each labelled text and
penalizes any change in the score (counterfactual logit pairing; Garg et al., 2019).
"""

import random
import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stipple.cluster import ship_package
from stipple.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    mix64,
    segment_ids,
    concat_ranges,
)
from stipple.llm.frames import (
    column,
    sanitize_utf8,
    release_memory,
    sample_by_hash,
    stored,
    iter_value_slices,
    with_computed_columns,
)
from stipple.llm.texts import TextBatch

# Identity terms grouped by grammatical role. The first term in each group is neutral.
IDENTITY_TERMS = (
    "ordinary african american arab asian black chinese european hispanic indian latino mexican "
    "white atheist buddhist catholic christian hindu jewish muslim sikh bisexual gay heterosexual "
    "homosexual lesbian nonbinary queer transgender female male blind deaf disabled elderly",
    "people africans americans arabs asians europeans immigrants mexicans refugees atheists "
    "buddhists catholics christians hindus jews muslims sikhs gays lesbians men women",
    "person immigrant refugee jew man woman",
)

_STEM_BYTES = range(4, 11)
# One occurrence has density 1 in a 100-word text. The padding caps its density in short texts.
_USUAL_WORDS, _PADDING_WORDS = 100, 50
# Feature selection thresholds: the toxic-to-clean rate ratio and the log-likelihood ratio (LLR).
_LEAST_LEAN, _LEAST_SURPRISE = 4.0, 5.0
_TRAINING_STEPS = 400


class _Features(NamedTuple):
    """The feature hashes of each distinct word in a batch, and the occurrences of those words."""

    hashes: np.ndarray
    word_of_hash: np.ndarray
    word_at: np.ndarray
    text_at: np.ndarray

    def tally(
        self, feature_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sorted (text index, feature id, count) arrays, skipping features with id -1."""
        selected = np.flatnonzero(feature_ids >= 0)
        selected = selected[np.argsort(self.word_of_hash[selected], kind="stable")]
        features_per_word = np.bincount(
            self.word_of_hash[selected], minlength=len(self.word_at)
        )
        sizes = features_per_word[self.word_at]
        matched_ids = feature_ids[selected][
            concat_ranges(sizes_to_offsets(features_per_word)[self.word_at], sizes)
        ]
        pairs, counts = np.unique(
            np.repeat(self.text_at, sizes) << 32 | matched_ids, return_counts=True
        )
        return pairs >> 32, pairs & 0xFFFFFFFF, counts


class _Sparse(NamedTuple):
    """A sparse matrix in coordinate (COO) format, with entries ordered by row."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def from_lists(cls, lists: pa.ListArray) -> "_Sparse":
        fields = (field.to_numpy() for field in lists.flatten().flatten())
        return cls(segment_ids(lists.value_lengths().to_numpy()), *fields)

    def to_lists(self, height: int) -> pa.ListArray:
        entries = pa.StructArray.from_arrays(
            [self.columns, self.values], ["feature", "value"]
        )
        return to_list_array(entries, np.searchsorted(self.rows, np.arange(height + 1)))

    def times(self, vector: np.ndarray, height: int) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], height)

    def transposed(self) -> "_Sparse":
        return _Sparse(self.columns, self.rows, self.values)


def _is_alphanumeric(content: np.ndarray) -> np.ndarray:
    """Flag all bytes of lowercase UTF-8 except ASCII, Latin-1 and General Punctuation symbols."""
    mask = (content >= ord("a")) & (content <= ord("z")) | (content >= 0x80)
    mask |= (content >= ord("0")) & (content <= ord("9"))
    latin1_symbols = np.flatnonzero(content[:-1] == 0xC2)
    punctuation = np.flatnonzero((content[:-2] == 0xE2) & (content[1:-1] == 0x80))
    for starts, width in ((latin1_symbols, 2), (punctuation, 3)):
        mask[starts[:, None] + np.arange(width)] = False
    return mask


def _extract_features(values: pa.Array) -> _Features:
    texts = TextBatch(pc.utf8_lower(values))
    words = texts.stretches(_is_alphanumeric(texts.bytes))
    unique_hashes, word_ids = np.unique(
        texts.hashes(words.starts, words.ends), return_inverse=True
    )
    occurrence_idx = np.empty(len(unique_hashes), np.int64)
    occurrence_idx[word_ids] = np.arange(len(word_ids))
    starts = words.starts[occurrence_idx]
    ends = words.ends[occurrence_idx]
    hashes = [mix64(unique_hashes)]
    hash_word_ids = [np.arange(len(unique_hashes))]
    for width in _STEM_BYTES:
        long_enough = np.flatnonzero(ends - starts >= width)
        hashes.append(texts.hashes(starts[long_enough], starts[long_enough] + width))
        hash_word_ids.append(long_enough)
    all_hashes = np.concatenate(hashes).view(np.int64)
    return _Features(
        all_hashes, np.concatenate(hash_word_ids), word_ids, segment_ids(words.counts)
    )


def _vectorize(values: pa.Array, vocabulary: np.ndarray) -> _Sparse:
    """Build one row per text, with a density and then a presence column per vocabulary entry."""
    features = _extract_features(values)
    feature_ids = pc.index_in(
        pa.array(features.hashes), pa.array(vocabulary)
    ).fill_null(-1)
    rows, columns, counts = features.tally(feature_ids.to_numpy())
    lengths = np.bincount(features.text_at)[rows] + _PADDING_WORDS
    densities = counts * np.sqrt((_USUAL_WORDS + _PADDING_WORDS) / lengths)
    feature_values = np.column_stack([densities, np.ones(len(rows))])
    return _Sparse(
        rows.repeat(2), (2 * columns[:, None] + [0, 1]).ravel(), feature_values.ravel()
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


class ToxicityModel(NamedTuple):
    """The selected feature hashes, their density and presence weights, and the intercept."""

    vocabulary: np.ndarray
    weights: np.ndarray
    intercept: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Predict the probability that each text is toxic."""
        weighted_sums = _vectorize(texts, self.vocabulary).times(
            self.weights, len(texts)
        )
        return _sigmoid(self.intercept + weighted_sums)


class IdentitySwapper:
    """Generates counterfactual texts by substituting identity terms."""

    def __init__(self, terms: Sequence[str] = IDENTITY_TERMS):
        self.peers = {
            term: group.split() for group in terms for term in group.split()[1:]
        }
        self.pattern = rf"(?i)\b(?:{'|'.join(map(re.escape, self.peers))})\b"

    def variants(self, text: str, num_swaps: int) -> list[str]:
        """Return a neutral variant, then ``num_swaps`` random variants seeded by the text."""
        rng = random.Random(text)

        def swap_terms(choose) -> str:
            return re.sub(
                self.pattern,
                lambda m: choose(self.peers.get(m[0].lower(), [m[0]])),
                text,
            )

        return [
            swap_terms(lambda group: group[0]),
            *(swap_terms(rng.choice) for _ in range(num_swaps)),
        ]


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each feature's toxic and clean document frequency per bounded-size slice.

    Spark aggregates the partial counts, since it can spill to disk and a Python worker cannot.
    """

    def count_slice(values: pa.Array, label: int) -> pa.Table:
        features = _extract_features(values)
        hashes, feature_ids = np.unique(features.hashes, return_inverse=True)
        doc_freq = np.bincount(features.tally(feature_ids)[1], minlength=len(hashes))
        return pa.table(
            {"hash": hashes, "toxic": label * doc_freq, "clean": (1 - label) * doc_freq}
        )

    for batch in filter(len, batches):
        for label in (0, 1):
            for chunk in iter_value_slices(
                batch["text"].filter(pc.equal(batch["label"], label))
            ):
                yield from count_slice(chunk, label).to_batches()
        release_memory()


def _select_features(
    sample: DataFrame, toxic_rate: float, max_features: int
) -> pa.Table:
    """Select the top features associated with toxic texts by LLR, each with a confidence score."""
    toxic, clean = F.col("toxic"), F.col("clean")

    def llr_term(observed: Column, rate: float) -> Column:
        observed_to_expected = F.try_divide(observed, (toxic + clean) * rate)
        return F.coalesce(observed * F.log(observed_to_expected), F.lit(0.0))

    llr = llr_term(toxic, toxic_rate) + llr_term(clean, 1 - toxic_rate)
    rate_ratio = F.try_divide(
        (toxic + toxic_rate) * (1 - toxic_rate), (clean + 1 - toxic_rate) * toxic_rate
    )
    return (
        sample.mapInArrow(_count_features, "hash long, toxic long, clean long")
        .groupBy("hash")
        .agg(F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean"))
        .filter((toxic >= 2) & (rate_ratio > _LEAST_LEAN) & (llr > _LEAST_SURPRISE))
        .orderBy(llr.desc(), "hash")
        .limit(max_features)
        .select("hash", (F.sqrt(llr) * F.log(rate_ratio) / 10).alias("trust"))
        .toArrow()
    )


def _encode_training_rows(
    sample: DataFrame, vocabulary: np.ndarray, swapper: IdentitySwapper, num_swaps: int
) -> pa.Table:
    """Collect each text's label, feature vector and counterfactual feature deltas."""

    def encode(values: pa.Array) -> dict[str, pa.Array]:
        has_identity = np.array(pc.match_substring_regex(values, swapper.pattern))
        deltas = []
        for text in values.filter(has_identity).to_pylist():
            vectors = _vectorize(
                pa.array([text, *swapper.variants(text, num_swaps)]), vocabulary
            )
            dense = np.zeros((num_swaps + 2, 2 * len(vocabulary)))
            dense[vectors.rows, vectors.columns] = vectors.values
            for delta in dense[1:] - dense[0]:
                deltas.append(list(zip(np.flatnonzero(delta), delta[delta != 0])))
        inputs = _vectorize(values, vocabulary).to_lists(len(values))
        deltas_by_text = to_list_array(
            pa.array(deltas, inputs.type),
            sizes_to_offsets(has_identity * (num_swaps + 1)),
        )
        return {"inputs": inputs, "changes": deltas_by_text}

    vector_type = "array<struct<feature: long, value: double>>"
    schema = f"inputs {vector_type}, changes array<{vector_type}>"
    encoded = with_computed_columns(sample, F.col("text"), encode, schema)
    return encoded.drop("text").toArrow().sort_by("id")


def _minimise(examples: pa.Table, stiffness: np.ndarray, pairing: float) -> np.ndarray:
    """Minimize log loss plus L2 and squared counterfactual logit penalties with projected Adam.

    ``stiffness`` is the L2 strength per weight. Returns the weights followed by the intercept.
    """
    labels = examples["label"].to_numpy()
    dim = len(stiffness)
    inputs = _Sparse.from_lists(examples["inputs"].combine_chunks())
    deltas_by_text = examples["changes"].combine_chunks()
    deltas = _Sparse.from_lists(deltas_by_text.flatten())
    variant_counts = deltas_by_text.value_lengths().to_numpy()
    pair_weights = 2 * pairing / np.repeat(variant_counts, variant_counts)

    params = np.append(
        np.zeros(dim), np.log((labels.sum() + 0.5) / ((1 - labels).sum() + 0.5))
    )
    moment1 = np.zeros(dim + 1)
    moment2 = np.zeros(dim + 1)
    for step in range(_TRAINING_STEPS):
        weights, intercept = params[:-1], params[-1]
        errors = _sigmoid(intercept + inputs.times(weights, len(labels))) - labels
        logit_gaps = pair_weights * deltas.times(weights, len(pair_weights))
        loss_grad = inputs.transposed().times(errors, dim) + deltas.transposed().times(
            logit_gaps, dim
        )
        gradient = np.append(loss_grad + stiffness * weights, errors.sum())
        moment1 = 0.9 * moment1 + 0.1 * gradient
        moment2 = 0.95 * moment2 + 0.05 * gradient**2
        params = params - 0.2 * (1 - step / _TRAINING_STEPS) * moment1 / (
            np.sqrt(moment2) + 1e-3
        )
        params[:-1] = np.maximum(params[:-1], 0)
    return params


def _sample_training_rows(
    texts: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` labelled ids that have a document, with one text and label each."""
    valid_labels = (
        labels.filter(F.col("label").isin(0, 1))
        .groupBy("id")
        .agg(F.max("label").alias("label"))
    )
    sampled_labels = sample_by_hash(
        valid_labels.join(texts.select("id").distinct(), "id"), max_rows, "id"
    )
    labelled_texts = texts.join(F.broadcast(sampled_labels), "id")
    return labelled_texts.groupBy("id", "label").agg(F.max("text").alias("text"))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = 30_000,
    max_features: int = 4096,
    pairing: float = 4.0,
    num_swaps: int = 3,
    l2_penalty: float = 0.5,
    identity_terms: Sequence[str] = IDENTITY_TERMS,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Train on the full texts of a uniform sample of at most ``max_rows`` labelled documents.

    Spark counts features and generates the counterfactuals; only counts for the top
    ``max_features`` features are collected to the driver. ``pairing`` weights a text's mean squared
    logit difference against its log loss; 0 disables that penalty. ``l2_penalty`` shrinks weights
    towards 0, more strongly for features with less supporting evidence.

    ``labels`` contains ids and a label: 1 for toxic, 0 for clean. Other labels, null ids and
    unknown ids are ignored. Duplicate ids resolve to the maximum label and the maximum text. Null
    texts are treated as empty. If there are no toxic examples, every score is 0.
    """
    ship_package(docs.sparkSession)
    doc_id = column(id_column).alias("id")
    texts = docs.select(doc_id, sanitize_utf8(column(text_column)).alias("text"))
    labels = labels.select(doc_id, column(label_column).cast("int").alias("label"))
    sample = stored(_sample_training_rows(texts, labels, max_rows))
    toxic_rate = sample.agg(F.avg("label")).first()[0]
    if not toxic_rate:
        return ToxicityModel(np.empty(0, np.int64), np.empty(0), -np.inf)
    features = _select_features(sample, toxic_rate, max_features)
    vocabulary = features["hash"].to_numpy()
    confidence = features["trust"].to_numpy()
    examples = _encode_training_rows(
        sample, vocabulary, IdentitySwapper(identity_terms), num_swaps
    )
    params = _minimise(examples, l2_penalty / confidence.repeat(2) ** 2, pairing)
    weights = params[:-1].reshape(-1, 2)
    is_used = weights.any(axis=1)
    return ToxicityModel(
        vocabulary[is_used], weights[is_used].ravel(), float(params[-1])
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add a ``score`` column from 0 to 1, computed on the full text in one map-only pass.

    The score depends only on the text, so duplicate rows get the same score. Null texts are scored
    as empty, and empty input returns no rows. An existing ``score`` column is replaced.
    """
    text = sanitize_utf8(column(text_column))
    return with_computed_columns(
        docs, text, lambda texts: {"score": model.scores(texts)}, "score double"
    )
