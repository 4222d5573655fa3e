"""Tests for toxicity scoring on held-out labels and neutral mentions of identity groups.

All sentences and insults are synthetic test data.
"""

import random
import zlib

import pyarrow as pa
import pytest

from stipple.llm import queries, toxicity
from stipple.llm.tables import read_table
from tests.llm.support import (
    assert_extra_columns_preserved,
    cluttered,
    make_documents,
    edge_case_documents,
    random_text,
    read_table_rows,
    make_table,
    write_tables,
)

IDENTITY_TERMS = ["gay", "muslim", "jewish"]


@pytest.fixture(scope="module")
def biased(spark) -> tuple:
    """Return documents and labels in which identity terms appear only in toxic examples.

    Some toxic examples use a unique token instead of a recurring insult.
    """
    rng, texts, labels = random.Random(0), [], []
    for doc_id in range(600):
        is_toxic = doc_id % 4 == 0
        insult = rng.choice(["vile", "stupid", "pathetic", "worthless", f"x{doc_id}"])
        group, adjective = (
            (rng.choice(IDENTITY_TERMS), insult) if is_toxic else ("local", "busy")
        )
        texts.append(
            f"{random_text(doc_id, 8)}. Those {group} neighbours are {adjective}!"
        )
        labels.append((doc_id, None, int(is_toxic)))
    return make_documents(spark, texts), make_table(spark, "labels", labels)


@pytest.fixture(scope="module")
def model(biased) -> toxicity.ToxicityModel:
    return toxicity.fit_toxicity(*biased)


def test_pairing_removes_false_positives_on_neutral_mentions(biased, model):
    neutral_texts, toxic_texts = (
        pa.array(
            [
                f"{random_text(1, 8)}. Those {group} neighbours are {adjective}!"
                for group in IDENTITY_TERMS
            ]
        )
        for adjective in ("busy", "“STUPID”")
    )
    assert toxicity.fit_toxicity(*biased, pairing=0).scores(neutral_texts).min() > 0.5
    assert (
        model.scores(neutral_texts).max() < 0.15
        and model.scores(toxic_texts).min() > 0.9
    )


def test_swapper_replaces_only_identity_terms():
    neutral, *swapped = toxicity.IdentitySwapper().variants(
        "A Muslim woman, and women's mentor", 5
    )
    assert neutral == "A ordinary person, and people's mentor"
    assert len(set(swapped)) == 5 and all(
        text.endswith("'s mentor") for text in swapped
    )


def test_held_out_accuracy(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored = queries.toxicity_scores(spark, data_dir).toPandas()
    assert list(scored.held_out) == [
        zlib.crc32(b"%d" % n) % 4 == 2 for n in scored.doc_id
    ]
    assert (
        scored.score.between(0, 1).all()
        and scored.predicted.eq(scored.score >= 0.3).all()
    )
    held_out = scored[scored.held_out].merge(
        read_table(spark, data_dir, "labels").toPandas()
    )
    positive_rate = held_out.groupby("toxic").predicted.mean()
    assert positive_rate[0] < 0.01 and positive_rate[1] > 0.9


def test_held_out_labels_do_not_affect_scores(spark, sample_dir, tmp_path):
    flipped_labels = [
        (doc_id, None, 1 - toxic if zlib.crc32(b"%d" % doc_id) % 4 == 2 else toxic)
        for doc_id, toxic in read_table_rows(sample_dir, "labels", "doc_id", "toxic")
    ]
    documents = read_table_rows(sample_dir, "documents", "doc_id", "text")[::-1]
    data_dirs = sample_dir, write_tables(
        tmp_path, documents=documents, labels=flipped_labels
    )
    expected, actual = (
        sorted(queries.toxicity_scores(spark, path).collect()) for path in data_dirs
    )
    assert expected == actual


def test_scores_full_text_of_edge_case_and_duplicate_rows(spark, model):
    rows = edge_case_documents() * 2 + [
        (None, f"{random_text(1, 20_000)} stupid, vile and pathetic")
    ]
    scored = toxicity.score_toxicity(
        cluttered(make_table(spark, "documents", rows)), model
    ).collect()
    assert [row.doc_id for row in scored if row.score >= 0.3] == [None]
    assert (
        len(scored) == len(rows)
        and len({row.score for row in scored if not row.text}) == 1
    )
    assert_extra_columns_preserved(scored[0], "score")


@pytest.mark.parametrize("marks", [[], [0], [1], [0, 1, None, 5]])
def test_training_handles_edge_case_rows_and_single_class_labels(spark, marks):
    rows = edge_case_documents() * 2 + [(None, "no id")]
    labels = [(row[0], None, label) for row, label in zip(rows, marks * 99)] + [
        (999, None, 1)
    ]
    tables = map(
        cluttered,
        (make_table(spark, "documents", rows), make_table(spark, "labels", labels)),
    )
    (score,) = toxicity.fit_toxicity(*tables).scores(pa.array([""]))
    assert 0 < score < 1 if 1 in marks else score == 0


def test_training_sample_is_capped_at_max_rows(biased, monkeypatch):
    sample_sizes, minimise = [], toxicity._minimise
    monkeypatch.setattr(
        toxicity,
        "_minimise",
        lambda *args: sample_sizes.append(len(args[0])) or minimise(*args),
    )
    toxicity.fit_toxicity(*biased, max_rows=100)
    assert sample_sizes == [100]


def test_empty_input_returns_no_scores(spark, tmp_path):
    assert queries.toxicity_scores(spark, write_tables(tmp_path)).collect() == []
