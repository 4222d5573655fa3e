"""Test each corpus pipeline stage on synthetic documents with known expected results."""

from collections import Counter

import pytest

import corpus_pipeline
from stipple.llm.frames import stored
from tests.llm import by_hand
from tests.llm.support import (
    assert_extra_columns_preserved,
    cluttered,
    apply_random_edits,
    edge_case_documents,
    random_text,
    make_table,
    write_tables,
)

CLEAN_DOCS = {100 + n: random_text(100 + n, 120) for n in range(80)}
TOXIC_DOCS = {
    200 + n: f"{random_text(200 + n, 100)} you stupid stupid clown" for n in range(20)
}
DUPLICATE_DOCS = {300: CLEAN_DOCS[100], 301: apply_random_edits(CLEAN_DOCS[101], 1, 1)}
SHARED_PASSAGE = " ".join(CLEAN_DOCS[102].split()[20:80])
QUOTING_DOCS = {
    302: f"{random_text(302, 100)}.{SHARED_PASSAGE}.{random_text(303, 100)}"
}
ROWS = [
    *(
        (n, text, "en", "abc"[n % 3], 0)
        for n, text in (CLEAN_DOCS | TOXIC_DOCS | DUPLICATE_DOCS | QUOTING_DOCS).items()
    ),
    *edge_case_documents() * 2,
    (None, "no id", None, None, None),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    labels = [
        (doc_id, 1, int(doc_id in TOXIC_DOCS))
        for doc_id in CLEAN_DOCS | TOXIC_DOCS
        if doc_id % 5
    ]
    return write_tables(
        tmp_path_factory.mktemp("corpus"), documents=ROWS, labels=labels
    )


@pytest.fixture(scope="module")
def outputs(spark, folder) -> list[list]:
    docs_df = cluttered(make_table(spark, "documents", ROWS))
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        docs_df = stored(stage(spark, docs_df, folder))
        stage_outputs.append(docs_df.collect())
    return stage_outputs


def count_ids(rows: list) -> Counter:
    return Counter(row[0] for row in rows)


def test_stages_preserve_input_columns(spark, outputs):
    for rows in outputs[:-1]:
        assert (
            rows[0].__fields__ == cluttered(make_table(spark, "documents", [])).columns
        )
        assert_extra_columns_preserved(rows[0])
    assert_extra_columns_preserved(outputs[-1][0], "token_ids")


def test_toxicity_filter_drops_only_toxic_documents(outputs):
    assert count_ids(outputs[0]) == count_ids(ROWS) - Counter(list(TOXIC_DOCS))


def test_deduplication_keeps_one_document_per_group(outputs):
    groups = by_hand.duplicate_groups(
        [row[:2] for row in outputs[0] if row.doc_id is not None]
    )
    assert count_ids(outputs[1]) == Counter(
        {None, *(component_id for *_, component_id in groups)}
    )
    assert not set(DUPLICATE_DOCS) & set(count_ids(outputs[1])) and set(
        CLEAN_DOCS
    ) <= set(count_ids(outputs[1]))


def test_substring_deduplication_keeps_only_first_occurrence(outputs):
    texts = {row.doc_id: row.text for row in outputs[2]}
    assert (
        count_ids(outputs[2]) == count_ids(outputs[1])
        and CLEAN_DOCS.items() <= texts.items()
    )
    assert texts[302] == QUOTING_DOCS[302].replace(SHARED_PASSAGE, "")
    assert all(
        row.n_chars == (None if row.text is None else len(row.text))
        for row in outputs[2]
    )


def test_mixing_samples_each_row_at_most_twice(outputs):
    assert (
        set(outputs[3]) <= set(outputs[2]) and max(count_ids(outputs[3]).values()) == 2
    )


def test_every_mixed_row_is_tokenised(outputs):
    assert count_ids(outputs[4]) == count_ids(outputs[3])
    assert all(
        row.round_trips and row.n_tokens == len(row.token_ids) for row in outputs[4]
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path)).collect() == []
