"""Test the Jaccard similarity join and connected components against a brute-force reference."""

import logging
import random

import pytest

from stipple.llm import jaccard, queries, set_join
from stipple.llm.components import connected_components
from stipple.llm.jaccard import SimilarityConfig
from stipple.sources.literals import create_dataframe
from tests.llm import by_hand
from tests.llm.support import (
    assert_extra_columns_preserved,
    cluttered,
    make_documents,
    apply_random_edits,
    edge_case_documents,
    random_text,
    read_table_rows,
    make_table,
    write_tables,
)


def borderline_texts() -> list[str]:
    """Generate texts of varied length from a small vocabulary, so many pairs are near any threshold."""
    rng = random.Random(0)
    templates = [rng.sample(range(90), rng.randint(1, 40)) for _ in range(40)]
    texts = []
    for template in rng.choices(templates, [1 / rank for rank in range(1, 41)], k=400):
        sampled_words = [word for word in template if rng.random() < 0.92]
        texts.append(
            " ".join(map(str, sampled_words + rng.sample(range(90), rng.randint(0, 2))))
        )
    return texts


def test_sample_groups_match_reference(spark, sample_dir):
    expected = by_hand.duplicate_groups(
        read_table_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert (
        sorted(queries.near_duplicate_groups(spark, sample_dir).collect()) == expected
    )


@pytest.mark.parametrize("percent, boundary", [(80, 0), (80, 4), (60, 1000)])
def test_heavy_mixed_and_light_joins_find_every_pair(spark, percent, boundary):
    texts = borderline_texts()
    config = SimilarityConfig(1, percent, boundary)
    membership_df, pairs_df = jaccard.find_similar_classes(
        make_documents(spark, texts), config
    )
    sets = [by_hand.shingles(text, 1) for text in texts]
    expected_classes = [
        (doc_id, sets.index(shingles) if shingles else doc_id)
        for doc_id, shingles in enumerate(sets)
    ]
    assert sorted(membership_df.collect()) == expected_classes
    expected_pairs = by_hand.similar_pairs(
        {sets.index(shingles): shingles for shingles in sets}, percent
    )
    expected_rows = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in sorted(expected_pairs)
    ]
    assert sorted(pairs_df.collect()) == expected_rows


def test_groups_match_reference_with_cost_based_boundary(spark, caplog):
    texts = borderline_texts()
    with caplog.at_level(logging.INFO, "stipple"):
        groups_df = jaccard.find_duplicate_groups(
            make_documents(spark, texts), SimilarityConfig(1, block_bytes=4000)
        )
    assert sorted(groups_df.collect()) == by_hand.duplicate_groups(
        list(enumerate(texts)), width=1
    )
    (boundary,) = (record.args[0] for record in caplog.records if "light" in record.msg)
    assert 2 <= boundary < 10


def test_large_near_duplicate_cluster_avoids_all_pairs_verification(spark, monkeypatch):
    pair_counts = []
    original_verify = set_join._verified

    def verify_spy(pairs_df, *args):
        pair_counts.append(pairs_df.distinct().count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(set_join, "_verified", verify_spy)
    base = random_text(1, 150)
    texts = (
        [apply_random_edits(base, n, 1) for n in range(1500)]
        + [base] * 1500
        + [apply_random_edits(base, 1, 40)]
    )
    groups = jaccard.find_duplicate_groups(make_documents(spark, texts)).collect()
    assert {row.component_id for row in groups} == {0, 3000}
    assert sum(pair_counts) < 5 * 1500


def test_handles_edge_cases_duplicate_rows_and_exact_threshold(spark):
    words = random_text(3, 14).split()
    rows = [row[:2] for row in edge_case_documents()]
    rows += [(100 + n, " ".join(words[:n])) for n in (14, 12, 9)] + [
        (200, random_text(2, 59_000))
    ]
    extra_rows = [rows[4], (None, rows[4][1]), (None, None)]
    docs_df = cluttered(make_table(spark, "documents", rows + extra_rows))
    groups = jaccard.find_duplicate_groups(docs_df).collect()
    expected = by_hand.duplicate_groups(rows)
    assert set(groups) == {*expected, (None, 1, None), (None, 0, None)}
    assert len(groups) == len(rows + extra_rows) and {
        (114, 10, 112),
        (109, 5, 109),
    } < set(expected)


def test_deduplication_keeps_one_row_per_group(spark):
    text_a = random_text(1, 200)
    text_b = random_text(2, 200)
    rows = [
        (5, text_a),
        (3, apply_random_edits(text_a, 1, 1)),
        (4, None),
        (6, None),
        (None, text_a),
    ]
    rows += [(7, text_b), (7, text_b), (7, "zz other"), (8, "ZZ other"), (None, text_a)]
    deduplicated = jaccard.drop_near_duplicates(
        cluttered(make_table(spark, "documents", rows))
    ).collect()
    assert sorted((row[:2] for row in deduplicated), key=str) == sorted(
        [*rows[1:6], rows[-1]], key=str
    )
    assert_extra_columns_preserved(deduplicated[0])


def test_empty_table_returns_no_rows(spark, tmp_path):
    assert queries.near_duplicate_groups(spark, write_tables(tmp_path)).collect() == []


def test_connected_components_of_path_and_star_graphs(spark):
    nodes = random.Random(1).sample(range(-900, 900), 700)
    edges = (
        list(zip(nodes[:60], nodes[1:60]))
        + [(nodes[60], other) for other in nodes[60:]] * 2
    )
    actual = dict(
        connected_components(create_dataframe(spark, edges, "a long, b long")).collect()
    )
    expected = by_hand.components(nodes, edges)
    assert actual == {node: root for node, root in expected.items() if node != root}
