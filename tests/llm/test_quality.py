"""Test rule statistics against a Python reference and isolation forests on held-out labels."""

import numpy as np
import pytest

from stipple.llm import quality, queries
from stipple.llm.tables import read_table
from stipple.sources.literals import create_dataframe
from tests.llm import by_hand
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


def assert_base_rules(rows: list, texts_by_id: dict) -> None:
    for row in rows:
        expected = by_hand.rule_statistics(texts_by_id[row.doc_id])
        assert {name: row[name] for name in expected} == expected
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert not (row.base_failed and row.kept)


def test_sample_statistics_match_reference(spark, sample_dir):
    texts_by_id = dict(read_table_rows(sample_dir, "documents", "doc_id", "text"))
    rows = queries.quality_verdicts(spark, sample_dir).collect()
    assert len(rows) == len(texts_by_id)
    assert_base_rules(rows, texts_by_id)


def test_predictions_agree_with_held_out_labels(spark, sample_dir):
    docs_df, labels_df = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    scored_df = quality.evaluate_quality(
        docs_df, labels_df.where("doc_id % 2 = 0")
    ).where("NOT base_failed")
    holdout_pdf = scored_df.join(labels_df.where("doc_id % 2 = 1"), "doc_id").toPandas()
    retention_rates = holdout_pdf.groupby("quality").kept.mean()
    assert retention_rates[0] < 0.25 and retention_rates[1] > 0.97


def test_handles_edge_case_rows_and_labels(spark):
    rows = edge_case_documents()
    rows += [rows[-2], (None, random_text(3, 70))]
    labels_df = make_table(
        spark, "labels", [(None, 1), (7, None), (5, 0), (5, 1), (6, 7), (999, 0)]
    )
    scored_df = quality.evaluate_quality(
        cluttered(make_table(spark, "documents", rows)), cluttered(labels_df)
    )
    actual = scored_df.collect()
    assert len(actual) == len(rows)
    assert_base_rules(actual, {row[0]: row[1] for row in rows})
    assert len({row[1:] for row in actual if row.n_words == 80}) == 1


@pytest.mark.parametrize("count", [0, 1, 3])
def test_keeps_all_rows_when_table_is_too_small_or_uniform_to_split(
    spark, tmp_path, count
):
    data_dir = write_tables(
        tmp_path, documents=[(n, random_text(1, 80)) for n in range(count)]
    )
    assert [
        row.kept for row in queries.quality_verdicts(spark, data_dir).collect()
    ] == [True] * count


def test_rule_statistics_preserve_extra_columns(spark):
    (row,) = quality.with_rule_statistics(
        cluttered(make_documents(spark, ["a b"]))
    ).collect()
    assert_extra_columns_preserved(row, "n_words")
    assert row.n_words == 2


def test_outliers_have_high_anomaly_scores():
    points = np.random.default_rng(0).normal(size=(2000, 3))
    points[:5] += 8
    scores = quality.IsolationForest.grow(points, trees=100, rows=256, seed=0).scores(
        points
    )
    assert scores[:5].min() > np.quantile(scores[5:], 0.995) and np.median(scores) < 0.5


def test_calibrates_each_threshold_from_labels(spark):
    rows = [(0.4, 0.3, True), (0.5, 0.9, True), (0.7, 0.4, False)]
    scores_df = create_dataframe(spark, rows, "a double, b double, c boolean")
    thresholds = quality.calibrate_thresholds(
        scores_df.toDF(*quality.RATIOS, "is_good"), fallback=0
    )
    assert thresholds == pytest.approx(
        {"wording_anomaly": 0.6, "repetition_anomaly": 0.95}, abs=0.005
    )
