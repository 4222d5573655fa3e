"""Test that shards are balanced by byte size, have contiguous slots and are deterministic."""

import re
import zlib

import pandas as pd
import pytest

from stipple.llm import queries, sharding
from tests.llm.support import (
    assert_extra_columns_preserved,
    cluttered,
    make_documents,
    edge_case_documents,
    get_executed_plan,
    random_text,
    read_table_rows,
    make_table,
    write_tables,
)


def assert_contiguous_slots(assignments: pd.DataFrame, num_shards: int) -> None:
    assert set(assignments.shard) <= set(range(num_shards))
    for _, slots in assignments.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))


def max_splitter_error(assignments: pd.DataFrame, num_shards: int) -> float:
    """Return the largest splitter deviation from its ideal offset, as a fraction of a shard."""
    boundaries = (
        assignments.groupby("shard")["size"].sum().cumsum()
        * num_shards
        / assignments["size"].sum()
    )
    return (boundaries - boundaries.index - 1).abs().max()


def test_shards_sample_documents_evenly_with_one_shuffle(spark, sample_dir):
    result_df = queries.shard_placements(spark, sample_dir)
    assignments = result_df.toPandas()
    texts = {
        doc_id: text.encode()
        for doc_id, text in read_table_rows(sample_dir, "documents", "doc_id", "text")
    }
    actual = sorted(
        zip(assignments.doc_id, assignments["size"], assignments.text_crc32)
    )
    assert actual == [
        (doc_id, len(text) + 1, zlib.crc32(text))
        for doc_id, text in sorted(texts.items())
    ]
    assert_contiguous_slots(assignments, 8)
    assert (
        max_splitter_error(assignments, 8) < 0.03
        and assignments.groupby("text_crc32").shard.nunique().max() == 1
    )
    assert get_executed_plan(result_df).count("Exchange") == 1 and not re.search(
        "Python|Arrow", get_executed_plan(result_df)
    )


def test_splitters_meet_tight_tolerance_with_hot_key(spark):
    texts = [str(n) * (n % 3) + "x" if n % 3 else "the same" for n in range(30_000)]
    docs_df = make_documents(spark, texts)
    options = {"tolerance": 0.0002, "group_tolerance": 0}
    assignments = sharding.assign_shards(docs_df, 7, **options).toPandas()
    assert_contiguous_slots(assignments, 7)
    assert max_splitter_error(assignments, 7) <= 0.0002
    repartitioned = sharding.assign_shards(
        docs_df.repartition(9, "text"), 7, **options
    ).toPandas()
    assert (
        repartitioned.set_index("doc_id")
        .sort_index()
        .equals(assignments.set_index("doc_id").sort_index())
    )


@pytest.mark.parametrize("shards", [1, 8, 50])
def test_handles_edge_cases_and_duplicate_rows(spark, shards):
    rows = edge_case_documents() * 2 + [(None, None), (None, random_text(1, 5))]
    result_df = sharding.assign_shards(
        cluttered(make_table(spark, "documents", rows)), shards
    )
    assignments = result_df.toPandas()
    assert sorted(assignments["size"]) == sorted(
        len((row[1] or "").encode()) + 1 for row in rows
    )
    assert_contiguous_slots(assignments, shards)
    assert_extra_columns_preserved(result_df.first(), "size", "shard")


def test_empty_table_returns_no_rows(spark, tmp_path):
    assert queries.shard_placements(spark, write_tables(tmp_path)).collect() == []


def test_writes_one_partition_directory_per_shard(spark, tmp_path):
    texts = [random_text(seed, 9) for seed in range(90)]
    sharding.write_shards(make_documents(spark, texts), str(tmp_path / "out"), 3)
    assignments = spark.read.parquet(str(tmp_path / "out")).toPandas()
    assert (
        sorted(assignments.text) == sorted(texts)
        and len(list(tmp_path.glob("out/shard=*"))) == 3
    )
    assert_contiguous_slots(assignments, 3)
