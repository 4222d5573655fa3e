"""Tests for peak and retained memory usage in Python workers.

All texts are synthetic test data.
"""

import os
import time
import tracemalloc
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stipple.llm import bpe, toxicity
from stipple.llm.blocks import Blocks
from stipple.llm.frames import SLICE_BYTES, with_computed_columns

USAGE_SCHEMA = "worker long, began long, resident long"
SCRATCH_BYTES = 200_000_000


def random_words(num_texts: int, num_words: int) -> pa.Array:
    letters = np.random.default_rng(0).integers(
        ord("a"), ord("z"), (num_texts, num_words, 6), np.uint8
    )
    letters[:, :, 0] = ord(" ")
    return pa.array([text.tobytes().decode() for text in letters])


@pytest.fixture
def tracing():
    tracemalloc.start()
    yield
    tracemalloc.stop()


@pytest.fixture
def tokenizer() -> bpe.Tokenizer:
    return bpe.Tokenizer(
        {bytes([value]): value for value in range(256)} | {b"ab": 256, b" c": 257}
    )


@pytest.fixture
def hungry_step():
    """Return a function that reports its worker's RSS and fragments the heap.

    Only the last scratch array is retained, so the freed ones lie below a live allocation.
    """
    retained = []

    def step(*_) -> dict[str, list[int]]:
        rss_bytes = int(Path("/proc/self/statm").read_text().split()[1]) * os.sysconf(
            "SC_PAGESIZE"
        )
        scratch = [np.ones(50_000, np.uint8) for _ in range(SCRATCH_BYTES // 50_000)]
        retained.append(scratch[-1])
        return {
            "worker": [os.getpid()],
            "began": [time.monotonic_ns()],
            "resident": [rss_bytes],
        }

    return step


def assert_worker_memory_bounded(usage_df: DataFrame) -> None:
    rss_by_worker = usage_df.toPandas().sort_values("began").groupby("worker").resident
    assert rss_by_worker.size().max() > 1
    assert (rss_by_worker.max() - rss_by_worker.first()).max() < SCRATCH_BYTES / 2


def test_memory_is_released_after_each_slice(spark, hungry_step):
    text = F.repeat(F.col("id").cast("string"), SLICE_BYTES)
    assert_worker_memory_bounded(
        with_computed_columns(spark.range(0, 3, 1, 1), text, hungry_step, USAGE_SCHEMA)
    )


def test_memory_is_released_after_each_block(spark, hungry_step, monkeypatch):
    monkeypatch.setattr("stipple.llm.blocks.MAX_TASKS", 2)
    blocks = Blocks(spark.range(100).withColumn("text", F.lit("word")))
    messages = spark.range(blocks.count).select(F.col("id").cast("int").alias("block"))
    assert_worker_memory_bounded(
        blocks.receive(messages, lambda a, b: pa.table(hungry_step()), USAGE_SCHEMA)
    )


def test_feature_counting_memory_does_not_grow_with_batch_size(tracing):
    def measure_peak_bytes(num_texts: int) -> int:
        batch = pa.record_batch(
            {"text": random_words(num_texts, 1000), "label": [0] * num_texts}
        )
        tracemalloc.reset_peak()
        assert sum(map(len, toxicity._count_features([batch]))) > 1000 * num_texts
        return tracemalloc.get_traced_memory()[1]

    assert measure_peak_bytes(1600) < 1.2 * measure_peak_bytes(400)


def test_merge_cache_is_compact(tokenizer, tracing):
    def get_allocated_bytes() -> int:
        return tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes()

    texts = random_words(20, 1000)
    tokenizer.encode(pa.array(["warm up"]))
    baseline_bytes = get_allocated_bytes()
    tokenizer.encode(texts)
    assert get_allocated_bytes() - baseline_bytes < 64 * 20_000


def test_merges_are_cached_across_slices(tokenizer, monkeypatch):
    texts = random_words(300, 2)
    merge = tokenizer.merge
    merge_calls = []
    monkeypatch.setattr(
        tokenizer, "merge", lambda piece: merge_calls.append(piece) or merge(piece)
    )
    tokens_per_text = [
        tokenizer.encode(texts[n : n + 1])[0].as_py() for n in range(len(texts))
    ]
    assert tokens_per_text == [merge(text.encode()) for text in texts.to_pylist()]
    assert tokenizer.encode(texts).to_pylist() == tokens_per_text
    assert set(Counter(merge_calls).values()) == {1}
