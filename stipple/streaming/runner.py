"""Run streaming queries that write to output tables with exactly-once semantics.

Late data is never dropped, so no stream has a watermark and deduplication state is retained
indefinitely. That state is kept in RocksDB, on disk rather than on the heap.
"""

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from stipple.cluster import cached, repartition_small_input
from stipple.operators.skew import prefilter_by_keys
from stipple.sources.outputs import KeyedTable
from stipple.sources.tables import read_table, stream_table

# Defaults, applied only to configs that the session has not set.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_PARTITIONS = "spark.sql.shuffle.partitions"

_settings_lock = threading.Lock()


@dataclass(frozen=True)
class TriggerConfig:
    """Micro-batch trigger and sizing options, none of which affect results.

    Without an ``interval`` such as "30 seconds", a job processes the available data and returns.
    With one it keeps running. ``max_files``, if given, limits a batch instead of ``max_bytes``.

    Two options are fixed after the first start. ``state_partitions`` is the number of state store
    partitions; it defaults to the session's shuffle partitions if set, or its default parallelism.
    ``buckets`` is the number of hash buckets in each lookup table; use one per 100 MB of the table.
    """

    interval: str | None = None
    max_bytes: int = 64 << 30
    max_files: int | None = None
    state_partitions: int | None = None
    buckets: int = 16


class MicroBatch(NamedTuple):
    """A micro-batch's cached rows, row count, and idempotency tag, which is stable on replay."""

    rows: DataFrame
    size: int
    tag: str

    def narrow(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Prefilter ``df`` by this batch's keys without a shuffle; unmatched rows may remain."""
        return prefilter_by_keys(df, self.rows, keys, self.size)

    def matching(self, table: KeyedTable, keys: Sequence[str]) -> DataFrame:
        """Return exactly the rows that match this batch's keys, reading only their buckets."""
        candidates = self.narrow(table.read_around(self.rows), keys)
        return candidates.join(
            self.rows.select(*keys).distinct(), list(keys), "left_semi"
        )


@contextmanager
def _temporary_settings(
    spark: SparkSession, settings: dict[str, str | int]
) -> Iterator[None]:
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _batch_tag(batch_id: int) -> str:
    return f"batch{batch_id}"


class StreamJob:
    """One streaming query, with its checkpoint and its output tables in ``folder``.

    Spark commits a batch's state only if the batch is fully consumed, so the sinks call ``count()``
    even on a replayed batch that has already been written.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, out_dir: str, pace: TriggerConfig
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.folder = out_dir
        self.pace = pace

    def source(self, table_name: str, spread_by: str | None = None) -> DataFrame:
        """Stream an input table; ``spread_by`` is the key for ``repartition_small_input``."""
        backlog = read_table(self.spark, self.data_dir, table_name)
        if self.pace.max_files:
            rate_limit = {"maxFilesPerTrigger": self.pace.max_files}
        else:
            rate_limit = {"maxBytesPerTrigger": self.pace.max_bytes}
        stream = stream_table(self.spark, self.data_dir, table_name, **rate_limit)
        return (
            repartition_small_input(stream, spread_by, sized_like=backlog)
            if spread_by
            else stream
        )

    def keyed_table(self, name: str, keys: Sequence[str], schema: str) -> KeyedTable:
        """Return an output table bucketed by the first of ``keys`` for micro-batch lookups."""
        return KeyedTable(
            self.spark, f"{self.folder}/{name}", keys, schema, self.pace.buckets
        )

    def _settings(self) -> dict[str, str | int]:
        defaults = {
            **_STATE_SETTINGS,
            _PARTITIONS: self.spark.sparkContext.defaultParallelism,
        }
        settings = {
            name: self.spark.conf.get(name, None) or defaults[name] for name in defaults
        }
        return {
            **settings,
            _PARTITIONS: self.pace.state_partitions or settings[_PARTITIONS],
        }

    def run(self, writer: DataStreamWriter) -> None:
        """Start the query, or resume it from its checkpoint, and block until it terminates."""
        interval = self.pace.interval
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = writer.trigger(**trigger).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        # A query copies the session's settings when it starts, so they can be restored immediately.
        with _settings_lock, _temporary_settings(self.spark, self._settings()):
            query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def for_each_batch(
        self, stream: DataFrame, handler: Callable[[MicroBatch], None]
    ) -> None:
        """Run the query, passing each micro-batch's new or updated rows to ``handler``."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(batch_df):
                handler(MicroBatch(batch_df, batch_df.count(), _batch_tag(batch_id)))

        self.run(stream.writeStream.outputMode("update").foreachBatch(process_batch))

    def keep_current(
        self, aggregate: DataFrame, name: str, keys: Sequence[str]
    ) -> DataFrame:
        """Upsert a streaming aggregate's changed rows into a table, and return that table."""
        table = KeyedTable(self.spark, f"{self.folder}/{name}", keys, aggregate.schema)

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            if not table.upsert(batch_df, _batch_tag(batch_id)):
                batch_df.count()

        self.run(aggregate.writeStream.outputMode("update").foreachBatch(upsert_batch))
        return table.read()
