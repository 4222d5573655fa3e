"""Output tables with atomic commits that are safe across failures and reruns.

Spark's overwrite mode deletes before it writes, and its append mode duplicates rows on a rerun.
Here each write goes to a new numbered directory (a part) and is committed by a marker file, so a
reader never sees a partial write. Nothing is ever deleted.
Concurrent writes to a table are not supported.
"""

import hashlib
import io
import json
import logging
from collections.abc import Callable, Sequence
from functools import reduce

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from stipple.cluster import estimate_input_bytes
from stipple.sources import files
from stipple.sources.literals import create_dataframe
from stipple.sources.packed_tensors import with_tensors

_COMMIT_MARKER = "_COMPLETE"
# Part kinds: a full snapshot, the compacted changes since the last snapshot, or a single delta.
_WHOLE = "whole"
_CHANGES = "changes"
_ADDED = "added"
_BUCKET_COLUMN = "key_bucket"
_MERGE_AFTER_PARTS = 16

_WRITE_OPTIONS = {
    "parquet": {
        "compression": "zstd",
        "parquet.compression.codec.zstd.level": "1",
        # By default Parquet checks the page size every 100 rows or more, too rarely for images.
        "parquet.page.size.row.check.min": "1",
    },
    "json": {},
}

log = logging.getLogger("stipple")

# Small in-memory Arrow tables are written directly as Parquet, without starting a Spark job.
type Rows = DataFrame | pa.Table


def _schema_of(rows: Rows) -> StructType:
    return (
        rows.schema if isinstance(rows, DataFrame) else from_arrow_schema(rows.schema)
    )


class OutputTable:
    """A table stored as a directory of parts: the latest snapshot plus any rows appended since.

    Sample values that were written as ``packed_tensor`` are read as ``tensor``.
    """

    def __init__(self, spark: SparkSession, path: str, file_format: str = "parquet"):
        self.spark = spark
        self.path = path
        self.file_format = file_format

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._parts())

    def read(self) -> DataFrame:
        """Read the current table; later writes do not change the returned DataFrame."""
        return self._scan(self._parts())

    def read_tagged(self, tag: str) -> DataFrame:
        """Read the rows that were appended with the given tag."""
        return self._scan(self._parts(tag))

    def replace(self, rows: Rows, partition_by: Sequence[str] = ()) -> DataFrame:
        """Overwrite the table with ``rows`` and read them back, truncating their lineage."""
        part = self._write(rows, _WHOLE, partition_by=partition_by)
        return self._scan([part], _schema_of(rows))

    def build_once(
        self, build: Callable[[], DataFrame], partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Read the table if it exists; otherwise write and return the result of ``build()``."""
        return self.read() if self.exists() else self.replace(build(), partition_by)

    def append(self, rows: Rows, tag: str) -> bool:
        """Append rows idempotently; return False if this tag is already committed (a replay)."""
        is_new = not self._parts(tag)
        if is_new:
            self._write(rows, _ADDED, tag)
        return is_new

    def append_new(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Append the rows whose keys are not yet in the table, and return the updated table."""
        if self.exists():
            existing_keys = self.read().select(*keys)
            rows = rows.join(existing_keys, list(keys), "left_anti").select(
                *rows.columns
            )
        self._write(rows, _ADDED)
        return self.read()

    def _parts(self, tag_filter: str | None = None) -> list[str]:
        """Return the paths of the committed parts that make up the table, oldest first."""
        parts = []
        needed_kinds = (_WHOLE, _CHANGES, _ADDED)
        for name in reversed(self._folder_names()):
            _, kind, tag = name.split("-", 2)
            part = f"{self.path}/{name}"
            is_match = kind in needed_kinds and tag_filter in (None, tag)
            if is_match and files.exists(self.spark, f"{part}/{_COMMIT_MARKER}"):
                parts.append(part)
                needed_kinds = {_WHOLE: (), _CHANGES: (_WHOLE,)}.get(kind, needed_kinds)
        return parts[::-1]

    def _folder_names(self) -> list[str]:
        return [
            name
            for name in files.list_names(self.spark, self.path)
            if name[:9].isdigit()
        ]

    def _next_number(self) -> int:
        return max((int(name[:9]) for name in self._folder_names()), default=0) + 1

    def _write(
        self, rows: Rows, kind: str, tag: str = "rows", partition_by: Sequence[str] = ()
    ) -> str:
        part = f"{self.path}/{self._next_number():09d}-{kind}-{tag}"
        if isinstance(rows, DataFrame):
            writer = rows.write.format(self.file_format).options(
                **_WRITE_OPTIONS[self.file_format]
            )
            writer.partitionBy(*partition_by).mode("errorifexists").save(part)
        else:
            pq.write_table(rows, buffer := io.BytesIO())
            files.write_bytes(self.spark, f"{part}/rows.parquet", buffer.getvalue())
        files.write_bytes(
            self.spark, f"{part}/{_COMMIT_MARKER}", _schema_of(rows).json().encode()
        )
        return part

    def _scan(self, parts: list[str], schema: StructType | None = None) -> DataFrame:
        if not parts:
            raise FileNotFoundError(f"no finished table at {self.path}")
        if schema is None:
            schema_json = files.read_bytes(self.spark, f"{parts[-1]}/{_COMMIT_MARKER}")
            schema = StructType.fromJson(json.loads(schema_json))
        reader = self.spark.read.format(self.file_format).schema(schema)
        return with_tensors(reader.load(parts).select(*schema.names))


class KeyedTable(OutputTable):
    """A merge-on-read output table that keeps the most recently written row for each key.

    An upsert writes only the changed rows, as a delta. Accumulated deltas are compacted into a new
    snapshot if they total at least half the current one's size, and otherwise into a single delta,
    which keeps the cost proportional to the incoming data. With ``buckets``, every write is
    partitioned by a hash of the first key, so that ``read_around`` can use partition pruning.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: StructType | str,
        buckets: int | None = None,
    ):
        super().__init__(spark, path)
        self.keys = list(keys)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._buckets = buckets and read_or_create_json(
            spark, f"{path}/_BUCKETS", buckets
        )
        # A table has a single writer, which can cache its parts instead of listing them again.
        self._own_parts: list[str] | None = None
        self._number = 0

    def read(self) -> DataFrame:
        """Read the latest row for each key; the result is empty before the first write."""
        return self._newest(self._parts())

    def read_around(self, keys_df: DataFrame) -> DataFrame:
        """Read the latest rows from only the buckets that the keys in ``keys_df`` hash to."""
        bucket_ids = [
            row[0] for row in keys_df.select(self._bucket()).distinct().collect()
        ]
        return self._newest(self._parts(), F.col(_BUCKET_COLUMN).isin(bucket_ids))

    def upsert(self, rows: DataFrame, tag: str) -> bool:
        """Upsert rows, which must have unique keys; return False if the last write had this tag."""
        self._own_parts = parts = self._parts()
        if parts and parts[-1].endswith(f"-{tag}"):
            return False
        parts.append(self._write_keyed(rows, _ADDED if parts else _WHOLE, tag))
        base_part, *delta_parts = parts
        if len(delta_parts) >= _MERGE_AFTER_PARTS:
            delta_bytes = sum(
                files.total_bytes(self.spark, part) for part in delta_parts
            )
            if 2 * delta_bytes >= files.total_bytes(self.spark, base_part):
                parts[:] = [self._write_keyed(self._newest(parts), _WHOLE, tag)]
            else:
                parts[1:] = [
                    self._write_keyed(self._newest(delta_parts), _CHANGES, tag)
                ]
        return True

    def _parts(self, tag_filter: str | None = None) -> list[str]:
        return (
            self._own_parts
            if self._own_parts and not tag_filter
            else super()._parts(tag_filter)
        )

    def _next_number(self) -> int:
        self._number = self._number + 1 if self._number else super()._next_number()
        return self._number

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.keys[0]), F.lit(self._buckets)).cast("int")

    def _write_keyed(self, rows: DataFrame, kind: str, tag: str) -> str:
        rows = rows.select(*self.schema.names)
        if not self._buckets:
            return self._write(rows, kind, tag)
        bucketed = rows.withColumn(_BUCKET_COLUMN, self._bucket()).hint(
            "rebalance", _BUCKET_COLUMN
        )
        return self._write(bucketed, kind, tag, [_BUCKET_COLUMN])

    def _newest(self, parts: list[str], condition: Column | bool = True) -> DataFrame:
        if not parts:
            return create_dataframe(self.spark, [], self.schema)
        reader = self.spark.read.schema(
            StructType([*self.schema]).add(_BUCKET_COLUMN, "integer")
        )
        base, *deltas = (
            reader.parquet(part).where(F.lit(condition)).drop(_BUCKET_COLUMN)
            for part in parts
        )
        if not deltas:
            return base
        versioned = (
            df.withColumn("_write", F.lit(version)) for version, df in enumerate(deltas)
        )
        changes = reduce(DataFrame.union, versioned)
        unchanged = base.join(changes.select(*self.keys), self.keys, "left_anti")
        if len(deltas) > 1:
            row_num = F.row_number().over(
                Window.partitionBy(*self.keys).orderBy(F.desc("_write"))
            )
            changes = changes.withColumn("_age", row_num).where(F.col("_age") == 1)
        return changes.drop("_write", "_age").unionByName(unchanged)


def read_or_create_json[T](spark: SparkSession, path: str, value: T) -> T:
    """Return the contents of a JSON file, creating it with ``value`` if it does not exist."""
    if files.exists(spark, path):
        return json.loads(files.read_bytes(spark, path))
    files.write_bytes(spark, path, json.dumps(value).encode())
    return value


def check_inputs_unchanged(path: str, *inputs: DataFrame) -> None:
    """Save a fingerprint of a job's input files at ``path``, and raise if it differs on resume."""
    file_list = "\n".join(sorted(name for df in inputs for name in df.inputFiles()))
    fingerprint = {
        "files": hashlib.sha256(file_list.encode()).hexdigest(),
        "bytes": estimate_input_bytes(*inputs),
    }
    if read_or_create_json(inputs[0].sparkSession, path, fingerprint) != fingerprint:
        raise ValueError(
            f"{path} belongs to a job on other input; give this one a new folder"
        )


def write_report(spark: SparkSession, folder: str, **figures: object) -> None:
    """Log a job's metrics and write them to the next numbered JSON file in ``<folder>/reports``."""
    report_json = json.dumps(figures)
    log.info("%s: %s", folder, report_json)
    report_number = len(files.list_names(spark, f"{folder}/reports")) + 1
    files.write_bytes(
        spark, f"{folder}/reports/{report_number:09d}.json", report_json.encode()
    )


def read_report(spark: SparkSession, folder: str) -> dict | None:
    """Return the latest report in a job's directory, or None if there is none."""
    names = [
        name
        for name in files.list_names(spark, f"{folder}/reports")
        if name[0].isdigit()
    ]
    return (
        json.loads(files.read_bytes(spark, f"{folder}/reports/{names[-1]}"))
        if names
        else None
    )
