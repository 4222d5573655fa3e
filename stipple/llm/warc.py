"""Write pages as WARC archives, and read archives of any size in parallel.

A task that starts mid-file cannot distinguish a record from a payload that looks like one, so tasks
only emit candidates, each with the offset of its successor. Pointer jumping, first within each
split and then across the splits of a file, finds the candidates reachable from the start of the
file. Only those are read.

Executors open files through Arrow, so they can be on a shared disk, HDFS, S3 or GCS.
"""

import gzip
import io
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stipple.cluster import MAX_TASKS, ship_package
from stipple.llm import warc_records
from stipple.llm.frames import column, stored
from stipple.llm.warc_records import GZIP_MAGIC, PAGE_ID_HEADER, PLAIN_MAGIC
from stipple.operators.skew import join_lookup
from stipple.sources import files

SPLIT_BYTES = 8 << 20
RECORD_SCHEMA = "path string, offset long, headers map<string,string>, payload binary, payload_digest string"

_GZIP_LEVEL = 4
_BATCH_BYTES = 4 << 20


def _resolve_filesystem(url: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", url), safe=":/@"))


def _open_archive(url: str) -> tuple[io.BufferedReader, bool]:
    """Open an archive and return the file and whether it is gzip-compressed."""
    filesystem, path = _resolve_filesystem(url)
    file = io.BufferedReader(filesystem.open_input_file(path), 1 << 20)
    return file, file.peek(len(GZIP_MAGIC)).startswith(GZIP_MAGIC)


def _write_archive(
    batches: Iterator[pa.RecordBatch], output_dir: str, date: str, compress: bool
) -> Iterator[pa.RecordBatch]:
    """Write one file per task via a temporary path. The first attempt to finish commits it."""
    rows = (row for batch in batches for row in batch.to_pylist())
    if (first_row := next(rows, None)) is None:
        return
    name = f"part-{TaskContext.get().partitionId():06d}.warc{'.gz' if compress else ''}"
    filesystem, path = _resolve_filesystem(output_dir)
    temp_path = f"{path}/_draft-{uuid.uuid4().hex}"
    num_records = 0
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as file:
        for row in chain([first_row], rows):
            record = warc_records.build_page_record(**row, date=date)
            file.write(
                gzip.compress(record, _GZIP_LEVEL, mtime=0) if compress else record
            )
            num_records += 1
    if filesystem.get_file_info(f"{path}/{name}").is_file:
        filesystem.delete_file(temp_path)
    else:
        filesystem.move(temp_path, f"{path}/{name}")
    yield pa.record_batch({"path": [f"{output_dir}/{name}"], "records": [num_records]})


def write_archives(
    pages: DataFrame,
    output_dir: str,
    *,
    compress: bool = True,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Write one record per row to a new directory and return each file's ``path`` and ``records``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    id is written as a response and the rest as revisits of it. ``_SUCCESS`` marks a complete write.

    Null HTML becomes an empty payload. A null or empty URL becomes ``about:blank``, and invalid URL
    characters are percent-encoded. Null ids sort before all others. Duplicate rows are all written,
    with the same record type. Empty input produces no archives. No other input columns are read.
    """
    spark = pages.sparkSession
    if files.list_names(spark, output_dir):
        raise FileExistsError(output_dir)
    ship_package(spark)
    date = f"{(captured_at or datetime.now()).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    files.write_bytes(spark, f"{output_dir}/_STARTED", date.encode())
    url = files.qualify_path(spark, output_dir)

    rows = pages.select(
        column(id_column).cast("long").alias("page_id"),
        column(url_column).cast("string").cast("binary").alias("url"),
        F.coalesce(column(html_column).cast("string"), F.lit(""))
        .cast("binary")
        .alias("payload"),
    ).withColumn("content", F.unhex(F.sha2("payload", 256)))
    by_digest = rows.where(F.length("payload") >= min_revisit_bytes).groupBy("content")
    digest_stats = by_digest.agg(
        F.max("page_id").alias("original_id"), F.count("*").alias("pages")
    )
    originals = stored(digest_stats.where(F.col("pages") > 1).drop("pages"))
    with_original_ids = join_lookup(
        rows, originals, "content", ["page_id"], "left"
    ).select(
        "page_id",
        "url",
        "payload",
        F.nullif("original_id", "page_id").alias("original_id"),
    )
    written_files = with_original_ids.mapInArrow(
        lambda batches: _write_archive(batches, url, date, compress),
        "path string, records long",
    )
    manifest = stored(written_files)
    files.write_bytes(spark, f"{output_dir}/_SUCCESS", b"")
    return manifest


def _iter_jump_pointers(
    offsets: np.ndarray, successors: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the index 1, 2, 4, ... hops from each candidate in a split, capped at the chain end."""
    next_idx = np.minimum(np.searchsorted(offsets, successors), len(offsets) - 1)
    jump = np.where(offsets[next_idx] == successors, next_idx, np.arange(len(offsets)))
    for _ in range(len(offsets).bit_length() + 1):
        yield jump
        jump = jump[jump]


def _find_candidates_in_split(
    path: str, length: int, start: int, end: int
) -> pa.RecordBatch:
    file, is_gzip = _open_archive(path)
    magic = GZIP_MAGIC if is_gzip else PLAIN_MAGIC
    find_end = (
        warc_records.gzip_member_end if is_gzip else warc_records.plain_record_end
    )
    candidates, position = [], -1
    with file:
        file.seek(start)
        content = file.read(end - start + len(magic) - 1)
        while (position := content.find(magic, position + 1)) >= 0:
            if successor := find_end(file, start + position, length):
                candidates.append((start + position, successor))
    offsets, successors = np.array(candidates, np.int64).reshape(-1, 2).T
    *_, chain_ends = _iter_jump_pointers(offsets, successors)
    split = {
        "path": pa.repeat(path, len(candidates)),
        "start": pa.repeat(start, len(candidates)),
    }
    links = {"offset": offsets, "successor": successors, "exit": successors[chain_ends]}
    return pa.record_batch({**split, **links})


def find_candidates(splits: DataFrame) -> DataFrame:
    """Find all candidate records in each split.

    ``successor`` is the offset where the next record would start, and ``exit`` is the offset where
    the chain from this candidate leaves the split or breaks.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _find_candidates_in_split(**split)
            for batch in batches
            for split in batch.to_pylist()
        )

    schema = "path string, start long, offset long, successor long, exit long"
    return splits.select("path", "length", "start", "end").mapInArrow(scan, schema)


def _find_first_records(candidates: DataFrame, max_splits: int) -> DataFrame:
    """Find each split's first real record by pointer jumping, doubling the distance each round."""
    entry_offsets = candidates.select(
        "path", F.explode(F.array(F.lit(0), "exit")).alias("offset")
    )
    pointers = candidates.join(
        entry_offsets.distinct(), ["path", "offset"], "left_semi"
    )
    pointers = pointers.withColumns(
        {"target": F.col("exit"), "reached": F.col("offset") == 0}
    )
    for _ in range((max_splits - 1).bit_length()):
        pointers = stored(pointers)
        reachable = pointers.where("reached").select("path", "target", "reached")
        next_hops = pointers.select("path", "offset", "target").toDF(
            "path", "target", "onward"
        )
        pointers = (
            pointers.join(
                reachable.toDF("path", "offset", "landed"), ["path", "offset"], "left"
            )
            .join(next_hops, ["path", "target"], "left")
            .withColumn("reached", F.coalesce("landed", "reached"))
            .withColumn("target", F.col("onward"))
            .drop("landed", "onward")
        )
    return stored(pointers.where("reached").select("path", "start", "offset", "exit"))


class _BoundedReader(io.RawIOBase):
    """Streams a file's next ``size`` bytes, since one gzip member may hold an entire archive."""

    def __init__(self, file: io.BufferedReader, size: int):
        self._file, self._left = file, size

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: bytearray) -> int:
        bytes_read = self._file.readinto(memoryview(buffer)[: self._left])
        self._left -= bytes_read
        return bytes_read


def _read_split_records(split: dict) -> Iterator[dict]:
    links = np.array([[link["offset"], link["successor"]] for link in split["links"]])
    is_reachable = links[:, 0] == split["entry"]
    for jump in _iter_jump_pointers(*links.T):
        is_reachable[jump[is_reachable]] = True
    file, is_gzip = _open_archive(split["path"])
    with file:
        for offset, successor in links[is_reachable].tolist():
            file.seek(offset)
            reader = _BoundedReader(file, successor - offset)
            stream = (
                gzip.GzipFile(fileobj=reader) if is_gzip else io.BufferedReader(reader)
            )
            for headers, payload in warc_records.read_records(stream):
                location = {"path": split["path"], "offset": offset}
                digest = warc_records.payload_digest(payload)
                yield {
                    **location,
                    "headers": headers,
                    "payload": payload,
                    "payload_digest": digest,
                }


def _read_splits(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for split in (row for batch in batches for row in batch.to_pylist()):
        for record in _read_split_records(split):
            rows.append(record)
            buffered_bytes += len(record["payload"]) + 1024
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def read_archives(
    spark: SparkSession,
    path: str,
    *,
    split_bytes: int = SPLIT_BYTES,
    allow_damage: bool = False,
) -> DataFrame:
    """Read plain or compressed archives from a directory, file or glob, one row per record.

    Rows have the ``RECORD_SCHEMA`` columns, with lowercase header names, plus ``record_type``,
    ``url`` and ``page_id`` (null in archives from other writers). The digest is computed from the
    payload as read. An archive whose record chain does not reach the end of the file raises an
    error; with ``allow_damage``, the records before the corruption are returned instead. Empty
    files and directories produce no rows.
    """
    ship_package(spark)
    archives = spark.read.format("binaryFile").load(path).select("path", "length")
    splits_per_file = F.ceil(F.col("length") / split_bytes)
    total_splits, max_splits = archives.agg(
        F.sum(splits_per_file), F.max(splits_per_file)
    ).first()
    num_partitions = min(total_splits or 1, MAX_TASKS)
    starts = F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))
    splits = archives.where(F.col("length") > 0).withColumn("start", F.explode(starts))
    splits = splits.withColumn("end", F.col("start") + split_bytes)

    candidates = stored(
        find_candidates(splits.repartition(num_partitions, "path", "start"))
    )
    entries = _find_first_records(candidates, max_splits or 1)
    if not allow_damage:
        ends = entries.select("path", F.col("exit").alias("length"))
        if (
            corrupt := archives.where("length > 0")
            .join(ends, ["path", "length"], "anti")
            .head(1)
        ):
            raise ValueError(f"the records of {corrupt[0].path} do not lead to its end")

    chains = (
        candidates.repartition(num_partitions, "path", "start")
        .groupBy("path", "start")
        .agg(
            F.sort_array(F.collect_list(F.struct("offset", "successor"))).alias("links")
        )
        .join(
            entries.select("path", "start", F.col("offset").alias("entry")),
            ["path", "start"],
        )
        .repartition(num_partitions, "path", "entry")
    )
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))
    records = chains.mapInArrow(
        lambda batches: _read_splits(batches, schema), RECORD_SCHEMA
    )
    headers = F.col("headers")
    return records.select(
        "*",
        headers["warc-type"].alias("record_type"),
        headers["warc-target-uri"].alias("url"),
        headers[PAGE_ID_HEADER.lower()].try_cast("long").alias("page_id"),
    )


def resolve_revisits(
    records: DataFrame, inherited: tuple[str, ...] = ("payload",)
) -> DataFrame:
    """Copy each response's ``inherited`` columns and page id (as ``refers_to``) to its revisits.

    ``headers`` is dropped. A revisit with no matching response in ``records`` gets nulls.
    """
    headers = F.col("headers")
    id_columns = {
        "own_id": headers["warc-record-id"],
        "wanted_id": headers["warc-refers-to"],
    }
    with_ids = stored(records.withColumns(id_columns).drop("headers"))
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits = with_ids.where(is_revisit).drop(*inherited)
    non_revisits = with_ids.where(~is_revisit)
    responses = non_revisits.select(
        F.col("own_id").alias("wanted_id"),
        F.col("page_id").alias("refers_to"),
        *inherited,
    ).dropDuplicates(["wanted_id"])
    resolved = join_lookup(revisits, responses, "wanted_id", ["own_id"], "left")
    return non_revisits.unionByName(resolved, allowMissingColumns=True).drop(
        *id_columns
    )
