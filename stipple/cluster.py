"""Cluster utilities: shared storage, shipping this package to executors, and task sizing."""

import io
import math
import tempfile
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from importlib import resources
from importlib.resources.abc import Traversable
from urllib.parse import quote

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from stipple.sources import files

# Input bytes per task for image processing, which costs far more per byte than a plain scan.
BYTES_PER_TASK = 32 << 20
MAX_TASKS = 200_000

_UNKNOWN_SIZE = 2**63 - 1
_applications_with_package: set[str] = set()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which all executors can reach.

    Only a session that runs on one machine may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="stipple-"))
    return sc.getCheckpointDir()


def get_output_dir(
    spark: SparkSession, job_name: str, out_dir: str | None = None
) -> str:
    """Return ``out_dir`` if given, otherwise a unique path under the shared directory."""
    return out_dir or f"{get_shared_dir(spark)}/{job_name}-{uuid.uuid4().hex}"


def write_shared_archive(
    spark: SparkSession, name: str, members: dict[str, bytes]
) -> str:
    """Write a zip archive to the shared directory and return its URL."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for member, content in members.items():
            archive.writestr(member, content)
    path = f"{get_output_dir(spark, 'code')}/{name}"
    files.write_bytes(spark, path, buffer.getvalue())
    return quote(files.qualify_path(spark, path), safe=":/@")


def _iter_python_files(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_python_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on all executors, including those added later."""
    sc = spark.sparkContext
    if sc.applicationId not in _applications_with_package:
        members = dict(_iter_python_files(resources.files("stipple"), "stipple"))
        sc.addPyFile(
            write_shared_archive(spark, f"stipple-{uuid.uuid4().hex}.zip", members)
        )
        _applications_with_package.add(sc.applicationId)


def estimate_input_bytes(*frames: DataFrame) -> int | None:
    """Estimate the DataFrames' total input size from plan statistics; None if unknown."""
    total = 0
    for frame in frames:
        scans = frame._jdf.queryExecution().analyzed().collectLeaves()
        total += sum(scans.apply(i).stats().sizeInBytes() for i in range(scans.size()))
    return total if total < _UNKNOWN_SIZE else None


def fits_broadcast(frame: DataFrame) -> bool:
    """Check whether a DataFrame's total input size is within the broadcast join threshold."""
    limit = (
        frame.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    input_bytes = estimate_input_bytes(frame)
    return input_bytes is not None and input_bytes <= limit


def widest_stage(spark: SparkSession) -> int:
    """Return the greater of the default parallelism and the shuffle partition count."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions)


def task_count(*frames: DataFrame) -> int:
    """Choose a task count for compute-heavy work from the input size, at least one per core."""
    spark = frames[0].sparkSession
    input_bytes = estimate_input_bytes(*frames)
    if input_bytes is None:
        return widest_stage(spark)
    tasks_by_size = min(math.ceil(input_bytes / BYTES_PER_TASK), MAX_TASKS)
    return max(spark.sparkContext.defaultParallelism, tasks_by_size)


def round_up_to_cores(spark: SparkSession, num_tasks: int) -> int:
    """Round a count of equal-sized tasks up to a multiple of the cores to fill the last wave."""
    cores = spark.sparkContext.defaultParallelism
    return math.ceil(num_tasks / cores) * cores


def repartition_small_input(
    frame: DataFrame, key: str, sized_like: DataFrame | None = None
) -> DataFrame:
    """Repartition by ``key`` if the input is too small for its scan to use every core.

    Larger inputs already have enough partitions and are not shuffled. A streaming DataFrame has
    no size statistics, so its size is estimated from the table ``sized_like``.
    """
    cores = frame.sparkSession.sparkContext.defaultParallelism
    input_bytes = estimate_input_bytes(frame if sized_like is None else sized_like)
    if input_bytes is not None and input_bytes < cores * BYTES_PER_TASK:
        return frame.repartition(cores, key)
    return frame


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame to disk within a ``with`` block. Lost partitions are recomputed."""
    frame.persist(StorageLevel.DISK_ONLY)
    try:
        yield frame
    finally:
        frame.unpersist()
