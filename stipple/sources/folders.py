"""Readers that load a directory of raw files into DataFrames matching the input table schemas.

Spark lists these files individually and skips empty ones. For hundreds of millions of images,
ingest them into the Parquet tables once and read those tables instead.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stipple.constants import IMAGE_ROOT
from stipple.functions.paths import file_name, resolve_path
from stipple.sources import files

_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def _read_binary_files(
    spark: SparkSession, directory: str, pattern: str, stream: bool
) -> DataFrame:
    """Recursively read matching files as ``name`` (relative path), ``modified_at``, ``content``."""
    reader = (
        (spark.readStream if stream else spark.read)
        .format("binaryFile")
        .schema(_FILE_SCHEMA)
    )
    files_df = reader.options(recursiveFileLookup=True, pathGlobFilter=pattern).load(
        directory
    )
    prefix = f"{files.qualify_path(spark, directory)}/"
    rel_path = F.substr("path", F.lit(len(prefix) + 1))
    return files_df.select(rel_path, "modificationTime", "content").toDF(
        "name", "modified_at", "content"
    )


def annotation_files(
    spark: SparkSession, directory: str, stream: bool = False
) -> DataFrame:
    """Read the XML files under a directory as UTF-8, falling back to ISO 8859-1."""
    text = F.coalesce(F.try_validate_utf8("content"), F.decode("content", "ISO-8859-1"))
    return _read_binary_files(spark, directory, "*.xml", stream).select(
        F.col("name").alias("file_path"), "modified_at", text.alias("xml_text")
    )


def image_files(
    spark: SparkSession,
    directory: str,
    image_root: str = IMAGE_ROOT,
    stream: bool = False,
) -> DataFrame:
    """Read the non-XML files under a directory, resolving paths to match its annotations."""
    images_df = _read_binary_files(spark, directory, "*", stream).filter(
        ~F.col("name").endswith(".xml")
    )
    return images_df.select(
        resolve_path(F.col("name"), image_root).alias("image_path"),
        "modified_at",
        F.col("content").alias("file_bytes"),
    )


def read_uploads(
    spark: SparkSession, directory: str, stream: bool = False
) -> DataFrame:
    """Read all files under a directory as uploads, keyed by a 64-bit hash of the relative path."""
    return _read_binary_files(spark, directory, "*", stream).select(
        F.xxhash64("name").alias("upload_id"),
        F.col("modified_at").alias("received_at"),
        file_name(F.col("name")).alias("filename"),
        F.col("content").alias("file_bytes"),
    )
