"""Corpus table readers. Table ``t`` is the Parquet file or directory ``<data_dir>/t.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from stipple.cluster import repartition_small_input

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a full table, which may have columns beyond those listed in ``SCHEMAS``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_table_repartitioned(
    spark: SparkSession, data_dir: str, name: str, key: str
) -> DataFrame:
    """Read a table for heavy processing, repartitioning by ``key`` if it is a few small files."""
    df = read_table(spark, data_dir, name)
    has_few_files = len(df.inputFiles()) < spark.sparkContext.defaultParallelism
    return repartition_small_input(df, key) if has_few_files else df
