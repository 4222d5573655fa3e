"""Helpers for building DataFrames from small in-memory results, such as one row per epoch."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def _as_struct(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def create_arrow_table(rows: list[tuple | dict], schema: StructType | str) -> pa.Table:
    """Create an Arrow table from a small list of rows.

    Each row is either a tuple in schema order or a dict, where missing columns default to null.
    """
    struct_type = _as_struct(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct_type.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(struct_type))


def create_dataframe(
    spark: SparkSession, rows: list[tuple | dict], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame via ``create_arrow_table`` to avoid starting Python workers."""
    struct_type = _as_struct(schema)
    return spark.createDataFrame(create_arrow_table(rows, struct_type), struct_type)
