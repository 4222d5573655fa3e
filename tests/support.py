"""Test helpers for writing small tables, encoding images and comparing results."""

import math
import struct
import zlib
from collections.abc import Iterator, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stipple.sources.outputs import OutputTable
from stipple.sources.tables import SCHEMAS
from stipple.statements import get_job_sql


def append_rows(data_dir: Path | str, name: str, rows: list) -> None:
    """Append rows (tuples or dicts) to an input table as a single Parquet file."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    table_dir = Path(data_dir) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_file = table_dir / f"{len(list(table_dir.iterdir())):03d}.parquet"
    # Write then rename atomically so a running stream never sees a partial file.
    pq.write_table(pa.Table.from_pylist(records, schema), table_dir / "_draft")
    (table_dir / "_draft").rename(part_file)


def write_tables(data_dir: Path, tables: dict[str, list]) -> str:
    """Write every input table, leaving those missing from ``tables`` empty."""
    for name in SCHEMAS:
        append_rows(data_dir, name, tables.get(name, []))
    return str(data_dir)


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist(
        maps_as_pydicts="strict"
    )


def select_fields(row: dict, *names: str) -> dict:
    return {name: row[name] for name in names}


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist(maps_as_pydicts="strict")


def read_output_arrow(spark, path: Path | str) -> pa.Table:
    return OutputTable(spark, str(path)).read().toArrow()


def read_output_rows(spark, path: Path | str) -> list[dict]:
    """Read an output table as a list of dicts."""
    return read_output_arrow(spark, path).to_pylist(maps_as_pydicts="strict")


def _plan_nodes(node) -> Iterator:
    yield node
    if node.nodeName() == "AdaptiveSparkPlan":
        children = [node.executedPlan()]
    elif node.nodeName().endswith("QueryStage"):
        children = [node.plan()]
    else:
        children = [
            node.children().apply(index) for index in range(node.children().size())
        ]
    for child in children:
        yield from _plan_nodes(child)


def _sum_plan_metric(
    df: DataFrame, node_prefix: str, column: str, metric_name: str
) -> int:
    nodes = _plan_nodes(df._jdf.queryExecution().executedPlan())
    matching_nodes = (node for node in nodes if node.nodeName().startswith(node_prefix))
    nodes_with_column = (
        node for node in matching_nodes if column in node.schema().fieldNames()
    )
    return sum(node.metrics().apply(metric_name).value() for node in nodes_with_column)


def count_shuffled_rows(collected_df: DataFrame, column: str) -> int:
    """Count rows containing ``column`` that were shuffled when the DataFrame was collected."""
    return _sum_plan_metric(collected_df, "Exchange", column, "shuffleRecordsWritten")


def count_scanned_rows(collected_df: DataFrame, column: str) -> int:
    """Count rows containing ``column`` read from Parquet when the DataFrame was collected."""
    return _sum_plan_metric(collected_df, "Scan parquet", column, "numOutputRows")


def count_python_output_rows(collected_df: DataFrame, column: str) -> int:
    """Count rows containing ``column`` returned from Python when the DataFrame was collected."""
    return _sum_plan_metric(collected_df, "MapInArrow", column, "pythonNumRowsReceived")


def run_reference_sql(job, data_dir: str) -> pa.Table:
    """Run a job's reference SQL in DuckDB and return the result."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            conn.read_parquet(str(path / "*" if path.is_dir() else path)).create_view(
                name
            )
        return conn.sql(get_job_sql(job)).to_arrow_table()


def _is_close(actual, expected, rtol: float, atol: float) -> bool:
    if isinstance(expected, (list, np.ndarray)) and actual is not None:
        same_shape = np.shape(actual) == np.shape(expected)
        return same_shape and np.allclose(actual, expected, rtol, atol, equal_nan=True)
    if isinstance(actual, float) and expected is not None:
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=rtol, abs_tol=atol)
    return actual == expected


def assert_rows_match(
    actual: DataFrame | list[dict],
    expected: list[dict],
    key_columns: Sequence[str],
    rtol: float = 1e-9,
    atol: float = 1e-9,
) -> None:
    """Assert that both inputs have the same unique keys and match on every ``expected`` column."""
    actual_rows = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    actual_by_key = {
        tuple(row[name] for name in key_columns): row for row in actual_rows
    }
    assert len(actual_by_key) == len(actual_rows) == len(expected)
    for row in expected:
        key = tuple(row[name] for name in key_columns)
        actual_row = actual_by_key.pop(key)
        for name, value in row.items():
            assert _is_close(actual_row[name], value, rtol, atol), (key, name)


def assert_matches_reference_sql(df: DataFrame, job, data_dir: str) -> None:
    """Assert that a job's result has the same columns, types and rows as its reference SQL."""
    expected = run_reference_sql(job, data_dir)
    actual = df.toArrow()

    def get_column_types(table: pa.Table) -> list:
        return [(field.name, field.type.id) for field in table.schema]

    assert get_column_types(actual) == get_column_types(expected)
    inexact_checks = (pa.types.is_floating, pa.types.is_list)
    key_columns = [
        field.name
        for field in expected.schema
        if not any(check(field.type) for check in inexact_checks)
    ]
    assert_rows_match(actual.to_pylist(), expected.to_pylist(), key_columns)


def encode_png_chunk(chunk_type: bytes, content: bytes) -> bytes:
    checksum = zlib.crc32(chunk_type + content)
    return (
        struct.pack(">I", len(content))
        + chunk_type
        + content
        + struct.pack(">I", checksum)
    )


def encode_png(
    pixels: np.ndarray, palette: np.ndarray | None = None, extra_chunks: bytes = b""
) -> bytes:
    """Encode greyscale, greyscale-alpha, RGB or RGBA pixels, or ``palette`` indices, as a PNG."""
    height, width, channels = np.atleast_3d(pixels).shape
    colour_type = 3 if palette is not None else {1: 0, 2: 4, 3: 2, 4: 6}[channels]
    header = struct.pack(
        ">IIBBBBB", width, height, 8 * pixels.itemsize, colour_type, 0, 0, 0
    )
    scanlines = b"".join(b"\0" + row.tobytes() for row in pixels)
    return b"".join(
        [
            b"\x89PNG\r\n\x1a\n",
            encode_png_chunk(b"IHDR", header),
            b"" if palette is None else encode_png_chunk(b"PLTE", palette.tobytes()),
            extra_chunks,
            encode_png_chunk(b"IDAT", zlib.compress(scanlines)),
            encode_png_chunk(b"IEND", b""),
        ]
    )


def convert_png(
    spark, png: bytes, file_format: str, progressive: bool = False
) -> bytes:
    """Convert a PNG to another image format using the JDK's ImageIO."""
    java = spark._jvm.java
    imageio = spark._jvm.javax.imageio
    image = imageio.ImageIO.read(java.io.ByteArrayInputStream(png))
    writer = imageio.ImageIO.getImageWritersByFormatName(file_format).next()
    options = writer.getDefaultWriteParam()
    buffer = java.io.ByteArrayOutputStream()
    if progressive:
        options.setProgressiveMode(imageio.ImageWriteParam.MODE_DEFAULT)
    stream = imageio.stream.MemoryCacheImageOutputStream(buffer)
    writer.setOutput(stream)
    writer.write(None, imageio.IIOImage(image, None, None), options)
    stream.close()
    return bytes(buffer.toByteArray())
