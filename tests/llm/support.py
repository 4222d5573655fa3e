"""Small test corpora and helpers. All texts and addresses are synthetic."""

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stipple.llm.tables import SCHEMAS
from stipple.sources.literals import create_dataframe, create_arrow_table

# Column names that collide with the operators' internal or output columns, or need special handling.
CLASHING_NAMES = """
    id _0 _1 a.b back`tick result block key part lane place spans SIZE shard score copies target
    token_ids n_words content vector col
""".split()


def random_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    syllables = "an ber chi dö el fu ga hé in jo ka lu mi no or pa".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "Two  words",
    "nul\0inside and no break, 日本語 😀 <|endoftext|> #*$%&|<>",
    "line\n\nline\n \n \nline \r\nline",
    "é" * 3000,
    "over and " * 2000,
    random_text(1, 80),
    random_text(1, 80),
    random_text(2, 60_000),
]


def edge_case_documents() -> list[tuple]:
    """Return ``documents`` rows with distinct IDs, including the int64 minimum and maximum."""
    ids = [2**63 - 1, -(2**63), *range(-3, len(EDGE_CASE_TEXTS))]
    sources = ["b", None, "a", "", "é"]
    return [
        (ids[n], text, None, sources[n % 5], None)
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]


def make_table(spark, table_name: str, rows: list) -> DataFrame:
    return create_dataframe(spark, rows, SCHEMAS[table_name])


def make_documents(spark, texts: list[str | None]) -> DataFrame:
    return make_table(spark, "documents", list(enumerate(texts)))


def cluttered(frame: DataFrame) -> DataFrame:
    """Add a literal column for each of ``CLASHING_NAMES``, with the column name as its value."""
    return frame.select("*", *(F.lit(name).alias(name) for name in CLASHING_NAMES))


def assert_extra_columns_preserved(row, *overwritten_columns: str) -> None:
    preserved_columns = [
        name for name in CLASHING_NAMES if name.lower() not in overwritten_columns
    ]
    assert [row[name] for name in preserved_columns] == preserved_columns
    assert len({name.lower() for name in row.__fields__}) == len(row)


def write_tables(output_dir: Path, **tables: list) -> str:
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def get_executed_plan(frame: DataFrame) -> str:
    return (
        frame._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    )
