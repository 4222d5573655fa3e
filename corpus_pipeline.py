"""Corpus pipeline: toxicity filtering, deduplication, source mixing and tokenization.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the input columns. Every stage accepts nulls in any column, empty and very
long texts, duplicate rows and extra columns; empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stipple.llm import bpe, jaccard, mixing, queries, suffix_dedup, toxicity
from stipple.llm.frames import column, restore_columns, stash_columns, stored
from stipple.llm.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on ``sf_dir``; null text counts as empty."""
    model = queries.train_toxicity_model(spark, sf_dir)
    scored = toxicity.score_toxicity(stash_columns(docs, text=F.col("text")), model)
    return restore_columns(
        scored.filter(F.col("score") < queries.TOXICITY_THRESHOLD), docs
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster, plus any with no words or no id."""
    return jaccard.drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that occur earlier in the corpus and recompute ``n_chars``.

    Null text stays null, and fully duplicated text becomes empty.
    """
    deduped = suffix_dedup.remove_repeats(docs)
    with_n_chars = deduped.withColumn("n_chars", F.char_length("text").cast("long"))
    return with_n_chars.select(*map(column, docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to the target source mix; copies keep their id and null is a source."""
    weights = mixing.assign_cyclic_weights(docs, queries.MIX_PATTERN)
    return mixing.mix_sources(docs, weights, **queries.MIX_SETTINGS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``; null text yields no tokens.

    ``round_trips`` flags whether the ids decode back to the text. These three columns overwrite
    any existing columns of the same name.
    """
    tokenizer = bpe.Tokenizer.from_file(queries.RANKS_FILE)
    decoded = bpe.round_trip(docs, tokenizer)
    round_trips = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    metrics = {"n_tokens": F.size("token_ids").cast("long"), "round_trips": round_trips}
    return decoded.withColumns(metrics).drop("text", "decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeats),
    ("source_mix", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result to Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
