"""Queries that run each corpus operator on a directory of tables with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stipple.cluster import get_output_dir
from stipple.llm import (
    bpe,
    jaccard,
    main_text,
    mixing,
    neighbours,
    quality,
    sharding,
    suffix_dedup,
    toxicity,
    warc,
)
from stipple.llm.tables import read_table_repartitioned, read_table

NUM_SHARDS = 8
TOXICITY_THRESHOLD = 0.3
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
MIX_PATTERN = (5, 2, 1)
MIX_SETTINGS = {"total_share": 1.5, "max_copies": 2}
NUM_NEIGHBOURS = 20
QUERY_STRIDE = 20


def archive_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, read them back, and return each page's record metadata."""
    archive_dir = get_output_dir(spark, "archives", out_dir)
    warc.write_archives(
        read_table_repartitioned(spark, data_dir, "pages", "page_id"), archive_dir
    )
    payload_bytes = F.length("payload").cast("long").alias("payload_bytes")
    records = warc.read_archives(spark, archive_dir)
    metadata = records.select(
        "page_id", payload_bytes, "payload_digest", "record_type", "headers"
    )
    return warc.resolve_revisits(
        metadata, inherited=("payload_bytes", "payload_digest")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule statistics, anomaly scores and ``kept`` flag."""
    docs = read_table_repartitioned(spark, data_dir, "documents", "doc_id")
    scored = quality.evaluate_quality(docs, read_table(spark, data_dir, "labels"))
    base_stats = quality.STATISTICS[:5]
    extra_stats = quality.STATISTICS[5:]
    return scored.select(
        "doc_id", *base_stats, "base_failed", "kept", *quality.RATIOS, *extra_stats
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's duplicate passages (100+ bytes) and hash the remaining bytes."""
    repeats = suffix_dedup.find_repeats(read_table(spark, data_dir, "documents"))
    zero = F.lit(0).cast("long")
    n_removed = F.aggregate(
        "spans", zero, lambda acc, span: acc + span["end"] - span["start"]
    )
    return repeats.withColumn("n_removed", n_removed).select(
        "doc_id",
        (F.length("kept_bytes") + F.col("n_removed")).alias("n_bytes"),
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def shard_placements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards balanced by byte size, and add each text's checksum."""
    docs = read_table(spark, data_dir, "documents")
    checksum = F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32")
    return sharding.assign_shards(
        docs.select("doc_id", "text", checksum), NUM_SHARDS
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity classifier, holding out a quarter of the labels for evaluation."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return toxicity.fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction, and whether its label was held out."""
    docs = read_table_repartitioned(spark, data_dir, "documents", "doc_id")
    return toxicity.score_toxicity(docs, train_toxicity_model(spark, data_dir)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard threshold of 0.8 on five-word shingles."""
    return jaccard.find_duplicate_groups(read_table(spark, data_dir, "documents"))


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    tokenizer = bpe.Tokenizer.from_file(RANKS_FILE, tokenizer_dir)
    docs = read_table_repartitioned(spark, data_dir, "documents", "doc_id")
    return bpe.round_trip(docs, tokenizer).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.btrim(F.to_json("token_ids"), F.lit("[]")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document for a mix of 150% of the corpus, at most two copies each."""
    docs = read_table(spark, data_dir, "documents")
    mix_plan = mixing.plan_mix(
        docs, mixing.assign_cyclic_weights(docs, MIX_PATTERN), **MIX_SETTINGS
    )
    n_sampled = (F.col("copies") * F.col("size")).alias("taken")
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", n_sampled, "copies", "source"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours by inner product for every twentieth embedding."""
    vectors = read_table(spark, data_dir, "embeddings")
    query_vectors = vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0)
    return neighbours.find_nearest_neighbours(vectors, query_vectors, NUM_NEIGHBOURS)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its length in code points."""
    pages = read_table_repartitioned(spark, data_dir, "pages", "page_id")
    extracted = main_text.extract_main_text(
        pages, main_text.fit_block_classifier(pages)
    )
    n_chars = F.char_length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars)
