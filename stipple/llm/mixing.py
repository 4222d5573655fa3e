"""Mix sources to target weights using systematic sampling (Madow, 1949).

Within a source, documents are assigned consecutive intervals whose length is their expected number
of copies. The intervals are shifted by one random offset, and a document is sampled once for each
integer in its interval. Documents are sorted by size so that both the document count and the word
count land close to the target. Implemented entirely in Spark SQL.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stipple.llm.frames import column, restore_columns, stash_columns, stored
from stipple.llm.texts import WORD_PATTERN
from stipple.operators.ordered import (
    with_cumulative_measures,
    range_blocks,
    running_count,
)

# Each source's cumulative sum is partitioned into cells: size classes (sizes within 4.4% of each
# other) split into hash buckets ("lanes"). This bounds a source at 500 classes times _MAX_LANES
# cells, regardless of its document count.
_SIZE_CLASSES_PER_DOUBLING = 16
_ROWS_PER_LANE = 2048
_MAX_LANES = 4096
_CELL_KEY = ["source", "size_class", "lane"]
# Decimal addition is exact, so summation order cannot shift a document across an integer boundary.
_COPIES_TYPE = "decimal(18,12)"


def word_count(text: Column) -> Column:
    """Return the number of words in a text, or 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def _source_key(source: Column) -> Column:
    """Build a non-null key that sorts source names by code point, nulls last."""
    return F.coalesce(F.concat(F.lit("+"), source.cast("string")), F.lit("-"))


def assign_cyclic_weights(
    docs: DataFrame, pattern: Sequence[float], source_column: str = "source"
) -> DataFrame:
    """Return ``source`` and ``weight`` columns, cycling through ``pattern`` for the weights.

    Sources are ordered by code point, nulls last.
    """
    sources = docs.select(column(source_column).alias("source")).distinct()
    sources = stored(
        sources.withColumns({"key": _source_key(F.col("source")), "all": F.lit(0)})
    )
    blocks = range_blocks(sources, "key")
    ranked = with_cumulative_measures(
        sources, ["all"], ["key"], blocks, {"rank": running_count()}
    )
    pattern_index = ((F.col("rank") - 1) % len(pattern)).cast("int")
    return ranked.select(
        "source", F.get(F.lit([*map(float, pattern)]), pattern_index).alias("weight")
    )


def _with_targets(
    sources: DataFrame, total_share: float, max_copies: float
) -> DataFrame:
    """Allocate target word counts by weight, redistributing the excess from capped sources."""
    cap = F.col("source_size") * float(max_copies)
    weight = F.col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = cap <= weight * words_per_weight
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        next_estimate = (
            (total_share * total_words - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else 0.0
        )
        if next_estimate <= words_per_weight:
            return sources.withColumn("target", F.least(cap, weight * words_per_weight))
        words_per_weight = next_estimate


def _with_cell_offsets(cells: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """Add each cell's source statistics and its start offset in the source's cumulative sum."""
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    random_offset = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "source"), 32) / 2.0**32
    )
    source_window = Window.partitionBy("source").orderBy("size_class", "lane")
    cumulative_rows = F.sum("rows").over(
        source_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    preceding_copies = (cumulative_rows - F.col("rows")).cast("decimal(16,0)") * F.col(
        "expected"
    )
    return (
        cells.join(targets.withColumn("expected", rate.cast(_COPIES_TYPE)), "source")
        .withColumn("start", random_offset.cast(_COPIES_TYPE) + preceding_copies)
        .select(*_CELL_KEY, "source_size", "target", "expected", "start")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    total_share: float = 1.0,
    max_copies: float = 2.0,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Add ``size`` (in words), the per-source ``source_size`` and ``target``, and ``copies``.

    ``weights`` has the columns ``source`` and ``weight``. A budget of ``total_share`` times the
    total word count is split across sources by weight. Each target is capped at ``max_copies``
    times the source's size, and the excess is redistributed to the other sources. A document's
    copy count is its source's sampling rate rounded up or down, and a source deviates from its
    target by at most roughly the size of its largest document. The result is deterministic.

    Null text has size 0, null is treated as its own source, and a null id is an ordinary id.
    Duplicate rows are separate documents. A source with no words or no positive weight gets no
    copies, and multiple weights for one source are summed. Empty input produces no rows. Existing
    columns with the output names are overwritten.
    """
    num_lanes = min(max(math.ceil(docs.count() / _ROWS_PER_LANE), 1), _MAX_LANES)
    text = column(text_column)
    doc_id = column(id_column)
    keyed_docs = stash_columns(
        docs,
        id=doc_id,
        source=_source_key(column(source_column)),
        size=word_count(text),
        draw=F.xxhash64(F.lit(seed), doc_id, text),
    )
    size_class = F.coalesce(
        F.floor(F.log2("size") * _SIZE_CLASSES_PER_DOUBLING), F.lit(-1)
    )
    lane = F.coalesce(F.pmod("draw", F.lit(num_lanes)), F.lit(0))
    keyed_docs = keyed_docs.withColumns({"size_class": size_class, "lane": lane})

    cells = keyed_docs.groupBy(*_CELL_KEY).agg(
        F.count("*").alias("rows"), F.sum("size").alias("words")
    )
    cells = stored(cells)
    by_source = weights.groupBy(_source_key(F.col("source")).alias("source"))
    source_weights = by_source.agg(
        F.nanvl(F.sum("weight").cast("double"), F.lit(0.0)).alias("weight")
    )
    sources = cells.groupBy("source").agg(F.sum("words").alias("source_size"))
    sources = sources.join(source_weights, "source", "left")
    sources = stored(sources.withColumn("weight", F.greatest("weight", F.lit(0.0))))
    cell_offsets = _with_cell_offsets(
        cells, _with_targets(sources, total_share, max_copies), seed
    )

    cell_window = Window.partitionBy(*_CELL_KEY).orderBy("size", "draw", "id")
    running_total = F.sum("expected").over(
        cell_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    intervals = keyed_docs.join(cell_offsets.hint("merge"), _CELL_KEY).withColumn(
        "end", F.col("start") + running_total
    )
    num_copies = F.floor("end") - F.floor(F.col("end") - F.col("expected"))
    stat_columns = {name: F.col(name) for name in ("size", "source_size", "target")}
    return restore_columns(
        intervals, docs, **stat_columns, copies=num_copies.cast("int")
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    **plan_options: float,
) -> DataFrame:
    """Return each row of ``docs`` unchanged, once per copy assigned by ``plan_mix``."""
    column_mapping = {"doc_id": id_column, "text": text_column, "source": source_column}
    aliased_docs = stash_columns(
        docs, **{alias: column(name) for alias, name in column_mapping.items()}
    )
    plan = plan_mix(aliased_docs, weights, **plan_options)
    return restore_columns(
        plan.select("*", F.explode(F.array_repeat(F.lit(0), "copies"))), docs
    )
