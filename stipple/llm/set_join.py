"""Size-aware similarity join on token sets (based on Deng, Tao and Li, 2018).

When tokens follow one global order, similar sets must share two tokens near the start, so only a
prefix of each set is indexed. *Light* sets, with short prefixes, enumerate their two-token subsets
and join on them. *Heavy* sets scan the inverted lists of their tokens and count co-occurrences. The
size boundary between the two minimises the estimated cost. All candidate pairs are then verified.

Each set has an ``id``, a ``size`` and ``tokens``, which lists in global order every token that may
also occur in another set. An *entry* adds a set to the inverted list of a ``key`` (a token or a
subset). Its ``reach`` is the maximum possible overlap if that token is the second shared token.
"""

import logging
from itertools import accumulate
from math import comb

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stipple.llm.components import connected_components
from stipple.llm.frames import stored
from stipple.operators.skew import salted_join

# Inverted lists longer than this are first compared against one representative, not pairwise.
_LONG_LIST_THRESHOLD = 16
# Long lists are split into partitions of this many entries to spread the scan across tasks.
_ENTRIES_PER_PART = 256
# Cost of creating and shuffling an entry, measured in pairwise entry comparisons.
_ENTRY_COST = 8
# Enumerating subsets never pays off for longer prefixes, so those sets are always heavy.
_MAX_LIGHT_PREFIX_SIZE = 256

log = logging.getLogger("stipple")


def _meets_jaccard_threshold(
    overlap: Column, size: Column, other_size: Column, percent: int
) -> Column:
    return overlap * (100 + percent) >= (size + other_size) * percent


def _prefix_entries(sets: DataFrame, percent: int) -> DataFrame:
    """Return prefix entries that could match another set, with their list's length and centre."""
    min_overlap = F.floor((F.col("size") * percent + 99) / 100)
    prefix = F.slice("tokens", 1, (F.size("tokens") + 2 - min_overlap).cast("int"))
    with_counts = sets.withColumn("shared", F.size("tokens").cast("long"))
    exploded = with_counts.filter(F.col("shared") >= min_overlap).select(
        "*", F.posexplode_outer(prefix)
    )
    max_overlap = F.col("shared") - F.col("pos") + 1
    entries = exploded.select(
        F.col("col").alias("key"), "id", "size", max_overlap.alias("reach")
    )
    centrality = F.struct(F.col("reach") / F.col("size"), F.bitwise_not("id"))
    key_stats = entries.groupBy("key").agg(
        F.count("*").alias("members"),
        F.min("size").alias("least_size"),
        F.max_by("id", centrality).alias("centre"),
    )
    joined = salted_join(entries, key_stats.filter(F.col("members") > 1), "key", ["id"])
    return joined.filter(
        _meets_jaccard_threshold(
            F.col("reach"), F.col("size"), F.col("least_size"), percent
        )
    )


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return pairs ``a``, ``b`` that meet the Jaccard threshold, with ``overlap`` and ``union``."""
    joined = pairs = stored(pairs.distinct())
    for side, other_side in ("ab", "ba"):
        renamed = sets.select("id", "size", "tokens").toDF(
            side, f"size_{side}", f"tokens_{side}"
        )
        joined = salted_join(joined, renamed, side, [other_side], census=pairs)
    overlap = F.size(F.array_intersect("tokens_a", "tokens_b")).cast("long")
    # Explode a single-element array so the optimiser does not recompute the overlap in the filter.
    with_overlap = joined.select(
        "a", "b", "size_a", "size_b", F.explode_outer(F.array(overlap))
    )
    sizes = (F.col("size_a"), F.col("size_b"))
    overlap = F.col("col")
    similar = with_overlap.filter(_meets_jaccard_threshold(overlap, *sizes, percent))
    return similar.select(
        "a", "b", overlap.alias("overlap"), (sum(sizes) - overlap).alias("union")
    )


def _filter_multi_group_entries(entries: DataFrame) -> DataFrame:
    """Keep entries whose list spans multiple groups; ``is_loose`` flags those outside the largest."""
    group_counts = entries.groupBy("key", "group").count()
    key_stats = group_counts.groupBy("key").agg(
        F.sum("count").alias("members"),
        F.max("count").alias("settled"),
        F.max_by("group", F.struct("count", "group")).alias("largest"),
    )
    joined = salted_join(
        entries, key_stats.filter(F.col("members") > F.col("settled")), "key", ["id"]
    )
    outside_largest_group = F.col("group") != F.col("largest")
    num_candidates = F.col("members") - F.when(outside_largest_group, 1).otherwise(
        F.col("settled")
    )
    return joined.withColumns(
        {"is_loose": outside_largest_group, "partners": num_candidates}
    )


def _join_inverted_lists(
    probe_entries: DataFrame, index_entries: DataFrame, percent: int
) -> DataFrame:
    """Return a candidate ``a``, ``b`` per ``key`` and ``lane`` shared by sets in different groups."""
    num_parts = F.ceil(F.col("members") / _ENTRIES_PER_PART)
    fields = F.struct("id", "size", "reach", "group", "is_loose")
    all_salts = F.sequence(F.lit(0), num_parts - 1)
    salt = F.pmod(F.xxhash64("id"), num_parts)
    left = probe_entries.filter("is_loose").withColumn("part", F.explode(all_salts))
    left = left.select("key", "lane", "part", fields.alias("x"))
    right = index_entries.select("key", "lane", salt.alias("part"), fields.alias("y"))
    x, y = F.col("x"), F.col("y")
    max_overlap = F.least(x["reach"], y["reach"], x["size"], y["size"])
    return (
        left.join(right.hint("merge"), ["key", "lane", "part"])
        .filter((x["group"] != y["group"]) & (~y["is_loose"] | (x["id"] < y["id"])))
        .filter(_meets_jaccard_threshold(max_overlap, x["size"], y["size"], percent))
        .select(
            F.least(x["id"], y["id"]).alias("a"),
            F.greatest(x["id"], y["id"]).alias("b"),
        )
    )


def _choose_size_boundary(prefixes: DataFrame) -> int:
    """Return the largest prefix size to treat as light.

    The cost of a heavy set is based on its entries and the list members it is compared with. The
    cost of a light set is based on its subsets and the sets that share them, estimated from those
    that share its first subset.
    """
    length = F.size("entries").alias("length")
    num_sets = F.col("sets")
    by_subset = prefixes.filter(length <= _MAX_LIGHT_PREFIX_SIZE).groupBy(
        length, F.slice("entries.key", 1, 2)
    )
    subset_counts = by_subset.agg(
        F.count("*").alias("sets"), F.sum("partners").alias("partners")
    )
    num_pairs = F.sum(num_sets.cast("double") * (num_sets - 1))
    histogram = subset_counts.groupBy("length").agg(
        F.sum(num_sets), num_pairs, F.sum("partners")
    )
    savings = [0.0] * (_MAX_LIGHT_PREFIX_SIZE + 1)
    for size, count, subset_comparisons, list_comparisons in histogram.collect():
        heavy_cost = size * count * _ENTRY_COST + list_comparisons
        savings[size] = heavy_cost - comb(size, 2) * (
            count * _ENTRY_COST + subset_comparisons
        )
    cumulative_savings = list(accumulate(savings))
    return cumulative_savings.index(max(cumulative_savings))


def _light_candidates(light_prefixes: DataFrame, percent: int) -> DataFrame:
    """Return candidate pairs of light sets that share a two-token subset."""
    exploded = light_prefixes.select(
        "*", F.posexplode("entries").alias("place", "first")
    )
    entry_pairs = exploded.withColumn(
        "second", F.explode(F.slice("entries", 1, F.col("place")))
    )
    key = F.xxhash64(
        F.least("first.key", "second.key"), F.greatest("first.key", "second.key")
    )
    max_overlap = F.least("first.reach", "second.reach")
    subsets = entry_pairs.select(
        "id", "size", "group", key.alias("key"), max_overlap.alias("reach")
    )
    entries = _filter_multi_group_entries(subsets).withColumn("lane", F.lit(True))
    return _join_inverted_lists(entries, entries, percent)


def _heavy_candidates(prefixes: DataFrame, is_heavy: Column, percent: int) -> DataFrame:
    """Return candidate pairs that include a heavy set and share at least two inverted lists."""
    flagged = prefixes.withColumn("is_heavy", is_heavy)
    entries = flagged.select("id", "size", "group", "is_heavy", F.inline("entries"))
    # Heavy sets probe the full list (lane=True). Light sets probe only its heavy sets (lane=False).
    lanes = F.when(F.col("is_heavy"), F.lit([True, False])).otherwise(F.lit([True]))
    probe_entries = entries.withColumn("lane", F.col("is_heavy"))
    matches = _join_inverted_lists(
        probe_entries, entries.withColumn("lane", F.explode(lanes)), percent
    )
    return matches.groupBy("a", "b").count().filter(F.col("count") >= 2).drop("count")


def _size_aware_join(
    entries: DataFrame, sets: DataFrame, percent: int, boundary: int | None
) -> DataFrame:
    """Return all pairs of similar sets whose entries belong to different groups."""
    entry = F.struct("reach", "key", "members", "is_loose")
    filtered = _filter_multi_group_entries(
        entries.select("key", "id", "size", "reach", "group")
    )
    prefixes = filtered.groupBy("id", "size", "group").agg(
        F.sort_array(F.collect_list(entry), asc=False).alias("entries"),
        F.sum(F.col("partners").cast("double")).alias("partners"),
    )
    prefixes = stored(prefixes.filter(F.size("entries") >= 2))
    boundary = _choose_size_boundary(prefixes) if boundary is None else boundary
    log.info("sets with prefixes of up to %d tokens are light", boundary)
    is_heavy = F.size("entries") > boundary
    light_pairs = _light_candidates(prefixes.filter(~is_heavy), percent)
    return _verified(
        light_pairs.union(_heavy_candidates(prefixes, is_heavy, percent)), sets, percent
    )


def find_similar_pairs(
    sets: DataFrame, percent: int, boundary: int | None = None
) -> DataFrame:
    """Return all pairs ``a`` < ``b`` whose ``overlap`` is at least ``percent``% of their ``union``."""
    entries = stored(_prefix_entries(sets, percent)).withColumn("group", F.col("id"))
    return _size_aware_join(entries, sets, percent, boundary)


def find_spanning_edges(
    sets: DataFrame, percent: int, boundary: int | None = None
) -> DataFrame:
    """Return edges ``a``, ``b`` with the same connected components as ``find_similar_pairs``.

    A large cluster of near-duplicates would make the full join quadratic. To avoid this, members of
    long inverted lists are first verified against their list's centre, and the join then skips
    pairs that are already connected. All other pairs are still considered.
    """
    entries = stored(_prefix_entries(sets, percent))
    hot_key_entries = entries.filter(
        (F.col("members") > _LONG_LIST_THRESHOLD) & (F.col("id") != F.col("centre"))
    )
    centre_edges = _verified(
        hot_key_entries.select("id", "centre").toDF("a", "b"), sets, percent
    )
    components = connected_components(centre_edges)
    group = F.coalesce("component", "id")
    grouped = entries.join(components, "id", "left").withColumn("group", group)
    edges = _size_aware_join(grouped, sets, percent, boundary)
    return edges.select("a", "b").union(components)
