"""Extract the main text of web pages using a minimum cut between content and boilerplate.

Each text block is a graph node. The classifier's costs for labelling it boilerplate or content
become its source and sink capacities. Edges between adjacent blocks and between related blocks in
the DOM tree penalize differing labels. As a result, a short line inside an article is kept, while
a long one surrounded by navigation is dropped.

The classifier needs no manual labels. It is weakly supervised by blocks with semantic markup, so
it can also classify pages that lack such markup.
"""

import math
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stipple.llm.frames import column, sanitize_utf8, with_computed_columns
from stipple.llm.html_blocks import HEADING_TAGS, Block, Region, read_blocks
from stipple.llm.min_cut import source_side

# Prior weights, in feature order: intercept, log2 length, link density, ends with sentence
# punctuation, is a paragraph, is a heading.
PRIOR_WEIGHTS = (-0.6, 0.9, -5.0, 0.8, 0.8, 1.8)
# Per-example L2 penalty towards the prior, since training only sees pages with semantic markup.
_PRIOR_STRENGTH = 0.25

# Log odds: the clipping bound for the classifier, and the offset added for each kind of markup.
_MAX_CLASSIFIER_LOGIT = 4.0
_IN_ARTICLE = 3.5
_IN_MAIN = 1.5
_BESIDE_ARTICLE = -5.0
_IN_FURNITURE = -12.0

# Penalties for differing labels on blocks that are adjacent, share a parent or share a grandparent.
_NEIGHBOUR_COST = 0.4
_SIBLING_COST = 1.0
_COUSIN_COST = 0.2
# Penalty multiplier for edges that cross a markup region boundary.
_CROSS_REGION_WEIGHT = 0.25
_COST_SCALE = 1000

_CONTENT = int(Region.ARTICLE | Region.MAIN)
_FURNITURE = int(Region.FURNITURE)


def _block_features(block: Block) -> list[float]:
    """Return a block's features. Low cardinality keeps their count table small for any corpus."""
    log_length = min(max(round(2 * math.log2(len(block.text) / 64)) / 2, -2.0), 4.0)
    ends_sentence = block.text.rstrip("\"')»”’").endswith((".", "!", "?", "…", "。"))
    flags = (
        ends_sentence,
        block.tag in ("p", "blockquote", "pre"),
        block.tag in HEADING_TAGS,
    )
    return [1.0, log_length, round(block.linked_share, 1), *map(float, flags)]


def _resolve_regions(blocks: Sequence[Block]) -> list[int]:
    """Return each block's region flags, adjusted by comparing the articles on the page.

    An article with less than a quarter of the non-link text of the largest one is treated as a
    teaser and loses its content flags. An article with an ``h1`` ignores its enclosing regions.
    """
    titled_articles = {
        block.article for block in blocks if block.article and block.tag == "h1"
    }
    regions = [
        b.regions_in_article if b.article in titled_articles else b.regions
        for b in blocks
    ]
    article_sizes: Counter[int] = Counter()
    for block, flags in zip(blocks, regions):
        if block.article and not flags & _FURNITURE:
            article_sizes[block.article] += len(block.text) * (1 - block.linked_share)
    min_size = max(article_sizes.values(), default=0) / 4
    return [
        (
            flags & ~_CONTENT
            if block.article and article_sizes[block.article] < min_size
            else flags
        )
        for block, flags in zip(blocks, regions)
    ]


def _markup_log_odds(blocks: Sequence[Block]) -> list[float]:
    """Return the content log odds implied by each block's ancestors, or 0 if there is no signal."""
    resolved = _resolve_regions(blocks)
    sizes = [
        (flags, len(block.text))
        for block, flags in zip(blocks, resolved)
        if not flags & _FURNITURE
    ]

    def text_fraction_in(region: int) -> float:
        region_size = sum(size for regions, size in sizes if regions & region)
        return region_size / max(sum(size for _, size in sizes), 1)

    has_article = text_fraction_in(int(Region.ARTICLE)) > 0.1
    is_wrapped_in_form = text_fraction_in(int(Region.FORM)) > 0.9

    def get_log_odds(regions: int, is_heading: bool) -> float:
        if (
            regions & Region.FURNITURE
            or regions & Region.FORM
            and not is_wrapped_in_form
        ):
            return _IN_FURNITURE
        if regions & Region.HEADER and not (is_heading and regions & _CONTENT):
            return _IN_FURNITURE
        if regions & Region.ARTICLE:
            return _IN_ARTICLE
        outside_penalty = _BESIDE_ARTICLE if has_article else 0.0
        return outside_penalty + (_IN_MAIN if regions & Region.MAIN else 0.0)

    keys = [
        (flags, block.tag in HEADING_TAGS) for block, flags in zip(blocks, resolved)
    ]
    log_odds_by_key = {key: get_log_odds(*key) for key in set(keys)}
    return [log_odds_by_key[key] for key in keys]


def _smoothness_edges(
    blocks: Sequence[Block], markup_logits: Sequence[float]
) -> Iterator[tuple[int, int, int]]:
    """Yield edges from each block to the previous one and its nearest earlier sibling or cousin."""
    last_block_under: dict[int, int] = {}
    for index, block in enumerate(blocks):
        element, parent, grandparent = block.path
        sibling = last_block_under.get(element, last_block_under.get(parent, -1))
        cousin = last_block_under.get(grandparent, -1) if sibling < 0 else -1
        candidates = (
            (index - 1, _NEIGHBOUR_COST),
            (sibling, _SIBLING_COST),
            (cousin, _COUSIN_COST),
        )
        for other, cost in candidates:
            if other >= 0:
                weight = (
                    1.0
                    if markup_logits[other] == markup_logits[index]
                    else _CROSS_REGION_WEIGHT
                )
                yield other, index, round(weight * cost * _COST_SCALE)
        last_block_under[element] = last_block_under[parent] = index


def extract_page_text(html: str, weights: Sequence[float] = PRIOR_WEIGHTS) -> str:
    """Return the text of a page's content blocks in document order, joined by newlines."""
    blocks = read_blocks(html)
    if not blocks:
        return ""
    feature_logits = np.array([_block_features(block) for block in blocks]) @ weights
    markup_logits = _markup_log_odds(blocks)
    logits = (
        np.clip(feature_logits, -_MAX_CLASSIFIER_LOGIT, _MAX_CLASSIFIER_LOGIT)
        + markup_logits
    )
    costs = np.logaddexp(0, np.outer(logits, [1, -1])) * _COST_SCALE
    is_content = source_side(
        costs.astype(np.int64).tolist(), _smoothness_edges(blocks, markup_logits)
    )
    return "\n".join(block.text for block, keep in zip(blocks, is_content) if keep)


def _extract_training_examples(pages: pa.Array) -> dict[str, list]:
    """For each page, return ``[*features, label]`` for every block with unambiguous markup."""
    examples = []
    for blocks in map(read_blocks, pages.to_pylist()):
        scored = zip(blocks, _markup_log_odds(blocks))
        confident = [
            (block, logit)
            for block, logit in scored
            if logit in (_IN_ARTICLE, _IN_FURNITURE)
        ]
        examples.append(
            [[*_block_features(block), float(logit > 0)] for block, logit in confident]
        )
    return {"examples": examples}


def fit_block_classifier(
    pages: DataFrame, *, sample_pages: int = 2000, html_column: str = "html"
) -> tuple[float, ...]:
    """Fit logistic regression weights on a uniform sample of about ``sample_pages`` pages.

    Spark aggregates the low-cardinality examples into counts, and Newton's method runs on those
    counts. Pages are deduplicated so that copies cannot inflate or bias the sample. Returns
    ``PRIOR_WEIGHTS`` if there are no pages or none has unambiguous markup.
    """
    html = column(html_column)
    num_buckets = math.ceil(max(pages.count(), 1) / sample_pages)
    sample = pages.filter(F.pmod(F.xxhash64(html), F.lit(num_buckets)) == 0).select(
        html.alias("html")
    )
    schema = "examples array<array<double>>"
    examples = with_computed_columns(
        sample.distinct(),
        sanitize_utf8(F.col("html")),
        _extract_training_examples,
        schema,
    )
    example_counts = (
        examples.select(F.explode("examples").alias("example"))
        .groupBy("example")
        .count()
    )
    table = np.array(
        sorted([*example, count] for example, count in example_counts.collect())
    )
    if not len(table):
        return PRIOR_WEIGHTS
    features = table[:, :-2]
    labels = table[:, -2]
    frequencies = table[:, -1] / table[:, -1].sum()
    weights = np.array(PRIOR_WEIGHTS)
    for _ in range(25):
        probs = 1 / (1 + np.exp(-features @ weights))
        prior_gradient = _PRIOR_STRENGTH * (weights - PRIOR_WEIGHTS)
        hessian = features.T * (frequencies * probs * (1 - probs)) @ features
        hessian += _PRIOR_STRENGTH * np.eye(len(weights))
        weights -= 0.5 * np.linalg.solve(
            hessian, features.T @ (frequencies * (probs - labels)) + prior_gradient
        )
    return tuple(weights.tolist())


def extract_main_text(
    pages: DataFrame,
    weights: Sequence[float] = PRIOR_WEIGHTS,
    html_column: str = "html",
) -> DataFrame:
    """Add a ``text`` column with the main content of each full HTML page, in one map-only pass.

    Character references are decoded, whitespace within a block is collapsed to one space, and
    blocks are joined by newlines. The text is empty if the page is null, empty or has no content.
    Malformed HTML is parsed on a best-effort basis, with no length or depth limit. Ties between
    cuts go to the one with less content. Duplicate rows produce identical text, and empty input
    produces no rows. An existing ``text`` column is overwritten.
    """

    def extract_batch(values: pa.Array) -> dict[str, list[str]]:
        return {
            "text": [extract_page_text(html, weights) for html in values.to_pylist()]
        }

    return with_computed_columns(
        pages, sanitize_utf8(column(html_column)), extract_batch, "text string"
    )
