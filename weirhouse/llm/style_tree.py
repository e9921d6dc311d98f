"""Extract the main text of web pages using a site style tree, based on Yi, Liu and Li (2003).

The DOMs of a host's pages are merged by path. The tree is never collected on one machine: it is a DataFrame with
one row per node, built by aggregation, so a host may have any number of pages. Nodes that vary more across the
host's pages are more important. Variation is measured by two entropies:

- *content* importance is 1 minus the entropy of the distribution of the node's text blocks over the pages;
- *presentation* importance is the entropy of its styles, i.e. its sequences of direct child elements.

Entropy cannot distinguish an article from reader comments or rotating ads, and is uninformative for single-page
hosts. Importance is therefore also weighted by the node's link density and the semantic role of its markup.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    collect_list,
    expr,
    inline,
    length,
    lower,
    posexplode,
    regexp_extract,
    sort_array,
    struct,
)

from weirhouse.llm.batches import Columns, map_chunks, sanitize_text
from weirhouse.llm.columns import with_fields, with_lookup
from weirhouse.llm.html_outline import (
    ARTICLE,
    FURNITURE,
    INSET,
    MAIN,
    Outline,
    signed_hash,
)
from weirhouse.operators.joins import skew_join
from weirhouse.plans.lineage import checkpoint_to_parquet

# Presentation importance is weighted by 1 - ATTENUATION ** styles, so it counts more for nodes with more styles.
ATTENUATION = 0.9
# Fractions of a page's informative text an element needs to count as a page wrapper or a plausible article.
WRAPPER_SHARE = 0.9
ARTICLE_SHARE = 0.25
# Minimum text blocks in an article. A subtree with a headline and fewer blocks may be just the article header.
ARTICLE_BLOCKS = 4

_NUMBER = re.compile(r"(?<=[^\W\d]\s)[\d.,:/-]+|[\d.,:/-]+(?=\s[^\W\d])")
_CAPTION_CHARS = 80
_OBSERVATION_SCHEMA = """
    layout long,
    shape array<struct<node: long, parent: int, role: int, headline: boolean>>,
    styles array<struct<node: long, style: long, link_chars: long>>,
    contents array<struct<node: long, content: long, chars: long>>
"""


def extract_host(url: Column) -> Column:
    """Return the lowercase host name without `www.`, user info or port, or an empty string if there is none."""
    pattern = r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)"
    return regexp_extract(lower(sanitize_text(url)), pattern, 1)


def _content_hash(block: str) -> int:
    """Hash a text block. Captions that differ only in a date or count, such as "12 views", get the same hash."""
    return signed_hash(
        _NUMBER.sub("0", block) if len(block) <= _CAPTION_CHARS else block
    )


def _extract_observations(pages: pa.RecordBatch) -> Iterator[Columns]:
    def to_observation(outline: Outline) -> tuple:
        styles = [
            (branch.key, signed_hash("/".join(branch.style)), branch.link_chars)
            for branch in outline.branches
        ]
        char_counts: Counter[tuple[int, int]] = Counter()
        for block, branch_index in zip(outline.blocks, outline.owners):
            char_counts[
                outline.branches[branch_index].key, _content_hash(block)
            ] += len(block)
        return (
            outline.layout,
            outline.shape,
            styles,
            [(*key, total) for key, total in char_counts.items()],
        )

    yield list(
        zip(
            *map(
                to_observation,
                map(Outline, pages["text"].to_pylist(), pages["host"].to_pylist()),
            )
        )
    )


def _build_style_tree(observations: DataFrame) -> DataFrame:
    """Return one row per node of each host's style tree, with its style and content entropies in nats."""
    style_stats = (
        observations.select(inline("styles"))
        .groupBy("node", "style")
        .agg(F.count("*").alias("uses"), F.sum("link_chars").alias("link_chars"))
        .groupBy("node")
        .agg(
            F.sum("uses").alias("pages"),
            F.count("*").alias("styles"),
            expr(
                "round(ln(sum(uses)) - sum(uses * ln(uses)) / sum(uses), 9) AS style_entropy"
            ),
            F.sum("link_chars").alias("link_chars"),
        )
    )
    content_stats = (
        observations.select(inline("contents"))
        .groupBy("node", "content")
        .agg(F.count("*").alias("uses"), F.sum("chars").alias("size"))
        .groupBy("node")
        .agg(
            F.sum("uses").alias("blocks"),
            F.sum("size").alias("chars"),
            expr("round(sum(size * ln(uses)) / sum(size), 9) AS content_entropy"),
        )
    )
    return style_stats.join(content_stats, "node", "left").fillna(0)


@dataclass(frozen=True)
class _Node:
    """A branch of a layout, with the statistics of its node in the host's style tree."""

    place: int
    parent: int
    role: int
    headline: bool
    pages: int
    styles: int
    style_entropy: float
    link_chars: int
    blocks: int
    chars: int
    content_entropy: float

    @property
    def link_weight(self) -> float:
        return 1 - min(self.link_chars / max(self.chars, 1), 1) ** 2

    def content_importance(self, site_entropy: float) -> float:
        return (
            max(round(1 - self.content_entropy / site_entropy, 6), 0) * self.link_weight
        )

    def with_presentation(self, score: float, site_entropy: float) -> float:
        """Boost a content importance score by the node's presentation importance."""
        return (
            score
            + (1 - score)
            * (1 - ATTENUATION**self.styles)
            * self.style_entropy
            / site_entropy
        )


def _sum_subtrees(nodes: list[_Node], values: list[float]) -> list[float]:
    """Return each node's value plus the values of all its descendants."""
    totals = list(values)
    for node in reversed(nodes[1:]):
        totals[node.parent] += totals[node.place]
    return totals


def _propagate_to_descendants(nodes: list[_Node], flags: list[bool]) -> list[bool]:
    """Return whether each node or any of its ancestors is flagged."""
    flags = list(flags)
    for node in nodes[1:]:
        flags[node.place] |= flags[node.parent]
    return flags


def _markup_weights(nodes: list[_Node], information: list[float]) -> list[bool]:
    """Return a binary weight for each node based on its markup role.

    Boilerplate gets zero unless it wraps the whole page. If there is a plausible article, nodes outside it get zero.
    """
    totals = _sum_subtrees(nodes, information)
    cue_counts = _sum_subtrees(
        nodes, [node.headline or node.role in (ARTICLE, MAIN) for node in nodes]
    )
    is_wrapper = [
        count > 0 and total >= WRAPPER_SHARE * totals[0]
        for count, total in zip(cue_counts, totals)
    ]
    is_boilerplate = _propagate_to_descendants(
        nodes, [node.role == FURNITURE and not is_wrapper[node.place] for node in nodes]
    )

    totals = _sum_subtrees(
        nodes,
        [
            0 if excluded else value
            for excluded, value in zip(is_boilerplate, information)
        ],
    )
    headline_counts = _sum_subtrees(
        nodes, [node.headline and not is_boilerplate[node.place] for node in nodes]
    )
    is_plausible = [
        count > 0 or total > ARTICLE_SHARE * totals[0]
        for count, total in zip(headline_counts, totals)
    ]
    for role in (ARTICLE, MAIN):
        in_article = _propagate_to_descendants(
            nodes, [node.role == role and is_plausible[node.place] for node in nodes]
        )
        if any(in_article):
            return [
                included and not excluded
                for included, excluded in zip(in_article, is_boilerplate)
            ]
    return [not excluded for excluded in is_boilerplate]


def _composite_importances(
    nodes: list[_Node], weights: list[bool], site_entropy: float
) -> list[float]:
    """Return the size-weighted mean importance of each branch's own text and children, boosted by presentation."""
    sizes = [weights[node.place] * node.chars / node.pages for node in nodes]
    weighted_sums = [
        sizes[node.place] * node.content_importance(site_entropy) for node in nodes
    ]
    composite = [0.0] * len(nodes)
    for node, size in zip(reversed(nodes), reversed(_sum_subtrees(nodes, sizes))):
        composite[node.place] = (
            node.with_presentation(weighted_sums[node.place] / size, site_entropy)
            if size
            else 0.0
        )
        if node.place:
            weighted_sums[node.parent] += size * composite[node.place]
    return composite


def _find_enclosing_article(
    nodes: list[_Node], is_important: list[bool], core_index: int
) -> list[bool]:
    """Return a mask of the smallest subtree with the core node, a headline and enough blocks to be an article.

    This excludes comments and teasers. If the core is inside an article element, the subtree covers at least that
    element. Falls back to the whole page if no subtree qualifies.
    """
    headline_counts = _sum_subtrees(
        nodes, [is_important[node.place] and node.headline for node in nodes]
    )
    block_counts = _sum_subtrees(
        nodes, [is_important[node.place] * node.blocks / node.pages for node in nodes]
    )
    article_index = core_index
    while article_index and nodes[article_index].role != ARTICLE:
        article_index = nodes[article_index].parent
    subtree_root = article_index or core_index
    while subtree_root and not (
        headline_counts[subtree_root] and block_counts[subtree_root] >= ARTICLE_BLOCKS
    ):
        subtree_root = nodes[subtree_root].parent
    return _propagate_to_descendants(
        nodes, [node.place == subtree_root for node in nodes]
    )


def _select_important_branches(nodes: list[_Node], threshold: float) -> list[bool]:
    """Return whether to keep each branch's own text. The *core* is the branch with the most informative text."""
    site_entropy = math.log(max(nodes[0].pages, 2))
    content_scores = [node.content_importance(site_entropy) for node in nodes]
    # Fall back to text length when nothing varies, e.g. on a host that has only duplicates of one page.
    information = [
        node.chars / node.pages * (score + 0.01)
        for node, score in zip(nodes, content_scores)
    ]
    weights = _markup_weights(nodes, information)
    scores = [
        weights[node.place]
        * node.with_presentation(content_scores[node.place], site_entropy)
        for node in nodes
    ]
    core_index = max(range(len(nodes)), key=lambda i: weights[i] * information[i])

    min_score = threshold * scores[core_index]
    contains_core = _sum_subtrees(nodes, [node.place == core_index for node in nodes])
    composite = _composite_importances(nodes, weights, site_entropy)
    is_pruned = _propagate_to_descendants(
        nodes,
        [
            score < min_score and not has_core
            for score, has_core in zip(composite, contains_core)
        ],
    )
    is_important = [
        weight and score >= min_score and not pruned
        for weight, score, pruned in zip(weights, scores, is_pruned)
    ]

    # Treat lists and tables inside the core as part of it, even if their headings and cells repeat across pages.
    core_indices = {core_index}
    for node in nodes[core_index:]:
        if (
            node.role == INSET
            and node.parent in core_indices
            and node.link_weight >= threshold
        ):
            core_indices.add(node.place)
            is_important[node.place] = is_important[core_index]
    return [
        keep and in_article
        for keep, in_article in zip(
            is_important, _find_enclosing_article(nodes, is_important, core_index)
        )
    ]


def _classify_branches(observations: DataFrame, threshold: float) -> DataFrame:
    """Return a mask of branches to keep for each distinct layout. A layout has no more nodes than a single page."""

    @arrow_udf("array<boolean>")
    def compute_keep_masks(layouts: pa.Array) -> pa.Array:
        trees = ([_Node(**node) for node in layout.as_py()] for layout in layouts)
        return pa.array(
            [_select_important_branches(nodes, threshold) for nodes in trees],
            pa.list_(pa.bool_()),
        )

    layouts = observations.select("layout", "shape").distinct()
    exploded = layouts.select("layout", posexplode("shape").alias("place", "branch"))
    branches = exploded.select("layout", "place", "branch.*")
    branch_stats = skew_join(branches, _build_style_tree(observations), ["node"]).drop(
        "node"
    )
    nodes = sort_array(collect_list(struct(*branch_stats.drop("layout").columns)))
    trees = branch_stats.groupBy("layout").agg(nodes.alias("nodes"))
    return trees.select(
        col("layout").alias("key"), compute_keep_masks("nodes").alias("stays")
    )


def extract_main_text(
    pages: DataFrame, html: str = "html", url: str = "url", threshold: float = 0.5
) -> DataFrame:
    """Add `text`, the page's main text, and `n_chars`.

    A branch is removed if it is less than `threshold` times as important as the one with the most informative
    text. The remaining blocks are joined by one space, with character references decoded and whitespace collapsed.
    Paragraphs are never scored individually, so an article keeps lines that also appear on other pages.

    Null, empty and boilerplate-only pages produce empty text. Pages without a host are grouped as one host.
    Duplicate pages are each counted and get the same text. Each page is read twice and shuffled at most once.
    """

    @arrow_udf("layout long, blocks array<string>, owners array<int>")
    def parse_outlines(documents: pa.Array, hosts: pa.Array) -> pa.Array:
        outlines = map(Outline, documents.to_pylist(), hosts.to_pylist())
        fields = {
            "layout": pa.int64(),
            "blocks": pa.list_(pa.string()),
            "owners": pa.list_(pa.int32()),
        }
        return pa.array(
            [(outline.layout, outline.blocks, outline.owners) for outline in outlines],
            pa.struct(fields),
        )

    def prune_blocks(classification: Column) -> dict[str, Column]:
        blocks = F.filter(
            "text.blocks", lambda _, i: classification["stays"][col("text.owners")[i]]
        )
        return {"text": array_join(blocks, " ")}

    host = extract_host(col(url))
    observations = checkpoint_to_parquet(
        map_chunks(
            pages.select(col(html).alias("text"), host.alias("host")),
            _OBSERVATION_SCHEMA,
            _extract_observations,
        )
    )
    parsed_pages = with_fields(
        pages, struct(parse_outlines(sanitize_text(html), host).alias("text"))
    )
    extracted = with_lookup(
        parsed_pages,
        col("text.layout"),
        _classify_branches(observations, threshold),
        prune_blocks,
    )
    return extracted.withColumn("n_chars", length("text").cast("long"))
