"""Extract the main text of web pages using a per-site style tree.

Based on Yi, Liu and Li, "Eliminating Noisy Information in Web Pages for Data Mining", 2003: structure and text
that repeat across a site's pages are template, and whatever varies is content. Each site's tree is stored as
one row per path, so ordinary aggregations can merge the pages of a host of any size.
"""

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    get,
    greatest,
    lit,
    ln,
    lower,
    posexplode,
    regexp_extract,
    sort_array,
    struct,
    try_divide,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from groundswell.llm.markup import ParsedPage
from groundswell.llm.tasks import (
    limit_arrow_batch_size,
    rebatch_by_text_size,
    make_text_udf,
    sanitize_text,
)
from groundswell.plans.joins import join_summary
from groundswell.plans.reuse import materialize

# Fraction of a branch's importance that comes from its presentation; the rest comes from its content.
_PRESENTATION_SHARE = 0.1
# Entropy cannot distinguish rotating ads or a single-page site from an article, so markup hints scale importance.
_BOILERPLATE_WEIGHT = 0.01
_OUTSIDE_ARTICLE_WEIGHT = 0.04
_LINK_LIST_WEIGHT = 0.25
# Weight applied to a branch's content score when locating the main text, indexed by boilerplate level.
_WEIGHT_BY_BOILERPLATE_LEVEL = (1.0, 0.5, 0.1, 0.01, 0.0)
# Entropy floor, so that markup hints still rank branches that never vary across a host.
_MIN_ENTROPY = 0.1


class StyleNode(NamedTuple):
    """A page branch represented as a node of its site's style tree. ``id`` is a hash of the host and path."""

    id: int
    parent: int
    suspicion: int
    in_article: bool
    is_title: bool
    is_link_list: bool
    has_text: bool
    holds_title: bool


_NODE_TYPE = pa.struct(
    {
        name: pa.bool_() if field_type is bool else pa.int64()
        for name, field_type in StyleNode.__annotations__.items()
    }
)
_LAYOUT_SCHEMA = from_arrow_type(pa.list_(_NODE_TYPE)).simpleString()
_STYLE, _CONTENT, _WHOLE_LAYOUT = range(3)


def extract_main_text(pages: DataFrame, min_importance: float = 0.5) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` extracted from each row's ``html``.

    Pages from the same host are merged by the paths of their block elements. A node's presentation and content
    importance are the entropies of its child sequences and of its texts across those pages.
    ``select_content_branches`` uses them to locate the main text, and drops branches that score below
    ``min_importance`` times the importance of the main text.

    Character references are decoded, whitespace is collapsed, and blocks are joined with a single space.
    Null or empty HTML and boilerplate-only pages produce empty text. Pages are never truncated, whatever their
    length or depth. Pages whose URL has no host are treated as one site. Duplicate rows each count toward the
    tree and get the same result. Other columns are ignored, and empty input returns no rows.

    Branches are selected once per distinct layout, and the result is joined to each page's blocks.
    """
    limit_arrow_batch_size(pages.sparkSession)
    host = regexp_extract(
        sanitize_text("url"),
        r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#:]*)",
        1,
    )
    html_df = pages.select(
        "page_id", "url", lower(host).alias("host"), sanitize_text("html")
    )
    observations_df = materialize(
        html_df.select("host", "text").mapInArrow(
            _count_node_observations,
            f"node long, facet long, value long, pages long, chars long, layout {_LAYOUT_SCHEMA}",
        )
    )
    keep_masks_df = materialize(
        _decisions(observations_df, _build_style_tree(observations_df), min_importance)
    )

    parse_udf = make_text_udf(
        _extract_text_blocks,
        "layout_id long, blocks array<struct<branch: int, text: string>>",
    )
    parsed_df = html_df.select(
        "page_id", "url", parse_udf("text", "host").alias("page")
    ).select("page_id", "url", "page.*")
    content_blocks = F.filter("blocks", lambda block: get("keeps", block["branch"]))
    return parsed_df.join(keep_masks_df, "layout_id").select(
        "page_id", "url", array_join(content_blocks["text"], " ").alias("text")
    )


def select_content_branches(
    layout: Sequence[StyleNode],
    entropies: Sequence[float],
    char_counts: Sequence[float],
    min_importance: float,
) -> list[bool]:
    """Return a keep flag for each branch, given its entropy and mean text length across the site.

    Content scores are summed from the leaves to the root, then followed back down to the main text. Branches on
    that path have their boilerplate flag cleared, whatever their names. Elsewhere, markup hints scale entropy down.
    """
    char_counts = [
        char_count * node.has_text for node, char_count in zip(layout, char_counts)
    ]
    *_, main_index = path = _find_main_content_path(layout, entropies, char_counts)
    boilerplate_flags = [node.suspicion > 0 for node in layout]
    for index in path:
        boilerplate_flags[index] = False
    is_boilerplate = _propagate_to_descendants(boilerplate_flags, layout)
    importance = [
        max(entropy, _MIN_ENTROPY) * (_BOILERPLATE_WEIGHT if flagged else weight)
        for entropy, flagged, weight in zip(
            entropies,
            is_boilerplate,
            _compute_branch_weights(layout, char_counts, is_boilerplate),
        )
    ]
    return [score >= min_importance * importance[main_index] for score in importance]


def _count_node_observations(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """For each batch, count the pages with each style and text at each node, and emit each distinct layout once."""
    for batch in batches:
        page_counts, char_counts, layouts = Counter(), Counter(), {}
        for sub_batch in rebatch_by_text_size([batch]):
            for host, markup in zip(
                sub_batch["host"].to_pylist(), sub_batch["text"].to_pylist()
            ):
                page = ParsedPage(markup)
                layout = _build_layout(host, page)
                layouts[_hash(repr(layout)), _WHOLE_LAYOUT, 0] = layout
                texts_by_branch = [[] for _ in layout]
                for branch_index, text in page.blocks:
                    texts_by_branch[branch_index].append(text)
                for (node_id, *_), branch, texts in zip(
                    layout, page.branches, texts_by_branch
                ):
                    page_counts[node_id, _STYLE, _hash("/".join(branch.style))] += 1
                    if texts:
                        # Ignore digits so dates and counters don't make templates vary; table figures are real content.
                        content_key = (
                            node_id,
                            _CONTENT,
                            _hash(
                                " ".join(texts),
                                b"" if branch.has_figures else b"0123456789",
                            ),
                        )
                        page_counts[content_key] += 1
                        char_counts[content_key] += branch.chars
        keys = [*page_counts, *layouts]
        nodes, facets, values = zip(*keys)
        yield pa.record_batch(
            {
                "node": nodes,
                "facet": facets,
                "value": values,
                "pages": [page_counts[key] for key in keys],
                "chars": [char_counts[key] for key in keys],
                "layout": pa.array(map(layouts.get, keys), pa.list_(_NODE_TYPE)),
            }
        )


def _build_style_tree(observations_df: DataFrame) -> DataFrame:
    """Return each ``node`` with its combined style and text ``entropy`` and its mean ``chars``."""
    counts_df = observations_df.where(col("facet") != _WHOLE_LAYOUT).groupBy(
        "node", "facet", "value"
    )
    counts_df = counts_df.agg(
        F.sum("pages").alias("pages"), F.sum("chars").alias("chars")
    )

    def sum_for_facet(facet: int, column: Column) -> Column:
        return F.sum(when(col("facet") == facet, column))

    def compute_entropy(facet: int) -> Column:
        """Compute entropy with the page count as the log base. A node seen on only one page has entropy 1."""
        page_count = sum_for_facet(facet, col("pages"))
        redundancy = try_divide(
            sum_for_facet(facet, col("pages") * ln("pages")),
            page_count * ln(page_count),
        )
        return 1 - coalesce(redundancy, lit(0.0))

    combined_entropy = _PRESENTATION_SHARE * compute_entropy(_STYLE) + (
        1 - _PRESENTATION_SHARE
    ) * compute_entropy(_CONTENT)
    return counts_df.groupBy("node").agg(
        greatest(F.round(combined_entropy, 6), lit(0.0)).alias("entropy"),
        (F.sum("chars") / sum_for_facet(_STYLE, col("pages"))).alias("chars"),
    )


def _decisions(
    observations_df: DataFrame, style_tree_df: DataFrame, min_importance: float
) -> DataFrame:
    """Return each ``layout_id`` with ``keeps``, a boolean mask of the branches whose text is retained."""

    def compute_keep_masks(layouts: pa.Array) -> pa.Array:
        masks = []
        for branches in layouts:
            _, nodes, entropies, char_counts = (
                column.to_pylist() for column in branches.values.flatten()
            )
            masks.append(
                select_content_branches(
                    [StyleNode(**node) for node in nodes],
                    entropies,
                    char_counts,
                    min_importance,
                )
            )
        return pa.array(masks, pa.list_(pa.bool_()))

    layouts_df = observations_df.where(col("facet") == _WHOLE_LAYOUT).select(
        col("node").alias("layout_id"), "layout"
    )
    branches_df = layouts_df.distinct().select(
        "layout_id", posexplode("layout").alias("number", "branch")
    )
    branch_stats = sort_array(
        collect_list(struct("number", "branch", "entropy", "chars"))
    )
    return (
        join_summary(
            branches_df.withColumn("node", col("branch.id")), style_tree_df, ["node"]
        )
        .groupBy("layout_id")
        .agg(branch_stats.alias("branches"))
        .select(
            "layout_id",
            arrow_udf(compute_keep_masks, "array<boolean>")("branches").alias("keeps"),
        )
    )


def _find_main_content_path(
    layout: Sequence[StyleNode],
    entropies: Sequence[float],
    char_counts: Sequence[float],
) -> list[int]:
    """Return the branch indices from the root to the main text, following the highest-scoring child at each step."""
    is_boilerplate = _propagate_to_descendants(
        [node.suspicion > 0 for node in layout], layout
    )
    # Give text that never varies a small score, unless the markup flags it as boilerplate.
    smoothed_entropies = [
        entropy + (not flagged) * _MIN_ENTROPY**2
        for entropy, flagged in zip(entropies, is_boilerplate)
    ]
    node_scores = [
        math.prod(factors)
        for factors in zip(
            smoothed_entropies,
            char_counts,
            _compute_branch_weights(layout, char_counts, is_boilerplate),
        )
    ]
    subtree_scores = node_scores.copy()
    best_children = [(score, None) for score in node_scores]
    for index in range(len(layout) - 1, 0, -1):
        parent = layout[index].parent
        weighted_score = (
            subtree_scores[index]
            * _WEIGHT_BY_BOILERPLATE_LEVEL[layout[index].suspicion]
        )
        subtree_scores[parent] += weighted_score
        if weighted_score > best_children[parent][0]:
            best_children[parent] = (weighted_score, index)
    path = [0]
    while (child := best_children[path[-1]][1]) is not None:
        path.append(child)
    return path


def _compute_branch_weights(
    layout: Sequence[StyleNode],
    char_counts: Sequence[float],
    is_boilerplate: Sequence[bool],
) -> list[float]:
    """Return an importance multiplier for each branch, based on its link density and location.

    Branches outside the article markup are down-weighted only if the article has a title or more than a quarter
    of the non-boilerplate text. This keeps teasers from being mistaken for the main article.
    """
    content_nodes = [
        (node, char_count)
        for node, char_count, flagged in zip(layout, char_counts, is_boilerplate)
        if not flagged
    ]
    article_chars = sum(
        char_count for node, char_count in content_nodes if node.in_article
    )
    has_title = any(node.in_article and node.holds_title for node, _ in content_nodes)
    outside_weight = (
        _OUTSIDE_ARTICLE_WEIGHT
        if has_title
        or 4 * article_chars > sum(char_count for _, char_count in content_nodes)
        else 1.0
    )
    return [
        (1.0 if node.in_article or node.is_title else outside_weight)
        * (_LINK_LIST_WEIGHT if node.is_link_list else 1.0)
        for node in layout
    ]


def _propagate_to_descendants(
    flags: Sequence[bool], layout: Sequence[StyleNode]
) -> list[bool]:
    inherited = [False]
    for flag, node in zip(flags[1:], layout[1:]):
        inherited.append(flag or inherited[node.parent])
    return inherited


def _extract_text_blocks(markups: pa.Array, hosts: pa.Array) -> pa.StructArray:
    pages = map(ParsedPage, markups.to_pylist())
    rows = [
        (_hash(repr(_build_layout(host, page))), page.blocks)
        for host, page in zip(hosts.to_pylist(), pages)
    ]
    block_type = pa.struct({"branch": pa.int32(), "text": pa.string()})
    return pa.array(
        rows, pa.struct({"layout_id": pa.int64(), "blocks": pa.list_(block_type)})
    )


def _build_layout(host: str, page: ParsedPage) -> list[tuple]:
    """Return a tuple of ``StyleNode`` fields for each branch of the page."""
    layout = []
    for branch in page.branches:
        node_id = _hash(
            f"{layout[branch.parent][0]} {branch.label}" if layout else host
        )
        markup_features = (
            int(branch.suspicion),
            branch.in_article,
            branch.label.startswith("h1"),
        )
        content_features = (
            3 * branch.link_chars > 2 * branch.chars,
            branch.chars > 0,
            any(s[:2] == "h1" for s in branch.style),
        )
        layout.append((node_id, branch.parent, *markup_features, *content_features))
    return layout


def _hash(text: str, ignored_bytes: bytes = b"") -> int:
    return xxhash.xxh3_64_intdigest(text.encode().translate(None, ignored_bytes)) - (
        1 << 63
    )
