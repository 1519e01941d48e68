"""Extract the main text of web pages using a site style tree.

The DOMs of each host are merged into a tree whose nodes are paths of element labels. Anything that
repeats across pages under a node is treated as boilerplate, and anything that varies as content.
Two entropy-based scores measure this, both using the node's page count as the logarithm base:

- *presentation* is the entropy of the node's child layouts, and
- *content* is one minus the entropy of its text blocks' distribution across those pages.

For each page, the subtree containing the important text is selected, and low-importance nodes
within it are dropped. See Yi, Liu and Li, "Eliminating Noisy Information in Web Pages for Data
Mining" (2003).

Entropy gives no signal for single-page hosts, and reader comments vary as much as articles do.
Elements whose markup identifies them as navigation, ads, comments, etc. therefore get zero
importance.

The tree is a DataFrame built by aggregating on node keys, so a host's pages are never collected
into a single task.
"""

from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    expr,
    posexplode,
    size,
    sort_array,
    struct,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from citymetrics.llm import dom
from citymetrics.llm.batches import map_column, utf8
from citymetrics.llm.joins import store
from citymetrics.llm.url_filter import url_host

THRESHOLD = 0.5

# Controls how quickly the presentation score gains weight with each additional layout of a node.
_ATTENUATION = 0.9
# Smoothing prior: nodes are assumed to be important, with a weight equivalent to this many pages.
_PRIOR_PAGES = 2
# Same-label siblings with these tags merge into one node. Others are distinguished by position.
_REPEATING_TAGS = frozenset("blockquote dd dt h2 h3 h4 h5 h6 li p pre section".split())

_MEASURES = ("content", "presentation", "layouts")
_NODE_FIELDS = ("paths", "styles", "parents", "kinds", "chars", "link_chars")
_OUTLINE_TYPE = pa.struct(
    {
        **dict.fromkeys([*_NODE_FIELDS, "block_nodes"], pa.list_(pa.int64())),
        "block_texts": pa.list_(pa.string()),
    }
)


def _hash(text: str, seed: int = 0) -> int:
    return xxh3_64_intdigest(text.encode(), seed) >> 1


def _build_outline(page: dom.Page) -> dict[str, list]:
    """Flatten the page's nodes (parents first) and text blocks into parallel lists."""
    index_by_path = {0: 0}
    index_by_element = {page.root: 0}
    parents, kinds, styles = [-1], [dom.BOX], [set()]
    queue = [(page.root, 0)]
    for element, path in queue:
        labels = [child.label for child in element.children]
        styles[index_by_path[path]].add(
            " ".join([*labels, *sorted(element.inline_tags)])
        )
        if not labels:
            continue
        label_counts = Counter(labels)
        seen_counts = Counter()
        for child in element.children:
            seen_counts[child.label] += 1
            position = (
                ""
                if child.tag in _REPEATING_TAGS
                else f"{seen_counts[child.label]}/{label_counts[child.label]}"
            )
            child_path = _hash(f"{child.label} {child.kind} {position}", path)
            if child_path not in index_by_path:
                index_by_path[child_path] = len(index_by_path)
                parents.append(index_by_path[path])
                kinds.append(child.kind)
                styles.append(set())
            index_by_element[child] = index_by_path[child_path]
            queue.append((child, child_path))

    chars = [0] * len(index_by_path)
    link_chars = [0] * len(index_by_path)
    for block in page.blocks:
        chars[index_by_element[block.element]] += len(block.text)
        link_chars[index_by_element[block.element]] += block.link_chars
    return {
        "paths": list(index_by_path),
        "styles": [_hash("|".join(sorted(layouts))) for layouts in styles],
        "parents": parents,
        "kinds": kinds,
        "chars": chars,
        "link_chars": link_chars,
        "block_nodes": [index_by_element[block.element] for block in page.blocks],
        "block_texts": [block.text for block in page.blocks],
    }


def _make_outline_parser() -> Callable[[bytes], dict[str, list]]:
    descriptions = dom.Page.descriptions()
    return lambda html: _build_outline(
        dom.Page(html.decode("utf-8-sig", "replace"), descriptions)
    )


def outline_pages(pages_df: DataFrame) -> DataFrame:
    """Parse each page once into an outline. ``nodes`` holds a hash of the host and each DOM path."""
    outline_col = map_column(utf8("html"), _OUTLINE_TYPE, _make_outline_parser)
    return (
        pages_df.select(
            "page_id",
            "url",
            url_host("url").alias("host"),
            outline_col.alias("outline"),
        )
        .select("page_id", "url", "host", "outline.*")
        .withColumn("nodes", expr("transform(paths, path -> xxhash64(host, path))"))
        .drop("host", "paths")
    )


def site_style_tree(outlines_df: DataFrame) -> DataFrame:
    """Aggregate page outlines into a style tree with one row per ``node``.

    Each row has ``pages`` and ``layouts`` counts and ``presentation`` and ``content`` scores (0-1).
    Pages with the same layout and text are deduplicated so they are not mistaken for boilerplate.
    """
    blocks_expr = """array_distinct(zip_with(block_nodes, block_texts, (at, text) ->
        named_struct('node', nodes[at], 'block', xxhash64(text), 'chars', length(text))))"""
    distinct_pages_df = outlines_df.selectExpr(
        "nodes", "styles", f"{blocks_expr} AS blocks"
    ).distinct()
    layout_stats_df = (
        distinct_pages_df.selectExpr(
            "inline(arrays_zip(nodes, styles)) AS (node, style)"
        )
        .groupBy("node", "style")
        .count()
        .groupBy("node")
        .agg(
            F.sum("count").alias("pages"),
            count("*").alias("layouts"),
            expr("sum(count * ln(count)) / sum(count)").alias("layout_reuse"),
        )
    )
    text_stats_df = (
        distinct_pages_df.selectExpr("inline_outer(blocks)")
        .groupBy("node", "block", "chars")
        .count()
        .groupBy("node")
        .agg(
            expr("sum(chars * count * ln(count)) / sum(chars * count)").alias(
                "text_reuse"
            )
        )
    )

    def build_diversity_expr(reuse_col: str) -> str:
        return f"round(1 - coalesce(try_divide({reuse_col}, ln(pages)), 0), 9)"

    return layout_stats_df.join(text_stats_df, "node", "left").selectExpr(
        "node",
        "pages",
        "layouts",
        f"{build_diversity_expr('layout_reuse')} AS presentation",
        f"{build_diversity_expr('text_reuse')} AS content",
    )


@dataclass(eq=False)
class _Branch:
    """A page node and its subtree statistics. ``own`` is the importance of its direct text."""

    kind: int
    layouts: int
    own: float = 0.0
    chars: int = 0
    mass: float = 0.0
    titles: int = 0
    marked: bool = False
    prose_layouts: int = 0
    children: list["_Branch"] = field(default_factory=list)

    @property
    def has_prose(self) -> bool:
        return any(
            child.kind == dom.PARAGRAPH and child.own > THRESHOLD
            for child in self.children
        )


def _flag_boilerplate_nodes(
    parents: list[int], kinds: list[int], chars: list[int]
) -> list[bool]:
    """Flag nodes in boilerplate subtrees. Wrappers around the main content are exempt."""
    subtree_chars = list(chars)
    has_title, has_main = (
        [kind == target_kind for kind in kinds] for target_kind in (dom.TITLE, dom.MAIN)
    )
    for node in range(len(parents) - 1, 0, -1):
        subtree_chars[parents[node]] += subtree_chars[node]
        has_title[parents[node]] |= has_title[node]
        is_titled_article = kinds[node] == dom.ARTICLE and has_title[node]
        has_main[parents[node]] |= has_main[node] or is_titled_article

    is_boilerplate, in_main = [False], [False]
    for node, (parent, kind) in enumerate(zip(parents[1:], kinds[1:]), 1):
        is_candidate = kind == dom.FURNITURE or (
            kind == dom.HEADER and not in_main[parent]
        )
        is_page_wrapper = (
            kind == dom.FURNITURE
            and has_title[node]
            and 2 * subtree_chars[node] > subtree_chars[0]
        )
        is_boilerplate.append(
            is_boilerplate[parent]
            or (is_candidate and not has_main[node] and not is_page_wrapper)
        )
        in_main.append(in_main[parent] or kind in (dom.ARTICLE, dom.MAIN))
    return is_boilerplate


def _propagate_importance(
    page: dict, threshold: float, use_names: bool
) -> list[_Branch]:
    """Aggregate importance bottom-up. Layout diversity boosts a node's score towards 1."""
    text_kinds = (dom.PARAGRAPH, dom.TITLE)
    kinds = [
        kind if use_names or kind in text_kinds else dom.BOX for kind in page["kinds"]
    ]
    is_boilerplate = _flag_boilerplate_nodes(page["parents"], kinds, page["chars"])
    branches = list(map(_Branch, kinds, page["layouts"]))
    for node in reversed(range(len(branches))):
        branch = branches[node]
        chars = page["chars"][node]
        content_score = page["content"][node]
        if is_boilerplate[node]:
            continue
        boost = page["presentation"][node] * (1 - _ATTENUATION ** (branch.layouts - 1))
        is_menu = (
            branch.kind not in text_kinds and page["link_chars"][node] > 0.7 * chars
        )
        if chars and not is_menu:
            branch.own = content_score + (1 - content_score) * boost
            branch.chars += chars
            branch.mass += chars * content_score
        branch.mass += (branch.chars - branch.mass) * boost
        branch.titles += branch.kind == dom.TITLE and branch.own >= threshold
        branch.marked |= branch.kind in (dom.ARTICLE, dom.MAIN)
        if branch.has_prose:
            branch.prose_layouts = max(branch.prose_layouts, branch.layouts)
        if node:
            parent = branches[page["parents"][node]]
            parent.children.append(branch)
            parent.chars += branch.chars
            parent.mass += branch.mass
            parent.titles += branch.titles
            parent.marked |= branch.marked
            parent.prose_layouts = max(parent.prose_layouts, branch.prose_layouts)
    return branches


def _find_main_branch(branch: _Branch) -> _Branch:
    """Find the root of the main content subtree.

    Descends as long as a child contains the title (if any) and enough of the important text.
    """

    def contains_main_content(child: _Branch) -> bool:
        if child.titles < branch.titles or not (child.children or child.marked):
            return False
        # Boilerplate has only one or two layouts, whereas a sequence of paragraphs has many.
        has_most_prose_layouts = child.prose_layouts >= max(branch.prose_layouts, 3)
        if child.titles and (child.marked or has_most_prose_layouts):
            return True
        if child.marked:
            return child.mass >= branch.mass / 4
        return child.mass >= branch.mass * (0.5 if child.titles else 0.85)

    while branch.kind != dom.ARTICLE:
        child = max(
            filter(contains_main_content, branch.children),
            key=lambda c: c.mass,
            default=None,
        )
        if child is None or (branch.has_prose and not (child.marked or child.titles)):
            break
        branch = child
    return branch


def _flag_content_nodes(page: dict, threshold: float, use_names: bool) -> list[bool]:
    branches = _propagate_importance(page, threshold, use_names)
    main_branch = _find_main_branch(branches[0])
    subtree = [main_branch]
    for branch in subtree:
        subtree += branch.children
    min_importance = threshold * main_branch.mass / max(main_branch.chars, 1)
    content_branches = {
        branch for branch in subtree if branch.own > 0 and branch.own >= min_importance
    }
    return [branch in content_branches for branch in branches]


def extract_main_text(
    pages_df: DataFrame, threshold: float = THRESHOLD, use_names: bool = True
) -> DataFrame:
    """Extract the main text from each row's ``html``, returning ``page_id``, ``url`` and ``text``.

    Within the main branch, text is dropped if its node's importance is below ``threshold`` times
    that of the branch. If ``use_names`` is false, hints from element names are ignored and only
    entropy is used. Whitespace is collapsed, and blocks are joined with a space in document order.

    Null or empty HTML and boilerplate-only pages produce an empty string. Pages without a host are
    treated as one site. Every input row produces an output row, including duplicates. Other input
    columns are ignored.
    """
    outlines_df = store(outline_pages(pages_df), "page-outlines").rows
    outlines_df = outlines_df.withColumn("shape", xxhash64("nodes"))
    confidence_expr = f"((pages - 1) / (pages - 1 + {_PRIOR_PAGES}))"
    smoothed_content_col = expr(f"1 - {confidence_expr} * (1 - content)")
    importance_df = site_style_tree(outlines_df).withColumn(
        "content", smoothed_content_col
    )
    # Pages with the same node list (shape) share one row of scores; a site has few distinct shapes.
    shape_scores = store(
        outlines_df.select("shape", "nodes")
        .distinct()
        .select("shape", posexplode("nodes").alias("at", "node"))
        .join(store(importance_df, "style-tree").join_side, "node")
        .groupBy("shape")
        .agg(sort_array(collect_list(struct("at", *_MEASURES))).alias("weights"))
        .select("shape", *(f"weights.{name}" for name in _MEASURES)),
        "page-shapes",
        row_bytes=24 * size("content") + 128,
    )
    page_col = struct("parents", "kinds", "chars", "link_chars", *_MEASURES)
    content_mask_col = map_column(
        page_col,
        pa.list_(pa.bool_()),
        lambda: lambda page: _flag_content_nodes(page, threshold, use_names),
    )
    text_expr = (
        "array_join(filter(block_texts, (text, at) -> kept[block_nodes[at]]), ' ')"
    )
    return (
        outlines_df.join(shape_scores.join_side, "shape")
        .withColumn("kept", content_mask_col)
        .selectExpr("page_id", "url", f"{text_expr} AS text")
    )
