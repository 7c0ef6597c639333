"""Extract the main text of web pages using tag-path ratios.

Based on Wu et al., "Web News Extraction via Path Ratios" (2013): an article's paragraphs share a
tag path with a lot of text and punctuation in few nodes. Each path's totals and per-node ratios
are combined into one score. Scores are smoothed across neighbouring paths to include headings,
lists and short paragraphs, and paths above a threshold are kept. Pages are processed
independently, so no shuffle is needed.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame

from musterline.llm.batches import apply_text_udf
from musterline.llm.frames import text_or_empty
from musterline.llm.html_blocks import LAYOUT_TAGS, TextBlock, Element, split_blocks

DEFAULT_SCORE_THRESHOLD = 0.35

# Fractions of a container's score propagated (to its parent, to its children): inside an
# <article>, between the page body and its top-level regions, and everywhere else.
_FLOW_IN_ARTICLE = (1.0, 0.55)
_FLOW_ON_PAGE = (0.1, 0.1)
_FLOW = (0.1, 0.3)
# Weight of the neighbours' score by tag. Bare text in a layout element is usually an inset.
_TAG_SMOOTHING_WEIGHTS = dict.fromkeys(LAYOUT_TAGS, 0.5) | dict.fromkeys(
    ("blockquote", "pre", "td", "th"), 2.0
)
# The article is assumed to start within this many blocks of its headline; paths there score 3x.
_HEADLINE_REACH, _HEADLINE_WEIGHT = 3, 3.0
# Above this link density, a path's links are treated as a navigation menu.
MAX_LINK_DENSITY = 0.7

_PUNCTUATION = ".,;:!?…。，、！？।،؟"

# Tags and class, id or role tokens that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright discussion foot footer header "
    "masthead menu modal nav navbar navigation newsletter notice pagination popup promo related "
    "replies reply share sharing side sidebar social sponsor sponsored subscribe widget".split()
)


@dataclass(eq=False)
class _TagPath:
    """A tag path and its text nodes. ``groups`` counts the ``elements`` with multiple blocks."""

    tag: str
    around: _TagPath | None
    is_container: bool
    in_article: bool
    elements: int = 0
    groups: int = 0
    nodes: list[TextBlock] = field(default_factory=list)

    @property
    def container(self) -> _TagPath:
        """The path of the nearest layout element that contains this path's text."""
        return self if self.is_container else self.around


def extract_main_text(
    pages: DataFrame, html: str = "html", threshold: float = DEFAULT_SCORE_THRESHOLD
) -> DataFrame:
    """Add a text column with the article's blocks in document order, separated by blank lines.

    A path is kept if its smoothed score is at least ``threshold`` times the page's best score, so
    tied paths are all kept. Null and boilerplate-only pages produce an empty string. Malformed
    markup is parsed on a best-effort basis, and plain text is treated as a single block.
    """

    def extract_batch(batch: pa.Array) -> list[str]:
        return [extract_page_text(page, threshold) for page in batch.to_pylist()]

    return pages.withColumn(
        "text", apply_text_udf(extract_batch, pa.string(), text_or_empty(html))
    )


def extract_page_text(html: str, threshold: float = DEFAULT_SCORE_THRESHOLD) -> str:
    """Extract the main text of a single page."""
    blocks, elements = split_blocks(html)
    boilerplate = _find_boilerplate(elements, blocks)
    paths = _build_tag_paths(
        elements, [block for block in blocks if block.element not in boilerplate]
    )
    path_by_block = {node: path for path in paths for node in path.nodes}
    blocks = [block for block in blocks if block in path_by_block]
    scores = {path: _score_path(path) for path in paths if path.nodes}

    headline_idx = max(
        (i for i, block in enumerate(blocks) if block.element.tag == "h1"), default=None
    )
    lead_blocks = (
        []
        if headline_idx is None
        else blocks[headline_idx : headline_idx + _HEADLINE_REACH]
    )
    for path in {path_by_block[block] for block in lead_blocks[:-1]}:
        scores[path] *= _HEADLINE_WEIGHT
    min_score = threshold * max(scores.values(), default=0)
    content_paths = {
        path
        for path, score in _smooth_scores(scores, paths).items()
        if score >= min_score
    }
    if any(path_by_block[block] in content_paths for block in lead_blocks):
        content_paths.add(path_by_block[lead_blocks[0]])
    return "\n\n".join(
        block.text for block in blocks if path_by_block[block] in content_paths
    )


def _build_tag_paths(
    elements: list[Element], blocks: list[TextBlock]
) -> list[_TagPath]:
    """Build the tag-and-class paths that lead to ``blocks``, with ancestors before descendants.

    Multi-block layout elements without a class are distinguished by position.
    """
    block_counts = _subtree_totals(elements, Counter(block.element for block in blocks))
    path_by_element = {
        elements[0]: _TagPath("body", None, is_container=True, in_article=False)
    }
    paths = dict(path_by_element)
    for element in filter(block_counts.get, elements[1:]):
        tag = element.tag
        parent = path_by_element[element.parent]
        is_group = block_counts[element] > 1
        is_layout = tag in LAYOUT_TAGS or (tag == "td" and is_group)
        is_subsection = tag == "section" and parent.container.tag != "body"
        is_anonymous = is_layout and is_group and not (element.classes or is_subsection)
        path_key = element if is_anonymous else (parent, tag, element.classes)
        if path_key not in paths:
            is_container = is_layout and not (is_subsection and parent.in_article)
            in_article = parent.in_article or tag == "article"
            paths[path_key] = _TagPath(tag, parent.container, is_container, in_article)
        path = path_by_element[element] = paths[path_key]
        path.elements += 1
        path.groups += is_group
    for block in blocks:
        path_by_element[block.element].nodes.append(block)
    for path in paths.values():
        path.nodes = _drop_menu_links(path.nodes)
    return list(paths.values())


def _drop_menu_links(nodes: list[TextBlock]) -> list[TextBlock]:
    is_menu = (
        sum(len(node.text) * (node.linked - MAX_LINK_DENSITY) for node in nodes) > 0
    )
    return (
        [node for node in nodes if node.linked <= MAX_LINK_DENSITY]
        if is_menu
        else nodes
    )


def _score_path(path: _TagPath) -> float:
    """Score a path by its text length and punctuation count, both per container and per node."""
    length = sum(len(node.text) * (1 - node.linked) for node in path.nodes)
    text = "".join(node.text for node in path.nodes)
    n_punctuation = sum(map(text.count, _PUNCTUATION))
    per_container, per_node = (
        length / count * (1 + n_punctuation / count)
        for count in (max(path.container.groups, 1), len(path.nodes))
    )
    return math.sqrt(per_container * per_node)


def _smooth_scores(
    scores: dict[_TagPath, float], paths: list[_TagPath]
) -> dict[_TagPath, float]:
    """Smooth each path's score towards the best nearby score, damped at each container boundary.

    Repeated containers are treated as paragraphs of their parent, which gets their full score.
    """
    max_scores = {path: 0.0 for path in paths if path.is_container}
    for path, score in scores.items():
        max_scores[path.container] = max(max_scores[path.container], score)
    edges = []
    for child in list(max_scores)[1:]:
        parent = child.around
        up_weight, down_weight = _FLOW_IN_ARTICLE if parent.in_article else _FLOW
        weights = (1.0 if child.elements > 1 else up_weight), down_weight
        edges.append(
            (child, parent, *(_FLOW_ON_PAGE if parent.tag == "body" else weights))
        )
    for child, parent, up_weight, _ in reversed(edges):
        max_scores[parent] = max(max_scores[parent], up_weight * max_scores[child])
    for child, parent, _, down_weight in edges:
        max_scores[child] = max(max_scores[child], down_weight * max_scores[parent])
    return {
        path: score
        + _TAG_SMOOTHING_WEIGHTS.get(path.tag, 1.0)
        * (max_scores[path.container] - score)
        for path, score in scores.items()
    }


def _find_boilerplate(elements: list[Element], blocks: list[TextBlock]) -> set[Element]:
    """Return the elements marked as boilerplate, along with all their descendants.

    Markers are ignored on wrappers, which contain ``main`` or ``body``, or both the headline and
    most of the text. The header marker is also ignored inside the article.
    """
    text_lengths: Counter[Element] = Counter()
    for block in blocks:
        text_lengths[block.element] += len(block.text)
    text_lengths = _subtree_totals(elements, text_lengths)
    headline_counts, main_counts = (
        _subtree_totals(
            elements, Counter(element for element in elements if element.tag in tags)
        )
        for tags in (["h1"], ["main", "body"])
    )
    boilerplate, article_elements = set(), set()
    for element in elements[1:]:
        markers = {element.tag} & _BOILERPLATE_TAGS | element.names & _BOILERPLATE_NAMES
        if element.tag in ("article", "main") or element.parent in article_elements:
            article_elements.add(element)
            markers -= {"header"}
        has_most_text = 2 * text_lengths[element] > text_lengths[elements[0]]
        is_wrapper = main_counts[element] or (
            headline_counts[element] and has_most_text
        )
        if element.parent in boilerplate or (markers and not is_wrapper):
            boilerplate.add(element)
    return boilerplate


def _subtree_totals(
    elements: list[Element], counts: Counter[Element]
) -> Counter[Element]:
    """Sum ``counts`` over each element and all its descendants."""
    totals = counts.copy()
    for element in reversed(elements[1:]):
        totals[element.parent] += totals[element]
    return totals
