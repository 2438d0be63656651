"""Extract the main text of web pages, using a minimum cut to remove boilerplate.

A linear classifier scores each text block with the log-odds of being content. The score sets the block's edge
capacity to the source (content) or the sink (boilerplate). Blocks that are adjacent in the page or the DOM tree are
connected by edges that penalize different labels. The minimum cut is then the lowest-cost labelling of the whole
page: a short line between paragraphs is kept, while a sentence surrounded by links is dropped.
"""

import math
import operator
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helioframe.llm.frames import limit_arrow_batch_size, text_or_empty
from helioframe.llm.html_blocks import HEADINGS, Block, Element, parse_blocks
from helioframe.llm.min_cut import find_source_partition

_CAPACITY_PER_LOG_ODDS = 100
_MAX_TREE_DISTANCE = 8
_PROSE_TAGS = HEADINGS | {"p", "blockquote", "pre"}
_SUBHEADINGS = HEADINGS - {"h1"}

# Patterns for legal notices and subscription prompts, and for comment section headings.
_NOTICE = re.compile(
    r"©|\b(?:cookies|all rights reserved|privacy policy|terms of (?:use|service)|newsletter|subscribe)\b",
    re.IGNORECASE,
)
_COMMENTS_HEADING = re.compile(
    r"(?:\d+ (?:comments?|repl(?:y|ies)|responses?)|(?:reader )?comments|kommentare|commentaires|comentarios"
    r"|leave a (?:comment|reply))(?: \(\d+\))?:?",
    re.IGNORECASE,
)


@dataclass(frozen=True)
class BlockWeights:
    """Feature weights for a block's content log-odds, and penalties for labelling neighbouring blocks differently."""

    bias: float = -3.5
    log_words: float = 0.9
    ends_sentence: float = 0.7
    prose_tag: float = 0.8
    title: float = 1.5
    link_share: float = -6.0
    in_article: float = 3.6
    in_densest: float = 1.5
    outside_story: float = -3.0
    notice: float = -3.0
    in_chrome: float = -20.0
    adjacent: float = 4.0
    sibling: float = 0.7


def extract_main_text(
    pages: DataFrame,
    weights: BlockWeights = BlockWeights(),
    html_col: str = "html",
    text_col: str = "text",
) -> DataFrame:
    """Add or replace ``text_col`` with each page's main text, without a shuffle.

    Content blocks are joined in page order, separated by blank lines. Null, empty and boilerplate-only pages produce
    an empty string. Malformed, very long and deeply nested pages are parsed in full. A block is dropped if both labels
    have equal cost. All rows, including duplicates, retain their other columns; empty input produces an empty result.
    """

    @F.arrow_udf("string")
    def extract(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(html.as_py(), weights) for html in html_batch],
            pa.string(),
        )

    limit_arrow_batch_size(pages.sparkSession)
    return pages.withColumn(text_col, extract(text_or_empty(html_col)))


def extract_page_text(html: str, weights: BlockWeights = BlockWeights()) -> str:
    """Return the text of a single page's content blocks, separated by blank lines."""
    blocks = parse_blocks(html)
    if not blocks:
        return ""
    terminal_capacities = [
        round(_CAPACITY_PER_LOG_ODDS * log_odds)
        for log_odds in _log_odds(blocks, weights)
    ]
    labels = find_source_partition(
        terminal_capacities, _smoothness_edges(blocks, weights)
    )
    return "\n\n".join(
        block.text
        for block, is_content in zip(blocks, labels, strict=True)
        if is_content
    )


def _log_odds(blocks: list[Block], weights: BlockWeights) -> Iterator[float]:
    wrapper = _find_page_wrapper(blocks)
    boilerplate_flags = [
        is_comment or block.box.chrome not in (None, wrapper)
        for block, is_comment in zip(blocks, _flag_comment_blocks(blocks), strict=True)
    ]
    candidates = [
        block
        for block, is_boilerplate in zip(blocks, boilerplate_flags, strict=True)
        if not is_boilerplate
    ]
    non_link_chars: Counter[Element | None] = Counter()
    for block in candidates:
        non_link_chars[block.box.parent] += len(block.text) * (1 - block.link_share)
    densest = max(non_link_chars, key=non_link_chars.get, default=None)
    densest_ancestors = densest.lineage() if densest else []
    is_in_main_article = _make_article_predicate(candidates, densest_ancestors)
    densest_ancestor_set = set(densest_ancestors)

    for block, is_boilerplate in zip(blocks, boilerplate_flags, strict=True):
        element = block.box
        in_densest = densest in (element, element.parent) or (
            element.tag == "h1" and element.parent in densest_ancestor_set
        )
        is_notice = not (is_boilerplate or in_densest or element.in_article) and bool(
            _NOTICE.search(block.text)
        )
        position_score = (
            weights.in_article * element.in_article
            + weights.in_densest * in_densest
            + weights.outside_story * (not is_in_main_article(element))
        )
        yield (
            weights.bias
            + weights.log_words * math.log(block.text.count(" ") + 1)
            + weights.ends_sentence * (block.text[-1] in ".?!。")
            + weights.prose_tag * (element.tag in _PROSE_TAGS)
            + weights.title * (element.tag == "h1")
            + weights.link_share * block.link_share
            + weights.notice * is_notice
            + (weights.in_chrome if is_boilerplate else position_score)
        )


def _make_article_predicate(
    blocks: list[Block], densest_ancestors: list[Element]
) -> Callable[[Element], bool]:
    """Return a predicate that checks whether an element is in the main article.

    The main article is the ``article``, or failing that the smallest element, containing both the title and the
    element with the most non-link text. Siblings with the same tag and classes count as part of it. If the page has
    no title, every element matches.
    """
    title = next((block.box for block in blocks if block.box.tag == "h1"), None)
    if title is None or not densest_ancestors:
        return lambda element: True
    title_ancestors = set(title.lineage())
    common_ancestors = [
        element for element in densest_ancestors if element in title_ancestors
    ]
    article = next(
        (element for element in common_ancestors if element.tag == "article"),
        common_ancestors[0],
    )
    return _make_containment_predicate(
        lambda other: (other.parent, other.tag, other.classes)
        == (article.parent, article.tag, article.classes)
    )


def _flag_comment_blocks(blocks: list[Block]) -> Iterator[bool]:
    """Yield whether each block is in a comment section, identified by a heading such as "3 comments".

    The section ends when the heading's parent closes, or at the next heading of the same or higher rank.
    """
    heading = is_in_parent = None
    for block in blocks:
        element = block.box
        if heading and (
            not is_in_parent(element)
            or (element.tag in HEADINGS and element.tag <= heading.tag)
        ):
            heading = None
        if (
            not heading
            and element.tag in _SUBHEADINGS
            and _COMMENTS_HEADING.fullmatch(block.text)
        ):
            heading = element
            is_in_parent = _make_containment_predicate(
                partial(operator.is_, element.parent)
            )
        yield heading is not None


def _make_containment_predicate(
    is_container: Callable[[Element], bool],
) -> Callable[[Element], bool]:
    """Return a predicate that matches containers and their descendants.

    Results are memoized, so each element is checked only once regardless of nesting depth.
    """
    cache: dict[Element | None, bool] = {None: False}

    def is_inside(element: Element) -> bool:
        path = []
        while element not in cache and not is_container(element):
            path.append(element)
            element = element.parent
        result = cache.setdefault(element, True)
        cache.update(dict.fromkeys(path, result))
        return result

    return is_inside


def _find_page_wrapper(blocks: list[Block]) -> Element | None:
    """Find a form or boilerplate-named element that actually wraps the page's title and most of its text."""
    wrapper = next(
        (block.box.chrome for block in blocks if block.box.tag == "h1"), None
    )
    if wrapper is None or wrapper.tag in ("header", "nav", "aside", "footer"):
        return None
    wrapped_chars = sum(
        len(block.text)
        for block in blocks
        if block.box.chrome is wrapper and block.box.tag != "h1"
    )
    return (
        wrapper
        if 2 * wrapped_chars > sum(len(block.text) for block in blocks)
        else None
    )


def _smoothness_edges(
    blocks: list[Block], weights: BlockWeights
) -> Iterator[tuple[int, int, int]]:
    """Yield edges from each block to the previous block (stronger when closer in the DOM) and its previous sibling."""
    last_child_index: dict[Element | None, int] = {}
    for i, block in enumerate(blocks):
        if i:
            distance = max(2, _tree_distance(blocks[i - 1].box, block.box))
            yield i - 1, i, round(
                _CAPACITY_PER_LOG_ODDS * weights.adjacent / distance**2
            )
        if block.box.chrome is not block.box:
            if block.box.parent in last_child_index:
                yield last_child_index[block.box.parent], i, round(
                    _CAPACITY_PER_LOG_ODDS * weights.sibling
                )
            last_child_index[block.box.parent] = i


def _tree_distance(left: Element, right: Element) -> int:
    distance = 0
    while left is not right and distance < _MAX_TREE_DISTANCE:
        left, right = (
            (left.parent, right) if left.depth >= right.depth else (left, right.parent)
        )
        distance += 1
    return distance
