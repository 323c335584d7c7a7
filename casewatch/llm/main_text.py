"""Extract the main text of web pages with two-pass, rule-based block classification (after Pomikálek, 2011).

The first pass classifies each block by stop-word density, length and link density, and rejects blocks marked up as
boilerplate. The second gives each ambiguous block the label of its nearest classified neighbors. If they disagree,
the neighbor that is closer in the DOM tree takes precedence.

Both passes also apply inside content elements such as `article`. That markup is only a hint: it identifies the
title, lets adjacent paragraphs be evaluated by their combined length, and breaks ties.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass, replace
from enum import Enum, auto
from itertools import accumulate, groupby

import pyarrow as pa
from pyspark.sql import DataFrame

from casewatch.llm.corpus import sanitize_text
from casewatch.llm.html_blocks import HEADING_TAGS, Block, Element, Page, read_page
from casewatch.llm.tasks import with_computed_columns

# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    """a an and are as at be been but by can for from had has have he her his i if in is it its not of on or she
    that the their they this to was we were which will with would you
    aber als auch auf aus bei das dass dem den der des die ein eine einer er es für hat ich im ist mit nach nicht
    oder sich sie sind und von war wie wird zu
    au aux avec ce dans de des du elle en est et il je la le les mais ne nous ou par pas plus pour que qui se son
    sont sur un une
    al como con de del el en es la las lo los más no o para pero por que se su sus un una y""".split()
)

# Tags that are meant for text, so low stop-word density alone is not enough to reject them.
_TEXT_TAGS = HEADING_TAGS | {"blockquote", "li", "p", "pre"}
# In content zones, tables and definition lists are also used for text rather than layout.
_CONTENT_TAGS = _TEXT_TAGS | {"caption", "dd", "dt", "figcaption", "td", "th"}

# Headings that start a reader comments section.
_COMMENTS_HEADING_PATTERN = re.compile(
    r"\W*\d*\s*(reader comments|comments?|responses|replies|leave a (reply|comment)|kommentare|commentaires"
    r"|comentarios)[\W\d]*",
    re.IGNORECASE,
)


@dataclass(frozen=True)
class ExtractionConfig:
    """Lengths are in characters; densities are fractions of a block's characters (links) or words (stop words)."""

    short: int = 70
    long: int = 200
    max_link_density: float = 0.4
    some_stop_words: float = 0.08
    many_stop_words: float = 0.16
    stop_words: frozenset[str] = STOP_WORDS


class BlockLabel(Enum):
    GOOD = auto()
    BAD = auto()
    LIKELY = auto()
    UNSURE = auto()


class Zone(Enum):
    """A block's role according to the markup. FURNITURE is boilerplate; INSET is boilerplate embedded in content."""

    CONTENT = auto()
    FURNITURE = auto()
    INSET = auto()
    UNMARKED = auto()


def extract_main_text(
    pages: DataFrame, config: ExtractionConfig = ExtractionConfig()
) -> DataFrame:
    """Add `text`, the main text of `html`: one block per line in page order, with HTML entities decoded and
    whitespace collapsed. It is empty if the HTML is null or empty, or if the page has no main text.

    Rows are processed independently and in full, keeping duplicates. Other columns pass through; `text` is replaced.
    """

    def extract(htmls: pa.Array) -> dict[str, object]:
        return {
            "text": pa.array(
                [
                    extract_page_text(read_page(html), config)
                    for html in htmls.to_pylist()
                ],
                pa.string(),
            )
        }

    return with_computed_columns(pages, sanitize_text("html"), extract, "text string")


def extract_page_text(page: Page, config: ExtractionConfig = ExtractionConfig()) -> str:
    blocks, zones = _drop_insets(page.blocks, _assign_zones(page))
    labels = [classify_block(block, zone, config) for block, zone in zip(blocks, zones)]
    _promote_passages(blocks, zones, labels, config)
    _promote_longest_block(blocks, zones, labels, config)
    labels = propagate_labels(blocks, zones, labels)
    return "\n".join(
        block.text for block, label in zip(blocks, labels) if label is BlockLabel.GOOD
    )


def classify_block(block: Block, zone: Zone, config: ExtractionConfig) -> BlockLabel:
    """Return a block's first-pass label. The same thresholds apply inside and outside content zones."""
    length = len(block.text)
    if _is_title(block, zone):
        return BlockLabel.UNSURE
    if zone is Zone.FURNITURE or _is_boilerplate(block, config):
        return BlockLabel.BAD
    if length < config.short:
        return BlockLabel.UNSURE
    words = block.text.lower().split()
    density = sum(map(config.stop_words.__contains__, words)) / len(words)
    if density >= config.many_stop_words and length >= config.long:
        return BlockLabel.GOOD
    if density >= config.some_stop_words:
        return BlockLabel.LIKELY
    return BlockLabel.UNSURE if _has_text_tag(block, zone) else BlockLabel.BAD


def propagate_labels(
    blocks: list[Block], zones: list[Zone], labels: list[BlockLabel]
) -> list[BlockLabel]:
    """Resolve ambiguous labels from neighbors. Page boundaries count as BAD, at the maximum distance between blocks."""
    resolved = list(labels)
    padded_labels = [*labels, BlockLabel.BAD]
    inner_depths = [block.joint for block in blocks[1:]]
    depths = [min(inner_depths, default=0), *inner_depths, min(inner_depths, default=0)]
    for is_classified, group in groupby(
        range(len(blocks)), lambda i: labels[i] in (BlockLabel.GOOD, BlockLabel.BAD)
    ):
        if is_classified:
            continue
        run = list(group)
        before, after = run[0] - 1, run[-1] + 1
        depths_before = accumulate(depths[run[0] : after], min)
        depths_after = reversed(
            list(accumulate(reversed(depths[run[0] + 1 : after + 1]), min))
        )
        for i, depth_before, depth_after in zip(run, depths_before, depths_after):
            neighbor = before if padded_labels[before] is BlockLabel.GOOD else after
            if _is_title(blocks[i], zones[i]):
                is_good = True
            elif padded_labels[before] is padded_labels[after]:
                is_good = padded_labels[before] is BlockLabel.GOOD
            elif zones[i] is Zone.UNMARKED and zones[neighbor] is Zone.CONTENT:
                is_good = _attaches_to_neighbor(
                    blocks[i], labels[i], blocks[neighbor], i < neighbor
                )
            elif depth_before != depth_after:
                is_good = (
                    padded_labels[before if depth_before > depth_after else after]
                    is BlockLabel.GOOD
                )
            else:
                has_content_hint = (
                    zones[i] is Zone.CONTENT
                    and blocks[i].element.tag in _CONTENT_TAGS - HEADING_TAGS
                )
                is_good = has_content_hint or _attaches_to_neighbor(
                    blocks[i], labels[i], blocks[neighbor], i < neighbor
                )
            resolved[i] = BlockLabel.GOOD if is_good else BlockLabel.BAD
    return resolved


def _is_title(block: Block, zone: Zone) -> bool:
    return zone is Zone.CONTENT and block.element.tag == "h1"


def _is_boilerplate(block: Block, config: ExtractionConfig) -> bool:
    return (
        block.link_chars > config.max_link_density * len(block.text)
        or "©" in block.text[:12]
    )


def _has_text_tag(block: Block, zone: Zone) -> bool:
    return block.element.tag in (_CONTENT_TAGS if zone is Zone.CONTENT else _TEXT_TAGS)


def _attaches_to_neighbor(
    block: Block, label: BlockLabel, neighbor: Block, precedes: bool
) -> bool:
    """Break ties between neighbors: a heading attaches to the text after it, other blocks to text with the same tag."""
    if block.element.tag in HEADING_TAGS:
        return precedes
    if block.element.tag != neighbor.element.tag:
        return False
    parent = block.element.parent
    neighbor_parent = neighbor.element.parent
    return (
        parent is neighbor_parent
        or label is BlockLabel.LIKELY
        or block.element.tag == "p"
        and parent.parent is neighbor_parent.parent
    )


def _promote_passages(
    blocks: list[Block],
    zones: list[Zone],
    labels: list[BlockLabel],
    config: ExtractionConfig,
) -> None:
    """Promote same-tag LIKELY content blocks to GOOD if they are long enough combined, with no BAD block between."""
    for is_eligible, run in groupby(
        range(len(blocks)),
        lambda i: zones[i] is Zone.CONTENT and labels[i] != BlockLabel.BAD,
    ):
        candidates = [
            i
            for i in run
            if is_eligible and labels[i] in (BlockLabel.LIKELY, BlockLabel.GOOD)
        ]
        for _, group in groupby(candidates, lambda i: blocks[i].element.tag):
            passage = list(group)
            if sum(len(blocks[i].text) for i in passage) >= config.long:
                for i in passage:
                    labels[i] = BlockLabel.GOOD


def _promote_longest_block(
    blocks: list[Block],
    zones: list[Zone],
    labels: list[BlockLabel],
    config: ExtractionConfig,
) -> None:
    """Promote the longest candidate when a short article has no GOOD block. Content with no LIKELY block either may
    be in a language the stop-word list does not cover, so it is classified by length and link density alone.
    """
    content = [
        i
        for i, zone in enumerate(zones)
        if zone is Zone.CONTENT and not _is_title(blocks[i], zone)
    ]
    if not any(labels[i] in (BlockLabel.GOOD, BlockLabel.LIKELY) for i in content):
        for i in content:
            if len(blocks[i].text) >= config.short and not _is_boilerplate(
                blocks[i], config
            ):
                labels[i] = BlockLabel.GOOD
    scope = [i for i in content if labels[i] is not BlockLabel.BAD] or range(
        len(blocks)
    )
    candidates = [
        i
        for i in scope
        if labels[i] is BlockLabel.LIKELY
        or labels[i] is BlockLabel.UNSURE
        and (zones[i] is Zone.CONTENT or blocks[i].element.tag == "p")
    ]
    if candidates and not any(labels[i] is BlockLabel.GOOD for i in scope):
        labels[max(candidates, key=lambda i: len(blocks[i].text))] = BlockLabel.GOOD


def _drop_insets(
    blocks: list[Block], zones: list[Zone]
) -> tuple[list[Block], list[Zone]]:
    """Remove INSET blocks so that the blocks on either side become adjacent."""
    indices = [i for i, zone in enumerate(zones) if zone is not Zone.INSET]
    depths = [
        min(block.joint for block in blocks[prev + 1 : i + 1])
        for prev, i in zip([-1, *indices], indices)
    ]
    return [replace(blocks[i], joint=depth) for i, depth in zip(indices, depths)], [
        zones[i] for i in indices
    ]


class _BlockPrefixSum:
    """Prefix sums of per-block values, giving the total for any element in constant time."""

    def __init__(self, values: Iterable[int]):
        self._running = [0, *accumulate(values)]

    def within(self, element: Element) -> int:
        return self._running[element.end] - self._running[element.first]

    def share(self, element: Element) -> float:
        return self.within(element) / max(self._running[-1], 1)

    def ahead(self, element: Element) -> float:
        """Return the fraction of the total that precedes the element."""
        return self._running[element.first] / max(self._running[-1], 1)


def _assign_zones(page: Page) -> list[Zone]:
    """Assign block zones. To exclude teasers, content must hold a quarter of the prose, or start early and have a
    title. The rest is left to the block rules, but untitled articles are rejected if a titled one holds most prose.
    """
    boilerplate = _boilerplate_mask(page)
    prose = _BlockPrefixSum(
        _non_link_length(block) * (not excluded)
        for block, excluded in zip(page.blocks, boilerplate)
    )
    titles = _BlockPrefixSum(
        block.element.tag == "h1" and not excluded
        for block, excluded in zip(page.blocks, boilerplate)
    )
    candidates = [element for element in page.elements if element.content]
    content = [
        el
        for el in candidates
        if prose.share(el) >= 0.25 or titles.within(el) and prose.ahead(el) < 0.25
    ]
    articles = [element for element in candidates if element.tag == "article"]
    has_main_article = any(
        titles.within(el) and prose.share(el) > 0.5 for el in articles
    )
    secondary_articles = [
        el for el in articles if has_main_article and not titles.within(el)
    ]
    return [
        (
            (Zone.INSET if in_content else Zone.FURNITURE)
            if excluded or in_secondary
            else (Zone.CONTENT if in_content else Zone.UNMARKED)
        )
        for excluded, in_secondary, in_content in zip(
            boilerplate,
            _coverage_mask(page, secondary_articles),
            _coverage_mask(page, content),
        )
    ]


def _coverage_mask(page: Page, elements: list[Element]) -> list[bool]:
    """Flag the blocks inside any of `elements`, which must be in page order."""
    covered = [False] * len(page.blocks)
    covered_end = 0
    for element in elements:
        for i in range(max(element.first, covered_end), element.end):
            covered[i] = True
        covered_end = max(covered_end, element.end)
    return covered


def _boilerplate_mask(page: Page) -> list[bool]:
    """Flag the blocks in boilerplate elements or comment sections. An element with the title and most of the prose
    is treated as a wrapper regardless of its markup, and a heading in an article's own header is not flagged.
    """
    prose = _BlockPrefixSum(map(_non_link_length, page.blocks))
    titles = _BlockPrefixSum(block.element.tag == "h1" for block in page.blocks)
    flagged: set[Element | None] = set()
    in_article: set[Element | None] = set()
    for element in page.elements:
        is_reply = (
            element.tag == "article"
            and element.parent in in_article
            and not titles.within(element)
        )
        is_wrapper = (
            prose.share(element) > 0.5
            and titles.within(element)
            and element.tag != "header"
        )
        if (
            element.parent in flagged
            or is_reply
            or element.furniture
            and not is_wrapper
        ):
            flagged.add(element)
        if element.parent in in_article or element.tag == "article":
            in_article.add(element)

    mask, comments_end = [], 0
    for i, block in enumerate(page.blocks):
        excluded = block.element in flagged
        parent = block.element.parent
        if block.element.tag in HEADING_TAGS:
            if (
                not excluded
                and len(block.text) < 40
                and _COMMENTS_HEADING_PATTERN.fullmatch(block.text)
            ):
                comments_end = max(comments_end, parent.end)
            excluded &= not (
                parent.tag == "header"
                and parent.parent.content
                and parent.parent not in flagged
            )
        mask.append(
            excluded
            or i < comments_end
            or block.furniture
            and block.element.tag != "h1"
        )
    return mask


def _non_link_length(block: Block) -> int:
    return max(len(block.text) - block.link_chars, 0)
