"""Extract the main text of web pages using line-block text density.

Stripping the markup turns a page into lines: one per paragraph, plus blank lines for the layout
between them. Text lengths are summed over a sliding window of lines. The sum rises sharply where an
article starts and drops to zero where it ends, and the text in between is kept.

Markup is only used to reorder lines, never to remove visible text. Suspected boilerplate, such as
a menu, advert or comment, is moved after the text it interrupts, so that it forms its own region
instead of splitting that text. The highest-scoring region is the article, regardless of its element
names.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.markup import HEADING_TAGS, LAYOUT_TAGS, Element, Line, parse_page

# A region's score is divided by this factor for each boilerplate penalty point (`doubt`).
DAMPING = 8

_COPYRIGHT_NOTICE = re.compile(
    r"^(copyright )?©|all rights reserved\W*$", re.IGNORECASE
)
_SEPARATOR = re.compile(r" \W ")


@dataclass(frozen=True)
class LineBlocks:
    """Sliding window size in lines (`window`) and density threshold in characters (`surge`)."""

    window: int = 3
    surge: int = 200


@dataclass(frozen=True)
class _TextRegion:
    """A contiguous group of lines, with its peak window sum and boilerplate penalty (`doubt`)."""

    lines: list[Line]
    peak: int
    doubt: int


def extract_main_text(pages: DataFrame, blocks: LineBlocks = LineBlocks()) -> DataFrame:
    """Add or replace a `text` column containing the article extracted from each page's `html`.

    Character references are decoded, whitespace within a paragraph is collapsed to one space, and
    paragraphs are separated by a blank line. Null pages and pages without an article produce an
    empty string. Malformed markup is parsed on a best-effort basis, and very long pages are
    processed in full, in linear time. Rows are processed independently, with no shuffle. Empty
    input returns no rows.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            (main_text(page.as_py() or "", blocks) for page in html_batch), pa.string()
        )

    return pages.withColumn("text", F.arrow_udf(extract_batch, "string")("html"))


def main_text(page: str, blocks: LineBlocks = LineBlocks()) -> str:
    """Return the text of the best region (first on ties) and any dense or continuation regions."""
    lines, elements = parse_page(page)
    regions = _split_into_regions(lines, elements, set(), blocks)
    main_region = max(
        regions, key=lambda region: _score_region(region, blocks), default=None
    )
    if main_region is None or not _score_region(main_region, blocks):
        return ""

    # The article's ancestors are not boilerplate, so split again to let surrounding text join it.
    main_element = max(main_region.lines, key=_effective_length).element
    containers = {line.element.box for line in main_region.lines}
    selected_lines = set(main_region.lines)
    for region in _split_into_regions(
        lines, elements, set(_iter_ancestors(main_element)), blocks
    ):
        is_in_article = (
            not region.doubt
            and region.lines[-1].element.article is main_element.article
        )
        is_continuation = any(line.element.box in containers for line in region.lines)
        if is_in_article and (region.peak >= blocks.surge or is_continuation):
            selected_lines.update(region.lines)
    return "\n\n".join(line.text for line in lines if line in selected_lines)


def text_regions(
    lengths: list[int], window_size: int
) -> Iterator[tuple[int, int, int]]:
    """Yield (start, exclusive end, peak sum) for each range of lines with non-zero window sums."""
    prefix_sums = list(accumulate([*lengths, *[0] * window_size], initial=0))
    start = peak = 0
    for index in range(len(lengths) + 1):
        if window_sum := prefix_sums[index + window_size] - prefix_sums[index]:
            peak = max(peak, window_sum)
            continue
        if peak:
            yield start, index, peak
        start, peak = index + 1, 0


def _score_region(region: _TextRegion, blocks: LineBlocks) -> float:
    """Score a region by text length, with a bonus of `blocks.surge` for a headline.

    Suspected boilerplate is down-weighted. It scores 0 unless its penalty is offset by reaching the
    density threshold or having a heading, each of which covers one point.
    """
    has_headline = any(line.element.block == "h1" for line in region.lines[:-1])
    has_heading = any(line.element.block in HEADING_TAGS for line in region.lines[:-1])
    if region.doubt > (region.peak >= blocks.surge) + has_heading:
        return 0
    return (
        sum(map(_effective_length, region.lines)) + blocks.surge * has_headline
    ) / DAMPING**region.doubt


def _split_into_regions(
    lines: list[Line],
    elements: list[Element],
    main_ancestors: set[Element],
    blocks: LineBlocks,
) -> list[_TextRegion]:
    """Isolate each suspected boilerplate subtree, then split the page where the window sum is zero.

    Article elements are isolated too, since they may be teasers. `main_ancestors` are exempt.
    """
    subtree_roots, penalties = {None: None}, {None: 0}
    for element in elements:
        is_other_article = element.article is element and element not in main_ancestors
        penalty = 0 if element in main_ancestors else element.doubt
        subtree_roots[element] = (
            element if penalty or is_other_article else subtree_roots[element.parent]
        )
        penalties[element] = penalty + penalties[element.parent]

    line_groups = defaultdict(list)
    for line in lines:
        is_boilerplate = _is_menu(line) or _is_copyright_notice(line, blocks)
        line_groups[line if is_boilerplate else subtree_roots[line.element]].append(
            line
        )
        penalties[line] = penalties[line.element] + is_boilerplate
    padded_lines: list[Line | None] = []
    for group in line_groups.values():
        padded_lines += [*[None] * blocks.window, group[0]]
        for previous, line in zip(group, group[1:]):
            padded_lines += [
                *[None]
                * _count_gap_lines(previous.element, line.element, blocks.window),
                line,
            ]

    regions = []
    for start, end, peak in text_regions(
        list(map(_effective_length, padded_lines)), blocks.window
    ):
        region_lines = list(filter(None, padded_lines[start:end]))
        regions.append(_TextRegion(region_lines, peak, penalties[region_lines[0]]))
    return regions


def _count_gap_lines(before: Element, after: Element, window_size: int) -> int:
    """Count the blank lines between two texts: one per layout ancestor they do not share."""
    if before.box is after.box or before.article and before.article is after.article:
        return 0
    before_ancestors, after_ancestors = (
        _layout_ancestors(element, 2 * window_size) for element in (before, after)
    )
    if (
        before.block in HEADING_TAGS
        and after.block != "h1"
        and before.box in after_ancestors
    ):
        return 0
    if before.article is not after.article:
        return window_size
    # Sections with the same DOM path belong together, regardless of nesting depth.
    gap = (
        window_size - 1
        if before.box.path == after.box.path
        else len(before_ancestors ^ after_ancestors)
    )
    return gap + _changes_style(before.block, after.block)


def _changes_style(before: str, after: str) -> bool:
    """Return whether the tags switch between bare text in a layout element and marked-up prose.

    A switch widens the gap, since an article normally uses one style throughout.
    """
    return (
        before in LAYOUT_TAGS
        and after in ("p", "h1")
        or before == "p"
        and after in LAYOUT_TAGS
    )


def _is_menu(line: Line) -> bool:
    block = line.element.block
    in_article = line.element.article is not None
    is_prose = block in HEADING_TAGS or block in ("p", "pre", "blockquote")
    if block == "h1" or is_prose and in_article:
        return False
    max_link_density = 0.8 if is_prose or in_article else 0.5
    return bool(line.linked) and line.linked > max_link_density * len(
        _SEPARATOR.sub("", line.text)
    )


def _is_copyright_notice(line: Line, blocks: LineBlocks) -> bool:
    is_short_non_article = (
        line.element.article is None and len(line.text) < blocks.surge
    )
    return is_short_non_article and bool(_COPYRIGHT_NOTICE.search(line.text))


def _effective_length(line: Line | None) -> int:
    """Return the length excluding links. Link-only lines count as 1 to avoid ending a region."""
    return max(len(line.text) - line.linked, 1) if line else 0


def _layout_ancestors(element: Element, most: int) -> set[Element]:
    """Return up to `most` of the nearest layout elements enclosing `element`."""
    containers = set()
    while element and len(containers) < most:
        containers.add(element.box)
        element = element.box.parent
    return containers


def _iter_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent
