"""Main text extraction for web pages, based on line-block text density.

Stripping a page's markup leaves lines of text, with blank lines in place of the layout. The text length in a sliding
window rises sharply where content begins and drops to zero where it ends (Chen, "General Web Content Extraction Based
on the Line-Block Distribution Function", 2010). All text from the start of the rise to the drop is kept, including
short lines. Tags only determine the number of blank lines between two blocks.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import replace
from itertools import groupby, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from shopshed.llm.corpus import text_or_empty
from shopshed.llm.page_lines import (
    ARTICLE,
    HEADING_TAGS,
    MAIN,
    Line,
    extract_page_lines,
)
from shopshed.partitioning import repartition_if_small

# Number of blank lines inserted between blocks in a container (box), between containers in a column, and between columns.
BETWEEN_BLOCKS = 1
BETWEEN_BOXES = 2
BETWEEN_COLUMNS = 8
MENU_LINKS, IMPRINT_MARK = 3, "©"
MENU_SEPARATOR = re.compile("[|·•»›]")
SENTENCE_END = re.compile(r"[.!?…。][\"'”’)]*$")
COMMENT_HEADING_PATTERN = re.compile(
    r"(\d+ )?(?:readers?['’]? )?(?:comments?|replies|responses)( ?\(\d+\))?:?",
    re.IGNORECASE,
)


def extract_main_text(
    pages: DataFrame, window: int = 3, min_chars: int = 86
) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` extracted from each row's full ``html``.

    A region counts as content when ``window`` lines contain at least ``min_chars`` characters, or the page's maximum
    if that is lower. Character references are decoded, whitespace is collapsed, and blocks are joined in page order
    with a single space.

    Each input row produces one output row, including duplicates; ``page_id`` and ``url`` pass through, even if null.
    Null, empty or textless HTML yields an empty string, and empty input returns no rows. Malformed markup is parsed on
    a best-effort basis, and invalid UTF-8 is replaced with U+FFFD.
    """

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [
                extract_page_text(html.as_py(), window, min_chars)
                for html in batch["text"]
            ]
            yield batch.set_column(2, "text", pa.array(texts, batch["text"].type))

    markup = repartition_if_small(
        pages.select(
            "page_id", "url", make_valid_utf8(text_or_empty("html")).alias("text")
        )
    )
    return markup.mapInArrow(extract_batches, markup.schema)


def extract_page_text(html: str, window: int, min_chars: int) -> str:
    """Strip boilerplate from one page and return the text of its main content region."""
    lines = _strip_comment_threads(extract_page_lines(html, min_chars))
    lines = _attach_title(
        _strip_menus(
            _strip_teasers(_strip_suspected_boilerplate(lines, min_chars), min_chars)
        )
    )
    padded_lines = [
        entry
        for line, num_blanks in zip(lines, _count_blank_lines(lines, min_chars))
        for entry in (*[None] * num_blanks, line)
    ]
    # The title of an article landmark always meets the threshold, however little text follows it.
    lengths = [
        max(len(line.text), min_chars * _is_declared_title(line)) if line else 0
        for line in padded_lines
    ]
    content_ranges = find_content_ranges(lengths, window, min_chars)
    regions = [
        [padded_lines[index] for index in line_range if lengths[index]]
        for line_range in content_ranges
    ]
    return " ".join(line.text for line in _select_article(regions))


def find_content_ranges(lengths: list[int], window: int, min_chars: int) -> list[range]:
    """Return the full line range of each non-zero density run that reaches the threshold, keeping short opening lines."""
    window_sums = [
        sum(lengths[start : start + window]) for start in range(len(lengths))
    ]
    threshold = min(min_chars, max(window_sums, default=0))
    content_ranges, start = [], 0
    for has_text, run in groupby(window_sums, bool):
        run_sums = list(run)
        if has_text and max(run_sums) >= threshold:
            content_ranges.append(range(start, start + len(run_sums)))
        start += len(run_sums)
    return content_ranges


def _select_article(regions: list[list[Line]]) -> list[Line]:
    """Select the region with the most text, weighted 4x for a title and for each landmark level.

    Titled articles take precedence. If there are none, articles after the first are treated as replies and ignored.
    """
    articles = [lines for lines in regions if lines[0].block.landmark == ARTICLE]
    if titled_articles := [
        lines for lines in articles if any(map(_is_declared_title, lines))
    ]:
        regions = titled_articles
    elif any(lines[0].block.landmark for lines in regions):
        non_articles = (lines for lines in regions if lines[0].block.landmark < ARTICLE)
        regions = articles[:1] + [
            lines
            for lines in non_articles
            if lines[0].block.landmark or any(map(_is_heading, lines))
        ]

    def score_region(lines: list[Line]) -> int:
        boost = lines[0].block.landmark + any(line.block.tag == "h1" for line in lines)
        return sum(len(line.text) for line in lines) * 4**boost

    return max(regions, key=score_region, default=[])


def _count_blank_lines(lines: list[Line], min_chars: int) -> Iterator[int]:
    """Yield the number of blank lines to insert before each line. A text column can span several containers."""
    column = None
    for index, line in enumerate(lines):
        if column and column.goes_on(lines, index, min_chars):
            yield (
                BETWEEN_BLOCKS
                if line.block.box is lines[index - 1].block.box
                else BETWEEN_BOXES
            )
        else:
            column = _TextColumn(line)
            yield BETWEEN_COLUMNS
        column.add(line)


class _TextColumn:
    """Consecutive containers that form one continuous text.

    ``depth`` is the DOM depth of the container whose remaining text belongs to the column.
    """

    def __init__(self, first: Line) -> None:
        self.first_box = first.block.box
        self.frame = first.block.frame
        self.depth = first.block.box.depth
        self.layouts: set[int] = set()
        self.tags: set[str] = set()

    def add(self, line: Line) -> None:
        if self.tags:
            self.depth = min(
                self.depth, line.shared + (line.shared == self.frame.depth)
            )
        self.layouts.add(line.block.layout)
        self.tags.add(line.block.tag)

    def goes_on(self, lines: list[Line], index: int, min_chars: int) -> bool:
        line, block = lines[index], lines[index].block
        if block.frame is not self.frame or block.landmark:
            return block.frame is self.frame
        is_new_container = block.box is not lines[index - 1].block.box
        has_heading = bool(self.tags & HEADING_TAGS)
        starts_article = block.tag == "h1" and (
            "h1" not in self.tags or self.tags <= HEADING_TAGS
        )
        if is_new_container and (starts_article or line.text.startswith(IMPRINT_MARK)):
            return False
        if is_new_container and block.layout in self.layouts:
            return True
        # Every line has the body as an ancestor, so sharing it is a weak signal until a heading has started the article.
        shares_wrapper = line.shared > self.frame.depth
        if (
            not is_new_container
            or line.shared >= self.depth
            and (shares_wrapper or has_heading)
        ):
            return (
                not line.follows_menu
                or bool(SENTENCE_END.search(line.text))
                or _has_enough_following_text(lines, index, min_chars)
            )
        if (
            "h1" in self.tags
            and not self.tags <= HEADING_TAGS
            and self.first_box.kind == "content"
        ):
            return False
        if self.tags <= HEADING_TAGS:
            return not line.follows_menu
        if _is_heading(line) or block.box.tag == "section":
            return has_heading and not any(
                next_line.follows_menu for next_line in lines[index + 1 : index + 2]
            )
        return (
            shares_wrapper
            and not line.follows_menu
            and _has_enough_following_text(lines, index, min_chars)
        )


def _has_enough_following_text(lines: list[Line], index: int, min_chars: int) -> bool:
    """Return whether at least ``min_chars`` characters remain in the common ancestor of this and the previous line."""
    following = lines[index : index + min_chars]
    end = next(
        (
            offset
            for offset, line in enumerate(following)
            if line.shared < lines[index].shared
        ),
        min_chars,
    )
    return sum(len(line.text) for line in following[:end]) >= min_chars


def _strip_comment_threads(lines: list[Line]) -> list[Line]:
    """Strip comment sections, from their heading to the end of its parent element or the next sibling heading.

    An article section can have a matching heading too. It is kept if the heading has no comment count and its
    paragraphs are not all in containers of their own.
    """
    keep_mask, end = [True] * len(lines), 0
    for start, line in enumerate(lines):
        heading_match = (
            start >= end
            and line.block.tag in HEADING_TAGS - {"h1"}
            and COMMENT_HEADING_PATTERN.fullmatch(line.text)
        )
        if not heading_match:
            continue
        parent, end = line.block.parent, start + 1
        while end < len(lines) and lines[end].shared >= parent.depth:
            if _is_heading(lines[end]) and lines[end].block.parent is parent:
                break
            end += 1
        if any(heading_match.groups()) or all(
            reply.block.box is not parent.box for reply in lines[start + 1 : end]
        ):
            keep_mask[start:end] = [False] * (end - start)
    return _kept(lines, keep_mask)


def _attach_title(lines: list[Line]) -> list[Line]:
    """Attach a title in the main landmark to the article directly after it, unless that starts with its own heading."""
    for index, (line, next_line) in enumerate(pairwise(lines)):
        is_title = line.block.tag == "h1" and line.block.landmark == MAIN
        if (
            is_title
            and next_line.block.landmark == ARTICLE
            and not _is_heading(next_line)
        ):
            title = line._replace(
                block=replace(line.block, landmark=ARTICLE, frame=next_line.block.frame)
            )
            return [*lines[:index], title, *lines[index + 1 :]]
    return lines


def _strip_suspected_boilerplate(lines: list[Line], min_chars: int) -> list[Line]:
    """Strip forms, headers and oddly named boxes, but not those that wrap the article, nor its title in a header."""
    char_counts: Counter = Counter()
    for line in lines:
        if not line.links and not _is_in_header(line):
            char_counts[line.block.suspect] += len(line.text)
    content_markers = [line for line in lines if line.block.landmark] + [
        line for line in lines if line.block.tag == "h1"
    ]
    enclosing_suspects = [line.block.suspect for line in content_markers]
    fallback = (
        None
        if None in enclosing_suspects or char_counts[None] >= min_chars
        else max(char_counts, key=char_counts.get, default=None)
    )
    wrapper = next(
        (
            suspect
            for suspect in enclosing_suspects
            if char_counts[suspect] >= min_chars
        ),
        fallback,
    )
    wrappers = {None}
    while wrapper:
        wrappers.add(wrapper)
        wrapper = wrapper.parent.suspect
    keep_mask, needs_title = [], False
    for line in reversed(lines):
        is_title = needs_title and line.block.tag == "h1" and _is_in_header(line)
        keep_mask.append(line.block.suspect in wrappers or is_title)
        if keep_mask[-1] or line.follows_menu:
            needs_title = not (_is_heading(line) or line.links or line.follows_menu)
    return _kept(lines, reversed(keep_mask))


def _strip_teasers(lines: list[Line], min_chars: int) -> list[Line]:
    """Strip untitled articles shorter than ``min_chars``, unless nothing on the page reaches that threshold."""
    char_counts: Counter = Counter()
    for line in lines:
        char_counts[line.block.frame] += (
            min_chars
            if _is_declared_title(line)
            else 0 if line.links else len(line.text)
        )
    threshold = min_chars if max(char_counts.values(), default=0) >= min_chars else 0
    return _kept(
        lines,
        (
            line.block.landmark < ARTICLE or char_counts[line.block.frame] >= threshold
            for line in lines
        ),
    )


def _strip_menus(lines: list[Line]) -> list[Line]:
    """Strip link-only lines, unless they form a list or table within the content."""
    keep_mask: list[bool] = []
    for has_links, run in groupby(lines, lambda line: line.links > 0):
        run, start = list(run), len(keep_mask)
        block, has_many_links = (
            run[0].block,
            sum(line.links for line in run) >= MENU_LINKS,
        )
        adjacent_indices = start - 1, start + len(run)
        has_text_before, has_text_after = (
            0 <= index < len(lines) and lines[index].block.box is block.box
            for index in adjacent_indices
        )
        is_in_container = block.landmark or block.box is not block.frame
        is_in_content = (
            block.landmark == ARTICLE
            or has_text_before
            and (has_text_after or not has_many_links or is_in_container)
        )
        is_delimited_menu = has_many_links and any(
            MENU_SEPARATOR.search(line.text) for line in run
        )
        keep_mask += [not has_links or is_in_content and not is_delimited_menu] * len(
            run
        )
    return _kept(lines, keep_mask)


def _kept(lines: list[Line], keep_mask: Iterable[bool]) -> list[Line]:
    """Filter lines by ``keep_mask``, updating ``shared`` and ``follows_menu`` relative to the previous retained line."""
    retained_lines, dropped_lines = [], []
    for line, keep in zip(lines, keep_mask):
        if not keep:
            dropped_lines.append(line)
        elif dropped_lines:
            is_menu = sum(
                dropped.links for dropped in dropped_lines
            ) >= MENU_LINKS or any(dropped.follows_menu for dropped in dropped_lines)
            shared_depth = min(
                line.shared, *(dropped.shared for dropped in dropped_lines)
            )
            retained_lines.append(
                line._replace(
                    shared=shared_depth, follows_menu=line.follows_menu or is_menu
                )
            )
            dropped_lines = []
        else:
            retained_lines.append(line)
    return retained_lines


def _is_heading(line: Line) -> bool:
    return line.block.tag in HEADING_TAGS


def _is_declared_title(line: Line) -> bool:
    return line.block.tag == "h1" and line.block.landmark == ARTICLE


def _is_in_header(line: Line) -> bool:
    return line.block.suspect is not None and line.block.suspect.kind == "header"
