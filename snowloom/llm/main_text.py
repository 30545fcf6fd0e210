"""Extract the main text of web pages using the line-block distribution of their text.

With markup stripped, a page is a sequence of lines: long and dense within the article, and short or
sparse elsewhere. The sliding-window sum of line lengths rises sharply where the article starts and
drops to zero where it ends. The text between those two points is extracted.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column

from snowloom.llm.chunks import iterator_udf, sanitize_text
from snowloom.llm.markup import Element
from snowloom.llm.page_lines import Line, extract_text_lines


@dataclass(frozen=True)
class _TextRegion:
    """A dense run of lines from index ``foot`` (inclusive) to ``dive`` (exclusive).

    ``signs`` is the highest article signal count of any line. ``box`` is the container with the most text.
    """

    foot: int
    dive: int
    lines: list[Line]
    length: int
    signs: int
    box: Element

    @classmethod
    def of(cls, padded_lines: list[Line | None], start: int, end: int) -> _TextRegion:
        lines = list(filter(None, padded_lines[start:end]))
        lengths = Counter()
        for line in lines:
            lengths[line.box] += len(line.text)
        return cls(
            start,
            end,
            lines,
            lengths.total(),
            max(line.signs for line in lines),
            max(lengths, key=lengths.get),
        )

    def continues(self, container: Element) -> bool:
        """Return whether the region has text in ``container`` or the headline in its parent container."""
        return any(
            line.box is container
            or (line.is_headline and line.box is container.outer_box)
            for line in self.lines
        )


@dataclass(frozen=True)
class LineBlockConfig:
    """Settings for line-block text extraction.

    A block is ``window`` consecutive lines. A block starts a text region if it has at least ``surge``
    characters or contains the headline; if none qualifies, the densest block is used. A region's weight is
    its length, multiplied by ``emphasis`` for each article signal. The output spans the first through last
    regions in the container of the highest-weighted region. Other regions need at least ``min_share`` of
    that weight to be included.
    """

    window: int = 3
    surge: int = 80
    min_share: float = 0.5
    emphasis: float = 4.0

    def __post_init__(self) -> None:
        if self.window < 2:
            raise ValueError("A window needs at least two lines")

    def extract(self, page: str) -> str:
        """Extract the main text of a single page."""
        padded_lines: list[Line | None] = []
        for line in extract_text_lines(page):
            # One layout change only lowers a block's density; two produce an entirely blank window.
            padded_lines += [*[None] * (line.gap * (self.window - 1)), line]
        lengths = [
            max(len(line.text), self.surge * line.is_headline) if line else 0
            for line in padded_lines
        ]
        regions = [
            _TextRegion.of(padded_lines, start, end)
            for start, end in self._surges_and_dives(lengths)
        ]
        if not regions:
            return ""
        best_region = max(regions, key=self._weight)
        body_regions = [
            region for region in regions if region.continues(best_region.box)
        ]
        selected_indices = set(range(body_regions[0].foot, body_regions[-1].dive))
        for region in regions:
            # A headline and byline can have every signal but no body text, so skip this check for a short best region.
            is_eligible = (
                region.signs >= best_region.signs or best_region.length < self.surge
            )
            if is_eligible and self._weight(region) >= self.min_share * self._weight(
                best_region
            ):
                selected_indices.update(range(region.foot, region.dive))
        return "\n".join(
            line.text
            for idx, line in enumerate(padded_lines)
            if line and idx in selected_indices
        )

    def _surges_and_dives(self, lengths: list[int]) -> Iterator[tuple[int, int]]:
        """Yield each dense region's bounds, starting at the preceding empty block to include short opening lines."""
        block_lengths = [
            sum(lengths[start : start + self.window])
            for start in range(len(lengths) + 1)
        ]
        threshold = min(self.surge, max(block_lengths))
        region_start, reached_threshold = 0, False
        for idx, block_length in enumerate(block_lengths):
            if block_length == 0:
                if reached_threshold:
                    yield region_start, idx
                region_start, reached_threshold = idx, False
            elif block_length >= threshold:
                reached_threshold = True

    def _weight(self, region: _TextRegion) -> float:
        return region.length * self.emphasis**region.signs


def main_text(
    html: Column | str, config: LineBlockConfig = LineBlockConfig()
) -> Column:
    """Extract the article from each full HTML page, joining its text blocks in order with single line feeds.

    Character references are decoded, and whitespace within a block is collapsed to one space. Null, empty
    or boilerplate-only pages return an empty string. Malformed markup never raises. Rows are processed
    independently, without a shuffle, so duplicate rows produce duplicate results.
    """

    def extract(pages: pa.Array) -> pa.Array:
        return pa.array(
            [config.extract(page) for page in pages.to_pylist()], pa.string()
        )

    return iterator_udf(extract, "string")(sanitize_text(html))
