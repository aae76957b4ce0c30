"""Extract the main content of web pages using line-block text density.

Based on Xin Chen's line-block distribution function. With markup stripped, a page is a sequence of
text lines and blank lines. The sliding-window sum of line lengths rises sharply where the article
starts and drops to zero where it ends. Pages are often served as a single line, so lines are
derived from block elements, and blank lines from the boundaries of the areas that contain them.
"""

from itertools import accumulate, takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.llm.arrays import apply_in_chunks
from tallyhouse.llm.page_lines import Area, Line, parse_page_lines

WINDOW_LINES = 3
DENSITY_THRESHOLD_CHARS = 80


def extract_text(
    pages: DataFrame,
    window: int = WINDOW_LINES,
    min_density: int = DENSITY_THRESHOLD_CHARS,
) -> DataFrame:
    """Extract the main content of each page's `html` into `text`, overwriting it if present.

    Character references are decoded, whitespace within a block is collapsed to one space, and
    blocks are joined by two line feeds. Null, empty and boilerplate-only pages yield an empty
    string. Each row is processed in full and independently, with no shuffle or deduplication.
    """

    def extract_batch(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [
                extract_main_text(html or "", window, min_density)
                for html in htmls.to_pylist()
            ]
        )

    return pages.withColumn("text", apply_in_chunks(extract_batch, "string", "html"))


def extract_main_text(
    html: str, window: int = WINDOW_LINES, min_density: int = DENSITY_THRESHOLD_CHARS
) -> str:
    """Return the text spanning the highest-scoring segment and the segments that continue it."""
    lines, areas = parse_page_lines(html)
    positions = _padded_line_positions(len(lines), areas, window)
    lengths = np.zeros(positions[-1] + window, np.int64)
    lengths[positions[:-1]] = [line.length for line in lines]
    density = np.convolve(lengths, np.ones(window, np.int64))
    edges = np.flatnonzero(np.diff(density > 0, prepend=False))
    if not len(edges):
        return ""
    rising_edges = edges[::2]
    falling_edges = edges[1::2]
    peaks = np.maximum.reduceat(density, rising_edges)
    bounds = np.searchsorted(
        positions, [rising_edges, falling_edges - window + 1]
    ).tolist()
    segments = [range(start, stop) for start, stop in zip(*bounds)]

    # An article can continue across a gap, in segments with the same structure as the best one.
    best_segment = max(segments, key=lambda segment: _content_score(lines, segment))
    area = lines[best_segment.start].area
    selected = [
        segment
        for segment, peak in zip(segments, peaks)
        if segment is best_segment
        or _is_continuation(area, lines[segment.start].area, peak >= min_density)
    ]
    start, stop = selected[0].start, selected[-1].stop
    if area.article is None:
        dense_segments = [
            segment for segment, peak in zip(segments, peaks) if peak >= min_density
        ]
        start, stop = _expand_content_bounds(
            lines, areas, dense_segments, range(start, stop), min_density
        )
    content_lines = [
        lines[i]
        for segment in segments
        if start <= segment.start < stop
        for i in segment
    ]
    if not any(line.is_title for line in content_lines):
        content_lines[:0] = [
            line for line in lines[max(start - 2, 0) : start] if line.is_title
        ][-1:]
    return "\n\n".join(line.text for line in content_lines)


def _padded_line_positions(n_lines: int, areas: list[Area], window: int) -> np.ndarray:
    """Return line positions after padding articles and multi-line areas with `window` blanks."""
    padding = np.zeros(n_lines + 1, np.int64)
    for area in areas:
        area_size = area.stop - area.first
        if (area.article is area and area_size > 0) or (
            area.article is None and area_size > 1
        ):
            padding[[area.first, area.stop]] = window
    return np.cumsum(padding + 1)


def _content_score(lines: list[Line], segment: range) -> int:
    """Score a segment by text length, boosted by a title or an enclosing main or article."""
    first_line = lines[segment.start]
    has_title = any(
        line.is_title for line in lines[max(segment.start - 2, 0) : segment.stop]
    )
    n_signals = has_title + first_line.in_main + (first_line.area.article is not None)
    return sum(lines[i].length for i in segment) * 4**n_signals


def _is_continuation(area: Area, other: Area, is_dense: bool) -> bool:
    if area.article is not None:
        return other.article is area.article
    return is_dense and other.path == area.path


def _expand_content_bounds(
    lines: list[Line],
    areas: list[Area],
    dense_segments: list[range],
    core: range,
    min_density: int,
) -> tuple[int, int]:
    """Extend `core` over adjacent dense segments that continue it, regardless of CSS class.

    A single long paragraph could be a teaser or a comment. It is included only if its segment has
    the title, or if it shares a navigation-free area with `core` and isn't part of another group.
    """
    ancestors = [
        area for area in areas if area.first <= core.start and core.stop <= area.stop
    ]
    title_index = max((i for i in range(core.stop) if lines[i].is_title), default=-1)
    container = _find_container(len(lines), ancestors, dense_segments, title_index)
    link_counts = [0, *accumulate(not line.length for line in lines)]
    nav_free_range = (
        range(a.first, a.stop)
        for a in ancestors
        if link_counts[a.first] == link_counts[a.stop]
    )
    nav_free_range = max(nav_free_range, key=len, default=core)
    group_deltas = np.zeros(len(lines) + 1, np.int64)
    for area in set(areas).difference(ancestors):
        if area.first < area.stop:
            group_deltas[area.first + 1] += 1
            group_deltas[area.stop] -= 1
    in_group = np.cumsum(group_deltas) > 0

    def continues_content(segment: range) -> bool:
        if segment.start not in container:
            return False
        outer_bound = segment.start if segment.start < core.start else segment.stop
        return (
            sum(lines[i].length >= min_density for i in segment) > 1
            or title_index in segment
            or (segment.start in nav_free_range and not in_group[outer_bound])
        )

    candidates = [
        segment
        for segment in dense_segments
        if lines[segment.start].area.article is None
    ]
    preceding = takewhile(
        continues_content, (s for s in reversed(candidates) if s.stop <= core.start)
    )
    following = takewhile(
        continues_content, (s for s in candidates if s.start >= core.stop)
    )
    return [core, *preceding][-1].start, [core, *following][-1].stop


def _find_container(
    n_lines: int, ancestors: list[Area], dense_segments: list[range], title_index: int
) -> range:
    """Find the innermost `main`, `td`, or area holding the title and multiple dense segments."""
    starts = {segment.start for segment in dense_segments}
    start_counts = [0, *accumulate(i in starts for i in range(n_lines))]
    for area in ancestors:
        has_title_and_body = (
            area.first <= title_index
            and start_counts[area.stop] - start_counts[area.first] > 1
        )
        if has_title_and_body or area.name in ("main", "td"):
            return range(area.first, area.stop)
    return range(n_lines)
