"""Strip HTML markup from a page, producing one line per text block."""

import re
from collections import Counter
from dataclasses import dataclass, field
from itertools import accumulate

from tallyhouse.llm.markup import Tag, tokenize_html

# HTML elements by role: landmarks outside the main content, controls and media whose text is
# ignored, block containers, other block-level elements, and void elements (no end tag).
_LANDMARKS = {"nav", "header", "footer", "aside", "menu", "dialog"}
_CONTROLS = {"button", "select", "label", "svg", "canvas", "object", "audio", "video"}
_AREAS = {"div", "section", "article", "main", "form", "td", "center", *_LANDMARKS}
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_BLOCKS = (
    _AREAS
    | _HEADINGS
    | {"p", "pre", "blockquote", "hr", "address", "figure", "figcaption"}
)
_BLOCKS |= {
    "ul",
    "ol",
    "li",
    "dl",
    "dt",
    "dd",
    "table",
    "caption",
    "tr",
    "th",
    "details",
    "summary",
}
_VOID = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "source",
    "wbr",
}

# Keywords in class, id and role attributes that commonly indicate boilerplate.
_BOILERPLATE_WORDS = set(
    """nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar
    header masthead topbar banner footer contentinfo copyright sidebar aside complementary widget
    notice cookie cookies consent gdpr alert popup modal dialog newsletter subscribe signup login
    ad ads advert adverts advertisement advertising sponsor sponsored promo
    comment comments replies respond share sharing social related recommended search""".split()
)
# Qualifiers that suppress a boilerplate match because the name describes the content, as in
# "has-sidebar" or "tag-advertising".
_QUALIFIERS = {"has", "with", "without", "no", "tag", "category"}
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False)
class Area:
    """An HTML element spanning lines `first` (inclusive) to `stop` (exclusive).

    `path` is a hash of the container tag names and classes from the root to this element, and
    `article` is the outermost enclosing article.
    """

    name: str
    first: int
    stop: int = 0
    path: int = 0
    article: "Area | None" = None
    is_furniture: bool = False
    is_closed: bool = False


@dataclass
class Line:
    """A text block. `length` measures its non-link text, and is 0 if the link density is high."""

    text: str
    length: int
    area: Area
    is_title: bool
    in_main: bool


@dataclass
class _PageParser:
    lines: list[Line] = field(default_factory=list)
    areas: list[Area] = field(default_factory=list)
    open_elements: list[Area] = field(default_factory=lambda: [Area("", 0)])
    open_names: Counter = field(default_factory=Counter)
    parts: list[tuple[str, bool]] = field(default_factory=list)
    hiding: int = 0

    def start(self, tag: Tag) -> None:
        if (
            tag.name in ("td", "tr")
            and self.open_names["td"] >= self.open_names["table"]
        ):
            self.end("td")
        if tag.name in _BLOCKS:
            self.end("p")
            self.end_line()
        elif tag.name == "a":
            self.end("a")
        if tag.name in _VOID or tag.name in _CONTROLS and tag.rest.endswith("/"):
            return
        parent = self.open_elements[-1]
        attributes = tag.attributes if tag.rest else {}
        element = Area(
            tag.name, len(self.lines), path=parent.path, article=parent.article
        )
        element.is_furniture = _is_boilerplate(tag.name, attributes)
        if tag.name in _AREAS:
            # Table cells have similar markup regardless of content, so distinguish them by position.
            discriminator = (
                element.first if tag.name == "td" else attributes.get("class")
            )
            element.path = hash((parent.path, tag.name, discriminator))
        if tag.name == "article":
            element.article = parent.article or element
        self.open_elements.append(element)
        self.open_names[tag.name] += 1
        self.hiding += element.is_furniture and tag.name not in _BLOCKS

    def end(self, tag_name: str) -> None:
        """Close the innermost `tag_name` element and any unclosed descendants."""
        target_depth = self.open_names[tag_name] - 1
        while 0 <= target_depth < self.open_names[tag_name]:
            self.open_elements[-1].is_closed = self.open_elements[-1].name == tag_name
            self.pop()

    def pop(self) -> None:
        element = self.open_elements[-1]
        if element.name in _BLOCKS:
            self.end_line()
            element.stop = len(self.lines)
            if element.name in _AREAS or element.is_furniture:
                self.areas.append(element)
        self.hiding -= element.is_furniture and element.name not in _BLOCKS
        self.open_names[self.open_elements.pop().name] -= 1

    def add(self, text: str) -> None:
        if not self.hiding:
            self.parts.append((text, self.open_names["a"] > 0))

    def end_line(self) -> None:
        parts, self.parts = self.parts, []
        if text := " ".join("".join(part for part, _ in parts).split()):
            length = len(text)
            is_title = self.open_names["h1"] > 0
            if not is_title and (
                link_chars := sum(len(part) for part, is_link in parts if is_link)
            ):
                non_link_chars = sum(
                    sum(map(str.isalnum, part))
                    for part, is_link in parts
                    if not is_link
                )
                length = non_link_chars if 3 * non_link_chars >= link_chars else 0
            in_main = self.open_names["main"] > 0
            self.lines.append(
                Line(text, length, self.open_elements[-1], is_title, in_main)
            )


def parse_page_lines(html: str) -> tuple[list[Line], list[Area]]:
    """Parse a page into lines and areas, dropping lines that the markup identifies as boilerplate."""
    parser = _PageParser()
    for token in tokenize_html(html):
        if isinstance(token, str):
            parser.add(token)
        elif token.name == "br":
            parser.add(" ")
        elif token.is_end:
            parser.end(token.name)
        else:
            parser.start(token)
    while len(parser.open_elements) > 1:
        parser.pop()
    parser.end_line()
    return _remove_boilerplate(parser.lines, parser.areas)


def _is_boilerplate(tag_name: str, attributes: dict[str, str]) -> bool:
    if tag_name in _LANDMARKS or tag_name in _CONTROLS or tag_name == "form":
        return True
    if not attributes or tag_name in ("html", "body", "main", "code", *_HEADINGS):
        return False
    if "hidden" in attributes or _INVISIBLE.search(attributes.get("style", "")):
        return True
    labels = " ".join(
        attributes.get(attr, "") for attr in ("class", "id", "role")
    ).split()
    word_sets = (
        {word.lower() for word in _NAME_WORD.findall(label)} for label in labels
    )
    return tag_name in _BLOCKS and any(
        w & _BOILERPLATE_WORDS and not w & _QUALIFIERS for w in word_sets
    )


def _remove_boilerplate(
    lines: list[Line], areas: list[Area]
) -> tuple[list[Line], list[Area]]:
    """Drop lines in boilerplate areas and reindex the areas.

    Page wrappers, which contain the main element or both the title and most of the text, are kept.
    """
    cum_lengths = [0, *accumulate(line.length for line in lines)]
    cum_titles = [0, *accumulate(line.is_title for line in lines)]
    main_areas = [
        area for area in areas if area.name == "main" and area.first < area.stop
    ][:1]
    depth_deltas = [0] * (len(lines) + 1)
    is_article_title = [False] * len(lines)
    for area in (area for area in areas if area.is_furniture):
        has_title = cum_titles[area.stop] > cum_titles[area.first]
        has_main = any(
            area.first <= main.first and main.stop <= area.stop for main in main_areas
        )
        has_most_text = (
            2 * (cum_lengths[area.stop] - cum_lengths[area.first]) > cum_lengths[-1]
        )
        can_be_wrapper = area.name not in _LANDMARKS or not area.is_closed
        if not (can_be_wrapper and (has_main or has_title and has_most_text)):
            depth_deltas[area.first] += 1
            depth_deltas[area.stop] -= 1
    for i, line in enumerate(lines):
        # An article's header is boilerplate, but its title is kept.
        article = line.area.article
        is_article_title[i] = (
            line.is_title and article is not None and not article.is_furniture
        )
    keep_mask = [
        depth <= is_title
        for depth, is_title in zip(accumulate(depth_deltas), is_article_title)
    ]
    new_indices = [0, *accumulate(keep_mask)]
    for area in areas:
        area.first, area.stop = new_indices[area.first], new_indices[area.stop]
    return [line for line, is_kept in zip(lines, keep_mask) if is_kept], areas
