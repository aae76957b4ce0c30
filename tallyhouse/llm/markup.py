"""Tokenize HTML into tags and visible text, tolerating malformed markup."""

import re
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

# Elements whose content is neither parsed as markup nor rendered as page text.
_SKIPPED_TAGS = "script|style|title|textarea|noscript|template|iframe"
_MARKUP = re.compile(
    rf"""<!--.*?(?:-->|\Z)
    | <({_SKIPPED_TAGS})(?=[\s/>]).*?(?:</\1\s*>|\Z)
    | <[!?][^>]*>?
    | <(/?)([a-z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
# Python refuses to parse very long integers, and numbers this long aren't valid code points.
_OVERLONG_REFERENCE = re.compile(r"&#\d{64,};?")


class Tag(NamedTuple):
    name: str
    is_end: bool
    rest: str

    @property
    def attributes(self) -> dict[str, str]:
        pairs = reversed(_ATTRIBUTE.findall(self.rest))
        return {
            name.lower(): _decode_entities("".join(value)) for name, *value in pairs
        }


def tokenize_html(html: str) -> Iterator[Tag | str]:
    """Yield tags and entity-decoded text in order, skipping comments, scripts and styles."""
    offset = 0
    for match in _MARKUP.finditer(html):
        if match.start() > offset:
            yield _decode_entities(html[offset : match.start()])
        if match[3]:
            yield Tag(match[3].lower(), bool(match[2]), match[4])
        offset = match.end()
    if offset < len(html):
        yield _decode_entities(html[offset:])


def _decode_entities(text: str) -> str:
    return unescape(_OVERLONG_REFERENCE.sub("�", text)) if "&" in text else text
