"""Parse a possibly malformed HTML page into text blocks and the elements that contain them."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# HTML element categories: block-level elements, void elements (no end tag), and elements whose
# content is not rendered as text.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol
    p pre search section summary table tbody td tfoot th thead tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Maps each element with an optional end tag to the open elements its start tag implicitly closes.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_ATTRIBUTE_LIST_PATTERN = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+"""
_MARKUP_PATTERN = re.compile(
    rf"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
            | (script|style|title|textarea|noscript|iframe)(?=[\s/>]){_ATTRIBUTE_LIST_PATTERN}>?
              (.*?)(?:</\1[^>]*>|\Z)
            | (/?[a-z][^\s/>]*)({_ATTRIBUTE_LIST_PATTERN})>?
            | [!?/][^>]*>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#\d{100,};?")


class Block(NamedTuple):
    text: str
    link_chars: int


@dataclass(slots=True)
class Element:
    """An element containing the blocks in the half-open index range ``[first, after)``.

    ``digest`` is a hash of the subtree's tags and text. Attributes are excluded because they often
    mark the current page in an otherwise identical menu.
    """

    tag: str
    attributes: dict[str, str]
    first: int
    after: int = 0
    digest: int = 0

    def spans(self, other: "Element") -> bool:
        return self.first <= other.first and other.after <= self.after


def tokenize_html(html: str) -> Iterator[tuple]:
    """Yield ``(text, raw tag, raw content, tag, attributes)`` per text run and following markup.

    Raw tags, such as ``script``, have content that is not parsed. End tags start with a slash.
    """
    parts = iter([*_MARKUP_PATTERN.split(html), None, None, "/html", ""])
    return zip(parts, parts, parts, parts, parts)


def parse_attributes(raw_attrs: str) -> dict[str, str]:
    matches = reversed(_ATTRIBUTE_PATTERN.findall(raw_attrs))
    return {name.lower(): _decode_char_refs("".join(value)) for name, *value in matches}


def normalize_text(text: str) -> str:
    """Decode character references and collapse whitespace to single spaces."""
    return " ".join(_decode_char_refs(text).split())


def _decode_char_refs(text: str) -> str:
    if "&" not in text:
        return text
    return unescape(_OVERLONG_CHAR_REF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", text))


class Outline:
    """A page's visible text ``blocks`` in order, and its non-empty block-level ``elements``."""

    def __init__(self, html: str):
        self.blocks: list[Block] = []
        self.elements: list[Element] = []
        self._open = [Element("", {}, 0)]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0
        self._read(html)

    def _read(self, html: str) -> None:
        skip_scope = None
        in_link = False
        after_break = False
        for text, _, _, tag, raw_attrs in tokenize_html(html):
            if text and not skip_scope:
                self._pieces.append(text)
                self._link_chars += in_link and len(text.strip())
                after_break = after_break and text.isspace()
            if not tag:
                continue
            is_end_tag = tag[0] == "/"
            tag = tag.lstrip("/").lower()
            if tag in BLOCK_TAGS:
                self._end_block()
                if not is_end_tag:
                    self._start(tag, raw_attrs)
                elif self._open_tags[tag]:
                    self._close(tag)
                if skip_scope and len(self._open) < skip_scope[1]:
                    skip_scope = None
            elif skip_scope:
                skip_scope = None if is_end_tag and tag == skip_scope[0] else skip_scope
            elif tag == "a":
                in_link = not is_end_tag and "href" in raw_attrs.lower()
            elif tag == "br":
                # A single <br> counts as whitespace; two in a row end the paragraph.
                self._pieces.append(" ")
                if after_break:
                    self._end_block()
                after_break = True
            elif (
                not is_end_tag and tag not in VOID_TAGS and not raw_attrs.endswith("/")
            ):
                if (
                    tag in NON_TEXT_TAGS
                    or raw_attrs
                    and is_hidden(parse_attributes(raw_attrs))
                ):
                    skip_scope = tag, len(self._open)
        while len(self._open) > 1:
            self._close(self._open[-1].tag)

    def _start(self, tag: str, raw_attrs: str) -> None:
        while self._open[-1].tag == "p" or self._open[-1].tag in IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self._close(self._open[-1].tag)
        if tag not in VOID_TAGS:
            attributes = parse_attributes(raw_attrs) if raw_attrs else {}
            self._open.append(Element(tag, attributes, len(self.blocks)))
            self._open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        while True:
            element = self._open.pop()
            self._open_tags[element.tag] -= 1
            element.after = len(self.blocks)
            if element.first < element.after:
                element.digest = xxh3_64_intdigest(element.tag.encode(), element.digest)
                self._absorb(element.digest.to_bytes(8))
                self.elements.append(element)
            if element.tag == tag:
                return

    def _end_block(self) -> None:
        if self._pieces:
            if text := normalize_text("".join(self._pieces)):
                self.blocks.append(Block(text, self._link_chars))
                self._absorb(text.encode())
            self._pieces, self._link_chars = [], 0

    def _absorb(self, content: bytes) -> None:
        parent = self._open[-1]
        parent.digest = xxh3_64_intdigest(content, parent.digest)


def is_hidden(attributes: dict[str, str]) -> bool:
    style = attributes.get("style", "").replace(" ", "").lower()
    return (
        "hidden" in attributes
        or "display:none" in style
        or "visibility:hidden" in style
    )
