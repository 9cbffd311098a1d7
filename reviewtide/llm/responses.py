"""Decode and parse the payload of an archived HTTP response."""

import codecs
import re
import zlib
from dataclasses import dataclass, field

from reviewtide.llm.markup import (
    BLOCK_TAGS,
    parse_attributes,
    normalize_text,
    tokenize_html,
)
from reviewtide.llm.warc import GZIP_MAGIC

HTML_TYPES = ("text/html", "application/xhtml+xml")
# Maps each linking tag to the attribute that holds its URL.
LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "base": "href",
    "link": "href",
    "img": "src",
}
BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}
# Browsers scan this many leading bytes for a charset declaration.
CHARSET_SCAN_BYTES = 1024

_LINE_BREAK_TAGS = frozenset(
    slash + tag for tag in (*BLOCK_TAGS, "br") for slash in ("", "/")
)
_CHARSET_PATTERN = re.compile(
    r"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE | re.ASCII
)
_CHUNK_HEADER_PATTERN = re.compile(rb"\s*([0-9a-fA-F]{1,15})[^\n]*\n")


class UnreadablePayloadError(ValueError):
    """Raised when a payload cannot be decoded; the message is the reason code."""


@dataclass
class PayloadContent:
    """A payload's visible text, one line per block, and the metadata from its markup."""

    text: str = ""
    title: str | None = None
    language: str | None = None
    metas: list[dict[str, str]] = field(default_factory=list)
    links: list[dict[str, str]] = field(default_factory=list)


def parse_payload(
    headers: dict[str, str], body: bytes, max_bytes: int
) -> PayloadContent | None:
    """Parse an HTML or plain-text payload using its headers; return None for other media types."""
    content_type = headers.get("content-type", "")
    media_type = content_type.partition(";")[0].strip().lower()
    if media_type not in (*HTML_TYPES, "text/plain", ""):
        return None
    if "chunked" in headers.get("transfer-encoding", "").lower():
        body = _decode_chunked(body)
    encoding = headers.get("content-encoding", "").lower()
    text = _decode_text(_decompress(body, encoding, max_bytes), content_type)
    if media_type == "text/plain":
        return PayloadContent(text)
    return _parse_html(text) if media_type or text.lstrip().startswith("<") else None


def _decode_chunked(body: bytes) -> bytes:
    chunks, offset = [], 0
    while (header := _CHUNK_HEADER_PATTERN.match(body, offset)) and (
        size := int(header[1], 16)
    ):
        offset = header.end() + size
        chunks.append(body[header.end() : offset])
    # Some crawlers de-chunk the body but keep the Transfer-Encoding header.
    return b"".join(chunks) if chunks or header else body


def _decompress(body: bytes, encoding: str, max_bytes: int) -> bytes:
    if (
        encoding in ("", "identity")
        or encoding.endswith("gzip")
        and body[:2] != GZIP_MAGIC
    ):
        return body
    if encoding not in ("gzip", "x-gzip", "deflate"):
        raise UnreadablePayloadError("unknown_encoding")
    for window_bits in (zlib.MAX_WBITS | 32, -zlib.MAX_WBITS):
        try:
            data = zlib.decompressobj(window_bits).decompress(body, max_bytes + 1)
        except zlib.error:
            continue
        if len(data) > max_bytes:
            raise UnreadablePayloadError("unpacks_too_large")
        return data
    raise UnreadablePayloadError("broken_encoding")


def _decode_text(body: bytes, content_type: str) -> str:
    bom_charsets = (
        name for bom, name in BYTE_ORDER_MARKS.items() if body.startswith(bom)
    )
    charset_match = _CHARSET_PATTERN.search(content_type) or _CHARSET_PATTERN.search(
        body[:CHARSET_SCAN_BYTES].decode("latin-1")
    )
    try:
        charset = (
            next(bom_charsets, None)
            or codecs.lookup(charset_match[1] if charset_match else "utf-8").name
        )
        return body.decode(
            "cp1252" if charset in ("iso8859-1", "ascii") else charset, "replace"
        )
    except (LookupError, UnicodeError):
        return body.decode(errors="replace")


def _parse_html(html: str) -> PayloadContent:
    content = PayloadContent()
    lines = []
    fragments = []
    for text, raw_tag, raw_text, tag, attribute_text in tokenize_html(html):
        if text:
            fragments.append(text)
        if not tag:
            if content.title is None and raw_tag and raw_tag.lower() == "title":
                content.title = normalize_text(raw_text)
            continue
        tag = tag.lower()
        if fragments and tag in _LINE_BREAK_TAGS:
            lines.append(normalize_text("".join(fragments)))
            fragments = []
        if not attribute_text:
            continue
        if tag in LINK_ATTRIBUTES:
            if url := parse_attributes(attribute_text).get(LINK_ATTRIBUTES[tag]):
                content.links.append(
                    {"path": f"{tag.upper()}@/{LINK_ATTRIBUTES[tag]}", "url": url}
                )
        elif tag == "meta":
            content.metas.append(parse_attributes(attribute_text))
        elif tag == "html":
            content.language = parse_attributes(attribute_text).get("lang")
    content.text = "\n".join(filter(None, lines))
    return content
