"""Decompress and decode HTTP response bodies into HTML, following browser behaviour."""

from __future__ import annotations

import codecs
import re
import zlib

# A body that decompresses to more than this is treated as a decompression bomb.
MAX_PAGE_BYTES = 256 << 20

_COMPRESSION = re.compile(rb"\ncontent-encoding:[ \t]*+(?:x-)?(\w++)", re.IGNORECASE)
_CHARSET = rb"""charset\s*+=[\s"']*+([\w.:-]++)"""
_HEADER_CHARSET = re.compile(rb"\ncontent-type:[^\n]*?" + _CHARSET, re.IGNORECASE)
_META_CHARSET = re.compile(rb"<meta[^<>]*?" + _CHARSET, re.IGNORECASE)
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_BE: "utf-16",
    codecs.BOM_UTF16_LE: "utf-16",
}
# Browsers decode these charsets as their supersets, and pages rely on that.
_SUPERSETS = {
    "ascii": "cp1252",
    "euc_kr": "cp949",
    "gb2312": "gb18030",
    "iso8859-1": "cp1252",
    "shift_jis": "cp932",
}
# Browsers don't support these, and they can produce lone surrogates, invalid in string columns.
_UNSAFE_CODECS = {"punycode", "raw-unicode-escape", "unicode-escape", "utf-7"}


def decode_page(http_head: bytes, payload: bytes) -> str | None:
    """Return the HTML of a response, or None if it is too large or cannot be decompressed.

    The charset comes from the byte order mark, the HTTP headers or a `meta` element, in that
    order. If none is recognized, try UTF-8 and fall back to Windows-1252. Bytes that are invalid
    in the chosen charset become replacement characters.
    """
    body = _decompress_payload(http_head, payload)
    if body is None:
        return None
    bom_charsets = [
        charset for bom, charset in _BYTE_ORDER_MARKS.items() if body.startswith(bom)
    ]
    charset_matches = (_HEADER_CHARSET.search(http_head), _META_CHARSET.search(body))
    for charset in bom_charsets + [
        match[1].decode() for match in charset_matches if match
    ]:
        try:
            codec = codecs.lookup(charset).name
            if codec not in _UNSAFE_CODECS:
                return body.decode(_SUPERSETS.get(codec, codec), "replace")
        except (LookupError, UnicodeError):
            continue
    try:
        return body.decode()
    except UnicodeDecodeError:
        return body.decode("cp1252", "replace")


def _decompress_payload(http_head: bytes, payload: bytes) -> bytes | None:
    match = _COMPRESSION.search(http_head)
    content_encoding = match and match[1].lower()
    if content_encoding in (b"br", b"compress", b"zstd"):
        return None
    # The first wbits value auto-detects a gzip or zlib header. Some servers send raw deflate data.
    wbits_options = {
        b"gzip": [32 + zlib.MAX_WBITS],
        b"deflate": [32 + zlib.MAX_WBITS, -zlib.MAX_WBITS],
    }
    for wbits in wbits_options.get(content_encoding, []):
        try:
            body = zlib.decompressobj(wbits).decompress(payload, MAX_PAGE_BYTES + 1)
        except zlib.error:
            continue
        return body if len(body) <= MAX_PAGE_BYTES else None
    # Some crawlers decompress the body without updating the Content-Encoding header.
    return payload
