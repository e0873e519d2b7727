"""Tests for decoding crawled pages. All responses, including malformed ones, are synthetic."""

import gzip
import zlib

import pytest

from tallyhouse.llm import page_decoding
from tallyhouse.llm.page_decoding import decode_page

PAGE = "<p>“Größe” in €"


def decode_with_header(header, payload):
    return decode_page(f"HTTP/1.1 200 OK\r\n{header}".encode(), payload)


@pytest.mark.parametrize(
    ("field", "payload"),
    [
        ("", PAGE.encode()),
        ("", PAGE.encode("cp1252")),
        ('content-type: text/html; charset="ISO-8859-1"', PAGE.encode("cp1252")),
        ("Content-Type: text/html; charset=latin1", PAGE.encode("utf-8-sig")),
        ("Content-Type: text/html; charset=utf-8", PAGE.encode("utf-16")),
        ("Content-Type: text/html; charset=unheard-of", PAGE.encode()),
        ("Content-Type: text/html; charset=base64", PAGE.encode()),
        ("Content-Encoding: x-gzip", gzip.compress(PAGE.encode(), mtime=0)),
        ("Content-Encoding: gzip", PAGE.encode()),
        ("Content-Encoding: deflate", zlib.compress(PAGE.encode())),
        (
            "Content-Encoding: deflate",
            zlib.compress(PAGE.encode(), wbits=-zlib.MAX_WBITS),
        ),
    ],
)
def test_decodes_various_charsets_and_content_encodings(field, payload):
    assert decode_with_header(field, payload) == PAGE


def test_meta_charset_is_used_only_when_header_has_no_charset():
    page = "<meta charset=Shift_JIS><p>日本語"
    assert (
        decode_with_header("Content-Type: text/html", page.encode("shift_jis")) == page
    )
    assert (
        decode_with_header("Content-Type: text/html; charset=utf-8", page.encode())
        == page
    )


def test_invalid_bytes_are_replaced():
    assert (
        decode_with_header("Content-Type: text/html; charset=utf-8", b"a\xffb")
        == "a\ufffdb"
    )


def test_unicode_escape_charset_is_ignored():
    assert (
        decode_with_header(
            "Content-Type: text/html; charset=unicode_escape", rb"\ud800"
        )
        == r"\ud800"
    )


def test_returns_none_for_undecodable_or_oversized_bodies(monkeypatch):
    assert decode_with_header("Content-Encoding: br", b"\x0b\x01\x80") is None
    monkeypatch.setattr(page_decoding, "MAX_PAGE_BYTES", 100)
    assert (
        decode_with_header("Content-Encoding: gzip", gzip.compress(b"a" * 100))
        == "a" * 100
    )
    assert (
        decode_with_header("Content-Encoding: gzip", gzip.compress(b"a" * 101)) is None
    )
