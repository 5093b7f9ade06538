"""Serialise and parse WARC 1.1 records in Zstandard-compressed files with an embedded dictionary."""

from __future__ import annotations

import base64
import hashlib
import io
import struct
import uuid
from collections.abc import Iterator, Mapping
from typing import Any, BinaryIO
from urllib.parse import quote

import zstandard

# Magic numbers for the skippable dictionary frame and for a standard Zstandard frame.
DICTIONARY_MAGIC = 0x184D2A5D
_FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
_FRAME_HEADER = struct.Struct("<II")

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DEFAULT_URL = "about:blank"
_URL_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="


def sha1_base32(content: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest conventionally used in WARC files."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _encode_target_uri(url: str | None) -> str:
    return quote(url, safe=_URL_SAFE_CHARS) if url else DEFAULT_URL


def _serialise_record(headers: Mapping[str, object], block: bytes) -> bytes:
    headers = {**headers, "Content-Length": len(block)}
    header_text = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return b"".join(
        [b"WARC/1.1\r\n", header_text.encode(), b"\r\n", block, b"\r\n\r\n"]
    )


def build_warcinfo_record(file_name: str, date: str) -> bytes:
    """Build the ``warcinfo`` record, the first record in each file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(file_name, date),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _serialise_record(
        headers, b"software: purser\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: Mapping | None,
    date: str,
) -> bytes:
    """Build a response record, or a revisit without payload if ``original`` gives the duplicated page's ID and URL."""
    digest = sha1_base32(payload)
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page_id, url, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if not original:
        return _serialise_record(headers, block + payload)
    revisit_headers = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(
            original["page_id"], original["url"], digest, date
        ),
        "WARC-Refers-To-Target-URI": _encode_target_uri(original["url"]),
        "WARC-Refers-To-Date": date,
        "WARC-Truncated": "length",
        "Refers-To-Page-ID": original["page_id"],
    }
    return _serialise_record(headers | revisit_headers, block)


def build_dictionary_frame(dictionary: bytes) -> bytes:
    """Build the skippable frame that stores the compression dictionary at the start of a file."""
    return _FRAME_HEADER.pack(DICTIONARY_MAGIC, len(dictionary)) + dictionary


def _open_decompressed_stream(file: BinaryIO) -> BinaryIO:
    """Open a file's records as one decompressed stream. The dictionary may be uncompressed, compressed or absent."""
    magic, size = _FRAME_HEADER.unpack(file.read(_FRAME_HEADER.size))
    dictionary = None
    if magic == DICTIONARY_MAGIC:
        content = file.read(size)
        if content.startswith(_FRAME_MAGIC):
            content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
        dictionary = zstandard.ZstdCompressionDict(content)
    else:
        file.seek(0)
    return io.BufferedReader(
        zstandard.ZstdDecompressor(dictionary).stream_reader(
            file, read_across_frames=True
        )
    )


def _read_headers(stream: BinaryIO) -> dict[str, str]:
    """Parse headers up to the next blank line into a dict keyed by lowercase name."""
    lines = (
        line.decode(errors="replace").partition(":")
        for line in iter(lambda: stream.readline().strip(), b"")
    )
    return {name.lower(): value.strip() for name, _, value in lines}


def _parse_optional_int(text: str | None) -> int | None:
    return None if text is None else int(text)


def read_pages(file: BinaryIO) -> Iterator[dict[str, Any]]:
    """Yield a file's response and revisit records. A truncated or corrupt record raises an error."""
    stream = _open_decompressed_stream(file)
    while version := stream.readline():
        headers = _read_headers(stream)
        block = io.BytesIO(stream.read(int(headers.get("content-length", 0))))
        if not version.startswith(b"WARC/") or stream.read(4) != b"\r\n\r\n":
            raise ValueError(f"incomplete WARC record {headers.get('warc-record-id')}")
        if headers["warc-type"] not in ("response", "revisit"):
            continue
        http_headers = (
            _read_headers(block)
            if headers.get("content-type", "").startswith("application/http")
            else {}
        )
        payload = block.read() if headers["warc-type"] == "response" else None
        header_digest = headers.get("warc-payload-digest", "").removeprefix("sha1:")
        yield {
            "page_id": _parse_optional_int(headers.get("page-id")),
            "url": headers.get("warc-target-uri"),
            "record_id": headers["warc-record-id"],
            "record_type": headers["warc-type"],
            "payload": payload,
            "payload_bytes": (
                _parse_optional_int(http_headers.get("content-length"))
                if payload is None
                else len(payload)
            ),
            "payload_digest": (
                header_digest if payload is None else sha1_base32(payload)
            ),
            "refers_to": _parse_optional_int(headers.get("refers-to-page-id")),
            "refers_to_record": headers.get("warc-refers-to"),
        }
