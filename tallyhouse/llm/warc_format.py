"""Encode and decode WARC 1.1 (ISO 28500) HTTP response and revisit records."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# The standard allows extension fields; this one stores the source row's id.
PAGE_ID_HEADER = "WARC-Page-ID"
PLACEHOLDER_URL = "about:blank"
INVALID_URL_CHARS = re.compile(r"[\x00-\x20\x7f]")


def encode_base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def encode_record(page: dict) -> bytes:
    """Encode a page as one gzip member: a revisit without payload if it has an ``original``, otherwise a response."""
    original = page["original"]
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['size']}\r\n\r\n"
    block = http_header.encode() + (b"" if original else page["payload"])
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": page["date"],
        "WARC-Target-URI": _encode_target_uri(page["url"]),
        PAGE_ID_HEADER: page["page_id"],
        "WARC-Payload-Digest": f"sha1:{encode_base32(page['digest'])}",
        "WARC-Block-Digest": f"sha1:{_sha1_base32(block)}",
    }
    if original:
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"] = original["record_id"]
        fields["WARC-Refers-To-Target-URI"] = _encode_target_uri(original["url"])
        fields["WARC-Refers-To-Date"] = original["date"]
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    warc_header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return zlib.compress(
        f"WARC/1.1\r\n{warc_header}\r\n".encode() + block + b"\r\n\r\n",
        level=1,
        wbits=31,
    )


def decode_records(stream: BinaryIO) -> Iterator[dict]:
    """Yield response and revisit records from an uncompressed stream, skipping other record types.

    A response's digest and size are computed from its payload; a revisit's digest is read from its header. Raises
    ``ValueError`` if a record is truncated or its payload does not match the declared SHA-1.
    """
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"Expected a WARC record, found {line[:40]!r}")
        fields = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode(errors="replace").partition(":")
            fields[name.lower()] = value.strip(" \t")
        content_length = int(fields.get("content-length", -1))
        block = stream.read(max(content_length, 0))
        if len(block) != content_length:
            raise ValueError(f"Record {fields.get('warc-record-id')} is cut short")
        if fields.get("warc-type") in ("response", "revisit"):
            yield _parse_capture(fields, block)


def _parse_capture(fields: dict[str, str], block: bytes) -> dict:
    algorithm, _, digest = fields.get("warc-payload-digest", "").partition(":")
    payload = None
    if fields["warc-type"] == "response":
        payload = (
            block.partition(b"\r\n\r\n")[2]
            if "application/http" in fields.get("content-type", "")
            else block
        )
        declared_digest = digest
        digest = _sha1_base32(payload)
        if algorithm == "sha1" and declared_digest != digest:
            raise ValueError(
                f"The payload of record {fields.get('warc-record-id')} does not have its stated digest"
            )
    url = fields.get("warc-target-uri")
    page_id = fields.get(PAGE_ID_HEADER.lower())
    return {
        "page_id": int(page_id) if page_id else None,
        "url": None if url == PLACEHOLDER_URL else url,
        "date": fields.get("warc-date"),
        "record_id": fields.get("warc-record-id"),
        "record_type": fields["warc-type"],
        "payload_digest": digest or None,
        "payload_bytes": None if payload is None else len(payload),
        "payload": payload,
    }


def _sha1_base32(data: bytes) -> str:
    return encode_base32(hashlib.sha1(data).digest())


def _encode_target_uri(url: str | None) -> str:
    return (
        INVALID_URL_CHARS.sub(lambda match: f"%{ord(match[0]):02X}", url)
        if url
        else PLACEHOLDER_URL
    )
