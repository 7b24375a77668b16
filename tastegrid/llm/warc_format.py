"""Encode and parse WARC (ISO 28500) records."""

import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO
from urllib.parse import quote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_BLANK_LINE = b"\r\n\r\n"
_URL_CHARACTERS = "%/:=&?~#+!$,;'@()*[]"
_READ_BYTES = 1 << 14


def _encode_header(start_line: str, fields: Mapping[str, object]) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE


def _parse_message(message: bytes) -> tuple[str, dict[str, str], bytes]:
    """Split a WARC or HTTP message into start line, header fields (names lowercased) and body."""
    header, _, body = message.partition(_BLANK_LINE)
    start_line, *lines = header.decode(errors="replace").split("\r\n")
    fields = (line.partition(":") for line in lines)
    return (
        start_line,
        {name.lower(): value.strip(" \t") for name, _, value in fields},
        body,
    )


def _record_id(capture: dict, digest: str) -> str:
    name = f"{capture['url']} {capture['date']} {capture['id']} {digest}"
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and text.removeprefix("-").isdecimal() else None


def encode_capture(capture: dict, level: int) -> bytes:
    """Encode a capture as a WARC record in its own gzip member, so readers can seek to it.

    A capture has ``id``, ``url``, ``date``, ``payload`` and the payload's ``digest``. If its
    ``original`` (id, URL and date) is set, the record is a revisit of it and omits the payload.
    """
    original = capture["original"]
    digest = capture["digest"]
    payload = capture["payload"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(capture, digest),
        "WARC-Date": capture["date"],
        "WARC-Target-URI": quote(capture["url"], _URL_CHARACTERS),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Page-ID": capture["id"],
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, digest),
            "WARC-Refers-To-Target-URI": quote(original["url"], _URL_CHARACTERS),
            "WARC-Refers-To-Date": original["date"],
            "WARC-Refers-To-Page-ID": original["id"],
        }
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _encode_header("HTTP/1.1 200 OK", http_fields) + (
        b"" if original else payload
    )
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return gzip.compress(
        _encode_header("WARC/1.1", fields) + block + _BLANK_LINE, level, mtime=0
    )


@dataclass(frozen=True)
class WarcRecord:
    """A record's header ``fields`` and content ``block``, and its gzip member's byte range."""

    fields: dict[str, str]
    block: bytes
    offset: int
    length: int

    def capture(self) -> dict | None:
        """Return the page capture of a response or revisit record, or None for other types."""
        record_type = self.fields.get("warc-type")
        if record_type not in ("response", "revisit"):
            return None
        _, http_fields, payload = _parse_message(self.block)
        if record_type == "response":
            digest = hashlib.sha256(payload).hexdigest()
            payload_bytes = len(payload)
        else:
            algorithm, _, header_digest = self.fields.get(
                "warc-payload-digest", ""
            ).partition(":")
            digest = header_digest if algorithm == "sha256" else None
            payload = None
            payload_bytes = _parse_int(http_fields.get("content-length"))
        return {
            "page_id": _parse_int(self.fields.get("warc-page-id")),
            "url": self.fields.get("warc-target-uri"),
            "captured_at": self.fields.get("warc-date"),
            "record_type": record_type,
            "record_id": self.fields.get("warc-record-id"),
            "refers_to": _parse_int(self.fields.get("warc-refers-to-page-id")),
            "payload_digest": digest,
            "payload_bytes": payload_bytes,
            "payload": payload,
            "offset": self.offset,
            "length": self.length,
        }


def read_records(stream: BinaryIO, file_name: str) -> Iterator[WarcRecord]:
    """Stream records from a file with one gzip member per record, buffering one at a time.

    Raises:
        ValueError: if the file is truncated, corrupt or not one record per gzip member. The
            message includes ``file_name``.
    """
    offset, pending = 0, b""
    while pending := pending or stream.read(_READ_BYTES):
        decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
        chunks = []
        length = 0
        while not decompressor.eof:
            if not (pending := pending or stream.read(_READ_BYTES)):
                raise ValueError(
                    f"the record at byte {offset} of {file_name} is cut short"
                )
            try:
                chunks.append(decompressor.decompress(pending))
            except zlib.error as error:
                raise ValueError(
                    f"the record at byte {offset} of {file_name} is damaged"
                ) from error
            length += len(pending) - len(decompressor.unused_data)
            pending = decompressor.unused_data

        version, fields, body = _parse_message(b"".join(chunks))
        content_length = _parse_int(fields.get("content-length"))
        if (
            not version.startswith("WARC/")
            or content_length is None
            or body[content_length:] != _BLANK_LINE
        ):
            raise ValueError(
                f"the gzip member at byte {offset} of {file_name} is not one WARC record"
            )
        yield WarcRecord(fields, body[:content_length], offset, length)
        offset += length
