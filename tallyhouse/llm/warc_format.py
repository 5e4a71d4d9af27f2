"""Encode and parse WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 1 << 14
_INFLATE_BYTES = 1 << 16
_MAX_HEAD_BYTES = 1 << 24


class WarcError(ValueError):
    """Raised when an archive is truncated, has invalid framing or fails digest verification."""


@dataclass(frozen=True)
class WarcRecord:
    """A parsed WARC record. ``offset`` is the byte offset of its gzip member. Header names are lowercase."""

    offset: int
    headers: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The HTTP message body, or the entire block for non-HTTP records."""
        is_http = (
            self.headers.get("content-type", "").lower().startswith("application/http")
        )
        return self.block.partition(_BLANK_LINE)[2] if is_http else self.block


def encode_record(headers: Mapping[str, str | None], block: bytes, level: int) -> bytes:
    """Serialize and compress a record, adding its length and block digest. Headers set to ``None`` are omitted."""
    framing = {
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(
            f"{name}: {value}"
            for name, value in {**headers, **framing}.items()
            if value is not None
        ),
    ]
    return zlib.compress(
        "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE,
        level,
        _GZIP_WBITS,
    )


def read_records(stream: BinaryIO) -> Iterator[WarcRecord]:
    """Read and verify an archive's records sequentially, keeping one in memory at a time."""
    offset, pending = 0, b""
    while pending := pending or stream.read(_READ_BYTES):
        reader = _GzipMemberReader(stream, pending)
        try:
            headers = _parse_headers(reader.read_head())
            record = WarcRecord(
                offset, headers, reader.read(int(headers["content-length"]))
            )
            if (
                reader.read(len(_BLANK_LINE)) != _BLANK_LINE
                or not reader.is_exhausted()
            ):
                raise WarcError("the record does not end where Content-Length says")
            _verify_digests(record)
        except (ValueError, zlib.error) as error:
            raise WarcError(f"record at byte {offset}: {error}") from error
        yield record
        pending = reader.inflater.unused_data
        offset += reader.bytes_read - len(pending)


class _GzipMemberReader:
    """Decompresses a single gzip member on demand, in small chunks."""

    def __init__(self, stream: BinaryIO, compressed: bytes) -> None:
        self.inflater = zlib.decompressobj(_GZIP_WBITS)
        self.bytes_read = len(compressed)
        self._stream = stream
        self._compressed = compressed
        self._plain = bytearray()

    def read_head(self) -> bytes:
        while (end := self._plain.find(_BLANK_LINE)) < 0:
            if len(self._plain) > _MAX_HEAD_BYTES or not self._inflate():
                raise WarcError("the headers do not end")
        return self.read(end + len(_BLANK_LINE))[:end]

    def read(self, size: int) -> bytes:
        while len(self._plain) < size:
            if not self._inflate():
                raise WarcError("the record is shorter than Content-Length says")
        data, self._plain = bytes(self._plain[:size]), self._plain[size:]
        return data

    def is_exhausted(self) -> bool:
        while not self._plain:
            if not self._inflate():
                return True
        return False

    def _inflate(self) -> bool:
        if self.inflater.eof:
            return False
        if not self._compressed:
            self._compressed = self._stream.read(_READ_BYTES)
            self.bytes_read += len(self._compressed)
            if not self._compressed:
                raise WarcError("the archive is cut off")
        self._plain += self.inflater.decompress(self._compressed, _INFLATE_BYTES)
        self._compressed = self.inflater.unconsumed_tail
        return True


def _parse_headers(header_bytes: bytes) -> dict[str, str]:
    version, *lines = re.sub(
        r"\r\n[ \t]+", " ", header_bytes.decode(errors="replace")
    ).split("\r\n")
    if not version.startswith("WARC/"):
        raise WarcError("not a WARC record")
    headers = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    if not headers.get("content-length", "").isdecimal():
        raise WarcError("no valid Content-Length")
    return headers


def _verify_digests(record: WarcRecord) -> None:
    """Verify the record's block and payload digests, if present.

    The payload digest is skipped for revisit, truncated and segmented records, which do not contain the full payload.
    """
    headers = record.headers
    is_partial = (
        headers.get("warc-type") == "revisit"
        or "warc-truncated" in headers
        or "warc-segment-number" in headers
    )
    to_verify = {"warc-block-digest": record.block} | (
        {} if is_partial else {"warc-payload-digest": record.payload}
    )
    for name, data in to_verify.items():
        if name in headers:
            algorithm, _, expected = headers[name].lower().partition(":")
            digest = hashlib.new(algorithm.replace("-", ""), data).digest()
            if expected != digest.hex() and expected.rstrip("=") != base64.b32encode(
                digest
            ).decode().lower().rstrip("="):
                raise WarcError(f"{name} does not match")
