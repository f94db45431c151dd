"""Streams pre-serialized blocks into a site's output files without buffering a whole file in memory."""

from __future__ import annotations

import hashlib
import struct
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

from weekboard import storage
from weekboard.functions.records import JSON_DOCUMENT_SUFFIX, ESCAPED_LESS_THAN

# Gzip header with no file name or mtime (RFC 1952), and an empty final deflate block (RFC 1951).
_GZIP_HEADER = b"\x1f\x8b\x08\x00\x00\x00\x00\x00\x00\xff"
_LAST_DEFLATE_BLOCK = b"\x03\x00"


@dataclass(frozen=True)
class FileKind:
    """An output format for a published schedule."""

    suffix: str
    content_type: str


PAGE = FileKind(".html", "text/html")
DOCUMENT = FileKind(".json", "application/json")
GZIPPED_DOCUMENT = FileKind(".json.gz", "application/gzip")


class FileEnvelope(NamedTuple):
    """The text that wraps a site's meetings. ``page_end`` is None if the template has no marker."""

    document_start: str
    page_start: str | None
    page_end: str | None


class Block(NamedTuple):
    """A chunk of file content, plus its deflated bytes if another task has already compressed it."""

    raw: bytes
    deflated: bytes | None = None


def deflate_block(raw: bytes) -> bytes:
    """Compress a block independently so that it can be concatenated with others into one deflate stream."""
    compressor = zlib.compressobj(wbits=-zlib.MAX_WBITS)
    return compressor.compress(raw) + compressor.flush(zlib.Z_SYNC_FLUSH)


def _iter_document_blocks(
    frame: FileEnvelope, meetings: Iterable[Block]
) -> Iterator[Block]:
    yield Block(frame.document_start.encode())
    for index, block in enumerate(meetings):
        if index:
            yield Block(b",")
        yield block
    yield Block(JSON_DOCUMENT_SUFFIX.encode())


def _iter_page_blocks(
    frame: FileEnvelope, meetings: Iterable[Block]
) -> Iterator[Block]:
    yield Block(frame.page_start.encode())
    if frame.page_end is not None:
        for block in _iter_document_blocks(frame, meetings):
            yield Block(block.raw.replace(b"<", ESCAPED_LESS_THAN.encode()))
        yield Block(frame.page_end.encode())


def _gzip_blocks(blocks: Iterable[Block]) -> Iterator[bytes]:
    """Encode the blocks as a single gzip member, since browsers don't reliably read multi-member files."""
    checksum = size = 0
    yield _GZIP_HEADER
    for block in blocks:
        checksum = zlib.crc32(block.raw, checksum)
        size += len(block.raw)
        yield block.deflated or deflate_block(block.raw)
    yield _LAST_DEFLATE_BLOCK + struct.pack("<II", checksum, size % 2**32)


def write_file(
    location: str,
    kind: FileKind,
    frame: FileEnvelope,
    meetings: Callable[[], Iterable[Block]],
    staging_dir: str,
) -> dict[str, object]:
    """Write one file atomically. The returned ``byte_count`` and ``sha256`` refer to the uncompressed content."""
    digest = hashlib.sha256()
    byte_count = 0

    def hash_and_count_blocks() -> Iterator[Block]:
        nonlocal byte_count
        for block in (_iter_page_blocks if kind == PAGE else _iter_document_blocks)(
            frame, meetings()
        ):
            digest.update(block.raw)
            byte_count += len(block.raw)
            yield block

    if kind == GZIPPED_DOCUMENT:
        chunks = _gzip_blocks(hash_and_count_blocks())
    else:
        chunks = (block.raw for block in hash_and_count_blocks())
    stored_bytes = storage.write_file_atomically(
        location, chunks, staging_dir, kind.content_type
    )
    return {
        "byte_count": byte_count,
        "sha256": digest.hexdigest(),
        "stored_bytes": stored_bytes,
    }
