"""The Zstandard seekable format: independent frames, followed by a seek table of their sizes.

The seek table is stored in a skippable frame, so any Zstandard tool can also read the file sequentially.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator
from itertools import accumulate

import pyarrow as pa
import zstandard

# Magic numbers and struct layouts from the format specification.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80
_SKIPPABLE_HEADER = struct.Struct("<II")
_ENTRY = struct.Struct("<II")
_CHECKSUMMED_ENTRY = struct.Struct("<II4x")
_FOOTER = struct.Struct("<IBI")


class CorruptArchiveError(ValueError):
    """Raised when a file is malformed or fails digest verification."""


def encode_seekable_chunks(chunks: Iterable[bytes], level: int) -> Iterator[bytes]:
    """Yield one compressed frame per chunk, followed by the seek table."""
    compressor = zstandard.ZstdCompressor(level, write_checksum=True)
    entries = []
    for chunk in chunks:
        frame = compressor.compress(chunk)
        entries.append(_ENTRY.pack(len(frame), len(chunk)))
        yield frame
    seek_table = b"".join(entries) + _FOOTER.pack(len(entries), 0, _SEEKABLE_MAGIC)
    yield _SKIPPABLE_HEADER.pack(_SKIPPABLE_MAGIC, len(seek_table)) + seek_table


class SeekableZstdReader:
    """Reads individual frames from an open file using its seek table."""

    def __init__(self, file: pa.NativeFile) -> None:
        table_end = file.size() - _FOOTER.size
        footer = (
            file.read_at(_FOOTER.size, table_end)
            if table_end >= 0
            else bytes(_FOOTER.size)
        )
        num_frames, flags, magic = _FOOTER.unpack(footer)
        entry_struct = _CHECKSUMMED_ENTRY if flags & _CHECKSUM_FLAG else _ENTRY
        if magic != _SEEKABLE_MAGIC or num_frames * entry_struct.size > table_end:
            raise CorruptArchiveError("the file does not end with a seek table")
        seek_table = file.read_at(
            num_frames * entry_struct.size, table_end - num_frames * entry_struct.size
        )
        self._file = file
        self._sizes = list(entry_struct.iter_unpack(seek_table))
        self._starts = list(
            accumulate(
                (compressed_size for compressed_size, _ in self._sizes), initial=0
            )
        )

    def frame(self, index: int) -> bytes:
        """Read and decompress the frame at ``index``."""
        compressed_size, decompressed_size = self._sizes[index]
        return zstandard.decompress(
            self._file.read_at(compressed_size, self._starts[index]), decompressed_size
        )
