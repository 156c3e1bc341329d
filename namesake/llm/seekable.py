"""Read and write the Zstandard seekable format: independent frames followed by a seek table.

Any Zstandard tool can decompress the whole file. A reader that supports the seek table can fetch
and verify individual frames.
"""

import struct

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from namesake.llm.ragged import lengths_to_offsets

# Constants from the format specification: the seek table's frame type, entries and footer.
_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_HEADER, _HEADER_BYTES = "<II", 8
_ENTRY = np.dtype([("compressed", "<u4"), ("decompressed", "<u4"), ("checksum", "<u4")])
_FOOTER, _FOOTER_BYTES = "<IBI", 9
# Magic number of the skippable frame that stores file metadata. Decompressors ignore this frame.
_METADATA_MAGIC = 0x184D2A50


class CorruptFileError(OSError):
    """Raised when a file has no valid seek table, or a frame is damaged or fails its checksum."""


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


class FrameWriter:
    def __init__(self, stream: pa.NativeFile, level: int):
        self.stream = stream
        self.compressor = zstandard.ZstdCompressor(level=level)
        self.entries = bytearray()

    def add(self, content: bytes) -> None:
        self._write(self.compressor.compress(content), content)

    def finish(self, metadata: bytes) -> None:
        """Write `metadata` as a skippable frame, followed by the seek table."""
        self._write(
            struct.pack(_HEADER, _METADATA_MAGIC, len(metadata)) + metadata, b""
        )
        n_frames = len(self.entries) // _ENTRY.itemsize
        seek_table = self.entries + struct.pack(
            _FOOTER, n_frames, _HAS_CHECKSUMS, _FOOTER_MAGIC
        )
        self.stream.write(
            struct.pack(_HEADER, _TABLE_MAGIC, len(seek_table)) + seek_table
        )

    def _write(self, frame: bytes, content: bytes) -> None:
        self.stream.write(frame)
        self.entries += struct.pack(
            "<III", len(frame), len(content), _checksum(content)
        )


class FrameReader:
    def __init__(self, file: pa.NativeFile):
        self.file = file
        self.decompressor = zstandard.ZstdDecompressor()
        table_end = file.size() - _FOOTER_BYTES
        footer = file.read_at(_FOOTER_BYTES, max(table_end, 0)).ljust(_FOOTER_BYTES)
        n_frames, flags, magic = struct.unpack(_FOOTER, footer)
        table_start = table_end - n_frames * _ENTRY.itemsize
        if (flags, magic) != (
            _HAS_CHECKSUMS,
            _FOOTER_MAGIC,
        ) or table_start < _HEADER_BYTES:
            raise CorruptFileError("The file does not end with a seek table.")
        self.entries = np.frombuffer(
            file.read_at(table_end - table_start, table_start), _ENTRY
        )
        self.bounds = lengths_to_offsets(self.entries["compressed"])
        if self.bounds[-1] + _HEADER_BYTES != table_start:
            raise CorruptFileError(
                "The seek table does not match the size of the file."
            )

    def content_sizes(self) -> np.ndarray:
        """Return the decompressed size of each frame, excluding the metadata frame."""
        return self.entries["decompressed"][:-1].astype(np.int64)

    def note(self) -> bytes:
        return self._fetch(len(self.entries) - 1, len(self.entries))[_HEADER_BYTES:]

    def read(self, start: int, end: int) -> list[bytes]:
        """Fetch frames `[start, end)` in one request, decompress them and verify the checksums."""
        data = memoryview(self._fetch(start, end))
        offsets = (self.bounds[start : end + 1] - self.bounds[start]).tolist()
        try:
            contents = [
                self.decompressor.decompress(data[a:b])
                for a, b in zip(offsets, offsets[1:])
            ]
        except zstandard.ZstdError as error:
            raise CorruptFileError(
                f"A frame between {start} and {end} is damaged."
            ) from error
        if (
            list(map(_checksum, contents))
            != self.entries["checksum"][start:end].tolist()
        ):
            raise CorruptFileError(
                f"A frame between {start} and {end} fails its checksum."
            )
        return contents

    def _fetch(self, start: int, end: int) -> bytes:
        return self.file.read_at(
            self.bounds[end] - self.bounds[start], self.bounds[start]
        )
