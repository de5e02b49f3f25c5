"""Reader and writer for the Zstandard seekable format: independent frames, then a seek table in a skippable frame.

Any Zstandard decoder can read such a file as a single stream, ignoring the seek table.
"""

import struct

import numpy as np
import pyarrow as pa
import zstandard

from gridops.llm.batches import sizes_to_offsets

# Magic numbers and struct layouts defined by the format.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HEADER_FORMAT = "<II"  # skippable magic, seek table size
_ENTRY_FORMAT = "<II"  # compressed size, decompressed size
_FOOTER_FORMAT = "<IBI"  # frame count, descriptor, seekable magic
_FOOTER_BYTES = struct.calcsize(_FOOTER_FORMAT)
_CHECKSUM_FLAG = 0x80


class SeekableWriter:
    """Writes records in frames of about `frame_bytes` uncompressed bytes. A record never spans frames."""

    def __init__(self, sink: pa.NativeFile, frame_bytes: int, level: int) -> None:
        self._sink, self._frame_bytes = sink, frame_bytes
        self._compressor = zstandard.ZstdCompressor(level, write_checksum=True)
        self._open_frame, self._entries = bytearray(), []

    def append(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset in the decompressed frame."""
        location = len(self._entries), len(self._open_frame)
        self._open_frame += record
        if len(self._open_frame) >= self._frame_bytes:
            self._close_frame()
        return location

    def finish(self) -> None:
        if self._open_frame:
            self._close_frame()
        seek_table = b"".join(self._entries) + struct.pack(
            _FOOTER_FORMAT, len(self._entries), 0, _SEEKABLE_MAGIC
        )
        self._sink.write(
            struct.pack(_HEADER_FORMAT, _SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )

    def _close_frame(self) -> None:
        compressed_size = self._sink.write(self._compressor.compress(self._open_frame))
        self._entries.append(
            struct.pack(_ENTRY_FORMAT, compressed_size, len(self._open_frame))
        )
        self._open_frame = bytearray()


class SeekableReader:
    def __init__(self, source: pa.NativeFile) -> None:
        footer_offset = max(source.size() - _FOOTER_BYTES, 0)
        footer = source.read_at(_FOOTER_BYTES, footer_offset).rjust(_FOOTER_BYTES)
        self.n_frames, descriptor, magic = struct.unpack(_FOOTER_FORMAT, footer)
        if magic != _SEEKABLE_MAGIC:
            raise ValueError("the file does not end in a seek table")
        n_fields = 3 if descriptor & _CHECKSUM_FLAG else 2
        table_bytes = 4 * n_fields * self.n_frames
        self._offsets = sizes_to_offsets(
            np.frombuffer(
                source.read_at(table_bytes, footer_offset - table_bytes), "<u4"
            )[::n_fields]
        )
        self._source = source
        self._decompressor = zstandard.ZstdDecompressor()

    def frame(self, index: int) -> bytes:
        """Read and decompress a single frame without reading any others."""
        start, end = self._offsets[index : index + 2]
        return self._decompressor.decompress(self._source.read_at(end - start, start))
