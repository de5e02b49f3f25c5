"""A file format that stores token ids as separately compressed bit or byte planes.

The high bits of ids vary far less than the low bits, so they compress better separately. All numbers are
little-endian. The file layout is:

    chunks       per block of ids, one Zstandard frame per plane, lowest first, up to the highest bit in use
    chunk index  per chunk, the byte size of each plane (u32; 0 for omitted planes)
    documents    per document, its doc_id (i64), a doc_id validity flag (u8), and its number of ids (u32)
    footer       ids per block (u32), bits per plane (u32), id count (u64), document count (u64), magic bytes
"""

import struct
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard

from gridops.llm.batches import sizes_to_offsets
from gridops.llm.tokenizing import ID_TYPE

PLANE_BITS = {"bit": 1, "byte": 8}

_MAGIC = b"IDPLANE1"
_FOOTER_FORMAT = "<IIQQ8s"
_FOOTER_BYTES = struct.calcsize(_FOOTER_FORMAT)
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_ids", "<u4")])
_PLANE_SIZE_DTYPE = np.dtype("<u4")
_ID_BITS = 8 * ID_TYPE.itemsize


class PlaneWriter:
    """Writes documents as one stream of ids, split into blocks of `block_ids` regardless of document boundaries."""

    def __init__(
        self, sink: pa.NativeFile, block_ids: int, plane_bits: int, level: int
    ) -> None:
        self._sink = sink
        self._block_ids = block_ids
        self._plane_bits = plane_bits
        self._compressor = zstandard.ZstdCompressor(level, write_checksum=True)
        self._waiting = np.empty(0, ID_TYPE)
        self._chunk_index = bytearray()
        self._documents = bytearray()
        self.n_ids = self.n_documents = 0

    def append(
        self, doc_ids: pa.Array, token_counts: np.ndarray, ids: np.ndarray
    ) -> None:
        documents = np.empty(len(token_counts), _DOCUMENT_DTYPE)
        documents["doc_id"], documents["has_id"], documents["n_ids"] = (
            doc_ids.fill_null(0),
            doc_ids.is_valid(),
            token_counts,
        )
        self._documents += documents.tobytes()
        self.n_ids, self.n_documents = self.n_ids + len(ids), self.n_documents + len(
            token_counts
        )
        self._waiting = np.concatenate([self._waiting, ids])
        while len(self._waiting) >= self._block_ids:
            self._write_chunk()

    def finish(self) -> None:
        if len(self._waiting):
            self._write_chunk()
        footer = struct.pack(
            _FOOTER_FORMAT,
            self._block_ids,
            self._plane_bits,
            self.n_ids,
            self.n_documents,
            _MAGIC,
        )
        self._sink.write(self._chunk_index + self._documents + footer)

    def _write_chunk(self) -> None:
        block, self._waiting = np.split(self._waiting, [self._block_ids])
        plane_sizes = np.zeros(_ID_BITS // self._plane_bits, _PLANE_SIZE_DTYPE)
        for plane_index, shift in enumerate(
            range(0, int(block.max()).bit_length(), self._plane_bits)
        ):
            plane = (block >> shift).astype(np.uint8)
            packed = np.packbits(plane & 1) if self._plane_bits == 1 else plane
            plane_sizes[plane_index] = self._sink.write(
                self._compressor.compress(packed)
            )
        self._chunk_index += plane_sizes.tobytes()


class PlaneReader:
    """Random-access reader. Document `i` has id `doc_ids[i]` and the token ids from `offsets[i]` to `offsets[i + 1]`."""

    def __init__(self, source: pa.NativeFile) -> None:
        footer_offset = source.size() - _FOOTER_BYTES
        if footer_offset < 0 or not (
            footer := source.read_at(_FOOTER_BYTES, footer_offset)
        ).endswith(_MAGIC):
            raise ValueError("not a complete file of token ids")
        self._block_ids, self._plane_bits, self.n_ids, n_documents, _ = struct.unpack(
            _FOOTER_FORMAT, footer
        )
        self._source = source
        self._decompressor = zstandard.ZstdDecompressor()

        n_chunks = -(-self.n_ids // self._block_ids)
        n_planes = _ID_BITS // self._plane_bits
        index_bytes = n_chunks * n_planes * _PLANE_SIZE_DTYPE.itemsize
        document_bytes = n_documents * _DOCUMENT_DTYPE.itemsize
        metadata = source.read_at(
            index_bytes + document_bytes, footer_offset - index_bytes - document_bytes
        )
        self._plane_sizes = np.frombuffer(
            metadata[:index_bytes], _PLANE_SIZE_DTYPE
        ).reshape(n_chunks, n_planes)
        self._chunk_offsets = sizes_to_offsets(self._plane_sizes.sum(axis=1))
        documents = np.frombuffer(metadata[index_bytes:], _DOCUMENT_DTYPE)
        self.doc_ids = pa.array(documents["doc_id"].copy(), mask=~documents["has_id"])
        self.offsets = sizes_to_offsets(documents["n_ids"])

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in the range [`start`, `stop`), reading only the chunks that overlap it."""
        start_block = start // self._block_ids
        stop_block = -(-stop // self._block_ids)
        blocks = np.concatenate(
            [np.empty(0, ID_TYPE), *map(self._block, range(start_block, stop_block))]
        )
        return blocks[
            start - start_block * self._block_ids : stop - start_block * self._block_ids
        ]

    def _block(self, block_index: int) -> np.ndarray:
        offsets = sizes_to_offsets(np.trim_zeros(self._plane_sizes[block_index], "b"))
        compressed = self._source.read_at(offsets[-1], self._chunk_offsets[block_index])
        block = np.zeros(
            min(self._block_ids, self.n_ids - block_index * self._block_ids), ID_TYPE
        )
        for plane_index, (start, end) in enumerate(pairwise(offsets)):
            packed = np.frombuffer(
                self._decompressor.decompress(compressed[start:end]), np.uint8
            )
            plane = (
                np.unpackbits(packed, count=len(block))
                if self._plane_bits == 1
                else packed
            )
            block |= plane.astype(ID_TYPE) << plane_index * self._plane_bits
        return block
