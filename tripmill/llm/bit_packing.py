"""A file format for fixed-width, bit-packed token IDs, with one file per shard of documents.

All numbers are little-endian. File layout, in order:

    blocks          `block_ids` IDs each (the last may have fewer), `width` bits per ID, LSB first
    block offsets   int64, byte offset of each block, plus the end offset of the last one
    token bounds    int64, token offset of each document, plus the end offset of the last one
    document IDs    int64
    null mask       one byte per document, 1 if its ID is null
    trailer         magic bytes, then int64 `width`, `block_ids`, block count and document count
"""

import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from tripmill.llm.words import lengths_to_offsets

_MAGIC = b"PACKIDS1"
_TRAILER_FORMAT = "<8s4q"
_TRAILER_BYTES = struct.calcsize(_TRAILER_FORMAT)


def pack(ids: np.ndarray, width: int) -> bytes:
    """Pack each ID into `width` bits (1 to 32)."""
    if int(ids.max(initial=0)) >> width:
        raise ValueError(f"id {ids.max()} does not fit into {width} bits")
    id_groups = np.pad(ids.astype(np.uint32), (0, -len(ids) % 8)).reshape(-1, 8)
    packed = np.zeros((len(id_groups), width), np.uint8)
    for id_index, byte_index, shift in _iter_byte_offsets(width):
        packed[:, byte_index] |= _shift_bits(id_groups[:, id_index], shift).astype(
            np.uint8
        )
    return packed.tobytes()[: (len(ids) * width + 7) // 8]


def unpack(data: bytes, width: int, count: int) -> np.ndarray:
    """Decode the first `count` IDs from bit-packed bytes."""
    packed = np.pad(np.frombuffer(data, np.uint8), (0, -len(data) % width)).reshape(
        -1, width
    )
    id_groups = np.zeros((len(packed), 8), np.uint32)
    for id_index, byte_index, shift in _iter_byte_offsets(width):
        id_groups[:, id_index] |= _shift_bits(
            packed[:, byte_index].astype(np.uint32), -shift
        )
    return id_groups.ravel()[:count] & np.uint32(2**width - 1)


def _iter_byte_offsets(width: int) -> Iterator[tuple[int, int, int]]:
    """Yield (ID index, byte index, bit shift) for a group of eight IDs packed in `width` bytes."""
    for id_index in range(8):
        for byte_index in range(
            id_index * width // 8, ((id_index + 1) * width + 7) // 8
        ):
            yield id_index, byte_index, id_index * width - 8 * byte_index


def _shift_bits(values: np.ndarray, shift: int) -> np.ndarray:
    return values << shift if shift >= 0 else values >> -shift


def write_shard(
    stream: pa.NativeFile,
    batches: Iterable[tuple[pa.Array, np.ndarray, np.ndarray]],
    width: int,
    block_ids: int,
) -> tuple[int, int]:
    """Write batches of (document IDs, lengths, token IDs) and return document and token counts."""
    block_sizes = []
    doc_ids = []
    lengths = [np.zeros(0, np.int64)]
    pending = np.zeros(0, np.uint32)
    for batch_doc_ids, batch_lengths, token_ids in batches:
        doc_ids.extend(batch_doc_ids.to_pylist())
        lengths.append(batch_lengths)
        pending = np.concatenate([pending, token_ids])
        while len(pending) >= block_ids:
            block_sizes.append(stream.write(pack(pending[:block_ids], width)))
            pending = pending[block_ids:]
    if len(pending):
        block_sizes.append(stream.write(pack(pending, width)))
    token_bounds = lengths_to_offsets(np.concatenate(lengths))
    doc_ids = pa.array(doc_ids, pa.int64())
    for section in (
        lengths_to_offsets(np.array(block_sizes)),
        token_bounds,
        doc_ids.fill_null(0),
    ):
        stream.write(np.asarray(section, "<i8").tobytes())
    stream.write(np.asarray(doc_ids.is_null(), np.uint8).tobytes())
    stream.write(
        struct.pack(
            _TRAILER_FORMAT, _MAGIC, width, block_ids, len(block_sizes), len(doc_ids)
        )
    )
    return len(doc_ids), int(token_bounds[-1])


class PackedShard:
    """Random-access shard reader. It does not require Spark, so training loaders can use it."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        index_end = file.size() - _TRAILER_BYTES
        trailer = file.read_at(_TRAILER_BYTES, index_end) if index_end >= 0 else b""
        if not trailer.startswith(_MAGIC):
            raise ValueError("this is not a complete file of packed token ids")
        _, self.width, self._block_ids, block_count, doc_count = struct.unpack(
            _TRAILER_FORMAT, trailer
        )
        section_ends = np.cumsum([block_count + 1, doc_count + 1, doc_count])
        index_bytes = 8 * section_ends[-1] + doc_count
        index = file.read_at(index_bytes, index_end - index_bytes)
        index_values = np.frombuffer(index, "<i8", section_ends[-1])
        self._block_offsets, self.token_bounds, doc_ids = np.split(
            index_values, section_ends[:-1]
        )
        self.documents = pa.array(
            doc_ids, mask=np.frombuffer(index[8 * section_ends[-1] :], np.bool_)
        )

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token IDs at positions [start, stop), reading only the required blocks."""
        if not 0 <= start <= stop <= self.token_bounds[-1]:
            raise IndexError(
                f"the file has {self.token_bounds[-1]} ids, not {start} to {stop}"
            )
        first_block, start_in_block = divmod(start, self._block_ids)
        blocks = [np.zeros(0, np.uint32)]
        for block_index in range(first_block, -(-stop // self._block_ids)):
            offset, end = self._block_offsets[block_index : block_index + 2]
            data = self._file.read_at(end - offset, offset)
            blocks.append(unpack(data, self.width, self._block_ids))
        return np.concatenate(blocks)[start_in_block : start_in_block + stop - start]

    def document(self, index: int) -> np.ndarray:
        """Return the token IDs of the document at the given zero-based index."""
        return self.ids(self.token_bounds[index], self.token_bounds[index + 1])
