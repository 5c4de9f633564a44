"""Store a corpus as bit-packed token ids, with one file per document range and a manifest."""

import zlib
from collections.abc import Iterator
from contextlib import closing
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmill.llm.bit_packing import PackedShard, write_shard
from tripmill.llm.corpus import broadcast_model, select_texts
from tripmill.llm.task_files import (
    create_output_folder,
    open_file,
    resolve_uri,
    task_file_name,
    whole_file,
)
from tripmill.llm.tokenizing import TextEncoder
from tripmill.llm.words import SLICE_BYTES, lengths_to_offsets, slice_text_batches
from tripmill.storage import Location

_FILE_SCHEMA = "file string, n_documents long, n_tokens long"
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids_crc32 long"
_IDS_PER_BATCH = 2_000_000

# Document ids, token counts per document, and concatenated token ids.
_EncodedBatch = tuple[pa.Array, np.ndarray, np.ndarray]


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    files: int | None = None,
    block_ids: int = 65_536,
    file_ids: int = 2**27,
) -> None:
    """Tokenize each text, append `end_id` and write the ids to a new folder in document id order.

    Token ids use the minimum bit width for the vocabulary; see `bit_packing` for the file format.
    `files` sets the number of write tasks, defaulting to one per shuffle partition. A task rolls
    over to a new file after about `file_ids` tokens, so file and index sizes do not grow with the
    corpus. The Parquet dataset `manifest` is written last and lists each `file` with its `start`
    offset in the global token sequence.

    A null or empty text produces only `end_id`, and long texts are not truncated. Duplicate rows
    are kept. Rows with the same id are ordered by a hash of the text, and null ids sort last. An
    empty table produces an empty manifest.
    """
    if min(block_ids, file_ids) < 1:
        raise ValueError("blocks and files need at least one id")
    spark = documents.sparkSession
    encoder = TextEncoder(tokenizer_file)
    width = max(encoder.greatest_id, end_id, 1).bit_length()
    folder = create_output_folder(spark, path)
    texts_df = select_texts(documents, id_col, text_col).withColumn(
        "tie", F.xxhash64("text")
    )
    sort_keys = [F.asc_nulls_last("id"), F.col("tie")]
    partitioned_df = (
        texts_df.repartitionByRange(files, *sort_keys)
        if files
        else texts_df.repartitionByRange(*sort_keys)
    )
    sorted_df = partitioned_df.sortWithinPartitions(*sort_keys).withColumn(
        "text", F.make_valid_utf8("text")
    )
    broadcast_encoder = broadcast_model(spark, encoder)
    write_partition = partial(
        _write_files, folder, broadcast_encoder, end_id, width, block_ids, file_ids
    )
    start_offset = F.sum("n_tokens").over(Window.orderBy("file")) - F.col("n_tokens")
    sorted_df.mapInArrow(write_partition, _FILE_SCHEMA).withColumn(
        "start", start_offset
    ).write.parquet(f"{path}/manifest")


def read_token_files(
    spark: SparkSession, path: str, with_ids: bool = True
) -> DataFrame:
    """Read the output of `write_token_files` as one row per document.

    The columns are `doc_id`, `start` (global token offset), `n_tokens`, `ids_crc32` (checksum of the
    token ids as little-endian 32-bit integers) and, if `with_ids` is true, the token `ids`.
    """
    manifest_df = spark.read.parquet(f"{path}/manifest")
    read_partition = partial(
        _read_files, Location(spark, path).uri.rstrip("/"), with_ids
    )
    schema = f"{_DOCUMENT_SCHEMA}, ids array<long>" if with_ids else _DOCUMENT_SCHEMA
    return manifest_df.repartition(max(1, manifest_df.count())).mapInArrow(
        read_partition, schema
    )


def read_token_spans(
    spans: DataFrame, path: str, start_col: str = "start", length_col: str = "n_tokens"
) -> DataFrame:
    """Return `start`, `n_tokens` and `ids` for spans of the global token sequence at `path`.

    A span may cross document and file boundaries, and only the blocks it overlaps are read. Spans
    are clipped to the available tokens, so `ids` may be empty. Rows with a null start or length are
    dropped, and spans are deduplicated.
    """
    folder = Location(spans.sparkSession, path).uri
    requested_df = spans.select(
        F.col(start_col).cast("long").alias("start"),
        F.col(length_col).cast("long").alias("n_tokens"),
    )
    sorted_df = requested_df.dropna().distinct().orderBy("start")
    schema = "start long, n_tokens long, ids array<long>"
    return sorted_df.mapInArrow(partial(_read_span_batches, folder), schema)


class TokenFileReader:
    """Random-access reader for a `write_token_files` folder, given by URI or absolute path.

    It needs no Spark session, so a training data loader can use it too. One file is open at a time.
    """

    def __init__(self, folder: str):
        self._folder = folder.rstrip("/")
        filesystem, path = resolve_uri(f"{self._folder}/manifest")
        manifest = pq.read_table(path, filesystem=filesystem).sort_by("start")
        self._names = manifest["file"].to_pylist()
        self._bounds = lengths_to_offsets(manifest["n_tokens"].to_numpy())
        self._number = self._file = self._shard = None

    def __len__(self) -> int:
        return int(self._bounds[-1])

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in `[start, stop)`, clipped to the available range."""
        chunks = [np.zeros(0, np.uint32)]
        start = max(start, 0)
        stop = min(stop, len(self))
        while start < stop:
            file_index = np.searchsorted(self._bounds, start, "right") - 1
            file_start, file_end = self._bounds[file_index : file_index + 2]
            chunks.append(
                self._opened(file_index).ids(
                    start - file_start, min(stop, file_end) - file_start
                )
            )
            start = file_end
        return np.concatenate(chunks)

    def close(self) -> None:
        """Close the currently open file, if any."""
        if self._file is not None:
            self._file.close()
        self._number = self._file = self._shard = None

    def _opened(self, file_index: int) -> PackedShard:
        if file_index != self._number:
            self.close()
            self._file = open_file(f"{self._folder}/{self._names[file_index]}")
            self._number, self._shard = file_index, PackedShard(self._file)
        return self._shard


def _read_span_batches(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    with closing(TokenFileReader(folder)) as reader:
        for batch in batches:
            lengths = batch["n_tokens"].to_numpy().clip(0, len(reader))
            for start_row, stop_row in _batch_ranges(lengths_to_offsets(lengths)):
                rows = batch.slice(start_row, stop_row - start_row)
                spans = zip(
                    rows["start"].to_pylist(), rows["n_tokens"].to_pylist(), strict=True
                )
                ids = [
                    reader.ids(start, start + count).astype(np.int64)
                    for start, count in spans
                ]
                yield rows.append_column("ids", pa.array(ids, pa.list_(pa.int64())))


def _write_files(
    folder: str,
    encoder: Broadcast,
    end_id: int,
    width: int,
    block_ids: int,
    file_ids: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def encode_batch(batch: pa.RecordBatch) -> _EncodedBatch:
        ids, offsets = encoder.value.encode(batch["text"])
        return batch["id"], np.diff(offsets) + 1, np.insert(ids, offsets[1:], end_id)

    def take_file_batches(
        encoded_batches: Iterator[_EncodedBatch],
    ) -> Iterator[_EncodedBatch]:
        tokens_written = 0
        while tokens_written < file_ids and (batch := next(encoded_batches, None)):
            tokens_written += batch[1].sum()
            yield batch

    encoded_batches = map(
        encode_batch, slice_text_batches(batches, min(SLICE_BYTES, file_ids))
    )
    for file_index, first_batch in enumerate(encoded_batches):
        file_name = task_file_name(f"-{file_index:06d}.ids")
        file_batches = take_file_batches(chain([first_batch], encoded_batches))
        with whole_file(folder, file_name) as stream:
            num_documents, num_tokens = write_shard(
                stream, file_batches, width, block_ids
            )
        yield pa.record_batch(
            {
                "file": [file_name],
                "n_documents": [num_documents],
                "n_tokens": [num_tokens],
            }
        )


def _read_files(
    folder: str, with_ids: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with open_file(f"{folder}/{entry['file']}") as file:
            yield from _read_documents(PackedShard(file), entry["start"], with_ids)


def _read_documents(
    shard: PackedShard, shard_start: int, with_ids: bool
) -> Iterator[pa.RecordBatch]:
    for start_row, stop_row in _batch_ranges(shard.token_bounds):
        shard_offsets = shard.token_bounds[start_row : stop_row + 1]
        ids = shard.ids(shard_offsets[0], shard_offsets[-1]).astype("<u4", copy=False)
        batch_offsets = (shard_offsets - shard_offsets[0]).astype(np.int32)
        columns = {
            "doc_id": shard.documents[start_row:stop_row],
            "start": shard_start + shard_offsets[:-1],
            "n_tokens": np.diff(shard_offsets),
            "ids_crc32": [
                zlib.crc32(ids[begin:end]) for begin, end in pairwise(batch_offsets)
            ],
        }
        if with_ids:
            columns["ids"] = pa.ListArray.from_arrays(
                batch_offsets, ids.astype(np.int64)
            )
        yield pa.record_batch(columns)


def _batch_ranges(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Split rows by their token offsets into ranges of about `_IDS_PER_BATCH` tokens."""
    batch_starts = np.flatnonzero(np.diff(offsets[:-1] // _IDS_PER_BATCH, prepend=-1))
    return pairwise([*batch_starts, len(offsets) - 1])
