"""Cutting a batch of texts into words with array operations, inside a task."""

import string
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Splitting takes some twenty times a text's size in arrays, so it is done on this much at a time.
SLICE_BYTES = 2 * 1024 * 1024

_SPACE = ord(" ")


def _build_translation_table(separators: bytes) -> bytes:
    """Return a byte table that lower-cases A-Z and turns the separators into spaces."""
    return bytes(_SPACE if byte in separators else byte for byte in range(256)).lower()


SPLIT_ON_WHITESPACE = _build_translation_table(string.whitespace.encode())
SPLIT_ON_PUNCTUATION = _build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)


class WordBatch:
    """The words of several texts, laid end to end, with A-Z in lower case. Null has no words.

    `distinct` holds each spelling once, `codes` gives every word's place in it, and the words of
    text i are those from `bounds[i]` up to `bounds[i + 1]`.
    """

    def __init__(self, texts: pa.Array, split: bytes = SPLIT_ON_WHITESPACE):
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        self._folded = b" ".join([b"", *texts.to_pylist(), b""]).translate(split)
        inside = np.frombuffer(self._folded, np.uint8) != _SPACE
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        self._starts = edges[0::2]
        self._ends = edges[1::2]
        self._text_starts = (
            lengths_to_offsets(pc.binary_length(texts).to_numpy() + 1) + 1
        )
        buffers = [
            lengths_to_offsets(self._ends - self._starts),
            self._folded.translate(None, b" "),
        ]
        spelled = pa.Array.from_buffers(
            pa.large_binary(), len(self._starts), [None, *map(pa.py_buffer, buffers)]
        ).dictionary_encode()
        self.distinct: pa.Array = spelled.dictionary
        self.codes: np.ndarray = spelled.indices.to_numpy()
        self.bounds: np.ndarray = np.searchsorted(self._starts, self._text_starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The number of the text that each word is in."""
        return lengths_to_segment_ids(self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of every word, which is the same in every process."""
        return hash_values(self.distinct)[self.codes]

    def runs(self, marked: np.ndarray) -> pa.ListArray:
        """Return, for each text, its runs of marked words.

        A run has its `first_word` and `n_words`, and its `start` and `end` in code points. All
        count from 0 within the text, and the end is exclusive.
        """
        places = np.flatnonzero(marked)
        texts = np.searchsorted(self.bounds, places, "right") - 1
        spaced = places + texts
        opens = np.diff(spaced, prepend=-2) != 1
        closes = np.diff(spaced, append=-2) != 1
        firsts = places[opens]
        lasts = places[closes]
        texts = texts[opens]
        offsets = np.stack(
            [self._text_starts[texts], self._starts[firsts], self._ends[lasts]]
        )
        continuations = np.flatnonzero(
            np.frombuffer(self._folded, np.uint8) >> 6 == 0b10
        )
        origins, starts, ends = offsets - np.searchsorted(continuations, offsets)
        fields = [
            firsts - self.bounds[texts],
            lasts - firsts + 1,
            starts - origins,
            ends - origins,
        ]
        runs = pa.StructArray.from_arrays(
            fields, ["first_word", "n_words", "start", "end"]
        )
        return group_by_segment(runs, texts, len(self.counts))


SPANS_TYPE = "array<struct<first_word: long, n_words: long, start: long, end: long>>"


def slice_text_batches(
    batches: Iterable[pa.RecordBatch],
    max_bytes: int = SLICE_BYTES,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows, so that each piece has about `max_bytes` in the column."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        pieces = lengths_to_offsets(sizes)[:-1] // max_bytes
        for start, stop in pairwise(
            [*np.flatnonzero(np.diff(pieces, prepend=-1)), len(sizes)]
        ):
            yield batch.slice(start, stop - start)


def hash_values(values: pa.Array) -> np.ndarray:
    """Return the 64-bit hash of each binary value."""
    spellings = values.to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, spellings), np.uint64, len(spellings)
    )


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits, one to one (SplitMix64's last step)."""
    hashes = (hashes ^ (hashes >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> 27)) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> 31)


def lookup_indices(values: pa.Array, known: pa.Array) -> np.ndarray:
    """Return each value's place among the known ones; unknown values get the place after them."""
    return (
        pc.index_in(values, value_set=known.cast(values.type))
        .fill_null(len(known))
        .to_numpy()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return where pieces of these lengths start when laid end to end, and where the last ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the number of the piece that each element is in, for pieces laid end to end."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return start, start + 1, ... for each start and length, end to end."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def group_by_segment(values: pa.Array, owners: np.ndarray, count: int) -> pa.ListArray:
    """Gather values, which are in the order of their owners, into one list for each owner."""
    offsets = np.searchsorted(owners, np.arange(count + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)
