"""Word shingles, b-bit MinHash signatures (Li and König, 2010) and their similarity metrics."""

import math
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa

from tripmill.llm.words import WordBatch, lengths_to_segment_ids, mix_hashes

# Number of signatures or shingles processed per vectorized operation.
_SIGNATURE_BATCH_SIZE = 64
_SHINGLE_BATCH_SIZE = 4096


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes.

    A text shorter than `shingle_words` forms a single shingle. A text with no words has none.
    """
    words = WordBatch(texts)
    hashes = words.hashes()
    words_left = np.repeat(words.bounds[1:], words.counts) - np.arange(len(hashes))
    shingles = hashes
    for offset in range(1, shingle_words):
        extended = mix_hashes(shingles) + np.roll(hashes, -offset)
        shingles = np.where(words_left > offset, extended, shingles)
    shingles = mix_hashes(shingles)
    return [
        _deduplicate_hashes(
            shingles[start:stop][: max(1, stop - start - shingle_words + 1)]
        )
        for start, stop in pairwise(words.bounds)
    ]


def _deduplicate_hashes(hashes: np.ndarray) -> np.ndarray:
    hashes = np.sort(hashes)
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


@dataclass(frozen=True)
class SignatureScheme:
    """Signature layout: `chunks` * `chunk_size` MinHash values, each truncated to `bits` bits.

    Signatures are compared by Hamming distance over their values. By the pigeonhole principle, two
    signatures within `radius` have at least one chunk with at most `chunk_errors` mismatches.
    """

    chunks: int = 16
    chunk_size: int = 6
    chunk_errors: int = 1
    bits: int = 8
    seed: int = 0

    def __post_init__(self):
        if not (0 <= self.chunk_errors < self.chunk_size <= 6 and 1 <= self.bits <= 8):
            raise ValueError("need chunk_errors < chunk_size <= 6, and 1 to 8 bits")
        if not 1 <= self.chunks <= 1024:
            raise ValueError("need 1 to 1024 chunks")

    @property
    def length(self) -> int:
        """The number of values in a signature, each stored as one byte."""
        return self.chunks * self.chunk_size

    @property
    def radius(self) -> int:
        """The maximum Hamming distance at which two signatures are guaranteed to share a bucket."""
        return self.chunks * (self.chunk_errors + 1) - 1

    def error_masks(self) -> list[int]:
        """Return every bitmask that zeroes out `chunk_errors` bytes of a chunk."""
        unmasked = combinations(
            range(self.chunk_size), self.chunk_size - self.chunk_errors
        )
        return [
            sum(0xFF << 8 * position for position in positions)
            for positions in unmasked
        ]

    def plausible_distance(self, similarity: float, max_miss_prob: float = 1e-8) -> int:
        """Return the distance that pairs at `similarity` exceed with at most `max_miss_prob`."""
        p_diff = (1 - similarity) * (1 - 0.5**self.bits)
        tail_prob = 0.0
        for distance in range(self.length, 0, -1) if p_diff else ():
            log_prob = distance * math.log(p_diff) + (
                self.length - distance
            ) * math.log1p(-p_diff)
            tail_prob += math.exp(math.log(math.comb(self.length, distance)) + log_prob)
            if tail_prob > max_miss_prob:
                return distance
        return 0

    def sign(self, sets: list[np.ndarray]) -> list[bytes | None]:
        """Return the signature of each set of shingle hashes, or None for an empty set."""
        seeds = np.arange(1, self.length + 1, dtype=np.uint64) + np.uint64(
            self.seed << 32
        )
        permutations = (mix_hashes(seeds).astype(np.uint32) | 1)[:, None]

        def minhash(shingles: np.ndarray) -> bytes:
            minima = [
                (permutations * shingles[start : start + _SHINGLE_BATCH_SIZE]).min(
                    axis=1
                )
                for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE)
            ]
            return (np.minimum.reduce(minima) % 2**self.bits).astype(np.uint8).tobytes()

        return [
            minhash(hashes.astype(np.uint32)) if len(hashes) else None
            for hashes in sets
        ]


@dataclass(frozen=True)
class SignatureSimilarity:
    """Hamming metric that matches signatures differing in at most `max_distance` values."""

    max_distance: int

    def distances(self, left: list[bytes], right: list[bytes]) -> np.ndarray:
        return (_stack_signatures(left) != _stack_signatures(right)).sum(
            axis=1, dtype=np.float64
        )

    def crosswise(self, left: list[bytes], right: list[bytes]) -> np.ndarray:
        rows = _stack_signatures(left)[:, None]
        columns = _stack_signatures(right)
        distances = [
            (rows[start : start + _SIGNATURE_BATCH_SIZE] != columns).sum(
                axis=2, dtype=np.uint16
            )
            for start in range(0, len(rows), _SIGNATURE_BATCH_SIZE)
        ]
        return np.concatenate(distances) <= self.max_distance


def _stack_signatures(signatures: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(signatures), np.uint8).reshape(len(signatures), -1)


@dataclass(frozen=True)
class JaccardIndex:
    """Matches texts whose shingle sets have a Jaccard similarity of at least `percent` percent."""

    shingle_words: int
    percent: int

    @property
    def max_distance(self) -> int:
        return 100 - self.percent

    def distances(self, left: list[bytes], right: list[bytes]) -> np.ndarray:
        """Return Jaccard distances in percent. Dividing only once keeps the threshold exact."""
        sets, sizes = self._sets(left + right)
        pairs = zip(sets[: len(left)], sets[len(left) :], strict=True)
        overlaps = np.array(
            [len(np.intersect1d(*pair, assume_unique=True)) for pair in pairs]
        )
        union_sizes = np.maximum(sizes[: len(left)] + sizes[len(left) :] - overlaps, 1)
        return 100 * (union_sizes - overlaps) / union_sizes

    def crosswise(self, left: list[bytes], right: list[bytes]) -> np.ndarray:
        """Return the match matrix, multiplying incidence matrices to get all intersection sizes."""
        sets, sizes = self._sets(left + right)
        _, shingle_ids = np.unique(np.concatenate(sets), return_inverse=True)
        set_ids = lengths_to_segment_ids(sizes)
        left_counts = np.bincount(shingle_ids, set_ids < len(left))
        on_both_sides = (left_counts > 0) & (left_counts < np.bincount(shingle_ids))
        is_shared = on_both_sides[shingle_ids]
        batch_ids, columns = np.divmod(
            np.cumsum(on_both_sides)[shingle_ids[is_shared]], _SHINGLE_BATCH_SIZE
        )
        set_ids = set_ids[is_shared]
        overlaps = np.zeros((len(left), len(right)), np.int64)
        for batch_id in range(batch_ids.max(initial=-1) + 1):
            in_batch = batch_ids == batch_id
            incidence = np.zeros((len(sets), columns[in_batch].max() + 1), np.float32)
            incidence[set_ids[in_batch], columns[in_batch]] = 1
            overlaps += (incidence[: len(left)] @ incidence[len(left) :].T).astype(
                np.int64
            )
        union_sizes = sizes[: len(left), None] + sizes[len(left) :] - overlaps
        return (overlaps > 0) & (100 * overlaps >= self.percent * union_sizes)

    def _sets(self, texts: list[bytes]) -> tuple[list[np.ndarray], np.ndarray]:
        unique_texts = list(dict.fromkeys(texts))
        shingled = build_shingle_sets(
            pa.array(unique_texts, pa.large_binary()), self.shingle_words
        )
        shingles_by_text = dict(zip(unique_texts, shingled, strict=True))
        sets = [shingles_by_text[text] for text in texts]
        return sets, np.array([len(shingles) for shingles in sets])
