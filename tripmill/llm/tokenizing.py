"""Encode batches of texts as token ids using a tokenizer file from the `tokenizers` library."""

import json
import string
from functools import cached_property
from itertools import batched, chain, repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tripmill.llm.words import lengths_to_offsets, concat_ranges

# A worker's cache is cleared when its word count or token id count exceeds these limits.
MEMO_WORDS = 1_000_000
MAX_CACHED_IDS = 16_000_000

# Uncached words are encoded in batches, joined by a rare separator that marks the word boundaries.
_WORDS_PER_BATCH = 256
_SEPARATOR = "~"

_WHITESPACE = b" \t\n\r"
_SPACE, _LETTER, _MARK, _OTHER = range(4)

# Normalisers that act within words, and pre-tokenisers that drop spaces and split before punctuation.
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "NFKC"},
    {"type": "NFKD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WHITESPACE_PRE_TOKENIZERS = (
    {"type": "Whitespace"},
    {"type": "BertPreTokenizer"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)


class TextEncoder:
    """Encodes full texts without special tokens, padding or truncation. Null is treated as empty.

    If the tokenizer config shows that words and trailing punctuation are tokenized independently,
    each distinct word is encoded once and cached. This is several times faster and produces the
    same token ids.
    """

    def __init__(self, tokenizer_file: str):
        config = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
        self._definition = json.dumps(config | {"padding": None, "truncation": None})
        self.by_word = _encodes_words_independently(config)
        self.greatest_id = max(
            Tokenizer.from_str(self._definition).get_vocab().values()
        )
        self._kinds = _classify_bytes(config)
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        texts = texts.fill_null("")
        if not self.by_word:
            return self._encode_each(texts.to_pylist())
        words, word_offsets = self._cut(texts)
        dict_encoded = words.dictionary_encode()
        cache_indices = self._remember(
            dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        )
        starts = self._bounds[cache_indices]
        stops = self._bounds[cache_indices + 1]
        codes = dict_encoded.indices.to_numpy()
        lengths = (stops - starts)[codes]
        return (
            self._ids[concat_ranges(starts[codes], lengths)],
            lengths_to_offsets(lengths)[word_offsets],
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self._definition)

    @cached_property
    def _divider_ids(self) -> np.ndarray:
        return self._encode_each([_SEPARATOR])[0]

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split on whitespace and wherever punctuation follows a letter.

        Return the words and the word offsets that delimit each text.
        """
        text_bytes = texts.cast(pa.large_binary()).to_pylist()
        joined = b" ".join([b"", *text_bytes, b""])
        byte_classes = np.frombuffer(joined.translate(self._kinds), np.uint8)
        is_non_space = byte_classes != _SPACE
        is_split = (byte_classes[:-1] == _LETTER) & (byte_classes[1:] == _MARK)
        starts = np.flatnonzero(is_split | (is_non_space[:-1] < is_non_space[1:]))
        ends = np.flatnonzero(is_split | (is_non_space[:-1] > is_non_space[1:]))
        buffers = map(
            pa.py_buffer,
            [lengths_to_offsets(ends - starts), joined.translate(None, _WHITESPACE)],
        )
        words = pa.Array.from_buffers(pa.large_string(), len(starts), [None, *buffers])
        return words, np.searchsorted(
            starts, lengths_to_offsets([len(text) + 1 for text in text_bytes])
        )

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = [encoding.ids for encoding in encodings]
        offsets = lengths_to_offsets(np.fromiter(map(len, ids), np.int64, len(ids)))
        return np.fromiter(chain.from_iterable(ids), np.uint32, offsets[-1]), offsets

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count of each word.

        Encoding the words as one joined text costs half as much as encoding them separately.
        """
        ids, _ = self._encode_each([f" {_SEPARATOR} ".join(["", *words, ""])])
        separator_indices = (
            np.flatnonzero(ids == self._divider_ids)
            if len(self._divider_ids) == 1
            else []
        )
        if len(separator_indices) == len(words) + 1:
            return np.delete(ids, separator_indices), np.diff(separator_indices) - 1
        ids, offsets = self._encode_each(words)
        return ids, np.diff(offsets)

    def _remember(self, words: np.ndarray) -> np.ndarray:
        """Return the cache index of each distinct word, encoding and caching any misses."""
        if len(self._entries) > MEMO_WORDS or len(self._ids) > MAX_CACHED_IDS:
            self._forget()
        cache_indices = np.fromiter(
            map(self._entries.get, words, repeat(-1)), np.int64, len(words)
        )
        misses = np.flatnonzero(cache_indices < 0)
        if not len(misses):
            return cache_indices
        batches = batched(words[misses], _WORDS_PER_BATCH)
        ids, counts = zip(
            *(self._encode_words(list(batch)) for batch in batches), strict=True
        )
        cache_indices[misses] = len(self._bounds) - 1 + np.arange(len(misses))
        self._bounds = np.append(
            self._bounds, len(self._ids) + np.concatenate(counts).cumsum()
        )
        self._ids = np.concatenate([self._ids, *ids])
        self._entries.update(
            zip(words[misses], cache_indices[misses].tolist(), strict=True)
        )
        return cache_indices

    def _forget(self) -> None:
        self._entries: dict[str, int] = {}
        self._ids, self._bounds = np.zeros(0, np.uint32), np.zeros(1, np.int64)


def _encodes_words_independently(config: dict) -> bool:
    def get_steps(stage: dict | None, steps_key: str) -> list[dict]:
        return stage.get(steps_key, [stage]) if stage else []

    pre_tokenizers = get_steps(config.get("pre_tokenizer"), "pretokenizers")
    normalizers = get_steps(config.get("normalizer"), "normalizers")
    added_tokens = config["added_tokens"]
    return (
        all(step in _LOCAL_NORMALIZERS for step in normalizers)
        and any(step in _WHITESPACE_PRE_TOKENIZERS for step in pre_tokenizers[:1])
        and all(step["type"] == "ByteLevel" for step in pre_tokenizers[1:])
        and all(
            token["content"].split() == [token["content"]] for token in added_tokens
        )
        and not any(
            token["single_word"] or token["normalized"] for token in added_tokens
        )
    )


def _classify_bytes(config: dict) -> bytes:
    """Build a lookup table classifying each byte as whitespace, letter, punctuation or other.

    Punctuation that occurs in added tokens is classified as other, so they are never split on it.
    """
    protected_chars = set("_").union(
        *(token["content"] for token in config["added_tokens"])
    )
    byte_classes = {
        ord(char): _MARK for char in string.punctuation if char not in protected_chars
    }
    byte_classes |= dict.fromkeys(_WHITESPACE, _SPACE) | dict.fromkeys(
        string.ascii_letters.encode(), _LETTER
    )
    return bytes(byte_classes.get(byte, _OTHER) for byte in range(256))
