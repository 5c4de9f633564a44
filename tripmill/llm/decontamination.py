"""Detect benchmark contamination in documents with word-level Wu-Manber search."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.llm.corpus import broadcast_model, select_texts
from tripmill.llm.words import (
    SPLIT_ON_PUNCTUATION,
    SPANS_TYPE,
    WordBatch,
    group_by_segment,
    lengths_to_segment_ids,
    concat_ranges,
    slice_text_batches,
)
from tripmill.llm.wu_manber import WuManber
from tripmill.operators.evaluation import materialize_with_metrics
from tripmill.operators.joins import materialize_lookup
from tripmill.sources.tables import empty_dataframe

_MATCH_FIELDS = f"spans {SPANS_TYPE}, item_ids array<string>"
_SEARCH_RESULT_SCHEMA = f"id long, n_words long, n_hit long, {_MATCH_FIELDS}"


@dataclass(frozen=True)
class Rules:
    """Window length, benchmark column names and the benchmark bytes to search for per pass."""

    window_words: int = 10
    item_id_col: str = "item_id"
    item_text_col: str = "text"
    part_bytes: int = 8 * 1024 * 1024

    def __post_init__(self):
        if self.window_words < 1:
            raise ValueError("a window needs at least one word")


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    rules: Rules = Rules(),
) -> DataFrame:
    """Return each row's id, `n_words`, `n_hit`, matched word `spans` and matched `item_ids`.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window
    is any `window_words` consecutive words of an item, or the whole item if it is shorter. A
    document word matches if it is part of an occurrence of a window. Item ids sort as strings.

    The search uses broadcast tables to avoid shuffling the corpus. A benchmark larger than
    `part_bytes` is hash-partitioned into shards of about that size, with one pass per shard.

    Null and empty texts have no words in either input, and long texts are not truncated. Duplicate
    documents and those with a null id each produce a row. Item ids are deduplicated; an item with
    a null id still matches but is not listed. An empty benchmark matches nothing.
    """
    texts_df = select_texts(documents, id_col, text_col)
    prepared_df, windows = _prepare_last_pass(texts_df, benchmark, rules)
    results_df = prepared_df.mapInArrow(
        partial(_search, windows), _SEARCH_RESULT_SCHEMA
    )
    item_ids = F.sort_array(F.array_compact("item_ids")).alias("item_ids")
    return results_df.select(
        F.col("id").alias(id_col), "n_words", "n_hit", "spans", item_ids
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    rules: Rules = Rules(),
) -> DataFrame:
    """Keep the rows where `find_contamination` finds no match, preserving all columns."""
    texts_df = documents.select(F.struct("*"), F.col(text_col).cast("string")).toDF(
        "row", "text"
    )
    prepared_df, windows = _prepare_last_pass(texts_df, benchmark, rules)

    @F.arrow_udf("long")
    def count_matched_words(
        text: pa.Array, spans: pa.Array, item_ids: pa.Array
    ) -> pa.Array:
        columns = {
            "id": pa.nulls(len(text)),
            "text": text,
            "spans": spans,
            "item_ids": item_ids,
        }
        counts = [
            batch["n_hit"] for batch in _search(windows, [pa.record_batch(columns)])
        ]
        return pa.chunked_array(counts, pa.int64()).combine_chunks()

    return prepared_df.filter(
        count_matched_words("text", "spans", "item_ids") == 0
    ).select("row.*")


def _prepare_last_pass(
    texts_df: DataFrame, benchmark: DataFrame, rules: Rules
) -> tuple[DataFrame, Broadcast]:
    """Join each text to its matches from all but one benchmark shard, and broadcast that shard."""
    spark = texts_df.sparkSession
    items_df = benchmark.select(
        F.col(rules.item_id_col).cast("string").alias("id"),
        F.col(rules.item_text_col).cast("string").alias("text"),
    )
    total_bytes = F.zeroifnull(F.sum(F.octet_length(F.concat_ws(" ", "id", "text"))))
    items_df, metrics = materialize_with_metrics(items_df.distinct(), size=total_bytes)
    shard_count = max(1, math.ceil(metrics["size"] / rules.part_bytes))

    def broadcast_shard_index(shard: int) -> Broadcast:
        shard_df = items_df.filter(
            F.pmod(F.xxhash64("id", "text"), F.lit(shard_count)) == shard
        )
        return broadcast_model(
            spark, _BenchmarkIndex(shard_df.toArrow(), rules.window_words)
        )

    def join_matches(matches_df: DataFrame) -> DataFrame:
        return texts_df.join(
            matches_df, F.xxhash64("text") == F.col("key"), "left"
        ).drop("key")

    prepared_df = join_matches(empty_dataframe(spark, f"key long, {_MATCH_FIELDS}"))
    for shard in range(1, shard_count):
        keyed_df = prepared_df.select(
            F.xxhash64("text").alias("id"), "text", "spans", "item_ids"
        )
        results_df = keyed_df.mapInArrow(
            partial(_search, broadcast_shard_index(shard)), _SEARCH_RESULT_SCHEMA
        ).filter("n_hit > 0")
        matches_df = results_df.select(
            F.col("id").alias("key"), "spans", "item_ids"
        ).dropDuplicates(["key"])
        prepared_df = join_matches(materialize_lookup(matches_df))
    return prepared_df, broadcast_shard_index(0)


class _BenchmarkIndex:
    """Index of benchmark windows, with tables per length so short items don't slow the rest."""

    def __init__(self, items: pa.Table, window_words: int):
        words = WordBatch(items["text"].combine_chunks(), SPLIT_ON_PUNCTUATION)
        self._item_ids = items["id"].combine_chunks()
        self._symbols = {
            word: code for code, word in enumerate(words.distinct.to_pylist())
        }
        self._tables: list[tuple[WuManber, pa.ListArray]] = []
        lengths = np.minimum(words.counts, window_words)
        for length in np.unique(lengths[lengths > 0]):
            window_counts = np.where(lengths == length, words.counts - length + 1, 0)
            all_windows = np.lib.stride_tricks.sliding_window_view(words.codes, length)
            windows = all_windows[concat_ranges(words.bounds[:-1], window_counts)]
            patterns, pattern_indices = np.unique(windows, axis=0, return_inverse=True)
            pattern_indices, item_indices = _distinct_pairs(
                pattern_indices, lengths_to_segment_ids(window_counts)
            )
            items_by_pattern = group_by_segment(
                pa.array(item_indices), pattern_indices, len(patterns)
            )
            self._tables.append((WuManber(patterns), items_by_pattern))

    def occurrences(
        self, words: WordBatch
    ) -> Iterator[tuple[np.ndarray, np.ndarray, pa.Array]]:
        """Yield matched word positions, plus parallel arrays of text indices and item ids."""
        vocabulary = words.distinct.to_numpy(zero_copy_only=False)
        symbols = np.array(
            [self._symbols.get(word, -1) for word in vocabulary], np.int32
        )
        symbols = symbols[words.codes]
        for matcher, items_by_pattern in self._tables:
            starts, pattern_indices = matcher.find(symbols)
            text_indices = np.searchsorted(words.bounds, starts, "right") - 1
            in_bounds = starts + matcher.length <= words.bounds[text_indices + 1]
            text_indices, pattern_indices = _distinct_pairs(
                text_indices[in_bounds], pattern_indices[in_bounds]
            )
            item_lists = items_by_pattern.take(pattern_indices)
            text_indices, item_indices = _distinct_pairs(
                text_indices[_parent_indices(item_lists)],
                item_lists.flatten().to_numpy(),
            )
            yield starts[in_bounds, None] + np.arange(
                matcher.length
            ), text_indices, self._item_ids.take(item_indices)


def _search(
    windows: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Search for the broadcast windows and merge the matches into each row's spans and item ids."""
    for batch in slice_text_batches(batches):
        words = WordBatch(batch["text"], SPLIT_ON_PUNCTUATION)
        is_match = np.zeros(len(words.codes), np.bool_)
        spans = batch["spans"].flatten()
        span_starts = (
            words.bounds[_parent_indices(batch["spans"])]
            + spans.field("first_word").to_numpy()
        )
        is_match[concat_ranges(span_starts, spans.field("n_words").to_numpy())] = True
        item_ids = [
            set(existing_ids or ()) for existing_ids in batch["item_ids"].to_pylist()
        ]
        for positions, text_indices, matched_ids in windows.value.occurrences(words):
            is_match[positions] = True
            for text_index, item_id in zip(
                text_indices, matched_ids.to_pylist(), strict=True
            ):
                item_ids[text_index].add(item_id)
        yield pa.record_batch(
            {
                "id": batch["id"],
                "n_words": words.counts,
                "n_hit": np.diff(
                    np.searchsorted(np.flatnonzero(is_match), words.bounds)
                ),
                "spans": words.runs(is_match),
                "item_ids": pa.array(map(list, item_ids), pa.list_(pa.string())),
            }
        )


def _parent_indices(lists: pa.ListArray) -> np.ndarray:
    return lengths_to_segment_ids(pc.list_value_length(lists).fill_null(0).to_numpy())


def _distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate and sort pairs from two arrays of integers small enough to pack into an int64."""
    return np.divmod(np.unique(first.astype(np.int64) << 32 | second), 2**32)
