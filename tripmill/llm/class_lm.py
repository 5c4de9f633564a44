"""A class-based n-gram language model (Brown et al., 1992) for scoring text fluency.

    P(word | previous words) = P(class | previous classes) * P(word | class)

Texts are split on ASCII whitespace, with A-Z lowercased and an end token appended. The vocabulary
is unbounded and stays in a DataFrame. For clustering, each frequent word is its own unit, while
rarer words are grouped by suffix and change class together. This lets a fixed-size matrix count
every token in the corpus, and also gives out-of-vocabulary words a class.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmill.llm.class_ngrams import encode_ngrams, smoothed_transitions
from tripmill.llm.corpus import broadcast_model, select_texts
from tripmill.llm.exchange import count_class_bigrams, exchange_classes
from tripmill.llm.words import (
    WordBatch,
    group_by_segment,
    lengths_to_segment_ids,
    lookup_indices,
    slice_text_batches,
)
from tripmill.operators.evaluation import materialize, materialize_with_metrics

# The end-of-text token is empty, so it cannot collide with a real word.
_END_TOKEN = b""
_SUFFIX_BYTES = 3
_MAX_BROADCAST_WORD_LENGTH = 64
# Cap the number of entries in the class transition table because it is broadcast.
_MAX_TRANSITIONS = 2**23
_PARTIAL_SCORE_SCHEMA = "id long, n_tokens long, known long, log_counts double, rest double, rare array<binary>"


@dataclass(frozen=True)
class UnitVocabulary:
    """Assigns unit IDs: frequent `words` (end token first), suffixes (`endings`), then a catch-all."""

    words: pa.Array
    endings: pa.Array

    def __len__(self) -> int:
        return len(self.words) + len(self.endings) + 1

    def of(self, tokens: pa.Array) -> np.ndarray:
        """Return the unit ID of each token."""
        word_ids = lookup_indices(tokens, self.words)
        suffixes = pc.binary_replace_slice(tokens, 0, -_SUFFIX_BYTES, b"")
        return np.where(
            word_ids < len(self.words),
            word_ids,
            word_ids + lookup_indices(suffixes, self.endings),
        )


@dataclass(frozen=True)
class WordClasses:
    """The class assignment of each unit, and the log10 class statistics used for scoring.

    `log_transitions` has one axis per n-gram position. Emissions use add-one smoothing, and each
    class reserves probability mass for one unknown word.
    """

    units: UnitVocabulary
    classes: np.ndarray
    log_transitions: np.ndarray
    log_masses: np.ndarray

    def of(self, tokens: pa.Array) -> np.ndarray:
        """Return the class of each token."""
        return self.classes[self.units.of(tokens)]


@dataclass(frozen=True)
class ClassModel:
    """A fitted model: the `count` per `token`, total `tokens` and `types`, and word classes."""

    vocabulary: DataFrame
    tokens: int
    types: int
    classes: WordClasses


def fit_class_model(
    documents: DataFrame,
    text_col: str = "text",
    class_count: int = 48,
    frequent_words: int = 1024,
    endings: int = 1024,
    order: int = 3,
) -> ClassModel:
    """Fit a model that predicts each token's class from the previous `order` - 1 classes.

    The first pass counts tokens and the second counts the bigrams used to cluster the units.
    If `order` is greater than 2, a third pass counts class n-grams.

    A null or empty text counts as one end token, and rows are not deduplicated. Frequency ties are
    broken lexicographically. Empty input produces a model with an empty vocabulary.
    """
    if class_count < 2:
        raise ValueError(
            "need a class for the end of a text and at least one for words"
        )
    if order < 2 or class_count**order > _MAX_TRANSITIONS:
        raise ValueError(
            f"need order >= 2, and class_count ** order <= {_MAX_TRANSITIONS}"
        )
    texts = documents.select(F.col(text_col).cast("string").alias("text"))
    partial_counts = texts.mapInArrow(_count_tokens, "token binary, count long")
    vocabulary, metrics = materialize_with_metrics(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count")),
        tokens=F.zeroifnull(F.sum("count")),
        types=F.count("*"),
    )
    units, types_per_unit = _select_units(
        vocabulary, metrics["types"], frequent_words, endings
    )
    bigrams = _count_ngrams(texts, units.of, len(units), 2)
    classes = exchange_classes(bigrams, class_count)
    ngrams = class_bigrams = count_class_bigrams(bigrams, classes, class_count)
    if order > 2:
        ngrams = _count_ngrams(
            texts, lambda tokens: classes[units.of(tokens)], class_count, order
        )
    transitions = smoothed_transitions(ngrams)
    class_masses = (
        class_bigrams.sum(axis=0)
        + np.bincount(classes, types_per_unit, class_count)
        + 1
    )
    word_classes = WordClasses(
        units, classes, np.log10(transitions), np.log10(class_masses)
    )
    return ClassModel(vocabulary, metrics["tokens"], metrics["types"], word_classes)


def score_texts(
    documents: DataFrame,
    model: ClassModel,
    id_col: str = "doc_id",
    text_col: str = "text",
    shared_tokens: int = 400_000,
) -> DataFrame:
    """Return each row's ID, `n_tokens`, `n_known`, `base_score`, `score` and `perplexity`.

    `score` is the log10 probability of the whole text, and `base_score` is the same under a unigram
    model with add-one smoothing. Counts for up to `shared_tokens` of the most frequent tokens are
    broadcast to avoid join skew from hot keys; the remaining tokens are joined with the vocabulary.
    `shared_tokens` does not affect the results.

    A null or empty text is scored as one end token. Duplicate rows and rows with a null ID each
    produce their own output row. Empty input returns no rows.
    """
    frequent_vocab = (
        _select_frequent_tokens(model.vocabulary, shared_tokens)
        .toArrow()
        .combine_chunks()
    )
    score_batches = partial(
        _compute_partial_scores,
        broadcast_model(documents.sparkSession, (model.classes, frequent_vocab)),
    )
    partial_scores = select_texts(documents, id_col, text_col).mapInArrow(
        score_batches, _PARTIAL_SCORE_SCHEMA
    )
    partial_scores = materialize(
        partial_scores.withColumn("row", F.monotonically_increasing_id())
    )
    rare_token_stats = (
        partial_scores.select("row", F.explode("rare").alias("token"))
        .join(model.vocabulary, "token")
        .groupBy("row")
        .agg(
            F.count("*").alias("rare_known"),
            F.sum(F.log10(F.col("count") + 1).cast("decimal(18, 15)")).alias(
                "rare_log_counts"
            ),
        )
    )
    log_counts = F.col("log_counts") + F.zeroifnull("rare_log_counts").cast("double")
    log_unigram_mass = float(np.log10(model.tokens + model.types + 1))
    return (
        partial_scores.join(rare_token_stats, "row", "left")
        .select(
            F.col("id").alias(id_col),
            "n_tokens",
            (F.col("known") + F.zeroifnull("rare_known")).alias("n_known"),
            (log_counts - F.col("n_tokens") * log_unigram_mass).alias("base_score"),
            (log_counts + F.col("rest")).alias("score"),
        )
        .withColumn("perplexity", F.pow(10, -F.col("score") / F.col("n_tokens")))
    )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct tokens, each token's index into them, and the token count per text.

    An end token is appended to each text and also serves as context for the next text's first word.
    """
    words = WordBatch(texts)
    distinct_tokens = pa.concat_arrays(
        [words.distinct, pa.array([_END_TOKEN], words.distinct.type)]
    )
    codes = np.insert(words.codes, words.bounds[1:], len(words.distinct))
    return distinct_tokens.cast(pa.binary()), codes, words.counts + 1


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        distinct_tokens, codes, _ = _tokenize(batch["text"])
        yield pa.record_batch({"token": distinct_tokens, "count": np.bincount(codes)})


def _select_units(
    vocabulary: DataFrame, vocab_size: int, frequent_words: int, endings: int
) -> tuple[UnitVocabulary, np.ndarray]:
    """Return the clustering units and the number of distinct tokens in each."""
    short_tokens = vocabulary.filter(
        F.length("token").between(1, _MAX_BROADCAST_WORD_LENGTH)
    )
    top_words = materialize(
        short_tokens.orderBy(F.desc("count"), "token").limit(frequent_words)
    )
    top_suffixes = (
        vocabulary.filter(F.length("token") > 0)
        .join(F.broadcast(top_words), "token", "left_anti")
        .groupBy(F.substring("token", -_SUFFIX_BYTES, _SUFFIX_BYTES).alias("ending"))
        .agg(F.sum("count").alias("count"), F.count("*").alias("types"))
        .orderBy(F.desc("count"), "ending")
        .limit(endings)
        .toArrow()
    )
    words = pa.array([_END_TOKEN, *sorted(top_words.toArrow()["token"].to_pylist())])
    type_counts = [
        min(1, vocab_size),
        *[1] * (len(words) - 1),
        *top_suffixes["types"].to_pylist(),
    ]
    return UnitVocabulary(words, top_suffixes["ending"].combine_chunks()), np.array(
        [*type_counts, vocab_size - sum(type_counts)]
    )


def _count_ngrams(
    texts: DataFrame,
    to_symbols: Callable[[pa.Array], np.ndarray],
    symbol_count: int,
    order: int,
) -> np.ndarray:
    """Count unit or class n-grams. Each task pre-aggregates into a fixed-size array."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(symbol_count**order, np.int64)
        for batch in slice_text_batches(batches):
            distinct_tokens, codes, _ = _tokenize(batch["text"])
            np.add.at(
                counts,
                encode_ngrams(to_symbols(distinct_tokens)[codes], symbol_count, order),
                1,
            )
        ngram_ids = np.flatnonzero(counts)
        yield from pa.table(
            {"ngram": ngram_ids, "count": counts[ngram_ids]}
        ).to_batches(100_000)

    partial_counts = texts.mapInArrow(count_partition, "ngram long, count long")
    total_counts = (
        partial_counts.groupBy("ngram").agg(F.sum("count").alias("count")).toArrow()
    )
    dense_counts = np.zeros(symbol_count**order)
    dense_counts[total_counts["ngram"].to_numpy()] = total_counts["count"].to_numpy()
    return dense_counts.reshape((symbol_count,) * order)


def _select_frequent_tokens(vocabulary: DataFrame, limit: int) -> DataFrame:
    """Select up to `limit` frequent tokens in whole frequency bands, avoiding a vocabulary sort."""
    short_tokens = vocabulary.filter(F.length("token") <= _MAX_BROADCAST_WORD_LENGTH)
    banded_tokens = short_tokens.withColumn("band", F.floor(8 * F.log2("count")))
    running_total = F.sum("count").over(Window.orderBy(F.desc("band")))
    bands = banded_tokens.groupBy("band").count().withColumn("running", running_total)
    bands = F.broadcast(bands.filter(F.col("running") <= limit))
    return banded_tokens.join(bands, "band", "left_semi").drop("band")


def _compute_partial_scores(
    model: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum all score terms except the counts of `rare` tokens, which are emitted for a later join."""
    word_classes, frequent_vocab = model.value
    frequent_tokens = frequent_vocab["token"].combine_chunks()
    frequent_counts = np.append(frequent_vocab["count"].to_numpy(), 0)
    log_class_terms = word_classes.log_transitions - word_classes.log_masses
    for batch in slice_text_batches(batches, 6 * 1024 * 1024):
        distinct_tokens, codes, lengths = _tokenize(batch["text"])
        counts = frequent_counts[lookup_indices(distinct_tokens, frequent_tokens)]
        row_indices = lengths_to_segment_ids(lengths)
        ngram_ids = encode_ngrams(
            word_classes.of(distinct_tokens)[codes],
            len(log_class_terms),
            log_class_terms.ndim,
        )
        is_rare = (counts == 0)[codes]
        yield pa.record_batch(
            {
                "id": batch["id"],
                "n_tokens": lengths,
                "known": lengths
                - np.bincount(row_indices[is_rare], minlength=len(lengths)),
                "log_counts": np.bincount(row_indices, np.log10(counts + 1)[codes]),
                "rest": np.bincount(row_indices, log_class_terms.ravel()[ngram_ids]),
                "rare": group_by_segment(
                    distinct_tokens.take(codes[is_rare]),
                    row_indices[is_rare],
                    len(lengths),
                ),
            }
        )
