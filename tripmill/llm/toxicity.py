"""Toxic span detection and document scoring with a linear-chain conditional random field (CRF).

The CRF is trained on token-level tags. If only document labels are available, tags are derived by
weak supervision: a token is tagged if it is in a toxic document and the word or one of its prefixes
is a cue, i.e. a feature that is significantly overrepresented in toxic documents. There is no
built-in word list, so the model can be trained on any language.
"""

import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.llm.corpus import (
    sample_by_hash,
    broadcast_model,
    select_texts,
    with_sample_texts,
)
from tripmill.llm.crf import LinearChainCrf, TokenSequences
from tripmill.llm.words import (
    SPLIT_ON_PUNCTUATION,
    SPANS_TYPE,
    WordBatch,
    hash_values,
    lookup_indices,
    mix_hashes,
    slice_text_batches,
)
from tripmill.operators.evaluation import materialize_with_metrics

_NUM_FEATURES = 2**20
_PREFIX_BYTES = (4, 5, 6, 7, 8)
_BATCH_BYTES = 192 * 1024

# Cue thresholds: minimum number of toxic documents, and minimum toxic-to-clean frequency ratio.
_MIN_CUE_DOCUMENTS = 3
_MIN_CUE_LIFT = 15


@dataclass(frozen=True)
class ToxicityModel:
    """A CRF tagger and the logistic regression weights that map its marginals to a text's score."""

    tagger: LinearChainCrf
    calibration: np.ndarray


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    tokens_col: str | None = None,
    max_documents: int = 6000,
    max_bytes: int = 16 * 1024 * 1024,
) -> ToxicityModel:
    """Train on a sample of the labelled documents, capped at `max_documents` and `max_bytes`.

    `labels` has the id and a label of 0 or 1. To train on token-level annotations, set `tokens_col`
    to the column with the zero-based indices of the toxic tokens. A quarter of the sample is
    reserved for toxic documents, and scores are reweighted to the true class distribution.

    Null labels and labels without a matching document are ignored; conflicting labels resolve to 1.
    Without labels or discriminative features, all texts get the same score, near the base rate.
    """
    texts = select_texts(documents, id_col, text_col)
    token_indices = F.col(tokens_col) if tokens_col else F.lit(None)
    valid_labels, metrics = materialize_with_metrics(
        labels.select(
            F.col(id_col).cast("long").alias("id"),
            F.col(label_col).cast("boolean").alias("toxic"),
            token_indices.cast("array<long>").alias("marked"),
        )
        .dropna(subset=["toxic"])
        .join(texts, "id", "left_semi")
        .groupBy("id")
        .agg(F.max("toxic").alias("toxic"), F.max("marked").alias("marked")),
        toxic=F.count_if("toxic"),
        rows=F.count("*"),
    )
    toxic = sample_by_hash(valid_labels.filter("toxic"), max_documents // 4)
    clean = sample_by_hash(
        valid_labels.filter(~F.col("toxic")), max_documents - max_documents // 4
    )
    sample = with_sample_texts(toxic.union(clean), texts, max_bytes)
    toxic_share = (metrics["toxic"] + 1) / (metrics["rows"] + 2)
    train = partial(_train_in_task, toxic_share, tokens_col is not None)
    sorted_sample = sample.coalesce(1).sortWithinPartitions(F.hash("id"), "id")
    # Collect via Arrow: as rows, the multi-MB model would be copied many times on the driver heap.
    model_rows = sorted_sample.mapInArrow(train, "model binary").toArrow().to_pylist()
    return (
        pickle.loads(model_rows[0]["model"])
        if model_rows
        else _untrained_model(toxic_share)
    )


def score_toxicity(
    documents: DataFrame,
    model: ToxicityModel,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, its `score` from 0 to 1 and the `spans` with toxic probability > 0.5.

    Scoring uses only the text, without truncation. Null and empty texts score like any text with no
    toxic words. Duplicate rows and rows with a null id are all scored; empty input returns no rows.
    """
    score = partial(_score_batches, broadcast_model(documents.sparkSession, model))
    schema = f"id long, score double, spans {SPANS_TYPE}"
    scored = select_texts(documents, id_col, text_col).mapInArrow(score, schema)
    return scored.withColumnRenamed("id", id_col)


def drop_toxic(
    documents: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.7,
    text_col: str = "text",
) -> DataFrame:
    """Keep the rows that score below the threshold. Preserves all columns and does not shuffle."""
    model_broadcast = broadcast_model(documents.sparkSession, model)

    @F.arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        scored = _score_batches(
            model_broadcast,
            [pa.record_batch({"id": pa.nulls(len(texts)), "text": texts})],
        )
        return pa.chunked_array(
            [batch["score"] for batch in scored], pa.float64()
        ).combine_chunks()

    return documents.filter(toxicity(F.col(text_col).cast("string")) < threshold)


def _score_batches(
    model: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        words = WordBatch(batch["text"], SPLIT_ON_PUNCTUATION)
        marginals, _ = model.value.tagger.marginals(_featurize_tokens(words))
        scores = _sigmoid(_pool_marginals(words, marginals) @ model.value.calibration)
        yield pa.record_batch(
            {"id": batch["id"], "score": scores, "spans": words.runs(marginals > 0.5)}
        )


def _hash_features(words: WordBatch) -> np.ndarray:
    """Hash each distinct word and its prefixes, which generalize to inflected and unseen forms."""
    word_hashes = hash_values(words.distinct)
    leading_bytes = (
        pc.binary_slice(words.distinct, 0, 8)
        .to_numpy(zero_copy_only=False)
        .astype("S8")
    )
    lengths = pc.binary_length(words.distinct).to_numpy()
    prefixes = [
        np.where(
            lengths >= size,
            leading_bytes.view("<u8") & np.uint64(256**size - 1),
            word_hashes + size,
        )
        for size in _PREFIX_BYTES
    ]
    return mix_hashes(np.column_stack([word_hashes, *prefixes]))


def _featurize_tokens(words: WordBatch) -> TokenSequences:
    return TokenSequences(
        (_hash_features(words) % _NUM_FEATURES).astype(np.int32),
        words.codes,
        words.bounds,
    )


def _pool_marginals(words: WordBatch, marginals: np.ndarray) -> np.ndarray:
    """Pool each text's marginals into three features: intercept, toxicity presence and density.

    Marginals are squared, so low probabilities do not accumulate over a long, clean text. Presence
    has the wider range, so calibration relies on it unless the labels show that density matters.
    """
    sum_squares = np.bincount(words.owners, marginals**2, len(words.counts))
    density = 1000 * sum_squares / np.maximum(words.counts, 100)
    presence = 10 * sum_squares / (1 + sum_squares)
    return np.column_stack([np.ones(len(sum_squares)), presence, np.log1p(density)])


def _untrained_model(toxic_share: float) -> ToxicityModel:
    prior = np.array([np.log(toxic_share / (1 - toxic_share)), 0.0, 0.0])
    return ToxicityModel(LinearChainCrf(_NUM_FEATURES), prior)


def _train_in_task(
    toxic_share: float, tokens_marked: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Train on an executor, since training needs about 15 times the sample size in memory."""
    if sample := list(filter(len, batches)):
        model = _train(pa.Table.from_batches(sample), toxic_share, tokens_marked)
        yield pa.record_batch({"model": [cloudpickle.dumps(model)]})


def _train(sample: pa.Table, toxic_share: float, tokens_marked: bool) -> ToxicityModel:
    batches, words = _tokenize_sample(
        sample.filter(_is_novel(_tokenize_sample(sample)[1]))
    )
    labels = [batch["toxic"].to_numpy(zero_copy_only=False) for batch in batches]
    model = _untrained_model(toxic_share)
    sequences = [_featurize_tokens(batch) for batch in words]
    tagger, prior = model.tagger, model.calibration
    tags = (
        map(_tags_from_annotations, batches, words)
        if tokens_marked
        else _tags_from_cues(words, labels)
    )
    tagger.fit(list(zip(sequences, tags, strict=True)))
    features = [
        _pool_marginals(batch, tagger.marginals(tokens)[0])
        for batch, tokens in zip(words, sequences)
    ]
    return ToxicityModel(
        tagger, _calibrate(np.vstack(features), np.concatenate(labels), prior)
    )


def _tokenize_sample(sample: pa.Table) -> tuple[list[pa.RecordBatch], list[WordBatch]]:
    batches = list(
        slice_text_batches(sample.combine_chunks().to_batches(), _BATCH_BYTES)
    )
    return batches, [
        WordBatch(batch["text"], SPLIT_ON_PUNCTUATION) for batch in batches
    ]


def _is_novel(words: list[WordBatch]) -> np.ndarray:
    """Return a mask excluding near-duplicates of earlier texts, whose words would all become cues."""
    seen = np.zeros(1 + 16 * sum(len(batch.codes) for batch in words), np.bool_)
    is_novel = []
    for batch in words:
        hashes = batch.hashes()
        trigram_hashes = mix_hashes(mix_hashes(hashes) + np.roll(hashes, -1)) + np.roll(
            hashes, -2
        )
        for buckets in np.split(trigram_hashes % len(seen), batch.bounds[1:-1]):
            is_novel.append(len(buckets) < 20 or seen[buckets].mean() <= 0.5)
            seen[buckets] = True
    return np.array(is_novel)


def _tags_from_annotations(piece: pa.RecordBatch, words: WordBatch) -> np.ndarray:
    tags = np.zeros(len(words.codes), np.bool_)
    for start, count, token_indices in zip(
        words.bounds, words.counts, piece["marked"].to_pylist()
    ):
        tags[
            [start + index for index in token_indices or () if index in range(count)]
        ] = True
    return tags


def _tags_from_cues(
    words: list[WordBatch], labels: list[np.ndarray]
) -> Iterator[np.ndarray]:
    cues = _select_cues(words, labels)
    for batch, is_toxic in zip(words, labels, strict=True):
        yield np.isin(_hash_features(batch), cues).any(axis=1)[batch.codes] & is_toxic[
            batch.owners
        ]


def _select_cues(words: list[WordBatch], labels: list[np.ndarray]) -> np.ndarray:
    """Select cue features with a likelihood-ratio test, corrected for multiple comparisons.

    Within a text, a feature is counted once per distinct word that has it.
    """
    candidates = _frequent_features(words, labels)
    counts = np.zeros((2, len(candidates) + 1))
    totals = np.zeros(2)
    for batch, is_toxic in zip(words, labels, strict=True):
        features = _hash_features(batch)
        indices = lookup_indices(
            pa.array(features.ravel()), pa.array(candidates)
        ).reshape(features.shape)
        text_indices, codes = np.divmod(
            pc.unique(batch.owners << 32 | batch.codes).to_numpy(), 2**32
        )
        for label in (0, 1):
            occurrences = indices[codes[is_toxic[text_indices] == label]]
            counts[label] += np.bincount(
                occurrences.ravel(), minlength=len(candidates) + 1
            )
            totals[label] += len(occurrences)
    if not totals.all():
        return candidates[:0]
    observed = counts[:, :-1]
    class_priors = totals[:, None] / totals.sum()
    log_likelihood_ratio = (
        observed
        * np.log(np.maximum(observed, 1) / (observed.sum(axis=0) * class_priors))
    ).sum(axis=0)
    clean_freq, toxic_freq = observed / class_priors
    return candidates[
        (toxic_freq >= _MIN_CUE_LIFT * clean_freq)
        & (log_likelihood_ratio >= np.log1p(2 * len(candidates)))
    ]


def _frequent_features(words: list[WordBatch], labels: list[np.ndarray]) -> np.ndarray:
    doc_features = [np.zeros(0, np.uint64)]
    for batch, is_toxic in zip(words, labels, strict=True):
        features, doc_codes = _hash_features(batch), np.split(
            batch.codes, batch.bounds[1:-1]
        )
        doc_features += [
            np.unique(features[codes]) for codes in compress(doc_codes, is_toxic)
        ]
    features, doc_freq = np.unique(np.concatenate(doc_features), return_counts=True)
    return features[doc_freq >= _MIN_CUE_DOCUMENTS]


def _calibrate(
    features: np.ndarray, labels: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression by Newton's method, with weak L2 shrinkage towards the prior."""
    target_share = np.where(labels, _sigmoid(prior[0]), _sigmoid(-prior[0]))
    sample_weights = target_share / np.where(labels, labels.mean(), 1 - labels.mean())
    weights = np.zeros(len(prior))
    ridge = 0.5 * np.eye(len(prior))
    for _ in range(50):
        scores = _sigmoid(features @ weights)
        gradient = features.T @ (sample_weights * (labels - scores)) - ridge @ (
            weights - prior
        )
        hessian = (
            features.T * (sample_weights * scores * (1 - scores)) @ features + ridge
        )
        weights += np.linalg.solve(hessian, gradient)
    return weights


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
