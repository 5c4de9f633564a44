"""Tests for exchange clustering and the class-based language model."""

import math
import random
from collections import Counter
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.texts import (
    EDGE_CASE_DOCUMENTS,
    make_dataframe,
    generate_text,
    split_words,
)
from tripmill.llm.class_lm import fit_class_model, score_texts
from tripmill.llm.class_ngrams import encode_ngrams, smoothed_transitions
from tripmill.llm.exchange import count_class_bigrams, exchange_classes
from tripmill.llm.jobs import language_model_scores


def log_likelihood(bigrams: np.ndarray, classes: np.ndarray) -> float:
    joint = count_class_bigrams(bigrams, classes, classes.max() + 1)
    independent = np.outer(joint.sum(axis=1), joint.sum(axis=0))
    return (joint[joint > 0] * np.log(joint[joint > 0] / independent[joint > 0])).sum()


def count_bigrams(sequence: np.ndarray) -> np.ndarray:
    bigrams = np.zeros((sequence.max() + 1,) * 2)
    np.add.at(bigrams, (np.roll(sequence, 1), sequence), 1)
    return bigrams


def test_words_with_same_context_share_a_class():
    sentences = np.random.default_rng(1).integers([1, 5, 9, 0], [5, 9, 13, 1], (500, 4))
    classes = exchange_classes(count_bigrams(sentences.ravel()), 4)
    assert classes[0] == 0
    assert sorted(map(set, classes[1:].reshape(3, 4).tolist()), key=min) == [
        {1},
        {2},
        {3},
    ]


def test_exchange_clustering_converges_to_local_optimum():
    bigrams = count_bigrams(np.random.default_rng(2).zipf(1.5, 3000) % 20)
    classes = exchange_classes(bigrams, 5, max_sweeps=100)
    for word_index, class_index in np.ndindex(19, 4):
        reassigned = classes.copy()
        reassigned[word_index + 1] = class_index + 1
        assert (
            log_likelihood(bigrams, reassigned)
            <= log_likelihood(bigrams, classes) + 1e-5
        )


@pytest.mark.usefixtures("no_broadcasts")
def test_scores_match_reference_for_any_broadcast_size(spark):
    rng = random.Random(3)
    train_rows = [
        (doc_id, generate_text(rng, 50)) for doc_id in range(40)
    ] + EDGE_CASE_DOCUMENTS[:-1] * 2
    rows = [*train_rows, EDGE_CASE_DOCUMENTS[-1], (None, "never Seen ba")]
    options = {"class_count": 6, "frequent_words": 20, "endings": 9, "order": 2}
    model = fit_class_model(make_dataframe(spark, train_rows), **options)

    sentences = {row[0]: [*split_words(row[1]), ""] for row in rows}
    vocab = sorted(set(chain(*sentences.values())))
    token_classes = dict(
        zip(vocab, model.classes.of(pa.array(vocab).cast(pa.binary())), strict=True)
    )
    train_tokens = [token for row in train_rows for token in sentences[row[0]]]
    counts = Counter(train_tokens)
    class_bigrams = Counter(pairwise(map(token_classes.get, ["", *train_tokens])))
    class_counts = Counter(map(token_classes.get, train_tokens))
    type_counts = Counter(map(token_classes.get, counts))

    def log_probability(prev_token: str, token: str) -> float:
        prev_class = token_classes[prev_token]
        curr_class = token_classes[token]
        transition = (class_bigrams[prev_class, curr_class] + 1) / (
            class_counts[prev_class] + 6
        )
        return math.log10(
            transition
            * (counts[token] + 1)
            / (class_counts[curr_class] + type_counts[curr_class] + 1)
        )

    assert (model.tokens, model.types) == (len(train_tokens), len(counts))
    for broadcast_size in (0, 30, 10_000):
        scored = score_texts(
            make_dataframe(spark, rows), model, shared_tokens=broadcast_size
        ).collect()
        assert Counter(row.doc_id for row in scored) == Counter(row[0] for row in rows)
        for row in scored:
            tokens = sentences[row.doc_id]
            unigram_score = sum(
                math.log10((counts[t] + 1) / (len(train_tokens) + len(counts) + 1))
                for t in tokens
            )
            score = sum(log_probability(*pair) for pair in pairwise(["", *tokens]))
            num_known = sum(token in counts for token in tokens)
            assert row[1:] == pytest.approx(
                (
                    len(tokens),
                    num_known,
                    unigram_score,
                    score,
                    10 ** (-score / len(tokens)),
                )
            )


def test_ngram_history_resets_at_document_boundaries():
    classes = np.array([1, 2, 3, 0, 0, 4, 0])
    assert encode_ngrams(classes, 10, 3).tolist() == [1, 12, 123, 230, 0, 4, 40]


@pytest.mark.parametrize("order", [2, 3, 4])
@pytest.mark.parametrize("mean_count", [0, 0.3, 50])
def test_transition_probabilities_are_positive_and_sum_to_one(order, mean_count):
    transitions = smoothed_transitions(
        np.random.default_rng(4).poisson(mean_count, (5,) * order)
    )
    assert transitions.shape == (5,) * order and (transitions > 0).all()
    assert transitions.sum(axis=-1) == pytest.approx(1)


def test_trigrams_capture_longer_context_and_score_documents_independently(spark):
    train_rows = (
        list(enumerate(["left and right", "up and down"] * 50))
        + EDGE_CASE_DOCUMENTS[:3]
    )
    eval_rows = [
        (1, "left and right"),
        (2, "left and down"),
        (3, None),
        (4, "left and right"),
    ]

    def fit_and_score(order: int) -> list[float]:
        model = fit_class_model(
            make_dataframe(spark, train_rows), class_count=6, order=order
        )
        scored = score_texts(
            make_dataframe(spark, eval_rows).coalesce(1), model
        ).collect()
        return [row.score for row in sorted(scored)]

    bigram_scores = fit_and_score(2)
    trigram_scores = fit_and_score(3)
    assert bigram_scores[0] == pytest.approx(bigram_scores[1])
    assert (
        trigram_scores[0] > bigram_scores[0]
        and trigram_scores[1] < bigram_scores[1] - 1
    )
    assert trigram_scores[0] == pytest.approx(trigram_scores[3])


def test_class_model_outperforms_unigrams_on_held_out_documents(spark, medium_tables):
    scores = language_model_scores(spark, medium_tables).where("held_out").toPandas()
    assert (scores.score - scores.base_score).sum() / scores.n_tokens.sum() > 0.15
