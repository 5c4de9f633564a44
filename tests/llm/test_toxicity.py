"""Test the conditional random field against brute force, and toxicity scoring on held-out data."""

import random
from itertools import pairwise, product

import numpy as np
import pytest

from tests.llm.texts import (
    EDGE_CASE_DOCUMENTS,
    replace_random_words,
    make_dataframe,
    generate_text,
    read_rows,
)
from tripmill.llm import crf
from tripmill.llm.jobs import toxicity_scores
from tripmill.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity

# Made-up insults.
INSULTS = ["grobnik", "zarfling", "quëxo"]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    labels = [(doc_id, int(doc_id % 8 == 0)) for doc_id in range(400)]
    rows = [
        (doc_id, replace_random_words(rng, generate_text(rng, 80), 3 * toxic, INSULTS))
        for doc_id, toxic in labels
    ]
    # Duplicates of a toxic document must not cause its harmless words to be learned as toxic.
    rows += [(1000 + i, f"{rows[0][1]} harmless") for i in range(30)]
    labels += [(1000 + i, 1) for i in range(30)]
    labels += [(9001, 1), (9002, None), (None, 1), (-1, 1)]
    return fit_toxicity(
        make_dataframe(spark, rows + EDGE_CASE_DOCUMENTS),
        make_dataframe(spark, labels * 2, "labels"),
    )


@pytest.mark.parametrize("coupling", [-2.0, 0.0, 5.0])
def test_marginals_match_brute_force_enumeration(coupling, monkeypatch):
    monkeypatch.setattr(crf, "_LANE_TOKENS", 3)
    offsets = np.array([0, 0, 1, 11, 11, 16])
    emissions = np.random.default_rng(2).normal(-2, 2, 16)
    unary_probs, pair_probs = crf.marginals(emissions, coupling, offsets)
    for start, stop in pairwise(np.unique(offsets)):
        taggings = np.array(list(product([0, 1], repeat=stop - start)))
        both_toxic = np.pad(taggings[:, :-1] * taggings[:, 1:], [(0, 0), (0, 1)])
        potentials = np.exp(
            taggings @ emissions[start:stop] + coupling * both_toxic.sum(axis=1)
        )
        assert unary_probs[start:stop] == pytest.approx(
            potentials @ taggings / potentials.sum()
        )
        assert pair_probs[start:stop] == pytest.approx(
            potentials @ both_toxic / potentials.sum()
        )


def test_toxic_spans_use_code_point_offsets(spark, model):
    text = "😀 vé Grobnik, zarfling! harmless bado (quëxo)"
    ((_, score, spans),) = score_toxicity(
        make_dataframe(spark, [(1, text)]), model
    ).collect()
    assert score > 0.7
    assert [text[span.start : span.end] for span in spans] == [
        "Grobnik, zarfling",
        "quëxo",
    ]


def test_drop_toxic_keeps_edge_cases_and_detects_insults_at_end_of_long_text(
    spark, model
):
    long_toxic_row = (1, EDGE_CASE_DOCUMENTS[-1][1] + " grobnik zarfling" * 200)
    documents = make_dataframe(
        spark,
        [*EDGE_CASE_DOCUMENTS, *EDGE_CASE_DOCUMENTS, (None, "bado"), long_toxic_row],
    )
    filtered_df = drop_toxic(documents, model)
    assert filtered_df.columns == documents.columns
    assert documents.exceptAll(filtered_df).select("doc_id").collect() == [(1,)]


def test_learns_context_dependent_toxicity_from_token_labels(spark):
    rng, rows, labels = random.Random(3), [], []
    for doc_id in range(200):
        rows.append(
            (
                doc_id,
                f"{generate_text(rng, 5)} {'grobnik' if doc_id % 2 else 'green'} face lo",
            )
        )
        labels.append((doc_id, doc_id % 2, [5, 6] if doc_id % 2 else None))
    labels = spark.createDataFrame(labels, "doc_id long, toxic int, words array<int>")
    model = fit_toxicity(make_dataframe(spark, rows), labels, tokens_col="words")
    scored = score_toxicity(
        make_dataframe(spark, [(1, "ba grobnik face"), (2, "ba green face")]), model
    )
    assert [[span[:2] for span in row.spans] for row in sorted(scored.collect())] == [
        [(1, 2)],
        [],
    ]


def test_scores_are_neutral_without_labels(spark):
    documents = make_dataframe(spark, EDGE_CASE_DOCUMENTS)
    model = fit_toxicity(documents, make_dataframe(spark, [], "labels"))
    assert {row.score for row in score_toxicity(documents, model).collect()} == {0.5}


def test_classifies_held_out_documents(spark, medium_tables):
    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_rows(medium_tables, "labels")
    }
    scored = toxicity_scores(spark, medium_tables).filter("held_out").collect()
    predictions = {
        label: [r.predicted for r in scored if true_labels.get(r.doc_id) == label]
        for label in (0, 1)
    }
    assert np.mean(predictions[1]) >= 0.85
    assert np.mean(predictions[0]) <= 0.01
