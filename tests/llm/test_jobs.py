"""Tests for jobs against reference SQL and empty input, and for the pipeline on synthetic data."""

import random

import pytest

import corpus_pipeline
from tests.comparing import assert_same_rows, run_sql
from tests.llm.texts import (
    EDGE_CASE_DOCUMENTS,
    replace_random_words,
    make_dataframe,
    generate_text,
    write_tables,
)
from tripmill.definitions import get_job_sql
from tripmill.llm import jobs
from tripmill.operators.evaluation import materialize

JOBS_WITH_SQL = [
    jobs.nearest_vectors,
    jobs.near_duplicate_documents,
    jobs.benchmark_overlap,
]
JOBS_WITHOUT_SQL = [
    jobs.packed_token_ids,
    jobs.toxicity_scores,
    jobs.main_texts,
    jobs.archived_pages,
    jobs.language_model_scores,
    jobs.source_mix,
    jobs.secret_findings,
    corpus_pipeline.run,
]


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, small_tables, job):
    assert_same_rows(job(spark, small_tables), run_sql(get_job_sql(job), small_tables))


@pytest.mark.parametrize("job", JOBS_WITH_SQL + JOBS_WITHOUT_SQL)
def test_job_returns_no_rows_for_empty_tables(spark, tmp_path, job):
    assert job(spark, write_tables(tmp_path)).collect() == []


def test_each_stage_removes_exactly_the_expected_documents(spark, tmp_path):
    rng = random.Random(1)
    benchmark_text = generate_text(random.Random(2), 30)
    labels = [(doc_id, int(doc_id < 30)) for doc_id in range(200)]
    # "grobnik" is a made-up insult.
    texts = [
        replace_random_words(rng, generate_text(rng, 150), 3 * is_toxic, ["grobnik"])
        for _, is_toxic in labels
    ]
    texts += [
        texts[40],
        replace_random_words(rng, texts[41], 1),
        f"{generate_text(rng, 90)} {benchmark_text}",
    ]
    rows = [
        (doc_id, text, "ab"[doc_id % 2]) for doc_id, text in enumerate(texts)
    ] + EDGE_CASE_DOCUMENTS
    data_dir = write_tables(
        tmp_path, documents=rows, labels=labels, benchmark=[(1, benchmark_text)]
    )

    outputs = [make_dataframe(spark, rows)]
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(materialize(stage(spark, outputs[-1], data_dir)))

    doc_ids = [
        sorted(row.doc_id for row in docs.select("doc_id").collect())
        for docs in outputs
    ]
    removed_ids = [set(doc_ids[stage]) - set(doc_ids[stage + 1]) for stage in range(3)]
    assert removed_ids == [set(range(30)), {200, 201}, {202}]
    assert len(doc_ids[4]) > len(doc_ids[3]) and doc_ids[5] == doc_ids[4]
    assert all(docs.dtypes == outputs[0].dtypes for docs in outputs[:-1])
