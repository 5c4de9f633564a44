"""End-to-end tests for the corpus CLI commands."""

import os
import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from tests.llm.texts import generate_text, write_tables
from tripmill.llm.cli import main
from tripmill.llm.token_files import TokenFileReader
from tripmill.llm.warc import read_warc

TEXTS = [generate_text(random.Random(seed), 40) for seed in (1, 1, 2)]


@pytest.fixture
def run(spark, tmp_path):
    """Provide a CLI runner that expands @name to a table path and returns the output directory."""
    write_tables(
        tmp_path,
        documents=list(zip(range(3), TEXTS, "aab")),
        labels=[(doc_id, 0) for doc_id in range(3)],
        benchmark=[(1, TEXTS[2])],
        pages=[
            (1, "https://a.example/", "<p>same</p>"),
            (2, "https://b.example/", "<p>same</p>"),
        ],
        embeddings=[(1, [1.0]), (2, [0.5]), (3, [-1.0])],
    )

    def run_command(*args: str) -> str:
        argv = [
            f"{tmp_path}/{arg[1:]}.parquet" if arg[0] == "@" else arg for arg in args
        ]
        main([*argv, "--output", f"{tmp_path}/out"], spark)
        return f"{tmp_path}/out"

    return run_command


@pytest.mark.parametrize(
    ("command", "doc_ids"),
    [
        ("detoxify --labels @labels", [0, 1, 2]),
        ("dedup", [0, 2]),
        ("decontaminate --benchmark @benchmark", [0, 1]),
        ("secrets", [0, 1, 2]),
        ("perplexity --train @documents --order 2", [0, 1, 2]),
        ('mix --weights {"b":1}', [2, 2, 2]),
    ],
)
def test_document_commands_write_expected_rows(run, command, doc_ids):
    output_dir = run(*command.split(), "--input", "@documents")
    assert sorted(pq.read_table(output_dir)["doc_id"].to_pylist()) == doc_ids


def test_search_writes_best_match_per_query(run):
    output_dir = run(
        "search", "--input", "@embeddings", "--queries", "@embeddings", "--k", "1"
    )
    assert pq.read_table(output_dir).sort_by("query_id")["vec_id"].to_pylist() == [
        2,
        1,
        2,
    ]


def test_pack_appends_end_token_to_each_document(run):
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    output_dir = run(
        "pack", "--input", "@documents", "--tokenizer", tokenizer, "--end-id", "60000"
    )
    reader = TokenFileReader(output_dir)
    assert reader.ids(0, len(reader)).tolist().count(60000) == 3


def test_archive_writes_duplicate_page_as_revisit_record(spark, run):
    records = read_warc(spark, run("archive", "--input", "@pages")).collect()
    assert sorted(record.record_type for record in records) == ["response", "revisit"]


def test_existing_output_is_not_overwritten(run, tmp_path):
    (tmp_path / "out").mkdir()
    with pytest.raises(AnalysisException, match="already exists"):
        run("decontaminate", "--input", "@documents", "--benchmark", "@benchmark")
