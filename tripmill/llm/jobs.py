"""Jobs that run each operator on a directory of input tables and return a summary for monitoring.

The tables are `documents` (doc_id, text, source), `labels` (doc_id, toxic), `benchmark` (item_id,
text), `pages` (page_id, url, html) and `embeddings` (vec_id, embedding).
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.llm.class_lm import fit_class_model, score_texts
from tripmill.llm.decontamination import find_contamination
from tripmill.llm.extraction import extract_main_text, fit_block_labeller
from tripmill.llm.mixing import (
    reseed_off_target_sources,
    sample_copy_counts,
    plan_mix,
    word_count,
)
from tripmill.llm.near_dedup import cluster_near_duplicates
from tripmill.llm.search import build_index, quantize, search_top_k
from tripmill.llm.secret_samples import bootstrap_samples
from tripmill.llm.secret_scan import BASE_KINDS, fit_secret_model, scan_secrets
from tripmill.llm.token_files import read_token_files, write_token_files
from tripmill.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tripmill.llm.warc import PAGE_ID_HEADER, payload_digest, read_warc, write_warc
from tripmill.operators.evaluation import materialize
from tripmill.sources.tables import read_table
from tripmill.storage import create_work_folder

TOXICITY_THRESHOLD = 0.7
MIX_CONFIG = {"weights": (5, 2, 1), "total_share": 1.5, "max_rate": 2.0}
TOKENIZER_FILE = "word_bpe_49k.json"
END_TOKEN_ID = 1


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbours by inner product for every 50th vector, excluding itself."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding").alias("embedding"))
    return search_top_k(
        build_index(vectors), vectors.filter(F.col("vec_id") % 50 == 0), k=5
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at 80% word-bigram Jaccard similarity and mark one per cluster as kept."""
    return cluster_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=2
    )


def packed_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as packed token ids and read back a digest for each document."""
    return pack_and_read_digests(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents for toxicity, flagging the third that is `held_out` for evaluation."""
    documents = read_table(spark, data_dir, "documents")
    return score_toxicity(documents, train_toxicity_model(spark, data_dir)).select(
        "doc_id",
        _in_fold(1, of=3).alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "spans",
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from every page."""
    pages = read_table(spark, data_dir, "pages")
    articles = extract_main_text(pages, fit_block_labeller(pages))
    return articles.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC and return each record's payload metadata, resolving revisits."""
    archive_dir = create_work_folder(spark, "archives")
    write_warc(read_table(spark, data_dir, "pages"), archive_dir)
    page_id = F.col("headers")[PAGE_ID_HEADER.lower()].cast("long").alias("page_id")
    responses = materialize(
        read_warc(spark, archive_dir, F.col("record_type") == "response").select(
            page_id,
            F.octet_length("payload").cast("long").alias("payload_bytes"),
            payload_digest("payload").alias("payload_digest"),
            "record_type",
            "record_id",
        )
    )
    targets = (
        responses.drop("record_type")
        .withColumnRenamed("page_id", "refers_to")
        .distinct()
    )
    revisits = (
        read_warc(spark, archive_dir, F.col("record_type") == "revisit", payloads=False)
        .select(page_id, "record_type", F.col("refers_to").alias("record_id"))
        .join(targets, "record_id", "left")
    )
    return responses.unionByName(revisits, allowMissingColumns=True).drop("record_id")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a language model trained with one of seven folds `held_out`."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=7)
    model = fit_class_model(documents.filter(~held_out))
    return score_texts(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources using `MIX_CONFIG` and report the words sampled per document as `taken`."""
    word_counts = materialize_word_counts(read_table(spark, data_dir, "documents"))
    return sample_copy_counts(word_counts, build_mix_plan(word_counts)).select(
        "document.doc_id",
        "document.size",
        "source_size",
        "target",
        (F.col("copies") * F.col("document.size")).alias("taken"),
        "source",
        "copies",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect credentials in all documents using pattern matching and randomness scoring."""
    documents = read_table(spark, data_dir, "documents")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return scan_secrets(
        documents, fit_secret_model(bootstrap_samples(documents))
    ).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        F.sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by 10-grams that also occur in benchmark items."""
    documents = read_table(spark, data_dir, "documents")
    return find_contamination(
        documents, read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labelled documents, excluding the held-out third."""
    labels = read_table(spark, data_dir, "labels").filter(~_in_fold(1, of=3))
    return fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def materialize_word_counts(documents: DataFrame) -> DataFrame:
    """Materialize each document's id, source and word count so planning scans the text once."""
    return materialize(
        documents.select("doc_id", "source", word_count("text").alias("size"))
    )


def build_mix_plan(word_counts: DataFrame) -> DataFrame:
    """Build a mix plan from the output of `materialize_word_counts` using `MIX_CONFIG`."""
    return reseed_off_target_sources(
        word_counts, F.col("size"), plan_mix(word_counts, F.col("size"), **MIX_CONFIG)
    )


def pack_and_read_digests(
    documents: DataFrame, path: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files and read their digests back.

    `path` defaults to a work folder that exists for the lifetime of the application.
    `tokenizer_dir` defaults to the TOKENIZER_DIR environment variable.
    """
    spark = documents.sparkSession
    path = path or create_work_folder(spark, "tokens")
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    write_token_files(documents, path, tokenizer_file, END_TOKEN_ID)
    return read_token_files(spark, path, with_ids=False)


def _in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
