"""Five-stage pipeline that turns raw documents into packed token ids for training.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the directory of input tables. All but the
last return documents with the input schema. Null or empty text passes every filter, and every stage
accepts an empty table; other edge cases are documented on the operators.

Stages that run many Spark jobs first release unused driver memory left over from earlier work.
"""

from pyspark.sql import DataFrame, SparkSession

from tripmill.llm.decontamination import drop_contaminated
from tripmill.llm.jobs import (
    TOXICITY_THRESHOLD,
    build_mix_plan,
    pack_and_read_digests,
    train_toxicity_model,
    materialize_word_counts,
)
from tripmill.llm.mixing import resample_documents
from tripmill.llm.near_dedup import drop_near_duplicates
from tripmill.llm.toxicity import drop_toxic
from tripmill.operators.evaluation import materialize
from tripmill.session import trim_native_heap
from tripmill.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop the documents it flags."""
    trim_native_heap(spark)
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir), TOXICITY_THRESHOLD)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (80% similarity on five-word shingles)."""
    trim_native_heap(spark)
    return drop_near_duplicates(docs, shingle_words=5, similarity_percent=80)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to approximately its target word count."""
    trim_native_heap(spark)
    return resample_documents(docs, build_mix_plan(materialize_word_counts(docs)))


def pack_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write the token files and return each document's location, length and checksum."""
    return pack_and_read_digests(docs, output)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
    ("token_ids", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the pipeline on `documents`, materializing results as Parquet between stages.

    Token files are written to `output`. If it is omitted, they last only until the application ends.
    """
    docs = read_table(spark, sf_dir, "documents")
    *document_stages, (_, final_stage) = STAGES
    for _, stage in document_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return (
        final_stage(spark, docs, sf_dir, output)
        if output
        else final_stage(spark, docs, sf_dir)
    )
