"""Prepare text corpora for training. Each command reads one input and writes a new folder."""

import json
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.llm.class_lm import fit_class_model, score_texts
from tripmill.llm.decontamination import Rules, drop_contaminated
from tripmill.llm.extraction import extract_main_text, fit_block_labeller
from tripmill.llm.jobs import TOXICITY_THRESHOLD, materialize_word_counts
from tripmill.llm.mixing import reseed_off_target_sources, resample_documents, plan_mix
from tripmill.llm.near_dedup import drop_near_duplicates
from tripmill.llm.search import build_index, quantize, search_top_k
from tripmill.llm.secret_samples import bootstrap_samples
from tripmill.llm.secret_scan import fit_secret_model, scan_secrets
from tripmill.llm.token_files import write_token_files
from tripmill.llm.toxicity import drop_toxic, fit_toxicity
from tripmill.llm.warc import read_pages, write_warc
from tripmill.session import build_session

# A command returns the rows to store, or nothing if it has written files of its own.
_Command = Callable[[DataFrame, Namespace], DataFrame | None]


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Run the command that the arguments name. No command replaces existing output."""
    options = _build_parser().parse_args(arguments)
    spark = spark or build_session("tripmill-corpus")
    result = options.command(options.read(spark, options.input), options)
    if result is not None:
        result.write.parquet(options.output)


def _read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def _pages(pages: DataFrame, options: Namespace) -> DataFrame:
    """Turn the WARC archives of a crawl into a table of decoded HTML pages."""
    return pages


def _archive(pages: DataFrame, options: Namespace) -> None:
    """Write pages as WARC archives that store each payload once."""
    write_warc(pages, options.output)


def _extract(pages: DataFrame, options: Namespace) -> DataFrame:
    """Extract the main text of pages."""
    return extract_main_text(pages, fit_block_labeller(pages))


def _detoxify(documents: DataFrame, options: Namespace) -> DataFrame:
    """Drop toxic documents, by a tagger that is trained on the labelled ones."""
    labels = documents.sparkSession.read.parquet(options.labels)
    return drop_toxic(documents, fit_toxicity(documents, labels), options.threshold)


def _dedup(documents: DataFrame, options: Namespace) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(
        documents,
        shingle_words=options.shingle_words,
        similarity_percent=options.percent,
    )


def _decontaminate(documents: DataFrame, options: Namespace) -> DataFrame:
    """Drop documents that hold a passage of a benchmark."""
    benchmark = documents.sparkSession.read.parquet(options.benchmark)
    return drop_contaminated(documents, benchmark, rules=Rules(options.window_words))


def _secrets(documents: DataFrame, options: Namespace) -> DataFrame:
    """Locate the credentials in each document."""
    return scan_secrets(documents, fit_secret_model(bootstrap_samples(documents)))


def _perplexity(documents: DataFrame, options: Namespace) -> DataFrame:
    """Score documents with a language model of a trusted corpus."""
    trusted = documents.sparkSession.read.parquet(options.train)
    return score_texts(documents, fit_class_model(trusted, order=options.order))


def _mix(documents: DataFrame, options: Namespace) -> DataFrame:
    """Repeat and thin documents until their sources' words have the given weights."""
    sized = materialize_word_counts(documents)
    size = F.col("size")
    plan = plan_mix(sized, size, options.weights, options.total_share, options.max_rate)
    return resample_documents(documents, reseed_off_target_sources(sized, size, plan))


def _pack(documents: DataFrame, options: Namespace) -> None:
    """Write documents as bit-packed token ids."""
    write_token_files(documents, options.output, options.tokenizer, options.end_id)


def _search(vectors: DataFrame, options: Namespace) -> DataFrame:
    """Find the vectors with the highest inner products for each query."""
    whole = {"embedding": quantize("embedding", options.scale)}
    queries = vectors.sparkSession.read.parquet(options.queries)
    return search_top_k(
        build_index(vectors.withColumns(whole)), queries.withColumns(whole), options.k
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="python -m tripmill.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: _Command, holds: str = "Parquet with doc_id, text"
    ) -> ArgumentParser:
        name = command.__name__.lstrip("_")
        purpose = command.__doc__
        own = commands.add_parser(name, help=purpose, description=purpose)
        own.add_argument("--input", required=True, help=holds)
        own.add_argument(
            "--output", required=True, help="a folder that does not exist yet"
        )
        own.set_defaults(command=command, read=_read_parquet)
        return own

    add(_pages, "a WARC archive, or a folder of them").set_defaults(read=read_pages)
    add(_archive, "Parquet with page_id, url, html")
    add(_extract, "Parquet with page_id, url, html")
    add(_secrets)

    own = add(_detoxify)
    own.add_argument("--labels", required=True, help="Parquet with doc_id, toxic")
    own.add_argument(
        "--threshold",
        type=float,
        default=TOXICITY_THRESHOLD,
        help="the least toxic score",
    )

    own = add(_dedup)
    own.add_argument("--shingle-words", type=int, default=5)
    own.add_argument(
        "--percent", type=int, default=80, help="the least similarity of a link"
    )

    own = add(_decontaminate)
    own.add_argument("--benchmark", required=True, help="Parquet with item_id, text")
    own.add_argument("--window-words", type=int, default=Rules.window_words)

    own = add(_perplexity)
    own.add_argument(
        "--train", required=True, help="Parquet with the text to learn from"
    )
    own.add_argument(
        "--order", type=int, default=3, help="the length of the class n-grams"
    )

    own = add(_mix, "Parquet with doc_id, text, source")
    own.add_argument(
        "--weights", required=True, type=json.loads, help='like {"web": 1, "news": 3}'
    )
    own.add_argument(
        "--total-share", type=float, default=1.0, help="words out per word in"
    )
    own.add_argument(
        "--max-rate", type=float, default=4.0, help="the most repeats of a source"
    )

    own = add(_pack)
    own.add_argument(
        "--tokenizer", required=True, help="a JSON file of the tokenizers library"
    )
    own.add_argument(
        "--end-id", required=True, type=int, help="the id that closes a document"
    )

    own = add(_search, "Parquet with vec_id, embedding")
    own.add_argument(
        "--queries", required=True, help="like the input; none matches its own id"
    )
    own.add_argument("--k", type=int, default=5)
    own.add_argument(
        "--scale", type=int, default=256, help="components become floor(scale * x)"
    )
    return parser
