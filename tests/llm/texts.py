"""Small test corpora. All words and documents are synthetic."""

import random
import re
import string
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS = {
    "documents": [
        ("doc_id", pa.int64()),
        ("text", pa.string()),
        ("source", pa.string()),
    ],
    "labels": [("doc_id", pa.int64()), ("toxic", pa.int32())],
    "benchmark": [("item_id", pa.int64()), ("text", pa.string())],
    "pages": [("page_id", pa.int64()), ("url", pa.string()), ("html", pa.string())],
    "embeddings": [("vec_id", pa.int64()), ("embedding", pa.list_(pa.float32()))],
}

# Column names that the operators use internally, added to inputs to catch name collisions.
CONFLICTING_COLUMNS = """
    id key node group value row score spans size rate copies target document kept count digest
    payload tie vector shard block item_ids n_tokens component_id
""".split()

_SYLLABLES = "ba be di do fu ka ki la lo ma me na ni po ra ri sa su ta to vé wü".split()
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(rng: random.Random, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def replace_random_words(
    rng: random.Random, text: str, num_words: int, replacements: list[str] | None = None
) -> str:
    """Replace `num_words` random words with generated ones, or from `replacements` if given."""
    words = text.split()
    for index in rng.sample(range(len(words)), num_words):
        words[index] = (
            rng.choice(replacements) if replacements else f"x{rng.randrange(10**9)}"
        )
    return " ".join(words)


def split_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").translate(_LOWER))


def make_arrow_table(table_name: str, rows) -> pa.Table:
    """Build an Arrow table from tuples, filling missing trailing values with null."""
    schema = pa.schema(SCHEMAS[table_name])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_dataframe(
    spark: SparkSession, rows, table_name: str = "documents"
) -> DataFrame:
    """Build a DataFrame with at most two partitions and all `CONFLICTING_COLUMNS` added."""
    df = spark.createDataFrame(make_arrow_table(table_name, rows)).coalesce(2)
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("unrelated")))


def write_tables(folder: Path, **rows) -> str:
    """Write all input tables, empty unless rows are given, and return the folder."""
    for table_name in SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, rows.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


EDGE_CASE_DOCUMENTS = [
    (9001, None, "a"),
    (9002, "", None),
    (9003, " \t\r\n\x0b\x0c ", "a"),
    (9004, "One", "b"),
    (9005, "ÀÉ İ ß nbsp \x00nul \x1c 😀 é ́", "É"),
    (9006, generate_text(random.Random(0), 60_000), "b"),
]
