"""Synthetic training samples for the secret classifier, for teams without leaked credential data.

Negative samples are identifiers, paths and numbers built from the corpus's own words, so that none
of its languages is mistaken for random text. Positive samples are hashes encoded like credentials.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.llm.corpus import sample_by_hash, select_texts, with_sample_texts

# Words common in source code, regardless of the language of the corpus.
_PROGRAM_WORDS = """
    abstract account add address api application array async auth background backup base buffer
    build builder button byte cache callback check class click client column config connection
    content context controller count create current data database default delete description
    directory document download element error event exception execute factory field file filter
    format function get global group handler header http id image index info input instance item
    java json key layout length library list load local lock manager map max message method model
    module name network new node number object option output package page parse path policy pool
    private process project property provider proxy public query queue read remove request resource
    response result row save schema search server service session set settings size source src start
    state status storage stream string submit sync system table task test text thread time timeout
    type update url user utils validate value version view window with worker write xml zone
""".split()

_WORDS_PER_SAMPLE = 3


def bootstrap_samples(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_documents: int = 400,
    max_bytes: int = 1024 * 1024,
) -> DataFrame:
    """Generate `value` and `is_secret` rows from a sample capped by `max_documents` and `max_bytes`.

    Every three ASCII words in the sample produce one value per label. The output is deterministic.
    Null texts and empty tables produce no rows.
    """
    texts_df = select_texts(documents, id_col, text_col)
    sample_df = with_sample_texts(
        sample_by_hash(texts_df.select("id"), max_documents), texts_df, max_bytes
    )
    word_pattern = r"(?<![\w+/-])[A-Za-z][a-z]*+(?![\w+/-])"
    joined_words = F.array_join(
        F.regexp_extract_all("text", F.lit(word_pattern), 0), " "
    )
    phrases = F.regexp_extract_all(
        joined_words, F.lit(" ".join([r"\w+"] * _WORDS_PER_SAMPLE)), 0
    )
    seeded_df = sample_df.select(
        "id", F.posexplode(phrases).alias("place", "phrase")
    ).select(
        F.split(F.lower("phrase"), " ").alias("words"),
        F.xxhash64("id", "place").alias("seed"),
    )
    program_words = F.array(
        *(
            F.lit(_PROGRAM_WORDS)[_random_int(len(_PROGRAM_WORDS), n)]
            for n in range(_WORDS_PER_SAMPLE)
        )
    )
    words = F.when(_random_int(3, "origin") == 0, program_words).otherwise(
        F.col("words")
    )
    values_by_label = F.create_map(
        F.lit(False), _random_non_secret(F.col("words")), F.lit(True), _random_secret()
    )
    return seeded_df.withColumn("words", words).select(
        F.explode(values_by_label).alias("is_secret", "value")
    )


def _random_non_secret(words: Column) -> Column:
    capitalised = F.transform(words, lambda word: F.initcap(word))
    number = _random_int(10**12, "number").cast("string")
    return _random_choice(
        F.array_join(words, ""),
        F.array_join(words, "_"),
        F.array_join(words, "-"),
        F.array_join(words, "/"),
        F.upper(F.array_join(words, "_")),
        F.array_join(capitalised, ""),
        F.array_join(capitalised, "-"),
        F.concat(words[0], capitalised[1], capitalised[2]),
        F.concat_ws("/", words[0], words[1], F.substring(number, 1, 4), words[2]),
        F.concat_ws(
            "_", words[0], F.concat(words[1], F.substring(number, 1, 2)), words[2]
        ),
        F.concat_ws(
            "-", words[0], F.regexp_replace(number, r"(\d{4})\B", "$1-"), words[1]
        ),
        F.repeat(F.lit(list("-_/+x0"))[_random_int(6, "rule")], 6),
        number,
    )


def _random_secret() -> Column:
    hex_digest = F.sha2(F.col("seed").cast("string"), 256)
    base64 = F.base64(F.unhex(hex_digest))
    base62 = F.translate(base64, "+/", "")
    encodings = [
        hex_digest,
        F.upper(hex_digest),
        base64,
        F.translate(base64, "+/", "-_"),
        base62,
    ]
    return F.substring(
        _random_choice(*encodings, F.lower(base62), F.upper(base62)), 1, 24
    )


def _random_choice(*choices: Column) -> Column:
    return F.elt(_random_int(len(choices), "style").cast("int") + 1, *choices)


def _random_int(upper_bound: int, salt: object) -> Column:
    return F.pmod(F.xxhash64("seed", F.lit(salt)), F.lit(upper_bound))
