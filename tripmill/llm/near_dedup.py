"""Near-duplicate detection using a multi-index Hamming join on MinHash signatures.

1. Deduplicate documents with identical shingle sets, so exact duplicates add no further cost.
2. Split each signature into chunks and assign it to one bucket per chunk and error mask
   (Norouzi et al., 2012). By the pigeonhole principle, any two signatures within the scheme's
   radius share a bucket. Bucket sizes are not capped.
3. Link similar signatures within each bucket. The connected components are candidate clusters.
4. Verify matches within each candidate cluster on the full shingle sets. Only verified edges count.

The last step rereads the texts and shuffles only possible candidates. Every table here grows with
the corpus, so none is broadcast: the driver holds only fixed-size filters.
"""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.graphs.components import connected_components
from tripmill.llm.corpus import select_texts
from tripmill.llm.linking import link_within_groups
from tripmill.llm.minhash import (
    SignatureSimilarity,
    SignatureScheme,
    JaccardIndex,
    build_shingle_sets,
)
from tripmill.llm.words import slice_text_batches
from tripmill.operators.evaluation import materialize
from tripmill.operators.joins import join_skewed, screen, shuffled

_SKETCH_SCHEMA = "id long, n_shingles long, fingerprint binary, signature binary"


def cluster_near_duplicates(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 5,
    similarity_percent: int = 80,
    scheme: SignatureScheme = SignatureScheme(),
) -> DataFrame:
    """Cluster near-duplicates and return each row's id, `n_shingles`, `component_id` and `kept`.

    Text is split on ASCII whitespace, with A-Z lowercased. Two documents are linked if their
    shingle sets have a Jaccard similarity of at least `similarity_percent`. Each connected
    component is identified by its minimum document id, and that document is kept. With the default
    scheme, the false negative rate for a pair at exactly 80 percent is about 1 in 20 million.
    Shingles are compared as 64-bit hashes.

    A text shorter than `shingle_words` forms a single shingle. A null or blank text has no shingles
    and is never linked. Texts are never truncated. Rows with the same id each get a result and may
    link documents transitively. A row with a null id is never linked, has a null component and is
    kept. Empty input returns no rows.
    """
    if shingle_words < 1 or not 0 < similarity_percent <= 100:
        raise ValueError(
            "need at least one word per shingle and a similarity of 1 to 100 percent"
        )
    texts = select_texts(documents, id_col, text_col)
    sketches = materialize(
        texts.mapInArrow(
            partial(_compute_sketches, shingle_words, scheme), _SKETCH_SCHEMA
        )
    )
    distinct_sets = materialize(
        sketches.dropna(subset=["id", "signature"])
        .groupBy("fingerprint")
        .agg(F.min("id").alias("node"), F.first("signature").alias("signature"))
    )
    max_distance = max(
        scheme.radius, scheme.plausible_distance(similarity_percent / 100)
    )
    candidates = materialize(cluster_signatures(distinct_sets, scheme, max_distance))
    prefiltered_texts, _ = screen(texts, F.col("id"), candidates.select("node"))
    candidate_texts = materialize(
        prefiltered_texts.join(shuffled(candidates), F.col("id") == F.col("node"))
        .select(*candidates.columns, F.col("text").cast("binary").alias("value"))
        .withColumn("bytes", F.octet_length("value"))
        .distinct()
    )
    verified_edges = link_within_groups(
        candidate_texts.select("group", "node"),
        candidate_texts.drop("group"),
        JaccardIndex(shingle_words, similarity_percent),
    )
    clusters = _min_ids_by_component(
        distinct_sets, materialize(connected_components(verified_edges))
    )
    component = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
    return sketches.join(shuffled(clusters), "fingerprint", "left").select(
        F.col("id").alias(id_col),
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options
) -> DataFrame:
    """Keep one document per cluster found by `cluster_near_duplicates`, preserving all columns.

    Rows are dropped by id, so all rows that share an id are retained if any of them is kept.
    """
    clusters = cluster_near_duplicates(
        select_texts(documents, id_col, text_col), "id", **options
    )
    keep_flags = clusters.groupBy("id").agg(F.bool_or("kept").alias("kept"))
    drop_ids = materialize(keep_flags.filter(~F.col("kept")).select("id"))
    candidates, non_candidates = screen(
        documents, documents[id_col].cast("long"), drop_ids
    )
    retained = candidates.join(
        shuffled(drop_ids), candidates[id_col] == drop_ids["id"], "left_anti"
    )
    return non_candidates.union(retained)


def cluster_signatures(
    signatures: DataFrame, scheme: SignatureScheme, max_distance: int
) -> DataFrame:
    """Transitively cluster nodes whose signatures are within `max_distance` of each other.

    Every pair within the scheme's radius is found; more distant pairs are found only if they share
    a bucket. Return each linked `node` with its `group` and `centrality`. Centrality is the total
    size of the node's shared buckets, and is highest for the text that the others are variants of.
    """
    entries = _bucket_entries(signatures, scheme)
    shared_buckets = entries.groupBy("group").count().filter(F.col("count") > 1)
    members = materialize(join_skewed(entries, shuffled(shared_buckets), ["group"]))
    centrality = members.groupBy("node").agg(F.sum("count").alias("centrality"))
    nodes = signatures.join(shuffled(centrality), "node").select(
        "node",
        "centrality",
        F.col("signature").alias("value"),
        F.lit(scheme.length).alias("bytes"),
    )
    nodes = materialize(nodes)
    edges = link_within_groups(
        members.drop("count"), nodes, SignatureSimilarity(max_distance)
    )
    linked_nodes = connected_components(edges).join(shuffled(nodes), "node")
    return linked_nodes.select("node", F.col("component").alias("group"), "centrality")


def _bucket_entries(signatures: DataFrame, scheme: SignatureScheme) -> DataFrame:
    """Assign each node to buckets keyed by chunk index, mask index and the unmasked values."""
    masks = scheme.error_masks()
    chunk_size = scheme.chunk_size
    chunk_bytes = F.substring("signature", F.col("chunk") * chunk_size + 1, chunk_size)
    table_id = (F.col("chunk") * len(masks) + F.col("blanked")).cast("long")
    bucket_key = F.shiftleft(table_id, 8 * chunk_size) + F.col("values").bitwiseAND(
        F.col("mask")
    )
    return (
        signatures.withColumn(
            "chunk", F.explode(F.sequence(F.lit(0), F.lit(scheme.chunks - 1)))
        )
        .select(
            "node",
            "chunk",
            F.conv(F.hex(chunk_bytes), 16, 10).cast("long").alias("values"),
        )
        .select("*", F.posexplode(F.lit(masks)).alias("blanked", "mask"))
        .select(bucket_key.alias("group"), "node")
    )


def _min_ids_by_component(distinct_sets: DataFrame, components: DataFrame) -> DataFrame:
    """Map each shingle set's `fingerprint` to the minimum document id in its component."""
    memberships = distinct_sets.join(shuffled(components), "node", "left").select(
        "fingerprint", "node", F.coalesce("component", "node").alias("component")
    )
    min_ids = shuffled(
        memberships.groupBy("component").agg(F.min("node").alias("component_id"))
    )
    return join_skewed(memberships, min_ids, ["component"]).select(
        "fingerprint", "component_id"
    )


def _compute_sketches(
    shingle_words: int, scheme: SignatureScheme, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        shingle_sets = build_shingle_sets(batch["text"], shingle_words)
        yield pa.record_batch(
            {
                "id": batch["id"],
                "n_shingles": [len(shingles) for shingles in shingle_sets],
                "fingerprint": [
                    xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                ],
                "signature": pa.array(scheme.sign(shingle_sets), pa.binary()),
            }
        )
