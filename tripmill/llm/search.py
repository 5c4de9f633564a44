"""Exact top-k inner product search, using branch and bound over one ball tree per shard."""

import math
import pickle
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tripmill.llm.ball_tree import NO_SCORE, BallTreeNode, Search
from tripmill.llm.task_files import create_output_folder, open_file, whole_file
from tripmill.operators.evaluation import (
    release_materialized,
    materialize,
    materialize_with_metrics,
)
from tripmill.sources.tables import empty_dataframe
from tripmill.storage import create_work_folder

_HIT_SCHEMA = "query_id long, vec_id long, score long"

# Each round multiplies the total number of searched shards by this factor.
_ROUND_GROWTH_FACTOR = 8
# Maximum number of shards in a shard group, which bounds the work per cogroup.
_MAX_SHARDS_PER_SEARCH = 256


@dataclass(frozen=True)
class VectorIndex:
    """A folder with one ball tree for each `shard` in `listed`. Shards are numbered from 0."""

    folder: str
    listed: DataFrame
    shards: int
    dimensions: int


def quantize(vector: Column | str, scale: int = 256) -> Column:
    """Quantize each component x to floor(scale * x), or null if that does not fit in a long."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**63, F.floor(scaled))

    return F.transform(vector, quantize_component)


def build_index(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    shard_size: int = 16_384,
    leaf_size: int = 256,
) -> VectorIndex:
    """Hash-partition integer vectors by id into shards of about `shard_size` and index each one.

    Rows with a null id, vector or component are dropped. Shorter vectors, including empty ones,
    are zero-padded. Rows are deduplicated by id, keeping the lexicographically greatest vector.
    The ball trees are stored in the shared work folder for the lifetime of the application.
    """
    valid_df, metrics = materialize_with_metrics(
        _clean_vectors(vectors, id_col, vector_col),
        rows=F.count("*"),
        dimensions=F.max(F.size("vector")),
    )
    num_shards = math.ceil(metrics["rows"] / shard_size)
    dimensions = metrics["dimensions"] or 0
    folder = create_output_folder(
        vectors.sparkSession, create_work_folder(vectors.sparkSession, "index")
    )

    def build_shard_tree(shard: pa.Table) -> pa.Table:
        tree = BallTreeNode(
            shard["id"].to_numpy(), _to_matrix(shard["vector"], dimensions), leaf_size
        )
        with whole_file(folder, _tree_file_name(shard["shard"][0].as_py())) as file:
            file.write(cloudpickle.dumps(tree))
        return shard.select(["shard"]).slice(0, 1)

    vectors_by_shard = valid_df.withColumn(
        "shard", _hash_partition_id(num_shards)
    ).groupBy("shard")
    shards_df = materialize(
        vectors_by_shard.applyInArrow(build_shard_tree, "shard int")
    )
    release_materialized(valid_df)
    return VectorIndex(folder, shards_df, num_shards, dimensions)


def search_top_k(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    exclude_self: bool = True,
    block_size: int = 16_384,
) -> DataFrame:
    """Return the k highest inner products of each query: `query_id`, `rank`, `vec_id`, `score`.

    Ties are broken by the smaller id, and a query with fewer than k candidates returns them all.
    Queries are cleaned as in `build_index`; the result is empty if there are no queries or vectors.
    Scores are clamped to the range of a long.

    Each block of about `block_size` queries searches a shard group (the `run` column) one tree at
    a time, using its current kth-best scores as pruning thresholds. Trees are read directly from
    storage and never shuffled; each query is replicated once per shard group. Shards are searched
    in rounds of increasing size, and all groups in a round start from the thresholds of earlier
    rounds, so they return few hits that are later discarded.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    valid_df, metrics = materialize_with_metrics(
        _clean_vectors(queries, id_col, vector_col), rows=F.count("*")
    )
    num_blocks = max(1, math.ceil(metrics["rows"] / block_size))
    query_blocks_df = valid_df.select(
        F.col("id").alias("query_id"),
        "vector",
        _hash_partition_id(num_blocks).alias("block"),
    )
    folder = index.folder
    dimensions = index.dimensions
    spark = queries.sparkSession
    target_groups = math.ceil(spark.sparkContext.defaultParallelism / num_blocks)

    def search_shard_group(shard_group: pa.Table, query_block: pa.Table) -> pa.Table:
        trees = (
            _read_tree(folder, shard_id)
            for shard_id in shard_group["shard"].to_pylist()
        )
        return _search_shards(trees, query_block, k, dimensions, exclude_self)

    top_k_df = _rank_top_k(empty_dataframe(spark, _HIT_SCHEMA), k)
    end_shard = 0
    while end_shard < index.shards:
        start_shard = end_shard
        end_shard = min(index.shards, max(1, end_shard * _ROUND_GROWTH_FACTOR))
        round_size = end_shard - start_shard
        num_groups = min(
            round_size,
            max(target_groups, math.ceil(round_size / _MAX_SHARDS_PER_SEARCH)),
        )
        round_shards_df = index.listed.filter(
            F.col("shard").between(start_shard, end_shard - 1)
        ).select(
            "shard",
            (F.col("shard") % num_groups).alias("run"),
            _explode_partition_ids(num_blocks).alias("block"),
        )
        thresholds_df = top_k_df.filter(F.col("rank") == k).select(
            "query_id", F.col("score").alias("floor")
        )
        probes_df = query_blocks_df.join(thresholds_df, "query_id", "left").withColumn(
            "run", _explode_partition_ids(num_groups)
        )
        cogrouped = _group_by_probe(round_shards_df, num_groups * num_blocks).cogroup(
            _group_by_probe(probes_df, num_groups * num_blocks)
        )
        hits_df = cogrouped.applyInArrow(search_shard_group, _HIT_SCHEMA)
        previous_top_k_df = top_k_df
        top_k_df = materialize(
            _rank_top_k(hits_df.unionByName(previous_top_k_df.drop("rank")), k)
        )
        release_materialized(previous_top_k_df)
    release_materialized(valid_df)
    return top_k_df


def _clean_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    dtype = vectors.select(vector_col).dtypes[0][1]
    if dtype not in (
        "array<tinyint>",
        "array<smallint>",
        "array<int>",
        "array<bigint>",
    ):
        raise TypeError(f"{vector_col} is {dtype}; make it integer with `quantized`")
    typed_df = vectors.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(vector_col).cast("array<long>").alias("vector"),
    )
    non_null_df = typed_df.filter(
        F.col("id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )
    return non_null_df.groupBy("id").agg(F.max("vector").alias("vector"))


def _hash_partition_id(num_partitions: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(max(1, num_partitions))).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))


def _group_by_probe(df: DataFrame, num_partitions: int) -> GroupedData:
    """Group by shard group and query block, with an explicit partition count.

    The groups are small but compute-heavy, so Spark would otherwise coalesce many into one task.
    """
    return df.repartition(num_partitions, "run", "block").groupBy("run", "block")


def _rank_top_k(hits_df: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _tree_file_name(shard_id: int) -> str:
    return f"shard-{shard_id:08d}.tree"


def _read_tree(folder: str, shard_id: int) -> BallTreeNode:
    with open_file(f"{folder}/{_tree_file_name(shard_id)}") as file:
        return pickle.loads(file.read())


def _search_shards(
    trees: Iterable[BallTreeNode],
    query_block: pa.Table,
    k: int,
    dimensions: int,
    exclude_self: bool,
) -> pa.Table:
    query_ids = query_block["query_id"].to_numpy()
    thresholds = query_block["floor"].fill_null(NO_SCORE).to_numpy()
    search = Search(
        _to_matrix(query_block["vector"], dimensions),
        thresholds,
        k,
        query_ids if exclude_self else None,
    )
    for tree in trees:
        tree.search(search)
    hit_indices = np.nonzero(search.scores != NO_SCORE)
    return pa.table(
        {
            "query_id": query_ids[hit_indices[0]],
            "vec_id": search.ids[hit_indices],
            "score": search.scores[hit_indices],
        }
    )


def _to_matrix(vectors: pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padded or truncated to `dimensions`.

    Truncation is safe because components beyond the index's dimensions would be multiplied by zero.
    """
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=dimensions)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix[:, :dimensions]
