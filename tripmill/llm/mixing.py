"""Mix corpus sources to target weights by upsampling and downsampling their documents."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmill.operators.evaluation import materialize, compute_metrics
from tripmill.operators.joins import join_null_safe, materialize_lookup

Weights = Mapping[str | None, float] | Sequence[float]

# monotonically_increasing_id() stores a row's position within its partition in this many low bits.
_POSITION_BITS = 33


def word_count(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace. Null text counts as 0."""
    return F.zeroifnull(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))).cast("long")


def plan_mix(
    documents: DataFrame,
    size: Column,
    weights: Weights,
    total_share: float = 1.0,
    max_rate: float = 4.0,
    seed: int = 0,
    source_col: str = "source",
) -> DataFrame:
    """Return each `source` with its `source_size`, `target` size, sampling `rate` and `seed`.

    A budget of `total_share` times the total `size` is allocated to the sources by weight. Each
    target is capped at `max_rate` times its source's size, and the excess is redistributed to the
    other sources by weight. `weights` is either a mapping from source to weight (0 if omitted) or a
    sequence that is cycled over the sources in name order. Null is treated as a regular source and
    sorts last. A null size counts as 0, and a source of size 0 has a rate of 0. Empty input returns
    no rows. Sources are never collected into a single task, so the source column can have high
    cardinality, such as one source per website.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(*weight_values, total_share, max_rate) < 0:
        raise ValueError("need some weights, and no negative weight, share or rate")
    sizes = materialize(
        documents.select(
            F.col(source_col).cast("string").alias("source"), size.alias("size")
        )
        .groupBy("source")
        .agg(F.zeroifnull(F.sum("size")).alias("source_size"))
    )
    sources = _with_weights(sizes, weights).withColumn(
        "cap", F.col("source_size") * float(max_rate)
    )
    target = F.least(
        "cap", F.col("weight") * _solve_size_per_weight(sources, total_share)
    )
    return (
        sources.select("source", "source_size", target.alias("target"))
        .withColumn("rate", F.zeroifnull(F.try_divide("target", "source_size")))
        .withColumn("seed", F.lit(seed).cast("long"))
    )


def reseed_off_target_sources(
    documents: DataFrame,
    size: Column,
    plan: DataFrame,
    tolerance: float = 0.01,
    n_seeds: int = 24,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Reseed each source whose sampled size would miss its target by more than `tolerance`.

    Sampling error averages out in a large source, but a small one with a few long documents can be
    off by a third. Use the first of `n_seeds` seeds that is within tolerance, or the closest if
    none is. All seeds are evaluated in one pass. The result has the same columns as `plan`.
    """
    sizes = documents.select(id_col, F.col(source_col).cast("string"), size)
    rows = join_null_safe(
        sizes.toDF("id", "source", "size"), materialize_lookup(plan), ["source"]
    )
    seed = F.explode(F.sequence("seed", F.col("seed") + n_seeds - 1))
    abs_error = F.abs(
        F.zeroifnull(F.sum(_copy_count() * F.col("size"))) - F.col("target")
    )
    return (
        rows.withColumn("seed", seed)
        .groupBy(*plan.columns)
        .agg(F.greatest(abs_error, F.col("target") * tolerance).alias("miss"))
        .groupBy(*plan.drop("seed").columns)
        .agg(F.min(F.struct("miss", "seed"))["seed"].alias("seed"))
    )


def sample_copy_counts(
    documents: DataFrame,
    plan: DataFrame,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Return each row as a `document` struct, with its source's plan and its number of `copies`.

    The count is the integer part of the rate, plus one with probability equal to the fractional
    part. Sampling uses a hash of id, source and seed, so it is deterministic across reruns and task
    retries. Duplicate rows get the same count, as do all rows with a null id within a source.
    Sources missing from the plan get no copies.
    """
    rows = documents.select(
        F.struct("*").alias("document"),
        F.col(id_col).alias("id"),
        F.col(source_col).cast("string").alias("source"),
    )
    with_plan = join_null_safe(rows, materialize_lookup(plan), ["source"], "left")
    return with_plan.select("document", *plan.columns, _copy_count().alias("copies"))


def resample_documents(
    documents: DataFrame,
    plan: DataFrame,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Emit each row unchanged, once per copy assigned by `sample_copy_counts`."""
    sampled = sample_copy_counts(documents, plan, id_col, source_col).filter(
        F.col("copies") > 0
    )
    return sampled.select("document", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "document.*"
    )


def _copy_count() -> Column:
    uniform = F.shiftrightunsigned(F.xxhash64("id", "source", "seed"), 11) / 2.0**53
    rate = F.zeroifnull("rate")
    return F.floor(rate) + (uniform < rate - F.floor(rate)).cast("long")


def _solve_size_per_weight(sources: DataFrame, total_share: float) -> float:
    """Find the target size per unit of weight, redistributing budget until no new cap is hit.

    This is Newton's method on a concave piecewise-linear function, so it converges exactly in a few
    iterations.
    """
    size_per_weight, prev_n_uncapped = 0.0, None
    while True:
        is_uncapped = (F.col("weight") > 0) & (
            F.col("cap") > F.col("weight") * size_per_weight
        )
        is_capped = (F.col("weight") > 0) & ~is_uncapped
        totals = compute_metrics(
            sources,
            size=F.sum("source_size"),
            capped=F.zeroifnull(F.sum(F.when(is_capped, F.col("cap")))),
            weight=F.sum(F.when(is_uncapped, F.col("weight"))),
            open=F.count_if(is_uncapped),
        )
        if totals["open"] in (0, prev_n_uncapped):
            return size_per_weight
        remaining = float(totals["size"]) * total_share - totals["capped"]
        size_per_weight = max(size_per_weight, remaining / totals["weight"])
        prev_n_uncapped = totals["open"]


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        return sources.withColumn("weight", _weight_by_source_name(weights))
    ordered = materialize(
        sources.orderBy(F.asc_nulls_last("source")).withColumns(
            {"part": F.spark_partition_id(), "row": F.monotonically_increasing_id()}
        )
    )
    # Compute each sorted partition's starting offset. The window sees only one row per partition.
    offset = F.sum("count").over(Window.orderBy("part")) - F.col("count")
    partition_offsets = (
        ordered.groupBy("part").count().select("part", offset.alias("before"))
    )
    source_index = F.col("before") + F.col("row") % 2**_POSITION_BITS
    weight = F.lit([float(weight) for weight in weights])[source_index % len(weights)]
    weighted = ordered.join(F.broadcast(partition_offsets), "part").withColumn(
        "weight", weight
    )
    return materialize(weighted.select(*sources.columns, "weight"))


def _weight_by_source_name(weights: Mapping[str | None, float]) -> Column:
    by_source = {
        source: float(weight)
        for source, weight in weights.items()
        if source is not None
    }
    weight_map = F.map_from_arrays(
        F.lit(list(by_source)), F.lit(list(by_source.values()))
    )
    source_weight = F.zeroifnull(
        weight_map.cast("map<string, double>")[F.col("source")]
    )
    return F.when(F.col("source").isNull(), float(weights.get(None, 0))).otherwise(
        source_weight
    )
