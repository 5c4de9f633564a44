"""Vehicle staging locations from spherical k-means, fitted for all regions at once."""

from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmill.functions.sphere import (
    EARTH_RADIUS_KM,
    distance_km,
    coordinate_columns,
    to_unit_vector,
    vector_to_coordinates,
)
from tripmill.operators.areas import get_service_circles
from tripmill.operators.evaluation import materialize, materialize_with_metrics
from tripmill.operators.joins import broadcast_if_small, join_skewed, materialize_lookup
from tripmill.operators.trips import filter_valid_positions, regional_trips
from tripmill.sources.tables import read_reports, read_table

_VECTOR_COLUMNS = ["u", "v", "w"]
# Limits each region's service circle to a few thousand grid cubes, regardless of trip count.
_CUBES_PER_RADIUS = 24
_NUM_INITS = 3
_INIT_ITERATIONS = 50
MAX_ITERATIONS = 500


def fit_centres(
    reports: DataFrame,
    service_regions: DataFrame,
    count: int = 8,
    tolerance: float = 0.005,
) -> DataFrame:
    """Fit `count` cluster centres per region to the trip origins within its service radius.

    Centres are initialized on a coarse aggregate of bounded size, then refined on all origins with
    Lloyd's algorithm until the relative reduction in squared distance is at most `tolerance`. A
    region with fewer than `count` distinct origins gets one centre per origin. Raises
    `RuntimeError` if the centres do not converge.
    """
    origins = materialize(
        filter_valid_positions(regional_trips(reports), ["origin"])
        .join(broadcast_if_small(get_service_circles(service_regions)), "region")
        .where(
            distance_km(coordinate_columns("origin"), coordinate_columns("centre"))
            <= F.col("radius_km")
        )
        .select("region", "radius_km", "origin_x", "origin_y")
    ).withColumns(
        dict(zip(_VECTOR_COLUMNS, to_unit_vector(coordinate_columns("origin"))))
    )

    centres = _init_centres(origins, count)
    for _ in range(MAX_ITERATIONS):
        clusters, metrics = materialize_with_metrics(
            _assign_clusters(origins, centres, count),
            squared_km=F.zeroifnull(F.sum("squared_km")),
            saving=F.zeroifnull(
                F.sum(
                    F.col("trips")
                    * distance_km(
                        coordinate_columns("centre"), coordinate_columns("mean")
                    )
                    ** 2
                )
            ),
            splits=F.count_if("must_split"),
        )
        if (
            not metrics["splits"]
            and metrics["saving"] <= tolerance * metrics["squared_km"]
        ):
            break
        split_centres = clusters.where("must_split").select("region", "farthest.*")
        updated_centres = clusters.select("region", "mean_x", "mean_y").union(
            split_centres
        )
        centres = updated_centres.toDF("region", "centre_x", "centre_y")
    else:
        raise RuntimeError(
            f"the centres have not settled after {MAX_ITERATIONS} iterations"
        )

    centre_no = F.row_number().over(
        Window.partitionBy("region").orderBy("centre_x", "centre_y")
    )
    return clusters.select(
        "region",
        centre_no.alias("centre_no"),
        "centre_x",
        "centre_y",
        "trips",
        "squared_km",
    )


def pickup_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster trip origins into eight vehicle staging locations per service region."""
    regions = read_table(spark, data_dir, "service_regions")
    return fit_centres(read_reports(spark, data_dir), regions)


def _init_centres(origins: DataFrame, count: int) -> DataFrame:
    cube_width = (
        F.greatest("radius_km", F.lit(0.001)) / EARTH_RADIUS_KM / _CUBES_PER_RADIUS
    )
    cube = F.struct(*(F.floor(F.col(axis) / cube_width) for axis in _VECTOR_COLUMNS))
    cubes = origins.groupBy("region", F.xxhash64(cube).alias("cube")).agg(
        F.count("*").alias("trips"),
        *(F.avg(axis).alias(axis) for axis in _VECTOR_COLUMNS),
    )

    def fit_region(summary: pd.DataFrame) -> pd.DataFrame:
        summary = summary.sort_values("cube")
        fit = partial(
            _k_means,
            summary[_VECTOR_COLUMNS].to_numpy(),
            summary["trips"].to_numpy(),
            count,
        )
        _, centres = min(map(fit, range(_NUM_INITS)), key=lambda result: result[0])
        return pd.DataFrame(centres, columns=_VECTOR_COLUMNS).assign(
            region=summary["region"].iloc[0]
        )

    centre_vectors = cubes.groupBy("region").applyInPandas(
        fit_region, "u double, v double, w double, region string"
    )
    x, y = vector_to_coordinates(*map(F.col, _VECTOR_COLUMNS))
    return centre_vectors.select("region", x.alias("centre_x"), y.alias("centre_y"))


def _k_means(
    points: np.ndarray, weights: np.ndarray, count: int, seed: int
) -> tuple[float, np.ndarray]:
    """Run weighted k-means with k-means++ initialization and return the cost and centres."""
    rng = np.random.default_rng(seed)

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centres) ** 2).sum(axis=2)

    centres, sampling_weights = points[:0], weights
    while len(centres) < count and sampling_weights.any():
        centres = np.vstack(
            [centres, rng.choice(points, p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * squared_distances(centres).min(axis=1)
    for _ in range(_INIT_ITERATIONS):
        labels = squared_distances(centres).argmin(axis=1)
        member_weights = (np.unique(labels)[:, None] == labels) * weights
        previous_centres, centres = (
            centres,
            member_weights @ points / member_weights.sum(axis=1, keepdims=True),
        )
        if np.array_equal(previous_centres, centres):
            break
    return weights @ squared_distances(centres).min(axis=1), centres


def _assign_clusters(origins: DataFrame, centres: DataFrame, count: int) -> DataFrame:
    """Assign origins to their nearest centre and aggregate per cluster, dropping empty clusters.

    If a region has fewer than `count` clusters, its highest-cost clusters with more than one
    distinct origin are flagged `must_split`.
    """
    vector = [
        component.alias(axis)
        for component, axis in zip(
            to_unit_vector(coordinate_columns("centre")), _VECTOR_COLUMNS
        )
    ]
    candidates = centres.groupBy("region").agg(
        F.sort_array(F.collect_list(F.struct("centre_x", "centre_y", *vector))).alias(
            "choices"
        )
    )
    squared_chords = F.array(
        *(
            sum(
                (F.col(axis) - F.get("choices", index)[axis]) ** 2
                for axis in _VECTOR_COLUMNS
            )
            for index in range(count)
        )
    )
    nearest = F.element_at(
        "choices",
        F.array_position(squared_chords, F.array_min(squared_chords)).cast("int"),
    )
    distance = distance_km(coordinate_columns("origin"), coordinate_columns("centre"))
    x, y = coordinate_columns("origin")
    is_single_point = (F.min(x) == F.max(x)) & (F.min(y) == F.max(y))
    mean_x, mean_y = vector_to_coordinates(*map(F.sum, _VECTOR_COLUMNS))
    clusters = (
        join_skewed(origins, materialize_lookup(candidates), ["region"])
        .withColumns({name: nearest[name] for name in ("centre_x", "centre_y")})
        .groupBy("region", "centre_x", "centre_y")
        .agg(
            F.count("*").alias("trips"),
            F.sum(distance**2).alias("squared_km"),
            is_single_point.alias("is_one_place"),
            F.when(is_single_point, F.min(x)).otherwise(mean_x).alias("mean_x"),
            F.when(is_single_point, F.min(y)).otherwise(mean_y).alias("mean_y"),
            F.struct(F.max_by(x, distance), F.max_by(y, distance)).alias("farthest"),
        )
    )
    region_window = Window.partitionBy("region")
    num_missing = count - F.count("*").over(region_window)
    split_window = region_window.orderBy(
        "is_one_place", F.desc("squared_km"), *coordinate_columns("centre")
    )
    split_rank = F.row_number().over(split_window)
    return clusters.withColumn(
        "must_split", ~F.col("is_one_place") & (split_rank <= num_missing)
    )
