"""Destination prediction from trip origin and time of day."""

from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.functions.points import is_valid_position
from tripmill.functions.sphere import (
    EARTH_RADIUS_KM,
    distance_km,
    coordinate_columns,
    to_unit_vector,
    vector_to_coordinates,
)
from tripmill.functions.times import utc_date
from tripmill.models.grids import GridScale, explode_grid_cells, with_finest_prediction
from tripmill.models.scoring import Evaluation, evaluate
from tripmill.operators.evaluation import materialize
from tripmill.operators.joins import join_skewed, materialize_lookup
from tripmill.operators.trips import (
    filter_valid_timestamps,
    distinct_keys,
    filter_valid_positions,
    with_points,
)
from tripmill.schema import ENDPOINT_COLUMNS, TRIP_KEY
from tripmill.sources.tables import read_reports

_SCALES = (
    GridScale(64, 20, hours=6),
    GridScale(64, 10),
    GridScale(16, 5),
    GridScale(4, 3),
    GridScale(1, 3),
)
_VECTOR_COLUMNS = ("u", "v", "w")
# Prevents a destination that coincides with the current estimate from dominating the weights.
_SMOOTHING_KM = 0.1


@dataclass(frozen=True)
class DestinationModel:
    """Predicts the geometric median of the destinations of trips from the same grid cell.

    Unlike the mean, the median is robust to outliers such as occasional intercity trips.
    """

    medians: DataFrame

    @classmethod
    def fit(cls, trips: DataFrame, iterations: int = 3) -> Self:
        """Fit on trips with a `timestamp` and both endpoints, using Weiszfeld's algorithm."""
        vectors = trips.withColumns(
            dict(
                zip(_VECTOR_COLUMNS, to_unit_vector(coordinate_columns("destination")))
            )
        )
        samples = explode_grid_cells(vectors, _SCALES)
        medians = _weighted_means(samples, F.lit(1.0))
        chord_length = F.sqrt(
            sum((F.col(axis) - F.col("answer")[axis]) ** 2 for axis in _VECTOR_COLUMNS)
        )
        weight = 1 / (chord_length * EARTH_RADIUS_KM + _SMOOTHING_KM)
        for _ in range(iterations):
            medians = _weighted_means(join_skewed(samples, medians, ["square"]), weight)
        return cls(medians)

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add `predicted_x` and `predicted_y`, using the origin if no training data is nearby."""
        x, y = vector_to_coordinates(
            *(F.col("answer")[axis] for axis in _VECTOR_COLUMNS)
        )
        has_prediction = is_valid_position(x, y)
        return (
            with_finest_prediction(trips, self.medians, _SCALES)
            .withColumn(
                "predicted_x", F.when(has_prediction, x).otherwise(F.col("origin_x"))
            )
            .withColumn(
                "predicted_y", F.when(has_prediction, y).otherwise(F.col("origin_y"))
            )
            .drop("answer")
        )


def _weighted_means(samples: DataFrame, weight: Column) -> DataFrame:
    mean = [
        (F.sum(F.col(axis) * weight) / F.sum(weight)).alias(axis)
        for axis in _VECTOR_COLUMNS
    ]
    cell_means = samples.groupBy("square", "min_trips").agg(
        F.struct(*mean).alias("answer"), F.count("*").alias("trips")
    )
    eligible_cells = cell_means.filter(F.col("trips") >= F.col("min_trips"))
    return materialize_lookup(eligible_cells.select("square", "answer"))


def predict_destinations(reports: DataFrame, train_before: date) -> Evaluation:
    """Train on complete trips before a date and predict all others with a valid origin and time."""
    trips = with_points(
        filter_valid_positions(
            filter_valid_timestamps(distinct_keys(reports)), ["origin"]
        ),
        ["destination"],
    )
    trips = materialize(trips.select(*TRIP_KEY, "timestamp", *ENDPOINT_COLUMNS))
    has_destination = is_valid_position(*coordinate_columns("destination"))
    is_training = has_destination & (utc_date("timestamp") < train_before)
    predictions = DestinationModel.fit(trips.filter(is_training)).predict(
        trips.filter(~is_training)
    )
    error_km = F.when(
        has_destination,
        distance_km(coordinate_columns("predicted"), coordinate_columns("destination")),
    )
    return evaluate(
        "destination model",
        predictions.select(
            *TRIP_KEY, "predicted_x", "predicted_y", error_km.alias("error_km")
        ),
        median_error_km=F.percentile_approx("error_km", 0.5),
    )


def destination_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a destination for each recent trip and each trip that is missing one."""
    return predict_destinations(
        read_reports(spark, data_dir), date(2020, 10, 1)
    ).predictions
