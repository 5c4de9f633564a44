"""Region classifier trained on labelled trip origins, without a region reference table."""

from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.functions.times import is_sound, utc_date
from tripmill.models.grids import GridScale, explode_grid_cells, with_finest_prediction
from tripmill.models.scoring import Evaluation, evaluate
from tripmill.operators.evaluation import materialize
from tripmill.operators.joins import materialize_lookup
from tripmill.operators.trips import (
    filter_valid_positions,
    trip_regions,
    with_timestamp,
)
from tripmill.schema import TRIP_KEY
from tripmill.sources.tables import read_reports

# Fine cells resolve region borders, but need more votes so one misspelled label cannot decide them.
_SCALES = (
    GridScale(40, 5),
    GridScale(10, 2),
    GridScale(4, 2),
    GridScale(1, 1),
    GridScale(0.1, 1),
    GridScale(0, 1),
)


@dataclass(frozen=True)
class RegionModel:
    """Predicts the most frequent label in the origin's finest grid cell with enough votes."""

    labels: DataFrame

    @classmethod
    def fit(cls, trips: DataFrame) -> Self:
        """Fit the model on trips with `region`, `origin_x` and `origin_y`."""
        most_frequent_region = F.min(F.struct(-F.col("count"), "region"))["region"]
        labels = (
            explode_grid_cells(trips, _SCALES)
            .groupBy("square", "min_trips", "region")
            .count()
            .filter(F.col("count") >= F.col("min_trips"))
            .groupBy("square")
            .agg(most_frequent_region.alias("answer"))
        )
        return cls(materialize_lookup(labels))

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add `predicted_region` to trips with `origin_x` and `origin_y`."""
        predictions = with_finest_prediction(trips, self.labels, _SCALES)
        return predictions.withColumnRenamed("answer", "predicted_region")


def classify_regions(reports: DataFrame, train_before: date) -> Evaluation:
    """Train on labelled trips before `train_before` and predict all others with a valid origin."""
    trips = materialize(
        filter_valid_positions(with_timestamp(trip_regions(reports)), ["origin"]).drop(
            "origin_cell_x", "origin_cell_y"
        )
    )
    is_before_cutoff = is_sound(F.col("timestamp")) & (
        utc_date("timestamp") < train_before
    )
    is_training = F.isnotnull("region") & is_before_cutoff
    predictions = RegionModel.fit(trips.filter(is_training)).predict(
        trips.filter(~is_training)
    )
    return evaluate(
        "region model",
        predictions.select(*TRIP_KEY, "region", "predicted_region"),
        accuracy=F.avg((F.col("region") == F.col("predicted_region")).cast("int")),
    )


def region_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the region of each unlabelled or recent trip, to impute and validate labels."""
    return classify_regions(
        read_reports(spark, data_dir), date(2020, 10, 1)
    ).predictions
