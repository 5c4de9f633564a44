"""Helpers for multi-resolution grid models, which predict from the finest available cell."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.functions.points import cell_index, cell_id
from tripmill.functions.sphere import coordinate_columns
from tripmill.functions.times import utc_hour


@dataclass(frozen=True)
class GridScale:
    """An origin grid resolution, optional time-of-day bucket size and minimum trips per prediction.

    With `per_degree` set to zero, a single cell covers the whole globe.
    """

    per_degree: float
    min_trips: int
    hours: int = 24

    def square(self) -> Column:
        """Return an ID that encodes the trip's origin cell and time-of-day bucket."""
        x, y = coordinate_columns("origin")
        base_id = (
            cell_id(cell_index(x, self.per_degree), cell_index(y, self.per_degree)) * 24
        )
        return (
            base_id
            if self.hours == 24
            else base_id + F.floor(utc_hour("timestamp") / self.hours)
        )


def explode_grid_cells(trips: DataFrame, scales: Sequence[GridScale]) -> DataFrame:
    """Explode each trip into one row per scale, adding its cell ID (`square`) and `min_trips`."""
    cell_structs = [
        F.struct(cell.alias("square"), F.lit(scale.min_trips).alias("min_trips"))
        for scale, cell in zip(scales, _grid_cell_ids(scales), strict=True)
    ]
    return trips.select("*", F.inline(F.array(*cell_structs)))


def with_finest_prediction(
    trips: DataFrame, predictions: DataFrame, scales: Sequence[GridScale]
) -> DataFrame:
    """Add `answer` from the first scale with a prediction for the trip's cell, or null if none."""
    prediction_columns = [f"answer_{index}" for index in range(len(scales))]
    for name, cell in zip(prediction_columns, _grid_cell_ids(scales), strict=True):
        lookup = predictions.select("square", F.col("answer").alias(name))
        trips = trips.withColumn("square", cell).join(lookup, "square", "left")
    return trips.withColumn("answer", F.coalesce(*prediction_columns)).drop(
        "square", *prediction_columns
    )


def _grid_cell_ids(scales: Sequence[GridScale]) -> list[Column]:
    return [scale.square() * len(scales) + index for index, scale in enumerate(scales)]
