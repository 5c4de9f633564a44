"""Weekly demand forecasting per region."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmill.models.scoring import Evaluation, evaluate
from tripmill.operators.evaluation import materialize
from tripmill.operators.series import trips_per_week
from tripmill.sources.tables import read_reports

# Exponential smoothing: an observation's weight is multiplied by this for each week of age.
_DECAY_FACTOR = 0.75
_WEEKS_PER_YEAR = 52
_SEASON_WEEKS = 8
# Pseudocount added to both sides of the seasonal ratio to dampen noise in small regions.
_SEASON_PRIOR = 300
# Thresholds that separate spikes caused by an event or a stuck clock from random variation.
_SPIKE_FACTOR = 3
_SPIKE_MARGIN = 20


def forecast_weeks(weekly_trips: DataFrame, start: date, weeks: int = 8) -> DataFrame:
    """Forecast `weeks` weeks from `start`, a Monday, for each region with earlier trips.

    The level is an exponentially smoothed count with one-off spikes removed. If the region has
    enough history, it is scaled by the square root of the previous year's seasonal ratio. The
    forecast is the median of a Poisson distribution with that mean, because the median minimizes
    absolute error. `recent_mean` is a baseline: the simple mean of the last eight weeks. Data from
    `start` onwards is never used.
    """
    if start.weekday():
        raise ValueError(f"{start} is no Monday")
    # Week -1 is the last week before `start`. Missing weeks contribute zero to the sums below.
    week_index = F.datediff("week_start", F.lit(start)) / 7

    def sum_season_trips(first_week: int, column: str = "usual_trips") -> Column:
        in_season = week_index.between(first_week, first_week + _SEASON_WEEKS - 1)
        return F.sum(F.when(in_season, F.col(column)).otherwise(0))

    smoothed = F.sum(F.col("usual_trips") * F.pow(_DECAY_FACTOR, -week_index - 1)) * (
        1 - _DECAY_FACTOR
    )
    level = smoothed / (
        1 - F.pow(_DECAY_FACTOR, F.greatest(-F.min(week_index), F.lit(_SEASON_WEEKS)))
    )
    reference_start = -_WEEKS_PER_YEAR - _SEASON_WEEKS
    reference_trips = sum_season_trips(reference_start) + _SEASON_PRIOR

    def forecast_at(offset: int) -> Column:
        seasonal_ratio = (
            sum_season_trips(offset - _WEEKS_PER_YEAR - _SEASON_WEEKS // 2)
            + _SEASON_PRIOR
        ) / reference_trips
        mean = level * F.when(
            F.min(week_index) <= reference_start, F.sqrt(seasonal_ratio)
        ).otherwise(1)
        return F.struct(
            F.lit(start + timedelta(weeks=offset)).alias("week_start"),
            F.floor(mean + 1 / 3).cast("double").alias("forecast_trips"),
        )

    history_by_region = _smooth_spikes(weekly_trips.filter(week_index < 0)).groupBy(
        "region"
    )
    return history_by_region.agg(
        F.array(*map(forecast_at, range(weeks))).alias("forecasts"),
        (sum_season_trips(-_SEASON_WEEKS, "trips") / _SEASON_WEEKS).alias(
            "recent_mean"
        ),
    ).select("region", F.inline("forecasts"), "recent_mean")


def _smooth_spikes(weekly_trips: DataFrame) -> DataFrame:
    """Add `usual_trips`, replacing each spike with the larger of its neighbouring counts."""
    week_window = Window.partitionBy("region").orderBy("week_start")
    neighbour_max = F.greatest(
        F.lag("trips").over(week_window), F.lead("trips").over(week_window)
    )
    is_spike = F.col("trips") > _SPIKE_FACTOR * neighbour_max + _SPIKE_MARGIN
    smoothed_trips = F.when(is_spike, neighbour_max).otherwise(F.col("trips"))
    return weekly_trips.withColumn("usual_trips", smoothed_trips)


def backtest_forecast(reports: DataFrame, start: date, weeks: int = 8) -> Evaluation:
    """Forecast from a past Monday and compare `forecast_trips` with `actual_trips`."""
    weekly_trips = materialize(trips_per_week(reports))
    comparison = (
        forecast_weeks(weekly_trips, start, weeks)
        .join(weekly_trips, ["region", "week_start"], "left")
        .withColumn("actual_trips", F.zeroifnull("trips"))
        .select("region", "week_start", "actual_trips", "forecast_trips", "recent_mean")
    )
    return evaluate(
        "demand forecast",
        comparison,
        absolute_error=F.sum(F.abs(F.col("actual_trips") - F.col("forecast_trips"))),
        recent_mean_absolute_error=F.sum(
            F.abs(F.col("actual_trips") - F.col("recent_mean"))
        ),
    )


def weekly_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual trip counts per region for the eight weeks from 2020-11-16."""
    evaluation = backtest_forecast(read_reports(spark, data_dir), date(2020, 11, 16))
    return evaluation.predictions.drop("recent_mean")
