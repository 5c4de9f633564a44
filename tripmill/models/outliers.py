"""Histogram-based outlier scores (HBOS) for trips, per region (Goldstein and Dengel, 2012)."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.functions.points import cell_index, cell_id, is_valid_position
from tripmill.functions.sphere import coordinate_columns, trip_length_km
from tripmill.functions.times import valid_time_or_null, utc_hour
from tripmill.operators.evaluation import materialize
from tripmill.operators.joins import materialize_lookup
from tripmill.operators.trips import distinct_trips, with_points, with_timestamp
from tripmill.schema import RECORD_COLUMNS
from tripmill.sources.tables import read_reports

# Cells per degree: the fine grid separates neighbourhoods, and the coarse grid distinguishes a
# suburb from another country.
_LOCATION_SCALES = (20, 2)
# Fixed score for a missing or invalid value, regardless of how often a faulty device sends it.
_INVALID_VALUE_BITS = 10.0


def _feature_bins() -> dict[str, list[Column]]:
    """Return the histogram bin expressions for each feature; invalid values map to null."""

    def location_bins(endpoint: str) -> list[Column]:
        x, y = coordinate_columns(endpoint)
        return [
            F.when(
                is_valid_position(x, y),
                cell_id(cell_index(x, scale), cell_index(y, scale)),
            )
            for scale in _LOCATION_SCALES
        ]

    return {
        "origin": location_bins("origin"),
        "destination": location_bins("destination"),
        "length": [F.floor(2 * F.log2(F.col("length_km") + 0.05))],
        "hour": [utc_hour(valid_time_or_null(F.col("timestamp"))).cast("long")],
    }


def score_trips(reports: DataFrame) -> DataFrame:
    """Score each trip's origin, destination, length and hour against other trips in its region.

    Feature scores are in bits: 0 for the region's most frequent value, plus one for each halving
    of frequency. `score` is their sum, and `main_reason` names the feature that contributes the
    most.
    """
    has_valid_endpoints = is_valid_position(
        *coordinate_columns("origin")
    ) & is_valid_position(*coordinate_columns("destination"))
    trips = materialize(
        with_points(with_timestamp(distinct_trips(reports))).withColumn(
            "length_km", F.when(has_valid_endpoints, trip_length_km())
        )
    )
    feature_bins = _feature_bins()
    join_keys = {
        f"{feature}_{index}": F.struct(
            F.xxhash64("region", F.lit(f"{feature}_{index}")).alias("histogram"),
            bin_id.alias("bin"),
        )
        for feature, bins in feature_bins.items()
        for index, bin_id in enumerate(bins)
    }
    bin_scores = _score_bin_rarity(trips.select(F.inline(F.array(*join_keys.values()))))
    for name, key in join_keys.items():
        trips = trips.withColumns(
            {"histogram": key["histogram"], "bin": key["bin"]}
        ).join(bin_scores.withColumnRenamed("bits", name), ["histogram", "bin"], "left")

    scores = {}
    for feature, bins in feature_bins.items():
        mean = sum(F.col(f"{feature}_{index}") for index in range(len(bins))) / len(
            bins
        )
        scores[feature] = F.coalesce(mean, F.lit(_INVALID_VALUE_BITS))
    reasons = [
        F.struct(bits.alias("bits"), F.lit(feature).alias("name"))
        for feature, bits in scores.items()
    ]
    return trips.select(
        *RECORD_COLUMNS,
        "length_km",
        *(score.alias(f"{feature}_score") for feature, score in scores.items()),
        sum(scores.values()).alias("score"),
        F.greatest(*reasons)["name"].alias("main_reason"),
    )


def _score_bin_rarity(observations: DataFrame) -> DataFrame:
    """Score each `bin` in `bits`, as log2(peak count of its `histogram` / bin count)."""
    counts = materialize(observations.dropna().groupBy("histogram", "bin").count())
    peaks = materialize_lookup(
        counts.groupBy("histogram").agg(F.max("count").alias("peak"))
    )
    bits = F.log2(F.col("peak") / F.col("count")).alias("bits")
    return materialize_lookup(
        counts.join(peaks, "histogram").select("histogram", "bin", bits)
    )


def unusual_trip_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trip's outlier score within its region, to detect faulty or false reports."""
    return score_trips(read_reports(spark, data_dir))
