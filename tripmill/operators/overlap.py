"""Exact overlaps between sets of trips, such as the trips of each file or of each feed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmill.functions.keys import fingerprint, set_checksum
from tripmill.operators.evaluation import materialize
from tripmill.operators.joins import materialize_lookup
from tripmill.schema import TRIP_KEY

_TRIP_ID_COLUMNS = ["id_high", "id_low"]


def find_overlapping_sets(
    reports: DataFrame, set_column: str, min_containment: float = 0.0
) -> DataFrame:
    """Find pairs of overlapping sets that share at least `min_containment` of the smaller set.

    Returns `<set_column>_a` < `<set_column>_b`, set sizes `keys_a` and `keys_b`, and `shared_keys`.

    Two optimizations limit the pairs generated by trips that appear in many sets. Trips that belong
    to the same sets are collapsed into one weighted group. Only a set's rarer groups generate
    candidate pairs, as in prefix filtering (Chaudhuri et al., 2006). Its most frequent groups have
    too few trips to meet the threshold alone, so they are only checked for existing candidates.
    """
    memberships = materialize(
        reports.select(
            F.col(set_column).alias("owner"),
            *(
                fingerprint(*TRIP_KEY, seed=seed).alias(name)
                for seed, name in enumerate(_TRIP_ID_COLUMNS)
            ),
        ).distinct()
    )
    set_sizes = memberships.groupBy("owner").agg(F.count("*").alias("keys"))
    trip_groups = materialize(
        _group_shared_trips(memberships).join(materialize_lookup(set_sizes), "owner")
    )
    pairs = _find_containment_pairs(trip_groups, min_containment)

    smaller = F.struct("owner", "keys")
    larger = F.struct(
        F.col("partner").alias("owner"), F.col("partner_keys").alias("keys")
    )
    first = F.least(smaller, larger)
    second = F.greatest(smaller, larger)
    return pairs.select(
        first["owner"].alias(f"{set_column}_a"),
        second["owner"].alias(f"{set_column}_b"),
        first["keys"].alias("keys_a"),
        second["keys"].alias("keys_b"),
        "shared_keys",
    )


def _group_shared_trips(memberships: DataFrame) -> DataFrame:
    """Return a row per set and trip group: `weight` trips that appear in the same `holders` sets."""
    shared_trips = (
        memberships.groupBy(*_TRIP_ID_COLUMNS)
        .agg(F.count("*").alias("holders"), set_checksum("owner").alias("owners"))
        .filter(F.col("holders") > 1)
    )
    trip_groups = shared_trips.groupBy("holders", "owners").agg(
        F.min(F.struct(*_TRIP_ID_COLUMNS)).alias("trip"), F.count("*").alias("weight")
    )
    return memberships.join(
        materialize_lookup(trip_groups.select("trip.*", "holders", "weight")),
        _TRIP_ID_COLUMNS,
    )


def _find_containment_pairs(
    trip_groups: DataFrame, min_containment: float
) -> DataFrame:
    """Pair each set (`owner`) with every larger set (`partner`) that meets `min_containment`."""
    pair_columns = ["owner", "keys", "partner", "partner_keys"]
    partners = trip_groups.select(
        *_TRIP_ID_COLUMNS,
        F.col("owner").alias("partner"),
        F.col("keys").alias("partner_keys"),
    )

    def count_shared_keys(probe_groups: DataFrame) -> DataFrame:
        return (
            probe_groups.join(partners, _TRIP_ID_COLUMNS)
            .filter(F.struct("keys", "owner") < F.struct("partner_keys", "partner"))
            .groupBy(*pair_columns)
            .agg(F.sum("weight").alias("shared_keys"))
        )

    if not min_containment:
        return count_shared_keys(trip_groups)

    min_shared_keys = F.col("keys") * min_containment
    frequency_window = Window.partitionBy("owner").orderBy(F.desc("holders"))
    frequency_cutoffs = (
        trip_groups.groupBy("owner", "keys", "holders")
        .agg(F.sum("weight").alias("weight"))
        .withColumn("this_common", F.sum("weight").over(frequency_window))
        .filter(F.col("this_common") >= min_shared_keys)
        .groupBy("owner")
        .agg(F.max("holders").alias("rare_up_to"))
    )
    groups_with_cutoff = trip_groups.join(
        materialize_lookup(frequency_cutoffs), "owner"
    )
    is_rare = F.col("holders") <= F.col("rare_up_to")
    candidates = materialize(count_shared_keys(groups_with_cutoff.filter(is_rare)))
    frequent_matches = (
        candidates.join(groups_with_cutoff.filter(~is_rare), ["owner", "keys"])
        .join(partners, [*_TRIP_ID_COLUMNS, "partner"], "left_semi")
        .select(*pair_columns, F.col("weight").alias("shared_keys"))
    )
    return (
        candidates.unionByName(frequent_matches)
        .groupBy(*pair_columns)
        .agg(F.sum("shared_keys").alias("shared_keys"))
        .filter(F.col("shared_keys") >= min_shared_keys)
    )
