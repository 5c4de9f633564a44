"""Tests that approximate results stay within their error bounds of the exact results."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.brute_force import read_parsed_rows
from tripmill.schema import RECORD_COLUMNS, TRIP_KEY
from tripmill.sketches import distinct, frequent, membership, quantiles, sampling
from tripmill.sources.tables import read_deliveries, read_reports

KEY = list(TRIP_KEY)


@pytest.fixture(params=["medium_tables", "awkward_tables"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_distinct_counts_are_within_tolerance_at_every_rollup_level(
    spark, data_dir
):
    rows = read_parsed_rows(data_dir, "parsed", "is_sound AND region IS NOT NULL")
    region_trips = rows.drop_duplicates(["region", *KEY])
    exact = {("total", None, None): len(rows.drop_duplicates(KEY))}
    exact |= {
        ("region", region, None): n
        for region, n in region_trips.groupby("region").size().items()
    }
    weekly = region_trips.value_counts(["region", "week_start"])
    exact |= {("week", *week): n for week, n in weekly.items()}

    estimates = distinct.approx_distinct_trips(spark, data_dir).collect()

    assert {row[:3]: row[3] for row in estimates} == pytest.approx(
        exact, rel=0.05, abs=2
    )


def test_approx_length_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    trips = read_parsed_rows(
        data_dir, where="length_km IS NOT NULL AND region IS NOT NULL"
    )
    lengths = {
        region: np.sort(group.length_km) for region, group in trips.groupby("region")
    }

    rows = quantiles.approx_length_quantiles(spark, data_dir).collect()

    assert len(rows) == 3 * len(lengths)
    for region, percentile, count, length in rows:
        assert count == len(lengths[region])
        ranks = np.flatnonzero(np.isclose(lengths[region], length, rtol=1e-9)) + 1
        assert np.abs(ranks - percentile / 100 * count).min() <= 0.005 * count + 1


def test_finds_frequent_origins_with_bounded_count_error(spark, data_dir):
    exact = read_parsed_rows(data_dir, "parsed").origin_coord.value_counts()
    total = exact.sum()

    rows = frequent.approx_frequent_origins(spark, data_dir).collect()

    assert {row.origin_coord for row in rows} >= set(
        exact[exact >= 0.001 * total].index
    )
    for origin, estimate, total_rows in rows:
        assert total_rows == total
        assert exact[origin] >= 0.0005 * total >= exact[origin] - estimate >= 0


@pytest.mark.parametrize("arrange", [list.sort, list.reverse, random.Random(8).shuffle])
def test_finds_value_at_frequency_threshold_in_any_input_order(spark, arrange):
    values = ["stand"] * 400 + [f"once {index}" for index in range(39_600)]
    arrange(values)
    df = spark.createDataFrame(values, "string").coalesce(1)
    (row,) = frequent.find_frequent_values(df, "value", min_share=0.01).collect()
    assert (row.value, row.total_rows) == ("stand", 40_000)
    assert 300 <= row.approx_rows <= 400


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark, data_dir):
    known_keys = set(read_reports(spark, data_dir).select(KEY).collect())
    delivered_keys = set(
        read_deliveries(spark, data_dir).where("NOT withdrawn").select(KEY).collect()
    )

    rows = membership.approx_seen_before(spark, data_dir).collect()

    assert Counter(row[:3] for row in rows) == Counter(delivered_keys)
    assert all(row.maybe_seen for row in rows if row[:3] in known_keys)
    false_positive_flags = [row.maybe_seen for row in rows if row[:3] not in known_keys]
    assert sum(false_positive_flags) <= 0.02 * len(false_positive_flags) + 5


def test_persisted_bloom_filter_is_compact_and_self_contained(
    spark, medium_tables, tmp_path
):
    reports = read_reports(spark, medium_tables)
    membership.TripBloomFilter.store(reports, str(tmp_path))
    key_bytes = reports.agg(F.sum(F.octet_length(F.concat_ws("", *KEY)))).first()[0]
    assert (
        sum(file.stat().st_size for file in tmp_path.glob("*.parquet")) < key_bytes / 15
    )
    membership_df = membership.TripBloomFilter.open(spark, str(tmp_path)).screen(
        reports
    )
    assert membership_df.where("NOT maybe_seen").isEmpty()


def test_stratified_samples_are_uniform_weighted_and_deterministic(spark, data_dir):
    trips = read_parsed_rows(data_dir)[list(RECORD_COLUMNS)]
    sample = sampling.region_trip_sample(spark, data_dir).toPandas()

    trips_with_weights = trips.merge(sample, "left")
    assert trips_with_weights.weight.count() == len(sample)
    for _, region in trips_with_weights.groupby("region", dropna=False):
        assert region.weight.count() == min(len(region), 200)
        assert region.weight.sum() == pytest.approx(len(region))
        for column in ("datetime", "origin_coord") if len(region) > 400 else ():
            assert (
                66
                <= region.sort_values(column).head(len(region) // 2).weight.count()
                <= 134
            )

    reports = read_reports(spark, data_dir)
    resampled = sampling.sample_trips_by_region(
        reports.union(reports).repartition(5)
    ).collect()
    assert set(resampled) == set(sample.itertuples(index=False))
