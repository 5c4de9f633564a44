"""Tests for exact medians and set overlaps, checked against brute-force results."""

import random
import statistics
from itertools import combinations

import pytest

from tests.samples import make_dataframe, make_report
from tripmill.operators.evaluation import materialize
from tripmill.operators.medians import exact_medians
from tripmill.operators.overlap import find_overlapping_sets


@pytest.mark.parametrize("max_sorted", [1, 40, 10_000])
def test_medians_are_exact_for_any_sort_threshold(spark, max_sorted):
    rng = random.Random(2)
    groups = {
        "single": [3.0],
        "pair": [1.0, 2.0],
        "constant": [5.0] * 99,
        "two halves": [0.0] * 50 + [9.0] * 50,
        "even": [rng.expovariate(1) for _ in range(500)],
        "tight with outlier": [1 + rng.random() * 1e-5 for _ in range(300)]
        + [20_000.0],
    }
    rows = [(name, value) for name, values in groups.items() for value in values]
    df = materialize(spark.createDataFrame(rows, "name string, km double"))
    medians = exact_medians(df, ["name"], "km", max_sorted).collect()
    assert sorted(medians) == sorted(
        (name, statistics.median(km)) for name, km in groups.items()
    )


@pytest.mark.parametrize("share", [0.0, 0.3, 0.5, 1.0])
def test_finds_all_overlaps_when_some_trips_appear_in_every_file(spark, share):
    rng = random.Random(3)
    files = {
        f"{index:02}.csv": {0, 1, *rng.sample(range(40), rng.randint(0, 12))}
        for index in range(25)
    }
    reports = [
        make_report(time=trip, file=name)
        for name, trips in files.items()
        for trip in trips
    ]
    expected = [
        (a, b, len(files[a]), len(files[b]), overlap_count)
        for a, b in combinations(files, 2)
        if (overlap_count := len(files[a] & files[b]))
        >= share * min(len(files[a]), len(files[b]))
    ]
    pairs = find_overlapping_sets(
        make_dataframe(spark, reports * 2), "source_file", share
    )
    assert sorted(pairs.collect()) == expected
