"""Tests for the models, evaluated on held-out trips against simple baselines."""

import random
from datetime import UTC, date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.brute_force import great_circle_km, read_parsed_rows, vectors
from tests.samples import DEGREES_PER_METRE, MONDAY, make_dataframe, make_report
from tripmill.models import (
    centres,
    classifier,
    destinations,
    forecast,
    nowcast,
    outliers,
)
from tripmill.schema import TRIP_KEY
from tripmill.sources.tables import read_reports, read_table

CUTOFF_DATE = date(2020, 10, 1)


def test_region_classifier_accuracy_matches_grid_majority_baseline(
    spark, medium_tables
):
    trips = read_parsed_rows(medium_tables, where="has_origin")
    trips["square"] = np.floor(trips.origin_x * 10) * 10_000 + np.floor(
        trips.origin_y * 10
    )
    is_training = trips.region.notna() & trips.is_sound & (trips.ts < str(CUTOFF_DATE))
    majority_labels = (
        trips[is_training].groupby("square").region.agg(lambda labels: labels.mode()[0])
    )
    held_out = trips[~is_training].dropna(subset="region")

    evaluation = classifier.classify_regions(
        read_reports(spark, medium_tables), CUTOFF_DATE
    )

    rows = evaluation.predictions.toPandas()
    assert len(rows) == (~is_training).sum()
    assert set(rows.predicted_region) <= set(trips.region[is_training])
    accuracy = (rows.region == rows.predicted_region).sum() / len(held_out)
    assert evaluation.scores["accuracy"] == pytest.approx(accuracy)
    assert (
        accuracy
        >= (held_out.square.map(majority_labels) == held_out.region).mean() - 0.01
    )


def test_region_classifier_ignores_held_out_labels_and_classifies_remote_trips(spark):
    reports = [make_report(), make_report((-100, -70), region=None)]
    reports += [
        make_report(time=f"2020-10-{day}", region="Held out") for day in range(1, 9)
    ]
    predictions = classifier.classify_regions(
        make_dataframe(spark, reports), CUTOFF_DATE
    ).predictions
    assert [row.predicted_region for row in predictions.collect()] == ["North"] * 9


def test_destination_model_outperforms_origin_baseline(spark, medium_tables):
    trips = read_parsed_rows(medium_tables, where="has_origin AND is_sound")
    held_out = trips[~trips.has_destination | (trips.ts >= str(CUTOFF_DATE))]

    evaluation = destinations.predict_destinations(
        read_reports(spark, medium_tables), CUTOFF_DATE
    )

    rows = evaluation.predictions.toPandas().merge(held_out, "outer", list(TRIP_KEY))
    assert len(rows) == rows.predicted_x.count() == len(held_out)
    assert (rows.error_km.notna() == rows.has_destination).all()
    rows = rows[rows.has_destination]
    errors = great_circle_km(
        vectors(rows.predicted_x, rows.predicted_y),
        vectors(rows.destination_x, rows.destination_y),
    )
    assert np.allclose(rows.error_km, errors)
    assert np.median(errors) <= 0.85 * rows.length_km.median()
    assert evaluation.scores["median_error_km"] == pytest.approx(
        np.median(errors), rel=0.01
    )


def test_destination_model_ignores_held_out_trips_and_handles_antimeridian(spark):
    origin = (179.9, -16)
    reports = [make_report(origin, (180 + step * 0.001, -16)) for step in range(-5, 6)]
    reports += [make_report(origin, (20, step), "2020-11-01") for step in range(30)]
    reports += [make_report((-60, -60), None)]
    predictions = destinations.predict_destinations(
        make_dataframe(spark, reports), CUTOFF_DATE
    ).predictions
    predicted_coords = {
        (round(abs(row[3]), 3), round(row[4], 3)) for row in predictions.collect()
    }
    assert predicted_coords == {(180, -16), (60, -60)}


def test_forecast_error_is_within_tolerance_of_recent_mean_baseline(
    spark, medium_tables
):
    start = date(2020, 11, 16)
    trips = read_parsed_rows(medium_tables, where="is_sound AND region IS NOT NULL")
    weekly = trips.value_counts(["region", "week_start"]).unstack(fill_value=0)
    weekly = weekly.loc[trips.region[trips.week_start < start].unique()]
    actual = weekly[[start + timedelta(weeks=week) for week in range(8)]]
    recent_mean = weekly[[start - timedelta(weeks=week + 1) for week in range(8)]].mean(
        axis=1
    )
    baseline_error = actual.sub(recent_mean, axis=0).abs().sum().sum()

    evaluation = forecast.backtest_forecast(read_reports(spark, medium_tables), start)

    rows = evaluation.predictions.collect()
    assert {row[:2]: row.actual_trips for row in rows} == actual.stack().to_dict()
    assert min(row.forecast_trips for row in rows) >= 0
    error = sum(abs(row.actual_trips - row.forecast_trips) for row in rows)
    assert error <= 1.1 * baseline_error
    assert evaluation.scores == pytest.approx(
        {"absolute_error": error, "recent_mean_absolute_error": baseline_error}
    )


def test_forecast_captures_yearly_seasonality_without_lookahead(spark):
    start = MONDAY.date()
    series = {
        "Steady": lambda week: 500 if week < 0 else 9000,
        "Seasonal": lambda week: 2000 if week % 52 < 13 else 500,
    }
    rows = [
        (region, start + timedelta(weeks=week), get_trip_count(week))
        for region, get_trip_count in series.items()
        for week in range(-70, 8)
    ]
    weekly = spark.createDataFrame(rows, "region string, week_start date, trips long")
    forecasts = (
        forecast.forecast_weeks(weekly, start)
        .toPandas()
        .groupby("region")
        .forecast_trips
    )
    assert set(forecasts.get_group("Steady")) == {500}
    assert forecasts.get_group("Seasonal").min() > 700
    with pytest.raises(ValueError, match="Monday"):
        forecast.forecast_weeks(weekly, start + timedelta(days=1))


@pytest.mark.parametrize("busy_week", [-1, -9, -50])
def test_forecast_is_robust_to_single_outlier_week(spark, busy_week):
    start = MONDAY.date()
    rows = [
        ("North", start + timedelta(weeks=week), 90_000 if week == busy_week else 500)
        for week in range(-70, 0)
    ]
    weekly = spark.createDataFrame(rows, "region string, week_start date, trips long")
    assert {
        row.forecast_trips for row in forecast.forecast_weeks(weekly, start).collect()
    } == {500}


def test_nowcast_corrects_for_late_arriving_reports(spark):
    def make_delayed_report(week, days):
        time = MONDAY + timedelta(weeks=week, hours=days)
        return make_report(
            time=time, landed=time.replace(tzinfo=UTC) + timedelta(days=days)
        )

    delays = [
        (week, days)
        for week in range(6)
        for days in (1, 2, 8, 15)
        if 7 * week + days <= 37
    ]
    reports = make_dataframe(spark, [make_delayed_report(*delay) for delay in delays])
    weeks = nowcast.nowcast_weeks(reports, open_weeks=3).orderBy("week_start")
    assert [week[2:] for week in weeks.collect()] == [
        (4, 1, 4),
        (3, 0.75, 4),
        (2, 0.5, 4),
    ]


@pytest.mark.parametrize("tables", ["small_tables", "medium_tables", "awkward_tables"])
def test_pickup_centres_converge_with_low_sse_and_correct_counts(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    service_regions = read_table(spark, data_dir, "service_regions").toPandas()
    trips = read_parsed_rows(data_dir, where="has_origin").merge(
        service_regions, on="region"
    )
    centre_distance_km = great_circle_km(
        vectors(trips.origin_x, trips.origin_y), vectors(trips.centre_x, trips.centre_y)
    )
    trips = trips[centre_distance_km <= trips.radius_km]

    fitted_centres = centres.pickup_centres(spark, data_dir).toPandas()

    assert set(fitted_centres.region) == set(trips.region)
    single_centre_sse = next_iteration_sse = 0
    for region, clusters in fitted_centres.sort_values(
        ["centre_x", "centre_y"]
    ).groupby("region"):
        origin_coords = trips.loc[trips.region == region, ["origin_x", "origin_y"]]
        assert list(clusters.centre_no) == list(
            range(1, min(8, len(origin_coords.drop_duplicates())) + 1)
        )
        origins = vectors(origin_coords.origin_x, origin_coords.origin_y)
        distances = great_circle_km(
            origins[:, None], vectors(clusters.centre_x, clusters.centre_y)
        )
        nearest = distances.argmin(axis=1)
        assert list(clusters.trips) == list(np.bincount(nearest))
        assert np.allclose(
            clusters.squared_km, np.bincount(nearest, distances.min(axis=1) ** 2)
        )
        single_centre_sse += (great_circle_km(origins, origins.mean(axis=0)) ** 2).sum()
        for members in (origins[nearest == index] for index in range(len(clusters))):
            next_iteration_sse += (
                great_circle_km(members, members.mean(axis=0)) ** 2
            ).sum()
    assert (
        next_iteration_sse / 0.98
        > fitted_centres.squared_km.sum()
        <= 0.3 * single_centre_sse
    )


def test_fit_centres_returns_requested_count_for_closely_spaced_origins(spark):
    reports = [
        make_report((14.5 + step * DEGREES_PER_METRE, 50.1)) for step in range(9)
    ]
    service_regions = make_dataframe(
        spark, [("North", [], 14.5, 50.1, 30.0, None)], "service_regions"
    )
    fitted_centres = centres.fit_centres(
        make_dataframe(spark, reports), service_regions, count=3
    ).collect()
    assert len(fitted_centres) == 3
    assert sum(centre.trips for centre in fitted_centres) == 9


def test_injected_anomalies_score_highest_with_correct_reason(spark):
    rng = random.Random(9)

    def sample_point(x):
        return x + rng.uniform(0.001, 0.049), 50 + rng.uniform(0.001, 0.049)

    reports = [
        make_report(sample_point(14), sample_point(14.2), f"2020-03-02 {8 + n % 3}:00")
        for n in range(600)
    ]
    anomalies = {
        "origin": make_report(
            (50.02, 14.02), sample_point(14.2), "2020-03-02 8:00", feed="origin"
        ),
        "hour": make_report(
            sample_point(14), sample_point(14.2), "2020-03-02 3:00", feed="hour"
        ),
    }
    # The same hour is not anomalous in a region where night trips are normal.
    reports += [
        make_report(sample_point(14), sample_point(14.2), "2020-03-02 3:00", "Night")
        for _ in range(50)
    ]
    reports += [
        make_report(
            sample_point(14), (50.02, 14.02), "2020-03-02 9:00", feed="destination"
        )
    ]

    scores = outliers.score_trips(
        make_dataframe(spark, [*reports, *anomalies.values()])
    )

    top_outliers = scores.orderBy(F.desc("score")).take(3)
    assert {trip.feed for trip in top_outliers} == {"origin", "destination", "hour"}
    assert all(trip.main_reason == trip.feed for trip in top_outliers)


def test_every_trip_has_finite_outlier_score(spark, awkward_tables):
    scores = outliers.unusual_trip_scores(spark, awkward_tables).toPandas().score
    assert len(scores) == len(read_parsed_rows(awkward_tables))
    assert np.isfinite(scores).all()
    assert scores.min() >= 0


def test_fit_centres_raises_when_not_converged(spark, small_tables, monkeypatch):
    monkeypatch.setattr(centres, "MAX_ITERATIONS", 1)
    tables = (
        read_table(spark, small_tables, name)
        for name in ("trips_raw", "service_regions")
    )
    with pytest.raises(RuntimeError, match="not settled"):
        centres.fit_centres(*tables, tolerance=-1)
