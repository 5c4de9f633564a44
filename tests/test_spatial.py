"""Tests for proximity jobs on dense input and for cell graph jobs."""

import cmath
import math
import random
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.comparing import assert_same_rows, run_sql
from tests.samples import (
    DEGREES_PER_METRE,
    MONDAY,
    make_dataframe,
    make_report,
    write_tables,
)
from tripmill.definitions import get_job_sql
from tripmill.operators import crowds
from tripmill.schema import ROUTE_KEY
from tripmill.spatial import flows, near_duplicates, returns, sharing


def generate_route_reports(
    dice, count, origin, destination, metres, seconds, start=MONDAY
):
    """Generate reports for one route, with uniform jitter on endpoints and timestamps."""

    def jitter(point):
        return tuple(
            degrees + dice.uniform(-metres, metres) * DEGREES_PER_METRE
            for degrees in point
        )

    return [
        make_report(
            jitter(origin),
            jitter(destination),
            start + timedelta(seconds=dice.uniform(0, seconds)),
        )
        for _ in range(count)
    ]


def slanted(dice, count, gap_metres):
    """Generate reports with origins on two parallel diagonal lines.

    The lines' bounding boxes are within the distance threshold even when no pair of trips
    from different lines is.
    """
    reports = []
    for shift in (0, gap_metres / math.sqrt(2)):
        for position in (dice.uniform(0, 25) for _ in range(count)):
            origin = (
                10 + (position + shift) * DEGREES_PER_METRE,
                (position - shift) * DEGREES_PER_METRE,
            )
            reports.append(
                make_report(
                    origin, (10.1, 0), MONDAY + timedelta(seconds=dice.uniform(0, 30))
                )
            )
    return reports


def stuck_clocks(dice, count, metres):
    """Generate outbound trips at one timestamp and as many return trips across three timestamps."""
    station, airport = (14.4, 0.1), (14.42, 0.1)
    reports = generate_route_reports(dice, count, station, airport, metres, seconds=0)
    for hours in (0, 1, 2):
        start = MONDAY + timedelta(hours=hours)
        reports += generate_route_reports(
            dice, count // 3, airport, station, metres, seconds=0, start=start
        )
    return reports


def assert_matches_sql(spark, job, directory, reports, **other_tables):
    data_dir = write_tables(directory, trips_raw=reports, **other_tables)
    expected = run_sql(get_job_sql(job), data_dir)
    assert expected.num_rows
    assert_same_rows(job(spark, data_dir), expected)


def get_cell_edges(data_dir):
    trips = brute_force.read_parsed_rows(
        data_dir, where="has_origin AND has_destination"
    )
    edges = [
        (route[:2], route[2:])
        for route in trips[list(ROUTE_KEY)].itertuples(index=False)
    ]
    return edges, trips.region


@pytest.mark.usefixtures("either_join")
def test_near_duplicate_pairs_in_dense_group_across_antimeridian(spark, tmp_path):
    rng = random.Random(4)
    reports = generate_route_reports(
        rng, 700, (180, 0), (179.9, 0.1), metres=90, seconds=100
    )
    reports += generate_route_reports(
        rng, 300, (180, 0), (179.9, 0.1), metres=0.5, seconds=1
    )
    assert_matches_sql(spark, near_duplicates.near_duplicate_pairs, tmp_path, reports)


def test_clusters_connected_only_through_outlier_of_dense_group(spark, tmp_path):
    rng, reports = random.Random(5), []
    for hour in range(12):
        start = MONDAY + timedelta(hours=hour)
        reports += generate_route_reports(
            rng, 60, (10, 0), (10.1, 0), metres=0.1, seconds=1, start=start
        )
        for seconds in (55, 110 + hour, 160):
            reports.append(
                make_report((10, 0), (10.1, 0), start + timedelta(seconds=seconds))
            )
    reports += [
        make_report((20 + step * 45 * DEGREES_PER_METRE, 0)) for step in range(40)
    ]
    assert_matches_sql(
        spark, near_duplicates.near_duplicate_clusters, tmp_path, reports
    )


def test_many_near_duplicates_of_one_trip_form_single_cluster(spark):
    reports = generate_route_reports(
        random.Random(6), 50_000, (10, 50), (10.1, 50), metres=10, seconds=30
    )
    clusters = near_duplicates.cluster_near_duplicates(make_dataframe(spark, reports))
    assert clusters.agg(F.min("cluster_size"), F.count("*")).first() == (50_000, 50_000)


def test_large_clusters_just_beyond_distance_threshold_are_not_merged(spark):
    rng, reports = random.Random(8), []
    for origin in ((10, 0), (10 + 55 * DEGREES_PER_METRE, 0)):
        reports += generate_route_reports(
            rng, 30_000, origin, (10.1, 0), metres=1, seconds=30
        )
    clusters = near_duplicates.cluster_near_duplicates(make_dataframe(spark, reports))
    assert clusters.groupBy("cluster_size").count().collect() == [(30_000, 60_000)]


@pytest.mark.parametrize("gap_metres", [49.9, 50.2])
def test_diagonal_clusters_near_distance_threshold(spark, tmp_path, gap_metres):
    reports = slanted(random.Random(10), 120, gap_metres)
    assert_matches_sql(
        spark, near_duplicates.near_duplicate_clusters, tmp_path, reports
    )


@pytest.mark.usefixtures("no_broadcasts")
def test_earliest_return_trips_in_dense_groups_with_tied_timestamps(spark, tmp_path):
    reports = stuck_clocks(random.Random(11), 1500, metres=260)
    assert_matches_sql(spark, returns.return_trips, tmp_path, reports)


@pytest.mark.parametrize(
    ("job", "crowded", "metres"),
    [
        (returns.match_returns, stuck_clocks, 110),
        (near_duplicates.cluster_near_duplicates, slanted, 55),
    ],
)
def test_materialized_row_count_grows_subquadratically_on_dense_input(
    spark, monkeypatch, job, crowded, metres
):
    materialize = crowds.materialize
    row_counts = Counter()

    def materialize_and_count(df):
        materialized_df = materialize(df)
        row_counts[count] += materialized_df.count()
        return materialized_df

    monkeypatch.setattr(crowds, "materialize", materialize_and_count)
    for count in (6000, 12_000):
        assert (
            job(
                make_dataframe(spark, crowded(random.Random(12), count, metres))
            ).count()
            >= count
        )
    assert 0 < row_counts[12_000] < min(3 * row_counts[6000], 100 * 12_000)


def test_district_flows_handle_polygon_with_many_vertices(spark, tmp_path):
    rng = random.Random(9)
    vertices = [
        cmath.rect(rng.uniform(0.01, 0.02), step * cmath.tau / 900)
        for step in range(900)
    ]
    jagged_polygon = [{"x": vertex.real, "y": vertex.imag} for vertex in vertices]
    degenerate_polygon = [{"x": x, "y": 0.001} for x in (-1, 0, 1)]
    reports = generate_route_reports(rng, 600, (0, 0), (0, 0), metres=2500, seconds=1)
    districts = [(1, degenerate_polygon), (2, jagged_polygon)]
    assert_matches_sql(
        spark, flows.district_flows, tmp_path, reports, districts=districts
    )


def test_rare_routes_are_generalised_to_min_trips_or_have_locations_suppressed(spark):
    def make_trips(count, x):
        return [
            make_report((x, 50.005), (-0.005, 50.005), f"2020-3-{day + 1}")
            for day in range(count)
        ]

    reports = (
        make_trips(3, 0.005)
        + make_trips(2, 0.015)
        + make_trips(1, 0.035)
        + make_trips(2, 90)
    )
    generalised_routes = sharing.generalise_routes(
        make_dataframe(spark, reports), min_trips=3
    ).drop("month")
    assert set(generalised_routes.collect()) == {
        (1, 0, 5000, -1, 5000, 3),
        (4, 0, 5000, -4, 5000, 3),
        (None, None, None, None, None, 2),
    }


def test_earliest_return_trips_on_high_volume_route(spark, tmp_path):
    rng = random.Random(7)
    station = (14.4, 50.1)
    airport = (14.41, 50.1)
    reports = generate_route_reports(
        rng, 1500, station, airport, metres=200, seconds=3600
    )
    reports += generate_route_reports(
        rng, 1500, airport, station, metres=5, seconds=3600
    )
    reports += generate_route_reports(
        rng, 200, airport, station, metres=400, seconds=20 * 3600
    )
    assert_matches_sql(spark, returns.return_trips, tmp_path, reports)


def test_return_window_excludes_zero_delay_and_includes_twelve_hours(spark):
    delays = [timedelta(0), timedelta(hours=12), timedelta(hours=12, microseconds=1)]
    reports = []
    for x, delay in enumerate(delays):
        reports += [
            make_report((x, 50), (x, 50.1)),
            make_report((x, 50.1), (x, 50), MONDAY + delay),
        ]
    matches = returns.match_returns(make_dataframe(spark, reports))
    assert matches.select("minutes_later").collect() == [(720,)]


def test_cell_ranks_match_brute_force_page_rank(spark, awkward_tables):
    ranks = flows.cell_flow_rank(spark, awkward_tables)
    scores = {(x, y): score for x, y, score in ranks.collect()}
    edges, _ = get_cell_edges(awkward_tables)
    assert scores == pytest.approx(brute_force.page_rank(edges, 20), rel=1e-10)


@pytest.mark.parametrize("tables", ["medium_tables", "awkward_tables"])
def test_flow_communities_are_connected_and_match_region_baseline_modularity(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    trips = [
        trip
        for trip in zip(*get_cell_edges(data_dir), strict=True)
        if len(set(trip[0])) == 2
    ]
    edges = [edge for edge, _ in trips]
    label_counts = Counter(
        (cell, str(region)) for edge, region in trips for cell in edge
    )
    majority_labels = dict(
        cell_label for cell_label, _ in reversed(label_counts.most_common())
    )

    cells = flows.flow_communities(spark, data_dir).collect()

    community_by_cell = {cell[:2]: cell[2:4] for cell in cells}
    assert community_by_cell.keys() == majority_labels.keys()
    baseline_modularity = brute_force.modularity(edges, majority_labels)
    assert (
        brute_force.modularity(edges, community_by_cell) >= baseline_modularity - 0.02
    )
    internal_edges = {}
    for edge in [*edges, *((cell, cell) for cell in community_by_cell)]:
        if community_by_cell[edge[0]] == community_by_cell[edge[1]]:
            internal_edges.setdefault(community_by_cell[edge[0]], set()).add(edge)
    for community_id, size in {(cell[2:4], cell.community_cells) for cell in cells}:
        (members,) = brute_force.components(internal_edges[community_id])
        assert (min(members), len(members)) == (community_id, size)
