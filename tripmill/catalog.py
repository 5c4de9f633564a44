"""Registry of jobs that run on a directory of input tables, keyed by job name."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tripmill.incremental import backfill, counts, merge, replacements
from tripmill.models import (
    centres,
    classifier,
    destinations,
    forecast,
    nowcast,
    outliers,
)
from tripmill.plans import curation, etl, inspection, publishing
from tripmill.quality import coordinates, duplicates, feeds, files, regions, values
from tripmill.reports import dashboard, demand, distances, star, weekly
from tripmill.sketches import distinct, frequent, membership, quantiles, sampling
from tripmill.spatial import flows, near_duplicates, pickups, returns, routes, sharing

Job = Callable[[SparkSession, str], DataFrame]

_ALL_JOBS: tuple[Job, ...] = (
    etl.parquet_scan,
    etl.parquet_sink_trips,
    etl.parquet_sink_summary,
    publishing.table_replace_trips,
    publishing.table_replace_summary,
    curation.curate_trips,
    curation.dedup_by_key,
    curation.dedup_by_value,
    curation.weekly_region_counts,
    curation.iso_weekly_region_counts,
    curation.typed_trips,
    inspection.derive_columns,
    inspection.drop_columns,
    inspection.alias_column,
    inspection.parse_timestamp,
    inspection.iso_week,
    inspection.calendar_year,
    inspection.regex_split,
    inspection.array_remove_empty,
    inspection.array_concat_ws,
    inspection.regex_strip,
    inspection.delimiter_split,
    inspection.array_get,
    inspection.origin_coordinates,
    inspection.destination_coordinates,
    merge.merge_new_trips,
    replacements.apply_file_replacements,
    replacements.refresh_diff,
    counts.incremental_weekly_counts,
    backfill.backfill_weeks,
    files.zone_difference,
    files.csv_header_check,
    files.csv_quarantine,
    files.resent_files,
    values.validate_trips,
    values.column_profile,
    coordinates.coordinate_split_audit,
    coordinates.repair_swapped_axes,
    regions.region_label_cleanup,
    regions.fill_missing_regions,
    regions.mislabelled_trips,
    duplicates.duplicate_trip_audit,
    duplicates.weekly_count_bounds,
    duplicates.file_contributions,
    feeds.delivery_lateness,
    feeds.feed_outages,
    feeds.feed_overlap,
    feeds.feed_region_coverage,
    feeds.feed_quality_drift,
    weekly.weekly_average_by_region,
    weekly.weekly_average_by_box,
    weekly.weekly_trend,
    weekly.weekly_count_history,
    dashboard.dashboard_totals,
    star.dashboard_star_schema,
    dashboard.region_freshness,
    demand.local_hour_profile,
    demand.peak_hour_load,
    demand.daily_volume_anomalies,
    distances.trip_length_stats,
    routes.similar_trip_groups,
    routes.top_routes,
    routes.recurring_routes,
    pickups.origin_heatmap_tiles,
    pickups.pickup_hotspots,
    flows.cell_net_flow,
    flows.district_flows,
    flows.cell_flow_rank,
    flows.flow_communities,
    near_duplicates.near_duplicate_pairs,
    near_duplicates.near_duplicate_clusters,
    returns.return_trips,
    sharing.shareable_flows,
    distinct.approx_distinct_trips,
    quantiles.approx_length_quantiles,
    frequent.approx_frequent_origins,
    membership.approx_seen_before,
    sampling.region_trip_sample,
    classifier.region_classifier,
    forecast.weekly_demand_forecast,
    nowcast.weekly_count_nowcast,
    destinations.destination_prediction,
    centres.pickup_centres,
    outliers.unusual_trip_scores,
)

JOBS: dict[str, Job] = {job.__name__: job for job in _ALL_JOBS}
