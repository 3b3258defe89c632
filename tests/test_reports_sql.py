"""Every report with reference SQL is compared with DuckDB over the same input
tables, on a regular scale and on the small table with nulls, repeated rows
and repeated keys."""

from __future__ import annotations

import pytest

from contrail.operators import (
    aircraft,
    airlines,
    airports,
    airspace,
    dimensions,
    history,
    manifests,
    names,
    quality,
    tracks,
    traffic,
)
from contrail.operators.flights import CURRENT_FLIGHTS_SQL, FACT_ROWS_SQL
from contrail.plans import loads, maintenance, reports
from row_comparison import assert_rows_match

CASES = [
    ("airline_dim_dedup", reports.airline_dim_dedup, dimensions.AIRLINE_DIM_DEDUP_SQL),
    ("airline_code_conflicts", reports.airline_code_conflicts, dimensions.AIRLINE_CODE_CONFLICTS_SQL),
    ("designator_conflicts", reports.designator_conflicts, dimensions.DESIGNATOR_CONFLICTS_SQL),
    ("airlines_dim_load", loads.airlines_dim_load, dimensions.AIRLINES_DIM_SQL),
    ("aircraft_types_dim_load", loads.aircraft_types_dim_load, dimensions.AIRCRAFT_TYPES_DIM_SQL),
    ("flights_by_airline", reports.flights_by_airline, airlines.FLIGHTS_BY_AIRLINE_SQL),
    ("flights_by_aircraft_type", reports.flights_by_aircraft_type, airlines.FLIGHTS_BY_AIRCRAFT_TYPE_SQL),
    ("unknown_airline_prefixes", reports.unknown_airline_prefixes, airlines.UNKNOWN_AIRLINE_PREFIXES_SQL),
    ("unknown_typecodes", reports.unknown_typecodes, airlines.UNKNOWN_TYPECODES_SQL),
    ("airline_monthly_share", reports.airline_monthly_share, airlines.AIRLINE_MONTHLY_SHARE_SQL),
    ("airline_haul_mix", reports.airline_haul_mix, airlines.AIRLINE_HAUL_MIX_SQL),
    ("country_flights_monthly", reports.country_flights_monthly, airlines.COUNTRY_FLIGHTS_MONTHLY_SQL),
    ("aircraft_type_fleet_mix", reports.aircraft_type_fleet_mix, airlines.AIRCRAFT_TYPE_FLEET_MIX_SQL),
    ("airline_fleet_size_monthly", reports.airline_fleet_size_monthly, airlines.AIRLINE_FLEET_SIZE_MONTHLY_SQL),
    ("fleet_changes_monthly", reports.fleet_changes_monthly, airlines.FLEET_CHANGES_MONTHLY_SQL),
    ("airline_route_count_monthly", reports.airline_route_count_monthly, airlines.AIRLINE_ROUTE_COUNT_MONTHLY_SQL),
    ("airline_monthly_trend", reports.airline_monthly_trend, airlines.AIRLINE_MONTHLY_TREND_SQL),
    ("monthly_traffic_trend", reports.monthly_traffic_trend, traffic.MONTHLY_TRAFFIC_TREND_SQL),
    ("year_over_year_monthly", reports.year_over_year_monthly, traffic.YEAR_OVER_YEAR_MONTHLY_SQL),
    ("daily_flight_counts", reports.daily_flight_counts, traffic.DAILY_FLIGHT_COUNTS_SQL),
    ("rolling_7day_flights", reports.rolling_7day_flights, traffic.ROLLING_7DAY_FLIGHTS_SQL),
    ("busiest_day_per_month", reports.busiest_day_per_month, traffic.BUSIEST_DAY_PER_MONTH_SQL),
    ("category_pivot_monthly", reports.category_pivot_monthly, traffic.CATEGORY_PIVOT_MONTHLY_SQL),
    ("traffic_cube", reports.traffic_cube, traffic.TRAFFIC_CUBE_SQL),
    ("flights_per_weekday", reports.flights_per_weekday, traffic.FLIGHTS_PER_WEEKDAY_SQL),
    ("flight_duration_stats", reports.flight_duration_stats, traffic.FLIGHT_DURATION_STATS_SQL),
    ("airport_daily_movements", reports.airport_daily_movements, airports.AIRPORT_DAILY_MOVEMENTS_SQL),
    ("airport_monthly_rank", reports.airport_monthly_rank, airports.AIRPORT_MONTHLY_RANK_SQL),
    ("airport_degree_monthly", reports.airport_degree_monthly, airports.AIRPORT_DEGREE_MONTHLY_SQL),
    ("top_routes_per_month", reports.top_routes_per_month, airports.TOP_ROUTES_PER_MONTH_SQL),
    ("route_distance_stats", reports.route_distance_stats, airports.ROUTE_DISTANCE_STATS_SQL),
    ("hourly_departure_profile", reports.hourly_departure_profile, airports.HOURLY_DEPARTURE_PROFILE_SQL),
    ("airport_pair_balance", reports.airport_pair_balance, airports.AIRPORT_PAIR_BALANCE_SQL),
    ("route_lifecycle", reports.route_lifecycle, airports.ROUTE_LIFECYCLE_SQL),
    ("route_heavy_hitters_approx", reports.route_heavy_hitters_approx, airports.ROUTE_HEAVY_HITTERS_SQL),
    ("airport_positions", reports.airport_positions, airports.AIRPORT_POSITIONS_SQL),
    ("aircraft_utilization_monthly", reports.aircraft_utilization_monthly, aircraft.AIRCRAFT_UTILIZATION_MONTHLY_SQL),
    ("aircraft_rotations", reports.aircraft_rotations, aircraft.AIRCRAFT_ROTATIONS_SQL),
    ("turnaround_by_airport", reports.turnaround_by_airport, aircraft.TURNAROUND_BY_AIRPORT_SQL),
    ("implied_speed_outliers", reports.implied_speed_outliers, aircraft.IMPLIED_SPEED_OUTLIERS_SQL),
    ("registration_conflicts", reports.registration_conflicts, aircraft.REGISTRATION_CONFLICTS_SQL),
    ("typecode_fill_from_aircraft", reports.typecode_fill_from_aircraft, aircraft.TYPECODE_FILL_FROM_AIRCRAFT_SQL),
    ("monthly_fleet_utilization_by_type", reports.monthly_fleet_utilization_by_type, aircraft.MONTHLY_FLEET_UTILIZATION_BY_TYPE_SQL),
    ("flights_enriched_as_of", reports.flights_enriched_as_of, history.FLIGHTS_ENRICHED_AS_OF_SQL),
    ("airline_dim_history", reports.airline_dim_history, history.AIRLINE_DIM_HISTORY_SQL),
    ("airline_name_matches", reports.airline_name_matches, names.AIRLINE_NAME_MATCHES_SQL),
    ("airborne_peak_daily", reports.airborne_peak_daily, airspace.AIRBORNE_PEAK_DAILY_SQL),
    ("missing_airports_fill", reports.missing_airports_fill, airspace.MISSING_AIRPORTS_FILL_SQL),
    ("airline_slump_recovery", reports.airline_slump_recovery, airlines.AIRLINE_SLUMP_RECOVERY_SQL),
    ("broken_flights_joined", reports.broken_flights_joined, tracks.BROKEN_FLIGHTS_JOINED_SQL),
    ("traffic_density_grid", reports.traffic_density_grid, airspace.TRAFFIC_DENSITY_GRID_SQL),
    ("exact_duplicate_rows", reports.exact_duplicate_rows, quality.EXACT_DUPLICATE_ROWS_SQL),
    ("redelivery_diff", reports.redelivery_diff, quality.REDELIVERY_DIFF_SQL),
    ("late_rows_report", reports.late_rows_report, quality.LATE_ROWS_REPORT_SQL),
    ("ingestion_lag_by_file", reports.ingestion_lag_by_file, quality.INGESTION_LAG_BY_FILE_SQL),
    ("raw_file_profile", maintenance.raw_file_profile, quality.RAW_FILE_PROFILE_SQL),
    ("flight_rows_quarantine", maintenance.flight_rows_quarantine, quality.FLIGHT_ROWS_QUARANTINE_SQL),
    ("manifest_file_urls", maintenance.manifest_file_urls, manifests.MANIFEST_FILE_URLS_SQL),
    ("manifest_vs_landed_files", reports.manifest_vs_landed_files, manifests.MANIFEST_VS_LANDED_FILES_SQL),
    ("flights_fact_load", loads.flights_fact_load, FACT_ROWS_SQL),
    ("flights_month_reload", maintenance.flights_month_reload, FACT_ROWS_SQL),
    ("flights_latest_delivery_merge", maintenance.flights_latest_delivery_merge, CURRENT_FLIGHTS_SQL),
]

FLOATS = (
    "share", "fraction", "flight_fraction", "change_ratio", "yoy_ratio", "total_km", "avg_7d", "mean_daily",
    "avg_per_day", "avg_minutes", "min_minutes", "max_minutes", "min_km", "avg_km", "max_km", "spread_km",
    "latitude", "longitude", "airborne_hours", "ground_minutes", "median_minutes", "speed_kmh", "lag_hours",
    "distance", "hours_per_aircraft", "similarity", "origin_km", "destination_km", "drop",
)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, data_dir, duck, scale, name, job, sql):
    src = f"{data_dir}/{scale}"
    got = job(spark, src)
    cols, rows = duck(src, sql)
    assert_rows_match(got, cols, rows, rel=1e-6, float_cols=FLOATS)
