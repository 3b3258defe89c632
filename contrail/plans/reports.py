"""Runnable reports: each reads the landed input tables from ``source_dir``
(``<source_dir>/<table>.parquet``) and returns the report as a DataFrame.

"Current flights" are the fact rows of each shard file's newest delivery;
reports that need raw columns next to the fact columns carry them along.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators import (
    aircraft,
    airlines,
    airports,
    airspace,
    analysis,
    dimensions,
    fleets,
    forecast,
    history,
    journeys,
    manifests,
    names,
    quality,
    tracks,
    traffic,
)
from contrail.operators.flights import current_flights, latest_delivery_rows
from contrail.sources import storage


def _current(spark: SparkSession, source_dir: str, keep=(), **options: bool) -> DataFrame:
    return current_flights(storage.flightlist(spark, source_dir), keep, **options)


def _undistanced(spark: SparkSession, source_dir: str, keep=()) -> DataFrame:
    """Current flights for reports that read neither distance nor category."""
    return _current(spark, source_dir, keep, with_distance=False)


def _latest_raw(spark: SparkSession, source_dir: str) -> DataFrame:
    return latest_delivery_rows(storage.flightlist(spark, source_dir))


# Reference dimensions -------------------------------------------------------

def airline_dim_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    return dimensions.airline_dim_dedup(storage.airline_lines(spark, source_dir))


def airline_code_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return dimensions.airline_code_conflicts(storage.airline_lines(spark, source_dir))


def designator_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return dimensions.designator_conflicts(storage.type_designators(spark, source_dir))


# Airlines and aircraft types ------------------------------------------------

def flights_by_airline(spark: SparkSession, source_dir: str) -> DataFrame:
    return airlines.flights_by_airline(_undistanced(spark, source_dir), storage.airline_lines(spark, source_dir))


def flights_by_aircraft_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return airlines.flights_by_aircraft_type(_current(spark, source_dir), storage.type_designators(spark, source_dir))


def unknown_airline_prefixes(spark: SparkSession, source_dir: str) -> DataFrame:
    return airlines.unknown_airline_prefixes(_undistanced(spark, source_dir), storage.airline_lines(spark, source_dir))


def unknown_typecodes(spark: SparkSession, source_dir: str) -> DataFrame:
    return airlines.unknown_typecodes(_undistanced(spark, source_dir), storage.type_designators(spark, source_dir))


def airline_monthly_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return airlines.airline_monthly_share(_undistanced(spark, source_dir))


def airline_haul_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return airlines.airline_haul_mix(_current(spark, source_dir))


def long_haul_share_by_airline(spark: SparkSession, source_dir: str) -> DataFrame:
    share = analysis.long_haul_share(_current(spark, source_dir), "callsign_airline")
    return share.select("month", "callsign_airline", "flights", "total_flights", "flight_fraction")


def country_flights_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return airlines.country_flights_monthly(_undistanced(spark, source_dir), storage.airline_lines(spark, source_dir))


def aircraft_type_fleet_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return airlines.aircraft_type_fleet_mix(_undistanced(spark, source_dir, keep=("icao24",)))


def airline_fleet_size_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return airlines.airline_fleet_size_monthly(_undistanced(spark, source_dir, keep=("icao24",)))


def airline_fleet_size_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    return airlines.airline_fleet_size_approx(_undistanced(spark, source_dir, keep=("icao24",)))


def fleet_changes_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return airlines.fleet_changes_monthly(_undistanced(spark, source_dir, keep=("icao24",)))


def airline_route_count_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return airlines.airline_route_count_monthly(_undistanced(spark, source_dir))


def airline_monthly_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return airlines.airline_monthly_trend(_undistanced(spark, source_dir))


# Traffic over time -----------------------------------------------------------

def monthly_traffic_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return traffic.monthly_traffic_trend(_current(spark, source_dir))


def year_over_year_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return traffic.year_over_year_monthly(_current(spark, source_dir))


def daily_flight_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return traffic.daily_flight_counts(_current(spark, source_dir))


def rolling_7day_flights(spark: SparkSession, source_dir: str) -> DataFrame:
    return traffic.rolling_7day_flights(_undistanced(spark, source_dir))


def busiest_day_per_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return traffic.busiest_day_per_month(_undistanced(spark, source_dir))


def category_pivot_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return traffic.category_pivot_monthly(_current(spark, source_dir))


def traffic_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    return traffic.traffic_cube(_current(spark, source_dir))


def flights_per_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    return traffic.flights_per_weekday(_undistanced(spark, source_dir))


def flight_duration_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return traffic.flight_duration_stats(_current(spark, source_dir, keep=("firstseen", "lastseen")))


def active_aircraft_approx_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and approximate distinct aircraft per UTC day of first-seen."""
    from contrail.functions.columns import utc_date_of, utc_epoch_seconds

    rows = _latest_raw(spark, source_dir).select("icao24", utc_date_of(utc_epoch_seconds("firstseen")).alias("day"))
    return (
        rows.where(F.col("day").isNotNull())
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.greatest(F.approx_count_distinct("icao24", airlines.APPROX_RSD), F.lit(1)).alias("aircraft_approx"),
        )
    )


# Airports and routes ---------------------------------------------------------

def airport_daily_movements(spark: SparkSession, source_dir: str) -> DataFrame:
    return airports.airport_daily_movements(_undistanced(spark, source_dir))


def airport_monthly_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    return airports.airport_monthly_rank(_undistanced(spark, source_dir))


def airport_degree_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return airports.airport_degree_monthly(_undistanced(spark, source_dir))


def top_routes_per_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return airports.top_routes_per_month(_undistanced(spark, source_dir))


def route_distance_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return airports.route_distance_stats(_current(spark, source_dir))


def hourly_departure_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return airports.hourly_departure_profile(_undistanced(spark, source_dir, keep=("firstseen",)))


def airport_pair_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    return airports.airport_pair_balance(_undistanced(spark, source_dir))


def route_lifecycle(spark: SparkSession, source_dir: str) -> DataFrame:
    return airports.route_lifecycle(_undistanced(spark, source_dir))


def route_heavy_hitters_approx(spark: SparkSession, source_dir: str, share: float = 0.001) -> DataFrame:
    """Routes with at least ``share`` of all current flights.

    The per-route counts are checkpointed once to the shared folder; the total
    is one number read from them, and the report filters the stored counts.
    """
    counts = airports.route_counts(_undistanced(spark, source_dir)).checkpoint()
    total = counts.agg(F.sum("flights")).first()[0] or 0
    return airports.heavy_routes(counts, total, share)


def distance_quantiles_by_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return airports.distance_quantiles_by_type(_current(spark, source_dir))


def airport_positions(spark: SparkSession, source_dir: str) -> DataFrame:
    keep = ("latitude_1", "longitude_1", "latitude_2", "longitude_2")
    return airports.airport_positions(_undistanced(spark, source_dir, keep=keep))


# Aircraft --------------------------------------------------------------------

def aircraft_utilization_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return aircraft.aircraft_utilization_monthly(_latest_raw(spark, source_dir))


def aircraft_rotations(spark: SparkSession, source_dir: str) -> DataFrame:
    return aircraft.aircraft_rotations(_latest_raw(spark, source_dir))


def turnaround_by_airport(spark: SparkSession, source_dir: str) -> DataFrame:
    return aircraft.turnaround_by_airport(aircraft.aircraft_rotations(_latest_raw(spark, source_dir)))


def implied_speed_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    rows = _current(spark, source_dir, keep=("icao24", "firstseen", "lastseen"))
    return aircraft.implied_speed_outliers(rows)


def registration_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return aircraft.registration_conflicts(_latest_raw(spark, source_dir))


def typecode_fill_from_aircraft(spark: SparkSession, source_dir: str) -> DataFrame:
    return aircraft.typecode_fill_from_aircraft(_latest_raw(spark, source_dir))


# Data quality ----------------------------------------------------------------

def exact_duplicate_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.exact_duplicate_rows(storage.flightlist(spark, source_dir))


def redelivery_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.redelivery_diff(storage.flightlist(spark, source_dir))


def late_rows_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.late_rows_report(_latest_raw(spark, source_dir))


def ingestion_lag_by_file(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.ingestion_lag_by_file(storage.flightlist(spark, source_dir))


# Record pages ----------------------------------------------------------------

def manifest_parse(spark: SparkSession, source_dir: str) -> DataFrame:
    return manifests.manifest_parse(storage.record_pages(spark, source_dir))


def manifest_vs_landed_files(spark: SparkSession, source_dir: str) -> DataFrame:
    return manifests.manifest_vs_landed_files(
        storage.record_pages(spark, source_dir), storage.flightlist(spark, source_dir)
    )



# Flight network ----------------------------------------------------------------

def _routes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flights per route, stored once: the graph jobs read them several times."""
    from contrail.operators import network

    return network.route_weights(_undistanced(spark, source_dir)).checkpoint()


def airport_pagerank(spark: SparkSession, source_dir: str) -> DataFrame:
    """PageRank of airports over routes between different airports, weighted by flights."""
    from contrail.operators import network

    return network.pagerank(_routes(spark, source_dir))


def airport_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Connected parts of the undirected flight network."""
    from contrail.operators import network

    return network.connected_components(_routes(spark, source_dir))


def airport_hop_distance(spark: SparkSession, source_dir: str, source: str | None = None) -> DataFrame:
    """Fewest flights from ``source`` (default: the busiest origin) to every reachable airport."""
    from contrail.operators import network

    edges = _routes(spark, source_dir)
    source = source or network.busiest_origin(edges)
    if source is None:
        return spark.createDataFrame([], "airport string, hops int")
    return network.hop_distance(edges, source)


def earliest_arrival_by_airport(
    spark: SparkSession, source_dir: str, source: str | None = None, start: datetime | None = None
) -> DataFrame:
    """When travellers from one airport could first reach every other by flights of the current deliveries."""
    return journeys.earliest_arrivals(_latest_raw(spark, source_dir), source, start)


# Learned estimates -------------------------------------------------------------

def typecode_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted against actual type codes for the held-out current flights."""
    from contrail.operators import models

    return models.typecode_classifier(_current(spark, source_dir, keep=("icao24", "firstseen")))


def flight_duration_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted against actual airborne minutes for the held-out current flights."""
    from contrail.operators import models

    return models.flight_duration_model(_current(spark, source_dir, keep=("icao24", "firstseen", "lastseen")))


def flight_anomaly_scoring(spark: SparkSession, source_dir: str) -> DataFrame:
    """An unusualness score for every landed row of the current deliveries, complete or not."""
    from contrail.operators import models

    rows = _current(spark, source_dir, keep=("icao24", "firstseen", "lastseen"), complete_only=False)
    return models.flight_anomaly_scores(rows)


# Reference lists over time -----------------------------------------------------

def flights_enriched_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current flights with their airline and type as the reference lists stood on the day flown."""
    return history.flights_enriched_as_of(
        _current(spark, source_dir),
        storage.airline_line_versions(spark, source_dir),
        storage.type_designator_versions(spark, source_dir),
    )


def airline_dim_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.airline_dim_history(storage.airline_line_versions(spark, source_dir))


def airline_name_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    return names.airline_name_matches(storage.airline_line_versions(spark, source_dir))


# Airspace, fleets and forecasts --------------------------------------------------

def airborne_peak_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return airspace.airborne_peak_daily(_latest_raw(spark, source_dir))


def traffic_density_grid(spark: SparkSession, source_dir: str) -> DataFrame:
    return airspace.traffic_density_grid(_latest_raw(spark, source_dir))


def missing_airports_fill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current rows that lack an airport, filled from the estimated airport positions."""
    return airspace.missing_airports_fill(_latest_raw(spark, source_dir), airport_positions(spark, source_dir))


def broken_flights_joined(spark: SparkSession, source_dir: str) -> DataFrame:
    return tracks.broken_flights_joined(_latest_raw(spark, source_dir))


def airline_slump_recovery(spark: SparkSession, source_dir: str) -> DataFrame:
    return airlines.airline_slump_recovery(_undistanced(spark, source_dir))


def monthly_fleet_utilization_by_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return aircraft.monthly_fleet_utilization_by_type(_latest_raw(spark, source_dir))


def daily_departures_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return forecast.daily_departures_forecast(_undistanced(spark, source_dir))


def fleet_size_any_period(
    spark: SparkSession, source_dir: str, periods: DataFrame | None = None, warehouse: str | None = None
) -> DataFrame:
    """Store a fleet summary per airline and day, then answer ``periods`` from them alone.

    ``periods`` (period_start, period_end) are every calendar quarter and year by default.
    """
    path = f"{warehouse or storage.fresh_location(spark, 'warehouse')}/fleet_summaries"
    flights = _undistanced(spark, source_dir, ("icao24",))
    storage.sink_append_partitioned(fleets.daily_fleet_summaries(flights), path, "month")
    summaries = storage.scan_table(spark, path)
    return fleets.fleet_size(summaries, periods if periods is not None else fleets.calendar_periods(summaries))
