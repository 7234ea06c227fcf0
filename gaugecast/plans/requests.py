"""Jobs that process user run requests, each with its own sites and period."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from gaugecast.columns import BASIN, DATE
from gaugecast.operators.days import merge_sources
from gaugecast.operators.panel import build_sorted_panel
from gaugecast.operators.requests import (
    REQUEST_ID,
    check_sites,
    join_request_days,
    validate_requests,
    add_site_locations,
    parse_requests,
    rejected_requests,
    explode_request_sites,
    build_weather_queries,
)
from gaugecast.plans import inputs
from gaugecast.scope import STUDY_PERIOD, Period, Sites, filter_sites
from gaugecast.sinks.outputs import Outputs
from gaugecast.sinks.scratch import materialize
from gaugecast.sources.tables import read_table
from gaugecast.sources.weather import explode_weather_days


def validate_run_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each run request against the catalog and the gauge feed before processing."""
    requests = _load_requests(spark, data_dir)
    return validate_requests(requests, _load_checked_sites(spark, data_dir, requests))


def load_requested_panels(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load the panels for all accepted requests in one batch, gap-filling each within its period.

    Writes `panels`, sorted by request to enable data skipping, and `rejected_requests` with the
    rejection reasons.
    """
    outputs = Outputs(spark, output_dir)
    requests = _load_requests(spark, data_dir)
    sites = materialize(_load_checked_sites(spark, data_dir, requests))
    validation_results = validate_requests(requests, sites)
    rejected = outputs.table("rejected_requests", rejected_requests(validation_results))
    accepted_sites = sites.join(rejected, REQUEST_ID, "left_anti")

    basin_ids = accepted_sites.select(BASIN).distinct()
    merged = merge_sources(
        inputs.readings(spark, data_dir).filter(col(DATE).isNotNull()),
        explode_weather_days(inputs.load_payloads(spark, data_dir)),
    ).join(basin_ids, BASIN, "left_semi")
    panels = build_sorted_panel(
        join_request_days(accepted_sites, merged), (REQUEST_ID, BASIN)
    )
    return outputs.table("panels", panels)


def weather_request_manifest(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Build the weather queries required by the run requests, without executing them.

    Writes `weather_manifest`, and `unlocated_sites` for sites that are unknown or lack coordinates.
    """
    sites = explode_request_sites(_load_requests(spark, data_dir))
    locations = add_site_locations(sites, read_table(spark, data_dir, "basins"))
    unlocated = locations.filter(col("problem").isNotNull()).select(
        REQUEST_ID, BASIN, "problem"
    )
    return Outputs(spark, output_dir).tables(
        weather_manifest=build_weather_queries(locations), unlocated_sites=unlocated
    )["weather_manifest"]


def catalog_weather_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    sites: Sites = None,
    period: Period = STUDY_PERIOD
) -> DataFrame:
    """Build one weather query per catalogued site with coordinates, to backfill `period`."""
    basins = filter_sites(read_table(spark, data_dir, "basins"), sites)
    date_ranges = basins.select(
        BASIN, lit(period.start).alias("start"), lit(period.end).alias("end")
    )
    return build_weather_queries(add_site_locations(date_ranges, basins))


def requested_basins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the catalog to requested basins and add each basin's request count."""
    requests_by_basin = explode_request_sites(_load_requests(spark, data_dir)).groupBy(
        BASIN
    )
    counts = requests_by_basin.agg(count("*").alias("request_count"))
    return read_table(spark, data_dir, "basins").join(counts, BASIN)


def _load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_requests(read_table(spark, data_dir, "run_requests"))


def _load_checked_sites(
    spark: SparkSession, data_dir: str, requests: DataFrame
) -> DataFrame:
    basins = read_table(spark, data_dir, "basins")
    return check_sites(requests, basins, inputs.readings(spark, data_dir))
