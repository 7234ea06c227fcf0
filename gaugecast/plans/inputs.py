"""Shared input loaders that build parsed readings, daily records and panels from stored tables."""

from pyspark.sql import DataFrame, SparkSession

from gaugecast.columns import PANEL_COLUMNS
from gaugecast.operators.days import merge_sources
from gaugecast.operators.features import build_feature_table
from gaugecast.operators.panel import build_panel, clean_panel, validate_sites
from gaugecast.scope import Period, Sites, filter_sites
from gaugecast.session import ensure_min_partitions
from gaugecast.sources.catalog import filter_catalogued
from gaugecast.sources.discharge import parse_readings
from gaugecast.sources.exports import resolve_layouts
from gaugecast.sources.tables import read_table
from gaugecast.sources.weather import parse_payloads, explode_weather_days


def readings(spark: SparkSession, data_dir: str, sites: Sites = None) -> DataFrame:
    """Load and parse the gauge readings, including those with a null date."""
    return parse_readings(
        filter_sites(read_table(spark, data_dir, "gauge_readings"), sites)
    )


def load_payloads(spark: SparkSession, data_dir: str, sites: Sites = None) -> DataFrame:
    """Load, parse and classify the weather payloads."""
    raw = filter_sites(read_table(spark, data_dir, "weather_payloads"), sites)
    return parse_payloads(ensure_min_partitions(raw))


def load_export_layouts(
    spark: SparkSession, data_dir: str, sites: Sites = None
) -> DataFrame:
    """Load the discharge exports and resolve their layouts."""
    return resolve_layouts(
        ensure_min_partitions(
            filter_sites(read_table(spark, data_dir, "gauge_files"), sites)
        )
    )


def source_days(
    typed_readings: DataFrame, weather: DataFrame, period: Period
) -> DataFrame:
    """Filter both feeds to `period` and merge them by basin and date."""
    return merge_sources(
        typed_readings.filter(period.covers()), weather.filter(period.covers())
    )


def load_source_days(
    spark: SparkSession, data_dir: str, sites: Sites, period: Period
) -> DataFrame:
    """Load `source_days` for catalogued basins. Raise if a requested site cannot be loaded."""
    basins = read_table(spark, data_dir, "basins")
    typed_readings = readings(spark, data_dir, sites)
    if sites is not None:
        validate_sites(typed_readings.filter(period.covers()), basins, sites)
    weather = explode_weather_days(load_payloads(spark, data_dir, sites))
    return filter_catalogued(source_days(typed_readings, weather, period), basins)


def build_panel_from_feeds(
    spark: SparkSession, data_dir: str, sites: Sites, period: Period
) -> DataFrame:
    """Build the gap-filled panel directly from the raw feeds."""
    return build_panel(load_source_days(spark, data_dir, sites, period)).select(
        *PANEL_COLUMNS
    )


def build_features_from_feeds(
    spark: SparkSession, data_dir: str, sites: Sites, period: Period
) -> DataFrame:
    """Build the feature table directly from the raw feeds, using two shuffles."""
    return build_feature_table(build_panel_from_feeds(spark, data_dir, sites, period))


def panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean the input panel `basin_days`, returning one row per basin and date."""
    return clean_panel(read_table(spark, data_dir, "basin_days"))


def build_features_from_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table from the input panel."""
    return build_feature_table(panel(spark, data_dir))


def pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the logged forecast-observation pairs."""
    return read_table(spark, data_dir, "forecast_pairs")
