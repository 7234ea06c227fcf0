"""Ingestion jobs that load raw feeds and files into clean daily tables."""

from pyspark.sql import DataFrame, SparkSession

from gaugecast.columns import PANEL_COLUMNS
from gaugecast.incremental.panel import IncrementalPanel
from gaugecast.operators.days import deduplicate_discharge, deduplicate_weather
from gaugecast.operators.gaps import repair_discharge
from gaugecast.operators.panel import build_sorted_panel, repair_weather, site_problems
from gaugecast.plans import inputs
from gaugecast.scope import STUDY_PERIOD, Period, Sites, filter_sites
from gaugecast.session import cached, ensure_min_partitions
from gaugecast.sinks.outputs import Outputs
from gaugecast.sources.discharge import SEQ, parse_readings
from gaugecast.sources.exports import readings_and_unusable
from gaugecast.sources.landing import read_landed_payloads, read_landed_readings
from gaugecast.sources.tables import read_table
from gaugecast.sources.weather import parse_payloads, weather_and_rejects


def discharge_first_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and deduplicate the gauge feed, keeping the first reading per site and day."""
    return deduplicate_discharge(inputs.readings(spark, data_dir))


def ingest_discharge(
    spark: SparkSession,
    data_dir: str,
    *,
    sites: Sites = None,
    period: Period = STUDY_PERIOD,
    output_dir: str | None = None,
) -> DataFrame:
    """Build one daily series per site from the gauge feed, interpolating short gaps.

    Writes `discharge`.
    """
    daily = deduplicate_discharge(
        inputs.readings(spark, data_dir, sites).filter(period.covers())
    )
    return Outputs(spark, output_dir).table("discharge", repair_discharge(daily))


def ingest_weather(
    spark: SparkSession,
    data_dir: str,
    *,
    sites: Sites = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Flatten the weather payloads into daily precipitation and temperature.

    Deduplicates overlapping fetches, keeping the latest. Writes `weather` and `rejected_payloads`.
    """
    with weather_and_rejects(inputs.load_payloads(spark, data_dir, sites)) as (
        weather,
        rejected,
    ):
        return Outputs(spark, output_dir).tables(
            weather=deduplicate_weather(weather).drop("versions"),
            rejected_payloads=rejected,
        )["weather"]


def ingest_gauge_files(
    spark: SparkSession,
    data_dir: str,
    *,
    sites: Sites = None,
    period: Period = STUDY_PERIOD,
    output_dir: str | None = None,
) -> DataFrame:
    """Combine discharge exports with different layouts into one gap-filled daily series per basin.

    Writes `exported_discharge` and `unusable_files`.
    """
    with readings_and_unusable(inputs.load_export_layouts(spark, data_dir, sites)) as (
        readings,
        unusable,
    ):
        daily = deduplicate_discharge(readings.filter(period.covers()))
        return Outputs(spark, output_dir).tables(
            exported_discharge=repair_discharge(daily), unusable_files=unusable
        )["exported_discharge"]


def load_daily_panel(
    spark: SparkSession,
    data_dir: str,
    *,
    sites: Sites = None,
    period: Period = STUDY_PERIOD,
    output_dir: str | None = None,
) -> DataFrame:
    """Merge the gauge feed and weather payloads into a daily panel of catalogued basins.

    Writes `panel`, sorted by basin and date, and the reports `site_problems` (sites missing from
    the catalog or without discharge data) and `rejected_payloads`.
    """
    tables = ("gauge_readings", "weather_payloads", "basins")
    feeds = (read_table(spark, data_dir, name) for name in tables)
    return _load_panel(*feeds, sites, period, Outputs(spark, output_dir))


def load_landed_panel(
    spark: SparkSession,
    data_dir: str,
    *,
    landing_dir: str,
    sites: Sites = None,
    period: Period = STUDY_PERIOD,
    output_dir: str | None = None,
) -> DataFrame:
    """Load the panel from the discharge CSV and weather JSON Lines files in `landing_dir`.

    Only the catalog is read from `data_dir`. Writes the same outputs as `load_daily_panel`.
    """
    feeds = read_landed_readings(spark, landing_dir), read_landed_payloads(
        spark, landing_dir
    )
    basins = read_table(spark, data_dir, "basins")
    return _load_panel(*feeds, basins, sites, period, Outputs(spark, output_dir))


def update_stored_panel(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str,
    period: Period = STUDY_PERIOD,
) -> DataFrame:
    """Upsert the batch in `data_dir` into the panel stored in `output_dir`.

    Returns the full panel, with each row's change status for this run.
    """
    stored_panel = IncrementalPanel(spark, output_dir, period)
    tables = ("gauge_readings", "weather_payloads", "basins")
    stored_panel.apply(*(read_table(spark, data_dir, name) for name in tables))
    return stored_panel.read()


def repair_panel_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing weather in the input panel so that feature engineering drops fewer rows."""
    imputed = repair_weather(inputs.panel(spark, data_dir))
    return imputed.select(*PANEL_COLUMNS, "precip_filled", "temp_filled")


def _load_panel(
    raw_readings: DataFrame,
    raw_payloads: DataFrame,
    basins: DataFrame,
    sites: Sites,
    period: Period,
    outputs: Outputs,
) -> DataFrame:
    readings = parse_readings(filter_sites(raw_readings, sites))
    payloads = parse_payloads(ensure_min_partitions(filter_sites(raw_payloads, sites)))
    with (
        weather_and_rejects(payloads) as (weather, rejected),
        cached(inputs.source_days(readings, weather, period)) as merged,
    ):
        return outputs.tables(
            panel=build_sorted_panel(merged, catalog=basins),
            site_problems=site_problems(merged.dropna(subset=SEQ), basins, sites),
            rejected_payloads=rejected,
        )["panel"]
