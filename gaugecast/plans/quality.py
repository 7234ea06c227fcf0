"""Data quality reports on invalid, missing, revised and unmatched records in the raw feeds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gaugecast.operators import feed_audits
from gaugecast.operators.days import deduplicate_discharge
from gaugecast.operators.gaps import (
    TRIAL_GAP_LENGTHS,
    list_gaps,
    repair_discharge,
    score_gap_fills,
)
from gaugecast.operators.hindsight import get_point_in_time_measurements
from gaugecast.plans import inputs
from gaugecast.scope import STUDY_PERIOD, Period
from gaugecast.session import cached
from gaugecast.sinks.outputs import Outputs
from gaugecast.sources.catalog import with_catalog_flag
from gaugecast.sources.discharge import parse_readings
from gaugecast.sources.exports import LAYOUT_COLUMNS
from gaugecast.sources.tables import read_table
from gaugecast.sources.weather import rejected_payloads, explode_weather_days


def resolve_file_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each export's date and discharge columns, or report why the file is unusable."""
    return inputs.load_export_layouts(spark, data_dir).select(*LAYOUT_COLUMNS)


def validate_weather_payloads(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Classify every weather payload and count its missing values.

    Writes `payload_summaries`, and `rejected_payloads` with the text of those to fetch again.
    """
    with cached(
        feed_audits.summarize_payloads(inputs.load_payloads(spark, data_dir))
    ) as summaries:
        return Outputs(spark, output_dir).tables(
            payload_summaries=summaries.drop("payload"),
            rejected_payloads=rejected_payloads(summaries),
        )["payload_summaries"]


def discharge_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report undated, duplicate, unparseable and negative readings per gauge."""
    quality = feed_audits.summarize_reading_quality(inputs.readings(spark, data_dir))
    return with_catalog_flag(quality, read_table(spark, data_dir, "basins"))


def discharge_gaps(
    spark: SparkSession, data_dir: str, *, period: Period = STUDY_PERIOD
) -> DataFrame:
    """List the gaps in each gauge's time series and how much of each is interpolated."""
    return list_gaps(
        deduplicate_discharge(inputs.readings(spark, data_dir).filter(period.covers()))
    )


def gap_fill_accuracy(
    spark: SparkSession,
    data_dir: str,
    *,
    gap_lengths: Sequence[int] = TRIAL_GAP_LENGTHS
) -> DataFrame:
    """Measure interpolation accuracy by gap length by masking and refilling observed values."""
    return score_gap_fills(
        deduplicate_discharge(inputs.readings(spark, data_dir)), gap_lengths
    )


def point_in_time_discharge(
    spark: SparkSession, data_dir: str, *, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Return the discharge known as of each date, alongside the gap-filled value."""
    readings = parse_readings(
        read_table(spark, data_dir, "gauge_readings"), "received_at"
    )
    return get_point_in_time_measurements(readings.filter(period.covers()))


def discharge_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which keep-first deduplication discards a later revision."""
    return feed_audits.find_ignored_revisions(inputs.readings(spark, data_dir))


def source_coverage(
    spark: SparkSession, data_dir: str, *, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Report matched and unmatched days between discharge and weather, by basin and year."""
    readings = inputs.readings(spark, data_dir).filter(period.covers())
    weather = explode_weather_days(inputs.load_payloads(spark, data_dir)).filter(
        period.covers()
    )
    overlap = feed_audits.compute_yearly_overlap(
        repair_discharge(deduplicate_discharge(readings)), weather
    )
    return with_catalog_flag(overlap, read_table(spark, data_dir, "basins"))


def approx_feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the feed's distinct gauges and gauge-days per year before running a full load."""
    return feed_audits.estimate_coverage(inputs.readings(spark, data_dir))
