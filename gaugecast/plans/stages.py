"""Intermediate tables of the larger jobs, for tracing a value to its source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, row_number

from gaugecast.columns import BASIN, DATE, DAY_KEY, FLOW, MEASURES, PRECIP, TARGET, TEMP
from gaugecast.functions.dates import seasonal_encoding
from gaugecast.functions.series import date_ordered_window
from gaugecast.operators.days import deduplicate_discharge
from gaugecast.operators.features import IS_COMPLETE, ROLLING_FEATURES, featurize
from gaugecast.operators.gaps import add_missing_dates, repair_discharge
from gaugecast.operators.scoring import finite_pairs, forecast_error
from gaugecast.plans import inputs
from gaugecast.scope import STUDY_PERIOD, Period, Sites
from gaugecast.sources.discharge import SEQ
from gaugecast.sources.exports import parse_export_readings
from gaugecast.sources.weather import PAYLOAD_ID, explode_weather_days


def typed_readings(
    spark: SparkSession,
    data_dir: str,
    *,
    sites: Sites = None,
    period: Period = STUDY_PERIOD
) -> DataFrame:
    """Return all parsed readings in the period, including resent duplicates."""
    return inputs.readings(spark, data_dir, sites).filter(period.covers())


def fetched_weather(
    spark: SparkSession, data_dir: str, *, sites: Sites = None
) -> DataFrame:
    """Return the daily rows of all valid payloads, including those superseded by a newer fetch."""
    return explode_weather_days(inputs.load_payloads(spark, data_dir, sites))


def discharge_calendar(
    spark: SparkSession,
    data_dir: str,
    *,
    sites: Sites = None,
    period: Period = STUDY_PERIOD
) -> DataFrame:
    """Return each gauge's first reading per day in the period, with nulls for missing dates."""
    daily_df = deduplicate_discharge(
        typed_readings(spark, data_dir, sites=sites, period=period)
    )
    return add_missing_dates(daily_df).fillna(0, ["readings"])


def unrepaired_panel(
    spark: SparkSession,
    data_dir: str,
    *,
    sites: Sites = None,
    period: Period = STUDY_PERIOD
) -> DataFrame:
    """Return days present in both feeds before repair, with the ids of the selected source records.

    Like the loader this step belongs to, it is limited to the period and the catalogued basins.
    """
    daily_df = inputs.load_source_days(spark, data_dir, sites, period)
    matched_df = daily_df.filter(col(SEQ).isNotNull() & col(PAYLOAD_ID).isNotNull())
    return matched_df.select(*DAY_KEY, FLOW, PRECIP, TEMP, SEQ, PAYLOAD_ID)


def stacked_discharge(
    spark: SparkSession,
    data_dir: str,
    *,
    sites: Sites = None,
    period: Period = STUDY_PERIOD
) -> DataFrame:
    """Union the repaired feed and export series for the period; a basin in both appears twice."""

    def build_repaired_series(readings: DataFrame, source: str) -> DataFrame:
        repaired_df = repair_discharge(
            deduplicate_discharge(readings.filter(period.covers()))
        )
        return repaired_df.withColumn("source", lit(source))

    feed_df = build_repaired_series(inputs.readings(spark, data_dir, sites), "feed")
    export_df = build_repaired_series(
        parse_export_readings(inputs.load_export_layouts(spark, data_dir, sites)),
        "export",
    )
    return feed_df.unionByName(export_df)


def ordered_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the input panel by basin and date, adding the row numbers that lag offsets refer to."""
    panel = inputs.panel(spark, data_dir).repartitionByRange(BASIN)
    numbered_df = panel.select(
        *DAY_KEY, *MEASURES, row_number().over(date_ordered_window()).alias("basin_row")
    )
    return numbered_df.sortWithinPartitions(*DAY_KEY)


def lagged_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lag features of every panel day, including rows later dropped for null lags."""
    features = featurize(inputs.panel(spark, data_dir))
    return features.select(
        *DAY_KEY, *(name for name in features.columns if "_lag_" in name)
    )


def rolling_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trailing means and sums of every panel day, null where a value is missing."""
    return featurize(inputs.panel(spark, data_dir)).select(*DAY_KEY, *ROLLING_FEATURES)


def seasonal_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seasonal encoding of every panel day."""
    return (
        inputs.panel(spark, data_dir)
        .select(*DAY_KEY)
        .withColumns(seasonal_encoding(DATE))
    )


def targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target of every panel day and whether its features are complete."""
    features = featurize(inputs.panel(spark, data_dir))
    return features.select(
        *DAY_KEY, FLOW, TARGET, col(IS_COMPLETE).alias("has_features")
    )


def forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logged forecasts used for scoring, each with its error."""
    return finite_pairs(inputs.pairs(spark, data_dir)).withColumn(
        "error_cfs", forecast_error()
    )
