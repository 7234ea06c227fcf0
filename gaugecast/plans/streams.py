"""Streaming jobs. Each reads its input table as a file stream and updates an output table.

By default a job processes all available files and returns the table. A rerun with the same
`output_dir` processes only new files. With a trigger `interval`, the job keeps running.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from gaugecast.columns import DATE
from gaugecast.models.boosting import DEFAULT_BOOSTING_SETTINGS, BoostingSettings
from gaugecast.models.forecasting import fit_and_deploy
from gaugecast.models.service import load_model
from gaugecast.operators.features import build_feature_table
from gaugecast.plans import inputs
from gaugecast.sources.tables import read_table, stream_table
from gaugecast.streaming import basins, feeds
from gaugecast.streaming.runner import StreamRunner

FIRST_FORECAST_DAY = date(2023, 7, 1)


def stream_discharge_days(
    spark: SparkSession,
    data_dir: str,
    *,
    interval: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Update each gauge's daily discharge as readings arrive, handling duplicates and late data."""
    readings = stream_table(spark, data_dir, "gauge_readings")
    return feeds.stream_discharge(
        StreamRunner(spark, output_dir, interval), readings
    ).result()


def stream_weather_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    interval: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert daily weather as payloads arrive, and quarantine invalid payloads."""
    payloads = stream_table(spark, data_dir, "weather_payloads")
    return feeds.stream_weather(
        StreamRunner(spark, output_dir, interval), payloads
    ).result()


def stream_flow_weather_join(
    spark: SparkSession,
    data_dir: str,
    *,
    interval: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Join the discharge and weather streams by basin and day, regardless of arrival order."""
    return feeds.stream_merged_days(
        StreamRunner(spark, output_dir, interval),
        stream_table(spark, data_dir, "gauge_readings"),
        stream_table(spark, data_dir, "weather_payloads"),
        read_table(spark, data_dir, "basins"),
    ).result()


def stream_feed_lateness(
    spark: SparkSession,
    data_dir: str,
    *,
    interval: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Monitor the gauge feed's reading counts and arrival delays per site and month."""
    readings = stream_table(spark, data_dir, "gauge_readings")
    return feeds.stream_lateness(
        StreamRunner(spark, output_dir, interval), readings
    ).result()


def stream_forecast_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    interval: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Update monthly scores per model and basin as verified forecasts are logged."""
    pairs = stream_table(spark, data_dir, "forecast_pairs")
    return feeds.stream_scores(
        StreamRunner(spark, output_dir, interval), pairs
    ).result()


def stream_basin_state(
    spark: SparkSession,
    data_dir: str,
    *,
    interval: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Update each basin's wetness and rolling values as panel days arrive in any order."""
    records = stream_table(spark, data_dir, "basin_days")
    return basins.follow_basin_state(
        StreamRunner(spark, output_dir, interval), records
    ).result()


def stream_next_day_forecasts(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = FIRST_FORECAST_DAY,
    model_dir: str | None = None,
    settings: BoostingSettings = DEFAULT_BOOSTING_SETTINGS,
    interval: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Generate next-day forecasts with a saved model as panel days arrive, from `first_day` on.

    Uses the model in `model_dir` if given. Otherwise the first run fits a model on the days before
    `first_day` and saves it as `model`; restarts load that model and never retrain it.
    """
    runner = StreamRunner(spark, output_dir, interval)
    if model_dir is not None or runner.has_started():
        model = load_model(spark, model_dir or runner.outputs.path("model"))
    else:
        history_df = inputs.panel(spark, data_dir).filter(col(DATE) < lit(first_day))
        model = fit_and_deploy(
            build_feature_table(history_df), runner.outputs.path("model"), settings
        )
    records = stream_table(spark, data_dir, "basin_days")
    return basins.stream_forecasts(runner, records, model, first_day).result()
