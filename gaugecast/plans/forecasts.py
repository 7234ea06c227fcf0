"""Jobs that forecast discharge beyond the end of the input panel."""

from pyspark.sql import DataFrame, SparkSession

from gaugecast.models.boosting import (
    DEFAULT_BOOSTING_SETTINGS,
    BoostingSettings,
    Forecaster,
)
from gaugecast.models.forecasting import (
    fit_and_deploy,
    forecast_dry_spell,
    forecast_next_day,
)
from gaugecast.models.service import load_model
from gaugecast.operators.features import build_feature_table, get_recent_history
from gaugecast.plans import inputs
from gaugecast.sinks.outputs import Outputs


def next_day_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    settings: BoostingSettings = DEFAULT_BOOSTING_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Forecast next-day discharge for every basin whose latest feature row is complete.

    Uses the model saved or deployed in `model_dir`. If `model_dir` is omitted, a model is first
    fitted on the full panel and saved as `model`. Writes `next_day_forecasts`.
    """
    outputs = Outputs(spark, output_dir)
    panel = inputs.panel(spark, data_dir)
    model = _load_or_fit_model(panel, model_dir, settings, outputs)
    return outputs.table(
        "next_day_forecasts", forecast_next_day(model, get_recent_history(panel))
    )


def recursive_week_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    days: int = 7,
    model_dir: str | None = None,
    settings: BoostingSettings = DEFAULT_BOOSTING_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Forecast recursively with the next-day model for `days` steps, assuming no precipitation.

    The model is loaded or fitted as in `next_day_forecast`. Writes `dry_spell_forecasts`.
    """
    outputs = Outputs(spark, output_dir)
    panel = inputs.panel(spark, data_dir)
    model = _load_or_fit_model(panel, model_dir, settings, outputs)
    forecasts = forecast_dry_spell(model, get_recent_history(panel), days)
    return outputs.table("dry_spell_forecasts", forecasts)


def _load_or_fit_model(
    panel: DataFrame,
    model_dir: str | None,
    settings: BoostingSettings,
    outputs: Outputs,
) -> Forecaster:
    if model_dir is not None:
        return load_model(panel.sparkSession, model_dir)
    return fit_and_deploy(build_feature_table(panel), outputs.path("model"), settings)
