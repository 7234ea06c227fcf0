"""Forecast flow beyond the last observation, using each basin's `get_recent_history` rows."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_add, date_sub, lit

from gaugecast.columns import BASIN, DATE, FLOW, PRECIP, PRED, WETNESS
from gaugecast.models.boosting import (
    DEFAULT_BOOSTING_SETTINGS,
    BoostingSettings,
    Forecaster,
)
from gaugecast.operators.features import (
    extend_history,
    feature_names,
    select_inference_rows,
    derive_latest_features,
)
from gaugecast.sinks.scratch import materialize


def fit_and_deploy(
    features: DataFrame,
    path: str,
    settings: BoostingSettings = DEFAULT_BOOSTING_SETTINGS,
) -> Forecaster:
    """Fit a model on all feature rows, save it to `path`, and return the reloaded model."""
    Forecaster.fit(materialize(features), feature_names(features), settings).save(path)
    return Forecaster.load(path)


def forecast_next_day(model: Forecaster, recent_history: DataFrame) -> DataFrame:
    """Forecast next-day flow from each basin's latest row, skipping the basin if it is incomplete."""
    return model.predict(
        select_inference_rows(derive_latest_features(recent_history))
    ).select(
        BASIN,
        col(DATE).alias("issue_date"),
        date_add(DATE, 1).alias("forecast_date"),
        FLOW,
        PRED,
    )


def forecast_dry_spell(
    model: Forecaster, recent_history: DataFrame, days: int = 7
) -> DataFrame:
    """Forecast recursively with a next-day model, assuming no rain and the issue date's temperature.

    Each forecast is appended to its basin's history as an observation, so later lead times use
    the same feature code as training. All basins are processed together, and each step is
    materialized to keep the query plan from growing.
    """
    if days < 1:
        raise ValueError(f"The forecast must reach at least one day ahead, not {days}")
    history_df, forecast_dfs = recent_history, []
    for lead_days in range(1, days + 1):
        history_df = materialize(history_df)
        predictions_df = materialize(
            model.predict(select_inference_rows(derive_latest_features(history_df)))
        )
        forecast_dfs.append(
            predictions_df.select(
                BASIN,
                lit(lead_days).alias("lead_days"),
                date_sub(DATE, lead_days - 1).alias("issue_date"),
                date_add(DATE, 1).alias("forecast_date"),
                WETNESS,
                col(FLOW).alias("input_flow_cfs"),
                PRED,
            )
        )
        dry_day_cols = {DATE: date_add(DATE, 1), FLOW: col(PRED), PRECIP: lit(0.0)}
        next_day_df = (
            predictions_df.withColumns(dry_day_cols)
            .select(*history_df.columns)
            .drop(WETNESS)
        )
        history_df = extend_history(history_df, next_day_df)
    return reduce(DataFrame.union, forecast_dfs)
