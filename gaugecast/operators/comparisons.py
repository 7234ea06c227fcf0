"""Compare logged forecasts on only the dates they have in common."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    lag,
    max_by,
    sqrt,
    try_divide,
    when,
)

from gaugecast.columns import BASIN, DATE, DAY_KEY, MODEL, OBSERVED
from gaugecast.functions.numeric import squared
from gaugecast.functions.series import date_ordered_window
from gaugecast.operators.scoring import SERIES_KEY, finite_pairs, forecast_error

# Absolute errors that differ by no more than this are a tie.
TIE_TOLERANCE = 1e-6


def get_latest_forecasts(pairs: DataFrame) -> DataFrame:
    """Return the observation and `error` of the latest finite pair per model, basin and date."""
    return (
        finite_pairs(pairs)
        .groupBy(*SERIES_KEY, DATE)
        .agg(
            max_by(OBSERVED, "pair_id").alias(OBSERVED),
            max_by(forecast_error(), "pair_id").alias("error"),
        )
    )


def compare_models_pairwise(pairs: DataFrame) -> DataFrame:
    """Compute RMSE and daily win counts per basin and model pair over their common dates.

    Reissued forecasts are deduplicated before the self-join, so each join key has at most one row
    per model regardless of log size.
    """
    latest_forecasts = get_latest_forecasts(pairs)

    def select_errors(suffix: str) -> DataFrame:
        model = col(MODEL).alias(f"model_{suffix}")
        error = F.abs("error").alias(f"error_{suffix}")
        return latest_forecasts.select(*DAY_KEY, model, error)

    error_a = col("error_a")
    error_b = col("error_b")
    return (
        select_errors("a")
        .join(select_errors("b"), list(DAY_KEY))
        .filter(col("model_a") < col("model_b"))
        .groupBy("model_a", "model_b", BASIN)
        .agg(
            count("*").alias("common_days"),
            _root_mean_square(error_a).alias("rmse_a"),
            _root_mean_square(error_b).alias("rmse_b"),
            count_if(error_b - error_a > TIE_TOLERANCE).alias("wins_a"),
            count_if(error_a - error_b > TIE_TOLERANCE).alias("wins_b"),
        )
    )


def score_against_persistence(pairs: DataFrame) -> DataFrame:
    """Compute each series' skill against persistence (the previous calendar day's observation).

    Positive skill means the model beats the baseline. The day after a gap has no persistence
    forecast and is excluded.
    """
    window = date_ordered_window(SERIES_KEY)
    is_consecutive = datediff(DATE, lag(DATE).over(window)) == 1
    naive_error = when(is_consecutive, lag(OBSERVED).over(window) - col(OBSERVED))
    model_rmse = _root_mean_square(col("error"))
    naive_rmse = _root_mean_square(col("naive_error"))
    return (
        get_latest_forecasts(pairs)
        .withColumn("naive_error", naive_error)
        .filter(col("naive_error").isNotNull())
        .groupBy(*SERIES_KEY)
        .agg(
            count("*").alias("compared_days"),
            model_rmse.alias("model_rmse"),
            naive_rmse.alias("persistence_rmse"),
            (1 - squared(try_divide(model_rmse, naive_rmse))).alias("skill"),
        )
    )


def _root_mean_square(error: Column) -> Column:
    return sqrt(avg(squared(error)))
