"""Prediction intervals calibrated on a model's out-of-sample errors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from gaugecast.columns import FLOW, PRECIP, PRED, TARGET
from gaugecast.operators.ranking import exact_quantile
from gaugecast.sinks.scratch import scratch_tables

DEFAULT_COVERAGE = 0.9

# Errors are normalized by the predicted change, plus this fraction of the flow, plus a floor that
# keeps the scale positive at zero flow.
_SCALE_FLOW_SHARE = 0.1
_SCALE_FLOOR_CFS = 1.0


def validate_coverage(coverage: float) -> None:
    """Raise ValueError unless `coverage` is strictly between 0 and 1."""
    if not 0 < coverage < 1:
        raise ValueError(f"The coverage must lie strictly between 0 and 1: {coverage}")


def with_intervals(
    predictions: DataFrame, calibration: DataFrame, coverage: float = DEFAULT_COVERAGE
) -> DataFrame:
    """Add `lower_cfs` and `upper_cfs` around `pred` using split conformal prediction.

    The `calibration` rows are predictions with known targets. They are split into four strata by
    whether flow exceeds their median and whether it rained. Each stratum's normalized half-width
    is the `coverage` quantile of its normalized errors. An empty stratum falls back to the largest
    half-width. Calibration is not basin-specific, so it also applies to unseen basins.
    """
    validate_coverage(coverage)
    mean_flow = (F.abs(PRED) + F.abs(FLOW)) / 2
    scale = (
        F.abs(col(PRED) - col(FLOW)) + _SCALE_FLOW_SHARE * mean_flow + _SCALE_FLOOR_CFS
    )
    normalized_error = (F.abs(col(TARGET) - col(PRED)) / scale).alias("miss")
    with scratch_tables(calibration.sparkSession) as store:
        errors_df = store(calibration.select(FLOW, PRECIP, normalized_error))
        median_flow = exact_quantile(errors_df, FLOW, 0.5, "median").first()[0]
        if median_flow is None:
            raise ValueError("There is no row to calibrate the intervals on")
        stratum = 2 * (col(FLOW) > median_flow).cast("int") + (col(PRECIP) > 0).cast(
            "int"
        )
        errors_df = errors_df.withColumn("situation", stratum)
        quantiles = dict(
            exact_quantile(
                errors_df, "miss", coverage, "width", ["situation"]
            ).collect()
        )
    stratum_quantiles = lit(
        [quantiles.get(stratum_id, max(quantiles.values())) for stratum_id in range(4)]
    )
    half_width = stratum_quantiles[stratum] * scale
    bounds = {"lower_cfs": col(PRED) - half_width, "upper_cfs": col(PRED) + half_width}
    return predictions.withColumns(bounds)
