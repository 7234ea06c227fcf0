"""Per-basin ridge regression models, used as a baseline for the pooled model."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from gaugecast.columns import BASIN, DATE, PRED, TARGET
from gaugecast.models.validation import CASE_COLUMNS
from gaugecast.operators.features import feature_names
from gaugecast.operators.splits import TimeSplit

# Each basin needs a full seasonal cycle of training data.
MIN_TRAIN_ROWS = 365


def predict_per_basin(
    split: TimeSplit, min_train_rows: int = MIN_TRAIN_ROWS, penalty: float = 1.0
) -> DataFrame:
    """Predict each basin's test rows with a ridge regression fitted on its own training rows.

    The L2 penalty keeps the solution unique even though the rolling sums are collinear with the
    lags and a series may be constant. Basins are fitted in parallel with a single shuffle. Each
    task holds one basin in memory at a time, with one row per day.
    """
    feature_cols = feature_names(split.rows)
    case_schema = split.rows.select(*CASE_COLUMNS).schema.toDDL()

    def fit_and_predict(basin_pdf: pd.DataFrame) -> pd.DataFrame:
        basin_pdf = basin_pdf.sort_values(DATE)
        train = basin_pdf[basin_pdf["_trains"]]
        test = basin_pdf[~basin_pdf["_trains"]]
        if len(train) < max(min_train_rows, 1) or test.empty:
            return pd.DataFrame()
        x_train, x_test = (
            subset[feature_cols].to_numpy(float) for subset in (train, test)
        )
        predictions = _fit_predict_ridge(
            x_train, train[TARGET].to_numpy(), x_test, penalty
        )
        return test[list(CASE_COLUMNS)].assign(
            train_rows=len(train), **{PRED: predictions}
        )

    return (
        split.rows.withColumn("_trains", split.cut.includes_row())
        .groupBy(BASIN)
        .applyInPandas(
            fit_and_predict, f"{case_schema}, train_rows long, {PRED} double"
        )
    )


def find_short_history_basins(
    split: TimeSplit, min_train_rows: int = MIN_TRAIN_ROWS
) -> DataFrame:
    """Return the basins with too few `train_rows` to fit a per-basin model."""
    counts_df = split.rows.groupBy(BASIN).agg(
        count_if(split.cut.includes_row()).alias("train_rows")
    )
    return counts_df.where(col("train_rows") < min_train_rows)


def _fit_predict_ridge(
    x_train: np.ndarray, y_train: np.ndarray, x_test: np.ndarray, penalty: float
) -> np.ndarray:
    means = x_train.mean(axis=0)
    scale = np.where(np.ptp(x_train, axis=0) > 0, x_train.std(axis=0), np.inf)
    x_scaled = (x_train - means) / scale
    gram = x_scaled.T @ x_scaled + penalty * np.eye(len(means))
    weights = np.linalg.solve(gram, x_scaled.T @ (y_train - y_train.mean()))
    return (x_test - means) / scale @ weights + y_train.mean()
