"""Build model features from a daily panel with one row per basin and date.

All windows are partitioned by basin, so the full table needs only one shuffle, and only the
columns a caller selects are computed.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, first, isnan, lead, lit, when
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    FloatType,
    NumericType,
    StructField,
)

from gaugecast.columns import (
    DATE,
    DAY_KEY,
    FLOW,
    PANEL_COLUMNS,
    PRECIP,
    TARGET,
    TEMP,
    WETNESS,
    as_column,
)
from gaugecast.functions.dates import seasonal_encoding
from gaugecast.functions.series import (
    unbounded_frame,
    date_ordered_window,
    cumulative_frame,
    trailing_mean,
    trailing_sum,
)
from gaugecast.operators.panel import conform_panel
from gaugecast.operators.wetness import DEFAULT_DECAY, with_wetness

# Measures to lag, and rolling features as (aggregate function, measure, window size in rows).
# Both are listed in model input order.
LAGGED_MEASURES = (PRECIP, FLOW)
ROLLING_FEATURES = {
    "streamflow_rolling_mean_7d": (trailing_mean, FLOW, 7),
    "streamflow_rolling_mean_30d": (trailing_mean, FLOW, 30),
    "precip_rolling_sum_7d": (trailing_sum, PRECIP, 7),
    "precip_rolling_sum_30d": (trailing_sum, PRECIP, 30),
    "air_temp_rolling_mean_7d": (trailing_mean, TEMP, 7),
}

# Flags rows with no missing features. The target may still be null.
IS_COMPLETE = "_complete"


@dataclass(frozen=True)
class FeatureSpec:
    """Feature table configuration. Lags and the horizon are measured in rows, not days."""

    lags: tuple[int, ...] = (1, 2, 3, 4, 5, 6, 7, 14, 30)
    horizon: int = 1
    decay: float = DEFAULT_DECAY

    def __post_init__(self) -> None:
        if min((self.horizon, *self.lags)) < 1:
            raise ValueError(
                "Lags and the horizon must be at least 1, or the target would leak"
            )

    @property
    def lookback(self) -> int:
        """Number of preceding rows required by the lag and rolling features."""
        return max(
            *self.lags,
            *(window_size for _, _, window_size in ROLLING_FEATURES.values()),
        )


NEXT_DAY_SPEC = FeatureSpec()
WEEK_AHEAD_SPEC = FeatureSpec(lags=(1, 3, 10, 60), horizon=7)


def build_feature_table(
    panel: DataFrame, spec: FeatureSpec = NEXT_DAY_SPEC
) -> DataFrame:
    """Build the feature table, keeping only rows with all features and a target.

    Extra panel columns pass through, and a null in any of them also drops the row.
    """
    return select_labelled_rows(featurize(panel, spec))


def featurize(panel: DataFrame, spec: FeatureSpec = NEXT_DAY_SPEC) -> DataFrame:
    """Add the features, target and `IS_COMPLETE` flag to every panel row, keeping nulls."""
    return derive_features(with_wetness(conform_panel(panel), spec.decay), spec)


def select_labelled_rows(df: DataFrame) -> DataFrame:
    """Keep the complete rows that have a target."""
    return df.filter(col(IS_COMPLETE) & col(TARGET).isNotNull()).drop(IS_COMPLETE)


def select_inference_rows(df: DataFrame) -> DataFrame:
    """Keep the complete rows and drop the target column for inference."""
    return df.filter(col(IS_COMPLETE)).drop(IS_COMPLETE, TARGET)


def derive_features(history: DataFrame, spec: FeatureSpec = NEXT_DAY_SPEC) -> DataFrame:
    """Add the same columns as `featurize` to panel rows that already have a wetness index."""
    window = date_ordered_window()
    derived_cols = {
        f"{measure}_lag_{lag}d": F.lag(measure, lag).over(window)
        for measure in LAGGED_MEASURES
        for lag in spec.lags
    }
    for name, (agg_func, measure, window_size) in ROLLING_FEATURES.items():
        derived_cols[name] = agg_func(measure, window_size, window)
    derived_cols.update(seasonal_encoding(DATE))
    derived_cols[WETNESS] = col(WETNESS)
    derived_cols[TARGET] = lead(FLOW, spec.horizon).over(window)
    passthrough_fields = [
        field for field in history.schema if field.name not in derived_cols
    ]
    extra_fields = [
        field for field in passthrough_fields if field.name not in PANEL_COLUMNS
    ]
    derived_cols[IS_COMPLETE] = _has_complete_features(spec, extra_fields)
    return history.withColumn("_row", F.row_number().over(window)).select(
        *(as_column(field.name) for field in passthrough_fields),
        *(column.alias(name) for name, column in derived_cols.items()),
    )


def _has_complete_features(
    spec: FeatureSpec, extra_fields: list[StructField]
) -> Column:
    """Check feature completeness from each measure's run of consecutive non-null values.

    The feature columns are not referenced, so Catalyst can prune those a query does not select.
    """
    window = date_ordered_window()
    row_number = col("_row")
    max_window_sizes: dict[str, int] = {}
    for _, measure, window_size in ROLLING_FEATURES.values():
        max_window_sizes[measure] = max(window_size, max_window_sizes.get(measure, 0))

    is_complete = lit(True)
    for measure, window_size in max_window_sizes.items():
        last_null_row = F.max(when(col(measure).isNull(), row_number).otherwise(0))
        is_complete &= (
            row_number - last_null_row.over(cumulative_frame(window)) > window_size
        )
    for measure in LAGGED_MEASURES:
        for lag in spec.lags:
            if lag > max_window_sizes[measure]:
                is_complete &= F.lag(measure, lag).over(window).isNotNull()
    for field in extra_fields:
        is_complete &= as_column(field.name).isNotNull()
        if isinstance(field.dataType, FloatType | DoubleType):
            is_complete &= ~isnan(as_column(field.name))
    return is_complete


def feature_names(features: DataFrame) -> list[str]:
    """Return numeric and boolean column names in schema order, excluding the keys and target."""
    names = [
        field.name
        for field in features.drop(*DAY_KEY, TARGET).schema
        if isinstance(field.dataType, NumericType | BooleanType)
    ]
    if not names:
        raise ValueError("The table has no numeric feature")
    return names


def get_latest_rows(history: DataFrame, n_rows: int) -> DataFrame:
    """Return the latest `n_rows` rows for each basin."""
    lead_date = lead(DATE, n_rows).over(date_ordered_window())
    return (
        history.withColumn("_beyond", lead_date)
        .filter(col("_beyond").isNull())
        .drop("_beyond")
    )


def get_recent_history(
    panel: DataFrame, spec: FeatureSpec = NEXT_DAY_SPEC
) -> DataFrame:
    """Return each basin's latest rows and their wetness index, as state for incremental updates.

    This covers the rows whose target is not yet available, plus their lookback windows.
    """
    history = with_wetness(conform_panel(panel), spec.decay)
    return get_latest_rows(history, spec.lookback + spec.horizon)


def extend_history(
    history: DataFrame, new_rows: DataFrame, spec: FeatureSpec = NEXT_DAY_SPEC
) -> DataFrame:
    """Append panel rows to a `get_recent_history` result and continue the wetness index.

    Rows dated on or before the end of their basin's history are ignored, so replays are idempotent.
    """
    window = date_ordered_window()
    is_existing = col(WETNESS).isNotNull()
    history_end = F.max(when(is_existing, col(DATE))).over(unbounded_frame(window))
    combined = (
        history.unionByName(conform_panel(new_rows), allowMissingColumns=True)
        .withColumn("_end", history_end)
        .filter(is_existing | col("_end").isNull() | (col(DATE) > col("_end")))
    )
    initial_wetness = coalesce(first(WETNESS).over(cumulative_frame(window)), lit(0.0))
    decayed_wetness = initial_wetness * F.pow(
        lit(spec.decay), F.row_number().over(window) - 1
    )
    return (
        with_wetness(combined, spec.decay, "_since_opening")
        .withColumn(WETNESS, col("_since_opening") + decayed_wetness)
        .drop("_end", "_since_opening")
    )


def derive_latest_features(
    history: DataFrame, spec: FeatureSpec = NEXT_DAY_SPEC
) -> DataFrame:
    """Derive features for each basin's latest row, even if incomplete. Requires a wetness index."""
    return get_latest_rows(
        derive_features(get_latest_rows(history, spec.lookback + 1), spec), 1
    )
