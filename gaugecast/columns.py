"""Shared column names and column validation helpers."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

BASIN = "basin_id"
DATE = "date"
DAY_KEY = (BASIN, DATE)

FLOW = "streamflow_cfs"
PRECIP = "precip_in"
TEMP = "air_temp_c"
MEASURES = (FLOW, PRECIP, TEMP)
PANEL_COLUMNS = (*DAY_KEY, *MEASURES)

WETNESS = "antecedent_precip_index"
TARGET = "target_streamflow_cfs"
PRED = "pred"

MODEL = "model_id"
OBSERVED = "observed_cfs"
SIMULATED = "simulated_cfs"


def as_column(column: Column | str) -> Column:
    """Convert a name to a Column, escaping dots and backticks. Return a Column unchanged."""
    if isinstance(column, Column):
        return column
    return col("`" + column.replace("`", "``") + "`")


def require_columns(
    df: DataFrame, required_cols: Iterable[str], dataset_name: str
) -> None:
    """Fail fast with a ValueError listing all required columns that are missing from `df`."""
    missing = sorted(set(required_cols) - set(df.columns))
    if missing:
        raise ValueError(f"{dataset_name} lacks the columns {missing}")
