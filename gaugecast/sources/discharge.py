"""Parse raw gauge readings: find the date and discharge columns by name and convert their types."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import DateType, StructType, TimestampNTZType, TimestampType

from gaugecast.columns import BASIN, DATE, FLOW, require_columns
from gaugecast.functions.dates import parse_measured_day
from gaugecast.functions.evaluation import evaluate_once
from gaugecast.functions.numeric import parse_decimal

# Column naming conventions of gauge agencies: date headers in order of preference, the discharge
# parameter code, the quality flag suffix and the daily mean marker.
DATE_HEADERS = ("datetime", "dateTime", "Date", "date", "index")
DISCHARGE_CODE = "00060"
FLAG_SUFFIX = "_cd"
MEAN_MARKER = "mean"

# Arrival order of the readings. A table has no row order, so the feed must provide it.
SEQ = "seq"

_TIME_TYPES = (DateType, TimestampType, TimestampNTZType)


def find_date_column_index(schema: StructType) -> int:
    """Return the index of the preferred date header, or else the first date or timestamp column."""
    name_matches = [
        schema.names.index(name) for name in DATE_HEADERS if name in schema.names
    ]
    type_matches = [
        i for i, field in enumerate(schema) if isinstance(field.dataType, _TIME_TYPES)
    ]
    if not name_matches + type_matches:
        raise ValueError(f"None of the columns {schema.names} holds a date")
    return (name_matches + type_matches)[0]


def find_discharge_column_index(schema: StructType) -> int:
    """Return the index of the leftmost discharge column, preferring daily mean columns."""
    candidates = [
        (MEAN_MARKER not in name.lower(), i)
        for i, name in enumerate(schema.names)
        if DISCHARGE_CODE in name and not name.endswith(FLAG_SUFFIX)
    ]
    if not candidates:
        raise ValueError(f"None of the columns {schema.names} holds discharge")
    return min(candidates)[1]


def parse_readings(raw_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per reading with basin, `seq`, `extra_columns`, date and discharge.

    Unparseable dates and values become null. Quality flags are ignored. Zero and negative values
    are kept, since dry and tidal rivers report them.
    """
    passthrough_columns = (BASIN, SEQ, *extra_columns)
    require_columns(raw_df, passthrough_columns, "The discharge feed")
    # Exclude the arrival timestamp so it is never mistaken for the measurement date.
    candidate_schema = StructType(
        [field for field in raw_df.schema if field.name != "received_at"]
    )
    # Spark resolves column names case-insensitively, but `Date` and `date` may both be present.
    source_columns = raw_df.columns
    positional_df = raw_df.toDF(*(f"column_{i}" for i in range(len(source_columns))))

    def resolve_column(name: str) -> Column:
        return col(f"column_{source_columns.index(name)}")

    raw_date = resolve_column(
        candidate_schema.names[find_date_column_index(candidate_schema)]
    ).cast("string")
    raw_value = resolve_column(
        candidate_schema.names[find_discharge_column_index(candidate_schema)]
    ).cast("string")
    return positional_df.select(
        *(resolve_column(name).alias(name) for name in passthrough_columns),
        evaluate_once(**{DATE: parse_measured_day(raw_date)}),
        parse_decimal(raw_value).alias(FLOW),
    )
