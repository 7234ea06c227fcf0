"""Landing folder I/O: discharge CSV files in `discharge/` and weather JSON Lines in `weather/`."""

import os
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructField, StructType

from gaugecast.session import ensure_min_partitions
from gaugecast.sources.tables import FEED_TYPES, feed_schema

DISCHARGE_FOLDER = "discharge"
WEATHER_FOLDER = "weather"
READINGS_PER_FILE = 250_000

# RFC 4180: quoted fields may contain commas, doubled quotes and newlines; whitespace is preserved.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_landing_readings(
    raw_df: DataFrame, landing_dir: str, rows_per_file: int = READINGS_PER_FILE
) -> None:
    """Write a gauge feed as CSV files in a new landing folder.

    Multiline CSV is not splittable, so each file is read by a single task. Files are therefore
    kept small, with at least one per core.
    """
    writer = ensure_min_partitions(raw_df).write.options(
        **CSV_DIALECT, maxRecordsPerFile=rows_per_file
    )
    writer.csv(posixpath.join(os.fspath(landing_dir), DISCHARGE_FOLDER), quoteAll=True)


def read_landed_readings(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read the landed discharge CSV files, which must all have the same header.

    Types are declared, never inferred: known columns use the gauge feed's types and all others
    are strings. A mismatched header fails the read rather than misaligning columns.
    """
    folder = posixpath.join(os.fspath(landing_dir), DISCHARGE_FOLDER)
    known_types = FEED_TYPES["gauge_readings"]
    columns = spark.read.options(**CSV_DIALECT).csv(folder).columns
    schema = StructType(
        [
            StructField(name, DataType.fromDDL(known_types.get(name, "string")))
            for name in columns
        ]
    )
    reader = spark.read.options(**CSV_DIALECT, enforceSchema=False, mode="FAILFAST")
    # CSV cannot distinguish an empty string from null, and a null id would never match in a join.
    return reader.csv(folder, schema=schema).fillna("")


def read_landed_payloads(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read one weather payload per JSON line. A malformed line yields a row with a null payload."""
    folder = posixpath.join(os.fspath(landing_dir), WEATHER_FOLDER)
    return spark.read.schema(feed_schema("weather_payloads")).json(folder)
