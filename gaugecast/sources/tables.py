"""Readers for input tables at `<data_dir>/<name>.parquet`, each a single file or a directory."""

import os
import posixpath

from pyspark.sql import DataFrame, SparkSession

# Streams and text files need explicit schemas, and inference would strip leading zeros from IDs.
FEED_TYPES = {
    "gauge_readings": {
        "seq": "bigint",
        "basin_id": "string",
        "datetime": "string",
        "p00060_max": "string",
        "p00060_mean_cd": "string",
        "p00060_mean": "string",
        "received_at": "timestamp_ntz",
    },
    "weather_payloads": {
        "payload_id": "bigint",
        "basin_id": "string",
        "payload": "string",
        "received_at": "timestamp_ntz",
    },
    "basin_days": {
        "basin_id": "string",
        "date": "date",
        "streamflow_cfs": "double",
        "precip_in": "double",
        "air_temp_c": "double",
    },
    "forecast_pairs": {
        "pair_id": "bigint",
        "model_id": "bigint",
        "basin_id": "string",
        "date": "date",
        "observed_cfs": "double",
        "simulated_cfs": "double",
    },
}

# Limit the files per micro-batch so a failure during a backlog reprocesses only one batch.
DEFAULT_FILES_PER_BATCH = 1000

# By default, Spark skips new files over a week older than the latest, such as a copied backfill.
_MAX_FILE_AGE = "3650000d"


def feed_schema(name: str) -> str:
    """Return a feed's declared schema as a DDL string."""
    return ", ".join(
        f"{column} {data_type}" for column, data_type in FEED_TYPES[name].items()
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its stored schema, so referencing a missing column raises an error."""
    return spark.read.parquet(posixpath.join(os.fspath(data_dir), f"{name}.parquet"))


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = DEFAULT_FILES_PER_BATCH,
) -> DataFrame:
    """Read a feed as a stream that processes each new file once, regardless of its timestamp."""
    # The file source requires a directory or a glob. Using a glob also matches a single file.
    pattern = posixpath.join(os.fspath(data_dir), f"{name}[.]parquet")
    reader = spark.readStream.schema(feed_schema(name)).option(
        "maxFileAge", _MAX_FILE_AGE
    )
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(pattern)
