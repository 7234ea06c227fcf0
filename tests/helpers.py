"""Helpers for building small test inputs and comparing results."""

import json
import re
from contextlib import contextmanager
from datetime import date, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from gaugecast.sinks.upserts import KeyedTable

NAN = float("nan")
INF = float("inf")

# Simulate large-table query plans by disabling partition coalescing and automatic broadcast joins.
LARGE_DATA_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def day(number: int) -> date:
    """Convert a day number to a date, where day 1 is 2020-01-01."""
    return date(2020, 1, 1) + timedelta(days=number - 1)


def collect_column(df: DataFrame, name: str, order_by=("date",)) -> list:
    return [row[name] for row in df.orderBy(*order_by).collect()]


def collect_tuples(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, sorted by all columns."""
    return [tuple(row) for row in df.orderBy(*df.columns).collect()]


def collect_by_key(df: DataFrame, *keys: str) -> dict:
    rows = df.collect()
    by_key = {
        row[keys[0]] if len(keys) == 1 else tuple(row[k] for k in keys): row
        for row in rows
    }
    assert len(by_key) == len(rows), f"{keys} is not a key"
    return by_key


def read_json_records(directory: Path) -> list[dict]:
    lines = (
        line
        for path in directory.glob("*.json")
        for line in path.read_text().splitlines()
    )
    return [json.loads(line) for line in lines]


def nse(observed, simulated) -> float:
    return 1 - np.mean(np.subtract(observed, simulated) ** 2) / np.var(observed)


@contextmanager
def session_settings(spark, settings: dict[str, str]):
    previous_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            spark.conf.set(key, value)


@contextmanager
def stopped_after_upsert():
    """Simulate a crash by failing the wrapped job immediately after its first upsert."""
    original_upsert = KeyedTable.upsert

    def upsert_then_fail(*args):
        original_upsert(*args)
        raise RuntimeError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(KeyedTable, "upsert", upsert_then_fail)
        with pytest.raises(Exception, match="stopped on purpose"):
            yield


@contextmanager
def partitions_read(table_name: str):
    """Record which partitions of a keyed table the wrapped job reads."""
    original_read, partitions = KeyedTable.read, set()

    def spy_read(*args, **kwargs):
        df = original_read(*args, **kwargs)
        for path in df.inputFiles():
            partitions.update(re.findall(rf"/{table_name}/[^/]+/part=(\w+)/", path))
        return df

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(KeyedTable, "read", spy_read)
        yield partitions


def run_sql(data_dir, query: str) -> pa.Table:
    """Run a SQL query in DuckDB, with a view for each table in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that two tables match, ignoring row order and treating null and NaN as distinct."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    fields = sorted(actual.schema, key=lambda field: pa.types.is_floating(field.type))
    sort_keys = [(field.name, "ascending") for field in fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in fields:
        left, right = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            matches = np.isclose(
                left, right, rtol=tolerance, atol=tolerance, equal_nan=True
            )
            matches &= np.equal(left.is_null(), right.is_null())
        elif left.equals(right):
            continue
        else:
            matches = np.array(
                [a == b for a, b in zip(left.to_pylist(), right.to_pylist())]
            )
        if not matches.all():
            index = int(np.argmin(matches))
            raise AssertionError(
                f"{field.name} differs in {(~matches).sum()} rows, first in "
                f"{actual.slice(index, 1).to_pylist()} against {expected.slice(index, 1).to_pylist()}"
            )
