"""Parse tab-separated discharge exports, stored one file per row, each with its own layout.

Layouts are resolved by column expressions over each file's header, so a single scan handles any
number of different files.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_min,
    array_position,
    array_remove,
    coalesce,
    col,
    concat,
    get,
    lit,
    lower,
    posexplode_outer,
    size,
    split,
    transform,
    when,
)

from gaugecast.columns import BASIN, DATE, FLOW, require_columns
from gaugecast.functions.dates import parse_measured_day
from gaugecast.functions.evaluation import bind, evaluate_once
from gaugecast.functions.numeric import parse_decimal
from gaugecast.session import cached
from gaugecast.sources.discharge import (
    DATE_HEADERS,
    DISCHARGE_CODE,
    FLAG_SUFFIX,
    MEAN_MARKER,
    SEQ,
)

OK = "ok"
LAYOUT_COLUMNS = (
    "file_id",
    BASIN,
    "date_column",
    "value_column",
    "data_lines",
    "status",
)

_READING_COLUMNS = (BASIN, SEQ, DATE, FLOW)


def resolve_layouts(files: DataFrame) -> DataFrame:
    """Return each file's `LAYOUT_COLUMNS`, plus `header` and `lines` for `parse_export_readings`.

    `status` is the first match among `empty`, `no_date_column`, `no_value_column` and `ok`.
    """
    require_columns(files, ("file_id", BASIN, "content"), "The table of exports")
    text = col("text")
    header = col("header")
    lines = col("lines")
    status = (
        when(size(lines) == 0, "empty")
        .when(col("date_column").isNull(), "no_date_column")
        .when(col("value_column").isNull(), "no_value_column")
        .otherwise(OK)
    )
    non_empty_lines = array_remove(split(coalesce("content", lit("")), r"\r?\n"), "")
    return (
        files.select("file_id", BASIN, non_empty_lines.alias("text"))
        .withColumn("header", split(get(text, 0), "\t"))
        .withColumn("lines", F.slice(text, 2, size(text)))
        .withColumn(
            "date_column",
            coalesce(
                _find_date_column_by_name(header), _infer_date_column(header, lines)
            ),
        )
        .withColumn("value_column", _find_discharge_column(header))
        .withColumn("data_lines", size(lines).cast("long"))
        .select("*", evaluate_once(status=status))
        .select(*LAYOUT_COLUMNS, "header", "lines")
    )


def parse_export_readings(layouts: DataFrame) -> DataFrame:
    """Parse all usable files into readings, with `seq` ordering them by file, then line."""
    return _parse_lines(layouts).filter(col("status") == OK).select(*_READING_COLUMNS)


@contextmanager
def readings_and_unusable(layouts: DataFrame) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the `parse_export_readings` result and the layouts of unusable files, in one pass."""
    is_usable = col("status") == OK
    with cached(_parse_lines(layouts)) as parsed_df:
        readings = parsed_df.filter(is_usable).select(*_READING_COLUMNS)
        yield readings, parsed_df.filter(~is_usable).select(*LAYOUT_COLUMNS)


def _parse_lines(layouts: DataFrame) -> DataFrame:
    """Return one row per data line of a usable file, and one null-date row per unusable file."""
    usable_lines = when(col("status") == OK, col("lines"))
    # Encode the order as one number rather than a pair to allow hash aggregation without a sort.
    arrival_order = col("file_id").cast("decimal(19, 0)") * 2**31 + col("line_number")
    return (
        layouts.withColumn("date_at", _index_of(col("header"), col("date_column")))
        .withColumn("value_at", _index_of(col("header"), col("value_column")))
        .select("*", posexplode_outer(usable_lines).alias("line_number", "line"))
        .withColumn("fields", split("line", "\t"))
        .select(
            *LAYOUT_COLUMNS,
            arrival_order.alias(SEQ),
            evaluate_once(**{DATE: parse_measured_day(get("fields", "date_at"))}),
            parse_decimal(get("fields", "value_at")).alias(FLOW),
        )
    )


def _index_of(header: Column, name: Column) -> Column:
    return array_position(header, name).cast("int") - 1


def _find_date_column_by_name(header: Column) -> Column:
    matches = F.filter(
        lit(list(DATE_HEADERS)), lambda name: array_contains(header, name)
    )
    return get(matches, 0)


def _infer_date_column(header: Column, lines: Column) -> Column:
    """Return the name of the leftmost column that has non-empty values, all parseable as dates."""

    def is_date_column(rows: Column, name: Column) -> Column:
        fields = transform(rows, lambda row: get(row, _index_of(header, name)))
        non_empty = F.filter(fields, lambda field: field != "")
        return array_min(
            transform(non_empty, lambda field: parse_measured_day(field).isNotNull())
        )

    return bind(
        transform(lines, lambda line: split(line, "\t")),
        lambda rows: get(F.filter(header, lambda name: is_date_column(rows, name)), 0),
    )


def _find_discharge_column(header: Column) -> Column:
    discharge_columns = F.filter(
        header, lambda name: name.contains(DISCHARGE_CODE) & ~name.endswith(FLAG_SUFFIX)
    )
    mean_columns = F.filter(
        discharge_columns, lambda name: lower(name).contains(MEAN_MARKER)
    )
    return get(concat(mean_columns, discharge_columns), 0)
