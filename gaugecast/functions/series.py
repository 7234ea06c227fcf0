"""Window expressions over daily time series.

Input must have one row per series and day, so window partition size is bounded by the date range
regardless of a gauge's raw row count. Offsets are row-based, so they skip over missing days.
"""

from collections.abc import Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, last, lead, when

from gaugecast.columns import BASIN, DATE


def date_ordered_window(partition_cols: Sequence[str] = (BASIN,)) -> WindowSpec:
    """Return a window partitioned by `partition_cols` and ordered by date."""
    return Window.partitionBy(*partition_cols).orderBy(DATE)


def preceding_frame(window: WindowSpec) -> WindowSpec:
    """Return a window frame covering all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Return a window frame covering all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def unbounded_frame(window: WindowSpec) -> WindowSpec:
    """Return a full-partition frame, keeping the ordering to share a sort with other frames."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def is_last_row(window: WindowSpec) -> Column:
    """Return whether the current row is the latest in its series."""
    return lead(DATE).over(window).isNull()


def previous_non_null(column: Column | str, window: WindowSpec) -> Column:
    """Return the last non-null value before the current row."""
    return last(column, ignorenulls=True).over(preceding_frame(window))


def next_non_null(column: str, window: WindowSpec) -> Column:
    """Return the first non-null value after the current row.

    This runs in linear time without a descending sort, whereas `first` over an unbounded
    following frame rescans the frame for every row.
    """
    return expr(f"lead(`{column}`) IGNORE NULLS").over(window)


def trailing_sum(column: str, rows: int, window: WindowSpec) -> Column:
    """Return the sum of the preceding `rows` rows, or null if any value is missing."""
    frame = window.rowsBetween(-rows, -1)
    return when(count(column).over(frame) == rows, F.sum(column).over(frame))


def trailing_mean(column: str, rows: int, window: WindowSpec) -> Column:
    """Return the mean of the preceding `rows` rows, or null if any value is missing."""
    return trailing_sum(column, rows, window) / rows
