"""Train/test splits: chronological across all basins, or grouped by basin."""

import math
from bisect import bisect_left
from dataclasses import dataclass
from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from gaugecast.columns import BASIN, DATE
from gaugecast.operators.ranking import with_row_number
from gaugecast.scope import DEFAULT_TEST_FRACTION
from gaugecast.sinks.scratch import materialize

SIDE = "side"
TRAIN = "train"
TEST = "test"
FOLD = "fold"
DEFAULT_FOLDS = 4

# Up to this rank, the cutoff basin within a date is found with top-k; above it, with a full sort.
MAX_TOP_K = 50_000


def check_test_fraction(test_fraction: float) -> None:
    """Raise ValueError unless the fraction is strictly between 0 and 1."""
    if not 0 < test_fraction < 1:
        raise ValueError(
            f"The test fraction must lie strictly between 0 and 1: {test_fraction}"
        )


def train_size(rows: int, test_fraction: float) -> int:
    """Return the number of training rows, rounded down with a minimum of one."""
    check_test_fraction(test_fraction)
    size = max(1, math.floor(rows * (1.0 - test_fraction)))
    if size >= rows:
        raise ValueError(
            f"{rows} rows leave no test row at a test fraction of {test_fraction}"
        )
    return size


@dataclass(frozen=True)
class SplitPoint:
    """The position and key of the cutoff row, with rows ordered by date, then basin."""

    position: int
    day: date
    basin: str

    def includes_row(self) -> Column:
        """Return a pushdown-compatible predicate for rows at or before the cutoff."""
        day = lit(self.day)
        return (col(DATE) < day) | ((col(DATE) == day) & (col(BASIN) <= self.basin))


@dataclass(frozen=True)
class TimeSplit:
    """A chronological split. The train and test sets filter `rows` and keep all its columns."""

    rows: DataFrame
    size: int
    cut: SplitPoint

    @property
    def train(self) -> DataFrame:
        """The rows up to and including the cutoff."""
        return self.rows.filter(self.cut.includes_row())

    @property
    def test(self) -> DataFrame:
        """The rows after the cutoff."""
        return self.rows.filter(~self.cut.includes_row())

    @property
    def train_rows(self) -> int:
        """The number of training rows."""
        return self.cut.position

    @property
    def test_rows(self) -> int:
        """The number of test rows."""
        return self.size - self.cut.position

    def with_side(self) -> DataFrame:
        """Return all rows with a `side` column that labels each as train or test."""
        return self.rows.withColumn(
            SIDE, when(self.cut.includes_row(), TRAIN).otherwise(TEST)
        )


class DateIndex:
    """Looks up rows by position in (date, basin) order without a global sort or full shuffle.

    The index stores one row count per date and ranks only the rows on the cutoff date. Each
    lookup rescans the input, so it should be materialized.
    """

    def __init__(self, rows: DataFrame) -> None:
        self.rows = rows
        daily_counts = sorted(rows.groupBy(DATE).count().collect())
        self._days = [day for day, _ in daily_counts]
        self._rows_before = [0, *accumulate(count for _, count in daily_counts)]
        self.size = self._rows_before[-1]

    def cut(self, position: int) -> SplitPoint:
        """Return the split point at the 1-based `position`."""
        if not 1 <= position <= self.size:
            raise ValueError(f"There is no position {position} among {self.size} rows")
        day_index = bisect_left(self._rows_before, position) - 1
        day = self._days[day_index]
        rank = position - self._rows_before[day_index]
        basins = self.rows.filter(col(DATE) == lit(day)).select(BASIN)
        if rank <= MAX_TOP_K:
            top_basins = basins.orderBy(BASIN).limit(rank)
        else:
            top_basins = with_row_number(basins, [BASIN], "rank").filter(
                col("rank") <= rank
            )
        return SplitPoint(position, day, top_basins.agg(F.max(BASIN)).first()[0])

    def split(self, test_fraction: float = DEFAULT_TEST_FRACTION) -> TimeSplit:
        """Hold out the latest `test_fraction` of the rows as the test set."""
        return TimeSplit(
            self.rows, self.size, self.cut(train_size(self.size, test_fraction))
        )


def split_by_time(
    rows: DataFrame, test_fraction: float = DEFAULT_TEST_FRACTION
) -> TimeSplit:
    """Materialize the rows, one per basin and date, and split them chronologically.

    The cutoff is based on the row count across all basins, so it may fall within a date, and a
    basin may appear in only one set. Select the required columns first so that only those are
    computed and materialized.
    """
    check_test_fraction(test_fraction)
    return DateIndex(materialize(rows)).split(test_fraction)


def number_by_time(
    rows: DataFrame, test_fraction: float = DEFAULT_TEST_FRACTION
) -> TimeSplit:
    """Split a materialized table's keys by time and add `row_position`. Requires a sort."""
    check_test_fraction(test_fraction)
    keys = with_row_number(rows.select(BASIN, DATE), [DATE, BASIN], "row_position")
    size = keys.count()
    last_train_row = keys.filter(col("row_position") == train_size(size, test_fraction))
    (cutoff,) = last_train_row.select("row_position", DATE, BASIN).collect()
    return TimeSplit(keys, size, SplitPoint(*cutoff))


def assign_folds(rows: DataFrame, fold_count: int | None = DEFAULT_FOLDS) -> DataFrame:
    """Assign folds round-robin by basin ID and return each basin's `fold` and `basin_rows`.

    If `fold_count` is None or exceeds the number of basins, each basin gets its own fold.
    """
    if fold_count is not None and fold_count < 2:
        raise ValueError(f"At least two folds are needed, not {fold_count}")
    sizes = rows.groupBy(BASIN).agg(F.count("*").alias("basin_rows"))
    basin_index = col("position") - 1
    fold = basin_index if fold_count is None else basin_index % fold_count
    numbered = with_row_number(materialize(sizes), [BASIN], "position")
    return numbered.select(BASIN, fold.cast("int").alias(FOLD), "basin_rows")


def with_fold_sizes(folds: DataFrame) -> DataFrame:
    """Add each fold's test and train row counts to the output of `assign_folds`."""
    total_rows = folds.agg(F.sum("basin_rows")).first()[0] or 0
    test_rows = F.sum("basin_rows")
    sizes = folds.groupBy(FOLD).agg(
        test_rows.alias("fold_test_rows"),
        (total_rows - test_rows).alias("fold_train_rows"),
    )
    return folds.join(sizes, FOLD).select(
        *folds.columns, "fold_test_rows", "fold_train_rows"
    )


@dataclass(frozen=True)
class BasinFolds:
    """Cross-validation folds grouped by basin, with `fold` numbered from 0 to `count` - 1."""

    rows: DataFrame
    count: int

    def train(self, fold: int) -> DataFrame:
        """Return the rows of all other folds, regardless of date."""
        return self.rows.filter(col(FOLD) != fold)

    def test(self, fold: int) -> DataFrame:
        """Return the rows of the held-out fold."""
        return self.rows.filter(col(FOLD) == fold)


def split_by_basin(
    rows: DataFrame, fold_count: int | None = DEFAULT_FOLDS
) -> BasinFolds:
    """Materialize the rows with their fold assignments, to evaluate a model on unseen basins."""
    folds = materialize(assign_folds(rows, fold_count).select(BASIN, FOLD))
    last_fold = folds.agg(F.max(FOLD)).first()[0]
    if not last_fold:
        raise ValueError(
            "Holding basins out takes at least two basins with feature rows"
        )
    return BasinFolds(materialize(rows.join(folds, BASIN)), last_fold + 1)
