"""Exact ranks and quantiles for groups of any size.

`row_number` and `percentile` process a whole group in one task. These operators range-partition
the rows into sorted slices of similar size instead, so a group with a third of the rows gets a
third of the tasks. Only the per-slice row counts are combined in a single task. Grouping columns
must not be null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    floor,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    when,
)

from gaugecast.functions.series import unbounded_frame, preceding_frame
from gaugecast.sinks.scratch import materialize

# Partitions are subdivided into short slices of at most 2^16 rows.
_SHORT_SLICE_BITS = 16


def with_row_number(
    df: DataFrame,
    order_by: Sequence[str],
    output_col: str,
    group_by: Sequence[str] = (),
    size: str | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group, in ascending order of `order_by`.

    If `size` is given, also add a column of that name with the group's row count.
    """
    sorted_df = _sort_into_partitions(df, [*group_by, *order_by])
    keys = [*group_by, "_slice"]
    group_window = Window.partitionBy(*group_by).orderBy("_slice")
    slice_cols = [
        (_sum_preceding("_size", group_window) + 1 - col("_first_id")).alias("_shift")
    ]
    if size:
        slice_cols.append(
            F.sum("_size").over(unbounded_frame(group_window)).alias(size)
        )
    offsets = (
        sorted_df.groupBy(*keys)
        .agg(count("*").alias("_size"), F.min("_id").alias("_first_id"))
        .select(*keys, *slice_cols)
    )
    if not group_by:
        # Small enough to broadcast: one row per shuffle partition.
        offsets = broadcast(offsets)
    numbered = sorted_df.join(offsets, keys).withColumn(
        output_col, col("_id") + col("_shift")
    )
    return numbered.drop("_slice", "_id", "_shift")


def with_cumulative_weight(
    counts: DataFrame, value_col: str, weight_col: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Add cumulative weights to a frequency table with one row per group and `value_col`.

    `rows_below` sums `weight_col` over the group's smaller values; `group_rows` is the group total.
    """
    # The slices are shuffled again, and many small ones balance better than a few large ones.
    slice_id = shiftright("_id", _SHORT_SLICE_BITS)
    sorted_df = _sort_into_partitions(counts, [*group_by, value_col]).withColumn(
        "_slice", slice_id
    )
    keys = [*group_by, "_slice"]
    group_window = Window.partitionBy(*group_by).orderBy("_slice")
    offsets = (
        sorted_df.groupBy(*keys)
        .agg(F.sum(weight_col).alias("_size"))
        .select(
            *keys,
            _sum_preceding("_size", group_window).alias("_offset"),
            F.sum("_size").over(unbounded_frame(group_window)).alias("group_rows"),
        )
    )
    preceding_weight = _sum_preceding(
        weight_col, Window.partitionBy(*keys).orderBy(value_col)
    )
    return (
        sorted_df.withColumn("rows_below", preceding_weight)
        .join(offsets, keys)
        .withColumn("rows_below", col("rows_below") + col("_offset"))
        .drop("_slice", "_id", "_offset")
    )


def exact_quantile(
    df: DataFrame,
    value_col: str,
    probability: float,
    output_col: str,
    group_by: Sequence[str] = (),
    interpolated: bool = True,
) -> DataFrame:
    """Compute an exact quantile of `value_col` per group, ignoring nulls.

    Between two values, interpolate linearly if `interpolated` is true, or else use the lower one.
    """
    if not 0 <= probability <= 1:
        raise ValueError(f"The probability must lie between 0 and 1, not {probability}")
    non_null_df = df.filter(col(value_col).isNotNull())
    counts = non_null_df.groupBy(*group_by, value_col).agg(count("*").alias("_ties"))
    position = probability * (col("group_rows") - 1)

    def value_at_rank(rank: Column) -> Column:
        return F.max(when(col("rows_below") <= rank, col(value_col)))

    lower = value_at_rank(floor(position))
    upper = value_at_rank(ceil(position))
    quantile = lower + (upper - lower) * F.max(position - floor(position))
    ranked = with_cumulative_weight(counts, value_col, "_ties", group_by)
    return ranked.groupBy(*group_by).agg(
        (quantile if interpolated else lower).alias(output_col)
    )


def _sort_into_partitions(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition and sort, adding the partition ID `_slice` and an `_id` consecutive within it.

    Range boundaries are sampled and may differ between evaluations, so the result is materialized
    to give every consumer the same slices.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    id_cols = {"_slice": spark_partition_id(), "_id": monotonically_increasing_id()}
    return materialize(sorted_df.withColumns(id_cols))


def _sum_preceding(column: str, window: WindowSpec) -> Column:
    return coalesce(F.sum(column).over(preceding_frame(window)), lit(0))
