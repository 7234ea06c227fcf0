"""A linear rainfall-runoff baseline with leave-one-basin-out cross-validation.

Least squares needs only sums of products, which are additive, so one aggregation of the rows serves
every fold regardless of the number of basins. Values are centered on the means of one training
basin to avoid losing precision on large flows with low variance.
"""

from collections import defaultdict
from collections.abc import Sequence
from itertools import combinations, combinations_with_replacement

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    covar_pop,
    desc,
    lit,
    pmod,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from gaugecast.columns import BASIN, FLOW, PRECIP, PRED, TARGET, WETNESS
from gaugecast.functions.series import preceding_frame
from gaugecast.functions.skill import SkillMetrics, has_multiple_values
from gaugecast.sinks.scratch import materialize

WEIGHT_COLUMNS = {
    FLOW: "flow_weight",
    PRECIP: "precip_weight",
    WETNESS: "wetness_weight",
}
COEFFICIENTS = ("intercept", *WEIGHT_COLUMNS.values())

_CONSTANT_TERM = "one"
_VARIABLES = (*WEIGHT_COLUMNS, TARGET)
_TERM_PAIRS = tuple(combinations_with_replacement((_CONSTANT_TERM, *_VARIABLES), 2))

# Basins are hashed into this many buckets to bound the size of the broadcast table.
_BUCKETS = 4096

# A relative variance or correlation determinant this small is rounding error and treated as zero.
_SINGULARITY_TOLERANCE = 1e-11


def score_linear_holdouts(features: DataFrame) -> DataFrame:
    """Return one row per basin with coefficients fitted on all other basins and holdout metrics.

    Coefficients and metrics are null where the other basins give no unique solution.
    """
    input_df = materialize(features.select(BASIN, *WEIGHT_COLUMNS, TARGET))
    coefficients_df = materialize(
        _solve_normal_equations(_leave_one_out_sums(input_df))
    )
    prediction = sum(
        (col(x) * col(w) for x, w in WEIGHT_COLUMNS.items()), col("intercept")
    )
    metrics = ("nse", "rmse", "mae")
    scores_df = (
        input_df.join(coefficients_df, BASIN)
        .withColumn(PRED, prediction)
        .groupBy(BASIN)
        .agg(*SkillMetrics(TARGET, PRED).named("n", *metrics))
    )
    return scores_df.join(coefficients_df, BASIN).select(
        BASIN, "n", "train_rows", *COEFFICIENTS, *metrics
    )


def _pair_name(kind: str, left: str, right: str) -> str:
    return "_".join([kind, *sorted((left, right))])


def _leave_one_out_sums(rows: DataFrame) -> DataFrame:
    """For each basin, compute the sums of products over all other basins' rows.

    The preceding and following basins are summed separately. Subtracting from a grand total would
    leak a high-flow basin's rounding error into the fit that holds it out.
    """
    moments_df = materialize(_compute_moments(rows))
    longest_basins = moments_df.orderBy(desc("rows"), BASIN).take(2) or [
        defaultdict(lambda: None)
    ]
    is_longest = col(BASIN) == longest_basins[0][BASIN]
    sum_names = [_pair_name("sum", *pair) for pair in _TERM_PAIRS]

    basin_sums_df = moments_df.select(
        BASIN, *_shifted_product_sums(longest_basins[0])
    ).toDF(BASIN, *sum_names)
    basin_sums_df = basin_sums_df.withColumn(
        "bucket", pmod(xxhash64(BASIN), lit(_BUCKETS))
    )
    other_buckets_df = (
        basin_sums_df.groupBy("bucket")
        .agg(*(F.sum(name).alias(name) for name in sum_names))
        .select(
            "bucket",
            *(
                _sum_excluding_self(n, [], "bucket").alias(f"far_{n}")
                for n in sum_names
            ),
        )
    )
    train_sums = [
        (_sum_excluding_self(n, ["bucket"], BASIN) + col(f"far_{n}")).alias(n)
        for n in sum_names
    ]
    joined_df = basin_sums_df.join(broadcast(other_buckets_df), "bucket")
    other_folds_df = joined_df.select(
        BASIN, *train_sums, *_origin_columns(longest_basins[0])
    ).filter(~is_longest)

    # A fold must not be centered on its holdout, so the longest basin's fold uses the second longest.
    totals = (
        coalesce(F.sum(basin_sum), lit(0.0))
        for basin_sum in _shifted_product_sums(longest_basins[-1])
    )
    longest_fold_df = moments_df.filter(~is_longest).agg(
        lit(longest_basins[0][BASIN]).alias(BASIN),
        *totals,
        *_origin_columns(longest_basins[-1]),
    )
    return other_folds_df.union(longest_fold_df.dropna(subset=BASIN))


def _compute_moments(rows: DataFrame) -> DataFrame:
    """Compute each basin's row count, means and covariances, exactly for constant columns."""
    means = (
        when(has_multiple_values(x), avg(x)).otherwise(F.min(x)).alias(f"mean_{x}")
        for x in _VARIABLES
    )
    covariances = (
        when(has_multiple_values(x) & has_multiple_values(y), covar_pop(x, y))
        .otherwise(0.0)
        .alias(_pair_name("cov", x, y))
        for x, y in combinations_with_replacement(_VARIABLES, 2)
    )
    return rows.groupBy(BASIN).agg(count("*").alias("rows"), *means, *covariances)


def _shifted_product_sums(origin: Row) -> list[Column]:
    """Return a basin's sum of products for each of `_TERM_PAIRS`, centered on `origin`'s means."""

    def offset(name: str) -> Column:
        return (
            lit(1.0)
            if name == _CONSTANT_TERM
            else col(f"mean_{name}") - origin[f"mean_{name}"]
        )

    def covariance(left: str, right: str) -> Column:
        return (
            lit(0.0)
            if _CONSTANT_TERM in (left, right)
            else col(_pair_name("cov", left, right))
        )

    return [
        col("rows") * (covariance(x, y) + offset(x) * offset(y)) for x, y in _TERM_PAIRS
    ]


def _origin_columns(basin: Row) -> list[Column]:
    return [
        lit(basin[f"mean_{x}"]).cast("double").alias(f"origin_{x}") for x in _VARIABLES
    ]


def _sum_excluding_self(column: str, group_by: Sequence[str], order_by: str) -> Column:
    window = Window.partitionBy(*group_by)
    preceding_sum, following_sum = (
        coalesce(
            F.sum(column).over(preceding_frame(window.orderBy(direction(order_by)))),
            lit(0.0),
        )
        for direction in (asc, desc)
    )
    return preceding_sum + following_sum


def _solve_normal_equations(sums: DataFrame) -> DataFrame:
    """Solve each row's normal equations by Cramer's rule, on standardized inputs."""
    row_count = col(_pair_name("sum", _CONSTANT_TERM, _CONSTANT_TERM))

    def shifted_mean(left: str, right: str = _CONSTANT_TERM) -> Column:
        return try_divide(_pair_name("sum", left, right), row_count)

    def unshifted_mean(name: str) -> Column:
        return col(f"origin_{name}") + shifted_mean(name)

    def covariance(left: str, right: str) -> Column:
        return shifted_mean(left, right) - shifted_mean(left) * shifted_mean(right)

    def stddev(name: str) -> Column:
        return col(f"spread_{name}")

    def scaled_covariance(left: str, right: str) -> Column:
        return lit(1.0) if left == right else col(_pair_name("scaled", left, right))

    def determinant(replaced_col: str | None = None) -> Column:
        columns = [TARGET if name == replaced_col else name for name in WEIGHT_COLUMNS]
        (a, b, c), (d, e, f), (g, h, i) = (
            [scaled_covariance(x, y) for y in columns] for x in WEIGHT_COLUMNS
        )
        return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)

    stddev_cols = {
        f"spread_{x}": when(
            covariance(x, x) > _SINGULARITY_TOLERANCE * shifted_mean(x, x),
            sqrt(covariance(x, x)),
        )
        for x in WEIGHT_COLUMNS
    }
    equation_cols = {
        _pair_name("scaled", x, TARGET): covariance(x, TARGET) / stddev(x)
        for x in WEIGHT_COLUMNS
    }
    for x, y in combinations(WEIGHT_COLUMNS, 2):
        equation_cols[_pair_name("scaled", x, y)] = (
            covariance(x, y) / stddev(x) / stddev(y)
        )
    weights = {
        w: determinant(x) / col("determinant") / stddev(x)
        for x, w in WEIGHT_COLUMNS.items()
    }
    intercept = unshifted_mean(TARGET) - sum(
        col(w) * unshifted_mean(x) for x, w in WEIGHT_COLUMNS.items()
    )
    return (
        sums.withColumns(stddev_cols)
        .withColumns(equation_cols)
        .withColumn(
            "determinant", when(determinant() > _SINGULARITY_TOLERANCE, determinant())
        )
        .withColumns(weights)
        .withColumn("intercept", intercept)
        .select(BASIN, row_count.cast("long").alias("train_rows"), *COEFFICIENTS)
    )
