"""Forecast skill metrics as aggregate expressions.

Each metric is computed from built-in aggregates with small, mergeable state, so groups of any size
benefit from map-side aggregation and the metrics work in both rollups and streaming queries.
"""

from functools import cached_property

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    covar_pop,
    hypot,
    lit,
    nanvl,
    sqrt,
    stddev_pop,
    try_divide,
    var_pop,
    when,
)

from gaugecast.columns import as_column
from gaugecast.functions.numeric import is_finite, squared

METRICS = ("nse", "kge", "rmse", "mae", "r2")

# Values that sum to zero leave a floating-point error that depends on summation order. Treat a
# mean within this tolerance, relative to the mean absolute value, as zero.
_ZERO_MEAN_TOLERANCE = 1e-13


def has_multiple_values(value: Column | str) -> Column:
    """Check for multiple distinct values in a group, without the rounding error of a variance."""
    return F.max(value) > F.min(value)


def population_std(value: Column | str) -> Column:
    """Return the population standard deviation: exactly 0 if constant, null if empty."""
    return when(~has_multiple_values(value), 0.0).otherwise(stddev_pop(value))


def _nan_to_null(metric: Column) -> Column:
    """Replace NaN, which occurs when sums overflow a double, with null."""
    return nanvl(metric, lit(None).cast("double"))


class SkillMetrics:
    """Aggregate expressions that compare simulated and observed values.

    Only rows where both values are finite are used. A metric that is undefined for a group is
    null, so a degenerate series never fails the job::

        pairs.groupBy("basin_id").agg(*SkillMetrics("observed", "simulated").named("n", "nse", "kge"))
    """

    def __init__(self, observed: Column | str, simulated: Column | str) -> None:
        observed, simulated = (
            as_column(column).cast("double") for column in (observed, simulated)
        )
        is_valid = is_finite(observed) & is_finite(simulated)
        self._observed = when(is_valid, observed)
        self._simulated = when(is_valid, simulated)
        self._error = self._simulated - self._observed

    def named(self, *names: str) -> list[Column]:
        """Return the requested aggregates, each aliased to its name."""
        return [getattr(self, name).alias(name) for name in names]

    @cached_property
    def n(self) -> Column:
        """Total row count, including invalid rows."""
        return count("*")

    @cached_property
    def n_finite(self) -> Column:
        """Number of rows where both values are finite."""
        return count(self._observed)

    @cached_property
    def mean_error(self) -> Column:
        """Mean of simulated minus observed."""
        return _nan_to_null(avg(self._error))

    @cached_property
    def mae(self) -> Column:
        """Mean absolute error."""
        return avg(F.abs(self._error))

    @cached_property
    def mse(self) -> Column:
        """Mean squared error."""
        return avg(squared(self._error))

    @cached_property
    def rmse(self) -> Column:
        """Root mean squared error."""
        return sqrt(self.mse)

    @cached_property
    def nse(self) -> Column:
        """Nash-Sutcliffe efficiency: 1 is perfect and 0 is no better than the observed mean."""
        normalized_mse = try_divide(self.mse, var_pop(self._observed))
        return when(
            has_multiple_values(self._observed), _nan_to_null(1 - normalized_mse)
        )

    @cached_property
    def r2(self) -> Column:
        """Same as NSE, but constant observations score 1 for an exact match and 0 otherwise."""
        exact_match_score = when(self.n_finite > 1, (self.mae == 0).cast("double"))
        return when(has_multiple_values(self._observed), self.nse).otherwise(
            exact_match_score
        )

    @cached_property
    def correlation(self) -> Column:
        """Pearson correlation; null for a constant series, where `corr` raises in ANSI mode."""
        observed = self._observed
        simulated = self._simulated
        std_product = stddev_pop(observed) * stddev_pop(simulated)
        pearson_r = try_divide(covar_pop(observed, simulated), std_product)
        return when(
            has_multiple_values(observed) & has_multiple_values(simulated),
            _nan_to_null(pearson_r),
        )

    @cached_property
    def variability_ratio(self) -> Column:
        """Ratio of simulated to observed standard deviation."""
        std_devs = population_std(self._simulated), population_std(self._observed)
        return _nan_to_null(try_divide(*std_devs))

    @cached_property
    def bias_ratio(self) -> Column:
        """Ratio of simulated to observed mean."""
        mean = avg(self._observed)
        is_nonzero = F.abs(mean) > _ZERO_MEAN_TOLERANCE * avg(F.abs(self._observed))
        return when(is_nonzero, _nan_to_null(try_divide(avg(self._simulated), mean)))

    @cached_property
    def kge(self) -> Column:
        """Kling-Gupta efficiency (Gupta et al. 2009): 1 minus the distance from the ideal point."""
        shape_error = hypot(self.correlation - 1, self.variability_ratio - 1)
        return 1 - hypot(shape_error, self.bias_ratio - 1)
