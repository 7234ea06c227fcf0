"""Prevent expensive parsing expressions from being evaluated more than once per row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, inline, struct, transform


def evaluate_once(**columns: Column) -> Column:
    """Project the named columns through a generator so downstream filters reuse their values.

    Catalyst's predicate pushdown inlines a projected expression into the filter once per
    reference. Filters on a generator's output are not pushed down.
    """
    return inline(
        array(struct(*(value.alias(name) for name, value in columns.items())))
    )


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once regardless of how often it is referenced."""
    return transform(array(value), lambda x: func(x))[0]
