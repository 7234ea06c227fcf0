"""Naive baseline forecasts for benchmarking models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    inline,
    lead,
    lit,
    month,
    struct,
    when,
)

from gaugecast.columns import BASIN, DATE, FLOW, PRED, TARGET
from gaugecast.functions.series import date_ordered_window
from gaugecast.functions.skill import METRICS, SkillMetrics
from gaugecast.operators.splits import TimeSplit

DEFAULT_HORIZONS = (1, 2, 3, 7, 14, 30)


def persistence_forecast(df: DataFrame) -> DataFrame:
    """Add a persistence forecast: `pred` is the discharge on the issue date."""
    return df.withColumn(PRED, col(FLOW))


def climatology_forecast(split: TimeSplit) -> DataFrame:
    """Predict the mean training target for each test row's basin and calendar month.

    Months without training rows fall back to the basin's overall training mean. Basins without
    training rows get a null `pred`.
    """
    is_train = split.cut.includes_row()
    mean_target = avg(when(is_train, col(TARGET)))
    return (
        split.rows.withColumn("_overall", mean_target.over(Window.partitionBy(BASIN)))
        .withColumn(
            "_monthly", mean_target.over(Window.partitionBy(BASIN, month(DATE)))
        )
        .filter(~is_train)
        .withColumn(PRED, coalesce("_monthly", "_overall"))
        .drop("_monthly", "_overall")
    )


def score_persistence(
    panel: DataFrame, horizons: Sequence[int] = DEFAULT_HORIZONS
) -> DataFrame:
    """Score the persistence forecast per basin and horizon (in rows) over the full history."""
    targets = [
        struct(
            lit(horizon).alias("horizon"),
            lead(FLOW, horizon).over(date_ordered_window()).alias(TARGET),
        )
        for horizon in sorted(set(horizons))
    ]
    skill = SkillMetrics(TARGET, FLOW)
    return (
        panel.select(BASIN, FLOW, array(*targets).alias("outcomes"))
        .select(BASIN, FLOW, inline("outcomes"))
        .groupBy(BASIN, "horizon")
        .agg(skill.n_finite.alias("n"), *skill.named(*METRICS))
    )
