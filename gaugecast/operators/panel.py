"""Build the daily panel of discharge, precipitation and temperature per basin and day."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    first,
    lit,
    raise_error,
    when,
)

from gaugecast.columns import (
    BASIN,
    DATE,
    DAY_KEY,
    FLOW,
    MEASURES,
    PANEL_COLUMNS,
    PRECIP,
    TEMP,
    require_columns,
)
from gaugecast.functions.dates import parse_measured_day
from gaugecast.functions.numeric import finite_or_null
from gaugecast.functions.series import (
    unbounded_frame,
    date_ordered_window,
    cumulative_frame,
)
from gaugecast.operators.gaps import fill_discharge, interpolate
from gaugecast.operators.joins import flag_key_presence
from gaugecast.scope import Sites, distinct_sites, filter_sites
from gaugecast.session import estimate_partition_count
from gaugecast.sources.discharge import SEQ
from gaugecast.sources.weather import PAYLOAD_ID


def conform_panel(panel: DataFrame) -> DataFrame:
    """Cast to the panel schema and replace non-finite measures with null, keeping extra columns.

    Rows with a null basin or date are dropped because they belong to no series. An unparseable
    date string fails the job.
    """
    require_columns(panel, PANEL_COLUMNS, "The panel")
    date_col = col(DATE)
    if dict(panel.dtypes)[DATE] == "string":
        parse_error = raise_error(
            concat(lit("The panel holds the unreadable date "), date_col)
        )
        date_col = when(
            date_col.isNotNull(), coalesce(parse_measured_day(date_col), parse_error)
        )
    measures = {name: finite_or_null(col(name).cast("double")) for name in MEASURES}
    typed_cols = {
        BASIN: col(BASIN).cast("string"),
        DATE: date_col.cast("date"),
        **measures,
    }
    return panel.filter(col(BASIN).isNotNull() & col(DATE).isNotNull()).withColumns(
        typed_cols
    )


def clean_panel(records: DataFrame) -> DataFrame:
    """Conform a user-supplied panel and deduplicate it by basin and date."""
    return conform_panel(records).dropDuplicates(list(DAY_KEY))


def repair_weather(panel: DataFrame, keys: Sequence[str] = (BASIN,)) -> DataFrame:
    """Fill missing precipitation with zero and interpolate missing temperature by row position.

    Days without discharge are dropped first, so they affect neither the interpolation endpoints
    nor the row positions. The `precip_filled` and `temp_filled` flags mark imputed values.
    """
    precip_imputed = panel.filter(col(FLOW).isNotNull()).withColumns(
        {PRECIP: coalesce(PRECIP, lit(0.0)), "precip_filled": col(PRECIP).isNull()}
    )
    return interpolate(precip_imputed, TEMP, "temp_filled", keys=keys)


def build_panel(source_days: DataFrame, keys: Sequence[str] = (BASIN,)) -> DataFrame:
    """Build the gap-filled panel from the output of `merge_sources`, flagging imputed values.

    The order matters. Discharge is filled first, from all measured days and only within the
    gauge's period of record. Days without weather are then dropped, and weather gaps are filled
    from the remaining rows. All steps share one shuffle and one sort. No date spine is needed,
    since a day missing from both sources cannot appear in the panel.
    """
    series_window = unbounded_frame(date_ordered_window(keys))
    reading_date = when(col(SEQ).isNotNull(), col(DATE))
    days_in_range = source_days.withColumns(
        {
            "_start": F.min(reading_date).over(series_window),
            "_end": F.max(reading_date).over(series_window),
        }
    ).filter(col(DATE).between(col("_start"), col("_end")))
    days_with_weather = fill_discharge(days_in_range, keys).filter(
        col(PAYLOAD_ID).isNotNull()
    )
    return repair_weather(days_with_weather, keys).select(
        *keys,
        DATE,
        *MEASURES,
        col("filled").alias("flow_filled"),
        "precip_filled",
        "temp_filled",
    )


def build_sorted_panel(
    source_days: DataFrame,
    keys: Sequence[str] = (BASIN,),
    catalog: DataFrame | None = None,
) -> DataFrame:
    """Build the panel without imputation flags, globally sorted by key and date.

    The windows run on range partitions, so sorting needs no extra shuffle. Neither does filtering
    to the series in `catalog`, whose keys are unioned in as marker rows with a null date. Once the
    panel is written, lookups on the leading key can skip other files using their statistics.
    """
    num_partitions = estimate_partition_count(source_days)
    partition_args = (num_partitions, *keys) if num_partitions else keys
    if catalog is None:
        partitioned = source_days.repartitionByRange(*partition_args)
    else:
        combined = source_days.unionByName(
            catalog.select(*keys), allowMissingColumns=True
        )
        in_catalog = (
            first(DATE).over(cumulative_frame(date_ordered_window(keys))).isNull()
        )
        partitioned = (
            combined.repartitionByRange(*partition_args)
            .withColumn("_listed", in_catalog)
            .filter("_listed")
        )
    return (
        build_panel(partitioned, keys)
        .select(*keys, DATE, *MEASURES)
        .sortWithinPartitions(*keys, DATE)
    )


def site_problems(
    readings: DataFrame, basins: DataFrame, sites: Sites = None
) -> DataFrame:
    """Return the sites that cannot be loaded, with `in_catalog` and `has_discharge` flags.

    If `sites` is None, every site in the catalog or the readings is checked.
    """
    tables = {
        "in_catalog": filter_sites(basins, sites),
        "has_discharge": filter_sites(readings, sites),
    }
    if sites is not None:
        requested_site = explode(lit(distinct_sites(sites))).alias(BASIN)
        tables["requested"] = basins.sparkSession.range(1).select(requested_site)
    return (
        flag_key_presence([BASIN], **tables)
        .filter("NOT (in_catalog AND has_discharge)")
        .drop("requested")
    )


def validate_sites(
    readings: DataFrame, basins: DataFrame, sites: Sequence[str]
) -> None:
    """Raise ValueError if a requested site is unknown or has no readings, rather than skip it."""
    invalid_sites = sorted(site_problems(readings, basins, sites).collect())
    if invalid_sites:
        unknown = [site for site, in_catalog, _ in invalid_sites if not in_catalog]
        missing_discharge = [
            site for site, _, has_discharge in invalid_sites if not has_discharge
        ]
        raise ValueError(
            f"Sites not in the catalog: {unknown}; sites without discharge: {missing_discharge}"
        )
