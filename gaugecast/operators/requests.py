"""Validate run requests, build their weather queries and select their dates from the feeds.

Matching periods to dates is a range join. Binning dates into 32-day blocks turns it into an
equi-join with a small fan-out, and reduces skew by spreading a hot basin across its blocks.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_max,
    array_min,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    unix_date,
    when,
)

from gaugecast.columns import BASIN, DATE
from gaugecast.functions.dates import parse_iso_date
from gaugecast.functions.numeric import is_finite
from gaugecast.scope import DEFAULT_TEST_FRACTION, TRAINING_PERIOD
from gaugecast.sinks.scratch import materialize
from gaugecast.sources.weather import query_string

REQUEST_ID = "request_id"

_BLOCK_DAYS = 32


def parse_requests(requests: DataFrame) -> DataFrame:
    """Apply defaults and validate options. `start` and `end` are null for an invalid period."""

    def parse_date(column: str, default: date) -> Column:
        return parse_iso_date(coalesce(column, lit(default.isoformat())))

    start = parse_date("start_date", TRAINING_PERIOD.start)
    end = parse_date("end_date", TRAINING_PERIOD.end)
    period_ok = coalesce(start <= end, lit(False))
    test_fraction = coalesce("test_fraction", lit(DEFAULT_TEST_FRACTION))
    return requests.select(
        REQUEST_ID,
        array_distinct(array_compact("sites")).alias("sites"),
        when(period_ok, start).alias("start"),
        when(period_ok, end).alias("end"),
        period_ok.alias("period_ok"),
        ((test_fraction > 0) & (test_fraction < 1)).alias("fraction_ok"),
    )


def explode_request_sites(requests: DataFrame) -> DataFrame:
    """Explode parsed requests into one row per request and site, with the request's period."""
    return requests.select(REQUEST_ID, explode("sites").alias(BASIN), "start", "end")


def check_sites(
    requests: DataFrame, basins: DataFrame, readings: DataFrame
) -> DataFrame:
    """Return each requested site with `in_catalog` and the block range of its in-period readings.

    `first_block` and `last_block` are null if the site has no readings in the requested period.
    """

    def has_readings_in_period(entry: Column) -> Column:
        def mask_before(epoch_day: Column) -> Column:
            offset = epoch_day - entry["block"] * _BLOCK_DAYS
            return _bit_mask(least(greatest(offset, lit(0)), lit(_BLOCK_DAYS))) - 1

        period_mask = mask_before(unix_date("end") + 1) - mask_before(
            unix_date("start")
        )
        return entry["days"].bitwiseAND(period_mask) != 0

    sites = explode_request_sites(requests)
    # Spark can split a skewed join only if neither side shares its stage with an aggregation.
    coverage = materialize(_build_basin_coverage(basins, readings))
    return (
        sites.join(coverage, BASIN, "left")
        .withColumn("blocks", F.filter("reported", has_readings_in_period)["block"])
        .select(
            *sites.columns,
            col("in_catalog").isNotNull().alias("in_catalog"),
            array_min("blocks").alias("first_block"),
            array_max("blocks").alias("last_block"),
        )
    )


def validate_requests(requests: DataFrame, checked_sites: DataFrame) -> DataFrame:
    """Return one row per parsed request with its validation results and an `accepted` flag."""
    aggregates = {
        "site_count": count("*"),
        "unknown_sites": count_if(~col("in_catalog")),
        "sites_without_discharge": count_if(col("first_block").isNull()),
    }
    counts = checked_sites.groupBy(REQUEST_ID).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    period_ok = col("period_ok")
    no_discharge_count = col("sites_without_discharge")
    sites_ok = (
        (col("site_count") > 0)
        & (col("unknown_sites") == 0)
        & (no_discharge_count == 0)
    )
    return (
        requests.join(counts, REQUEST_ID, "left")
        .fillna(0, list(aggregates))
        .select(
            REQUEST_ID,
            "period_ok",
            "fraction_ok",
            "site_count",
            "unknown_sites",
            when(period_ok, no_discharge_count).alias("sites_without_discharge"),
            (period_ok & col("fraction_ok") & sites_ok).alias("accepted"),
        )
    )


def rejected_requests(validation_results: DataFrame) -> DataFrame:
    """Return the requests rejected by `validate_requests`, each with all its `reasons`."""
    rejection_rules = {
        "bad_period": ~col("period_ok"),
        "bad_test_fraction": ~col("fraction_ok"),
        "no_sites": col("site_count") == 0,
        "unknown_sites": col("unknown_sites") > 0,
        "sites_without_discharge": col("sites_without_discharge") > 0,
    }
    reasons = array_compact(
        array(
            *(when(condition, reason) for reason, condition in rejection_rules.items())
        )
    )
    return validation_results.filter(~col("accepted")).select(
        REQUEST_ID, reasons.alias("reasons")
    )


def join_request_days(checked_sites: DataFrame, source_days: DataFrame) -> DataFrame:
    """Join each daily source row to every request that covers its basin and date."""
    request_blocks = checked_sites.select(
        REQUEST_ID,
        BASIN,
        "start",
        "end",
        explode(sequence("first_block", "last_block")).alias("block"),
    )
    return (
        source_days.withColumn("block", _block_index(DATE))
        .join(request_blocks, [BASIN, "block"])
        .filter(col(DATE).between(col("start"), col("end")))
        .select(REQUEST_ID, *source_days.columns)
    )


def add_site_locations(sites: DataFrame, basins: DataFrame) -> DataFrame:
    """Add each site's name, coordinates and `problem` code (null if its weather can be fetched)."""
    catalog = basins.select(BASIN, "name", "lat", "lon", lit(True).alias("listed"))
    has_coordinates = coalesce(is_finite("lat") & is_finite("lon"), lit(False))
    error_code = when(col("listed").isNull(), "unknown").when(
        ~has_coordinates, "no_coordinates"
    )
    site_locations = sites.join(catalog, BASIN, "left")
    return site_locations.select(
        *sites.columns, "name", "lat", "lon", error_code.alias("problem")
    )


def build_weather_queries(site_locations: DataFrame) -> DataFrame:
    """Filter to fetchable sites and replace `start` and `end` with a weather `query_string`."""
    query = query_string(*map(col, ("lat", "lon", "start", "end")))
    fetchable_sites = site_locations.filter(
        col("problem").isNull() & col("start").isNotNull()
    )
    return fetchable_sites.withColumn("query_string", query).drop(
        "start", "end", "problem"
    )


def _build_basin_coverage(basins: DataFrame, readings: DataFrame) -> DataFrame:
    """Return one row per basin in the catalog or feed, with reading date bitmaps in `reported`."""
    day_bit = _bit_mask(pmod(unix_date(DATE), lit(_BLOCK_DAYS)))
    return (
        readings.filter(col(DATE).isNotNull())
        .groupBy(BASIN, _block_index(DATE).alias("block"))
        .agg(bit_or(day_bit).alias("days"))
        .groupBy(BASIN)
        .agg(collect_list(struct("block", "days")).alias("reported"))
        .join(basins.select(BASIN, lit(True).alias("in_catalog")), BASIN, "full")
    )


def _block_index(date_col: str) -> Column:
    return floor(unix_date(date_col) / _BLOCK_DAYS).cast("int")


def _bit_mask(position: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("long"), position)
