"""Lookups against the site catalog and static catchment attributes.

Both tables grow with the number of basins, so these joins use no broadcast hints: Spark broadcasts
a table only while it is under the session's size threshold.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, lower, trim, when

from gaugecast.columns import BASIN
from gaugecast.functions.numeric import finite_or_null

AREA = "drainage_area_sqmi"
SLOPE = "slope_pct"
SOIL = "soil"
UNKNOWN = "unknown"


def filter_catalogued(df: DataFrame, basins: DataFrame) -> DataFrame:
    """Keep the rows whose basin is in the catalog."""
    return df.join(basins.select(BASIN), BASIN, "left_semi")


def with_catalog_flag(df: DataFrame, basins: DataFrame) -> DataFrame:
    """Add `in_catalog`, which is true when the basin id has an exact match in the catalog."""
    catalog_df = basins.select(BASIN, lit(True).alias("in_catalog"))
    in_catalog = col("in_catalog").isNotNull().alias("in_catalog")
    return df.join(catalog_df, BASIN, "left").select(*df.columns, in_catalog)


def with_basin_names(df: DataFrame, basins: DataFrame) -> DataFrame:
    """Add the basin's `name` right after its id, null for basins missing from the catalog."""
    columns = df.columns
    columns.insert(columns.index(BASIN) + 1, "name")
    return df.join(basins.select(BASIN, "name"), BASIN, "left").select(*columns)


def with_catchment(df: DataFrame, catchments: DataFrame) -> DataFrame:
    """Add drainage area, slope and soil. Missing or invalid values become null or `unknown`."""
    attributes = catchments.select(
        BASIN,
        when(col(AREA) > 0, finite_or_null(AREA)).alias(AREA),
        finite_or_null(SLOPE).alias(SLOPE),
        lower(trim("soil_class")).alias(SOIL),
    )
    soil = when(col(SOIL) != "", col(SOIL)).otherwise(UNKNOWN)
    return df.join(attributes, BASIN, "left").withColumn(SOIL, soil)
