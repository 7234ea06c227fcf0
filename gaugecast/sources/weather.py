"""Parse weather API responses: nested JSON with one date-keyed object per parameter."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_repeat,
    array_size,
    coalesce,
    col,
    concat,
    exists,
    format_string,
    from_json,
    get,
    inline,
    inline_outer,
    lit,
    map_entries,
    map_from_entries,
    map_keys,
    map_values,
    map_zip_with,
    regexp_replace,
    size,
    sort_array,
    struct,
    substr,
    transform,
    url_encode,
    when,
    xxhash64,
)

from gaugecast.columns import BASIN, DATE, PRECIP, TEMP, require_columns
from gaugecast.functions.dates import format_compact_date, parse_compact_date
from gaugecast.functions.evaluation import bind, evaluate_once
from gaugecast.functions.numeric import is_finite, plain_decimal
from gaugecast.session import cached

# The API's parameter names for precipitation (mm) and air temperature (°C), its missing-value
# sentinel, and the query template for one location and date range.
PRECIP_PARAMETER = "PRECTOTCORR"
TEMP_PARAMETER = "T2M"
MISSING_VALUE = -999.0
QUERY_TEMPLATE = (
    "parameters=%s&community=AG&longitude=%s&latitude=%s&start=%s&end=%s&format=JSON"
)

MM_PER_INCH = 25.4
PAYLOAD_ID = "payload_id"
OK = "ok"

PAYLOAD_SCHEMA = (
    "struct<properties: struct<parameter: struct<"
    f"{PRECIP_PARAMETER}: map<string, double>, {TEMP_PARAMETER}: map<string, double>>>>"
)

_STRICT_JSON = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "mismatch"}
_JSON_STRING = r'"((?:[^"\\]++|\\.)*+)"'
_STRING_MARKER = "~"


def query_string(lat: Column, lon: Column, start: Column, end: Column) -> Column:
    """Build the query string to fetch daily weather for one location and date range."""
    return format_string(
        QUERY_TEMPLATE,
        url_encode(lit(f"{PRECIP_PARAMETER},{TEMP_PARAMETER}")),
        plain_decimal(lon),
        plain_decimal(lat),
        format_compact_date(start),
        format_compact_date(end),
    )


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Parse each payload into one row with a validation `status` and, if `ok`, its `days`.

    `status` is the first match among `unreadable` (not a single complete JSON object),
    `missing_parameter`, `bad_date`, `bad_value` and `ok`. `days` is an array with a `date`,
    `precip_mm` and `temp_c` for each date in either parameter. `payload` retains the raw text
    for rejected payloads only.
    """
    require_columns(payloads, (PAYLOAD_ID, BASIN, "payload"), "The weather feed")
    series, days = col("series"), col("aligned")
    aligned = map_zip_with(
        series[PRECIP_PARAMETER], series[TEMP_PARAMETER], _build_day_struct
    )
    status = (
        when(series.isNull(), "unreadable")
        .when(days.isNull(), "missing_parameter")
        .when(exists(days, lambda day: day[DATE].isNull()), "bad_date")
        .when(exists(days, _has_bad_value), "bad_value")
        .otherwise(OK)
    )
    is_ok = col("status") == OK
    return (
        payloads.withColumn("series", _parse_parameter_series(col("payload")))
        .withColumn("aligned", map_values(aligned))
        .select(PAYLOAD_ID, BASIN, "payload", evaluate_once(status=status, days=days))
        .select(
            PAYLOAD_ID,
            BASIN,
            "status",
            when(is_ok, col("days")).alias("days"),
            when(~is_ok, col("payload")).alias("payload"),
        )
    )


def rejected_payloads(parsed: DataFrame) -> DataFrame:
    """Return the invalid payloads that must be refetched, with their status and raw text."""
    return parsed.filter(col("status") != OK).select(
        PAYLOAD_ID, BASIN, "status", "payload"
    )


def explode_weather_days(parsed: DataFrame) -> DataFrame:
    """Explode each valid payload into daily rows, in inches and °C. Overlaps are retained."""
    return _convert_to_panel_units(parsed.select(BASIN, PAYLOAD_ID, inline("days")))


@contextmanager
def weather_and_rejects(parsed: DataFrame) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the results of `explode_weather_days` and `rejected_payloads`, parsing only once.

    Daily rows are cached because a single cache batch of whole payloads could take gigabytes.
    """
    with cached(parsed.select("*", inline_outer("days")).drop("days")) as df:
        yield _convert_to_panel_units(
            df.filter(col(DATE).isNotNull())
        ), rejected_payloads(df)


def _convert_to_panel_units(daily_df: DataFrame) -> DataFrame:
    inches = col("precip_mm") / MM_PER_INCH
    return daily_df.select(
        BASIN, DATE, inches.alias(PRECIP), col("temp_c").alias(TEMP), PAYLOAD_ID
    )


def _build_day_struct(key: Column, precip: Column, temp: Column) -> Column:
    return struct(
        parse_compact_date(key).alias(DATE),
        when(precip != MISSING_VALUE, precip).alias("precip_mm"),
        when(temp != MISSING_VALUE, temp).alias("temp_c"),
    )


def _has_bad_value(day: Column) -> Column:
    return ~is_finite(day["precip_mm"]) | ~is_finite(day["temp_c"])


def _parse_parameter_series(text: Column) -> Column:
    """Parse text into a struct with one map per parameter, or null if not a single JSON object.

    Nearly all payloads match the schema and are parsed once. The rest fall back to parsing level
    by level to identify the error or resolve duplicate keys.
    """

    def extract_with_fallback(body: Column) -> Column:
        parameters = body["properties"]["parameter"]
        is_valid = _has_unique_keys(parameters[PRECIP_PARAMETER]) & _has_unique_keys(
            parameters[TEMP_PARAMETER]
        )
        return when(is_valid, parameters).otherwise(_parse_lenient(text))

    return bind(_parse_strict_json(text, PAYLOAD_SCHEMA), extract_with_fallback)


def _has_unique_keys(series: Column) -> Column:
    return array_size(array_distinct(map_keys(series))) == size(series)


def _parse_strict_json(text: Column, schema: str) -> Column:
    """Parse text as exactly one JSON value matching `schema`, or return null.

    `from_json` ignores anything after the first value. To detect trailing content, the text is
    wrapped between two sentinel keys it cannot contain (its own hash) and must be the only value
    between them.
    """
    sentinel = xxhash64(text).cast("string")
    parts = (
        lit('{"body":{"'),
        sentinel,
        lit('":'),
        text,
        lit(',"'),
        sentinel,
        lit('":null}}'),
    )
    envelope_schema = f"body map<string, {schema}>, mismatch string"

    def unwrap_value(envelope: Column) -> Column:
        has_expected_keys = map_keys(envelope["body"]) == array_repeat(sentinel, 2)
        return when(
            has_expected_keys & envelope["mismatch"].isNull(),
            map_values(envelope["body"])[0],
        )

    return bind(from_json(concat(*parts), envelope_schema, _STRICT_JSON), unwrap_value)


def _parse_lenient(text: Column) -> Column:
    """Parse text into the same struct as the typed parse, converting non-numeric values to NaN."""
    # Prefix every string with a marker, since "1.5" and 1.5 are indistinguishable when read as text.
    body = _parse_strict_json(
        regexp_replace(text, _JSON_STRING, f'"{_STRING_MARKER}$1"'), "string"
    )

    def build_series_struct(parameters: Column) -> Column:
        names = (PRECIP_PARAMETER, TEMP_PARAMETER)
        return struct(
            *(
                _parse_number_map(_get_json_field(parameters, name)).alias(name)
                for name in names
            )
        )

    def parse_object(value: Column) -> Column:
        parameters = _get_json_field(_get_json_field(value, "properties"), "parameter")
        return when(value.startswith("{"), bind(parameters, build_series_struct))

    return bind(body, parse_object)


def _get_json_field(marked_json: Column, name: str) -> Column:
    key = _STRING_MARKER + name
    return from_json(marked_json, f"`{key}` string", _STRICT_JSON)[key]


def _parse_number_map(marked_json: Column) -> Column:
    """Parse a JSON object into a map of doubles, keeping the last value for duplicate keys."""

    def parse_entry(entry: Column, index: Column) -> Column:
        number = coalesce(entry["value"].try_cast("double"), lit(float("nan")))
        return struct(
            substr(entry["key"], lit(len(_STRING_MARKER) + 1)).alias("key"),
            index.alias("at"),
            when(entry["value"].isNotNull(), number).alias("value"),
        )

    def keep_last_per_key(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, index: ~entry["key"].eqNullSafe(
                get(sorted_entries, index + 1)["key"]
            ),
        )

    entries = map_entries(from_json(marked_json, "map<string, string>", _STRICT_JSON))
    deduplicated = bind(sort_array(transform(entries, parse_entry)), keep_last_per_key)
    return map_from_entries(
        transform(deduplicated, lambda entry: entry.dropFields("at"))
    )
