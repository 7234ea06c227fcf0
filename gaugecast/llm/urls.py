"""URL allowlists and blocklists of any size, applied with a sort-merge range join."""

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    from_json,
    left,
    length,
    lit,
    posexplode_outer,
    regexp_extract,
    reverse,
    sequence,
    sort_array,
    split,
    struct,
    xxhash64,
)

from gaugecast.llm.partitioning import range_bucket, get_shuffle_partitions
from gaugecast.llm.texts import lower_ascii, null_to_empty
from gaugecast.sinks.scratch import materialize

VERDICTS = ("allow", "block")

_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"

# Number of keys sampled per partition for range boundaries, and the length they are truncated to.
# The boundaries only affect which task processes a URL, not its verdict.
_SAMPLES_PER_RANGE = 20
_BOUNDARY_LENGTH = 200


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Match the `url` of each row in `pages` against `rules` (`host`, `path`, `verdict`).

    A URL's host runs from the first `://` to `/`, `?` or `#` and is ASCII-lowercased. Its path runs
    from there to `?` or `#`. A rule matches its host and all subdomains if its path is a prefix of
    the URL's path. The longest matching rule wins; ties go to the longer host, then to `block`.

    With host labels reversed, a domain and its subdomains form a contiguous range in sort order, as
    do all paths with a common prefix. One pass matches each host to the domains that have rules,
    and a second matches each path to those domains' rules. Neither side is broadcast, and skewed
    hosts are split across as many range partitions as needed.

    Returns one row per input row, including duplicates: `page_id`, `host`, `path`, `rule` and
    `verdict`. If no rule matches, `rule` is null and the verdict is `default`. A null URL, or one
    without `://`, has an empty host and path. A rule with a null path matches all paths. Rules
    with no host, or with a verdict other than allow or block, are ignored.
    """
    if default not in VERDICTS:
        raise ValueError(
            f"The default verdict must be one of {VERDICTS}, not {default!r}"
        )
    url = null_to_empty("url")
    urls = materialize(
        pages.select(
            "page_id",
            lower_ascii(regexp_extract(url, _HOST_PATH_PATTERN, 1)).alias("host"),
            regexp_extract(url, _HOST_PATH_PATTERN, 2).alias("path"),
        )
    )
    rules = materialize(_normalize_rules(rules))

    domains = rules.select(
        col("domain").alias("key"), col("domain").alias("value")
    ).distinct()
    host_matches = _match_prefixes(urls.withColumn("key", _host_key("host")), domains)
    url_domains = materialize(
        host_matches.select(
            *urls.columns, posexplode_outer("active").alias("level", "domain")
        )
    )
    path_matches = _match_prefixes(
        url_domains.withColumn("key", _path_key("domain", "path")).drop("domain"),
        rules.select("key", "value"),
    )
    best_matches = path_matches.groupBy(*urls.columns).agg(
        F.max(array_max("active")).alias("winner"),
        count_if(coalesce("level", lit(0)) == 0).alias("repeats"),
    )
    return best_matches.withColumn(
        "repeat", explode(sequence(lit(1), "repeats"))
    ).select(
        *urls.columns,
        "winner.rule",
        coalesce("winner.verdict", lit(default)).alias("verdict"),
    )


def _host_key(host: Column | str) -> Column:
    """`www.example.com` becomes `com.example.www.`, which starts with `com.example.`."""
    return concat(array_join(reverse(split(host, r"\.")), "."), lit("."))


def _path_key(domain: Column | str, path: Column | str) -> Column:
    """Build a `domain?path` key. Hosts cannot contain `?`, so keys never collide across domains."""
    return concat(null_to_empty(domain), lit("?"), path)


def _normalize_rules(rules: DataFrame) -> DataFrame:
    """Deduplicate valid rules by host and path. A larger `value` means higher precedence."""
    host = lower_ascii(col("host"))
    path = null_to_empty("path")
    rule_name = concat(host, path)
    precedence = struct(
        length(rule_name).alias("length"),
        length(host).alias("host_length"),
        "verdict",
        rule_name.alias("rule"),
    )
    return (
        rules.filter((col("host") != "") & col("verdict").isin(*VERDICTS))
        .groupBy(
            _host_key(host).alias("domain"),
            _path_key(_host_key(host), path).alias("key"),
        )
        .agg(F.max(precedence).alias("value"))
    )


def _match_prefixes(df: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Replace each row's `key` with `active`, an array of the `value` of every matching prefix.

    Both sides are range-partitioned on the same boundaries and merged in key order. Each prefix is
    replicated to every range it overlaps, along with its stack of enclosing prefixes. A row takes
    the stack of the nearest preceding prefix and drops the entries that do not match its key.
    """
    passthrough_cols = [name for name in df.columns if name != "key"]
    df = df.withColumn("salt", F.hash(*passthrough_cols))
    bounds, num_bounds = _compute_range_boundaries(df)
    first = range_bucket(_salted_range_key("key", lit(None)), bounds, num_bounds)
    # Byte 0xFF never occurs in UTF-8, so this sorts after every key with the prefix.
    end_key = concat(left("key", lit(_BOUNDARY_LENGTH)).cast("binary"), lit(b"\xff"))
    last = range_bucket(
        struct(end_key.alias("head"), lit(0).alias("salt")), bounds, num_bounds
    )
    prefix_rows = _with_prefix_stacks(prefixes).withColumn(
        "range", explode(sequence(first, last))
    )
    probe_rows = df.withColumn(
        "range", range_bucket(_salted_range_key("key", col("salt")), bounds, num_bounds)
    )

    is_probe_row = col("stack").isNull()
    window = Window.partitionBy("range").orderBy("key", is_probe_row)
    latest_stack = F.last("stack", ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    matching_prefixes = F.filter(
        "latest", lambda prefix: col("key").startswith(prefix["key"])
    )
    return (
        probe_rows.unionByName(prefix_rows, allowMissingColumns=True)
        .withColumn("latest", latest_stack)
        .filter(is_probe_row)
        .select(*passthrough_cols, matching_prefixes["value"].alias("active"))
    )


def _with_prefix_stacks(prefixes: DataFrame) -> DataFrame:
    """Build each prefix's `stack`: its enclosing prefixes, shortest first, followed by itself."""
    lengths = explode(sequence(lit(1), length("key")))
    candidates = prefixes.select(col("key").alias("inner"), lengths.alias("length"))
    return (
        candidates.select("inner", left("inner", "length").alias("key"))
        .join(prefixes, "key")
        .groupBy("inner")
        .agg(sort_array(collect_list(struct("key", "value"))).alias("stack"))
        .withColumnRenamed("inner", "key")
    )


def _salted_range_key(key: str, salt: Column) -> Column:
    """Build a range-partitioning key. Salting lets equal keys be split across partitions."""
    truncated_key = left(key, lit(_BOUNDARY_LENGTH)).cast("binary")
    return struct(truncated_key.alias("head"), salt.cast("int").alias("salt"))


def _compute_range_boundaries(df: DataFrame) -> tuple[Column, int]:
    """Return boundaries that roughly balance rows across shuffle partitions, and their count."""
    sample_size = _SAMPLES_PER_RANGE * get_shuffle_partitions(df.sparkSession)
    truncated_keys = df.select(left("key", lit(_BOUNDARY_LENGTH)).alias("head"), "salt")
    sample = sorted(
        truncated_keys.orderBy(xxhash64("salt")).limit(sample_size).collect()
    )
    bounds = [row.asDict() for row in sample[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]]
    literal = from_json(
        lit(json.dumps(bounds)), "array<struct<head: string, salt: int>>"
    )
    return literal.cast("array<struct<head: binary, salt: int>>"), len(bounds)
