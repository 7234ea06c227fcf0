"""Test the range join against brute-force matching of every rule to every URL."""

import random
import re

import pyarrow as pa
import pytest

from gaugecast.llm.queries import URL_RULES, URL_VERDICTS_SQL, url_verdicts
from gaugecast.llm.urls import apply_url_rules
from tests.helpers import assert_same_rows, run_sql
from tests.llm.corpus import pages, collect_sorted_rows, table

RULES_SCHEMA = pa.schema(
    {"host": pa.string(), "path": pa.string(), "verdict": pa.string()}
)


def brute_force_verdicts(rows, rules):
    expected = []
    for page_id, url in rows:
        host, path = re.search("://([^/?#]*)([^?#]*)", url).groups()
        matching_rules = [
            (len(domain + path_prefix), len(domain), verdict, domain + path_prefix)
            for domain, path_prefix, verdict in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
        ]
        *_, verdict, rule = max(matching_rules, default=("allow", None))
        expected.append((page_id, host, path, rule, verdict))
    return sorted(expected, key=repr)


def test_sample_pages_match_reference_sql(spark, sample_tables):
    folder = sample_tables / "sf0.1"
    assert_same_rows(url_verdicts(spark, folder), run_sql(folder, URL_VERDICTS_SQL))


@pytest.mark.usefixtures("as_if_large")
def test_nested_rules_across_ranges_with_host_skew(spark):
    rng = random.Random(0)
    long_prefix = "/" + "long" * 60

    def generate_host():
        return ".".join(rng.choices(["a", "b", "ab", "a-b", "é"], k=rng.randint(1, 3)))

    def generate_path(max_suffix_length):
        prefix = rng.choice(["/", "/", "/", long_prefix])
        return prefix + "".join(
            rng.choices("ab/\U0010ffff", k=rng.randint(0, max_suffix_length))
        )

    rules = [
        (generate_host(), generate_path(3), rng.choice(["allow", "block"]))
        for _ in range(300)
    ]
    urls = [f"http://{generate_host()}{generate_path(5)}" for _ in range(1400)] + [
        "http://a.b/ab"
    ] * 700
    rows = list(enumerate(urls))
    verdicts_df = apply_url_rules(pages(spark, rows), table(spark, RULES_SCHEMA, rules))
    assert collect_sorted_rows(verdicts_df) == brute_force_verdicts(rows, rules)


def test_edge_case_urls_and_rules(spark):
    long_path = "/en/" + "x" * 200_000
    cases = {
        None: ("", "", None, "block"),
        "example.com/en/": ("", "", None, "block"),
        "https://example.com": ("example.com", "", None, "block"),
        "https://example.com?/en/": ("example.com", "", None, "block"),
        "http://WWW.Example.COM/en/#x": (
            "www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "https://example.com/EN/?u=ftp://net/es/": (
            "example.com",
            "/EN/",
            "com/",
            "allow",
        ),
        "https://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "https://É.net:80/es/": ("É.net:80", "/es/", None, "block"),
        f"https://m.example.com{long_path}": (
            "m.example.com",
            long_path,
            "example.com/en/",
            "block",
        ),
        "://any.org": ("any.org", "", "org", "allow"),
        "http://tie.edu/": ("tie.edu", "/", "edu/", "block"),
    }
    rules = [
        *URL_RULES,
        ("ORG", None, "allow"),
        ("edu", "/", "allow"),
        ("edu", "/", "block"),
    ]
    rules += [
        (None, "", "allow"),
        ("", "", "allow"),
        ("com", "/EN/", None),
        ("com", "/E", "maybe"),
    ]
    rows = [*enumerate(cases), (9, "://any.org"), (None, "://any.org")]
    verdicts_df = apply_url_rules(
        pages(spark, rows), table(spark, RULES_SCHEMA, rules), default="block"
    )
    assert collect_sorted_rows(verdicts_df) == sorted(
        ((page_id, *cases[url]) for page_id, url in rows), key=repr
    )


def test_empty_pages_or_rules(spark):
    assert apply_url_rules(
        pages(spark, []), table(spark, RULES_SCHEMA, URL_RULES)
    ).isEmpty()
    unmatched_df = apply_url_rules(
        pages(spark, [(1, "http://a/b")]), table(spark, RULES_SCHEMA, [])
    )
    assert collect_sorted_rows(unmatched_df) == [(1, "a", "/b", None, "allow")]
