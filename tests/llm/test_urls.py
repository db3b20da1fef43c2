from itertools import product
from random import Random

from tests.checks import assert_rows, session_settings
from tests.llm import brute_force
from threadtone.llm.queries import URL_RULES
from threadtone.llm.urls import apply_url_rules
from threadtone.runtime import create_small_dataframe

EDGE_CASE_URLS = [
    None,
    "",
    "example.com/en/",
    "://",
    "http://com",
    "http://COM/",
    "http://notexample.com/en/",
    "http://example.com:80/en/",
    "http://example.com./en/",
    "http://a.WWW.example.com/en/?q=http://b.net/es/",
    "http://É.net/es/é#top",
    "http://a.net?x=/es/",
    "http://a.net/ES/\nmore",
    f"http://{'a.' * 5000}net/fr/{'b' * 100_000}",
]


def pages(spark, urls):
    rows = (
        {"page_id": None, "url": url, "rule": "old", "_address": "mine"} for url in urls
    )
    return create_small_dataframe(
        spark, rows, "page_id long, url string, rule string, _address string"
    )


def make_rules_df(spark, rules):
    rows = (dict(zip(("verdict", "host", "path"), rule)) for rule in rules)
    return create_small_dataframe(
        spark, rows, "verdict string, host string, path string"
    )


def test_nested_rules_match_brute_force_across_range_partitions(spark):
    rng = Random(0)
    hosts = [
        ".".join(labels)
        for n in (1, 2, 3)
        for labels in product(["a", "ab", "b-"], repeat=n)
    ]
    paths = ["", "/", "/x", "/x/", "/xy", "/x/y/z", "/é"]
    addresses = list(product(hosts, paths))
    rules = [
        (rng.choice(["allow", "block"]), *pair) for pair in rng.choices(addresses, k=70)
    ]
    rules += [*URL_RULES, ("allow", "a", "/x"), ("block", "a", "/x")]
    urls = [
        *(f"https://{host}{path}" for host, path in addresses),
        *EDGE_CASE_URLS,
        *EDGE_CASE_URLS,
    ]

    rules_df = make_rules_df(spark, [*rules, ("block", None, "/"), (None, "a", "/")])
    partition_conf = {
        "spark.sql.shuffle.partitions": "13",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, partition_conf):
        expected = [
            (None, url, "mine", *brute_force.url_verdict(url, rules)) for url in urls
        ]
        assert_rows(apply_url_rules(pages(spark, urls), rules_df), expected)


def test_empty_tables(spark):
    assert_rows(apply_url_rules(pages(spark, []), make_rules_df(spark, URL_RULES)), [])
    actual = apply_url_rules(
        pages(spark, ["http://a.com/"]), make_rules_df(spark, []), default="block"
    )
    assert_rows(actual.select("rule", "verdict"), [(None, "block")])
