"""Tests for URL rule matching against a brute-force reference. All URLs are synthetic."""

import random

import pyarrow as pa

from barlab.llm.cascade import build_cascade, is_listed
from barlab.llm.queries import URL_RULES
from barlab.llm.urls import ALLOW, BLOCK, apply_url_rules
from barlab.sources.scratch import staging
from tests.llm.corpus import normalize_row_order, table, add_conflicting_columns

PAGES_SCHEMA = "page_id long, url string"
RULES_SCHEMA = "host string, path string, verdict string"


def test_cascade_is_compact_and_exact_for_known_keys(spark):
    keys = [f"host-{n}.test/" for n in range(40_000)]
    listed_df, universe_df = (
        table(spark, zip(key_list), "key string") for key_list in (keys[::10], keys * 2)
    )
    with staging(spark, "test") as stage:
        cascade = build_cascade(listed_df, universe_df, stage)
    assert is_listed(cascade, pa.array(keys)).tolist() == [
        n % 10 == 0 for n in range(len(keys))
    ]
    assert len(cascade) > 2
    assert sum(level.words.nbytes for level in cascade) < 2 * len(keys[::10])


def test_random_rules_match_brute_force_without_a_join(spark):
    rng = random.Random(6)

    def generate_address(max_labels, max_path_chars):
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, max_labels)))
        return host, "/" + "".join(rng.choices("x/y", k=rng.randint(0, max_path_chars)))

    rules = {generate_address(3, 3): rng.choice([ALLOW, BLOCK]) for _ in range(60)}
    addresses = [generate_address(4, 5) for _ in range(1500)]
    expected = []
    for page_id, (host, path) in enumerate(addresses):
        matching_rules = [
            (len(domain + path_prefix), len(domain), domain + path_prefix, verdict)
            for (domain, path_prefix), verdict in rules.items()
            if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
        ]
        expected.append(
            (page_id, *max(matching_rules, default=(0, 0, None, BLOCK))[2:])
        )
    pages_df = table(
        spark,
        enumerate(f"https://{host}{path}" for host, path in addresses),
        PAGES_SCHEMA,
    )
    rules_df = table(
        spark, [(*rule, verdict) for rule, verdict in rules.items()], RULES_SCHEMA
    )
    result_df = apply_url_rules(pages_df, rules_df, default=BLOCK).select(
        "page_id", "rule", "verdict"
    )
    assert normalize_row_order(result_df.collect()) == normalize_row_order(expected)
    assert "Join" not in result_df._jdf.queryExecution().executedPlan().toString()


def test_handles_edge_case_urls_and_rules(spark):
    long_path = "/es/" + "x" * 200_000
    cases = [
        (None, "", "", None, ALLOW),
        ("", "", "", None, ALLOW),
        ("example.org/es/", "", "", None, ALLOW),
        ("http://example.org", "example.org", "", None, ALLOW),
        ("http://example.org?/es/", "example.org", "", None, ALLOW),
        (
            "://WWW.Example.ORG/es/a#b?c",
            "www.example.org",
            "/es/a",
            "example.org/es/",
            BLOCK,
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", ALLOW),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", ALLOW),
        (
            "http://example.org/en/12?a=http://b",
            "example.org",
            "/en/12",
            "example.org/en/1",
            BLOCK,
        ),
        ("http://example.org:80/es/", "example.org:80", "/es/", None, ALLOW),
        ("http://Ä.example.com/de/\n", "Ä.example.com", "/de/\n", "com/de/", BLOCK),
        (
            f"http://example.org{long_path}",
            "example.org",
            long_path,
            "example.org/es/",
            BLOCK,
        ),
        ("http://both.test/", "both.test", "/", "both.test/", BLOCK),
        ("http://a.whole.test", "a.whole.test", "", "whole.test", BLOCK),
    ] * 2
    rules = [*URL_RULES, ("both.test", "/", ALLOW), ("Both.test", "/", BLOCK)]
    rules += [("whole.test", None, BLOCK), (None, "/", BLOCK), ("org", "/ES/", None)]
    pages_df = table(spark, [(None, case[0]) for case in cases], PAGES_SCHEMA)
    result_df = apply_url_rules(
        add_conflicting_columns(pages_df, "host rule fit key"),
        table(spark, rules, RULES_SCHEMA),
    )
    actual = result_df.select("url", "host", "path", "rule", "verdict", "fit").collect()
    assert normalize_row_order(actual) == normalize_row_order(
        (*case, "mine") for case in cases
    )


def test_handles_empty_pages_or_rules(spark):
    assert apply_url_rules(
        table(spark, [], PAGES_SCHEMA), table(spark, URL_RULES, RULES_SCHEMA)
    ).isEmpty()
    page = apply_url_rules(
        table(spark, [(1, "http://a.test/")], PAGES_SCHEMA),
        table(spark, [], RULES_SCHEMA),
    ).first()
    assert (page.rule, page.verdict) == (None, ALLOW)
