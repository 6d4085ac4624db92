"""Tests for URL filtering. All URLs are synthetic."""

from __future__ import annotations

import random

import pytest

from martwright.llm import duckdb_sql, queries
from martwright.llm.url_filter import apply_url_rules
from tests.llm.support import with_conflicting_columns
from tests.support.compare import assert_matches_sql, assert_rows
from tests.support.frames import make_df

RULES_SCHEMA = "host string, path string, verdict string"


def make_pages_df(spark, urls):
    return make_df(spark, "page_id bigint, url string", list(enumerate(urls)))


def test_url_parsing_and_rule_matching_edge_cases(spark):
    rules = [
        *queries.URL_RULES,
        ("org", "/en/123/a/long/way/down", "allow"),
        ("Tie.TEST", "/", "allow"),
        ("test", "/four", "block"),
        ("both.test", "/", "allow"),
        ("both.test", "/", "block"),
        ("any.test", None, "block"),
        (None, "/", "block"),
        ("", "", "block"),
        ("net", "/a?b", "block"),
    ]
    long_path = "/es/" + "x" * 300_000
    cases = [
        (None, "", "", None, "allow"),
        ("example.org/es/", "", "", None, "allow"),
        ("http://example.org", "example.org", "", None, "allow"),
        (
            "HTTP://WWW.Example.ORG/es/É?x=/en/#y",
            "www.example.org",
            "/es/É",
            "example.org/es/",
            "block",
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
        ("http://example.org:80/es/", "example.org:80", "/es/", None, "allow"),
        ("http://example.org?u=http://a.com/de/", "example.org", "", None, "allow"),
        (
            "http://example.org/en/12",
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        (
            "x://example.org" + rules[5][1],
            "example.org",
            rules[5][1],
            "org" + rules[5][1],
            "allow",
        ),
        ("://É.com/de/\n", "É.com", "/de/\n", "com/de/", "block"),
        ("http://tie.test/four", "tie.test", "/four", "tie.test/", "allow"),
        ("http://both.test/", "both.test", "/", "both.test/", "block"),
        ("http://any.test", "any.test", "", "any.test", "block"),
        ("http://b.net/a?b", "b.net", "/a", None, "allow"),
        (
            "http://example.org" + long_path,
            "example.org",
            long_path,
            "example.org/es/",
            "block",
        ),
    ] * 2
    pages_df = with_conflicting_columns(
        make_pages_df(spark, [url for url, *_ in cases]), "host", "rule", "key", "value"
    )
    assert_rows(
        apply_url_rules(pages_df, make_df(spark, RULES_SCHEMA, rules)).select(
            "url", "host", "path", "rule", "verdict"
        ),
        cases,
    )


def test_nested_rules_across_range_partitions_match_brute_force(spark):
    rng = random.Random(5)

    def generate_host_and_path():
        host = ".".join(
            rng.choices(["a", "b", "ab", "a-", "é", ""], k=rng.randint(0, 3))
            + [rng.choice("xy")]
        )
        return host, "/" + "".join(rng.choices("a/é!", k=rng.randint(0, 4)))

    verdict_by_rule = {
        generate_host_and_path(): rng.choice(["allow", "block"]) for _ in range(120)
    }
    url_parts = [generate_host_and_path() for _ in range(900)] + [
        ("hot.x", f"/a{index}") for index in range(450)
    ]

    def match_by_brute_force(host, path):
        matching_rules = [
            rule
            for rule in verdict_by_rule
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        longest_match = max(
            matching_rules,
            key=lambda rule: (len("".join(rule)), len(rule[0])),
            default=None,
        )
        return (
            ("".join(longest_match), verdict_by_rule[longest_match])
            if longest_match
            else (None, "block")
        )

    rules_df = make_df(
        spark,
        RULES_SCHEMA,
        [(*rule, verdict) for rule, verdict in verdict_by_rule.items()],
    )
    result_df = apply_url_rules(
        make_pages_df(spark, [f"http://{host}{path}" for host, path in url_parts]),
        rules_df,
        default="block",
    )
    assert_rows(
        result_df.drop("url"),
        [
            (page_id, *parts, *match_by_brute_force(*parts))
            for page_id, parts in enumerate(url_parts)
        ],
    )


def test_handles_empty_inputs_and_rejects_unknown_verdicts(spark):
    pages_df = make_pages_df(spark, ["http://a.org/"])
    rules_df = make_df(spark, RULES_SCHEMA, [("org", "/", "block")])
    assert apply_url_rules(make_pages_df(spark, []), rules_df).isEmpty()
    assert_rows(
        apply_url_rules(pages_df, make_df(spark, RULES_SCHEMA, [])).select(
            "rule", "verdict"
        ),
        [(None, "allow")],
    )
    with pytest.raises(Exception, match="not deny"):
        apply_url_rules(pages_df, make_df(spark, RULES_SCHEMA, [("org", "/", "deny")]))


def test_query_matches_reference_sql(spark, medium_dir):
    assert_matches_sql(
        queries.url_verdicts(spark, medium_dir), medium_dir, duckdb_sql.URL_VERDICTS
    )
