"""Tests for classifying URLs with nested host and path rules."""

import random

from sunledger.llm.queries import URL_RULES
from sunledger.llm.url_filter import apply_url_rules, create_rule_table
from tests.llm import brute_force
from tests.llm.support import with_conflicting_columns
from tests.support import make_df, plan_of, collect_sorted

PAGES_SCHEMA = "page_id long, url string"
RULES_SCHEMA = "verdict string, host string, path string"


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    long_path = "/es/" + "x" * 100_000
    cases = {
        "HTTP://WWW.Example.ORG/es/a?b#c": (
            "www.example.org",
            "/es/a",
            "example.org/es/",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://example.org/en/12": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org?x=/es/": ("example.org", "", None, "allow"),
        "http://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
        "a://com/de/b://org/": ("com", "/de/b://org/", "com/de/", "block"),
        "http://É.com/fr/\n": ("É.com", "/fr/\n", "com/fr/", "allow"),
        f"x://example.org{long_path}": (
            "example.org",
            long_path,
            "example.org/es/",
            "block",
        ),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = with_conflicting_columns(
        make_df(spark, PAGES_SCHEMA, list(enumerate(cases))), "host", "rule", "key"
    )
    result_df = apply_url_rules(pages_df, create_rule_table(spark, URL_RULES))
    assert collect_sorted(result_df) == [
        (page_id, *expected) for page_id, expected in enumerate(cases.values())
    ]
    assert "Python" not in plan_of(result_df)


def test_many_nested_rules_and_skewed_urls_match_brute_force(harsh_spark):
    rng = random.Random(3)

    def generate_host_and_path() -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "b", "ab", "é"], k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("ab/", k=rng.randint(0, 5)))

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path()) for _ in range(400)
    ]
    urls = ["http://" + "".join(generate_host_and_path()) for _ in range(1000)] + [
        "http://a.b.a/ab"
    ] * 500
    result_df = apply_url_rules(
        make_df(harsh_spark, PAGES_SCHEMA, list(enumerate(urls))),
        make_df(harsh_spark, RULES_SCHEMA, rules),
    )
    expected = [
        (page_id, *brute_force.classify_url(url, rules))
        for page_id, url in enumerate(urls)
    ]
    assert collect_sorted(result_df) == expected


def test_handles_duplicate_rows_null_ids_and_edge_case_rules(spark):
    pages_df = make_df(
        spark, PAGES_SCHEMA, [(1, "h://a/x"), (1, "h://a/x"), (None, "h://b/x")]
    )
    rules = [
        ("allow", "A", "/"),
        ("block", "a", "/"),
        (None, "b", "/x"),
        ("allow", None, None),
    ]
    result_df = apply_url_rules(
        pages_df, make_df(spark, RULES_SCHEMA, rules), default="block"
    )
    assert collect_sorted(result_df, "page_id", "rule", "verdict") == [
        (1, "a/", "block"),
        (1, "a/", "block"),
        (None, "", "allow"),
    ]


def test_handles_empty_tables(spark):
    assert (
        apply_url_rules(
            make_df(spark, PAGES_SCHEMA, []), create_rule_table(spark, URL_RULES)
        ).count()
        == 0
    )
    unmatched_df = apply_url_rules(
        make_df(spark, PAGES_SCHEMA, [(1, "h://a/")]),
        create_rule_table(spark, []),
        "block",
    )
    assert collect_sorted(unmatched_df) == [(1, "a", "/", None, "block")]
