"""Tests for URL filtering with Bloom filter cascades. All hosts and rules are synthetic."""

import random

import pytest
from pyspark.sql.functions import col

from tests.llm.support import collect_by_id, with_conflicting_columns
from tests.support.compare import (
    assert_matches_sql,
    assert_rows_equal,
    get_physical_plan,
)
from viewmere.llm.bloom_cascade import build_cascade
from viewmere.llm.queries import URL_RULES, page_url_verdicts
from viewmere.llm.url_filter import create_rule_table, apply_url_rules

PAGES_SCHEMA = "page_id bigint, url string"
RULES_SCHEMA = "verdict string, host string, path string"


def test_sample_pages_match_sql_without_join(spark, sample_dir):
    verdicts = page_url_verdicts(spark, sample_dir)
    assert not [
        node
        for node in ("Join", "Exchange", "Python")
        if node in get_physical_plan(verdicts)
    ]
    assert_matches_sql(verdicts, "page_url_verdicts", sample_dir)


def test_cascade_is_compact_and_exact_for_known_keys(spark):
    universe = spark.range(200_000).selectExpr(
        "concat('key', id) AS key", "id % 40 = 0 AS listed"
    )
    cascade = build_cascade(
        universe.filter("listed").select("key"), universe.select("key"), 1 << 20
    )
    assert universe.filter(cascade.contains(col("key")) != col("listed")).count() == 0
    assert (
        len(cascade.levels) > 2
        and sum(len(level.bits) for level in cascade.levels) < 2 * 5000
    )


@pytest.mark.parametrize("max_bytes", [1 << 20, 0])
def test_cascade_and_join_select_longest_matching_rule(frame, max_bytes):
    rng = random.Random(3)

    def generate_url_parts() -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, 4)))
        return host, ("/" + "".join(rng.choices("ab/", k=4)))[: rng.randint(0, 5)]

    def get_expected_verdict(host: str, path: str) -> tuple:
        matches = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[1]}") and path.startswith(rule[2])
        ]
        best = max(
            matches,
            key=lambda rule: (len(rule[1] + rule[2]), len(rule[1]), rule[0]),
            default=None,
        )
        return (
            (host, path, best[1] + best[2], best[0])
            if best
            else (host, path, None, "block")
        )

    rules = [(rng.choice(["allow", "block"]), *generate_url_parts()) for _ in range(60)]
    url_parts = [generate_url_parts() for _ in range(2000)]
    pages = frame(
        PAGES_SCHEMA,
        [
            (page_id, f"https://{host}{path}?a")
            for page_id, (host, path) in enumerate(url_parts)
        ],
    )
    verdicts = apply_url_rules(pages, frame(RULES_SCHEMA, rules), "block", max_bytes)
    assert collect_by_id(verdicts) == {
        page_id: get_expected_verdict(*parts) for page_id, parts in enumerate(url_parts)
    }


def test_handles_url_and_rule_edge_cases_duplicates_and_conflicting_columns(frame):
    long_host = "a." * 50_000 + "com"
    cases = [
        (None, "", "", None, "allow"),
        ("", "", "", None, "allow"),
        ("example.org/es/", "", "", None, "allow"),
        (
            "HTTP://WWW.Example.ORG/es/É?x=://y",
            "www.example.org",
            "/es/É",
            "example.org/es/",
            "block",
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
        ("http://É.org#/es/", "É.org", "", None, "allow"),
        ("http://example.org:80/es/", "example.org:80", "/es/", None, "allow"),
        ("a\n://com/de/\nb", "com", "/de/\nb", "com/de/", "block"),
        ("x://ads.test", "ads.test", "", "ads.test", "block"),
        (f"x://{long_host}/de/", long_host, "/de/", "com/de/", "block"),
    ]
    edge_case_rules = [
        ("block", "ADS.test", None),
        ("allow", "ads.test", ""),
        ("block", None, "/"),
        (None, "org", "/ES"),
    ]
    pages = with_conflicting_columns(
        frame(
            PAGES_SCHEMA,
            [(page_id, case[0]) for case in cases for page_id in (None, 1, 1)],
        )
    )
    verdicts = apply_url_rules(
        pages, frame(RULES_SCHEMA, [*URL_RULES, *URL_RULES, *edge_case_rules])
    )
    assert_rows_equal(
        verdicts, [(page_id, *case[1:]) for case in cases for page_id in (None, 1, 1)]
    )


def test_empty_tables(spark, frame):
    assert (
        apply_url_rules(
            frame(PAGES_SCHEMA, []), create_rule_table(spark, URL_RULES)
        ).collect()
        == []
    )
    assert_rows_equal(
        apply_url_rules(
            frame(PAGES_SCHEMA, [(1, "x://a/b")]), create_rule_table(spark, [])
        ),
        [(1, "a", "/b", None, "allow")],
    )
