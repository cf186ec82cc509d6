"""URL allowlists and blocklists, applied with Bloom filter cascades in pure Spark SQL.

Each URL produces one lookup *key* per rule *shape*: a number of trailing host labels and a path prefix length. One
cascade, built over all keys in the corpus, tests whether a key matches a rule. A second, built over the rules, tests
whether that rule blocks. Each page is then classified by a row-level expression, with no join or shuffle.
"""

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    length,
    max_by,
    struct,
    substring_index,
    transform,
)

from viewmere.functions.sql import literal, named_exprs
from viewmere.llm.bloom_cascade import build_cascade
from viewmere.operators.joins import join_dimension
from viewmere.workspace import stage

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_VERDICTS = ("allow", "block")


def _ascii_lower_sql(expr: str) -> str:
    return f"translate({expr}, '{ascii_uppercase}', '{ascii_lowercase}')"


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a small list of (``verdict``, ``host``, ``path``). Read large lists from storage."""
    entries = spark.range(1).selectExpr(
        f"explode(CAST({literal(rules)} AS ARRAY<ARRAY<STRING>>)) AS entry"
    )
    return entries.selectExpr(
        "entry[0] AS verdict", "entry[1] AS host", "entry[2] AS path"
    )


def _build_rule_keys(rules: DataFrame) -> DataFrame:
    """Normalize and deduplicate rules to one row per ``key``, with its shape and a ``blocks`` flag."""
    valid_rules = rules.filter(f"host != '' AND verdict IN {_VERDICTS}").selectExpr(
        f"{_ascii_lower_sql('host')} AS host",
        "regexp_replace(coalesce(path, ''), '^(?=[^/])', '/') AS path",
        "verdict",
    )
    group_columns = named_exprs(
        key="concat(host, path)",
        labels=r"size(split(host, r'\.'))",
        characters="length(path)",
    )
    return valid_rules.groupBy(*group_columns).agg(
        *named_exprs(blocks="bool_or(verdict = 'block')")
    )


def _build_page_keys(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Extract each page's host, path and lookup ``keys``. The longest rule bounds the number of shapes collected."""
    shapes = literal(
        sorted(map(tuple, rules.select("labels", "characters").distinct().collect()))
    )
    extract_sql = (
        f"regexp_extract(coalesce(url, ''), r'{_HOST_AND_PATH_PATTERN}', {{}})"
    )
    parsed = pages.selectExpr(
        "page_id",
        f"{_ascii_lower_sql(extract_sql.format(1))} AS host",
        f"{extract_sql.format(2)} AS path",
    )
    key_sql = "concat(substring_index(host, '.', -shape[0]), left(path, shape[1]))"
    return parsed.selectExpr(
        "*",
        f"array_distinct(transform(CAST({shapes} AS ARRAY<ARRAY<INT>>), shape -> {key_sql})) AS keys",
    )


def _rule_precedence(key: Column) -> Column:
    """Return a sort key that ranks a URL's matching rules by total length, then by host length."""
    host = substring_index(key, "/", 1)
    return struct(
        length(key).alias("length"), length(host).alias("host_length"), key.alias("key")
    )


def _match_rules_by_join(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``rule`` and ``blocks`` to each page with a join, for lists whose cascade is too large to send to tasks."""
    candidate_keys = (
        pages.select("keys").distinct().selectExpr("keys", "explode(keys) AS key")
    )
    best_rule = max_by(struct("key", "blocks"), _rule_precedence(col("key")))
    best_matches = (
        join_dimension(candidate_keys, rules, "key")
        .groupBy("keys")
        .agg(best_rule.alias("winner"))
    )
    return join_dimension(
        pages,
        best_matches.selectExpr("keys", "winner.key AS rule", "winner.blocks"),
        "keys",
        "left",
    )


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    max_bytes: int = 16 << 20,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, the matched ``rule`` and the ``verdict`` for each row of ``pages``.

    A rule (``verdict``, ``host``, ``path``) matches URLs on its host or any subdomain by path prefix. The longest rule
    takes precedence, then the one with the longer host, then block over allow. If nothing matches, the rule is null
    and the verdict is ``default``. Rules without a host or a valid verdict are ignored, and a rule without a path
    matches every path. If the first Bloom filter would exceed ``max_bytes``, an equivalent join is used instead.

    The host is everything between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lowercased. A null
    URL, or one without ``://``, has an empty host and path. Long URLs are not truncated. Null and duplicate page ids
    are preserved, other columns are ignored, and empty input produces empty output.
    """
    if default not in _VERDICTS:
        raise ValueError(f"The default verdict must be one of {_VERDICTS}")
    rules = stage(_build_rule_keys(rules))
    pages = _build_page_keys(pages, rules)
    rule_cascade = build_cascade(
        rules.select("key"), pages.selectExpr("explode(keys) AS key"), max_bytes
    )
    block_cascade = rule_cascade and build_cascade(
        rules.filter("blocks").select("key"), rules.select("key"), max_bytes
    )
    if block_cascade:
        best_rule = array_max(
            transform(F.filter("keys", rule_cascade.contains), _rule_precedence)
        )["key"]
        matched = pages.withColumn("rule", best_rule).withColumn(
            "blocks", block_cascade.contains(col("rule"))
        )
    else:
        matched = _match_rules_by_join(pages, rules)
    verdict_sql = f"CASE WHEN rule IS NULL THEN '{default}' WHEN blocks THEN 'block' ELSE 'allow' END"
    return matched.selectExpr(
        "page_id", "host", "path", "rule", f"{verdict_sql} AS verdict"
    )
