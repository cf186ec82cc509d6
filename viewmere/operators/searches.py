"""Autocomplete suggestions and query reformulations derived from search logs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from viewmere.functions.sql import named_exprs
from viewmere.functions.text import normalize_query
from viewmere.operators.cleaning import drop_null_keys
from viewmere.operators.ordering import add_nearest_value, top_k

# A query from a single user may be private or a typo, so require at least two users before suggesting it.
MIN_SEARCHERS = 2


def with_query_text(searches: DataFrame) -> DataFrame:
    """Add the normalised ``query_text`` and drop searches with an empty query."""
    return searches.withColumn("query_text", normalize_query("search_query")).filter(
        "query_text IS NOT NULL"
    )


def build_autocomplete_suggestions(
    searches: DataFrame, k: int = 5, max_prefix_length: int = 10
) -> DataFrame:
    """Return the top ``k`` queries by distinct users for each prefix of up to ``max_prefix_length`` characters."""
    queries = (
        with_query_text(searches)
        .groupBy("query_text")
        .agg(*named_exprs(searchers="count(DISTINCT user_id)"))
    )
    prefixes = queries.selectExpr(
        "*",
        f"explode(sequence(1, least(char_length(query_text), {max_prefix_length}))) AS typed_length",
    ).selectExpr("left(query_text, typed_length) AS typed", "query_text", "searchers")
    ranked = top_k(prefixes, k, [desc("searchers"), "query_text"], ["typed"])
    return ranked.selectExpr("typed", "query_text", "place", "searchers")


def find_reformulations(
    sessionized_searches: DataFrame, k: int = 5, min_searchers: int = MIN_SEARCHERS
) -> DataFrame:
    """For each query, return the top ``k`` other queries that directly follow it in a session, by distinct users.

    Duplicate log entries count once. Searches with no session or timestamp cannot be ordered and are dropped.
    """
    valid_searches = drop_null_keys(
        with_query_text(sessionized_searches), ["sitting_no", "search_date"]
    )
    deduplicated = valid_searches.groupBy(
        "sitting_no", "user_id", "search_date", "query_text"
    ).agg(*named_exprs(entry_no="min(entry_no)"))
    query_pairs = add_nearest_value(
        deduplicated,
        "query_text",
        "sitting_no",
        ["search_date", "entry_no"],
        "next_query",
        later=True,
    )
    grouped_pairs = query_pairs.filter("query_text != next_query").groupBy(
        "query_text", "next_query"
    )
    frequent_pairs = grouped_pairs.agg(
        *named_exprs(searchers="count(DISTINCT user_id)")
    ).filter(f"searchers >= {min_searchers}")
    return top_k(frequent_pairs, k, [desc("searchers"), "next_query"], ["query_text"])
