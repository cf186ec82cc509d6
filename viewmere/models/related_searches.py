"""Suggest related queries using word embeddings learned from users' consecutive searches."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, desc, explode

from viewmere.functions.sql import named_exprs
from viewmere.functions.text import words
from viewmere.operators.joins import attach_summary, join_dimension
from viewmere.operators.ordering import add_row_number, top_k
from viewmere.operators.searches import MIN_SEARCHERS, with_query_text
from viewmere.workspace import materialize

CONTEXT_WORDS = 5
EMBEDDING_DIMENSIONS = 64
# Co-occurrence count at which the similarity of two words is shrunk by half.
_AFFINITY_SHRINKAGE = 5


def build_search_histories(searches: DataFrame) -> DataFrame:
    """Return each user's distinct queries, with the earliest search time as ``first_asked``."""
    return (
        with_query_text(searches)
        .groupBy("user_id", "query_text")
        .agg(*named_exprs(first_asked="min(search_date)"))
    )


def count_cooccurrences(histories: DataFrame, block_size: int = 4096) -> DataFrame:
    """Count co-occurrences (``together``) of each ``word`` and ``context``, treating each history as one document.

    Tokens are numbered and split into overlapping blocks, so that no task holds a shared account's whole history.
    """
    tokenised = histories.filter("user_id IS NOT NULL").withColumn(
        "words", array_distinct(words("query_text"))
    )
    tokens = tokenised.selectExpr(
        "user_id",
        "first_asked",
        "xxhash64(query_text) AS query",
        "posexplode(words) AS (position, word)",
    )
    primary_block = f"place DIV {block_size}"
    overlap_block = f"greatest(place - {CONTEXT_WORDS}, 0) DIV {block_size}"
    block_window = "OVER (PARTITION BY user_id, block ORDER BY place)"
    next_words_sql = ", ".join(
        f"lead(word, {offset}) {block_window}" for offset in range(1, CONTEXT_WORDS + 1)
    )
    return (
        add_row_number(tokens, ["first_asked", "query", "position"], ["user_id"])
        .selectExpr(
            "user_id",
            "place",
            "word",
            f"explode(sequence({overlap_block}, {primary_block})) AS block",
        )
        .selectExpr(
            f"IF(block = {primary_block}, word, NULL) AS earlier",
            f"array({next_words_sql}) AS following",
        )
        .selectExpr("earlier", "explode(following) AS later")
        .filter("earlier != later")
        .selectExpr("stack(2, earlier, later, later, earlier) AS (word, context)")
        .groupBy("word", "context")
        .agg(*named_exprs(together="count(*)"))
    )


def build_word_vectors(cooccurrences: DataFrame) -> DataFrame:
    """Build a unit ``vector`` for each ``word``, such that words with similar contexts have similar vectors.

    Each vector is a random projection of the word's row in the positive pointwise mutual information (PPMI)
    matrix, which word2vec factorises implicitly (Levy and Goldberg, 2014). Unlike MLlib's word2vec, this never
    collects the vocabulary on a single node.
    """
    totals = cooccurrences.groupBy("word").agg(*named_exprs(uses="sum(together)"))
    with_totals = join_dimension(
        join_dimension(cooccurrences, totals, "word"),
        totals.toDF("context", "context_uses"),
        "context",
    )
    pmi_sql = "ln(together / uses * all_uses / context_uses)"
    weighted = attach_summary(
        with_totals, cooccurrences.selectExpr("sum(together) AS all_uses")
    ).selectExpr(
        "word", "xxhash64(context) AS signs", f"{pmi_sql} * log1p(together) AS weight"
    )
    projection_sql = ", ".join(
        f"sum(weight * (2 * bit_get(signs, {axis}) - 1))"
        for axis in range(EMBEDDING_DIMENSIONS)
    )
    return (
        weighted.filter("weight > 0")
        .groupBy("word")
        .agg(*named_exprs(sums=f"array({projection_sql})"))
        .selectExpr(
            "*", "sqrt(aggregate(sums, 0D, (total, x) -> total + x * x)) AS length"
        )
        .selectExpr(
            "word",
            "transform(sums, x -> CAST(try_divide(x, length) AS FLOAT)) AS vector",
        )
    )


def compute_word_affinities(cooccurrences: DataFrame) -> DataFrame:
    """Compute an ``affinity``, always below 1, for each co-occurring pair of ``word`` and ``other``.

    Affinity is the cosine similarity of their vectors, shrunk towards 0 for pairs that rarely co-occur.
    """
    cooccurrences = materialize(cooccurrences)
    vectors = materialize(build_word_vectors(cooccurrences))
    unique_pairs = join_dimension(
        cooccurrences.filter("word < context"), vectors, "word"
    )
    cosine_sql = "aggregate(zip_with(vector, context_vector, (x, y) -> x * y), 0D, (total, x) -> total + x)"
    return (
        join_dimension(
            unique_pairs, vectors.toDF("context", "context_vector"), "context"
        )
        .selectExpr(
            "word AS a",
            "context AS b",
            f"{cosine_sql} * together / (together + {_AFFINITY_SHRINKAGE}) AS affinity",
        )
        .selectExpr("stack(2, a, b, b, a) AS (word, other)", "affinity")
    )


def weight_query_terms(histories: DataFrame) -> DataFrame:
    """Return one row per query and ``word``, with the query's ``searchers`` count and the word's ``salience``.

    Salience is the word's weight in the query's L2-normalised TF-IDF vector, so "best" counts less than "western".
    """
    queries = histories.groupBy("query_text").agg(
        *named_exprs(searchers="count(user_id)")
    )
    terms = queries.withColumn("word", explode(array_distinct(words("query_text"))))
    doc_freqs = attach_summary(
        terms.groupBy("word").count(), queries.selectExpr("count(*) AS all_queries")
    )
    weighted = join_dimension(
        terms,
        doc_freqs.selectExpr("word", "log1p(all_queries / count) AS rarity"),
        "word",
    )
    norm_sql = "sqrt(sum(rarity * rarity) OVER (PARTITION BY query_text))"
    return weighted.selectExpr(
        "query_text", "searchers", "word", f"rarity / {norm_sql} AS salience"
    )


def suggest_queries(
    terms: DataFrame,
    affinities: DataFrame,
    k: int = 5,
    min_searchers: int = MIN_SEARCHERS,
) -> DataFrame:
    """Return the top ``k`` suggestions for each query from :func:`weight_query_terms`.

    A match pairs a query word with a suggestion word. Its score combines their saliences and their affinity (1 for
    the same word), and increases with the suggestion's popularity. Queries from fewer than ``min_searchers`` users
    are never shown to others. A query pair takes the score of its best match, so pruning to the top ``k + 1`` at
    each step is lossless and avoids pairwise query comparisons.
    """

    def get_top_suggestions(
        candidates: DataFrame, key: str, score_sql: str, limit: int
    ) -> DataFrame:
        max_scores = candidates.groupBy(key, "suggestion").agg(
            *named_exprs(score=f"max({score_sql})")
        )
        return top_k(max_scores, limit, [desc("score"), "suggestion"], [key])

    terms = materialize(terms)
    eligible = terms.filter(f"searchers >= {min_searchers}").withColumnRenamed(
        "query_text", "suggestion"
    )
    direct = materialize(
        get_top_suggestions(
            eligible, "word", "salience * sqrt(searchers / (searchers + 1))", k + 1
        ).drop("place")
    )
    indirect = join_dimension(
        affinities, direct.withColumnRenamed("word", "other"), "other"
    ).selectExpr("word", "suggestion", "affinity * score AS score")
    by_word = (
        get_top_suggestions(direct.unionByName(indirect), "word", "score", k + 1)
        .filter("score > 0")
        .drop("place")
    )
    candidates = join_dimension(terms, by_word, "word").filter(
        "suggestion != query_text"
    )
    return get_top_suggestions(candidates, "query_text", "salience * score", k).select(
        "query_text", "place", "suggestion", "score"
    )


def related_searches(
    searches: DataFrame, k: int = 5, min_searchers: int = MIN_SEARCHERS
) -> DataFrame:
    """Learn word embeddings from a search log and suggest ``k`` related queries for each query in it.

    All queries are used for training and receive suggestions, but only those from at least ``min_searchers`` known
    users can be suggested.
    """
    if min_searchers < MIN_SEARCHERS:
        raise ValueError(f"A suggestion needs at least {MIN_SEARCHERS} searchers")
    histories = materialize(build_search_histories(searches))
    return suggest_queries(
        weight_query_terms(histories),
        compute_word_affinities(count_cooccurrences(histories)),
        k,
        min_searchers,
    )
