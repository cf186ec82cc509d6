"""Exact top-k title similarity, based on audience overlap or catalogue attributes."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, desc_nulls_last

from viewmere.config import SCORE_DECIMALS
from viewmere.functions.numbers import round_score
from viewmere.functions.sql import literal, named_exprs, quoted
from viewmere.operators.joins import join_dimension
from viewmere.operators.ordering import top_k
from viewmere.workspace import materialize, repartition_across_cores, stage

CATALOGUE_ATTRIBUTES = (
    "content_type",
    "genre",
    "genre_secondary",
    "content_rating",
    "language",
    "country_of_origin",
)


def _count_shared_viewers(views: DataFrame) -> DataFrame:
    """Compute the non-zero entries above the diagonal of the title co-occurrence matrix.

    In ``views``, ``code`` identifies the title and ``slices`` is the number of hash buckets for the user's history.
    Each pair of slices is one unit of work, distributed across the cluster and aggregated map-side before the shuffle.
    """
    slices = views.groupBy(
        "user_id", "slices", *named_exprs(slice="pmod(xxhash64(code), slices)")
    ).agg(*named_exprs(titles="collect_list(code)"))
    replicated_slices = slices.selectExpr(
        "*", "explode(sequence(0L, slices - 1)) AS other"
    ).selectExpr(
        "user_id",
        "least(slice, other) AS near",
        "greatest(slice, other) AS far",
        "slice",
        "titles",
    )
    return (
        repartition_across_cores(replicated_slices, "user_id", "near", "far")
        .groupBy("user_id", "near", "far")
        .agg(
            *named_exprs(
                rows="min_by(titles, slice)",
                columns="max_by(titles, slice)",
                sides="count(*)",
            )
        )
        .filter("near = far OR sides = 2")
        .selectExpr("near = far AS diagonal", "columns", "explode(rows) AS a")
        .selectExpr("diagonal", "a", "explode(columns) AS b")
        .filter("a < b OR NOT diagonal")
        .groupBy(*named_exprs(low="least(a, b)", high="greatest(a, b)"))
        .agg(*named_exprs(counted="count(*)"))
    )


def _prune_candidates(candidates: DataFrame, k: int, tolerance: float) -> DataFrame:
    """Keep candidates that can reach the top ``k`` per ``signature``, given that scores within ``tolerance`` may tie."""
    candidates = top_k(
        candidates, k, ["similar_movie_id"], ["signature", "strength"]
    ).drop("place")
    top_candidates = top_k(candidates, k, [desc("strength")], ["signature"])
    thresholds = top_candidates.groupBy("signature").agg(
        *named_exprs(bar="min(strength)")
    )
    return (
        join_dimension(candidates, thresholds, "signature")
        .filter(f"strength >= bar - {literal(tolerance)}")
        .drop("bar")
    )


def _build_broad_account_pairs(
    audiences: DataFrame, k: int, min_common: int, slice_size: int, tolerance: float
) -> DataFrame:
    """Build title pairs that could reach the top ``k`` on broad accounts alone, with their shared account counts.

    Titles with the same set of broad (high-volume) accounts share a ``signature``. Only signatures are paired, and
    within a signature only the titles with the smallest audiences can be a top match.
    """
    titles = audiences.filter(f"size(broad) >= {min_common}")
    signatures = materialize(
        titles.groupBy("broad").agg(*named_exprs(signature="min(code)"))
    )
    titles = materialize(join_dimension(titles, signatures, "broad").drop("broad"))
    views = signatures.selectExpr("explode(broad) AS user_id", "signature AS code")
    slice_counts = views.groupBy("user_id").agg(
        *named_exprs(slices=f"ceil(count(*) / {slice_size})")
    )
    overlaps = (
        _count_shared_viewers(join_dimension(views, slice_counts, "user_id"))
        .filter(f"counted >= {min_common}")
        .selectExpr("stack(2, low, high, high, low) AS (asking, signature)", "counted")
        .union(signatures.selectExpr("signature", "signature", "size(broad)"))
    )
    weighted_titles = titles.selectExpr(
        "signature",
        "movie_id AS similar_movie_id",
        "size AS other",
        "1 / sqrt(size) AS strength",
    )
    candidates = join_dimension(
        overlaps, _prune_candidates(weighted_titles, k + 1, tolerance), "signature"
    ).selectExpr(
        "asking AS signature",
        "similar_movie_id",
        "other",
        "counted",
        "counted * strength AS strength",
    )
    pairs = join_dimension(
        titles, _prune_candidates(candidates, k + 1, tolerance), "signature"
    ).filter("movie_id != similar_movie_id")
    return pairs.selectExpr(
        "movie_id", "similar_movie_id", "counted", "double(size) * other AS sizes"
    )


def _build_candidate_pairs(
    watches: DataFrame, k: int, min_common: int, slice_size: int
) -> DataFrame:
    """Build candidate pairs in both directions, with common viewers and the product of audience sizes (``sizes``)."""
    views = materialize(watches.select("user_id", "movie_id").distinct())
    broad_threshold = math.sqrt(views.count())
    views_with_counts = join_dimension(
        views,
        stage(views.groupBy("user_id").agg(*named_exprs(titles="count(*)"))),
        "user_id",
    )
    broad_accounts_expr = (
        f"sort_array(collect_list(IF(titles > {broad_threshold}, user_id, NULL)))"
    )
    # code % base encodes the title's broad account count (capped at min_common), so most pairs are pruned before joining.
    base = min_common + 1
    audiences = stage(
        views_with_counts.groupBy("movie_id")
        .agg(*named_exprs(size="count(*)", broad=broad_accounts_expr))
        .filter(f"size >= {min_common}")
        .selectExpr(
            "*",
            f"monotonically_increasing_id() * {base} + least(size(broad), {min_common}) AS code",
        )
    )
    regular_views = join_dimension(
        views_with_counts.filter(f"titles > 1 AND titles <= {broad_threshold}"),
        audiences,
        "movie_id",
    )
    pairs = _count_shared_viewers(
        regular_views.selectExpr(
            "user_id", "code", f"ceil(titles / {slice_size}) AS slices"
        )
    )
    pairs = pairs.filter(
        f"counted + least(low % {base}, high % {base}) >= {min_common}"
    )
    for side in ("low", "high"):
        pairs = join_dimension(
            pairs,
            audiences.toDF(f"{side}_id", f"{side}_size", f"{side}_broad", side),
            side,
        )
    pairs = pairs.selectExpr(
        "stack(2, low_id, high_id, high_id, low_id) AS (movie_id, similar_movie_id)",
        "counted + size(array_intersect(low_broad, high_broad)) AS common_viewers",
        "double(low_size) * high_size AS sizes",
    ).filter(f"common_viewers >= {min_common}")
    if audiences.filter(f"size(broad) >= {min_common}").isEmpty():
        return pairs
    broad_pairs = _build_broad_account_pairs(
        audiences, k, min_common, slice_size, 2 * broad_threshold / 10**SCORE_DECIMALS
    )
    grouped_pairs = pairs.union(broad_pairs).groupBy(
        "movie_id", "similar_movie_id", "sizes"
    )
    return grouped_pairs.agg(*named_exprs(common_viewers="max(common_viewers)"))


def find_co_watched_titles(
    watches: DataFrame, k: int = 10, min_common: int = 3, slice_size: int = 256
) -> DataFrame:
    """Return each title's top ``k`` matches by audience cosine similarity, without sampling viewers.

    The cost is that of a sparse matrix product, which would be dominated by *broad* accounts: those whose title count
    exceeds the square root of all distinct views. To avoid this skew, they are excluded from title pair generation
    and stored as an array on each title instead; their number is below that same square root. Other long histories
    are split into slices of about ``slice_size`` titles, so that no history has to fit in one task.
    """
    pairs = _build_candidate_pairs(watches, k, min_common, slice_size)
    scored = pairs.selectExpr("*", "common_viewers / sqrt(sizes) AS similarity")
    ranked = top_k(
        scored, k, [round_score("similarity").desc(), "similar_movie_id"], ["movie_id"]
    )
    return ranked.select(
        "movie_id", "similar_movie_id", "place", "common_viewers", "similarity"
    )


def find_similar_by_attributes(
    movies: DataFrame,
    k: int = 5,
    attributes: Sequence[str] = CATALOGUE_ATTRIBUTES,
    tiebreaker: str = "imdb_rating",
) -> DataFrame:
    """Return each title's top ``k`` matches by number of shared attributes, then by descending ``tiebreaker``.

    Uses blocking to avoid pairwise comparison. For each attribute subset, titles with equal values form a block.
    Only a block's top ``k + 1`` titles are candidates, since each matches on that subset at least and outranks
    the rest of the block on ties. Titles with identical attributes are processed as one group.
    """
    tiebreak_order = [desc_nulls_last("merit"), "similar_movie_id"]
    # Prefix each value with its attribute index and length so that concatenated keys cannot collide.
    encoded_attributes = ", ".join(
        f"concat('{i}:', length({quoted(c)}), ':', {quoted(c)})"
        for i, c in enumerate(attributes)
    )
    titles = movies.selectExpr(
        "movie_id", f"{tiebreaker} AS merit", f"array({encoded_attributes}) AS traits"
    )
    titles = materialize(titles.selectExpr("*", "concat_ws('', traits) AS kind"))

    def explode_blocking_keys(df: DataFrame) -> DataFrame:
        key_parts = ", ".join(
            f"IF(subset & {2**i} = 0, '', traits[{i}])" for i in range(len(attributes))
        )
        subsets = repartition_across_cores(df, "kind").selectExpr(
            "*", f"explode(sequence(1, {2 ** len(attributes) - 1})) AS subset"
        )
        return subsets.selectExpr(
            "* EXCEPT (traits)", f"concat({key_parts}) AS shelf"
        ).filter("shelf IS NOT NULL")

    top_per_group = top_k(
        titles.withColumnRenamed("movie_id", "similar_movie_id"),
        k + 1,
        tiebreak_order,
        ["kind"],
    )
    top_per_block = top_k(
        explode_blocking_keys(top_per_group), k + 1, tiebreak_order, ["shelf"]
    ).select("shelf", "merit", "similar_movie_id")
    # Force a sort-merge join: Spark's size estimate ignores the exploded rows, so it must not broadcast either side.
    matches = (
        join_dimension(
            explode_blocking_keys(
                top_per_group.filter("place = 1").select("kind", "traits")
            ),
            top_per_block.hint("merge"),
            "shelf",
        )
        .groupBy("kind", "similar_movie_id", "merit")
        .agg(*named_exprs(shared_attributes="max(bit_count(subset))"))
    )
    similarity_order = [desc("shared_attributes"), *tiebreak_order]
    candidates = top_k(matches, k + 1, similarity_order, ["kind"]).drop("place")
    pairs = join_dimension(
        titles.select("movie_id", "kind"), candidates, "kind"
    ).filter("movie_id != similar_movie_id")
    return top_k(pairs, k, similarity_order, ["movie_id"]).selectExpr(
        "movie_id", "similar_movie_id", "place", "shared_attributes"
    )
