"""Recommend unwatched titles using a per-viewer genre mixture model."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from viewmere.functions.sql import literal, named_exprs
from viewmere.operators.joins import attach_attributes, attach_summary, join_dimension
from viewmere.operators.ordering import add_row_number, top_k
from viewmere.workspace import materialize, repartition_across_cores, stage

# Keys of the candidate pools (the ``shelf`` column). A title is in the catalogue-wide pool and in its genre's pool.
_CATALOGUE_KEY_SQL = "'catalogue'"
_GENRE_KEY_SQL = "concat('genre:', genre)"
# Split each viewer's candidate positions into blocks of this size to avoid partition skew from shared accounts.
_BLOCK_SIZE = 256


def recommend_titles(
    watches: DataFrame, movies: DataFrame, k: int = 10, prior_weight: float = 4.0
) -> DataFrame:
    """Return the ``k`` unwatched titles that each viewer is most likely to watch next.

    The mixture weights each genre by the number of its titles the viewer has watched, and the whole catalogue by
    the pseudo-count ``prior_weight``. Within each of these candidate pools, titles are weighted by viewer count.
    ``score`` is the resulting probability.

    The ranking within a pool is the same for all viewers, so the best unwatched titles are among its top
    ``k + n``, where ``n`` is the number the viewer has watched in that pool. The results are therefore exact
    without a viewer-title cross join, and the cost is proportional to the size of the watch history.
    """
    watched = attach_attributes(
        watches.select("user_id", "movie_id").distinct(), movies, "movie_id", ["genre"]
    )
    watched = materialize(watched)
    pool_watches = watched.selectExpr(
        "*", f"explode(array({_CATALOGUE_KEY_SQL}, {_GENRE_KEY_SQL})) AS shelf"
    ).filter("shelf IS NOT NULL")

    viewer_counts = pool_watches.groupBy("shelf", "movie_id").agg(
        *named_exprs(viewers="count(*)")
    )
    ranked = add_row_number(
        viewer_counts, [desc("viewers"), "movie_id"], ["shelf"], "position"
    )
    with_totals = join_dimension(
        ranked,
        pool_watches.groupBy("shelf").agg(*named_exprs(shelf_viewers="count(*)")),
        "shelf",
    )
    title_shares = attach_summary(
        with_totals, watched.selectExpr("count(*) AS all_viewers")
    ).selectExpr(
        "shelf",
        "position",
        "movie_id",
        f"IF(shelf = {_CATALOGUE_KEY_SQL}, 0D, viewers / shelf_viewers) AS genre_share",
        "viewers / all_viewers AS catalogue_share",
    )

    candidate_blocks = (
        pool_watches.groupBy("user_id", "shelf")
        .agg(*named_exprs(watched="count(*)"))
        .selectExpr("*", "max(watched) OVER (PARTITION BY user_id) AS watched_in_all")
        .selectExpr(
            "*", f"explode(sequence(1L, watched + {k}, {_BLOCK_SIZE})) AS start"
        )
    )
    candidate_positions = repartition_across_cores(
        candidate_blocks, "user_id", "start"
    ).selectExpr(
        "*",
        f"explode(sequence(start, least(start + {_BLOCK_SIZE - 1}, watched + {k}))) AS position",
    )
    prior = literal(float(prior_weight))
    probability_sql = f"(watched * genre_share + {prior} * catalogue_share) / (watched_in_all + {prior})"
    scores = (
        join_dimension(candidate_positions, stage(title_shares), ["shelf", "position"])
        .groupBy("user_id", "movie_id")
        .agg(*named_exprs(score=f"max({probability_sql})"))
        .join(watched, ["user_id", "movie_id"], "left_anti")
    )
    recommendations = top_k(scores, k, [desc("score"), "movie_id"], ["user_id"])
    return recommendations.select("user_id", "place", "movie_id", "score")
