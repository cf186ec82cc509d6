"""Segment viewers by viewing habits, using k-means (fixed cluster count) or density-based clustering."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from viewmere.functions.sql import literal, named_exprs
from viewmere.operators.cleaning import drop_undated
from viewmere.operators.components import find_forest_roots
from viewmere.operators.joins import attach_summary, join_dimension
from viewmere.operators.ordering import add_row_number
from viewmere.operators.scaling import scale
from viewmere.workspace import materialize, stage

HABITS = ("log_watches", "completion_rate", "weekend_share", "evening_share")
NO_SEGMENT = -1


def viewing_habits(watches: DataFrame) -> DataFrame:
    """Compute each viewer's log play count, completion rate, and weekend and evening shares from dated plays."""
    return (
        drop_undated(watches)
        .groupBy("user_id")
        .agg(
            *named_exprs(
                log_watches="ln(count(*))",
                completion_rate="count_if(completed = 1) / count(*)",
                weekend_share="count_if(weekday(watch_date) >= 5) / count(*)",
                evening_share="count_if(hour(watch_date) >= 18) / count(*)",
            )
        )
    )


def _smooth_habits(habits: DataFrame, prior_plays: float) -> DataFrame:
    """Add ``steady_<habit>`` columns, smoothed with ``prior_plays`` average plays, and an ``evidence`` weight.

    With a single play a share can only be 0 or 1, so without smoothing such viewers would form spurious clusters.
    """
    volume_col, *share_cols = HABITS
    prior = literal(float(prior_plays))
    with_means = attach_summary(
        habits,
        habits.selectExpr(*(f"avg({name}) AS usual_{name}" for name in share_cols)),
    )
    observed_weight = f"exp({volume_col}) / (exp({volume_col}) + {prior})"
    return with_means.selectExpr(
        *habits.columns,
        f"ln(exp({volume_col}) + {prior}) AS steady_{volume_col}",
        *(
            f"usual_{name} + {observed_weight} * ({name} - usual_{name}) AS steady_{name}"
            for name in share_cols
        ),
        f"pow({observed_weight}, 2) AS evidence",
    )


def _with_standardised_features(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``point``, an array of the z-scores of ``columns``."""
    axes = [f"_axis_{position}" for position in range(len(columns))]
    scaled = scale(
        df.selectExpr("*", *(f"{name} AS {axis}" for name, axis in zip(columns, axes))),
        axes,
    )
    return scaled.selectExpr(*df.columns, f"array({', '.join(axes)}) AS point")


def kmeans_segments(
    df: DataFrame, columns: Sequence[str] = HABITS, k: int = 5, seed: int = 7
) -> DataFrame:
    """Add ``segment``, from 0 to ``k - 1``, by k-means on the standardised columns.

    ``k`` is capped at the number of distinct feature vectors.
    """
    df = materialize(df)
    k = len(df.select(*columns).distinct().take(k))
    if k < 2:
        return df.selectExpr("*", "0 AS segment")
    points = _with_standardised_features(df, columns).withColumn(
        "features", array_to_vector("point")
    )
    model = KMeans(k=k, seed=seed, maxIter=100, tol=5e-3, predictionCol="segment").fit(
        points
    )
    return model.transform(points).select(*df.columns, "segment")


def _find_neighbour_cells(cells: DataFrame, dimensions: int) -> DataFrame:
    """Pair each occupied grid cell with itself and every adjacent occupied cell, as ``near``."""
    neighbour_coords = ", ".join(
        f"corner[{axis}] + step div {3**axis} % 3 - 1" for axis in range(dimensions)
    )
    cell_offsets = cells.selectExpr(
        "*", f"explode(sequence(0, {3**dimensions - 1})) AS step"
    )
    candidates = cell_offsets.selectExpr(
        "cell", f"xxhash64(array({neighbour_coords})) AS near"
    )
    return candidates.join(
        cells.selectExpr(
            "cell AS near", "members AS near_members", "mass AS near_mass"
        ),
        "near",
    )


def _assign_density_peaks(edges: DataFrame, valley_depth: float) -> DataFrame:
    """Assign each ``cell`` to a density peak, returned as ``top``.

    ``edges`` pairs each cell (``spot``) with its adjacent core cells (``near_spot``), both structs of density
    (``height``) and cell id. Hill climbing assigns every cell to a local peak. Then, until convergence, each peak
    merges into the higher peak across its highest saddle, unless the density drop to that saddle exceeds both the
    relative ``valley_depth`` threshold and the Poisson noise.
    """
    is_shallow = f"peak.height - height <= greatest({literal(valley_depth)} * peak.height, 2 * sqrt(peak.height))"
    merge_target = f"max(IF(near_peak > peak AND {is_shallow}, struct(height, near_peak), NULL)).near_peak"
    peaks = find_forest_roots(
        edges.groupBy("spot").agg(*named_exprs(uphill="max(near_spot)"))
    ).toDF("spot", "peak")
    while True:
        merges = materialize(
            edges.filter("is_core")
            .join(peaks, "spot")
            .join(peaks.toDF("near_spot", "near_peak"), "near_spot")
            .selectExpr(
                "peak", "near_peak", "least(spot.height, near_spot.height) AS height"
            )
            .groupBy("peak")
            .agg(*named_exprs(joins=f"coalesce({merge_target}, peak)"))
        )
        if merges.filter("joins != peak").isEmpty():
            return peaks.selectExpr("spot.cell", "peak.cell AS top")
        merged = peaks.join(find_forest_roots(merges).toDF("peak", "top"), "peak")
        peaks = materialize(merged.selectExpr("spot", "top AS peak"))


def density_segments(
    df: DataFrame,
    columns: Sequence[str] = HABITS,
    cell_width: float = 0.35,
    min_share: float = 0.005,
    min_members: int = 4,
    valley_depth: float = 0.2,
    weight: str = "1",
) -> DataFrame:
    """Cluster rows by density, adding ``segment`` (from 0, largest first), ``role`` and ``neighbours``.

    The standardised columns are binned into a grid of ``cell_width``. A row's neighbours are the rows in its own
    and adjacent cells. A row is ``core`` if its neighbour count reaches both ``min_share`` of all rows and
    ``min_members``, ``border`` if it is adjacent to a core cell, and otherwise ``unusual`` (segment -1). Adjacent
    core cells form a segment of arbitrary shape, unless the density between two peaks drops by more than
    ``valley_depth`` times the lower peak. At 1 this behaves like DBSCAN, where a narrow chain of core cells is
    enough to merge two clusters. Density is weighted by ``weight``, and core cells must also meet the threshold
    on this weighted density.

    Only per-cell counts are compared, never rows, so the clustering cost is independent of the number of viewers.
    """
    corner_sql = f"transform(point, x -> floor(x / {literal(cell_width)})) AS corner"
    binned = (
        _with_standardised_features(materialize(df), columns)
        .selectExpr("*", corner_sql)
        .selectExpr("*", "xxhash64(corner) AS cell")
    )
    cells = stage(
        binned.groupBy("cell", "corner").agg(
            *named_exprs(members="count(*)", mass=f"sum({weight})")
        )
    )
    adjacency = materialize(_find_neighbour_cells(cells, len(columns)))

    core_threshold = f"greatest({min_members}, {literal(min_share)} * sum(members))"
    neighbourhood_stats = attach_summary(
        adjacency.groupBy("cell").agg(
            *named_exprs(neighbours="sum(near_members)", mass="sum(near_mass)")
        ),
        cells.select(
            *named_exprs(needed=core_threshold, mean_weight="sum(mass) / sum(members)")
        ),
    ).selectExpr("*", "round(mass / mean_weight, 6) AS height")
    density_exprs = named_exprs(
        spot="struct(height, cell)", is_core="least(height, neighbours) >= needed"
    )
    density = stage(neighbourhood_stats.select("cell", "neighbours", *density_exprs))
    core_cells = density.filter("is_core").selectExpr(
        "cell AS near", "spot AS near_spot"
    )
    cell_peaks = _assign_density_peaks(
        materialize(adjacency.join(core_cells, "near").join(density, "cell")),
        valley_depth,
    )

    cluster_sizes = (
        cell_peaks.join(cells, "cell")
        .groupBy("top")
        .agg(*named_exprs(size="sum(members)"))
    )
    ranked = cell_peaks.join(
        add_row_number(cluster_sizes, [desc("size"), "top"]), "top"
    )
    labels = density.join(ranked, "cell", "left").selectExpr(
        "cell",
        f"CAST(coalesce(place - 1, {NO_SEGMENT}) AS INT) AS segment",
        "CASE WHEN is_core THEN 'core' WHEN place IS NOT NULL THEN 'border' ELSE 'unusual' END AS role",
        "neighbours",
    )
    return join_dimension(binned, stage(labels), "cell").select(
        *df.columns, "segment", "role", "neighbours"
    )


def segment_by_habit_density(habits: DataFrame, prior_plays: float = 5) -> DataFrame:
    """Apply :func:`density_segments` to smoothed :func:`viewing_habits`.

    Viewers with few plays are down-weighted so that they do not form segments of their own.
    """
    smoothed_cols = [f"steady_{name}" for name in HABITS]
    viewers = _smooth_habits(materialize(habits), prior_plays)
    return density_segments(
        viewers, smoothed_cols, cell_width=0.4, weight="evidence"
    ).drop(*smoothed_cols, "evidence")
