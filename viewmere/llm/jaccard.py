"""Exact Jaccard similarity self-join on word shingles, using grouped prefix filtering.

Shingles are sorted by ascending frequency, so two similar sets must have overlapping *prefixes*. Documents with the
same prefix and size form a *group*. Candidate pairs are filtered at the group level before their members are expanded
and verified (Bouros, Ge and Mamoulis, "Spatio-Textual Similarity Joins", 2012).

Document pairs are never materialized as rows. Groups are partitioned by ``family``, the first document that contains
any of their prefix passages, and each group probes the families in which its prefix could match. A family (the build
side, ``host``) and the sets probing it (the probe side, ``is_guest``) are split into tiles of bounded size. Each tile
returns one row per linked set, with its link count and one edge for computing connected components.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from viewmere.functions.sql import named_exprs
from viewmere.llm.arrays import find_sorted
from viewmere.llm.corpus import select_bodies, exclude_documents
from viewmere.llm.shingles import ShardingConfig, find_shared_passages
from viewmere.operators.components import connected_components
from viewmere.operators.joins import join_dimension
from viewmere.workspace import repartition_across_cores, stage

# A set's load is its passage count plus this fixed overhead, which limits a tile to roughly a thousand sets per side.
_SET_LOAD = 256
_TILE_LOAD = 1 << 18
_COLUMN_BATCH_SIZE = 2048
_TILE_COLUMNS = (
    "set_id",
    "family",
    "core",
    "copies",
    "size",
    "prefix_group",
    "passages",
    "weights",
    "reaches",
)


def _jaccard_predicate_sql(
    overlap: str, size: str, other_size: str, threshold: Fraction
) -> str:
    return f"{threshold.denominator} * {overlap} >= {threshold.numerator} * ({size} + {other_size} - {overlap})"


def _build_prefix_profiles(
    sizes: DataFrame, passages: DataFrame, threshold: Fraction
) -> DataFrame:
    """Build a profile, with passages sorted rarest first, for each document with enough shared shingles to match.

    A passage's ``reach`` is the maximum size of a set that could still meet the threshold if this were the first
    common passage. The prefix consists of the passages whose remaining weight is still enough to meet the threshold.
    """
    num = threshold.numerator
    denom = threshold.denominator
    suffix_weight = "sum(weight) OVER (PARTITION BY doc_id ORDER BY holders DESC, passage DESC ROWS UNBOUNDED PRECEDING)"
    weighted = passages.selectExpr("*", f"{suffix_weight} AS rest").join(
        sizes, "doc_id"
    )
    entry = f"struct(holders, passage, weight, leader, rest, rest * {num + denom} DIV {num} - size AS reach)"
    per_doc = weighted.groupBy("doc_id", "size").agg(
        *named_exprs(shared="max(rest)", entries=f"collect_list({entry})")
    )
    ordered = per_doc.filter(f"{denom} * shared >= {num} * size").selectExpr(
        "doc_id", "size", "shared", "sort_array(entries) AS entries"
    )
    with_prefix = ordered.selectExpr(
        "*", f"filter(entries, entry -> {denom} * entry.rest >= {num} * size) AS prefix"
    )
    return with_prefix.selectExpr(
        "doc_id",
        "unhex(sha2(to_json(struct(size, entries.passage)), 256)) AS set_key",
        "size",
        "shared",
        "entries[0].holders AS fewest_holders",
        "xxhash64(size, prefix.passage, prefix.reach) AS prefix_group",
        "array_min(prefix.leader) AS family",
        "entries.passage AS passages",
        "entries.weight AS weights",
        "prefix.reach AS reaches",
    )


def _deduplicate_sets(
    profiles: DataFrame, threshold: Fraction, count_links: bool, tile_load: int
) -> DataFrame:
    """Collapse documents with the same size and passages, and thus the same links, into one row counting ``copies``.

    When a family exceeds one tile, the sets close to its center (its most representative set) are flagged as ``core``.
    Core sets need no pairwise comparison, so a hot group of duplicates takes linear time. For connectivity, they only
    need to link to the center. When counting links, they must be within half the distance threshold of it: Jaccard
    distance is a metric, so the triangle inequality then guarantees that every pair links.
    """
    sets = profiles.groupBy(*profiles.drop("doc_id").columns).agg(
        *named_exprs(set_id="min(doc_id)", copies="count(*)")
    )
    sets = stage(sets.selectExpr("*", f"size(passages) + {_SET_LOAD} AS load"))
    center = "max_by(struct(size, shared, passages), struct(shared / size, fewest_holders * size, set_id))"
    oversized = (
        sets.groupBy("family")
        .agg(*named_exprs(load="sum(load)", centre=center))
        .filter(f"load > {tile_load}")
    )
    with_center = join_dimension(
        sets, oversized.drop("load"), "family", "left"
    ).selectExpr("*", "array_except(passages, centre.passages) AS apart")
    overlap = "aggregate(apart, shared, (rest, one) -> rest - weights[CAST(array_position(passages, one) AS INT) - 1])"
    center_size, core_threshold = (
        ("centre.shared", (1 + threshold) / 2)
        if count_links
        else ("centre.size", threshold)
    )
    is_core = _jaccard_predicate_sql("overlap", "size", center_size, core_threshold)
    return with_center.selectExpr("*", f"{overlap} AS overlap").selectExpr(
        *sets.columns, f"({is_core}) IS TRUE AS core"
    )


def _find_candidate_families(sets: DataFrame) -> DataFrame:
    """For each prefix group, find the families (its own or those with a lower ID) that could contain a match."""
    groups = sets.selectExpr(
        "prefix_group",
        "family",
        "size",
        "slice(passages, 1, size(reaches)) AS prefix",
        "reaches",
    )
    entries = groups.distinct().selectExpr(
        "prefix_group",
        "family",
        "size",
        "inline(arrays_zip(prefix, reaches)) AS (passage, reach)",
    )
    index = entries.groupBy("passage", *named_exprs(host="family")).agg(
        *named_exprs(smallest="min(size)", furthest="max(reach)")
    )
    candidates = join_dimension(entries, index, "passage").filter(
        "host <= family AND smallest <= reach AND size <= furthest"
    )
    return candidates.select("prefix_group", "host").distinct()


def _tiles(sets: DataFrame, tile_load: int) -> DataFrame:
    """Hash each family's build side into rows and its probe side into columns, so each pair is in exactly one tile."""
    probe = join_dimension(sets, _find_candidate_families(sets), "prefix_group").filter(
        "host < family OR NOT core"
    )
    probe = probe.selectExpr(*_TILE_COLUMNS, "load", "host", "true AS is_guest")
    both_sides = stage(
        probe.unionByName(
            sets.selectExpr(
                *_TILE_COLUMNS, "load", "family AS host", "false AS is_guest"
            )
        )
    )
    grids = both_sides.groupBy("host").agg(
        *named_exprs(
            n_rows=f"ceil(sum(IF(is_guest, 0, load)) / {tile_load})",
            n_columns=f"ceil(sum(IF(is_guest, load, 0)) / {tile_load})",
            alone="min(set_id) = max(set_id)",
        )
    )
    replicated = join_dimension(
        both_sides, grids.filter("n_columns > 0 AND NOT alone"), "host"
    ).selectExpr(
        "*", "explode(sequence(0, IF(is_guest, n_rows, n_columns) - 1)) AS across"
    )
    return replicated.selectExpr(
        *_TILE_COLUMNS,
        "is_guest",
        "host",
        "IF(is_guest, across, pmod(xxhash64(set_id), n_rows)) AS tile_row",
        "IF(is_guest, pmod(xxhash64(set_id), n_columns), across) AS tile_column",
    )


class _TileSide:
    """The build or probe side of a tile, with set passages and group prefixes stored as sparse matrices."""

    def __init__(self, rows: pa.Table):
        columns = {name: rows[name].combine_chunks() for name in _TILE_COLUMNS}
        self.ids, self.families, self.core, self.copies, self.sizes, groups = (
            columns[name].to_numpy(zero_copy_only=False) for name in _TILE_COLUMNS[:6]
        )
        passages, weights, size_bounds = (
            columns[name].flatten().to_numpy() for name in _TILE_COLUMNS[6:]
        )
        lengths, prefix_lengths = (
            columns[name].value_lengths().to_numpy() for name in ("passages", "reaches")
        )
        row_indices = np.arange(len(lengths)).repeat(lengths)
        self.entries = row_indices, passages, weights

        _, representatives, self.groups = np.unique(
            groups, return_index=True, return_inverse=True
        )
        self.group_sizes = self.sizes[representatives]
        self.group_reaches = size_bounds[np.cumsum(prefix_lengths) - prefix_lengths][
            representatives
        ]
        prefix_ends = np.zeros(len(lengths), np.int64)
        prefix_ends[representatives] = (np.cumsum(lengths) - lengths + prefix_lengths)[
            representatives
        ]
        in_prefix = np.arange(len(row_indices)) < prefix_ends[row_indices]
        self.prefixes = (
            self.groups[row_indices[in_prefix]],
            passages[in_prefix],
            weights[in_prefix],
        )

    def entries_of(self, chosen: np.ndarray) -> tuple[np.ndarray, ...]:
        return tuple(column[chosen[self.entries[0]]] for column in self.entries)


def _pairwise_overlap_weights(
    left: tuple[np.ndarray, ...], right: tuple[np.ndarray, ...], shape: tuple[int, int]
) -> np.ndarray:
    """Compute the overlap weight for every pair of rows from two sparse (row, passage, weight) matrices."""
    common_passages = np.intersect1d(left[1], right[1])
    overlaps = np.zeros(shape)
    for start in range(0, len(common_passages), _COLUMN_BATCH_SIZE):
        columns = common_passages[start : start + _COLUMN_BATCH_SIZE]
        dense = [np.zeros((n_rows, len(columns))) for n_rows in shape]
        for matrix, (rows, passages, weights) in zip(dense, (left, right)):
            found, column_indices = find_sorted(columns, passages)
            matrix[rows[found], column_indices] = weights[found]
        overlaps += dense[0] @ np.sign(dense[1]).T
    return overlaps.astype(np.int64)


def _connected_components(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node with the lowest node index in its connected component."""
    roots = np.arange(n_nodes)
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _join_tile(threshold: Fraction, tile: pa.Table) -> pa.Table:
    """Filter the tile's group pairs by prefix and size, expand them to candidate set pairs, and verify each pair."""
    is_probe = tile["is_guest"].to_numpy()
    probe = _TileSide(tile.filter(is_probe))
    build = _TileSide(tile.filter(~is_probe))
    group_mask = (
        _pairwise_overlap_weights(
            probe.prefixes,
            build.prefixes,
            (len(probe.group_sizes), len(build.group_sizes)),
        )
        > 0
    )
    group_mask &= (probe.group_sizes[:, None] <= build.group_reaches) & (
        probe.group_reaches[:, None] >= build.group_sizes
    )

    # Non-core sets in the same family appear on both sides of the join, so keep only one ordering of each pair.
    is_canonical = (
        (probe.families[:, None] != build.families)
        | build.core
        | (probe.ids[:, None] > build.ids)
    )
    candidates = group_mask[np.ix_(probe.groups, build.groups)] & is_canonical
    entries = probe.entries_of(candidates.any(axis=1)), build.entries_of(
        candidates.any(axis=0)
    )
    overlaps = _pairwise_overlap_weights(*entries, candidates.shape)
    unions = probe.sizes[:, None] + build.sizes - overlaps
    is_linked = candidates & (
        threshold.denominator * overlaps >= threshold.numerator * unions
    )

    ids, nodes = np.unique(np.concatenate([probe.ids, build.ids]), return_inverse=True)
    link_counts = np.zeros(len(ids), np.int64)
    np.add.at(
        link_counts,
        nodes,
        np.concatenate([is_linked @ build.copies, probe.copies @ is_linked]),
    )
    probe_indices, build_indices = np.nonzero(is_linked)
    roots = _connected_components(
        len(ids), nodes[probe_indices], nodes[len(probe.ids) + build_indices]
    )
    return pa.table(
        {"set_id": ids, "towards": ids[roots], "n_links": link_counts}
    ).filter(link_counts > 0)


def _compute_links(sets: DataFrame, threshold: Fraction, tile_load: int) -> DataFrame:
    """Compute partial link counts per set, each with an edge (``towards``) to a set in the same component."""
    tile_keys = ("host", "tile_row", "tile_column")
    tiles = repartition_across_cores(_tiles(sets, tile_load), *tile_keys).groupBy(
        *tile_keys
    )
    verified = tiles.applyInArrow(
        lambda rows: _join_tile(threshold, rows),
        "set_id long, towards long, n_links long",
    )
    cores = (
        sets.filter("core")
        .groupBy("family")
        .agg(*named_exprs(towards="min(set_id)", members="sum(copies)"))
    )
    core_links = join_dimension(sets.filter("core"), cores, "family").selectExpr(
        "set_id", "towards", "members - copies AS n_links"
    )
    duplicates = sets.filter(
        f"copies > 1 AND {_jaccard_predicate_sql('shared', 'size', 'size', threshold)}"
    )
    duplicate_links = duplicates.selectExpr(
        "set_id", "set_id AS towards", "copies - 1 AS n_links"
    )
    return verified.unionByName(core_links).unionByName(duplicate_links)


def jaccard_components(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_size: int = 5,
    count_links: bool = True,
    sharding: ShardingConfig = ShardingConfig(),
    tile_load: int = _TILE_LOAD,
) -> DataFrame:
    """Cluster near-duplicates and return ``n_shingles``, ``component_id`` and ``n_links`` for each document.

    Texts are split on ASCII whitespace, with A-Z lowercased, and converted to sets of ``shingle_size``-word shingles;
    a shorter text is a single shingle. Two documents are linked if their Jaccard similarity is at least ``threshold``.
    The comparison uses integer arithmetic, so pairs exactly at the threshold are included. ``component_id`` is the
    lowest document ID in the connected component.

    Null, empty and blank texts have no links, and long texts are not truncated. Rows with a null ID are dropped, the
    rest are deduplicated by ID, and extra columns are ignored. Empty input returns an empty DataFrame.

    ``sharding`` and ``tile_load`` bound per-task memory and never affect the result. Disabling ``count_links`` omits
    ``n_links`` and gives the same components at lower cost for large groups of loosely similar documents.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    min_similarity = Fraction(threshold).limit_denominator(10**6)
    sizes, passages = find_shared_passages(select_bodies(docs), shingle_size, sharding)
    profiles = stage(_build_prefix_profiles(sizes, passages, min_similarity))
    sets = stage(_deduplicate_sets(profiles, min_similarity, count_links, tile_load))
    links = stage(_compute_links(sets, min_similarity, tile_load))

    roots = connected_components(links.select("set_id", "towards")).withColumnRenamed(
        "node", "set_id"
    )
    linked_sets = (
        links.groupBy("set_id")
        .agg(*named_exprs(n_links="sum(n_links)"))
        .join(roots, "set_id", "left")
    )
    linked_sets = linked_sets.join(sets.select("set_id", "set_key"), "set_id")
    members = join_dimension(
        profiles.select("doc_id", "set_key"), linked_sets, "set_key"
    )
    count_exprs = ["coalesce(n_links, 0) AS n_links"] if count_links else []
    return sizes.join(members, "doc_id", "left").selectExpr(
        "doc_id",
        "size AS n_shingles",
        "coalesce(root, set_id, doc_id) AS component_id",
        *count_exprs,
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, shingle_size: int = 5
) -> DataFrame:
    """Keep the lowest-ID document in each component from :func:`jaccard_components`, preserving all columns."""
    components = jaccard_components(docs, threshold, shingle_size, count_links=False)
    return exclude_documents(docs, components.filter("doc_id != component_id"))
