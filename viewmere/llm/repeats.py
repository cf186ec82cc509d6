"""Exact substring deduplication using suffix arrays, sharded so that equal substrings are co-located.

Each sliding window of ``min_bytes`` bytes has a minimizer (``anchor``): the minimum hash among its substrings of half
that length. Equal windows have equal minimizers, so a window whose minimizer occurs once in the corpus is unique. The
other windows are grouped by their minimizer's partition key (``home``). Adjacent minimizers usually share a key, so
duplicated text is shuffled in long pieces. Identical pieces are deduplicated, and each shard's suffix array then
identifies exactly which of its windows repeat.

Small groups share a shard. A skewed group that exceeds one shard, e.g. for a passage quoted by a third of the corpus,
is split. Its shards find repeats locally, then compare their distinct windows across shards by 128-bit fingerprint.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from viewmere.functions.sql import named_exprs
from viewmere.llm.arrays import (
    batch_by_weight,
    lengths_to_offsets,
    iter_rows,
    run_starts,
)
from viewmere.llm.corpus import select_bodies
from viewmere.llm.suffix_array import (
    permuted_lcp_array,
    suffix_array,
    encode_with_sentinel,
)
from viewmere.operators.joins import join_dimension
from viewmere.workspace import broadcast_if_small, repartition_across_cores, stage

_SHARD_BYTES = 4 << 20
# Groups up to the first fraction of a shard are hashed into shared shards. The second is their average fill factor.
_PACKED_UP_TO, _PACK_FILL = 1 / 16, 1 / 4
# Texts are hashed in blocks of this many windows to fit the CPU cache. Each block can define a partition key.
_BLOCK_BYTES = 1 << 15
_HASH_FACTOR = 0xD1342543DE82EF95


def _doubling_steps(length: int) -> Iterator[int]:
    """Yield the offsets at which to combine neighbouring values until each covers ``length`` positions."""
    covered = 1
    while covered < length:
        yield (step := min(covered, length - covered))
        covered += step


def _find_minimizers(data: bytes, min_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each half-window substring and the position of each window's leftmost minimum hash."""
    minimizer_bytes = (min_bytes + 1) // 2
    hashes = np.frombuffer(data, np.uint8).astype(np.uint64) * np.uint64(_HASH_FACTOR)
    for step in _doubling_steps(minimizer_bytes):
        hashes = (
            hashes[:-step] * np.uint64(pow(_HASH_FACTOR, step, 1 << 64)) + hashes[step:]
        )
    position_mask = np.uint64(0xFFFFFFFF)
    minima = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    for step in _doubling_steps(min_bytes - minimizer_bytes + 1):
        minima = np.minimum(minima[:-step], minima[step:])
    return hashes.view(np.int64), (minima & position_mask).view(np.int64)


def _build_minimizer_runs(
    min_bytes: int, blocks: Sequence[tuple[int, int, bytes]]
) -> pa.RecordBatch:
    """Return the byte range of each run of windows sharing a minimizer, and its count in that run (``places``)."""
    doc_ids, block_starts, contents = zip(*blocks)
    offsets = lengths_to_offsets(map(len, contents))
    hashes, positions = _find_minimizers(b"".join(contents), min_bytes)
    starts = np.union1d(run_starts(positions), offsets[:-1])
    block_idx = np.searchsorted(offsets, starts, "right") - 1
    ends = np.minimum(
        np.append(starts[1:], len(positions)) + min_bytes - 1, offsets[block_idx + 1]
    )
    starts, ends, block_idx = (
        column[ends - starts >= min_bytes] for column in (starts, ends, block_idx)
    )

    minimizers = hashes[positions[starts]]
    first_idx = np.union1d(run_starts(minimizers), run_starts(block_idx))
    counts, block_idx = np.diff(first_idx, append=len(starts)), block_idx[first_idx]
    shifts = (np.array(block_starts) - offsets[:-1])[block_idx]
    return pa.record_batch(
        [
            np.array(doc_ids)[block_idx],
            starts[first_idx] + shifts,
            ends[first_idx + counts - 1] + shifts,
            minimizers[first_idx],
            counts,
        ],
        ["doc_id", "start", "end", "anchor", "places"],
    )


def _scan_minimizers(
    min_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    blocks = (
        (doc_id, offset, body[offset : offset + _BLOCK_BYTES + min_bytes - 1])
        for doc_id, body in iter_rows(batches)
        for offset in range(0, len(body) - min_bytes + 1, _BLOCK_BYTES)
    )
    runs = (
        _build_minimizer_runs(min_bytes, batch)
        for batch in batch_by_weight(blocks, lambda block: len(block[2]), _BLOCK_BYTES)
    )
    return map(pa.concat_batches, batch_by_weight(runs, len, 1 << 16))


def _merge_ranges(ranges: DataFrame, *keys: str) -> DataFrame:
    """Merge adjacent or overlapping byte ranges. The keys include the document, which bounds each window partition."""
    window_spec = f"PARTITION BY {', '.join(keys)} ORDER BY start"
    prev_max_end = f"max(end) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    flagged = ranges.selectExpr(
        *keys, "start", "end", f"IF(start <= {prev_max_end}, NULL, start) AS opening"
    )
    forward_filled = flagged.selectExpr(
        *keys, f"max(opening) OVER ({window_spec}) AS start", "end"
    )
    return forward_filled.groupBy(*keys, "start").agg(*named_exprs(end="max(end)"))


def _find_candidate_pieces(
    bodies: DataFrame, min_bytes: int, max_windows: int
) -> DataFrame:
    """Return the pieces whose minimizers repeat, with their partition keys. A window appears at most once per key."""
    schema = "doc_id long, start long, end long, anchor long, places long"
    runs = stage(bodies.mapInArrow(partial(_scan_minimizers, min_bytes), schema))
    key_expr = f"min(xxhash64(doc_id, start DIV {_BLOCK_BYTES}))"
    partition_keys = (
        runs.groupBy("anchor")
        .agg(*named_exprs(places="sum(places)", home=key_expr))
        .filter("places > 1")
        .drop("places")
    )
    ranges = (
        _merge_ranges(join_dimension(runs, partition_keys, "anchor"), "doc_id", "home")
        .selectExpr(
            "*", f"explode(sequence(start, end - {min_bytes}, {max_windows})) AS cut"
        )
        .selectExpr(
            "doc_id",
            "home",
            "cut AS start",
            f"least(cut + {max_windows + min_bytes - 1}, end) AS end",
        )
    )
    pieces = bodies.join(broadcast_if_small(ranges), "doc_id").selectExpr(
        *ranges.columns,
        "substring(body, CAST(start + 1 AS INT), CAST(end - start AS INT)) AS piece",
    )
    return pieces.selectExpr("*", "unhex(sha2(piece, 256)) AS digest")


def _search_shard(min_bytes: int, shard: pa.Table) -> pa.Table:
    """Return a shard's runs of repeated windows and, if its group is split, each distinct window's fingerprint."""
    pieces = shard["piece"].to_pylist()
    data = b"".join(pieces)
    offsets = lengths_to_offsets(map(len, pieces))
    text = encode_with_sentinel(data)
    suffixes = suffix_array(text)
    class_ids = np.cumsum(
        permuted_lcp_array(text, suffixes)[suffixes] < min_bytes, dtype=np.int32
    )
    is_window = np.zeros(len(text), bool)
    for start, end in zip(offsets, offsets[1:]):
        is_window[start : end - min_bytes + 1] = True
    windows = suffixes[is_window[suffixes]]
    class_starts = run_starts(class_ids[is_window[suffixes]])

    # Pieces with different partition keys can overlap, so exclude self-matches (same document and offset).
    doc_ids = shard["doc_id"].to_numpy()
    shifts = shard["start"].to_numpy() - offsets[:-1]
    piece_idx = np.arange(len(pieces), dtype=np.int32).repeat(np.diff(offsets))[windows]
    location_differs = np.append(
        False,
        (np.diff(doc_ids[piece_idx]) != 0)
        | (np.diff(windows + shifts[piece_idx]) != 0),
    )
    location_differs[class_starts] = False
    is_repeated = np.zeros(len(text), bool)
    is_repeated[windows] = np.logical_or.reduceat(
        location_differs, class_starts
    ).repeat(np.diff(class_starts, append=len(windows)))

    bounds = np.union1d(run_starts(is_repeated), offsets)
    starts = bounds[:-1][is_repeated[bounds[:-1]]]
    lengths = np.diff(bounds)[is_repeated[bounds[:-1]]] + min_bytes - 1
    fingerprints = pa.nulls(len(starts), pa.binary())
    if shard["split"][0].as_py():
        # Seed with the partition key so that fingerprints cannot self-match across keys either.
        distinct = np.sort(windows[class_starts])
        seed = shard["home"][0].as_py() % (1 << 64)
        digests = (
            xxhash.xxh3_128_digest(data[start : start + min_bytes], seed)
            for start in memoryview(distinct)
        )
        buffers = [
            None,
            pa.py_buffer(np.fromiter(digests, "V16", len(distinct)).tobytes()),
        ]
        window_fingerprints = pa.Array.from_buffers(
            pa.binary(16), len(distinct), buffers
        ).cast(pa.binary())
        fingerprints = pa.concat_arrays([fingerprints, window_fingerprints])
        starts = np.append(starts, distinct)
        lengths = np.append(lengths, np.full(len(distinct), min_bytes))

    piece_idx = np.searchsorted(offsets, starts, "right") - 1
    starts = starts + shifts[piece_idx]
    return pa.table(
        {
            "doc_id": doc_ids[piece_idx],
            "start": starts,
            "end": starts + lengths,
            "fingerprint": fingerprints,
        }
    )


def _assign_shards(distinct_pieces: DataFrame, shard_bytes: int) -> DataFrame:
    """Assign a ``shard`` to each distinct piece whose group needs searching. Negative shards hold multiple groups."""
    group_sizes = (
        distinct_pieces.groupBy("home")
        .agg(*named_exprs(load="sum(end - start)", fewest="min(copies)"))
        .filter("fewest = 1")
    )
    is_small = f"load <= {int(shard_bytes * _PACKED_UP_TO)}"
    packed_bytes = (
        group_sizes.filter(is_small).selectExpr("coalesce(sum(load), 0)").first()[0]
    )
    min_buckets = math.ceil(packed_bytes / (shard_bytes * _PACK_FILL))
    n_buckets = max(
        min_buckets,
        int(distinct_pieces.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    shard_expr = f"IF({is_small}, -1 - pmod(home, {n_buckets}), pmod(xxhash64(digest), ceil(load / {shard_bytes}))) AS shard"
    return join_dimension(distinct_pieces, group_sizes, "home").selectExpr(
        "home", "doc_id", "start", shard_expr, f"load > {shard_bytes} AS split"
    )


def _find_repeated_spans(
    bodies: DataFrame, min_bytes: int, shard_bytes: int
) -> DataFrame:
    pieces = stage(
        _find_candidate_pieces(bodies, min_bytes, min(shard_bytes, 2 * _BLOCK_BYTES))
    )
    distinct_pieces = pieces.groupBy("home", "digest").agg(
        *named_exprs(copies="count(*)", first="min(struct(doc_id, start, end))")
    )
    distinct_pieces = stage(
        distinct_pieces.selectExpr("home", "digest", "copies", "first.*")
    )
    duplicate_pieces = join_dimension(
        pieces,
        distinct_pieces.filter("copies > 1").select("home", "digest"),
        ["home", "digest"],
        "left_semi",
    )

    assigned = pieces.drop("digest").join(
        broadcast_if_small(_assign_shards(distinct_pieces, shard_bytes)),
        ["home", "doc_id", "start"],
    )
    shards = repartition_across_cores(
        assigned.selectExpr("* EXCEPT (home)", "IF(shard < 0, 0, home) AS home"),
        "home",
        "shard",
    )
    schema = "doc_id long, start long, end long, fingerprint binary"
    results = stage(
        shards.groupBy("home", "shard").applyInArrow(
            lambda shard: _search_shard(min_bytes, shard), schema
        )
    )

    windows = results.filter("fingerprint IS NOT NULL")
    duplicate_fingerprints = windows.groupBy("fingerprint").count().filter("count > 1")
    ranges = (
        duplicate_pieces,
        results.filter("fingerprint IS NULL"),
        join_dimension(windows, duplicate_fingerprints, "fingerprint", "left_semi"),
    )
    return _merge_ranges(
        reduce(DataFrame.union, (df.select("doc_id", "start", "end") for df in ranges)),
        "doc_id",
    )


def remove_repeats(
    docs: DataFrame, min_bytes: int = 400, shard_bytes: int = _SHARD_BYTES
) -> DataFrame:
    """Return each document's UTF-8 size (``n_bytes``), maximal removed ``spans`` and remaining bytes (``kept``).

    A byte is removed if it is in a substring of ``min_bytes`` bytes that also occurs at another position, in the same
    document or another. All occurrences are removed, including overlapping ones, and substrings never cross documents.
    Spans are zero-based ``[start, end)`` ranges and may split a character, which is why ``kept`` is binary.

    Null and empty texts yield no bytes or spans, and long texts are never truncated. Rows with a null id are dropped,
    duplicate ids count once, other columns are ignored, and empty input gives empty output. ``shard_bytes`` limits
    task memory to about 50 times its value and does not affect the result.
    """
    if min_bytes < 1:
        raise ValueError("A repeat must be at least one byte long")
    bodies = select_bodies(docs)
    spans = _find_repeated_spans(bodies, min_bytes, shard_bytes).groupBy("doc_id")
    spans = spans.agg(
        *named_exprs(
            spans="sort_array(collect_list(struct(int(start) AS start, int(end) AS end)))"
        )
    )
    with_spans = bodies.join(broadcast_if_small(spans), "doc_id", "left").selectExpr(
        "doc_id", "body", "coalesce(spans, array()) AS spans"
    )
    gaps_expr = (
        "zip_with(array_prepend(spans.end, 0), array_append(spans.start, length(whole)),"
        " (since, until) -> CAST(substring(whole, since + 1, until - since) AS STRING))"
    )
    # Bind the body to a lambda variable so that it is read from the row once rather than once per gap.
    kept_expr = f"CAST(transform(array(body), whole -> concat_ws('', {gaps_expr}))[0] AS BINARY)"
    return with_spans.selectExpr(
        "doc_id", "bigint(length(body)) AS n_bytes", "spans", f"{kept_expr} AS kept"
    )
