"""Corpus-wide counting of word shingles shared between documents, grouped into weighted passages.

A shingle unique to one document contributes to no intersection, so such shingles only need counting. Shingles that
occur in exactly the same documents are interchangeable, so they are grouped into one *passage* weighted by their count.
The intersection size of two shingle sets is then the total weight of their common passages, of which near-duplicates
have only a few.

Shingles and passages are identified by 64-bit hashes. The probability that a collision changes the overlap of two
1,000-word documents is about 1e-13.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from viewmere.functions.sql import named_exprs
from viewmere.llm.arrays import (
    find_sorted,
    batch_by_weight,
    iter_rows,
    run_starts,
    mix64,
)
from viewmere.workspace import stage

# A task reports a shingle as a hot key candidate if it occurs in at least this many documents of one batch.
_MIN_REPORTED_COUNT = 8
# Maximum number of hot shingles (24 bytes each) sent to every task. All others are counted in their own shard.
_MAX_HOT_SHINGLES = 1 << 20


class ShardingConfig(NamedTuple):
    """Limits on the (shingle, document) ``postings`` a task holds in memory and the blocks it splits them into."""

    postings: int = 1 << 20
    fan_out: int = 1 << 13


class _HotShingles(NamedTuple):
    shingles: np.ndarray
    holders: np.ndarray
    leaders: np.ndarray


def shingle_set(body: bytes, width: int) -> np.ndarray:
    """Return the distinct hashes of ``width``-word shingles, lowercasing A-Z only. A shorter text is one shingle."""
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, body.lower().split()), np.uint64
    )
    n_shingles = max(len(word_hashes) - width + 1, 1)
    shingles = word_hashes[:n_shingles]
    for offset in range(1, min(width, len(word_hashes))):
        shingles = (
            shingles * np.uint64(0xD1342543DE82EF95)
            + word_hashes[offset : offset + n_shingles]
        )
    shingles.sort()
    return shingles[run_starts(shingles)]


def _iter_shingle_batches(
    batches: Iterable[pa.RecordBatch], width: int, postings: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the document ids, shingle set sizes and concatenated shingle sets for each batch of documents."""
    shingled = (
        (doc_id, shingle_set(body, width)) for doc_id, body in iter_rows(batches)
    )
    for batch in batch_by_weight(shingled, lambda document: len(document[1]), postings):
        doc_ids, shingle_sets = zip(*batch)
        yield np.array(doc_ids, np.int64), np.fromiter(
            map(len, shingle_sets), np.int64
        ), np.concatenate(shingle_sets)


def _compute_shingle_stats(
    width: int, postings: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield document sizes (rows with a null shingle) and each frequent shingle's minimum document id and count."""
    column_names = ["doc_id", "shingle", "n"]
    for doc_ids, sizes, shingles in _iter_shingle_batches(batches, width, postings):
        yield pa.record_batch(
            [doc_ids, pa.nulls(len(doc_ids), pa.int64()), sizes], column_names
        )
        order = np.argsort(shingles)
        starts = run_starts(shingles[order])
        doc_freqs = np.diff(starts, append=len(order))
        min_doc_ids = np.minimum.reduceat(doc_ids.repeat(sizes)[order], starts)
        is_frequent = doc_freqs >= _MIN_REPORTED_COUNT
        frequent_shingles = shingles[order[starts[is_frequent]]].view(np.int64)
        yield pa.record_batch(
            [min_doc_ids[is_frequent], frequent_shingles, doc_freqs[is_frequent]],
            column_names,
        )


def _pack_postings(
    keys: np.ndarray, doc_ids: np.ndarray, shards: int, reach: int
) -> pa.RecordBatch:
    """Pack postings into one compressed block (``parcel``) per ``reach`` consecutive shards, routed to one of them.

    A block stores delta-encoded sorted keys and document ids, byte-shuffled: about 8 bytes per posting.
    """
    order = np.argsort(keys)
    keys, doc_ids = keys[order], doc_ids[order]
    range_ids = ((keys >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).view(
        np.int64
    ) // reach
    starts = run_starts(range_ids)
    compressor = zstandard.ZstdCompressor(level=1)
    blocks = []
    for block_keys, block_doc_ids in zip(
        np.split(keys, starts)[1:], np.split(doc_ids, starts)[1:]
    ):
        columns = np.stack(
            [np.diff(block_keys, prepend=np.uint64(0)).view(np.int64), block_doc_ids],
            axis=1,
        )
        blocks.append(compressor.compress(columns.view(np.uint8).T.tobytes()))
    shard_offsets = (
        mix64(keys[starts] ^ mix64(doc_ids[starts])) % np.uint64(reach)
    ).view(np.int64)
    return pa.record_batch(
        [range_ids[starts] * reach + shard_offsets, pa.array(blocks, pa.binary())],
        ["shard", "parcel"],
    )


def _unpack_postings(shard: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    keys = []
    doc_ids = []
    decompressor = zstandard.ZstdDecompressor()
    for block in shard["parcel"]:
        byte_planes = np.frombuffer(
            decompressor.decompress(block.as_py()), np.uint8
        ).reshape(16, -1)
        deltas, block_doc_ids = np.ascontiguousarray(byte_planes.T).view(np.uint64).T
        keys.append(np.cumsum(deltas))
        doc_ids.append(block_doc_ids)
    return np.concatenate(keys), np.concatenate(doc_ids).view(np.int64)


def _partition_postings(
    width: int,
    postings: int,
    hot: _HotShingles,
    shards: int,
    reach: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Partition postings by shingle, salting hot shingles with the document id to avoid skew."""
    for doc_ids, sizes, keys in _iter_shingle_batches(batches, width, postings):
        doc_ids = doc_ids.repeat(sizes)
        salted_idx = find_sorted(hot.shingles, keys.view(np.int64))[0]
        keys[salted_idx] += mix64(doc_ids[salted_idx])
        yield _pack_postings(keys, doc_ids, shards, reach)


def _forward_postings(blocks: DataFrame, shards: int, reach: int) -> DataFrame:
    """Run one shuffle stage that repartitions postings into narrower shard ranges."""

    def repack_shard(shard: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [_pack_postings(*_unpack_postings(shard), shards, reach)]
        )

    return blocks.groupBy("shard").applyInArrow(repack_shard, blocks.schema)


def _build_passages(hot: _HotShingles, shard: pa.Table) -> pa.Table:
    """Group a shard's shared shingles into passages keyed by document set hash. A hot shingle is its own passage."""
    keys, doc_ids = _unpack_postings(shard)
    order = np.argsort(keys)
    keys, doc_ids = keys[order], doc_ids[order]
    starts = run_starts(keys)
    doc_hashes = mix64(doc_ids)
    counts = np.diff(starts, append=len(keys))
    passages = np.add.reduceat(doc_hashes, starts).view(np.int64).repeat(counts)
    doc_freqs = counts.repeat(counts)
    min_doc_ids = np.minimum.reduceat(doc_ids, starts).repeat(counts)

    salted_idx, hot_idx = find_sorted(hot.shingles, (keys - doc_hashes).view(np.int64))
    passages[salted_idx], doc_freqs[salted_idx], min_doc_ids[salted_idx] = (
        column[hot_idx] for column in hot
    )
    shared = pa.table(
        {
            "doc_id": doc_ids,
            "passage": passages,
            "holders": doc_freqs,
            "leader": min_doc_ids,
        }
    ).filter(doc_freqs > 1)
    weighted = shared.group_by(shared.column_names, use_threads=False).aggregate(
        [([], "count_all")]
    )
    return weighted.rename_columns({"count_all": "weight"})


def _collect_hot_shingles(stats: DataFrame, min_doc_freq: int) -> _HotShingles:
    doc_freqs = (
        stats.filter("shingle IS NOT NULL")
        .groupBy("shingle")
        .agg(*named_exprs(n="sum(n)", leader="min(doc_id)"))
    )
    hottest = (
        doc_freqs.filter(f"n >= {min_doc_freq}")
        .orderBy(desc("n"), "shingle")
        .limit(_MAX_HOT_SHINGLES)
    )
    return _HotShingles(
        *(column.to_numpy() for column in hottest.toArrow().sort_by("shingle").columns)
    )


def find_shared_passages(
    bodies: DataFrame, width: int, sharding: ShardingConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each document's ``size`` in shingles, and one row per document and shared ``passage``.

    Passage rows contain the ``weight``, document frequency (``holders``) and minimum document id (``leader``). The
    shard count scales with the corpus. Above ``fan_out`` shards, postings are shuffled in multiple stages to keep the
    compressed blocks large.
    """
    stats = stage(
        bodies.mapInArrow(
            partial(_compute_shingle_stats, width, sharding.postings),
            "doc_id long, shingle long, n long",
        )
    )
    sizes = stats.filter("shingle IS NULL").selectExpr("doc_id", "n AS size")
    hot = _collect_hot_shingles(stats, sharding.postings // 4)
    min_shards = math.ceil(
        (sizes.selectExpr("sum(size)").first()[0] or 0) / sharding.postings
    )
    n_shards = max(
        min_shards, int(bodies.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )

    shards_per_block = 1
    while shards_per_block * sharding.fan_out < n_shards:
        shards_per_block *= sharding.fan_out
    partition_fn = partial(
        _partition_postings, width, sharding.postings, hot, n_shards, shards_per_block
    )
    blocks = bodies.mapInArrow(partition_fn, "shard long, parcel binary")
    while shards_per_block := shards_per_block // sharding.fan_out:
        blocks = _forward_postings(blocks, n_shards, shards_per_block)
    partial_passages = blocks.groupBy("shard").applyInArrow(
        lambda shard: _build_passages(hot, shard),
        "doc_id long, passage long, holders long, leader long, weight long",
    )
    passages = partial_passages.repartition("doc_id").groupBy(
        "doc_id", "passage", "holders", "leader"
    )
    return sizes, passages.agg(*named_exprs(weight="sum(weight)"))
