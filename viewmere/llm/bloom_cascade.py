"""Exact set membership using a Bloom filter cascade, built and probed entirely in Spark SQL.

The first level stores the member keys. The second stores the first level's false positives from a known universe
of keys, the third stores the members that are false positives of the second, and so on until a level has no false
positives (Larisch et al., "CRLite", 2017). The cascade uses about ``1.44 log2(universe / members) + 6`` bits per
member, so its size scales with the member set and barely grows with the corpus.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    conv,
    forall,
    getbit,
    lit,
    pmod,
    shiftright,
    substring,
    when,
    xxhash64,
)

from viewmere.functions.sql import named_exprs
from viewmere.workspace import stage

# Each probe halves a level's false positive rate. After the first level, three keep the cascade small and shallow.
_LATER_LEVEL_PROBES = 3
# Size of the bitmaps produced by Spark's ``bitmap_construct_agg``.
_PAGE_BYTES = 4096


def _position(key: Column, depth: int, probe: Column, n_bytes: int) -> Column:
    return pmod(xxhash64(lit(depth), probe, key), lit(8 * n_bytes))


@dataclass(frozen=True)
class BloomLevel:
    """A single Bloom filter. Hashes are seeded by depth so that false positives are independent across levels."""

    depth: int
    probes: int
    bits: bytes

    def passes(self, key: Column) -> Column:
        """Test whether a key may be in this filter, with a false positive rate of about one in ``2 ** probes``."""

        def is_bit_set(probe: Column) -> Column:
            position = _position(key, self.depth, probe, len(self.bits))
            byte = substring(
                lit(self.bits), (shiftright(position, 3) + 1).cast("int"), 1
            )
            return getbit(conv(F.hex(byte), 16, 10).cast("int"), position % 8) == 1

        return forall(lit(list(range(self.probes))), is_bit_set)


@dataclass(frozen=True)
class BloomCascade:
    """A sequence of Bloom filters that alternately store member and non-member keys."""

    levels: tuple[BloomLevel, ...]

    def contains(self, key: Column) -> Column:
        """Test membership based on the first level that rejects the key. Exact for every key in the universe."""
        is_member = lit(len(self.levels) % 2 == 1)
        for level in reversed(self.levels):
            is_member = when(level.passes(key), is_member).otherwise(
                level.depth % 2 == 1
            )
        return is_member


def _level_bytes(n_keys: int, probes: int) -> int:
    return math.ceil(n_keys * probes / math.log(2) / 8)


def _build_level(
    keys_df: DataFrame, n_keys: int, depth: int, probes: int
) -> BloomLevel:
    """Build a Bloom filter page by page on the executors, collecting only the final bitmap to the driver."""
    n_bytes = _level_bytes(n_keys, probes)
    page_bits = 8 * _PAGE_BYTES
    probes_df = keys_df.selectExpr(
        "key", f"explode(sequence(0, {probes - 1})) AS probe"
    )
    positions_df = probes_df.select(
        _position(col("key"), depth, col("probe"), n_bytes).alias("position")
    )
    grouped_by_page = positions_df.groupBy(
        *named_exprs(page=f"position DIV {page_bits}")
    )
    page_bitmaps = dict(
        grouped_by_page.agg(
            *named_exprs(bits=f"bitmap_construct_agg(position % {page_bits})")
        ).collect()
    )
    bits = b"".join(
        page_bitmaps.get(page, bytes(_PAGE_BYTES))
        for page in range(math.ceil(n_bytes / _PAGE_BYTES))
    )
    return BloomLevel(depth, probes, bits[:n_bytes])


def build_cascade(
    members_df: DataFrame, universe_df: DataFrame, max_bytes: int
) -> BloomCascade | None:
    """Build a cascade that distinguishes the keys in ``members_df`` from all other keys in ``universe_df``.

    Both inputs have a single ``key`` column. The universe may contain duplicates, and only its keys that pass the
    first level are shuffled. Return None if that level, which is the largest, would exceed ``max_bytes``.
    """
    keys_df = stage(members_df.distinct())
    n_keys = keys_df.count()
    if not n_keys:
        return BloomCascade(())
    n_universe = universe_df.selectExpr("approx_count_distinct(key)").first()[0]
    probes = max(math.ceil(math.log2(1 + n_universe / n_keys)), _LATER_LEVEL_PROBES)
    if _level_bytes(n_keys, probes) > max_bytes:
        return None

    levels = [_build_level(keys_df, n_keys, 0, probes)]
    false_positives_df = stage(
        universe_df.filter(levels[0].passes(col("key")))
        .distinct()
        .join(keys_df, "key", "left_anti")
    )
    while n_false_positives := false_positives_df.count():
        levels.append(
            _build_level(
                false_positives_df, n_false_positives, len(levels), _LATER_LEVEL_PROBES
            )
        )
        keys_df, false_positives_df = false_positives_df, stage(
            keys_df.filter(levels[-1].passes(col("key")))
        )
    return BloomCascade(tuple(levels))
