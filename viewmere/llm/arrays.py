"""NumPy and Arrow helpers for executor-side code."""

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa

Item = TypeVar("Item")


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of Arrow batches as tuples, decoding one row at a time."""
    for batch in batches:
        for row in zip(*batch.columns):
            yield tuple(value.as_py() for value in row)


def batch_by_weight(
    items: Iterable[Item], weight_fn: Callable[[Item], int], limit: int
) -> Iterator[list[Item]]:
    """Batch consecutive items, yielding each batch once its total weight reaches ``limit`` to bound memory use."""
    batch, batch_weight = [], 0
    for item in items:
        batch.append(item)
        batch_weight += weight_fn(item) + 1
        if batch_weight >= limit:
            yield batch
            batch, batch_weight = [], 0
    if batch:
        yield batch


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(np.fromiter(lengths, np.int64))])


def find_sorted(
    sorted_values: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up keys by binary search and return the indices of the matches in ``keys`` and in ``sorted_values``."""
    positions = np.searchsorted(sorted_values, keys)
    in_bounds = np.flatnonzero(positions < len(sorted_values))
    matched = in_bounds[sorted_values[positions[in_bounds]] == keys[in_bounds]]
    return matched, positions[matched]


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 mixing function."""
    mixed = values.view(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))
