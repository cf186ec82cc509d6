"""Split historical data into consecutive batches for incremental jobs."""

from collections.abc import Callable, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame

from viewmere.functions.sql import literal


def build_batch_predicates(df: DataFrame, column: str, num_batches: int) -> list[str]:
    """Build ``num_batches`` SQL predicates that split a non-null date or integer column into equal-width ranges.

    The first and last ranges are unbounded, so every row matches exactly one predicate, even in another table.
    """
    low, high = df.selectExpr(f"min({column})", f"max({column})").first()
    if low is None or num_batches == 1:
        return ["true"] + ["false"] * (num_batches - 1)
    boundaries = [
        literal(low + (high - low) * step // num_batches)
        for step in range(1, num_batches)
    ]
    inner_predicates = [
        f"{column} > {start} AND {column} <= {end}"
        for start, end in pairwise(boundaries)
    ]
    return [
        f"{column} <= {boundaries[0]}",
        *inner_predicates,
        f"{column} > {boundaries[-1]}",
    ]


def apply_batches_with_replay(
    predicates: Sequence[str], apply_batch: Callable[[str, int], None]
) -> None:
    """Apply each batch with its batch ID, then replay the first batch to simulate a scheduler retry."""
    for batch_id in [*range(len(predicates)), 0]:
        apply_batch(predicates[batch_id], batch_id)
