"""Distributed exact quantiles for columns of any size.

Spark's ``percentile`` collects every distinct value of a group in one task. This module counts the values, ranks
them across many tasks, and keeps only the two values adjacent to each quantile position.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from viewmere.functions.sql import literal, named_exprs, quoted
from viewmere.operators.ordering import running_total

MEDIAN = {"median": 0.5}
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def exact_quantiles(
    df: DataFrame,
    column: str,
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
    weight: str = "1",
) -> DataFrame:
    """Compute one quantile column per entry of ``probabilities``, interpolated at sorted position ``p * (n - 1)``.

    Each row counts ``weight`` times; nulls and NaN are ignored. Groups with no valid values are omitted; without
    ``by``, the result always has one row.
    """
    counts = (
        df.selectExpr(
            *by, f"CAST({quoted(column)} AS DOUBLE) AS _value", f"{weight} AS _rows"
        )
        .filter("_value IS NOT NULL AND NOT isnan(_value)")
        .groupBy(*by, "_value")
        .agg(*named_exprs(_rows="sum(_rows)"))
    )
    ranked = running_total(counts, "_rows", ["_value"], by)
    return ranked.groupBy(*by).agg(
        *named_exprs(
            **{name: _interpolation_sql(p) for name, p in probabilities.items()}
        )
    )


def _interpolation_sql(probability: float) -> str:
    position = f"{literal(float(probability))} * (weight_total - 1)"
    lower = f"max(IF(weight_before <= floor({position}), _value, NULL))"
    upper = f"max(IF(weight_before <= ceil({position}), _value, NULL))"
    return f"IF({upper} = {lower}, {lower}, {lower} + ({upper} - {lower}) * max({position} % 1))"
