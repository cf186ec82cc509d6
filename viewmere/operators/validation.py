"""Data quality checks for required fields, business rules, referential integrity and freshness."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from viewmere import config
from viewmere.config import THRESHOLDS, QualityThresholds
from viewmere.functions.numbers import percentage
from viewmere.functions.sql import literal, named_exprs, quoted
from viewmere.operators import profiling
from viewmere.operators.conform import nan_to_null, require_columns
from viewmere.operators.joins import attach_metrics, join_dimension
from viewmere.operators.reshape import aggregate_rows, aggregate_per_column, union_all
from viewmere.schemas import Source


@dataclass(frozen=True)
class Rule:
    """A SQL condition that every non-null value of a column should meet."""

    name: str
    column: str
    condition: str


def build_business_rules(as_of: datetime) -> dict[str, list[Rule]]:
    """Build the business rules for each table, using the layer schema's column names."""
    min_age, max_age = config.PLAUSIBLE_AGES
    return {
        "users": [
            Rule(
                "plan",
                "subscription_type",
                f"array_contains({literal(config.KNOWN_PLANS)}, lower(subscription_type))",
            ),
            Rule("age", "age", f"age BETWEEN {min_age} AND {max_age}"),
            Rule(
                "join_date",
                "join_date",
                f"join_date BETWEEN {literal(config.SERVICE_LAUNCH)} AND {literal(as_of)}",
            ),
            Rule(
                "spend",
                "monthly_spend",
                f"monthly_spend >= 0 AND monthly_spend < {config.ANOMALOUS_SPEND}",
            ),
        ],
        "watch_history": [
            Rule(
                "watch_duration",
                "watch_duration",
                f"watch_duration >= 0 AND watch_duration < {config.ANOMALOUS_WATCH_MINUTES}",
            )
        ],
        "movies": [Rule("runtime", "duration", "duration > 0")],
    }


def check_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Count checked values and violations per rule, and report violations as a percentage of all rows."""
    counts = aggregate_rows(
        nan_to_null(df),
        (
            {
                "rule_name": literal(rule.name),
                "checked_rows": f"count({quoted(rule.column)})",
                "violations": f"count_if({quoted(rule.column)} IS NOT NULL AND NOT ({rule.condition}))",
                "all_rows": "count(*)",
            }
            for rule in rules
        ),
    )
    return counts.withColumn(
        "violation_percentage", percentage("violations", "all_rows")
    ).drop("all_rows")


def count_constraint_violations(
    source: Source, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Count the non-null values per column that violate a declared range, allowed-value or foreign key constraint.

    Foreign keys whose parent table is not in ``tables`` are not checked.
    """
    columns = list({**source.bounds, **source.allowed, **source.references})
    df = require_columns(tables[source.name], columns, source.name).selectExpr(
        *map(quoted, columns)
    )
    conditions = {name: ["true"] for name in columns}
    for name, bounds in source.bounds.items():
        comparisons = [
            (op, bound)
            for op, bound in zip((">=", "<="), bounds, strict=True)
            if bound is not None
        ]
        conditions[name] += [
            f"{quoted(name)} {op} {literal(bound)}" for op, bound in comparisons
        ]
    for name, values in source.allowed.items():
        conditions[name].append(
            f"{quoted(name)} IN ({', '.join(map(literal, values))})"
        )
    for index, (name, target) in enumerate(source.references.items()):
        parent, _, key = target.partition(".")
        if parent in tables:
            parent_keys = tables[parent].selectExpr(
                f"{quoted(key)} AS {quoted(name)}", f"true AS _known_{index}"
            )
            df = join_dimension(df, parent_keys.distinct(), name, "left")
            conditions[name].append(f"_known_{index} IS NOT NULL")
    results = check_rules(
        df,
        [
            Rule(name, name, " AND ".join(predicates))
            for name, predicates in conditions.items()
        ],
    )
    return results.withColumnRenamed("rule_name", "column_name")


def validate_required(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Report whether each required field is absent from the schema and, if present, its missing value count."""
    counts = aggregate_rows(
        nan_to_null(df),
        (
            {
                "field_name": literal(name),
                "total_records": "count(*)",
                "is_absent": literal(name not in df.columns),
                "missing_count": (
                    f"count_if({quoted(name)} IS NULL)" if name in df.columns else "0L"
                ),
            }
            for name in fields
        ),
    )
    return counts.withColumn("is_valid", expr("NOT is_absent AND missing_count = 0"))


def flag_known_keys(facts: DataFrame, parents: Mapping[str, DataFrame]) -> DataFrame:
    """Add a ``known_<key>`` flag per foreign key, true when the value exists in the parent table."""
    columns = [
        *map(quoted, facts.columns),
        *(f"known_{key} IS NOT NULL AS known_{key}" for key in parents),
    ]
    for key, parent in parents.items():
        facts = join_dimension(
            facts,
            parent.selectExpr(key, f"true AS known_{key}").distinct(),
            key,
            "left",
        )
    return facts.selectExpr(*columns)


def find_orphans(facts: DataFrame, parents: Mapping[str, DataFrame]) -> DataFrame:
    """Return each row once per unmatched non-null foreign key, adding ``broken_key`` and ``broken_value``."""
    violation_structs = ", ".join(
        f"struct({literal(key)} AS broken_key, IF(known_{key}, NULL, CAST({key} AS STRING)) AS broken_value)"
        for key in parents
    )
    unmatched = flag_known_keys(facts, parents).filter(
        " OR ".join(f"NOT known_{key}" for key in parents)
    )
    exploded = unmatched.selectExpr(
        *map(quoted, facts.columns), f"inline(array({violation_structs}))"
    )
    return exploded.filter("broken_value IS NOT NULL")


def summarize_orphans(
    facts: DataFrame, orphans: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Count nulls, orphan rows and distinct orphan values per foreign key, using :func:`find_orphans` output."""
    row_counts = aggregate_per_column(
        facts,
        keys,
        lambda key: {"total_rows": "count(*)", "null_rows": f"count_if({key} IS NULL)"},
    )
    orphan_counts = orphans.groupBy(*named_exprs(column_name="broken_key")).agg(
        *named_exprs(
            orphan_rows="count(*)", orphan_values="count(DISTINCT broken_value)"
        )
    )
    return attach_metrics(row_counts, orphan_counts, "column_name")


def measure_freshness(
    log: DataFrame, event_time: str, as_of: datetime, load_time: str = "load_date"
) -> DataFrame:
    """Return a one-row summary of the latest load's age and the event-to-load lag, in days."""
    lag = f"datediff(to_date({load_time}), to_date({event_time}))"
    return log.selectExpr(
        f"to_date(max({load_time})) AS last_load_date",
        f"CAST(datediff({literal(as_of.date())}, to_date(max({load_time}))) AS BIGINT) AS age_days",
        f"count_if({lag} > 1) AS late_rows",
        f"count_if({lag} < 0) AS future_rows",
        f"CAST(max({lag}) AS BIGINT) AS max_lag_days",
    )


def _build_check_rows(df: DataFrame, **checks: tuple[str, float]) -> DataFrame:
    """Build one scorecard row per check from its aggregate expression over ``df`` and its maximum allowed value."""
    return aggregate_rows(
        df,
        (
            {
                "check_name": literal(name),
                "observed": f"CAST({agg_expr} AS DOUBLE)",
                "allowed": literal(float(threshold)),
            }
            for name, (agg_expr, threshold) in checks.items()
        ),
    )


def check_thresholds(
    df: DataFrame, thresholds: QualityThresholds = THRESHOLDS
) -> DataFrame:
    """Build scorecard rows for the highest column missing rate, incomplete column count and duplicate rate."""
    return _build_check_rows(
        profiling.profile_missing_and_duplicates(df, thresholds),
        missing=("max(missing_percentage)", thresholds.missing_percentage),
        completeness=("count_if(NOT is_complete)", 0),
        duplicates=(
            "max(duplicates.duplicate_percentage)",
            thresholds.duplicate_percentage,
        ),
    )


def check_foreign_keys(facts: DataFrame, parents: Mapping[str, DataFrame]) -> DataFrame:
    """Build a scorecard row counting the rows with a null or unmatched foreign key."""
    unmatched_predicate = " OR ".join(f"NOT known_{key}" for key in parents)
    return _build_check_rows(
        flag_known_keys(facts, parents),
        foreign_keys=(f"count_if({unmatched_predicate})", 0),
    )


def reconcile_totals(
    kpis: DataFrame, count_column: str, events: DataFrame
) -> DataFrame:
    """Build a scorecard row for the absolute difference between a KPI table's event total and the source row count."""
    signed_counts = union_all(
        [
            kpis.selectExpr(f"{count_column} AS events"),
            events.selectExpr("-1L AS events"),
        ]
    )
    return _build_check_rows(signed_counts, totals=("abs(coalesce(sum(events), 0))", 0))


def build_scorecard(checks: DataFrame) -> DataFrame:
    """Add ``passed`` to each check, and ``table_passed``, true when all checks for its ``table_name`` pass."""
    return checks.selectExpr(
        "*",
        "observed <= allowed AS passed",
        "bool_and(observed <= allowed) OVER (PARTITION BY table_name) AS table_passed",
    )
