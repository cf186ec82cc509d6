"""Route, validate and parse delivered files with varying headers.

*Files* have a ``file_id``, a ``source_name``, a ``header`` and, if unreadable, a ``problem`` giving the reason.
*Records* have their file's columns, a ``record_no`` and ``cells`` in header order. Each step builds one query plan
for all files, so the number of Spark jobs does not depend on the number of files or headers.
"""

from collections.abc import Callable, Iterable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, when

from viewmere.functions.parsing import parse_number, parse_timestamp
from viewmere.functions.sql import literal, named_exprs, quoted, record
from viewmere.operators.conform import ABSENT_COLUMNS, to_layer_schema
from viewmere.operators.joins import attach_metrics
from viewmere.operators.ordering import running_total
from viewmere.operators.reshape import create_literal_df
from viewmere.schemas import SOURCES, Source


def _per_source_sql(build_sql: Callable[[Source], str]) -> str:
    """Build a SQL CASE expression on ``source_name`` that evaluates to null for unknown sources."""
    cases = " ".join(
        f"WHEN {literal(name)} THEN {build_sql(source)}"
        for name, source in SOURCES.items()
    )
    return f"CASE source_name {cases} END"


def _source_columns_sql(get_columns: Callable[[Source], Iterable[str]]) -> str:
    return _per_source_sql(lambda source: literal(sorted(get_columns(source))))


def _aliased_header_sql(source: Source) -> str:
    if not source.aliases:
        return "header"
    return f"transform(header, name -> coalesce({literal(source.aliases)}[name], name))"


def _cell_value_sql(name_sql: str) -> str:
    return f"get(cells, CAST(array_position(layer_header, {name_sql}) AS INT) - 1)"


def with_layer_header(files: DataFrame) -> DataFrame:
    """Add ``layer_header``: the header mapped to the source's layer names, or null if the source is unknown."""
    return files.selectExpr(
        "*", f"{_per_source_sql(_aliased_header_sql)} AS layer_header"
    )


def identify_sources(files: DataFrame) -> DataFrame:
    """Match each ``header`` to a source, adding ``detected_source`` and ``match_kind``.

    The first source whose checked fields are all present is a ``full`` match. Otherwise, the source with the highest
    fraction of its signature columns present is a ``partial`` match. With no such columns, the match is ``none``.
    """
    full_match_score = 2
    candidates = []
    for position, source in enumerate(SOURCES.values()):
        header_sql = _aliased_header_sql(source)
        is_full_match = (
            f"size(array_except({literal(source.checked)}, {header_sql})) = 0"
        )
        match_ratio = f"size(array_intersect({literal(source.signature)}, {header_sql})) / {len(source.signature)}"
        match_score = f"IF({is_full_match}, {full_match_score}, {match_ratio})"
        candidates.append(
            record(fit=match_score, priority=str(-position), name=literal(source.name))
        )
    return files.selectExpr(
        "*", f"greatest({', '.join(candidates)}) AS best"
    ).selectExpr(
        "* EXCEPT (best)",
        "IF(best.fit > 0, best.name, NULL) AS detected_source",
        f"CASE best.fit WHEN {full_match_score} THEN 'full' WHEN 0 THEN 'none' ELSE 'partial' END AS match_kind",
    )


def identify_source(df: DataFrame) -> Source | None:
    """Return the source that best matches the DataFrame's column names, if any."""
    header = create_literal_df(df.sparkSession, [(df.columns,)], "header array<string>")
    return SOURCES.get(identify_sources(header).first().detected_source)


def route_files(files: DataFrame) -> DataFrame:
    """Add each file's load ``status``, its missing required columns and the missing optional columns to fill."""
    status_sql = """CASE
        WHEN known IS NOT TRUE THEN 'unknown_source'
        WHEN problem IS NOT NULL THEN 'unreadable'
        WHEN size(lacking) > 0 THEN 'missing_columns'
        ELSE 'loaded'
    END"""
    checked_files = with_layer_header(files).selectExpr(
        "*",
        f"array_contains({literal(list(SOURCES))}, source_name) AS known",
        f"array_except({_source_columns_sql(lambda source: source.required)}, layer_header) AS lacking",
        f"array_except({_source_columns_sql(lambda source: source.defaults)}, layer_header) AS {ABSENT_COLUMNS}",
    )
    return checked_files.selectExpr("* EXCEPT (known)", f"{status_sql} AS status")


def compute_bronze_id_offsets(routed_files: DataFrame) -> DataFrame:
    """Compute each loaded file's ``first_id``: the total records in its source's loaded files with a lower ID."""
    record_counts = routed_files.filter("status = 'loaded'").select(
        "source_name", "file_id", "record_count"
    )
    return running_total(
        record_counts, "record_count", ["file_id"], ["source_name"]
    ).selectExpr("file_id", "weight_before AS first_id")


def build_text_table(
    records: DataFrame, source: Source, *passthrough_columns: str
) -> DataFrame:
    """Project a source's records to one string column per declared column, even if missing from the file.

    Undeclared columns go into the ``extra_columns`` map, so header drift never changes the stored schema.
    """
    declared_columns = list(source.layer_types)
    extras_sql = f"transform(array_except(layer_header, {literal(declared_columns)}), name -> struct(name, {_cell_value_sql('name')}))"
    return records.filter(f"source_name = {literal(source.name)}").selectExpr(
        *passthrough_columns,
        *(
            f"{_cell_value_sql(literal(name))} AS {quoted(name)}"
            for name in declared_columns
        ),
        f"map_from_entries({extras_sql}) AS extra_columns",
    )


def parse_text_table(text_df: DataFrame, source: Source) -> DataFrame:
    """Parse the output of :func:`build_text_table` into typed columns.

    Invalid values become null, and their raw text is kept in ``unparsed_values``. Numeric columns accept any valid
    number, so they are doubles even where a full export uses integers.
    """
    numeric_types = dict.fromkeys(source.find(source.numbers, source.columns), "double")
    source = replace(source, columns={**source.columns, **numeric_types})
    parsed_columns = [
        name for name, dtype in source.layer_types.items() if dtype != "string"
    ]
    typed_df = to_layer_schema(
        text_df.selectExpr("*", f"struct({', '.join(parsed_columns)}) AS _text"), source
    )
    unparsed_entries = ", ".join(
        f"{literal(name)}, IF({name} IS NULL, _text.{name}, NULL)"
        for name in parsed_columns
    )
    return typed_df.selectExpr(
        "* EXCEPT (_text)",
        f"map_filter(map({unparsed_entries}), (name, text) -> text IS NOT NULL) AS unparsed_values",
    )


def summarize_load_outcomes(
    routed_files: DataFrame, loaded_records: DataFrame
) -> DataFrame:
    """Report each file's load status, loaded row count and number of invalid numeric and timestamp values."""
    columns_sql = _source_columns_sql(lambda source: source.numbers + source.times)
    cells = loaded_records.selectExpr(
        "*", f"explode({columns_sql}) AS field"
    ).selectExpr(
        "file_id",
        f"array_contains({_source_columns_sql(lambda source: source.times)}, field) AS is_time",
        f"{_cell_value_sql('field')} AS cell",
    )
    is_invalid = when(col("is_time"), parse_timestamp("cell").isNull()).otherwise(
        parse_number("cell").isNull()
    )
    invalid_counts = cells.groupBy("file_id").agg(
        count(when(is_invalid, col("cell"))).alias("bad_values")
    )
    files = routed_files.selectExpr(
        "file_id",
        "source_name",
        "status",
        "IF(status = 'missing_columns', array_join(lacking, ','), NULL) AS missing_required",
        f"IF(status = 'loaded', array_join({ABSENT_COLUMNS}, ','), NULL) AS added_columns",
        "IF(status = 'loaded', record_count, 0L) AS rows_loaded",
    )
    return attach_metrics(files, invalid_counts, "file_id")


def detect_header_drift(files: DataFrame) -> DataFrame:
    """Report schema drift in readable files by source and column, with the count and ID range of affected files.

    A column's ``drift`` is ``absent``, ``undeclared`` or ``repeated``.
    """
    drift_exprs = {
        "absent": f"array_except({_source_columns_sql(lambda source: source.layer_names)}, layer_header)",
        "undeclared": f"array_except(layer_header, {_source_columns_sql(lambda source: source.layer_types)})",
        "repeated": "array_distinct(filter(layer_header, (name, i) -> array_position(layer_header, name) <= i))",
    }
    drift_entries = ", ".join(
        f"{literal(drift_type)}, {columns_sql}"
        for drift_type, columns_sql in drift_exprs.items()
    )
    return (
        with_layer_header(files.filter("problem IS NULL"))
        .selectExpr(
            "source_name", "file_id", f"explode(map({drift_entries})) AS (drift, names)"
        )
        .selectExpr("*", "explode(names) AS column_name")
        .groupBy("source_name", "column_name", "drift")
        .agg(
            *named_exprs(
                file_count="count(*)",
                first_file_id="min(file_id)",
                last_file_id="max(file_id)",
            )
        )
    )


def validate_fields(files: DataFrame, records: DataFrame) -> DataFrame:
    """For each source and checked field, count the files missing the field and the nulls in files that have it."""
    field_sql = (
        f"explode({_source_columns_sql(lambda source: source.checked)}) AS field_name"
    )
    has_field = "array_contains(layer_header, field_name)"
    keys = ["source_name", "field_name"]
    file_counts = (
        files.selectExpr("*", field_sql)
        .groupBy(*keys)
        .agg(
            *named_exprs(
                total_files="count(*)", files_without_field=f"count_if(NOT {has_field})"
            )
        )
    )
    record_counts = (
        records.selectExpr("*", field_sql)
        .groupBy(*keys)
        .agg(
            *named_exprs(
                total_records="count(*)",
                missing_count=f"count_if({has_field} AND {_cell_value_sql('field_name')} IS NULL)",
            )
        )
    )
    return (
        file_counts.join(record_counts, keys, "left")
        .fillna(0)
        .selectExpr(
            *keys,
            "total_files",
            "total_records",
            "files_without_field",
            "missing_count",
            "files_without_field = 0 AND missing_count = 0 AS is_valid",
        )
    )
