"""Parsing of JSON documents stored one per row, with the full text in the ``body`` column.

A document is either an array of records or ``{column: {record number: value}}``. ``from_json`` parses both
into a list of *groups*, one per record or one per column, with string values. Every string in the document is
prefixed before parsing so that the string ``"12"`` can still be distinguished from the number ``12``.
"""

from pyspark.sql import DataFrame

from viewmere.functions.sql import literal, named_exprs

_STRING_PREFIX = "s"
_STRING_PATTERN = literal(r'"((?:[^"\\]++|\\.)*+"?)')


def _parse_document_sql(schema: str) -> str:
    """Build SQL that parses the ``text`` column with the given schema, yielding null on failure.

    ``from_json`` ignores content after the first document. Wrapping the text in an array makes that a parse error.
    """
    wrapped_sql = f"from_json('[' || text || ', null]', 'array<{schema}>', map('allowSingleQuotes', 'false'))"
    return f"transform(array({wrapped_sql}), items -> IF(size(items) = 2, items[0], NULL))[0]"


def _strip_prefix_sql(string_sql: str) -> str:
    return f"substring({string_sql}, 2)"


def _map_entries_sql(
    map_sql: str, key_sql: str = _strip_prefix_sql("member.key")
) -> str:
    return f"transform(map_entries({map_sql}), member -> struct({key_sql} AS key, member.value AS value))"


def _deduplicate_keys_sql(entries: str) -> str:
    """Build SQL that deduplicates key-value entries with a single sort of the keys, keeping the last entry per key."""
    sorted_keys = f"sort_array(transform({entries}, (entry, i) -> struct(entry.key AS key, i AS place)))"
    last_positions = "filter(sorted, (entry, i) -> entry.key IS DISTINCT FROM get(sorted, i + 1).key).place"
    sorted_positions = (
        f"sort_array(transform(array({sorted_keys}), sorted -> {last_positions})[0])"
    )
    deduplicated = f"transform({sorted_positions}, place -> {entries}[place])"
    return f"IF(size(array_distinct({entries}.key)) = size({entries}), {entries}, {deduplicated})"


def parse_json_bodies(files: DataFrame) -> DataFrame:
    """Replace ``body`` with the parsed ``header`` and ``groups``, reporting any parse error in ``problem``.

    The header lists every column name in order of first appearance, including all-null columns.
    """
    prefixed_text = rf"""regexp_replace(regexp_replace(body, r'\A\x{{FEFF}}?\s*', ''), {_STRING_PATTERN}, '"{_STRING_PREFIX}$1')"""
    column_entries = _map_entries_sql(
        _parse_document_sql("map<string, map<string, string>>")
    )
    records = _parse_document_sql("array<map<string, string>>")
    record_entries = f"transform({records}, (fields, i) -> struct(CAST(i AS STRING) AS key, fields AS value))"
    is_invalid_record_no = rf"NOT key RLIKE r'\A{_STRING_PREFIX}[0-9]+\z' OR try_cast({_strip_prefix_sql('key')} AS BIGINT) IS NULL"
    parse_error = f"""CASE
        WHEN entries IS NULL OR exists(entries, entry -> entry.value IS NULL)
            THEN 'not one document of records or columns'
        WHEN by_column AND exists(entries, entry -> exists(map_keys(entry.value), key -> {is_invalid_record_no}))
            THEN 'bad record number'
    END"""
    record_keys = (
        "array_distinct(flatten(transform(entries, entry -> map_keys(entry.value))))"
    )
    header = f"IF(by_column, array_distinct(entries.key), transform({record_keys}, key -> {_strip_prefix_sql('key')}))"
    groups = f"IF(problem IS NULL, {_deduplicate_keys_sql('entries')}, NULL)"
    return (
        files.selectExpr("* EXCEPT (body)", f"{prefixed_text} AS text")
        .selectExpr("*", "startswith(text, '{') AS by_column")
        .selectExpr(
            "* EXCEPT (text)",
            f"IF(by_column, {column_entries}, {record_entries}) AS entries",
        )
        .selectExpr("*", f"{parse_error} AS problem")
        .selectExpr("* EXCEPT (entries)", f"{header} AS header", f"{groups} AS groups")
    )


def explode_json_values(parsed_df: DataFrame) -> DataFrame:
    """Return one row per value, in a typed column and as the string ``cell``. Empty records get a null column name."""
    member_name = _strip_prefix_sql("member.key")
    key_sql = (
        f"IF(by_column, CAST(CAST({member_name} AS BIGINT) AS STRING), {member_name})"
    )
    return (
        parsed_df.selectExpr(
            "file_id", "by_column", "inline(groups) AS (outer_key, members)"
        )
        .selectExpr(
            "* EXCEPT (members)", f"{_map_entries_sql('members', key_sql)} AS entries"
        )
        .selectExpr(
            "* EXCEPT (entries)",
            f"inline_outer({_deduplicate_keys_sql('entries')}) AS (inner_key, value)",
        )
        .selectExpr(
            "file_id",
            "CAST(IF(by_column, inner_key, outer_key) AS BIGINT) AS record_no",
            "IF(by_column, outer_key, inner_key) AS column_name",
            f"IF(startswith(value, '{_STRING_PREFIX}'), {_strip_prefix_sql('value')}, NULL) AS text_value",
            """IF(value RLIKE '^"?-?[0-9I]', CAST(btrim(value, '"') AS DOUBLE), NULL) AS number_value""",
            "CASE value WHEN 'true' THEN true WHEN 'false' THEN false END AS flag_value",
            "value",
        )
        .filter("record_no IS NOT NULL")
        .selectExpr(
            "* EXCEPT (value)",
            "IF(number_value IS NULL AND flag_value IS NULL, text_value, value) AS cell",
        )
    )


def explode_json_cells(parsed_df: DataFrame) -> DataFrame:
    """Explode :func:`parse_json_bodies` output to one row per string, number or boolean, in a typed column."""
    return explode_json_values(parsed_df).filter("cell IS NOT NULL").drop("cell")


def explode_json_records(parsed_df: DataFrame) -> DataFrame:
    """Return one row per record, like ``explode_csv_records``: file columns, ``record_no`` and string ``cells``."""
    fields_sql = "map_from_entries(collect_list(IF(column_name IS NULL, NULL, struct(column_name, cell))))"
    records = (
        explode_json_values(parsed_df)
        .groupBy("file_id", "record_no")
        .agg(*named_exprs(fields=fields_sql))
    )
    return records.join(parsed_df.drop("groups", "by_column"), "file_id").selectExpr(
        "* EXCEPT (fields)", "transform(header, name -> fields[name]) AS cells"
    )
