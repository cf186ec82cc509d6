"""Parse CSV files stored as table rows, with each file's full text in ``body``.

Spark's CSV reader applies one header to all files. These files each have their own header, and a malformed file
must not affect the others, so they are parsed with regular expressions inside the JVM, one file per row.
"""

from pyspark.sql import DataFrame

from viewmere.functions.parsing import nullify_tokens_sql
from viewmere.functions.sql import literal

# All repetition is possessive, so matching runs in linear time and cannot overflow the stack on long fields.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"|(?!"))(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"{_FIELD}(?:,{_FIELD})*+"

# No record matches after an unclosed quote, so the rest of the file is captured as one final line.
_NEXT_LINE = literal(
    rf"\G(?:\A\x{{FEFF}})?+(?:\r?\n)*+(?!\z)({_RECORD}(?=\r?\n|\z)|(?s:.++))"
)
_WHOLE_RECORD = literal(rf"\A{_RECORD}\z")
_NEXT_FIELD = literal(rf"\G({_FIELD}),")
_LEADING_QUOTED_TEXT = literal(rf'\A"({_QUOTED_TEXT})"')


def _split_csv_line_sql(line_sql: str) -> str:
    unescaped_sql = (
        f"""replace(regexp_extract(field, {_LEADING_QUOTED_TEXT}, 1), '""', '"')"""
    )
    unquoted_sql = f"""IF(startswith(field, '"'), {unescaped_sql} || regexp_replace(field, {_LEADING_QUOTED_TEXT}, ''), field)"""
    quoted_split_sql = f"transform(regexp_extract_all({line_sql} || ',', {_NEXT_FIELD}, 1), field -> {unquoted_sql})"
    return (
        f"""IF(contains({line_sql}, '"'), {quoted_split_sql}, split({line_sql}, ','))"""
    )


def parse_csv_bodies(files: DataFrame) -> DataFrame:
    """Replace ``body`` with the file's ``header``, ``records`` and ``problem`` (the parse error, if any).

    A byte order mark and empty lines are skipped, and nothing is trimmed. Each record is an array of cells with
    null tokens converted to null, and may be shorter than the header. A malformed file has no records.
    """
    parse_error_sql = f"""CASE
        WHEN size(lines) = 0 THEN 'no header'
        WHEN NOT element_at(lines, -1) RLIKE {_WHOLE_RECORD} THEN 'unclosed quote'
        WHEN exists(rows, cells -> size(cells) > size(rows[0])) THEN 'record longer than header'
    END"""
    records_sql = f"transform(slice(rows, 2, size(rows)), cells -> transform(cells, cell -> {nullify_tokens_sql('cell')}))"
    return (
        files.selectExpr(
            "* EXCEPT (body)",
            f"regexp_extract_all(coalesce(body, ''), {_NEXT_LINE}, 1) AS lines",
        )
        .selectExpr(
            "*", f"transform(lines, line -> {_split_csv_line_sql('line')}) AS rows"
        )
        .selectExpr("* EXCEPT (lines)", f"{parse_error_sql} AS problem")
        .selectExpr(
            "* EXCEPT (rows)",
            "get(rows, 0) AS header",
            f"IF(problem IS NULL, {records_sql}, array()) AS records",
        )
    )


def explode_csv_records(parsed_df: DataFrame) -> DataFrame:
    """Explode :func:`parse_csv_bodies` output to one row per record: the file's columns, ``record_no`` and ``cells``."""
    return parsed_df.selectExpr(
        "* EXCEPT (records)", "posexplode(records) AS (position, cells)"
    ).selectExpr("* EXCEPT (position)", "CAST(position AS BIGINT) AS record_no")


def explode_csv_cells(parsed_df: DataFrame) -> DataFrame:
    """Explode :func:`parse_csv_bodies` output to one row per record and header column, null-padding short records."""
    exploded_df = explode_csv_records(parsed_df).selectExpr(
        "*", "posexplode(header) AS (column_no, column_name)"
    )
    return exploded_df.selectExpr(
        "file_id",
        "record_no",
        "column_no",
        "column_name",
        "get(cells, column_no) AS cell",
    )
