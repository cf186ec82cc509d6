"""Readers and writers for Parquet, CSV and JSON tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from viewmere.functions.parsing import parse_as, nullify_tokens_sql
from viewmere.functions.sql import literal, named_exprs, quoted
from viewmere.operators.conform import coerce_types, nan_to_null
from viewmere.operators.ordering import add_row_number
from viewmere.operators.reshape import stack_columns
from viewmere.sources.inference import infer_json_column_types, infer_text_column_types
from viewmere.sources.json_bodies import explode_json_records, parse_json_bodies
from viewmere.workspace import materialize

# Per RFC 4180, quotes inside a field are escaped by doubling and backslashes are literal characters.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
MAX_COLUMNS = 10_000


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table, converting NaN to null."""
    return nan_to_null(spark.read.parquet(path))


def write_table(
    df: DataFrame, path: str, mode: str = "error", partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a Parquet table and read it back. Overwrite mode replaces all partitions."""
    df.write.option("partitionOverwriteMode", "static").parquet(
        path, mode, list(partition_by) or None
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_csv(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Read CSV files with a header row as string columns, converting null tokens to null.

    All files must have the same header; load files with schema drift as deliveries instead. If no
    field contains a line break, ``multiline=False`` lets Spark split large files across tasks.
    """
    raw_df = spark.read.csv(
        path, multiLine=multiline, enforceSchema=False, **_CSV_DIALECT
    )
    return raw_df.selectExpr(
        *(
            f"{nullify_tokens_sql(quoted(name))} AS {quoted(name)}"
            for name in raw_df.columns
        )
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write a table as CSV files with a header row, which :func:`read_csv` can read back losslessly."""
    string_df = df.selectExpr(
        *(f"CAST({quoted(name)} AS STRING) AS {quoted(name)}" for name in df.columns)
    )
    string_df.write.csv(path, quoteAll=True, **_CSV_DIALECT)


def infer_types(df: DataFrame) -> DataFrame:
    """Cast the string columns of a schemaless CSV table to types inferred from all values; see ``inference``."""
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    types_df = infer_text_column_types(
        stack_columns(df, string_columns, "string").withColumnRenamed("value", "cell")
    )
    inferred_types = dict(types_df.select("column_name", "inferred_type").collect())
    return coerce_types(df, dict.fromkeys(string_columns, "double") | inferred_types)


def read_json(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON documents, each an array of records or ``{column: {row: value}}``, into one table.

    Column types are inferred from all values; see ``inference``. Nested values are read as null.
    """
    bodies = spark.read.text(path, wholetext=True).selectExpr(
        "_metadata.file_path AS file_id", "value AS body"
    )
    documents = materialize(parse_json_bodies(bodies))
    if (
        malformed_file := documents.filter("problem IS NOT NULL")
        .select("file_id", "problem")
        .first()
    ):
        raise ValueError(
            f"Cannot read {malformed_file.file_id}: {malformed_file.problem}"
        )

    types_df = infer_json_column_types(documents, table="'all'").select(
        "column_name", "inferred_type"
    )
    positions_by_column = documents.selectExpr(
        "posexplode(header) AS (position, column_name)"
    ).groupBy("column_name")
    columns = positions_by_column.agg(*named_exprs(position="min(position)")).join(
        types_df, "column_name"
    )
    columns = columns.orderBy("position", "column_name").take(MAX_COLUMNS + 1)
    if len(columns) > MAX_COLUMNS:
        raise ValueError(
            f"{path} has more than {MAX_COLUMNS} columns; read it as cells instead"
        )

    fields = explode_json_records(documents).selectExpr(
        "map_from_arrays(header, cells) AS fields"
    )
    return fields.select(
        *(
            parse_as(f"fields[{literal(name)}]", dtype).alias(name)
            for name, _, dtype in columns
        )
    )


def read_untyped(
    spark: SparkSession, path: str, file_format: str | None = None
) -> DataFrame:
    """Read a CSV or JSON file or directory with schema inference. The format defaults to the path's extension."""
    match file_format or path.rpartition(".")[2].lower():
        case "csv":
            return infer_types(read_csv(spark, path))
        case "json":
            return read_json(spark, path)
    raise ValueError(f"Say whether {path} is csv or json")


def write_json(df: DataFrame, path: str, mode: str = "error") -> None:
    """Write a table as JSON Lines. Null fields are kept so that every line has the same keys."""
    df.write.json(path, mode, ignoreNullFields=False)


def read_landing_folder(spark: SparkSession, root: str) -> DataFrame:
    """Read one row per file in ``root/<source>/``, numbered in arrival order, for loading as deliveries."""
    files = spark.read.format("binaryFile").load(f"{root}/*/*.{{csv,json}}")
    file_ids = add_row_number(
        files.select("path", "modificationTime"),
        ["modificationTime", "path"],
        name="file_id",
    )
    return files.join(file_ids.select("path", "file_id"), "path").selectExpr(
        "file_id",
        "element_at(split(path, '/'), -2) AS source_name",
        "substring_index(path, '.', -1) AS file_format",
        "CAST(modificationTime AS TIMESTAMP_NTZ) AS received_at",
        "CAST(content AS STRING) AS body",
    )
