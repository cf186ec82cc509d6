"""Shared helpers for reading document tables.

Operators that compare documents identify them by an integer ``doc_id``. They drop rows with a null ``doc_id`` and
deduplicate rows that share one. Null text is treated as an empty string. Other columns are passed through
unchanged, regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession

from viewmere.functions.sql import named_exprs
from viewmere.session import enable_skew_join_optimization
from viewmere.workspace import broadcast_if_small

# ASCII whitespace, for use inside a regex character class. Matches the characters that ``bytes.split`` splits on.
WHITESPACE = r"\x20\x09-\x0D"
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from a corpus directory and enable skew join optimization for the session.

    Also limit Arrow batches to 4 MB unless a size is already configured. With Spark's 64 MB default, every task would
    hold several times that amount in off-heap memory.
    """
    enable_skew_join_optimization(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "4m")
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", content: str = "text"
) -> DataFrame:
    """Return one row per non-null key, keeping the row whose ``content`` sorts last.

    In the common case where keys are already unique, only the keys are shuffled to verify this.
    """
    df = df.filter(f"{key} IS NOT NULL")
    if df.groupBy(key).count().filter("count > 1").count() == 0:
        return df
    last_row_sql = f"max_by(struct(*), struct({content}, xxhash64(to_json(struct(*)))))"
    return df.groupBy(key).agg(*named_exprs(chosen=last_row_sql)).select("chosen.*")


def select_texts(docs_df: DataFrame) -> DataFrame:
    """Return one row per document with a non-null ``doc_id`` and ``text``."""
    return deduplicate_by_key(
        docs_df.selectExpr(
            "CAST(doc_id AS BIGINT) AS doc_id", "coalesce(text, '') AS text"
        )
    )


def select_bodies(docs_df: DataFrame) -> DataFrame:
    """Return each document's ``doc_id`` and its text as UTF-8 bytes in ``body``."""
    return select_texts(docs_df).selectExpr("doc_id", "CAST(text AS BINARY) AS body")


def exclude_documents(docs_df: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Deduplicate the documents and drop those whose ``doc_id`` is in ``rejected_df``, keeping all columns."""
    docs_df = deduplicate_by_key(docs_df)
    rejected_df = broadcast_if_small(rejected_df.select("doc_id"))
    return docs_df.join(
        rejected_df, docs_df["doc_id"] == rejected_df["doc_id"], "left_anti"
    )
