"""Predefined corpus jobs over a directory of Parquet tables: ``documents``, ``pages``, ``labels`` and ``benchmark``."""

import os
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from viewmere.config import DEFAULT_AS_OF
from viewmere.functions.sql import literal
from viewmere.llm import mixing
from viewmere.llm.corpus import load_table
from viewmere.llm.decontamination import detect_contamination
from viewmere.llm.exact_dedup import find_exact_duplicates
from viewmere.llm.jaccard import jaccard_components
from viewmere.llm.licenses import find_license_notices
from viewmere.llm.repeats import remove_repeats
from viewmere.llm.token_counts import token_counts
from viewmere.llm.toxicity import SeverityModel, fit_severity_model, predict_severity
from viewmere.llm.url_filter import create_rule_table, apply_url_rules
from viewmere.llm.warc import index_warc, write_warc
from viewmere.workspace import ScratchDirectory, generate_unique_path

TOKENIZER_FILE = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096

# Round-robin source weights, mixture size relative to the corpus, and maximum copies per document.
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MAX_REPEATS = 2

# Each rule is (verdict, host, path prefix).
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)

# License phrases whose exact matches are reported separately from the fuzzy matching results.
BASE_PHRASES = ("GNU General Public License", "Apache License", "CC BY", "MIT License")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that match a 13-word window of a benchmark item with at most two substitutions."""
    return detect_contamination(
        load_table(spark, data_dir, "documents"),
        load_table(spark, data_dir, "benchmark"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's component and link count, using five-word shingles and a Jaccard threshold of 0.75."""
    return jaccard_components(load_table(spark, data_dir, "documents"))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lowest ID and the size of each document's duplicate group, after whitespace normalization."""
    return find_exact_duplicates(load_table(spark, data_dir, "documents"))


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the context length.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    model_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    counts = token_counts(load_table(spark, data_dir, "documents"), model_file)
    return counts.selectExpr("*", f"n_tokens > {CONTEXT_TOKENS} AS over_limit")


def plan_default_mixture(docs: DataFrame) -> DataFrame:
    """Build a mixture plan from document word counts, using this module's default weights and limits."""
    sizes = mixing.count_document_words(docs)
    return mixing.plan_mixture(
        sizes,
        mixing.assign_cyclic_weights(sizes, SOURCE_WEIGHTS),
        MIX_SHARE,
        MAX_REPEATS,
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a mixture that meets the per-source targets."""
    return plan_default_mixture(load_table(spark, data_dir, "documents"))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow/block verdict and matching rule for each page URL. Unmatched URLs are allowed."""
    return apply_url_rules(
        load_table(spark, data_dir, "pages"), create_rule_table(spark, URL_RULES)
    )


def repeated_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 400-byte substrings and return per-document statistics and a hash of the remaining bytes.

    ``n_bytes`` is the length before removal, and ``has_repeats`` indicates whether any bytes were removed.
    """
    return remove_repeats(load_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
        "size(spans) > 0 AS has_repeats",
    )


def train_severity_model(spark: SparkSession, data_dir: str) -> SeverityModel:
    """Train on labeled documents with three grades: non-toxic, and the less and more severe halves of the toxic class."""
    grades = load_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "int(toxic) AS grade"
    )
    return fit_severity_model(
        load_table(spark, data_dir, "documents"), grades, split_top_grade=True
    )


def toxicity_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity and expected severity with a model trained on the labeled documents."""
    return predict_severity(
        load_table(spark, data_dir, "documents"), train_severity_model(spark, data_dir)
    )


def archived_pages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Write all pages to WARC archives, read them back, and return the indexed record for each page."""
    run_dir = (
        generate_unique_path(spark, "crawl", out_dir)
        if out_dir
        else ScratchDirectory(spark, "crawl").folder.path
    )
    write_warc(load_table(spark, data_dir, "pages"), f"{run_dir}/archives", as_of)
    return index_warc(spark, f"{run_dir}/archives", f"{run_dir}/quarantine").drop(
        "url", "file", "offset", "length"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's exact and fuzzy license matches, including the highest similarity score."""
    is_base = (
        f"found.edits = 0 AND array_contains({literal(BASE_PHRASES)}, found.phrase)"
    )
    scanned = find_license_notices(load_table(spark, data_dir, "documents"))
    return scanned.selectExpr(
        "*", f"filter(matches, found -> {is_base}) AS base"
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.first_word) AS first_word",
        "array_max(base.first_word) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(sort_array(array_distinct(matches.label)), ',') AS labels",
        "coalesce(array_max(matches.similarity), 0D) AS score",
    )
