"""Build a training mix from raw documents: filter toxicity, deduplicate, decontaminate, then mix sources.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` is the corpus
directory containing the labels and benchmark. All but the last preserve the input schema, regardless of column names.

Null and empty texts are treated as clean, are duplicates of one another and add nothing to the mix. Texts are never
truncated. From deduplication onward, rows with a null ``doc_id`` are dropped and rows sharing an ID count once.
Deduplication keeps the lowest ID, a null source is treated as its own source, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from viewmere.llm.corpus import load_table
from viewmere.llm.decontamination import drop_contaminated
from viewmere.llm.exact_dedup import drop_exact_duplicates
from viewmere.llm.jaccard import drop_near_duplicates
from viewmere.llm.mixing import apply_mixture_plan
from viewmere.llm.queries import train_severity_model, plan_default_mixture
from viewmere.llm.toxicity import drop_toxic
from viewmere.workspace import stage


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a severity model trained on the labelled documents in ``sf_dir``."""
    return drop_toxic(docs, train_severity_model(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by whitespace-normalised text, keeping the lowest ID."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID in each connected component of near duplicates (five-word shingle Jaccard >= 0.75)."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a passage from the benchmark in ``sf_dir``, allowing a few word substitutions."""
    return drop_contaminated(docs, load_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Emit each document zero to two times to meet its source's target, adding a ``copy_number`` column."""
    return apply_mixture_plan(docs, plan_default_mixture(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each result as Parquet for the next stage."""
    docs = load_table(spark, sf_dir, "documents")
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs
