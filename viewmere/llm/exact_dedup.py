"""Exact deduplication using content-defined chunking, implemented in pure Spark SQL.

Chunk boundaries depend on the hash of two adjacent words, so the same word sequence always splits the same way.
Each distinct chunk gets an ID that is verified against its content, and each document is represented by its *recipe*,
the ordered list of its chunk IDs. Equal recipes imply equal texts, even when hashes collide.
Text is shuffled only once, as deduplicated chunks; later stages shuffle just a few bytes per chunk.
"""

from pyspark.sql import DataFrame

from viewmere.functions.sql import named_exprs
from viewmere.llm.corpus import WHITESPACE, select_texts, exclude_documents
from viewmere.operators.joins import join_dimension
from viewmere.workspace import broadcast_if_small, stage

# Matches any whitespace run except a single space, which is already normalized.
_IRREGULAR_SPACE_PATTERN = rf"[{WHITESPACE}](?:[{WHITESPACE}]+|(?<! ))"


def chunk_texts(texts: DataFrame, chunk_words: int, hash_bits: int = 64) -> DataFrame:
    """Normalize whitespace and split each text into numbered chunks of about ``chunk_words`` words.

    Joining the chunks with spaces reconstructs the normalized text.
    """
    normalized = texts.selectExpr(
        "doc_id", f"regexp_replace(text, r'{_IRREGULAR_SPACE_PATTERN}', ' ') AS text"
    )
    tokenized = normalized.selectExpr(
        "doc_id", "sha2(text, 256) AS text_sha256", "split(text, ' ') AS words"
    )
    is_boundary = (
        f"i = 0 OR i = size(words) OR hash(words[i - 1], words[i]) % {chunk_words} = 0"
    )
    with_boundaries = tokenized.selectExpr(
        "*", f"filter(sequence(0, size(words)), i -> {is_boundary}) AS cuts"
    )
    chunk_sql = "array_join(slice(words, cuts[i - 1] + 1, cuts[i] - cuts[i - 1]), ' ')"
    chunks = with_boundaries.selectExpr(
        "doc_id",
        "text_sha256",
        f"posexplode(transform(sequence(1, size(cuts) - 1), i -> {chunk_sql})) AS (position, chunk)",
    )
    return chunks.selectExpr(
        "*", f"shiftright(xxhash64(chunk), {64 - hash_bits}) AS chunk_hash"
    )


def _find_colliding_chunks(chunks: DataFrame) -> DataFrame:
    """Find chunks with hash collisions and assign each a ``variant`` number to disambiguate them."""
    chunks_by_hash = chunks.groupBy("chunk_hash").agg(
        *named_exprs(spellings="collect_set(chunk)")
    )
    return chunks_by_hash.filter("size(spellings) > 1").selectExpr(
        "chunk_hash", "posexplode(sort_array(spellings)) AS (variant, chunk)"
    )


def build_chunk_recipes(
    docs: DataFrame, chunk_words: int = 128, hash_bits: int = 64
) -> DataFrame:
    """Return each document's ``recipe`` of collision-free chunk IDs and the ``text_sha256`` of its normalized text."""
    chunks = chunk_texts(select_texts(docs), chunk_words, hash_bits)
    verified = chunks.join(
        broadcast_if_small(_find_colliding_chunks(chunks)),
        ["chunk_hash", "chunk"],
        "left",
    )
    entry = "struct(position, struct(chunk_hash, coalesce(variant, 0) AS variant) AS identifier)"
    return verified.groupBy("doc_id", "text_sha256").agg(
        *named_exprs(recipe=f"sort_array(collect_list({entry})).identifier")
    )


def find_exact_duplicates(
    docs: DataFrame, chunk_words: int = 128, hash_bits: int = 64
) -> DataFrame:
    """Group exact duplicates and return ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each document.

    ``keep_id`` is the lowest ID in the group. Texts are compared case-sensitively, without trimming, after collapsing
    each run of ASCII whitespace to a single space. Null and empty texts form one group, and long texts are not
    truncated. Rows with a null ID are dropped, the rest are deduplicated by ID, and extra columns are ignored. Empty
    input returns an empty DataFrame. ``chunk_words`` and ``hash_bits`` affect performance only, never the result.
    """
    recipes = stage(build_chunk_recipes(docs, chunk_words, hash_bits))
    groups = recipes.groupBy("recipe").agg(
        *named_exprs(keep_id="min(doc_id)", group_size="count(*)")
    )
    return join_dimension(recipes, groups, "recipe").selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id = keep_id AS kept", "text_sha256"
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the documents marked ``kept`` by :func:`find_exact_duplicates`, preserving all columns."""
    return exclude_documents(docs, find_exact_duplicates(docs).filter("NOT kept"))
