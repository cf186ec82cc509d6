"""Synthetic text generators, edge-case data and reference implementations of the corpus operators."""

import random
import re
from collections import Counter, defaultdict
from collections.abc import Mapping
from fractions import Fraction
from itertools import combinations

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

ODD_TEXTS = [
    None,
    "",
    " ",
    "\t\r\n",
    "one",
    "One",
    "É é",
    "a\u00a0b\u2003c",
    "\x00",
    "😀 " * 7,
    "x" * 70_000,
]
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "body chosen chunk copies count end grade host keep_id kept key keys n_tokens path payload place position "
    "refers_to rule score seed shard shift size spans start target taken toxic weight words"
).split()


def read_column(data_dir: str, table: str, column: str) -> dict:
    """Read one column of a Parquet table into a dict keyed by the table's first column."""
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet")
    return dict(zip(arrow_table.column(0).to_pylist(), arrow_table[column].to_pylist()))


def prose(seed: int, n_words: int, vocabulary: int = 5000) -> list[str]:
    """Generate a reproducible list of synthetic words."""
    return [
        f"w{word_id}"
        for word_id in random.Random(seed).choices(range(vocabulary), k=n_words)
    ]


def replace_words(words: list[str], positions: list[int], prefix: str = "x") -> str:
    """Join the words into a text, replacing those at ``positions`` with placeholders."""
    return " ".join(
        f"{prefix}{pos}" if pos in positions else word for pos, word in enumerate(words)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns that conflict with the operators' internal names, plus one whose name needs quoting."""
    return df.select(
        "*",
        *(lit("extra").alias(name) for name in [*CONFLICTING_COLUMN_NAMES, "a.b c"]),
    )


def collect_by_id(df: DataFrame, *columns: str) -> dict:
    """Collect ``columns`` (default: all non-key columns) into a dict keyed by the first, which must be unique."""
    rows = df.collect()
    rows_by_id = {
        row[0]: tuple(row[name] for name in columns) if columns else row[1:]
        for row in rows
    }
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def reference_jaccard(
    texts: Mapping[int, str | None], threshold: Fraction = Fraction(3, 4)
) -> dict[int, tuple]:
    """Return each document's shingle set size, component and link count by comparing all pairs sharing a shingle."""
    shingles, inverted_index = {}, defaultdict(list)
    for doc_id, text in sorted(texts.items()):
        words = re.findall(
            r"[^\x20\x09-\x0D]+",
            re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
        )
        shingles[doc_id] = {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, 1))
            if words
        }
        for shingle in shingles[doc_id]:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    components, link_counts = {doc_id: doc_id for doc_id in shingles}, Counter()
    for (a, b), overlap in overlaps.items():
        if overlap >= threshold * (len(shingles[a]) + len(shingles[b]) - overlap):
            link_counts.update((a, b))
            low, high = sorted((components[a], components[b]))
            if low != high:
                components = {
                    doc_id: low if root == high else root
                    for doc_id, root in components.items()
                }
    return {
        doc_id: (len(shingles[doc_id]), components[doc_id], link_counts[doc_id])
        for doc_id in shingles
    }


def reference_leaks(
    texts: Mapping[int, str | None], items: Mapping[int, str | None]
) -> set[tuple[int, int]]:
    """Return ``(doc_id, item_id)`` pairs matching on at least 11 of 13 aligned words, or on all of a shorter item."""

    def tokenize(text: str | None) -> list[str]:
        return re.findall(r"[^\W_]+", (text or "").lower())

    item_words = {item_id: tokenize(text) for item_id, text in items.items()}
    trigram_index = defaultdict(list)
    leaks = set()
    for item_id, words in item_words.items():
        for item_pos, trigram in enumerate(zip(words, words[1:], words[2:])):
            trigram_index[trigram].append((item_id, item_pos))
    for doc_id, text in texts.items():
        words = tokenize(text)
        short_ngrams = {*zip(words), *zip(words, words[1:])}
        leaks.update(
            (doc_id, item_id)
            for item_id in items
            if tuple(item_words[item_id]) in short_ngrams
        )
        trigrams = enumerate(zip(words, words[1:], words[2:]))
        for item_id, offset in {
            (item_id, doc_pos - item_pos)
            for doc_pos, trigram in trigrams
            for item_id, item_pos in trigram_index.get(trigram, ())
        }:
            matches = [
                words[offset + i] == word
                for i, word in enumerate(item_words[item_id])
                if 0 <= offset + i < len(words)
            ]
            is_full_match = len(item_words[item_id]) == sum(matches)
            if is_full_match or any(
                sum(matches[start : start + 13]) >= 11
                for start in range(len(matches) - 12)
            ):
                leaks.add((doc_id, item_id))
    return leaks
