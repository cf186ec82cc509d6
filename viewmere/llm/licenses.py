"""License notice detection with fuzzy matching to tolerate typos and OCR errors.

A notice that allows k edits is split into k + 1 seeds, so any match must contain at least one seed exactly. A single
Aho-Corasick pass finds the seeds of all notices, and bounded edit-distance matching then runs only around those hits.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise
from string import ascii_lowercase, digits
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from viewmere.llm.arrays import batch_by_weight, lengths_to_offsets, iter_rows


class LicenseNotice(NamedTuple):
    """A phrase that identifies a license, and the maximum edit distance allowed when matching it."""

    label: str
    phrase: str
    max_edits: int = 0


# Common short notices. Phrases that are shorter or similar to another phrase allow fewer edits.
LICENSE_NOTICES = (
    LicenseNotice("gpl", "GNU General Public License", 3),
    LicenseNotice("lgpl", "GNU Lesser General Public License", 2),
    LicenseNotice("agpl", "GNU Affero General Public License", 2),
    LicenseNotice("gfdl", "GNU Free Documentation License", 3),
    LicenseNotice("apache", "Apache License", 2),
    LicenseNotice("mit", "MIT License", 1),
    LicenseNotice("mit", "Permission is hereby granted, free of charge", 4),
    LicenseNotice("bsd", "BSD License", 1),
    LicenseNotice("bsd", "Redistribution and use in source and binary forms", 4),
    LicenseNotice("mpl", "Mozilla Public License", 2),
    LicenseNotice("cc-by", "CC BY"),
    LicenseNotice("cc-by", "Creative Commons Attribution", 3),
    LicenseNotice("cc-by-nc", "CC BY-NC"),
    LicenseNotice("cc-by-nd", "CC BY-ND"),
    LicenseNotice("cc-by-sa", "CC BY-SA"),
    LicenseNotice("public-domain", "CC0 1.0"),
    LicenseNotice("public-domain", "released into the public domain", 3),
    LicenseNotice("all-rights-reserved", "All rights reserved", 2),
)

# Maps A-Z to a-z and non-alphanumeric ASCII characters to spaces.
_NORMALIZATION_TABLE = bytes(
    code if code > 127 or chr(code) in ascii_lowercase + digits else ord(" ")
    for code in bytes(range(256)).lower()
)
_MATCH_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "first_word": pa.int64(),
        "label": pa.string(),
        "phrase": pa.string(),
        "edits": pa.int32(),
        "similarity": pa.float64(),
    }
)
_SCAN_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "n_words": pa.int64(), "matches": pa.list_(_MATCH_TYPE)}
)


def _join_and_pad(words: list[bytes]) -> str:
    """Join words with spaces, pad both ends with a space, and decode as Latin-1 to get one character per byte."""
    return b" ".join([b"", *words, b""]).decode("latin-1")


def _normalize_phrase(notice: LicenseNotice) -> str:
    return _join_and_pad(
        notice.phrase.encode().translate(_NORMALIZATION_TABLE).split()
    )[1:-1]


class _NoticeScanner:
    """Matches notices using a shared seed automaton and one fuzzy regex per notice and allowed edit distance."""

    def __init__(self, notices: Sequence[LicenseNotice]):
        self.notices = notices
        self.phrases = list(map(_normalize_phrase, notices))
        self.patterns = []
        self.seeds = ahocorasick.Automaton()
        for notice_idx, (notice, phrase) in enumerate(zip(notices, self.phrases)):
            edit_limits = range(notice.max_edits + 1)
            self.patterns.append(
                [
                    regex.compile(f" (?:{regex.escape(phrase)}){{e<={edits}}} ")
                    for edits in edit_limits
                ]
            )
            for start, end in pairwise(
                len(phrase) * i // len(edit_limits) for i in range(len(edit_limits) + 1)
            ):
                self.seeds.add_word(
                    phrase[start:end],
                    [*self.seeds.get(phrase[start:end], []), (notice_idx, end)],
                )
        self.seeds.make_automaton()

    def _verified(self, text: str) -> Iterator[tuple[int, int, int, int]]:
        """Verify each seed hit and yield (edits, notice index, start, end) for its match with the fewest edits."""
        candidates = {
            (notice_idx, last + 1 - end)
            for last, hits in self.seeds.iter(text)
            for notice_idx, end in hits
        }
        for notice_idx, start in candidates:
            margin = self.notices[notice_idx].max_edits + 1
            window = (
                text,
                max(start - margin, 0),
                start + len(self.phrases[notice_idx]) + margin,
            )
            for edits, pattern in enumerate(self.patterns[notice_idx]):
                if match := pattern.search(*window):
                    yield edits, notice_idx, match.start() + 1, match.end() - 1
                    break

    def scan(self, body: bytes) -> tuple[int, list[tuple]]:
        """Return the word count and matches, dropping fuzzy matches that overlap a better match of the same notice."""
        normalized = body.translate(_NORMALIZATION_TABLE)
        words = normalized.split()
        verified = (
            sorted(set(self._verified(_join_and_pad(words)))) if self.notices else []
        )
        if not verified:
            return len(words), []

        padded_starts = lengths_to_offsets(len(word) + 1 for word in words) + 1
        is_word_byte = np.frombuffer(b" " + normalized + b" ", np.uint8) != ord(" ")
        starts, ends = (
            np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]).reshape(-1, 2).T
        )
        matches, matched_words = [], set()
        for edits, notice_idx, start, end in verified:
            start_word, end_word = np.searchsorted(padded_starts, [start, end]).tolist()
            span_words = {(notice_idx, word) for word in range(start_word, end_word)}
            if edits == 0 or matched_words.isdisjoint(span_words):
                matched_words |= span_words
                label, phrase, _ = self.notices[notice_idx]
                similarity = 1 - edits / len(self.phrases[notice_idx])
                matches.append(
                    (
                        starts[start_word],
                        ends[end_word - 1],
                        start_word,
                        label,
                        phrase,
                        edits,
                        similarity,
                    )
                )
        return len(words), sorted(matches)


def _scan_batches(
    notices: Sequence[LicenseNotice], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    scanner = _NoticeScanner(notices)
    scanned = ((doc_id, *scanner.scan(body)) for doc_id, body in iter_rows(batches))
    for batch in batch_by_weight(scanned, lambda row: len(row[2]), 1 << 13):
        yield pa.record_batch(list(map(list, zip(*batch))), schema=_SCAN_SCHEMA)


def find_license_notices(
    docs: DataFrame, notices: Sequence[LicenseNotice] = LICENSE_NOTICES
) -> DataFrame:
    """Scan each row for license notices and return ``doc_id``, ``n_words`` and ``matches`` sorted by position.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. Matches cover whole words,
    regardless of the separators between them. Each match contains the notice's ``label`` and ``phrase``, ``edits``
    (edit distance in bytes), ``similarity`` (0 to 1), the ``first_word`` index, and the UTF-8 byte offsets ``start``
    and ``end`` (exclusive). All positions are zero-based.

    Null and empty texts have no words or matches, and long texts are not truncated. Notices are deduplicated. Rows are
    scanned independently, without a shuffle, so null and duplicate IDs pass through. Extra columns are ignored, and
    empty input returns an empty DataFrame.
    """
    notices = tuple(dict.fromkeys(notices))
    for notice in notices:
        if not 0 <= 2 * notice.max_edits < len(_normalize_phrase(notice)):
            raise ValueError(
                f"{notice} needs a phrase of which its edits leave more than half"
            )
    bodies = docs.selectExpr(
        "CAST(doc_id AS BIGINT)", "CAST(coalesce(text, '') AS BINARY) AS body"
    )
    return bodies.mapInArrow(
        partial(_scan_batches, notices), from_arrow_schema(_SCAN_SCHEMA)
    )
