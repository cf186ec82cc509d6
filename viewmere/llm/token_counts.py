"""Token counting for SentencePiece BPE models, using vectorized merges over ragged arrays.

The distinct pre-tokens in a batch of texts are concatenated into one symbol array. In each iteration, every pre-token
merges its lowest-ranked pair (leftmost on ties), and those with no mergeable pair are counted and dropped. The number
of iterations depends on the longest pre-token, not on the number of texts.
"""

import heapq
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, expr

from viewmere.llm.arrays import find_sorted, batch_by_weight, lengths_to_offsets

_SPACE_MARK = "▁"
_NO_MERGE = np.iinfo(np.int32).max
_BATCH_BYTES = 4 << 20
# Each vectorized iteration merges only one pair per pre-token, so longer pre-tokens use an equivalent heap-based merge.
_MAX_VECTORIZED_SYMBOLS = 128
# Text that any normalization of whitespace, ligatures or full-width letters would change.
_NORMALIZATION_PROBE = "  ﬁne \tＡ é \U0001f9ea  "


@dataclass(frozen=True)
class Vocabulary:
    """A BPE model as sorted arrays. Symbols below ``size`` are piece ids; ``size + n`` represents n fallback bytes."""

    size: int
    characters: np.ndarray
    character_symbols: np.ndarray
    neighbours: np.ndarray
    pairs: np.ndarray
    pair_ranks: np.ndarray
    pair_symbols: np.ndarray

    def symbols_of(self, code_points: np.ndarray) -> np.ndarray:
        """Return the initial symbol for each code point."""
        symbols = (
            self.size
            + 1
            + np.searchsorted([0x80, 0x800, 0x10000], code_points, "right").astype(
                np.int32
            )
        )
        match_idx, vocab_idx = find_sorted(self.characters, code_points)
        symbols[match_idx] = self.character_symbols[vocab_idx]
        return symbols

    def merges_of(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up the merge rank and merged symbol for each pair of symbols."""
        ranks = np.full(len(left), _NO_MERGE, np.int32)
        merged = np.zeros(len(left), np.int32)
        match_idx, vocab_idx = find_sorted(self.pairs, _pack_pair_keys(left, right))
        ranks[match_idx], merged[match_idx] = (
            self.pair_ranks[vocab_idx],
            self.pair_symbols[vocab_idx],
        )
        return ranks, merged


def _pack_pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def load_vocabulary(model_file: str) -> Vocabulary:
    """Load a SentencePiece model, rejecting it unless it uses BPE with byte fallback and no normalization."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    reserved_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    piece_ids = {
        model.id_to_piece(symbol).replace(_SPACE_MARK, " "): symbol
        for symbol in range(len(model))
        if not any(check(symbol) for check in reserved_checks)
    }
    ranks = np.unique(
        [-model.get_score(symbol) for symbol in range(len(model))], return_inverse=True
    )[1]
    characters = np.array(
        sorted(
            (ord(piece), symbol)
            for piece, symbol in piece_ids.items()
            if len(piece) == 1
        )
    )
    bigrams = np.unique(
        [
            ord(left) << 32 | ord(right)
            for piece in piece_ids
            for left, right in zip(piece, piece[1:])
        ]
    )
    merges = sorted(
        (
            piece_ids[piece[:split]] << 32 | piece_ids[piece[split:]],
            ranks[symbol],
            symbol,
        )
        for piece, symbol in piece_ids.items()
        for split in range(1, len(piece))
        if piece[:split] in piece_ids and piece[split:] in piece_ids
    )
    vocabulary = Vocabulary(
        len(model), *characters.T.copy(), bigrams, *np.array(merges).T.copy()
    )

    probe_texts = [_NORMALIZATION_PROBE, *piece_ids]
    counts = count_tokens([text.encode() for text in probe_texts], vocabulary)
    if counts.tolist() != [
        len(tokens) for tokens in model.encode(probe_texts, num_threads=1)
    ]:
        raise ValueError(
            f"{model_file} is not a plain BPE model with byte fallback and without normalisation"
        )
    return vocabulary


def _merge_vectorized(
    symbols: np.ndarray, lengths: np.ndarray, vocabulary: Vocabulary
) -> np.ndarray:
    """Apply BPE merges to all sequences of a ragged array at once and return their final lengths."""
    final_lengths = lengths.copy()
    active = np.arange(len(lengths))
    ranks, merged = vocabulary.merges_of(symbols, np.roll(symbols, -1))
    while len(active):
        ends = np.cumsum(lengths)
        ranks[ends - 1] = _NO_MERGE
        best_pairs = np.minimum.reduceat(
            _pack_pair_keys(ranks, np.arange(len(ranks))), ends - lengths
        )
        has_merge = best_pairs >> 32 != _NO_MERGE
        merge_idx = best_pairs[has_merge] & 0xFFFFFFFF
        symbols[merge_idx] = merged[merge_idx]

        keep_mask = np.repeat(has_merge, lengths)
        stale = np.zeros(len(symbols), bool)
        keep_mask[merge_idx + 1] = False
        stale[merge_idx] = stale[merge_idx - 1] = True
        symbols = symbols[keep_mask]
        ranks = ranks[keep_mask]
        merged = merged[keep_mask]
        stale = np.flatnonzero(stale[keep_mask])
        ranks[stale], merged[stale] = vocabulary.merges_of(
            symbols[stale], symbols.take(stale + 1, mode="wrap")
        )
        active = active[has_merge]
        lengths = lengths[has_merge] - 1
        final_lengths[active] = lengths
    return final_lengths


def _merge_with_heap(
    sequences: Sequence[list[int]], vocabulary: Vocabulary
) -> Iterator[int]:
    """Apply BPE merges to each long sequence in O(n log n) time and yield its final length."""
    merges = dict(
        zip(
            vocabulary.pairs.tolist(),
            zip(vocabulary.pair_ranks.tolist(), vocabulary.pair_symbols.tolist()),
        )
    )
    sentinel = vocabulary.size
    for sequence in sequences:
        symbols = [sentinel, *sequence, sentinel]
        n_symbols = len(sequence)
        prev_idx = list(range(-1, len(symbols) - 1))
        next_idx = list(range(1, len(symbols) + 1))
        heap, pending = [], range(1, len(sequence))
        while pending or heap:
            for left in pending:
                if (pair := symbols[left] << 32 | symbols[next_idx[left]]) in merges:
                    heapq.heappush(heap, (merges[pair][0], left, pair))
            pending = ()
            if heap:
                _, left, pair = heapq.heappop(heap)
                right = next_idx[left]
                if symbols[left] << 32 | symbols[right] == pair:
                    symbols[left], symbols[right] = merges[pair][1], sentinel
                    next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
                    pending = (prev_idx[left], left)
                    n_symbols = n_symbols - 1
        yield n_symbols


def _count_tokens_per_pre_token(
    pre_tokens: list[str], vocabulary: Vocabulary
) -> np.ndarray:
    """Count the tokens in each pre-token, first splitting it at character bigrams that occur in no piece."""
    code_points = np.frombuffer("".join(pre_tokens).encode("utf-32-le"), np.int32)
    offsets = lengths_to_offsets(map(len, pre_tokens))[:-1]
    is_boundary = np.ones(len(code_points), bool)
    is_boundary[
        find_sorted(
            vocabulary.neighbours, _pack_pair_keys(code_points[:-1], code_points[1:])
        )[0]
        + 1
    ] = False
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary)
    lengths = np.diff(starts, append=len(code_points))

    symbols = vocabulary.symbols_of(code_points)
    is_short = lengths <= _MAX_VECTORIZED_SYMBOLS
    counts = np.empty(len(starts), np.int64)
    counts[is_short] = _merge_vectorized(
        symbols[np.repeat(is_short, lengths)], lengths[is_short], vocabulary
    )
    if not is_short.all():
        sequences = [
            symbols[start : start + length].tolist()
            for start, length in zip(starts[~is_short], lengths[~is_short])
        ]
        counts[~is_short] = list(_merge_with_heap(sequences, vocabulary))
    extra_byte_tokens = np.maximum(symbols - vocabulary.size - 1, 0)
    return np.add.reduceat(counts, np.searchsorted(starts, offsets)) + np.add.reduceat(
        extra_byte_tokens, offsets
    )


def count_tokens(texts: Sequence[bytes], vocabulary: Vocabulary) -> np.ndarray:
    """Return the number of tokens in each UTF-8 text. A pre-token is a word with its leading spaces."""
    prefixed = [
        b" " + text.replace(_SPACE_MARK.encode(), b" ") if text else b""
        for text in texts
    ]
    joined = b"".join(prefixed)
    text_offsets = lengths_to_offsets(map(len, prefixed))
    if not joined:
        return np.zeros(len(texts), np.int64)
    is_space = np.frombuffer(joined, np.uint8) == ord(" ")
    is_boundary = np.concatenate([[True], is_space[1:] & ~is_space[:-1], [True]])
    is_boundary[text_offsets] = True
    pre_token_offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(pre_token_offsets), pa.py_buffer(joined)]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(pre_token_offsets) - 1, buffers
    ).dictionary_encode()

    distinct = [
        pre_token.decode(errors="replace")
        for pre_token in encoded.dictionary.to_numpy(zero_copy_only=False)
    ]
    counts = _count_tokens_per_pre_token(distinct, vocabulary)[
        encoded.indices.to_numpy()
    ]
    return np.diff(
        np.concatenate([[0], np.cumsum(counts)])[
            np.searchsorted(pre_token_offsets, text_offsets)
        ]
    )


def token_counts(docs: DataFrame, model_file: str) -> DataFrame:
    """Return each row's ``doc_id``, UTF-8 size (``n_bytes``) and token count excluding BOS and EOS (``n_tokens``).

    The model is loaded on the driver and serialized with the UDF. Null and empty texts have no tokens, long texts are
    never truncated, and strings such as ``<s>`` are treated as plain text. Rows are processed independently, without a
    shuffle, so null and duplicate ids pass through. Other columns are ignored, and empty input gives empty output.
    """
    vocabulary = load_vocabulary(model_file)

    @arrow_udf("bigint")
    def n_tokens(bodies: pa.Array) -> pa.Array:
        batches = batch_by_weight((body.as_py() for body in bodies), len, _BATCH_BYTES)
        return pa.array(
            [count for batch in batches for count in count_tokens(batch, vocabulary)],
            pa.int64(),
        )

    body = expr("CAST(coalesce(text, '') AS BINARY)")
    return docs.select(
        "doc_id",
        F.length(body).cast("bigint").alias("n_bytes"),
        n_tokens(body).alias("n_tokens"),
    )
