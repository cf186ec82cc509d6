"""Linear-time construction of a shard's suffix array (SA-IS) and permuted longest-common-prefix (PLCP) array.

See Nong, Zhang and Chan, "Linear Suffix Array Construction by Almost Pure Induced-Sorting" (2009), and Karkkainen,
Manzini and Puglisi, "Permuted Longest-Common-Prefix Array" (2009). A text here is an array of small non-negative
symbols terminated by a unique 0 sentinel.
"""

import numpy as np

from viewmere.llm.arrays import run_starts

# Marks a slot that the current induction pass has not filled yet.
_PENDING = -1
# Block size limits for an induction pass. Smaller blocks are not worth vectorizing, and larger ones exceed the cache.
_LEAST_BLOCK, _LARGEST_BLOCK = 128, 1 << 15
# Suffix comparison is vectorized for this many symbols. Pairs that still match are then compared in strides.
_LOCKSTEP_SYMBOLS, _STRIDE = 48, 32


def encode_with_sentinel(data: bytes) -> np.ndarray:
    """Encode bytes as symbols by adding 1 to each and appending a 0 sentinel."""
    text = np.zeros(len(data) + 1, np.int32)
    text[:-1] = np.frombuffer(data, np.uint8)
    text[:-1] += 1
    return text


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes (smaller than the next). A run of equal symbols takes the type of its last position."""
    run_ends = np.flatnonzero(text[:-1] != text[1:])
    return np.append(
        np.repeat(text[run_ends] < text[run_ends + 1], np.diff(run_ends, prepend=-1)),
        True,
    )


def _induce_pass(
    suffixes: np.ndarray, prev_buckets: np.ndarray, bucket_heads: np.ndarray
) -> None:
    """Scan ``suffixes`` and append each one's predecessor in the text to its bucket, skipping negative buckets.

    Slots before the next pending one are final, so processing them as a block is equivalent to a sequential scan.
    """
    slots, buckets, next_free = map(memoryview, (suffixes, prev_buckets, bucket_heads))
    start, step = 0, _LEAST_BLOCK
    while start < len(suffixes):
        block = suffixes[start : start + min(4 * step, _LARGEST_BLOCK)]
        step = (
            int(min_idx) if block[min_idx := block.argmin()] == _PENDING else len(block)
        )
        if step < _LEAST_BLOCK:
            step = _LEAST_BLOCK
            for suffix in slots[start : start + step]:
                if (bucket := buckets[suffix]) >= 0:
                    slots[slot := next_free[bucket]] = suffix - 1
                    next_free[bucket] = slot + 1
        else:
            targets = prev_buckets.take(block[:step])
            inducing_idx = np.flatnonzero(targets >= 0)
            keys = np.sort(targets[inducing_idx].astype(np.int64) << 32 | inducing_idx)
            targets = keys >> 32
            offsets = run_starts(targets)
            bucket_ids = targets[offsets]
            counts = np.append(offsets[1:], len(keys)) - offsets
            suffixes[
                (bucket_heads[bucket_ids] - offsets).repeat(counts)
                + np.arange(len(keys))
            ] = (block[keys & 0xFFFFFFFF] - 1)
            bucket_heads[bucket_ids] += counts
        start += step


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, lms_starts: np.ndarray
) -> np.ndarray:
    """Induce L-type suffixes forwards, then S-type backwards, from leftmost S-type (LMS) suffixes in bucket order."""
    counts = np.bincount(text)
    n_s_type, n_lms = (
        np.bincount(text[idx], minlength=len(counts))
        for idx in (np.flatnonzero(is_s_type), lms_starts)
    )
    bucket_ends = np.cumsum(counts)
    prev_buckets = np.full(len(text), -1, np.int32)
    # Each bucket holds L-type suffixes (0), then S-type suffixes (1). LMS suffixes seed the last S-type slots (2).
    sizes = np.stack([counts - n_s_type, n_s_type - n_lms, n_lms], axis=1)
    slot_types = np.tile(np.arange(3, dtype=np.int8), len(counts)).repeat(sizes.ravel())

    # Empty slots hold suffix 0, which has no predecessor and so induces nothing.
    suffixes = np.zeros(len(text), np.int32)
    suffixes[slot_types == 0], suffixes[slot_types == 2] = _PENDING, lms_starts
    prev_buckets[1:] = ((text + 1) * ~is_s_type - 1)[:-1]
    _induce_pass(suffixes, prev_buckets, bucket_ends - counts)

    # Skip the first slot: it holds the sentinel, which is never induced.
    suffixes[1:][slot_types[1:] > 0] = _PENDING
    reversed_suffixes = suffixes[::-1].copy()
    prev_buckets[1:] = ((text + 1) * is_s_type - 1)[:-1]
    _induce_pass(reversed_suffixes, prev_buckets, len(text) - bucket_ends)
    return reversed_suffixes[::-1].copy()


def _rank_substrings(
    text: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return dense ranks for substrings given in sorted order."""
    differs = np.ones(len(starts), bool)
    candidates = 1 + np.flatnonzero(lengths[1:] == lengths[:-1])
    sizes = lengths[candidates]
    offsets = np.cumsum(sizes, dtype=np.int32) - sizes
    positions = np.repeat(starts[candidates] - offsets, sizes) + np.arange(
        sizes.sum(), dtype=np.int32
    )
    prev_positions = positions + np.repeat(
        starts[candidates - 1] - starts[candidates], sizes
    )
    differs[candidates] = np.logical_or.reduceat(
        text[positions] != text[prev_positions], offsets
    )
    return np.cumsum(differs, dtype=np.int32) - 1


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of the text's suffixes in lexicographic order."""
    if len(text) == 1:
        return np.zeros(1, np.int32)
    is_s_type = _classify_suffixes(text)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_starts = np.flatnonzero(is_lms).astype(np.int32)

    by_symbol = np.sort(text[lms_starts].astype(np.int64) << 32 | lms_starts).astype(
        np.int32
    )
    by_substring = _induced_sort(text, is_s_type, by_symbol)
    by_substring = by_substring[is_lms[by_substring]]
    lms_idx = np.cumsum(is_lms, dtype=np.int32)[by_substring] - 1
    ranks = _rank_substrings(
        text, by_substring, np.diff(lms_starts, append=lms_starts[-1])[lms_idx] + 1
    )
    if ranks[-1] + 1 == len(ranks):
        return _induced_sort(text, is_s_type, by_substring)
    reduced_text = np.empty(len(ranks), np.int32)
    reduced_text[lms_idx] = ranks
    return _induced_sort(text, is_s_type, lms_starts[suffix_array(reduced_text)])


def permuted_lcp_array(text: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Return, in text order, each suffix's longest common prefix length with its predecessor in the suffix array.

    If both suffixes are preceded by the same symbol, the value is one less than at the previous position. Only the
    other, *irreducible* positions are compared: first vectorized, then one by one, starting from the lower bound given
    by the previous position.
    """
    predecessors = np.empty_like(suffixes)
    predecessors[suffixes] = np.roll(suffixes, 1)
    irreducible = np.flatnonzero(np.roll(text, 1) != text[predecessors - 1])
    ends = np.zeros(len(text), np.int32)
    positions = irreducible
    prev_positions = predecessors[irreducible].astype(np.int64)
    for length in range(_LOCKSTEP_SYMBOLS):
        ends[positions] = positions + length
        match_idx = np.flatnonzero(
            text[length:].take(positions) == text[length:].take(prev_positions)
        )
        positions = positions.take(match_idx)
        prev_positions = prev_positions.take(match_idx)

    symbols = memoryview(text)
    match_ends = memoryview(ends)
    end = 0
    for start, distance in zip(
        memoryview(positions), memoryview(prev_positions - positions)
    ):
        end = max(end, start + _LOCKSTEP_SYMBOLS)
        while (
            symbols[end : end + _STRIDE]
            == symbols[end + distance : end + distance + _STRIDE]
        ):
            end += _STRIDE
        while symbols[end] == symbols[end + distance]:
            end += 1
        match_ends[start] = end
    ends[-1] = len(text) - 1
    return np.maximum.accumulate(ends) - np.arange(len(text), dtype=np.int32)
