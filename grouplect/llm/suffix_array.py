"""Suffix array construction with SA-IS (Nong, Zhang and Chan 2009), and LCP computation.

A suffix is *S-type* if it sorts before the suffix that follows it, and *L-type* otherwise. The
order of the leftmost S-type (LMS) suffixes, those just after an L-type one, determines the order
of all the others.
"""

import numpy as np

from grouplect.llm.arrays import sizes_to_bounds, concat_ranges

_EMPTY = -1


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the suffix start positions in sorted order. The last symbol must be the only 0."""
    if len(symbols) == 1:
        return np.zeros(1, np.int64)
    is_s_type = _classify_suffixes(symbols)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_starts = np.flatnonzero(is_lms)

    presorted = _induced_sort(
        symbols, is_s_type, lms_starts[np.argsort(symbols[lms_starts], kind="stable")]
    )
    order = (np.cumsum(is_lms) - 1)[presorted.compress(is_lms[presorted])]
    names = _name_lms_substrings(symbols, lms_starts, order)
    if names.max() + 1 < len(names):
        order = suffix_array(names)
    return _induced_sort(symbols, is_s_type, lms_starts[order])


def compute_permuted_lcp(
    symbols: np.ndarray, suffixes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's sorted predecessor and their common prefix length, in text order.

    If both suffixes are preceded by the same symbol, the length is one less than at the previous
    position (Kärkkäinen, Manzini and Puglisi 2009), so only the irreducible pairs are compared.
    """
    predecessors = np.empty_like(suffixes)
    predecessors[suffixes] = np.roll(suffixes, 1)
    match_ends = np.zeros(len(symbols), np.int64)
    starts = np.flatnonzero(np.roll(symbols, 1) != symbols[predecessors - 1])
    left = starts
    right = predecessors[starts]
    length = 0
    while len(left):
        is_equal = symbols[left] == symbols[right]
        mismatches = left.compress(~is_equal)
        match_ends[mismatches - length] = mismatches
        left = left.compress(is_equal) + 1
        right = right.compress(is_equal) + 1
        length = length + 1
    return predecessors, np.maximum.accumulate(match_ends) - np.arange(len(symbols))


def _classify_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Return a mask of the S-type suffixes, as determined by the next differing symbol."""
    changes = np.flatnonzero(symbols[:-1] != symbols[1:])
    is_ascending = symbols[changes] < symbols[changes + 1]
    return np.append(np.repeat(is_ascending, np.diff(changes, prepend=-1)), True)


def _name_lms_substrings(
    symbols: np.ndarray, lms_starts: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Assign each LMS substring its dense rank, so equal substrings get the same name."""
    starts = lms_starts[order]
    sizes = np.append(np.diff(lms_starts) + 1, 1)[order]
    is_new = np.append(False, sizes[1:] != sizes[:-1])
    pairs = np.flatnonzero(~is_new)[1:]
    positions = concat_ranges(starts[pairs], sizes[pairs])
    previous_positions = positions + np.repeat(
        starts[pairs - 1] - starts[pairs], sizes[pairs]
    )
    is_mismatch = symbols[positions] != symbols[previous_positions]
    is_new[pairs] = np.logical_or.reduceat(
        is_mismatch, sizes_to_bounds(sizes[pairs])[:-1]
    )
    names = np.empty(len(order), np.int32)
    names[order] = np.cumsum(is_new)
    return names


def _induced_sort(
    symbols: np.ndarray, is_s_type: np.ndarray, lms_starts: np.ndarray
) -> np.ndarray:
    """Induce L-type suffixes from the LMS ones in a forward pass, then S-type in a backward one."""
    l_suffixes = _sweep_buckets(symbols, ~is_s_type, lms_starts)
    s_suffixes = _sweep_buckets(
        symbols.max() - symbols, np.append(is_s_type[:-1], False), l_suffixes[::-1]
    )
    s_suffixes = np.append(s_suffixes, len(symbols) - 1)[::-1]

    sizes = np.bincount(2 * symbols.astype(np.int64) + is_s_type)
    is_s_slot = np.repeat(np.arange(len(sizes)) % 2 == 1, sizes)
    suffixes = np.empty(len(symbols), np.int64)
    suffixes[is_s_slot], suffixes[~is_s_slot] = s_suffixes, l_suffixes
    return suffixes


def _sweep_buckets(
    buckets: np.ndarray, should_induce: np.ndarray, seeds: np.ndarray
) -> np.ndarray:
    """Return the suffixes selected by ``should_induce`` in sorted order.

    Each is appended to its bucket when the suffix that follows it is scanned. Within a bucket,
    induced suffixes are scanned before the ``seeds``, which must already be sorted.
    """
    n_buckets = int(buckets.max()) + 1
    bucket_ids = (buckets.compress(should_induce), buckets[seeds])
    sizes = np.column_stack(
        [np.bincount(ids, minlength=n_buckets) for ids in bucket_ids]
    )
    is_seed_slot = np.repeat(np.tile([False, True], n_buckets), sizes.ravel())
    queue = np.full(len(is_seed_slot), _EMPTY, np.int64)
    queue[is_seed_slot] = seeds
    heads = sizes_to_bounds(sizes.sum(axis=1))

    # Entries before the first empty slot are final, so they can be scanned as one batch.
    cursor, lookahead = 0, 1
    while cursor < len(queue):
        block = queue[cursor : cursor + lookahead]
        preceding = block[: (block == _EMPTY).argmax() or lookahead] - 1
        cursor = cursor + len(preceding)
        lookahead = 2 * len(preceding) + 1024
        induced = preceding.compress(should_induce[preceding])
        targets = buckets[induced]
        order = targets.argsort(kind="stable")
        targets = targets[order].astype(np.int64)
        rank_in_bucket = np.arange(len(order)) - targets.searchsorted(targets)
        queue[heads[targets] + rank_in_bucket] = induced[order]
        np.add.at(heads, targets, 1)
    return queue.compress(~is_seed_slot)
