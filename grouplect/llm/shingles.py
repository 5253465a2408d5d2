"""Word shingle sets, with min-max hash signatures and exact Jaccard comparison within a block."""

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np

from grouplect.llm.arrays import (
    Texts,
    Words,
    sizes_to_bounds,
    leading_bytes,
    mix64,
    owners,
    concat_ranges,
    segment_sums,
    window_hashes,
)

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class ShingleSets:
    """Set ``i`` is ``hashes[bounds[i]:bounds[i + 1]]``, one 64-bit hash per distinct shingle."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Texts, n_words: int) -> "ShingleSets":
        """Build each text's set of lowercase shingles of ``n_words`` words.

        A text with fewer words yields one shingle, and a text with no words yields none.
        """
        words = texts.lower().words()
        word_counts = np.diff(words.bounds)
        pad_positions = np.repeat(words.bounds[1:], n_words - 1)
        windows = window_hashes(
            np.insert(_hash_words(words), pad_positions, 0), n_words
        )
        sizes = np.maximum(word_counts - n_words + 1, word_counts > 0)
        hashes = windows[
            concat_ranges(
                words.bounds[:-1] + (n_words - 1) * np.arange(len(texts)), sizes
            )
        ]

        bounds = sizes_to_bounds(sizes)
        for start, end in pairwise(bounds.tolist()):
            hashes[start:end].sort()
        is_first = hashes != np.roll(hashes, 1)
        is_first[bounds[:-1][sizes > 0]] = True
        return cls(hashes.compress(is_first), sizes_to_bounds(is_first)[bounds])

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def signatures(self, n_permutations: int) -> np.ndarray:
        """Return each set's minimum under every permutation, then its maxima (Ji et al. 2013).

        The minima of two sets match with probability equal to their Jaccard similarity, as do the
        maxima, so each permutation yields two values. An empty set has an all-zero signature.
        """
        is_nonempty = self.sizes > 0
        starts = self.bounds[:-1][is_nonempty]
        values = self.hashes.astype(np.uint32)
        multipliers = (
            mix64(np.arange(1, n_permutations + 1, dtype=np.uint64)).astype(np.uint32)
            | 1
        )
        min_max = np.zeros((2, n_permutations, len(is_nonempty)), np.uint32)
        permuted = np.empty_like(values)
        for i, multiplier in enumerate(multipliers):
            np.multiply(values, multiplier, out=permuted)
            min_max[0, i, is_nonempty] = np.minimum.reduceat(permuted, starts)
            min_max[1, i, is_nonempty] = np.maximum.reduceat(permuted, starts)
        return min_max.reshape(2 * n_permutations, -1).T

    def buckets(self, n_bands: int, band_width: int) -> np.ndarray:
        """Return each set's LSH bucket per band. A permutation's min and max never share a band."""
        signatures = self.signatures(n_bands * band_width // 2)
        bands = signatures.reshape(len(signatures), n_bands, band_width)
        buckets = mix64(np.arange(1, n_bands + 1, dtype=np.uint64))
        for row in range(band_width):
            buckets = mix64(buckets + bands[:, :, row])
        return buckets.view(np.int64)

    def spanning_links(
        self, probes: np.ndarray, threshold: Fraction
    ) -> list[tuple[int, int]]:
        """Return the edges of a spanning forest that connects each probe to all its similar sets.

        Sets are compared through an inverted index of their differences from the majority set.
        Near duplicates have few differences and unrelated sets share few, so either way only a
        small number of postings is scanned.
        """
        sizes = self.sizes
        set_ids, shingle_ids = self._differences()
        n_differences = np.bincount(set_ids, minlength=len(sizes))
        diff_bounds = sizes_to_bounds(n_differences)
        posting_sizes = np.bincount(shingle_ids)
        postings = set_ids[np.argsort(shingle_ids)]
        posting_starts = sizes_to_bounds(posting_sizes)

        labels, edges = np.arange(len(sizes)), []
        for probe in probes.tolist():
            probe_diffs = shingle_ids[diff_bounds[probe] : diff_bounds[probe + 1]]
            matches = postings[
                concat_ranges(posting_starts[probe_diffs], posting_sizes[probe_diffs])
            ]
            sym_diff = (
                len(probe_diffs)
                + n_differences
                - 2 * np.bincount(matches, minlength=len(sizes))
            )
            union = (sizes[probe] + sizes + sym_diff) // 2
            is_similar = (
                union - sym_diff
            ) * threshold.denominator >= union * threshold.numerator
            neighbors = np.flatnonzero(
                is_similar & (union > 0) & (labels != labels[probe])
            )
            if len(neighbors):
                merged_labels, first_indices = np.unique(
                    labels[neighbors], return_index=True
                )
                edges += [
                    (probe, neighbor) for neighbor in neighbors[first_indices].tolist()
                ]
                labels[np.isin(labels, merged_labels)] = labels[probe]
            if len(edges) == len(sizes) - 1:
                break
        return edges

    def _differences(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each set's symmetric difference from the majority set.

        The majority set contains the shingles that occur in more than half of the sets. The result
        is a pair of parallel arrays of set IDs and shingle IDs, sorted by set ID.
        """
        _, shingle_ids, counts = np.unique(
            self.hashes, return_inverse=True, return_counts=True
        )
        set_ids = owners(self.bounds)
        is_majority = 2 * counts > len(self.sizes)
        majority_ids = np.flatnonzero(is_majority)
        in_majority = is_majority[shingle_ids]
        is_missing = np.ones((len(self.sizes), len(majority_ids)), bool)
        is_missing[
            set_ids[in_majority],
            np.searchsorted(majority_ids, shingle_ids[in_majority]),
        ] = False
        missing_rows, missing_cols = np.nonzero(is_missing)
        set_ids = np.concatenate([set_ids[~in_majority], missing_rows])
        order = np.argsort(set_ids, kind="stable")
        return (
            set_ids[order],
            np.concatenate([shingle_ids[~in_majority], majority_ids[missing_cols]])[
                order
            ],
        )


def required_band_count(
    threshold: float, band_width: int, miss_probability: float
) -> int:
    """Return the even number of LSH bands needed to bound the false negative rate.

    A pair at the similarity threshold is missed with probability at most ``miss_probability``.
    """
    collision_probability = min(threshold**band_width, 1 - miss_probability)
    return 2 * math.ceil(
        math.log(miss_probability) / math.log1p(-collision_probability) / 2
    )


def _hash_words(words: Words) -> np.ndarray:
    """Hash all words in vectorized 8-byte chunks, salting each with the remaining byte count."""
    n_chunks = (words.ends - words.starts + 7) >> 3
    starts = np.repeat(words.starts, n_chunks) + 8 * concat_ranges(
        np.zeros_like(n_chunks), n_chunks
    )
    n_remaining = np.repeat(words.ends, n_chunks) - starts
    chunks = leading_bytes(words.data, starts, n_remaining)
    salted = mix64(mix64(chunks) + n_remaining.view(np.uint64) * _GOLDEN_RATIO)
    return segment_sums(salted.view(np.int64), sizes_to_bounds(n_chunks)).view(
        np.uint64
    )
