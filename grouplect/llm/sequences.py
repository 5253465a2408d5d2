"""Token n-gram hashing, and a Bloom filter that rejects most n-grams absent from a table.

Each text is padded with the empty token at both ends. An n-gram is identified by a 64-bit hash
derived from the hashes of its *context* (all tokens but the last) and *suffix* (all but the first).
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from grouplect.llm.arrays import Texts, Words, sizes_to_bounds, leading_bytes, mix64
from grouplect.llm.parcels import RECORD_BUCKET_SCHEMA, pack_records, unpacked
from grouplect.llm.runtime import (
    Columns,
    map_groups,
    map_partitions,
    slice_by_bytes,
    stored,
)
from grouplect.storage.scratch import release

# Caps a filter at 32 MiB. An overfull filter has more false positives, but no false negatives.
_MAX_CELLS = 1 << 22

# Target number of n-grams that one task inserts into its segment of the filter.
_MARKED_AT_ONCE = 1 << 20

_HASH_DTYPE = np.dtype([("sequence", "<u8")])

_EMPTY_TOKEN_HASH = np.uint64(0x9E3779B97F4A7C15)

# Hashing is vectorized for words up to this size. The few longer words are hashed individually.
_SHORT_WORD_BYTES = 32

# Chunk sizes for text and hashes, small enough to fit in the CPU cache.
_CHUNK_BYTES = 1 << 19
_CHUNK_HASHES = 1 << 14


class Tokens:
    """The tokens of a batch of texts. The tokens of text ``i`` start at position ``bounds[i]``."""

    def __init__(self, column: pa.Array):
        hashes, sizes = [np.empty(0, np.uint64)], []
        for chunk in slice_by_bytes(column, _CHUNK_BYTES):
            words = Texts.of(column[chunk]).lower().words()
            pad_positions = words.bounds.repeat(2)[1:-1]
            hashes.append(
                np.insert(_hash_words(words), pad_positions, _EMPTY_TOKEN_HASH)
            )
            sizes.extend(np.diff(words.bounds) + 2)
        self._hashes = [np.concatenate(hashes)]
        self.bounds = sizes_to_bounds(sizes)

    def hashes(self, length: int) -> np.ndarray:
        """Return the hash of the n-gram of ``length`` tokens ending at each position."""
        while len(self._hashes) < length:
            self._hashes.append(
                combine_ngram_hashes(np.roll(self._hashes[-1], 1), self._hashes[-1])
            )
        return self._hashes[length - 1]

    def ends(self, length: int) -> np.ndarray:
        """Return a mask of the positions where a valid n-gram of ``length`` tokens ends.

        A valid n-gram lies within a single text and does not end on the leading padding token.
        """
        is_end = np.ones(self.bounds[-1] + length, bool)
        is_end[np.add.outer(self.bounds, np.arange(max(length - 1, 1)))] = False
        return is_end[:-length]


def combine_ngram_hashes(
    context_hashes: np.ndarray, suffix_hashes: np.ndarray
) -> np.ndarray:
    """Compute n-gram hashes from the hashes of their contexts and suffixes."""
    return _apply_in_chunks(
        lambda context, suffix: mix64(mix64(context) + suffix),
        context_hashes,
        suffix_hashes,
    )


@dataclass(frozen=True)
class SequenceFilter:
    """A blocked Bloom filter that sets three bits per n-gram within one of its 64-bit ``cells``."""

    cells: np.ndarray

    @classmethod
    def of(cls, ngrams_df: DataFrame) -> "SequenceFilter":
        """Build a filter from the hashes in the ``sequence`` column.

        Each hash range maps to a contiguous segment of cells, which is built by a single task.
        """
        n_ngrams = ngrams_df.count()
        n_cells = min(n_ngrams // 3 + 1, _MAX_CELLS)
        n_ranges = n_ngrams // _MARKED_AT_ONCE + 1

        def bucket_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                hashes = batch["sequence"].to_numpy().view(np.uint64)
                yield pack_records(_HASH_DTYPE, [hashes], hashes, n_ranges)

        def build_segment(buckets: pa.Table) -> Columns:
            cell_indices, masks = _bloom_cells_and_masks(
                *unpacked(_HASH_DTYPE, buckets), n_cells
            )
            offset = cell_indices.min()
            segment = np.zeros(cell_indices.max() + 1 - offset, np.uint64)
            np.bitwise_or.at(segment, cell_indices - offset, masks)
            return [offset], [segment.tobytes()]

        buckets_df = map_partitions(
            ngrams_df.select("sequence").coalesce(n_ranges),
            bucket_hashes,
            RECORD_BUCKET_SCHEMA,
        )
        # Materializing the cells frees the shuffled hashes, which are several times larger.
        segments_df = stored(
            map_groups(buckets_df, ["range"], build_segment, "first INT, cells BINARY"),
            "filter",
        )
        cells = np.zeros(n_cells, np.uint64)
        for offset, segment_bytes in segments_df.collect():
            segment = np.frombuffer(segment_bytes, np.uint64)
            cells[offset : offset + len(segment)] |= segment
        release(segments_df)
        return cls(cells)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        def check_membership(chunk: np.ndarray) -> np.ndarray:
            cell_indices, masks = _bloom_cells_and_masks(chunk, len(self.cells))
            return self.cells.take(cell_indices) & masks == masks

        return _apply_in_chunks(check_membership, hashes)


def _apply_in_chunks(
    func: Callable[..., np.ndarray], *arrays: np.ndarray
) -> np.ndarray:
    """Apply an elementwise ``func`` in chunks so that its intermediate arrays fit in CPU cache."""
    chunks = [
        slice(start, start + _CHUNK_HASHES)
        for start in range(0, len(arrays[0]) + 1, _CHUNK_HASHES)
    ]
    return np.concatenate(
        [func(*[values[chunk] for values in arrays]) for chunk in chunks]
    )


def _hash_words(words: Words) -> np.ndarray:
    starts = words.starts
    sizes = words.ends - words.starts
    hashes = mix64(
        leading_bytes(words.data, starts, sizes)
        + sizes.view(np.uint64) * _EMPTY_TOKEN_HASH
    )
    for offset in range(8, _SHORT_WORD_BYTES, 8):
        remaining = np.flatnonzero(sizes > offset)
        next_bytes = leading_bytes(
            words.data, starts[remaining] + offset, sizes[remaining] - offset
        )
        hashes[remaining] = mix64(hashes[remaining] + next_bytes)
    for i in np.flatnonzero(sizes > _SHORT_WORD_BYTES):
        hashes[i] = xxhash.xxh3_64_intdigest(words.data[starts[i] : words.ends[i]])
    return hashes


def _bloom_cells_and_masks(
    hashes: np.ndarray, n_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    bit1, bit2, bit3 = (np.uint64(1) << (hashes >> shift & 63) for shift in (0, 6, 12))
    return ((hashes >> 32) * np.uint64(n_cells) >> 32).view(
        np.int64
    ), bit1 | bit2 | bit3
