"""Vectorized operations on batches of texts stored in a contiguous byte buffer."""

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

# Matches any character except ASCII whitespace, which delimits words.
NOT_BLANK = r"[^\x20\x09-\x0D]"

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


@dataclass(frozen=True)
class Texts:
    """A batch of UTF-8 texts. Text ``i`` is ``data[bounds[i]:bounds[i + 1]]``; nulls are empty."""

    data: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        return cls.from_bytes(
            [text or b"" for text in column.cast(pa.large_binary()).to_pylist()]
        )

    @classmethod
    def from_bytes(cls, values: list[bytes]) -> "Texts":
        return cls(b"".join(values), sizes_to_bounds([len(value) for value in values]))

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def lower(self) -> "Texts":
        """Lowercase ASCII letters only, which preserves byte offsets."""
        return Texts(self.data.lower(), self.bounds)

    def matching(self, letter: str) -> np.ndarray:
        """Return a boolean mask of the bytes that match the regex character class ``letter``.

        The class must match either all non-ASCII characters or none of them.
        """
        return np.frombuffer(self.data.translate(_build_byte_lookup(letter)), bool)

    def words(self, letter: str = NOT_BLANK, cuts: np.ndarray | None = None) -> "Words":
        """Tokenize into maximal runs matching ``letter``, also splitting at the offsets ``cuts``."""
        split_offsets = self.bounds if cuts is None else np.append(self.bounds, cuts)
        starts, ends = find_true_runs(self.matching(letter), split_offsets)
        return Words(self.data, starts, ends, np.searchsorted(starts, self.bounds))


@dataclass(frozen=True)
class Words:
    """Sorted, non-overlapping byte ranges. The words of text ``i`` start at index ``bounds[i]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def where(self, mask: np.ndarray) -> "Words":
        indices = np.flatnonzero(mask)
        return Words(
            self.data,
            self.starts[indices],
            self.ends[indices],
            indices.searchsorted(self.bounds),
        )

    def to_arrow(self) -> pa.Array:
        offsets = np.zeros(2 * len(self.starts) + 1, np.int64)
        offsets[1::2], offsets[2::2] = self.starts, self.ends
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        gaps_and_words = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        )
        return gaps_and_words.take(np.arange(1, len(offsets), 2))


def sizes_to_bounds(sizes) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def owners(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    bounds = sizes_to_bounds(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def find_true_runs(
    mask: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of maximal runs of true values, split at segment bounds."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[bounds] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the integers in each segment, modulo 2**64. Empty segments sum to 0."""
    return np.diff(sizes_to_bounds(values)[bounds])


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def sliding_reduce(
    values: np.ndarray, width: int, combine: Callable, covered: int = 1
) -> np.ndarray:
    """Reduce each sliding window of ``width`` elements with ``combine``, by repeated doubling.

    ``covered`` is the window width that each input value already aggregates.
    """
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values


def window_hashes(values: np.ndarray, width: int, covered: int = 1) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of ``width`` values."""
    return mix64(
        sliding_reduce(values, width, lambda left, right: mix64(~left) + right, covered)
    )


def uint64_windows(data: bytes) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padded past the end."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))


def leading_bytes(data: bytes, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Pack up to the first eight bytes of each range into an integer."""
    return uint64_windows(data)[starts] & _LOW_BYTE_MASKS.take(sizes, mode="clip")


@cache
def _build_byte_lookup(letter: str) -> bytes:
    return bytes(re.fullmatch(letter, chr(byte)) is not None for byte in range(256))
