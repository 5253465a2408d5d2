"""Utilities for merging byte spans and removing them from a batch of texts."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from grouplect.llm.arrays import Texts

SPANS_TYPE = "ARRAY<STRUCT<start: INT, end: INT>>"


class Spans(NamedTuple):
    """Half-open byte spans, stored as parallel arrays of row index, start offset and end offset."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, span_lists: pa.ListArray) -> "Spans":
        columns = span_lists.value_parent_indices(), *span_lists.flatten().flatten()
        return cls(*[values.to_numpy().astype(np.int64) for values in columns])

    def merged(self, *others: "Spans") -> "Spans":
        """Return the sorted union with ``others``, merging overlapping and adjacent spans."""
        rows, starts, ends = map(np.concatenate, zip(self, *others))
        order = np.argsort((rows << 32) + starts)
        rows, starts = rows[order], starts[order]
        max_ends = np.maximum.accumulate((rows << 32) + ends[order])
        is_start = np.ones(len(rows), bool)
        is_start[1:] = (rows[1:] << 32) + starts[1:] > max_ends[:-1]
        return Spans(
            rows[is_start],
            starts[is_start],
            max_ends[np.roll(is_start, -1)] & 0xFFFFFFFF,
        )

    def bounds(self, n_rows: int) -> np.ndarray:
        """Return the offsets that delimit each row's spans. The spans must already be merged."""
        return np.searchsorted(self.rows, np.arange(n_rows + 1))

    def to_arrow(self, n_rows: int) -> pa.ListArray:
        """Convert merged spans to an Arrow array with one list per row."""
        endpoints = [self.starts.astype(np.int32), self.ends.astype(np.int32)]
        spans = pa.StructArray.from_arrays(endpoints, ["start", "end"])
        return pa.ListArray.from_arrays(self.bounds(n_rows), spans)

    def remainders(self, texts: Texts) -> Iterator[list[bytes] | None]:
        """Yield each text's segments outside its merged spans, or None if it has no spans."""
        starts = self.starts.tolist()
        ends = self.ends.tolist()
        for row, (lo, hi) in enumerate(pairwise(self.bounds(len(texts)).tolist())):
            if lo == hi:
                yield None
                continue
            text = texts.data[texts.bounds[row] : texts.bounds[row + 1]]
            gaps = zip([0, *ends[lo:hi]], [*starts[lo:hi], len(text)])
            yield [text[start:end] for start, end in gaps]


def decode_segments(segments: list[bytes] | None) -> str | None:
    """Decode and join the segments, dropping partial UTF-8 characters at their boundaries."""
    return segments and "".join(segment.decode(errors="ignore") for segment in segments)
