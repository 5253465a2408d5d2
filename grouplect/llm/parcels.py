"""Small fixed-size records, packed into buckets for shuffling: one row per producer and hash range.

Shuffling one row per record would take several times the space and far more time.
"""

import numpy as np
import pyarrow as pa

from grouplect.llm.arrays import sizes_to_bounds

RECORD_BUCKET_SCHEMA = "range INT, records BINARY"


def pack_records(
    dtype: np.dtype, fields: list[np.ndarray], hashes: np.ndarray, n_ranges: int
) -> tuple[np.ndarray, pa.Array]:
    """Bucket records by hash range, preserving their order within each bucket.

    Returns the IDs of the non-empty ranges and the serialized records of each.
    """
    range_ids = ((hashes >> 32) * np.uint64(n_ranges) >> 32).astype(
        np.min_scalar_type(n_ranges)
    )
    order = np.argsort(range_ids, kind="stable")
    records = np.rec.fromarrays([values[order] for values in fields], dtype=dtype)
    sizes = np.bincount(range_ids)
    nonempty_ranges = np.flatnonzero(sizes).astype(np.int32)
    return nonempty_ranges, to_binary_array(records, sizes[nonempty_ranges])


def to_binary_array(records: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Return a zero-copy binary array whose value ``i`` holds the next ``sizes[i]`` records."""
    buffers = sizes_to_bounds(sizes) * records.itemsize, records.view(
        np.uint8, np.ndarray
    )
    buffers = [None, *map(pa.py_buffer, buffers)]
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers)


def unpacked(dtype: np.dtype, buckets: pa.Table | pa.RecordBatch) -> list[np.ndarray]:
    """Deserialize all records in the buckets into one array per field."""
    records = np.frombuffer(b"".join(buckets["records"].to_pylist()), dtype)
    return [records[name].copy() for name in dtype.names]
