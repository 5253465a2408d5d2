"""The wavelet matrix (Claude and Navarro 2012) and the shard file format that stores it."""

import struct
from dataclasses import dataclass
from functools import cached_property
from itertools import product

import numpy as np
import zstandard

from grouplect.llm.arrays import sizes_to_bounds

_MAGIC = b"TOKENWM1"
_HEADER = struct.Struct("<8s4q")

# Number of ids reordered per chunk, small enough to fit in the CPU cache.
_ID_CHUNK_SIZE = 1 << 15


class BitPlane:
    """A bit vector packed into 64-bit words. The rank/select index is built lazily, not stored."""

    def __init__(self, words: np.ndarray, size: int):
        self.words, self.size = words, size

    @classmethod
    def of(cls, bits: np.ndarray) -> "BitPlane":
        packed = np.packbits(bits, bitorder="little")
        n_bytes = 8 * (len(bits) // 64 + 1)
        return cls(np.pad(packed, (0, n_bytes - len(packed))).view("<u8"), len(bits))

    @cached_property
    def _ones_before(self) -> np.ndarray:
        return sizes_to_bounds(np.bitwise_count(self.words))

    @property
    def n_zeros(self) -> int:
        return self.size - int(self._ones_before[-1])

    def unpacked(self) -> np.ndarray:
        return (
            np.unpackbits(self.words.view(np.uint8), count=self.size, bitorder="little")
            == 1
        )

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self.words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, bit: np.ndarray | int, positions: np.ndarray) -> np.ndarray:
        """Count the bits equal to ``bit`` before each position."""
        low_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        ones = self._ones_before[positions >> 6] + np.bitwise_count(
            self.words[positions >> 6] & low_mask
        )
        return np.where(bit, ones, positions - ones)

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of the bits equal to ``bit`` that have the given ranks."""
        word_starts = 64 * np.arange(len(self.words))
        positions = word_starts[
            np.searchsorted(self.rank(bit, word_starts), ranks, "right") - 1
        ]
        for step in (32, 16, 8, 4, 2, 1):
            positions += step * (self.rank(bit, positions + step) <= ranks)
        return positions

    def descend(self, bit: np.ndarray | int, positions: np.ndarray) -> np.ndarray:
        """Map positions with the given bit to the next plane, where zeros are ordered first."""
        return self.rank(bit, positions) + bit * self.n_zeros


@dataclass(frozen=True)
class WaveletMatrix:
    """A sequence of ids stored as one plane per bit, most significant bit first."""

    planes: list[BitPlane]

    @classmethod
    def of(cls, ids: np.ndarray) -> "WaveletMatrix":
        max_id = int(ids.max(initial=1))
        ids, planes = ids.astype(np.min_scalar_type(max_id)), []
        for shift in reversed(range(max_id.bit_length())):
            bits = (ids & (1 << shift)) != 0
            planes.append(BitPlane.of(bits))
            mask_chunk_pairs = product((~bits, bits), _chunk_slices(len(ids)))
            ids = np.concatenate(
                [ids[chunk].compress(mask[chunk]) for mask, chunk in mask_chunk_pairs]
            )
        return cls(planes)

    def __len__(self) -> int:
        return self.planes[0].size

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the ids at the given positions."""
        ids = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.at(positions)
            ids = 2 * ids + bits
            positions = plane.descend(bits, positions)
        return ids

    def rank(self, token_id: int, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``token_id`` before each position."""
        if token_id >> len(self.planes):
            return np.zeros(len(positions), np.int64)
        positions = np.append(positions, 0)
        for plane, bit in self._path(token_id):
            positions = plane.descend(bit, positions)
        return positions[:-1] - positions[-1]

    def occurrences(self, token_id: int) -> np.ndarray:
        """Return the positions of ``token_id`` in ascending order, without decoding other ids."""
        bounds = np.array([0, 0 if token_id >> len(self.planes) else len(self)])
        for plane, bit in self._path(token_id):
            bounds = plane.descend(bit, bounds)
        positions = np.arange(*bounds)
        for plane, bit in reversed(self._path(token_id)):
            positions = plane.select(bit, positions - bit * plane.n_zeros)
        return positions

    def decode(self) -> np.ndarray:
        """Decode all ids by inverting each plane's permutation, starting from the last plane."""
        ids = np.zeros(len(self), np.min_scalar_type((1 << len(self.planes)) - 1))
        for shift, plane in enumerate(reversed(self.planes)):
            bits = plane.unpacked()
            restored_ids = np.empty_like(ids)
            ids[plane.n_zeros :] |= 1 << shift
            for mask, chunk in product((~bits, bits), _chunk_slices(len(self))):
                (positions,) = mask[chunk].nonzero()
                restored_ids[chunk][positions], ids = (
                    ids[: len(positions)],
                    ids[len(positions) :],
                )
            ids = restored_ids
        return ids

    def _path(self, token_id: int) -> list[tuple[BitPlane, int]]:
        shifts = reversed(range(len(self.planes)))
        return [
            (plane, token_id >> shift & 1) for plane, shift in zip(self.planes, shifts)
        ]


@dataclass(frozen=True)
class Shard:
    """Documents with token ids concatenated in ``matrix``; document ``i`` starts at ``bounds[i]``.

    The file format is little-endian. The header is ``TOKENWM1`` and four 64-bit counts: documents,
    leading documents with a null id, tokens, and planes. One checksummed Zstandard frame of 64-bit
    words follows: the document ids, the document lengths, and ``tokens // 64 + 1`` words per plane.
    """

    doc_ids: list[int | None]
    bounds: np.ndarray
    matrix: WaveletMatrix

    def to_bytes(self) -> bytes:
        n_null_ids = self.doc_ids.count(None)
        planes = self.matrix.planes
        header = _HEADER.pack(
            _MAGIC, len(self.doc_ids), n_null_ids, len(self.matrix), len(planes)
        )
        sections = [
            np.array(self.doc_ids[n_null_ids:], "<i8"),
            np.diff(self.bounds).astype("<i8"),
        ]
        body = b"".join(
            words.tobytes() for words in sections + [plane.words for plane in planes]
        )
        return header + zstandard.ZstdCompressor(level=1, write_checksum=True).compress(
            body
        )

    @classmethod
    def from_bytes(cls, content: bytes) -> "Shard":
        if not content.startswith(_MAGIC):
            raise ValueError("Not a token shard")
        _, n_documents, n_null_ids, n_tokens, n_planes = _HEADER.unpack_from(content)
        body = np.frombuffer(zstandard.decompress(content[_HEADER.size :]), "<i8")
        doc_ids, sizes, words = np.split(
            body, np.cumsum([n_documents - n_null_ids, n_documents])
        )
        planes = [
            BitPlane(row, n_tokens) for row in words.view("<u8").reshape(n_planes, -1)
        ]
        return cls(
            [None] * n_null_ids + doc_ids.tolist(),
            sizes_to_bounds(sizes),
            WaveletMatrix(planes),
        )


def _chunk_slices(size: int) -> list[slice]:
    return [
        slice(start, start + _ID_CHUNK_SIZE)
        for start in range(0, size + 1, _ID_CHUNK_SIZE)
    ]
