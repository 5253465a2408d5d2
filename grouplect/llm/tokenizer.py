"""Tokenizer loading, and splitting texts into pre-tokens that can be encoded independently.

Words repeat, so encoding each distinct pre-token once is much cheaper than encoding every text.
"""

import posixpath
import re
from abc import ABC, abstractmethod
from collections.abc import Callable
from functools import cached_property, partial
from itertools import chain, filterfalse, product
from typing import NamedTuple

import numpy as np
import sentencepiece
import tokenizers
from pyspark.sql import SparkSession

from grouplect.llm.arrays import (
    Texts,
    Words,
    sizes_to_bounds,
    leading_bytes,
    mix64,
    concat_ranges,
    segment_sums,
)
from grouplect.storage.files import Folder

ID_TYPE = np.dtype("<u4")

# The tokenizer file is sent to every executor. The largest published ones are a few tens of MB.
MAX_FILE_BYTES = 128 << 20

# Each worker caches pre-tokens in a fixed-size hash table. A 64-byte slot has three 64-bit words
# for the pre-token and its length, and ten 32-bit words for the token count and the token ids.
# Entries that do not fit, or are evicted by a hash collision, are simply re-encoded.
_MEMO_SLOTS = 1 << 21
_KEY_BYTES, _SIZE_WORD, _SLOT_WORDS = 23, 6, 16

# Each split strategy is validated against all combinations of these affixes and separators.
_PROBE_AFFIXES = [
    "",
    "a",
    "The",
    "it's",
    "'s",
    "12",
    "a.b",
    "é!",
    "\u0301",
    "Σ",
    "語",
    "▁",
    "\x00",
]
_PROBE_SEPARATORS = [" ", "  ", "\n", " \n ", "\t\v\f\r", "\xa0 ", " \u2003"]

_PUNCTUATION = r"[-.,;:!?#$%&*)/\"]"
_SPLIT_CANDIDATE = re.compile(rf".\s|\w{_PUNCTUATION}", re.DOTALL)


class Encoded(NamedTuple):
    """The concatenated token ``ids`` of several texts, and the token count of each text."""

    ids: np.ndarray
    sizes: np.ndarray

    def take(self, indices: np.ndarray) -> "Encoded":
        sizes = self.sizes[indices]
        return Encoded(
            self.ids[concat_ranges(sizes_to_bounds(self.sizes)[indices], sizes)], sizes
        )


class Tokenizer(ABC):
    """A tokenizer built from a file's bytes. It adds no BOS or EOS token and never truncates."""

    def __init__(self, content: bytes):
        self._content = content
        self.cut = self._finest_safe_cut()

    def __getstate__(self) -> dict:
        return {"_content": self._content, "cut": self.cut}

    @abstractmethod
    def encode_each(self, texts: list[str]) -> Encoded:
        """Encode each text with the underlying tokenizer library."""

    @abstractmethod
    def vocabulary_strings(self) -> list[str]:
        """Return the decoded text of each vocabulary entry."""

    def merge(self, pre_tokens: Words) -> Encoded:
        """Return the token ids of each pre-token, calling the library only for cache misses."""
        keys, slots = _compute_cache_keys(pre_tokens)
        rows = self._memo.take(slots, axis=0)
        cached_keys = rows.view(np.uint64).T
        is_miss = (
            (cached_keys[0] != keys[0])
            | (cached_keys[1] != keys[1])
            | (cached_keys[2] != keys[2])
        )
        misses = np.flatnonzero(is_miss)
        encoded_misses = self._encode_distinct(pre_tokens.where(is_miss))

        sizes = rows[:, _SIZE_WORD].astype(np.int64)
        sizes[misses] = encoded_misses.sizes
        id_offsets = _SLOT_WORDS * np.arange(len(rows)) + _SIZE_WORD + 1
        ids = rows.take(concat_ranges(id_offsets, sizes), mode="clip")
        starts = sizes_to_bounds(sizes)
        ids[concat_ranges(starts[misses], encoded_misses.sizes)] = encoded_misses.ids

        fits_key = pre_tokens.ends[misses] - pre_tokens.starts[misses] <= _KEY_BYTES
        to_cache = misses[fits_key & (encoded_misses.sizes < _SLOT_WORDS - _SIZE_WORD)]
        cached_keys[:3, to_cache], rows[to_cache, _SIZE_WORD] = [
            key[to_cache] for key in keys
        ], sizes[to_cache]
        rows.put(
            concat_ranges(id_offsets[to_cache], sizes[to_cache]),
            ids[concat_ranges(starts[to_cache], sizes[to_cache])],
        )
        self._memo[slots[to_cache]] = rows[to_cache]
        return Encoded(ids, sizes)

    @cached_property
    def _memo(self) -> np.ndarray:
        return np.zeros((_MEMO_SLOTS, _SLOT_WORDS), ID_TYPE)

    def _encode_distinct(self, pre_tokens: Words) -> Encoded:
        dict_array = pre_tokens.to_arrow().dictionary_encode()
        distinct = [
            word.decode(errors="replace") for word in dict_array.dictionary.to_pylist()
        ]
        return self._encode_pre_tokens(distinct).take(dict_array.indices.to_numpy())

    def _encode_pre_tokens(self, pre_tokens: list[str]) -> Encoded:
        return self.encode_each(pre_tokens)

    def _finest_safe_cut(self) -> Callable[[Texts], Words]:
        """Return the first splitter that preserves the ids of vocabulary entries and probes."""
        probes = [
            "".join(parts)
            for parts in product(_PROBE_AFFIXES, _PROBE_SEPARATORS, _PROBE_AFFIXES)
        ]
        probes += [
            text for text in self.vocabulary_strings() if _SPLIT_CANDIDATE.search(text)
        ]
        texts = Texts.from_bytes([t.encode() for t in probes])
        expected = self.encode_each(probes)
        for splitter in (
            _split_before_punctuation,
            Texts.words,
            *[partial(_split_at_spaces, dropped=n) for n in (1, 0)],
        ):
            words = splitter(texts)
            ids, sizes = self._encode_distinct(words)
            if all(
                map(np.array_equal, expected, (ids, segment_sums(sizes, words.bounds)))
            ):
                return splitter
        return _no_split


class _SentencePieceModel(Tokenizer):
    @cached_property
    def _library(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self._content)

    def encode_each(self, texts: list[str]) -> Encoded:
        encoded = self._library.encode(texts, num_threads=1) if texts else []
        ids = np.fromiter(chain.from_iterable(encoded), ID_TYPE)
        return Encoded(ids, np.fromiter(map(len, encoded), np.int64))

    def vocabulary_strings(self) -> list[str]:
        pieces = map(self._library.id_to_piece, range(self._library.vocab_size()))
        return [piece.removeprefix("▁").replace("▁", " ") for piece in pieces]


class _TokenizersJson(Tokenizer):
    _TEXTS_PER_CALL = 256

    @cached_property
    def _library(self) -> tokenizers.Tokenizer:
        tokenizer = tokenizers.Tokenizer.from_buffer(self._content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode_each(self, texts: list[str]) -> Encoded:
        encode = partial(
            self._library.encode, is_pretokenized=True, add_special_tokens=False
        )
        ids, sizes = [], np.zeros(len(texts), np.int64)
        for start in range(0, len(texts), self._TEXTS_PER_CALL):
            batch_slice = slice(start, start + self._TEXTS_PER_CALL)
            encoding = encode(texts[batch_slice])
            ids += encoding.ids
            np.add.at(sizes[batch_slice], np.array(encoding.word_ids, np.int64), 1)
        return Encoded(np.array(ids, ID_TYPE), sizes)

    def vocabulary_strings(self) -> list[str]:
        decoder = self._library.decoder or tokenizers.decoders.ByteLevel()
        tokens = [
            token.removesuffix(self._word_end) for token in self._library.get_vocab()
        ]
        return [decoder.decode([token]) for token in tokens]

    @property
    def _word_end(self) -> str:
        return getattr(self._library.model, "end_of_word_suffix", None) or ""

    @cached_property
    def _word_end_ids(self) -> np.ndarray:
        entries = self._library.get_vocab().items()
        return np.array(
            [token_id for token, token_id in entries if token.endswith(self._word_end)]
        )

    def _encode_pre_tokens(self, pre_tokens: list[str]) -> Encoded:
        """Encode pre-tokens, joining alphabetic ones for speed if token ids mark word ends."""
        if not self._word_end:
            return self.encode_each(pre_tokens)
        alpha_words = list(filter(str.isalpha, pre_tokens))
        batch_starts = range(0, len(alpha_words), self._TEXTS_PER_CALL)
        lines = [
            " ".join(alpha_words[start : start + self._TEXTS_PER_CALL])
            for start in batch_starts
        ]
        encode = partial(self._library.encode_batch_fast, add_special_tokens=False)
        ids = np.fromiter(
            chain.from_iterable(encode([line])[0].ids for line in lines), ID_TYPE
        )
        sizes = np.diff(np.flatnonzero(np.isin(ids, self._word_end_ids)), prepend=-1)
        if len(sizes) != len(alpha_words):
            return self.encode_each(pre_tokens)
        non_alpha = self.encode_each(list(filterfalse(str.isalpha, pre_tokens)))
        is_non_alpha = ~np.fromiter(map(str.isalpha, pre_tokens), bool)
        input_order = np.argsort(np.argsort(is_non_alpha, kind="stable"))
        return Encoded(
            np.append(ids, non_alpha.ids), np.append(sizes, non_alpha.sizes)
        ).take(input_order)


def load_tokenizer(spark: SparkSession, path: str) -> Tokenizer:
    """Load a SentencePiece ``.model`` file or a Hugging Face tokenizers ``.json`` file."""
    class_by_extension = {".model": _SentencePieceModel, ".json": _TokenizersJson}
    directory, filename = posixpath.split(path)
    folder = Folder(spark, directory or ".")
    tokenizer_cls = class_by_extension.get(posixpath.splitext(filename)[1])
    if tokenizer_cls is None:
        raise ValueError(f"{path} must end in {' or '.join(class_by_extension)}")
    if folder.n_bytes(filename) > MAX_FILE_BYTES:
        raise ValueError(f"{path} is too large to send to every executor")
    return tokenizer_cls(folder.read(filename))


def _compute_cache_keys(words: Words) -> tuple[list[np.ndarray], np.ndarray]:
    """Return each word's cache key (three integers, with length + 1 in the top byte) and slot."""
    data = words.data + bytes(_KEY_BYTES)
    sizes = np.minimum(words.ends - words.starts, _KEY_BYTES + 1)
    key_sizes = np.minimum(sizes, _KEY_BYTES)
    keys = [
        leading_bytes(data, words.starts + offset, key_sizes - offset)
        for offset in (0, 8, 16)
    ]
    keys[2] |= (sizes + 1).view(np.uint64) << 56
    slots = mix64(keys[0] + mix64(keys[1] + 3 * keys[2])) % _MEMO_SLOTS
    return keys, slots.view(np.int64)


def _split_before_punctuation(texts: Texts) -> Words:
    """Split on whitespace, and between a Latin letter and a following punctuation mark."""
    punct_offsets = np.flatnonzero(texts.matching(_PUNCTUATION))
    data = np.frombuffer(bytes(2) + texts.data, np.uint8)
    lead_byte = data[punct_offsets]
    prev_byte = data[punct_offsets + 1] | 0x20
    # In UTF-8, C3 is the lead byte of accented letters, but also of the multiply and divide signs.
    follows_letter = (ord("a") <= prev_byte) & (prev_byte <= ord("z")) | (
        lead_byte == 0xC3
    ) & (prev_byte != 0xB7)
    return texts.words(cuts=punct_offsets[follows_letter])


def _split_at_spaces(texts: Texts, dropped: int) -> Words:
    """Split before each space that follows a visible character and does not end its text.

    Set ``dropped`` to 1 to omit that space, for tokenizers that add their own prefix space.
    """
    data = np.frombuffer(bytes(3) + texts.data, np.uint8)
    is_inner_space = np.append(data[3:] == 0x20, False)
    is_inner_space[texts.bounds] = is_inner_space[texts.bounds - 1] = False
    spaces = np.flatnonzero(is_inner_space)
    # In UTF-8, all non-ASCII spaces and the ▁ marker have lead byte C2, E1, E2 or E3.
    may_follow_space = (data[spaces + 1] == 0xC2) | np.isin(
        data[spaces], [0xE1, 0xE2, 0xE3]
    )
    splits = spaces[(data[spaces + 2] > 0x20) & ~may_follow_space]
    n_splits_before = np.searchsorted(splits, texts.bounds)
    starts = np.insert(splits + dropped, n_splits_before[:-1], texts.bounds[:-1])
    ends = np.insert(splits, n_splits_before[1:], texts.bounds[1:])
    return Words(texts.data, starts, ends, n_splits_before + np.arange(len(texts) + 1))


def _no_split(texts: Texts) -> Words:
    return Words(
        texts.data, texts.bounds[:-1], texts.bounds[1:], np.arange(len(texts) + 1)
    )
