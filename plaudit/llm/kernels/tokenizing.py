"""Encode texts with the ``tokenizers`` library, caching token ids per word when that gives identical results."""

from __future__ import annotations

import functools
import itertools
import json
import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from plaudit.llm.kernels.arrays import (
    to_binary_array,
    flatten_bytes,
    counts_to_offsets,
    concat_ranges,
)

# About 150 MB per worker.
MAX_CACHED_WORDS = 1 << 20

# Tokenizer settings under which no token spans whitespace or a letter-to-punctuation boundary, and
# lowercasing is the only preprocessing applied to a word of ASCII letters.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_WHITESPACE = b" \t\n\v\f\r"
_PUNCTUATION = b'!"#$%&()*+,-./:;=?@'

_OTHER, _BLANK, _LETTER, _MARK = range(4)
_BYTE_KINDS = bytes(
    (
        _BLANK
        if byte in _WHITESPACE
        else (
            _MARK
            if byte in _PUNCTUATION
            else _LETTER if bytes([byte]).isalpha() else _OTHER
        )
    )
    for byte in range(256)
)
_WORDS_PER_CALL = 256


@functools.lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return the worker's encoder for a ``tokenizer.json``. The encoder and its word cache persist across tasks."""
    return Encoder(definition)


class Encoder:
    """Encodes whole texts, without truncation, padding or added special tokens."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._word_by_word = _supports_word_caching(json.loads(definition))
        self._remembered: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode UTF-8 texts and return the concatenated token ids with per-text offsets."""
        if not self._word_by_word:
            encodings = (
                self._tokenizer.encode(text.decode(), add_special_tokens=False)
                for text in texts.to_pylist()
            )
            return _unpack(
                [np.array(encoding.ids, "<u4").tobytes() for encoding in encodings]
            )

        words, text_offsets = _split_into_words(texts)
        words = words.dictionary_encode()
        ids, id_offsets = _unpack(
            self._encode_words(words.dictionary.to_numpy(zero_copy_only=False).tolist())
        )
        word_indices = words.indices.to_numpy().astype(np.intp)
        n_ids = np.diff(id_offsets)[word_indices]
        return (
            ids[concat_ranges(id_offsets[word_indices], n_ids)],
            counts_to_offsets(n_ids)[text_offsets],
        )

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        packed = list(map(self._remembered.get, words))
        cache_misses = [index for index, ids in enumerate(packed) if ids is None]
        if len(self._remembered) > MAX_CACHED_WORDS:
            self._remembered.clear()
        fallback_indices = []
        tokenize = self._tokenizer.model.tokenize
        for index in cache_misses:
            stripped_word = words[index].lstrip()
            if stripped_word.isalpha():
                ids = [token.id for token in tokenize(stripped_word.lower().decode())]
                packed[index] = self._remembered[words[index]] = struct.pack(
                    f"<{len(ids)}I", *ids
                )
            else:
                fallback_indices.append(index)
        for index, ids in zip(
            fallback_indices,
            self._encode_in_full([words[index].decode() for index in fallback_indices]),
        ):
            packed[index] = self._remembered[words[index]] = ids
        return packed

    def _encode_in_full(self, words: list[str]) -> Iterator[bytes]:
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids = np.array(encoding.ids, "<u4").tobytes()
            byte_offsets = (
                4 * np.searchsorted(encoding.word_ids, np.arange(len(batch) + 1))
            ).tolist()
            yield from (
                ids[word_start:word_end]
                for word_start, word_end in itertools.pairwise(byte_offsets)
            )


def _supports_word_caching(definition: dict) -> bool:
    added_tokens = definition.get("added_tokens", [])
    return (
        definition.get("normalizer")
        == {"type": "Sequence", "normalizers": _NORMALIZERS}
        and definition.get("pre_tokenizer")
        == {"type": "Sequence", "pretokenizers": _PRE_TOKENIZERS}
        and all(
            re.fullmatch(r"<\|[a-z]+\|>", token["content"]) for token in added_tokens
        )
        and not definition["model"].get("dropout")
    )


def _split_into_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split before whitespace and at letter-to-punctuation boundaries. Return the words and per-text offsets."""
    content, offsets = flatten_bytes(texts)
    kinds = np.frombuffer(content.tobytes().translate(_BYTE_KINDS), np.uint8)
    prev_kinds, next_kinds = kinds[:-1], kinds[1:]
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[1:-1] = ((prev_kinds != _BLANK) & (next_kinds == _BLANK)) | (
        (prev_kinds == _LETTER) & (next_kinds == _MARK)
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(content, boundaries), np.searchsorted(boundaries, offsets)


def _unpack(packed: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    n_bytes = np.fromiter(map(len, packed), np.int64, len(packed))
    return np.frombuffer(b"".join(packed), "<u4"), counts_to_offsets(n_bytes >> 2)
