"""Encode texts as token ids, using a cache so that each distinct word is tokenized only once."""

from __future__ import annotations

import json
import re
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from navlake.llm.arrays import (
    representative_indices,
    factorize,
    find_sorted,
    lengths_to_offsets,
    expand_ranges,
)
from navlake.llm.texts import Words

# A tokenizer that first splits on this pattern and drops non-matching text tokenizes each word independently.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Such a tokenizer always starts a new token when one of these characters follows a letter.
_PUNCTUATION = ".,;:!?#$%&*"
_IS_PUNCTUATION = np.isin(np.arange(256), list(_PUNCTUATION.encode()))
# The word cache is cleared once it exceeds this size.
_MEMORY_BYTES = 64 << 20
_WORDS_PER_CALL = 256

# Precomposed Latin and Cyrillic letters that lowercase to a single letter regardless of context.
_PLAIN_WORD = re.compile("[A-Za-zÀ-ÖØ-öø-įı-žЀ-џ]+")
# For a plain word, these steps reduce to lowercasing and byte-level encoding.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_BYTE_LEVEL = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
    "use_regex": False,
}
# Printable Latin-1 bytes map to their own code points. All other bytes map to code points starting at 256.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = {byte: byte for byte in range(256)} | {
    byte: 256 + n for n, byte in enumerate(_NON_PRINTABLE_BYTES)
}


def _tokenizes_words_independently(config: dict) -> bool:
    steps = (config.get("pre_tokenizer") or {}).get("pretokenizers") or [{}]
    splits_words = steps[0] == {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    }
    added_chars = "".join(token["content"] for token in config.get("added_tokens", []))
    return splits_words and not any(
        character.isspace() or character in _PUNCTUATION for character in added_chars
    )


def _supports_plain_word_fast_path(config: dict) -> bool:
    """Return whether a word-independent tokenizer preprocesses plain words as :func:`_to_lowercase_byte_level` does."""
    return (
        config.get("normalizer") == {"type": "Sequence", "normalizers": _NORMALIZERS}
        and config["pre_tokenizer"]["pretokenizers"][1:] == [_BYTE_LEVEL]
        and not any(
            token["normalized"] or token["content"].isalpha()
            for token in config.get("added_tokens", [])
        )
    )


def _to_lowercase_byte_level(word: str) -> str:
    lower = word.lower()
    return (
        lower
        if lower.isascii()
        else lower.encode().decode("latin-1").translate(_BYTE_TO_UNICODE)
    )


def _split_before_punctuation(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return word spans, split where punctuation follows an ASCII letter. This greatly reduces their cardinality."""
    punctuation_idx = np.flatnonzero(_IS_PUNCTUATION[words.data])
    split_points = punctuation_idx[
        (words.data[punctuation_idx - 1] | 0x20) - np.uint8(ord("a")) < 26
    ]
    insert_idx = np.searchsorted(words.ends, split_points)
    return np.insert(words.starts, insert_idx + 1, split_points), np.insert(
        words.ends, insert_idx, split_points
    )


class TextEncoder:
    """Encodes texts using a ``tokenizers`` JSON definition, without adding special tokens.

    If no token can depend on adjacent words, token ids are cached per word, which is many times faster.
    Otherwise each text is tokenized whole. Broadcast the encoder so that workers reuse the cache across tasks.
    """

    def __init__(self, definition: str) -> None:
        self._definition = definition
        config = json.loads(definition)
        self._by_word = _tokenizes_words_independently(config)
        self._respells = self._by_word and _supports_plain_word_fast_path(config)
        self._tokenizer: Tokenizer | None = None
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and the offset of each text."""
        if self._tokenizer is None:
            self._tokenizer = Tokenizer.from_str(self._definition)
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
        if self._by_word:
            return self._encode_words(Words(texts))
        ids = [
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return np.fromiter(chain.from_iterable(ids), np.uint32), lengths_to_offsets(
            np.array([len(row) for row in ids])
        )

    def _encode_words(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        if (
            self._hashes.nbytes
            + self._entries.nbytes
            + self._offsets.nbytes
            + self._ids.nbytes
            > _MEMORY_BYTES
        ):
            self._forget()
        starts, ends = _split_before_punctuation(words)
        unique_hashes, codes = factorize(words.span_hashes(starts, ends))
        order = np.argsort(unique_hashes)
        uncached = order[find_sorted(self._hashes, unique_hashes[order]) < 0]
        span_idx = representative_indices(codes, len(unique_hashes))[uncached]
        self._learn(
            unique_hashes[uncached],
            [span.decode() for span in words.spans(starts[span_idx], ends[span_idx])],
        )

        entries = np.empty(len(unique_hashes), np.intp)
        entries[order] = self._entries[
            np.searchsorted(self._hashes, unique_hashes[order])
        ]
        token_starts = self._offsets[entries]
        lengths = (self._offsets[entries + 1] - token_starts)[codes]
        offsets = lengths_to_offsets(lengths)[
            np.searchsorted(starts, words.text_offsets)
        ]
        return self._ids[expand_ranges(token_starts[codes], lengths)], offsets

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Tokenize uncached ``words`` and cache their token ids. ``hashes`` must be sorted."""
        if not words:
            return
        is_plain = np.array(
            [self._respells and bool(_PLAIN_WORD.fullmatch(word)) for word in words]
        )
        plain_idx = np.flatnonzero(is_plain).tolist()
        fallback_idx = np.flatnonzero(~is_plain).tolist()
        encoded_batches = [
            encode([words[i] for i in indices[start : start + _WORDS_PER_CALL]])
            for encode, indices in (
                (self._through_model, plain_idx),
                (self._through_all_steps, fallback_idx),
            )
            for start in range(0, len(indices), _WORDS_PER_CALL)
        ]
        ids, lengths = zip(*encoded_batches, strict=True)
        insert_idx = np.searchsorted(self._hashes, hashes)
        self._entries = np.insert(
            self._entries,
            insert_idx,
            np.argsort(plain_idx + fallback_idx) + len(self._hashes),
        )
        self._hashes = np.insert(self._hashes, insert_idx, hashes)
        self._offsets = np.concatenate(
            (self._offsets, np.cumsum(np.concatenate(lengths)) + len(self._ids))
        )
        self._ids = np.concatenate((self._ids, *ids))

    def _through_model(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and per-word token counts for plain ``words`` by calling the model directly.

        This skips the tokenizer's preprocessing steps, which cost twice as much as the model itself.
        """
        tokens = list(
            map(self._tokenizer.model.tokenize, map(_to_lowercase_byte_level, words))
        )
        ids = np.array([token.id for token in chain.from_iterable(tokens)], np.uint32)
        return ids, np.fromiter(map(len, tokens), np.intp)

    def _through_all_steps(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and per-word token counts for arbitrary ``words`` using the full tokenizer pipeline."""
        encoded = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        return np.array(encoded.ids, np.uint32), np.bincount(
            np.array(encoded.word_ids, np.intp), minlength=len(words)
        )

    def _forget(self) -> None:
        """Reset the word cache.

        The word with hash ``_hashes[i]`` maps to entry ``e = _entries[i]``, whose token ids start at ``_offsets[e]``.
        """
        self._hashes, self._entries = np.empty(0, np.uint64), np.empty(0, np.int32)
        self._offsets, self._ids = np.zeros(1, np.int64), np.empty(0, np.uint32)
