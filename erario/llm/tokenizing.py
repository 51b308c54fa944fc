"""Tokenize texts using a ``tokenizers`` file, encoding each distinct word only once."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable
from functools import cached_property, partial
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from erario.llm import arrays

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
ID_TYPE = np.dtype("<u4")
# Limits for the per-task cache of encoded words: about 20 MB for typical words.
MAX_REMEMBERED_WORDS = 500_000
MAX_REMEMBERED_CHARS = 64
WORDS_PER_CALL = 512
_UNSPLITTABLE_RUN = re.compile(r"(?:(?![.,])[!-~])+")
# Letters regardless of Unicode version. A byte-level pre-tokenizer never splits a run of them.
LETTERS = "A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ώЀ-ҁא-תء-غف-يぁ-んァ-ヺー一-龥가-힣"
# This byte never occurs in valid UTF-8, so it is a safe word delimiter.
_WORD_SEPARATOR = b"\xff"
WORDS_PER_RUN = 32


def default_tokenizer_file() -> str:
    """Return the default tokenizer's path under the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


def _is_plain_byte_level(definition: dict) -> bool:
    """Check that tokens preserve the input bytes and never cross a :func:`_word_offsets` boundary."""
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    return (
        definition["normalizer"] is None
        and model["type"] == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and all(
            _UNSPLITTABLE_RUN.fullmatch(token["content"])
            and not (token["lstrip"] or token["rstrip"])
            for token in definition["added_tokens"]
        )
    )


def _word_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the UTF-8 byte offsets at which a byte-level tokenizer always starts a new token.

    Boundaries fall before a space or newline that follows non-whitespace, and before a period or
    comma that follows a lowercase ASCII letter.
    """
    padded = np.concatenate([np.zeros(3, np.uint8), data])
    prev3 = padded[:-3]
    prev2 = padded[1:-2]
    prev1 = padded[2:-1]
    # Non-ASCII whitespace is encoded as C2 xx, or as three bytes starting with E1, E2 or E3.
    may_follow_space = (prev1 <= ord(" ")) | (prev2 == 0xC2) | (prev3 - 0xE1 < 3)
    is_space = (data == ord(" ")) | (data == ord("\n"))
    is_punctuation = (data == ord(".")) | (data == ord(","))
    is_boundary = np.append(
        is_space & ~may_follow_space | is_punctuation & (prev1 - ord("a") < 26), True
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _byte_to_unicode_table() -> np.ndarray:
    """Return the code point that represents each byte in a byte-level vocabulary."""
    alphabet = np.sort(np.array(list(map(ord, ByteLevel.alphabet())), "<u2"))
    code_points = np.arange(256, dtype="<u2")
    code_points[~np.isin(code_points, alphabet)] = alphabet[alphabet > 255]
    return code_points


def _all_ids(
    tokenizer: Tokenizer, inputs: Iterable, is_pretokenized: bool
) -> np.ndarray:
    encode = partial(
        tokenizer.encode_batch_fast,
        is_pretokenized=is_pretokenized,
        add_special_tokens=False,
    )
    return np.fromiter(
        chain.from_iterable(encode([item])[0].ids for item in inputs), ID_TYPE
    )


class _WordEncoder:
    """Batch-encodes words with a plain byte-level tokenizer, returning one binary value per word."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._merger = Tokenizer(tokenizer.model)
        self._characters = _byte_to_unicode_table()
        vocabulary = tokenizer.get_vocab()
        separator = chr(self._characters[_WORD_SEPARATOR[0]])
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._gap_id = vocabulary[separator]
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self._merges_suffice = not (
            tokenizer.model.ignore_merges
            or any(token.content.isalpha() for token in added_tokens)
            or any(separator in token and token != separator for token in vocabulary)
        )

    def _split_and_merged(self, words: pa.Array) -> pa.Array:
        """Encode arbitrary words, using token byte lengths to map the ids back to each word."""
        batch_starts = range(0, len(words), WORDS_PER_CALL)
        texts = words.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        ids = _all_ids(
            self._tokenizer, (texts[i : i + WORDS_PER_CALL] for i in batch_starts), True
        )
        token_offsets = arrays.offsets_of(self._token_bytes[ids])
        return arrays.to_binary_array(
            ids, np.searchsorted(token_offsets, arrays.flatten_bytes(words)[1])
        )

    def _merged(self, words: pa.Array) -> pa.Array:
        """Encode with BPE merges only, skipping costlier pre-tokenization. No merge spans a separator."""
        data, offsets = arrays.flatten_bytes(words)
        joined = str(
            self._characters.take(np.insert(data, offsets[1:], _WORD_SEPARATOR[0])),
            "utf-16-le",
        )
        starts = (offsets[:-1] + np.arange(len(words)))[::WORDS_PER_RUN].tolist()
        chunks = (joined[start:end] for start, end in pairwise([*starts, len(joined)]))
        ids = _all_ids(self._merger, chunks, False)
        is_separator = ids == self._gap_id
        ends = np.flatnonzero(is_separator) - np.arange(len(words))
        return arrays.to_binary_array(ids[~is_separator], np.append(0, ends))

    def ids_of(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word."""
        matches = pc.match_substring_regex(
            words.cast(pa.large_string()), f"^ ?[{LETTERS}]+$"
        )
        is_merge_only = matches.to_numpy(zero_copy_only=False) & self._merges_suffice
        merge_only_words = words.filter(is_merge_only)
        other_words = words.filter(~is_merge_only)
        ids = pa.concat_arrays(
            [self._merged(merge_only_words), self._split_and_merged(other_words)]
        )
        positions = np.where(
            is_merge_only,
            np.cumsum(is_merge_only),
            len(merge_only_words) + np.cumsum(~is_merge_only),
        )
        return ids.take(positions - 1)


def _loaded(definition: str, wordwise: bool) -> tuple[Tokenizer, _WordEncoder | None]:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer, _WordEncoder(tokenizer) if wordwise else None


class Encoder:
    """A tokenizer that is read on the driver and serialized to the executors with each task."""

    def __init__(self, tokenizer_file: str):
        self._definition = Path(tokenizer_file).read_text(encoding="utf-8")
        self._wordwise = _is_plain_byte_level(json.loads(self._definition))
        # LRU cache of encoded words, most recently used first.
        self._known_words = self._known_ids = pa.array([], pa.large_binary())

    @cached_property
    def _tokenizers(self) -> tuple[Tokenizer, _WordEncoder | None]:
        return _loaded(self._definition, self._wordwise)

    def _ids_of_words(self, words: pa.Array, encoder: _WordEncoder) -> pa.Array:
        """Return the token ids of distinct words, encoding only the cache misses."""
        word_indices = pc.index_in(self._known_words, words)
        hits = word_indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(words)), hits)
        id_chunks = [
            self._known_ids.filter(word_indices.is_valid()),
            encoder.ids_of(words.take(misses)),
        ]
        positions = np.empty(len(words), np.int64)
        positions[np.append(hits, misses)] = np.arange(len(words))
        ids = pa.concat_arrays(id_chunks).take(positions)

        lengths = pc.utf8_length(words.cast(pa.large_string()))
        is_cacheable = pc.less_equal(lengths, MAX_REMEMBERED_CHARS)
        is_unused = word_indices.is_null()
        self._known_words, self._known_ids = (
            pa.concat_arrays([new.filter(is_cacheable), old.filter(is_unused)])[
                :MAX_REMEMBERED_WORDS
            ]
            for new, old in [(words, self._known_words), (ids, self._known_ids)]
        )
        return ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. No special tokens are added."""
        tokenizer, word_encoder = self._tokenizers
        if word_encoder is None:
            encodings = tokenizer.encode_batch_fast(
                texts.to_pylist(), add_special_tokens=False
            )
            ids = [encoding.ids for encoding in encodings]
            return np.fromiter(chain(*ids), ID_TYPE), arrays.offsets_of(
                list(map(len, ids))
            )
        data, text_offsets = arrays.flatten_bytes(texts)
        word_offsets = _word_offsets(data, text_offsets)
        words = pc.dictionary_encode(arrays.to_binary_array(data, word_offsets))
        ids_by_word = self._ids_of_words(words.dictionary, word_encoder)
        ids, id_offsets = arrays.flatten_bytes(ids_by_word.take(words.indices))
        first_word_indices = np.searchsorted(word_offsets, text_offsets)
        return ids.view(ID_TYPE), id_offsets[first_word_indices] // ID_TYPE.itemsize
