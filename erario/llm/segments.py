"""Candidate PII spans for a batch of texts, and their span-level features.

A token is a run of letters and digits, a newline, or any other non-whitespace character. A
candidate spans up to ``MAX_TOKENS`` tokens on one line. Unless ``every_span`` is set, it must
contain an anchor token: one that has a digit, is an ``@``, an honorific or an access key, or is the
word after a cue such as ``password``. All features are computed from prefix sums over the tokens,
so their cost is independent of span length.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from erario.llm import arrays

MAX_TOKENS = 16
# Generate candidates for this many start tokens at a time to bound the feature matrix size.
STARTS_PER_CHUNK = 4096

# Honorifics and street types in English, Spanish, French and German.
TITLES = (
    "Mr",
    "Mrs",
    "Ms",
    "Dr",
    "Prof",
    "Sr",
    "Sra",
    "Dra",
    "Mme",
    "Mlle",
    "Herr",
    "Frau",
)
STREET_TYPES = (
    *(
        "Street",
        "St",
        "Avenue",
        "Ave",
        "Road",
        "Rd",
        "Lane",
        "Drive",
        "Boulevard",
        "Blvd",
    ),
    *("Calle", "Avenida", "Rue", "Straße", "Strasse"),
)
# Keywords that typically precede a secret, and the access key prefix.
SECRET_CUES = (
    "password",
    "passwd",
    "passphrase",
    "token",
    "key",
    "apikey",
    "secret",
    "bearer",
)
ACCESS_KEY_PREFIX = "AKIA"

_BLANK, _MARK, _LOWER, _UPPER, _DIGIT = range(5)
# Token shapes. A symbol's shape is its code point, so these start above the Unicode range.
_WORD, _NUMBER, _MIXED, _TITLE, _STREET = (n << 21 for n in range(1, 6))
_MIXED_LENGTHS = (3, 5, 8, 12, 16, 20, 24, 32)
_LONG_WORD_LENGTH = 12
_LUHN_DOUBLED = np.array([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])


def _character_class(character: str) -> int:
    if character.isalpha():
        return _UPPER if character.isupper() else _LOWER
    if character.isspace() and character != "\n":
        return _BLANK
    return _DIGIT if "0" <= character <= "9" else _MARK


# Scripts above U+3000 have no spaces between words, so each of their characters is a token.
_CHARACTER_CLASSES = np.array(
    [*map(_character_class, map(chr, range(0x3001))), _MARK], np.uint8
)


def _spellings(words: Sequence[str]) -> np.ndarray:
    code_points, offsets = arrays.to_code_points(pa.array(words))
    return arrays.RollingHash(code_points).of(offsets[:-1], offsets[1:] - 1)


_TITLE_SPELLINGS = _spellings(TITLES)
_CUE_SPELLINGS = _spellings(SECRET_CUES)
_ACCESS_KEY_SPELLING = _spellings([ACCESS_KEY_PREFIX])[0]
_STREET_SPELLINGS = _spellings(
    [*STREET_TYPES, *map(str.lower, STREET_TYPES), *map(str.upper, STREET_TYPES)]
)


def find_candidate_texts(texts: pa.Array) -> np.ndarray:
    """Return the indices of texts containing a digit, ``@``, honorific, access key or cue word."""
    data, offsets = arrays.flatten_bytes(texts)
    anchors = np.flatnonzero((data - ord("0") < 10) | (data == ord("@")))
    pattern = rf"\b({'|'.join(TITLES)})\b|{ACCESS_KEY_PREFIX}|(\b|_)(?i:{'|'.join(SECRET_CUES)})(\b|_)"
    has_keyword = pc.match_substring_regex(texts, pattern)
    return np.flatnonzero(
        np.diff(np.searchsorted(anchors, offsets)) | np.asarray(has_keyword)
    )


class TokenBatch:
    """The concatenated tokens of a batch of texts, with each text terminated by a newline."""

    def __init__(self, texts: pa.Array, every_span: bool = False):
        code_points, self.text_offsets = arrays.to_code_points(texts)
        classes = _CHARACTER_CLASSES.take(code_points, mode="clip")
        is_visible = classes != _BLANK
        is_alnum = classes >= _LOWER
        is_continuation = is_alnum & np.roll(is_alnum, 1)
        self.starts = starts = np.flatnonzero(is_visible & ~is_continuation)
        self.ends = ends = (
            np.flatnonzero(is_visible & ~np.roll(is_continuation, -1)) + 1
        )
        lengths = ends - starts
        is_symbol = classes[starts] == _MARK

        digit_positions = np.flatnonzero(classes == _DIGIT)
        self._digits = np.append(
            np.searchsorted(digit_positions, starts), len(digit_positions)
        )
        digit_counts = np.diff(self._digits)
        values = code_points[digit_positions].astype(np.int64) - ord("0")
        is_odd = np.arange(len(values)) % 2 == 1
        luhn_terms = np.where([~is_odd, is_odd], _LUHN_DOUBLED[values], values)
        self._luhn_sums = np.array(list(map(arrays.offsets_of, luhn_terms)))

        rolling_hash = arrays.RollingHash(code_points)
        token_hashes = rolling_hash.of(starts, ends)
        prefix_hashes = rolling_hash.of(
            starts, np.minimum(starts + len(ACCESS_KEY_PREFIX), ends)
        )
        is_access_key = prefix_hashes == _ACCESS_KEY_SPELLING
        del rolling_hash, prefix_hashes
        type_masks = [
            is_symbol,
            (digit_counts == 0) & ~is_access_key,
            digit_counts == lengths,
        ]
        lexicon_masks = [
            np.isin(token_hashes, lexicon)
            for lexicon in (_TITLE_SPELLINGS, _STREET_SPELLINGS)
        ]
        word_shape = np.select(lexicon_masks, [_TITLE, _STREET], _WORD)
        self._coarse = np.select(
            type_masks,
            [code_points[starts].astype(np.int64), word_shape, _NUMBER],
            _MIXED,
        )
        subtypes = [0, classes[starts] == _UPPER, np.minimum(lengths, 20)]
        mixed_subtype = 2 * np.searchsorted(_MIXED_LENGTHS, lengths) + (
            classes[starts] == _UPPER
        )
        self._fine = self._coarse + np.select(type_masks, subtypes, mixed_subtype)
        is_newline = self._coarse == ord("\n")
        self._spaced = (
            (starts != np.roll(ends, 1)) | is_newline | np.roll(is_newline, 1)
        )
        self._coarse_shapes = arrays.RollingHash(2 * self._coarse + self._spaced)
        self._fine_shapes = arrays.RollingHash(2 * self._fine + self._spaced)

        # Setting this bit lowercases A-Z and leaves digits unchanged.
        prefix_chars = [
            code_points[np.minimum(starts + i, ends - 1)] | np.int64(32)
            for i in range(3)
        ]
        self._stems = (
            (prefix_chars[0] << 42) + (prefix_chars[1] << 21) + prefix_chars[2]
        )
        self._lengths = lengths
        self._last_word = np.maximum.accumulate(
            np.where(is_symbol, -1, np.arange(len(starts)))
        )
        max_octet = (ord("2") << 42) + (ord("5") << 21) + ord("5")
        exceeds_octet = (digit_counts > 3) | (
            (digit_counts == 3) & (self._stems > max_octet)
        )

        self._lines = arrays.offsets_of(is_newline)
        is_cue = np.isin(
            arrays.RollingHash(code_points | 32).of(starts, ends), _CUE_SPELLINGS
        )
        word_indices = np.flatnonzero(~is_symbol | is_newline)
        cue_pairs = np.flatnonzero(
            is_cue[word_indices[:-1]] & ~is_newline[word_indices[1:]]
        )
        cues = word_indices[cue_pairs]
        values = word_indices[cue_pairs + 1]
        separator_sums = arrays.offsets_of(np.isin(self._coarse, [ord(":"), ord("=")]))
        # 1 for the word after a cue, or 2 if a colon or equals sign separates them.
        self._announced = np.zeros(len(starts), np.int8)
        self._announced[values] = 1 + (separator_sums[values] > separator_sums[cues])

        is_anchor = (
            (digit_counts > 0)
            | is_access_key
            | np.isin(self._coarse, [ord("@"), _TITLE])
        )
        self._anchors = arrays.offsets_of(
            is_anchor | (self._announced > 0) | every_span
        )
        self._own_anchors = arrays.offsets_of(is_anchor)
        self._spaces = arrays.offsets_of(self._spaced)
        self._ats = arrays.offsets_of(self._coarse == ord("@"))
        self._words = arrays.offsets_of(self._coarse == _WORD)
        self._plain_words = arrays.offsets_of(self._fine == _WORD)
        self._streets = arrays.offsets_of(self._coarse == _STREET)
        self._large_numbers = arrays.offsets_of(exceeds_octet)

    def __len__(self) -> int:
        return len(self.starts)

    def anchored(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return whether each code point range contains an anchor token."""
        first = np.searchsorted(self.ends, starts, "right")
        end = np.searchsorted(self.starts, ends)
        return self._anchors[end] > self._anchors[first]

    def candidates(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the start and exclusive end token indices of all candidates, in chunks."""
        lookahead_anchors = self._anchors.take(
            np.arange(len(self)) + MAX_TOKENS, mode="clip"
        )
        candidate_starts = np.flatnonzero(lookahead_anchors > self._anchors[:-1])
        for offset in range(0, len(candidate_starts), STARTS_PER_CHUNK):
            chunk = candidate_starts[offset : offset + STARTS_PER_CHUNK]
            max_lengths = np.minimum(len(self) - chunk, MAX_TOKENS)
            first = np.repeat(chunk, max_lengths)
            end = arrays.concat_ranges(chunk + 1, max_lengths)
            has_anchor = self._anchors[end] > self._anchors[first]
            is_valid = has_anchor & (self._lines[end] == self._lines[first])
            yield first[is_valid], end[is_valid]

    def features(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Return 64-bit feature hashes, with one row per template and one column per span."""
        last, prev = end - 1, first - 1
        coarse = self._coarse
        fine = self._fine
        spaced = self._spaced

        def count_in_span(
            prefix_sums: np.ndarray, cap: int, start: np.ndarray = first
        ) -> np.ndarray:
            return np.minimum(prefix_sums[end] - prefix_sums[start], cap)

        num_digits = count_in_span(self._digits, 24)
        num_words = count_in_span(self._words, 3)
        num_spaces = count_in_span(self._spaces, 7, first + 1)
        num_at_signs = count_in_span(self._ats, 2)
        digit_start = self._digits[first]
        digit_end = self._digits[end]
        luhn_sum = (
            self._luhn_sums[digit_end % 2, digit_end]
            - self._luhn_sums[digit_end % 2, digit_start]
        )
        shape_hash = self._coarse_shapes.of(first + 1, end)
        cue = self._last_word[prev]
        has_cue = (cue >= 0) & (cue < first) & (self._lines[cue] == self._lines[first])
        no_space_before = ~spaced[first]
        no_space_after = ~spaced[end]
        lookahead_shape = no_space_after * (2 * coarse.take(end + 1, mode="clip") + 1)
        lookahead_shape *= ~spaced.take(end + 1, mode="clip")
        is_plain = count_in_span(self._own_anchors, 1) == 0
        cue_level = self._announced[first]
        length_bucket = np.searchsorted(_MIXED_LENGTHS, self._lengths[first], "right")
        templates = [
            [end - first, num_spaces],
            [fine[first], self._fine_shapes.of(first + 1, end)],
            [coarse[first], shape_hash, count_in_span(self._large_numbers, 1)],
            [num_digits, num_words > 0],
            [num_digits, luhn_sum % 10 == 0],
            [num_at_signs, num_spaces > 0, num_words],
            [fine[first], no_space_before],
            [fine[last], num_at_signs],
            [coarse[first], no_space_before * coarse[prev]],
            [coarse[last], no_space_after * coarse[end], lookahead_shape >= _WORD],
            [has_cue * self._stems[cue], has_cue * self._lengths[cue]],
            [self._stems[first], coarse[first]],
            [
                coarse[first],
                coarse[last],
                count_in_span(self._streets, 2),
                count_in_span(self._plain_words, 1),
            ],
            [coarse[first], coarse[last], fine[end] == fine[last]],
            [is_plain, cue_level, is_plain * length_bucket, end - first == 1],
            [
                is_plain,
                cue_level,
                is_plain & (self._lengths[first] >= _LONG_WORD_LENGTH),
                end - first == 1,
            ],
        ]
        # Offset the template ids so that plain-word spans get separate weights.
        template_ids = (
            np.arange(1, len(templates) + 1)[:, None] + len(templates) * is_plain
        )
        return np.array(
            [
                arrays.hash_rows([ids, *parts])
                for ids, parts in zip(template_ids, templates)
            ]
        )
