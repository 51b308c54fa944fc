"""Classify letters by Unicode script and segment text into single-script words."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from erario.llm.arrays import to_code_points

# Unicode blocks of widely used scripts, as inclusive code point ranges.
SCRIPT_RANGES = {
    "Latin": [(0x41, 0x2AF), (0x1E00, 0x1EFF), (0x2C60, 0x2C7F), (0xA720, 0xA7FF)],
    "Greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x400, 0x52F), (0xA640, 0xA69F)],
    "Armenian": [(0x530, 0x58F)],
    "Hebrew": [(0x590, 0x5FF)],
    "Arabic": [(0x600, 0x6FF), (0x750, 0x77F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x900, 0x97F)],
    "Bengali": [(0x980, 0x9FF)],
    "Tamil": [(0xB80, 0xBFF)],
    "Telugu": [(0xC00, 0xC7F)],
    "Thai": [(0xE00, 0xE7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x3FFFF)],
}
# Script ids start at 1 in the order above. Letters of unlisted scripts share the last id.
NO_LETTER = 0
OTHER_SCRIPT = len(SCRIPT_RANGES) + 1
_LETTER_CODE_POINT_LIMIT = 0x40000


def script_table() -> np.ndarray:
    """Build a code point to script id lookup table, up to the last Unicode plane with letters."""
    table = np.full(_LETTER_CODE_POINT_LIMIT, OTHER_SCRIPT, np.uint8)
    for script_id, blocks in enumerate(SCRIPT_RANGES.values(), 1):
        for first, last in blocks:
            table[first : last + 1] = script_id
    return table * np.array(
        [chr(code_point).isalpha() for code_point in range(_LETTER_CODE_POINT_LIMIT)]
    )


@dataclass(frozen=True)
class WordBatch:
    """Words (runs of same-script letters) in a batch of texts, as offsets into its code points."""

    points: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    scripts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, table: np.ndarray) -> WordBatch:
        """Lowercase ``texts`` and split them into words using a :func:`script_table` lookup."""
        code_points, offsets = to_code_points(pc.utf8_lower(texts))
        scripts = table.take(code_points, mode="clip")
        boundaries = np.flatnonzero(np.diff(scripts, prepend=np.uint8(NO_LETTER)) != 0)
        word_runs = np.flatnonzero(scripts[boundaries] != NO_LETTER)
        return cls(
            code_points,
            offsets,
            boundaries[word_runs],
            boundaries[word_runs + 1],
            scripts[boundaries[word_runs]],
        )

    def per_text(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(np.searchsorted(self.starts, self.text_offsets))
