"""Shingle sets, MinHash LSH bands and odd sketches for the documents within a single task.

An odd sketch (Mitzenmacher, Pagh and Pham, 2014) flips one bit per MinHash sample. Samples shared
by two documents cancel in the XOR of their sketches, so its popcount estimates how many differ.
The estimate is most accurate at high similarity, and the sketch uses two bits per sample.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from erario.llm import arrays
from erario.llm.batches import Columns

SIGNATURE_SCHEMA = (
    "n_shingles bigint, set_hash binary, sketch binary, buckets array<bigint>"
)
# Maximum probability that a pair exactly at the threshold shares no LSH band. The probability
# drops steeply above the threshold.
MAX_MISS_RATE = 1e-4
# Pairs estimated up to this many standard deviations below the threshold are still compared exactly.
SCREEN_DEVIATIONS = 4.5


@dataclass(frozen=True)
class Similarity:
    """Near-duplicate criterion: at least ``percent`` Jaccard similarity between word shingles."""

    shingle_words: int = 5
    percent: int = 80
    samples: int = 256

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Similarity needs shingle_words >= 1 and a percent from 1 to 100."
            )
        if self.samples < 32 or self.samples % 32:
            raise ValueError("The number of samples must be a multiple of 32.")

    @property
    def sketch_bits(self) -> int:
        """The size of an odd sketch in bits."""
        return 2 * self.samples

    @property
    def band_rows(self) -> int:
        """The largest band size within ``MAX_MISS_RATE``, which minimises false positives."""
        valid_band_sizes = (
            rows
            for rows in range(1, self.samples + 1)
            if (1 - (self.percent / 100) ** rows) ** (self.samples // rows)
            <= MAX_MISS_RATE
        )
        return max(valid_band_sizes, default=1)

    @property
    def least_estimate(self) -> float:
        """The similarity threshold minus a margin for sampling error and sketch bit collisions."""
        threshold = self.percent / 100
        bits = self.sketch_bits
        flips = 2 * self.samples * (1 - threshold)
        sampling_var = threshold * (1 - threshold) / self.samples
        collision_var = (bits / 4 * math.expm1(4 * flips / bits) - flips) / (
            2 * self.samples
        ) ** 2
        return threshold - SCREEN_DEVIATIONS * math.sqrt(sampling_var + collision_var)

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes.

        A text with at least one but fewer than ``shingle_words`` words yields a single shingle.
        """
        word_hashes, word_counts = arrays.hash_words(texts)
        width = self.shingle_words
        offsets = arrays.offsets_of(word_counts + width)
        padded = np.zeros(offsets[-1] + width, np.uint64)
        padded[arrays.concat_ranges(offsets[:-1], word_counts)] = word_hashes
        hashes = arrays.hash_rows(padded[n : offsets[-1] + n] for n in range(width))
        ends = offsets[:-1] + np.maximum(word_counts - width + 1, word_counts > 0)
        sorted_shingles = (
            np.sort(hashes[start:end]) for start, end in zip(offsets, ends)
        )
        return [
            shingles[arrays.find_run_starts(shingles)] for shingles in sorted_shingles
        ]

    def _min_hashes(self, sets: list[np.ndarray], sizes: np.ndarray) -> np.ndarray:
        """Compute each set's MinHash values, one row per sample, using random odd multipliers."""
        shingles = np.concatenate(sets).astype(np.uint32) | 1
        non_empty = np.flatnonzero(sizes)
        starts = arrays.offsets_of(sizes)[non_empty]
        permuted = np.empty_like(shingles)
        seeds = arrays.mix64(
            np.arange(1, self.samples + 1, dtype=np.uint64) * arrays.GOLDEN_RATIO_64
        )
        min_hashes = np.zeros((self.samples, len(sets)), np.uint32)
        for row, multiplier in zip(min_hashes, seeds.astype(np.uint32) | 1):
            row[non_empty] = np.minimum.reduceat(
                np.multiply(shingles, multiplier, permuted), starts
            )
        return min_hashes

    def signatures(self, texts: pa.Array) -> Columns:
        """Compute the ``SIGNATURE_SCHEMA`` columns; ``buckets`` holds one hash per LSH band."""
        sets = self.shingle_sets(texts)
        sizes = np.array([len(shingles) for shingles in sets])
        min_hashes = self._min_hashes(sets, sizes)

        bits = self.sketch_bits
        sample_indices = np.arange(self.samples)[:, None]
        bit_positions = (arrays.hash_rows([sample_indices, min_hashes]) % bits).astype(
            np.int64
        )
        parities = np.zeros(len(sets) * bits, np.uint8)
        np.add.at(
            parities, (bit_positions + bits * np.arange(len(sets))).ravel(), np.uint8(1)
        )
        sketches = np.packbits(parities & 1)

        rows_per_band = self.band_rows
        num_bands = self.samples // self.band_rows
        banded = min_hashes[: rows_per_band * num_bands].reshape(
            rows_per_band, num_bands, -1
        )
        buckets = arrays.hash_rows([sample_indices[:num_bands], *banded]).view(np.int64)
        return (
            sizes,
            [blake2b(shingles, digest_size=16).digest() for shingles in sets],
            arrays.to_binary_array(sketches, np.arange(len(sets) + 1) * bits // 8),
            arrays.to_list_array(buckets.T.ravel(), np.full(len(sets), num_bands)),
        )

    def estimates(self, sketches: pa.Array) -> np.ndarray:
        """Estimate pairwise Jaccard similarity from the Hamming distance between sketches."""
        words = (
            arrays.flatten_bytes(sketches)[0].view(np.uint64).reshape(len(sketches), -1)
        )
        distances = np.zeros((len(words), len(words)), np.uint16)
        for column in words.T:
            distances += np.bitwise_count(column[:, None] ^ column)
        bits = self.sketch_bits
        parity_bias = np.maximum(1 - 2 * np.arange(bits + 1) / bits, 1 / bits)
        return np.maximum(1 + bits / (4 * self.samples) * np.log(parity_bias), 0)[
            distances
        ]

    def plausible_pairs(self, sketches: pa.Array, components: np.ndarray) -> np.ndarray:
        """Return a mask of pairs in different components whose estimate reaches the cutoff."""
        different_component = components[:, None] != components
        return different_component & (self.estimates(sketches) >= self.least_estimate)

    def merged(
        self, texts: pa.Array, components: np.ndarray, candidates: np.ndarray
    ) -> np.ndarray:
        """Return ``components`` after merging candidate pairs verified by exact Jaccard similarity.

        Pairs already in the same component are skipped, so a cluster of near duplicates costs
        one comparison per member.
        """
        sets = self.shingle_sets(texts)
        sizes = np.array([len(shingles) for shingles in sets])
        codes, uniques = pd.factorize(np.concatenate(sets))
        offsets = arrays.offsets_of(sizes)
        in_current_set = np.zeros(len(uniques), bool)
        components = components.copy()
        upper_pairs = np.triu(candidates) & (sizes > 0)
        for row, (start, end) in enumerate(pairwise(offsets)):
            others = np.flatnonzero(upper_pairs[row] & (components != components[row]))
            if not len(others):
                continue
            in_current_set[codes[start:end]] = True
            hits = in_current_set[
                codes[arrays.concat_ranges(offsets[others], sizes[others])]
            ]
            in_current_set[codes[start:end]] = False
            overlap = np.add.reduceat(
                hits, arrays.offsets_of(sizes[others])[:-1], dtype=np.int64
            )
            is_match = 100 * overlap >= self.percent * (
                sizes[row] + sizes[others] - overlap
            )
            if is_match.any():
                to_merge = components[[row, *others[is_match]]]
                components[np.isin(components, to_merge, kind="sort")] = to_merge.min()
        return components
