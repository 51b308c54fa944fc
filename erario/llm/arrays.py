"""NumPy helpers for tasks, which treat many texts as one flat array instead of looping."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_GOLDEN_RATIO_INVERSE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 2**64))
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mix of 64-bit values, after which every bit depends on all others."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def hash_rows(columns: Iterable[np.ndarray]) -> np.ndarray:
    """One hash per row of some integer columns. A single column is its own hash."""
    hashes, *others = (column.astype(np.uint64, copy=False) for column in columns)
    for column in others:
        hashes = mix64(hashes * GOLDEN_RATIO_64 + column)
    return hashes


def offsets_of(lengths: np.ndarray) -> np.ndarray:
    """Where runs of these lengths start when laid end to end, followed by their total."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The ranges ``start .. start + length``, one after the other."""
    offsets = offsets_of(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """The first position of every run of equal values."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return np.flatnonzero(changed)


def factorize_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct unsigned 64-bit hashes in order, and the place of every hash among them.

    Sorting values is several times faster than sorting their positions, so each position rides
    in the last bits of its hash. The few hashes that differ only there are put right afterwards.
    """
    position_bits = np.uint64((1 << len(hashes).bit_length()) - 1)
    tagged = hashes & ~position_bits
    tagged |= np.arange(len(hashes), dtype=np.uint64)
    tagged.sort()
    tagged &= position_bits
    order = tagged.view(np.int64)
    ordered = hashes.take(order)
    if (ordered[1:] < ordered[:-1]).any():
        repair = np.argsort(ordered, kind="stable")
        order = order.take(repair)
        ordered = ordered.take(repair)
    is_new = np.ones(len(hashes), bool)
    np.not_equal(ordered[1:], ordered[:-1], out=is_new[1:])
    ranks = np.cumsum(is_new)
    places = np.empty(len(hashes), np.int64)
    ranks -= 1
    places[order] = ranks
    return ordered.compress(is_new), places


def interpolation_search(hashes: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """What ``np.searchsorted`` gives for sorted hashes, at least one, touching far fewer of them.

    Hashes are spread evenly, so the difference of two tells about how many lie between them. A few
    such steps and a short bisection find nearly every place; the rest get a full search.
    """
    density = len(hashes) / 2**64
    places = ((wanted >> 32) * len(hashes) >> 32).view(np.int64)
    for _ in range(3):
        gaps = (wanted - hashes.take(places, mode="clip")).view(np.int64)
        places += (gaps * density).astype(np.int64)
    places -= 8
    for step in (8, 4, 2, 1):
        places += step * (hashes.take(places + step, mode="clip") < wanted)
    is_after = hashes.take(places, mode="clip") < wanted
    places += 1
    missed = np.flatnonzero(~is_after | (hashes.take(places, mode="clip") < wanted))
    places[missed] = np.searchsorted(hashes, wanted[missed])
    return places


class RollingHash:
    """Hashes any stretch of a sequence of integers in constant time."""

    def __init__(self, values: np.ndarray):
        self._sums = np.zeros(len(values) + 1, np.uint64)
        terms = np.cumprod(np.broadcast_to(GOLDEN_RATIO_64, len(values)))
        terms *= values.astype(np.uint64, copy=False)
        np.cumsum(terms, out=self._sums[1:])
        self._shifts = np.cumprod(
            np.broadcast_to(_GOLDEN_RATIO_INVERSE, len(values) + 1)
        )

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The hashes of ``values[start:end]``, which do not depend on where a stretch lies."""
        return (self._sums[ends] - self._sums[starts]) * self._shifts[starts]


class DuplicateCounter:
    """Counts the repeats of keys over all the batches of a task, in eight bytes per row."""

    def __init__(self):
        self._seen = np.empty(0, np.int64)

    def earlier(self, keys: np.ndarray) -> np.ndarray:
        """How often each key has occurred before its place."""
        order = np.argsort(keys, kind="stable")
        ordered = keys[order]
        counts = np.empty(len(keys), np.int64)
        first, after = (
            np.searchsorted(self._seen, ordered, side) for side in ("left", "right")
        )
        counts[order] = (
            after - first + np.arange(len(keys)) - np.searchsorted(ordered, ordered)
        )
        self._seen = np.insert(self._seen, after, ordered)
        return counts


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of text or binary values without nulls, and the offsets of the values in them."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The bytes of ``data``, cut into values at offsets that count its elements."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """``values`` cut into lists of the given lengths."""
    return pa.ListArray.from_arrays(pa.array(offsets_of(lengths), pa.int32()), values)


def _flatten_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return flatten_bytes(
        pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b"\n")
    )


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all texts, each followed by a line break, and the texts' offsets."""
    joined = str(_flatten_lines(texts)[0], "utf-8")
    lengths = pc.utf8_length(texts).to_numpy() + 1
    return np.frombuffer(joined.encode("utf-32-le"), "<u4"), offsets_of(lengths)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of all texts in order, and each text's number of words.

    Words are what ASCII white space separates, with ``A`` to ``Z`` in lower case.
    """
    data, offsets = _flatten_lines(texts)
    is_blank = (data == ord(" ")) | (data - ord("\t") <= ord("\r") - ord("\t"))
    edges = np.flatnonzero(np.diff(is_blank, prepend=True))
    starts = edges[::2]
    lengths = edges[1::2] - edges[::2]

    lowered = np.zeros(len(data) + 8, np.uint8)
    lowered[:-8] = data + (data - ord("A") < 26) * np.uint8(ord("a") - ord("A"))
    eight_bytes_at = np.ndarray(len(data), "<u8", lowered, strides=(1,))

    def block_hashes(positions: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        blocks = eight_bytes_at[positions] & _LOW_BYTE_MASKS.take(
            bytes_left, mode="clip"
        )
        return mix64(blocks + bytes_left.astype(np.uint64) * GOLDEN_RATIO_64)

    hashes = block_hashes(starts, lengths)
    long = np.flatnonzero(lengths > 8)
    further = (lengths[long] - 1) // 8
    owners = np.repeat(long, further)
    skipped = 8 * concat_ranges(1, further)
    np.add.at(
        hashes,
        owners,
        block_hashes(starts[owners] + skipped, lengths[owners] - skipped),
    )
    return hashes, np.diff(np.searchsorted(starts, offsets))
