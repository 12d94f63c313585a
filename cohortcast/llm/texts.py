"""Convert Arrow text columns to flat NumPy arrays of bytes, words and word shingles."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Whitespace as a regex character class and as a byte lookup table. A word is a run of non-whitespace bytes.
SPACE_CLASS = r"\x20\x09-\x0D"
IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))

# Process texts in slices of roughly this size to keep temporary arrays small.
SLICE_BYTES = 1 << 20

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function for 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert the sizes of contiguous groups to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def group_positions(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group index and position within its group, given the sizes of contiguous groups."""
    group_idx = np.repeat(np.arange(len(sizes)), sizes)
    return group_idx, np.arange(len(group_idx)) - sizes_to_offsets(sizes)[group_idx]


def sum_by_group(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each group. Empty groups sum to 0."""
    running_totals = np.cumsum(values)
    return np.diff(
        np.concatenate([np.zeros(1, running_totals.dtype), running_totals])[offsets]
    )


def eight_byte_view(data: bytes | np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Return the uint64 starting at each byte offset, including the end offset. The data is zero-padded."""
    return np.ndarray(
        len(data) + 1, f"{byte_order}u8", bytes(data) + bytes(8), strides=(1,)
    )


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_batch_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield row slices of roughly `SLICE_BYTES` each. A text is never split across slices."""
    split_points = (
        np.flatnonzero(np.diff(flatten_to_bytes(texts)[1][:-1] // SLICE_BYTES)) + 1
    )
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *split_points.tolist(), len(texts)])
    )


@dataclass(frozen=True)
class HashLists:
    """A ragged array holding one list of 64-bit hashes per text."""

    values: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def distinct(self) -> HashLists:
        """Return each list deduplicated and sorted in ascending order."""
        values = self.values.copy()
        for start, stop in pairwise(self.bounds.tolist()):
            values[start:stop].sort()
        is_first = np.ones(len(values) + 1, bool)
        is_first[1:-1] = values[1:] != values[:-1]
        is_first[self.bounds] = True
        return HashLists(
            values[is_first[:-1]], sizes_to_offsets(is_first[:-1])[self.bounds]
        )

    def heads(self, sizes: np.ndarray) -> HashLists:
        """Return a prefix of each list, with lengths given by `sizes`."""
        text_idx, position = group_positions(sizes)
        return HashLists(
            self.values[self.bounds[text_idx] + position], sizes_to_offsets(sizes)
        )

    def shingles(self, width: int) -> HashLists:
        """Hash each sliding window of `width` values. A shorter list yields one hash and an empty list yields none."""
        counts = np.minimum(self.sizes, np.maximum(self.sizes - width + 1, 1))
        text_idx, position = group_positions(counts)
        padded = np.insert(self.values, np.repeat(self.bounds[1:], width), 0)
        window_starts = self.bounds[text_idx] + width * text_idx + position
        hashes = np.zeros(len(window_starts), np.uint64)
        for offset in range(width):
            hashes = hashes * _HASH_MULTIPLIER + padded[window_starts + offset]
        return HashLists(splitmix64(hashes), sizes_to_offsets(counts))

    def to_arrow(self) -> pa.Array:
        return pa.ListArray.from_arrays(
            self.bounds.astype(np.int32), self.values.view(np.int64)
        )


@dataclass(frozen=True)
class Words:
    """Tokenised texts: each word's start and stop byte offsets and its ASCII case-insensitive hash."""

    starts: np.ndarray
    stops: np.ndarray
    hashes: HashLists

    @classmethod
    def of(cls, data: np.ndarray, offsets: np.ndarray) -> Words:
        in_word = ~IS_SPACE[data]
        is_continuation = np.zeros(len(data) + 1, bool)
        is_continuation[1:-1] = in_word[1:] & in_word[:-1]
        is_continuation[offsets] = False
        starts = np.flatnonzero(in_word & ~is_continuation[:-1])
        stops = np.flatnonzero(in_word & ~is_continuation[1:]) + 1

        block_counts = (stops - starts + 7) >> 3
        word_idx, block_idx = group_positions(block_counts)
        block_starts = starts[word_idx] + 8 * block_idx
        remaining_bytes = (stops[word_idx] - block_starts).astype(np.uint64)
        blocks = eight_byte_view(data.tobytes().lower())[block_starts] << (
            8 * (8 - np.minimum(remaining_bytes, 8))
        )
        hashes = splitmix64(
            sum_by_group(
                splitmix64(splitmix64(blocks) + remaining_bytes * _HASH_MULTIPLIER),
                sizes_to_offsets(block_counts),
            )
        )
        return cls(starts, stops, HashLists(hashes, np.searchsorted(starts, offsets)))
