"""Compute a minimizer for every window of a text, so that identical windows can be sent to the same partition.

A window's minimizer, or *anchor*, is the minimum hash among its substrings of a fixed shorter length. Identical windows
have the same anchor, and adjacent windows usually do too, so a text splits into a few window ranges, each with one
anchor.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Process this many windows at a time so that the arrays fit in the CPU cache.
_STEP = 1 << 15
_HASH_BASE = 0x9E3779B97F4A7C15
_POSITION_MASK = np.uint64((1 << 24) - 1)


class WindowRanges(NamedTuple):
    """Windows `first` to `last` of the text at index `text`, sharing an `anchor` found at `places` distinct positions."""

    text: np.ndarray
    first: np.ndarray
    last: np.ndarray
    anchor: np.ndarray
    places: np.ndarray


class MinimizerSplitter:
    """Splits texts into window ranges. Hash collisions may group extra windows, but never separate identical ones."""

    def __init__(self, window: int, anchor: int):
        self._window, self._anchor = window, anchor
        self._powers = np.cumprod(np.full(_STEP + window, _HASH_BASE, np.uint64))
        inverse = pow(_HASH_BASE, -1, 1 << 64)
        self._inverse_powers = np.cumprod(
            np.full(_STEP + window, inverse, np.uint64)
        ) * np.uint64(_HASH_BASE)
        self._places = np.arange(_STEP + window, dtype=np.uint64)

    def pieces(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[WindowRanges]:
        """Yield ranges that cover each window exactly once, excluding windows that cross a text boundary in `offsets`."""
        limits = np.maximum(offsets[1:] - self._window + 1, offsets[:-1])
        bounds = np.union1d(offsets, limits)
        for start in range(0, len(data) - self._window + 1, _STEP):
            hashes = self._hashes(data[start : start + _STEP + self._window - 1])
            minima = self._least_in_windows(hashes)
            chunk_bounds = (
                bounds[slice(*np.searchsorted(bounds, [start, start + len(minima)]))]
                - start
            )
            splits = np.union1d(
                np.flatnonzero(minima[1:] != minima[:-1]) + 1,
                [0, *chunk_bounds, len(minima)],
            )
            anchors = hashes[minima[splits[:-1]] & _POSITION_MASK].view(np.int64)

            # Periodic text repeats the same anchor at successive positions, so keep it in a single range.
            range_starts = np.flatnonzero(
                np.concatenate([[True], anchors[1:] != anchors[:-1]])
                | np.isin(splits[:-1], chunk_bounds)
            )
            range_starts = np.append(range_starts, len(anchors))
            first, stop = (
                splits[range_starts[:-1]] + start,
                splits[range_starts[1:]] + start,
            )
            text_index = np.searchsorted(offsets, first, side="right") - 1
            columns = (
                text_index,
                first - offsets[text_index],
                stop - 1 - offsets[text_index],
                anchors[range_starts[:-1]],
                np.diff(range_starts),
            )
            yield WindowRanges(
                *(column[first < limits[text_index]] for column in columns)
            )

    def _hashes(self, data: np.ndarray) -> np.ndarray:
        """Compute a polynomial rolling hash of the anchor-length substring at each position."""
        prefix_sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * self._powers[: len(data)], out=prefix_sums[1:])
        return (
            prefix_sums[self._anchor :] - prefix_sums[: -self._anchor]
        ) * self._inverse_powers[: len(prefix_sums) - self._anchor]

    def _least_in_windows(self, hashes: np.ndarray) -> np.ndarray:
        """Return each window's minimum hash, with its leftmost position packed into the low bits."""
        minima = hashes & ~_POSITION_MASK | self._places[: len(hashes)]
        covered = 1
        while step := min(covered, self._window - self._anchor + 1 - covered):
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step
        return minima
