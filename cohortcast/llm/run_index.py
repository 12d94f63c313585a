"""A run-length Burrows-Wheeler index over a collection of strings (Gagie, Navarro and Prezza, 2018).

The Burrows-Wheeler transform (BWT) is run-length encoded and the suffix array is sampled only at run boundaries, so
more repetitive input gives a smaller index. During backward traversal, a suffix keeps its two lexicographic neighbours
while it stays inside a run, and its longest common prefix (LCP) with each grows by one per step. A neighbour changes
only at a run boundary, where the samples give the new neighbour's text position.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from cohortcast.llm.texts import sizes_to_offsets

# Symbols use 9 bits: 0 is the end-of-text sentinel, 1 is the string separator, and byte values start at 2.
_SEPARATOR = 1
_FIRST_BYTE = 2
_SYMBOL_BITS = 9
_PACKED = 7


class RunLengthIndex:
    """Index of one or more separator-terminated strings. `offsets` holds their starts in the concatenated text."""

    def __init__(self, strings: Sequence[bytes]):
        self._lengths = np.array([len(string) for string in strings])
        self.offsets = sizes_to_offsets(self._lengths + 1)
        text = (
            np.frombuffer(b"\0".join([*strings, b"\0"]), np.uint8).astype(np.int16)
            + _FIRST_BYTE
        )
        text[self.offsets[1:] - 1], text[-1] = _SEPARATOR, 0
        self._packed = _packed(text)
        suffix_array, ranks = _build_suffix_array(self._packed)

        bwt = text[suffix_array - 1]
        self._first_rows = np.flatnonzero(np.diff(bwt, prepend=-1)).astype(np.int32)
        self._last_rows = (
            np.append(self._first_rows[1:], len(text)).astype(np.int32) - 1
        )
        self._symbols = bwt[self._first_rows]
        self._first_samples, self._last_samples = (
            suffix_array[self._first_rows],
            suffix_array[self._last_rows],
        )
        self._separator_rows = ranks[self.offsets[1:] - 1]

    @property
    def runs(self) -> int:
        return len(self._symbols)

    def matching_statistics(self, limit: int) -> np.ndarray:
        """Return the length of the longest repeated substring starting at each text position, capped at `limit`.

        Matches may overlap and occur in the same string, but stop at its end. All strings are traversed in lockstep.
        """
        # LF mapping sends each run to a contiguous block of rows. Blocks are ordered by symbol, then by run.
        by_symbol = np.argsort(self._symbols, kind="stable")
        lf_offset, run_lcp_above, run_lcp_below = (
            np.zeros(self.runs, np.int32) for _ in range(3)
        )
        lf_offset[by_symbol] = sizes_to_offsets(
            (self._last_rows - self._first_rows + 1)[by_symbol]
        )[:-1]
        lf_offset -= self._first_rows
        prev_runs = by_symbol[:-1]
        next_runs = by_symbol[1:]
        neighbours = (
            self._last_samples[prev_runs] - 1,
            self._first_samples[next_runs] - 1,
        )
        run_lcp_above[next_runs] = run_lcp_below[prev_runs] = self._common(
            *neighbours, limit
        )

        longest_first = np.argsort(-self._lengths)
        active_counts = np.searchsorted(
            -self._lengths[longest_first], -np.arange(self._lengths.max())
        )
        rows = self._separator_rows[longest_first]
        ends = self.offsets[1:][longest_first] - 1
        lcp_above = lcp_below = np.zeros(len(rows), np.int32)
        match_lengths = np.zeros(self.offsets[-1], np.int32)
        for step, count in enumerate(active_counts.tolist(), start=1):
            rows = rows[:count]
            run = np.searchsorted(self._last_rows, rows)
            lcp_above = np.where(
                rows == self._first_rows[run], run_lcp_above[run], lcp_above[:count] + 1
            )
            lcp_below = np.where(
                rows == self._last_rows[run], run_lcp_below[run], lcp_below[:count] + 1
            )
            rows = rows + lf_offset[run]
            match_lengths[ends[:count] - step] = np.minimum(
                np.maximum(lcp_above, lcp_below), min(step, limit)
            )
        return match_lengths

    def _common(self, left: np.ndarray, right: np.ndarray, limit: int) -> np.ndarray:
        """Return the LCP length for each pair of positions. Comparison stops at or slightly beyond `limit`."""
        lengths = np.zeros(len(left), np.int32)
        active_pairs = np.arange(len(left))
        lowest_bits = 1 << _SYMBOL_BITS * np.arange(_PACKED)
        for _ in range(0, limit, _PACKED):
            diff_bits = self._packed[left] ^ self._packed[right]
            lengths[active_pairs] += _PACKED - np.searchsorted(
                lowest_bits, diff_bits, side="right"
            )
            is_match = diff_bits == 0
            active_pairs = active_pairs[is_match]
            left = left[is_match] + _PACKED
            right = right[is_match] + _PACKED
        return lengths


def _packed(text: np.ndarray) -> np.ndarray:
    """Pack the `_PACKED` symbols starting at each position into an integer that preserves lexicographic order."""
    padded = np.pad(text, (0, _PACKED))
    packed = np.zeros(len(text), np.int64)
    for offset in range(_PACKED):
        packed <<= _SYMBOL_BITS
        packed |= padded[offset : offset + len(text)]
    return packed


def _build_suffix_array(packed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array and its inverse by prefix doubling, re-sorting only the suffixes that are still tied."""
    size = len(packed)
    suffix_array = np.empty(size, np.int32)
    ranks = np.empty(size, np.int32)
    rows = suffixes = np.arange(size, dtype=np.int32)
    keys, prefix_length = packed, _PACKED
    while len(rows):
        order = np.argsort(keys)
        suffixes, keys = suffixes[order], keys[order]
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        group_ranks = np.maximum.accumulate(np.where(is_group_start[:-1], rows, 0))
        suffix_array[rows], ranks[suffixes] = suffixes, group_ranks
        is_tied = ~(is_group_start[:-1] & is_group_start[1:])
        rows, suffixes = rows[is_tied], suffixes[is_tied]
        keys = (
            group_ranks[is_tied].astype(np.int64) * size
            + ranks[suffixes + prefix_length]
        )
        prefix_length *= 2
    return suffix_array, ranks
