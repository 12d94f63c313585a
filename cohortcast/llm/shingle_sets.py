"""Word shingle set representations of documents for the Jaccard similarity join.

Each shingle is stored as a 64-bit hash, and hash order defines the global shingle order.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from cohortcast.llm.texts import (
    HashLists,
    Words,
    sizes_to_offsets,
    flatten_to_bytes,
    splitmix64,
    iter_batch_slices,
    sum_by_group,
)

SKETCH_WORDS = 16
# A set's prefix length is this margin plus 1.5 times the number of its shingles that a matching set may lack.
_PREFIX_MARGIN = 24


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings that determine when two documents are near duplicates.

    Attributes:
        shingle_words: Words per shingle. Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer
            words produces one shingle, and a text without words produces none.
        threshold: Minimum Jaccard similarity between shingle sets, compared as an exact fraction.
        fragments: Number of ranges to partition the shingle hash space into. Does not affect results.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    fragments: int = 8

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or self.fragments < 1 or not 0 < self.ratio <= 1:
            raise ValueError(
                "shingle_words and fragments must be positive, and the threshold in (0, 1]"
            )

    @property
    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)


def shingle_set_profile(text: Column | str, config: SimilarityConfig) -> Column:
    """Return a struct of the shingle set's `size`, 128-bit `digest`, and prefix filter fields `head` and `least_shared`.

    `head` is the set's prefix in the global order. A matching set can lack only a bounded number of its shingles, so
    the first shingles they share fall in both prefixes, and the prefix overlap is at least `least_shared`.
    """

    def min_overlap(sizes: np.ndarray) -> np.ndarray:
        return -(-sizes * config.ratio.numerator // config.ratio.denominator)

    def prefix_margin(sizes: np.ndarray) -> np.ndarray:
        return (sizes - min_overlap(sizes)) // 2 + _PREFIX_MARGIN

    def build_fields(sets: HashLists) -> dict[str, pa.Array]:
        hash_sums = np.column_stack(
            [
                sum_by_group(values, sets.bounds)
                for values in (sets.values, splitmix64(sets.values))
            ]
        )
        min_match_size = min_overlap(sets.sizes)
        return {
            "size": pa.array(sets.sizes),
            "digest": pa.array([row.tobytes() for row in hash_sums], pa.binary()),
            "head": sets.heads(
                np.minimum(
                    sets.sizes, sets.sizes - min_match_size + prefix_margin(sets.sizes)
                )
            ).to_arrow(),
            "least_shared": pa.array(
                np.minimum(min_match_size, prefix_margin(min_match_size))
            ),
        }

    return _map_shingle_sets(
        text,
        config,
        build_fields,
        "size long, digest binary, head array<long>, least_shared long",
    )


def shingle_set_fragments(text: Column | str, config: SimilarityConfig) -> Column:
    """Return a struct of the shingle set's `segments`, one array per hash range, and its XOR bitmap `sketch`.

    Each shingle flips one bit of the sketch. Shared shingles cancel, so the Hamming distance between two sketches is
    a lower bound on the size of the sets' symmetric difference.
    """

    def build_fields(sets: HashLists) -> dict[str, pa.Array]:
        num_sets = len(sets.sizes)
        num_fragments = config.fragments
        num_bits = 64 * SKETCH_WORDS
        row_ids = np.repeat(np.arange(num_sets), sets.sizes)
        fragment_ids = (sets.values >> np.uint64(32)).astype(
            np.int64
        ) * num_fragments >> 32
        segments = HashLists(
            sets.values,
            sizes_to_offsets(
                np.bincount(
                    row_ids * num_fragments + fragment_ids,
                    minlength=num_sets * num_fragments,
                )
            ),
        )
        sketch = np.zeros(num_sets * SKETCH_WORDS, np.uint64)
        bit = sets.values % np.uint64(num_bits)
        np.bitwise_xor.at(
            sketch,
            row_ids * SKETCH_WORDS + (bit >> 6).astype(np.int64),
            np.uint64(1) << (bit & 63),
        )
        return {
            "segments": pa.ListArray.from_arrays(
                np.arange(num_sets + 1, dtype=np.int32) * num_fragments,
                segments.to_arrow(),
            ),
            "sketch": HashLists(
                sketch, np.arange(num_sets + 1) * SKETCH_WORDS
            ).to_arrow(),
        }

    return _map_shingle_sets(
        text, config, build_fields, "segments array<array<long>>, sketch array<long>"
    )


def _map_shingle_sets(
    text: Column | str,
    config: SimilarityConfig,
    build_fields: Callable[[HashLists], dict[str, pa.Array]],
    schema: str,
) -> Column:
    def process_batch(texts: pa.Array) -> pa.Array:
        word_hashes = (
            Words.of(*flatten_to_bytes(texts[rows])).hashes
            for rows in iter_batch_slices(texts)
        )
        chunks = (
            build_fields(hashes.shingles(config.shingle_words).distinct())
            for hashes in word_hashes
        )
        return pa.concat_arrays(
            [
                pa.StructArray.from_arrays(list(chunk.values()), list(chunk))
                for chunk in chunks
            ]
        )

    return arrow_udf(process_batch, f"struct<{schema}>")(text)
