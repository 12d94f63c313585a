"""Dictionary-free surface text features that apply to any language with whitespace-delimited words."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from cohortcast.llm.texts import (
    Words,
    flatten_to_bytes,
    iter_batch_slices,
    sum_by_group,
)

# ASCII character classes. Unlisted ASCII characters count as symbols.
_CHAR_CLASSES = {
    "lower": string.ascii_lowercase,
    "upper": string.ascii_uppercase,
    "digit": string.digits,
    "stop": ".!?",
    "pause": ",;:'\"()-",
    "space": " \t\v\f\r",
    "newline": "\n",
}
_CLASS_NAMES = (*_CHAR_CLASSES, "symbol", "non_ascii")
_LETTER_CLASS_IDS = [
    _CLASS_NAMES.index(name) for name in ("lower", "upper", "non_ascii")
]
_BYTE_TO_CLASS = np.where(
    np.arange(256) < 128, _CLASS_NAMES.index("symbol"), _CLASS_NAMES.index("non_ascii")
).astype("u1")
for _name, _members in _CHAR_CLASSES.items():
    _BYTE_TO_CLASS[list(_members.encode())] = _CLASS_NAMES.index(_name)

FEATURES = (
    *(f"{name}_bytes" for name in _CLASS_NAMES),
    "log_words",
    "word_length",
    "words_per_line",
    "short_words",
    "long_words",
    "lettered_words",
    "sentence_ends",
    "symbol_ends",
    "doubled_words",
    "word_variety",
    "distinct_pairs",
    "distinct_phrases",
)


def extract_features(texts: pa.Array) -> np.ndarray:
    """Return one row of `FEATURES` per full text. Null is treated as empty, and ratios with a zero denominator are 0."""
    return np.concatenate(
        [
            _extract_byte_features(*flatten_to_bytes(texts[rows]))
            for rows in iter_batch_slices(texts)
        ]
    )


def _extract_byte_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sizes = np.diff(offsets)
    byte_classes = _BYTE_TO_CLASS[data]
    num_classes = len(_CLASS_NAMES)
    bin_indices = np.repeat(np.arange(len(sizes)) * num_classes, sizes) + byte_classes
    class_counts = dict(
        zip(
            _CLASS_NAMES,
            np.bincount(bin_indices, minlength=len(sizes) * num_classes)
            .reshape(-1, num_classes)
            .T,
        )
    )

    words = Words.of(data, offsets)
    hashes = words.hashes
    lengths = words.stops - words.starts
    first_class = byte_classes[words.starts]
    last_class = byte_classes[words.stops - 1]
    repeats_previous = np.zeros(len(lengths) + 1, bool)
    repeats_previous[1:-1] = hashes.values[1:] == hashes.values[:-1]
    repeats_previous[hashes.bounds] = False

    def mean_over_words(values: np.ndarray) -> np.ndarray:
        return sum_by_group(values, hashes.bounds) / np.maximum(hashes.sizes, 1)

    def distinct_shingle_ratio(shingle_words: int) -> np.ndarray:
        shingles = hashes.shingles(shingle_words)
        return shingles.distinct().sizes / np.maximum(shingles.sizes, 1)

    features = {
        **{
            f"{name}_bytes": count / np.maximum(sizes, 1)
            for name, count in class_counts.items()
        },
        "log_words": np.log1p(hashes.sizes),
        "word_length": mean_over_words(lengths),
        "words_per_line": hashes.sizes / (class_counts["newline"] + 1),
        "short_words": mean_over_words((lengths == 2) | (lengths == 3)),
        "long_words": mean_over_words(lengths >= 20),
        "lettered_words": mean_over_words(np.isin(first_class, _LETTER_CLASS_IDS)),
        "sentence_ends": mean_over_words(last_class == _CLASS_NAMES.index("stop")),
        "symbol_ends": mean_over_words(last_class == _CLASS_NAMES.index("symbol")),
        "doubled_words": mean_over_words(repeats_previous[:-1]),
        "word_variety": np.log(hashes.distinct().sizes + 2) / np.log(hashes.sizes + 2),
        "distinct_pairs": distinct_shingle_ratio(2),
        "distinct_phrases": distinct_shingle_ratio(5),
    }
    return np.column_stack([features[name] for name in FEATURES]).astype(np.float32)
