import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortcast.llm import substring_dedup
from cohortcast.llm.minimizers import MinimizerSplitter
from cohortcast.llm.relational import join_spread
from cohortcast.llm.run_index import RunLengthIndex
from cohortcast.llm.substring_dedup import remove_repeated_passages
from cohortcast.llm.texts import sizes_to_offsets
from tests.llm.support import (
    assert_clashing_columns_preserved,
    documents,
    replace_random_words,
    random_text,
    with_clashing_columns,
)

STRINGS = st.lists(
    st.lists(st.sampled_from(b"ab\0\xff"), max_size=40).map(bytes),
    min_size=1,
    max_size=4,
)


def count_windows(strings, length):
    return Counter(
        string[i : i + length]
        for string in strings
        for i in range(len(string) - length + 1)
    )


@given(STRINGS, st.integers(1, 20))
@settings(deadline=None)
def test_matching_statistics_equal_longest_repeated_substring_lengths(strings, limit):
    index = RunLengthIndex(strings)
    window_counts = sum(
        (count_windows(strings, length + 1) for length in range(limit)), Counter()
    )
    statistics = index.matching_statistics(limit)
    for string, offset in zip(strings, index.offsets):
        for i in range(len(string)):
            assert statistics[offset + i] == sum(
                window_counts[string[i:stop]] > 1
                for stop in range(i + 1, len(string) + 1)
            )


def test_duplicate_texts_add_at_most_two_runs():
    text = random_text(1, 200).encode()
    assert RunLengthIndex([text] * 50).runs <= RunLengthIndex([text]).runs + 2


@given(STRINGS, st.integers(1, 6), st.integers(0, 6))
@settings(deadline=None)
def test_segments_cover_each_window_once_and_equal_windows_share_a_repeated_minimizer(
    strings, minimizer_length, extra_length
):
    length = minimizer_length + extra_length
    minimizers_by_window = {}
    minimizer_counts = Counter()
    data = np.frombuffer(b"".join(strings), np.uint8)
    offsets = sizes_to_offsets(np.array(list(map(len, strings))))
    for segments in MinimizerSplitter(length, minimizer_length).pieces(data, offsets):
        for text_index, first, last, minimizer, count in zip(*segments):
            minimizer_counts[minimizer] += count
            for i in range(first, last + 1):
                minimizers_by_window.setdefault(
                    strings[text_index][i : i + length], []
                ).append(minimizer)
    assert {
        window: len(minimizers) for window, minimizers in minimizers_by_window.items()
    } == count_windows(strings, length)
    assert all(
        len(set(minimizers)) == 1
        and minimizer_counts[minimizers[0]] >= min(len(minimizers), 2)
        for minimizers in minimizers_by_window.values()
    )


@pytest.mark.parametrize(("length", "crowd"), [(200, 512), (48, 3)])
def test_removes_exactly_the_bytes_in_repeated_windows(spark, length, crowd):
    rng = random.Random(1)
    passage = random_text(1, 80)
    ascii_text = "x" + random_text(2, 100).replace("é", "e")
    texts = [
        f"{random_text(seed, 30)} {passage[rng.randrange(99) :]} {random_text(-seed - 99, 30)}"
        for seed in range(10, 40)
    ]
    texts += [replace_random_words(random_text(3, 600), 12, seed) for seed in range(6)]
    texts += [
        f"1{ascii_text[:length]}1",
        f"2{ascii_text[:length]}2",
        ascii_text[300:][: length - 1],
        ascii_text[300:][: length - 1],
    ]
    texts += ["z" * length, "y" * (length + 1), "abc " * 20_000, "abc " * 300]
    texts += [random_text(4, 30_000) + random_text(4, 60), None, ""]
    texts += [f"{char}{random_text(5, 50)}{char}" for char in "éè©"]
    rows = [
        *enumerate(texts),
        (None, random_text(6, 60)),
        (None, random_text(7, 60)),
        (7, random_text(8, 700)),
        (7, random_text(8, 700)),
    ]
    window_counts = count_windows([(text or "").encode() for _, text in rows], length)
    expected = []
    for doc_id, text in rows:
        content, removed_mask = (text or "").encode(), bytearray(
            len((text or "").encode())
        )
        for i in (
            i for i in range(len(content)) if window_counts[content[i : i + length]] > 1
        ):
            removed_mask[i : i + length] = b"\1" * length
        kept_bytes = bytes(
            byte for byte, is_removed in zip(content, removed_mask) if not is_removed
        )
        expected.append(
            (
                doc_id,
                len(content),
                [run.span() for run in re.finditer(b"\1+", removed_mask)],
                kept_bytes,
            )
        )

    deduped_df = remove_repeated_passages(
        with_clashing_columns(documents(spark, rows)), length, crowd
    )
    deduped_rows = deduped_df.collect()
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.removed)), row.kept_bytes)
        for row in deduped_rows
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    assert all(
        row.text == row.kept_bytes.decode(errors="replace") for row in deduped_rows
    )
    assert_clashing_columns_preserved(deduped_df)


def test_each_copy_of_a_common_region_gets_one_span(spark, monkeypatch):
    span_counts = []

    def join_spy(rows, table, keys, spread_by, **options):
        joined_df = join_spread(rows, table, keys, spread_by, **options)
        if "start" in table.columns:
            span_counts.extend(
                row["count"] for row in joined_df.groupBy(*spread_by).count().collect()
            )
        return joined_df

    monkeypatch.setattr(substring_dedup, "join_spread", join_spy)
    passage = random_text(1, 40)
    texts = [passage[start:] for start in range(0, 60, 3)] * 5
    deduped_df = remove_repeated_passages(
        documents(spark, enumerate(texts)), min_bytes=100, crowd=30
    )
    assert {row.text for row in deduped_df.collect()} == {""}
    assert max(span_counts) == 1


def test_empty_input_returns_empty_result(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()
