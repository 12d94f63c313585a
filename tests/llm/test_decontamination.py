"""Tests for benchmark decontamination. All benchmark questions and documents are synthetic."""

import pytest

from cohortcast.llm import decontamination
from cohortcast.llm.decontamination import (
    decontaminate,
    find_occurrences,
    flag_contamination,
)
from tests.llm.support import (
    assert_clashing_columns_preserved,
    documents,
    random_text,
    with_clashing_columns,
)
from tests.support import collect_sorted

ITEM_SCHEMA = "item_id long, text string"
TEMPLATE = (
    "{0} walks {1} {2} to the market and buys {3} pears there. On the way home {4} gives {5} of the pears to {6}, "
    "who lives {7} {8} away. How many pears does {9} have left after leaving {10} at the gate?"
)
QUESTION = TEMPLATE.format("Tom", 3, "km", 12, "Tom", 5, "Ann", 2, "km", "Tom", "Ann")
RENAMED_QUESTION = TEMPLATE.format(
    "Zoë", 1.5, "miles", "forty", "Zoë", 17, "Raj", 9, "miles", "Zoë", "Raj"
)
INCONSISTENTLY_RENAMED_QUESTION = TEMPLATE.format(
    "Zoë", 1.5, "miles", 40, "Kim", 17, "Raj", 9, "hours", "Lee", "Sam"
)
OTHER_ITEM = random_text(1, 60)

CONTAMINATED_DOCS = {
    1: f"{random_text(2, 30_000)}\n{QUESTION}",
    2: f"{random_text(3, 20)} {RENAMED_QUESTION} {random_text(4, 20)}",
    3: QUESTION.upper().replace(" ", "\n"),
    4: QUESTION.lower().replace(",", ""),
    5: " ".join(OTHER_ITEM.split()[20:33]),
    6: RENAMED_QUESTION.replace("way home", "long way back home"),
    7: f"{RENAMED_QUESTION} {random_text(5, 20)} {RENAMED_QUESTION.replace('Zoë', 'Eve')}",
}
CLEAN_DOCS = {
    11: INCONSISTENTLY_RENAMED_QUESTION,
    12: " ".join(OTHER_ITEM.split()[20:32]),
    13: random_text(6, 500),
    14: None,
    15: "",
    16: "yes or no",
}


@pytest.fixture(scope="module")
def benchmark(spark):
    items = [
        (1, QUESTION),
        (1, QUESTION),
        (2, OTHER_ITEM),
        (3, None),
        (4, ""),
        (None, "yes or no"),
    ]
    return with_clashing_columns(documents(spark, items, ITEM_SCHEMA))


def test_flags_copied_and_reparameterised_items_but_not_clean_documents(
    spark, benchmark
):
    flags_df = flag_contamination(
        documents(spark, (CONTAMINATED_DOCS | CLEAN_DOCS).items()), benchmark
    )
    expected = [
        (doc_id, True, [2 if doc_id == 5 else 1], doc_id in (2, 6, 7))
        for doc_id in CONTAMINATED_DOCS
    ]
    assert collect_sorted(flags_df) == expected + [
        (doc_id, False, [], False) for doc_id in CLEAN_DOCS
    ]


def test_reparameterised_match_requires_consistent_slot_substitutions(spark, benchmark):
    matches_df = find_occurrences(
        documents(spark, [(1, RENAMED_QUESTION), (2, INCONSISTENTLY_RENAMED_QUESTION)]),
        benchmark,
    )
    assert collect_sorted(
        matches_df, "doc_id", "coverage", "changed_slots", "consistency", "is_leak"
    ) == [
        (1, 1.0, 11, 1.0, True),
        (2, 1.0, 11, 7 / 11, False),
    ]


def test_filters_by_text_despite_null_or_duplicate_ids_and_column_collisions(
    spark, benchmark
):
    rows = [
        (None, "clean"),
        (1, None),
        (1, "clean"),
        (1, "clean"),
        (1, QUESTION),
        (None, QUESTION),
    ]
    clean_df = decontaminate(with_clashing_columns(documents(spark, rows)), benchmark)
    assert collect_sorted(clean_df, "doc_id", "text") == rows[:4]
    assert_clashing_columns_preserved(clean_df)


def test_prunes_boilerplate_only_candidates_without_missing_leaks(spark, monkeypatch):
    boilerplate = "which of the following is the most likely cause of"
    items = [
        (item_id, f"{boilerplate} {random_text(item_id, 20)}") for item_id in range(30)
    ] + [(30, f"{boilerplate} rain")]
    doc_rows = [
        (doc_id, f"{random_text(doc_id, 9)} which of the following is the best")
        for doc_id in range(100, 140)
    ]
    doc_rows += [
        (1, items[1][1]),
        (None, f"{boilerplate} {random_text(2, 3)}"),
        (3, f"{boilerplate} {random_text(3, 2)}"),
    ]
    input_dfs = documents(spark, doc_rows), documents(spark, items, ITEM_SCHEMA)

    matches_df = find_occurrences(*input_dfs).checkpoint()
    assert matches_df.filter("doc_id >= 100").isEmpty()
    assert collect_sorted(matches_df.filter("is_leak"), "doc_id", "item_id") == [
        (None, 2),
        (None, 30),
        (1, 1),
        (1, 30),
        (3, 30),
    ]
    monkeypatch.setattr(decontamination, "_COMMON", len(items))
    all_pairs_df = find_occurrences(*input_dfs).checkpoint()
    assert all_pairs_df.count() == len(doc_rows) * len(items)
    assert collect_sorted(all_pairs_df.filter("is_leak")) == collect_sorted(
        matches_df.filter("is_leak")
    )


def test_handles_empty_documents_or_benchmark(spark, benchmark):
    assert flag_contamination(documents(spark, []), benchmark).isEmpty()
    assert (
        decontaminate(
            documents(spark, [(1, QUESTION)]), documents(spark, [], ITEM_SCHEMA)
        ).count()
        == 1
    )
