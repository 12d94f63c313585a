import random
from fractions import Fraction
from itertools import combinations

import pytest

from cohortcast.llm.jaccard_join import (
    drop_near_duplicates,
    similar_pairs,
    similarity_components,
)
from cohortcast.llm.shingle_sets import SimilarityConfig
from tests.llm.support import (
    ascii_lower,
    assert_clashing_columns_preserved,
    documents,
    replace_random_words,
    random_text,
    with_clashing_columns,
    split_words,
)
from tests.support import collect_sorted


def corpus():
    """Build near-duplicate clusters with and without their original, an edit chain, short texts and one very long pair."""
    rng = random.Random(1)
    chain = [random_text(3, 150)]
    for step in range(25):
        chain.append(replace_random_words(chain[-1], 2, step))
    texts = [
        random_text(1, 120),
        *(
            replace_random_words(random_text(1, 120), rng.randint(0, 6), seed)
            for seed in range(120)
        ),
    ]
    texts += [
        replace_random_words(random_text(2, 200), rng.randint(1, 4), seed)
        for seed in range(60)
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randint(1, 14))) for _ in range(80)]
    texts += [
        *chain,
        random_text(4, 20_000),
        replace_random_words(random_text(4, 20_000), 300, 0),
        None,
        "",
        " \n",
        "É a",
        "é A",
        "é\ta\n",
    ]
    rng.shuffle(texts)
    return dict(enumerate(texts))


def brute_force_join(texts, config):
    width, shingles = config.shingle_words, {}
    for doc_id, text in texts.items():
        words = split_words(ascii_lower(text))
        shingles[doc_id] = {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, 1))
            if words
        }
    pairs = [
        (left, right)
        for left, right in combinations(texts, 2)
        if (overlap := len(shingles[left] & shingles[right]))
        and Fraction(overlap, len(shingles[left]) + len(shingles[right]) - overlap)
        >= config.ratio
    ]
    return shingles, pairs


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(3, 0.9), SimilarityConfig(5, 0.8, fragments=3)]
)
def test_components_match_brute_force(spark, similarity):
    texts = corpus()
    shingles, pairs = brute_force_join(texts, similarity)
    components = {doc_id: {doc_id} for doc_id in texts}
    for left, right in pairs:
        components |= dict.fromkeys(
            merged := components[left] | components[right], merged
        )
    actual_df = similarity_components(documents(spark, texts.items()), similarity)
    expected = [
        (doc_id, len(shingles[doc_id]), min(components[doc_id])) for doc_id in texts
    ]
    assert collect_sorted(actual_df, "doc_id", "n_shingles", "component_id") == expected


def test_finds_all_pairs_of_distinct_sets_when_large_groups_are_split_into_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr("cohortcast.llm.jaccard_join._BLOCK", 25)
    texts = corpus()
    similarity = SimilarityConfig(3, 0.9)
    shingles, expected_pairs = brute_force_join(texts, similarity)
    pairs_df, members_df = similar_pairs(documents(spark, texts.items()), similarity)
    classes = dict(collect_sorted(members_df, "doc_id", "class_id"))
    assert all(
        shingles[doc_id] == shingles[class_id] and class_id <= doc_id
        for doc_id, class_id in classes.items()
    )
    class_pairs = {
        tuple(sorted((classes[left], classes[right])))
        for left, right in expected_pairs
        if shingles[left] != shingles[right]
    }
    assert collect_sorted(pairs_df, "left_class", "right_class") == sorted(class_pairs)


def test_keeps_one_row_per_group_with_edge_case_keys_and_clashing_columns(spark):
    nine_words = "a b c d e f g h i"
    ten_words = "a b c d e f g h i j"
    rows = [
        (2, ten_words),
        (1, nine_words),
        (1, nine_words),
        (None, nine_words),
        (None, nine_words),
        (2, "other"),
        (3, None),
        (4, None),
        (5, ""),
    ]
    deduped_df = drop_near_duplicates(
        with_clashing_columns(documents(spark, rows)), SimilarityConfig(1, 0.9)
    )
    assert collect_sorted(deduped_df, "doc_id", "text") == [
        *rows[3:5],
        (1, nine_words),
        *rows[5:],
    ]
    assert_clashing_columns_preserved(deduped_df)


def test_empty_input_returns_empty_result(spark):
    assert similarity_components(documents(spark, [])).isEmpty()
