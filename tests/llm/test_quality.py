import json

import numpy as np
import pyarrow as pa
import pytest

from cohortcast.llm.additive_model import AdditiveModel, BoostingConfig
from cohortcast.llm.quality import filter_by_quality, score_quality, train_quality_model
from cohortcast.llm.text_features import FEATURES, extract_features
from tests.llm.support import (
    assert_clashing_columns_preserved,
    documents,
    random_text,
    with_clashing_columns,
)
from tests.support import collect_sorted

LABEL_SCHEMA = "doc_id long, quality int"


def test_interaction_requires_pairwise_term_and_survives_json_round_trip():
    features = np.random.default_rng(1).normal(size=(4000, 4))
    labels = (features[:, 1] > 0) ^ (features[:, 3] > 0)
    main_effects_model, pairwise_model = (
        AdditiveModel.fit(
            features[:3000], labels[:3000] * 1.0, BoostingConfig(pairs=pairs)
        )
        for pairs in (0, 1)
    )
    pairwise_model = AdditiveModel.from_record(
        json.loads(json.dumps(pairwise_model.to_record()))
    )
    assert pairwise_model.terms[-1].features == (1, 3)
    assert (
        (pairwise_model.probability(features[3000:]) > 0.5) == labels[3000:]
    ).mean() > 0.95
    assert (
        (main_effects_model.probability(features[3000:]) > 0.5) == labels[3000:]
    ).mean() < 0.6


def test_features_are_computed_independently_for_each_text():
    texts = ["go", "Go go!\n42 42 $", None, "", random_text(1, 200_000), "go"]
    batch_features = extract_features(pa.array(texts))
    np.testing.assert_array_equal(
        batch_features,
        [extract_features(pa.array([text], pa.string()))[0] for text in texts],
    )
    actual = dict(zip(FEATURES, batch_features[1]))
    expected = dict(
        digit_bytes=4 / 14,
        words_per_line=2.5,
        doubled_words=0.2,
        symbol_ends=0.2,
        word_length=2,
    )
    assert {name: actual[name] for name in expected} == pytest.approx(expected)


def test_model_trained_on_noisy_labels_filters_low_quality_text(spark):
    # Odd-numbered documents contain deliberately corrupted text.
    rows = [
        (
            doc_id,
            (
                random_text(doc_id, 50).upper().replace(" ", "!! ")
                if doc_id % 2
                else random_text(doc_id, 50)
            ),
        )
        for doc_id in range(120)
    ]
    rows += [rows[0], (None, rows[100][1]), (200, None), (201, "")]
    labels = [(doc_id, 1 - doc_id % 2) for doc_id in range(80)] + [
        (0, 1),
        (2, 0),
        (None, 1),
        (200, None),
        (999, 0),
        (201, 7),
    ]
    corpus_df = with_clashing_columns(documents(spark, rows))
    model = train_quality_model(
        corpus_df, documents(spark, labels, LABEL_SCHEMA), max_examples=60
    )
    filtered_df = filter_by_quality(corpus_df, model)
    assert collect_sorted(filtered_df.filter("text > ''"), "doc_id") == [
        (None,),
        (0,),
        *((doc_id,) for doc_id in range(0, 120, 2)),
    ]
    assert_clashing_columns_preserved(filtered_df)
    null_score, empty_score = collect_sorted(
        score_quality(corpus_df.filter("doc_id >= 200"), model), "score"
    )
    assert (0,) <= null_score == empty_score <= (1,)


def test_score_defaults_to_one_half_without_training_examples(spark):
    model = train_quality_model(
        documents(spark, []), documents(spark, [], LABEL_SCHEMA)
    )
    assert collect_sorted(
        score_quality(documents(spark, [(1, "text")]), model), "score"
    ) == [(0.5,)]
    assert score_quality(documents(spark, []), model).isEmpty()
