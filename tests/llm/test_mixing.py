import pytest

from cohortcast.llm.mixing import (
    MixConfig,
    mix_documents,
    plan_mix,
    with_word_statistics,
)
from tests.llm.support import (
    assert_clashing_columns_preserved,
    documents,
    random_text,
    uses_python_workers,
    with_clashing_columns,
)
from tests.support import collect_sorted

SIZED_DOC_SCHEMA = "doc_id long, source string, size long, quality double"
SOURCED_DOC_SCHEMA = "doc_id long, text string, source string"


def test_weights_cycle_in_code_point_order_and_shortfall_is_redistributed(spark):
    sizes = {"B": 1000, "a": 10, "z": 250, "é": 700, None: 40}
    docs_df = documents(
        spark,
        [(1, source, size, 1.0) for source, size in sizes.items()],
        SIZED_DOC_SCHEMA,
    )
    targets = dict(
        collect_sorted(plan_mix(docs_df, MixConfig((1, 2, 3))), "source", "target")
    )
    assert targets == pytest.approx({"B": 550, "a": 30, "z": 750, "é": 550, None: 120})


def test_takes_full_epochs_then_samples_remainder_deterministically_by_quality(spark):
    docs_df = spark.range(6000).selectExpr(
        "id AS doc_id",
        "if(id < 4000, 'hot', 'unwanted') AS source",
        "10L AS size",
        "if(id % 2 = 0, 4D, 1D) AS quality",
    )
    config = MixConfig({"hot": 1}, share=1.4)
    plan_df = plan_mix(docs_df, config)
    counts = {
        row[:3]: row[3]
        for row in collect_sorted(
            plan_df.groupBy("source", "copies", "quality").count()
        )
    }
    assert {key[:2] for key in counts} == {("hot", 2), ("hot", 3), ("unwanted", 0)}
    assert counts["hot", 3, 4.0] + counts["hot", 3, 1.0] == 400
    assert counts["hot", 3, 4.0] == pytest.approx(315, abs=25)
    assert collect_sorted(plan_mix(docs_df.repartition(7), config)) == collect_sorted(
        plan_df
    )


def test_handles_null_sizes_invalid_qualities_and_ties(spark):
    rows = [
        *[(1, "s", 10, 1.0)] * 2,
        (2, "s", 10, None),
        (3, "s", 10, float("nan")),
        (None, "s", None, 0.0),
    ]
    plan_df = plan_mix(
        documents(spark, rows, SIZED_DOC_SCHEMA), MixConfig((1,), share=0.5)
    )
    assert collect_sorted(plan_df.filter("size > 0"), "doc_id", "copies") == [
        (1, 1),
        (1, 1),
        (2, 0),
        (3, 0),
    ]


def test_mix_upsamples_full_rows_without_python_workers(spark):
    rows = [
        (1, random_text(1, 30_000), "a"),
        (2, random_text(2, 30_000), None),
        (3, None, "b"),
        (4, "", "b"),
    ]
    mixed_df = mix_documents(
        with_clashing_columns(documents(spark, rows, SOURCED_DOC_SCHEMA)),
        MixConfig({"a": 1, "b": 1}),
    )
    assert collect_sorted(mixed_df, "doc_id", "text", "source") == [rows[0]] * 2
    assert_clashing_columns_preserved(mixed_df)
    assert not uses_python_workers(mixed_df)


def test_repetition_lowers_the_quality_weight(spark):
    stats_df = with_word_statistics(
        documents(spark, enumerate([None, "a\tb\n", "a " * 7]))
    )
    assert collect_sorted(stats_df, "size", "quality") == [
        (0, 1),
        (2, 1),
        (7, pytest.approx(0.5)),
    ]


def test_empty_input_returns_empty_result(spark):
    assert mix_documents(
        documents(spark, [], SOURCED_DOC_SCHEMA), MixConfig((1, 2))
    ).isEmpty()
