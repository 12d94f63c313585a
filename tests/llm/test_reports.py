"""Tests for the built-in corpus reports, run against the sample tables."""

import hashlib
from collections import Counter

import numpy as np
import pytest

from cohortcast.llm import queries, queries_sql
from cohortcast.llm.__main__ import main
from tests.support import assert_same_rows, connect_duckdb, collect_sorted


@pytest.mark.parametrize(
    "name",
    [
        "archived_pages",
        "near_duplicate_groups",
        "deduplicated_lines",
        "exact_duplicates",
    ],
)
def test_report_matches_reference_sql(spark, sample_tables, name):
    expected = (
        connect_duckdb(sample_tables)
        .sql(getattr(queries_sql, name.upper()))
        .to_arrow_table()
    )
    assert_same_rows(getattr(queries, name)(spark, sample_tables), expected)


def test_removed_passages_match_brute_force_window_counts(spark, sample_tables):
    texts = dict(
        connect_duckdb(sample_tables)
        .sql("SELECT doc_id, encode(text) FROM documents ORDER BY 1")
        .fetchall()
    )
    windows = {
        doc_id: [hash(text[i : i + 200]) for i in range(len(text) - 199)]
        for doc_id, text in texts.items()
    }
    window_counts = Counter(
        window for doc_windows in windows.values() for window in doc_windows
    )
    expected = []
    for doc_id, text in texts.items():
        removed_mask = np.zeros(len(text), bool)
        for i in (
            i for i, window in enumerate(windows[doc_id]) if window_counts[window] > 1
        ):
            removed_mask[i : i + 200] = True
        kept_digest = hashlib.sha256(
            np.frombuffer(text, np.uint8)[~removed_mask]
        ).hexdigest()
        expected.append(
            (
                doc_id,
                len(text),
                removed_mask.sum(),
                (np.diff(removed_mask.astype(int), prepend=0) == 1).sum(),
                kept_digest,
            )
        )
    assert (
        collect_sorted(queries.deduplicated_passages(spark, sample_tables)) == expected
    )


def test_flags_all_verbatim_benchmark_leaks_with_few_false_positives(
    spark, sample_tables
):
    verbatim_sql = "SELECT DISTINCT doc_id FROM documents JOIN benchmark ON contains(documents.text, benchmark.text)"
    expected_ids = set(connect_duckdb(sample_tables).sql(verbatim_sql).fetchall())
    flagged_ids = set(
        collect_sorted(
            queries.benchmark_leaks(spark, sample_tables).where("contaminated"),
            "doc_id",
        )
    )
    assert expected_ids and expected_ids <= flagged_ids
    assert len(flagged_ids) <= 1.1 * len(expected_ids)


def test_quality_is_predicted_on_held_out_documents(spark, sample_tables):
    scores = queries.quality_scores(spark, sample_tables).toPandas()
    held_out = scores[scores.held_out].merge(
        connect_duckdb(sample_tables).sql("FROM labels").df()
    )
    assert scores.score.between(0, 1).all()
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() > 0.85


def test_page_texts_match_article_content(spark, sample_tables):
    articles_sql = r"""
    SELECT page_id, array_to_string([
        trim(regexp_replace(block, '\s+', ' ', 'g'))
        FOR block IN string_split_regex(article, '<[^>]*>') IF trim(block) > ''
    ], chr(10))
    FROM (SELECT page_id, regexp_extract(html, '(?s)<article>(.*)</article>', 1) AS article FROM pages)
    WHERE NOT contains(article, '&')"""
    expected = connect_duckdb(sample_tables).sql(articles_sql).fetchall()
    assert expected and set(expected) <= set(
        collect_sorted(queries.page_texts(spark, sample_tables), "page_id", "text")
    )


def test_mix_meets_each_target_within_half_the_largest_document(spark, sample_tables):
    mix = queries.source_mix(spark, sample_tables).toPandas()
    source_stats = mix.groupby("source").agg(
        taken=("taken", "sum"), target=("target", "first"), largest=("size", "max")
    )
    assert source_stats.target.sum() == pytest.approx(mix["size"].sum())
    assert (
        (source_stats.taken - source_stats.target).abs() <= source_stats.largest / 2
    ).all()


def test_slots_are_contiguous_and_records_move_only_to_new_shard(
    spark, sample_tables, folder
):
    main(["document_shards", sample_tables, f"{folder}/report"])
    assignments = spark.read.parquet(f"{folder}/report").toPandas()
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in assignments.groupby("shard").slot
    )
    assert set(
        assignments.grown_shard[assignments.grown_shard != assignments.shard]
    ) == {queries.SHARDS}
