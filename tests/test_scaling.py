"""Tests for query plan and scaling properties that small result sets cannot reveal."""

import re
from datetime import date
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import (
    array_repeat,
    count_if,
    isnull,
    lit,
    spark_partition_id,
)

from cohortcast.cli import get_report_registry
from cohortcast.config import WEEKLY
from cohortcast.operators.extracts import filter_recent_subscribers
from cohortcast.operators.ledger import account_totals
from cohortcast.operators.relational import (
    SkewAwareLookup,
    join_null_safe,
    filter_bloom_matches,
    filter_bloom_misses,
)
from cohortcast.operators.training import aggregate_cell_totals
from cohortcast.runtime import materialize, get_shared_folder, tune_session
from cohortcast.sources.warehouse import Warehouse
from tests.support import assert_same_rows


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame (one third null-key duplicates) and a lookup table for half of its keys."""
    skewed_df = spark.range(30_000, numPartitions=40).selectExpr(
        "if(id % 3 = 0, NULL, id) AS key"
    )
    return skewed_df, skewed_df.distinct().filter(
        "key IS NULL OR key % 2 = 0"
    ).withColumn("value", lit("x"))


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_skew_aware_join_matches_null_safe_join(lopsided, large_lookups, how):
    skewed_df, lookup_df = lopsided
    assert_same_rows(
        SkewAwareLookup(lookup_df, ["key"]).join_to(skewed_df, how),
        join_null_safe(skewed_df, lookup_df, ["key"], how),
    )


def test_hot_key_stays_distributed_across_partitions(lopsided, large_lookups):
    skewed_df, lookup_df = lopsided
    joined_df = materialize(
        SkewAwareLookup(lookup_df, ["key"]).join_to(skewed_df, "inner")
    )
    partition_counts_df = joined_df.groupBy(spark_partition_id()).agg(
        count_if(isnull("key")).alias("hot")
    )
    assert max(row.hot for row in partition_counts_df.collect()) == 10_000 / 40


def test_detects_hot_keys_from_lookup_row_counts(lopsided, large_lookups):
    skewed_df, _ = lopsided
    joined_df = materialize(
        SkewAwareLookup(
            skewed_df.groupBy("key").count(), ["key"], row_counts="count"
        ).join_to(skewed_df, "inner")
    )
    partition_counts_df = joined_df.groupBy(spark_partition_id()).agg(
        count_if(isnull("key")).alias("hot")
    )
    assert (
        joined_df.count(),
        max(row.hot for row in partition_counts_df.collect()),
    ) == (30_000, 10_000 / 40)


@pytest.mark.parametrize("name", ["forecast_weekly", "curve_catalog"])
def test_large_forecast_scans_subscribers_three_times(
    spark, sample_tables, large_lookups, monkeypatch, name
):
    """Expect one scan each for training, counting IDs and joining by ID."""
    read_subscribers = Warehouse.subscribers
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def read_and_count_subscribers(warehouse, cadence):
        df = read_subscribers(warehouse, cadence)
        return df.mapInArrow(count_rows, df.schema) if cadence == WEEKLY else df

    monkeypatch.setattr(Warehouse, "subscribers", read_and_count_subscribers)
    get_report_registry()[name](spark, sample_tables).write.format("noop").mode(
        "append"
    ).save()
    assert (
        rows_read.value
        == 3 * read_subscribers(Warehouse(spark, sample_tables), WEEKLY).count()
    )


def test_account_totals_does_not_sort_charges(spark, sample_tables, capsys):
    assert "Sort" not in get_query_plan(
        account_totals(Warehouse(spark, sample_tables).charges()), capsys
    )


def test_bloom_filter_keeps_all_matches_with_few_false_positives(spark):
    df = spark.range(100_000)
    lookup_df = spark.range(0, 100_000, 100)
    candidate_ids = {
        row.id for row in filter_bloom_matches(df, lookup_df, ["id"]).collect()
    }
    assert candidate_ids >= set(range(0, 100_000, 100))
    assert (
        100_000 - filter_bloom_misses(df, lookup_df, ["id"]).count()
        == len(candidate_ids)
        < 1010
    )


def test_lookup_is_broadcast_only_if_measured_size_is_small(spark):
    def make_lookup(curve_length):
        return SkewAwareLookup(
            spark.range(1000).withColumn("curve", array_repeat(lit(0.0), curve_length)),
            ["id"],
        )

    assert make_lookup(52).is_small
    assert not make_lookup(10_000).is_small
    assert make_lookup(10_000).only().is_small


def test_training_scans_once_and_partially_aggregates_before_single_shuffle(
    spark, sample_tables, capsys
):
    plan = get_query_plan(
        aggregate_cell_totals(
            Warehouse(spark, sample_tables).subscribers(WEEKLY), WEEKLY
        ),
        capsys,
    )
    plan_nodes = re.findall(
        r"^\(\d+\) (Scan|HashAggregate|Exchange|Sort|Window|\w*Python\w*)",
        plan,
        re.MULTILINE,
    )
    assert plan_nodes == ["Scan", "HashAggregate", "Exchange", "HashAggregate"]
    assert "tracking_id" not in plan


def test_scoring_scan_uses_predicate_pushdown_and_column_pruning(
    spark, sample_tables, capsys
):
    recent_df = filter_recent_subscribers(
        Warehouse(spark, sample_tables).subscribers(WEEKLY), WEEKLY, date(2021, 3, 14)
    )
    plan = get_query_plan(recent_df, capsys)
    assert "GreaterThanOrEqual(joined_date,2021-02-15)" in plan
    assert "week02" not in plan


def test_cluster_without_shared_folder_raises():
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session)


def test_tune_session_preserves_explicit_config(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.codegen.hugeMethodLimit", "1234")
    assert tune_session(session).conf.get("spark.sql.codegen.hugeMethodLimit") == "1234"
    assert session.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"
