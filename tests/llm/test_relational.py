from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id, xxhash64, zeroifnull

from cohortcast.llm.components import connected_components
from cohortcast.llm.relational import join_spread, with_preceding_total
from cohortcast.llm.workspace import Workspace, settings, materialize_to_parquet
from cohortcast.operators.relational import join_null_safe
from tests.support import assert_same_rows, collect_sorted

MULTI_PARTITION_SETTINGS = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture
def lopsided(spark):
    return spark.range(9000).selectExpr("id", "if(id % 3 = 0, NULL, id % 1000) AS key")


def test_salted_join_matches_plain_join_and_splits_hot_key(spark, lopsided):
    counts_df = lopsided.groupBy("key").count().filter("key IS NULL OR key % 2 = 0")
    with settings(spark, MULTI_PARTITION_SETTINGS):
        joined_df = join_spread(
            lopsided, counts_df, ["key"], ["id"], "left", counts="count"
        )
        assert_same_rows(
            joined_df, join_null_safe(lopsided, counts_df, ["key"], "left")
        )
        assert max(
            collect_sorted(joined_df.groupBy(spark_partition_id()).count(), "count")
        ) < (1500,)


def test_preceding_totals_accumulate_across_range_partitions(spark, lopsided):
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with settings(spark, MULTI_PARTITION_SETTINGS), Workspace(
        spark, "test"
    ) as workspace:
        totals_df = with_preceding_total(
            lopsided, ["key"], [col("id")], col("id"), workspace
        )
        assert_same_rows(
            totals_df,
            lopsided.withColumn(
                "preceding", zeroifnull(F.sum("id").over(preceding_window))
            ),
        )


def test_connected_components_merge_across_tasks(spark):
    chain_df = spark.range(200).selectExpr("id AS left", "id + 1 AS right")
    star_df = spark.range(1001, 1200).selectExpr("1000L AS left", "id AS right")
    with Workspace(spark, "test") as workspace:
        edges_df = workspace.table(chain_df.union(star_df).orderBy(xxhash64("right")))
        components_df = connected_components(edges_df, workspace, links_per_task=100)
        summary_df = (
            components_df.groupBy("component")
            .agg(F.min("node"), F.max("node"), count("*"))
            .drop("component")
        )
        assert collect_sorted(summary_df) == [(0, 200, 201), (1000, 1199, 200)]


def test_workspace_cleans_up_only_its_own_tables(spark):
    with Workspace(spark, "test") as workspace:
        temp_df = workspace.table(spark.range(3))
        files = [
            Path(urlparse(df.inputFiles()[0]).path)
            for df in (temp_df, materialize_to_parquet(temp_df, "test"))
        ]
    assert [file.exists() for file in files] == [False, True]
