import pytest

from cohortcast.llm.sharding import assign_shards, find_shard_moves, write_shards
from cohortcast.llm.workspace import settings
from tests.llm.support import (
    assert_clashing_columns_preserved,
    documents,
    random_text,
    uses_python_workers,
    with_clashing_columns,
)
from tests.support import collect_sorted


@pytest.fixture
def records(spark):
    return spark.range(12_000).toDF("doc_id")


def test_shard_sizes_follow_weights_and_slots_are_contiguous_across_tasks(
    spark, records
):
    with settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "9"},
    ):
        assignments = assign_shards(records, {0: 1, 1: 2, 7: 3}).toPandas()
    assert assignments.shard.value_counts().to_dict() == pytest.approx(
        {0: 2000, 1: 4000, 7: 6000}, rel=0.06
    )
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in assignments.groupby("shard").slot
    )


def test_resharding_moves_records_only_to_or_from_changed_shard(records):
    moves_df = find_shard_moves(records, 11, 12)
    assert collect_sorted(moves_df.groupBy("new_shard").count()) == [
        (11, pytest.approx(1000, rel=0.1))
    ]
    assert collect_sorted(
        find_shard_moves(records, 3, {0: 1, 2: 1}).select("old_shard").distinct()
    ) == [(1,)]
    assert collect_sorted(
        find_shard_moves(records, 3, {0: 1, 1: 5, 2: 1}).select("new_shard").distinct()
    ) == [(1,)]
    assert not uses_python_workers(moves_df)


def test_edge_case_rows_are_written_to_their_assigned_shards(spark, folder):
    rows = [
        (None, "a"),
        (None, "b"),
        (1, None),
        (1, None),
        (2, ""),
        (3, random_text(1, 50_000)),
    ]
    edge_case_df = with_clashing_columns(documents(spark, rows)).selectExpr(
        "*", "'old' AS Shard"
    )
    sharded_df = assign_shards(edge_case_df, 4)
    assert len(set(collect_sorted(sharded_df, "shard", "slot"))) == len(rows)
    assert len(set(collect_sorted(sharded_df, "doc_id", "shard"))) == 4
    assert_clashing_columns_preserved(sharded_df)
    write_shards(edge_case_df, 4, f"{folder}/shards")
    columns = ("doc_id", "text", "shard")
    assert collect_sorted(
        spark.read.parquet(f"{folder}/shards"), *columns
    ) == collect_sorted(sharded_df, *columns)
    assert assign_shards(documents(spark, []), 4).isEmpty()


@pytest.mark.parametrize("shards", [0, {}, {0: 0}, {0: float("nan")}])
def test_rejects_layout_without_positive_weight_shard(records, shards):
    with pytest.raises(ValueError, match="at least one shard"):
        assign_shards(records, shards)
