from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from cohortcast.sources.filesystem import Folder
from cohortcast.sources.formats import COMMA_TEXT
from cohortcast.sources.stored import StoredTable
from tests.support import collect_sorted, stopping_before


def numbers(spark, *values):
    return spark.tvf.explode(lit(list(values))).selectExpr(
        "col AS value", "col div 10 AS ten"
    )


def read_values(table, partitions=None):
    return [value for (value,) in collect_sorted(table.read(partitions), "value")]


@pytest.fixture
def table(spark, folder):
    versioned_table = StoredTable(spark, f"{folder}/numbers", partition_by=["ten"])
    versioned_table.replace(numbers(spark, 1, 11))
    return versioned_table


def test_replace_overwrites_all_rows_without_deleting_files(spark, table):
    previous_df = table.read()
    table.replace(numbers(spark, 2))
    assert read_values(table) == [2]
    assert previous_df.count() == 2
    assert table.unused_folders() == [f"{table.path}/version=1"]


def test_uncommitted_write_is_invisible_and_does_not_block_next_write(spark, table):
    with stopping_before("numbers"):
        table.replace(numbers(spark, 3))
    assert read_values(table) == [1, 11]
    table.append(numbers(spark, 4))
    assert read_values(table) == [1, 4, 11]


def test_writes_with_same_batch_id_are_idempotent(spark, table):
    for _ in range(2):
        table.append(numbers(spark, 5), batch="a")
        table.merge(numbers(spark, 6), lambda df: df, batch="b")
    assert read_values(table) == [1, 5, 6, 11]


def test_merge_rewrites_only_affected_partitions(spark, table):
    table.merge(
        numbers(spark, 12, 21),
        lambda df: df.groupBy("ten").agg(F.max("value").alias("value")),
    )
    assert read_values(table) == [1, 12, 21]
    assert f"{table.path}/version=1/ten=0" in table.data_folders()
    assert read_values(table, [(2,), (9,)]) == [21]


def test_seal_compacts_only_named_batches(spark, table):
    for value in (2, 3):
        table.append(numbers(spark, value), batch=str(value))
    table.seal()
    assert (read_values(table), table.batches()) == ([1, 2, 3, 11], [])
    assert table.unused_folders() == [
        f"{table.path}/version={version}" for version in (2, 3)
    ]


def test_find_opens_table_without_format_or_partition_columns(spark, folder):
    StoredTable(spark, folder, COMMA_TEXT, partition_by=["ten"]).replace(
        numbers(spark, 7, 17)
    )
    assert collect_sorted(StoredTable.find(spark, folder).read()) == [(7, 0), (17, 1)]
    assert StoredTable.find(spark, f"{folder}/elsewhere") is None


def test_write_conflict_raises_without_losing_rows(spark, table):
    def merge_with_concurrent_append(df):
        table.append(numbers(spark, 8))
        return df

    with pytest.raises(FileExistsError):
        table.merge(numbers(spark, 9), merge_with_concurrent_append)
    assert read_values(table) == [1, 8, 11]


def test_finds_commits_from_other_writers_without_listing_commit_log(spark, table):
    other_writer = StoredTable(spark, table.path, partition_by=["ten"])
    other_writer.append(numbers(spark, 2))
    with patch.object(
        Folder, "names", autospec=True, side_effect=Folder.names
    ) as listing_spy:
        other_writer.append(numbers(spark, 3))
        assert read_values(table) == [1, 2, 3, 11]
    assert [call.args[1:] for call in listing_spy.call_args_list] == [("version=3",)]


def test_finds_latest_commit_after_older_commits_expire(spark, table):
    other_writer = StoredTable(spark, table.path, partition_by=["ten"])
    for value in (2, 3):
        other_writer.append(numbers(spark, value))
    for commit_file in sorted(Path(table.path, "_commits").glob("*.json"))[:-1]:
        commit_file.unlink()
    assert read_values(table) == [1, 2, 3, 11]
