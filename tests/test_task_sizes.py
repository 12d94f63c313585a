from datetime import date

import pytest

from cohortcast import task_sizes
from cohortcast.config import MONTHLY
from cohortcast.operators.backtesting import build_fold_cells
from cohortcast.task_sizes import small_tasks
from tests.support import subscriber, subscribers

ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


def test_fold_partition_count_scales_with_subscriber_count(spark, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1")
    monkeypatch.setattr(task_sizes, "TASK_BYTES", 1)
    monkeypatch.setattr(task_sizes, "ROWS_PER_PARTITION", 50)

    def count_partitions(num_subscribers):
        rows = [
            subscriber(MONTHLY, f"s{n}", "2020-01-05", [2, 1, 1], advertiser=f"a{n}")
            for n in range(num_subscribers)
        ]
        cells_df = build_fold_cells(
            subscribers(session, MONTHLY, rows),
            MONTHLY,
            [date(2020, 3, 8), date(2020, 4, 5)],
        )
        return cells_df.rdd.getNumPartitions()

    assert (count_partitions(150), count_partitions(300)) == (6, 12)


def test_fold_partition_count_scales_with_cell_count(spark, monkeypatch):
    monkeypatch.setattr(task_sizes, "GROUPS_PER_PARTITION", 20)

    def count_partitions(num_advertisers):
        rows = [
            subscriber(
                MONTHLY,
                f"s{n}",
                "2020-01-05",
                [2, 1, 1],
                advertiser=f"a{n % num_advertisers}",
            )
            for n in range(100)
        ]
        cells_df = build_fold_cells(
            subscribers(spark, MONTHLY, rows),
            MONTHLY,
            [date(2020, 3, 8), date(2020, 4, 5)],
        )
        return cells_df.rdd.getNumPartitions()

    assert (count_partitions(50), count_partitions(100)) == (5, 10)


def test_small_tasks_keeps_lower_limits_and_restores_config_when_outermost_block_raises(
    spark,
):
    session = spark.newSession()
    session.conf.set(MAX_PARTITION_BYTES_KEY, "1MB")
    original_conf = session.conf.getAll
    df = session.range(10)
    with pytest.raises(ZeroDivisionError), small_tasks(df, 4):
        with small_tasks(df, 4):
            pass
        assert (
            session.conf.get(MAX_PARTITION_BYTES_KEY),
            session.conf.get(ADVISORY_PARTITION_SIZE_KEY),
        ) == (str(1 << 20), str(task_sizes.TASK_BYTES))
        raise ZeroDivisionError
    assert session.conf.getAll == original_conf
