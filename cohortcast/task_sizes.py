"""Task sizing for jobs with high row fan-out.

Spark sizes tasks by compressed input bytes. Payment data compresses very well, and a backtest then replicates it for
every fold, depth and period within the same task, so with the default settings a single task would hold gigabytes.
"""

from __future__ import annotations

import math
import threading
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Maximum bytes a task reads from files or coalesced shuffle partitions.
TASK_BYTES = 8 << 20
# Maximum rows per initial shuffle partition, after fan-out. AQE coalesces partitions that turn out small.
ROWS_PER_PARTITION = 400_000
# Approximate maximum groups per task when summing blocks of periods. Each group takes about 1 KB of memory.
GROUPS_PER_PARTITION = 100_000

_SIZES = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

_lock = threading.Lock()
_active_contexts: Counter[SparkSession] = Counter()
_original_settings: dict[SparkSession, dict[str, str | None]] = {}


@contextmanager
def small_tasks(df: DataFrame, copies: int) -> Iterator[None]:
    """Temporarily configure Spark so task count, not task size, scales with the row count of `df` times `copies`.

    Contexts may be nested or concurrent. The first to enter sets the session config, and the last to exit restores it.
    """
    spark = df.sparkSession
    with _lock:
        if not _active_contexts[spark]:
            overrides = _get_task_size_settings(spark, df.count() * copies)
            _original_settings[spark] = {
                key: spark.conf.get(key, None) for key in overrides
            }
            _apply(spark, overrides)
        _active_contexts[spark] += 1
    try:
        yield
    finally:
        with _lock:
            _active_contexts[spark] -= 1
            if not _active_contexts[spark]:
                del _active_contexts[spark]
                _apply(spark, _original_settings.pop(spark))


def estimate_partitions(groups_df: DataFrame) -> int:
    """Estimate the partitions needed to aggregate these groups, with the initial shuffle partition count as a floor."""
    return max(
        _get_initial_partitions(groups_df.sparkSession),
        math.ceil(groups_df.count() / GROUPS_PER_PARTITION),
    )


def _get_initial_partitions(spark: SparkSession) -> int:
    return int(
        spark.conf.get(_PARTITIONS, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    )


def _get_task_size_settings(spark: SparkSession, num_rows: int) -> dict[str, str]:
    """Return task size overrides, keeping any session settings that already produce smaller tasks."""
    settings = {
        key: min(_bytes(spark.conf.get(key, str(TASK_BYTES))), TASK_BYTES)
        for key in _SIZES
    }
    settings[_PARTITIONS] = max(
        _get_initial_partitions(spark), math.ceil(num_rows / ROWS_PER_PARTITION)
    )
    return {key: str(value) for key, value in settings.items()}


def _bytes(size: str) -> int:
    """Parse a Spark size string, such as '16m' or '64MB', into bytes."""
    normalized = size.strip().lower().removesuffix("b")
    return int(normalized.rstrip("kmgtp")) << 10 * ("kmgtp".find(normalized[-1]) + 1)


def _apply(spark: SparkSession, values: dict[str, str | None]) -> None:
    for key, value in values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
