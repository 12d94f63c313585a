"""Sharding by weighted rendezvous hashing.

Each (key, shard) pair is hashed to an exponentially distributed score with a rate equal to the shard's weight, and the
record is assigned to the shard with the lowest score. Shards therefore fill in proportion to their weights. Scores are
independent across shards, so adding or removing a shard only moves records into or out of that shard.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    broadcast,
    col,
    count,
    expr,
    log,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from cohortcast.llm.relational import packed, hash_to_unit_interval, unpack_rows
from cohortcast.llm.workspace import materialize_to_parquet

# Either a count of equally weighted shards, numbered from 0, or a mapping from shard ID to weight.
Shards = int | Mapping[int, float]


def shard_for_key(key: Column, shards: Shards) -> Column:
    """Return the shard for a key, which may be null. Keys are hashed as strings, so type widening moves no records."""
    weights = (
        dict.fromkeys(range(shards), 1.0) if isinstance(shards, int) else dict(shards)
    )
    if not weights or not all(0 < weight < math.inf for weight in weights.values()):
        raise ValueError(
            "there must be at least one shard, and every weight must be positive and finite"
        )
    entries_sql = ", ".join(
        f"struct({shard:d} AS shard, {float(weight)}D AS weight)"
        for shard, weight in weights.items()
    )
    key_hash = xxhash64(key.cast("string"))

    def score_shard(entry: Column) -> Column:
        score = -log(hash_to_unit_interval(key_hash, entry["shard"])) / entry["weight"]
        return struct(score.alias("wait"), entry["shard"].alias("shard"))

    return array_min(transform(expr(f"array({entries_sql})"), score_shard))["shard"]


def assign_shards(records: DataFrame, shards: Shards, key: str = "doc_id") -> DataFrame:
    """Add each record's `shard` and `slot`, a contiguous zero-based index within the shard in deterministic hash order.

    Records with equal keys, including null, share a shard and get consecutive slots. Existing `shard` or `slot`
    columns are replaced, and empty input gives empty output. Numbering a large shard is split across multiple tasks.
    """
    keyed = packed(
        records, shard=shard_for_key(col(key), shards), key=col(key).cast("string")
    )
    # Including the source partition ID lets range partitioning split a hot key.
    order_cols = ["shard", xxhash64("key"), "key", "origin"]
    partitioned = (
        keyed.withColumn("origin", spark_partition_id())
        .repartitionByRange(*order_cols)
        .sortWithinPartitions(*order_cols)
    )
    numbered = partitioned.withColumns(
        {"range": spark_partition_id(), "serial": monotonically_increasing_id()}
    )
    numbered = materialize_to_parquet(numbered.drop("key", "origin"), "shard-slots")

    # Safe to broadcast: partitions follow shard order, so this table has fewer rows than partitions plus shards.
    range_stats = numbered.groupBy("shard", "range").agg(
        count("*").alias("records"), F.min("serial").alias("first")
    )
    preceding_ranges = (
        Window.partitionBy("shard")
        .orderBy("range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slot_offset = zeroifnull(F.sum("records").over(preceding_ranges)) - col("first")
    with_offsets = numbered.join(
        broadcast(range_stats.select("shard", "range", slot_offset.alias("shift"))),
        ["shard", "range"],
    )
    return unpack_rows(
        with_offsets, shard=col("shard"), slot=col("serial") + col("shift")
    )


def find_shard_moves(
    records: DataFrame, old_shards: Shards, new_shards: Shards, key: str = "doc_id"
) -> DataFrame:
    """Return the records that change shard between two layouts, with `old_shard` and `new_shard` columns."""
    assignments = records.withColumns(
        {
            "old_shard": shard_for_key(col(key), old_shards),
            "new_shard": shard_for_key(col(key), new_shards),
        }
    )
    return assignments.filter("old_shard != new_shard")


def write_shards(
    records: DataFrame, shards: Shards, path: str, key: str = "doc_id"
) -> None:
    """Write a new Parquet dataset partitioned by `shard`. Large shards are written by multiple tasks."""
    sharded = records.withColumn("shard", shard_for_key(col(key), shards))
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
