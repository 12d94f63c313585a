"""Skew-resistant joins and running totals."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)

from cohortcast.llm.workspace import Workspace
from cohortcast.operators.relational import join_null_safe, key_hash_sql

# Joins salt up to HOT_KEYS keys, targeting ROWS_PER_PART rows per salt. No key past that limit holds over 1/HOT_KEYS of the rows.
HOT_KEYS = 2000
ROWS_PER_PART = 128


def packed(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a `row` struct and add working columns alongside it, avoiding name collisions."""
    return df.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in columns.items()),
    )


def unpack_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Flatten the `row` struct from `packed` and add result columns, replacing input columns with the same name."""
    result_cols = {name.lower(): column.alias(name) for name, column in columns.items()}
    row_cols = [
        result_cols.pop(name.lower(), col("row")[name].alias(name))
        for name in df.schema["row"].dataType.names
    ]
    return df.select(*row_cols, *result_cols.values())


def hash_to_unit_interval(*values: Column) -> Column:
    """Hash the values to a deterministic pseudorandom number in the open interval (0, 1)."""
    return (shiftrightunsigned(xxhash64(*values), 12) + 0.5) / float(1 << 52)


def join_spread(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
    counts: str | None = None,
) -> DataFrame:
    """Perform a null-safe, salted join between `df` and a lookup table with few rows per key.

    Rows with a hot key are salted by a hash of `salt_cols`, and the matching `table` rows are replicated for each
    salt. `counts` names a column of `table` with precomputed row counts per key; if omitted, they come from `df`.
    """
    hash_sql = key_hash_sql(keys)
    key_counts = (
        table.select(*keys, col(counts).alias("count"))
        if counts
        else df.groupBy(*keys).count()
    )
    skewed_keys = key_counts.filter(col("count") > 2 * ROWS_PER_PART).selectExpr(
        hash_sql, "count"
    )
    hot_keys = skewed_keys.orderBy(desc("count")).limit(HOT_KEYS).collect()
    if not hot_keys:
        return join_null_safe(df, table, keys, how)
    max_salts = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salt_counts = {
        key_hash: min(math.ceil(count / ROWS_PER_PART), max_salts)
        for key_hash, count in hot_keys
    }
    entries = ", ".join(
        f"{number}L" for number in chain.from_iterable(salt_counts.items())
    )
    num_salts = expr(
        f"if({hash_sql} IN ({', '.join(f'{key_hash}L' for key_hash in salt_counts)}), map({entries})[{hash_sql}], 1L)"
    )
    salted = df.withColumn("_part", pmod(xxhash64(*salt_cols), num_salts))
    replicated = table.withColumn("_part", explode(sequence(lit(0), num_salts - 1)))
    return join_null_safe(salted, replicated, [*keys, "_part"], how).drop("_part")


def with_preceding_total(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column],
    amount: Column,
    workspace: Workspace,
) -> DataFrame:
    """Add `preceding`: the exclusive running total of `amount` within each group, ordered by `order_cols`.

    Rows are range-partitioned and summed per partition, so only partition totals pass through the per-group window.
    """
    partitioned = workspace.table(
        df.repartitionByRange(*group_cols, *order_cols).withColumn(
            "_range", spark_partition_id()
        )
    )
    preceding_ranges = (
        Window.partitionBy(*group_cols)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_rows = (
        Window.partitionBy("_range", *group_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals = partitioned.groupBy("_range", *group_cols).agg(
        F.sum(amount).alias("_total")
    )
    offsets = totals.select(
        "_range", *group_cols, F.sum("_total").over(preceding_ranges).alias("_offset")
    )
    preceding = zeroifnull("_offset") + zeroifnull(F.sum(amount).over(preceding_rows))
    return join_null_safe(partitioned, offsets, ["_range", *group_cols]).select(
        *df.columns, preceding.alias("preceding")
    )
