"""Joins and reshaping steps that the other operators share."""

from __future__ import annotations

import copy
from collections.abc import Callable, Iterable, Sequence
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bit_or, broadcast, col, explode, expr, lit
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from cohortcast.runtime import materialize

# A lookup table is broadcast only if its measured size is within this threshold.
BROADCAST_SETTING = "spark.cohortcast.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 << 20
# For larger tables, only hot keys with at least this share of the rows are broadcast (at most 1 / share keys).
HOT_KEY_SHARE = 0.001
# Keys with this many rows or fewer cannot overload a task, regardless of their share.
HOT_KEY_MIN_ROWS = 100
# Maximum Bloom filter size in 64-bit words, regardless of the number of keys.
BLOOM_FILTER_WORDS = 1 << 20


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality. Supports inner, left, semi and anti joins."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = expr(
        " AND ".join(
            f"`{key}` <=> `{right_key}`" for key, right_key in right_keys.items()
        )
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def filter_bloom_matches(
    df: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep rows whose keys may be in `table` without shuffling `df`, avoiding most of a later join's shuffle.

    Uses a blocked Bloom filter, so there are no false negatives and few false positives. The false positive rate rises
    once the table has tens of millions of keys.
    """
    return df.join(*_build_bloom_filter(table, keys), "left_semi")


def filter_bloom_misses(
    df: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows that `filter_bloom_matches` drops. Their keys are guaranteed not to be in `table`."""
    return df.join(*_build_bloom_filter(table, keys), "left_anti")


def _build_bloom_filter(
    table: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, Column]:
    """Return the Bloom filter's words as a broadcast DataFrame, and the join condition that tests membership."""
    hash_sql = key_hash_sql(keys)
    word_index = expr(f"pmod({hash_sql}, {BLOOM_FILTER_WORDS})")
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
            for shift in (40, 46, 52)
        )
    )
    bloom_df = table.groupBy(word_index.alias("_word")).agg(
        bit_or(bitmask).alias("_bits")
    )
    return broadcast(bloom_df), (col("_word") == word_index) & (
        col("_bits").bitwiseAND(bitmask) == bitmask
    )


def key_hash_sql(keys: Sequence[str]) -> str:
    """Return a SQL expression for the 64-bit hash of the key columns."""
    return f"xxhash64({', '.join(f'`{key}`' for key in keys)})"


def explode_constants(df: DataFrame, name: str, values: Iterable[object]) -> DataFrame:
    """Replicate each row once per value in a small set of constants, such as backtest folds or candidate settings."""
    return df.withColumn(name, explode(array(*map(lit, values))))


def explode_hierarchy(
    df: DataFrame, levels: Sequence[str], keep_null_keys: bool = False, top: int = 1
) -> DataFrame:
    """Replicate each row per hierarchy `depth`, starting at `top`, with the keys below that depth set to null.

    Unless `keep_null_keys` is set, a row is expanded only to the depth above its first null key.
    """
    max_depth_sql = str(len(levels))
    if not keep_null_keys:
        when_clauses = " ".join(
            f"WHEN `{key}` IS NULL THEN {index}" for index, key in enumerate(levels)
        )
        max_depth_sql = f"CASE {when_clauses} ELSE {max_depth_sql} END"
    exploded_df = explode_constants(df, "depth", range(top, len(levels) + 1)).filter(
        f"depth <= {max_depth_sql}"
    )
    masked_keys = {
        key: expr(f"if(depth > {index}, `{key}`, NULL)")
        for index, key in enumerate(levels)
    }
    return exploded_df.withColumns(masked_keys)


def _byte_size_sql(column: StructField, prefix: str = "") -> str:
    """Return SQL estimating a value's size in bytes. Supports strings, fixed-width types, their arrays and structs."""
    path = f"{prefix}`{column.name}`"
    if isinstance(column.dataType, StringType):
        return f"coalesce(octet_length({path}), 0) + 8L"
    if isinstance(column.dataType, ArrayType):
        element_type = column.dataType.elementType
        words_per_element = (
            len(element_type) + 2 if isinstance(element_type, StructType) else 1
        )
        return f"coalesce(array_size({path}), 0) * {8 * words_per_element}L + 8L"
    if isinstance(column.dataType, StructType):
        return " + ".join(
            ["16L", *(_byte_size_sql(field, f"{path}.") for field in column.dataType)]
        )
    return "8L"


class SkewAwareLookup:
    """A lookup table with at most one row per key, for joining to DataFrames with skewed join keys.

    The table is materialized once and its size measured. A small table is broadcast, so the other side is not shuffled.
    Otherwise the other side is split: rows with hot keys use a broadcast join against the matching subset of the
    table, and only the evenly distributed remainder is shuffled. All joins are null-safe.

    Args:
        row_counts: Column holding the row count per key. If omitted, detecting hot keys takes an extra scan.
        store: Function used to materialize the table.
    """

    def __init__(
        self,
        table: DataFrame,
        keys: Sequence[str],
        row_counts: str | None = None,
        store: Callable[[DataFrame], DataFrame] = materialize,
    ):
        self.table = store(table)
        self.keys = list(keys)
        self._counts = (
            self.table.selectExpr(key_hash_sql(keys), f"`{row_counts}` AS rows")
            if row_counts
            else None
        )
        sizes = self.table.selectExpr(
            *(f"coalesce(sum({_byte_size_sql(column)}), 0)" for column in table.schema)
        ).first()
        self._bytes = dict(zip(table.columns, sizes))

    @property
    def is_small(self) -> bool:
        threshold = self.table.sparkSession.conf.get(
            BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)
        )
        return sum(self._bytes[name] for name in self.table.columns) <= int(threshold)

    def only(self, *columns: str) -> SkewAwareLookup:
        """Return a copy projected to the keys and `columns`, which may be broadcastable when the full table is not."""
        projected = copy.copy(self)
        projected.table = self.table.select(*self.keys, *columns)
        return projected

    @cached_property
    def _counted_hot_hashes(self) -> list[int]:
        total_rows = self._counts.agg(F.sum("rows")).first()[0] or 0
        hot_keys_df = self._counts.filter(
            col("rows") > max(total_rows * HOT_KEY_SHARE, HOT_KEY_MIN_ROWS)
        )
        return [key_hash for key_hash, _ in hot_keys_df.collect()]

    def join_to(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Join `df` to the lookup table. Supports left, inner, left_semi and left_anti joins."""
        if self.is_small:
            return join_null_safe(df, broadcast(self.table), self.keys, how)
        hash_sql = key_hash_sql(self.keys)
        hot_hashes = (
            _find_frequent_values(df, hash_sql)
            if self._counts is None
            else self._counted_hot_hashes
        )
        # Force a sort-merge join so that Spark does not broadcast the table if it underestimates the size.
        lookup_df = self.table.hint("merge")
        if not hot_hashes:
            return join_null_safe(df, lookup_df, self.keys, how)
        is_hot = expr(
            f"{hash_sql} IN ({', '.join(f'{key_hash}L' for key_hash in hot_hashes)})"
        )
        hot_df = join_null_safe(
            df.filter(is_hot), broadcast(self.table.filter(is_hot)), self.keys, how
        )
        return hot_df.unionByName(
            join_null_safe(df.filter(~is_hot), lookup_df, self.keys, how)
        )


def _find_frequent_values(df: DataFrame, expression: str) -> list[int]:
    """Find values that account for at least `HOT_KEY_SHARE` of the rows, in one pass with a bounded top-k sketch."""
    k = int(1 / HOT_KEY_SHARE)
    total_rows, top_k = df.selectExpr(
        "count(*)", f"approx_top_k({expression}, {k}, {10 * k})"
    ).first()
    return [
        value
        for value, count in top_k
        if count > max(total_rows * HOT_KEY_SHARE, HOT_KEY_MIN_ROWS)
    ]
