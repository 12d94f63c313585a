"""Canonicalize advertiser names so that spelling variants do not split segments or miss the revenue share lookup."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    expr,
    min_by,
    pandas_udf,
    struct,
)

from cohortcast.operators.relational import SkewAwareLookup, union_by_name
from cohortcast.runtime import materialize

_TABLE_TYPES = ("subscriber", "cost", "signup")


def _normalize_name(column: str) -> Column:
    """Trim spaces, lowercase and NFC-normalize a name. Uses a pandas UDF because Spark has no NFC function."""

    def normalize(names: pd.Series) -> pd.Series:
        return names.map(
            lambda name: unicodedata.normalize("NFC", name.strip(" ").lower())
        )

    return pandas_udf(normalize, "string")(column)


def build_canonical_name_map(
    subscriber_tables: Iterable[DataFrame], costs: DataFrame, signups: DataFrame
) -> DataFrame:
    """Map each advertiser name variant to its canonical `unified_name`, with row counts per table type.

    Variants are grouped if they differ only in surrounding spaces, case or Unicode composition. The canonical name is
    the group's most frequent variant, with ties going to the first in byte order. `family_ids` counts the group's
    distinct advertiser ids; more than one indicates a possible false match. Rows are pre-aggregated per variant, so
    only distinct names reach the Python UDF.
    """
    dfs = [
        df.selectExpr("advertiser", "advertiser_id", "'subscriber' AS kind")
        for df in subscriber_tables
    ]
    for kind, df in (("cost", costs), ("signup", signups)):
        dfs.append(
            df.selectExpr(
                "advertiser", "bigint(NULL) AS advertiser_id", f"'{kind}' AS kind"
            )
        )
    counts_df = (
        union_by_name(dfs)
        .where("advertiser IS NOT NULL")
        .groupBy("advertiser", "advertiser_id", "kind")
        .count()
    )
    counts_df = materialize(
        counts_df.withColumn("family", _normalize_name("advertiser"))
    )

    count_exprs = [
        expr(f"sum(if(kind = '{kind}', count, 0)) AS {kind}_rows")
        for kind in _TABLE_TYPES
    ]
    variants_df = counts_df.groupBy("family", "advertiser").agg(
        *count_exprs, F.sum("count").alias("all_rows")
    )
    canonical_name = min_by("advertiser", struct(-col("all_rows"), "advertiser"))
    canonical_df = variants_df.groupBy("family").agg(
        canonical_name.alias("unified_name")
    )
    id_counts_df = counts_df.groupBy("family").agg(
        count_distinct("advertiser_id").alias("family_ids")
    )
    mapping_df = variants_df.join(canonical_df, "family").join(id_counts_df, "family")
    return mapping_df.select(
        "advertiser",
        "unified_name",
        *(f"{kind}_rows" for kind in _TABLE_TYPES),
        "family_ids",
    )


def with_canonical_names(df: DataFrame, name_lookup: SkewAwareLookup) -> DataFrame:
    """Replace each `advertiser` with its `unified_name` where one exists, preserving all rows and columns."""
    has_name = col("advertiser").isNotNull()
    joined_df = name_lookup.only("unified_name").join_to(df.where(has_name))
    canonical_df = joined_df.withColumn(
        "advertiser", coalesce("unified_name", "advertiser")
    ).drop("unified_name")
    return canonical_df.unionByName(df.where(~has_name))
