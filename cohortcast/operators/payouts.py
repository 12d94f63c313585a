"""Look up each segment's payout: the share of revenue that the business keeps."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, struct

from cohortcast.config import LEVELS
from cohortcast.functions.curves import or_zero
from cohortcast.functions.keys import all_not_null
from cohortcast.operators.relational import SkewAwareLookup, union_by_name
from cohortcast.runtime import materialize

# Join keys for matching cost rows to a segment, from the most to the least specific tier.
PAYOUT_TIERS = (
    ("network_operator", "advertiser", "country"),
    ("advertiser", "country"),
    ("country",),
)


def with_payout(segments: DataFrame, costs: DataFrame) -> DataFrame:
    """Add the first matching `tier`, the mean `payout` of its raw cost rows and their count (`observations`).

    Unmatched segments get 0 for `payout` and `observations`, and a null `tier`. Null join keys never match.
    """
    totals_df = materialize(
        costs.filter(col("payout").isNotNull())
        .groupBy(*PAYOUT_TIERS[0])
        .agg(F.sum("payout").alias("total"), count("*").alias("observations"))
    )
    joined_df, tier_columns = segments, []
    for tier, join_keys in enumerate(PAYOUT_TIERS, start=1):
        tier_stats = struct(
            lit(tier).alias("tier"),
            F.sum("observations").alias("observations"),
            (F.sum("total") / F.sum("observations")).alias("payout"),
        )
        tier_columns.append(f"tier{tier}")
        tier_df = (
            totals_df.filter(all_not_null(join_keys))
            .groupBy(*join_keys)
            .agg(tier_stats.alias(tier_columns[-1]))
        )
        if "advertiser" in join_keys:
            joined_df = joined_df.join(tier_df, list(join_keys), "left")
        else:
            # Unlike advertiser, country can be a skewed join key: one value may cover most segments.
            joined_df = SkewAwareLookup(tier_df, join_keys).join_to(joined_df)
    best_match = coalesce(*tier_columns)
    return joined_df.select(
        *segments.columns,
        best_match["tier"].alias("tier"),
        or_zero(best_match["observations"]).alias("observations"),
        or_zero(best_match["payout"]).alias("payout"),
    )


def payout_coverage(
    subscriber_tables: Iterable[DataFrame], costs: DataFrame
) -> DataFrame:
    """Return the row count, payout and matched tier for each subscriber segment with no null keys."""
    keys_df = union_by_name(df.select(*LEVELS) for df in subscriber_tables).filter(
        all_not_null(LEVELS)
    )
    return with_payout(
        keys_df.groupBy(*LEVELS).agg(count("*").alias("subscriber_rows")), costs
    )


def payout_changes(
    batch_df: DataFrame, before_df: DataFrame, after_df: DataFrame
) -> DataFrame:
    """Summarize a batch per segment: its `records`, the cost table's `added_rows`, and mean payouts before and after.

    Null keys are grouped like any other value. The mean is null when there are no payouts.
    """
    sources = {"delivery": batch_df, "before": before_df, "after": after_df}
    return (
        union_by_name(
            df.withColumn("part", lit(source)) for source, df in sources.items()
        )
        .groupBy(*PAYOUT_TIERS[0])
        .agg(
            expr("count_if(part = 'delivery') AS records"),
            expr("count_if(part = 'after') - count_if(part = 'before') AS added_rows"),
            *(
                expr(f"avg(if(part = '{source}', payout, NULL)) AS payout_{source}")
                for source in ("before", "after")
            ),
        )
        .filter("records > 0")
    )
