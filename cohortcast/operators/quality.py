"""Finding the defects of subscriber extracts: repeated ids, missing keys, odd payments and wrong vintages."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    count,
    count_distinct,
    expr,
    lit,
    struct,
    when,
)

from cohortcast.config import SEGMENT_KEYS, Cadence
from cohortcast.functions.calendar import sunday_on_or_after, vintage_age, vintage_key
from cohortcast.functions.curves import or_zero, pack_array
from cohortcast.functions.keys import all_not_null
from cohortcast.functions.payments import first_missed_period, first_null_period
from cohortcast.operators.relational import SkewAwareLookup
from cohortcast.runtime import materialize


class DuplicateKeyError(ValueError):
    """Raised when a key that must be unique occurs in more than one row."""


def find_duplicate_ids(
    subscribers: DataFrame, scope: Sequence[str] = ()
) -> SkewAwareLookup:
    """Return a lookup of the ids duplicated within `scope`, with their row counts (`id_rows`).

    Only the ids are shuffled. Callers can then limit expensive work, such as full-row comparison, to these ids.
    """
    keys = [*scope, "tracking_id"]
    counts_df = subscribers.groupBy(*keys).agg(count("*").alias("id_rows"))
    return SkewAwareLookup(counts_df.filter("id_rows > 1"), keys, row_counts="id_rows")


def require_unique(df: DataFrame, key: str) -> None:
    if duplicate := df.groupBy(key).count().filter("count > 1").first():
        raise DuplicateKeyError(
            f"{key} {duplicate[key]!r} has {duplicate['count']} rows"
        )


def _versions(subscribers: DataFrame, duplicate_ids: SkewAwareLookup) -> DataFrame:
    """Return the distinct rows for duplicate ids, each with its `row_count`."""
    duplicates_df = duplicate_ids.join_to(subscribers, "left_semi")
    return duplicates_df.groupBy(*subscribers.columns).agg(
        count("*").alias("row_count")
    )


@dataclass(frozen=True)
class DeduplicationResult:
    """Deduplication output. Each id has either exactly one row in `clean` or all its rows in `quarantine`."""

    clean: DataFrame
    quarantine: DataFrame
    report: DataFrame


def deduplicate_subscribers(subscribers: DataFrame) -> DeduplicationResult:
    """Drop exact duplicates and quarantine ids with conflicting rows. The report has one row per duplicate id."""
    duplicate_ids = find_duplicate_ids(subscribers)
    versions_df = materialize(_versions(subscribers, duplicate_ids))
    report_df = materialize(
        versions_df.groupBy("tracking_id").agg(
            F.sum("row_count").alias("row_count"),
            count("*").alias("versions"),
            count_distinct(struct(*SEGMENT_KEYS)).alias("segments"),
            F.min("joined_date").alias("first_joined"),
            F.max("joined_date").alias("last_joined"),
            when(count("*") == 1, "collapsed").otherwise("quarantined").alias("action"),
        )
    )
    conflicting_ids = SkewAwareLookup(
        report_df.filter("versions > 1").select("tracking_id"), ["tracking_id"]
    )
    deduplicated_df = conflicting_ids.join_to(versions_df, "left_anti").drop(
        "row_count"
    )
    return DeduplicationResult(
        clean=duplicate_ids.join_to(subscribers, "left_anti").unionByName(
            deduplicated_df
        ),
        quarantine=conflicting_ids.join_to(subscribers, "left_semi"),
        report=report_df,
    )


def profile_quality(subscribers: DataFrame, cadence: Cadence) -> DataFrame:
    """Count rows per vintage for each data quality issue that would distort training or reports."""
    vintage_col = cadence.vintage_column
    first_payment = col(cadence.first_payment)

    def max_payment_from(period: Column) -> Column:
        return array_max(F.slice("payments", period, cadence.horizon))

    checks = {
        "null_key_rows": ~all_not_null([*SEGMENT_KEYS, "periodicity"]),
        "null_first_rows": first_payment.isNull(),
        "zero_first_rows": first_payment == 0,
        "gap_rows": max_payment_from(first_null_period("payments")).isNotNull(),
        "resumed_rows": max_payment_from(first_missed_period("payments")) > 0,
        "refund_rows": array_min("payments") < 0,
    }
    counts_df = (
        subscribers.withColumn("payments", pack_array(cadence.payment_columns))
        .groupBy(
            vintage_col, *(condition.alias(name) for name, condition in checks.items())
        )
        .count()
        .groupBy(vintage_col)
        .agg(
            F.sum("count").alias("row_count"),
            *(expr(f"sum(if({name}, count, 0)) AS {name}") for name in checks),
        )
    )
    duplicate_counts_df = (
        _versions(subscribers, find_duplicate_ids(subscribers, [vintage_col]))
        .groupBy(vintage_col)
        .agg(
            (F.sum("row_count") - count_distinct("tracking_id")).alias("surplus_rows"),
            (F.sum("row_count") - count("*")).alias("copies"),
        )
    )
    return counts_df.join(duplicate_counts_df, vintage_col, "left").select(
        col(vintage_col).alias("vintage"),
        "row_count",
        (col("row_count") - or_zero("surplus_rows")).alias("distinct_ids"),
        or_zero("copies").alias("copies"),
        *checks,
    )


def audit_vintages(subscribers: DataFrame, cadence: Cadence) -> DataFrame:
    """Compare stored and calendar-derived vintages, with one row per sign-up date and stored vintage."""
    joined_date = col("joined_date")
    vintage = col("vintage")
    daily_counts_df = materialize(
        subscribers.groupBy(
            joined_date, col(cadence.vintage_column).alias("vintage")
        ).agg(count("*").alias("row_count"))
    )
    latest_vintage = lit(daily_counts_df.agg(F.max(vintage)).first()[0]).cast("long")
    return daily_counts_df.withColumns(
        {
            "expected_vintage": vintage_key(joined_date, cadence),
            "agrees": vintage == vintage_key(joined_date, cadence),
            "age": vintage_age(vintage, latest_vintage, cadence),
            "first_run_as_of": sunday_on_or_after(joined_date),
        }
    )
