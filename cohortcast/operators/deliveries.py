"""Validate and analyze the curves that previous runs loaded into the serving tables.

A *load* is the set of lines for one cadence and date. A *curve* is keyed by cadence and cohort, and a *point* is one
period of a curve. Duplicate points within a load resolve to the last line loaded. Deduplication uses aggregation, so
window partitions hold at most one row per period or per load, regardless of the number of duplicates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    create_map,
    every,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    unix_date,
    when,
)

from cohortcast.config import CADENCES, COHORT_KEYS, Cadence
from cohortcast.functions.curves import parse_period_label, or_zero
from cohortcast.functions.keys import all_not_null
from cohortcast.operators.actuals import observed_rates
from cohortcast.operators.relational import SkewAwareLookup

TEXT_KEYS = COHORT_KEYS[1:]
CURVE_KEYS = ("cadence", *COHORT_KEYS)
POINT_KEYS = (*CURVE_KEYS, "period_label")
LOAD_KEYS = ("cadence", "loaded_on")

# Maximum allowed difference between a delivered lifetime and the cumulative sum of its rates.
_BALANCE_TOLERANCE = 1e-6


def filter_by_cadence(loads: DataFrame, cadence: Cadence) -> DataFrame:
    return loads.filter(col("cadence") == cadence.name)


def deduplicate_load_lines(loads: DataFrame) -> DataFrame:
    """Return one row per load and point, with the latest `rates` and `lifetime` and the count of input `lines`."""
    return loads.groupBy("loaded_on", *POINT_KEYS).agg(
        max_by("rates", "line_id").alias("rates"),
        max_by("lifetime", "line_id").alias("lifetime"),
        count("*").alias("lines"),
    )


def last_loaded(loads: DataFrame) -> DataFrame:
    """Return the latest line per point across all loads. Reapply to the result plus new lines to upsert them."""
    latest_line = F.max(struct("loaded_on", "line_id", "rates", "lifetime")).alias(
        "last"
    )
    return loads.groupBy(*POINT_KEYS).agg(latest_line).select(*POINT_KEYS, "last.*")


def _with_load_calendar(points: DataFrame, loads: DataFrame) -> DataFrame:
    """Add the per-cadence sequence number `load_no` and the adjacent load dates `previous_on` and `next_on`."""
    load_window = Window.partitionBy("cadence").orderBy("loaded_on")
    calendar_columns = {
        "load_no": row_number().over(load_window),
        "previous_on": lag("loaded_on").over(load_window),
        "next_on": lead("loaded_on").over(load_window),
    }
    # Small enough to broadcast: at most one row per cadence and date.
    calendar = loads.select(*LOAD_KEYS).distinct().withColumns(calendar_columns)
    return points.join(broadcast(calendar), list(LOAD_KEYS))


def check_loads(loads: DataFrame) -> DataFrame:
    """Count each load's duplicate lines and its curves with blank keys, missing periods or inconsistent lifetimes."""
    horizon = create_map(
        *(
            lit(item)
            for cadence in CADENCES.values()
            for item in (cadence.name, cadence.horizon)
        )
    )
    horizon = horizon[col("cadence")]
    running_total = F.sum("rates").over(
        Window.partitionBy("loaded_on", *CURVE_KEYS).orderBy("period")
    )
    points = deduplicate_load_lines(loads).withColumn(
        "period", parse_period_label("period_label")
    )
    curves = (
        points.withColumn("imbalance", F.abs(col("lifetime") - running_total))
        .groupBy("loaded_on", *CURVE_KEYS)
        .agg(
            F.sum("lines").alias("lines"),
            count("*").alias("points"),
            count_if(col("period").between(1, horizon)).alias("periods"),
            F.max("imbalance").alias("imbalance"),
        )
    )
    failure_conditions = {
        "blank_curves": array_contains(array(*TEXT_KEYS), ""),
        "short_curves": col("periods") < horizon,
        "unbalanced_curves": col("imbalance") > _BALANCE_TOLERANCE,
    }
    load_metrics = curves.groupBy(*LOAD_KEYS).agg(
        F.sum("lines").alias("line_count"),
        F.sum(col("lines") - col("points")).alias("superseded_lines"),
        count("*").alias("curves"),
        *(
            count_if(condition).alias(name)
            for name, condition in failure_conditions.items()
        ),
    )
    return load_metrics.withColumn("clean", greatest(*failure_conditions) == 0)


def curve_revisions(loads: DataFrame) -> DataFrame:
    """Classify each curve as 'added', 'removed', 'same' or 'changed' relative to the cadence's previous load."""
    # Each point is compared twice: as the new value in its own load and as the old value in the next.
    comparison_rows = _with_load_calendar(
        deduplicate_load_lines(loads), loads
    ).repartition(*CURVE_KEYS)
    comparison_rows = comparison_rows.selectExpr(
        *POINT_KEYS,
        "stack(2, previous_on, loaded_on, NULL, rates, loaded_on, next_on, rates, NULL) AS (earlier, later, old, new)",
    )
    comparison_keys = ["later", *CURVE_KEYS, "earlier"]
    old_rate, new_rate = col("old"), col("new")
    change_kind = (
        when(count(old_rate) == 0, "added")
        .when(count(new_rate) == 0, "removed")
        .when(every(old_rate.eqNullSafe(new_rate)), "same")
        .otherwise("changed")
    )
    return (
        comparison_rows.filter(all_not_null(["earlier", "later"]))
        .groupBy(*comparison_keys, "period_label")
        .agg(F.max(old_rate).alias("old"), F.max(new_rate).alias("new"))
        .groupBy(*comparison_keys)
        .agg(
            change_kind.alias("change_kind"),
            F.sum(old_rate).alias("old_lifetime"),
            F.sum(new_rate).alias("new_lifetime"),
            F.max(F.abs(new_rate - old_rate)).alias("largest_shift"),
        )
        .withColumnsRenamed({"later": "loaded_on", "earlier": "previous_on"})
    )


def validity_intervals(loads: DataFrame) -> DataFrame:
    """Build each point's SCD Type 2 history. `valid_from` is inclusive; `valid_to` is exclusive, or null if current."""
    version_keys = [*POINT_KEYS, "rates", "lifetime"]
    # Gaps and islands: load number minus row number is constant across consecutive loads with the same value.
    island_id = col("load_no") - row_number().over(
        Window.partitionBy(*version_keys).orderBy("load_no")
    )
    intervals = (
        _with_load_calendar(deduplicate_load_lines(loads), loads)
        .withColumn("run", island_id)
        .groupBy(*version_keys, "run")
        .agg(
            F.min("loaded_on").alias("valid_from"),
            max_by("next_on", "load_no").alias("valid_to"),
            count("*").alias("loads"),
        )
    )
    return intervals.select(
        *POINT_KEYS, "valid_from", "valid_to", "loads", "rates", "lifetime"
    )


def _first_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    value_columns: Sequence[str],
) -> DataFrame:
    """Return `value_columns` from each group's first row by `order_by`, aggregating so no task holds a whole group."""
    first_row = min_by(struct(*value_columns), struct(*order_by)).alias("first")
    return df.groupBy(*keys).agg(first_row).select(*keys, "first.*")


def latest_operator_curves(loads: DataFrame) -> DataFrame:
    """Return the last loaded curve of each operator's latest vintage. Ties go to the first segment in byte order."""
    operator_keys = ["cadence", "country", "network_operator"]
    tie_breakers = ["region", "advertiser", "periodicity"]
    order_by = [-col("vintage"), *tie_breakers, -unix_date("loaded_on")]
    detail_columns = ["vintage", *tie_breakers, "loaded_on"]
    latest_curves = _first_per_group(
        loads.select("loaded_on", *CURVE_KEYS).distinct(),
        operator_keys,
        order_by,
        detail_columns,
    )
    points = deduplicate_load_lines(
        SkewAwareLookup(latest_curves, ["loaded_on", *CURVE_KEYS]).join_to(
            loads, "left_semi"
        )
    )
    return points.select(
        *operator_keys,
        parse_period_label("period_label").alias("period"),
        *detail_columns,
        "rates",
    )


def first_publication_accuracy(
    loads: DataFrame, subscribers: DataFrame, cadence: Cadence
) -> DataFrame:
    """Compare each point's first published rate with the cohort's actual rate."""
    loads = filter_by_cadence(loads, cadence).filter(all_not_null(COHORT_KEYS))
    published = (
        deduplicate_load_lines(loads)
        .groupBy(*COHORT_KEYS, parse_period_label("period_label").alias("period"))
        .agg(
            F.min("loaded_on").alias("published_on"),
            min_by("rates", "loaded_on").alias("published_rate"),
        )
    )
    cohort_lookup = SkewAwareLookup(loads.select(*COHORT_KEYS).distinct(), COHORT_KEYS)
    cohort_subscribers = cohort_lookup.join_to(
        subscribers.withColumnRenamed(cadence.vintage_column, "vintage"), "left_semi"
    )
    actuals = observed_rates(cohort_subscribers, cadence, COHORT_KEYS).filter(
        "observed > 0"
    )
    return published.join(actuals, [*COHORT_KEYS, "period"]).select(
        *published.columns,
        "observed",
        col("rate").alias("actual_rate"),
        F.abs(col("rate") - col("published_rate")).alias("abs_error"),
    )


def value_at_join_day(
    loads: DataFrame, subscribers: DataFrame, cadence: Cadence
) -> DataFrame:
    """Compute each subscriber row's expected value from its segment's latest published curve as of its join date.

    Each segment's publications, at most one per day, are collected into an array. This turns the as-of join into a
    lookup by segment, which avoids row fan-out and sorting the subscribers.
    """
    loads = filter_by_cadence(loads, cadence).filter(all_not_null(TEXT_KEYS))
    timelines = (
        deduplicate_load_lines(loads)
        .groupBy("loaded_on", *COHORT_KEYS)
        .agg(F.sum("rates").alias("lifetime"))
        .groupBy("loaded_on", *TEXT_KEYS)
        .agg(
            F.max("vintage").alias("curve_vintage"),
            max_by("lifetime", "vintage").alias("lifetime"),
        )
        .groupBy(*TEXT_KEYS)
        .agg(
            collect_list(struct("loaded_on", "curve_vintage", "lifetime")).alias(
                "timeline"
            )
        )
    )
    first_amount = or_zero(cadence.first_payment).alias("first_amount")
    subscriber_rows = subscribers.select(
        "tracking_id", "joined_date", *TEXT_KEYS, first_amount
    )
    as_of_entry = array_max(
        F.filter("timeline", lambda entry: entry["loaded_on"] <= col("joined_date"))
    )
    expected_value = (col("first_amount") * col("served.lifetime")).alias(
        "expected_value"
    )
    matched = (
        SkewAwareLookup(timelines, TEXT_KEYS)
        .join_to(subscriber_rows)
        .withColumn("served", as_of_entry)
    )
    return matched.select(
        "tracking_id", "joined_date", "first_amount", "served.*", expected_value
    )
