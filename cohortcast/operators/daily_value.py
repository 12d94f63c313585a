"""Forecast the first-year value of daily plans directly from the billing ledger.

A segment's daily cohort has few subscribers, and most daily charges fail. Averaging such cells, as the weekly model
does, would truncate nearly every curve within a few days. Rates are therefore pooled per segment: the total paid on a
billing day divided by the total first payments of all subscribers who have reached that day. Day 1 is the date of the
first payment, which may be several days after the join date.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    datediff,
    desc,
    explode,
    expr,
    inline,
    lead,
    least,
    lit,
    sequence,
    struct,
    to_date,
    transform,
    when,
)

from cohortcast import schemas
from cohortcast.config import COHORT_KEYS, DAILY, DEFAULT_SPEC, ModelSpec
from cohortcast.functions.calendar import vintage_key
from cohortcast.functions.curves import fill_missing_periods, or_zero
from cohortcast.operators.forecasting import Forecast, ScoringSet
from cohortcast.operators.ledger import deduplicate_charges, is_payment
from cohortcast.operators.models import depth_multiplier
from cohortcast.operators.relational import SkewAwareLookup, explode_hierarchy
from cohortcast.runtime import materialize, run_concurrently


def build_billing_histories(
    plans: DataFrame, charges: DataFrame, as_of: date
) -> DataFrame:
    """Build a scoring extract of plans that had paid by `as_of`, with later `payments` and the billing day `reached`."""
    eligible_charges = charges.filter(
        (col("amount") != 0) & (to_date("charged_at") <= as_of)
    )
    plan_charges = SkewAwareLookup(
        plans.select("tracking_id"), ["tracking_id"]
    ).join_to(eligible_charges, "left_semi")
    daily_totals = (
        deduplicate_charges(plan_charges, "tracking_id")
        .groupBy("tracking_id", to_date("charged_at").alias("day"))
        .agg(
            F.sum("amount").alias("net"),
            F.sum(when(is_payment(), col("amount"))).alias("paid"),
        )
        .groupBy("tracking_id")
        .agg(collect_list(struct("day", "paid", "net")).alias("days"))
        .withColumn("opening", array_min(F.filter("days", lambda day: day["paid"] > 0)))
    )
    period_payments = transform(
        "days",
        lambda day: struct(
            (datediff(day["day"], "opening.day") + 1).alias("period"),
            day["net"].alias("amount"),
        ),
    )
    return plans.join(daily_totals.filter("opening IS NOT NULL"), "tracking_id").select(
        "tracking_id",
        vintage_key(to_date("joined_at"), DAILY).alias(DAILY.vintage_column),
        *schemas.ATTRIBUTES,
        col("opening.paid").alias(DAILY.first_payment),
        F.filter(
            period_payments, lambda payment: payment["period"].between(2, DAILY.horizon)
        ).alias("payments"),
        least(datediff(lit(as_of), "opening.day") + 1, lit(DAILY.horizon)).alias(
            "reached"
        ),
    )


def train_pooled_curves(
    histories: DataFrame, spec: ModelSpec = DEFAULT_SPEC
) -> DataFrame:
    """Train pooled rates, weighted by the number of subscribers who reached each day times the depth multiplier.

    Each subscriber is counted once, on the last day reached. A reverse cumulative sum includes them in earlier days.
    """
    payments = histories.select(*spec.levels, inline("payments"))
    observation_ends = histories.selectExpr(
        *spec.levels,
        "reached AS period",
        f"{DAILY.first_payment} AS firsts",
        "1L AS ending",
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("amount", "firsts", "ending")]
    leaf_totals = (
        payments.unionByName(observation_ends, allowMissingColumns=True)
        .groupBy(*spec.levels, "period")
        .agg(*sum_exprs)
    )

    segment_columns = ["depth", *spec.levels]
    reverse_window = Window.partitionBy(*segment_columns).orderBy(desc("last"))
    segment_totals = (
        explode_hierarchy(leaf_totals, spec.levels)
        .groupBy(*segment_columns, col("period").alias("last"))
        .agg(*sum_exprs)
    )
    points = (
        segment_totals.filter("last >= 2")
        .withColumns(
            {name: F.sum(name).over(reverse_window) for name in ("firsts", "ending")}
        )
        .withColumn("after", lead("last", default=1).over(reverse_window))
        .withColumn("period", explode(sequence(col("after") + 1, "last")))
        .withColumn("rate", expr("if(period = last, amount / firsts, 0D)"))
        .withColumn("weight", col("ending") * depth_multiplier(spec))
    )
    return points_to_curves(points, segment_columns)


def points_to_curves(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collect `period`, `rate` and `weight` rows into daily `rates` and `weights` arrays, filling gaps with 0."""
    value_columns = (or_zero(name).alias(name) for name in ("rate", "weight"))
    point = struct(col("period").cast("int").alias("period"), *value_columns)
    return (
        points.filter(col("period").between(2, DAILY.horizon))
        .groupBy(*keys)
        .agg(collect_list(point).alias("points"))
        .withColumn(
            "points",
            fill_missing_periods("points", DAILY.later_periods, ["rate", "weight"]),
        )
        .selectExpr(*keys, "points.rate AS rates", "points.weight AS weights")
    )


def forecast_daily_plans(
    plans: DataFrame, charges: DataFrame, prior_points: DataFrame, as_of: date
) -> Forecast:
    """Forecast 365 days from every plan's first payment, blending the pooled curves with the regional priors."""
    histories = materialize(build_billing_histories(plans, charges, as_of))
    scoring_set, model = run_concurrently(
        plans.sparkSession,
        lambda: ScoringSet(histories.drop("payments", "reached"), DAILY, COHORT_KEYS),
        lambda: materialize(train_pooled_curves(histories)),
    )
    return Forecast(scoring_set, model, points_to_curves(prior_points, ["region"]))
