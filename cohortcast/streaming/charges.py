"""Streaming jobs that process charge attempts.

Charges and their duplicates can arrive months late, and each charge must still be counted exactly once. A watermark
would drop late data, and without one Spark's state store would grow unbounded on the executors. These jobs therefore
keep their state in time-partitioned tables, so a micro-batch reads and rewrites only the affected partitions.
"""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    struct,
    to_date,
    try_divide,
    when,
)

from cohortcast.config import LEVELS, WEEKLY
from cohortcast.functions.calendar import (
    month_key,
    billing_period,
    period_start,
    week_key,
)
from cohortcast.functions.curves import or_zero
from cohortcast.operators.ledger import (
    is_payment,
    payments_to_spells,
    filter_tracked_charges,
    merge_spells,
)
from cohortcast.operators.relational import SkewAwareLookup, filter_bloom_matches
from cohortcast.plans.accounts import ChargeJournal
from cohortcast.runtime import materialize, run_concurrently
from cohortcast.sources.stored import Partition, StoredTable
from cohortcast.streaming.job import StreamJob


def _filter_tracked_payments(charges: DataFrame) -> DataFrame:
    return filter_tracked_charges(charges).filter(is_payment())


def _collection_metrics(condition: Column) -> list[Column]:
    """Return per-charge `attempts`, `payments` and `revenue` columns, which are zero unless `condition` is true."""
    return [
        when(condition, 1).otherwise(0).cast("long").alias("attempts"),
        when(condition & is_payment(), 1).otherwise(0).cast("long").alias("payments"),
        or_zero(when(condition, col("amount"))).alias("revenue"),
    ]


def _increment_totals(
    table: StoredTable, metrics: DataFrame, keys: Sequence[str], batch: str
) -> None:
    """Add a batch's metrics (all non-key columns) to the stored totals."""

    def sum_by_keys(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(
            *(F.sum(name).alias(name) for name in metrics.columns if name not in keys)
        )

    table.merge(sum_by_keys(metrics), sum_by_keys, batch)


def _append_side_output(
    table: StoredTable, charges: DataFrame, batch_df: DataFrame, batch: str
) -> None:
    """Append the full, deduplicated `batch_df` records for the given new charges to a side output."""
    table.append(
        SkewAwareLookup(charges.select("charge_id"), ["charge_id"])
        .join_to(batch_df, "left_semi")
        .distinct(),
        batch,
    )


class DeduplicatedChargeJob(StreamJob):
    """Base class for jobs that process each charge exactly once, regardless of duplicates or late arrival."""

    def __init__(self, charges: DataFrame, folder: str):
        super().__init__(charges, folder)
        self._journal = ChargeJournal(self.spark, folder)
        self._tables.append(self._journal.table)

    def update(self, batch_df: DataFrame, batch: str) -> None:
        self.post(self._journal.admit(batch_df, batch), batch_df, batch)

    @abstractmethod
    def post(self, new_charges: DataFrame, batch_df: DataFrame, batch: str) -> None:
        """Apply a batch's new charges to the stored tables. `batch_df` is the full micro-batch with all columns."""


class CohortRevenueJob(DeduplicatedChargeJob):
    """Aggregates attempts, payments and revenue by weekly cohort and first-year billing period.

    Charges with no matching subscription go to `quarantine`. The totals are partitioned by the calendar week in which
    a period starts, so current charges across all cohorts rewrite only the latest two partitions.
    """

    def __init__(self, charges: DataFrame, folder: str, subscriptions: DataFrame):
        super().__init__(charges, folder)
        joined_date = to_date("joined_at").alias("joined_date")
        tracked_subscriptions = subscriptions.filter(col("tracking_id").isNotNull())
        self._cohorts = tracked_subscriptions.select(
            "tracking_id", joined_date, "country", "network_operator"
        )
        self.totals = self._table("totals", "billing_week")
        self.quarantine = self._table("quarantine")

    def post(self, new_charges: DataFrame, batch_df: DataFrame, batch: str) -> None:
        lookup = SkewAwareLookup(
            filter_bloom_matches(self._cohorts, new_charges, ["tracking_id"]),
            ["tracking_id"],
        )
        joined_date = col("joined_date")
        period = billing_period(to_date("charged_at"), joined_date, WEEKLY)
        matched = lookup.join_to(new_charges.drop("network_operator"), "inner").filter(
            period.between(1, WEEKLY.horizon)
        )
        metrics = matched.select(
            week_key(period_start(joined_date, period, WEEKLY)).alias("billing_week"),
            week_key(joined_date).alias("joined_week"),
            "country",
            "network_operator",
            period.alias("period"),
            *_collection_metrics(lit(True)),
        )
        keys = ["billing_week", "joined_week", "country", "network_operator", "period"]
        run_concurrently(
            self.spark,
            lambda: _append_side_output(
                self.quarantine,
                lookup.join_to(new_charges, "left_anti"),
                batch_df,
                batch,
            ),
            lambda: _increment_totals(self.totals, metrics, keys, batch),
        )

    def result(self) -> DataFrame:
        return self.totals.read().drop("billing_week")


class OperatorBilling(DeduplicatedChargeJob):
    """Computes the daily collection rate per operator. Charges delayed by more than `grace_period` go to `late`.

    Lateness depends only on `charged_at` and `received_at`, so a backfill gives the same metrics as the live stream.
    """

    def __init__(
        self,
        charges: DataFrame,
        folder: str,
        grace_period: timedelta = timedelta(days=7),
    ):
        super().__init__(charges, folder)
        self._grace = grace_period
        self.days = self._table("days", "charged_week")
        self.late = self._table("late")

    def post(self, new_charges: DataFrame, batch_df: DataFrame, batch: str) -> None:
        is_late = col("received_at") > col("charged_at") + lit(self._grace)
        metrics = new_charges.select(
            week_key(to_date("charged_at")).alias("charged_week"),
            "network_operator",
            to_date("charged_at").alias("charged_on"),
            *_collection_metrics(~is_late),
            is_late.cast("long").alias("late_charges"),
        )
        run_concurrently(
            self.spark,
            lambda: _append_side_output(
                self.late, new_charges.filter(is_late), batch_df.filter(is_late), batch
            ),
            lambda: _increment_totals(
                self.days,
                metrics,
                ["charged_week", "network_operator", "charged_on"],
                batch,
            ),
        )

    def result(self) -> DataFrame:
        return self.days.read().select(
            *("network_operator", "charged_on", "attempts", "payments", "revenue"),
            try_divide("payments", "attempts").alias("success_rate"),
            "late_charges",
        )


class PaymentSpells(DeduplicatedChargeJob):
    """Sessionizes each ID's payments into spells with gaps of at most `max_gap`. Late payments can merge spells."""

    def __init__(
        self, charges: DataFrame, folder: str, max_gap: timedelta = timedelta(days=35)
    ):
        if max_gap < timedelta(days=1):
            raise ValueError(
                "payments are first summed by day, so the gap must be at least one day"
            )
        super().__init__(_filter_tracked_payments(charges), folder)
        self._max_gap = max_gap
        self.spells = self._table("spells", "last_paid_month")

    def post(self, new_charges: DataFrame, batch_df: DataFrame, batch: str) -> None:
        def with_last_paid_month(spells: DataFrame) -> DataFrame:
            return spells.withColumn("last_paid_month", month_key(col("last_paid_at")))

        def sessionize(spells: DataFrame) -> DataFrame:
            return with_last_paid_month(merge_spells(spells, self._max_gap))

        daily_spells = materialize(
            with_last_paid_month(payments_to_spells(new_charges))
        )
        self.spells.merge(
            daily_spells, sessionize, batch, self._months_within_reach(daily_spells)
        )

    def _months_within_reach(self, daily_spells: DataFrame) -> set[Partition]:
        """Return the partitions to rewrite: those with a spell ending at most `max_gap` before its ID's new payments."""
        lookback_start = F.min("first_paid_at") - lit(self._max_gap)
        existing_months = self.spells.partitions()
        if (
            not existing_months
            or (
                earliest_month := daily_spells.agg(month_key(lookback_start)).first()[0]
            )
            is None
        ):
            return set()
        recent_spells = self.spells.read(
            month for month in existing_months if int(month[0]) >= earliest_month
        )
        cutoffs = daily_spells.groupBy("tracking_id").agg(lookback_start.alias("reach"))
        return self.spells.partitions_of(
            recent_spells.join(cutoffs, "tracking_id").filter("last_paid_at >= reach")
        )

    def result(self) -> DataFrame:
        return self.spells.read().select(
            "tracking_id",
            to_date("first_paid_at").alias("first_paid_on"),
            to_date("last_paid_at").alias("last_paid_on"),
            "payments",
            "revenue",
        )


class InitialBillingJob(StreamJob):
    """Finds each subscription's first payment within `window` of sign-up, regardless of which event arrives first.

    `arrivals` stores both streams partitioned by month, and each batch is joined only to the months within its window.
    """

    def __init__(
        self,
        subscriptions: DataFrame,
        charges: DataFrame,
        folder: str,
        window: timedelta = timedelta(days=7),
    ):
        if window > timedelta(days=28):
            raise ValueError("the window may reach into the next month, but no further")
        signups = subscriptions.select("tracking_id", "joined_at", *LEVELS)
        super().__init__(
            signups.unionByName(
                _filter_tracked_payments(charges), allowMissingColumns=True
            ),
            folder,
        )
        self._window = window
        self.arrivals = self._table("arrivals", "month")
        self.initial_payments = self._table("initial_payments", "joined_month")

    def update(self, events: DataFrame, batch: str) -> None:
        events = materialize(events.distinct())
        event_time = coalesce("joined_at", "charged_at")
        window = lit(self._window)
        self.arrivals.append(events.withColumn("month", month_key(event_time)), batch)
        months = array(
            *map(month_key, (event_time - window, event_time, event_time + window))
        )
        candidates = self.arrivals.read(
            self.arrivals.partitions_of(events.select(explode(months).alias("month")))
        )
        payer_ids = _filter_tracked_payments(events).select("tracking_id").distinct()
        payer_signups = candidates.filter(col("joined_at").isNotNull()).join(
            payer_ids, "tracking_id", "left_semi"
        )
        matches = self._match(signups=events, payments=candidates).unionByName(
            self._match(signups=payer_signups, payments=events)
        )
        self.initial_payments.merge(self._earliest(matches), self._earliest, batch)

    def _match(self, signups: DataFrame, payments: DataFrame) -> DataFrame:
        joined_at = col("joined_at")
        charged_at = col("charged_at")
        lookup = SkewAwareLookup(
            signups.filter(joined_at.isNotNull()).select(
                "tracking_id", joined_at, *LEVELS
            ),
            ["tracking_id"],
        )
        return (
            lookup.join_to(_filter_tracked_payments(payments), "inner")
            .filter(charged_at.between(joined_at, joined_at + lit(self._window)))
            .select(
                "tracking_id",
                joined_at,
                *LEVELS,
                struct(charged_at, "charge_id", "amount").alias("payment"),
            )
        )

    @staticmethod
    def _earliest(matches: DataFrame) -> DataFrame:
        first_payments = matches.groupBy("tracking_id", "joined_at", *LEVELS).agg(
            F.min("payment").alias("payment")
        )
        return first_payments.withColumn("joined_month", month_key(col("joined_at")))

    def result(self) -> DataFrame:
        return self.initial_payments.read().select(
            "tracking_id",
            week_key(to_date("joined_at")).alias("joined_week"),
            *LEVELS,
            "payment.charge_id",
            col("payment.amount").alias("first_amount"),
            (col("payment.charged_at") - col("joined_at"))
            .cast("long")
            .alias("wait_seconds"),
        )
