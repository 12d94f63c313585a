"""Streaming jobs, each backfilled from the warehouse tables in several batches with a restart between batches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cohortcast import schemas
from cohortcast.config import MONTHLY, WEEKLY
from cohortcast.operators.models import model_to_long
from cohortcast.plans.modelling import train
from cohortcast.queries.common import open_warehouse
from cohortcast.runtime import new_scratch_path
from cohortcast.sources.model_store import ModelStore
from cohortcast.sources.warehouse import Warehouse
from cohortcast.streaming.charges import (
    CohortRevenueJob,
    InitialBillingJob,
    OperatorBilling,
    PaymentSpells,
)
from cohortcast.streaming.job import Inbox, StreamJob, backfill
from cohortcast.streaming.subscribers import ModelUpdateJob, SubscriberScoringJob


def _backfill_charges(
    warehouse: Warehouse, job_factory: Callable[[DataFrame, str], StreamJob]
) -> DataFrame:
    work_dir = new_scratch_path(warehouse.spark, "stream")
    source = Inbox(warehouse.spark, f"{work_dir}/inbox", schemas.CHARGES)
    return backfill(
        job_factory(source.stream(), work_dir),
        {source: (warehouse.charges(), "received_at")},
    )


def stream_subscriber_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score weekly subscribers as they arrive, using the stored model and the priors."""
    warehouse = open_warehouse(spark, data_dir)
    work_dir = new_scratch_path(spark, "stream")
    subscribers = warehouse.subscribers(WEEKLY)
    model = train(subscribers, f"{work_dir}/models", WEEKLY)
    source = Inbox(spark, f"{work_dir}/inbox", schemas.scoring_extract_schema(WEEKLY))
    job = SubscriberScoringJob(
        source.stream(), work_dir, WEEKLY, model, warehouse.priors(WEEKLY)
    )
    return backfill(job, {source: (subscribers, "joined_date")})


def stream_model_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the monthly model as subscribers arrive and return the latest stored version."""
    work_dir = new_scratch_path(spark, "stream")
    source = Inbox(spark, f"{work_dir}/inbox", schemas.training_extract_schema(MONTHLY))
    job = ModelUpdateJob(
        source.stream(), work_dir, MONTHLY, ModelStore(spark, f"{work_dir}/models")
    )
    return model_to_long(
        backfill(
            job,
            {
                source: (
                    open_warehouse(spark, data_dir).subscribers(MONTHLY),
                    "joined_date",
                )
            },
        )
    )


def stream_cohort_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate actual revenue by cohort and period, handling late-arriving and duplicate charges."""
    warehouse = open_warehouse(spark, data_dir)
    subscriptions = warehouse.subscriptions()
    return _backfill_charges(
        warehouse,
        lambda charges, work_dir: CohortRevenueJob(charges, work_dir, subscriptions),
    )


def stream_operator_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each operator's daily collection rate, counting charges reported over a week late separately."""
    return _backfill_charges(open_warehouse(spark, data_dir), OperatorBilling)


def stream_payment_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each subscriber's payments into continuous spells to distinguish lapses from late billing."""
    return _backfill_charges(open_warehouse(spark, data_dir), PaymentSpells)


def stream_initial_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the sign-up and charge streams to find each subscriber's first payment."""
    warehouse = open_warehouse(spark, data_dir)
    work_dir = new_scratch_path(spark, "stream")
    signups = Inbox(spark, f"{work_dir}/signup-inbox", schemas.SUBSCRIPTIONS)
    charges = Inbox(spark, f"{work_dir}/charge-inbox", schemas.CHARGES)
    history = {
        signups: (warehouse.subscriptions(), "joined_at"),
        charges: (warehouse.charges(), "received_at"),
    }
    return backfill(
        InitialBillingJob(signups.stream(), charges.stream(), work_dir), history
    )
