"""Streaming tests for late, duplicate and out-of-order data, and recovery from mid-batch crashes."""

from datetime import date

import pytest

from cohortcast import schemas
from cohortcast.config import MONTHLY
from cohortcast.operators.models import model_to_long
from cohortcast.operators.training import train_curves
from cohortcast.plans.modelling import train
from cohortcast.runtime import run_concurrently
from cohortcast.sources.model_store import ModelStore
from cohortcast.sources.stored import StoredTable
from cohortcast.streaming.charges import (
    CohortRevenueJob,
    InitialBillingJob,
    OperatorBilling,
    PaymentSpells,
)
from cohortcast.streaming.job import Inbox
from cohortcast.streaming.subscribers import ModelUpdateJob, SubscriberScoringJob
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    make_charge,
    make_df,
    collect_sorted,
    stopping_before,
    subscribers,
    make_subscription,
)
from tests.worked_example import SCORING, TRAINING


@pytest.fixture
def inbox(spark, folder):
    """Return a factory that creates a Parquet stream and a function for writing rows to its source."""

    def make_stream(schema, name="inbox"):
        source = Inbox(spark, f"{folder}/{name}", schema)
        return source.stream(), lambda *rows: source.deliver(
            make_df(spark, schema, rows)
        )

    return make_stream


def stop_and_resume(make_job, table_name):
    with stopping_before(table_name):
        make_job().catch_up()
    job = make_job()
    job.catch_up()
    return job


def test_cohort_revenue_drops_late_duplicates_and_quarantines_unmatched_charges(
    spark, folder, inbox
):
    stream, write_rows = inbox(schemas.CHARGES)
    subscriptions_df = make_df(
        spark, schemas.SUBSCRIPTIONS, [make_subscription("a", "2021-01-03 12:00")]
    )
    matched_charge = make_charge(1, "a", "2021-01-03", 2.0)
    unmatched_charge = make_charge(2, "untracked", "2021-01-04", 9.0)
    write_rows(matched_charge, unmatched_charge)
    CohortRevenueJob(stream, folder, subscriptions_df).catch_up()
    write_rows(
        matched_charge,
        unmatched_charge,
        make_charge(3, "a", "2021-01-09", -0.5),
        make_charge(4, None, "2021-01-09", 1.0),
    )
    job = stop_and_resume(
        lambda: CohortRevenueJob(stream, folder, subscriptions_df), "totals"
    )
    assert collect_sorted(job.result()) == [(202053, "AA", "o1", 1, 2, 1, 1.5)]
    assert collect_sorted(job.quarantine.read(), "charge_id") == [(2,), (4,)]


def test_operator_billing_routes_charges_over_a_week_late_to_side_output(
    spark, folder, inbox
):
    stream, write_rows = inbox(schemas.CHARGES)
    late_charge = make_charge(1, "a", "2021-03-10", 2.0, received="2021-03-17 00:00:01")
    write_rows(
        late_charge,
        late_charge,
        make_charge(2, None, "2021-03-10", 3.0, received="2021-03-17"),
        make_charge(3, "a", "2021-03-10", 0.0),
    )
    job = stop_and_resume(lambda: OperatorBilling(stream, folder), "days")
    assert collect_sorted(job.result()) == [
        ("o1", date(2021, 3, 10), 2, 1, 3.0, 0.5, 1)
    ]
    assert collect_sorted(job.late.read(), "charge_id") == [(1,)]


def test_single_charge_rewrites_one_partition_and_only_side_outputs_keep_reply(
    spark, folder, inbox
):
    stream, write_rows = inbox(schemas.CHARGES)
    subscriptions_df = make_df(
        spark, schemas.SUBSCRIPTIONS, [make_subscription("a", "2021-01-04")]
    )
    revenue_job = CohortRevenueJob(stream, f"{folder}/revenue", subscriptions_df)
    billing_job = OperatorBilling(stream, f"{folder}/billing")
    unmatched_charge = {
        **make_charge(9, "untracked", "2021-01-05", 1.0, received="2021-02-01"),
        "reply": "a made-up reply",
    }
    initial_batch = [
        unmatched_charge,
        unmatched_charge,
        *(make_charge(month, "a", f"2021-0{month}-05", 1.0) for month in (1, 2, 3)),
    ]
    for charges in (initial_batch, [make_charge(4, "a", "2021-03-06", 1.0)]):
        write_rows(*charges)
        run_concurrently(spark, revenue_job.catch_up, billing_job.catch_up)
    for table in (revenue_job.totals, billing_job.days):
        version_by_week = {
            path[-6:]: path.split("/")[-2] for path in table.data_folders()
        }
        assert version_by_week == {
            "202101": "version=1",
            "202105": "version=1",
            "202109": "version=2",
        }
    assert (
        collect_sorted(revenue_job.quarantine.read(), "reply")
        == collect_sorted(billing_job.late.read(), "reply")
        == [(unmatched_charge["reply"],)]
    )
    assert (
        "reply"
        not in StoredTable.find(spark, f"{folder}/revenue/journal").read().columns
    )


def test_replaying_committed_batch_is_idempotent(spark, folder, inbox):
    class CrashAfterWriteJob(OperatorBilling):
        def update(self, df, batch):
            super().update(df, batch)
            raise SimulatedCrash("killed after writing")

    stream, write_rows = inbox(schemas.CHARGES)
    write_rows(make_charge(1, "a", "2021-03-10", 2.0))
    with pytest.raises(Exception, match="killed after writing"):
        CrashAfterWriteJob(stream, folder).catch_up()
    write_rows(make_charge(1, "a", "2021-03-10", 2.0))
    job = OperatorBilling(stream, folder)
    job.catch_up()
    assert collect_sorted(job.result(), "attempts", "revenue") == [(1, 2.0)]


def test_compaction_between_batches_does_not_drop_or_duplicate_rows(
    spark, folder, inbox
):
    class FrequentCompactionJob(OperatorBilling):
        seal_every = 2

    stream, write_rows = inbox(schemas.CHARGES)
    charges = [
        make_charge(charge_id, "a", "2021-03-01", 1.0, received="2021-03-10")
        for charge_id in range(3)
    ]
    for charge in charges[:2]:
        write_rows(charge)
        FrequentCompactionJob(stream, folder).catch_up()
    write_rows(*charges)
    job = stop_and_resume(lambda: FrequentCompactionJob(stream, folder), "late")
    assert collect_sorted(job.result(), "late_charges") == [(3,)]
    assert collect_sorted(job.late.read(), "charge_id") == [(0,), (1,), (2,)]
    assert (job.late.batches(), len(job.late.data_folders())) == (["2"], 2)


def test_late_payment_merges_spells_without_rewriting_old_partitions(
    spark, folder, inbox
):
    stream, write_rows = inbox(schemas.CHARGES)
    write_rows(
        *(
            make_charge(charge_id, "a", day, 1.0)
            for charge_id, day in enumerate(["2020-06-01", "2021-01-01", "2021-03-12"])
        )
    )
    first_run = PaymentSpells(stream, folder)
    first_run.catch_up()
    assert first_run.result().count() == 3
    write_rows(
        make_charge(9, "a", "2021-02-05", 4.0),
        make_charge(8, "very late", "2020-01-01", 1.0),
    )
    job = stop_and_resume(lambda: PaymentSpells(stream, folder), "spells")
    assert collect_sorted(job.result()) == [
        ("a", date(2020, 6, 1), date(2020, 6, 1), 1, 1.0),
        ("a", date(2021, 1, 1), date(2021, 3, 12), 3, 6.0),
        ("very late", date(2020, 1, 1), date(2020, 1, 1), 1, 1.0),
    ]
    assert (
        f"{folder}/spells/version=1/last_paid_month=202006" in job.spells.data_folders()
    )


def test_initial_billing_joins_streams_regardless_of_arrival_order(
    spark, folder, inbox
):
    signup_stream, write_signups = inbox(schemas.SUBSCRIPTIONS, "signups")
    charge_stream, write_charges = inbox(schemas.CHARGES, "charges")
    write_charges(
        make_charge(1, "charged first", "2021-02-07", 1.0),
        make_charge(5, "joined first", "2021-02-03", 2.0),
    )
    write_signups(make_subscription("joined first", "2021-01-31"))
    InitialBillingJob(signup_stream, charge_stream, folder).catch_up()
    write_signups(
        make_subscription("charged first", "2021-01-31"),
        make_subscription("too slow", "2021-01-31"),
    )
    InitialBillingJob(signup_stream, charge_stream, folder).catch_up()
    write_charges(
        make_charge(4, "joined first", "2021-02-03", 3.0),
        make_charge(6, "too slow", "2021-02-07 00:00:01", 1.0),
    )
    job = stop_and_resume(
        lambda: InitialBillingJob(signup_stream, charge_stream, folder),
        "initial_payments",
    )
    assert collect_sorted(job.result(), "tracking_id", "charge_id", "wait_seconds") == [
        ("charged first", 1, 7 * 86400),
        ("joined first", 4, 3 * 86400),
    ]


def test_incremental_model_matches_full_retrain(spark, folder, inbox):
    def assert_matches_retrained_model(job, rows):
        retrained_model = train_curves(subscribers(spark, MONTHLY, rows), MONTHLY)
        assert_same_rows(model_to_long(job.result()), model_to_long(retrained_model))

    stream, write_rows = inbox(schemas.training_extract_schema(MONTHLY))
    store = ModelStore(spark, f"{folder}/models")
    write_rows(*TRAINING[:-1])
    job = ModelUpdateJob(stream, folder, MONTHLY, store)
    job.catch_up()
    assert_matches_retrained_model(job, TRAINING[:-1])
    write_rows(TRAINING[-1], TRAINING[0])
    assert_matches_retrained_model(
        stop_and_resume(
            lambda: ModelUpdateJob(stream, folder, MONTHLY, store), "month"
        ),
        [*TRAINING, TRAINING[0]],
    )


def test_each_input_row_is_scored_exactly_once(spark, folder, inbox):
    model = train(subscribers(spark, MONTHLY, TRAINING), f"{folder}/models", MONTHLY)
    stream, write_rows = inbox(schemas.scoring_extract_schema(MONTHLY))
    write_rows(SCORING[0], SCORING[2])
    query = SubscriberScoringJob(stream, folder, MONTHLY, model, None).start(
        every="1 second"
    )
    query.processAllAvailable()
    query.stop()
    write_rows(SCORING[0], SCORING[3])
    job = stop_and_resume(
        lambda: SubscriberScoringJob(stream, folder, MONTHLY, model, None), "scores"
    )
    assert collect_sorted(job.result(), "tracking_id", "deepest_source") == [
        ("p1", 3),
        ("p1", 3),
        ("p3", 1),
        ("p4", None),
    ]
