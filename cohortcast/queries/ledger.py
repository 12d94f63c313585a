"""Reports on the billing ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortcast.config import DAILY, MONTHLY, WEEKLY, Cadence
from cohortcast.operators import ledger, reports
from cohortcast.operators.billing_audit import audit_billing
from cohortcast.operators.daily_value import forecast_daily_plans
from cohortcast.operators.models import model_to_long
from cohortcast.plans.accounts import AccountTotalsTable
from cohortcast.queries.common import AS_OF, DATA_END, RUN_DATE, open_warehouse
from cohortcast.runtime import new_scratch_path
from cohortcast.sources.warehouse import Warehouse


def ledger_payment_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge charges into each subscriber's revenue to date in quarterly batches, and return the resulting table."""
    account_totals = AccountTotalsTable(spark, new_scratch_path(spark, "accounts"))
    account_totals.merge_quarters(open_warehouse(spark, data_dir).charges())
    return account_totals.read()


def _build_extract(warehouse: Warehouse, cadence: Cadence) -> DataFrame:
    subscriptions = ledger.filter_plans_by_cadence(warehouse.subscriptions(), cadence)
    return ledger.build_ledger_extract(
        subscriptions, warehouse.charges(), cadence, AS_OF
    )


def ledger_weekly_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a weekly training extract of all paying, non-monthly ledger subscriptions at the as-of date."""
    return _build_extract(open_warehouse(spark, data_dir), WEEKLY)


def ledger_monthly_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a monthly training extract of the paying ledger subscriptions excluded from the weekly extract."""
    return _build_extract(open_warehouse(spark, data_dir), MONTHLY)


def ledger_billing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each subscription's unattempted, unpaid and overcharged periods, and charges outside any due period."""
    warehouse = open_warehouse(spark, data_dir)
    return audit_billing(
        warehouse.subscriptions(), warehouse.charges(), before=RUN_DATE
    )


def train_daily_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train 365-day curves for daily subscriptions directly from the ledger."""
    warehouse = open_warehouse(spark, data_dir)
    return model_to_long(
        ledger.train_daily_curves(
            warehouse.subscriptions(), warehouse.charges(), DATA_END
        )
    )


def daily_segment_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return first-year revenue, subscriber count and revenue share for daily plans by sign-up date and segment."""
    warehouse = open_warehouse(spark, data_dir)
    subscriptions = ledger.filter_plans_by_cadence(warehouse.subscriptions(), DAILY)
    forecast = forecast_daily_plans(
        subscriptions, warehouse.charges(), warehouse.daily_prior_points(), DATA_END
    )
    return reports.segment_value(forecast, warehouse.costs())


def subscription_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate subscription survival by week, treating active subscriptions as right-censored."""
    return ledger.life_table(
        ledger.subscription_terms(
            open_warehouse(spark, data_dir).subscriptions(), DATA_END
        )
    )
