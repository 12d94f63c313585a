"""Reports that load the serving tables from historical deliveries and audit those deliveries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cohortcast.config import Cadence
from cohortcast.operators import deliveries
from cohortcast.plans.serving import (
    CostTable,
    CurveTables,
    LatestCurves,
    get_delivery_days,
)
from cohortcast.queries.common import run_both_cadences, open_warehouse
from cohortcast.runtime import new_scratch_path

# Loads before this date are merged in a single batch; the rest are merged one day at a time.
DAILY_MERGES_FROM = date(2021, 3, 1)


def publish_curve_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each cadence's last two loads in order and return the current tables, which keep only the latest."""
    loads = open_warehouse(spark, data_dir).curve_loads()
    serving_dir = new_scratch_path(spark, "serving")

    def publish(cadence: Cadence) -> DataFrame:
        tables = CurveTables(spark, serving_dir, cadence)
        lines = deliveries.filter_by_cadence(loads, cadence)
        for load_date in get_delivery_days(lines, "loaded_on")[-2:]:
            tables.publish(
                deliveries.deduplicate_load_lines(
                    lines.filter(col("loaded_on") == load_date)
                )
            )
        return tables.current.read()

    return run_both_cadences(spark, publish)


def archive_curve_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all earlier loads, then the latest, and return the deduplicated history of published values."""
    loads = open_warehouse(spark, data_dir).curve_loads()
    serving_dir = new_scratch_path(spark, "serving")

    def archive(cadence: Cadence) -> DataFrame:
        tables = CurveTables(spark, serving_dir, cadence)
        lines = deliveries.filter_by_cadence(loads, cadence)
        load_dates = get_delivery_days(lines, "loaded_on")
        for batch_dates in (load_dates[:-1], load_dates[-1:]):
            tables.archive(
                deliveries.deduplicate_load_lines(
                    lines.filter(col("loaded_on").isin(batch_dates))
                )
            )
        return tables.history.read()

    return run_both_cadences(spark, archive)


def curve_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the loads and return the resulting table, which keeps the latest record for each curve point."""
    loads = open_warehouse(spark, data_dir).curve_loads()
    table = LatestCurves(spark, new_scratch_path(spark, "serving"))
    loaded_on = col("loaded_on")
    table.merge(loads.filter(loaded_on < DAILY_MERGES_FROM))
    for load_date in get_delivery_days(
        loads.filter(loaded_on >= DAILY_MERGES_FROM), "loaded_on"
    ):
        table.merge(loads.filter(loaded_on == load_date))
    return table.read()


def load_cost_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the revenue share deliveries incrementally and return the deduplicated cost table."""
    costs = open_warehouse(spark, data_dir).costs()
    table = CostTable(spark, new_scratch_path(spark, "serving"))
    for delivery_date in get_delivery_days(costs, "delivered_on"):
        table.load(costs.filter(col("delivered_on") == delivery_date))
    return table.read()


def curve_load_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each load for duplicate, incomplete or inconsistent curves."""
    return deliveries.check_loads(open_warehouse(spark, data_dir).curve_loads())


def curve_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each published curve changed between consecutive loads."""
    return deliveries.curve_revisions(open_warehouse(spark, data_dir).curve_loads())


def curve_validity_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each curve point, with the date range in which each value was served."""
    return deliveries.validity_intervals(open_warehouse(spark, data_dir).curve_loads())


def latest_carrier_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each network operator's latest published curve, for comparing operators within a country."""
    return deliveries.latest_operator_curves(
        open_warehouse(spark, data_dir).curve_loads()
    )


def published_curve_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each cohort's first published rates with its actual revenue."""
    warehouse = open_warehouse(spark, data_dir)
    loads = warehouse.curve_loads()
    return run_both_cadences(
        spark,
        lambda cadence: deliveries.first_publication_accuracy(
            loads, warehouse.subscribers(cadence), cadence
        ),
    )


def value_at_join_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each subscriber's value from the segment's published curve as of the sign-up date."""
    warehouse = open_warehouse(spark, data_dir)
    loads = warehouse.curve_loads()
    return run_both_cadences(
        spark,
        lambda cadence: deliveries.value_at_join_day(
            loads, warehouse.subscribers(cadence), cadence
        ),
    )
