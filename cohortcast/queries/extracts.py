"""Reports that stage, import, reshape and validate subscriber extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cohortcast import schemas
from cohortcast.config import MONTHLY, WEEKLY, Cadence
from cohortcast.functions.calendar import first_scoring_day, iso_week_key
from cohortcast.functions.payments import known_periods, total_paid
from cohortcast.operators import extracts, quality
from cohortcast.operators.outages import find_outages
from cohortcast.plans import staging
from cohortcast.queries.common import AS_OF, RUN_DATE, run_both_cadences, open_warehouse
from cohortcast.runtime import new_scratch_path


def extract_training_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage both training extracts as snapshots at `AS_OF`, then read them back and summarize each row."""
    warehouse = open_warehouse(spark, data_dir)
    folder = new_scratch_path(spark, "extracts")

    def stage_extract(cadence: Cadence) -> DataFrame:
        staged_df = staging.StagedExtracts(spark, folder, cadence).stage_training(
            warehouse.subscribers(cadence), AS_OF
        )
        return staged_df.select(
            "tracking_id",
            "joined_date",
            col(cadence.vintage_column).alias("vintage"),
            *schemas.ATTRIBUTES,
            col(cadence.first_payment).alias("first_amount"),
            known_periods(cadence).alias("known_periods"),
            total_paid(cadence).alias("total_amount"),
        )

    return run_both_cadences(spark, stage_extract)


def extract_scoring_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage subscribers who joined in the last four full weeks before the run date, and read them back."""
    warehouse = open_warehouse(spark, data_dir)
    folder = new_scratch_path(spark, "extracts")

    def stage_extract(cadence: Cadence) -> DataFrame:
        staged_df = staging.StagedExtracts(spark, folder, cadence).stage_scoring(
            warehouse.subscribers(cadence), RUN_DATE
        )
        return staged_df.select(
            lit(AS_OF).alias("as_of"),
            lit(iso_week_key(first_scoring_day(AS_OF)))
            .cast("long")
            .alias("first_week"),
            lit(iso_week_key(AS_OF)).cast("long").alias("last_week"),
            "tracking_id",
            col(cadence.vintage_column).alias("vintage"),
            *schemas.ATTRIBUTES,
            col(cadence.first_payment).alias("first_amount"),
        )

    return run_both_cadences(spark, stage_extract)


def import_staged_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import raw extract lines into typed tables and a quarantine table, and return each line's status."""
    return staging.import_lines(
        open_warehouse(spark, data_dir).extract_lines(),
        new_scratch_path(spark, "import"),
    )


def staged_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each staged file. Details of invalid lines are stored but omitted from the returned DataFrame."""
    results_df = staging.check_files(
        open_warehouse(spark, data_dir).extract_lines(),
        new_scratch_path(spark, "file-check"),
    )
    return results_df.drop("offending_line", "offending_text", "reason")


def late_bill_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shift each weekly subscriber's payments to earlier periods to close the gaps left by missed weeks."""
    shifted_df = extracts.shift_late_bills(
        open_warehouse(spark, data_dir).subscribers(WEEKLY), WEEKLY
    )
    return shifted_df.selectExpr(
        "tracking_id", WEEKLY.vintage_column, *WEEKLY.payment_columns
    )


def payments_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot monthly subscribers to one row per billing period, with cumulative revenue."""
    return extracts.payments_long(
        open_warehouse(spark, data_dir).subscribers(MONTHLY), MONTHLY
    )


def vintage_calendar_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the stored vintage with the expected vintage for each signup date."""
    warehouse = open_warehouse(spark, data_dir)
    return run_both_cadences(
        spark,
        lambda cadence: quality.audit_vintages(warehouse.subscribers(cadence), cadence),
    )


def extract_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each vintage for data quality issues that would distort training or reports."""
    warehouse = open_warehouse(spark, data_dir)
    return run_both_cadences(
        spark,
        lambda cadence: quality.profile_quality(
            warehouse.subscribers(cadence), cadence
        ),
    )


def repeated_id_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write deduplicated subscribers, quarantine conflicting rows and report the duplicate ids."""
    warehouse = open_warehouse(spark, data_dir)
    folder = new_scratch_path(spark, "unique-ids")
    return run_both_cadences(
        spark,
        lambda cadence: staging.quarantine_duplicate_ids(
            warehouse.subscribers(cadence), folder, cadence
        ),
    )


def collection_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find calendar weeks in which an operator had a billing outage, which training would mistake for churn."""
    return find_outages(open_warehouse(spark, data_dir).subscribers(WEEKLY))


def unify_advertiser_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the tables with normalized advertiser names and return the mapping from spelling to canonical name."""
    return staging.normalize_advertisers(
        open_warehouse(spark, data_dir), new_scratch_path(spark, "unified-names")
    )
