"""Jobs that prepare subscribers for training and scoring: staging extracts, importing raw files, deduplicating ids."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cohortcast import schemas
from cohortcast.config import SERVED_CADENCES, Cadence
from cohortcast.functions.calendar import last_sunday
from cohortcast.operators import staged_lines
from cohortcast.operators.extracts import (
    snapshot_as_of,
    filter_recent_subscribers,
    require_identity,
)
from cohortcast.operators.names import build_canonical_name_map, with_canonical_names
from cohortcast.operators.quality import deduplicate_subscribers
from cohortcast.operators.relational import SkewAwareLookup
from cohortcast.runtime import materialize, map_concurrently
from cohortcast.sources.formats import GZIP_EXTRACT, FileFormat
from cohortcast.sources.stored import StoredTable
from cohortcast.sources.warehouse import Warehouse

_TABLES_WITH_ADVERTISERS = (
    "weekly_subscribers",
    "monthly_subscribers",
    "payout_costs",
    "signup_counts",
)


class StagedExtracts:
    """The staged `training` and `scoring` extracts for one cadence.

    Staging fails on a missing column, a type mismatch or a missing subscriber identifier, leaving the existing
    extract unchanged.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        cadence: Cadence,
        file_format: FileFormat = GZIP_EXTRACT,
    ):
        self.cadence = cadence
        self.training = StoredTable(
            spark, f"{folder}/{cadence.name}/training", file_format
        )
        self.scoring = StoredTable(
            spark, f"{folder}/{cadence.name}/scoring", file_format
        )

    def stage_training(self, subscribers: DataFrame, as_of: date) -> DataFrame:
        """Stage a snapshot of subscribers and payments as of the given date, and read it back."""
        conformed_df = schemas.conform_to_schema(
            subscribers, schemas.training_extract_schema(self.cadence)
        )
        return self.training.replace(
            require_identity(
                snapshot_as_of(conformed_df, self.cadence, as_of), self.cadence
            )
        )

    def stage_scoring(self, subscribers: DataFrame, run_date: date) -> DataFrame:
        """Stage subscribers who joined in the last four full weeks before `run_date`, and read them back.

        Recent subscribers tend to be concentrated in a few input files, and each later expands to about a hundred
        values. Repartition to one file per core so that a single task does not write nearly the entire forecast.
        """
        conformed_df = schemas.conform_to_schema(
            subscribers,
            schemas.scoring_extract_schema(self.cadence),
            keep=["joined_date"],
        )
        recent_df = filter_recent_subscribers(
            conformed_df, self.cadence, last_sunday(run_date)
        )
        num_partitions = subscribers.sparkSession.sparkContext.defaultParallelism
        return self.scoring.replace(
            require_identity(recent_df, self.cadence).repartition(num_partitions)
        )


def _store_all(spark: SparkSession, folder: str, outputs: dict[str, DataFrame]) -> None:
    map_concurrently(
        spark,
        lambda name: StoredTable(spark, f"{folder}/{name}").replace(outputs[name]),
        outputs,
    )


def import_lines(lines: DataFrame, folder: str) -> DataFrame:
    """Parse raw lines into `week` and `month` tables, send malformed ones to `quarantine`, and report on each line."""
    parsed_df = materialize(staged_lines.parse_lines(lines))
    typed_dfs = {
        cadence.name: staged_lines.get_typed_subscribers(parsed_df, cadence)
        for cadence in SERVED_CADENCES
    }
    _store_all(
        lines.sparkSession,
        folder,
        {**typed_dfs, "quarantine": staged_lines.get_malformed_lines(parsed_df)},
    )
    return staged_lines.build_line_report(parsed_df)


def check_files(lines: DataFrame, folder: str) -> DataFrame:
    """Write file validation results to `verdicts` and return them, with each rejected file's first invalid line."""
    results_df = staged_lines.validate_files(staged_lines.parse_lines(lines))
    return StoredTable(lines.sparkSession, f"{folder}/verdicts").replace(results_df)


def quarantine_duplicate_ids(
    subscribers: DataFrame, folder: str, cadence: Cadence
) -> DataFrame:
    """Write a cadence's deduplicated `clean` table and its `quarantine` table, and return a duplicate id report."""
    dedup_result = deduplicate_subscribers(subscribers)
    outputs = {"clean": dedup_result.clean, "quarantine": dedup_result.quarantine}
    _store_all(subscribers.sparkSession, f"{folder}/{cadence.name}", outputs)
    return dedup_result.report


def normalize_advertisers(warehouse: Warehouse, folder: str) -> DataFrame:
    """Write the `advertiser_names` mapping from each spelling to its canonical name, and read it back.

    Also write normalized copies of the four tables that reference advertisers to `folder`, keeping their table names
    and all other columns unchanged.
    """
    name_map = build_canonical_name_map(
        map(warehouse.subscribers, SERVED_CADENCES),
        warehouse.costs(),
        warehouse.signups(),
    )
    stored_map = StoredTable(warehouse.spark, f"{folder}/advertiser_names").replace(
        name_map
    )
    count_expr = "subscriber_rows + cost_rows + signup_rows AS spelling_rows"
    lookup = SkewAwareLookup(
        stored_map.selectExpr("advertiser", "unified_name", count_expr),
        ["advertiser"],
        row_counts="spelling_rows",
    )
    normalized_dfs = {
        table: with_canonical_names(warehouse.raw(table), lookup)
        for table in _TABLES_WITH_ADVERTISERS
    }
    _store_all(warehouse.spark, folder, normalized_dfs)
    return stored_map
