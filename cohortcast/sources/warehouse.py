"""Readers for the Parquet input tables in a warehouse directory."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cohortcast import schemas
from cohortcast.config import Cadence
from cohortcast.sources.filesystem import Folder

log = logging.getLogger(__name__)

_TABLE_PREFIX = {"day": "daily", "week": "weekly", "month": "monthly"}


@dataclass(frozen=True)
class Warehouse:
    """A directory with one `<table>.parquet` file or subdirectory per table. Schemas are validated on read."""

    spark: SparkSession
    folder: str

    def raw(self, table_name: str) -> DataFrame:
        """Read all columns of a table without schema validation."""
        return self.spark.read.parquet(f"{self.folder}/{table_name}.parquet")

    def _read(self, table_name: str, schema: StructType) -> DataFrame:
        try:
            return schemas.conform_to_schema(self.raw(table_name), schema)
        except schemas.SchemaError as error:
            raise schemas.SchemaError(f"{table_name}: {error}") from None

    def subscribers(self, cadence: Cadence) -> DataFrame:
        """Read billed subscribers with their attributes and one payment column per period."""
        return self._read(
            f"{_TABLE_PREFIX[cadence.name]}_subscribers",
            schemas.training_extract_schema(cadence),
        )

    def priors(self, cadence: Cadence) -> DataFrame:
        """Read the expert prior curve and weights per region, or an empty DataFrame if the optional table is absent."""
        return self._read_priors(
            f"{_TABLE_PREFIX[cadence.name]}_priors", schemas.priors(cadence)
        )

    def daily_prior_points(self) -> DataFrame:
        """Read the priors for daily plans, stored in long format with one row per region and period."""
        return self._read_priors("daily_priors", schemas.PRIOR_POINTS)

    def _read_priors(self, table_name: str, schema: StructType) -> DataFrame:
        if Folder(self.spark, self.folder).holds(f"{table_name}.parquet"):
            return self._read(table_name, schema)
        log.warning(
            "%s has no %s, so forecasts have no regional source",
            self.folder,
            table_name,
        )
        return schemas.create_empty_df(self.spark, schema)

    def costs(self) -> DataFrame:
        """Read observed revenue shares with their delivery dates."""
        return self._read("payout_costs", schemas.COST_DELIVERIES)

    def signups(self) -> DataFrame:
        """Read reported weekly sign-up counts, including unbilled sign-ups."""
        return self._read("signup_counts", schemas.SIGNUP_COUNTS)

    def extract_lines(self) -> DataFrame:
        """Read the raw lines of staged extract files."""
        return self._read("extract_lines", schemas.EXTRACT_LINES)

    def curve_loads(self) -> DataFrame:
        """Read the curve points that previous runs loaded into the serving tables."""
        return self._read("curve_loads", schemas.CURVE_LOADS)

    def subscriptions(self) -> DataFrame:
        """Read sign-ups from the billing ledger, one row per tracking ID."""
        return self._read("ledger_subscriptions", schemas.SUBSCRIPTIONS)

    def charges(self) -> DataFrame:
        """Read charge attempts from the billing ledger, including late-arriving and duplicate records."""
        return self._read("ledger_charges", schemas.CHARGES)
