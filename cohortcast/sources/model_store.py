"""Versioned storage for trained models."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cohortcast.config import DEFAULT_MODEL_NAME, Cadence
from cohortcast.sources.stored import StoredTable


@dataclass(frozen=True)
class ModelStore:
    """Stores models under `<folder>/<name>/<run week or 'current'>/<cadence>`, partitioned by depth.

    Saving a model never affects models with a different name, run week or cadence.
    """

    spark: SparkSession
    folder: str
    name: str = DEFAULT_MODEL_NAME

    def _path(self, cadence: Cadence, run_week: int | None) -> str:
        return f"{self.folder}/{self.name}/{run_week or 'current'}/{cadence.name}"

    def _table(self, cadence: Cadence, run_week: int | None) -> StoredTable:
        return StoredTable(
            self.spark, self._path(cadence, run_week), partition_by=["depth"]
        )

    def priors(self, cadence: Cadence, run_week: int | None = None) -> StoredTable:
        """Return the regional priors table for a model with learned weights, stored beside it in `<cadence>-priors`."""
        return StoredTable(self.spark, f"{self._path(cadence, run_week)}-priors")

    def save(
        self, model: DataFrame, cadence: Cadence, run_week: int | None = None
    ) -> DataFrame:
        """Save a model atomically and return it as read back from storage."""
        return self._table(cadence, run_week).replace(model)

    def load(self, cadence: Cadence, run_week: int | None = None) -> DataFrame:
        return self._table(cadence, run_week).read()
