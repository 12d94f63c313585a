"""Serving tables for dashboards and bidding systems, and the jobs that load them."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cohortcast import schemas
from cohortcast.config import COHORT_KEYS, Cadence
from cohortcast.functions.curves import parse_period_label
from cohortcast.operators.deliveries import POINT_KEYS, last_loaded
from cohortcast.operators.payouts import payout_changes
from cohortcast.runtime import materialize
from cohortcast.sources.files import read_costs
from cohortcast.sources.stored import Partition, StoredTable


def get_delivery_days(deliveries: DataFrame, date_column: str) -> list[date]:
    """Return the distinct delivery dates in ascending order."""
    return sorted(row[0] for row in deliveries.select(date_column).distinct().collect())


class CurveTables:
    """Serving tables for one cadence: the `current` curves and a `history` of all published values."""

    def __init__(self, spark: SparkSession, folder: str, cadence: Cadence):
        def open_table(name: str) -> StoredTable:
            path = f"{folder}/curves/{cadence.name}/{name}"
            return StoredTable(
                spark, path, partition_by=["vintage"], schema=schemas.CURVE_POINTS
            )

        self.current = open_table("current")
        self.history = open_table("history")

    def publish(self, points: DataFrame) -> None:
        """Overwrite the current table with `points` (one row per point) and archive both the old and new rows.

        Readers see the previous version until the new one is committed. If interrupted, publish again to finish.
        """
        self._archive_current(self.current.read())
        conformed_df = materialize(
            schemas.conform_to_schema(points, schemas.CURVE_POINTS)
        )
        self.current.replace(
            conformed_df.orderBy(*COHORT_KEYS, parse_period_label("period_label"))
        )
        self._archive_current(conformed_df)

    def archive(
        self,
        points: DataFrame,
        batch: str | None = None,
        vintages: Iterable[Partition] | None = None,
    ) -> None:
        """Append points missing from the history, scanning only their partitions. Pass `vintages` if known."""
        self.history.append_unseen(
            schemas.conform_to_schema(points, schemas.CURVE_POINTS), batch, vintages
        )

    def published_ranges(self) -> DataFrame:
        """Return each published point's current value, if any, and its all-time `lowest_rate` and `highest_rate`."""
        served = self.current.read().withColumns(
            {"served_rate": col("rates"), "served_lifetime": col("lifetime")}
        )
        return (
            served.unionByName(self.history.read(), allowMissingColumns=True)
            .groupBy(*COHORT_KEYS, "period_label")
            .agg(
                F.max("served_rate").alias("rates"),
                F.max("served_lifetime").alias("lifetime"),
                F.min("rates").alias("lowest_rate"),
                F.max("rates").alias("highest_rate"),
            )
        )

    def _archive_current(self, points: DataFrame) -> None:
        """Archive the current table's `points` once per version, using the vintages listed in its commit metadata."""
        if version := self.current.commits():
            self.archive(points, f"publication-{version}", self.current.partitions())


class LatestCurves:
    """The latest value of every curve point ever loaded. Unlike the current tables, this retains all vintages."""

    def __init__(self, spark: SparkSession, folder: str):
        partition_columns = ["cadence", "vintage"]
        self._table = StoredTable(
            spark,
            f"{folder}/latest_curves",
            partition_by=partition_columns,
            schema=schemas.CURVE_LOADS,
        )

    def merge(self, updates: DataFrame) -> None:
        """Upsert points, rewriting only the affected vintage partitions. Older records never overwrite newer ones."""
        self._table.merge(
            schemas.conform_to_schema(updates, schemas.CURVE_LOADS), last_loaded
        )

    def read(self) -> DataFrame:
        return self._table.read().select(*POINT_KEYS, "rates", "lifetime", "loaded_on")


class CostTable:
    """Revenue shares, deduplicated across all deliveries."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._table = StoredTable(spark, f"{folder}/costs", schema=schemas.COSTS)

    def load(self, costs: DataFrame) -> None:
        """Append a delivery's new rows. Loads are idempotent and order-independent."""
        self._table.append_unseen(schemas.conform_to_schema(costs, schemas.COSTS))

    def import_delivery(self, source: str) -> DataFrame:
        """Load a delivery from `source` using `read_costs` and return its `payout_changes`."""
        delivery = materialize(read_costs(self._spark, source))
        previous_costs = self.read()
        self.load(delivery)
        return payout_changes(delivery, previous_costs, self.read())

    def read(self) -> DataFrame:
        return self._table.read()
