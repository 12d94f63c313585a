"""Deduplicate charges across batches and incrementally update each subscriber's revenue to date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from cohortcast import schemas
from cohortcast.functions.calendar import month_key
from cohortcast.operators.ledger import (
    account_statement,
    account_totals,
    combine_accounts,
    filter_tracked_charges,
)
from cohortcast.operators.relational import SkewAwareLookup
from cohortcast.sources.stored import StoredTable


class ChargeJournal:
    """A deduplicated log of all ingested charges.

    A duplicate can arrive arbitrarily late. Duplicates have the same `received_at`, so the journal is partitioned by
    its month, and a batch is compared only with the ids in the partitions that its charges fall into.
    """

    def __init__(self, spark: SparkSession, base_path: str):
        self.table = StoredTable(
            spark, f"{base_path}/journal", partition_by=["received_month"]
        )

    def admit(self, charges: DataFrame, batch: str) -> DataFrame:
        """Append and return a batch's new charges, without the large `reply` column. A replay returns the same rows."""
        if not self.table.holds(batch):
            incoming = charges.drop("reply").withColumn(
                "received_month", month_key(col("received_at"))
            )
            new_charges = incoming.distinct()
            if months := self.table.partitions_of(incoming):
                # Use the batch as the lookup side to avoid shuffling the journal when the batch is small.
                batch_lookup = SkewAwareLookup(new_charges, ["charge_id"])
                duplicate_ids = batch_lookup.join_to(
                    self.table.read(months).select("charge_id"), "left_semi"
                )
                new_charges = batch_lookup.table.join(
                    duplicate_ids, "charge_id", "left_anti"
                )
            self.table.append(new_charges, batch)
        return self.admitted(batch)

    def admitted(self, batch: str) -> DataFrame:
        return self.table.read_batch(batch).drop("received_month")


class AccountTotalsTable:
    """Totals per tracking id. The charge journal acts as a write-ahead log, so an interruption loses no data.

    Accounts are partitioned by the month of their last activity. Churned subscribers, eventually the large majority,
    stay in cold partitions that batches no longer rewrite.
    """

    def __init__(self, spark: SparkSession, base_path: str):
        schema = account_totals(schemas.create_empty_df(spark, schemas.CHARGES)).schema
        self._accounts = StoredTable(
            spark,
            f"{base_path}/accounts",
            partition_by=["last_active_month"],
            schema=schema,
        )
        self._journal = ChargeJournal(spark, base_path)

    def merge(self, charges: DataFrame, batch: str) -> None:
        """Merge a named batch idempotently: replaying it, under any name, leaves the totals unchanged."""
        self._journal.admit(filter_tracked_charges(charges), batch)
        for pending_batch in self._journal.table.batches()[
            len(self._accounts.batches()) :
        ]:
            updates = SkewAwareLookup(
                account_totals(self._journal.admitted(pending_batch)), ["tracking_id"]
            )
            affected_partitions = self._accounts.partitions_of(
                updates.only().join_to(self._accounts.read(), "left_semi")
            )
            self._accounts.merge(
                updates.table, combine_accounts, pending_batch, affected_partitions
            )

    def merge_quarters(self, charges: DataFrame) -> None:
        """Merge charges as one batch per calendar quarter of `received_at`, in chronological order.

        Each batch name combines the quarter with a checksum of its ids. A quarter that has changed since the last call
        is therefore merged again, adding only its new charges.
        """
        received_at = col("received_at")
        checksum_expr = F.sum(xxhash64("charge_id").cast("decimal(38, 0)"))
        quarter_stats = charges.groupBy(
            F.year(received_at), F.quarter(received_at)
        ).agg(F.min(received_at), F.max(received_at), checksum_expr)
        for year, quarter, min_ts, max_ts, checksum in sorted(quarter_stats.collect()):
            quarter_filter = f"received_at BETWEEN TIMESTAMP_NTZ '{min_ts}' AND TIMESTAMP_NTZ '{max_ts}'"
            self.merge(
                charges.filter(quarter_filter), f"{year}-Q{quarter} ({checksum})"
            )

    def read(self) -> DataFrame:
        return account_statement(self._accounts.read())
