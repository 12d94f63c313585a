"""Shared components for streaming jobs: the file source, job lifecycle and backfill."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping
from itertools import pairwise, zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, to_date
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from cohortcast.sources.filesystem import Folder
from cohortcast.sources.stored import StoredTable


class Inbox:
    """A landing directory of Parquet files, read as a stream with an explicit schema."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        max_files_per_batch: int = 10_000,
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._max_files = max_files_per_batch

    def deliver(self, df: DataFrame) -> None:
        df.select(*self._schema.names).write.mode("append").parquet(self._path)

    def stream(self) -> DataFrame:
        Folder(self._spark, self._path).create()
        reader = self._spark.readStream.schema(self._schema).option(
            "maxFilesPerTrigger", self._max_files
        )
        return reader.parquet(self._path)


class StreamJob(ABC):
    """Base class for streaming jobs that write their tables and checkpoint under `folder`.

    Spark may replay a micro-batch after a restart. Each table commits the batch ID atomically with the data, so no
    rows are lost or duplicated. The tables are compacted every `seal_every` batches to avoid small files and limit
    the size of the commit metadata.
    """

    output_mode = "append"
    seal_every = 100

    def __init__(self, stream_df: DataFrame, folder: str):
        self.spark = stream_df.sparkSession
        self._stream, self._folder = stream_df, folder
        self._tables: list[StoredTable] = []

    def _table(self, name: str, *partition_by: str) -> StoredTable:
        self._tables.append(
            StoredTable(self.spark, f"{self._folder}/{name}", partition_by=partition_by)
        )
        return self._tables[-1]

    @abstractmethod
    def update(self, batch_df: DataFrame, batch: str) -> None:
        """Apply one micro-batch to the stored tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the main output table."""

    def start(self, every: str = "15 minutes") -> StreamingQuery:
        """Start a long-running query with `every` as its processing-time trigger interval."""
        return self._writer().trigger(processingTime=every).start()

    def catch_up(self) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self._writer().trigger(availableNow=True).start().awaitTermination()

    def _writer(self) -> DataStreamWriter:
        writer = self._stream.writeStream.outputMode(self.output_mode).foreachBatch(
            self._apply
        )
        return writer.option("checkpointLocation", f"{self._folder}/checkpoint")

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        batch = str(batch_id)
        if batch_id % self.seal_every == 0:
            # Spark will not replay earlier batches, but this one may be a replay, so its ID must not be cleared.
            for table in self._tables:
                if not table.holds(batch):
                    table.seal()
        self.update(batch_df, batch)


def _split_by_arrival_time(
    df: DataFrame, arrival_col: str, num_steps: int
) -> list[DataFrame]:
    """Split `df` into equal arrival-time intervals. Rows with a null arrival time go in the first interval."""
    min_date, max_date = df.agg(
        to_date(F.min(arrival_col)), to_date(F.max(arrival_col))
    ).first()
    if min_date is None:
        return [df]
    cutoffs = [
        min_date + (max_date - min_date) * step / num_steps
        for step in range(1, num_steps)
    ]
    predicates = [
        lit(False),
        *((col(arrival_col) < cutoff) | isnull(arrival_col) for cutoff in cutoffs),
        lit(True),
    ]
    return [
        df.filter(~before_start & before_end)
        for before_start, before_end in pairwise(predicates)
    ]


def backfill(
    job: StreamJob, history: Mapping[Inbox, tuple[DataFrame, str]], num_steps: int = 3
) -> DataFrame:
    """Backfill a new job from historical data and return its result.

    `history` maps each source to a DataFrame and its arrival-time column. The data is replayed unchanged in `num_steps`
    equal time intervals. After each one, the job resumes from its checkpoint, processes the available data and stops.
    """
    chunks_by_source = [
        _split_by_arrival_time(df, arrival_col, num_steps)
        for df, arrival_col in history.values()
    ]
    for step_chunks in zip_longest(*chunks_by_source):
        for source, df in zip(history, step_chunks):
            if df is not None:
                source.deliver(df)
        job.catch_up()
    return job.result()
