"""Versioned output tables with atomic commits.

Overwriting a directory in place leaves the table unreadable if the job fails mid-write. Instead, Spark writes each
change to a new subdirectory, and a small commit file, written last, lists the directories that make up the table:

    table/version=1/vintage=202109/part-....parquet
    table/version=2/vintage=202110/part-....parquet
    table/_commits/00000002.json

Readers use the latest commit, so they never see a partial write. Old versions are never deleted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cohortcast.runtime import materialize
from cohortcast.schemas import create_empty_df
from cohortcast.sources.filesystem import Folder
from cohortcast.sources.formats import PARQUET, FileFormat

_COMMITS_FOLDER = "_commits"
_VERSION_PREFIX = "version="

# A partition's column values, as strings.
Partition = tuple[str, ...]


def _commit_path(number: int) -> str:
    return f"{_COMMITS_FOLDER}/{number:08d}.json"


def _parse_version(folder: str) -> str:
    return folder.partition("/")[0]


def _parse_partition(folder: str) -> Partition:
    return tuple(part.partition("=")[2] for part in folder.split("/")[1:])


@dataclass(frozen=True)
class Commit:
    """A table snapshot: schema, format, partitioning, data directories, and the version written by each batch ID."""

    number: int = 0
    schema: dict | None = None
    file_format: dict | None = None
    partition_by: list[str] = field(default_factory=list)
    folders: list[str] = field(default_factory=list)
    batches: dict[str, str] = field(default_factory=dict)

    def folders_of(self, partitions: Iterable[tuple] | None) -> list[str]:
        if partitions is None:
            return self.folders
        requested = {tuple(map(str, values)) for values in partitions}
        return [
            folder for folder in self.folders if _parse_partition(folder) in requested
        ]


class StoredTable:
    """A directory-backed table with a commit log. Concurrent writers are not supported.

    Args:
        partition_by: Partition columns. They must be non-null and low-cardinality, such as cadences, vintages and
            months.
        schema: Allows the table to be read as an empty DataFrame before its first write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: FileFormat = PARQUET,
        partition_by: Sequence[str] = (),
        schema: StructType | None = None,
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._format = file_format
        self._partition_by = list(partition_by)
        self._schema = schema
        self._last_seen = Commit()

    @classmethod
    def find(cls, spark: SparkSession, path: str) -> StoredTable | None:
        """Open the table at `path` with its committed format and partitioning, or return None if it does not exist."""
        head = cls(spark, path)._head()
        return (
            cls(spark, path, FileFormat(**head.file_format), head.partition_by)
            if head.number
            else None
        )

    @property
    def path(self) -> str:
        return self._folder.path

    def commits(self) -> int:
        """Return the number of commits."""
        return self._head().number

    def exists(self) -> bool:
        return self.commits() > 0

    def batches(self) -> list[str]:
        """Return the committed batch IDs, oldest first."""
        return list(self._head().batches)

    def holds(self, batch: str) -> bool:
        """Return whether this batch ID has been committed."""
        return batch in self._head().batches

    def data_folders(self) -> list[str]:
        """Return the current data directories, for consumers that read the files directly."""
        return [f"{self.path}/{folder}" for folder in self._head().folders]

    def unused_folders(self) -> list[str]:
        """Return version directories the latest commit does not reference. They can be expired when no writer runs."""
        active_versions = {_parse_version(folder) for folder in self._head().folders}
        return [
            f"{self.path}/{name}"
            for name in self._versions()
            if name not in active_versions
        ]

    def partitions(self) -> set[Partition]:
        """Return the non-empty partitions."""
        return {_parse_partition(folder) for folder in self._head().folders}

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Return the existing partitions that match the partition values in `df`."""
        if not (existing := self.partitions()):
            return existing
        return existing & {
            tuple(map(str, row))
            for row in df.select(*self._partition_by).distinct().collect()
        }

    def read(self, partitions: Iterable[tuple] | None = None) -> DataFrame:
        """Read the latest snapshot. If `partitions` is given, all others are pruned before file listing."""
        head = self._head()
        schema = StructType.fromJson(head.schema) if head.schema else self._schema
        return self._load(head.folders_of(partitions), schema)

    def read_batch(self, batch: str) -> DataFrame:
        """Read the rows appended by the given batch. Only valid for append-only tables."""
        head = self._head()
        folders = [
            folder
            for folder in head.folders
            if _parse_version(folder) == head.batches[batch]
        ]
        return self._load(folders, StructType.fromJson(head.schema))

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with `df`, preserving row order, and return the new snapshot."""
        self._commit(self._head(), df, kept=[], batch=None)
        return self.read()

    def append(self, df: DataFrame, batch: str | None = None) -> None:
        """Append rows. The write is idempotent when a batch ID is given."""
        head = self._head()
        if batch not in head.batches:
            self._commit(head, self._clustered(df), head.folders, batch)

    def append_unseen(
        self,
        df: DataFrame,
        batch: str | None = None,
        partitions: Iterable[tuple] | None = None,
    ) -> None:
        """Append the distinct rows that are not already in the table, using exact, null-safe equality.

        Pass the `partitions` that the rows belong to in order to avoid an extra scan of `df`.
        """
        if batch is not None and self.holds(batch):
            return
        new_df = df.distinct()
        if self.exists():
            if partitions is None and self._partition_by:
                partitions = self.partitions_of(df)
            new_df = new_df.subtract(self.read(partitions))
        self.append(new_df, batch)

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        batch: str | None = None,
        partitions: Iterable[tuple] | None = None,
    ) -> None:
        """Rewrite `partitions` by applying `merge_fn` to the union of their existing rows and `updates_df`.

        Defaults to the partitions present in `updates_df`. The merge is idempotent when a batch ID is given.
        """
        head = self._head()
        if batch in head.batches:
            return
        if partitions is None and self._partition_by and head.folders:
            updates_df = materialize(updates_df)
            partitions = self.partitions_of(updates_df)
        affected_folders = head.folders_of(partitions)
        merged_df = merge_fn(
            self._load(affected_folders, updates_df.schema).unionByName(updates_df)
        )
        self._commit(
            head,
            self._clustered(merged_df),
            sorted(set(head.folders) - set(affected_folders)),
            batch,
        )

    def seal(self) -> None:
        """Compact the small per-batch directories into one version and clear the tracked batch IDs.

        Call this only when none of those batches can be replayed. Previously compacted data is not rewritten.
        """
        head = self._head()
        if head.batches:
            batch_versions = set(head.batches.values())
            batch_folders = [
                folder
                for folder in head.folders
                if _parse_version(folder) in batch_versions
            ]
            df = self._load(batch_folders, StructType.fromJson(head.schema)).hint(
                "rebalance", *self._partition_by
            )
            self._commit(
                Commit(head.number),
                df,
                sorted(set(head.folders) - set(batch_folders)),
                batch=None,
            )

    def _head(self) -> Commit:
        """Return the latest commit. The commit log is listed once; later calls only probe for the next number."""
        head = self._last_seen
        if head.number and self._folder.holds(_commit_path(head.number)):
            number = head.number
            while self._folder.holds(_commit_path(number + 1)):
                number += 1
        else:
            commit_files = [
                name
                for name in self._folder.names(_COMMITS_FOLDER)
                if name.endswith(".json")
            ]
            number = int(commit_files[-1].removesuffix(".json")) if commit_files else 0
        if number != head.number:
            head = self._last_seen = (
                Commit(**self._folder.read_record(_commit_path(number)))
                if number
                else Commit()
            )
        return head

    def _free_version(self, head: Commit, kept: list[str]) -> str:
        """Return the next version after all those in use, skipping directories orphaned by interrupted jobs."""
        folders = (*kept, *head.folders, *head.batches.values())
        used_numbers = (
            int(_parse_version(folder).removeprefix(_VERSION_PREFIX))
            for folder in folders
        )
        candidates = (
            f"{_VERSION_PREFIX}{number}"
            for number in count(max([head.number, *used_numbers]) + 1)
        )
        return next(
            version for version in candidates if not self._folder.holds(version)
        )

    def _versions(self) -> list[str]:
        return [
            name for name in self._folder.names() if name.startswith(_VERSION_PREFIX)
        ]

    def _clustered(self, df: DataFrame) -> DataFrame:
        """Rebalance by the partition columns; Spark splits large partitions across tasks and coalesces small ones."""
        return df.hint("rebalance", *self._partition_by) if self._partition_by else df

    def _load(self, folders: list[str], schema: StructType | None) -> DataFrame:
        if schema is None:
            raise FileNotFoundError(f"nothing has been stored at {self.path}")
        if not folders:
            return create_empty_df(self._spark, schema)
        paths = [f"{self.path}/{folder}" for folder in folders]
        reader = self._format.reader(self._spark).schema(schema)
        if self._partition_by:
            reader = reader.option("basePath", self.path)
        return reader.load(paths).selectExpr(*(f"`{name}`" for name in schema.names))

    def _commit(
        self, head: Commit, df: DataFrame, kept: list[str], batch: str | None
    ) -> None:
        version = self._free_version(head, kept)
        self._format.writer(df).partitionBy(*self._partition_by).save(
            f"{self.path}/{version}"
        )
        written = [version]
        for _ in self._partition_by:
            written = [
                f"{parent}/{name}"
                for parent in written
                for name in self._folder.names(parent)
                if "=" in name
            ]
        commit = Commit(
            number=head.number + 1,
            schema=df.schema.jsonValue(),
            file_format=asdict(self._format),
            partition_by=self._partition_by,
            folders=[*kept, *written],
            batches=head.batches if batch is None else {**head.batches, batch: version},
        )
        self._folder.write_record(_commit_path(commit.number), asdict(commit))
        self._last_seen = commit
