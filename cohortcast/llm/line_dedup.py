"""Incremental line-level deduplication across batches of documents.

The hashes of all lines seen so far are stored in sorted runs: Parquet tables bucketed and sorted by hash. A batch's
hashes are merge-anti-joined with each run, without shuffling or re-sorting the run, and the unseen hashes become a new
level-0 run. When a level is full, its runs are compacted into one run of the next level. A batch therefore reads a
logarithmic number of runs, and a hash is rewritten a logarithmic number of times.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    isnull,
    length,
    lit,
    octet_length,
    percentile_approx,
    posexplode,
    sequence,
    sha2,
    size,
    split,
    substring,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from cohortcast.llm.relational import packed, unpack_rows
from cohortcast.llm.workspace import SHUFFLE_CLEANUP_SETTINGS, Workspace, settings
from cohortcast.operators.relational import union_by_name
from cohortcast.runtime import new_scratch_path
from cohortcast.sources.filesystem import Folder

# The key and a hash of the text distinguish rows even when keys are duplicated.
_ROW_KEYS = ["id", "version"]
_WHITESPACE = " \t\n\v\f\r"
_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Each bucket of a run is a single sorted file; this lets the merge join reuse that ordering.
_MERGE_SETTINGS = {
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
    **SHUFFLE_CLEANUP_SETTINGS,
}


@dataclass(frozen=True)
class LineIndexConfig:
    """Line index settings, fixed when the index is created.

    Attributes:
        min_chars: Lines with fewer code points after trimming whitespace are never removed.
        runs_per_level: The number of runs that triggers compaction of a level.
        buckets: The number of files per run, and thus tasks per merge. Defaults to the session's shuffle partitions.
    """

    min_chars: int = 10
    runs_per_level: int = 3
    buckets: int | None = None

    def __post_init__(self) -> None:
        if self.runs_per_level < 2:
            raise ValueError("a level must take at least two runs")


def _hash(line: Column) -> Column:
    """Return a 128-bit hash of a line with A-Z lowercased. `lower` is much faster, but only equivalent for ASCII."""
    is_ascii = length(line) == octet_length(line)
    lowercased = when(is_ascii, F.lower(line)).otherwise(
        translate(line, _UPPERCASE, _UPPERCASE.lower())
    )
    return unhex(substring(sha2(lowercased, 256), 1, 32))


class LineIndex:
    """An index of the lines seen so far, persisted in a directory. An existing index keeps its original layout.

    A batch is committed only when its record is written, after its data files, so a failed job can safely be rerun.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: LineIndexConfig = LineIndexConfig(),
        key: str = "doc_id",
        text: str = "text",
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._key = key
        self._text = text
        buckets = layout.buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self._state = {
            "layout": {**asdict(layout), "buckets": buckets},
            "levels": [[]],
            "batches": {},
        }
        if commit_files := [
            name for name in self._folder.names("_batches") if name.endswith(".json")
        ]:
            self._state = self._folder.read_record(f"_batches/{commit_files[-1]}")
        self._layout = LineIndexConfig(**self._state["layout"])

    def runs_by_level(self) -> list[list[str]]:
        """Return the active run directories by level. Other `run-*` directories were compacted and can be expired."""
        return [
            [f"{self._folder.path}/{run}" for run in level]
            for level in self._state["levels"]
        ]

    def add(self, batch_id: str, documents: DataFrame) -> DataFrame:
        """Index the lines of a named batch and return its documents with duplicate lines removed.

        Texts are split on line feeds, and lines are compared after trimming whitespace and lowercasing A-Z. A line is
        kept only in the first batch that contains it, in the document with the smallest key, which retains all its
        occurrences. The text is replaced, and `n_lines` (the original count) and `n_dropped` are added or replaced.

        A null text counts as one empty line. Rows that share an integer key are one document, and rows with a null key
        are neither deduplicated nor indexed. A batch may be empty. Replaying a batch is idempotent: it returns the same
        rows and leaves the index unchanged.
        """
        rows = packed(
            documents, id=col(self._key).cast("long"), version=xxhash64(self._text)
        )
        if batch_id not in self._state["batches"]:
            self._record(batch_id, rows)
        path = f"{self._folder.path}/{self._state['batches'][batch_id]}"
        return self._without(
            rows,
            self._spark.read.schema("id long, version long, lost array<int>").parquet(
                path
            ),
        )

    def _lines(self) -> Column:
        return split(coalesce(col("row")[self._text], lit("")), "\n")

    def _record(self, batch_id: str, rows: DataFrame) -> None:
        duplicates_dir = f"losses-{uuid.uuid4().hex}"
        with Workspace(self._spark, "lines") as workspace, settings(
            self._spark, _MERGE_SETTINGS
        ):
            lines = rows.filter("id IS NOT NULL").select(
                *_ROW_KEYS, posexplode(self._lines()).alias("place", "line")
            )
            stripped = lines.withColumn("line", btrim("line", lit(_WHITESPACE)))
            removable = stripped.filter(length("line") >= self._layout.min_chars)
            line_hashes = workspace.table(
                removable.select(*_ROW_KEYS, "place", _hash(col("line")).alias("hash"))
            )
            unseen = (
                line_hashes.groupBy("hash")
                .agg(F.min("id").alias("id"))
                .repartition(self._layout.buckets, "hash")
            )
            for level in self._state["levels"]:
                for run in level:
                    unseen = unseen.join(
                        self._read_run(run).hint("merge"), "hash", "left_anti"
                    )
            new_run = self._write_run(unseen)
            # Including the document id in the join key avoids skew, even for a line that appears in every document.
            duplicates = line_hashes.join(
                self._read_run(new_run, bucketed=False), ["hash", "id"], "left_anti"
            )
            duplicate_positions = duplicates.groupBy(*_ROW_KEYS).agg(
                collect_set("place").alias("lost")
            )
            duplicate_positions.write.parquet(f"{self._folder.path}/{duplicates_dir}")
            levels = self._compacted(new_run)
        state = {
            **self._state,
            "levels": levels,
            "batches": {**self._state["batches"], batch_id: duplicates_dir},
        }
        self._folder.write_record(f"_batches/{len(state['batches']):08d}.json", state)
        self._state = state

    def _compacted(self, new_run: str) -> list[list[str]]:
        """Return the levels after adding a run and compacting each full level into the next."""
        levels, incoming = [], [new_run]
        for level in self._state["levels"]:
            runs, incoming = [*level, *incoming], []
            if len(runs) >= self._layout.runs_per_level:
                runs, incoming = [], [
                    self._write_run(
                        union_by_name(
                            self._read_run(run, bucketed=False) for run in runs
                        )
                    )
                ]
            levels.append(runs)
        return [*levels, incoming] if incoming else levels

    def _without(self, rows: DataFrame, duplicate_positions: DataFrame) -> DataFrame:
        # Never broadcast the duplicate positions: they grow with the batch and are far larger in memory than on disk.
        rows = rows.join(
            duplicate_positions.hint("merge"), _ROW_KEYS, "left"
        ).withColumn("lines", self._lines())
        retained_positions = array_except(sequence(lit(0), size("lines") - 1), "lost")
        retained_lines = transform(
            retained_positions, lambda position: col("lines")[position]
        )
        return unpack_rows(
            rows.withColumn(
                "kept", when(isnull("lost"), col("lines")).otherwise(retained_lines)
            ),
            **{self._text: array_join("kept", "\n")},
            n_lines=size("lines").cast("long"),
            n_dropped=(size("lines") - size("kept")).cast("long"),
        )

    @contextmanager
    def _catalog_name(self) -> Iterator[str]:
        """Yield a name for a run's external table and drop it on exit. Spark tracks bucketing only in its catalog."""
        table_name = f"line_run_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {table_name}")

    def _write_run(self, rows: DataFrame) -> str:
        run = f"run-{uuid.uuid4().hex}"
        buckets = self._layout.buckets
        writer = (
            rows.repartition(buckets, "hash")
            .write.bucketBy(buckets, "hash")
            .sortBy("hash")
        )
        with self._catalog_name() as table_name:
            writer.saveAsTable(table_name, format="parquet", path=self._folder.uri(run))
        return run

    def _read_run(self, run: str, bucketed: bool = True) -> DataFrame:
        schema = "hash binary, id long"
        location = self._folder.uri(run)
        if not bucketed:
            return self._spark.read.schema(schema).parquet(location)
        escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
        with self._catalog_name() as table_name:
            self._spark.sql(
                f"CREATE TABLE {table_name} ({schema}) USING parquet "
                f"CLUSTERED BY (hash) SORTED BY (hash) INTO {self._layout.buckets} BUCKETS LOCATION '{escaped_location}'"
            )
            return self._spark.table(table_name)


def deduplicate_lines(
    documents: DataFrame,
    layout: LineIndexConfig = LineIndexConfig(),
    n_batches: int = 4,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep each line only in the document with the smallest key that contains it, as described in `LineIndex.add`.

    Documents are added to a new index in batches of ascending key ranges, so each shuffle covers only one batch. The
    result does not depend on the number of batches.
    """
    spark = documents.sparkSession
    index = LineIndex(spark, new_scratch_path(spark, "line-index"), layout, key, text)
    sort_key = zeroifnull(col(key).cast("long"))
    quantiles = [i / n_batches for i in range(1, n_batches + 1)]
    bounds = (
        documents.agg(percentile_approx(sort_key, quantiles, 1000)).first()[0] or []
    )
    bound_filters = [
        lit(False),
        *(sort_key <= bound for bound in sorted(set(bounds[:-1]))),
        lit(True),
    ]
    batch_filters = (upper & ~lower for lower, upper in pairwise(bound_filters))
    return union_by_name(
        index.add(f"keys-{i}", documents.filter(predicate))
        for i, predicate in enumerate(batch_filters)
    )
