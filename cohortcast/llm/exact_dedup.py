"""Exact deduplication of a stream of Parquet files.

A streaming aggregation keeps one entry per digest in RocksDB, with no TTL. It holds the key and location (file and row
index) of the first document seen with that digest, in the `witness` column. No text is kept in the state store. When
another document has the same digest, both texts are read from their locations and compared in full, so hash collisions
never merge different texts.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    current_timestamp,
    lit,
    nullif,
    regexp_replace,
    replace,
    sha2,
    struct,
    url_decode,
)
from pyspark.sql.streaming import StreamingQuery

from cohortcast.llm.relational import join_spread
from cohortcast.llm.texts import SPACE_CLASS
from cohortcast.llm.workspace import Workspace, settings, materialize_to_parquet
from cohortcast.operators.relational import filter_bloom_matches
from cohortcast.sources.stored import StoredTable

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Share one memory budget across all state partitions on an executor, and disable disk preallocation.
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
_LOCATION = ["file", "position"]
# Matches any run of whitespace except a single space, which is by far the most common case and needs no replacement.
_IRREGULAR_WHITESPACE = rf"[{SPACE_CLASS}](?:[{SPACE_CLASS}]+|(?<! ))"


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of whitespace into a single space, treating null as an empty string."""
    return regexp_replace(coalesce(text, lit("")), _IRREGULAR_WHITESPACE, " ")


def sha256(text: Column) -> Column:
    return sha2(text, 256)


class ExactDedupStream:
    """Groups documents streamed from `source`, a Parquet directory or file, by their whitespace-normalized text.

    Args:
        state_dir: Directory for the checkpoint and the table of seen documents. A stream restarted with the same
            directory resumes where it left off.
        digest: Hashes normalized text to a string. A weak hash causes extra comparisons but does not change the groups.
        options: File source options, such as `maxBytesPerTrigger`.

    Source files must not be moved or deleted, since later digest matches reread the first-seen documents from them.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        state_dir: str,
        key: str = "doc_id",
        text: str = "text",
        digest: Callable[[Column], Column] = sha256,
        options: Mapping[str, str] | None = None,
    ):
        self._spark = spark
        self._source = source.rstrip("/")
        self._folder = state_dir
        self._key = key
        self._text = text
        self._digest = digest
        self._options = dict(options or {})
        self._schema = spark.read.parquet(source).select(key, text).schema
        schema_ddl = f"id {self._schema[0].dataType.simpleString()}, digest string, variant string"
        self._sightings = StoredTable(
            spark, f"{state_dir}/sightings", schema=self._schema.fromDDL(schema_ddl)
        )

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as "10 minutes", or process only the files available now."""
        defaults = {
            name: value
            for name, value in _STATE_SETTINGS.items()
            if self._spark.conf.get(name, None) is None
        }
        with settings(self._spark, defaults):
            writer = (
                self._arrivals_and_witnesses()
                .writeStream.outputMode("update")
                .foreachBatch(self._record)
            )
            writer = (
                writer.trigger(processingTime=every)
                if every
                else writer.trigger(availableNow=True)
            )
            return writer.option(
                "checkpointLocation", f"{self._folder}/checkpoint"
            ).start()

    def catch_up(self) -> DataFrame:
        """Process all currently available files and return `groups()`."""
        self.start().awaitTermination()
        return self.groups()

    def groups(self) -> DataFrame:
        """Return one row per document seen, with its key, `keep_id`, `group_size`, `kept` and `digest`.

        The smallest key in each group is kept, regardless of arrival order. Duplicate rows count towards the group size
        and share their key's `kept` value. A null key is kept only if its group has no other keys. Other columns are
        not read, and empty files produce no rows.
        """
        seen_docs = self._sightings.read()
        group_stats = seen_docs.groupBy("digest", "variant").agg(
            F.min("id").alias("keep_id"), count("*").alias("group_size")
        )
        duplicate_groups = materialize_to_parquet(
            group_stats.filter("group_size > 1"), "text-groups"
        )
        joined = join_spread(
            seen_docs,
            duplicate_groups,
            ["digest", "variant"],
            ["id"],
            "left",
            counts="group_size",
        )
        keep_id = coalesce("keep_id", "id")
        return joined.select(
            col("id").alias(self._key),
            keep_id.alias("keep_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
            keep_id.eqNullSafe(col("id")).alias("kept"),
            "digest",
        )

    def _located(self, documents: DataFrame) -> DataFrame:
        return documents.select(
            col(self._key).alias("id"),
            col(self._text).alias("text"),
            col("_metadata.file_path").alias("file"),
            col("_metadata.row_index").alias("position"),
        )

    def _arrivals_and_witnesses(self) -> DataFrame:
        """Return one row per incoming document, plus a `witness` row for each of their digests seen more than once."""
        parent, _, name = self._source.rpartition("/")
        # Use a glob pattern so that the source can also be a single file.
        stream = (
            self._spark.readStream.schema(self._schema)
            .options(**self._options)
            .parquet(f"{parent}/{{{name}}}")
        )
        new_docs = (
            self._located(stream)
            .withColumn("digest", self._digest(normalize_whitespace(col("text"))))
            .drop("text")
        )
        # The micro-batch timestamp is checkpointed, so a replayed batch selects the same first-seen documents.
        timestamped = new_docs.withColumn(
            "seen", struct(current_timestamp().alias("at"), "id", "file", "position")
        )
        state = timestamped.groupBy("digest").agg(
            F.min("seen").alias("witness"), count("*").alias("hits")
        )
        return new_docs.unionByName(state.filter("hits > 1"), allowMissingColumns=True)

    def _record(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch to the table of seen documents.

        `variant` holds the full normalized text if it differs from the first-seen document's, and is null otherwise.
        """
        with Workspace(batch_df.sparkSession, "exact-dedup") as workspace:
            batch_df = workspace.table(batch_df)
            new_docs = batch_df.filter("hits IS NULL").select(
                "id", "digest", "file", "position"
            )
            first_seen = batch_df.filter("hits > 1").select(
                "digest", "hits", "witness.file", "witness.position"
            )
            with_counts = join_spread(
                new_docs,
                first_seen.select("digest", "hits"),
                ["digest"],
                ["position"],
                "left",
                "hits",
            )
            with_counts = workspace.table(with_counts)
            originals = workspace.table(
                self._fetched(first_seen).select(
                    "digest", "hits", col("text").alias("original")
                )
            )
            candidates = self._fetched(with_counts.filter("hits > 1").drop("hits"))
            text_pairs = join_spread(
                candidates, originals, ["digest"], _LOCATION, "left", counts="hits"
            )
            verified_docs = text_pairs.select(
                "id", "digest", nullif("text", "original").alias("variant")
            )
            unique_docs = with_counts.filter("hits IS NULL").selectExpr(
                "id", "digest", "CAST(NULL AS STRING) AS variant"
            )
            self._sightings.append(
                unique_docs.unionByName(verified_docs), batch=str(batch_id)
            )

    def _fetched(self, locations: DataFrame) -> DataFrame:
        """Add the normalized `text` stored at each `file` and `position`, reading only the referenced files."""
        paths = (
            locations.select(url_decode(replace("file", lit("+"), lit("%2B"))))
            .distinct()
            .collect()
        )
        if not paths:
            return locations.withColumn("text", lit(""))
        documents = self._located(
            locations.sparkSession.read.schema(self._schema).parquet(
                *(row[0] for row in paths)
            )
        )
        prefiltered = filter_bloom_matches(documents.drop("id"), locations, _LOCATION)
        return (
            locations.hint("merge")
            .join(prefiltered, _LOCATION)
            .withColumn("text", normalize_whitespace(col("text")))
        )
