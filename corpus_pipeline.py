"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes the previous stage's output and the directory containing the other input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortcast.llm.decontamination import decontaminate
from cohortcast.llm.jaccard_join import drop_near_duplicates
from cohortcast.llm.mixing import mix_documents
from cohortcast.llm.quality import filter_by_quality, train_quality_model
from cohortcast.llm.queries import MIX, SHARDS, read_table
from cohortcast.llm.sharding import assign_shards
from cohortcast.llm.shingle_sets import SimilarityConfig
from cohortcast.llm.workspace import Workspace, materialize_to_parquet


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality model on the labelled documents and drop the documents it rejects."""
    return filter_by_quality(
        docs, train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster, using a Jaccard threshold of 0.8 on five-word shingles."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, either verbatim or reparameterised."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so each source reaches its target share of the word count."""
    return mix_documents(docs, MIX)


def place_in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a shard and a position (`slot`) within it."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", place_in_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output to Parquet for the next stage to read."""
    *upstream_stages, (final_name, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with Workspace(spark, "corpus") as workspace:
        for _, stage in upstream_stages:
            docs = workspace.table(stage(spark, docs, sf_dir))
        return materialize_to_parquet(
            final_stage(spark, docs, sf_dir), f"corpus-{final_name}"
        )
