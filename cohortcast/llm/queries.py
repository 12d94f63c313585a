"""Predefined corpus queries over a directory of tables, each with the signature `(spark, data_dir) -> DataFrame`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, lit, octet_length, sha2

from cohortcast.llm.decontamination import flag_contamination
from cohortcast.llm.exact_dedup import ExactDedupStream
from cohortcast.llm.html_extraction import extract_main_text
from cohortcast.llm.jaccard_join import similarity_components
from cohortcast.llm.line_dedup import deduplicate_lines
from cohortcast.llm.mixing import MixConfig, plan_mix, with_word_statistics
from cohortcast.llm.quality import score_quality, train_quality_model
from cohortcast.llm.sharding import assign_shards, shard_for_key
from cohortcast.llm.shingle_sets import SimilarityConfig
from cohortcast.llm.substring_dedup import remove_repeated_passages
from cohortcast.llm.warc import read_archives, resolve_revisits, write_archives
from cohortcast.llm.workspace import materialize_to_parquet
from cohortcast.runtime import new_scratch_path

MIX = MixConfig(weights=(1, 2, 3), share=1.0, max_epochs=3)
SHARDS = 40
# Per-record storage overhead in a shard, excluding the text.
RECORD_OVERHEAD_BYTES = 16
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, and set a small Arrow batch size on the session unless one is already configured."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "4m")
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to deduplicated WARC archives, read them back, and return each page's record metadata."""
    archive_dir = new_scratch_path(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    return resolve_revisits(read_archives(spark, archive_dir, payloads=False)).select(
        col("capture_id").cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        col("refers_to").cast("long"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components at 90% Jaccard similarity on three-word shingles."""
    components = similarity_components(
        read_table(spark, data_dir, "documents"),
        SimilarityConfig(shingle_words=3, threshold=0.9),
    )
    return components.select("doc_id", "n_shingles", "component_id")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item, either verbatim or with different parameters."""
    return flag_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to `MIX`."""
    word_stats = with_word_statistics(read_table(spark, data_dir, "documents"))
    mix_plan = plan_mix(
        materialize_to_parquet(
            word_stats.select("doc_id", "source", "size", "quality"), "word-statistics"
        ),
        MIX,
    )
    return mix_plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines of ten or more characters across documents, keeping the first, and summarize each document."""
    deduplicated = deduplicate_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 200 bytes or more that repeat anywhere in the corpus, and summarize each document."""
    return remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept_bytes) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model and score every document, holding out a third of the labels for evaluation."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    model = train_quality_model(
        documents, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    scored = score_quality(documents, model).withColumn("held_out", is_held_out)
    return scored.selectExpr(
        "doc_id", "held_out", "score", "int(score >= 0.5) AS predicted"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run streaming deduplication on whitespace-normalized text and map each document to its retained copy."""
    source = f"{data_dir}/documents.parquet"
    options = {"maxBytesPerTrigger": str(1 << 40)}
    stream = ExactDedupStream(
        spark, source, new_scratch_path(spark, "exact-dedup"), options=options
    )
    return stream.catch_up().withColumnRenamed("digest", "text_sha256")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot with `SHARDS` shards, and its shard if one more were added."""
    text = coalesce("text", lit(""))
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("key").alias("law"),
    )
    sharded = assign_shards(materialize_to_parquet(records, "record-sizes"), SHARDS)
    return sharded.withColumn("grown_shard", shard_for_key(col("doc_id"), SHARDS + 1))
