"""Exact substring deduplication using run-length Burrows-Wheeler indexes.

A corpus is too large to index on one machine, so it is sharded such that identical windows are always co-located:

1. Count the anchors (minimizers) of all windows. A window whose anchor occurs once cannot repeat and is skipped.
2. Assign each remaining anchor an *owner*: a chunk of one text that contains it. Duplicates and near duplicates of the
   chunk go to that owner as long *regions*, with identical regions sent once. Shards are highly repetitive by design.
3. Index each shard of owners and use its matching statistics to find long matches.

Window ranges whose anchor is too frequent for one shard are processed recursively with longer anchors.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    first,
    inline,
    lag,
    least,
    lit,
    make_valid_utf8,
    octet_length,
    sequence,
    shiftleft,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from cohortcast.llm.minimizers import MinimizerSplitter, WindowRanges
from cohortcast.llm.relational import join_spread, packed, unpack_rows
from cohortcast.llm.run_index import RunLengthIndex
from cohortcast.llm.texts import flatten_to_bytes
from cohortcast.llm.workspace import Workspace, materialize_to_parquet

# Composite key of two hashes that identifies a text.
_NAME = ["high", "low"]
# Windows per owner chunk, and the maximum number of windows per region.
_STRETCH = 2048
# Target shard size. Owners are added to a shard until it reaches this size.
_SHARD_BYTES = 1 << 20


def remove_repeated_passages(
    documents: DataFrame,
    min_bytes: int = 200,
    crowd: int = 512,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of length `min_bytes` that occurs more than once.

    All occurrences are removed, even if they overlap or share a document; matches never cross documents. Adds or
    replaces `n_bytes` (original length), `removed` (maximal spans as `start` and `stop` offsets) and `kept_bytes`. The
    text column is replaced by the decoded `kept_bytes`, with U+FFFD for partially removed characters.

    Null text is treated as empty. Repeated rows count as duplicates, and keys may be null or non-unique. Empty input
    gives empty output. `crowd` caps the window ranges an anchor may send to one shard; it does not affect results.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    keyed = packed(documents, high=xxhash64(key), low=xxhash64(text))
    content = coalesce(col("row")[text].cast("binary"), lit(b""))
    anchor_sizes = sorted(
        {max(min_bytes // 3, 1), min_bytes - min_bytes // 12, min_bytes}
    )
    with Workspace(documents.sparkSession, "passages") as workspace:
        spans = _find_repeated_spans(
            keyed.select(*_NAME, content.alias("content")),
            min_bytes,
            anchor_sizes,
            crowd,
            workspace,
        )
        removed_spans = materialize_to_parquet(
            _collect_merged_spans(spans), "repeated-passages"
        )
    with_spans = keyed.join(removed_spans, _NAME, "left").withColumn(
        "removed", coalesce("removed", array())
    )
    deduplicated = with_spans.withColumn(
        "kept",
        coalesce(_without(when(size("removed") > 0, content), "removed"), content),
    )
    return unpack_rows(
        deduplicated,
        **{text: make_valid_utf8(col("kept").cast("string"))},
        n_bytes=octet_length(content).cast("long"),
        removed=col("removed"),
        kept_bytes=col("kept"),
    )


def _find_repeated_spans(
    texts: DataFrame,
    window_size: int,
    anchor_sizes: Sequence[int],
    crowd: int,
    workspace: Workspace,
) -> DataFrame:
    """Return spans (text key, `start`, `stop`) that together cover exactly the repeated windows in `texts`."""
    candidates = _find_candidate_regions(
        texts,
        window_size,
        anchor_sizes[0],
        crowd if anchor_sizes[1:] else None,
        workspace,
    )
    exploded = texts.join(candidates, _NAME).select(
        *_NAME, "content", inline("regions")
    )
    extracted = exploded.withColumn(
        "content", expr(f"substring(content, first + 1, last - first + {window_size})")
    )
    region_key = {
        "region_high": xxhash64("content"),
        "region_low": xxhash64(lit(1), "content"),
    }
    regions = workspace.table(extracted.withColumns(region_key).drop("last"))
    distinct_regions = regions.groupBy(*region_key, "owner").agg(
        first("content").alias("content"), count("*").alias("copies")
    )
    distinct_regions = workspace.table(
        distinct_regions.withColumnsRenamed(dict(zip(region_key, _NAME)))
    )

    spans = _find_long_matches(
        distinct_regions.filter("owner IS NOT NULL"), window_size
    )
    hot_regions = distinct_regions.filter("owner IS NULL")
    if not hot_regions.isEmpty():
        duplicate_spans = hot_regions.filter("copies > 1").select(
            *_NAME, lit(0), octet_length("content")
        )
        recursive_spans = _find_repeated_spans(
            hot_regions.select(*_NAME, "content"),
            window_size,
            anchor_sizes[1:],
            crowd,
            workspace,
        )
        # The join below repeats a region's spans for every copy. Merging first leaves one span per duplicated region.
        spans = spans.union(
            _merge_overlapping_spans(recursive_spans.union(duplicate_spans))
        )
    spans = workspace.table(spans).withColumnsRenamed(dict(zip(_NAME, region_key)))
    region_spans = join_spread(
        regions.select(*_NAME, *region_key, "first"),
        spans,
        list(region_key),
        [*_NAME, "first"],
    )
    text_spans = workspace.table(
        region_spans.selectExpr(
            *_NAME, "first + start AS start", "first + stop AS stop"
        )
    )
    workspace.discard(candidates, regions, distinct_regions)
    return text_spans


def _find_candidate_regions(
    texts: DataFrame,
    window_size: int,
    anchor: int,
    crowd: int | None,
    workspace: Workspace,
) -> DataFrame:
    """Return each text's `regions`: window ranges that may repeat, with an `owner` that is null for hot anchors.

    No window belongs to two regions, so a match between regions always involves different positions.
    """
    window_ranges = workspace.table(_pieces(texts, window_size, anchor))
    chunk_id = shiftleft(xxhash64(*_NAME), 20) + expr(f"first div {_STRETCH}")
    anchor_stats = window_ranges.groupBy("anchor").agg(
        F.min(chunk_id).alias("owner"), F.sum(least("places", lit(2))).alias("pieces")
    )
    repeated_anchors = workspace.table(anchor_stats.filter("pieces > 1"))
    with_owners = join_spread(
        window_ranges.drop("places"),
        repeated_anchors,
        ["anchor"],
        [*_NAME, "first"],
        counts="pieces",
    )
    if crowd is not None:
        with_owners = with_owners.withColumn(
            "owner", when(col("pieces") <= crowd, col("owner"))
        )

    window_spec = Window.partitionBy(*_NAME).orderBy("first")
    is_near_previous = col("first") < lag("last").over(window_spec) + window_size
    continues_region = is_near_previous & (
        col("owner") == lag("owner").over(window_spec)
    )
    # Duplicate rows share a text key, so their ranges overlap and must not become separate regions.
    overlaps = col("first") <= F.max("last").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    numbered = with_owners.withColumn(
        "opens", ~coalesce(continues_region | overlaps, lit(False))
    )
    numbered = numbered.withColumn("region", count_if("opens").over(window_spec))
    merged = numbered.groupBy(*_NAME, "region", "owner").agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )
    chunked = merged.withColumn(
        "first", explode(sequence("first", "last", lit(_STRETCH)))
    )
    region = struct(
        "first", least("last", col("first") + _STRETCH - 1).alias("last"), "owner"
    )
    candidates = workspace.table(
        chunked.groupBy(*_NAME).agg(collect_list(region).alias("regions"))
    )
    workspace.discard(window_ranges, repeated_anchors)
    return candidates


def _pieces(texts: DataFrame, window_size: int, anchor: int) -> DataFrame:
    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = MinimizerSplitter(window_size, anchor)
        for batch in batches:
            range_iter = splitter.pieces(*flatten_to_bytes(batch["content"]))
            while buffered := list(islice(range_iter, 16)):
                ranges = WindowRanges(*map(np.concatenate, zip(*buffered)))
                range_cols = {
                    name: getattr(ranges, name).astype(np.int32)
                    for name in ("first", "last", "places")
                }
                key_cols = {name: batch[name].take(ranges.text) for name in _NAME}
                yield pa.record_batch(
                    {**key_cols, "anchor": ranges.anchor, **range_cols}
                )

    return texts.mapInArrow(
        split_batches,
        "high long, low long, anchor long, first int, last int, places int",
    )


def _find_long_matches(regions: DataFrame, window_size: int) -> DataFrame:
    """Index regions in shards, keeping each owner's regions together, and return their repeated spans."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, shard_bytes = [], 0
        for region in (region for batch in batches for region in batch.to_pylist()):
            if shard_bytes >= _SHARD_BYTES and region["owner"] != shard[-1]["owner"]:
                yield _search_shard(shard, window_size)
                shard, shard_bytes = [], 0
            shard.append(region)
            shard_bytes += len(region["content"])
        if shard:
            yield _search_shard(shard, window_size)

    by_owner = regions.repartition("owner").sortWithinPartitions("owner")
    return by_owner.mapInArrow(
        search_partition, "high long, low long, start int, stop int"
    )


def _search_shard(regions: list[dict], window_size: int) -> pa.RecordBatch:
    index = RunLengthIndex([region["content"] for region in regions])
    match_lengths = index.matching_statistics(window_size)
    for region, offset in zip(regions, index.offsets):
        if region["copies"] > 1:
            # An exact duplicate of this region was dropped before indexing, so every window is a match.
            match_lengths[
                offset : offset + len(region["content"]) - window_size + 1
            ] = window_size
    run_starts, run_stops = (
        np.flatnonzero(np.diff(match_lengths >= window_size, prepend=False))
        .reshape(-1, 2)
        .T
    )
    region_indices = np.searchsorted(index.offsets, run_starts, side="right") - 1
    key_cols = {
        name: pa.array([regions[i][name] for i in region_indices], pa.int64())
        for name in _NAME
    }
    start = run_starts - index.offsets[region_indices]
    stop = run_stops - 1 + window_size - index.offsets[region_indices]
    return pa.record_batch(
        {**key_cols, "start": start.astype(np.int32), "stop": stop.astype(np.int32)}
    )


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each text."""
    window_spec = Window.partitionBy(*_NAME).orderBy("start")
    prev_max_stop = F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    numbered = spans.withColumn("opens", col("start") > prev_max_stop).withColumn(
        "run", count_if("opens").over(window_spec)
    )
    merged = numbered.groupBy(*_NAME, "run").agg(
        F.min("start").alias("start"), F.max("stop").alias("stop")
    )
    return merged.drop("run")


def _collect_merged_spans(spans: DataFrame) -> DataFrame:
    """Merge each text's spans and collect them into a sorted array column `removed`."""
    return (
        _merge_overlapping_spans(spans)
        .groupBy(*_NAME)
        .agg(sort_array(collect_list(struct("start", "stop"))).alias("removed"))
    )


def _without(content: Column, spans_col: str) -> Column:
    """Remove the sorted byte spans in `spans_col` from `content`. Null content stays null."""

    def remove_spans(data: bytes, spans: list[dict]) -> bytes:
        starts = [0, *(span["stop"] for span in spans)]
        stops = [*(span["start"] for span in spans), len(data)]
        return b"".join(data[start:stop] for start, stop in zip(starts, stops))

    def process_batch(contents: pa.Array, span_lists: pa.Array) -> pa.Array:
        pairs = zip(contents.to_pylist(), span_lists.to_pylist())
        return pa.array(
            [data and remove_spans(data, spans) for data, spans in pairs], pa.binary()
        )

    return arrow_udf(process_batch, "binary")(content, spans_col)
