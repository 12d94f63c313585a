"""Detect benchmark questions in documents, even when their numbers, names or units have been changed.

Both sides are normalized to templates that replace those tokens with typed *slots*: "Tom ran 5 km" and "Ann ran 12
miles" both become "<name> ran <number> <unit>". Each sliding window of a document's template is hash-joined with the
benchmark windows. Matches at similar offsets are grouped into an *occurrence*, whose slots are checked for consistency:
a reparameterised question replaces each value the same way throughout, while text that only shares its structure does
not.

A *stock* phrase, such as "which of the following is the", appears in many items and a very large number of documents.
It is too short to be a leak on its own, so it is only matched for document-item pairs that also share another window.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    expr,
    flatten,
    isnotnull,
    lag,
    lit,
    lower,
    named_struct,
    posexplode,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    sort_array,
    substr,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from cohortcast.llm.relational import join_spread, packed, unpack_rows
from cohortcast.llm.workspace import Workspace, materialize_to_parquet
from cohortcast.operators.relational import (
    join_null_safe,
    filter_bloom_matches,
    filter_bloom_misses,
)

# English words that are treated as numbers.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen half
""".split()
# Units of length, mass, volume, time, speed, money and proportion.
UNIT_WORDS = """
    mm cm m km millimeter millimeters centimeter centimeters meter meters metre metres kilometer kilometers kilometre
    kilometres inch inches ft foot feet yard yards mile miles
    mg g kg gram grams kilogram kilograms oz ounce ounces lb lbs pound pounds ton tons tonne tonnes
    ml l liter liters litre litres cup cups pint pints quart quarts gallon gallons
    sec second seconds min minute minutes hr hrs hour hours day days week weeks month months year years
    mph kph knots
    cent cents dollar dollars euro euros yen rupee rupees usd eur gbp
    percent degree degrees celsius fahrenheit
""".split()
# English words that often start a sentence and are not names despite being capitalized.
SENTENCE_OPENERS = """
    a after all an and as at before but by calculate compute each every find for from given he her his how i if in is
    it its let of on she so suppose that the their then there these they this to we what when where which while who why
    with you
""".split()

# A token is a word or a number with its separators. Punctuation and whitespace are ignored when matching.
_TOKEN = r"[0-9]+(?:[.,:/][0-9]+)*|[\p{L}\p{M}\p{N}]+"
# A token is encoded as the hash of its lowercase form, with its type in the two lowest bits.
_LITERAL, _NUMBER, _UNIT, _NAME = range(4)
_KIND_BITS = 3
# Benchmark windows are keyed under several template variants. Each entry is the highest token type treated as a slot.
_FORMS = (_NAME, _UNIT, _LITERAL)
# A window is common if it occurs more than this many times in the benchmark.
_COMMON = 8


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for deciding whether a document contains a benchmark item.

    Attributes:
        window: Number of tokens per window. Items with fewer tokens are too short to identify and are skipped.
        min_literals: Minimum non-slot tokens in a template. Windows with fewer are too generic and must match verbatim.
        max_drift: Maximum number of tokens inserted or deleted between two matches in the same occurrence.
        min_copied: An occurrence with at least this many tokens in verbatim windows is always a leak.
        min_coverage: Minimum fraction of the item's tokens that must be matched when `min_copied` is not reached.
        min_consistency: Minimum ratio of distinct item slot values to distinct replacements, required together with
            `min_coverage`.
    """

    window: int = 6
    min_literals: int = 3
    max_drift: int = 8
    min_copied: int = 13
    min_coverage: float = 0.7
    min_consistency: float = 0.8


def find_occurrences(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per document span that shares template windows with a benchmark item (`item_id`, `text`).

    The output columns are the key, `item_id`, the span's zero-based `first_token`, `copied_tokens`, `coverage`,
    `changed_slots`, `consistency` and `is_leak`. Null, empty and very short texts never match, on either side.
    Duplicate rows do not affect the result, and other columns are not read. A document that shares only a stock phrase
    with an item cannot leak it, so that pair produces no row.
    """
    item_windows = _build_benchmark_windows(benchmark, rule)
    doc_windows = _build_windows(documents, col(key), text, rule)
    prefiltered = filter_bloom_matches(
        doc_windows.withColumn("window", _window_key(rule)), item_windows, ["window"]
    )
    candidates = materialize_to_parquet(
        prefiltered.select(
            "id", "start", "window", _window_tokens(rule).alias("tokens")
        ),
        "suspect-windows",
    )
    matches = _match_windows(candidates, item_windows)

    by_offset = Window.partitionBy("id", "item").orderBy("offset")
    is_new_occurrence = coalesce(
        col("offset") - lag("offset").over(by_offset) > rule.max_drift, lit(True)
    )
    numbered_matches = (
        matches.withColumn("offset", col("start") - col("item_start"))
        .withColumn("is_new", is_new_occurrence)
        .withColumn("occurrence", count_if("is_new").over(by_offset))
    )
    return _score_occurrences(numbered_matches, rule).withColumnRenamed("id", key)


def flag_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each document's key, `contaminated` flag, leaked `item_ids`, and whether any leak was `reparameterised`.

    Each row is evaluated on its own text, even if its key is null or duplicated. See `find_occurrences` for details.
    """
    leaks = _find_leaks(documents, benchmark, rule, key, text)
    row_ids = documents.select(
        col(key).alias("id"), _row_id(key, text).alias("identity")
    )
    return row_ids.join(leaks, "identity", "left").select(
        col("id").alias(key),
        isnotnull("item_ids").alias("contaminated"),
        coalesce("item_ids", array()).alias("item_ids"),
        coalesce("reparameterised", lit(False)).alias("reparameterised"),
    )


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the documents that `flag_contamination` does not flag, unchanged.

    A Bloom filter limits the shuffle to contaminated documents and a few false positives.
    """
    leaks = _find_leaks(documents, benchmark, rule, key, text)
    packed_rows = packed(documents, identity=_row_id(key, text))
    false_positives = filter_bloom_matches(packed_rows, leaks, ["identity"]).join(
        leaks, "identity", "left_anti"
    )
    return unpack_rows(
        filter_bloom_misses(packed_rows, leaks, ["identity"]).unionByName(
            false_positives
        )
    )


def _row_id(key: str, text: str) -> Column:
    """Combine the key with a hash of the text to distinguish rows whose keys are null or duplicated."""
    return named_struct(lit("key"), key, lit("text"), xxhash64(text))


def _find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule,
    key: str,
    text: str,
) -> DataFrame:
    keyed_docs = documents.select(
        _row_id(key, text).alias("identity"), col(text).alias("text")
    )
    leaks = find_occurrences(keyed_docs, benchmark, rule, key="identity").filter(
        "is_leak"
    )
    leaks_by_doc = leaks.groupBy("identity").agg(
        sort_array(collect_set("item_id")).alias("item_ids"),
        bool_or(col("changed_slots") > 0).alias("reparameterised"),
    )
    return materialize_to_parquet(leaks_by_doc, "leaks")


def _token_type(token: Column, lowercase: Column) -> Column:
    """Classify a token as a number, unit, name or literal. A name has only its first letter capitalized."""
    is_title_case = (token != lowercase) & (
        substr(token, lit(2)) == substr(lowercase, lit(2))
    )
    return (
        when(
            F.ascii(token).between(ord("0"), ord("9")) | lowercase.isin(NUMBER_WORDS),
            _NUMBER,
        )
        .when(lowercase.isin(UNIT_WORDS), _UNIT)
        .when(is_title_case & ~lowercase.isin(SENTENCE_OPENERS), _NAME)
        .otherwise(_LITERAL)
    )


def _build_windows(
    texts: DataFrame, identity: Column, text: str, rule: ContaminationRule
) -> DataFrame:
    """Return one row per sliding window, with its `start` index and the `id` and all token `codes` of its text."""

    def encode_token(token: Column, lowercase: Column) -> Column:
        return _token_value(xxhash64(lowercase)) + _token_type(token, lowercase)

    tokenized = texts.select(
        identity.alias("id"), regexp_extract_all(text, lit(_TOKEN), 0).alias("tokens")
    )
    encoded = tokenized.select(
        "id",
        zip_with("tokens", transform("tokens", lower), encode_token).alias("codes"),
    )
    last_start = array_size("codes") - rule.window
    return encoded.withColumn(
        "start", explode(when(last_start >= 0, sequence(lit(0), last_start)))
    )


def _token_value(code: Column) -> Column:
    return code.bitwiseAND(~_KIND_BITS)


def _window_tokens(rule: ContaminationRule) -> Column:
    return F.slice("codes", col("start") + 1, rule.window)


def _window_key(rule: ContaminationRule, max_slot_type: int = _NAME) -> Column:
    """Hash a window's template into a join key, treating token types up to `max_slot_type` as slots."""
    codes = [col("codes")[col("start") + offset] for offset in range(rule.window)]
    token_types = [code.bitwiseAND(_KIND_BITS) for code in codes]
    slot_mask = [
        token_type.between(_NUMBER, max_slot_type) for token_type in token_types
    ]
    template = [
        when(is_slot, token_type).otherwise(_token_value(code))
        for code, token_type, is_slot in zip(codes, token_types, slot_mask)
    ]
    num_literals = sum((~is_slot).cast("int") for is_slot in slot_mask)
    return when(num_literals >= rule.min_literals, xxhash64(*template)).otherwise(
        xxhash64(*map(_token_value, codes))
    )


def _build_benchmark_windows(
    benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Build the benchmark windows, with extra join keys to match copies whose capitalization no longer marks names."""
    items = benchmark.select("item_id", "text").distinct()
    join_keys = array_distinct(
        array(*(_window_key(rule, max_slot_type) for max_slot_type in _FORMS))
    )
    windows = _build_windows(items, _row_id("item_id", "text"), "text", rule).select(
        col("id").alias("item"),
        array_size("codes").alias("item_size"),
        col("start").alias("item_start"),
        _window_tokens(rule).alias("item_tokens"),
        explode(join_keys).alias("window"),
    )
    with Workspace(benchmark.sparkSession, "benchmark") as workspace:
        return materialize_to_parquet(
            _flag_common_windows(workspace.table(windows), rule), "benchmark-windows"
        )


def _flag_common_windows(windows: DataFrame, rule: ContaminationRule) -> DataFrame:
    """Flag each item's most common windows as `is_stock` while their total coverage stays below the leak thresholds."""
    common_windows = (
        windows.groupBy("window")
        .agg(count("*").alias("holders"))
        .filter(col("holders") > _COMMON)
    )
    with_counts = join_spread(
        windows, common_windows, ["window"], ["item"], "left", counts="holders"
    )
    by_frequency = Window.partitionBy("item").orderBy(
        desc("holders"), "item_start", "window"
    )
    # Beyond this limit, the windows always cover enough tokens to count as a leak.
    is_within_limit = row_number().over(by_frequency) <= len(_FORMS) * rule.min_copied
    positions = sequence("item_start", col("item_start") + rule.window - 1)
    with_positions = with_counts.withColumn(
        "places", when(isnotnull("holders") & is_within_limit, positions)
    )
    num_covered = size(
        array_distinct(flatten(collect_list("places").over(by_frequency)))
    )
    is_below_thresholds = (num_covered < rule.min_copied) & (
        num_covered / col("item_size") < rule.min_coverage
    )
    return with_positions.select(
        *windows.columns, (isnotnull("places") & is_below_thresholds).alias("is_stock")
    )


def _match_windows(candidates: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Join windows on their key, matching stock windows only for document-item pairs that share a non-stock window."""
    matches = join_spread(
        candidates, item_windows.filter("NOT is_stock"), ["window"], ["id"]
    )
    stock_windows = item_windows.filter("is_stock")
    if stock_windows.isEmpty():
        return matches
    matches = materialize_to_parquet(matches, "window-matches")
    stock_lookups = join_spread(
        matches.select("id", "item").distinct(), stock_windows, ["item"], ["id"]
    )
    return matches.unionByName(
        join_null_safe(stock_lookups, candidates, ["id", "window"])
    )


def _score_occurrences(matches: DataFrame, rule: ContaminationRule) -> DataFrame:
    """Align each occurrence's tokens with the item's, compute coverage and slot consistency, and flag leaks."""
    doc_hashes = transform("tokens", _token_value)
    item_hashes = transform("item_tokens", _token_value)
    aligned = matches.withColumn("is_verbatim", doc_hashes == item_hashes).select(
        "*", posexplode("item_tokens")
    )
    position = col("item_start") + col("pos")
    item_token = _token_value(col("col"))
    doc_token = _token_value(expr("tokens[pos]"))
    is_slot = col("col").bitwiseAND(_KIND_BITS) != _LITERAL

    def count_distinct(value: Column) -> Column:
        return size(collect_set(value))

    num_values = count_distinct(when(is_slot, item_token))
    num_replacements = count_distinct(when(is_slot, array(item_token, doc_token)))
    metrics = aligned.groupBy("id", "item", "occurrence").agg(
        F.min("start").alias("first_token"),
        count_distinct(when(col("is_verbatim"), position)).alias("copied_tokens"),
        (count_distinct(position) / F.max("item_size")).alias("coverage"),
        count_distinct(when(item_token != doc_token, position)).alias("changed_slots"),
        coalesce(try_divide(num_values, num_replacements), lit(1.0)).alias(
            "consistency"
        ),
    )
    is_template_match = (col("coverage") >= rule.min_coverage) & (
        col("consistency") >= rule.min_consistency
    )
    return (
        metrics.withColumn("item", col("item.key"))
        .withColumnRenamed("item", "item_id")
        .withColumn(
            "is_leak", (col("copied_tokens") >= rule.min_copied) | is_template_match
        )
        .drop("occurrence")
    )
