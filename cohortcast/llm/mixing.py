"""Mix sources to target weights using Efraimidis-Spirakis sampling.

Each source gets a word budget, which is first filled with as many complete epochs as fit. For the remainder, each
document gets an exponential sampling key divided by its quality, and documents are selected in key order until the
budget is reached. This is quality-weighted sampling without replacement. The keys are derived from hashes, so results
are deterministic across reruns and task retries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    nanvl,
    regexp_extract_all,
    try_divide,
    when,
    zeroifnull,
)

from cohortcast.llm.relational import (
    join_spread,
    packed,
    hash_to_unit_interval,
    unpack_rows,
    with_preceding_total,
)
from cohortcast.llm.texts import SPACE_CLASS
from cohortcast.llm.workspace import Workspace, materialize_to_parquet

# Fallback for documents without a positive quality, which sorts them after all others in random order.
_MIN_QUALITY = 1e-100


@dataclass(frozen=True)
class MixConfig:
    """The target composition and size of a data mix.

    Attributes:
        weights: Either a mapping from source to weight, where unlisted sources get 0, or a sequence of weights
            assigned round-robin to the sources in code point order, nulls last.
        share: The size of the mix as a multiple of the corpus size.
        max_epochs: The maximum number of passes over a source. Any shortfall is redistributed to the others by weight.
        seed: The random seed for sampling.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    share: float = 1.0
    max_epochs: float = 3.0
    seed: int = 0

    def __post_init__(self) -> None:
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.share, self.max_epochs) < 0:
            raise ValueError(
                "a mix needs weights, and no weight, share or number of epochs may be negative"
            )


def with_word_statistics(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add `size`, the word count, and `quality`, a score in (0, 1] that decreases with word repetition.

    Null is treated as empty text, which has size 0 and quality 1.
    """
    words = regexp_extract_all(coalesce(text, lit("")), lit(f"[^{SPACE_CLASS}]+"), 0)
    lexical_diversity = log(F.size(array_distinct("words")) + 2.0) / log(
        F.size("words") + 2.0
    )
    return unpack_rows(
        packed(documents, words=words),
        size=F.size("words").cast("long"),
        quality=lexical_diversity,
    )


def plan_mix(
    documents: DataFrame,
    config: MixConfig,
    key: str = "doc_id",
    source: str = "source",
    size: str = "size",
    quality: str = "quality",
) -> DataFrame:
    """Add to each document its source's `source_size` and `target`, and its number of `copies` in the mix.

    Documents are never truncated: the last one is selected if at least half of it fits, so a source misses its target
    by at most half a document. Null is treated as a separate source. A null or negative size counts as 0. Documents
    with null, NaN or non-positive quality are sampled last. Rows with the same key and quality, including null keys,
    tie and are selected together. Existing output columns are replaced, and empty input yields empty output.
    """
    weight = greatest(nanvl(col(quality).cast("double"), lit(0.0)), lit(_MIN_QUALITY))
    with_sampling_keys = packed(
        documents,
        source=col(source).cast("string"),
        size=greatest(col(size).cast("long"), lit(0)),
        draw=-log(hash_to_unit_interval(col(key).cast("string"), lit(config.seed)))
        / weight,
    )
    with Workspace(documents.sparkSession, "mix") as workspace:
        sampling_units = workspace.table(
            with_sampling_keys.groupBy("source", "draw").agg(
                F.sum("size").alias("size"), count("*").alias("rows")
            )
        )
        sources = sampling_units.groupBy("source").agg(
            F.sum("size").alias("source_size"), F.sum("rows").alias("rows")
        )
        budgets = _allocate_budgets(
            workspace.table(
                _with_source_weights(workspace.table(sources), config, workspace)
            ),
            config,
        )
        quotas = materialize_to_parquet(
            _with_sampling_threshold(budgets, sampling_units, workspace), "mix-quotas"
        )
    planned = join_spread(
        with_sampling_keys, quotas, ["source"], ["draw"], counts="rows"
    )
    copies = col("epochs") + when(col("draw") <= col("last_draw"), 1).otherwise(0)
    return unpack_rows(
        planned, source_size=col("source_size"), target=col("target"), copies=copies
    )


def mix_documents(
    documents: DataFrame,
    config: MixConfig,
    key: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """Build the mix using `with_word_statistics` and `plan_mix`, returning each document unchanged, once per copy."""
    rows = packed(documents, key=col(key), source=col(source), text=col(text))
    planned = plan_mix(with_word_statistics(rows).drop("text"), config, key="key")
    return unpack_rows(
        planned.select("row", explode(array_repeat(lit(0), col("copies").cast("int"))))
    )


def _with_source_weights(
    sources: DataFrame, config: MixConfig, workspace: Workspace
) -> DataFrame:
    if isinstance(config.weights, Mapping):
        cases = (
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in config.weights.items()
        )
        return sources.withColumn("weight", coalesce(*cases, lit(0.0)))
    ranked = with_preceding_total(
        sources, [], [asc_nulls_last("source")], lit(1), workspace
    )
    weights = array(*(lit(float(weight)) for weight in config.weights))
    return ranked.withColumn(
        "weight", weights[(col("preceding") % len(config.weights)).cast("int")]
    ).drop("preceding")


def _allocate_budgets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add each source's `target`, its number of complete `epochs`, and the remainder to sample (`rest`).

    Targets are the weights times a common scale factor, capped at each source's capacity. The factor is increased until
    it covers the shortfall of the exhausted sources; each iteration aggregates the sources table once.
    """
    capacity = col("source_size") * float(config.max_epochs)
    scale = 0.0
    while True:
        exhausted = capacity <= col("weight") * scale
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(exhausted, capacity)),
            F.sum(when(~exhausted, col("weight"))),
        ).first()
        next_scale = (
            (total_size * config.share - (capped_size or 0.0)) / uncapped_weight
            if uncapped_weight
            else scale
        )
        if next_scale <= scale:
            break
        scale = next_scale
    with_targets = sources.withColumn("target", least(capacity, col("weight") * scale))
    epochs = zeroifnull(floor(try_divide("target", "source_size")))
    return with_targets.withColumns(
        {"epochs": epochs, "rest": col("target") - epochs * col("source_size")}
    )


def _with_sampling_threshold(
    budgets: DataFrame, sampling_units: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return each source's budget with its largest selected sampling key, which is null if the sample is empty."""
    cumulative = with_preceding_total(
        sampling_units.drop("rows"), ["source"], [col("draw")], col("size"), workspace
    )
    within_budget = col("preceding") + col("size") / 2 < col("rest")
    return (
        join_spread(cumulative, budgets, ["source"], ["draw"], counts="rows")
        .groupBy("source", "rows", "source_size", "target", "epochs")
        .agg(F.max(when(within_budget, col("draw"))).alias("last_draw"))
    )
