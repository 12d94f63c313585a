"""Bootstrap confidence intervals for observed subscriber lifetime."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    expr,
    lit,
    percentile,
    pmod,
    posexplode,
    try_divide,
    xxhash64,
)

from cohortcast.config import Cadence
from cohortcast.functions.keys import all_not_null
from cohortcast.functions.payments import total_paid
from cohortcast.runtime import materialize

# Approximate number of rows per resampling matrix.
_CHUNK_ROWS = 4096


def lifetime_intervals(
    subscribers: DataFrame,
    cadence: Cadence,
    confidence: float = 0.9,
    num_resamples: int = 500,
    seed: int = 0,
) -> DataFrame:
    """Compute each country's ratio of first-year revenue to first payments, with a bootstrap confidence interval.

    Only subscribers with a positive first payment and a complete first year are included. Uses the Poisson bootstrap:
    each row gets a Poisson(1) weight per resample, independently of other rows. Identical rows are aggregated first and
    share one Poisson(count) weight. Rows are hashed into chunks by value and each chunk's RNG is seeded with its chunk
    ID, so results are deterministic across retries and partitioning.
    """
    first_payment = col(cadence.first_payment)
    value_counts = materialize(
        subscribers.where(
            all_not_null(["country", cadence.last_payment]) & (first_payment > 0)
        )
        .groupBy(
            "country", first_payment.alias("first"), total_paid(cadence).alias("total")
        )
        .agg(count("*").alias("copies"))
    )

    def resample(chunk: pd.DataFrame) -> pd.DataFrame:
        chunk = chunk.sort_values(["country", "first", "total"])
        rng = np.random.default_rng([seed, chunk["chunk"].iloc[0]])
        weights = rng.poisson(chunk[["copies"]].to_numpy(), (len(chunk), num_resamples))
        countries, offsets = np.unique(chunk["country"], return_index=True)
        sums = {
            name: list(np.add.reduceat(chunk[[name]].to_numpy() * weights, offsets))
            for name in ("first", "total")
        }
        return pd.DataFrame({"country": countries, **sums})

    tail_probability = (1 - confidence) / 2
    num_chunks = value_counts.count() // _CHUNK_ROWS + 1
    bounds = (
        value_counts.withColumn(
            "chunk", pmod(xxhash64("country", "first", "total"), lit(num_chunks))
        )
        .groupBy("chunk")
        .applyInPandas(
            resample, "country string, first array<double>, total array<double>"
        )
        .select(
            "country",
            posexplode(arrays_zip("first", "total")).alias("resample", "sums"),
        )
        .groupBy("country", "resample")
        .agg(try_divide(F.sum("sums.total"), F.sum("sums.first")).alias("ratio"))
        .groupBy("country")
        .agg(
            percentile("ratio", [tail_probability, 1 - tail_probability]).alias(
                "bounds"
            )
        )
    )
    ratio = col("total") / col("first")
    observed_stats = value_counts.groupBy("country").agg(
        F.sum("copies").alias("subscribers"),
        expr("sum(copies * total) / sum(copies * first)").alias("lifetime"),
        F.min(ratio).alias("lowest"),
        F.max(ratio).alias("highest"),
    )
    # A ratio of sums lies between the min and max row-level ratios, so clamping only corrects floating-point error.
    return observed_stats.join(bounds, "country").selectExpr(
        "country",
        "subscribers",
        "lifetime",
        "least(greatest(bounds[0], lowest), highest) AS lower_bound",
        "least(greatest(bounds[1], lowest), highest) AS upper_bound",
    )
