"""Reshape, reweight and compare trained models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_max,
    col,
    element_at,
    lit,
    rint,
    transform,
    when,
    zip_with,
)

from cohortcast.config import DEFAULT_SPEC, Cadence, ModelSpec
from cohortcast.functions.curves import lifetime, scale_curve, unpack_array
from cohortcast.operators.periods import by_period


def model_levels(model: DataFrame) -> list[str]:
    """Return the hierarchy levels the model was trained on: the columns between `depth` and `rates`."""
    columns = model.columns
    return columns[columns.index("depth") + 1 : columns.index("rates")]


def model_scope(model: DataFrame) -> list[str]:
    """Return any extra columns, which identify each model when a DataFrame holds several."""
    model_columns = {"depth", *model_levels(model), "rates", "weights"}
    return [column for column in model.columns if column not in model_columns]


def depth_multiplier(spec: ModelSpec) -> Column:
    """Return the per-subscriber weight for the row's hierarchy depth."""
    return element_at(
        lit([float(multiplier) for multiplier in spec.multipliers]), col("depth")
    )


def model_to_long(model: DataFrame) -> DataFrame:
    """Convert to long format: one row with `rate` and `weight` per depth, segment and period, starting at period 2."""
    return by_period(
        model,
        ["depth", *model_levels(model)],
        first_period=2,
        rate="rates",
        weight="weights",
    )


def model_to_wide(model: DataFrame, cadence: Cadence) -> DataFrame:
    """Convert to wide format: one row per segment and one column per weight and rate.

    `level_name` holds the key names for the row's depth, separated by '+'.
    """
    levels = model_levels(model)
    level_names = ["+".join(levels[:depth]) for depth in range(1, len(levels) + 1)]
    return model.withColumn(
        "level_name", element_at(lit(level_names), col("depth"))
    ).selectExpr(
        "level_name",
        *levels,
        *unpack_array("weights", cadence.weight_columns),
        f"1D AS rate_{cadence.first_payment}_cum",
        *unpack_array("rates", cadence.rate_columns),
    )


def scale_weights(model: DataFrame, factor: Column) -> DataFrame:
    return model.withColumn("weights", scale_curve("weights", factor))


def damp_small_segments(
    model: DataFrame,
    spec: ModelSpec = DEFAULT_SPEC,
    max_size_ratio: int = 10,
    damping: float = 100,
) -> DataFrame:
    """Return the model in long format, dividing weights by `damping` where the sample size is small.

    A sample is small if the segment has less than 1 / `max_size_ratio` of the subscribers contributing to the top-level
    (country) rate. Without damping, the depth multiplier lets a few subscribers outweigh an entire country.
    """
    top_level = spec.levels[0]
    top_count_col = f"{top_level}_subscribers"
    counts = transform(
        "weights", lambda weight: rint(weight / depth_multiplier(spec)).cast("long")
    )
    counts_df = model.withColumn("counts", counts)
    top_counts_df = counts_df.filter("depth = 1").select(
        top_level, col("counts").alias("top_counts")
    )
    keys = ["depth", *spec.levels]
    curves = {
        "rate": "rates",
        "subscribers": "counts",
        top_count_col: "top_counts",
        "weight": "weights",
    }
    long_df = by_period(
        counts_df.join(top_counts_df, top_level, "left"), keys, first_period=2, **curves
    )
    is_damped = (col("subscribers") * max_size_ratio < col(top_count_col)).eqNullSafe(
        True
    )
    weight = when(is_damped, col("weight") / damping).otherwise(col("weight"))
    return long_df.select(
        *keys,
        "period",
        "rate",
        "subscribers",
        top_count_col,
        is_damped.alias("damped"),
        weight.alias("weight"),
    )


def model_drift(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Compare two models per segment, reporting which contain it, both lifetimes and the largest rate change."""
    union_df = old_df.withColumnRenamed("rates", "old").unionByName(
        new_df.withColumnRenamed("rates", "new"), True
    )
    keys = ["depth", *model_levels(new_df)]
    paired_df = union_df.groupBy(*keys).agg(
        any_value("old", True).alias("old"), any_value("new", True).alias("new")
    )
    return paired_df.select(
        *keys,
        when(col("new").isNull(), "old")
        .when(col("old").isNull(), "new")
        .otherwise("both")
        .alias("presence"),
        lifetime("old").alias("old_lifetime"),
        lifetime("new").alias("new_lifetime"),
        array_max(
            zip_with("old", "new", lambda before, after: F.abs(after - before))
        ).alias("largest_shift"),
    )
