"""Model diagnostics: cohort retention, training support per segment, and forecast attribution by source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    col,
    concat,
    count,
    count_if,
    get,
    lit,
    posexplode,
    try_divide,
    when,
    zip_with,
)

from cohortcast.config import DEFAULT_SPEC, Cadence, ModelSpec
from cohortcast.functions.curves import curve_total, or_zero, ratio_or_zero
from cohortcast.operators.forecasting import blend_sources, match_sources, segment_keys
from cohortcast.operators.models import model_levels
from cohortcast.operators.periods import by_period
from cohortcast.operators.relational import join_null_safe
from cohortcast.operators.training import (
    last_chained_period,
    compute_eligible_survival,
    build_training_cells,
)


def cohort_retention(
    subscribers: DataFrame, cadence: Cadence, spec: ModelSpec = DEFAULT_SPEC
) -> DataFrame:
    """Compute the mean payment, period-over-period retention, and direct and chained survival per cell and period.

    The product of the step ratios telescopes to the direct ratio, so chained survival equals direct survival up to
    the first period without revenue and is null afterwards.
    """
    cell_keys = ["depth", *spec.levels, "vintage"]
    cells = build_training_cells(subscribers, cadence, spec).withColumns(
        {
            "defined_until": last_chained_period(cadence),
            "amounts": array_prepend(
                F.slice("means", 2, cadence.horizon - 1), col("first_mean")
            ),
        }
    )
    points = by_period(
        cells,
        [*cell_keys, "imputed", "first_mean", "defined_until"],
        mean_amount="amounts",
        previous=concat(array(lit(None)), "amounts"),
    )

    def compute_ratio(denominator: str) -> Column:
        return when(col("period") == 1, 1.0).otherwise(
            try_divide("mean_amount", denominator)
        )

    return points.select(
        *cell_keys,
        "period",
        "imputed",
        "mean_amount",
        compute_ratio("previous").alias("step_retention"),
        compute_ratio("first_mean").alias("direct_survival"),
        when(col("period") <= col("defined_until"), compute_ratio("first_mean")).alias(
            "chained_survival"
        ),
    ).withColumnRenamed("vintage", cadence.vintage_column)


def model_support(
    subscribers: DataFrame, cadence: Cadence, spec: ModelSpec = DEFAULT_SPEC
) -> DataFrame:
    """Report every segment's training cells and supported periods before filtering, and whether the model keeps it.

    `blind_periods` counts periods where cells are old enough but none has a defined survival, so the rate is 0.
    """
    segment_columns = ["depth", *spec.levels]
    cells = build_training_cells(subscribers, cadence, spec).repartition(
        *segment_columns
    )
    cell_stats = cells.groupBy(*segment_columns).agg(
        count("*").alias("cells"),
        F.sum("subscribers").alias("subscribers"),
        F.min("age").alias("youngest_age"),
        count_if("imputed").alias("imputed_cells"),
        F.min("opening_period").alias("opening_period"),
    )
    period_stats = (
        compute_eligible_survival(cells, cadence, spec.estimator, segment_columns)
        .groupBy(*segment_columns, "period")
        .agg(count("survival").alias("defined"))
        .groupBy(*segment_columns)
        .agg(
            count("*").alias("supported_periods"),
            count_if(col("defined") == 0).alias("blind_periods"),
            F.min("period").alias("earliest"),
        )
    )
    is_in_model = col("earliest").isNotNull()
    if spec.recruiting_only:
        is_in_model &= col("earliest") == col("opening_period")
    return (
        join_null_safe(cell_stats, period_stats, segment_columns, "left")
        .fillna(0, ["supported_periods", "blind_periods"])
        .withColumn("kept", is_in_model)
        .drop("opening_period", "earliest")
    )


def forecast_attribution(
    subscribers: DataFrame, model: DataFrame, priors: DataFrame | None, cadence: Cadence
) -> DataFrame:
    """Compute each source's mean weight share and its contribution to forecast lifetime and value, per segment."""
    segment_columns = segment_keys(model)
    source_names = ["region", *model_levels(model)]
    segments = subscribers.groupBy(*segment_columns).agg(
        or_zero(F.sum(cadence.first_payment)).alias("first_total")
    )
    sources = blend_sources(
        match_sources(segments, model, priors, cadence), cadence
    ).select(
        *segment_columns,
        "first_total",
        "weight",
        posexplode("sources").alias("index", "curve"),
    )
    contributions = sources.withColumn(
        "shares", zip_with("curve.weights", "weight", ratio_or_zero)
    ).withColumn(
        "lifetime_part",
        or_zero(
            curve_total(
                zip_with("curve.rates", "shares", lambda rate, share: rate * share)
            )
        ),
    )
    return contributions.select(
        *segment_columns,
        get(lit(source_names), "index").alias("source"),
        col("curve").isNotNull().alias("matched"),
        (or_zero(curve_total("shares")) / (cadence.horizon - 1)).alias("weight_share"),
        "lifetime_part",
        (col("lifetime_part") * col("first_total")).alias("value_part"),
    )
