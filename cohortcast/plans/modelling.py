"""The two core jobs, `train` and `predict`, and the writers for forecast reports."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from cohortcast import schemas
from cohortcast.config import (
    COHORT_KEYS,
    DEFAULT_MODEL_NAME,
    DEFAULT_SPEC,
    SERVED_CADENCES,
    Cadence,
    ModelSpec,
)
from cohortcast.learning.credibility import fit_credibility_curves, build_learned_model
from cohortcast.operators import reports, staged_lines
from cohortcast.operators.acquisition import acquisition_report
from cohortcast.operators.extracts import require_identity
from cohortcast.operators.forecasting import Forecast, ScoringSet, segment_keys
from cohortcast.operators.models import model_levels
from cohortcast.operators.quality import require_unique
from cohortcast.operators.relational import SkewAwareLookup
from cohortcast.operators.training import train_curves
from cohortcast.runtime import materialize, run_concurrently, map_concurrently
from cohortcast.sources.formats import COMMA_TEXT, GZIP_SEMICOLON_TEXT, SEMICOLON_TEXT
from cohortcast.sources.model_store import ModelStore
from cohortcast.sources.stored import StoredTable


class ForecastOutputs:
    """Output tables for a cadence's forecast and reports, stored as delimited text under `<output_path>/<cadence>`.

    Args:
        gzip_curves: Compress the catalog and curve files. Curves repeat their keys on every period's row, so with many
            vintages the uncompressed output is far larger than the subscriber input.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_path: str,
        cadence: Cadence,
        gzip_curves: bool = False,
    ):
        self._spark, self._cadence = spark, cadence
        base_path = f"{output_path}/{cadence.name}"
        curve_format = GZIP_SEMICOLON_TEXT if gzip_curves else SEMICOLON_TEXT
        self.forecast = StoredTable(spark, f"{base_path}/forecast", SEMICOLON_TEXT)
        self.catalog = StoredTable(spark, f"{base_path}/catalog", curve_format)
        self.curves = StoredTable(spark, f"{base_path}/curves", curve_format)
        self.period_totals = StoredTable(
            spark, f"{base_path}/period_totals", COMMA_TEXT
        )
        self.segment_value = StoredTable(
            spark, f"{base_path}/segment_value", COMMA_TEXT
        )

    def write_curves(self, forecast: Forecast) -> DataFrame:
        """Write the catalog and the serving curves derived from it, and return the curves as read from storage."""
        catalog = self.catalog.replace(reports.curve_catalog(forecast))
        return self.curves.replace(
            reports.build_published_curves(catalog, self._cadence)
        )

    def write_reports(
        self, forecast: Forecast, costs: DataFrame | None, model_version: str
    ) -> None:
        """Write the catalog, the curves, the period totals and the segment values."""
        run_concurrently(
            self._spark,
            lambda: self.write_curves(forecast),
            lambda: self.period_totals.replace(
                reports.period_totals(forecast, model_version)
            ),
            lambda: self.segment_value.replace(
                reports.segment_value(forecast, costs, model_version)
            ),
        )


def training_schema(cadence: Cadence, spec: ModelSpec) -> StructType:
    """Return the input schema required to train with `spec`. Custom level columns are omitted and may have any type."""
    required_cols = {cadence.vintage_column, *cadence.payment_columns, *spec.levels}
    schema = StructType(
        [
            field
            for field in schemas.training_extract_schema(cadence)
            if field.name in required_cols
        ]
    )
    return schema.add(spec.age_column, schemas.INTEGER) if spec.age_column else schema


def _validate_training_input(
    subscribers: DataFrame, cadence: Cadence, spec: ModelSpec
) -> DataFrame:
    """Enforce the type of every declared column present in the input, including those that training does not use."""
    extract_schema = schemas.training_extract_schema(cadence)
    expected_schema = schemas.with_optional_fields(
        training_schema(cadence, spec), extract_schema, subscribers.columns
    )
    return schemas.conform_to_schema(subscribers, expected_schema, keep=spec.levels)


def train(
    subscribers: DataFrame,
    model_path: str,
    cadence: Cadence,
    model_name: str = DEFAULT_MODEL_NAME,
    run_week: int | None = None,
    spec: ModelSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Validate the input schema, train and save a model, and return it as read from storage."""
    validated = _validate_training_input(subscribers, cadence, spec)
    store = ModelStore(subscribers.sparkSession, model_path, model_name)
    return store.save(train_curves(validated, cadence, spec), cadence, run_week)


def train_learned(
    subscribers: DataFrame,
    priors: DataFrame | None,
    store: ModelStore,
    cadence: Cadence,
    run_week: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Train a model with learned weights, then save and return both the model and the priors to pass to `predict`."""
    validated = _validate_training_input(subscribers, cadence, DEFAULT_SPEC)
    expert_priors = (
        schemas.create_empty_df(store.spark, schemas.priors(cadence))
        if priors is None
        else priors
    )
    model, regional_priors = build_learned_model(
        fit_credibility_curves(validated, expert_priors, cadence), cadence
    )
    regional_priors = store.priors(cadence, run_week).replace(regional_priors)
    return store.save(model, cadence, run_week), regional_priors


def predict(
    subscribers: DataFrame,
    output_path: str,
    model_path: str,
    cadence: Cadence,
    model_version: str = DEFAULT_MODEL_NAME,
    run_week: int | None = None,
    priors: DataFrame | None = None,
    pool_repeated_ids: bool = True,
) -> Forecast:
    """Score subscribers with the model stored under the name `model_version`, and write one row per id.

    Without priors, the forecast has no regional component. Duplicate ids are pooled if `pool_repeated_ids` is set, and
    otherwise fail the job. The result can be passed to `ForecastOutputs.write_reports`.
    """
    spark = subscribers.sparkSession
    model = ModelStore(spark, model_path, model_version).load(cadence, run_week)
    typed = schemas.conform_to_schema(
        subscribers, schemas.scoring_extract_schema(cadence), keep=model_levels(model)
    )
    validated = require_identity(typed, cadence)
    if priors is not None:
        priors = schemas.conform_to_schema(priors, schemas.priors(cadence))
        require_unique(priors, "region")
    if not pool_repeated_ids:
        require_unique(validated, "tracking_id")
    scoring = ScoringSet(
        validated, cadence, segment_keys(model, *COHORT_KEYS), keep_rows=True
    )
    forecast = Forecast(scoring, model, priors)
    ForecastOutputs(spark, output_path, cadence).forecast.replace(forecast.wide())
    return forecast


def score_files(
    lines: DataFrame,
    output_path: str,
    store: ModelStore,
    priors: Mapping[Cadence, DataFrame],
    run_week: int | None = None,
) -> dict[Cadence, Forecast]:
    """Validate raw staged files and score each accepted file independently with the stored model for its cadence.

    Rejected files are listed with their validation results in `<output_path>/refused`.
    """
    spark = lines.sparkSession
    parsed = materialize(staged_lines.parse_lines(lines))
    rejected_files = staged_lines.validate_files(parsed).filter(
        col("verdict") != "accepted"
    )
    saved_rejections = StoredTable(spark, f"{output_path}/refused").replace(
        rejected_files
    )
    accepted_lines = SkewAwareLookup(
        saved_rejections.select("file_name"), ["file_name"]
    ).join_to(parsed, "left_anti")

    def score_cadence(cadence: Cadence) -> Forecast:
        model = store.load(cadence, run_week)
        subscribers = staged_lines.get_typed_subscribers(accepted_lines, cadence)
        forecast = Forecast(
            ScoringSet(subscribers, cadence, segment_keys(model), ["file_name"]),
            model,
            priors.get(cadence),
        )
        ForecastOutputs(spark, output_path, cadence).forecast.replace(forecast.wide())
        return forecast

    return dict(
        zip(SERVED_CADENCES, map_concurrently(spark, score_cadence, SERVED_CADENCES))
    )


def write_acquisition_report(
    weekly_value: DataFrame, signups: DataFrame, output_path: str
) -> DataFrame:
    """Write the max CPA report as CSV partitioned by report level, and return it as read from storage."""
    table = StoredTable(
        signups.sparkSession,
        f"{output_path}/acquisition",
        COMMA_TEXT,
        partition_by=["report_level"],
    )
    return table.replace(acquisition_report(weekly_value, signups))
