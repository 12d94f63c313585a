"""Streaming jobs for subscriber scoring and incremental model updates."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cohortcast.config import DEFAULT_SPEC, Cadence, ModelSpec
from cohortcast.operators.forecasting import score_rows, segment_keys
from cohortcast.operators.training import (
    with_cell_ages,
    cell_means,
    aggregate_cell_totals,
    fit_curves,
)
from cohortcast.sources.model_store import ModelStore
from cohortcast.streaming.job import StreamJob


class SubscriberScoringJob(StreamJob):
    """Stateless job that scores each incoming row with a fixed model and priors, and appends its first-year value."""

    def __init__(
        self,
        subscribers: DataFrame,
        folder: str,
        cadence: Cadence,
        model: DataFrame,
        priors: DataFrame | None,
    ):
        required_cols = [
            "tracking_id",
            cadence.vintage_column,
            cadence.first_payment,
            *segment_keys(model),
        ]
        super().__init__(subscribers.select(*required_cols), folder)
        self._cadence = cadence
        self._model = model
        self._priors = priors
        self.scores = self._table("scores")

    def update(self, batch_df: DataFrame, batch: str) -> None:
        self.scores.append(
            score_rows(batch_df, self._model, self._priors, self._cadence), batch
        )

    def result(self) -> DataFrame:
        return self.scores.read()


class ModelUpdateJob(StreamJob):
    """Overwrites the stored model after each micro-batch with one fitted on all data received so far.

    The streaming state holds only per-cell sums and counts, so its size is independent of the number of subscribers
    and earlier rows are never reread. The curves are fully refitted because a newer vintage changes every cell's age.
    """

    output_mode = "complete"

    def __init__(
        self,
        subscribers: DataFrame,
        folder: str,
        cadence: Cadence,
        model_store: ModelStore,
        spec: ModelSpec = DEFAULT_SPEC,
    ):
        super().__init__(aggregate_cell_totals(subscribers, cadence, spec), folder)
        self._cadence = cadence
        self._models = model_store
        self._spec = spec

    def update(self, batch_df: DataFrame, batch: str) -> None:
        cadence, spec = self._cadence, self._spec
        cells = with_cell_ages(cell_means(batch_df, cadence, spec), cadence, spec)
        self._models.save(fit_curves(cells, cadence, spec), cadence)

    def result(self) -> DataFrame:
        return self._models.load(self._cadence)
