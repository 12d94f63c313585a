"""Weekly pipeline: extract, train, forecast, report and publish, for weekly and monthly subscriptions.

Output folder layout:

    models/<model name>/<run week>/<cadence>     trained curves
    runs/<model name>/<run week>/<cadence>/...   extracts, forecast, catalog, curves, period totals, segment value
    runs/<model name>/<run week>/_stages         stage completion markers and redo markers
    serving/curves/<cadence>/{current,history}   published curves
    serving/costs                                deduplicated revenue shares
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cohortcast.config import DEFAULT_MODEL_NAME, SERVED_CADENCES, Cadence
from cohortcast.functions.calendar import last_sunday, iso_week_key
from cohortcast.plans.modelling import ForecastOutputs, predict, train
from cohortcast.plans.serving import CostTable, CurveTables
from cohortcast.plans.staging import StagedExtracts
from cohortcast.runtime import map_concurrently
from cohortcast.sources.filesystem import Folder
from cohortcast.sources.formats import PARQUET
from cohortcast.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunInputs:
    """Input DataFrames for a run. They can come from any Spark source: files, a catalog table or JDBC."""

    subscribers: Mapping[Cadence, DataFrame]
    priors: Mapping[Cadence, DataFrame] = field(default_factory=dict)
    costs: DataFrame | None = None

    @classmethod
    def from_warehouse(cls, warehouse: Warehouse, with_costs: bool = True) -> RunInputs:
        return cls(
            subscribers={
                cadence: warehouse.subscribers(cadence) for cadence in SERVED_CADENCES
            },
            priors={cadence: warehouse.priors(cadence) for cadence in SERVED_CADENCES},
            costs=warehouse.costs() if with_costs else None,
        )

    @property
    def spark(self) -> SparkSession:
        return next(iter(self.subscribers.values())).sparkSession


def model_folder(output: str) -> str:
    return f"{output}/models"


def serving_folder(output: str) -> str:
    return f"{output}/serving"


class WeeklyRun:
    """A resumable pipeline run for one week. Completed stages are recorded and skipped on restart."""

    def __init__(
        self,
        inputs: RunInputs,
        run_date: date,
        output: str,
        model_name: str = DEFAULT_MODEL_NAME,
    ):
        self.run_date = run_date
        self.as_of = last_sunday(run_date)
        self.run_week = iso_week_key(self.as_of)
        self._inputs = inputs
        self._output = output
        self._model_name = model_name
        self._spark = inputs.spark
        self._folder = f"{output}/runs/{model_name}/{self.run_week}"
        self._redos = Folder(self._spark, f"{self._folder}/_stages/redos")
        self._attempt = sum(name.endswith(".json") for name in self._redos.names())

    @property
    def _stages(self) -> Folder:
        path = (
            f"{self._redos.path}/{self._attempt}"
            if self._attempt
            else f"{self._folder}/_stages"
        )
        return Folder(self._spark, path)

    def start_over(self) -> None:
        """Mark all stages as incomplete. The reset persists across restarts, and outputs remain until overwritten."""
        self._redos.write_record(
            f"{self._attempt + 1}.json", {"run_date": self.run_date.isoformat()}
        )
        self._attempt += 1

    def outputs(self, cadence: Cadence) -> ForecastOutputs:
        return ForecastOutputs(self._spark, self._folder, cadence)

    def finished_stages(self) -> list[str]:
        return [
            name.removesuffix(".json")
            for name in self._stages.names()
            if name.endswith(".json")
        ]

    def prepare(self) -> None:
        """Extract, train, forecast and write reports without modifying the serving tables."""
        map_concurrently(self._spark, self._prepare, self._inputs.subscribers)

    def publish(self, cadences: Sequence[Cadence] | None = None) -> None:
        """Publish curves for the given cadences (default: all). Every cadence in the run must be prepared first."""
        completed = self.finished_stages()
        if pending := [
            c.name
            for c in self._inputs.subscribers
            if f"forecast-{c.name}" not in completed
        ]:
            raise RuntimeError(
                f"run {self.run_week} has no finished forecast for: {', '.join(pending)}"
            )
        map_concurrently(
            self._spark,
            self._publish,
            self._inputs.subscribers if cadences is None else cadences,
        )

    def load_costs(self) -> None:
        if self._inputs.costs is not None:
            self._stage(
                "costs",
                lambda: CostTable(self._spark, serving_folder(self._output)).load(
                    self._inputs.costs
                ),
            )

    def _prepare(self, cadence: Cadence) -> None:
        subscribers = self._inputs.subscribers[cadence]
        priors = self._inputs.priors.get(cadence)
        # Only Spark reads these extracts, so stage them as Parquet, which is splittable and supports pruning.
        extracts = StagedExtracts(self._spark, self._folder, cadence, PARQUET)
        model_args = (
            model_folder(self._output),
            cadence,
            self._model_name,
            self.run_week,
        )

        def stage_extracts() -> None:
            # The training extract includes new subscribers and their first payments. Reuse it to scan the input once.
            training_df = extracts.stage_training(subscribers, self.as_of)
            extracts.stage_scoring(training_df, self.run_date)

        def run_forecast() -> None:
            forecast = predict(
                extracts.scoring.read(), self._folder, *model_args, priors=priors
            )
            self.outputs(cadence).write_reports(
                forecast, self._inputs.costs, self._model_name
            )

        self._stage(f"extract-{cadence.name}", stage_extracts)
        self._stage(
            f"train-{cadence.name}",
            lambda: train(extracts.training.read(), *model_args),
        )
        self._stage(f"forecast-{cadence.name}", run_forecast)

    def _publish(self, cadence: Cadence) -> None:
        tables = CurveTables(self._spark, serving_folder(self._output), cadence)
        self._stage(
            f"publish-{cadence.name}",
            lambda: tables.publish(self.outputs(cadence).curves.read()),
        )

    def _stage(self, name: str, stage_fn: Callable[[], object]) -> None:
        if name in self.finished_stages():
            log.info("run %s: %s was already finished", self.run_week, name)
            return
        start_time = time.monotonic()
        stage_fn()
        elapsed_seconds = time.monotonic() - start_time
        self._stages.write_record(
            f"{name}.json",
            {"as_of": self.as_of.isoformat(), "seconds": elapsed_seconds},
        )
        log.info("run %s: %s finished in %.1f s", self.run_week, name, elapsed_seconds)


def refresh(
    inputs: RunInputs,
    run_date: date,
    output: str,
    model_name: str = DEFAULT_MODEL_NAME,
    redo: bool = False,
) -> WeeklyRun:
    """Run or resume the weekly job as of the last Sunday before `run_date`, stopping if a stage fails.

    Set `redo` to rerun every stage and overwrite that week's outputs, e.g. after correcting the input. Previously
    published curves stay readable until the new ones are published, and are then retained in the history table.
    """
    run = WeeklyRun(inputs, run_date, output, model_name)
    if redo:
        run.start_over()
    run.prepare()
    run.publish()
    run.load_costs()
    return run
