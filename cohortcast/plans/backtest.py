"""Rolling backtest: compute the models and period totals that past runs would have produced.

Output directory layout:

    backtests/models/<model name>/<run week>/<cadence>                each fold's curves
    backtests/folds/<model name>/<as-of day>/<cadence>/period_totals  each fold's forecast, written last
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from cohortcast import schemas
from cohortcast.config import COHORT_KEYS, DEFAULT_MODEL_NAME, Cadence
from cohortcast.functions.calendar import fold_as_of_dates, iso_week_key
from cohortcast.operators.backtesting import filter_by_fold, prepare_folds
from cohortcast.operators.forecasting import Forecast
from cohortcast.operators.relational import union_by_name
from cohortcast.operators.reports import period_totals
from cohortcast.plans.modelling import ForecastOutputs
from cohortcast.plans.refresh import RunInputs
from cohortcast.runtime import map_concurrently
from cohortcast.sources.filesystem import Folder
from cohortcast.sources.model_store import ModelStore
from cohortcast.sources.stored import StoredTable


def backtest(
    inputs: RunInputs,
    end_date: date,
    weeks: int,
    output_path: str,
    model_name: str = DEFAULT_MODEL_NAME,
    redo: bool = False,
) -> DataFrame:
    """Run the folds going back `weeks` from `end_date`, and return all their period totals as read from storage.

    Pending folds are computed together. Completed folds are skipped unless `redo` marks them as outdated; those markers
    persist across restarts. Nothing is published, and production models are not modified.
    """
    spark = inputs.spark
    as_of_dates = fold_as_of_dates(end_date, weeks)
    if not as_of_dates:
        raise ValueError(
            f"the top day's week and {weeks} before it do not fill one four-week fold"
        )
    store = ModelStore(spark, f"{output_path}/backtests/models", model_name)

    def get_totals_table(as_of: date, cadence: Cadence) -> StoredTable:
        return ForecastOutputs(
            spark, f"{output_path}/backtests/folds/{model_name}/{as_of}", cadence
        ).period_totals

    def get_marker_folder(table: StoredTable) -> Folder:
        return Folder(spark, f"{table.path}/_outdated")

    def is_up_to_date(table: StoredTable) -> bool:
        return table.exists() and not get_marker_folder(table).holds(
            f"{table.commits()}.json"
        )

    def run_pending_folds(cadence: Cadence) -> None:
        pending_dates = [
            as_of
            for as_of in as_of_dates
            if not is_up_to_date(get_totals_table(as_of, cadence))
        ]
        if not pending_dates:
            return
        subscribers = schemas.conform_to_schema(
            inputs.subscribers[cadence], schemas.training_extract_schema(cadence)
        )
        scoring, models = prepare_folds(
            subscribers, cadence, pending_dates, COHORT_KEYS
        )
        predictions = period_totals(
            Forecast(scoring, models, inputs.priors.get(cadence)), model_name
        )

        def save_fold(as_of: date) -> None:
            store.save(filter_by_fold(models, as_of), cadence, iso_week_key(as_of))
            get_totals_table(as_of, cadence).replace(filter_by_fold(predictions, as_of))

        map_concurrently(spark, save_fold, pending_dates)

    if redo:
        for table in filter(
            is_up_to_date,
            [
                get_totals_table(as_of, cadence)
                for cadence in inputs.subscribers
                for as_of in as_of_dates
            ],
        ):
            get_marker_folder(table).write_record(
                f"{table.commits()}.json", {"top_day": end_date.isoformat()}
            )
    map_concurrently(spark, run_pending_folds, inputs.subscribers)
    return union_by_name(
        get_totals_table(as_of, cadence)
        .read()
        .select(lit(as_of).alias("as_of"), lit(cadence.name).alias("cadence"), "*")
        for cadence in inputs.subscribers
        for as_of in as_of_dates
    )
