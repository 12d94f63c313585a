"""Subscription lifetime-value jobs.

Inputs may be Parquet, comma- or semicolon-delimited CSV with a header, a table written by another job, or 'table:NAME'
from the Spark catalog.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cohortcast import schemas
from cohortcast.config import (
    CADENCES,
    DEFAULT_MODEL_NAME,
    DEFAULT_SPEC,
    ESTIMATORS,
    LEVELS,
    SERVED_CADENCES,
    WEEKLY,
    Cadence,
    ModelSpec,
)
from cohortcast.functions.calendar import last_sunday
from cohortcast.operators.models import model_levels
from cohortcast.plans.accounts import AccountTotalsTable
from cohortcast.plans.backtest import backtest
from cohortcast.plans.modelling import (
    ForecastOutputs,
    predict,
    score_files,
    train,
    train_learned,
    training_schema,
    write_acquisition_report,
)
from cohortcast.plans.refresh import RunInputs, refresh, serving_folder
from cohortcast.plans.serving import CostTable, CurveTables
from cohortcast.plans.staging import (
    StagedExtracts,
    check_files,
    import_lines,
    normalize_advertisers,
)
from cohortcast.queries import (
    estimates,
    extracts,
    forecasts,
    ledger,
    models,
    publishing,
    runs,
    streams,
)
from cohortcast.runtime import build_session
from cohortcast.sources.files import read_costs, read_input, read_raw_lines
from cohortcast.sources.model_store import ModelStore
from cohortcast.sources.stored import StoredTable
from cohortcast.sources.warehouse import Warehouse
from cohortcast.streaming.charges import (
    CohortRevenueJob,
    InitialBillingJob,
    OperatorBilling,
    PaymentSpells,
)
from cohortcast.streaming.job import Inbox, StreamJob
from cohortcast.streaming.subscribers import ModelUpdateJob, SubscriberScoringJob


def get_report_registry() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the built-in report functions, keyed by name."""
    return {
        name: function
        for module in (
            extracts,
            models,
            forecasts,
            publishing,
            runs,
            ledger,
            streams,
            estimates,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _read_optional_costs(spark: SparkSession, source: str | None) -> DataFrame | None:
    return read_costs(spark, source) if source else None


def _priors(
    spark: SparkSession, source: str | None, cadence: Cadence
) -> DataFrame | None:
    return read_input(spark, source, schemas.priors(cadence)) if source else None


def _read_training_input(
    spark: SparkSession, args: argparse.Namespace, spec: ModelSpec
) -> DataFrame:
    extract_schema = schemas.training_extract_schema(args.cadence)
    return read_input(
        spark,
        args.input,
        training_schema(args.cadence, spec),
        keep=spec.levels,
        optional=extract_schema,
    )


def _extract(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stage the training and scoring extracts of a run as gzip text."""
    subscribers = read_input(
        spark, args.input, schemas.training_extract_schema(args.cadence)
    )
    staged = StagedExtracts(spark, args.output, args.cadence)
    staged.stage_training(subscribers, last_sunday(args.run_date))
    staged.stage_scoring(subscribers, args.run_date)


def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train retention curves and save the model."""
    spec = ModelSpec(
        levels=tuple(args.levels),
        multipliers=tuple(
            args.multipliers or (10**depth for depth in range(1, len(args.levels) + 1))
        ),
        estimator=args.estimator,
        recruiting_only=not args.keep_all_segments,
        shift_late_bills=args.shift_late_bills,
        age_column=args.age_column,
    )
    train(
        _read_training_input(spark, args, spec),
        args.model_folder,
        args.cadence,
        args.model_name,
        args.run_week,
        spec,
    )


def _train_learned(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train curves with blend weights learned from the data, and save them with model-specific priors."""
    subscribers = _read_training_input(spark, args, DEFAULT_SPEC)
    store = ModelStore(spark, args.model_folder, args.model_version)
    train_learned(
        subscribers,
        _priors(spark, args.priors, args.cadence),
        store,
        args.cadence,
        args.run_week,
    )
    print(f"predict with --priors {store.priors(args.cadence, args.run_week).path}")


def _predict(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score subscribers with a saved model; write the forecast, catalog, curves, totals and segment values."""
    levels = model_levels(
        ModelStore(spark, args.model_folder, args.model_version).load(
            args.cadence, args.run_week
        )
    )
    forecast = predict(
        read_input(
            spark, args.input, schemas.scoring_extract_schema(args.cadence), keep=levels
        ),
        args.output,
        args.model_folder,
        args.cadence,
        args.model_version,
        args.run_week,
        _priors(spark, args.priors, args.cadence),
        pool_repeated_ids=not args.reject_repeated_ids,
    )
    outputs = ForecastOutputs(spark, args.output, args.cadence)
    outputs.write_reports(
        forecast, _read_optional_costs(spark, args.costs), args.model_version
    )


def _acquisition(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compute acquisition cost ceilings at four levels from the weekly segment values written by predict."""
    weekly_value = ForecastOutputs(spark, args.forecasts, WEEKLY).segment_value.read()
    write_acquisition_report(
        weekly_value,
        read_input(spark, args.signups, schemas.SIGNUP_COUNTS),
        args.output,
    )


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the curves written by predict to the serving tables, and append costs."""
    curves = ForecastOutputs(spark, args.forecasts, args.cadence).curves.read()
    CurveTables(spark, serving_folder(args.output), args.cadence).publish(curves)
    if args.costs:
        CostTable(spark, serving_folder(args.output)).load(
            _read_optional_costs(spark, args.costs)
        )


def _load_costs(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append a batch of revenue shares to the cost table, and write the change in each segment's share."""
    share_changes = CostTable(spark, serving_folder(args.output)).import_delivery(
        args.input
    )
    StoredTable(spark, f"{args.output}/cost_moves").replace(share_changes)


def _unify_names(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write copies of the input tables with normalized advertiser names."""
    normalize_advertisers(Warehouse(spark, args.tables), args.output)


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run or resume the full weekly pipeline."""
    inputs = RunInputs.from_warehouse(Warehouse(spark, args.tables))
    refresh(inputs, args.run_date, args.output, args.model_name, args.redo)


def _backtest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Retrain and forecast at historical as-of dates, four weeks apart."""
    inputs = RunInputs.from_warehouse(Warehouse(spark, args.tables), with_costs=False)
    backtest(inputs, args.top_day, args.weeks, args.output, args.model_name, args.redo)


def _import_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest raw extract files into typed tables, quarantine invalid rows and write a validation result per file."""
    lines = read_raw_lines(spark, args.files)
    import_lines(lines, args.output)
    check_files(lines, args.output)


def _score_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score the raw extract files that pass validation, using the saved models."""
    sources = zip(SERVED_CADENCES, (args.weekly_priors, args.monthly_priors))
    priors = {
        cadence: _priors(spark, source, cadence)
        for cadence, source in sources
        if source
    }
    store = ModelStore(spark, args.model_folder, args.model_name)
    score_files(
        read_raw_lines(spark, args.files), args.output, store, priors, args.run_week
    )


def _merge_charges(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge ledger charges into each subscriber's revenue to date."""
    AccountTotalsTable(spark, args.output).merge_quarters(
        read_input(spark, args.input, schemas.CHARGES)
    )


def _run_streaming_job(job: StreamJob, args: argparse.Namespace) -> None:
    if args.every:
        job.start(args.every).awaitTermination()
    else:
        job.catch_up()


def _read_charges_stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return Inbox(spark, args.inbox, schemas.CHARGES).stream()


def _stream_scores(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score a stream of subscribers with a saved model."""
    subscribers = Inbox(
        spark, args.inbox, schemas.scoring_extract_schema(args.cadence)
    ).stream()
    model = ModelStore(spark, args.model_folder, args.model_name).load(
        args.cadence, args.run_week
    )
    priors = _priors(spark, args.priors, args.cadence)
    _run_streaming_job(
        SubscriberScoringJob(subscribers, args.output, args.cadence, model, priors),
        args,
    )


def _stream_model(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update a saved model from a stream of subscribers."""
    subscribers = Inbox(
        spark, args.inbox, schemas.training_extract_schema(args.cadence)
    ).stream()
    store = ModelStore(spark, args.model_folder, args.model_name)
    _run_streaming_job(
        ModelUpdateJob(subscribers, args.output, args.cadence, store), args
    )


def _stream_revenue(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update revenue per cohort and period from a stream of charges."""
    subscriptions = read_input(spark, args.subscriptions, schemas.SUBSCRIPTIONS)
    _run_streaming_job(
        CohortRevenueJob(_read_charges_stream(spark, args), args.output, subscriptions),
        args,
    )


def _stream_billing(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update each operator's daily collection rate from a stream of charges."""
    _run_streaming_job(
        OperatorBilling(_read_charges_stream(spark, args), args.output), args
    )


def _stream_spells(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update each subscriber's payment spells from a stream of charges."""
    _run_streaming_job(
        PaymentSpells(_read_charges_stream(spark, args), args.output), args
    )


def _stream_first_payments(spark: SparkSession, args: argparse.Namespace) -> None:
    """Join the sign-up and charge streams to find each first payment."""
    signups = Inbox(spark, args.signup_inbox, schemas.SUBSCRIPTIONS).stream()
    _run_streaming_job(
        InitialBillingJob(signups, _read_charges_stream(spark, args), args.output), args
    )


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a built-in report to a new Parquet directory."""
    get_report_registry()[args.name](spark, args.tables).write.parquet(args.output)


def _cadence(name: str) -> Cadence:
    if name not in CADENCES:
        raise argparse.ArgumentTypeError(f"choose from {', '.join(CADENCES)}")
    return CADENCES[name]


_ARGUMENTS = {
    "input": {"help": "the rows to work on"},
    "output": {"help": "the folder to write to"},
    "tables": {"help": "the folder with the input tables"},
    "files": {"help": "a folder or pattern of raw extract files"},
    "forecasts": {"help": "the output folder of predict"},
    "signups": {"help": "sign-up counts"},
    "inbox": {"help": "the folder in which Parquet files arrive"},
    "signup_inbox": {"help": "the folder in which Parquet files of sign-ups arrive"},
    "subscriptions": {"help": "the ledger's subscriptions"},
    "model_folder": {"help": "where models are stored"},
    "model_version": {"help": "the stored model's name, which also labels the reports"},
    "cadence": {"type": _cadence, "help": "day, week or month"},
    "top_day": {"type": date.fromisoformat, "help": "the newest as-of day"},
    "weeks": {"type": int, "help": "how many weeks to go back"},
    "name": {
        "choices": sorted(get_report_registry()),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "--run-date": {
        "type": date.fromisoformat,
        "default": date.today(),
        "help": "data is cut at the Sunday before",
    },
    "--run-week": {"type": int, "help": "the YYYYWW that the model is stored under"},
    "--model-name": {"default": DEFAULT_MODEL_NAME, "help": "default: %(default)s"},
    "--levels": {
        "nargs": "+",
        "default": LEVELS,
        "help": "segment columns from coarse to fine",
    },
    "--multipliers": {
        "nargs": "+",
        "type": float,
        "help": "weight of a subscriber per level; default: 10, 100, ...",
    },
    "--estimator": {
        "choices": ESTIMATORS,
        "default": "chained",
        "help": "default: %(default)s",
    },
    "--age-column": {"help": "a column with each row's age in periods"},
    "--shift-late-bills": {
        "action": "store_true",
        "help": "close the gaps in each row's payments first",
    },
    "--keep-all-segments": {
        "action": "store_true",
        "help": "also keep segments that no longer recruit",
    },
    "--reject-repeated-ids": {
        "action": "store_true",
        "help": "stop instead of pooling them",
    },
    "--priors": {"help": "regional curves; without them there is no regional source"},
    "--weekly-priors": {"help": "regional curves for weekly files"},
    "--monthly-priors": {"help": "regional curves for monthly files"},
    "--every": {
        "help": "keep running with a batch per interval, such as '15 minutes'; by default catch up and stop"
    },
    "--costs": {"help": "revenue shares"},
    "--redo": {
        "action": "store_true",
        "help": "run finished work afresh, as after correcting the input",
    },
}

_COMMANDS = {
    "extract": (_extract, "input output cadence --run-date"),
    "train": (
        _train,
        "input model_folder cadence --model-name --run-week --levels --multipliers --estimator --age-column "
        "--shift-late-bills --keep-all-segments",
    ),
    "train-learned": (
        _train_learned,
        "input model_folder cadence model_version --run-week --priors",
    ),
    "predict": (
        _predict,
        "input output model_folder cadence model_version --run-week --priors --costs --reject-repeated-ids",
    ),
    "acquisition": (_acquisition, "forecasts signups output"),
    "publish": (_publish, "forecasts output cadence --costs"),
    "load-costs": (_load_costs, "input output"),
    "unify-names": (_unify_names, "tables output"),
    "refresh": (_refresh, "tables output --run-date --model-name --redo"),
    "backtest": (_backtest, "tables output top_day weeks --model-name --redo"),
    "import-files": (_import_files, "files output"),
    "score-files": (
        _score_files,
        "files output model_folder --model-name --run-week --weekly-priors --monthly-priors",
    ),
    "merge-charges": (_merge_charges, "input output"),
    "stream-scores": (
        _stream_scores,
        "inbox output model_folder cadence --model-name --run-week --priors --every",
    ),
    "stream-model": (
        _stream_model,
        "inbox output model_folder cadence --model-name --every",
    ),
    "stream-revenue": (_stream_revenue, "inbox subscriptions output --every"),
    "stream-billing": (_stream_billing, "inbox output --every"),
    "stream-spells": (_stream_spells, "inbox output --every"),
    "stream-first-payments": (
        _stream_first_payments,
        "inbox signup_inbox output --every",
    ),
    "report": (_report, "name tables output"),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cohortcast", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (job, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for argument in arguments.split():
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("cohortcast").setLevel(logging.INFO)
    args.job(build_session(), args)
