"""Command-line interface. Each job is a subcommand whose arguments are derived from its signature."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from types import ModuleType
from typing import Literal, get_args, get_origin

from pyspark.sql import DataFrame

from txnrisk.errors import JobError
from txnrisk.jobs import (
    audits,
    datasets,
    ingest,
    redrive,
    scoring,
    training,
    validation,
)
from txnrisk.plans import (
    exploration,
    intake,
    learning,
    live,
    past_scores,
    preparation,
    saved_models,
)
from txnrisk.session import build_session
from txnrisk.streaming import alerts, cases, confirmations, monitoring, retraining
from txnrisk.streaming import scoring as live_scoring
from txnrisk.streaming.runner import StreamJob

JOBS = (
    ingest.describe_delivery,
    ingest.quarantine_delivery,
    ingest.bulk_load,
    ingest.import_table,
    ingest.load_new_files,
    ingest.merge_delivery,
    ingest.publish_csv,
    ingest.publish_table,
    datasets.mix_dataset,
    datasets.mix_by_header,
    datasets.export_csv,
    datasets.backfill_alerts,
    datasets.split_by_class,
    datasets.undersample,
    datasets.build_address_profiles,
    training.train_binary,
    training.train_families,
    training.train_weighted,
    training.retrain_on_false_alerts,
    training.load_train_evaluate,
    training.refresh_table_and_model,
    validation.holdout_by_address,
    validation.backtest_by_year,
    validation.tune_forest,
    scoring.score_table,
    scoring.score_delivery,
    scoring.evaluate_model,
    scoring.calibrate,
    redrive.redrive_dead_letters,
    audits.audit_topic,
    audits.measure_drift,
    alerts.archive_alerts,
    alerts.archive_daily_alerts,
    alerts.compact_alerts,
    alerts.replay_alerts,
    alerts.archive_unique_alerts,
    alerts.archive_dead_letters,
    alerts.flag_known_addresses,
    live_scoring.score_stream,
    live_scoring.fan_out,
    monitoring.count_hourly_alerts,
    monitoring.watch_live_quality,
    cases.maintain_watchlist,
    cases.track_incidents,
    confirmations.confirm_alerts,
    retraining.score_and_retrain,
)
QUERY_MODULES = (
    intake,
    preparation,
    exploration,
    saved_models,
    past_scores,
    learning,
    live,
)


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> int:
    """Run one job or named query, and return the exit status."""
    arguments = vars((parser or build_parser()).parse_args(argv))
    handler = arguments.pop("run")
    save_path = arguments.pop("save", None)
    show_rows = arguments.pop("show", 0)
    spark_conf = dict(arguments.pop("conf"))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("txnrisk").setLevel(logging.INFO)
    try:
        result = handler(
            build_session(f"txnrisk {handler.__name__}", spark_conf), **arguments
        )
    except JobError as error:
        print(f"txnrisk: {error}", file=sys.stderr)
        return 1
    if isinstance(result, StreamJob):
        result.wait()
    elif save_path:
        result.write.parquet(save_path)
    elif show_rows:
        result.show(show_rows)
    return 0


def build_parser(
    program: str = "txnrisk",
    jobs: Sequence[Callable] = JOBS,
    query_modules: Sequence[ModuleType] = QUERY_MODULES,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and the named queries nested under `query`."""
    parser = argparse.ArgumentParser(
        prog=program, description=sys.modules[program].__doc__.splitlines()[0]
    )
    parser.add_argument(
        "--conf",
        metavar="KEY=VALUE",
        type=_setting,
        action="append",
        default=[],
        help="for Spark",
    )
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    for job in jobs:
        _add_command(subparsers, job.__name__.replace("_", "-"), job)

    query_parser = subparsers.add_parser(
        "query", help="Run a named query on a folder of the standard tables."
    )
    query_subparsers = query_parser.add_subparsers(metavar="NAME", required=True)
    for module in query_modules:
        for name, query in inspect.getmembers(module, inspect.isfunction):
            if query.__module__ == module.__name__ and not name.startswith("_"):
                _add_command(query_subparsers, name, query)
    return parser


def _add_command(subparsers: argparse.Action, name: str, handler: Callable) -> None:
    description = inspect.getdoc(handler)
    command = subparsers.add_parser(
        name,
        help=description.splitlines()[0].replace("%", "%%"),
        description=description,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    command.set_defaults(run=handler)
    signature = inspect.signature(handler)
    for parameter in list(signature.parameters.values())[1:]:
        if parameter.kind is parameter.KEYWORD_ONLY:
            command.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **_build_argument_kwargs(parameter),
            )
        else:
            command.add_argument(parameter.name)
    if signature.return_annotation is DataFrame:
        command.add_argument(
            "--save",
            metavar="PATH",
            help="write the returned rows to a new Parquet table",
        )
        command.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=20,
            help="or print so many (default: 20)",
        )


def _build_argument_kwargs(parameter: inspect.Parameter) -> dict:
    annotation = parameter.annotation
    base_kwargs = {"default": parameter.default, "help": "default: %(default)s"}
    if annotation is bool:
        return {"action": "store_true"}
    if get_origin(annotation) is Literal:
        return base_kwargs | {"choices": get_args(annotation)}
    if get_origin(annotation) is Sequence:
        return base_kwargs | {"type": get_args(annotation)[0], "nargs": "+"}
    numeric_types = [
        member
        for member in get_args(annotation) or [annotation]
        if member in (int, float)
    ]
    return base_kwargs | {"type": numeric_types[0] if numeric_types else str}


def _setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value
