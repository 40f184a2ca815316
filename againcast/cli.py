"""Runs a job or a named query. Each command's options are its function's parameters."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import is_dataclass
from datetime import date, datetime, timedelta
from types import ModuleType, NoneType, UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from againcast.functions.times import to_naive_utc
from againcast.jobs import job, overwrite_table
from againcast.model import inputs, training
from againcast.model import queries as model_queries
from againcast.plans import (
    entities,
    event_reports,
    ingest,
    sketches,
    synthesis,
    training_sets,
)
from againcast.plans import queries as plan_queries
from againcast.serving import monitoring, scoring
from againcast.serving import queries as serving_queries
from againcast.sources.scratch import scratch_scope
from againcast.store import cache, offline, online, point_in_time
from againcast.store import queries as store_queries
from againcast.streaming import (
    buffers,
    changelog,
    live_features,
    pushes,
    requests,
    tracking,
)
from againcast.streaming import ingest as topic_ingest
from againcast.streaming import queries as streaming_queries

JOBS = (
    ingest.import_history,
    ingest.export_history,
    ingest.publish_events,
    ingest.merge_topic,
    event_reports.describe_log,
    entities.build_entity_set,
    synthesis.synthesize_features,
    sketches.add_reach_sketches,
    training_sets.build_training_set,
    training_sets.refresh_training_set,
    training_sets.export_training_set,
    training_sets.import_training_set,
    point_in_time.build_training_set_from_view,
    offline.prepare_view_source,
    offline.build_user_view,
    offline.backfill_snapshots,
    offline.compact_view_log,
    online.materialize_view,
    online.merge_online_sources,
    online.retrieve_features,
    point_in_time.retrieve_past_features,
    cache.backfill_cache,
    cache.compact_cache,
    inputs.encode_text_columns,
    training.train_model,
    training.evaluate_holdout,
    training.cross_validate,
    training.retrain,
    training.walk_forward,
    training.try_habit_features,
    scoring.validate_requests,
    scoring.score_from_cache,
    scoring.score_from_view,
    scoring.score_from_history,
    scoring.score_purchased_pairs,
    monitoring.describe_models,
    monitoring.check_model_inputs,
    topic_ingest.ingest_topic,
    topic_ingest.keep_daily_totals,
    topic_ingest.drop_retries,
    topic_ingest.route_late_events,
    buffers.maintain_buffers,
    live_features.keep_cache_fresh,
    live_features.hand_over_cache,
    live_features.keep_scores_fresh,
    live_features.keep_features_aged,
    live_features.keep_lifetime_features,
    changelog.log_feature_changes,
    tracking.track_cache_lifetimes,
    tracking.track_labels,
    pushes.apply_pushes,
    requests.enrich_requests,
    requests.score_live_requests,
)


def get_public_functions(*modules: ModuleType) -> tuple[Callable, ...]:
    return tuple(
        function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    )


QUERY_FUNCTIONS = get_public_functions(
    plan_queries, store_queries, model_queries, serving_queries, streaming_queries
)


def timestamp(text: str) -> datetime:
    return to_naive_utc(datetime.fromisoformat(text))


def seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


_ARGUMENT_PARSERS = {datetime: timestamp, date: date.fromisoformat, timedelta: seconds}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="againcast", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job in JOBS:
        _add_command(subparsers, job)
    _add_query_commands(
        subparsers.add_parser("query", help="Run a named query on a data folder."),
        QUERY_FUNCTIONS,
    )
    return parser


def build_query_parser(
    program: str, queries: Sequence[Callable]
) -> argparse.ArgumentParser:
    """Build a standalone parser for additional query functions that return a DataFrame."""
    parser = argparse.ArgumentParser(prog=program)
    _add_query_commands(parser, queries)
    return parser


def execute(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the selected command and print its report."""
    with scratch_scope(spark):
        result = args.function(spark, **_build_arguments(args.function, args))
        if isinstance(result, DataFrame):
            if not args.output:
                result.show(truncate=40)
                return
            result = overwrite_table(result, args.output)
        print(json.dumps(result, indent=2, default=str))


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    args = (parser or build_parser()).parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("againcast").setLevel(logging.INFO)
    builder = SparkSession.builder.appName(f"againcast {args.function.__name__}")
    try:
        execute(builder.config("spark.ui.enabled", "false").getOrCreate(), args)
    except (FileNotFoundError, FileExistsError, ValueError) as error:
        sys.exit(f"againcast: {error}")


def _add_query_commands(
    parser: argparse.ArgumentParser, queries: Sequence[Callable]
) -> None:
    subparsers = parser.add_subparsers(required=True, metavar="NAME")
    for function in queries:
        subparser = _add_command(subparsers, function)
        subparser.add_argument(
            "--output", help="write the result here instead of showing its start"
        )


def _add_command(subparsers: Any, function: Callable) -> argparse.ArgumentParser:
    docstring = inspect.getdoc(function)
    summary = docstring.splitlines()[0].replace("%", "%%")
    subparser = subparsers.add_parser(
        function.__name__, help=summary, description=docstring
    )
    subparser.set_defaults(function=function)
    _add_options(subparser, function)
    return subparser


def _add_options(subparser: argparse.ArgumentParser, function: Callable) -> None:
    for parameter in _get_parameters(function):
        param_type = parameter.annotation
        if is_dataclass(param_type):
            _add_options(subparser, param_type)
            continue
        kwargs: dict[str, Any] = {"required": True}
        if parameter.default is not parameter.empty:
            kwargs = {"default": parameter.default, "help": "default: %(default)s"}
        if get_origin(param_type) is UnionType:
            (param_type,) = set(get_args(param_type)) - {NoneType}
        if get_origin(param_type) is Sequence:
            kwargs["nargs"], (param_type,) = "+", get_args(param_type)
        if param_type is bool:
            kwargs["action"] = "store_true"
        else:
            kwargs["type"] = _ARGUMENT_PARSERS.get(param_type, param_type)
        subparser.add_argument(f"--{parameter.name.replace('_', '-')}", **kwargs)


def _build_arguments(function: Callable, args: argparse.Namespace) -> dict[str, Any]:
    def resolve_argument(parameter: inspect.Parameter) -> Any:
        if is_dataclass(parameter.annotation):
            return parameter.annotation(**_build_arguments(parameter.annotation, args))
        return getattr(args, parameter.name)

    return {
        parameter.name: resolve_argument(parameter)
        for parameter in _get_parameters(function)
    }


def _get_parameters(function: Callable) -> list[inspect.Parameter]:
    return [
        p for p in inspect.signature(function).parameters.values() if p.name != "spark"
    ]
