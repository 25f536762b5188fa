"""Command-line interface for running jobs by name."""

import argparse
import importlib
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from typing import Any, get_args

from pyspark.sql import DataFrame, SparkSession

from tapeloom.forecasting.autoregression import RidgeForecaster
from tapeloom.forecasting.recurrent import RecurrentForecaster
from tapeloom.market.jobs import EmptyBatchError
from tapeloom.plans.first_load import first_time_load
from tapeloom.plans.nightly import RefreshStopped, nightly_refresh
from tapeloom.serving.clients import HttpClient
from tapeloom.settings import build_session, default_run_time
from tapeloom.sources.topics import FolderTopic, KafkaTopic, Topic

AREAS = (
    "market",
    "streaming",
    "news",
    "forecasting",
    "serving",
    "quality",
    "reshaping",
)
FORECASTERS = {"ridge": RidgeForecaster, "lstm": RecurrentForecaster}

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return jobs by name: the initial load, the nightly refresh and each ``queries`` module's public functions."""
    jobs: dict[str, Job] = {
        "first_time_load": first_time_load,
        "nightly_refresh": nightly_refresh,
    }
    for area in AREAS:
        module = importlib.import_module(f"tapeloom.{area}.queries")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                jobs[name] = function
    return jobs


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and show the first rows of its result."""
    jobs = discover_jobs()
    options = vars(_build_parser(jobs).parse_args(argv))
    job_name = options.pop("job")
    num_rows = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tapeloom").setLevel(logging.INFO)
    spark = build_session(f"tapeloom {job_name}")
    try:
        jobs[job_name](spark, **_resolve_options(spark, options)).show(
            num_rows, truncate=60
        )
    except (RefreshStopped, EmptyBatchError, FileNotFoundError) as error:
        raise SystemExit(
            f"{job_name} stopped at run time {options['as_of'].isoformat()}: {error}"
        ) from error


def _build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tapeloom", description="Market-data analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            argument_default=argparse.SUPPRESS,
        )
        subparser.add_argument(
            "--input",
            dest="input_dir",
            required=True,
            help="the folder of input tables",
        )
        subparser.add_argument(
            "--output",
            dest="output_dir",
            help="where tables are kept; by default a fresh folder",
        )
        subparser.add_argument(
            "--as-of",
            type=datetime.fromisoformat,
            default=default_run_time(),
            help="the run time (now)",
        )
        subparser.add_argument(
            "--catalog-schema", help="the schema in which views are published"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="how many result rows to print (20)"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:-1]:
            _add_option(subparser, parameter)
    return parser


def _add_option(parser: argparse.ArgumentParser, param: inspect.Parameter) -> None:
    """Expose a job-specific parameter as a CLI option."""
    flag = f"--{param.name.replace('_', '-')}"
    param_type = (get_args(param.annotation) or [param.annotation])[0]
    help_text = f"default: {param.default}"
    if param.name in ("topic", "source"):
        parser.add_argument(
            flag, type=_topic, help="a topic: a folder, or kafka://SERVERS/NAME"
        )
    elif param.name == "client":
        parser.add_argument(
            flag,
            nargs=2,
            metavar=("URL", "MODEL"),
            help="a model server; by default a stand-in",
        )
    elif param.name == "forecaster":
        parser.add_argument(flag, choices=FORECASTERS)
    elif param_type is bool:
        parser.add_argument(flag, action=argparse.BooleanOptionalAction, help=help_text)
    elif param.annotation == Sequence[str]:
        parser.add_argument(flag, nargs="+", help=help_text)
    else:
        parser.add_argument(
            flag,
            type=date.fromisoformat if param_type is date else param_type,
            help=help_text,
        )


def _topic(location: str) -> Topic:
    if not location.startswith("kafka://"):
        return FolderTopic(location)
    servers, _, topic_name = location.removeprefix("kafka://").partition("/")
    return KafkaTopic(servers, topic_name)


def _resolve_options(spark: SparkSession, options: dict[str, Any]) -> dict[str, Any]:
    builders = {
        "source": lambda topic: topic.stream(spark),
        "client": lambda url_and_model: HttpClient(*url_and_model),
        "forecaster": lambda name: FORECASTERS[name](),
    }
    return {
        name: builders[name](value) if name in builders else value
        for name, value in options.items()
    }
