"""CLI: ``python -m sillon <plan> --data-dir ...`` runs a batch job or report; ``stream <job>`` runs a streaming job."""

import argparse
import importlib
import inspect
import logging
import pkgutil
import typing
from collections.abc import Callable, Sequence
from datetime import date, datetime
from types import UnionType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sillon import plans, schemas
from sillon.errors import MissingDataError
from sillon.session import build_session
from sillon.sources.csv_files import write_csv
from sillon.sources.raw import RawInputs
from sillon.streaming.alerts import start_cycle_alerts
from sillon.streaming.arrivals import read_parquet_stream
from sillon.streaming.prices import start_annual_prices
from sillon.streaming.scenarios import start_scenario_scoring
from sillon.streaming.weather import start_weather_ingest, start_weekly_weather

# Maps each streaming job name to its start function and input schema.
STREAMS = {
    "weather_ingest": (start_weather_ingest, schemas.RESPONSES),
    "weekly_weather": (start_weekly_weather, schemas.READINGS),
    "cycle_alerts": (start_cycle_alerts, schemas.READINGS),
    "annual_prices": (start_annual_prices, schemas.QUOTES),
    "scenario_scoring": (start_scenario_scoring, schemas.SCENARIOS),
}

_CONVERTERS = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def discover_plans() -> dict[str, Callable[..., DataFrame]]:
    """Find the public functions in ``sillon.plans`` that take a session and a directory and return a DataFrame."""
    modules = pkgutil.walk_packages(plans.__path__, f"{plans.__name__}.")
    return {
        name: func
        for module in modules
        for name, func in inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        )
        if func.__module__ == module.name and _is_plan(func)
    }


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per plan and per streaming job. Plan parameters become options."""
    parser = argparse.ArgumentParser(
        prog="sillon", description="Farm analytics on Apache Spark."
    )
    parser.add_argument(
        "--master", help="Spark master, such as local[8]; leave out under spark-submit"
    )
    parser.add_argument(
        "--conf",
        metavar="NAME=VALUE",
        action="append",
        default=[],
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    for name, plan in discover_plans().items():
        description = inspect.getdoc(plan)
        subparser = subparsers.add_parser(
            name,
            help=description.partition("\n")[0].replace("%", "%%"),
            description=description,
        )
        subparser.set_defaults(plan=plan)
        for parameter in list(inspect.signature(plan).parameters.values())[1:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="write the result to a new folder; as CSV if named *.csv",
        )
        subparser.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=20,
            help="rows to print without --save",
        )

    stream_subparsers = subparsers.add_parser(
        "stream", help="Run a streaming job."
    ).add_subparsers(dest="job", required=True)
    for name, (start_query, _) in STREAMS.items():
        subparser = stream_subparsers.add_parser(
            name, description=inspect.getdoc(start_query)
        )
        subparser.add_argument(
            "--inbox", required=True, help="folder in which Parquet files arrive"
        )
        subparser.add_argument("--output-dir", required=True)
        subparser.add_argument(
            "--every", help='keep running at this interval, such as "5 minutes"'
        )
    stream_subparsers.choices["cycle_alerts"].add_argument(
        "--data-dir", required=True, help="folder with the known cycles"
    )
    stream_subparsers.choices["scenario_scoring"].add_argument(
        "--model-dir", required=True
    )
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Execute a parsed command."""
    if args.command == "stream":
        _start_stream(spark, args).awaitTermination()
        return
    parameters = inspect.signature(args.plan).parameters
    result_df = args.plan(
        spark,
        **{name: value for name, value in vars(args).items() if name in parameters},
    )
    if not args.save:
        result_df.show(args.show, truncate=40)
    elif args.save.endswith(".csv"):
        write_csv(result_df, args.save, mode="error")
    else:
        result_df.write.parquet(args.save)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("sillon").setLevel(logging.INFO)
    spark_conf = {
        key: value for key, _, value in (entry.partition("=") for entry in args.conf)
    }
    with build_session(args.master, spark_conf) as spark:
        try:
            run(spark, args)
        except (MissingDataError, FileExistsError, ValueError) as error:
            raise SystemExit(f"sillon: {error}") from error


def _is_plan(func: Callable) -> bool:
    type_hints = list(func.__annotations__.values())
    return (
        not func.__name__.startswith("_")
        and type_hints[:2] == [SparkSession, str]
        and type_hints[-1] is DataFrame
    )


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    """Expose a parameter as a CLI option if its type is supported. Config objects keep their defaults."""
    name = parameter.name.replace("_", "-")
    default = parameter.default
    annotation = parameter.annotation
    param_type = (
        typing.get_args(annotation)[0]
        if isinstance(annotation, UnionType)
        else annotation
    )
    required = default is inspect.Parameter.empty
    help_text = None if required or default is None else "default: %(default)s"
    if param_type is bool:
        parser.add_argument(
            f"--{name}", action=argparse.BooleanOptionalAction, default=default
        )
    elif typing.get_origin(param_type) is Sequence:
        parser.add_argument(
            f"--{name}",
            nargs="+",
            type=typing.get_args(param_type)[0],
            default=default,
            help=help_text,
        )
    elif param_type in _CONVERTERS:
        parser.add_argument(
            f"--{name}",
            type=_CONVERTERS[param_type],
            default=default,
            required=required,
            help=help_text,
        )


def _start_stream(spark: SparkSession, args: argparse.Namespace) -> StreamingQuery:
    start_query, schema = STREAMS[args.job]
    inputs = [read_parquet_stream(spark, args.inbox, schema)]
    if "data_dir" in args:
        inputs.append(RawInputs(spark, args.data_dir).cycles())
    if "model_dir" in args:
        inputs.append(args.model_dir)
    return start_query(*inputs, args.output_dir, args.every)
