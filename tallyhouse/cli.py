"""Clean and model account activity, ask questions of it, and monitor order-book spreads."""

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Collection, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.batch import load_final_tables, load_directory, model_final_tables
from tallyhouse.etl.specs import LOGIN_TYPES, Spec, read_specs
from tallyhouse.market.quotes import WATCHED_BOOKS, quotes
from tallyhouse.plans.catalog import JOBS
from tallyhouse.session import get_spark
from tallyhouse.sources.csv_export import write_csv
from tallyhouse.sources.csv_files import CsvDirectory
from tallyhouse.sources.responses import (
    quarantine_unreadable,
    read_responses,
    stream_responses,
)
from tallyhouse.sources.spread_files import DAILY_LAYOUT, TEN_MINUTE_LAYOUT, SpreadFiles
from tallyhouse.sources.tables import Table, Warehouse
from tallyhouse.star import questions
from tallyhouse.star.model import Star
from tallyhouse.star.publishing import StarNames, publish_star, run_script
from tallyhouse.streaming import spreads
from tallyhouse.streaming.files import watch_directory
from tallyhouse.streaming.schedule import Schedule

QUESTIONS = (
    questions.active_users_on_day,
    questions.users_without_deposit,
    questions.frequent_depositors,
    questions.frequent_actors,
    questions.last_login,
    questions.logins_between,
    questions.currencies_on_day,
    questions.currency_count_on_day,
    questions.deposit_total_by_currency,
    questions.daily_briefing,
)
_KEY_VALUE_OPTION = {
    "nargs": "+",
    "type": lambda text: text.split("=", 1),
    "default": [],
}
_OPTIONS = {
    "source": {"required": True, "help": "directory of headed CSV files"},
    "specs": {
        "required": True,
        "help": "the table of cleaning specs, as a .csv file or as Parquet",
    },
    "login-types": {
        "nargs": "+",
        "default": LOGIN_TYPES,
        "help": "the event names that count as logins",
    },
    "keep-steps": {
        "action": "store_true",
        "help": "store the result of every cleaning step",
    },
    "warehouse": {"required": True, "help": "directory of the stored tables"},
    "load-id": {
        "required": True,
        "help": "name of this delivery; loading it again replaces its facts",
    },
    "zero-is-missing": {
        "action": "store_true",
        "help": "load an amount of 0 as null and a null user as 0",
    },
    "export": {"help": "directory to export the star to as CSV"},
    "landing": {
        "required": True,
        "help": "directory in which order-book responses land as JSON lines",
    },
    "books": {"nargs": "+", "default": WATCHED_BOOKS, "help": "the books to watch"},
    "output": {"required": True, "help": "directory to write to"},
    "ten-minute-batches": {
        "action": "store_true",
        "help": "write a folder per book and ten minutes, not per day",
    },
    "thresholds": {
        "nargs": "+",
        "type": float,
        "required": True,
        "help": "spreads to alert above, in percent",
    },
    "checkpoint": {
        "required": True,
        "help": "shared directory from which the job resumes",
    },
    "interval": {
        "type": float,
        "help": "seconds between polls; without it the job ends once it has caught up",
    },
    "duration": {"type": float, "help": "seconds after which to stop"},
    "namespace": {"required": True, "help": "the namespace to publish the star in"},
    "names": _KEY_VALUE_OPTION
    | {"help": "other names for tables, like USERS_DIM=dev_users"},
    "parameters": _KEY_VALUE_OPTION
    | {"help": "values for the script's :name markers, like more_than=5"},
    "save": {
        "help": "new directory for the whole result as CSV; without it the first rows are shown"
    },
}
_OPTIONS_BY_ANNOTATION = {
    str: {"type": str},
    str | None: {"type": str},
    int: {"type": int},
    float | None: {"type": float},
    date: {"type": date.fromisoformat},
    date | None: {"type": date.fromisoformat},
    Collection[str]: {"nargs": "+"},
    Collection[float]: {"nargs": "+", "type": float},
}
_SOURCE_OPTIONS = ("source", "specs", "login-types", "warehouse")
_LOAD_OPTIONS = ("load-id", "zero-is-missing", "export")
_FEED_OPTIONS = ("landing", "books", "output")
_SCHEDULE_OPTIONS = ("checkpoint", "interval", "duration")


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    options = _build_parser().parse_args(argv)
    result_df = options.action(spark or get_spark(), options)
    if result_df is not None:
        _save_or_show(result_df, options.save)


def _save_or_show(df: DataFrame, output_dir: str | None) -> None:
    if output_dir:
        write_csv(df, output_dir)
    else:
        df.show(50, truncate=60)


def _clean(spark: SparkSession, options: Namespace) -> None:
    """Stage and clean a directory of CSV files."""
    load_final_tables(
        *_build_pipeline_inputs(spark, options), keep_steps=options.keep_steps
    )


def _model(spark: SparkSession, options: Namespace) -> None:
    """Load the final tables that cleaning has left in the warehouse into the star."""
    model_final_tables(
        Warehouse(spark, options.warehouse),
        options.load_id,
        options.export,
        options.zero_is_missing,
    )


def _load(spark: SparkSession, options: Namespace) -> None:
    """Stage and clean a directory of CSV files, and load them into the star."""
    load_kwargs = {
        "keep_steps": options.keep_steps,
        "zero_is_missing": options.zero_is_missing,
    }
    load_directory(
        *_build_pipeline_inputs(spark, options),
        options.load_id,
        options.export,
        **load_kwargs,
    )


def _watch(spark: SparkSession, options: Namespace) -> None:
    """Stage CSV files as they land."""
    watch_directory(*_build_pipeline_inputs(spark, options), _build_schedule(options))


def _ask(spark: SparkSession, options: Namespace) -> DataFrame:
    """Answer a business question from the star."""
    return options.function(
        Star.read(_build_warehouse(spark, options)), **_get_function_arguments(options)
    )


def _sql(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a Spark SQL statement over the tables of the star."""
    Star.read(_build_warehouse(spark, options)).create_views()
    return spark.sql(options.statement)


def _script(spark: SparkSession, options: Namespace) -> None:
    """Publish the star under qualified names, and run a file of SQL queries over it."""
    names = StarNames(options.namespace, dict(options.names))
    publish_star(_build_warehouse(spark, options), names)
    script = Path(options.file).read_text(encoding="utf-8")
    for query_number, result_df in enumerate(
        run_script(spark, script, names, dict(options.parameters)), 1
    ):
        _save_or_show(result_df, options.save and f"{options.save}/{query_number}")


def _monitor(spark: SparkSession, options: Namespace) -> None:
    """Record the spread of order books as their responses land."""
    responses_df = stream_responses(spark, options.landing)
    layout = _build_spread_files(spark, options).layout
    spreads.monitor_spreads(
        responses_df, options.output, _build_schedule(options), options.books, layout
    )


def _alert(spark: SparkSession, options: Namespace) -> None:
    """Store an alert whenever a spread exceeds a threshold."""
    responses_df = stream_responses(spark, options.landing)
    alerts_table = Table(spark, options.output)
    spreads.raise_alerts(
        responses_df,
        alerts_table,
        _build_schedule(options),
        options.thresholds,
        options.books,
    )


def _backfill(spark: SparkSession, options: Namespace) -> None:
    """Rebuild the spread files of some books from landed responses. Stop the monitor meanwhile."""
    responses_df = read_responses(spark, options.landing)
    _build_spread_files(spark, options).rebuild(
        quotes(responses_df, options.books), options.books
    )
    quarantine_unreadable(responses_df, options.output, "backfill")


def _compact(spark: SparkSession, options: Namespace) -> None:
    """Merge the small files of closed days or batches. A running monitor does this itself."""
    _build_spread_files(spark, options).compact()


def _run(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run one of the ready-made jobs on a folder of input tables."""
    return options.function(spark, **_get_function_arguments(options))


def _build_pipeline_inputs(
    spark: SparkSession, options: Namespace
) -> tuple[CsvDirectory, list[Spec], Warehouse]:
    is_csv = options.specs.endswith(".csv")
    specs_df = (
        spark.read.csv(options.specs, header=True, escape='"')
        if is_csv
        else spark.read.parquet(options.specs)
    )
    return (
        CsvDirectory(options.source),
        read_specs(specs_df, options.login_types),
        Warehouse(spark, options.warehouse),
    )


def _build_schedule(options: Namespace) -> Schedule:
    return Schedule(options.checkpoint, options.interval, options.duration)


def _build_spread_files(spark: SparkSession, options: Namespace) -> SpreadFiles:
    return SpreadFiles(
        spark,
        options.output,
        TEN_MINUTE_LAYOUT if options.ten_minute_batches else DAILY_LAYOUT,
    )


def _build_warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    if not Table(spark, options.warehouse).exists():
        raise SystemExit(f"There is no warehouse at {options.warehouse}")
    return Warehouse(spark, options.warehouse)


def _get_cli_parameters(function: Callable) -> list[inspect.Parameter]:
    """Return the parameters of a query or job function that can be set on the command line."""
    parameters = inspect.signature(function).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.annotation in _OPTIONS_BY_ANNOTATION
    ]


def _get_function_arguments(options: Namespace) -> dict:
    return {
        parameter.name: getattr(options, parameter.name)
        for parameter in _get_cli_parameters(options.function)
    }


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tallyhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    _add_command(subparsers, _clean, *_SOURCE_OPTIONS, "keep-steps")
    _add_command(subparsers, _model, "warehouse", *_LOAD_OPTIONS)
    _add_command(subparsers, _load, *_SOURCE_OPTIONS, "keep-steps", *_LOAD_OPTIONS)
    _add_command(subparsers, _watch, *_SOURCE_OPTIONS, *_SCHEDULE_OPTIONS)
    _add_command(
        subparsers, _monitor, *_FEED_OPTIONS, *_SCHEDULE_OPTIONS, "ten-minute-batches"
    )
    _add_command(subparsers, _alert, *_FEED_OPTIONS, *_SCHEDULE_OPTIONS, "thresholds")
    _add_command(subparsers, _backfill, *_FEED_OPTIONS, "ten-minute-batches")
    _add_command(subparsers, _compact, "output", "ten-minute-batches")
    _add_command(
        subparsers, _script, "warehouse", "namespace", "names", "parameters", "save"
    ).add_argument("file")
    _add_command(subparsers, _sql, "warehouse", "save").add_argument("statement")
    _add_function_subcommands(
        _add_command(subparsers, _ask), QUESTIONS, "warehouse", "save"
    )
    _add_function_subcommands(_add_command(subparsers, _run), JOBS.values(), "save")
    return parser


def _add_function_subcommands(
    parent: ArgumentParser, functions: Collection[Callable], *option_names: str
) -> None:
    """Add one subcommand per function to ``parent``, exposing the function's parameters as options."""
    subparsers = parent.add_subparsers(required=True, metavar="NAME")
    for function in functions:
        command = _add_command(subparsers, function, *option_names)
        command.set_defaults(action=parent.get_default("action"), function=function)
        for parameter in _get_cli_parameters(function):
            command.add_argument(
                "--" + parameter.name.replace("_", "-"),
                required=parameter.default is parameter.empty,
                default=parameter.default,
                **_OPTIONS_BY_ANNOTATION[parameter.annotation],
            )


def _add_command(subparsers, action: Callable, *option_names: str) -> ArgumentParser:
    summary = action.__doc__.partition("\n")[0]
    command = subparsers.add_parser(
        action.__name__.lstrip("_"), help=summary, description=summary
    )
    command.set_defaults(action=action)
    for name in option_names:
        command.add_argument(f"--{name}", **_OPTIONS[name])
    return command
