"""Run a job, a query or a stream from the command line: ``python -m moundcast --help``."""

import inspect
import pkgutil
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from functools import partial
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from moundcast import queries
from moundcast.models.learners import (
    STANDARD_LEARNERS,
    Learner,
    Logistic,
    configure_learner,
)
from moundcast.plans import (
    end_to_end,
    feature_table,
    games_file,
    harvest,
    intake,
    merges,
    model_store,
    modelling,
)
from moundcast.plans.season_load import load_season
from moundcast.session import build_session
from moundcast.sources.log_folders import read_delivered_logs
from moundcast.sources.pages import CURRENT_SEASON
from moundcast.sources.tables import SCHEMAS, Tables
from moundcast.sources.workbooks import read_workbook_folder
from moundcast.storage.stages import publish
from moundcast.streaming.board import GameForecastsJob, OddsBoardJob, board_updates
from moundcast.streaming.feed_job import FeedJob
from moundcast.streaming.logs import PageHarvestJob, PitcherFormJob
from moundcast.streaming.results import MarketAccuracyJob, StandingsJob

JOBS = {
    "check-workbooks": intake.check_workbooks,
    "check-log-files": intake.check_log_files,
    "check-pages": intake.check_pages,
    "extract-tables": intake.extract_tables,
    "games": games_file.publish_games,
    "games-by-position": games_file.publish_games_by_position,
    "games-from-workbooks": games_file.publish_games_from_workbooks,
    "merge-schedule": merges.merge_workbooks_into_schedule,
    "harvest-overrides": harvest.harvest_overrides,
    "harvest-starters": harvest.harvest_starters,
    "merge-logs": merges.merge_pages_into_logs,
    "export-logs": merges.export_logs,
    "features": feature_table.publish_features,
    "features-from-files": feature_table.publish_features_from_files,
    "store-features": feature_table.store_features,
    "refresh-features": feature_table.refresh_features,
    "load-season": load_season,
    "compare-models": modelling.compare_with_market,
    "odds-study": modelling.study_odds_as_inputs,
    "value-bets": modelling.place_value_bets,
    "train": modelling.train_model,
    "forecast": modelling.forecast_upcoming,
    "submit-model": model_store.submit_model,
    "forecast-from-store": model_store.forecast_from_store,
    "report": end_to_end.report_from_raw_files,
}
STREAMS = ("pages", "form", "board", "forecasts", "standings", "accuracy")

# A job's CLI options are derived from its parameter names.
_OPTIONS = {
    "output": (str, "folder under which the job writes"),
    "model": (str, "folder of a saved model"),
    "store": (str, "folder of stored tables or of model versions"),
    "version": (int, "number of a model version, if not the one in service"),
    "features": (str, "CSV feature table, as the feature jobs publish it"),
    "games_csv": (str, "CSV games file, as games-from-workbooks publishes it"),
    "cutoff": (str, "models learn only from games before this date"),
    "since": (str, "log rows loaded from this moment on are new"),
    "season": (int, "year of the season, which also marks a page's log table"),
    "url_template": (
        str,
        "address of a player's page, with {slug} and {season} to be filled in",
    ),
}
_LEARNER_SETTINGS = {
    "iterations": (int, "most iterations of the linear model, or rounds of boosting"),
    "trees": (int, "trees of the forest or of boosting"),
    "depth": (int, "depth of the trees"),
    "rate": (float, "learning rate of boosting"),
}
_RAW_FOLDER_READERS = {
    "workbooks": (read_workbook_folder, "folder of LEAGUE/SEASON/NAME.xlsx files"),
    "log_files": (read_delivered_logs, "folder of starters/SEASON/KEY.csv files"),
}


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions in ``moundcast.queries``, keyed by name."""
    modules = [
        import_module(f"{queries.__name__}.{module_info.name}")
        for module_info in pkgutil.iter_modules(queries.__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def _to_cli_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def _read_input(spark: SparkSession, options: Namespace, name: str) -> DataFrame:
    if folder := getattr(options, f"{name}_folder", None):
        return _RAW_FOLDER_READERS[name][0](spark, folder)
    if path := getattr(options, name):
        return spark.read.schema(SCHEMAS[name]).parquet(path)
    if options.tables is None:
        raise SystemExit(f"Give {_to_cli_flag(name)} or --tables")
    return Tables(spark, options.tables)[name]


def _build_learner(options: Namespace) -> Learner | None:
    """Build a learner from the CLI options, or return None if no learner options are set."""
    hyperparams = {name: getattr(options, name, None) for name in _LEARNER_SETTINGS}
    if not getattr(options, "learner", None) and all(
        value is None for value in hyperparams.values()
    ):
        return None
    try:
        return configure_learner(options.learner or Logistic.name, **hyperparams)
    except ValueError as error:
        raise SystemExit(str(error)) from error


def _run_job(
    job: Callable, spark: SparkSession, options: Namespace
) -> DataFrame | None:
    parameters = inspect.signature(job).parameters
    kwargs = {name: getattr(options, name) for name in parameters if name in _OPTIONS}
    if learner := _build_learner(options):
        kwargs |= (
            {"learner": learner}
            if "learner" in parameters
            else {"learners": {learner.name: learner}}
        )
    if "features" in kwargs:
        kwargs["features"] = feature_table.read_features(spark, options.features)
    return job(
        **kwargs,
        **{
            name: _read_input(spark, options, name)
            for name in parameters
            if name in SCHEMAS
        },
    )


def _run_query(spark: SparkSession, options: Namespace) -> DataFrame:
    result = get_named_queries()[options.name](spark, options.tables)
    return publish(result, options.output, options.name) if options.output else result


def _build_stream(spark: SparkSession, options: Namespace) -> tuple[FeedJob, DataFrame]:
    tables = Tables(spark, options.tables)
    output_dir = options.output
    read_feed = partial(tables.feed, files_per_batch=options.files_per_batch)
    match options.name:
        case "pages":
            return PageHarvestJob(spark, output_dir, options.season), read_feed(
                "player_pages"
            )
        case "form":
            return PitcherFormJob(spark, output_dir), read_feed("game_logs")
        case "board":
            return OddsBoardJob(spark, output_dir), board_updates(
                read_feed("game_schedule"), read_feed("betting_odds")
            )
        case "standings":
            return StandingsJob(spark, output_dir), read_feed("game_schedule")
        case "accuracy":
            return MarketAccuracyJob(
                spark, output_dir, tables["betting_odds"]
            ), read_feed("game_schedule")
        case "forecasts" if options.model:
            return GameForecastsJob(
                spark, output_dir, options.model, tables["game_logs"]
            ), read_feed("game_schedule")
    raise SystemExit("Forecasts need --model")


def _run_stream(spark: SparkSession, options: Namespace) -> DataFrame:
    job, feed = _build_stream(spark, options)
    job.start(feed, options.every).awaitTermination()
    return job.read()


def _add_job_options(parser: ArgumentParser, job: Callable) -> None:
    parser.set_defaults(run=partial(_run_job, job))
    parser.add_argument(
        "--tables",
        help="folder of TABLE.parquet inputs, for those not given one by one",
    )
    for name, parameter in inspect.signature(job).parameters.items():
        if name in SCHEMAS:
            parser.add_argument(_to_cli_flag(name), help=f"Parquet location of {name}")
        if name in _RAW_FOLDER_READERS:
            parser.add_argument(
                _to_cli_flag(f"{name}_folder"), help=_RAW_FOLDER_READERS[name][1]
            )
        if name in _OPTIONS:
            arg_type, help_text = _OPTIONS[name]
            required = parameter.default is inspect.Parameter.empty
            parser.add_argument(
                _to_cli_flag(name),
                type=arg_type,
                help=help_text,
                required=required,
                default=parameter.default,
            )
        if name in ("learner", "learners"):
            parser.add_argument(
                "--learner",
                choices=STANDARD_LEARNERS,
                help="fit this kind of model, and no other",
            )
            for setting, (arg_type, help_text) in _LEARNER_SETTINGS.items():
                parser.add_argument(
                    _to_cli_flag(setting), type=arg_type, help=help_text
                )


def build_parser() -> ArgumentParser:
    """Build the argument parser with one subcommand per job, plus ``query`` and ``follow``."""
    parser = ArgumentParser(
        prog="moundcast", description="Forecast baseball games from pre-game data."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        _add_job_options(
            subparsers.add_parser(
                name, help=description.splitlines()[0], description=description
            ),
            job,
        )

    query_parser = subparsers.add_parser(
        "query", help="Run a named query over a folder of tables."
    )
    query_parser.set_defaults(run=_run_query)
    query_parser.add_argument(
        "name",
        choices=sorted(get_named_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    query_parser.add_argument(
        "--tables", required=True, help="folder of TABLE.parquet inputs"
    )
    query_parser.add_argument(
        "--output", help="keep the result as Parquet under this folder"
    )

    follow_parser = subparsers.add_parser(
        "follow", help="Keep a stored table current as files arrive in a feed."
    )
    follow_parser.set_defaults(run=_run_stream)
    follow_parser.add_argument("name", choices=STREAMS)
    follow_parser.add_argument(
        "--tables",
        required=True,
        help="folder of TABLE.parquet inputs, which gain files",
    )
    follow_parser.add_argument(
        "--output",
        required=True,
        help="folder for the stored table and the stream's checkpoint",
    )
    follow_parser.add_argument("--model", help="folder of a saved model, for forecasts")
    follow_parser.add_argument(
        "--season",
        type=int,
        default=CURRENT_SEASON,
        help="year that marks a page's log table",
    )
    follow_parser.add_argument(
        "--every",
        help="keep running at an interval such as '1 minute'; otherwise catch up and stop",
    )
    follow_parser.add_argument(
        "--files-per-batch",
        type=int,
        help="work through a backlog in batches of this many files",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show the first rows of its result."""
    options = build_parser().parse_args(argv)
    result = options.run(SparkSession.getActiveSession() or build_session(), options)
    if result is not None:
        result.show()
