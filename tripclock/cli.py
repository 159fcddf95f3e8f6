"""Command-line interface for listing jobs and running batch or streaming jobs."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tripclock.plans import (
    backtest,
    comparison,
    experiments,
    feature_study,
    features,
    ingestion,
    loading,
    preparation,
    profiling,
    selection,
    study,
    sync,
    times,
    training,
)
from tripclock.session import build_session
from tripclock.sources import inputs
from tripclock.sources.catalog import DATABASE_SETTING
from tripclock.sources.scratch import scoped
from tripclock.sources.store import Store
from tripclock.streaming import plumbing, refresh, scores, trips

_JOB_MODULES = (
    *(study, feature_study, ingestion, loading, sync, preparation, times),
    *(profiling, features, selection, training, backtest, experiments, comparison),
)

# A batch job is any public function whose first two parameters are `spark` and `data_dir`.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _JOB_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}

# Job-specific options: flag -> (job parameter, argparse kwargs, help text).
_OPTIONS = {
    "--models": (
        "models_dir",
        {},
        "the output folder of the job that saved the models",
    ),
    "--model": (
        "sources",
        {"action": "append"},
        "score only with the saved model of this name; may be repeated",
    ),
    "--save-as": ("name", {}, "the name to save the forest under"),
    "--run": (
        "run",
        {},
        "a name for the study's run; a new name makes everything again",
    ),
    "--seed": ("seed", {"type": int}, "the seed of the holdout"),
    "--share": ("share", {"type": float}, "the share of the meter trips to hold out"),
    "--cap": ("cap", {"type": int}, "train only on trips of fewer seconds than this"),
    "--penalty": ("penalty", {"type": float}, "the ridge penalty"),
    "--trees": ("trees", {"type": int}, "the forest's number of trees"),
    "--depth": ("depth", {"type": int}, "the most levels of a tree"),
    "--year": ("year", {"type": int}, "the year of the backtest"),
    "--first-month": (
        "first_month",
        {"type": int},
        "the first month that the backtest scores",
    ),
    "--last-month": (
        "last_month",
        {"type": int},
        "the last month that the backtest scores",
    ),
    "--recheck": (
        "recheck",
        {"action": "store_const", "const": True},
        "also digest files that look unchanged",
    ),
}

_SCORE_TABLES = ("meter_model_scores", "contest_model_scores")

# Streaming jobs: name -> (job, input sources).
STREAMS = {
    job.__name__: (job, source_names)
    for job, source_names in (
        (trips.clean_arriving_files, ("meter_lines/",)),
        (trips.clean_arriving_lines, ("meter_lines",)),
        (trips.track_hourly_stats, ("meter_trips",)),
        (trips.score_arriving_trips, ("meter_trips",)),
        (scores.track_error_metrics, _SCORE_TABLES),
        (scores.pair_arriving_scores, _SCORE_TABLES),
        (refresh.refresh_contest_model, ("contest_train",)),
    )
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tripclock", description="Taxi trip-duration analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")

    run_parser = subparsers.add_parser(
        "run", help="run a batch job and show its result"
    )
    run_parser.add_argument("job", choices=JOBS, metavar="job")
    run_parser.add_argument("data_dir", help="the input folder")
    run_parser.add_argument(
        "--output", help="the folder for the job's outputs and its result"
    )
    for flag, (parameter, kwargs, help_text) in _OPTIONS.items():
        run_parser.add_argument(flag, dest=parameter, help=help_text, **kwargs)
    run_parser.add_argument(
        "--database",
        help="the database of Spark's catalog in which tables are published",
    )
    run_parser.add_argument(
        "--quoted", action="store_true", help="the CSV files may quote their fields"
    )
    run_parser.add_argument(
        "--rows", type=int, default=40, help="how many rows of the result to show"
    )

    stream_parser = subparsers.add_parser(
        "stream", help="work through the files that have arrived"
    )
    stream_parser.add_argument("job", choices=STREAMS, metavar="job")
    stream_parser.add_argument("data_dir", help="the input folder")
    stream_parser.add_argument(
        "--output",
        required=True,
        help="the folder for the job's outputs and its progress",
    )
    stream_parser.add_argument(
        "--interval", help="keep running, with a batch this often, such as '1 minute'"
    )
    return parser


def _list_jobs() -> None:
    streaming_jobs = {name: job for name, (job, _) in STREAMS.items()}
    for command, jobs in (("run", JOBS), ("stream", streaming_jobs)):
        for name, job in jobs.items():
            print(f"{command:7}{name:30}{inspect.getdoc(job).splitlines()[0]}")


@scoped
def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> None:
    job = JOBS[arguments.job]
    job_params = inspect.signature(job).parameters
    job_kwargs = {"output_dir": arguments.output} if "output_dir" in job_params else {}
    for flag, (parameter, _, _) in _OPTIONS.items():
        value = getattr(arguments, parameter)
        if value is not None and parameter not in job_params:
            raise SystemExit(f"{arguments.job} doesn't take {flag}")
        if value is not None:
            job_kwargs[parameter] = value
        elif (
            parameter in job_params
            and job_params[parameter].default is inspect.Parameter.empty
        ):
            raise SystemExit(f"{arguments.job} needs {flag}")
    if arguments.quoted:
        spark.conf.set(inputs.QUOTING_SETTING, "true")
    if arguments.database:
        spark.conf.set(DATABASE_SETTING, arguments.database)
    result_df = job(spark, arguments.data_dir, **job_kwargs)
    # Jobs that accept `output_dir` write their own output; the others only return a DataFrame.
    if arguments.output and "output_dir" not in job_params:
        store = Store(spark, arguments.output)
        store.save_table(arguments.job, result_df)
        result_df = store.table(arguments.job)
    result_df.show(arguments.rows, truncate=40)


def _run_stream(spark: SparkSession, arguments: argparse.Namespace) -> None:
    job, source_names = STREAMS[arguments.job]
    streams = [
        (
            plumbing.read_text_stream(spark, f"{arguments.data_dir}/{name}")
            if name.endswith("/")
            else plumbing.read_parquet_stream(
                spark, inputs.table_path(arguments.data_dir, name), inputs.SCHEMAS[name]
            )
        )
        for name in source_names
    ]
    job(*streams, Store(spark, arguments.output), arguments.interval).awaitTermination()


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "list":
        _list_jobs()
    elif arguments.command == "run":
        _run_job(build_session(), arguments)
    else:
        _run_stream(build_session(), arguments)
