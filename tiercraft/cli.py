"""Run any query or job from the command line: ``python -m tiercraft <name> --data-dir DIR``."""

import argparse
import datetime as dt
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

from tiercraft import plans
from tiercraft.session import build_session
from tiercraft.sources.csv_files import write_csv
from tiercraft.storage import scratch_scope
from tiercraft.streaming import jobs as streams

# Job parameter name -> (argparse type, help text).
_OPTIONS = {
    "out_dir": (
        str,
        "folder for the job's files (default: a new one under spark.checkpoint.dir)",
    ),
    "model_dir": (str, "saved classifier to use instead of training one"),
    "feature_dir": (str, "output of build_feature_set to train on"),
    "as_of": (dt.date.fromisoformat, "day before which events count, as YYYY-MM-DD"),
    "first_date": (dt.date.fromisoformat, "first day of the history, as YYYY-MM-DD"),
    "last_date": (dt.date.fromisoformat, "last day of the history, as YYYY-MM-DD"),
    "profile_csv": (str, "CSV of profiles to score instead of the uploads"),
    "model": (str, "name of the logged model"),
    "seed": (int, "seed of the random draw"),
    "files_per_batch": (int, "most input files in one micro-batch"),
}


def find_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions whose required parameters are exactly ``spark`` and ``data_dir``, keyed by name.

    Searches the batch plan and streaming job modules unless ``modules`` is given.
    """
    batch_modules = [
        import_module(info.name)
        for info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    ]
    return {
        name: function
        for module in modules or (*batch_modules, streams)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and _is_job(function)
    }


def _is_job(function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    return [p.name for p in parameters if p.default is p.empty] == ["spark", "data_dir"]


def _build_parser(jobs: dict[str, Callable[..., DataFrame]]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tiercraft", description="Profile, classify and score developers on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in sorted(jobs.items()):
        docstring = inspect.getdoc(job)
        command = subparsers.add_parser(
            name,
            help=docstring.splitlines()[0].replace("%", "%%"),
            description=docstring,
        )
        command.add_argument(
            "--data-dir", required=True, help="folder of the input tables"
        )
        command.add_argument(
            "--result",
            help="new folder to write the returned rows to as CSV (default: show them)",
        )
        for option in inspect.signature(job).parameters:
            if option in _OPTIONS:
                arg_type, help_text = _OPTIONS[option]
                command.add_argument(
                    f"--{option.replace('_', '-')}",
                    type=arg_type,
                    help=help_text,
                    default=argparse.SUPPRESS,
                )
    return parser


def main(argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = ()) -> None:
    """Parse the command-line arguments and run the selected job."""
    jobs = find_jobs(*modules)
    options = vars(_build_parser(jobs).parse_args(argv))
    job = jobs[options.pop("job")]
    result_path = options.pop("result")
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tiercraft").setLevel(logging.INFO)
    spark = build_session()
    with scratch_scope(spark):
        result_df = job(spark, **options)
        if result_path:
            write_csv(result_df, result_path)
        else:
            result_df.show(40, truncate=40)
