"""Run any job from the command line. Job parameters are exposed as command-line options."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from claimloom import learning, plans, streaming
from claimloom.operators.cleaning import UnreadableInput
from claimloom.plans.intake import CLAIM_FEED, CONSULTATION_FEED
from claimloom.session import build_session
from claimloom.sources.csv_files import write_csv
from claimloom.sources.exports import MULTILINE_CONF_KEY
from claimloom.streaming.arrivals import Arrivals

FEEDS = {feed.name: feed for feed in (CLAIM_FEED, CONSULTATION_FEED)}
PATH_OPTION_HELP = {
    "data_dir": "folder with the exports, as <name>.parquet or <name>.csv",
    "inbox": "folder with the delivered files",
    "lake_root": "root folder of everything that the job stores",
}
SPLIT_CSV_HELP = (
    "no CSV cell holds a line break, so read each large file with many tasks"
)
DEFAULT_SHOW_ROWS = 50


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover public functions that take a ``spark`` parameter, keyed by command name."""
    jobs = {}
    for package, prefix in ((plans, ""), (learning, ""), (streaming, "stream-")):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, job in vars(importlib.import_module(module_info.name)).items():
                is_local = (
                    inspect.isfunction(job) and job.__module__ == module_info.name
                )
                if (
                    is_local
                    and name[0] != "_"
                    and "spark" in inspect.signature(job).parameters
                ):
                    jobs[prefix + name.replace("_", "-")] = job
    return jobs


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, then write its result or show the first rows."""
    options = vars(_build_parser().parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("output")
    spark_conf = {MULTILINE_CONF_KEY: "false"} if options.pop("split_csv") else {}
    if "feed" in options:
        options["feed"] = FEEDS[options["feed"]]
    if "landing" in options:
        source_fields = ("landing", "file_format", "files_per_batch", "interval")
        options["arrivals"] = Arrivals(*(options.pop(name) for name in source_fields))

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("claimloom").setLevel(logging.INFO)
    try:
        result_df = job(build_session(settings=spark_conf), **options)
    except UnreadableInput as error:
        raise SystemExit(str(error)) from error
    if output_path is None:
        result_df.show(DEFAULT_SHOW_ROWS, truncate=60)
    elif output_path.rstrip("/").endswith(".csv"):
        write_csv(result_df, output_path)
    else:
        result_df.write.parquet(output_path)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="claimloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in find_jobs().items():
        docstring = inspect.getdoc(job)
        summary = docstring.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=docstring)
        subparser.set_defaults(job=job)
        for parameter in inspect.signature(job).parameters.values():
            _add_option(subparser, parameter.name, parameter.default)
        subparser.add_argument(
            "--output", help="new folder for the result: *.csv, or else Parquet"
        )
        subparser.add_argument("--split-csv", action="store_true", help=SPLIT_CSV_HELP)
    return parser


def _add_option(parser: argparse.ArgumentParser, name: str, default: object) -> None:
    """Add a CLI option for a job parameter. Parameters of unsupported types keep their defaults."""
    option = "--" + name.replace("_", "-")
    if name in PATH_OPTION_HELP:
        parser.add_argument(option, required=True, help=PATH_OPTION_HELP[name])
    elif name == "feed":
        parser.add_argument(option, required=True, choices=FEEDS)
    elif name == "arrivals":
        parser.add_argument(
            "--landing", required=True, help="folder in which files arrive"
        )
        parser.add_argument(
            "--file-format", choices=("parquet", "csv"), default="parquet"
        )
        parser.add_argument(
            "--files-per-batch", type=int, default=Arrivals.files_per_batch
        )
        parser.add_argument(
            "--interval", help='keep running, for example every "5 minutes"'
        )
    elif isinstance(default, bool):
        parser.add_argument(
            option, action=argparse.BooleanOptionalAction, default=default
        )
    elif isinstance(default, (int, str, date)):
        converter = date.fromisoformat if isinstance(default, date) else type(default)
        parser.add_argument(
            option, type=converter, default=default, help="default: %(default)s"
        )
