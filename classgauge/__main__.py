"""Command-line interface: ``python -m classgauge JOB --tables FOLDER [--output FOLDER] [job options]``."""

import argparse
import inspect
import logging
import pkgutil
import typing
from collections.abc import Callable

from pyspark.sql import SparkSession

from classgauge.catalogue import all_jobs
from classgauge.operators.examples import FeatureSource
from classgauge.runtime import build_session
from classgauge.sources.inputs import Inputs

_INPUT_OPTIONS = {
    "tables": "folder that holds <table name>.parquet",
    "tree": "class folders with pictures, instead of the image_files table",
    "class_list": "CSV file with the header label,display_name, instead of the class_names table",
    "prediction_csvs": "folder of <run>/*.csv, instead of the prediction_csv_files table",
    "summaries": "folder of <run>/*.json, instead of the eval_summaries table",
    "run_infos": "folder of *.txt, instead of the run_info_files table",
}


def _to_cli_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[2:]


def _add_job_option(
    group: argparse._ArgumentGroup, parameter: inspect.Parameter
) -> None:
    param_type = (*typing.get_args(parameter.annotation), parameter.annotation)[0]
    flag = _to_cli_flag(parameter.name)
    if parameter.default is parameter.empty:
        group.add_argument(flag, type=param_type, required=True)
    elif param_type is bool:
        group.add_argument(flag, action="store_true")
    elif param_type in (str, int, float):
        group.add_argument(
            flag,
            type=param_type,
            default=parameter.default,
            help="default: %(default)s",
        )
    else:
        group.add_argument(
            flag,
            type=pkgutil.resolve_name,
            metavar="MODULE:NAME",
            help="a Python object to import",
        )


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per job parameter."""
    parser = argparse.ArgumentParser(
        prog="classgauge", description="Prepare, train, judge and compare classifiers."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in all_jobs().items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        subparser.set_defaults(job=job)
        input_group = subparser.add_argument_group("input")
        for option, help_text in _INPUT_OPTIONS.items():
            input_group.add_argument(
                _to_cli_flag(option), metavar="PATH", help=help_text
            )
        input_group.add_argument(
            "--thumbnails",
            type=int,
            metavar="SIDE",
            help="use pixels instead of image_features",
        )
        job_group = subparser.add_argument_group("job options")
        for parameter in _get_job_parameters(job):
            _add_job_option(job_group, parameter)
        result_group = subparser.add_argument_group("result")
        result_group.add_argument(
            "--save",
            metavar="PATH",
            help="write the whole result as Parquet to this new folder",
        )
        result_group.add_argument(
            "--show",
            type=int,
            default=50,
            metavar="ROWS",
            help="rows to print (default: 50)",
        )
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the selected job, optionally save its result as Parquet, and print it."""
    arg_values, job = vars(args), args.job
    features = FeatureSource.pictures(args.thumbnails) if args.thumbnails else None
    source = Inputs(
        **{option: arg_values[option] for option in _INPUT_OPTIONS}, features=features
    )
    result_df = job(
        spark,
        source,
        **{
            parameter.name: arg_values[parameter.name]
            for parameter in _get_job_parameters(job)
        }
    )
    if args.save:
        result_df.write.parquet(args.save)
        result_df = spark.read.parquet(args.save)
    result_df.show(args.show, truncate=False)


def main() -> None:
    args = build_parser().parse_args()
    logging.basicConfig(format="%(levelname)s %(message)s")
    with build_session() as spark:
        run(spark, args)


if __name__ == "__main__":
    main()
