"""Expose jobs as CLI subcommands, deriving each command's options from the job's signature."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from lakeload.runtime import ADAPTIVE_BROADCAST_CONF, session_defaults
from lakeload.sinks.formats import PARQUET

# Maps a parameter name to its (flag, type converter, help text).
Options = Mapping[str, tuple[str, Callable, str]]


def add_commands(
    add_parser: Callable[..., argparse.ArgumentParser],
    jobs: Mapping[str, Callable],
    options: Options,
) -> None:
    """Register a subcommand under each job's name. A job takes a SparkSession followed by its own parameters."""
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        _add_options(
            add_parser(name, help=description.splitlines()[0], description=description),
            job,
            options,
        )


def run_command(parser: argparse.ArgumentParser, argv: Sequence[str] | None) -> None:
    """Run the selected command. Session settings come from `spark-submit` or Spark's own configuration."""
    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    save_path = options.pop("save", None)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("lakeload").setLevel(logging.INFO)
    spark = SparkSession.builder.getOrCreate()
    with session_defaults(spark, ADAPTIVE_BROADCAST_CONF):
        result = job(spark, **options)
        if save_path:
            PARQUET.write(result, save_path)
        elif isinstance(result, DataFrame):
            result.show()
        elif isinstance(result, list):
            print(*result, sep="\n")


def _add_options(
    parser: argparse.ArgumentParser, job: Callable, options: Options
) -> None:
    """Add options for the parameters of `job`. Omitted options are not passed, so the job's defaults apply."""
    signature = inspect.signature(job)
    parser.set_defaults(job=job)
    for name, parameter in signature.parameters.items():
        if name in options:
            flag, converter, help_text = options[name]
            parse_kwargs = (
                {"action": argparse.BooleanOptionalAction}
                if converter is bool
                else {"type": converter}
            )
            required = parameter.default is parameter.empty
            parser.add_argument(
                flag,
                dest=name,
                required=required,
                default=argparse.SUPPRESS,
                help=help_text,
                **parse_kwargs
            )
    if signature.return_annotation is DataFrame:
        parser.add_argument(
            "--save",
            help="write the result to this new Parquet folder instead of showing its start",
        )
