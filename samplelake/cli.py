"""Command-line interface: ``samplelake <command> [options]``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from samplelake import commands
from samplelake.plans.registry.registration import RegistrationError
from samplelake.queries import QUERIES, collect_public_functions
from samplelake.session import build_session
from samplelake.sources.store import Store
from samplelake.workspace import release_scratch

OPTIONS = {
    "store": {"help": "root folder of the stored tables"},
    "snapshot": {"help": "folder with one <table>.parquet per table"},
    "sqlite": {
        "nargs": "+",
        "metavar": "FILE",
        "help": "the SQLite files of a release",
    },
    "output": {"help": "where to write the result"},
    "export": {"help": "folder that holds the editions of the export"},
    "release": {"help": "name of the release, such as r7"},
    "reset": {"action": "store_true", "help": "forget all other stored tables"},
    "rebuild_run_stats": {
        "action": "store_true",
        "help": "first rebuild the per-run results table",
    },
    "species": {"nargs": "*", "help": "exact names of the species to remove"},
    "table": {"help": "name of a stored table"},
    "tables": {"nargs": "+", "help": "names of tables"},
    "gzip": {"action": "store_true", "help": "compress the parts"},
    "column": {"help": "the taxon column to count, in any case"},
    "min_count": {"type": int, "help": "leave out taxa with fewer rows"},
    "in_parts": {
        "action": "store_true",
        "help": "write an export in parallel instead of one file",
    },
    "min_samples": {
        "type": int,
        "help": "keep the species with at least this many samples",
    },
    "min_codons": {
        "type": int,
        "help": "leave out genes with fewer codons before the stop",
    },
    "ids": {"help": "text file, or folder of them, with one sample accession per line"},
    "base_url": {"help": "HTTP(S) prefix or folder that the genome files come from"},
    "folder": {"help": "folder of genome files"},
    "lenient": {"action": "store_true", "help": "set bad ids aside instead of failing"},
    "forbidden_is_missing": {
        "action": "store_true",
        "help": "take HTTP 403 to mean that there is no such file",
    },
    "parallelism": {"type": int, "help": "at most this many downloads at a time"},
    "calls": {"help": "folder of Parquet files with species calls"},
    "runs": {"help": "folder of Parquet files with sequencing runs"},
    "results": {"help": "folder of Parquet files with delivered results"},
    "requests": {"help": "folder of Parquet files with requests"},
    "every": {
        "help": "keep polling at this interval, such as '1 minute', instead of ending"
    },
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "QUERY",
        "help": "one of: %(choices)s",
    },
}


def parse_args(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse the arguments into a namespace containing the selected ``command`` and its options."""
    parser = argparse.ArgumentParser(
        prog="samplelake",
        description="Spark jobs for a catalogue of bacterial genomes.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in collect_public_functions(commands).values():
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        subparser.set_defaults(command=command)
        for name, parameter in inspect.signature(command).parameters.items():
            if name != "spark":
                kwargs = (
                    {"required": True}
                    if parameter.default is parameter.empty
                    else {"default": parameter.default}
                )
                subparser.add_argument(
                    f"--{name.replace('_', '-')}", **OPTIONS[name], **kwargs
                )
    return parser.parse_args(argv)


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a parsed command, passing it a ``Store`` if it takes one and the Spark session otherwise."""
    options = dict(vars(args))
    command = options.pop("command")
    store_root = options.pop("store", None)
    command(spark if store_root is None else Store(spark, store_root), **options)


def main() -> None:
    """Run the CLI. On a lookup, validation or registration error, print the message and exit with code 1."""
    args = parse_args()
    spark = build_session()
    try:
        run(spark, args)
    except (LookupError, ValueError, RegistrationError) as error:
        raise SystemExit(f"samplelake: {error}") from error
    finally:
        release_scratch(spark)
