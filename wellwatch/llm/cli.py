"""Apply one corpus operator to an input folder, and write its result to a folder that does not exist yet."""

import argparse
import inspect
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from wellwatch.llm import queries
from wellwatch.llm.archive_conversion import convert_arc_files, list_arc_files
from wellwatch.llm.storage import resolve_new_folder
from wellwatch.session import build_session


def convert_archives(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Convert every ARC file below a folder to WARC, and return the manifest."""
    return convert_arc_files(list_arc_files(spark, folder), output)


# Queries return a DataFrame, which is written as Parquet.
QUERIES = {
    "score-quality": queries.document_quality,
    "score-toxicity": queries.document_toxicity,
    "pseudonymise": queries.pseudonymised_documents,
    "group-near-duplicates": queries.near_duplicates,
    "remove-repeated-passages": queries.deduplicated_passages,
    "flag-contamination": queries.benchmark_contamination,
    "mix-sources": queries.source_mix,
    "find-neighbours": queries.nearest_neighbours,
}
# Jobs write their own output files.
JOBS = {"convert-archives": convert_archives, "write-shards": queries.training_shards}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    options = vars(build_parser().parse_args(argv))
    command, input_dir, output_dir = (
        options.pop(option) for option in ("command", "input", "output")
    )
    spark = build_session()
    output_dir = resolve_new_folder(spark, output_dir)
    if command in JOBS:
        JOBS[command](spark, input_dir, output_dir, **options)
    else:
        QUERIES[command](spark, input_dir, **options).write.parquet(output_dir)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per operator."""
    parser = argparse.ArgumentParser(prog="wellwatch.llm", description=__doc__)
    subcommands = parser.add_subparsers(
        dest="command", required=True, metavar="COMMAND"
    )
    for name, handler in (QUERIES | JOBS).items():
        description = inspect.getdoc(handler)
        command = subcommands.add_parser(
            name, help=description, description=description
        )
        command.add_argument(
            "--input", required=True, help="folder that holds the tables or archives"
        )
        command.add_argument(
            "--output", required=True, help="new folder for the result"
        )
        if "key" in inspect.signature(handler).parameters:
            command.add_argument(
                "--key-file",
                dest="key",
                required=True,
                type=_read_key_file,
                help="holds the secret",
            )
    return parser


def _read_key_file(path: str) -> str:
    """Read the secret key from a file, which keeps it out of the shell history and the process list."""
    try:
        key = Path(path).read_text(encoding="utf-8").strip()
    except OSError as error:
        raise argparse.ArgumentTypeError(str(error)) from error
    if not key:
        raise argparse.ArgumentTypeError(f"{path} is empty")
    return key
