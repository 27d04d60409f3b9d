"""Command-line interface for running the crash report, or any query or job by name."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from roadlens.catalog import Query, all_queries, writes_output
from roadlens.jobs.report import ANALYSES, run_analyses, run_report
from roadlens.sources.files import write_files
from roadlens.sources.filesystem import glob_paths
from roadlens.sources.tables import Source

# Default Spark configuration for the CLI; override with --conf.
SESSION_DEFAULTS = {
    # Most joins are against one row per crash. AQE can use a shuffled hash join instead of a
    # sort-merge join when every partition is within this threshold.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Sketch aggregations group by state, or by make and month. That exceeds the default of 128
    # groups, beyond which Spark falls back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "8192",
    "spark.ui.enabled": "false",
}

# Alternative table names accepted in configuration files.
_TABLE_ALIASES = {"restrict": "restrictions"}


def _parse_assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not (name and separator):
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    repeatable = {"type": _parse_assignment, "action": "append", "default": []}
    inputs = common.add_mutually_exclusive_group(required=True)
    inputs.add_argument(
        "--tables", metavar="FOLDER", help="folder of <table>.parquet tables"
    )
    inputs.add_argument(
        "--csv", metavar="TABLE=PATH", help="a table's CSV input", **repeatable
    )
    inputs.add_argument(
        "--config", type=Path, help="YAML file with input_paths and output_path"
    )
    common.add_argument("--output", metavar="FOLDER", help="where to write")
    common.add_argument(
        "--conf", metavar="KEY=VALUE", help="a Spark setting", **repeatable
    )

    parser = argparse.ArgumentParser(
        prog="roadlens", description="Road-crash analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name and describe every query and job")
    report = subparsers.add_parser(
        "report", parents=[common], help="publish the crash report"
    )
    report.add_argument(
        "--analysis", type=int, choices=ANALYSES, help="run only this analysis"
    )
    report.add_argument(
        "--many-files", action="store_true", help="write results in parallel"
    )
    run = subparsers.add_parser("run", parents=[common], help="run one query or job")
    run.add_argument("name", help="a name that 'list' prints")
    run.add_argument(
        "--format", default="parquet", help="file format of a query's --output"
    )
    run.add_argument(
        "--set", metavar="NAME=JSON", help="a parameter, such as k=10", **repeatable
    )
    return parser


def _resolve_inputs(args: argparse.Namespace) -> tuple[Source, str | None]:
    """Return the table source and the report's output root from the config file, if set."""
    if not args.config:
        return args.tables or dict(args.csv), None
    try:
        import yaml
    except ImportError as error:
        raise SystemExit("--config needs the PyYAML package") from error
    config = yaml.safe_load(args.config.read_text(encoding="utf-8"))
    inputs = {
        _TABLE_ALIASES.get(name, name): path
        for name, path in config["input_paths"].items()
    }
    return inputs, config.get("output_path")


def _parse_query_parameters(
    query: Query, assignments: list[tuple[str, str]]
) -> dict[str, object]:
    """Parse the --set values as JSON and validate them against the query's signature."""
    parameters = {name: json.loads(value) for name, value in assignments}
    inspect.signature(query).bind("spark", "source", **parameters)
    return parameters


def _start_session(overrides: list[tuple[str, str]]) -> SparkSession:
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("roadlens").setLevel(logging.INFO)
    settings = SESSION_DEFAULTS | dict(overrides)
    return SparkSession.builder.appName("roadlens").config(map=settings).getOrCreate()


def _handle_report(parser: argparse.ArgumentParser, args: argparse.Namespace) -> None:
    source, configured_root = _resolve_inputs(args)
    output_root = args.output or configured_root
    if not output_root:
        parser.error("report needs --output, or an output_path in the configuration")
    spark = _start_session(args.conf)
    if args.analysis is None:
        run_report(spark, source, output_root, single_file=not args.many_files)
    else:
        run_analyses(
            spark, source, output_root, [args.analysis], single_file=not args.many_files
        )


def _handle_run(parser: argparse.ArgumentParser, args: argparse.Namespace) -> None:
    query = all_queries().get(args.name)
    if query is None:
        parser.error(f"there is no query {args.name!r}; 'list' prints them all")
    try:
        parameters = _parse_query_parameters(query, args.set)
    except (TypeError, ValueError) as error:
        parser.error(f"--set: {error}")
    source, _ = _resolve_inputs(args)
    spark = _start_session(args.conf)
    if writes_output(query):
        query(spark, source, **parameters | {"output": args.output}).show(
            truncate=False
        )
    elif not args.output:
        query(spark, source, **parameters).show(truncate=False)
    elif glob_paths(spark, args.output):
        parser.error(f"{args.output} exists; a query's result needs a new folder")
    else:
        write_files(query(spark, source, **parameters), args.output, args.format)


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "report":
        _handle_report(parser, args)
    elif args.command == "run":
        _handle_run(parser, args)
    else:
        for name, query in all_queries().items():
            print(f"{name:<40}{inspect.getdoc(query).splitlines()[0]}")
