"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import json
import logging
import sys
from collections.abc import Sequence
from pathlib import Path

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession

from tillwatch.jobs import (
    csv_load,
    diagnosis,
    feature_build,
    ingest,
    merges,
    month_end,
    outlier_run,
    refresh,
    rescoring,
    risk_run,
)
from tillwatch.plans.catalogue import all_queries
from tillwatch.session import build_session
from tillwatch.settings import Settings
from tillwatch.sources import schemas, sinks
from tillwatch.sources.errors import InputError, OccupiedOutputError
from tillwatch.sources.inputs import Inputs
from tillwatch.sources.readers import FILE_FORMATS, Source
from tillwatch.sources.releases import Releases
from tillwatch.streaming.launch import STREAM_JOBS

_TABLE_NAMES = [spec.name for spec in schemas.ALL_TABLES]

# Jobs that write to --output, as subcommand -> (help text, handler).
_JOBS = {
    "features": (
        "build the monthly employee features from sale lines",
        lambda inputs, out, s: feature_build.build_employee_features(
            inputs, out, s.features
        ),
    ),
    "terminal-features": (
        "build the monthly terminal features from sale lines",
        lambda inputs, out, s: feature_build.build_terminal_features(inputs, out),
    ),
    "feature-store": (
        "keep the features by month and employee, to be read as the archive",
        lambda inputs, out, s: feature_build.update_feature_store(
            inputs, out, s.features
        ),
    ),
    "score": (
        "score stored features, tune on labels and publish a release",
        risk_run.run_scoring,
    ),
    "month-end": (
        "take in all deliveries and publish a release",
        month_end.release_month_end,
    ),
    "rescore": (
        "keep baseline scores current, store by store",
        rescoring.rescore_stores,
    ),
    "run": (
        "build the features and score them, resuming if stopped",
        risk_run.run_from_sale_lines,
    ),
    "employees": (
        "write only the employee risk table, with fixed bands",
        risk_run.score_employees,
    ),
    "terminals": ("write only the terminal risk table", risk_run.score_terminals),
    "outliers": (
        "write the features with peer comparisons and flags",
        outlier_run.run_outliers,
    ),
    "patterns": (
        "write only the report of repeat patterns per store",
        lambda inputs, out, s: risk_run.report_patterns(inputs, out),
    ),
    "load-sale-lines": (
        "turn a large CSV file of sale lines into a typed table",
        lambda inputs, out, s: csv_load.load_sale_lines(
            inputs.spark, inputs.source(schemas.SALE_LINES), out
        ),
    ),
    "ingest": (
        "load till export lines into a typed table and a quarantine",
        lambda inputs, out, s: ingest.load_exports(inputs.export_lines, out),
    ),
    "ledger": (
        "merge till exports into the ledger of current sale lines",
        lambda inputs, out, s: merges.merge_exports_into_ledger(inputs, out),
    ),
    "archive": (
        "merge months built from sale lines into a copy of the archive",
        lambda inputs, out, s: merges.extend_archive(inputs, out, s.features),
    ),
    "refresh": (
        "apply new months of deliveries to the stored monthly counts",
        lambda inputs, out, s: refresh.refresh_features(
            inputs.sale_lines, out, s.features
        ),
    ),
}


def _parse_named_location(text: str) -> tuple[str, str]:
    name, _, location = text.partition("=")
    if name not in _TABLE_NAMES or not location:
        raise argparse.ArgumentTypeError(
            f"expected TABLE=LOCATION with one of {_TABLE_NAMES}"
        )
    return name, location


def _load_settings(path: str) -> Settings:
    try:
        return Settings.from_mapping(json.loads(Path(path).read_text(encoding="utf-8")))
    except (OSError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _build_parser() -> argparse.ArgumentParser:
    input_parser = argparse.ArgumentParser(add_help=False)
    input_parser.add_argument(
        "--data", help="folder that holds the inputs as TABLE.FORMAT"
    )
    input_parser.add_argument(
        "--format", choices=FILE_FORMATS, default="parquet", help="of --data"
    )
    input_parser.add_argument(
        "--input",
        type=_parse_named_location,
        action="append",
        default=[],
        metavar="TABLE=LOCATION",
        help="a path, a pattern or table:NAME for one input; overrides --data",
    )
    input_parser.add_argument(
        "--timestamp-format", help="pattern of times in text that are not ISO"
    )
    input_parser.add_argument(
        "--text-ids", action="store_true", help="keep ids in CSV as text"
    )
    input_parser.add_argument(
        "--one-line-records",
        action="store_true",
        help="no CSV field spans lines; saves a scan",
    )

    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument("--output", required=True, help="folder to write to")
    output_parser.add_argument(
        "--settings",
        type=_load_settings,
        default=Settings(),
        help="JSON file of overrides",
    )

    parser = argparse.ArgumentParser(
        "tillwatch", description="Retail loss-prevention jobs."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (help_text, _) in _JOBS.items():
        subparsers.add_parser(
            name, help=help_text, parents=[input_parser, output_parser]
        )
    stream_parser = subparsers.add_parser(
        "stream", help="run a streaming job", parents=[input_parser, output_parser]
    )
    stream_parser.add_argument("name", choices=STREAM_JOBS)
    stream_parser.add_argument(
        "--files-per-batch", type=int, help="limit on the size of a batch"
    )
    mode_group = stream_parser.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--every", metavar="INTERVAL", help="keep running, instead of catching up"
    )
    mode_group.add_argument(
        "--compact", action="store_true", help="fold the commits after catching up"
    )
    subparsers.add_parser(
        "load",
        help="turn CSV inputs into typed tables",
        parents=[input_parser, output_parser],
    )
    subparsers.add_parser(
        "diagnose", help="show the shape of each input", parents=[input_parser]
    )
    subparsers.add_parser(
        "validate", help="count null, repeated and unknown keys", parents=[input_parser]
    )
    releases_parser = subparsers.add_parser(
        "releases", help="show where the current outputs lie"
    )
    releases_parser.add_argument(
        "--output", required=True, help="folder that a scoring job published to"
    )
    releases_parser.add_argument(
        "--restore", type=int, metavar="NUMBER", help="go back to that release"
    )
    subparsers.add_parser("queries", help="list the ready-made queries")
    query_parser = subparsers.add_parser("query", help="run a ready-made query")
    query_parser.add_argument("name", choices=all_queries(), metavar="NAME")
    query_parser.add_argument(
        "--data", required=True, help="folder that holds TABLE.parquet"
    )
    query_parser.add_argument(
        "--output", help="write the result as Parquet instead of showing its start"
    )
    return parser


def _build_inputs(spark: SparkSession, args: argparse.Namespace) -> Inputs:
    table_names = _TABLE_NAMES if args.data else []
    locations = {name: f"{args.data}/{name}.{args.format}" for name in table_names}
    read_options = {
        "one_line_records": args.one_line_records,
        "timestamp_format": args.timestamp_format,
        "text_ids": args.text_ids,
    }
    locations.update(args.input)
    return Inputs(
        spark,
        {
            name: Source(location, **read_options)
            for name, location in locations.items()
        },
    )


def _run_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Run a subcommand and return the DataFrame to display, if any."""
    if args.command == "query":
        result_df = all_queries()[args.name](spark, args.data)
        if not args.output:
            return result_df
        sinks.write_parquet(result_df, args.output)
        return None
    if args.command == "releases":
        return _show_release(Releases(spark, args.output), args.restore)
    inputs = _build_inputs(spark, args)
    if args.command == "diagnose":
        return diagnosis.diagnose(spark, inputs.sources)
    if args.command == "validate":
        return diagnosis.validate(inputs)
    if args.command == "load":
        return _run_load(inputs, args)
    if args.command == "stream":
        _run_stream(inputs, args)
    else:
        _JOBS[args.command][1](inputs, args.output, args.settings)
    return None


def _show_release(releases: Releases, restore_number: int | None) -> DataFrame:
    release = (
        releases.current()
        if restore_number is None
        else releases.restore(restore_number)
    )
    if release is None:
        raise InputError(f"nothing has been published at {releases.location}")
    for name in release.outputs:
        print(f"release {release.number} {name}: {release.folder(name)}")
    return risk_run.row_counts(release)


def _run_load(inputs: Inputs, args: argparse.Namespace) -> DataFrame:
    """Load all inputs given by ``--input`` or found in ``--data``, then raise if any failed."""
    spark = inputs.spark
    explicit_inputs = dict(args.input)
    sources = {
        n: source
        for n, source in inputs.sources.items()
        if n in explicit_inputs or source.exists(spark)
    }
    report_df = csv_load.load_csv_inputs(spark, sources, args.output)
    if failures := report_df.filter("NOT loaded").collect():
        raise InputError("; ".join(row.error for row in failures))
    return report_df


def _run_stream(inputs: Inputs, args: argparse.Namespace) -> None:
    job_class = STREAM_JOBS[args.name]
    job = job_class(inputs, args.output, args.settings, args.files_per_batch)
    if args.every:
        job.start(processingTime=args.every)
        inputs.spark.streams.awaitAnyTermination()
        return
    job.catch_up()
    for folder in job.compact() if args.compact else ():
        print(f"no longer read: {folder}")


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI. Return exit code 1 if an input or the output location is unusable."""
    args = _build_parser().parse_args(argv)
    if args.command == "queries":
        for name, query in all_queries().items():
            print(f"{name}: {query.__doc__.splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillwatch").setLevel(logging.INFO)
    try:
        result_df = _run_command(
            SparkSession.getActiveSession() or build_session(), args
        )
    except (InputError, OccupiedOutputError, SparkRuntimeException) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    if result_df is not None:
        result_df.show(truncate=False, vertical=args.command == "diagnose")
    return 0
