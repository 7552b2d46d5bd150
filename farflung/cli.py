"""Count classes, measure diameters and select diverse points with Spark."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from farflung.jobs import loading, reports
from farflung.plans.checkpoints import checkpoint, run_folder
from farflung.queries.catalog import get_all_queries
from farflung.sources.parquet import write_table
from farflung.sources.text import stream_files
from farflung.streaming.counts import ClassCounts
from farflung.streaming.ingest import PointIngest
from farflung.streaming.job import StreamJob

_Args = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand, exiting with an error message on invalid arguments or input."""
    args = _build_parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"farflung {args.command}").getOrCreate()
    args.output = args.output or run_folder(spark, args.command)
    try:
        result = args.run(spark, args)
    except ValueError as error:
        sys.exit(f"farflung {args.command}: {error}")
    result.show(args.rows, truncate=60)
    print(f"Tables are in {args.output}")


def _class_report(spark: SparkSession, args: _Args) -> DataFrame:
    """Count the classes in record files; find the most frequent one and the largest bucket."""
    report = reports.class_report(
        spark, args.input, args.output, args.buckets, args.strict
    )
    return _publish_report(report, args)


def _diameter_report(spark: SparkSession, args: _Args) -> DataFrame:
    """Compute the diameter of point files exactly, from k random points and from k centers."""
    options = {"dim": args.dim, "strict": args.strict, "in_turn": args.in_turn}
    report = reports.diameter_report(spark, args.input, args.output, args.k, **options)
    return _publish_report(report, args)


def _diversity_report(spark: SparkSession, args: _Args) -> DataFrame:
    """Select k mutually distant points from point files and report their average distance."""
    options = {"buckets": args.buckets, "dim": args.dim, "strict": args.strict}
    report = reports.diversity_report(spark, args.input, args.output, args.k, **options)
    return _publish_report(report, args)


def _load_records(spark: SparkSession, args: _Args) -> DataFrame:
    """Load record files into a table and quarantine invalid lines."""
    return loading.load_records(spark, args.input, args.output, args.strict).table


def _load_points(spark: SparkSession, args: _Args) -> DataFrame:
    """Load point files into a table and quarantine invalid lines."""
    return loading.load_points(
        spark, args.input, args.output, args.dim, args.strict
    ).table


def _audit_points(spark: SparkSession, args: _Args) -> DataFrame:
    """Report which point files would fail in strict mode, with error locations and types."""
    return _save_result(loading.audit_point_files(spark, args.input, args.dim), args)


def _watch_records(spark: SparkSession, args: _Args) -> DataFrame:
    """Update class counts incrementally as record files arrive in a directory."""
    return _run_streaming_job(ClassCounts(spark, args.output), args)


def _watch_points(spark: SparkSession, args: _Args) -> DataFrame:
    """Append points to a table exactly once as files arrive in a directory."""
    return _run_streaming_job(PointIngest(spark, args.output, args.dim), args)


def _query(spark: SparkSession, args: _Args) -> DataFrame:
    """Run a predefined query on a directory of Parquet tables."""
    query = get_all_queries()[args.name]
    output_args = (
        [args.output] if "output" in inspect.signature(query).parameters else []
    )
    return _save_result(query(spark, args.input, *output_args), args)


def _run_streaming_job(job: StreamJob, args: _Args) -> DataFrame:
    stream = stream_files(job.spark, args.input)
    if args.every is None:
        return job.catch_up(stream)
    job.start(stream, processingTime=f"{args.every} seconds").awaitTermination()
    return job.result()


def _publish_report(report: reports.Report, args: _Args) -> DataFrame:
    for phase, seconds in report.seconds.items():
        print(f"{phase}: {seconds:.3f} s")
    return _save_result(report.rows, args)


def _save_result(result: DataFrame, args: _Args) -> DataFrame:
    checkpointed = checkpoint(result)
    write_table(checkpointed, args.output, "result")
    return checkpointed


def _positive_int(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise argparse.ArgumentTypeError(
            f"must be a whole number of at least 1, got {text}"
        )
    return int(text)


_OPTIONS = {
    "k": {"type": _positive_int, "help": "the number of points to select"},
    "buckets": {"type": _positive_int, "help": "the number of id buckets"},
    "dim": {
        "type": _positive_int,
        "help": "the number of coordinates (default: the most frequent)",
    },
    "strict": {
        "action": "store_true",
        "help": "fail on a bad line instead of setting it aside",
    },
    "in-turn": {
        "action": "store_true",
        "help": "run one method at a time, to compare their times",
    },
    "every": {
        "type": _positive_int,
        "help": "look again after so many seconds (default: stop)",
    },
    "name": {
        "choices": get_all_queries(),
        "metavar": "NAME",
        "help": "one of the queries below",
    },
    "output": {
        "help": "the folder for the tables (default: new, under spark.checkpoint.dir)"
    },
    "rows": {
        "type": _positive_int,
        "default": 20,
        "help": "the number of result rows to print",
    },
}

# Command name -> (handler, required options, optional options).
_COMMANDS: dict[str, tuple[Callable, list[str], list[str]]] = {
    "class-report": (_class_report, ["buckets"], ["strict", "output"]),
    "diameter-report": (
        _diameter_report,
        ["k"],
        ["dim", "strict", "in-turn", "output"],
    ),
    "diversity-report": (
        _diversity_report,
        ["k", "buckets"],
        ["dim", "strict", "output"],
    ),
    "load-records": (_load_records, ["output"], ["strict"]),
    "load-points": (_load_points, ["output"], ["dim", "strict"]),
    "audit-points": (_audit_points, [], ["dim", "output"]),
    "watch-records": (_watch_records, ["output"], ["every"]),
    "watch-points": (_watch_points, ["output", "dim"], ["every"]),
    "query": (_query, ["name"], ["output"]),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="farflung", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, required, optional) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument("input", help="a file, a folder or a file pattern")
        for option in (*required, *optional, "rows"):
            subparser.add_argument(
                f"--{option}", required=option in required, **_OPTIONS[option]
            )
    query_parser = subparsers.choices["query"]
    query_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    summaries = {
        name: query.__doc__.splitlines()[0] for name, query in get_all_queries().items()
    }
    query_parser.epilog = "\n".join(
        f"{name}\n    {summary}" for name, summary in summaries.items()
    )
    return parser
