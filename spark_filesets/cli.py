"""Run file operations and built-in jobs as Spark applications from a shell or a scheduler."""

from __future__ import annotations

import argparse
import dataclasses
import functools
import importlib
import inspect
import json
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, count, lit

from spark_filesets import (
    FilesetError,
    build_session,
    cp,
    get,
    load_table,
    ls,
    mv,
    put,
    rm,
    save_table,
    sync,
)
from spark_filesets.operators.commit import put_atomically, resume_put
from spark_filesets.operators.patches import Patches
from spark_filesets.operators.report import FAILED
from spark_filesets.operators.selection import Selection, match
from spark_filesets.operators.throttle import Budget
from spark_filesets.operators.verify import ALGORITHMS, verify, with_checksum
from spark_filesets.plans.sync import COMPARE_MODES, sync_plan
from spark_filesets.sources.stores.base import MAX_OBJECT_BYTES
from spark_filesets.sources.tables import read_table
from spark_filesets.streaming.job import read_input_stream
from spark_filesets.streaming.manifests import LiveManifest, PrefixUsage
from spark_filesets.streaming.rates import ChangeRates, FailureRates
from spark_filesets.streaming.replication import OverdueCopies, SettledChanges
from spark_filesets.streaming.uploads import UploadWriter

_JOB_PACKAGES = ("sources", "operators", "plans", "reports", "history", "models")
_OPTION_PARSING = {
    bool: {"action": argparse.BooleanOptionalAction},
    tuple: {"nargs": "+"},
}

# Streaming job name -> (job class, streaming input tables, static lookup tables).
_STREAMS = {
    "live_manifest": (LiveManifest, ["change_feed"], []),
    "prefix_usage": (PrefixUsage, ["change_feed"], ["src_manifest"]),
    "change_rates": (ChangeRates, ["change_feed"], []),
    "settled_changes": (SettledChanges, ["change_feed"], []),
    "failure_rates": (FailureRates, ["transfer_log"], ["transfer_runs"]),
    "overdue_copies": (OverdueCopies, ["change_feed", "transfer_log"], []),
    "uploads": (UploadWriter, ["uploads"], []),
}

EXIT_OK, EXIT_SOME_FAILED, EXIT_REFUSED = 0, 1, 2


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of each job package's ``queries`` module, keyed by name."""
    modules = [
        importlib.import_module(f"spark_filesets.{package}.queries")
        for package in _JOB_PACKAGES
    ]
    return {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return an exit code indicating success, failed rows or a rejected operation."""
    args = _build_parser().parse_args(argv)
    try:
        return args.command(SparkSession.getActiveSession() or build_session(), args)
    except FilesetError as error:
        print(f"refused: {error}", file=sys.stderr)
        return EXIT_REFUSED


def _ls(spark: SparkSession, args: argparse.Namespace) -> int:
    """List the objects under a root, optionally with checksums."""
    listing = _select_objects(spark, args, temporaries=args.temporaries)
    if args.checksum:
        listing = with_checksum(listing, args.root, args.algorithm)
    return _deliver(listing, args.out, args.buckets)


def _get(spark: SparkSession, args: argparse.Namespace) -> int:
    """Load objects into a table."""
    return _deliver(
        get(_select_objects(spark, args), args.root, args.max_bytes), args.out
    )


def _put(spark: SparkSession, args: argparse.Namespace) -> int:
    """Write each row of a Parquet table to a file, using its key and content columns."""
    df = spark.read.parquet(args.table)
    if args.atomic and not args.dry_run:
        return _summarise_report(
            put_atomically(df, args.root, args.report_dir, overwrite=args.overwrite)
        )
    return _summarise_report(
        put(df, args.root, overwrite=args.overwrite, **_report_options(args))
    )


def _resume_put(spark: SparkSession, args: argparse.Namespace) -> int:
    """Resume an atomic put that was interrupted while publishing."""
    return _summarise_report(resume_put(spark, args.root, args.report_dir))


def _cp(spark: SparkSession, args: argparse.Namespace) -> int:
    """Copy objects to another root, or to a prefix within the same root."""
    return _run_transfer(cp, spark, args)


def _mv(spark: SparkSession, args: argparse.Namespace) -> int:
    """Rename objects within one file system."""
    return _run_transfer(mv, spark, args)


def _plan_rm(spark: SparkSession, args: argparse.Namespace) -> int:
    """Save a validated list of the objects to delete."""
    return _summarise_report(
        rm(
            _select_objects(spark, args),
            args.root,
            dry_run=True,
            report_dir=args.report_dir,
        )
    )


def _sync(spark: SparkSession, args: argparse.Namespace) -> int:
    """Copy new and changed objects from a source to its replica."""
    options = {
        name: getattr(args, name)
        for name in ("compare", "delete", "include", "exclude", "sweep_all")
    }
    strategy = Budget(*args.budget) if args.budget else args.patches
    return _summarise_report(
        sync(
            spark, args.root, args.dst, via=strategy, **options, **_report_options(args)
        )
    )


def _plan(spark: SparkSession, args: argparse.Namespace) -> int:
    """Plan a sync from two saved listings. No shuffle is needed if their bucket counts match."""
    listings = (
        load_table(spark, path) for path in (args.src_manifest, args.dst_manifest)
    )
    return _deliver(sync_plan(*listings, args.compare, args.delete), args.out)


def _verify(spark: SparkSession, args: argparse.Namespace) -> int:
    """Verify a root against a saved listing with checksums."""
    counts = dict(
        verify(spark, args.manifest, args.root, args.report_dir)
        .groupBy("verdict")
        .count()
        .collect()
    )
    print(json.dumps(counts, sort_keys=True))
    return EXIT_SOME_FAILED if counts.keys() - {"ok", "extra"} else EXIT_OK


def _run(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a built-in job on a directory of input tables."""
    options = {name: getattr(args, name) for name in args.job.__kwdefaults__ or ()}
    if "out_dir" in inspect.signature(args.job).parameters:
        return _deliver(args.job(spark, args.data_dir, args.out, **options), None)
    return _deliver(args.job(spark, args.data_dir, **options), args.out)


def _follow(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a streaming job on files as they arrive in the input table directories."""
    job_class, stream_tables, lookup_tables = _STREAMS[args.stream]
    inputs = [
        read_input_stream(spark, f"{args.data_dir}/{table}.parquet", table)
        for table in stream_tables
    ]
    readers = [
        functools.partial(read_table, spark, args.data_dir, table)
        for table in lookup_tables
    ]
    inputs += readers if job_class is FailureRates else [reader() for reader in readers]
    inputs += [args.root] if job_class is UploadWriter else []
    job = job_class(spark, args.job_dir, interval=args.interval)
    job.start(*inputs).awaitTermination()
    return _deliver(job.publish(), None)


def _select_objects(
    spark: SparkSession, args: argparse.Namespace, temporaries: bool = False
) -> DataFrame:
    if args.manifest:
        listing = load_table(spark, args.manifest)
    else:
        listing = ls(
            spark,
            args.root,
            args.prefix,
            include=args.include,
            exclude=args.exclude,
            temporaries=temporaries,
        )
    return match(
        listing,
        **{
            field.name: getattr(args, field.name)
            for field in dataclasses.fields(Selection)
        },
    )


def _run_transfer(
    op: Callable[..., DataFrame], spark: SparkSession, args: argparse.Namespace
) -> int:
    dst_key = concat(lit(args.dst_prefix), "key")
    report = op(
        _select_objects(spark, args),
        args.root,
        args.dst,
        dst_key,
        overwrite=args.overwrite,
        **_report_options(args),
    )
    return _summarise_report(report)


def _report_options(args: argparse.Namespace) -> dict:
    return {"dry_run": args.dry_run, "report_dir": args.report_dir}


def _deliver(df: DataFrame, output_path: str | None, buckets: int = 0) -> int:
    (save_table(df, output_path, buckets=buckets) if output_path else df).show(
        truncate=80
    )
    return EXIT_OK


def _summarise_report(report: DataFrame) -> int:
    totals = (
        report.groupBy("op", "status")
        .agg(count("*").alias("objects"), F.sum("bytes").alias("bytes"))
        .collect()
    )
    for row in sorted(totals):
        print(json.dumps(row.asDict()))
    return EXIT_SOME_FAILED if any(row.status == FAILED for row in totals) else EXIT_OK


def _build_parser() -> argparse.ArgumentParser:
    glob_options = argparse.ArgumentParser(add_help=False)
    glob_options.add_argument("root")
    glob_options.add_argument("--include", action="append", default=[], metavar="GLOB")
    glob_options.add_argument("--exclude", action="append", default=[], metavar="GLOB")
    filter_options = argparse.ArgumentParser(add_help=False, parents=[glob_options])
    filter_options.add_argument(
        "--manifest", help="a saved listing to use instead of listing the root"
    )
    filter_options.add_argument("--prefix", default="")
    for flag in ("--min-size", "--max-size", "--since-ms", "--until-ms"):
        filter_options.add_argument(flag, type=int)
    output_options = argparse.ArgumentParser(add_help=False)
    output_options.add_argument("--out", help="where to save the result")
    report_options = argparse.ArgumentParser(add_help=False)
    report_options.add_argument("--dry-run", action="store_true")
    report_options.add_argument(
        "--report-dir", help="a folder outside the roots for the plan and the report"
    )
    write_options = argparse.ArgumentParser(add_help=False, parents=[report_options])
    write_options.add_argument("--overwrite", action="store_true")

    parser = argparse.ArgumentParser(prog="filesets", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    ls_parser = add_command("ls", _ls, filter_options, output_options)
    ls_parser.add_argument("--checksum", action="store_true")
    ls_parser.add_argument(
        "--algorithm",
        choices=ALGORITHMS,
        default="sha256",
        help="all others are read in parts",
    )
    ls_parser.add_argument(
        "--buckets", type=int, default=0, help="save in this many sorted buckets"
    )
    ls_parser.add_argument(
        "--temporaries", action="store_true", help="also show unfinished writes"
    )
    add_command("get", _get, filter_options, output_options).add_argument(
        "--max-bytes", type=int, default=MAX_OBJECT_BYTES
    )
    put_parser = add_command("put", _put, write_options)
    put_parser.add_argument("table")
    put_parser.add_argument("root")
    put_parser.add_argument(
        "--atomic",
        action="store_true",
        help="publish nothing unless every file is written",
    )
    resume_parser = add_command("resume-put", _resume_put)
    resume_parser.add_argument("root")
    resume_parser.add_argument("report_dir")
    for transfer_parser in (
        add_command("cp", _cp, filter_options, write_options),
        add_command("mv", _mv, filter_options, write_options),
    ):
        transfer_parser.add_argument("dst")
        transfer_parser.add_argument(
            "--dst-prefix", default="", help="put before every key"
        )
    add_command("plan-rm", _plan_rm, filter_options).add_argument(
        "--report-dir", required=True
    )
    sync_parser = add_command("sync", _sync, glob_options, report_options)
    sync_parser.add_argument(
        "--sweep-all",
        action=argparse.BooleanOptionalAction,
        default=True,
        help="walk all of dst",
    )
    sync_parser.add_argument("dst")
    sync_parser.add_argument("--compare", choices=COMPARE_MODES, default="mtime")
    sync_parser.add_argument(
        "--delete",
        action="store_true",
        help="with --dry-run, also plan the deletes of a mirror",
    )
    strategy_group = sync_parser.add_mutually_exclusive_group()
    strategy_group.add_argument(
        "--patches",
        action="store_const",
        const=Patches(),
        help="send only the changed bytes",
    )
    strategy_group.add_argument(
        "--patches-across-files",
        action="store_const",
        const=Patches(reuse_extra=True),
        dest="patches",
        help="also reuse the bytes of files that only the replica has",
    )
    strategy_group.add_argument(
        "--budget",
        nargs=2,
        type=float,
        metavar=("OBJECTS", "BYTES"),
        help="copy at most this per second",
    )
    plan_parser = add_command("plan", _plan, output_options)
    plan_parser.add_argument("src_manifest")
    plan_parser.add_argument("dst_manifest")
    plan_parser.add_argument("--compare", choices=COMPARE_MODES, default="mtime")
    plan_parser.add_argument("--delete", action="store_true")
    verify_parser = add_command("verify", _verify)
    verify_parser.add_argument("manifest")
    verify_parser.add_argument("root")
    verify_parser.add_argument(
        "--report-dir",
        help="a folder outside the root for the verdicts and the list of repairs",
    )
    _add_job_subcommands(add_command("run", _run), output_options)
    _add_stream_subcommands(add_command("follow", _follow))
    return parser


def _add_job_subcommands(
    parser: argparse.ArgumentParser, output_options: argparse.ArgumentParser
) -> None:
    """Add one subcommand per job, with an option for each keyword-only argument that has a default."""
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        subparser = subparsers.add_parser(
            name,
            parents=[output_options],
            help=job.__doc__.splitlines()[0],
            description=job.__doc__,
        )
        subparser.add_argument("data_dir")
        subparser.set_defaults(job=job)
        for option, default in (job.__kwdefaults__ or {}).items():
            kwargs = _OPTION_PARSING.get(type(default), {"type": type(default)})
            subparser.add_argument(
                f"--{option.replace('_', '-')}",
                default=default,
                help="default: %(default)s",
                **kwargs,
            )


def _add_stream_subcommands(parser: argparse.ArgumentParser) -> None:
    subparsers = parser.add_subparsers(required=True, dest="stream", metavar="JOB")
    for name, (job_class, _, _) in _STREAMS.items():
        subparser = subparsers.add_parser(
            name, help=job_class.__doc__.splitlines()[0], description=job_class.__doc__
        )
        subparser.add_argument("data_dir")
        subparser.add_argument(
            "job_dir", help="where the job keeps its progress and its tables"
        )
        subparser.add_argument(
            "--interval",
            help="such as '1 minute'; without it the job catches up and stops",
        )
        if job_class is UploadWriter:
            subparser.add_argument("root")
