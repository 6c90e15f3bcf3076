"""The command line: list the jobs, run one, or keep a warehouse current from a scheduler."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tierline.jobs import all_jobs
from tierline.plans.increments import merge_increment
from tierline.plans.refresh import (
    STAGE_TABLES,
    RefreshFailed,
    RefreshReport,
    run_refresh,
)
from tierline.session import build_session
from tierline.sources.inputs import make_file_extract, read_landed
from tierline.sources.jdbc import JdbcSource
from tierline.sources.warehouse import Warehouse, WarehouseLockedError


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return the process exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tierline").setLevel(logging.INFO)
    try:
        options.command(options)
    except (RefreshFailed, WarehouseLockedError) as exc:
        print(exc, file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tierline", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    list_parser = subparsers.add_parser("list", help="list the jobs")
    list_parser.set_defaults(command=_list_jobs)

    run_parser = subparsers.add_parser(
        "run", help="run one job over a folder of input tables"
    )
    run_parser.set_defaults(command=_run_job)
    run_parser.add_argument("job", choices=all_jobs(), metavar="job")
    run_parser.add_argument("data_dir", help="the folder that holds <table>.parquet")
    run_parser.add_argument(
        "--output", help="write the result to this new Parquet folder, not the screen"
    )
    run_parser.add_argument(
        "--catalog", help="the warehouse to store tables in; a scratch one by default"
    )

    refresh_parser = subparsers.add_parser("refresh", help="run the nightly refresh")
    refresh_parser.set_defaults(command=_refresh)
    source_group = refresh_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--data-dir", help="read the exported operational tables in this folder"
    )
    source_group.add_argument(
        "--jdbc-schema", help="read them from this schema of $TIERLINE_JDBC_URL"
    )
    refresh_parser.add_argument(
        "--no-gate", action="store_true", help="go on after failed checks"
    )
    refresh_parser.add_argument(
        "--resume", action="store_true", help="continue an unfinished run"
    )
    refresh_parser.add_argument(
        "--stop-after", choices=STAGE_TABLES, help="pause behind this stage"
    )

    merge_parser = subparsers.add_parser(
        "merge", help="merge newly landed rows into silver and the marts"
    )
    merge_parser.set_defaults(command=_merge)
    merge_parser.add_argument(
        "data_dir", help="the folder that holds only the new landed rows"
    )

    unlock_parser = subparsers.add_parser(
        "unlock", help="release the lock that a killed run left"
    )
    unlock_parser.set_defaults(command=_unlock)

    retire_parser = subparsers.add_parser(
        "retire", help="forget old snapshots, and print their folders"
    )
    retire_parser.set_defaults(command=_expire_snapshots)
    retire_parser.add_argument(
        "--keep", type=int, default=2, help="how many snapshots each table keeps"
    )

    for subparser in (refresh_parser, merge_parser, unlock_parser, retire_parser):
        subparser.add_argument(
            "--catalog", required=True, help="the name of the warehouse"
        )
    for subparser in (run_parser, refresh_parser):
        subparser.add_argument(
            "--location", help="the folder in which new layers are created"
        )
    return parser


def _list_jobs(_options: argparse.Namespace) -> None:
    for name, job in all_jobs().items():
        print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")


def _run_job(options: argparse.Namespace) -> None:
    spark = _create_session(options)
    job = all_jobs()[options.job]
    job_kwargs = {}
    if options.catalog and "warehouse" in inspect.signature(job).parameters:
        job_kwargs["warehouse"] = Warehouse(spark, options.catalog, options.location)
    result_df = job(spark, options.data_dir, **job_kwargs)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=40)


def _refresh(options: argparse.Namespace) -> None:
    spark = _create_session(options)
    if options.data_dir:
        extract = make_file_extract(spark, options.data_dir)
    else:
        extract = JdbcSource.from_environment().extract(
            spark, options.jdbc_schema + ".{}"
        )
    try:
        report = run_refresh(
            Warehouse(spark, options.catalog, options.location),
            extract,
            fail_on_critical=not options.no_gate,
            resume=options.resume,
            stop_after=options.stop_after,
        )
    except RefreshFailed as exc:
        _print_report(exc.report)
        raise
    _print_report(report)


def _print_report(report: RefreshReport) -> None:
    for stage, outcome in report.outcomes.items():
        print(f"{stage:10} {outcome}")
    if report.risk:
        print(f"Risk: {report.risk}")
    if report.incidents:
        print(f"Incidents: {report.incidents}")


def _merge(options: argparse.Namespace) -> None:
    spark = _create_session(options)
    merge_increment(
        Warehouse(spark, options.catalog), *read_landed(spark, options.data_dir)
    )


def _unlock(options: argparse.Namespace) -> None:
    Warehouse(_create_session(options), options.catalog).unlock()


def _expire_snapshots(options: argparse.Namespace) -> None:
    for snapshot_dir in Warehouse(
        _create_session(options), options.catalog
    ).retire_snapshots(options.keep):
        print(snapshot_dir)


def _create_session(options: argparse.Namespace) -> SparkSession:
    """Return the active SparkSession or build a new one.

    A named warehouse must persist across runs, so its tables are registered in the Hive metastore.
    """
    metastore_conf = (
        {"spark.sql.catalogImplementation": "hive"} if options.catalog else {}
    )
    return SparkSession.getActiveSession() or build_session(settings=metastore_conf)
