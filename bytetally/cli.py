"""Command-line interface. Every command exits with 0 on success and 1 on failure, so a scheduler can retry it."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from bytetally.jobs.collector import (
    ALL_PROJECTS,
    RunSettings,
    collect_pages,
    run_daily_collection,
)
from bytetally.jobs.writer import compact
from bytetally.operators.reports import (
    build_cost_report,
    latest_snapshot,
    latest_snapshot_per_bucket,
    storage_growth,
)
from bytetally.plans import catalogue
from bytetally.plans.status import run_status
from bytetally.schemas import SIZE_METRIC
from bytetally.session import build_session
from bytetally.sources.files import Folder
from bytetally.sources.inputs import PAGES, POLLED_SERIES, PRICING
from bytetally.sources.snapshot_table import (
    DEFAULT_DATABASE,
    DEFAULT_TABLE,
    SnapshotTable,
)
from bytetally.streaming.collector import IncrementalCollector

log = logging.getLogger(__name__)

_USAGE_REPORTS = {
    "latest": latest_snapshot,
    "latest-per-bucket": latest_snapshot_per_bucket,
    "growth": storage_growth,
}


def _open_table(args: argparse.Namespace) -> SnapshotTable:
    """Open the table created by ``setup``. Without a metastore, it is re-registered from its location."""
    table = SnapshotTable(build_session(), args.database, args.table)
    if args.location and Folder(table.spark, args.location).exists(args.table):
        table.create(args.location)
    table.require()
    return table


def _output_result(result_df: DataFrame, args: argparse.Namespace) -> int:
    if args.output:
        result_df.write.format(args.format).option("header", "true").save(args.output)
    else:
        result_df.show(args.show, truncate=False)
    return 0


def _setup(args: argparse.Namespace) -> int:
    """Create the database and the snapshot table if they do not exist."""
    table = SnapshotTable(build_session(), args.database, args.table).create(
        args.location
    )
    log.info("%s is ready in %s", table.name, table.location())
    return 0


def _collect(args: argparse.Namespace) -> int:
    """Ingest one poll per project into the snapshot table."""
    settings = RunSettings(
        args.project,
        args.poll_time,
        args.database,
        args.table,
        args.metric_type,
        args.attempt,
    )
    series_df = POLLED_SERIES.scan(
        _open_table(args).spark, args.series, args.series_format
    )
    result = run_daily_collection(series_df, settings, args.report_dir)
    result.outcomes.orderBy(desc("exit_code"), "poll_project").show(truncate=False)
    return result.exit_code


def _collect_pages(args: argparse.Namespace) -> int:
    """Ingest a directory of raw response pages (JSON Lines) into the snapshot table."""
    table = _open_table(args)
    result = collect_pages(
        PAGES.scan(table.spark, args.pages, "json"),
        table,
        args.report_dir,
        args.metric_type,
    )
    if result.failed:
        result.failed_polls().show(truncate=False)
    return result.exit_code


def _collect_incremental(args: argparse.Namespace) -> int:
    """Ingest every poll that has landed since the last run, exactly once."""
    table = _open_table(args)
    stream_df = POLLED_SERIES.follow(table.spark, args.series, args.series_format)
    collector = IncrementalCollector(table, args.state_dir, args.metric_type)
    collector.start(stream_df, args.every).awaitTermination()
    return collector.exit_code


def _compact(args: argparse.Namespace) -> int:
    """Compact the snapshot table, or a date range of it, into fewer files per day and drop exact duplicates."""
    table = _open_table(args)
    compact(
        table,
        (
            table.days(args.first_day, args.last_day)
            if args.first_day or args.last_day
            else None
        ),
    )
    return 0


def _cost(args: argparse.Namespace) -> int:
    """Report storage costs for the snapshot table at the latest prices."""
    table = _open_table(args)
    pricing = (
        PRICING.scan(table.spark, args.pricing)
        if args.pricing
        else table.spark.table(args.pricing_table)
    )
    return _output_result(
        build_cost_report(
            table.scan(args.first_day, args.last_day), pricing, args.by_bucket
        ),
        args,
    )


def _usage(args: argparse.Namespace) -> int:
    """Report the latest sizes in the snapshot table, or their growth."""
    table = _open_table(args)
    scan = table.scan_newest_day if args.report == "latest" else table.scan
    return _output_result(
        _USAGE_REPORTS[args.report](scan(args.first_day, args.last_day)), args
    )


def _plan_options(plan: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(plan).parameters.values())[2:]


def _run(args: argparse.Namespace) -> int:
    """Run a predefined plan on a directory of input tables."""
    plan = catalogue()[args.plan]
    options = {
        option.name: getattr(args, option.name) for option in _plan_options(plan)
    }
    with run_status() as status:
        _output_result(plan(build_session(), args.data_dir, **options), args)
    return status.exit_code


def _add_table_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--database", default=DEFAULT_DATABASE)
    parser.add_argument("--table", default=DEFAULT_TABLE)
    parser.add_argument(
        "--location",
        help="the database's folder; needed on every call if there is no metastore",
    )


def _add_series_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--series", required=True, help="where the polled series have landed"
    )
    parser.add_argument("--series-format", default="parquet")
    parser.add_argument(
        "--metric-type", default=SIZE_METRIC, help="the metric that holds bucket sizes"
    )


def _add_period_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--first-day", type=date.fromisoformat)
    parser.add_argument("--last-day", type=date.fromisoformat)


def _add_output_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output",
        help="a new folder for the whole result; without it, the first rows are printed",
    )
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--show", type=int, default=20, help="how many rows to print")


def _add_plan_arguments(parser: argparse.ArgumentParser, plan: Callable) -> None:
    parser.add_argument("--data-dir", required=True, help="the folder of input tables")
    _add_output_arguments(parser)
    for option in _plan_options(plan):
        flag = "--" + option.name.replace("_", "-")
        option_type = (typing.get_args(option.annotation) or [option.annotation])[0]
        if option_type is bool:
            parser.add_argument(flag, action="store_true")
        else:
            parse = (
                option_type.fromisoformat
                if option_type in (date, datetime, time)
                else option_type
            )
            nargs = "+" if typing.get_origin(option.annotation) is Sequence else None
            parser.add_argument(
                flag,
                type=parse,
                nargs=nargs,
                default=option.default,
                help="default: %(default)s",
            )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="bytetally", description="Object-storage usage and cost analytics."
    )
    subparsers = parser.add_subparsers(required=True, dest="command")

    def add_command(
        name: str, handler: Callable, *argument_groups: Callable
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        for add_arguments in argument_groups:
            add_arguments(subparser)
        return subparser

    add_command("setup", _setup, _add_table_arguments)

    collect = add_command(
        "collect", _collect, _add_table_arguments, _add_series_arguments
    )
    collect.add_argument(
        "--project",
        action="append",
        help=f"may be repeated; {ALL_PROJECTS} stands for all",
    )
    collect.add_argument(
        "--poll-time",
        type=datetime.fromisoformat,
        help="ISO 8601 with a zone; default: the newest",
    )
    collect.add_argument("--report-dir", required=True)
    collect.add_argument(
        "--attempt",
        type=int,
        default=0,
        help="the scheduler's attempt number, for the log",
    )

    pages = add_command("collect-pages", _collect_pages, _add_table_arguments)
    pages.add_argument("--pages", required=True, help="the folder of landed pages")
    pages.add_argument(
        "--metric-type", default=SIZE_METRIC, help="the metric that holds bucket sizes"
    )
    pages.add_argument("--report-dir", required=True)

    follow = add_command(
        "follow", _collect_incremental, _add_table_arguments, _add_series_arguments
    )
    follow.add_argument(
        "--state-dir", required=True, help="holds the checkpoint and the poll reports"
    )
    follow.add_argument(
        "--every", help="keep running at this interval, such as '10 minutes'"
    )

    add_command("compact", _compact, _add_table_arguments, _add_period_arguments)

    cost = add_command(
        "cost",
        _cost,
        _add_table_arguments,
        _add_period_arguments,
        _add_output_arguments,
    )
    pricing_group = cost.add_mutually_exclusive_group(required=True)
    pricing_group.add_argument(
        "--pricing", help="the price list export, as Parquet files"
    )
    pricing_group.add_argument(
        "--pricing-table", help="the price list export, as a table of the catalog"
    )
    cost.add_argument("--by-bucket", action="store_true")

    usage = add_command(
        "usage",
        _usage,
        _add_table_arguments,
        _add_period_arguments,
        _add_output_arguments,
    )
    usage.add_argument("report", choices=_USAGE_REPORTS)

    plan_subparsers = add_command("run", _run).add_subparsers(
        required=True, dest="plan", metavar="PLAN"
    )
    for name, plan in catalogue().items():
        summary = plan.__doc__.partition("\n")[0]
        _add_plan_arguments(
            plan_subparsers.add_parser(name, help=summary, description=plan.__doc__),
            plan,
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("bytetally").setLevel(logging.INFO)
    try:
        return args.action(args)
    except Exception:
        log.exception("%s failed", args.command)
        return 1
