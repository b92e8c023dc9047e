"""Command-line interface. Writes results to stdout as JSON lines and logs to stderr."""

from __future__ import annotations

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from contextlib import suppress
from inspect import signature
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from forgelake.hours import ArchiveHour, hours_between
from forgelake.plans import etl, repairs, retention
from forgelake.plans.compaction import compact_days, obsolete_folders_table
from forgelake.plans.gold import TableReplaceError
from forgelake.registry import named_queries
from forgelake.session import build_session, create_small_df
from forgelake.sources.archives import stream_archives
from forgelake.sources.datasets import latest_date
from forgelake.sources.fetch import ArchiveSource, fetch_hours
from forgelake.storage.lake import Lake
from forgelake.streaming.loads import ArchiveLoader
from forgelake.warehouse import dashboard, serving
from forgelake.warehouse.catalog import Warehouse, WarehouseNotBuilt

log = logging.getLogger(__name__)

VIEWS = {
    "summary": serving.summary_stats,
    "repos": serving.top_repos,
    "contributors": serving.top_contributors,
    "events": serving.event_distribution,
    "categories": serving.category_totals,
    "activity": serving.hourly_activity,
    "dashboard": dashboard.dashboard_panels,
}
_VIEWS_WITH_LIMIT = ("repos", "contributors", "dashboard")
_SPARK_CONF = {"spark.ui.showConsoleProgress": "false"}


class CommandFailed(RuntimeError):
    """Raised when a command finishes without completing all of the requested work."""


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return 0 on success and 1 on an expected error."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("forgelake").setLevel(logging.INFO)
    try:
        args.run(Lake(build_session(args.master, _SPARK_CONF), args.lake), args)
    except (
        CommandFailed,
        TableReplaceError,
        WarehouseNotBuilt,
        AnalysisException,
        ValueError,
    ) as exc:
        log.error("%s", exc)
        return 1
    return 0


def _fetch(lake: Lake, args: Namespace) -> None:
    """Download the archives of a range of hours."""
    landed_files = (
        create_small_df(lake.spark, [], "file_name string") if args.again else None
    )
    report = fetch_hours(
        hours_between(args.first, args.last), args.source, lake.raw, landed_files
    )
    _print_rows(report)
    if not report.filter("status = 'failed'").isEmpty():
        raise CommandFailed("some hours could not be fetched")


def _run_hour(lake: Lake, args: Namespace) -> None:
    """Take one hour through bronze and silver to gold."""
    start = args.hour.start
    counts = etl.run_hour(
        lake, start.year, start.month, start.day, start.hour, args.source
    )
    _print_rows(counts)
    if counts.dropna().isEmpty():
        raise CommandFailed(f"hour {args.hour} was not loaded")


def _backfill(lake: Lake, args: Namespace) -> None:
    """Take a range of hours through bronze and silver to gold."""
    results = etl.load_range(
        lake, hours_between(args.first, args.last), args.source, args.resumable
    )
    _print_rows(results.orderBy("date", "hour"))
    if results.first().run_failed:
        raise CommandFailed("some hours were not loaded")


def _repair(lake: Lake, args: Namespace) -> None:
    """Check the archives of a range of hours, fetch the damaged ones again and load them."""
    repairs.record_damaged_archives(lake, hours_between(args.first, args.last))
    statuses = repairs.repair_archives(lake, args.source)
    _print_rows(repairs.repair_report(lake, statuses, statuses))
    if repairs.STILL_DAMAGED in statuses.values():
        raise CommandFailed("some archives are still damaged")


def _rebuild_silver(lake: Lake, args: Namespace) -> None:
    """Rebuild a range of hours of silver from stored bronze."""
    repairs.rerun_silver(lake, hours_between(args.first, args.last))


def _rebuild_gold(lake: Lake, args: Namespace) -> None:
    """Rebuild gold from a range of hours of stored silver."""
    repairs.rerun_gold(lake, hours_between(args.first, args.last))


def _rebuild_stale(lake: Lake, args: Namespace) -> None:
    """Rebuild the hours of silver that no longer match bronze, and then gold."""
    _print_rows(repairs.rebuild_stale_layers(lake))


def _erase(lake: Lake, args: Namespace) -> None:
    """Remove every event of the given accounts from bronze and silver."""
    erasure_requests = create_small_df(
        lake.spark, [(login,) for login in args.logins], "actor_login string"
    )
    _print_rows(retention.erase_accounts(lake, erasure_requests).filter("rewritten"))


def _expire(lake: Lake, args: Namespace) -> None:
    """Keep the latest days in bronze and silver, and only daily counts of the earlier ones."""
    _print_rows(
        retention.expire_days(lake, latest_date(lake.spark, args.lake), args.days)
    )


def _list_retired(lake: Lake, args: Namespace) -> None:
    """List the folders of bronze and silver that are no longer read and may be deleted."""
    for table in (lake.bronze, lake.silver):
        _print_rows(obsolete_folders_table(table).read())


def _watch(lake: Lake, args: Namespace) -> None:
    """Load archives into bronze and silver as they land in the raw folder."""
    ArchiveLoader(lake).start(stream_archives(lake.raw), args.every).awaitTermination()


def _compact(lake: Lake, args: Namespace) -> None:
    """Rewrite the hourly files of bronze and silver as daily ones."""
    for table in (lake.bronze, lake.silver):
        compact_days(table, args.dates or None)


def _rebuild_warehouse(lake: Lake, args: Namespace) -> None:
    """Create or replace the warehouse tables from gold."""
    _print_rows(Warehouse(lake, args.database).rebuild())


def _show(lake: Lake, args: Namespace) -> None:
    """Answer one of the fixed questions from the warehouse."""
    limit_args = [] if args.limit is None else [args.limit]
    if limit_args and args.view not in _VIEWS_WITH_LIMIT:
        raise ValueError(f"--limit applies only to {', '.join(_VIEWS_WITH_LIMIT)}")
    _print_rows(VIEWS[args.view](Warehouse(lake, args.database), *limit_args))


def _sql(lake: Lake, args: Namespace) -> None:
    """Run SQL over the warehouse tables."""
    _print_rows(Warehouse(lake, args.database).sql(args.text, dict(args.param)))


def _query(lake: Lake, args: Namespace) -> None:
    """Run a named report, audit, model or stream."""
    query = named_queries()[args.name]
    lake_kwargs = {"lake": lake} if "lake" in signature(query).parameters else {}
    result = query(lake.spark, args.data or args.lake, **lake_kwargs)
    if args.output:
        result.write.parquet(args.output)
    else:
        _print_rows(result)


def _print_rows(rows: DataFrame) -> None:
    with suppress(BrokenPipeError):
        for row in rows.toLocalIterator():
            print(json.dumps(row.asDict(recursive=True), default=str))


def _parse_parameter(text: str) -> tuple[str, Any]:
    name, value = text.split("=", 1)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="forgelake", description="Hours are written YYYY-MM-DD-H, in UTC."
    )
    parser.add_argument("--lake", required=True, help="root folder of the lake")
    parser.add_argument("--master", help="Spark master; leave unset under spark-submit")
    parser.add_argument("--database", help="catalog database of the warehouse")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[Lake, Namespace], None], *hour_args: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for hour_arg in hour_args:
            subparser.add_argument(hour_arg, type=ArchiveHour.parse)
        return subparser

    source_kwargs = {
        "type": ArchiveSource,
        "help": "web address or folder that offers the archives",
    }

    fetch = add_command("fetch", _fetch, "first", "last")
    fetch.add_argument("--source", required=True, **source_kwargs)
    fetch.add_argument(
        "--again", action="store_true", help="also replace files that have landed"
    )

    run_hour = add_command("run-hour", _run_hour)
    run_hour.add_argument(
        "hour", type=ArchiveHour.parse, nargs="?", default=etl.DEFAULT_HOUR
    )
    run_hour.add_argument("--source", **source_kwargs)

    backfill = add_command("backfill", _backfill, "first", "last")
    backfill.add_argument("--source", **source_kwargs)
    backfill.add_argument(
        "--resumable",
        action="store_true",
        help="pass over the hours that earlier runs finished",
    )

    add_command("repair", _repair, "first", "last").add_argument(
        "--source", required=True, **source_kwargs
    )
    add_command("silver", _rebuild_silver, "first", "last")
    add_command("gold", _rebuild_gold, "first", "last")
    add_command("rebuild-stale", _rebuild_stale)
    add_command("erase", _erase).add_argument("logins", nargs="+")
    add_command("expire", _expire).add_argument(
        "days", type=int, help="retention period, the latest date included"
    )
    add_command("retired", _list_retired)

    watch = add_command("watch", _watch)
    watch.add_argument(
        "--every", help="keep running and look this often, such as '1 minute'"
    )

    add_command("compact", _compact).add_argument(
        "dates", nargs="*", help="YYYY-MM-DD; all by default"
    )
    add_command("rebuild-warehouse", _rebuild_warehouse)

    show = add_command("show", _show)
    show.add_argument("view", choices=VIEWS)
    show.add_argument("--limit", type=int)

    sql = add_command("sql", _sql)
    sql.add_argument("text")
    sql.add_argument(
        "--param",
        type=_parse_parameter,
        action="append",
        default=[],
        metavar="NAME=VALUE",
    )

    query = add_command("query", _query)
    query.add_argument(
        "name", choices=named_queries(), metavar="name", help="one of: %(choices)s"
    )
    query.add_argument(
        "--data", help="folder of input tables; the lake itself by default"
    )
    query.add_argument("--output", help="new folder to write the result to, as Parquet")
    return parser
