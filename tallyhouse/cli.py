"""The command line: `python -m tallyhouse --help`."""

from __future__ import annotations

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.model import ARCHIVE_STATES, ENTITIES
from tallyhouse.plans.extract import extract, read_flat_tables
from tallyhouse.plans.metrics import DAILY_METRICS, LISTED_CATEGORIES, daily_metric
from tallyhouse.plans.page_store import PageStore
from tallyhouse.plans.pull_diff import diff_pulls
from tallyhouse.plans.sql import query_tables
from tallyhouse.plans.sync import sync_dashboard
from tallyhouse.publish.delivery import DEFAULT_LANES, Outbox
from tallyhouse.publish.records import MAX_BODY_BYTES
from tallyhouse.publish.senders import FolderSender, Sender
from tallyhouse.queries.registry import all_queries
from tallyhouse.session import build_session
from tallyhouse.sources.pages import union_archived
from tallyhouse.sources.pull import LiveSource, pull_pages
from tallyhouse.sources.tables import DataFolder, read_pages
from tallyhouse.storage.tables import CommitLog

_ENTITIES = {entity.name: entity for entity in ENTITIES}


def main(arguments: Sequence[str] | None = None) -> None:
    """Runs one command. Any failure ends the process with an error."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(message)s")
    options.run(options)


def _pull(options: argparse.Namespace) -> None:
    """Page through accounts with your own fetch function, and land the responses."""
    accounts = _get_or_create_session().read.parquet(options.accounts)
    source = LiveSource(pkgutil.resolve_name(options.fetch), options.lanes)
    pull = pull_pages(accounts, source, options.output)
    print(f"Landed {pull.responses.count()} responses in {options.output}/responses")


def _sync(options: argparse.Namespace) -> None:
    """The whole run: check pages, flatten them, compute all metrics and deliver them."""
    report = sync_dashboard(
        read_pages(_get_or_create_session(), options.pages),
        options.output,
        _create_sender(options),
        options.category or LISTED_CATEGORIES,
        options.max_bytes,
        options.lanes,
    )
    print(f"Sent {report.n_pushes} bodies")


def _resume(options: argparse.Namespace) -> None:
    """Send the bodies that an aborted sync has left."""
    outbox = Outbox(
        _get_or_create_session(), f"{options.output}/outbox", options.max_bytes
    )
    print(f"Sent {outbox.push(_create_sender(options), options.lanes)} bodies")


def _extract(options: argparse.Namespace) -> None:
    """Turn one entity's raw pages into its flat table."""
    pages = read_pages(_get_or_create_session(), options.pages)
    pages = union_archived(pages, options.archived)
    flat = extract(pages, _ENTITIES[options.entity], options.output, options.strict)
    print(f"Wrote {flat.count()} rows")


def _load(options: argparse.Namespace) -> None:
    """Add the pages that are not loaded yet to all five flat tables; safe to stop and repeat."""
    pages = read_pages(_get_or_create_session(), options.pages)
    loaded = PageStore(_get_or_create_session(), options.output).load_in_slices(
        pages, options.slices
    )
    print(f"Loaded {loaded} pages")


def _diff(options: argparse.Namespace) -> None:
    """Compare one entity's documents in two full pulls, and write those that differ."""
    entity = _ENTITIES[options.entity]
    old, new = (
        DataFolder(_get_or_create_session(), pull).documents(entity)
        for pull in options.pulls
    )
    print(f"{diff_pulls(old, new, options.output).count()} documents differ")


def _sql(options: argparse.Namespace) -> None:
    """Run SQL over builds, items, sales, shipments and work_orders."""
    spark = _get_or_create_session()
    folder = options.folder
    if options.synced:
        tables = read_flat_tables(spark, folder)
    else:
        tables = DataFolder(spark, folder).flat()
    _present(query_tables(spark, tables, options.statement), options)


def _metric(options: argparse.Namespace) -> None:
    """Compute one daily metric from the tables that a sync or load has stored."""
    tables = read_flat_tables(_get_or_create_session(), options.folder)
    _present(daily_metric(tables, options.name, options.account), options)


def _folders(options: argparse.Namespace) -> None:
    """Print the plain Parquet folders that make up an output table, or those it no longer uses."""
    log = CommitLog(_get_or_create_session(), options.table)
    for folder in log.unused() if options.unused else log.live():
        print(folder)


def _query(options: argparse.Namespace) -> None:
    """Run a ready-made query over a data folder."""
    _present(
        all_queries()[options.name](_get_or_create_session(), options.folder), options
    )


def _list(options: argparse.Namespace) -> None:
    """List the ready-made queries."""
    for name, query in all_queries().items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _get_or_create_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _create_sender(options: argparse.Namespace) -> Sender:
    if options.sender:
        return pkgutil.resolve_name(options.sender)
    return FolderSender(options.deliver_to)


def _present(result: DataFrame, options: argparse.Namespace) -> None:
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyhouse")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run: Callable[[argparse.Namespace], None]) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__[1:], help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(run=run)
        return added

    pull, sync, resume, extract_one, load = map(
        command, (_pull, _sync, _resume, _extract, _load)
    )
    diff, sql, metric, folders, query = map(
        command, (_diff, _sql, _metric, _folders, _query)
    )
    command(_list)
    pull.add_argument("accounts", help="Parquet table with the column account_id")
    pull.add_argument("--fetch", required=True, metavar="MODULE:FUNCTION")
    pull.add_argument("--lanes", type=int, default=8, help="requests under way at once")
    for job in (sync, extract_one, load):
        job.add_argument(
            "pages", help="Parquet table of raw pages, or the responses of a pull"
        )
    diff.add_argument(
        "pulls", nargs=2, metavar="PULL", help="the old and the new data folder"
    )
    for job in (pull, sync, resume, extract_one, load, diff):
        job.add_argument("output", help="folder for the job's tables")
    for job in (sync, resume):
        target = job.add_mutually_exclusive_group(required=True)
        target.add_argument(
            "--sender", metavar="MODULE:FUNCTION", help="called with each body"
        )
        target.add_argument(
            "--deliver-to", metavar="FOLDER", help="write the bodies here instead"
        )
        job.add_argument(
            "--max-bytes", type=int, default=MAX_BODY_BYTES, help="largest body"
        )
        job.add_argument(
            "--lanes",
            type=int,
            default=DEFAULT_LANES,
            help="most pushes under way at once",
        )
    sync.add_argument(
        "--category", action="append", help="gets a series per item; repeatable"
    )
    for job in (extract_one, diff):
        job.add_argument("--entity", required=True, choices=_ENTITIES)
    extract_one.add_argument(
        "--archived", nargs="+", choices=ARCHIVE_STATES, default=ARCHIVE_STATES
    )
    extract_one.add_argument(
        "--strict", action="store_true", help="fail on an unsound page"
    )
    load.add_argument(
        "--slices", type=int, default=1, help="commits to split the load into"
    )
    query.add_argument("name", choices=all_queries(), metavar="NAME")
    metric.add_argument("name", choices=DAILY_METRICS, metavar="NAME")
    metric.add_argument("--account", type=int, help="only this account")
    folders.add_argument("table", help="such as OUTPUT/sales")
    folders.add_argument(
        "--unused", action="store_true", help="for your retention job to remove"
    )
    for report in (sql, metric, query):
        report.add_argument("folder", help="data folder")
        report.add_argument(
            "--save", metavar="PATH", help="write Parquet instead of a preview"
        )
    sql.add_argument("statement")
    sql.add_argument(
        "--synced", action="store_true", help="the folder is a sync's or load's"
    )
    return parser
