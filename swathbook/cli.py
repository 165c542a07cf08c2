"""Run archive jobs. Each shows a report, and exits with 1 if any file or day failed, or 2 on invalid arguments."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame

from swathbook import schemas
from swathbook.analytics.audit import find_item_violations
from swathbook.archive import Archive
from swathbook.archive.changed_days import read_day_list
from swathbook.archive.day_tree import DayTree
from swathbook.archive.versions import SnapshotStore
from swathbook.operators.listings import BASE_URL
from swathbook.plans import (
    backfill,
    convert,
    downloads,
    geoparquet,
    index,
    maintenance,
    map_layout,
    publish,
    refresh,
    release,
    stac_json,
    sync,
)
from swathbook.plans.runs import RunResult, RunScope
from swathbook.queries.by_name import QUERIES
from swathbook.session import build_session
from swathbook.sources.rules import Source, UnknownPlatformError
from swathbook.sources.tables import Tables
from swathbook.streaming import catalogue as catalogue_streams
from swathbook.streaming import items as item_streams
from swathbook.streaming.outputs import Outputs, StartStreams, await_queries

log = logging.getLogger(__name__)

Arguments = argparse.Namespace
Command = Callable[[Archive, Arguments], DataFrame | RunResult | None]


def _make_date_validator(date_format: str) -> Callable[[str], str]:
    def date_text(text: str) -> str:
        return datetime.strptime(text, date_format).strftime(date_format)

    return date_text


def _make_alert_starter(archive: Archive) -> StartStreams:
    return item_streams.AreaAlerts(archive.tables.searches("area")).start


# Maps each stream to its input table and a factory that builds its start function for an archive.
STREAMS = {
    "ingest": (
        "landed_csv",
        lambda archive: catalogue_streams.CatalogueIngest(archive).start,
    ),
    "first-lines": ("catalogue_rows", lambda _: catalogue_streams.start_first_lines),
    "records": ("product_pages", lambda _: catalogue_streams.start_record_upserts),
    "daily-stats": ("published_items", lambda _: item_streams.start_daily_stats),
    "sessions": ("published_items", lambda _: item_streams.start_sessions),
    "alerts": ("published_items", _make_alert_starter),
    "pairs": ("published_items", lambda _: item_streams.start_coincident_pairs),
}

OPTIONS = {
    "--mission": dict(
        action="append", default=[], help="only this mission; may be repeated"
    ),
    "--platform": dict(
        action="append", default=[], help="only this satellite; may be repeated"
    ),
    "--year": dict(
        action="append",
        default=[],
        type=_make_date_validator("%Y"),
        help="only this sensing year; may be repeated",
    ),
    "--recent-days": dict(
        type=int, metavar="N", help="only days sensed at most N days before today"
    ),
    "--day": dict(
        type=_make_date_validator("%Y%m%d"),
        metavar="YYYYMMDD",
        help="only this sensing day",
    ),
    "--dry-run": dict(
        action="store_true", help="show what would be done and write nothing"
    ),
    "--newest-first": dict(action="store_true", help="commit the newest days first"),
    "--rebuild": dict(
        action="store_true", help="also build days that have an artifact"
    ),
    "--no-lookups": dict(
        action="store_true", help="build products from the dump alone"
    ),
    "--all-days": dict(
        action="store_true", help="also take days that no tag vouches for"
    ),
    "--collection": dict(
        metavar="BUCKET", help="only this bucket of product types, such as grd"
    ),
    "--month": dict(
        type=int,
        choices=range(1, 13),
        metavar="1-12",
        help="only this month of the year",
    ),
    "--start": dict(
        type=_make_date_validator("%Y-%m"),
        metavar="YYYY-MM",
        help="skip all earlier months",
    ),
    "--force": dict(action="store_true", help="also write files that exist"),
    "--changed-days": dict(
        metavar="PATH",
        help="only the months of the days in this list, and the two open months",
    ),
    "--base-url": dict(default=BASE_URL, help="where the published files are served"),
    "--no-collections": dict(
        action="store_true",
        help="skip collections.json, which takes a scan of all items",
    ),
    "--dataset": dict(required=True, help="such as sentinel-2-l2a"),
    "--into": dict(required=True, metavar="FOLDER", help="where the copy is kept"),
    "--map-order": dict(
        action="store_true", help="order rows from coarse to fine instead of by time"
    ),
    "--inbox": dict(
        required=True,
        metavar="FOLDER",
        help="where Parquet files of the stream's table land",
    ),
    "--files-per-batch": dict(
        type=int, default=1000, metavar="N", help="the most files that one batch reads"
    ),
    "--poll-seconds": dict(
        type=float,
        metavar="S",
        help="keep polling instead of ending after what has landed",
    ),
    "--shards": dict(
        type=int,
        default=Outputs.shards_per_cell,
        help="tasks per grid cell; fixed at the first start",
    ),
    "--state-partitions": dict(
        type=int, metavar="N", help="partitions of the state; fixed at the first start"
    ),
    "--label": dict(
        default=Source.label,
        help="the text between day and generation in catalogue file names",
    ),
    "--record-url": dict(
        default=Source.record_url, help="the record service that items link to"
    ),
    "--upstream-url": dict(
        default=Source.upstream_url,
        help="the source's STAC API that collections link to",
    ),
    "source": dict(help="the folder of merged raw files"),
    "statement": dict(help="a Spark SQL query"),
    "stream": dict(choices=STREAMS),
    "query": dict(choices=QUERIES, metavar="NAME", help="one of: %(choices)s"),
}

COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def command(name: str, *options: str) -> Callable[[Command], Command]:
    """Register a function as a command with the given :data:`OPTIONS`; its docstring is the help text."""

    def register(handler: Command) -> Command:
        COMMANDS[name] = handler, options
        return handler

    return register


@command("bootstrap", "--mission", "--base-url")
def _bootstrap(archive: Archive, args: Arguments) -> RunResult:
    """Build an archive from the landed files, including the public files and their index."""
    return refresh.bootstrap(archive, args.today, args.mission, args.base_url)


@command(
    "backfill",
    "--mission",
    "--platform",
    "--recent-days",
    "--day",
    "--newest-first",
    "--rebuild",
    "--dry-run",
)
def _backfill(archive: Archive, args: Arguments) -> DataFrame | RunResult:
    """Build the landed days that have no artifact."""
    scope = RunScope(
        args.today,
        args.mission,
        args.platform,
        recent_days=args.recent_days,
        day=args.day,
    )
    if args.dry_run:
        sort_column = "position_desc" if args.newest_first else "position"
        return backfill.dry_run(archive, scope, args.rebuild).orderBy(sort_column)
    return backfill.backfill(
        archive, scope, rebuild=args.rebuild, newest_first=args.newest_first
    )


@command(
    "sync",
    "--mission",
    "--platform",
    "--year",
    "--recent-days",
    "--no-lookups",
    "--dry-run",
)
def _sync(archive: Archive, args: Arguments) -> DataFrame | RunResult:
    """Update the stored days that a new dump changed."""
    scope = RunScope(
        args.today, args.mission, args.platform, args.year, args.recent_days
    )
    return (
        sync.dry_run(archive, scope)
        if args.dry_run
        else sync.sync(archive, scope, lookups=not args.no_lookups)
    )


@command(
    "publish",
    "--mission",
    "--collection",
    "--year",
    "--month",
    "--start",
    "--force",
    "--changed-days",
)
def _publish(archive: Archive, args: Arguments) -> DataFrame:
    """Write the monthly STAC files and release them to the public folder."""
    changed_days = (
        read_day_list(archive.tables.spark, args.changed_days)
        if args.changed_days
        else None
    )
    months = publish.Months(
        args.today,
        args.mission,
        args.collection,
        args.year,
        args.month,
        args.start,
        args.force,
        changed_days,
    )
    plan_df = publish.publish(archive, months)
    release.release(archive)
    return plan_df


@command("index", "--base-url", "--no-collections")
def _index(archive: Archive, args: Arguments) -> DataFrame:
    """Rebuild the index tables and listings of the published files."""
    index.build_index(archive.files(), archive.snapshots("index"), args.base_url)
    if not args.no_collections:
        index.build_collections(
            archive.public_items(),
            archive.tables,
            archive.snapshots("collections"),
            args.base_url,
        )
    return index.read_index(archive.snapshots("index"), "datasets")


@command("daily", "--mission", "--base-url")
def _daily(archive: Archive, args: Arguments) -> RunResult:
    """Backfill and sync the recent days, publish the open months and rebuild the index."""
    return refresh.daily_refresh(archive, args.today, args.mission, args.base_url)


@command("monthly", "--mission", "--base-url")
def _monthly(archive: Archive, args: Arguments) -> RunResult:
    """Sync all days, publish the changed months and rebuild the index."""
    return refresh.monthly_refresh(archive, args.today, args.mission, args.base_url)


@command("init-ids", "--mission", "--year", "--all-days")
def _init_ids(archive: Archive, args: Arguments) -> DataFrame:
    """Initialize the ID tables from the dump."""
    return maintenance.init_ids(
        archive, RunScope(args.today, args.mission, years=args.year), args.all_days
    )


@command("ids-from-store", "--mission", "--year")
def _ids_from_store(archive: Archive, args: Arguments) -> DataFrame:
    """Rebuild the ID tables from the stored days."""
    return maintenance.ids_from_store(
        archive, RunScope(args.today, args.mission, years=args.year)
    )


@command("import-days")
def _import_days(archive: Archive, _: Arguments) -> DataFrame:
    """Import the days in day_products into the archive."""
    return maintenance.import_days(archive)


@command("retag", "--dry-run")
def _retag(archive: Archive, args: Arguments) -> DataFrame:
    """Add a day tag to each day that has only generation tags."""
    return maintenance.retag(archive, args.dry_run).orderBy("position")


@command("pull", "--into")
def _pull(archive: Archive, args: Arguments) -> DataFrame:
    """Copy the latest artifact of every tagged day."""
    return maintenance.pull(archive, DayTree(archive.tables.spark, args.into)).orderBy(
        "position"
    )


@command("superseded")
def _list_superseded(archive: Archive, _: Arguments) -> DataFrame:
    """List the folders that newer versions have replaced and that may be expired."""
    return archive.superseded_folders()


@command("convert", "source")
def _convert(archive: Archive, args: Arguments) -> RunResult:
    """Publish monthly files of raw products as STAC."""
    result = convert.convert(archive, args.source)
    release.release(archive)
    return result


@command("export", "--into", "--mission", "--start", "--map-order")
def _export(archive: Archive, args: Arguments) -> DataFrame | None:
    """Write a separate copy of the archive's monthly files as GeoParquet, optionally in map order."""

    def export(items_df: DataFrame, folder: str) -> DataFrame:
        if args.map_order:
            return geoparquet.export_geoparquet(
                map_layout.with_levels(items_df),
                folder,
                map_layout.SORT_COLUMNS,
                "level",
            )
        return geoparquet.export_geoparquet(items_df, folder, archive.published.order())

    with SnapshotStore(archive.tables.spark, args.into).replacing() as folder:
        reports = [
            export(items_df, folder)
            for items_df in archive.published.scan_months(args.mission, args.start)
        ]
    return reduce(DataFrame.union, reports) if reports else None


@command("export-json", "--into")
def _export_json(archive: Archive, args: Arguments) -> DataFrame:
    """Write the published items as newline-delimited STAC Item JSON."""
    lines_df = stac_json.export_items(
        archive.items(), SnapshotStore(archive.tables.spark, args.into)
    )
    return lines_df.groupBy(*schemas.FILE_KEYS).count()


@command("audit")
def _audit(archive: Archive, _: Arguments) -> DataFrame:
    """List the published items that violate the data contract."""
    return find_item_violations(
        archive.items(), archive.tables.read("upstream_collections")
    )


@command("mirror", "--into")
def _mirror(archive: Archive, args: Arguments) -> DataFrame:
    """Update a mirror of the published files."""
    return downloads.update_mirror(
        downloads.Mirror(archive.tables.spark, args.into),
        archive.files(),
        archive.public_items(),
    )


@command("light-copy", "--dataset", "--into")
def _copy_stats_columns(archive: Archive, args: Arguments) -> DataFrame:
    """Copy the dataset columns needed for tile and cloud statistics."""
    return downloads.write_slim_copy(
        archive.items(), args.dataset, SnapshotStore(archive.tables.spark, args.into)
    )


@command(
    "stream",
    "stream",
    "--inbox",
    "--files-per-batch",
    "--poll-seconds",
    "--shards",
    "--state-partitions",
)
def _stream(archive: Archive, args: Arguments) -> None:
    """Run a stream over the files that land in a folder."""
    spark, (table, make_starter) = archive.tables.spark, STREAMS[args.stream]
    stream_df = (
        spark.readStream.schema(schemas.TABLE_SCHEMAS[table])
        .option("maxFilesPerTrigger", args.files_per_batch)
        .parquet(args.inbox)
    )
    poll_interval = timedelta(seconds=args.poll_seconds) if args.poll_seconds else None
    outputs = Outputs(
        spark,
        f"{archive.root}/streams",
        poll_interval,
        args.shards,
        args.state_partitions,
    )
    await_queries(make_starter(archive)(stream_df, outputs))


@command("sql", "statement")
def _sql(archive: Archive, args: Arguments) -> DataFrame:
    """Query the dataset views, such as sentinel_2_l2a, and the datasets and files tables."""
    index.attach(archive.public_items(), archive.files())
    return archive.tables.spark.sql(args.statement)


@command("query", "query")
def _query(archive: Archive, args: Arguments) -> DataFrame:
    """Run a predefined query on the input tables without accessing the archive."""
    return QUERIES[args.query](archive.tables.spark, archive.tables.folder)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="swathbook", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--tables", required=True, metavar="FOLDER", help="the input tables"
        )
        subparser.add_argument(
            "--archive",
            required=name != "query",
            metavar="FOLDER",
            help="the outputs and state",
        )
        subparser.add_argument(
            "--today",
            type=date.fromisoformat,
            default=datetime.now(UTC).date(),
            metavar="YYYY-MM-DD",
        )
        subparser.add_argument(
            "--report",
            metavar="FOLDER",
            help="save the whole report in a new folder instead of showing its start",
        )
        for option in (*options, "--label", "--record-url", "--upstream-url"):
            subparser.add_argument(option, **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    source = Source(
        args.label, args.record_url.rstrip("/"), args.upstream_url.rstrip("/")
    )
    try:
        result = args.run(
            Archive(Tables(build_session(), args.tables, source), args.archive), args
        )
    except (FileNotFoundError, UnknownPlatformError) as error:
        parser.error(str(error))
    if result is None:
        return 0
    run_result = result if isinstance(result, RunResult) else RunResult(result)
    if args.report:
        run_result.report.write.parquet(args.report)
    else:
        run_result.report.show(truncate=False)
    failure_count = run_result.failed
    if failure_count:
        log.error("%d file(s) or day(s) failed; run again to retry them", failure_count)
    return 1 if failure_count else 0
