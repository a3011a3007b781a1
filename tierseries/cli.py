"""Sync hourly time series that are published monthly and revised later."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tierseries.model import (
    HOURLY_FEED_SCHEMA,
    RANGE_REQUESTS_SCHEMA,
    SERIES_SOURCES_SCHEMA,
)
from tierseries.operators.manifest import TIER_FOLDERS
from tierseries.plans import maintenance, sync
from tierseries.plans.collector import Collector, create_single_source, parse_range
from tierseries.queries.registry import QUERIES
from tierseries.session import build_session
from tierseries.sources.landing import stream_landed_pages
from tierseries.sources.tables import Tables
from tierseries.sources.text_files import DEFAULT_PREFIX
from tierseries.sources.transfer import FetchPolicy
from tierseries.sources.warehouse import Warehouse
from tierseries.streaming.refresh import StoreRefresh

Command = Callable[[SparkSession, Namespace], DataFrame | None]


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and write any result to ``--output``, or show a preview if it is not set."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if "start" in args:
        try:
            parse_range(args.start, args.end)
        except ValueError as error:
            parser.error(str(error))
    result_df = args.run(SparkSession.getActiveSession() or build_session(), args)
    if result_df is not None and args.output:
        result_df.write.parquet(args.output)
    elif result_df is not None:
        result_df.show(truncate=False)


def _sync(spark: SparkSession, args: Namespace) -> DataFrame:
    """fetch missing data for a date range and return its readings"""
    return _build_collector(spark, args).sync(args.start, args.end)


def _serve(spark: SparkSession, args: Namespace) -> DataFrame:
    """sync the date ranges in a Parquet table of range requests"""
    requests_df = spark.read.schema(RANGE_REQUESTS_SCHEMA).parquet(args.path)
    collector = _build_collector(spark, args)
    return sync.sync(
        requests_df, collector.warehouse, collector.publisher, collector.today
    ).readings()


def _recent(spark: SparkSession, args: Namespace) -> DataFrame:
    """fetch the current real-time month, bypassing the store"""
    collector = _build_collector(spark, args)
    fetch = collector.recent_chart if args.chart else collector.current_month
    return fetch(args.save_to)


def _poll(spark: SparkSession, args: Namespace) -> DataFrame:
    """save the current and previous months as text files, from their undated URLs"""
    return getattr(_build_collector(spark, args).poll(), args.give)


def _audit(spark: SparkSession, args: Namespace) -> DataFrame:
    """compare the stored readings in a date range with the publishers' pages of the same tier"""
    return _build_collector(spark, args).audit(args.start, args.end, args.repair)


def _catalog(spark: SparkSession, args: Namespace) -> DataFrame:
    """update the catalog of final and provisional months"""
    return _build_collector(spark, args).update_catalog()


def _missing(spark: SparkSession, args: Namespace) -> DataFrame:
    """list the months in a date range that have missing hours"""
    return _build_collector(spark, args).missing_months(args.start, args.end)


def _stale(spark: SparkSession, args: Namespace) -> DataFrame:
    """list the months in a date range that are stored in an outdated tier"""
    return _build_collector(spark, args).stale_months(args.start, args.end)


def _chart(spark: SparkSession, args: Namespace) -> DataFrame:
    """return chart data for a stored date range"""
    return _build_collector(spark, args).chart(args.start, args.end)


def _merge_feed(spark: SparkSession, args: Namespace) -> None:
    """merge a Parquet table of hourly feed records into the store"""
    feed_df = spark.read.schema(HOURLY_FEED_SCHEMA).parquet(args.path)
    maintenance.merge_feed(feed_df, _build_warehouse(spark, args).store)


def _merge_pages(spark: SparkSession, args: Namespace) -> None:
    """merge the month pages in a directory of archive tables into the store"""
    pages_df = Tables(spark, args.path).read("month_pages")
    maintenance.merge_archive(pages_df, _build_warehouse(spark, args).store)


def _import_years(spark: SparkSession, args: Namespace) -> None:
    """overwrite years in the store from a directory of text files"""
    warehouse = _build_warehouse(spark, args)
    maintenance.import_year_folder(args.path, warehouse, args.series_id)


def _read_months(spark: SparkSession, args: Namespace) -> DataFrame:
    """read hourly records from a directory of saved real-time months"""
    warehouse = _build_warehouse(spark, args)
    return maintenance.import_month_folder(args.path, warehouse, args.series_id)


def _export_series(spark: SparkSession, args: Namespace) -> None:
    """export each series to a flat directory containing its year files and catalog"""
    warehouse = _build_warehouse(spark, args)
    hourly_df = warehouse.store.table.read()
    catalog_df = warehouse.catalog.read()
    maintenance.export_series_folders(hourly_df, catalog_df, args.path, args.prefix)


def _mirror(spark: SparkSession, args: Namespace) -> DataFrame:
    """download every available page into a directory of archive tables"""
    return _build_collector(spark, args).mirror(args.path)


def _compact(spark: SparkSession, args: Namespace) -> None:
    """compact the months that merges appended to, so that any tool reads one row per hour"""
    _build_warehouse(spark, args).store.table.compact()


def _export_years(spark: SparkSession, args: Namespace) -> DataFrame:
    """export the store as one text file per series and year"""
    readings_df = _build_warehouse(spark, args).store.readings()
    return maintenance.export_years(readings_df, args.path)


def _follow(spark: SparkSession, args: Namespace) -> None:
    """stream month pages from a landing directory tree into the store"""
    job = StoreRefresh(_build_warehouse(spark, args))
    pages_stream = stream_landed_pages(spark, args.path, args.batch_bytes)
    if args.every:
        job.start(pages_stream, processingTime=args.every).awaitTermination()
    else:
        job.catch_up(pages_stream)


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """run a named query over a directory of tables"""
    return QUERIES[args.name](spark, args.data_dir)


def _build_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse)


def _build_collector(spark: SparkSession, args: Namespace) -> Collector:
    if args.sources:
        sources_df = spark.read.schema(SERIES_SOURCES_SCHEMA).parquet(args.sources)
    else:
        sources_df = create_single_source(spark, args.base_url, args.series_id)
    policy = FetchPolicy(args.max_parallel, schemes=tuple(args.schemes.split(",")))
    tier_folders = {
        tier: args.folder_prefix + name for tier, name in TIER_FOLDERS.items()
    }
    return Collector(
        sources_df, _build_warehouse(spark, args), policy, tier_folders, args.today
    )


def _warehouse_options() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument(
        "--warehouse", required=True, help="folder of the store and the catalog"
    )
    return parser


def _series_options(fetches: bool) -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    source_group = parser.add_mutually_exclusive_group(required=fetches)
    source_group.add_argument(
        "--sources", help="Parquet table of series_id and base_url"
    )
    source_group.add_argument(
        "--base-url", default="", help="the publisher's root, for a single series"
    )
    parser.add_argument(
        "--series-id", type=int, default=1, help="id of that single series"
    )
    parser.add_argument(
        "--folder-prefix", default="", help="start of each tier's folder name"
    )
    parser.add_argument(
        "--max-parallel", type=int, help="most retrievals to run at once"
    )
    parser.add_argument(
        "--schemes", default="http,https", help="address schemes to allow"
    )
    parser.add_argument(
        "--today", type=date.fromisoformat, help="default: the date in UTC"
    )
    return parser


def _positional_arguments(**help_texts: str) -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    for name, help_text in help_texts.items():
        parser.add_argument(name, help=help_text)
    return parser


def _build_parser() -> ArgumentParser:
    warehouse_opts = _warehouse_options()
    path_opts = _positional_arguments(path="the table or folder")
    fetch_opts = _series_options(fetches=True)
    offline_opts = _series_options(fetches=False)
    range_opts = _positional_arguments(
        start="first day, YYYY-MM-DD", end="last day, YYYY-MM-DD"
    )
    parser = ArgumentParser(prog="tierseries", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Command, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(name, parents=parents, help=handler.__doc__)
        subparser.add_argument("--output", help="new folder for the result, as Parquet")
        subparser.set_defaults(run=handler)
        return subparser

    add_command("sync", _sync, warehouse_opts, fetch_opts, range_opts)
    add_command("serve", _serve, warehouse_opts, fetch_opts, path_opts)
    recent_parser = add_command("recent", _recent, warehouse_opts, fetch_opts)
    recent_parser.add_argument(
        "--save-to", help="also save this month and the last as text files"
    )
    recent_parser.add_argument(
        "--chart", action="store_true", help="give the chart table of both months"
    )
    poll_parser = add_command("poll", _poll, warehouse_opts, fetch_opts)
    poll_parser.add_argument(
        "--give", choices=("report", "hours", "chart"), default="report"
    )
    audit_parser = add_command("audit", _audit, warehouse_opts, fetch_opts, range_opts)
    audit_parser.add_argument(
        "--repair", action="store_true", help="merge the months that differ"
    )
    add_command("catalog", _catalog, warehouse_opts, fetch_opts)
    add_command("missing", _missing, warehouse_opts, offline_opts, range_opts)
    add_command("stale", _stale, warehouse_opts, fetch_opts, range_opts)
    add_command("chart", _chart, warehouse_opts, offline_opts, range_opts)
    add_command("merge-feed", _merge_feed, warehouse_opts, path_opts)
    add_command("merge-pages", _merge_pages, warehouse_opts, path_opts)
    import_parser = add_command(
        "import-years", _import_years, warehouse_opts, path_opts
    )
    import_parser.add_argument(
        "--series-id", type=int, help="the folder is flat and holds this series"
    )
    add_command("export-years", _export_years, warehouse_opts, path_opts)
    read_parser = add_command("read-months", _read_months, warehouse_opts, path_opts)
    read_parser.add_argument(
        "--series-id", type=int, help="the folder is flat and holds this series"
    )
    export_parser = add_command(
        "export-series", _export_series, warehouse_opts, path_opts
    )
    export_parser.add_argument(
        "--prefix", default=DEFAULT_PREFIX, help="start of the year files' names"
    )
    add_command("mirror", _mirror, warehouse_opts, fetch_opts, path_opts)
    add_command("compact", _compact, warehouse_opts)
    follow_parser = add_command("follow", _follow, warehouse_opts, path_opts)
    follow_parser.add_argument(
        "--every", help="keep running, with a batch every so often: '5 minutes'"
    )
    follow_parser.add_argument(
        "--batch-bytes", type=int, default=2**30, help="most to read at once"
    )
    query_parser = add_command("query", _query)
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="name", help=", ".join(QUERIES)
    )
    query_parser.add_argument("data_dir", help="the folder of Parquet tables")
    return parser
