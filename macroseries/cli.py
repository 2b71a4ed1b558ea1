"""Command-line interface with one subcommand per job."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from macroseries.directory import discover_queries
from macroseries.jobs import archive, downloads, export, ingest, prune, records
from macroseries.jobs.transform import transform
from macroseries.quality.freshness import warehouse_status
from macroseries.records.validation import RECORD_FEEDS
from macroseries.reports.adhoc import run_select
from macroseries.reports.views import REPORT_YEARS, YearRange
from macroseries.session import build_session
from macroseries.sources.landing import (
    LANDING_SUBDIRS,
    LandedFiles,
    stream_landed_folder,
)
from macroseries.sources.listed import build_download_list
from macroseries.sources.tables import (
    ALL_DAYS,
    DayRange,
    read_optional_table,
    read_table,
    stream_table,
)
from macroseries.streaming import alerts, indicators, monitor, remittances
from macroseries.vocabulary import PUBLISHERS, START_YEAR
from macroseries.warehouse.lookup import Lookup, find_rows
from macroseries.warehouse.store import RAW_TABLES, Warehouse


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.run is _stream and options.replay and (options.every or options.landing):
        parser.error(
            "--replay reads an archive once; it takes neither --every nor --landing"
        )
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("macroseries").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    if options.run in (_ingest, _load_sheets, _upsert, _load_incremental, _stream):
        _create_warehouse(spark, options).adopt_seed()
    options.run(spark, options)


def _ingest(spark: SparkSession, options: Namespace) -> None:
    """Load landed files into the raw tables, then rebuild and validate the marts."""
    files = _read_landed_files(spark, options).with_sheets_from(
        options.sheets, options.area
    )
    load_options = ingest.LoadOptions(
        options.loaded_at,
        sources=options.source or PUBLISHERS,
        start_year=options.start_year,
        name=options.name,
    )
    ingest.ingest(
        _create_warehouse(spark, options), files, load_options, options.skip_marts
    )


def _load_sheets(spark: SparkSession, options: Namespace) -> None:
    """Load downloaded sheets by path, regardless of file name, and report each sheet's status."""
    if options.list:
        download_list = spark.read.parquet(options.list)
    else:
        download_list = build_download_list(
            spark, [(path, int(area)) for path, area in options.sheet]
        )
    warehouse = _create_warehouse(spark, options)
    report = downloads.load_sheets(
        warehouse, download_list, options.loaded_at, options.start_year
    )
    _output_result(report.orderBy("position"), options)


def _upsert(spark: SparkSession, options: Namespace) -> None:
    """Validate incoming records and upsert them into the raw tables."""
    for feed in RECORD_FEEDS:
        incoming_df = read_optional_table(spark, options.input, feed.name)
        records.upsert_records(
            _create_warehouse(spark, options), feed, incoming_df, options.loaded_at
        )


def _load_incremental(spark: SparkSession, options: Namespace) -> None:
    """Upsert one day's records and refresh the marts for the affected areas."""
    day_range = DayRange(options.day, options.day)
    records_by_feed = {
        feed: read_optional_table(spark, options.input, feed.name, day_range)
        for feed in RECORD_FEEDS
    }
    records.top_up(
        _create_warehouse(spark, options), records_by_feed, options.loaded_at
    )


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Process a stream's new input, or replay an archive day by day."""
    if not options.replay:
        _run_stream(spark, options)
        return
    days = archive.list_archived_days(spark, options.input, DayRange(*options.replay))
    if not days:
        raise FileNotFoundError(f"{options.input} holds no archived day in that range.")
    for day in days:
        _run_stream(spark, options, day)


def _run_stream(
    spark: SparkSession, options: Namespace, day: date | None = None
) -> None:
    warehouse = _create_warehouse(spark, options)
    loaded_at = options.loaded_at
    interval = options.every

    def read_stream(name: str) -> DataFrame:
        if options.landing and name in LANDING_SUBDIRS:
            return stream_landed_folder(
                spark, options.landing, name, options.files_per_batch
            )
        return stream_table(spark, options.input, name, options.files_per_batch, day)

    match options.stream:
        case "records":
            indicators.ingest_record_stream(
                warehouse, read_stream("indicator_records"), loaded_at, interval
            )
        case "cubes":
            catalog = read_table(spark, options.input, "series_catalog")
            indicators.ingest_cube_stream(
                warehouse, read_stream("stat_cubes"), catalog, loaded_at, interval
            )
        case "remittances":
            pages = read_stream("indicator_pages")
            sheets = read_stream("remittance_sheets")
            remittances.ingest_remittance_streams(
                warehouse, pages, sheets, loaded_at, every=interval
            )
        case "counts":
            streams = {feed: read_stream(feed.name) for feed in RECORD_FEEDS}
            monitor.stream_load_counts(warehouse, streams, interval)
        case "alerts":
            alerts.follow_inflation(
                warehouse, read_stream("indicator_records"), every=interval
            )


def _transform(spark: SparkSession, options: Namespace) -> None:
    """Rebuild and validate the marts without loading new data."""
    target = Warehouse(spark, options.target) if options.target else None
    transform(_create_warehouse(spark, options), target)


def _status(spark: SparkSession, options: Namespace) -> None:
    """Report the row counts and latest periods of the raw tables."""
    status = warehouse_status(*_create_warehouse(spark, options).read_raw())
    _output_result(status.orderBy(status["section"].desc(), "item", "detail"), options)


def _reset(spark: SparkSession, options: Namespace) -> None:
    """Truncate the raw tables so that the next ingest starts from scratch."""
    ingest.reset(_create_warehouse(spark, options), options.confirm)


def _export(spark: SparkSession, options: Namespace) -> None:
    """Export a year range of each mart as CSV."""
    tables = _create_warehouse(spark, options).tables()
    for output_dir in export.export_marts(
        tables, options.target, YearRange(*options.years)
    ).values():
        print(output_dir)


def _archive(spark: SparkSession, options: Namespace) -> None:
    """Archive landed records and files by day, and output a manifest for those days."""
    day_range = DayRange(*options.days)
    archive.archive_days(spark, options.input, options.target, day_range)
    manifest = archive.build_manifest(spark, options.target, day_range)
    _output_result(manifest.orderBy("table_name", "landed_day"), options)


def _prune(spark: SparkSession, options: Namespace) -> None:
    """Copy the landed files still needed for a full reload, and report each file's status."""
    files = _read_landed_files(spark, options)
    _output_result(
        prune.prune_files(files, options.target, options.start_year), options
    )


def _lookup(spark: SparkSession, options: Namespace) -> None:
    """Look up stored rows by source, series or destination, and date range."""
    lookup = Lookup(
        options.table, options.source, options.item, options.first, options.last
    )
    _output_result(find_rows(_create_warehouse(spark, options), lookup), options)


def _sql(spark: SparkSession, options: Namespace) -> None:
    """Run a SELECT statement against the raw, staging and mart tables."""
    tables = _create_warehouse(spark, options).tables()
    _output_result(
        run_select(tables, options.statement, dict(options.parameter)), options
    )


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run a predefined query against a directory of input tables."""
    _output_result(discover_queries()[options.name](spark, options.input), options)


def _create_warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    return Warehouse(spark, options.warehouse, options.seed)


def _read_landed_files(spark: SparkSession, options: Namespace) -> LandedFiles:
    files = LandedFiles.from_tables(spark, options.input, DayRange(*options.days))
    if options.landing:
        return LandedFiles.from_folder(spark, options.landing, files.catalog)
    return files


def _output_result(result: DataFrame, options: Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.show, truncate=False)


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _build_parser() -> ArgumentParser:
    day_range_kwargs = {
        "type": date.fromisoformat,
        "nargs": 2,
        "metavar": ("FIRST", "LAST"),
    }
    days_kwargs = {
        **day_range_kwargs,
        "default": ALL_DAYS,
        "help": "UTC days of arrival (default: all)",
    }
    warehouse_args, input_args, landing_args, year_args, load_time_args, output_args = (
        ArgumentParser(add_help=False) for _ in range(6)
    )
    warehouse_args.add_argument(
        "--warehouse", required=True, help="root folder of the stored tables"
    )
    warehouse_args.add_argument(
        "--seed", help="input tables whose raw tables the warehouse starts from"
    )
    input_args.add_argument("--input", required=True, help="folder of input tables")
    landing_group = landing_args.add_mutually_exclusive_group()
    landing_group.add_argument(
        "--landing", help="read the files from this tree, not from the tables"
    )
    landing_group.add_argument("--days", **days_kwargs)
    year_args.add_argument("--start-year", type=int, default=START_YEAR)
    load_time_args.add_argument(
        "--loaded-at", type=_parse_timestamp, help="load time to store (default: now)"
    )
    output_args.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    output_args.add_argument(
        "--show", type=int, default=50, help="rows to print without --output"
    )

    parser = ArgumentParser(
        prog="macroseries", description="Economic time series on Spark."
    )
    subparsers = parser.add_subparsers(required=True, dest="command")

    def add_command(
        name: str, handler: Callable[..., None], *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(name, help=handler.__doc__, parents=parents)
        subparser.set_defaults(run=handler)
        return subparser

    ingest_parser = add_command(
        "ingest",
        _ingest,
        warehouse_args,
        input_args,
        landing_args,
        year_args,
        load_time_args,
    )
    ingest_parser.add_argument(
        "--source", action="append", choices=PUBLISHERS, help="default: all"
    )
    ingest_parser.add_argument(
        "--sheets", help="read the monthly sheets from this tree or single file"
    )
    ingest_parser.add_argument(
        "--area", type=int, help="the area of sheets whose path names none"
    )
    ingest_parser.add_argument(
        "--name", help="keep a journal, so that a restart skips finished steps"
    )
    ingest_parser.add_argument("--skip-marts", action="store_true")

    sheets_parser = add_command(
        "load-sheets",
        _load_sheets,
        warehouse_args,
        year_args,
        load_time_args,
        output_args,
    )
    paths_group = sheets_parser.add_mutually_exclusive_group(required=True)
    paths_group.add_argument(
        "--sheet",
        nargs=2,
        action="append",
        metavar=("PATH", "AREA"),
        help="later ones win",
    )
    paths_group.add_argument(
        "--list", help="Parquet table of position, path and area_id"
    )

    add_command("upsert", _upsert, warehouse_args, input_args, load_time_args)
    incremental_parser = add_command(
        "top-up", _load_incremental, warehouse_args, input_args, load_time_args
    )
    incremental_parser.add_argument(
        "--day", type=date.fromisoformat, required=True, help="UTC day of arrival"
    )

    stream_parser = add_command(
        "follow", _stream, warehouse_args, input_args, load_time_args
    )
    stream_names = ["records", "cubes", "remittances", "counts", "alerts"]
    stream_parser.add_argument("stream", choices=stream_names)
    stream_parser.add_argument(
        "--landing", help="read files from this tree, not from the tables"
    )
    stream_parser.add_argument(
        "--every", help="keep running at this interval, like '10 minutes'"
    )
    stream_parser.add_argument("--files-per-batch", type=int)
    stream_parser.add_argument(
        "--replay", **day_range_kwargs, help="take an archive's days one at a time"
    )

    archive_parser = add_command("archive", _archive, input_args, output_args)
    archive_parser.add_argument(
        "--target", required=True, help="root folder of the archive"
    )
    archive_parser.add_argument("--days", **days_kwargs)

    prune_parser = add_command(
        "prune", _prune, input_args, landing_args, year_args, output_args
    )
    prune_parser.add_argument(
        "--target", required=True, help="new folder for the files that are kept"
    )

    add_command("transform", _transform, warehouse_args).add_argument(
        "--target", help="build the marts here"
    )
    add_command("status", _status, warehouse_args, output_args)
    add_command("reset", _reset, warehouse_args).add_argument(
        "--confirm", action="store_true"
    )

    export_parser = add_command("export", _export, warehouse_args)
    export_parser.add_argument("--target", required=True)
    export_parser.add_argument("--years", type=int, nargs=2, default=REPORT_YEARS)

    lookup_parser = add_command("lookup", _lookup, warehouse_args, output_args)
    lookup_parser.add_argument("table", choices=RAW_TABLES)
    lookup_parser.add_argument("--source")
    lookup_parser.add_argument(
        "--item", help="series code or destination, exactly as stored"
    )
    lookup_parser.add_argument(
        "--first", type=date.fromisoformat, help="earliest period date"
    )
    lookup_parser.add_argument(
        "--last", type=date.fromisoformat, help="latest period date"
    )

    sql_parser = add_command("sql", _sql, warehouse_args, output_args)
    sql_parser.add_argument("statement")
    sql_parser.add_argument(
        "--parameter", nargs=2, action="append", default=[], metavar=("NAME", "VALUE")
    )

    add_command("query", _query, input_args, output_args).add_argument(
        "name", choices=discover_queries(), metavar="name"
    )
    return parser
