"""Command-line interface to load files, normalize an export, run a single job, or stream feed updates into tables."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from snowloom.catalog import AREAS, get_all_jobs, get_area_jobs, run_job
from snowloom.incremental.changes import VERSION_COLUMN
from snowloom.incremental.warehouse import merge_records
from snowloom.ingest.export_files import (
    check_headers,
    write_lenient_load,
    write_strict_load,
)
from snowloom.plans.layout import Layout
from snowloom.plans.layout_file import read_layout
from snowloom.plans.visits import VISITS
from snowloom.session import build_session
from snowloom.sources.export import Export
from snowloom.sources.lines import read_lines
from snowloom.sources.store import FORMATS, TableStore
from snowloom.sources.tables import read_stored_dimensions, read_visits
from snowloom.streaming.clinic_days import ClinicDayCounter
from snowloom.streaming.feed import FILES_PER_BATCH, FeedConsumer, read_feed_stream
from snowloom.streaming.key_lookup import KeyResolver
from snowloom.streaming.monitors import FeedQualityMonitor, PatientStatusTracker
from snowloom.streaming.normalizer import FeedNormalizer
from snowloom.warehouse.migration import normalize_export

LINE_ENDINGS = {"LF": "\n", "CRLF": "\r\n", "CR": "\r"}

# Maps each stream name to a factory that builds its consumer from a store and the CLI options.
STREAMS: dict[str, Callable[[TableStore, Namespace], FeedConsumer]] = {
    "normalize_feed": lambda store, options: FeedNormalizer(
        store, _resolve_layout(options)
    ),
    "patient_status": lambda store, options: PatientStatusTracker(
        store, read_visits(store.spark, options.data_dir)
    ),
    "key_lookup": lambda store, options: KeyResolver(
        store, read_stored_dimensions(store.spark, options.data_dir)
    ),
    "daily_clinic_visits": lambda store, _: ClinicDayCounter(store),
    "feed_quality": lambda store, _: FeedQualityMonitor(store),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (by default, the process arguments) and run the selected command."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("snowloom").setLevel(logging.INFO)
    options.command(options)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="snowloom",
        description="Split a flat table into a verified snowflake on Spark.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, command: Callable[[Namespace], None]) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    load = add_command("load", _load)
    load.add_argument("files", help="a folder of CSV files with one visit per line")
    load.add_argument(
        "output_dir", help="gets HeaderChecks, AcceptedVisits and Quarantine"
    )
    load.add_argument(
        "--lenient",
        action="store_true",
        help="keep damaged lines too, and write all to LoadedVisits",
    )

    normalize = add_command("normalize", _normalize)
    normalize.add_argument(
        "export",
        help="the flat table: a file, or a folder of files with the same columns",
    )
    normalize.add_argument(
        "output_dir", help="gets one subfolder per table, and the findings in reports/"
    )
    normalize.add_argument(
        "--layout",
        metavar="FILE",
        help="a TOML layout, in place of the built-in one for visits",
    )
    normalize.add_argument(
        "--export-format",
        choices=FORMATS,
        default="csv",
        help="of the export (default: csv)",
    )
    normalize.add_argument(
        "--format",
        choices=FORMATS,
        default="csv",
        help="of the written tables (default: csv)",
    )
    normalize.add_argument(
        "--single-files",
        nargs="*",
        metavar="TABLE",
        help="also write these tables (default: the generated dimensions) as one named CSV file each",
    )
    normalize.add_argument(
        "--resume",
        action="store_true",
        help="keep the tables that a stopped run had finished",
    )
    normalize.add_argument(
        "--content-keys",
        action="store_true",
        help="hash members instead of numbering them",
    )
    normalize.add_argument(
        "--no-line-breaks",
        action="store_true",
        help="no value holds a line break: many tasks can share one file",
    )
    normalize.add_argument(
        "--escape",
        default='"',
        metavar="CHAR",
        help='precedes a quote inside quotes (default: ")',
    )
    normalize.add_argument(
        "--line-end",
        choices=LINE_ENDINGS,
        help="of all files (default: as each file's header ends)",
    )
    normalize.add_argument(
        "--time-pattern",
        metavar="PATTERN",
        help="such as 'MM/dd/yyyy HH:mm' (default: ISO)",
    )
    normalize.add_argument(
        "--strict-times", action="store_true", help="fail on a time that can't be read"
    )
    normalize.add_argument(
        "--counts-only",
        action="store_true",
        help="count wrong keys without listing them",
    )
    normalize.add_argument(
        "--show",
        type=int,
        default=0,
        metavar="N",
        help="print N rows of every table and report",
    )

    merge = add_command("merge", _merge)
    merge.add_argument(
        "records",
        help="Parquet files of flat rows with a record_id, which is higher for newer ones",
    )
    merge.add_argument(
        "output_dir", help="holds the tables of 'normalize' or of earlier merges"
    )
    merge.add_argument("--layout", metavar="FILE", help="as given to 'normalize'")
    merge.add_argument(
        "--content-keys", action="store_true", help="as given to 'normalize'"
    )

    add_command("jobs", _list_jobs)

    run = add_command("run", _run)
    run.add_argument(
        "job",
        choices=get_all_jobs(),
        metavar="job",
        help="a name that the command 'jobs' lists",
    )
    run.add_argument("data_dir", help="holds each input table as <name>.parquet")
    run.add_argument(
        "output_dir", help="gets the job's tables, and its result under the job's name"
    )
    run.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="N",
        help="print N rows of the result (default: 20)",
    )

    stream = add_command("stream", _stream)
    stream.add_argument("stream", choices=STREAMS)
    stream.add_argument(
        "feed_dir", help="the folder in which Parquet files of feed records arrive"
    )
    stream.add_argument(
        "output_dir", help="gets the stream's tables and its checkpoint"
    )
    stream.add_argument(
        "--data-dir", default=".", help="holds the tables that some streams start from"
    )
    stream.add_argument(
        "--content-keys", action="store_true", help="as given to 'normalize'"
    )
    stream.set_defaults(layout=None)
    stream.add_argument(
        "--every",
        metavar="INTERVAL",
        help="such as '1 minute' (default: stop when all is read)",
    )
    stream.add_argument(
        "--files-per-batch", type=int, default=FILES_PER_BATCH, metavar="N"
    )
    stream.add_argument(
        "--state-stores",
        type=int,
        metavar="N",
        help="about one per core; fixed at the first start",
    )
    stream.add_argument(
        "--show",
        type=int,
        default=0,
        metavar="N",
        help="print N rows of the main table at the end",
    )
    return parser


def _load(options: Namespace) -> None:
    """Load visit CSV files with inconsistent headers and malformed lines into one flat Parquet table."""
    spark = build_session()
    lines = read_lines(spark, options.files)
    store = TableStore(spark, options.output_dir)
    store.write("HeaderChecks", check_headers(lines)).groupBy("accepted").count().show()
    if options.lenient:
        write_lenient_load(lines, store)
    else:
        write_strict_load(lines, store)["Quarantine"].groupBy("reason").count().show()


def _normalize(options: Namespace) -> None:
    """Split a flat export into its dimensions and fact, write them and verify them."""
    spark = build_session()
    layout = _resolve_layout(options)
    export = Export(
        options.export,
        options.export_format,
        multi_line=not options.no_line_breaks,
        time_pattern=options.time_pattern,
        strict_times=options.strict_times,
        escape=options.escape,
        line_end=LINE_ENDINGS.get(options.line_end),
    )
    generated_tables = [dimension.table for dimension in layout.generated]
    table_sizes = normalize_export(
        spark,
        export,
        options.output_dir,
        layout=layout,
        file_format=options.format,
        resume=options.resume,
        single_files=(
            ()
            if options.single_files is None
            else options.single_files or generated_tables
        ),
        spot_checks=options.show,
        counts_only=options.counts_only,
    )
    if options.show:
        store = TableStore(spark, options.output_dir)
        _show_tables(store, options.show)
        _show_tables(store.substore("reports"), options.show)
    table_sizes.show(len(layout.tables), truncate=False)


def _resolve_layout(options: Namespace) -> Layout:
    layout = read_layout(options.layout) if options.layout else VISITS
    return layout.with_content_keys() if options.content_keys else layout


def _merge(options: Namespace) -> None:
    """Merge new and corrected records into all tables of a normalized folder."""
    spark = build_session()
    layout = _resolve_layout(options)
    records = Export(options.records, "parquet").read(spark, layout, VERSION_COLUMN)
    merge_records(TableStore(spark, options.output_dir), layout, records)


def _show_tables(store: TableStore, num_rows: int) -> None:
    for name in store.finished_tables():
        df = store.read(name)
        print(name)
        df.orderBy(df.columns[0]).show(num_rows, truncate=False)


def _list_jobs(_: Namespace) -> None:
    """List the built-in jobs and their descriptions."""
    for area in AREAS:
        print(area)
        for name, job in get_area_jobs(area).items():
            print(f"  {name:36}{inspect.getdoc(job).splitlines()[0].replace('`', '')}")


def _run(options: Namespace) -> None:
    """Run a built-in job on a folder of Parquet tables and write its result."""
    run_job(build_session(), options.job, options.data_dir, options.output_dir).show(
        options.show
    )


def _stream(options: Namespace) -> None:
    """Stream updates from a folder of feed files into tables. Rerun to resume from the checkpoint."""
    spark = build_session()
    consumer = STREAMS[options.stream](TableStore(spark, options.output_dir), options)
    feed = read_feed_stream(spark, options.feed_dir, options.files_per_batch)
    consumer.start(feed, options.every, options.state_stores).awaitTermination()
    if options.show:
        consumer.result().show(options.show)
