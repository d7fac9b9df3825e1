"""Command-line interface. Secrets come from environment variables to stay out of process lists."""

from __future__ import annotations

import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from caserelay.catalog import REPORTS
from caserelay.functions.times import parse_cursor, timestamp_literal, utc_now
from caserelay.plans.audits.repairs import resend_metadata
from caserelay.plans.feeds.backfill import MonthlyRecordTable
from caserelay.plans.feeds.catch_up import PagedCatchUp
from caserelay.plans.feeds.extracts import MetadataFeed, RecordFeed
from caserelay.plans.feeds.journal import DeliveryJournal
from caserelay.plans.feeds.lookup_store import LookupStore
from caserelay.plans.feeds.parallel_posting import WAVE_PAGES, ParallelPoster
from caserelay.plans.feeds.posting import HttpSync
from caserelay.plans.feeds.records import (
    build_bucketed_records,
    build_records,
    write_json_lines,
)
from caserelay.plans.feeds.sync import FolderSync
from caserelay.plans.history.compaction import compact_changes
from caserelay.plans.history.mirror import RecordMirror, ReportMirror
from caserelay.plans.privacy.export import export_with_consent
from caserelay.plans.quality.validation import (
    write_validated_reports,
    with_validation_errors,
)
from caserelay.plans.receiver.archive import write_archive
from caserelay.plans.receiver.envelopes import write_validated_envelopes
from caserelay.plans.receiver.erasures import build_erasure_notices
from caserelay.plans.receiver.mart import StatisticsMart
from caserelay.plans.receiver.metadata import ReceivedLookups
from caserelay.plans.receiver.records import ReceivedRecords, ingest_records
from caserelay.schema import DATA_START, META_START, RECORD_CAP, TABLE_SCHEMAS
from caserelay.session import build_session
from caserelay.sinks.http import TIMEOUT_SECONDS, Receiver
from caserelay.sources.bucketed import BucketedCases
from caserelay.sources.dump import load_dump
from caserelay.sources.jdbc import Database
from caserelay.sources.live import DatabaseSource
from caserelay.sources.local_time import LocalTimeSource
from caserelay.sources.tables import FolderSource, Source
from caserelay.streaming.assembly import CaseAssembly
from caserelay.streaming.delivery import LookupStream, RecordStream
from caserelay.streaming.erasure import ErasingStore
from caserelay.streaming.intake import EnvelopeIntake
from caserelay.streaming.job import Schedule
from caserelay.streaming.mirror import LiveCaseload, LiveMirror
from caserelay.streaming.traffic import HourlyVolume, OverdueChanges, ChangeSessionizer

SECRET_ENV_VAR = "CASERELAY_SECRET"
DB_CREDENTIAL_ENV_VARS = {
    "user": "CASERELAY_DB_USER",
    "password": "CASERELAY_DB_PASSWORD",
}

_STREAMS_WITH_SOURCE = {"records": RecordStream, "caseload": LiveCaseload}
_STREAMS = {
    "lookups": LookupStream,
    "mirror": LiveMirror,
    "assembly": CaseAssembly,
    "volume": HourlyVolume,
    "bursts": ChangeSessionizer,
    "overdue": partial(OverdueChanges, clock=utc_now),
    "intake": EnvelopeIntake,
    "store": ErasingStore,
}


def _get_secret() -> str:
    if not os.environ.get(SECRET_ENV_VAR):
        raise SystemExit(f"set {SECRET_ENV_VAR}")
    return os.environ[SECRET_ENV_VAR]


def _source(spark: SparkSession, options: Namespace) -> Source:
    source = _build_raw_source(spark, options)
    return (
        LocalTimeSource(source, options.source_zone) if options.source_zone else source
    )


def _build_raw_source(spark: SparkSession, options: Namespace) -> Source:
    if options.source is None:
        raise SystemExit("this job needs --source")
    if not options.source.startswith("jdbc:"):
        return FolderSource(spark, options.source)
    credentials = {
        key: os.environ[env_var]
        for key, env_var in DB_CREDENTIAL_ENV_VARS.items()
        if env_var in os.environ
    }
    database = Database(options.source, credentials, options.db_connections)
    return DatabaseSource(spark, database, staging_schema=options.staging_schema)


def _build_case_source(spark: SparkSession, options: Namespace) -> Source:
    source = _source(spark, options)
    source.check_cases()
    return source


def _files(spark: SparkSession, table: str, path: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(path)


def _read_delivery_log(spark: SparkSession, options: Namespace) -> DataFrame | None:
    return options.delivery_log and _files(spark, "delivery_log", options.delivery_log)


def _open_journal(
    spark: SparkSession, options: Namespace, path: str
) -> DeliveryJournal:
    journal = DeliveryJournal(spark, path)
    if options.delivery_log:
        journal.start_from(_read_delivery_log(spark, options))
    return journal


def _get_load_cursor(spark: SparkSession, options: Namespace) -> datetime | None:
    if options.after_backfill is None:
        return None
    cursor = MonthlyRecordTable(spark, options.after_backfill).cursor()
    if cursor is None:
        raise SystemExit(f"{options.after_backfill} holds no full load with a cursor")
    return cursor


def _build_receiver(options: Namespace) -> Receiver:
    return Receiver(options.receiver, options.site, _get_secret(), options.timeout)


def _run_sync(spark: SparkSession, options: Namespace) -> None:
    """Write the record and metadata feeds to a directory as JSON envelopes."""
    source = _source(spark, options)
    record_feed = RecordFeed(collation=options.collation)
    sync = FolderSync(
        source,
        options.destination,
        options.site,
        _get_secret(),
        _read_delivery_log(spark, options),
        _get_load_cursor(spark, options),
        options.journal and _open_journal(spark, options, options.journal),
        options.gzip,
    )
    if options.resend:
        sync.resend(spark.read.parquet(options.resend), record_feed)
    if options.resend_skipped:
        resend_metadata(source, sync, options.resend_skipped)
    sync.run([record_feed, MetadataFeed()])


def _run_post(spark: SparkSession, options: Namespace) -> None:
    """Post both feeds to a receiver. The destination stores exact cursors and a delivery log."""
    receiver = _build_receiver(options)
    journal = _open_journal(spark, options, f"{options.destination}/journal")
    source = _source(spark, options)
    sync = HttpSync(source, receiver, options.destination, options.connections, journal)
    sync.run([RecordFeed(collation=options.collation), MetadataFeed()])


def _run_drain(spark: SparkSession, options: Namespace) -> None:
    """Post pages of the record backlog in parallel. The destination stores the cursor."""
    start_cursor = _get_load_cursor(spark, options) or options.since
    _drain_feed(spark, options, RecordFeed(collation=options.collation), start_cursor)


def _run_drain_lookups(spark: SparkSession, options: Namespace) -> None:
    """Post pages of the geography and lookup backlog in parallel."""
    _drain_feed(spark, options, MetadataFeed(), options.since)


def _drain_feed(
    spark: SparkSession,
    options: Namespace,
    feed: RecordFeed | MetadataFeed,
    start_cursor: datetime,
) -> None:
    poster = ParallelPoster(
        _source(spark, options),
        _build_receiver(options),
        options.destination,
        options.wave_pages or WAVE_PAGES,
        start_cursor,
        feed,
        options.journal and DeliveryJournal(spark, options.journal),
        options.retry_after,
    )
    until = utc_now() - timedelta(minutes=options.lag_minutes)
    poster.run(options.page_size, options.max_pages, until)


def _run_catch_up(spark: SparkSession, options: Namespace) -> None:
    """Process the record backlog in pages."""
    until = utc_now() - timedelta(minutes=options.lag_minutes)
    start_cursor = _get_load_cursor(spark, options) or options.since
    catch_up = PagedCatchUp(
        spark, options.destination, start_cursor, options.wave_pages
    )
    source = _build_case_source(spark, options)
    catch_up.run(
        source, options.page_size, options.max_pages, until, collation=options.collation
    )


def _run_backfill(spark: SparkSession, options: Namespace) -> None:
    """Backfill all records into a table partitioned by month, or reload selected months."""
    table = MonthlyRecordTable(spark, options.destination)
    table.load(
        _build_case_source(spark, options).cases().collated(options.collation),
        options.month,
    )


def _run_export(spark: SparkSession, options: Namespace) -> None:
    """Export changed records: all as JSON lines, or only those with consent, pseudonymized."""
    cases = (
        _build_case_source(spark, options)
        .changed_cases(options.since)
        .collated(options.collation)
    )
    if options.consented:
        export_with_consent(cases, options.destination, _get_secret())
    else:
        write_json_lines(
            build_records(cases), options.destination, cases.zone, options.gzip
        )


def _run_bucket(spark: SparkSession, options: Namespace) -> None:
    """Copy the case tables, bucketed by report, so that later extracts avoid a shuffle."""
    source = _build_case_source(spark, options)
    bucketed_cases = BucketedCases(spark, options.destination)
    if options.since is None:
        bucketed_cases.load(source.cases(), options.buckets)
    else:
        bucketed_cases.refresh(source.changed_cases(options.since))


def _run_extract(spark: SparkSession, options: Namespace) -> None:
    """Extract changed records from a bucketed copy into a new Parquet table."""
    bucketed_cases = BucketedCases(spark, options.copy)
    is_changed = col("updated_at") > timestamp_literal(options.since)
    build_bucketed_records(bucketed_cases, is_changed, options.collation).write.parquet(
        options.destination
    )


def _run_load_lookups(spark: SparkSession, options: Namespace) -> None:
    """Merge a directory of lookup files into a store, allowing schema evolution."""
    LookupStore(spark, options.destination).load(options.landing, options.generation)


def _run_load_dump(spark: SparkSession, options: Namespace) -> None:
    """Load a CSV dump as a typed table and quarantine rows that do not match the schema."""
    load_dump(spark, options.dump, TABLE_SCHEMAS[options.table], options.destination)


def _run_validate(spark: SparkSession, options: Namespace) -> None:
    """Write valid reports to a table and quarantine invalid ones with their validation errors."""
    source = _build_case_source(spark, options)
    cases = source.cases()
    sub_counties = source.table("sub_counties")
    write_validated_reports(
        with_validation_errors(cases.reports, cases.details, sub_counties),
        options.destination,
    )


def _run_ingest(spark: SparkSession, options: Namespace) -> None:
    """Parse posted records into a typed table and quarantine invalid envelopes and items."""
    envelopes = _files(spark, "posted_envelopes", options.envelopes)
    write_validated_envelopes(envelopes, f"{options.destination}/envelopes")
    ingest_records(envelopes, f"{options.destination}/records")


def _run_compact(spark: SparkSession, options: Namespace) -> None:
    """Compact landed changes, deduplicating to one row per version."""
    compact_changes(
        _files(spark, "report_changes", options.changes), options.destination
    )


def _run_mirror(spark: SparkSession, options: Namespace) -> None:
    """Merge landed changes into the report mirror and, given a source, the record mirror."""
    changes = _files(spark, "report_changes", options.changes)
    ReportMirror(spark, f"{options.destination}/reports").merge(changes)
    if options.source:
        source = _source(spark, options)
        RecordMirror(spark, f"{options.destination}/records").refresh(changes, source)


def _run_repair(spark: SparkSession, options: Namespace) -> None:
    """Apply source deletes and updates with unchanged timestamps to the report mirror."""
    mirror = ReportMirror(spark, f"{options.destination}/reports")
    repair_counts = mirror.repair(
        _build_case_source(spark, options), options.as_of or utc_now()
    )
    for action, report_count in sorted(repair_counts.items()):
        print(action, report_count)


def _run_mart(spark: SparkSession, options: Namespace) -> None:
    """Merge posted envelopes into the star schema for analysts."""
    envelopes = _files(spark, "posted_envelopes", options.envelopes)
    StatisticsMart(spark, options.destination).load(envelopes, options.load)


def _run_archive(spark: SparkSession, options: Namespace) -> None:
    """Archive posted envelopes with secrets and erased reports removed."""
    envelopes = _files(spark, "posted_envelopes", options.envelopes)
    write_archive(
        envelopes,
        _files(spark, "erasure_notices", options.notices),
        options.destination,
    )


def _run_receive(spark: SparkSession, options: Namespace) -> None:
    """Merge posted envelopes into the receiver's record and lookup stores."""
    envelopes = _files(spark, "posted_envelopes", options.envelopes)
    ReceivedRecords(spark, f"{options.destination}/records").merge(envelopes)
    ReceivedLookups(spark, f"{options.destination}/lookups").merge(envelopes)


def _run_erase(spark: SparkSession, options: Namespace) -> None:
    """Blocklist and erase reports in the receiver's store; print stale directories to delete."""
    notices = _files(spark, "erasure_notices", options.notices)
    if options.site:
        notices = build_erasure_notices(options.site, notices, utc_now())
    for stale_dir in ReceivedRecords(spark, f"{options.destination}/records").erase(
        notices
    ):
        print(stale_dir)


def _run_export_log(spark: SparkSession, options: Namespace) -> None:
    """Export a journal as a plain delivery_log table for the audit jobs."""
    DeliveryJournal(spark, options.journal).read().write.parquet(options.destination)


def _run_stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job over landed files, once or on a trigger interval."""
    job_args = (
        options.landing,
        options.destination,
        Schedule(options.every, options.files_per_batch),
    )
    if options.job in _STREAMS_WITH_SOURCE:
        _STREAMS_WITH_SOURCE[options.job](_source(spark, options), *job_args).run()
    else:
        _STREAMS[options.job](spark, *job_args).run()


def _run_report(spark: SparkSession, options: Namespace) -> None:
    """Run the named report job and write its result as a new Parquet table."""
    REPORTS[options.name](spark, options.tables).write.parquet(options.destination)


def _parse_month(text: str) -> date | None:
    return None if text == "none" else date.fromisoformat(f"{text}-01")


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = ArgumentParser(prog="caserelay")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, with_source: bool = False
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--destination", required=True, help="folder to write to"
        )
        if with_source:
            subparser.add_argument(
                "--source", help="folder of Parquet tables, or a JDBC URL"
            )
            subparser.add_argument(
                "--db-connections", type=int, default=Database.connections
            )
            subparser.add_argument(
                "--staging-schema", help="where the database may hold a snapshot"
            )
            subparser.add_argument(
                "--source-zone", help="zone of the source's clock times, if not UTC"
            )
        return subparser

    sync = add_command("sync", _run_sync, with_source=True)
    sync.add_argument("--site", required=True, help="this site's name at the receiver")
    sync.add_argument(
        "--delivery-log", help="log of earlier deliveries, to start where it ends"
    )
    sync.add_argument(
        "--resend", help="Parquet table of report ids to deliver again first"
    )
    sync.add_argument(
        "--resend-skipped", help="first send skipped metadata; folder for orphans"
    )
    sync.add_argument(
        "--after-backfill", help="a backfill's destination, to start where it ends"
    )
    sync.add_argument(
        "--journal", help="folder in which to keep a log of these deliveries"
    )
    sync.add_argument("--gzip", action="store_true", help="compress the envelope files")

    post = add_command("post", _run_post, with_source=True)
    post.add_argument(
        "--connections", type=int, default=1, help="requests in flight at once"
    )
    post.add_argument(
        "--delivery-log", help="log of earlier deliveries, to start where it ends"
    )

    catch_up = add_command("catch-up", _run_catch_up, with_source=True)
    drain = add_command("drain", _run_drain, with_source=True)
    drain_lookups = add_command("drain-lookups", _run_drain_lookups, with_source=True)
    for paged_parser in (catch_up, drain):
        paged_parser.add_argument(
            "--after-backfill", help="a backfill's destination, in place of --since"
        )
    for paged_parser, start_cursor in (
        (catch_up, DATA_START),
        (drain, DATA_START),
        (drain_lookups, META_START),
    ):
        paged_parser.add_argument(
            "--since", type=parse_cursor, default=start_cursor, help="first cursor"
        )
        paged_parser.add_argument(
            "--wave-pages", type=int, help="pages delivered between two commits"
        )
        paged_parser.add_argument("--page-size", type=int, default=RECORD_CAP)
        paged_parser.add_argument("--max-pages", type=int)
        paged_parser.add_argument(
            "--lag-minutes", type=int, default=5, help="leave newer changes"
        )
    for parallel_parser in (drain, drain_lookups):
        parallel_parser.add_argument(
            "--journal", help="folder in which to keep a log of these deliveries"
        )
        parallel_parser.add_argument(
            "--retry-after",
            type=float,
            nargs="+",
            default=(),
            help="seconds before each retry",
        )
    for http_parser in (post, drain, drain_lookups):
        http_parser.add_argument(
            "--site", required=True, help="this site's name at the receiver"
        )
        http_parser.add_argument(
            "--receiver", required=True, help="the receiver's base URL"
        )
        http_parser.add_argument(
            "--timeout", type=float, default=TIMEOUT_SECONDS, help="in seconds"
        )

    backfill = add_command("backfill", _run_backfill, with_source=True)
    backfill.add_argument(
        "--month", type=_parse_month, action="append", help="YYYY-MM or 'none'"
    )

    export = add_command("export", _run_export, with_source=True)
    export.add_argument("--since", type=parse_cursor, default=DATA_START, help="cursor")
    export_mode = export.add_mutually_exclusive_group()
    export_mode.add_argument("--consented", action="store_true")
    export_mode.add_argument(
        "--gzip", action="store_true", help="compress the JSON lines"
    )

    bucket_mode = add_command(
        "bucket", _run_bucket, with_source=True
    ).add_mutually_exclusive_group()
    bucket_mode.add_argument("--buckets", type=int)
    bucket_mode.add_argument(
        "--since", type=parse_cursor, help="refresh a copy with later changes"
    )
    extract = add_command("extract", _run_extract)
    extract.add_argument(
        "--copy", required=True, help="the destination of a bucket command"
    )
    extract.add_argument(
        "--since", type=parse_cursor, default=DATA_START, help="cursor"
    )
    for record_parser in (sync, post, catch_up, drain, backfill, export, extract):
        record_parser.add_argument(
            "--collation", help="the source's, such as utf8mb4_0900_ai_ci"
        )

    lookups = add_command("load-lookups", _run_load_lookups)
    lookups.add_argument(
        "--landing", required=True, help="folder of <lookup>.parquet tables"
    )
    lookups.add_argument(
        "--generation", type=int, required=True, help="this load's number"
    )

    repair = add_command("repair", _run_repair, with_source=True)
    repair.add_argument(
        "--as-of", type=parse_cursor, help="when the source was copied, if not now"
    )

    mart = add_command("mart", _run_mart)
    mart.add_argument("--envelopes", required=True)
    mart.add_argument("--load", type=int, required=True, help="this load's number")

    archive = add_command("archive", _run_archive)
    archive.add_argument("--envelopes", required=True)
    archive.add_argument(
        "--notices", required=True, help="Parquet table of erasure notices"
    )

    dump = add_command("load-dump", _run_load_dump)
    dump.add_argument("--dump", required=True, help="CSV file or folder")
    dump.add_argument("--table", choices=TABLE_SCHEMAS, default="incident_reports")

    add_command("validate", _run_validate, with_source=True)
    add_command("ingest", _run_ingest).add_argument("--envelopes", required=True)
    add_command("compact", _run_compact).add_argument("--changes", required=True)
    add_command("mirror", _run_mirror, with_source=True).add_argument(
        "--changes", required=True
    )
    add_command("receive", _run_receive).add_argument("--envelopes", required=True)
    add_command("export-log", _run_export_log).add_argument("--journal", required=True)

    erase = add_command("erase", _run_erase)
    erase.add_argument(
        "--notices", required=True, help="Parquet table of erasure notices"
    )
    erase.add_argument("--site", help="take the table as this site's own erasure list")

    stream = add_command("stream", _run_stream, with_source=True)
    stream.add_argument("job", choices=[*_STREAMS_WITH_SOURCE, *_STREAMS])
    stream.add_argument(
        "--landing", required=True, help="folder with a subfolder per table"
    )
    stream.add_argument(
        "--every", help="such as '1 hour'; without it, stop when drained"
    )
    stream.add_argument("--files-per-batch", type=int)

    report = add_command("report", _run_report)
    report.add_argument(
        "name", choices=REPORTS, metavar="name", help=", ".join(REPORTS)
    )
    report.add_argument("--tables", required=True, help="folder of Parquet tables")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Exceptions propagate, so a scheduler sees a non-zero exit status."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("caserelay").setLevel(logging.INFO)
    options.run(SparkSession.getActiveSession() or build_session(), options)
