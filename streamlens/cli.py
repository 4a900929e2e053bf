"""Run a streaming job, a topic or index utility, or a predefined plan."""

from __future__ import annotations

import argparse
import inspect
import logging
import uuid
from collections import defaultdict
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from streamlens import addresses
from streamlens.addresses import open_indexes, open_store, open_topics
from streamlens.analytics.consumers import compute_consumer_lag
from streamlens.analytics.profiles import get_recent_documents
from streamlens.analytics.topics import message_ledger, summarize_partitions
from streamlens.batch.index_upkeep import downsample_snapshots
from streamlens.batch.publishing import publish_lines, redeliver
from streamlens.operators.payloads import payload_text
from streamlens.plans.catalog import PLANS
from streamlens.schemas import DIRECTORY_DOCUMENT, MESSAGE_ID
from streamlens.session import build_session
from streamlens.sinks.base import Batch
from streamlens.sinks.folders import FolderTable, SnapshotTable, open_table
from streamlens.sources.logs import read_lines
from streamlens.sources.topics import Feed
from streamlens.streaming import (
    click_totals,
    estimates,
    joins,
    json_feeds,
    lake,
    landing,
    profiles,
    users,
    windows,
)
from streamlens.streaming.documents import start_document_index
from streamlens.streaming.flows import start_service_to_directory
from streamlens.streaming.ingestion import polling_requests, start_api_poller
from streamlens.streaming.job import EVERY_5_SECONDS, AVAILABLE_NOW, Job

# Streaming jobs that consume a topic. Each parameter after the feed becomes a CLI option.
JOBS: dict[str, Callable[..., Job]] = {
    "live-clicks": click_totals.start_live_clicks,
    "click-history": click_totals.start_click_history,
    "click-totals": click_totals.start_click_totals,
    "click-index": click_totals.start_click_index,
    "click-totals-after-archive": click_totals.start_click_totals_after_archive,
    "daily-click-totals": click_totals.start_daily_click_totals,
    "profile-directory": profiles.start_profile_directory,
    "profile-sync": profiles.start_profile_sync,
    "profile-records": profiles.start_profile_records,
    "recent-profiles": profiles.start_recent_profiles,
    "tail": landing.start_topic_tail,
    "archive": landing.start_topic_archive,
    "click-lake": lake.start_click_lake,
    "click-fanout": landing.start_click_fanout,
    "click-dedup": landing.start_click_dedup,
    "action-windows": windows.start_action_windows,
    "rolling-clicks": windows.start_rolling_clicks,
    "closed-page-windows": windows.start_closed_page_windows,
    "hourly-page-views": windows.start_hourly_page_views,
    "busy-minutes": windows.start_busy_minutes,
    "session-fragments": users.start_session_fragments,
    "finished-sessions": users.start_finished_sessions,
    "user-activity": users.start_user_activity,
    "enrichment": joins.start_enrichment,
    "view-click-pairs": joins.start_view_click_pairs,
    "unanswered-views": joins.start_unanswered_views,
    "email-sketches": estimates.start_email_sketches,
    "url-summary": estimates.start_url_summary,
    "json-table": json_feeds.start_json_table,
    "json-counts": json_feeds.start_json_counts,
}

# Reports computed on demand from a job's output table.
VIEWS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "sessions": users.sessions,
    "trending-pages": windows.trending_pages,
    "burst-alerts": windows.burst_alerts,
    "document-counts": estimates.estimated_document_counts,
    "heavy-urls": estimates.heavy_urls,
}

# Maps a job parameter's type annotation to the metavar and value converter for its CLI option.
_OPTION_TYPES: dict[str, tuple[str, Callable[[SparkSession, str], object]]] = {
    "str": ("TEXT", lambda spark, text: text),
    "Sequence[str]": (
        "TEXT;TEXT",
        lambda spark, text: [part.strip() for part in text.split(";")],
    ),
    "int": ("NUMBER", lambda spark, text: int(text)),
    "bool": ("yes|no", lambda spark, text: {"yes": True, "no": False}[text]),
    "timedelta": ("SECONDS", lambda spark, text: timedelta(seconds=float(text))),
    "Store": ("ADDRESS", open_store),
    "SnapshotTable": ("FOLDER", SnapshotTable),
    "DataFrame": ("PARQUET", lambda spark, text: spark.read.parquet(text)),
}


def follow(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job on a topic until it is stopped."""
    start_job = JOBS[args.job]
    job_kwargs = {
        parameter.name: _get_option_type(parameter)[1](spark, raw_value)
        for parameter in _get_job_parameters(start_job)
        if (raw_value := getattr(args, parameter.name)) is not None
    }
    source = open_topics(spark, args.source)
    progress_address = args.progress
    progress_log = open_store(spark, progress_address) if progress_address else None
    feed = Feed(source, args.topic, args.start, progress_log, args.consumer or args.job)
    start_job(feed, **job_kwargs).await_termination()


def poll(spark: SparkSession, args: argparse.Namespace) -> None:
    """Poll HTTP endpoints and publish each successful response to a topic."""
    start_api_poller(
        polling_requests(spark, args.endpoints, args.per_second),
        open_topics(spark, args.target),
        args.topic,
        FolderTable(spark, args.call_log),
        args.checkpoint,
        args.trigger,
        args.partitions,
    ).await_termination()


def sync_service(spark: SparkSession, args: argparse.Namespace) -> None:
    """Poll a profile service into a topic and sync the profile directory until stopped."""
    stores = (
        open_store(spark, addr)
        for addr in (args.index, args.unpublished, args.quarantine)
    )
    topics = open_topics(spark, args.target)
    start_service_to_directory(
        args.endpoint, topics, args.topic, *stores, args.checkpoint, args.trigger
    ).await_termination()


def index_documents(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write each click event and profile record to a shared search index exactly once."""
    source = open_topics(spark, args.source)
    feeds = (Feed(source, topic, args.start) for topic in (args.clicks, args.profiles))
    stores = open_store(spark, args.index), open_store(spark, args.quarantine)
    start_document_index(
        *feeds, *stores, args.checkpoint, args.trigger
    ).await_termination()


def ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Watch a folder and ingest each JSON Lines click log exactly once."""
    stores = open_store(spark, args.events), open_store(spark, args.quarantine)
    job = landing.start_log_ingest(
        spark, args.folder, *stores, args.checkpoint, args.trigger
    )
    job.await_termination()


def publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish lines from text files to a topic, round-robin across its partitions."""
    lines = read_lines(spark, args.path)
    target = open_topics(spark, args.target)
    batch = Batch(args.name or uuid.uuid4().hex)
    publish_lines(lines, target, args.topic, batch, args.partitions, not args.unordered)


def send_again(spark: SparkSession, args: argparse.Namespace) -> None:
    """Redeliver messages to a retry topic, once each, using a Parquet table of offset ranges."""
    source = open_topics(spark, args.source)
    target = open_topics(spark, args.target)
    ranges = spark.read.parquet(args.ranges)
    redeliver(
        ranges, source, args.topic, target, args.retry_topic, args.name, args.checkpoint
    )


def show_backlog(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show a job's consumer lag, based on the offset log it writes when run with --progress."""
    messages = open_topics(spark, args.source).read(args.topic)
    _output_result(
        compute_consumer_lag(open_store(spark, args.progress).read(), messages), args
    )


def read(spark: SparkSession, args: argparse.Namespace) -> None:
    """Read a topic's current messages, optionally limited to the given offset ranges."""
    ranges = defaultdict(list)
    for partition, start, end in args.range:
        ranges[partition].append((start, end))
    messages = open_topics(spark, args.source).read(args.topic, ranges or None)
    _output_result(
        messages.select(*MESSAGE_ID, "broker_ts", payload_text().alias("payload")), args
    )


def describe(spark: SparkSession, args: argparse.Namespace) -> None:
    """List topic partitions with their message count, offsets, size and share."""
    messages = open_topics(spark, args.source).read(args.topic)
    _output_result(
        summarize_partitions(message_ledger(messages)).orderBy("topic", "partition_id"),
        args,
    )


def show_dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the document count and latest documents for the indexes matching a pattern."""
    documents = open_indexes(spark, args.indexes).scan(args.pattern, DIRECTORY_DOCUMENT)
    _output_result(get_recent_documents(documents, count=args.rows), args)


def show(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the current rows of a folder table, or a view derived from them."""
    df = open_table(spark, args.table).read()
    _output_result(VIEWS[args.view](df) if args.view else df, args)


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact a folder table into a single commit and list the superseded folders."""
    table = open_table(spark, args.table)
    table.compact()
    print(*table.superseded(), sep="\n")


def thin(spark: SparkSession, args: argparse.Namespace) -> None:
    """Downsample older click snapshots to one per day and list the folders to delete."""
    index = open_table(spark, args.table)
    retention = timedelta(hours=args.hours)
    print(*downsample_snapshots(index, retention), sep="\n")


def run_plan(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined job or report on a folder of captured tables."""
    options = {"drill": args.drill} if "drill" in args else {}
    _output_result(PLANS[args.plan](spark, args.data_dir, **options), args)


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser, using each handler's docstring as its help text."""
    parser = argparse.ArgumentParser(
        prog="streamlens",
        description=__doc__,
        epilog="addresses:" + addresses.__doc__.partition("\n")[2],
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, action: Callable, *required: str
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(name, **_build_help_kwargs(action))
        subparser.set_defaults(action=action)
        for option in required:
            subparser.add_argument(option, required=True)
        return subparser

    jobs = add_command("follow", follow).add_subparsers(
        dest="job", required=True, metavar="JOB"
    )
    for name, start_job in JOBS.items():
        _add_job_options(
            jobs.add_parser(name, **_build_help_kwargs(start_job)), start_job
        )

    poll_parser = add_command(
        "poll", poll, "--target", "--topic", "--call-log", "--checkpoint"
    )
    poll_parser.add_argument("endpoints", nargs="+")
    poll_parser.add_argument(
        "--per-second", type=int, default=1, help="calls to each endpoint"
    )
    poll_parser.add_argument("--partitions", type=int, default=3)
    poll_parser.add_argument("--trigger", default=EVERY_5_SECONDS)

    store_options = ("--index", "--quarantine", "--checkpoint")
    sync_parser = add_command(
        "sync-service",
        sync_service,
        "--target",
        "--topic",
        "--unpublished",
        *store_options,
    )
    sync_parser.add_argument("endpoint")
    sync_parser.add_argument("--trigger", default=EVERY_5_SECONDS)

    index_parser = add_command(
        "index", index_documents, "--source", "--clicks", "--profiles", *store_options
    )
    index_parser.add_argument(
        "--start", choices=["latest", "earliest"], default="latest"
    )
    index_parser.add_argument(
        "--trigger", default=EVERY_5_SECONDS, help=f"or {AVAILABLE_NOW}"
    )

    ingest_parser = add_command(
        "ingest", ingest, "--events", "--quarantine", "--checkpoint"
    )
    ingest_parser.add_argument("folder")
    ingest_parser.add_argument(
        "--trigger", default=EVERY_5_SECONDS, help=f"or {AVAILABLE_NOW}"
    )

    publish_parser = add_command("publish", publish, "--target", "--topic")
    publish_parser.add_argument("path")
    publish_parser.add_argument("--partitions", type=int, default=3)
    publish_parser.add_argument(
        "--name", help="a folder topic takes a delivery of this name only once"
    )
    publish_parser.add_argument(
        "--unordered", action="store_true", help="send from all tasks at once"
    )

    topic_options = ("--source", "--topic", "--target", "--retry-topic")
    add_command(
        "redeliver", send_again, *topic_options, "--name", "--checkpoint"
    ).add_argument("ranges")
    _add_output_options(
        add_command("backlog", show_backlog, "--source", "--topic", "--progress")
    )

    read_parser = add_command("read", read, "--source", "--topic")
    read_parser.add_argument(
        "--range",
        type=int,
        nargs=3,
        action="append",
        default=[],
        metavar=("PARTITION", "START", "END"),
        help="offsets from START up to but not including END; may be repeated",
    )
    _add_output_options(read_parser)

    describe_parser = add_command("describe", describe, "--source")
    describe_parser.add_argument("--topic", default="*", help="default: all topics")
    _add_output_options(describe_parser)

    _add_output_options(
        add_command("dashboard", show_dashboard, "--indexes", "--pattern")
    )
    add_command("compact", compact).add_argument("table")

    thin_parser = add_command("thin", thin)
    thin_parser.add_argument("table")
    thin_parser.add_argument(
        "--hours", type=float, default=48, help="how long all snapshots stay"
    )

    show_parser = add_command("show", show)
    show_parser.add_argument("table")
    show_parser.add_argument("--view", choices=VIEWS)
    _add_output_options(show_parser)

    plans = add_command("run", run_plan).add_subparsers(
        dest="plan", required=True, metavar="PLAN"
    )
    for name, plan in PLANS.items():
        plan_parser = plans.add_parser(name, **_build_help_kwargs(plan))
        plan_parser.add_argument("data_dir")
        if "drill" in inspect.signature(plan).parameters:
            plan_parser.add_argument(
                "--drill", action="store_true", help="crash once and recover"
            )
        _add_output_options(plan_parser)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: the process arguments) and run the selected command."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    args.action(build_session(), args)


def _build_help_kwargs(function: Callable) -> dict[str, str]:
    docstring = inspect.getdoc(function).replace("``", "")
    return {
        "help": docstring.partition("\n")[0].replace("%", "%%"),
        "description": docstring,
    }


def _get_job_parameters(start_job: Callable[..., Job]) -> list[inspect.Parameter]:
    return list(inspect.signature(start_job).parameters.values())[1:]


def _get_option_type(parameter: inspect.Parameter) -> tuple[str, Callable]:
    return _OPTION_TYPES[parameter.annotation.removesuffix(" | None")]


def _add_job_options(
    parser: argparse.ArgumentParser, start_job: Callable[..., Job]
) -> None:
    parser.add_argument("--source", required=True, metavar="ADDRESS")
    parser.add_argument("--topic", required=True)
    parser.add_argument("--start", choices=["latest", "earliest"], default="latest")
    parser.add_argument(
        "--progress", metavar="ADDRESS", help="log each batch's offsets there"
    )
    parser.add_argument(
        "--consumer", help="the job's name in that log; default: that of the job"
    )
    for parameter in _get_job_parameters(start_job):
        required = parameter.default is parameter.empty
        parser.add_argument(
            "--" + parameter.name.replace("_", "-"),
            required=required,
            metavar=_get_option_type(parameter)[0],
            help=(
                None
                if required or not parameter.default
                else f"default: {parameter.default}"
            ),
        )


def _add_output_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--rows", type=int, default=20, help="how many rows to show")
    parser.add_argument(
        "--output", help="write the result to this new Parquet folder instead"
    )


def _output_result(result: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
