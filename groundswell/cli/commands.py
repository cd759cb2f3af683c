"""CLI subcommands and their options."""

import json
from argparse import Namespace
from collections.abc import Callable
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from groundswell.cli import options
from groundswell.cli.options import OptionGroup, option, required_option
from groundswell.functions.text import Lexicon
from groundswell.jobs import maintenance
from groundswell.jobs.alerts import backfill_alerts, rebuild_alerts
from groundswell.jobs.digest import digest_table, publish_digest
from groundswell.jobs.loads import load_posts
from groundswell.jobs.retention import RAW_RETENTION, MetricStore
from groundswell.jobs.revisions import IncrementalTrendStore
from groundswell.models import segmentation
from groundswell.models.wording import CORRECTION_SCHEMA, Wording, learn_corrections
from groundswell.operators.backtests import GRACE_MINUTES, sweep_grace_periods
from groundswell.operators.dashboard import (
    PANEL_POINT_SCHEMA,
    DashboardView,
    overview_panels,
)
from groundswell.operators.monitoring import counter_rates
from groundswell.operators.posts import dedupe_posts, get_live_posts
from groundswell.operators.terms import TERM_COLUMNS
from groundswell.operators.validation import require_columns
from groundswell.plans.reuse import cached
from groundswell.queries.catalog import QUERIES
from groundswell.schemas import (
    DELIVERY_SCHEMA,
    LAKE_ALERT_SCHEMA,
    METRIC_SAMPLE_SCHEMA,
    POST_SCHEMA,
    STOP_WORD_SCHEMA,
    quarantine_schema,
)
from groundswell.sources.feed import (
    POST_COLLECTION,
    REJECTED_FRAME_SCHEMA,
    FrameLandingZone,
)
from groundswell.sources.inputs import INPUT_SCHEMAS, load_lexicon, read_parquet_checked
from groundswell.sources.lake import LakeTable
from groundswell.sources.messages import CONSUMED_POST_SCHEMA, REJECTED_MESSAGE_SCHEMA
from groundswell.sources.table import Table, open_table
from groundswell.sources.topics import FolderTopic, open_topic
from groundswell.streaming.dashboard import LiveDashboard, build_dashboard_service
from groundswell.streaming.early import AlertLog, build_early_alert_service
from groundswell.streaming.metrics import (
    PROCESSOR,
    PRODUCER,
    ServiceMetrics,
    read_recorded_samples,
)
from groundswell.streaming.posts import build_archive_service
from groundswell.streaming.processor import ProcessorTables, build_processor_service
from groundswell.streaming.producer import build_producer_service
from groundswell.streaming.progress import StreamProgress
from groundswell.streaming.service import Service
from groundswell.streaming.serving import build_serving
from groundswell.streaming.system import build_pipeline
from groundswell.streaming.trackers import TRACKERS, Setup

Command = Callable[[SparkSession, Namespace], None]

COMMANDS: dict[str, tuple[Command, tuple[OptionGroup, ...]]] = {}

_TRACKERS_BY_NAME = {
    build_tracker.__name__: build_tracker for build_tracker in TRACKERS
}

_TOPIC_ADDRESS_HELP = "a folder, or kafka://<servers>/<name>"
_FRAMES_OPTION = required_option(
    "--frames", "folder where raw feed frames land as JSON lines"
)
_COLLECTION_OPTION = option(
    "--collection", "the feed's name for posts", default=POST_COLLECTION
)
_POST_TOPIC_OPTION = required_option(
    "--topic", f"the post topic: {_TOPIC_ADDRESS_HELP}"
)
_SINCE_OPTION = option(
    "--since",
    "skip what was published to a folder topic before this UTC day",
    type=options.day,
)
_CHECKPOINT_OPTION = required_option(
    "--checkpoint", "folder for the service's progress and state"
)
_STOP_WORDS_OPTION = required_option(
    "--stop-words", "Parquet input of word and language"
)
_DELIVERIES_OPTION = required_option("--deliveries", "Parquet input of delivered posts")
_POSTS_OPTION = required_option("--posts", "lake table of posts")
_ALERTS_OPTION = required_option("--alerts", "lake table of alerts")
_QUARANTINE_OPTION = required_option("--quarantine", "table for rejected input")
_SERVICE_METRICS_OPTION = option(
    "--metrics",
    "folder in which the service records its own counters and processing times",
)
_TABLE_OPTION = option("table", "the table's folder")
_OUTPUT_OPTION = option(
    "--output",
    "write plain Parquet to this new folder instead of printing the first rows",
)


def command(*option_groups: OptionGroup) -> Callable[[Command], Command]:
    """Register a function as a CLI subcommand of the same name, using its docstring as the help text."""

    def register(handler: Command) -> Command:
        COMMANDS[handler.__name__] = (handler, option_groups)
        return handler

    return register


@command(
    _FRAMES_OPTION,
    _POST_TOPIC_OPTION,
    _QUARANTINE_OPTION,
    _CHECKPOINT_OPTION,
    _STOP_WORDS_OPTION,
    _COLLECTION_OPTION,
    _SERVICE_METRICS_OPTION,
    options.running,
    options.disorder,
)
def produce(spark: SparkSession, args: Namespace) -> None:
    """Parse raw feed frames and publish validated, enriched posts to the post topic."""
    producer = build_producer_service(
        FrameLandingZone(spark, args.frames).stream(args.limit),
        open_topic(spark, args.topic),
        Table(spark, args.quarantine, REJECTED_FRAME_SCHEMA),
        args.checkpoint,
        _load_lexicon_from_args(spark, args),
        args.collection,
        args.disorder,
        args.metrics and ServiceMetrics(spark, args.metrics, PRODUCER),
    )
    _run_services(args, producer=producer)


@command(
    _POST_TOPIC_OPTION,
    _SINCE_OPTION,
    required_option("--alert-topic", f"the alert topic: {_TOPIC_ADDRESS_HELP}"),
    required_option(
        "--lake",
        "folder for the tables of posts, counts, alerts, current trends and quarantine",
    ),
    _CHECKPOINT_OPTION,
    _STOP_WORDS_OPTION,
    _SERVICE_METRICS_OPTION,
    option(
        "--serve",
        "also feed the trend cache and the notifications from the alert topic",
        action="store_true",
    ),
    options.running,
    options.trend_rules,
    options.lateness,
    options.wording,
)
def process(spark: SparkSession, args: Namespace) -> None:
    """Detect trends in the post topic and write the results to the alert topic and the lake."""
    messages = open_topic(spark, args.topic, args.since).stream(args.limit)
    alert_topic = open_topic(spark, args.alert_topic)
    tables = ProcessorTables.under(spark, args.lake)
    settings = (_load_lexicon_from_args(spark, args), args.rules, args.lateness)
    metrics = args.metrics and ServiceMetrics(spark, args.metrics, PROCESSOR)
    stream_progress = args.metrics and StreamProgress(spark, args.metrics)
    settings += (metrics, stream_progress, _load_text_models(spark, args))
    services = {
        "processor": build_processor_service(
            messages, alert_topic, tables, args.checkpoint, *settings
        )
    }
    if args.serve:
        services |= build_serving(
            alert_topic.stream(args.limit), args.lake, args.checkpoint, args.disorder
        ).services
    _run_services(args, **services)


@command(
    _FRAMES_OPTION,
    required_option(
        "--root",
        "folder for the topics, the lake, the services' own metrics and the checkpoints",
    ),
    _STOP_WORDS_OPTION,
    _COLLECTION_OPTION,
    options.running,
    options.trend_rules,
    options.lateness,
    options.wording,
)
def run(spark: SparkSession, args: Namespace) -> None:
    """Run the end-to-end pipeline, from raw feed frames to alerts in the lake, cache and notifications."""
    frames = FrameLandingZone(spark, args.frames).stream(args.limit)
    settings = (args.rules, args.lateness, args.collection)
    settings += (args.limit, f"{args.root}/metrics", _load_text_models(spark, args))
    pipeline = build_pipeline(
        frames, args.root, _load_lexicon_from_args(spark, args), *settings
    )
    _run_services(
        args,
        producer=pipeline.producer,
        processor=pipeline.processor,
        **pipeline.serving.services,
    )


@command(
    _POST_TOPIC_OPTION,
    _SINCE_OPTION,
    required_option(
        "--log", "lake table of provisional alerts and what became of them"
    ),
    option("--alert-topic", f"a topic that gets the same rows: {_TOPIC_ADDRESS_HELP}"),
    option(
        "--grace",
        "how long after its end a window is first judged; a slide if not given",
        type=options.duration,
    ),
    _QUARANTINE_OPTION,
    _CHECKPOINT_OPTION,
    _STOP_WORDS_OPTION,
    options.running,
    options.trend_rules,
    options.lateness,
    options.wording,
)
def alert(spark: SparkSession, args: Namespace) -> None:
    """Emit provisional alerts minutes after a window ends, and confirm or retract them when it closes."""
    service = build_early_alert_service(
        open_topic(spark, args.topic, args.since).stream(args.limit),
        AlertLog(spark, args.log),
        LakeTable(spark, args.quarantine, REJECTED_MESSAGE_SCHEMA, "appended_at"),
        args.checkpoint,
        _load_lexicon_from_args(spark, args),
        args.rules,
        args.lateness,
        args.grace,
        args.alert_topic and open_topic(spark, args.alert_topic),
        _load_text_models(spark, args),
    )
    _run_services(args, alerter=service)


@command(
    _POST_TOPIC_OPTION,
    _SINCE_OPTION,
    _POSTS_OPTION,
    _QUARANTINE_OPTION,
    _CHECKPOINT_OPTION,
    options.running,
)
def archive(spark: SparkSession, args: Namespace) -> None:
    """Archive the post topic to a lake table, storing each post once regardless of how late it arrives."""
    messages = open_topic(spark, args.topic, args.since).stream(args.limit)
    posts_table = LakeTable(spark, args.posts, CONSUMED_POST_SCHEMA, "created_at")
    quarantine_table = LakeTable(
        spark, args.quarantine, REJECTED_MESSAGE_SCHEMA, "appended_at"
    )
    _run_services(
        args,
        archiver=build_archive_service(
            messages, posts_table, quarantine_table, args.checkpoint
        ),
    )


@command(
    option(
        "name", "one of: %(choices)s", choices=list(_TRACKERS_BY_NAME), metavar="name"
    ),
    required_option(
        "--input", "folder where Parquet files of the tracker's input land"
    ),
    required_option("--root", "folder for the tracker's output table and checkpoint"),
    option(
        "--stop-words",
        "Parquet input of word and language, for the trackers of keywords",
    ),
    option(
        "--output",
        "new folder for a plain Parquet copy of the tracker's result when it stops",
    ),
    options.running,
    options.lateness,
)
def track(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming tracker on posts, alert records or monitoring samples."""
    build_tracker = _TRACKERS_BY_NAME[args.name]
    stream = FolderTopic(
        spark, args.input, INPUT_SCHEMAS[TRACKERS[build_tracker]]
    ).stream(args.limit)
    lexicon = _load_lexicon_from_args(spark, args) if args.stop_words else Lexicon()
    tracker = build_tracker(Setup(stream, args.root, lexicon, args.lateness))
    _run_services(args, **{args.name: tracker.service})
    if args.output:
        _write_or_show(tracker.read(), args)


@command(
    _DELIVERIES_OPTION,
    required_option("--vocabulary", "table for the words"),
    option("--corrections", "table for the misspellings and their canonical forms"),
    option(
        "--stop-words",
        "Parquet input of word and language, so that no keyword is corrected to a stop word",
    ),
)
def learn(spark: SparkSession, args: Namespace) -> None:
    """Learn a word segmentation vocabulary and, optionally, spelling corrections, and overwrite their tables."""
    posts = dedupe_posts(read_parquet_checked(spark, args.deliveries, DELIVERY_SCHEMA))
    vocabulary = segmentation.learn_vocabulary(segmentation.extract_clauses(posts))
    Table(spark, args.vocabulary, segmentation.VOCABULARY_SCHEMA).replace(vocabulary)
    if args.corrections:
        lexicon = _load_lexicon_from_args(spark, args) if args.stop_words else Lexicon()
        Table(spark, args.corrections, CORRECTION_SCHEMA).replace(
            learn_corrections(Wording(vocabulary).spaced(posts), lexicon)
        )


@command(
    _DELIVERIES_OPTION,
    _ALERTS_OPTION,
    _STOP_WORDS_OPTION,
    option(
        "--vocabulary",
        "table of learned words, by which to split text that has no spaces",
    ),
    option(
        "--respell",
        "count rare misspellings towards the common spelling",
        action="store_true",
    ),
    options.trend_rules,
    options.significance,
)
def detect(spark: SparkSession, args: Namespace) -> None:
    """Detect trends in delivered posts and overwrite the entire alert table."""
    posts = dedupe_posts(read_parquet_checked(spark, args.deliveries, DELIVERY_SCHEMA))
    if args.vocabulary:
        vocabulary = open_table(spark, args.vocabulary).read()
        clauses = segmentation.extract_clauses(posts)
        posts = segmentation.with_segmented_text(
            posts, segmentation.segment_clauses(clauses, vocabulary)
        )
    alerts_table = LakeTable(spark, args.alerts, LAKE_ALERT_SCHEMA, "window_start")
    lexicon = _load_lexicon_from_args(spark, args)
    rebuild_alerts(
        posts,
        alerts_table,
        lexicon,
        args.rules,
        respell=args.respell,
        significance=args.significance,
    )


@command(
    _DELIVERIES_OPTION,
    _STOP_WORDS_OPTION,
    option(
        "--grace-minutes",
        "the waits to try",
        type=int,
        nargs="+",
        default=GRACE_MINUTES,
    ),
    _OUTPUT_OPTION,
    options.trend_rules,
    options.lateness,
    options.wording,
)
def backtest(spark: SparkSession, args: Namespace) -> None:
    """Count the correct and incorrect provisional alerts that each grace period would yield on delivered posts."""
    posts = get_live_posts(
        read_parquet_checked(spark, args.deliveries, DELIVERY_SCHEMA), args.lateness
    )
    terms = _load_text_models(spark, args).with_terms(
        posts, _load_lexicon_from_args(spark, args), args.rules.longest_phrase
    )
    with cached(terms.select(*TERM_COLUMNS, "ingested_at")) as cached_terms:
        _write_or_show(
            sweep_grace_periods(
                cached_terms, args.rules, "ingested_at", args.grace_minutes
            ).orderBy("grace_minutes"),
            args,
        )


@command(
    _DELIVERIES_OPTION,
    required_option("--stories", "table of each day's stories"),
    _STOP_WORDS_OPTION,
    options.trend_rules,
)
def digest(spark: SparkSession, args: Namespace) -> None:
    """Group trends in delivered posts into ranked stories and overwrite the stories for the affected dates."""
    posts = dedupe_posts(read_parquet_checked(spark, args.deliveries, DELIVERY_SCHEMA))
    publish_digest(
        posts,
        digest_table(spark, args.stories),
        _load_lexicon_from_args(spark, args),
        args.rules,
    )


@command(
    _POSTS_OPTION,
    _ALERTS_OPTION,
    required_option("--start", "first window start to recompute", type=options.moment),
    required_option("--end", "first window start to leave alone", type=options.moment),
    _STOP_WORDS_OPTION,
    options.trend_rules,
    options.wording,
)
def backfill(spark: SparkSession, args: Namespace) -> None:
    """Recompute alerts for a time range from a lake table of posts and overwrite only that range."""
    # Validate first: a mistyped path would read as an empty table and delete the alerts in the range.
    require_columns(
        open_table(spark, args.posts).read(partitions=[]), POST_SCHEMA.names
    )
    posts_table = LakeTable(spark, args.posts, POST_SCHEMA, "created_at")
    alerts_table = LakeTable(spark, args.alerts, LAKE_ALERT_SCHEMA, "window_start")
    backfill_alerts(
        posts_table,
        alerts_table,
        args.period,
        _load_lexicon_from_args(spark, args),
        args.rules,
        _load_text_models(spark, args),
    )


@command(
    _DELIVERIES_OPTION,
    _POSTS_OPTION,
    _QUARANTINE_OPTION,
    option(
        "--before",
        "first day to leave for later; today if not given",
        type=date.fromisoformat,
    ),
)
def load(spark: SparkSession, args: Namespace) -> None:
    """Incrementally load posts into a lake table for each completed day that has not been loaded yet."""
    posts_table = LakeTable(spark, args.posts, DELIVERY_SCHEMA, "created_at")
    quarantine_table = Table(spark, args.quarantine, quarantine_schema(DELIVERY_SCHEMA))
    cutoff_date = args.before or datetime.now(UTC).date()
    load_posts(
        read_parquet_checked(spark, args.deliveries, DELIVERY_SCHEMA),
        posts_table,
        quarantine_table,
        cutoff_date,
    )


@command(
    required_option("--metrics", "Parquet input of monitoring samples"),
    required_option("--panels", "table for the dashboard's points"),
    option("--end", "the last evaluation time; now if not given", type=options.moment),
)
def dashboard(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the dashboard table with the four overview panels for the last hour."""
    samples = read_parquet_checked(spark, args.metrics, METRIC_SAMPLE_SCHEMA)
    view = DashboardView(args.end or datetime.now(UTC))
    Table(spark, args.panels, PANEL_POINT_SCHEMA).replace(
        overview_panels(samples, view)
    )


@command(
    required_option(
        "--samples", "folder where Parquet files of monitoring samples land"
    ),
    required_option(
        "--root", "folder for the served table, the history and the checkpoint"
    ),
    option(
        "--refresh",
        "time between refreshes",
        type=options.duration,
        default=DashboardView.refresh,
    ),
    option(
        "--range",
        "how far back the served points reach",
        type=options.duration,
        default=DashboardView.span,
    ),
    option(
        "--disorder",
        "how long a refresh waits for its samples",
        type=options.duration,
        default="30s",
    ),
    options.running,
)
def watch(spark: SparkSession, args: Namespace) -> None:
    """Keep the four overview panels refreshed from a stream of monitoring samples."""
    samples = FolderTopic(spark, args.samples, METRIC_SAMPLE_SCHEMA).stream(args.limit)
    live_dashboard = LiveDashboard(spark, args.root)
    service = build_dashboard_service(
        samples,
        live_dashboard,
        f"{args.root}/checkpoint",
        args.refresh,
        args.range,
        args.disorder,
    )
    _run_services(args, dashboard=service)


@command(
    required_option(
        "--metrics", "folder in which services have recorded their own counters"
    ),
    _OUTPUT_OPTION,
)
def rates(spark: SparkSession, args: Namespace) -> None:
    """Report service throughput in posts and trends per second."""
    _write_or_show(
        counter_rates(read_recorded_samples(spark, args.metrics)).orderBy(
            "window_start", ascending=False
        ),
        args,
    )


@command(
    required_option(
        "--metrics", "folder in which the processor has recorded its progress"
    ),
    option(
        "--period",
        "length of the periods of arrival time to sum up",
        type=options.duration,
        default="6h",
    ),
    _OUTPUT_OPTION,
)
def progress(spark: SparkSession, args: Namespace) -> None:
    """Report the processor's input volume, rejected records, event-time lag and state size."""
    _write_or_show(
        StreamProgress(spark, args.metrics)
        .report(args.period)
        .orderBy("period_start", ascending=False),
        args,
    )


@command(
    required_option("--samples", "Parquet input of new monitoring samples"),
    required_option(
        "--root", "folder for the tables of raw samples, hourly summaries and runs"
    ),
    option("--at", "the time of this run; now if not given", type=options.moment),
    option(
        "--retention",
        "how long raw samples are kept",
        type=options.duration,
        default=RAW_RETENTION,
    ),
)
def retain(spark: SparkSession, args: Namespace) -> None:
    """Add monitoring samples to the raw table and the hourly rollups, and expire old raw samples."""
    samples = read_parquet_checked(spark, args.samples, METRIC_SAMPLE_SCHEMA)
    MetricStore(spark, args.root, args.retention).run(
        samples, args.at or datetime.now(UTC)
    )


@command(
    _FRAMES_OPTION,
    required_option(
        "--root",
        "folder for the tables of post versions, counts, alerts and alert changes",
    ),
    option(
        "--until",
        "leave loads that end after this time for later; now if not given",
        type=options.moment,
    ),
    _STOP_WORDS_OPTION,
    options.trend_rules,
)
def revise(spark: SparkSession, args: Namespace) -> None:
    """Incrementally apply post edits and deletions to counts and alerts, and log the alert changes."""
    frames = FrameLandingZone(spark, args.frames).read().dropna(subset="relayed_at")
    trend_store = IncrementalTrendStore(
        spark, args.root, _load_lexicon_from_args(spark, args), args.rules
    )
    trend_store.merge(frames, until=args.until or datetime.now(UTC))


@command(_TABLE_OPTION)
def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a table's small files and list the directories it no longer references."""
    table = open_table(spark, args.table)
    maintenance.compact(table)
    for folder in table.unused_folders():
        print(folder)


@command(_TABLE_OPTION, _OUTPUT_OPTION)
def show(spark: SparkSession, args: Namespace) -> None:
    """Print or export a stored table."""
    _write_or_show(open_table(spark, args.table).read(), args)


@command(
    option("name", "one of: %(choices)s", choices=sorted(QUERIES), metavar="name"),
    required_option("--data", "folder of input tables"),
    _OUTPUT_OPTION,
)
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a directory of input tables."""
    _write_or_show(QUERIES[args.name](spark, args.data), args)


def _load_lexicon_from_args(spark: SparkSession, args: Namespace) -> Lexicon:
    return load_lexicon(read_parquet_checked(spark, args.stop_words, STOP_WORD_SCHEMA))


def _load_text_models(spark: SparkSession, args: Namespace) -> Wording:
    """Load the vocabulary and corrections. An invalid table fails here, not in a service's first micro-batch."""

    def read_model_table(path: str | None, columns: list[str]) -> DataFrame | None:
        return open_table(spark, path).read().select(*columns) if path else None

    return Wording(
        read_model_table(args.vocabulary, segmentation.VOCABULARY_SCHEMA.names),
        read_model_table(args.corrections, CORRECTION_SCHEMA.names),
    )


def _run_services(args: Namespace, **services: Service) -> None:
    """Run ``services``, ordered from upstream to downstream, and print a one-line JSON report for each."""
    try:
        if args.every is not None:
            Service.run_continuously(list(services.values()), args.every)
        else:
            for service in services.values():
                run_to_completion = service.drain if args.drain else service.catch_up
                run_to_completion()
    finally:
        for name, service in services.items():
            print(json.dumps({"service": name, **vars(service.report)}))


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(truncate=40)
