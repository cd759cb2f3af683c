"""Incrementally update stored counts and alerts as posts are edited and deleted."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit, struct, when, xxhash64

from groundswell.functions.text import Lexicon
from groundswell.functions.times import floor_time, shift
from groundswell.jobs.loads import (
    POST_CHANGE_SCHEMA,
    iter_arrival_batches,
    extract_post_changes,
)
from groundswell.operators.recounts import PostChanges, update_counts_incrementally
from groundswell.operators.terms import with_spelled_terms, with_spellings
from groundswell.operators.trends import score_count_growth, detect_trends
from groundswell.operators.validation import validate_alerts, validate_counts
from groundswell.plans.ranking import first_per_key
from groundswell.plans.reuse import materialize, short_lived_steps
from groundswell.plans.windows import explode_time_steps, explode_comparison_windows
from groundswell.schemas import (
    ALERT_SCHEMA,
    COUNT_SCHEMA,
    DOUBLE,
    LONG,
    STRING,
    STRING_ARRAY,
    TIMESTAMP,
    record,
)
from groundswell.session import run_concurrently, session_settings, get_unset_defaults
from groundswell.settings import HOUR, TrendRules
from groundswell.sources.keyed import BucketedTable, UpsertTable
from groundswell.sources.lake import HourlyTable, LakeTable
from groundswell.sources.table import LoadId

_ALERT_METRICS_SCHEMA = record(
    frequency=LONG,
    unique_authors=LONG,
    growth_rate=DOUBLE,
    confidence_score=DOUBLE,
    rank=LONG,
)
ALERT_CHANGE_SCHEMA = record(
    record(load_start=TIMESTAMP, window_start=TIMESTAMP, keyword=STRING, change=STRING),
    _ALERT_METRICS_SCHEMA,
)

# Index entry pointing to the latest change for a URI. created_at is null after a delete.
_VERSION_REF_SCHEMA = record(uri=STRING, frame_seq=LONG, created_at=TIMESTAMP)

# Each version is stored with its tokens and the name of the load that wrote it.
_POST_VERSION_SCHEMA = record(
    POST_CHANGE_SCHEMA, spellings=STRING_ARRAY, keywords=STRING_ARRAY, load=STRING
)
_COUNT_INPUT_COLUMNS = ("uri", "author_did", "created_at", "spellings", "keywords")

# Late changes create many small files. Spark's default 4 MB open cost would pack the large files into too few tasks.
_LOW_FILE_OPEN_COST_CONF = {"spark.sql.files.openCostInBytes": str(64 << 10)}


class IncrementalTrendStore:
    """Tables under ``root`` for post ``versions``, current ``counts`` and ``alerts``, and an alert change ``log``.

    Versions are partitioned by event hour, and a tombstone goes in the same partition as the version it retracts.
    A load therefore updates only the affected windows, reading posts and rewriting counts for just those hours.
    Alerts are low-volume and are partitioned by date.

    On a busy feed, a load affects nearly every earlier window. To limit the cost, each version is tokenized once
    on ingestion, counts are adjusted for added and retracted posts, and keywords are ranked from those counts.
    Always use the same lexicon and window configuration for a given ``root``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        lexicon: Lexicon,
        rules: TrendRules = TrendRules(),
    ) -> None:
        self.lexicon = lexicon
        self.rules = rules
        self.versions = HourlyTable(
            spark, f"{root}/post_versions", _POST_VERSION_SCHEMA, "created_at"
        )
        self.counts = HourlyTable(spark, f"{root}/counts", COUNT_SCHEMA, "window_start")
        self.alerts = LakeTable(spark, f"{root}/alerts", ALERT_SCHEMA, "window_start")
        self.log = LakeTable(
            spark, f"{root}/alert_changes", ALERT_CHANGE_SCHEMA, "load_start"
        )
        uri_index = BucketedTable(
            spark, f"{root}/_index/uri", _VERSION_REF_SCHEMA, "uri"
        )
        self._decisions = UpsertTable(uri_index, ["uri"], [desc("frame_seq")])

    def merge(
        self,
        frames: DataFrame,
        every: timedelta = 6 * HOUR,
        until: datetime | None = None,
    ) -> None:
        """Apply ``frames`` idempotently in batches of length ``every``, deferring any that end after ``until``."""
        spark = frames.sparkSession
        loads = [
            (LoadId(f"{every} from {ts}", 0), ts, batch)
            for ts, batch in iter_arrival_batches(frames, "relayed_at", every)
        ]
        # Resume an interrupted load first, because the next load applies its deltas to the resulting counts.
        for load, start, batch in sorted(
            loads, key=lambda entry: not self.versions.has_taken(entry[0])
        ):
            if (
                until is None or start + every <= until
            ) and not self._decisions.table.has_taken(load):
                with short_lived_steps(spark), session_settings(
                    spark, get_unset_defaults(spark, _LOW_FILE_OPEN_COST_CONF)
                ):
                    self._apply(batch, start, load)

    def _apply(self, frames: DataFrame, start: datetime, load: LoadId) -> None:
        # A load's frames are concentrated in a few files, so rebalance them before the expensive parsing step.
        incoming = materialize(
            first_per_key(
                extract_post_changes(frames.hint("rebalance")),
                ["uri"],
                [desc("frame_seq")],
            )
        )
        changes = materialize(
            incoming.join(
                self._decisions.look_up(incoming).toDF(
                    "uri", "earlier_seq", "earlier_time"
                ),
                "uri",
                "left",
            )
            .filter(
                col("earlier_seq").isNull() | (col("frame_seq") > col("earlier_seq"))
            )
            .withColumn("created_at", when(col("op") != "delete", col("created_at")))
        )
        versions = _build_versions_and_tombstones(changes)
        panes = versions.select(
            floor_time("created_at", self.rules.windows.slide).alias("pane_start")
        )
        affected_windows = (
            explode_comparison_windows(panes, "pane_start", self.rules.windows)
            .select("window_start")
            .distinct()
        )
        tokenized = with_spellings(versions, self.lexicon).withColumn(
            "load", lit(load.writer)
        )
        spark = frames.sparkSession
        windows, _ = run_concurrently(
            spark,
            lambda: materialize(affected_windows),
            lambda: self.versions.append(tokenized, load),
        )
        posts = self._revision(windows, load)
        if not self.counts.has_taken(load):
            self._recount(posts, windows, load)
        self._detect(posts.existing, windows, start, load)
        # Commit the URI index last so that retrying an interrupted load computes the same changes.
        self._decisions.update(changes, load)

    def _revision(self, windows: DataFrame, load: LoadId) -> PostChanges:
        """Return the posts ``load`` added, retracted or left unchanged in the hours of ``windows`` and their baselines."""
        size = self.rules.windows.size
        slide = self.rules.windows.slide
        first_pane = shift("window_start", -size)
        last_pane = shift("window_start", size - slide)
        hours = self.versions.partitions_of(
            explode_time_steps(windows, "created_at", first_pane, last_pane, slide)
        )
        stored = self.versions.read(hours).withColumn("uri_hash", xxhash64("uri"))
        is_new = col("load") == load.writer
        is_tombstone = col("op") == "delete"
        version_key = ["frame_seq", "uri_hash"]
        tombstones = materialize(
            stored.filter(is_tombstone).select(*version_key, "load")
        )
        prior_versions = stored.filter(~is_tombstone & ~is_new)
        return PostChanges(
            added=stored.filter(~is_tombstone & is_new).select(*_COUNT_INPUT_COLUMNS),
            withdrawn=materialize(
                prior_versions.join(
                    tombstones.filter(is_new), version_key, "left_semi"
                ).select(*_COUNT_INPUT_COLUMNS)
            ),
            kept=prior_versions.join(tombstones, version_key, "left_anti").select(
                *_COUNT_INPUT_COLUMNS
            ),
        )

    def _recount(self, posts: PostChanges, windows: DataFrame, load: LoadId) -> None:
        hours = self.counts.partitions_of(windows)
        counts = update_counts_incrementally(
            self.counts.read(hours), posts, windows, self.rules.windows
        )
        self.counts.replace(validate_counts(counts, "raise"), hours, load)

    def _stored_growth(self, windows: DataFrame) -> DataFrame:
        comparison_windows = windows.union(
            windows.select(shift("window_start", -self.rules.windows.size))
        )
        growth = score_count_growth(
            self.counts.read(self.counts.partitions_of(comparison_windows))
        )
        return growth.join(windows, "window_start", "left_semi")

    def _detect(
        self, posts: DataFrame, windows: DataFrame, start: datetime, load: LoadId
    ) -> None:
        before = self.alerts.read(self.alerts.partitions_of(windows)).join(
            windows, "window_start", "left_semi"
        )
        # Phrase counts are not stored, so growth must be computed from the posts when phrases are enabled.
        growth = (
            self._stored_growth(windows) if self.rules.longest_phrase == 1 else None
        )
        posts = with_spelled_terms(posts, self.rules.longest_phrase)
        after = detect_trends(posts, self.rules, growth=growth).join(
            windows, "window_start", "left_semi"
        )
        after = materialize(validate_alerts(after, "raise"))
        # Commit the change log first, before the alerts it diffs against are overwritten.
        self.log.append(
            _diff_alerts(before, after).withColumn("load_start", lit(start)), load
        )
        self.alerts.replace_instants(after, windows, load)


def _build_versions_and_tombstones(changes: DataFrame) -> DataFrame:
    """Return each change's new version, plus a tombstone with the sequence number and time of the superseded one."""
    tombstones = changes.selectExpr(
        "uri",
        "earlier_seq AS frame_seq",
        "earlier_time AS created_at",
        "'delete' AS op",
    )
    return changes.unionByName(tombstones, allowMissingColumns=True).dropna(
        subset="created_at"
    )


def _diff_alerts(before: DataFrame, after: DataFrame) -> DataFrame:
    join_keys = ["window_start", "keyword"]
    metrics = struct("frequency", "unique_authors", "growth_rate", "rank")
    change_type = (
        when(col("before").isNull(), "added")
        .when(col("rank").isNull(), "retracted")
        .when(col("before") != metrics, "revised")
    )
    joined = after.join(
        before.select(*join_keys, metrics.alias("before")), join_keys, "full"
    )
    return joined.withColumn("change", change_type).dropna(subset="change")
