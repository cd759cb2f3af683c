"""Incrementally update window counts for added and withdrawn posts, without a full recount."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, struct, zeroifnull

from groundswell.functions.times import floor_time, shift
from groundswell.operators.counts import KEYWORD, keyword_counts
from groundswell.operators.terms import explode_spellings
from groundswell.plans.ranking import sort_prefix
from groundswell.plans.reuse import materialize
from groundswell.plans.windows import explode_time_steps, explode_windows
from groundswell.schemas import COUNT_SCHEMA
from groundswell.session import run_concurrently
from groundswell.settings import Windows

_KEYWORD_WINDOW_KEY = [KEYWORD, "window_start"]


class PostChanges(NamedTuple):
    """Posts from ``with_spellings``, split by change type. An edit is one withdrawn post plus one added post."""

    added: DataFrame
    withdrawn: DataFrame
    kept: DataFrame

    @property
    def existing(self) -> DataFrame:
        return self.kept.unionByName(self.added)


def update_counts_incrementally(
    counts: DataFrame, changes: PostChanges, window_starts: DataFrame, windows: Windows
) -> DataFrame:
    """Update ``counts``, which cover the kept and withdrawn posts, to the ``keyword_counts`` of the existing posts.

    ``window_starts`` holds the ``window_start`` of every affected window. ``counts`` and ``changes`` must be complete
    for these windows; counts for other windows pass through unchanged.

    Occurrence and distinct author counts are both additive across authors. Each delta is therefore the difference of
    two small aggregates, one over the added occurrences and one over the withdrawn, each including their authors'
    unchanged occurrences of the same keyword.
    """
    overlapping_occurrences, spellings = run_concurrently(
        counts.sparkSession,
        lambda: materialize(_find_overlapping_occurrences(changes, windows)),
        lambda: materialize(_recompute_spellings(counts, changes, windows)),
    )

    def count_keywords(changed_posts: DataFrame) -> DataFrame:
        occurrences = explode_spellings(changed_posts).unionByName(
            overlapping_occurrences
        )
        return keyword_counts(occurrences, windows).join(
            window_starts, "window_start", "left_semi"
        )

    def apply_delta(metric: str) -> Column:
        stored, added, withdrawn = (
            zeroifnull(f"{side}.{metric}") for side in ("stored", "came", "went")
        )
        return stored + added - withdrawn

    join_keys = ["_hash", *_KEYWORD_WINDOW_KEY]
    return (
        _pack_counts_by_key(counts, "stored")
        .join(
            _pack_counts_by_key(count_keywords(changes.withdrawn), "went"),
            join_keys,
            "left",
        )
        .join(
            spellings.withColumn("_hash", sort_prefix(*_KEYWORD_WINDOW_KEY)),
            join_keys,
            "left",
        )
        .join(
            _pack_counts_by_key(count_keywords(changes.added), "came"),
            join_keys,
            "full",
        )
        .withColumns(
            {metric: apply_delta(metric) for metric in ("count", "unique_authors")}
        )
        .filter(col("count") != 0)
        .withColumn(
            "keyword", coalesce("keyword", least("stored.keyword", "came.keyword"))
        )
        .withColumn("window_end", shift("window_start", windows.size))
        .select(*COUNT_SCHEMA.names)
    )


def _find_overlapping_occurrences(changes: PostChanges, windows: Windows) -> DataFrame:
    """Return the unchanged occurrences that share an author, keyword and window with an added or withdrawn one."""
    max_offset = windows.size - windows.slide
    author_pane_key = ["author_did", "pane_start"]

    def explode_nearby_panes(df: DataFrame) -> DataFrame:
        return explode_time_steps(
            df,
            "pane_start",
            shift("pane_start", -max_offset),
            shift("pane_start", max_offset),
            windows.slide,
        )

    def get_occurrences(posts: DataFrame, author_panes: DataFrame) -> DataFrame:
        return _with_pane_start(
            explode_spellings(posts.join(author_panes, author_pane_key, "left_semi")),
            windows,
        )

    unchanged = _with_pane_start(changes.kept, windows)
    changed = _with_pane_start(changes.added.unionByName(changes.withdrawn), windows)
    # Few authors have both changed and unchanged posts in one window. Filter to them first to minimize the shuffle.
    shared_panes = materialize(
        unchanged.select(*author_pane_key).intersect(
            explode_nearby_panes(changed.select(*author_pane_key))
        )
    )
    affected_keys = explode_nearby_panes(
        get_occurrences(changed, explode_nearby_panes(shared_panes)).select(
            KEYWORD, *author_pane_key
        )
    ).distinct()
    return (
        get_occurrences(unchanged, shared_panes)
        .join(affected_keys, [KEYWORD, *author_pane_key], "left_semi")
        .drop("pane_start")
    )


def _recompute_spellings(
    counts: DataFrame, changes: PostChanges, windows: Windows
) -> DataFrame:
    """Return the minimum remaining spelling for each count whose stored spelling occurs in a withdrawn post."""
    withdrawn = explode_windows(
        explode_spellings(changes.withdrawn), "created_at", windows
    )
    spellings = materialize(
        withdrawn.select(*_KEYWORD_WINDOW_KEY, "keyword").distinct()
    )
    affected_keys = materialize(
        counts.join(spellings, spellings.columns, "left_semi").select(
            *_KEYWORD_WINDOW_KEY
        )
    )
    last_pane = shift("window_start", windows.size - windows.slide)
    panes = explode_time_steps(
        affected_keys, "pane_start", col("window_start"), last_pane, windows.slide
    )
    occurrences = _with_pane_start(explode_spellings(changes.existing), windows).join(
        panes, [KEYWORD, "pane_start"]
    )
    return (
        occurrences.select(*_KEYWORD_WINDOW_KEY, "keyword")
        .distinct()
        .groupBy(*_KEYWORD_WINDOW_KEY)
        .agg(F.min("keyword").alias("keyword"))
    )


def _pack_counts_by_key(counts: DataFrame, struct_name: str) -> DataFrame:
    values = struct("keyword", "count", "unique_authors")
    return counts.select(
        sort_prefix(*_KEYWORD_WINDOW_KEY).alias("_hash"),
        *_KEYWORD_WINDOW_KEY,
        values.alias(struct_name),
    )


def _with_pane_start(df: DataFrame, windows: Windows) -> DataFrame:
    return df.withColumn("pane_start", floor_time("created_at", windows.slide))
