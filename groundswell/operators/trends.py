"""Trend detection: compare each sliding window with the previous one and rank the rising terms.

The operators take posts with a ``terms`` array (see ``operators.terms``), so the same code finds
trending keywords, phrases, hashtags and accounts, in batch and in the streaming services.
"""

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    dense_rank,
    desc,
    explode,
    flatten,
    greatest,
    lag,
    lit,
    pmod,
    row_number,
    sort_array,
    unix_micros,
    when,
)

from groundswell.functions.scores import confidence_score, growth_rate
from groundswell.functions.times import (
    in_period,
    floor_time,
    micros,
    micros_between,
    shift,
    time_bucket_index,
)
from groundswell.operators.terms import explode_terms
from groundswell.plans.ranking import collect_smallest_values, sort_prefix, top_k
from groundswell.plans.reuse import cached, materialize
from groundswell.plans.windows import (
    explode_time_steps,
    explode_comparison_windows,
    explode_windows,
)
from groundswell.schemas import ALERT_SCHEMA
from groundswell.settings import Period, TrendRules, Windows


def detect_trends(
    posts: DataFrame,
    rules: TrendRules,
    by: Sequence[str] = (),
    starting: Period | None = None,
    growth: DataFrame | None = None,
) -> DataFrame:
    """Return the ranked alerts for each window, grouped by the non-null columns ``by``.

    ``starting`` keeps only the windows that start in that period.

    Exact author counts and sample posts are expensive, so they are computed last. The first pass shuffles
    only aggregates and selects the few candidates per window that can reach the top; the second joins them
    back to their posts. The first pass runs eagerly, and ``posts`` is worth caching until the second is done.

    A caller that already has the window counts of ``posts`` can pass their ``score_count_growth`` as ``growth``.
    The first pass then does not scan ``posts``, and the second only collects samples.
    """
    if growth is None:
        return _detect(posts, rules, by, starting)
    trends = _filter_rising(growth, rules, starting).filter(
        col("unique_authors") >= rules.min_authors
    )
    alerts = materialize(rank_trends(trends, rules.top, [*by, "window_start"]))
    return _with_samples(alerts, posts, rules, by).select(*by, *ALERT_SCHEMA.names)


def compute_provisional_trends(
    posts: DataFrame,
    rules: TrendRules,
    arrived_at: str,
    grace: timedelta,
    starting: Period | None = None,
    panes: DataFrame | None = None,
) -> DataFrame:
    """Return each window's alerts as of ``grace`` after its end, using only the posts that arrived before then.

    A post that is late for one window still counts toward later windows, including their previous-window counts.
    Calls with different grace periods can share ``panes`` from ``count_panes_by_arrival`` to avoid recounting posts.
    """
    slide = rules.windows.slide
    first_window = {
        "first_window": shift(
            floor_time(shift(arrived_at, -grace - rules.windows.size), slide), slide
        )
    }
    panes = None if panes is None else panes.withColumns(first_window)
    return _detect(
        posts.withColumns(first_window), rules, (), starting, "first_window", panes
    )


def count_panes_by_arrival(
    posts: DataFrame, rules: TrendRules, arrived_at: str, graces: Sequence[timedelta]
) -> DataFrame:
    """Return the pane counts that can affect an alert, bucketed by arrival time as finely as ``graces`` require.

    Grace periods must be non-negative, so a post that arrives before its pane ends is on time for every window.
    """
    slide = rules.windows.slide
    step = timedelta(microseconds=math.gcd(*map(micros, [slide, *graces])))
    arrival_bucket = greatest(
        floor_time(arrived_at, step),
        shift(floor_time("created_at", slide), slide - step),
    )
    panes = pane_counts(
        posts.withColumn("_arrival", arrival_bucket), slide, ["_arrival"]
    )
    pruned_panes = _prune_and_repartition_panes(
        panes, rules.windows, (), rules.min_frequency
    )
    return materialize(
        pruned_panes.select(*panes.columns).withColumnRenamed("_arrival", arrived_at)
    )


def calibrated_trends(
    posts: DataFrame, discoveries: DataFrame, rules: TrendRules
) -> DataFrame:
    """Build full alerts from the ``discoveries`` of ``significance.find_significant_keywords`` over the same windows.

    Their ``confidence_score`` is one minus the ``q_value``, and they rank by ``p_value``, then by frequency. The
    significance test replaces the growth and confidence thresholds, so a burst stays an alert while it is far above its
    baseline, even if it has stopped growing. The other ``rules`` still apply. The false discovery rate is controlled
    over all discoveries; it is not guaranteed for the subset that these rules select.
    """
    pane = rules.windows.slide
    alert_keys = ["window_start", "window_end", "keyword"]
    significant = materialize(
        discoveries.select(*alert_keys, "confidence_score", "p_value", "q_value")
    )
    panes = pane_counts(posts, pane).join(
        significant.select("keyword"), "keyword", "left_semi"
    )
    growth = term_growth(
        panes, rules.windows, min_frequency=rules.min_frequency
    ).filter(is_warmed_up(rules))
    candidates = materialize(
        growth.select(*alert_keys, "frequency", "growth_rate").join(
            significant, alert_keys
        )
    )
    trends = _with_authors_and_samples(
        join_alerts_to_posts(candidates, posts, pane), candidates.columns, rules.samples
    )
    trends = trends.filter(col("unique_authors") >= rules.min_authors)
    ranked = top_k(
        trends, ["window_start"], ["p_value", desc("frequency"), "keyword"], rules.top
    )
    return ranked.select(*ALERT_SCHEMA.names, "p_value", "q_value")


def pane_counts(posts: DataFrame, pane: timedelta, by: Sequence[str] = ()) -> DataFrame:
    """Count occurrences per ``keyword`` and ``pane_start``. Pane counts can be summed into window counts.

    ``author_bits`` is a 64-bit bitmap with each author hashed to one bit. Hashes may collide, so the number
    of set bits is a lower bound on distinct authors that costs no more to aggregate than a sum.
    """
    author_bit = call_function(
        "shiftleft", lit(1).cast("long"), pmod(F.hash("author_did"), lit(64))
    )
    return (
        explode_terms(
            posts.withColumns(
                {"pane_start": floor_time("created_at", pane), "author_bit": author_bit}
            )
        )
        .groupBy(*by, "keyword", "pane_start")
        .agg(count("*").alias("occurrences"), bit_or("author_bit").alias("author_bits"))
    )


def term_growth(
    panes: DataFrame,
    windows: Windows,
    by: Sequence[str] = (),
    min_frequency: int = 1,
    counted_from: str | None = None,
) -> DataFrame:
    """Score each term against the adjacent earlier window, in every window where it reaches ``min_frequency``.

    ``counted_from`` may name a column holding the earliest window start that a row of ``panes`` counts toward.
    """
    is_current = col("is_current")
    return (
        explode_comparison_windows(
            _prune_and_repartition_panes(panes, windows, by, min_frequency),
            "pane_start",
            windows,
        )
        .filter(_is_counted(counted_from))
        .groupBy(*by, "keyword", "window_start")
        .agg(
            F.sum(when(is_current, col("occurrences")).otherwise(0)).alias("frequency"),
            F.sum(when(~is_current, col("occurrences")).otherwise(0)).alias(
                "previous_frequency"
            ),
            bit_count(bit_or(when(is_current, col("author_bits")))).alias(
                "authors_at_least"
            ),
        )
        .filter(col("frequency") >= max(min_frequency, 1))
        .withColumn("window_end", shift("window_start", windows.size))
        .transform(with_scores)
    )


def score_count_growth(counts: DataFrame) -> DataFrame:
    """Score ``keyword_counts`` against the adjacent earlier window, keeping their exact ``unique_authors``."""

    def select_with_join_keys(start_col: str, *value_exprs: str) -> DataFrame:
        df = counts.selectExpr(
            "normalized_keyword AS keyword",
            f"{start_col} AS window_start",
            *value_exprs,
        )
        return df.withColumn("_hash", sort_prefix("keyword", "window_start"))

    return with_scores(
        select_with_join_keys(
            "window_start", "window_end", "count AS frequency", "unique_authors"
        )
        .join(
            select_with_join_keys("window_end", "count AS previous_frequency"),
            ["_hash", "keyword", "window_start"],
            "left",
        )
        .fillna({"previous_frequency": 0})
        .drop("_hash")
    )


def with_scores(counts: DataFrame) -> DataFrame:
    """Add ``growth_rate`` and ``confidence_score`` from ``frequency`` and ``previous_frequency``."""
    current = col("frequency")
    previous = col("previous_frequency")
    return counts.withColumns(
        {
            "growth_rate": growth_rate(current, previous),
            "confidence_score": confidence_score(current, previous),
        }
    )


def with_previous_frequency(counts: DataFrame) -> DataFrame:
    """Add each keyword's ``frequency`` in the window of equal length that ends where this one starts."""
    length = micros_between("window_start", "window_end")
    # Windows of the same length and phase cannot overlap, so partitions stay small even for a hot keyword.
    window_spec = Window.partitionBy("keyword", "_length", "_phase").orderBy(
        "window_start"
    )
    is_adjacent = lag("window_end").over(window_spec) == col("window_start")
    return (
        counts.withColumns(
            {"_length": length, "_phase": pmod(unix_micros("window_start"), length)}
        )
        .withColumn(
            "previous_frequency",
            when(is_adjacent, lag("frequency").over(window_spec)).otherwise(0),
        )
        .drop("_length", "_phase")
    )


def is_rising(rules: TrendRules) -> Column:
    """Return whether a scored count meets the frequency, growth and confidence thresholds."""
    return (
        (col("frequency") >= rules.min_frequency)
        & (col("growth_rate") >= rules.min_growth)
        & (col("confidence_score") >= rules.min_confidence)
    )


def is_warmed_up(rules: TrendRules) -> Column:
    """Return whether the previous window was observed from its start."""
    if rules.observed_from is None:
        return lit(True)
    return col("window_start") >= shift(lit(rules.observed_from), rules.windows.size)


def rank_trends(
    trends: DataFrame, top: int, partition_cols: Sequence[str] = ("window_start",)
) -> DataFrame:
    """Return the ``top`` trends per partition with their ``rank``, ordered by confidence, then frequency."""
    return top_k(
        trends,
        partition_cols,
        [desc("confidence_score"), desc("frequency"), "keyword"],
        top,
    )


def alert_sequence_number(rules: TrendRules) -> Column:
    """Return a unique sequence number for each alert, increasing by window and then by rank."""
    return time_bucket_index("window_start", rules.windows.slide) * rules.top + col(
        "rank"
    )


def join_alerts_to_posts(
    alerts: DataFrame, posts: DataFrame, pane: timedelta, by: Sequence[str] = ()
) -> DataFrame:
    """Join each alert to the posts in its window that contain its keyword, keeping the columns of both."""
    return _join_alerts_to_occurrences(
        alerts, explode_terms(posts, once_per_post=True), pane, by
    )


def detect_trends_by_authors(posts: DataFrame, rules: TrendRules) -> DataFrame:
    """Detect trends in distinct authors per term, which spam and repetition by a few accounts cannot inflate."""
    counts = (
        explode_windows(explode_terms(posts), "created_at", rules.windows)
        .groupBy("keyword", "window_start")
        .agg(count_distinct("author_did").alias("frequency"))
        .withColumns(
            {
                "window_end": shift("window_start", rules.windows.size),
                "unique_authors": col("frequency"),
            }
        )
    )
    return detect_trends_from_counts(counts, rules).select(
        "keyword",
        "window_start",
        "window_end",
        "unique_authors",
        col("previous_frequency").alias("previous_authors"),
        "growth_rate",
        "confidence_score",
        "rank",
    )


def detect_trends_from_counts(counts: DataFrame, rules: TrendRules) -> DataFrame:
    """Score and rank pre-aggregated counts: one ``frequency`` and ``unique_authors`` per keyword and window.

    The windows may be of any length, and each (``window_start``, ``window_end``) pair is ranked separately.
    """
    scored = with_scores(with_previous_frequency(counts))
    has_min_authors = col("unique_authors") >= rules.min_authors
    trends = scored.filter(is_rising(rules) & is_warmed_up(rules) & has_min_authors)
    return rank_trends(trends, rules.top, ["window_start", "window_end"])


def _detect(
    posts: DataFrame,
    rules: TrendRules,
    by: Sequence[str],
    starting: Period | None,
    counted_from: str | None = None,
    panes: DataFrame | None = None,
) -> DataFrame:
    pane = rules.windows.slide
    if panes is None:
        panes = pane_counts(posts, pane, [*by, counted_from] if counted_from else by)
    growth = term_growth(panes, rules.windows, by, rules.min_frequency, counted_from)
    candidates = _select_top_candidates(
        _filter_rising(growth, rules, starting), rules, by
    )
    alert_posts = _join_alerts_to_occurrences(
        candidates, explode_terms(posts, once_per_post=True), pane, by
    ).filter(_is_counted(counted_from))
    trends = with_scores(
        _with_authors_and_samples(alert_posts, candidates.columns, rules.samples)
    )
    trends = trends.filter(col("unique_authors") >= rules.min_authors)
    return rank_trends(trends, rules.top, [*by, "window_start"]).select(
        *by, *ALERT_SCHEMA.names
    )


def _filter_rising(
    growth: DataFrame, rules: TrendRules, starting: Period | None
) -> DataFrame:
    rising = growth.filter(is_rising(rules) & is_warmed_up(rules))
    return (
        rising
        if starting is None
        else rising.filter(in_period("window_start", starting))
    )


def _is_counted(counted_from: str | None) -> Column:
    return col("window_start") >= col(counted_from) if counted_from else lit(True)


def _prune_and_repartition_panes(
    panes: DataFrame, windows: Windows, by: Sequence[str], min_frequency: int
) -> DataFrame:
    """Partition panes by term before they are exploded into windows. Even a hot term has only one row per pane.

    Most terms are rare, so most panes cannot affect a window that reaches ``min_frequency`` and are pruned.
    """
    if min_frequency <= 1:
        return panes.repartition(*by, "keyword")
    window_spec = Window.partitionBy(*by, "keyword").orderBy(
        time_bucket_index("pane_start", windows.slide)
    )
    rolling_sum = F.sum("occurrences").over(
        window_spec.rangeBetween(1 - windows.panes, 2 * windows.panes - 1)
    )
    return panes.withColumn("nearby", rolling_sum).filter(
        col("nearby") >= min_frequency
    )


def _join_alerts_to_occurrences(
    alerts: DataFrame, uses: DataFrame, pane: timedelta, by: Sequence[str]
) -> DataFrame:
    """Join alerts to the occurrences of their keywords. Exploding the windows into panes makes it an equi-join."""
    panes = explode_time_steps(
        alerts, "pane_start", col("window_start"), shift("window_end", -pane), pane
    )
    uses = uses.withColumn("pane_start", floor_time("created_at", pane))
    return uses.join(panes, [*by, "keyword", "pane_start"]).drop("pane_start")


def _select_top_candidates(
    rising: DataFrame, rules: TrendRules, by: Sequence[str]
) -> DataFrame:
    """Select the top terms known to meet ``min_authors``, plus the unconfirmed terms that could outrank them."""
    partition_cols = [*by, "window_start"]
    unconfirmed_keyword = when(
        col("authors_at_least") < rules.min_authors, col("keyword")
    )
    with cached(
        rank_trends(
            rising.withColumn("doubtful", unconfirmed_keyword),
            rules.top,
            [*partition_cols, "doubtful"],
        )
    ) as ranked:
        cutoffs = ranked.filter(col("doubtful").isNull() & (col("rank") == rules.top))
        return materialize(
            ranked.join(
                cutoffs.select(*partition_cols, col("confidence_score").alias("bar")),
                partition_cols,
                "left",
            )
            .filter(col("confidence_score") >= coalesce("bar", lit(0.0)))
            .select(
                "window_start",
                "window_end",
                *by,
                "keyword",
                "frequency",
                "previous_frequency",
            )
        )


def _with_samples(
    alerts: DataFrame, posts: DataFrame, rules: TrendRules, by: Sequence[str]
) -> DataFrame:
    """Add ``sample_posts`` to each alert. Occurrences are limited per pane before the join fan-out or a shuffle."""
    slide = rules.windows.slide
    pane_keys = [*by, "keyword", "pane_start"]
    panes = explode_time_steps(
        alerts, "pane_start", col("window_start"), shift("window_end", -slide), slide
    )
    occurrences = explode_terms(
        posts.withColumn("pane_start", floor_time("created_at", slide))
    ).join(panes, pane_keys, "left_semi")
    hashed = occurrences.withColumn("_hash", sort_prefix(*pane_keys))
    pane_samples = collect_smallest_values(
        hashed, ["_hash", *pane_keys], "uri", rules.samples, "uris"
    )
    samples = F.slice(
        sort_array(array_distinct(flatten(collect_list("uris")))), 1, rules.samples
    )
    return (
        pane_samples.join(panes, pane_keys)
        .groupBy(*alerts.columns)
        .agg(samples.alias("sample_posts"))
    )


def _with_authors_and_samples(
    alert_posts: DataFrame, alert_cols: Sequence[str], samples: int
) -> DataFrame:
    """Compute each alert's ``unique_authors`` and ``sample_posts`` in one pass over its matching posts.

    Each post goes into its author's group and an all-authors group (null author). Both are limited before the shuffle.
    """
    window_spec = Window.partitionBy(*alert_cols, "author_did").orderBy("uri")
    is_author_row = col("author_did").isNotNull()
    return (
        alert_posts.select(
            *alert_cols,
            "uri",
            explode(array("author_did", lit(None))).alias("author_did"),
        )
        .withColumns(
            {
                "place": dense_rank().over(window_spec),
                "number": row_number().over(window_spec),
            }
        )
        .filter(col("place") <= samples)
        .groupBy(*alert_cols)
        .agg(
            count_if(is_author_row & (col("number") == 1)).alias("unique_authors"),
            sort_array(collect_set(when(~is_author_row, col("uri")))).alias(
                "sample_posts"
            ),
        )
    )
