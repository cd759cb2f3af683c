"""Find keywords with similar usage, so that variants of the same trend can be merged.

A keyword's contexts are its neighbouring words and the hours in which it occurs. Its profile is a sparse vector
of contexts weighted by pointwise mutual information (PMI). Keywords are compared by cosine similarity of profiles.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    get,
    greatest,
    lit,
    log,
    posexplode_outer,
    shiftright,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from groundswell.functions.times import time_bucket_index
from groundswell.plans.joins import join_summary
from groundswell.plans.ordered import with_running_total
from groundswell.plans.products import top_k_dot_products
from groundswell.plans.ranking import top_k
from groundswell.plans.reuse import (
    materialize,
    materialize_and_measure,
    use_small_tasks,
)
from groundswell.settings import HOUR

_PAIR_KEY = ["keyword", "similar_keyword"]
_PARTNER_COLUMN_NAMES = {name: f"similar_{name}" for name in ("keyword", "tail")}

# First-pass limits: candidates scored per context, and the maximum number of contexts in an eligible profile.
_FIRST_DEPTH = 16
_MAX_SHORT_PROFILE_SIZE = 4


def build_keyword_profiles(
    posts: DataFrame, context_radius: int = 2, min_shared: int = 3
) -> DataFrame:
    """Return one row per ``keyword`` and ``context``, with the keyword's ``uses`` and an L2-normalized ``weight``.

    Words within ``context_radius`` positions count as context. A context must co-occur with the keyword at least
    ``min_shared`` times and have positive PMI. Keywords with fewer than two such contexts get no profile.
    """
    position = col("place")
    neighbours = [
        get("hashed", position + offset)
        for offset in range(-context_radius, context_radius + 1)
        if offset
    ]
    contexts = array(time_bucket_index("created_at", HOUR), *neighbours)
    cooccurrences = (
        posts.withColumn("hashed", transform("terms", lambda term: xxhash64(term)))
        .select(
            "created_at", "hashed", posexplode_outer("terms").alias("place", "keyword")
        )
        .select("keyword", explode(contexts).alias("context"))
        .dropna()
        .groupBy("keyword", "context")
        .count()
    )
    with use_small_tasks(posts.sparkSession):
        pairs, totals = materialize_and_measure(cooccurrences, pairs=F.sum("count"))
    expected_count = (
        col("uses").cast("double") * col("context_uses") / lit(totals["pairs"])
    )
    weighted = (
        pairs.filter(col("count") >= min_shared)
        .transform(
            join_summary,
            pairs.groupBy("keyword").agg(F.sum("count").alias("uses")),
            ["keyword"],
        )
        .transform(
            join_summary,
            pairs.groupBy("context").agg(F.sum("count").alias("context_uses")),
            ["context"],
        )
        .withColumn("weight", sqrt("count") * log(col("count") / expected_count))
        .filter(col("weight") > 0)
    )
    weighted = materialize(weighted.select("keyword", "uses", "context", "weight"))
    norm = sqrt(F.sum(F.pow("weight", 2)))
    norms = weighted.groupBy("keyword").agg(
        count("*").alias("size"), norm.alias("length")
    )
    return join_summary(weighted, norms.filter(col("size") > 1), ["keyword"]).select(
        "keyword", "uses", "context", (col("weight") / col("length")).alias("weight")
    )


def similar_keywords(
    profiles: DataFrame, min_similarity: float = 0.5, top: int = 5
) -> DataFrame:
    """Return each keyword's exact ``top`` nearest neighbours. ``is_commoner`` marks a neighbour to merge into.

    With contexts ordered from rare to common, ``tail`` is the L2 norm of a profile from a given context onward.
    The product of two profiles' tail norms at their first shared context is an upper bound on their similarity.
    The first pass scores each short profile against the keywords with the largest tail norms in its contexts. The
    result is final if the bound cannot beat the k-th best match (the threshold algorithm of Fagin et al., PODS 2001),
    which resolves large groups of identical profiles. All other keywords are compared with every profile by block
    matrix multiplication, which avoids shuffling pairs.
    """
    profiles = materialize(profiles)
    keywords = materialize(profiles.groupBy("keyword", "uses").count())
    short_profile_keys = keywords.filter(
        col("count") <= _MAX_SHORT_PROFILE_SIZE
    ).select("keyword")
    top_matches, unresolved = _match_short_profiles(
        profiles, short_profile_keys, min_similarity, top
    )
    resolved = materialize(
        short_profile_keys.join(unresolved, "keyword", "left_anti").withColumn(
            "is_settled", lit(True)
        )
    )

    # Floating-point rounding depends on summation order, so the k-th best score needs a tolerance as a lower bound.
    lower_bound = greatest(col("similarity") - 1e-8, lit(min_similarity))
    vectors = (
        profiles.groupBy("keyword")
        .agg(collect_list(struct("context", "weight")).alias("entries"))
        .join(top_matches.filter(col("rank") == top), "keyword", "left")
        .join(resolved, "keyword", "left")
        .select(
            "keyword",
            when(col("is_settled").isNull(), lower_bound),
            "entries.context",
            "entries.weight",
        )
        .toDF("key", "floor", "dimensions", "weights")
    )
    remaining_matches = top_k_dot_products(vectors, top).toDF(
        *_PAIR_KEY, "similarity", "rank"
    )
    usage_counts = keywords.select("keyword", "uses")
    is_more_frequent = struct("similar_uses", "keyword") > struct(
        "uses", "similar_keyword"
    )
    return (
        materialize(
            top_matches.join(resolved, "keyword", "left_semi").unionByName(
                remaining_matches
            )
        )
        .join(usage_counts, "keyword")
        .join(usage_counts.toDF("similar_keyword", "similar_uses"), "similar_keyword")
        .select(*_PAIR_KEY, "similarity", is_more_frequent.alias("is_commoner"), "rank")
    )


def _match_short_profiles(
    profiles: DataFrame, query_keys: DataFrame, min_similarity: float, top: int
) -> tuple[DataFrame, DataFrame]:
    """Return the best first-pass matches for ``query_keys``, and the keywords that may still have better matches."""
    entries = materialize(
        _with_tail_norms(profiles).filter(col("tail") >= min_similarity)
    )
    query_entries = entries.join(query_keys, "keyword", "left_semi")
    candidates = entries.join(
        query_entries.select("context").distinct(), "context", "left_semi"
    )
    top_candidates = top_k(
        candidates, ["context"], [desc("tail"), "keyword"], _FIRST_DEPTH + 1, "depth"
    )
    top_candidates = materialize(
        top_candidates.withColumnsRenamed(_PARTNER_COLUMN_NAMES)
    )
    upper_bound = F.round(col("tail") * col("similar_tail"), 9)
    candidate_pairs = query_entries.join(top_candidates, "context").filter(
        upper_bound >= min_similarity
    )
    scored = _cosines(candidate_pairs.filter(col("depth") <= _FIRST_DEPTH), profiles)
    scored = scored.filter(col("similarity") >= min_similarity)
    top_matches = materialize(
        top_k(scored, ["keyword"], [desc("similarity"), "similar_keyword"], top)
    )
    kth_sort_key = _similarity_sort_key(col("similarity")).alias("last_place")
    unresolved = (
        candidate_pairs.filter(col("depth") > _FIRST_DEPTH)
        .join(
            top_matches.filter(col("rank") == top).select("keyword", kth_sort_key),
            "keyword",
            "left",
        )
        .filter(
            coalesce(_similarity_sort_key(upper_bound) < col("last_place"), lit(True))
        )
    )
    return top_matches, unresolved.select("keyword")


def _with_tail_norms(profiles: DataFrame) -> DataFrame:
    most_common_first = -col("count")
    ordered = join_summary(
        profiles, profiles.groupBy("context").count(), ["context"]
    ).withColumns(
        {"place": struct(most_common_first, "context"), "square": F.pow("weight", 2)}
    )
    block = struct(most_common_first, shiftright("context", 56))
    running_totals = with_running_total(
        ordered, ["keyword"], "place", block, "square", "squares"
    )
    return running_totals.select(
        "keyword", "context", F.round(sqrt("squares"), 12).alias("tail")
    )


def _cosines(meetings: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute each candidate pair's full cosine ``similarity`` by joining the short profile to the other on context."""
    weights = profiles.select("keyword", "context", "weight")
    return (
        materialize(
            meetings.select(*_PAIR_KEY).filter("keyword != similar_keyword").distinct()
        )
        .join(weights.toDF("keyword", "context", "one"), "keyword")
        .join(
            weights.toDF("similar_keyword", "context", "other"),
            ["similar_keyword", "context"],
        )
        .groupBy(*_PAIR_KEY)
        .agg(F.round(F.sum(col("one") * col("other")), 9).alias("similarity"))
    )


def _similarity_sort_key(similarity: Column) -> Column:
    """Return an ascending sort key that puts the highest similarity first and breaks ties by ``similar_keyword``."""
    return struct((-similarity).alias("distance"), "similar_keyword")
