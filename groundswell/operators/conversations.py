"""Thread, influence and community analysis based on replies and mentions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct, when

from groundswell.functions.times import floor_time
from groundswell.operators.terms import explode_terms, with_mention_terms
from groundswell.plans.communities import find_communities
from groundswell.plans.graphs import symmetrize_edges, resolve_roots, page_rank, relabel
from groundswell.plans.joins import join_summary
from groundswell.plans.reuse import materialize
from groundswell.settings import HOUR


def resolve_thread_roots(posts: DataFrame) -> DataFrame:
    """Resolve each post's thread ``root_uri`` and ``depth``, with no depth limit.

    ``status`` is 'complete' if the root is not a reply, 'orphan' if it replies to a post missing from the
    input, and 'cycle' if the reply chain leads into a cycle, in which case root and depth are null.
    """
    return _resolve_stored_post_roots(materialize(posts.select("uri", "reply_to")))


def summarize_threads(posts: DataFrame, min_posts: int = 2) -> DataFrame:
    """Return the size, depth, breadth and peak hour of each thread."""
    posts = materialize(posts.select("uri", "reply_to", "author_did", "created_at"))
    thread_posts = (
        _resolve_stored_post_roots(posts.select("uri", "reply_to"))
        .filter(col("root_uri").isNotNull())
        .join(posts, "uri")
        .withColumns({"level": col("depth"), "hour": floor_time("created_at", HOUR)})
    )
    # Pre-aggregate by author, level and hour so that a very large thread is spread across all tasks.
    dimensions = ["author_did", "level", "hour"]
    partial_aggs = thread_posts.groupingSets(
        [["root_uri", dim] for dim in dimensions], "root_uri", *dimensions
    ).agg(
        count("*").alias("posts"),
        F.min("depth").alias("least_depth"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
    )
    posts_at_level = when(col("level").isNotNull(), col("posts"))
    peak = F.min(when(col("hour").isNotNull(), struct(-col("posts"), "hour", "posts")))
    return (
        partial_aggs.groupBy("root_uri")
        .agg(
            F.max(when(col("least_depth") == 0, col("author_did"))).alias(
                "root_author_did"
            ),
            F.sum(posts_at_level).alias("posts"),
            count("author_did").alias("unique_authors"),
            F.max("level").alias("max_depth"),
            F.max(posts_at_level).alias("max_breadth"),
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            peak["hour"].alias("peak_hour"),
            peak["posts"].alias("peak_posts"),
        )
        .filter(col("posts") >= min_posts)
    )


def build_interaction_edges(posts: DataFrame) -> DataFrame:
    """Aggregate replies and mentions into weighted, directed edges between accounts, excluding self-loops."""
    source = col("author_did").alias("source_did")
    posts = materialize(
        with_mention_terms(posts).select(
            "uri", source, "created_at", "reply_to", "terms"
        )
    )
    parents = posts.select(
        col("uri").alias("reply_to"), col("source_did").alias("target_did")
    )
    interaction_cols = ["source_did", "target_did", "created_at"]
    replies = posts.join(parents, "reply_to").select(
        *interaction_cols, lit(True).alias("is_reply")
    )
    mentions = explode_terms(posts, "target_did").select(
        *interaction_cols, lit(False).alias("is_reply")
    )
    return (
        replies.unionByName(mentions)
        .filter(col("source_did") != col("target_did"))
        .groupBy("source_did", "target_did")
        .agg(
            count_if("is_reply").alias("replies"),
            count_if(~col("is_reply")).alias("mentions"),
            count("*").alias("weight"),
            F.min("created_at").alias("first_at"),
            F.max("created_at").alias("last_at"),
        )
    )


def to_graph_edges(edges: DataFrame) -> DataFrame:
    """Project interaction edges to the schema expected by the graph algorithms."""
    return edges.select(
        col("source_did").alias("source"), col("target_did").alias("target"), "weight"
    )


def author_influence(edges: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each account's ``influence`` as its weighted PageRank in the interaction graph."""
    return page_rank(to_graph_edges(edges), damping).withColumnsRenamed(
        {"node": "did", "score": "influence"}
    )


def detect_author_communities(edges: DataFrame) -> DataFrame:
    """Assign each account to a ``community``, identified by the DID of the member with the most interactions.

    ``inside_share`` is the fraction of the account's interactions that are within its own community.
    """
    graph = materialize(to_graph_edges(edges))
    memberships = materialize(find_communities(graph)).hint("shuffle_hash")
    account_stats = materialize(
        relabel(symmetrize_edges(graph), "target", memberships)
        .join(memberships.toDF("source", "number"), "source")
        .groupBy(col("source").alias("did"), "number")
        .agg(
            F.sum("weight").alias("interactions"),
            F.sum(
                when(col("target") == col("number"), col("weight")).otherwise(0)
            ).alias("inside"),
        )
    )
    communities = account_stats.groupBy("number").agg(
        F.min(struct(-col("interactions"), "did"))["did"].alias("community"),
        count("*").alias("community_size"),
    )
    return join_summary(account_stats, communities, ["number"]).select(
        "did",
        "community",
        "community_size",
        "interactions",
        (col("inside") / col("interactions")).alias("inside_share"),
    )


def _resolve_stored_post_roots(posts: DataFrame) -> DataFrame:
    is_reply = col("reply_to").isNotNull()
    parents = posts.select(col("uri").alias("parent"))
    # Join only the replies to avoid skew: most posts have a null join key and would land in one partition.
    replies = posts.filter(is_reply).join(
        parents, col("reply_to") == col("parent"), "left"
    )
    parent_links = replies.unionByName(
        posts.filter(~is_reply), allowMissingColumns=True
    ).withColumnRenamed("uri", "node")
    return resolve_roots(
        parent_links, ending=when(is_reply, "orphan").otherwise("complete")
    ).select(
        col("node").alias("uri"),
        coalesce("ending", lit("cycle")).alias("status"),
        col("root").alias("root_uri"),
        "depth",
    )
