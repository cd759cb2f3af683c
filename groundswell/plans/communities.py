"""Community detection on a weighted graph, using the Louvain method (Blondel et al., J. Stat. Mech. 2008).

Nodes move to the neighbouring community with the largest modularity gain; then communities become the nodes
of a smaller graph, and the process repeats. Modularity discounts the edge weight expected from a node's
weighted degree, so a highly connected hub does not merge the whole graph into one community.
"""

import itertools
import logging
import math
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from groundswell.plans.graphs import symmetrize_edges, relabel
from groundswell.plans.joins import join_summary
from groundswell.plans.reuse import cached, materialize, materialize_and_measure

log = logging.getLogger(__name__)

_EPSILON = 1e-12
_SAMPLING_BUCKETS = 1 << 40
_MIN_LINKS_PER_TASK = 20_000
_MAX_LINKS_PER_TASK = 1_000_000


class _Assignment(NamedTuple):
    """A community assignment: ``nodes`` with their current ``community`` and best candidate community (``choice``).

    ``on_offer`` is the sum of the modularity gains of each node's best move, evaluated independently.
    """

    nodes: DataFrame
    modularity: float
    on_offer: float


def find_communities(edges: DataFrame, min_gain: float = 0.002) -> DataFrame:
    """Assign a numeric ``community`` ID to each ``node`` of the (``source``, ``target``, ``weight``) edges.

    Edges are treated as undirected. Moves are accepted only if modularity increases, and the search stops when
    the gains of all nodes' best moves sum to less than ``min_gain``. The result is deterministic.
    """
    if min_gain <= 0:
        raise ValueError("min_gain must be above 0")
    edges = symmetrize_edges(edges.select("source", "target", "weight"))
    edges, metrics = materialize_and_measure(edges, all=F.sum("weight"))
    membership = (
        edges.select(col("source").alias("node"))
        .distinct()
        .withColumn("community", xxhash64("node"))
    )
    links = _sum_edge_weights(
        edges.withColumns(
            {endpoint: xxhash64(endpoint) for endpoint in ("source", "target")}
        )
    )
    while (
        metrics["all"]
        and (labels := _move_nodes(links, float(metrics["all"]), min_gain)) is not None
    ):
        labels = labels.hint("shuffle_hash")
        membership = relabel(membership, "community", labels)
        links = _sum_edge_weights(
            relabel(relabel(links, "source", labels), "target", labels)
        )
    return membership


def _sum_edge_weights(links: DataFrame) -> DataFrame:
    return materialize(
        links.groupBy("source", "target").agg(F.sum("weight").alias("weight"))
    )


def _move_nodes(links: DataFrame, total: float, min_gain: float) -> DataFrame | None:
    """Run the local moving phase, starting from singleton communities.

    Return the (``node``, ``community``) pairs, or None if the initial assignment has already converged.
    """
    is_self_loop = col("source") == col("target")
    singletons = links.groupBy(col("source").alias("node")).agg(
        F.sum("weight").alias("strength"),
        F.sum(when(is_self_loop, col("weight")).otherwise(0)).alias("inner"),
        count("*").alias("degree"),
    )
    # Each hub has enough links to fill a task, so there are fewer hubs than tasks.
    hubs = collect_list(when(col("degree") > _MAX_LINKS_PER_TASK, col("node")))
    singletons, metrics = materialize_and_measure(
        singletons.withColumn("community", col("node")), all=F.sum("degree"), hubs=hubs
    )
    strengths = singletons.select(col("node").alias("source"), "strength").hint(
        "shuffle_hash"
    )
    parallelism = min(
        links.sparkSession.sparkContext.defaultParallelism,
        math.ceil(metrics["all"] / _MIN_LINKS_PER_TASK),
    )
    num_partitions = max(parallelism, math.ceil(metrics["all"] / _MAX_LINKS_PER_TASK))
    shards = when(col("target").isin(list(metrics["hubs"])), num_partitions).otherwise(
        1
    )
    links = (
        links.filter(~is_self_loop)
        .join(strengths, "source")
        .withColumn("shard", pmod(F.hash("source"), shards))
    )
    with cached(
        materialize(links).repartition(num_partitions, "target", "shard")
    ) as links:
        # The planner only knows the partitioning of a cached DataFrame once the cache is populated.
        links.count()
        return _run_sweeps(
            partial(_evaluate_assignment, links, shards, total), singletons, min_gain
        )


def _run_sweeps(
    evaluate: Callable[[DataFrame], _Assignment], singletons: DataFrame, min_gain: float
) -> DataFrame | None:
    initial = best = evaluate(singletons)
    # Moving all nodes at once would make neighbours oscillate between communities, so move half,
    # and fewer after a sweep that lowers modularity.
    move_fraction = 1 / 2
    for sweep in itertools.count():
        if best.on_offer < min_gain:
            return None if best is initial else best.nodes.select("node", "community")
        is_sampled = (
            pmod(xxhash64(lit(sweep), "node"), lit(_SAMPLING_BUCKETS))
            < move_fraction * _SAMPLING_BUCKETS
        )
        reassigned = best.nodes.withColumn(
            "community", when(is_sampled, col("choice")).otherwise(col("community"))
        )
        candidate = evaluate(reassigned)
        if candidate.modularity > best.modularity + _EPSILON:
            best, move_fraction = candidate, 1 / 2
            log.info("modularity is %.4f", best.modularity)
        elif candidate.modularity < best.modularity - _EPSILON:
            move_fraction /= 2


def _evaluate_assignment(
    links: DataFrame, shards: Column, total: float, placed: DataFrame
) -> _Assignment:
    """Compute the modularity of the assignment ``placed`` and each node's best community in one pass.

    A broadcast join would collect all nodes on the driver at every sweep. Instead ``links`` keeps its partitioning,
    and each node is replicated to the ``shards`` that hold its incoming links. Only one such join is needed: links
    already carry their source's ``strength``, and the join adds both the target's community and its volume.
    """
    volumes = (
        placed.groupBy("community")
        .agg(F.sum("strength").alias("volume"))
        .hint("shuffle_hash")
    )
    placed = materialize(
        join_summary(
            placed.select("node", "strength", "inner", "community"),
            volumes,
            ["community"],
        )
    )
    shard = explode(sequence(lit(0), shards - 1)).alias("shard")
    targets = placed.select(col("node").alias("target"), "community", "volume").select(
        "*", shard
    )
    # Only the row for the node's current community has a non-null ``inner``.
    is_current_community = col("own_inner").isNotNull()
    volume_without_node = col("volume") - when(
        is_current_community, col("strength")
    ).otherwise(0)
    gain = (col("weight") - col("strength") / total * volume_without_node) / total
    nodes, metrics = materialize_and_measure(
        links.join(targets.hint("shuffle_hash"), ["target", "shard"])
        .withColumnRenamed("source", "node")
        .unionByName(placed.withColumn("weight", lit(0)), allowMissingColumns=True)
        .groupBy("node", "strength", "community", "volume")
        .agg(F.sum("weight").alias("weight"), F.max("inner").alias("own_inner"))
        .groupBy("node", "strength")
        .agg(
            max_by("community", struct(gain, is_current_community, "community")).alias(
                "choice"
            ),
            F.max(gain).alias("at_best"),
            F.max(when(is_current_community, gain)).alias("at_home"),
            F.max(when(is_current_community, col("community"))).alias("home"),
            F.max("own_inner").alias("inner"),
        )
        .withColumnRenamed("home", "community"),
        modularity=F.sum(
            col("at_home") + col("inner") / total - F.pow(col("strength") / total, 2)
        ),
        on_offer=2 * F.sum(col("at_best") - col("at_home")),
    )
    return _Assignment(nodes, **metrics)
