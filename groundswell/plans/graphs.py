"""Iterative graph algorithms as joins and aggregations.

Every pass is materialized in the shared checkpoint folder. This truncates the lineage, limits recomputation
after an executor loss to one pass, and makes each join read plain scans, so Spark can split its skewed keys.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from groundswell.plans.reuse import materialize, materialize_and_measure, union_all

# Joins in one pass reuse the shuffle of their lookup table, so several per pass are cheap.
_JUMPS_PER_PASS = 3
_RANK_STEPS_PER_PASS = 8

# A node with more outgoing edges than this has them sharded across several tasks.
_EDGES_PER_SHARD = 100_000


def resolve_roots(links: DataFrame, ending: Column | None = None) -> DataFrame:
    """Resolve each ``node`` to its root by following ``parent``, which is null or another node, to any depth.

    Returns ``node``, ``root``, ``depth`` and ``ending``, the value of that non-null expression on the
    root's row. The last three are null for a node that is on a cycle or leads into one.

    Pointer jumping multiplies the distance covered in each pass, so the number of passes is logarithmic in
    the depth. Resolved nodes leave the working set; if a pass resolves none, only cycles remain.
    """
    is_root = col("parent").isNull()
    is_resolved = col("ending").isNotNull()
    working = links.select(
        "node",
        coalesce("parent", "node").alias("root"),
        (~is_root).cast("long").alias("depth"),
        when(is_root, lit(True) if ending is None else ending).alias("ending"),
        lit(True).alias("moved"),
    )
    results = []
    while True:
        working, counts = materialize_and_measure(
            working,
            settled=count_if(is_resolved & col("moved")),
            open=count_if(~is_resolved),
        )
        results.append(working.filter(is_resolved & col("moved")))
        if not counts["settled"] or not counts["open"]:
            break
        working = _jump_pointers(working)
    null_columns = {name: lit(None) for name in ("root", "depth")}
    return union_all(
        [*results, working.filter(~is_resolved).withColumns(null_columns)]
    ).drop("moved")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected (``source``, ``target``) edges with its ``component``'s smallest node.

    Every pass links each node to its smallest neighbour and contracts the resulting trees, so the number
    of passes grows with the logarithm of a component's size, not with its diameter.
    """
    edges = materialize(edges.select("source", "target"))
    components = None
    while True:
        links = (
            symmetrize_edges(edges)
            .groupBy(col("source").alias("node"))
            .agg(F.min("target").alias("least"))
        )
        parent = when(col("least") < col("node"), col("least"))
        roots = resolve_roots(links.withColumn("parent", parent)).select("node", "root")
        components = roots if components is None else relabel(components, "root", roots)
        contracted = relabel(relabel(edges, "source", roots), "target", roots)
        edges, counts = materialize_and_measure(
            contracted.filter(col("source") != col("target")).distinct(),
            left=count("*"),
        )
        if not counts["left"]:
            return components.withColumnRenamed("root", "component")


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 0.005
) -> DataFrame:
    """Return each ``node``'s weighted PageRank ``score``, scaled to mean 1, with ``in_weight`` and ``out_weight``.

    ``edges`` has ``source``, ``target`` and a positive ``weight``. The rank of dangling nodes is distributed
    uniformly, which only scales the solution, so the final normalization accounts for it.

    Iteration stops on a guaranteed error bound, not after a fixed count: if the last step changed all scores
    by amounts that differ by at most ``tolerance`` times the base score, every score is within that
    fraction of the solution.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError("damping must be in [0, 1) and tolerance above 0")
    edges = materialize(edges.select("source", "target", "weight"))
    # Every node is shuffled many times, so replace its name with a compact numeric ID.
    weights = _compute_node_weights(edges).withColumnRenamed("node", "name")
    nodes = materialize(
        weights.withColumn(
            "node", when(col("name").isNotNull(), monotonically_increasing_id())
        )
    )
    for endpoint in ("target", "source"):
        node_ids = nodes.select(col("name").alias(endpoint), "node")
        edges = (
            edges.join(node_ids, endpoint, "left")
            .drop(endpoint)
            .withColumnRenamed("node", endpoint)
        )
    flows = materialize(_compute_transition_weights(edges, nodes))
    scores = nodes.select("node", "shards", lit(1.0).alias("score"))
    base = 1 - damping
    while True:
        for _ in range(_RANK_STEPS_PER_PASS):
            scores = _rank_step(scores, flows, base, damping)
        scores, metrics = materialize_and_measure(
            scores,
            fall=least(F.min("change"), lit(0.0)),
            rise=greatest(F.max("change"), lit(0.0)),
            drift=avg("change"),
            mean=coalesce(avg("score"), lit(1.0)),
        )
        if metrics["rise"] - metrics["fall"] <= tolerance * (base - metrics["rise"]):
            scaled = scores.select(
                "node", (col("score") / metrics["mean"]).alias("score")
            ).join(nodes, "node")
            return scaled.select(
                col("name").alias("node"), "score", "in_weight", "out_weight"
            )
        # Adjusting the base to the scores' current scale removes the slowest-converging error component.
        base -= metrics["drift"]


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions."""
    directions = [("source", "target"), ("target", "source")]
    pairs = array(
        *(struct(col(a).alias("source"), col(b).alias("target")) for a, b in directions)
    )
    return edges.select(inline(pairs), *edges.drop("source", "target").columns)


def relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Map ``column`` through the two-column lookup table ``labels``. Unmatched values are unchanged."""
    joined = df.join(labels.toDF(column, "_label"), column, "left")
    return joined.withColumn(column, coalesce("_label", column)).select(*df.columns)


def _jump_pointers(working: DataFrame) -> DataFrame:
    """Advance the pointers of unresolved nodes, and keep only the resolved nodes that are still referenced."""
    unresolved = working.filter(col("ending").isNull())
    next_hops = working.select(
        col("node").alias("root"), struct("root", "depth", "ending").alias("onward")
    )
    advanced = unresolved
    for _ in range(_JUMPS_PER_PASS):
        advanced = advanced.join(next_hops, "root", "left").select(
            "node",
            coalesce("onward.root", "root").alias("root"),
            (col("depth") + coalesce("onward.depth", lit(0))).alias("depth"),
            coalesce("onward.ending", "ending").alias("ending"),
            "moved",
        )
    referenced = unresolved.select(col("root").alias("node")).distinct()
    resolved_targets = working.filter(col("ending").isNotNull()).join(
        referenced, "node", "left_semi"
    )
    return advanced.unionByName(resolved_targets.withColumn("moved", lit(False)))


def _compute_node_weights(edges: DataFrame) -> DataFrame:
    is_source = col("end") == 0
    return (
        edges.select(
            posexplode(array("source", "target")).alias("end", "node"), "weight"
        )
        .groupBy("node")
        .agg(
            F.sum(when(~is_source, col("weight")).otherwise(0)).alias("in_weight"),
            F.sum(when(is_source, col("weight")).otherwise(0)).alias("out_weight"),
            (floor(count_if(is_source) / _EDGES_PER_SHARD) + 1).alias("shards"),
        )
    )


def _compute_transition_weights(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Compute the fraction of its score that each node sends along each edge.

    A zero-weight self-loop carries each node's own state to the next step, so that a step
    reads the scores only once.
    """
    transitions = edges.join(
        nodes.withColumnRenamed("node", "source"), "source"
    ).select(
        col("source").alias("node"),
        pmod(xxhash64("target"), "shards").alias("shard"),
        "target",
        (col("weight") / col("out_weight")).alias("share"),
    )
    self_loops = nodes.select(
        "node",
        lit(0).alias("shard"),
        col("node").alias("target"),
        lit(0.0).alias("share"),
        "shards",
    )
    return transitions.unionByName(self_loops, allowMissingColumns=True)


def _rank_step(
    scores: DataFrame, flows: DataFrame, base: float, damping: float
) -> DataFrame:
    score = base + damping * F.sum(col("score") * col("share"))
    previous_score = F.max(when(col("shards").isNotNull(), col("score")))
    return (
        scores.select(
            "node", "score", explode(sequence(lit(0), col("shards") - 1)).alias("shard")
        )
        .join(flows, ["node", "shard"])
        .groupBy(col("target").alias("node"))
        .agg(
            F.max("shards").alias("shards"),
            score.alias("score"),
            (score - previous_score).alias("change"),
        )
    )
