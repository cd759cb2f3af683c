"""Connected components for shallow graphs, such as those formed by duplicate documents."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_remove,
    col,
    collect_set,
    count,
    count_if,
    explode,
    size,
    sort_array,
)

from groundswell.llm.arrays import find_roots
from groundswell.plans.graphs import connected_components, relabel
from groundswell.plans.reuse import materialize, materialize_and_measure

_LINKS_PER_SHARD = 1 << 20


def find_connected_components(links: DataFrame) -> DataFrame:
    """Map each ``node`` in the (``source``, ``target``) edge list to its ``component``, labelled by minimum node id.

    Each task first runs union-find on a bounded shard of the edges. Only the edges that connect components
    across shards go to the general algorithm, which needs several joins per iteration.
    """
    links, link_stats = materialize_and_measure(links, links=count("*"))
    local_roots = links.repartition(
        link_stats["links"] // _LINKS_PER_SHARD + 1
    ).mapInArrow(_merge_shard, "node long, root long")
    nodes, node_stats = materialize_and_measure(
        local_roots.groupBy("node").agg(sort_array(collect_set("root")).alias("roots")),
        bridges=count_if(size("roots") > 1),
    )
    min_root = col("roots")[0]
    components = nodes.select("node", min_root.alias("component"))
    if not node_stats["bridges"]:
        return components
    cross_shard_edges = nodes.select(
        explode(array_remove("roots", min_root)).alias("source"),
        min_root.alias("target"),
    )
    return materialize(
        relabel(
            components, "component", connected_components(cross_shard_edges.distinct())
        )
    )


def _merge_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edges = np.hstack(
        [np.empty((2, 0), np.int64), *(np.array(batch.columns) for batch in batches)]
    )
    nodes, endpoints = np.unique(edges, return_inverse=True)
    parents = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        parents = find_roots(parents)
        endpoints = parents[endpoints]
    yield pa.record_batch({"node": nodes, "root": nodes[parents]})
