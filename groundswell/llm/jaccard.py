"""Cluster near-duplicate documents with an exact Jaccard similarity join on parity sketches of word shingles."""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from groundswell.llm.arrays import is_run_start
from groundswell.llm.buckets import Entries, reduce_by_fingerprint
from groundswell.llm.components import find_connected_components
from groundswell.llm.parity import SizeBands, set_digest, hash_shingle_sets
from groundswell.llm.tasks import (
    require_integer_doc_id,
    limit_arrow_batch_size,
    eager_shuffle_cleanup,
    struct_array,
    rebatch_by_text_size,
    make_text_udf,
    sanitize_text,
    expand_struct,
)
from groundswell.plans.graphs import relabel
from groundswell.plans.joins import join_summary
from groundswell.plans.reuse import materialize, materialize_and_measure
from groundswell.session import run_concurrently

# Unique key of a sketch row. Includes set_id because input rows with the same id may have different shingle sets.
_SET_BAND_KEY = ["node", "set_id", "band"]
_NEIGHBOURHOOD_KEY = ["pivot", "band"]
# Sets are compared in blocks of about this many bytes, including a fixed processing overhead per member.
_BLOCK_BYTES = 1 << 20
_MEMBER_OVERHEAD = 1 << 13
# Initial budget of block pairs per block in a large neighbourhood, and its growth factor per round.
_FIRST_EFFORT = 4
_PAIR_BUDGET_GROWTH = 8
# Marks an entry that is already counted for its own set and is retained only so other sets can match its key.
_COUNTED_MARKER = -1


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8, text: str = "text"
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Text is split on ASCII whitespace, with A-Z lowercased. A document's shingle set contains its distinct
    n-grams of ``shingle_words`` words; a shorter document forms a single shingle. Two documents are linked if
    their Jaccard similarity is at least ``threshold``. Shingles are compared by 64-bit hash; otherwise the
    result is exact and no link is missed.

    Null and blank texts have empty sets and are never linked. Rows that share an id are treated as one document
    with the links of all its texts. A row with a null id is never linked and has a null component. Ids must be
    integers. Texts are never truncated. Other columns are ignored, and an empty input returns no rows.

    Identical sets are deduplicated, and sets with too few shared segments to have a match are pruned. The rest
    are joined on their rarest segments. Each set is first compared only with its pivots (the smallest id for each
    segment), and then only with sets that it is not yet connected to, so the cost of a large duplicate cluster
    is linear in its size.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "a shingle has at least one word, and the threshold lies in (0, 1]"
        )
    limit_arrow_batch_size(docs.sparkSession)
    bands = SizeBands(Fraction(threshold).limit_denominator(1_000_000))
    texts = docs.select(require_integer_doc_id(docs), sanitize_text(text))
    with eager_shuffle_cleanup(docs.sparkSession):
        return _cluster_texts(texts, shingle_words, bands)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8, text: str = "text"
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, whose id is null or the smallest in its near-duplicate group."""
    groups = near_duplicate_groups(docs, shingle_words, threshold, text)
    duplicates = materialize(
        groups.filter(col("doc_id") != col("component_id")).select("doc_id").distinct()
    )
    return docs.join(duplicates, docs["doc_id"] == duplicates["doc_id"], "anti")


def _cluster_texts(texts: DataFrame, shingle_words: int, bands: SizeBands) -> DataFrame:
    digests, stats = materialize_and_measure(
        _compute_shingle_digests(texts, shingle_words),
        sets=count("*"),
        shingles=coalesce(F.sum("n_shingles"), lit(0)),
    )
    doc_nodes, candidates = run_concurrently(
        texts.sparkSession,
        lambda: materialize(_assign_node_ids(digests)),
        lambda: materialize(
            _find_candidate_sets(
                texts, shingle_words, bands, bands.expected_segments(**stats)
            )
        ),
    )
    nodes = (
        doc_nodes.filter(col("doc_id") == col("node"))
        .join(candidates, "set_id", "semi")
        .select("doc_id")
    )
    sketches = materialize(
        _build_sketches(
            texts.join(materialize(nodes), "doc_id", "semi"), shingle_words, bands
        )
    )
    members = materialize(_build_neighbourhoods(sketches))
    components = _merge_linked_components(
        members,
        find_connected_components(_find_pivot_edges(members, sketches, bands)),
        sketches,
        bands,
    )
    return relabel(doc_nodes, "node", components).select(
        "doc_id", "n_shingles", col("node").alias("component_id")
    )


def _compute_shingle_digests(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Compute each row's ``n_shingles`` and the two halves of its set digest, ``set_id`` and ``set_check``."""

    def digest_batch(batch: pa.Array) -> pa.StructArray:
        sets = hash_shingle_sets(batch, shingle_words)
        set_ids, set_checks = zip(*map(set_digest, sets))
        return struct_array(
            n_shingles=[len(shingles) for shingles in sets],
            set_id=set_ids,
            set_check=set_checks,
        )

    digest_udf = make_text_udf(
        digest_batch, "n_shingles long, set_id long, set_check long"
    )
    return expand_struct(texts, digest_udf("text")).drop("text")


def _assign_node_ids(digests: DataFrame) -> DataFrame:
    """Assign each row a ``node``: the smallest id with the same non-empty shingle set."""
    min_ids = digests.groupBy("set_id", "set_check").agg(F.min("doc_id").alias("first"))
    is_linkable = (col("n_shingles") > 0) & col("doc_id").isNotNull()
    node = when(is_linkable, col("first")).otherwise(col("doc_id"))
    return join_summary(digests, min_ids, ["set_id", "set_check"]).select(
        "doc_id", "n_shingles", "set_id", node.alias("node")
    )


def _find_candidate_sets(
    texts: DataFrame, shingle_words: int, bands: SizeBands, expected_segments: int
) -> DataFrame:
    """Return the ``set_id`` of each set that shares enough segments with other sets in some band to have a match."""
    layout = {
        "key": np.uint64,
        "set_id": np.int64,
        "band": np.int8,
        "needed": np.int32,
        "shared": np.int32,
    }

    def extract(batch: pa.RecordBatch) -> Entries:
        keys, metadata = [], []
        for shingles in hash_shingle_sets(batch["text"], shingle_words):
            for band in bands.of(len(shingles)):
                keys.append(bands.segment_keys(shingles, band))
                metadata.append(
                    (
                        set_digest(shingles)[0],
                        band,
                        bands.agreements_needed(len(shingles), band),
                        0,
                    )
                )
        columns = np.repeat(
            np.array(metadata, np.int64).reshape(-1, 4).T, list(map(len, keys)), axis=1
        )
        return dict(
            zip(layout, [np.concatenate([np.empty(0, np.uint64), *keys]), *columns])
        )

    def combine(entries: Entries) -> Entries:
        """Deduplicate entries by key and pre-aggregate those already known to be shared into per-set counts."""
        is_first, shared = _flag_first_and_shared(entries)
        counts = _count_shared_per_set(entries, shared)
        counts["key"] = counts["set_id"].view(np.uint64)
        deduped = {name: column[is_first] for name, column in entries.items()}
        deduped["shared"] = np.where(shared[is_first], _COUNTED_MARKER, 0)
        return {name: np.concatenate([deduped[name], counts[name]]) for name in layout}

    def reduce(entries: Entries) -> pa.Table:
        partial_counts = entries["shared"]
        shared = np.where(
            partial_counts == 0,
            _flag_first_and_shared(entries)[1],
            np.maximum(partial_counts, 0),
        )
        return pa.table(
            {
                name: column.astype(np.int64)
                for name, column in _count_shared_per_set(entries, shared).items()
            }
        )

    counts = reduce_by_fingerprint(
        texts.select("text"),
        extract=extract,
        combine=combine,
        reduce=reduce,
        layout=layout,
        expected_entries=expected_segments,
        schema="set_id long, band long, needed long, shared long",
    )
    totals = counts.groupBy("set_id", "band", "needed").agg(
        F.sum("shared").alias("shared")
    )
    return totals.filter(col("shared") >= col("needed")).select("set_id")


def _flag_first_and_shared(entries: Entries) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: whether each entry is its key's representative, and whether another set has the same key."""
    order = np.argsort(entries["key"])
    is_key_start = is_run_start(entries["key"][order])
    run_ids = np.cumsum(is_key_start) - 1
    has_multiple_sets = np.zeros(len(order), bool)
    has_multiple_sets[
        run_ids[is_run_start(entries["set_id"][order]) & ~is_key_start]
    ] = True
    is_first = np.empty_like(is_key_start)
    shared = np.empty_like(is_key_start)
    is_first[order], shared[order] = is_key_start, has_multiple_sets[run_ids]
    return is_first, shared


def _count_shared_per_set(entries: Entries, shared: np.ndarray) -> Entries:
    """Sum ``shared`` over each run of entries with the same set and band, dropping zero sums."""
    starts = np.flatnonzero(
        is_run_start(entries["set_id"], entries["band"], entries["needed"])
    )
    sums = np.add.reduceat(shared.astype(np.int64), starts)
    return {
        name: entries[name][starts[sums > 0]] for name in ("set_id", "band", "needed")
    } | {"shared": sums[sums > 0]}


def _build_sketches(
    texts: DataFrame, shingle_words: int, bands: SizeBands
) -> DataFrame:
    """Build one row per distinct (id, shingle set, band), with the set's sketch and segment keys for that band."""

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, "shingles"):
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "node": node,
                        "set_id": set_digest(shingles)[0],
                        "band": band,
                        "size": len(shingles),
                        "needed": bands.agreements_needed(len(shingles), band),
                        "keys": bands.segment_keys(shingles, band).view(np.int64),
                        "sketch": bands.sketch(shingles, band).tobytes(),
                        "shingles": shingles.tobytes(),
                    }
                    for node, shingles in zip(
                        batch["doc_id"].to_pylist(),
                        _unpack_hash_arrays(batch["shingles"]),
                    )
                    for band in bands.of(len(shingles))
                ]
            )

    pack_udf = make_text_udf(
        lambda batch: pa.array(
            s.tobytes() for s in hash_shingle_sets(batch, shingle_words)
        ),
        "binary",
    )
    numeric_fields = (
        "node long, set_id long, band long, size long, needed long, keys array<long>"
    )
    sets = texts.select("doc_id", pack_udf("text").alias("shingles")).distinct()
    return sets.mapInArrow(
        sketch_partition, f"{numeric_fields}, sketch binary, shingles binary"
    )


def _build_neighbourhoods(sketches: DataFrame) -> DataFrame:
    """Pair each sketch with the ``pivot`` of each of its keys. Linked sets share a pivot, or one is the other's pivot.

    A key's pivot is the smallest node with that key. Linked sets agree on at least ``needed`` segments, so under a
    global key order each set can skip its ``needed - 1`` most frequent shared keys (prefix filtering).
    """
    segments = sketches.select(*_SET_BAND_KEY, "needed", explode("keys").alias("key"))
    key_stats = segments.groupBy("key").agg(
        count("*").alias("count"), F.min("node").alias("pivot")
    )
    set_pivots = (
        join_summary(segments, key_stats.filter(col("count") > 1), ["key"])
        .withColumn(
            "place",
            row_number().over(
                Window.partitionBy(*_SET_BAND_KEY).orderBy(desc("count"), "key")
            ),
        )
        .filter((col("place") >= col("needed")) & (col("pivot") != col("node")))
        .groupBy(*_SET_BAND_KEY)
        .agg(collect_set("pivot").alias("pivots"))
    )
    return set_pivots.join(sketches, _SET_BAND_KEY).select(
        explode("pivots").alias("pivot"), *_SET_BAND_KEY, "size", "sketch"
    )


def _find_pivot_edges(
    members: DataFrame, sketches: DataFrame, bands: SizeBands
) -> DataFrame:
    """Return (``source``, ``target``) edges from members to matching pivots. Sketches prefilter the exact check."""

    def passes_sketch_filter(
        left: pa.Array, right: pa.Array, size_sums: pa.Array
    ) -> pa.Array:
        distances = [
            np.bitwise_count(a ^ b).sum()
            for a, b in zip(_unpack_hash_arrays(left), _unpack_hash_arrays(right))
        ]
        return pa.array(distances <= bands.allowed_difference(size_sums.to_numpy()))

    def meets_threshold(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            map(bands.are_linked, _unpack_hash_arrays(left), _unpack_hash_arrays(right))
        )

    pivots = sketches.toDF(*(f"pivot_{name}" for name in sketches.columns))
    pivots = pivots.withColumnsRenamed({"pivot_node": "pivot", "pivot_band": "band"})
    return (
        members.join(
            pivots.select("pivot", "band", "pivot_size", "pivot_sketch"),
            ["pivot", "band"],
        )
        .filter(
            make_text_udf(passes_sketch_filter, "boolean")(
                "sketch", "pivot_sketch", col("size") + col("pivot_size")
            )
        )
        .join(sketches.select(*_SET_BAND_KEY, "shingles"), _SET_BAND_KEY)
        .join(pivots.select("pivot", "band", "pivot_shingles"), ["pivot", "band"])
        .filter(make_text_udf(meets_threshold, "boolean")("shingles", "pivot_shingles"))
        .select(col("node").alias("source"), col("pivot").alias("target"))
    )


def _merge_linked_components(
    members: DataFrame, components: DataFrame, sketches: DataFrame, bands: SizeBands
) -> DataFrame:
    """Merge ``components`` wherever two members of a neighbourhood are linked.

    Only members outside a neighbourhood's largest component probe for matches, one block pair at a time. If there
    are many, they are first compared with a sample of the blocks, and most join that component by the next round.
    The sample grows until all remaining members have been compared with every block, so no link is missed.
    """
    pair_budget = _FIRST_EFFORT
    while True:
        is_exhaustive = col("seeking_blocks") <= 2 * pair_budget
        blocks, stats = materialize_and_measure(
            _split_into_blocks(members, components, sketches, pair_budget),
            sampled=count_if(~is_exhaustive),
        )
        components = find_connected_components(
            _find_cross_block_edges(blocks, is_exhaustive, pair_budget, bands).union(
                components
            )
        )
        if not stats["sampled"]:
            return components
        members = members.join(
            materialize(
                blocks.filter(~is_exhaustive).select(*_NEIGHBOURHOOD_KEY).distinct()
            ),
            _NEIGHBOURHOOD_KEY,
            "semi",
        )
        pair_budget *= _PAIR_BUDGET_GROWTH


def _split_into_blocks(
    members: DataFrame, components: DataFrame, sketches: DataFrame, seed: int
) -> DataFrame:
    """Hash-partition the ``members`` of each neighbourhood that spans multiple components into blocks.

    The first ``seeking_blocks`` blocks are the probe blocks, which hold the members outside the largest component.
    """
    member_bytes = (8 * col("size") + _MEMBER_OVERHEAD).alias("bytes")
    members = members.select(
        "pivot", *_SET_BAND_KEY, member_bytes, col("node").alias("component")
    )
    members = materialize(relabel(members, "component", components))
    component_sizes = members.groupBy(*_NEIGHBOURHOOD_KEY, "component").agg(
        F.sum("bytes").alias("bytes")
    )
    block_counts = component_sizes.groupBy(*_NEIGHBOURHOOD_KEY).agg(
        F.max(struct("bytes", "component"))["component"].alias("main"),
        ceil((F.sum("bytes") - F.max("bytes")) / _BLOCK_BYTES).alias("seeking_blocks"),
        ceil(F.max("bytes") / _BLOCK_BYTES).alias("main_blocks"),
    )
    row_hash = xxhash64("pivot", *_SET_BAND_KEY, lit(seed))
    main_block = when(
        col("component") == col("main"),
        col("seeking_blocks") + pmod(row_hash, "main_blocks"),
    )
    return (
        members.join(
            materialize(block_counts.filter(col("seeking_blocks") > 0)),
            _NEIGHBOURHOOD_KEY,
        )
        .withColumn("block", main_block.otherwise(pmod(row_hash, "seeking_blocks")))
        .join(sketches, _SET_BAND_KEY)
        .groupBy(*_NEIGHBOURHOOD_KEY, "seeking_blocks", "main_blocks", "block")
        .agg(collect_list(struct("component", "sketch", "shingles")).alias("members"))
    )


def _find_cross_block_edges(
    blocks: DataFrame, is_exhaustive: Column, pair_budget: int, bands: SizeBands
) -> DataFrame:
    """Return the edges found by comparing each probe block with itself and all later blocks.

    Where ``is_exhaustive`` is false, block pairs are sampled instead, averaging about ``pair_budget`` per block.
    """

    def compare_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = [
                edge
                for left, right in zip(*batch.columns)
                for edge in _iter_spanning_edges(left, right, bands)
            ]
            yield pa.record_batch(
                list(np.array(edges, np.int64).reshape(-1, 2).T), ["source", "target"]
            )

    block_id = col("block")
    n_blocks = col("seeking_blocks") + col("main_blocks")
    sample = sequence(
        block_id, block_id + n_blocks - 1, ceil(col("seeking_blocks") / pair_budget)
    )
    target_block = explode(
        when(is_exhaustive, sequence(block_id, n_blocks - 1)).otherwise(sample)
    )
    probes = blocks.filter(block_id < col("seeking_blocks")).withColumn(
        "partner", target_block
    )
    probes = probes.select(
        *_NEIGHBOURHOOD_KEY,
        (col("partner") % n_blocks).alias("block"),
        col("members").alias("seekers"),
    )
    block_pairs = probes.join(blocks, [*_NEIGHBOURHOOD_KEY, "block"]).select(
        "seekers", "members"
    )
    return block_pairs.mapInArrow(compare_blocks, "source long, target long")


def _iter_spanning_edges(
    probes: pa.ListScalar, targets: pa.ListScalar, bands: SizeBands
) -> Iterator[tuple[int, int]]:
    """Yield edges between the components of two blocks, skipping components that are already connected."""
    components, sketches, sets = pa.concat_arrays(
        [probes.values, targets.values]
    ).flatten()
    components = components.to_numpy().copy()
    sketches = np.array(_unpack_hash_arrays(sketches))
    sets = _unpack_hash_arrays(sets)
    sizes = np.array(list(map(len, sets)))
    n_probes = len(probes)
    for probe in range(n_probes):
        distances = np.bitwise_count(sketches[n_probes:] ^ sketches[probe]).sum(
            axis=1, dtype=np.int64
        )
        is_candidate = distances <= bands.allowed_difference(
            sizes[n_probes:] + sizes[probe]
        )
        for target in n_probes + np.flatnonzero(
            is_candidate & (components[n_probes:] != components[probe])
        ):
            probe_component = components[probe]
            target_component = components[target]
            if probe_component != target_component and bands.are_linked(
                sets[probe], sets[target]
            ):
                components[components == target_component] = probe_component
                yield probe_component, target_component


def _unpack_hash_arrays(packed: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(value, np.uint64) for value in packed.to_pylist()]
