"""Build a prefix trie over conversations to measure how much text they share.

Each conversation is pivoted into rows of positional columns, with one turn id per column. A ``ROLLUP`` over
those columns aggregates every prefix of every conversation at once. Long conversations span multiple rows
(blocks), each keyed by the node where the previous block ended.

A turn id is a hash of the turn's position, role and text, and a node id is the sum of the turn ids on its path.
Block keys can therefore be computed with a running sum, and one aggregation handles conversations of any length.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    count,
    count_if,
    floor,
    get,
    greatest,
    grouping_id,
    lit,
    octet_length,
    pmod,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from groundswell.llm.tasks import eager_shuffle_cleanup
from groundswell.llm.words import count_words
from groundswell.plans.ordered import with_position, with_running_total
from groundswell.plans.reuse import materialize

_ROOT_ID = 0
# Sort and sum each conversation in buckets of 2**bits turns or rows, so that no single task gets all of it.
_TURN_BUCKET_BITS = 16
# Number of salt values used to spread one node's children across tasks.
_NUM_SALTS = 1024


@dataclass(frozen=True)
class PrefixTrie:
    """The trie's ``nodes``, plus ``endings``, which maps each ``conv_id`` to its terminal ``node_id``.

    Each node has a ``node_id``, ``parent_id``, ``depth``, ``n_children`` and the ``n_words`` of its last turn.
    ``n_convs`` counts the conversations that share the node's prefix, ``conv_id`` is the smallest of their ids,
    and ``parent_conv_id`` is the parent's ``conv_id``. Over the node's subtree, including the node itself,
    ``n_leaves`` counts the leaves and ``saved_tokens`` counts the words saved by storing each turn only once.
    """

    nodes: DataFrame
    endings: DataFrame

    def with_turns(self, turns: DataFrame) -> DataFrame:
        """Return the nodes with the ``role`` and ``text`` of their last turn, joined from the source ``turns``."""
        numbered_turns = number_turns(turns).select(
            "conv_id", col("position").alias("depth"), "role", "text"
        )
        return self.nodes.join(numbered_turns, ["conv_id", "depth"], "left")


def build_prefix_trie(
    turns: DataFrame, conversations: DataFrame | None = None, block_turns: int = 8
) -> PrefixTrie:
    """Build a trie from ``turns``, which has integer ``conv_id`` and ``turn`` columns, ``role`` and ``text``.

    Each distinct conversation prefix is a node, starting from an empty root at depth 0. Two turns match if
    their role and full text are equal, regardless of length. ``conversations`` may supply additional
    ``conv_id`` values; those without turns end at the root. ``block_turns`` sets the number of positional
    columns and does not affect the result.

    Turns are ordered as in ``number_turns``, so a duplicate row counts as an extra turn and rows with a null
    ``conv_id`` are dropped. Other columns are ignored. Empty input produces no nodes, not even a root.
    Ids are 104 bits wide, so with a trillion nodes a collision occurs about once in forty million runs.
    """
    if not 1 <= block_turns <= 32:
        raise ValueError("block_turns must be from 1 to 32")
    with eager_shuffle_cleanup(turns.sparkSession):
        blocks = materialize(
            _with_block_anchors(
                materialize(
                    _build_turn_blocks(
                        _compute_turn_ids(turns), conversations, block_turns
                    )
                )
            )
        )
        prefixes = materialize(_aggregate_prefixes(blocks, block_turns))
        nodes = _with_parent_and_child_count(_with_ancestor_savings(prefixes), prefixes)
        nodes = nodes.join(
            _compute_subtree_totals(blocks, prefixes, block_turns), "node_id"
        )
        nodes = nodes.select(
            "node_id",
            "parent_id",
            "depth",
            "n_words",
            "n_convs",
            "conv_id",
            "parent_conv_id",
            "n_children",
            "n_leaves",
            (col("saved_by_members") - col("saved_above")).alias("saved_tokens"),
        )
        terminal_nodes = blocks.groupBy("conv_id").agg(
            F.sum("block_sum").alias("node_id")
        )
        return PrefixTrie(materialize(nodes), terminal_nodes)


def number_turns(turns: DataFrame) -> DataFrame:
    """Return each turn's ``conv_id``, ``role``, ``text`` and 1-based ``position`` within its conversation.

    Turns are ordered by ``turn`` (nulls first), then by role and text. A null role or text becomes an empty string.
    """
    return _with_turn_position(_normalize_turns(turns), "role", "text").drop("turn")


def _normalize_turns(turns: DataFrame) -> DataFrame:
    return turns.filter(col("conv_id").isNotNull()).select(
        *(col(name).cast("long") for name in ("conv_id", "turn")),
        *(
            coalesce(col(name).cast("string"), lit("")).alias(name)
            for name in ("role", "text")
        ),
    )


def _with_turn_position(turns: DataFrame, *tie_break_cols: str) -> DataFrame:
    bucket = coalesce(shiftright("turn", _TURN_BUCKET_BITS), lit(-(1 << 63)))
    return with_position(
        turns, ["conv_id"], ["turn", *tie_break_cols], bucket, "position"
    )


def _compute_turn_ids(turns: DataFrame) -> DataFrame:
    """Compute each turn's ``position``, ``turn_id`` and ``n_words``. Text is shuffled only to break ``turn`` ties."""
    turns = _normalize_turns(turns).withColumn("slot", struct("conv_id", "turn"))
    ties = materialize(turns.groupBy("slot").count().filter(col("count") > 1))
    hashed = turns.join(ties, "slot", "left").select(
        "conv_id",
        "turn",
        when(col("count") > 1, struct("role", "text")).alias("tie_break"),
        xxhash64("role", "text").alias("high"),
        xxhash64("text", "role", octet_length("role")).alias("low"),
        count_words("text").alias("n_words"),
    )
    high, low = (xxhash64("position", hash_col) for hash_col in ("high", "low"))
    turn_id = high.cast("decimal(19, 0)") * lit(1 << 40).cast(
        "decimal(13, 0)"
    ) + shiftrightunsigned(low, 24)
    return _with_turn_position(hashed, "tie_break").select(
        "conv_id", "position", turn_id.alias("turn_id"), "n_words"
    )


def _build_turn_blocks(
    turns: DataFrame, conversations: DataFrame | None, block_size: int
) -> DataFrame:
    """Pivot every ``block_size`` turns into one row of positional id columns. ``reaches`` is its last position."""
    if conversations is not None:
        root_rows = conversations.select(
            col("conv_id").cast("long"), lit(0).alias("position")
        ).dropna()
        turns = turns.unionByName(root_rows, allowMissingColumns=True)
    turn_index = greatest(col("position") - 1, lit(0))

    def value_at(offset: int, column: str) -> Column:
        return F.max(when(turn_index % block_size == offset, col(column)))

    return turns.groupBy("conv_id", floor(turn_index / block_size).alias("block")).agg(
        *(
            value_at(offset, "turn_id").alias(name)
            for offset, name in enumerate(_turn_column_names(block_size))
        ),
        array(
            lit(0), *(value_at(offset, "n_words") for offset in range(block_size))
        ).alias("words"),
        coalesce(F.sum("turn_id"), lit(_ROOT_ID)).alias("block_sum"),
        F.max("position").alias("reaches"),
    )


def _with_block_anchors(blocks: DataFrame) -> DataFrame:
    """Add each block's ``anchor``: the id of the node where the previous block ends."""
    bucket = shiftright("block", _TURN_BUCKET_BITS)
    running_totals = with_running_total(
        blocks, ["conv_id"], "block", bucket, "block_sum", "last_node"
    )
    return running_totals.withColumn(
        "anchor", col("last_node") - col("block_sum")
    ).drop("last_node")


def _roll_up_by_prefix(
    blocks: DataFrame, block_size: int, *aggregates: Column
) -> DataFrame:
    """Compute ``aggregates`` over each node's conversations, along with ``node_id``, ``parent_id`` and ``depth``.

    The grouping id gives the number of positional columns a row is grouped by, which is its ``level`` in the block.
    """
    turn_cols = _turn_column_names(block_size)
    level = col("level")
    last_turn = get(array(*turn_cols), col("level") - 1)
    node_id = sum((coalesce(name, lit(0)) for name in turn_cols), col("anchor"))
    return (
        blocks.rollup("block", "anchor", *turn_cols)
        .agg((block_size - bit_count(grouping_id())).alias("level"), *aggregates)
        # Spark pushes this filter below the shuffle, so the null padding in a partial block costs nothing.
        .filter(last_turn.isNotNull() | ((level == 0) & (col("block") == 0)))
        .withColumns(
            {
                "node_id": node_id,
                "parent_id": node_id - last_turn,
                "depth": col("block") * block_size + level,
            }
        )
        .drop("block", "anchor", *turn_cols)
    )


def _aggregate_prefixes(blocks: DataFrame, block_size: int) -> DataFrame:
    """Return each node with its conversation count, smallest ``conv_id`` and the words ``saved`` at that node."""
    word_counts = array(
        *(F.max(col("words")[level]) for level in range(block_size + 1))
    ).alias("words")
    return (
        _roll_up_by_prefix(
            blocks,
            block_size,
            F.min("conv_id").alias("conv_id"),
            count("*").alias("n_convs"),
            word_counts,
        )
        .withColumn("n_words", get("words", "level"))
        .withColumn("saved", (col("n_convs") - 1) * col("n_words"))
        .drop("words", "level")
    )


def _compute_subtree_totals(
    blocks: DataFrame, prefixes: DataFrame, block_size: int
) -> DataFrame:
    """Compute subtree totals with a second rollup.

    Each node is attributed to its smallest ``conv_id``. Summing over a node's conversations then covers its
    subtree, plus any ancestors that have the same smallest ``conv_id``.
    """
    parents = (
        prefixes.select(col("parent_id").alias("node_id"))
        .distinct()
        .withColumn("is_parent", lit(True))
    )
    conv_totals = (
        prefixes.join(parents, "node_id", "left")
        .groupBy("conv_id")
        .agg(
            F.sum("saved").alias("saved"),
            count_if(col("is_parent").isNull()).alias("leaves"),
        )
    )
    aggregates = (
        F.sum("saved").alias("saved_by_members"),
        F.sum("leaves").alias("n_leaves"),
    )
    return _roll_up_by_prefix(
        blocks.join(materialize(conv_totals), "conv_id"), block_size, *aggregates
    ).drop("parent_id", "depth", "level")


def _with_ancestor_savings(prefixes: DataFrame) -> DataFrame:
    """Add ``saved_above``: the words saved at ancestors that have the same smallest ``conv_id`` as the node."""
    bucket = shiftright("depth", _TURN_BUCKET_BITS)
    running_totals = with_running_total(
        prefixes, ["conv_id"], "depth", bucket, "saved", "saved_above"
    )
    return running_totals.withColumn("saved_above", col("saved_above") - col("saved"))


def _with_parent_and_child_count(nodes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Add ``parent_conv_id`` and ``n_children``. The join key is salted to avoid skew on nodes with many children."""
    salt = pmod(F.hash("conv_id"), lit(_NUM_SALTS))
    salted_counts = prefixes.groupBy("parent_id", salt.alias("salt")).count()
    parents = prefixes.select(
        col("node_id").alias("parent_id"), col("conv_id").alias("parent_conv_id")
    )
    salted_parents = materialize(salted_counts.join(parents, "parent_id"))
    child_counts = salted_parents.groupBy(col("parent_id").alias("node_id")).agg(
        F.sum("count").alias("n_children")
    )
    return (
        nodes.withColumn("salt", salt)
        .join(salted_parents.drop("count"), ["parent_id", "salt"], "left")
        .join(child_counts, "node_id", "left")
        .fillna(0, "n_children")
    )


def _turn_column_names(block_size: int) -> list[str]:
    return [f"turn_{i}" for i in range(1, block_size + 1)]
