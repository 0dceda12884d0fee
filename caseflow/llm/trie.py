"""Prefix trie of conversations: which beginnings they share, and how many tokens sharing them would save.

The turns of a conversation lie side by side in a row of columns, and Spark's ROLLUP over the columns aggregates all
of its beginnings at once. A longer conversation continues in further rows of columns, each of them keyed by the node
that the rows before lead to. A node's key combines hashes of its turns and their places, so every row of columns
finds its own key and all rows are rolled up together, however long the conversations are.

Sums over subtrees need no walk through the tree. The smallest member of a node is the smallest of all nodes below
it that it belongs to. So each conversation has one turn from which on it comes first; all turns before are shared
with a smaller one. A second ROLLUP adds up these shared sizes, and the leaves, over each node's members.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.llm.columns import running_total, running_totals, text_size
from caseflow.session import lineage_cut

#: Turns in a row of columns.
COLUMNS = 8
#: Turn numbers, and rows of columns, that are totalled together.
TURN_RANGE, ROW_RANGE = 256, 512
#: Consecutive conversation ids that are joined to one text before a node's checksum reads them.
ID_RANGE = 256


def place_turns(turns: DataFrame) -> DataFrame:
    """Add ``place``, a turn's position in its conversation from 0, and ``size``, its text's UTF-8 bytes.

    Returns ``conv_id``, ``turn``, ``role`` and ``text`` too. Null roles and texts become empty. Null turns come first,
    ties go by role, then text, and a repeated row is a turn of its own. Rows without a ``conv_id`` are left out.
    """
    turns = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))
    turns = turns.withColumns({"size": text_size(F.col("text")), "one": F.lit(1),
                               "range": F.floor(F.coalesce("turn", F.lit(-(1 << 62))) / TURN_RANGE)})
    return running_total(turns, ["conv_id"], "range", ["turn", "role", "text"], "one", "place").drop("one", "range")


def _xor(lane: str, *nodes: str) -> Column:
    return functools.reduce(Column.bitwiseXOR, (F.coalesce(F.col(node)[lane], F.lit(0)) for node in nodes))


def _turn_rows(turns: DataFrame, conversations: DataFrame | None) -> tuple[DataFrame, list[str]]:
    """Rows of turn columns: ``conv_id``, the columns, ``key`` (the node before them) and ``own`` (what they add to it)."""
    placed = place_turns(turns)
    # The place takes part in the hash: nodes with the same turns in another order differ.
    hashed = [F.xxhash64(F.lit(lane), "place", "role", "text").alias(lane) for lane in ("a", "b")]
    placed = placed.select("conv_id", F.struct(*hashed, "size").alias("turn"), "place")
    if conversations is not None:
        without = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"))
        placed = placed.unionByName(without, allowMissingColumns=True)
    names = [f"turn_{i}" for i in range(COLUMNS)]
    row = F.floor(F.coalesce("place", F.lit(0)) / COLUMNS).alias("row")
    rows = placed.groupBy("conv_id", row).agg(
        *(F.max(F.when(F.col("place") % COLUMNS == i, F.col("turn"))).alias(name) for i, name in enumerate(names)),
        F.count("place").alias("turns"))
    size = sum(F.coalesce(F.col(name)["size"], F.lit(0)) for name in names)
    rows = rows.withColumns({"a": _xor("a", *names), "b": _xor("b", *names), "size": size, "range": F.floor(F.col("row") / ROW_RANGE)})
    rows = running_totals(rows, ["conv_id"], "range", ["row"], {
        "key_a": ("xor", "a"), "key_b": ("xor", "b"), "before": ("sum", "size")})
    key = F.struct((F.col("row") * COLUMNS).alias("depth"), F.col("key_a").alias("a"), F.col("key_b").alias("b"), F.col("before").alias("size"))
    return rows.select("conv_id", *names, key.alias("key"), F.struct("a", "b", "size", "turns").alias("own")), names


def _nodes(rows: DataFrame, names: list[str], *aggregates: Column) -> DataFrame:
    """One row per node from a ROLLUP of the turn columns: ``node``, ``parent``, ``depth``, ``before`` and the aggregates.

    ``before`` is the size of all turns above the node's last.
    """
    level = (F.lit(len(names)) - F.bit_count(F.grouping_id())).cast("int")
    found = rows.rollup("key", *names).agg(level.alias("level"), *aggregates).where("key IS NOT NULL")
    last = F.coalesce(*reversed(names))
    # Groups of conversations that end earlier repeat a node; so does a later row's key on its own.
    ends_here = F.when(F.col("level") == 0, F.col("key.depth") == 0).otherwise(F.element_at(F.array(*names), F.greatest("level", F.lit(1))).isNotNull())
    found = found.where(ends_here).withColumn("last", last)
    node = F.struct(*(_xor(lane, "key", *names).alias(lane) for lane in ("a", "b")))
    parent = F.struct(*(_xor(lane, "key", "last", *names).alias(lane) for lane in ("a", "b")))
    size = sum(F.coalesce(F.col(name)["size"], F.lit(0)) for name in names) - F.coalesce("last.size", F.lit(0))
    kept = [c for c in found.columns if c not in ("key", "level", "last", *names)]
    return found.select(node.alias("node"), F.when(last.isNotNull(), parent).alias("parent"),
                        (F.col("key.depth") + F.col("level")).alias("depth"), (F.col("key.size") + size).alias("before"), *kept)


def _checksum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One checksum per node over its conversation ids. Holds a range of ids at a time, however many there are."""
    kind = pa.schema([("node", pa.struct([("a", pa.int64()), ("b", pa.int64())])), ("ends_sha256", pa.string())])
    node, digest = None, None
    for batch in batches:
        done = []
        for at, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if at == node:
                digest.update(b",")
            else:
                done += [(node, digest.hexdigest())] if digest else []
                node, digest = at, hashlib.sha256()
            digest.update(ids.encode())
        yield pa.RecordBatch.from_pylist([dict(zip(kind.names, row)) for row in done], kind)
    yield pa.RecordBatch.from_pylist([dict(zip(kind.names, (node, digest.hexdigest())))] if digest else [], kind)


def _ends(rows: DataFrame) -> DataFrame:
    """``ends_sha256`` of the nodes at which conversations end."""
    last = rows.groupBy("conv_id").agg(F.struct(F.bit_xor("own.a").alias("a"), F.bit_xor("own.b").alias("b")).alias("node"))
    ids = last.groupBy("node", F.floor(F.col("conv_id") / ID_RANGE).alias("range")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    ids = ids.repartition("node").sortWithinPartitions("node", "range").select("node", "ids")
    return ids.mapInArrow(_checksum, "node struct<a:long,b:long>, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The trie of all conversations, given as rows of ``conv_id``, ``turn``, ``role`` and ``text`` in the order of
    :func:`place_turns`. ``conversations`` may list ids in a column ``conv_id``, so that those without turns count.

    Each distinct beginning of ``depth`` turns (role and text) is a node, from the root without turns; conversations that
    begin so are its members. Returns ``conv_id`` (the smallest member), ``depth``, ``parent_conv_id`` (the parent's
    ``conv_id``), ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes from here down), ``saved_tokens`` (over the
    nodes from here down, bytes of the last text that members but one repeat) and ``ends_sha256`` (of the ids of members
    that end here, ascending, joined by commas). Without conversations there are no nodes. The turn columns and the
    nodes are stored in the shared checkpoint folder.
    """
    rows, names = _turn_rows(turns, conversations)
    rows = lineage_cut(rows)
    rows = rows.join(rows.groupBy("conv_id").agg(F.sum("own.turns").alias("length"), F.sum("own.size").alias("size")), "conv_id")
    # The first node of which a conversation is the smallest member; all above it belong to smaller ones.
    firsts = _nodes(rows, names, F.min("conv_id").alias("conv_id"), F.max("length").alias("longest")).groupBy("conv_id").agg(
        F.min_by("before", "depth").alias("shared"), F.max((F.col("longest") == F.col("depth")).cast("long")).alias("leaf"))
    rows = rows.join(firsts, "conv_id", "left").withColumn("shared", F.coalesce("shared", "size"))
    nodes = lineage_cut(_nodes(
        rows, names, F.min(F.struct("conv_id", "shared")).alias("first"), F.count("*").alias("n_convs"),
        F.sum("shared").alias("shared"), F.coalesce(F.sum("leaf"), F.lit(0)).alias("n_leaves")))
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("first.conv_id").alias("parent_conv_id"))
    nodes = nodes.join(children, "node", "left").join(_ends(rows), "node", "left").join(parents, "parent", "left")
    return nodes.select(
        "first.conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs",
        F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves",
        (F.col("shared") - F.col("first.shared") - (F.col("n_convs") - 1) * F.col("before")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
