"""Shared beginnings of conversations: a burst trie.

A node is a sequence of turns with which at least one conversation starts.  All conversations first lie in one
container below the root.  A container with too many of them bursts: its node becomes a trie head, and they move into
one container per next turn.  What remains small is sorted and swept once, which yields the nodes below
each head, while the few heads are added up from what lies below them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import written
from quarry.session import ship_package

#: Conversations that a container holds before it bursts.
CONTAINER = 1_000
#: Conversation ids per piece of text when the ids that end at a head are listed.
IDS_PER_PIECE = 65_536


def _digest(data: Column) -> Column:
    """16 bytes that name ``data``."""
    return F.unhex(F.substring(F.sha2(data, 256), 1, 32))


def turn_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Each conversation as the ids of its turns: conv_id, path (turn ids in order), words (of each turn)."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    turn = F.struct(
        "turn",
        _digest(F.concat(F.length(role), F.lit(":"), role, text).cast("binary")).alias("id"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words"),
    )
    rows = turns.select("conv_id", turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    return (
        rows.where("conv_id IS NOT NULL")
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list("turn")).alias("turns"))
        .select("conv_id", F.col("turns.id").alias("path"), F.col("turns.words").alias("words"))
    )


def _burst(paths: DataFrame, container: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Containers, heads, and the conversations that end at a head.

    One pass per turn that more than ``container`` conversations have in common, and only over those.
    """
    start = {"key": F.lit(b""), "parent": F.lit(None).cast("binary"), "depth": F.lit(0), "above": F.array().cast("array<binary>")}
    inside = written(paths.withColumns(start), "conversations")
    settled, heads, ended = [], [], []
    while True:
        last = F.when(F.col("depth") > 0, F.element_at("words", F.col("depth"))).otherwise(0)
        sizes = inside.groupBy("key").agg(
            F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.first("parent").alias("parent"),
            F.first("depth").alias("depth"), F.first("above").alias("above"), F.first(last).alias("words"),
        )
        burst = written(sizes.where(F.col("n_convs") > container), "heads")
        settled.append(inside.join(burst, "key", "left_anti"))
        heads.append(burst)
        if burst.isEmpty():
            break
        moved = inside.join(burst, "key", "left_semi")
        ended.append(moved.where(F.size("path") == F.col("depth")).select("key", "conv_id"))
        below = moved.where(F.size("path") > F.col("depth"))
        next_key = _digest(F.concat("key", F.element_at("path", F.col("depth") + 1)))
        inside = written(
            below.select(
                "conv_id", "path", "words", next_key.alias("key"), F.col("key").alias("parent"),
                (F.col("depth") + 1).alias("depth"), F.concat("above", F.array("key")).alias("above"),
            ),
            "conversations",
        )
    none = settled[0].select("key", "conv_id").limit(0)
    return reduce(DataFrame.unionByName, settled), reduce(DataFrame.unionByName, heads), reduce(DataFrame.unionByName, ended, none)


_NODES = pa.schema(
    [("parent", pa.binary()), ("conv_id", pa.int64()), ("depth", pa.int64()), ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()),
     ("n_children", pa.int64()), ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()), ("ends_sha256", pa.string())]
)
_NODE_COLUMNS = (
    "parent binary, conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, "
    "n_children bigint, n_leaves bigint, saved_tokens bigint, ends_sha256 string"
)


class _Node:
    __slots__ = ("children", "depth", "ends", "first", "leaves", "members", "parent", "saved", "words")

    def __init__(self, parent: _Node | None, depth: int, words: int, first: int):
        self.parent, self.depth, self.words, self.first = parent, depth, words, first
        self.members = self.children = self.leaves = self.saved = 0
        self.ends: list[str] = []


def sweep(top: int, conversations: Iterator[tuple[int, list[bytes], list[int]]]) -> list[_Node]:
    """The nodes from depth ``top`` on of one container's conversations (id, path, words), sorted by path and id."""
    nodes: list[_Node] = []
    branch: list[_Node] = []  # the nodes of the last conversation, from ``top`` down
    before: list[bytes] = []
    for conv_id, path, words in conversations:
        shared = top
        while branch and shared < min(len(path), len(before)) and path[shared] == before[shared]:
            shared += 1
        del branch[shared - top + 1 :]
        for depth in range(top + len(branch), len(path) + 1):
            node = _Node(branch[-1] if branch else None, depth, words[depth - 1] if depth else 0, conv_id)
            branch.append(node)
            nodes.append(node)
        branch[-1].members += 1
        branch[-1].ends.append(str(conv_id))
        before = path
    for node in reversed(nodes):  # children come after their parents
        node.leaves = node.leaves or 1
        node.saved += (node.members - 1) * node.words
        if (above := node.parent) is not None:
            above.first = min(above.first, node.first)
            above.members += node.members
            above.children += 1
            above.leaves += node.leaves
            above.saved += node.saved
    return nodes


def _runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[object, Iterator[dict]]]:
    """The rows of sorted ``batches`` by ``key``, one group after the other."""
    return groupby((row for batch in batches for row in batch.to_pylist()), lambda row: row[key])


def _swept(containers: DataFrame) -> DataFrame:
    """The nodes of all ``containers``; parent is set for those right below a head, whose parent_conv_id is still open."""

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in _runs(batches, "key"):
            first = next(rows)
            found = sweep(first["depth"], ((r["conv_id"], r["path"], r["words"]) for r in chain([first], rows)))
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "parent": first["parent"] if n.parent is None else None, "conv_id": n.first, "depth": n.depth,
                        "parent_conv_id": n.parent and n.parent.first, "n_convs": n.members, "n_children": n.children,
                        "n_leaves": n.leaves, "saved_tokens": n.saved,
                        "ends_sha256": hashlib.sha256(",".join(n.ends).encode()).hexdigest(),
                    }
                    for n in found
                ],
                _NODES,
            )

    ordered = containers.drop("above").repartition("key").sortWithinPartitions("key", "path", "conv_id")
    return ordered.mapInArrow(nodes, _NODE_COLUMNS)


def _listed(ended: DataFrame) -> DataFrame:
    """SHA-256 of the ascending conversation ids that end at each head: key, ends_sha256.

    The ids are put into text in pieces by many tasks; what reads them in order only holds one piece.
    """
    ids = F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string"))
    pieces = ended.groupBy("key", F.floor(F.col("conv_id") / IDS_PER_PIECE).alias("piece")).agg(F.array_join(ids, ",").alias("ids"))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, rows in _runs(batches, "key"):
            digest = hashlib.sha256(next(rows)["ids"].encode())
            for row in rows:
                digest.update(b"," + row["ids"].encode())
            yield pa.RecordBatch.from_pylist([{"key": key, "ends_sha256": digest.hexdigest()}])

    return pieces.repartition("key").sortWithinPartitions("key", "piece").mapInArrow(digests, "key binary, ends_sha256 string")


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None, container: int = CONTAINER) -> DataFrame:
    """All distinct beginnings of the conversations in ``turns`` (conv_id, turn, role, text), one row each.

    Columns: conv_id (the smallest that begins so), depth (turns; 0 for the root), parent_conv_id (null for the root),
    n_convs, n_children, n_leaves (childless nodes in the subtree, the node itself included), saved_tokens (words
    that need not be read again in the subtree, when each node is read once), ends_sha256 (of the ascending ids, joined by
    commas, of the conversations that are no longer than this).

    Turns are ordered by number, null first, those of equal number in a fixed order of their own.  Null role and text count as
    empty.  ``conversations`` (conv_id) may name some without turns, which belong to the root.  Rows without conv_id
    are left out.  No conversations, no nodes.  A conversation's turn ids, 16 bytes each, must fit in a row.
    """
    ship_package(turns.sparkSession)
    containers, heads, ended = _burst(turn_paths(turns, conversations), container)
    small = written(_swept(containers), "trie-nodes")
    heads = written(heads, "trie-heads")
    tops = small.where("parent IS NOT NULL").groupBy(F.col("parent").alias("key")).agg(
        F.count("*").alias("containers"), F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("saved")
    )
    inner = heads.where("parent IS NOT NULL").groupBy(F.col("parent").alias("key")).agg(F.count("*").alias("inner"))
    own = written(
        heads.join(tops, "key", "left").join(inner, "key", "left").fillna(0, ["containers", "leaves", "saved", "inner"])
        .withColumn("n_children", F.col("containers") + F.col("inner"))
        .withColumn("leaves", F.when(F.col("n_children") == 0, 1).otherwise(F.col("leaves")))
        .withColumn("saved", F.col("saved") + (F.col("n_convs") - 1) * F.col("words")),
        "trie-heads",
    )
    # Each head counts for itself and for all heads above it.
    whole = (
        own.select(F.explode(F.concat("above", F.array("key"))).alias("key"), "leaves", "saved")
        .groupBy("key")
        .agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))
    )
    large = (
        own.drop("leaves", "saved", "words")
        .join(whole, "key")
        .join(_listed(ended), "key", "left")
        .fillna(hashlib.sha256(b"").hexdigest(), ["ends_sha256"])
    )
    names = heads.select(F.col("key").alias("parent"), F.col("conv_id").alias("head_conv_id"))
    return (
        small.unionByName(large.select(F.lit(None).cast("bigint").alias("parent_conv_id"), *[c for c in small.columns if c != "parent_conv_id"]))
        .join(names, "parent", "left")
        .select(
            "conv_id", F.col("depth").cast("bigint").alias("depth"), F.coalesce("parent_conv_id", "head_conv_id").alias("parent_conv_id"),
            "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256",
        )
    )
