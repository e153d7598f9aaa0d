"""The prefix trie of conversations: which beginnings they share, and what sharing them saves.

A node is a distinct row of first turns. The trie is built as a burst trie. At first all conversations lie in one
container under the root. A container with more than ``MOST_IN_CONTAINER`` different conversations bursts: its node
becomes a trie head, and its conversations move on to containers by their next turn. How deep this goes
follows from one count per beginning, so a long shared beginning needs no more rounds than a short one. The containers
are then dealt over the cluster. Each is sorted and swept once, with only the nodes of the current conversation
open, and each closed node hands its totals to its parent. The heads add up the totals of the
containers below them.

A conversation is written as its *path*, one step per turn: a hash of all turns up to it, which names the node, and the size
of its text. Equal conversations are one path with a number of members, so copies don't fill containers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.conversations import batched, in_order, rows, turn_order
from ledgerline.session import stored

MOST_IN_CONTAINER = 1000
NAME, STEP = 16, 24  # bytes of a node's name, and of a step: the name and 8 bytes for the size of the text
ROOT = bytes(NAME)
NO_MEMBERS = hashlib.sha256().hexdigest()

PATHS = pa.schema([("conv_id", pa.int64()), ("path", pa.binary())])


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def path(turns: Iterator[tuple]) -> bytes:
        steps, name = [], ROOT
        for _, content, size in turns:
            if content is not None:
                name = xxhash.xxh3_128_digest(name + content)
                steps.append(name + size.to_bytes(STEP - NAME, "big"))
        return b"".join(steps)

    yield from batched(((conv_id, path(turns)) for conv_id, turns in groupby(rows(batches), itemgetter(0))), PATHS)


def conversation_paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """(conv_id, path) of every conversation; those of ``conversations`` that have no turns get an empty path."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    content = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    number = F.col("turn").cast("long").alias("turn")
    known = turns.select(F.col("conv_id").cast("long").alias("conv_id"), number, "role", "text")
    coded = known.select("conv_id", *turn_order(), content.alias("content"), F.octet_length(text).cast("long").alias("size"))
    ids = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    both = coded.unionByName(ids, allowMissingColumns=True).filter("conv_id is not null")
    return in_order(both).select("conv_id", "content", "size").mapInArrow(_paths, "conv_id long, path binary")


MEMBERS = pa.schema([("node", pa.binary()), ("conv_id", pa.int64()), ("n", pa.int64()), ("ends_sha256", pa.string())])


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def members(node: bytes, ids: Iterator[tuple]) -> tuple:
        first = next(ids)[1]
        whole, n = hashlib.sha256(str(first).encode()), 1
        for _, conv_id in ids:
            whole.update(f",{conv_id}".encode())
            n += 1
        return node, first, n, whole.hexdigest()

    yield from batched((members(node, ids) for node, ids in groupby(rows(batches), itemgetter(0))), MEMBERS)


def _depth(path: str) -> Column:
    return (F.octet_length(path) / STEP).cast("int")


def _name(path: str | Column, depth: Column) -> Column:
    """The node at a depth of a path."""
    return F.when(depth == 0, F.lit(ROOT)).otherwise(F.substring(path, (depth - 1) * STEP + 1, F.lit(NAME)))


def _size(path: str, depth: Column) -> Column:
    size = F.conv(F.hex(F.substring(path, (depth - 1) * STEP + NAME + 1, F.lit(STEP - NAME))), 16, 10)
    return F.when(depth == 0, F.lit(0)).otherwise(size.cast("long"))


def different_conversations(paths: DataFrame) -> DataFrame:
    """(path, conv_id, n, ends_sha256, node): a row per different path with its smallest conversation and their number."""
    ends = paths.select(_name("path", _depth("path")).alias("node"), "conv_id")
    ends = ends.repartition("node").sortWithinPartitions("node", "conv_id")
    ends = ends.mapInArrow(_members, "node binary, conv_id long, n long, ends_sha256 string")
    return ends.join(paths, "conv_id")


NODES = pa.schema(
    [
        *((name, pa.int64()) for name in ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")),
        ("ends_sha256", pa.string()),
        ("above", pa.binary()),
    ]
)
NODE_COLUMNS = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"


class _Open:
    """A node whose conversations are still passing, with what its closed children handed up."""

    __slots__ = ("name", "size", "conv_id", "n", "leaves", "saved", "ends", "children")

    def __init__(self, step: bytes):
        self.name, self.size = step[:NAME], int.from_bytes(step[NAME:], "big")
        self.conv_id, self.n, self.leaves, self.saved, self.ends, self.children = None, 0, 0, 0, NO_MEMBERS, []

    def add(self, conv_id: int, n: int) -> None:
        self.conv_id = conv_id if self.conv_id is None else min(self.conv_id, conv_id)
        self.n += n

    def totals(self, depth: int) -> tuple:
        return self.conv_id, depth, self.n, len(self.children), self.leaves or 1, self.saved + (self.n - 1) * self.size, self.ends


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All nodes of containers whose paths come sorted; ``above`` leads to the head and is set for a container's first node."""

    def close(nodes: list[_Open], above: bytes, head: int) -> Iterator[tuple]:
        node, depth = nodes.pop(), len(above) // STEP + len(nodes) + 1
        for conv_id, below, *rest in node.children:
            yield conv_id, below, node.conv_id, *rest, None
        done = node.totals(depth)
        if nodes:
            parent = nodes[-1]
            parent.add(node.conv_id, node.n)
            parent.leaves, parent.saved = parent.leaves + done[4], parent.saved + done[5]
            parent.children.append(done)
        else:
            yield *done[:2], head, *done[2:], above

    def swept() -> Iterator[tuple]:
        nodes, above, head = [], b"", None
        for path, conv_id, n, ends, burst, head_now in rows(batches):
            begin = burst * STEP
            at = begin
            if above == path[:begin]:
                for node in nodes:
                    if path[at : at + NAME] != node.name:
                        break
                    at += STEP
            while len(nodes) > (at - begin) // STEP:
                yield from close(nodes, above, head)
            above, head = path[:begin], head_now
            nodes.extend(_Open(path[i : i + STEP]) for i in range(at, len(path), STEP))
            nodes[-1].add(conv_id, n)
            nodes[-1].ends = ends
        while nodes:
            yield from close(nodes, above, head)

    yield from batched(swept(), NODES)


def prefix_trie(turns: DataFrame, conversations: DataFrame, most_in_container: int = MOST_IN_CONTAINER) -> DataFrame:
    """One row per node of the prefix trie of ``turns`` (conv_id, turn, role, text; other columns are ignored).

    (conv_id, depth) names a node: the smallest conversation that begins with it, and its number of turns.
    ``parent_conv_id`` does so for its parent. ``n_convs`` conversations begin with it, those that end there are in
    ``ends_sha256``, the SHA-256 of their ids in ascending order. ``n_leaves`` counts the nodes without children in its
    subtree, itself included, and ``saved_tokens`` is the number of text bytes that need to be processed
    only once there. Turns are taken by number, nulls first, those with equal numbers by role and text; a
    null role or text counts as empty. ``conversations`` names conversations that count even without
    turns. Rows without a conv_id are left out. Without conversations there is no node.
    """
    different = stored(different_conversations(stored(conversation_paths(turns, conversations))))
    depths = F.explode(F.sequence(F.lit(0), _depth("path"))).alias("depth")
    passed = different.select("conv_id", "n", "path", depths)
    passed = passed.select("conv_id", "n", "depth", _name("path", F.col("depth")).alias("head"))
    heads = passed.groupBy("head", "depth").agg(F.count(F.lit(1)).alias("different"), F.sum("n").alias("n_convs"), F.min("conv_id").alias("head_conv_id"))
    heads = stored(heads.filter((F.col("different") > most_in_container) | (F.col("depth") == 0)).drop("different"))

    # The deepest head on a conversation's way holds its container, or its end.
    last = passed.join(heads.select("head", "head_conv_id"), "head").groupBy("conv_id").agg(F.max(F.struct("depth", "head_conv_id")).alias("last"))
    held = different.join(last, "conv_id").select("path", "conv_id", "n", "ends_sha256", F.col("last.depth").alias("burst"), F.col("last.head_conv_id").alias("head_conv_id"))
    held = held.filter(_depth("path") > F.col("burst")).withColumn("container", _name("path", F.col("burst") + 1))
    swept = held.repartition("container").sortWithinPartitions("path").drop("container").mapInArrow(_sweep, f"{NODE_COLUMNS}, above binary")
    swept = stored(swept)
    return swept.drop("above").unionByName(_heads(heads, swept, different))


def _heads(heads: DataFrame, swept: DataFrame, different: DataFrame) -> DataFrame:
    """The rows of the trie heads: each adds up the containers and heads below it."""
    ways = different.select(F.col("conv_id").alias("head_conv_id"), "path")
    placed = heads.join(ways, "head_conv_id").withColumn("path", F.substring("path", F.lit(1), F.col("depth") * STEP))
    placed = stored(placed.withColumn("size", _size("path", F.col("depth"))))
    own = placed.select(F.col("path").alias("above"), F.lit(0).alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("size")).alias("saved_tokens"), F.lit(-1).alias("child"))
    below = swept.filter("above is not null").select("above", "n_leaves", "saved_tokens", F.lit(0).alias("child"))
    # ``child`` is how far above its parent a row starts: a container's first node hangs on the last head of ``above``, a head on the one before.
    shares = own.unionByName(below).groupBy("above", "child").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"), F.count(F.lit(1)).alias("rows"))
    shares = shares.select("*", F.explode(F.sequence(F.lit(0), _depth("above"))).alias("depth"))
    direct = F.when(F.col("depth") == _depth("above") + F.col("child"), F.col("rows")).otherwise(0)
    totals = shares.groupBy(_name("above", F.col("depth")).alias("head")).agg(
        F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"), F.sum(direct).alias("n_children")
    )
    parents = heads.select(F.col("head").alias("parent"), F.col("head_conv_id").alias("parent_conv_id"))
    parent = F.when(F.col("depth") > 0, _name("path", F.col("depth") - 1))
    ends = different.select(F.col("node").alias("head"), "ends_sha256")
    found = placed.withColumn("parent", parent).join(parents, "parent", "left").join(totals, "head").join(ends, "head", "left")
    return found.select(
        F.col("head_conv_id").alias("conv_id"),
        F.col("depth").cast("long").alias("depth"),
        "parent_conv_id",
        "n_convs",
        "n_children",
        F.greatest("n_leaves", F.lit(1)).alias("n_leaves"),
        "saved_tokens",
        F.coalesce("ends_sha256", F.lit(NO_MEMBERS)).alias("ends_sha256"),
    )
