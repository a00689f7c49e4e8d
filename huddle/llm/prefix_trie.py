"""The trie of conversation beginnings: which turns are shared, by whom, and what a prefix cache would save.

Conversations are sorted by their turns, so the members of a node lie side by side.
A size-weighted sample gives splitters, which cut this order into shards. A node with
members in two shards has a splitter between them and is a beginning of that
splitter. So the splitters' beginnings, a small trie called the skeleton, are
broadcast; each shard finishes every other node in one pass, and for skeleton nodes
leaves a partial result, which are added up afterwards. Identical conversations are
ordered by id and may be cut as well, so a very common one fills no single shard.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.session import join_path, written

UNIT = 32  # characters of a turn's digest
SHARD_TURNS = 20_000
MAX_SHARDS = 2_000
SAMPLE_TURNS = 200_000  # expected number of sampled turns, which bounds the skeleton however long conversations are
ROWS_OUT = 10_000
NODE = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
FOUND = ("skeleton int, shard int, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
         "n_leaves long, saved_tokens long, ends_sha256 string, parent int, text_bytes long")


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, path, sizes): the digests of a conversation's turns in order, and their texts' UTF-8 bytes."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text))
    # Equal turns follow each other by role and text; nulls sort first.
    turn = F.struct("turn", role.alias("role"), digest.alias("digest"), F.octet_length(text).alias("size"))
    rows = turns.select("conv_id", turn.alias("t"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    found = rows.where(F.col("conv_id").isNotNull()).groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    return found.select("conv_id", F.array_join("t.digest", "").alias("path"), F.col("t.size").alias("sizes"))


def choose_splitters(paths: DataFrame) -> list[tuple[str, int]]:
    """(path, conv_id) that cut the sorted conversations into shards of about equally many turns."""
    weight = F.size("sizes") + 1
    total = paths.agg(F.sum(weight)).first()[0] or 0
    shards = min(MAX_SHARDS, -(-total // SHARD_TURNS))
    if shards <= 1:
        return []
    sample = paths if total <= SAMPLE_TURNS else paths.sample(SAMPLE_TURNS / total, seed=1)
    rows = sorted(map(tuple, sample.select("path", "conv_id", weight).collect()))
    step, seen, chosen = sum(r[2] for r in rows) / shards, 0, []
    for path, conv_id, size in rows:
        seen += size
        if seen >= step * (len(chosen) + 1) and len(chosen) < shards - 1:
            chosen.append((path, conv_id))
    return chosen


def build_skeleton(splitters: list[tuple[str, int]]) -> dict[tuple[int, str], int]:
    """Numbers of the splitters' beginnings by (parent's number, turn); the root is 0 and parents come first."""
    found: dict[tuple[int, str], int] = {}
    for path, _ in splitters:
        at = 0
        for start in range(0, len(path), UNIT):
            at = found.setdefault((at, path[start:start + UNIT]), len(found) + 1)
    return found


class _Node:
    """An open node of a shard's current path."""

    __slots__ = ("number", "size", "n_convs", "conv_id", "n_children", "n_leaves", "saved", "ends", "waiting")

    def __init__(self, number: int | None, size: int):
        self.number, self.size = number, size
        self.n_convs = self.n_children = self.n_leaves = self.saved = 0
        self.conv_id: int | None = None
        self.ends: list[str] | hashlib._Hash | None = None
        self.waiting: list[list] = []  # finished children, until the smallest member of this node is known

    def count(self, n: int, conv_id: int) -> None:
        self.n_convs += n
        self.conv_id = conv_id if self.conv_id is None else min(self.conv_id, conv_id)

    def end(self, conv_id: int) -> None:
        """A conversation ends here; they come by ascending id."""
        self.count(1, conv_id)
        if self.number is not None:
            self.ends = self.ends or []
            self.ends.append(str(conv_id))
        elif self.ends is None:
            self.ends = hashlib.sha256(str(conv_id).encode())
        else:
            self.ends.update(b",%d" % conv_id)


NO_ENDS = hashlib.sha256(b"").hexdigest()


def _close(stack: list[_Node], shard: int) -> Iterator[list]:
    """Finish the deepest open node: rows in the order of ``FOUND``."""
    node, depth = stack.pop(), len(stack)
    parent = stack[-1] if stack else None
    for row in node.waiting:
        row[4] = node.conv_id
        yield row
    if parent is not None:
        parent.count(node.n_convs, node.conv_id)
    if node.number is not None:
        yield [node.number, shard, node.conv_id, depth, None, node.n_convs, node.n_children, node.n_leaves, node.saved,
               ",".join(node.ends or []), None, node.size]
        return
    leaves, saved = node.n_leaves or 1, node.saved + (node.n_convs - 1) * node.size
    parent.n_children, parent.n_leaves, parent.saved = parent.n_children + 1, parent.n_leaves + leaves, parent.saved + saved
    row = [None, shard, node.conv_id, depth, None, node.n_convs, node.n_children, leaves, saved,
           node.ends.hexdigest() if node.ends else NO_ENDS, parent.number, node.size]
    if parent.number is None:
        parent.waiting.append(row)
    else:
        yield row


def shard_nodes(rows: Iterator[tuple], skeleton: dict[tuple[int, str], int]) -> Iterator[list]:
    """Nodes of conversations (shard, path, conv_id, sizes) in sorted order, and partial results of skeleton nodes."""
    for shard, members in groupby(rows, key=lambda r: r[0]):
        stack, before = [_Node(0, 0)], ""
        for _, path, conv_id, sizes in members:
            shared, most = 0, min(len(path), len(before))
            if path == before:
                shared = len(path) // UNIT
            else:
                while shared * UNIT < most and path.startswith(before[shared * UNIT:(shared + 1) * UNIT], shared * UNIT):
                    shared += 1
            while len(stack) > shared + 1:
                yield from _close(stack, shard)
            for k in range(shared, len(sizes)):
                parent = stack[-1].number
                number = None if parent is None else skeleton.get((parent, path[k * UNIT:(k + 1) * UNIT]))
                stack.append(_Node(number, sizes[k]))
            stack[-1].end(conv_id)
            before = path
        while stack:
            yield from _close(stack, shard)


def _tables(rows: Iterator[list]) -> Iterator[pa.RecordBatch]:
    kinds = [pa.int32() if kind == "int" else pa.int64() if kind == "long" else pa.string()
             for kind in (field.split()[1] for field in FOUND.split(", "))]
    names, held = [field.split()[0] for field in FOUND.split(", ")], []

    def batch() -> pa.RecordBatch:
        return pa.record_batch([pa.array(c, kind) for c, kind in zip(zip(*held), kinds)], names)

    for row in rows:
        held.append(row)
        if len(held) == ROWS_OUT:
            yield batch()
            held.clear()
    if held:
        yield batch()


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per skeleton node from its partial results, which come by shard; ids of ends stream into the digest."""
    def sums() -> Iterator[list]:
        for number, parts in groupby(_rows(batches), key=lambda r: r[0]):
            digest, first, total = hashlib.sha256(), True, None
            for part in parts:
                if part[9]:
                    digest.update((part[9] if first else "," + part[9]).encode())
                    first = False
                if total is None:
                    total = list(part)
                else:
                    total[2] = min(total[2], part[2])
                    total[5:9] = (a + b for a, b in zip(total[5:9], part[5:9]))
            total[9] = digest.hexdigest()
            yield total
    return _tables(sums())


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations, the empty one (the root) included.

    ``turns`` has conv_id, turn, role and text; ``conversations`` may add conv_ids
    without turns, which belong to the root alone. Turns are ordered by ``turn``,
    nulls first, and equal ones by role and text; a null role or text counts as
    empty. Rows without conv_id take no part; without any conversation there is no
    node. Other columns are not read.

    A node's members are the conversations that begin with it. Columns: ``conv_id``,
    the smallest member; ``depth`` in turns; ``parent_conv_id``, the parent's smallest
    member; ``n_convs``, members; ``n_children``; ``n_leaves``, childless nodes of the
    subtree; ``saved_tokens``, over the subtree, the UTF-8 bytes of each node's last text
    for every member but one; ``ends_sha256``, digest of the comma-joined ids, in
    ascending order, of the members that end there.
    """
    paths = written(conversation_paths(turns, conversations), "conversation-paths")
    spark = paths.sparkSession
    splitters = choose_splitters(paths)
    skeleton = spark.sparkContext.broadcast((splitters, build_skeleton(splitters)))

    @F.arrow_udf("int")
    def shard_of(path: pa.Array, conv_id: pa.Array) -> pa.Array:
        return pa.array([bisect_left(skeleton.value[0], key) for key in zip(path.to_pylist(), conv_id.to_pylist())],
                        pa.int32())

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _tables(shard_nodes(_rows(batches), skeleton.value[1]))

    dealt = paths.select(shard_of("path", "conv_id").alias("shard"), "path", "conv_id", "sizes")
    dealt = dealt.repartition(len(splitters) + 1, "shard").sortWithinPartitions("shard", "path", "conv_id")
    found = written(dealt.mapInArrow(nodes, FOUND), "trie-nodes")
    partial = found.where("skeleton is not null").repartition("skeleton").sortWithinPartitions("skeleton", "shard")
    # As many rows as the skeleton, which is on the driver already, has nodes.
    whole = {r["skeleton"]: r.asDict() for r in partial.mapInArrow(_add_up, FOUND).collect()}
    parents = {number: parent for (parent, _), number in skeleton.value[1].items()}
    for number in sorted(whole, reverse=True):  # children before parents
        node = whole[number]
        node["saved_tokens"] += (node["n_convs"] - 1) * node["text_bytes"]
        node["n_leaves"] = node["n_leaves"] or 1
        if number:
            above = whole[parents[number]]
            node["parent_conv_id"] = above["conv_id"]
            above["n_children"] += 1
            above["n_leaves"] += node["n_leaves"]
            above["saved_tokens"] += node["saved_tokens"]
    kinds = ", ".join(f"{c} {'string' if c == 'ends_sha256' else 'long'}" for c in NODE)
    upper = spark.createDataFrame([tuple(node[c] for c in NODE) for node in whole.values()], kinds)
    above = spark.createDataFrame([(number, node["conv_id"]) for number, node in whole.items()], "parent int, above long")
    lower = found.where("skeleton is null").join(F.broadcast(above), "parent", "left")
    lower = lower.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above"))
    return lower.select(*NODE).unionByName(upper)


def read_turns(spark: SparkSession, folder: str) -> DataFrame:
    """The conversations of a data folder, one row per turn."""
    return spark.read.parquet(join_path(folder, "conversations.parquet")).select("conv_id", "turn", "role", "text")
