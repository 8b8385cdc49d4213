"""The prefix trie of conversations: which ones begin with the same turns, and what that saves.

Conversations are held as strings of turn ids in containers, each below one node of the trie.  A container
with too much in it bursts: its node becomes a trie head, and a container for each next turn id takes its
place.  What remains is sorted and swept into nodes, container by container.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hivewatch.llm.columns import cut, words

CONTAINER_TURNS = 2_000    # turns that a container may hold
CONTAINER_ROWS = 16         # however long, so few conversations are never split further
LEVELS = 8                  # depths at which containers are counted at once
_MEMBER_BITS = 16           # this many low bits of their ids apart, members are listed together
_ID = 16                    # bytes of a turn id
_NOBODY = hashlib.sha256().hexdigest()


def _sequences(turns: DataFrame, members: DataFrame | None) -> DataFrame:
    """Each conversation as one string of turn ids, with the words of each turn."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    turn_id = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    rows = turns.where("conv_id is not null").select("conv_id", F.struct(
        "turn", turn_id.alias("id"), F.size(words(F.col("text"))).alias("words")).alias("t"))
    if members is not None:
        rows = rows.unionByName(members.where("conv_id is not null").select("conv_id"), allowMissingColumns=True)
    ordered = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    return ordered.select("conv_id", F.unhex(F.array_join("t.id", "")).alias("path"), F.col("t.words").alias("words"))


def _distinct(sequences: DataFrame) -> DataFrame:
    """One row per distinct sequence: its smallest conversation, their number, and a hash of their ids.

    Ids are first joined in blocks of bounded size, so of many copies only a few rows meet.
    """
    block = F.expr(f"shiftright(conv_id, {_MEMBER_BITS})").alias("block")
    listed = sequences.groupBy("path", "words", block).agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast(
        "array<string>"), ",").alias("ids"), F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"))

    def join(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_path, row, digest = None, [], hashlib.sha256()
        for batch in batches:
            done = []
            for path, counts, ids, n, first in zip(*(batch.column(c).to_pylist() for c in ("path", "words", "ids", "n_convs", "conv_id"))):
                if path == open_path:
                    digest.update(b"," + ids.encode())
                    row[2] += n
                    continue
                if open_path is not None:
                    done.append((*row, digest.hexdigest()))
                open_path, row, digest = path, [path, counts, n, first], hashlib.sha256(ids.encode())
            yield _batch(done, _SEQUENCE)
        if open_path is not None:
            yield _batch([(*row, digest.hexdigest())], _SEQUENCE)

    return listed.repartition("path").sortWithinPartitions("path", "block").mapInArrow(
        join, "path binary, words array<int>, n_convs long, conv_id long, ends_sha256 string")


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows)) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


_SEQUENCE = pa.schema({"path": pa.binary(), "words": pa.list_(pa.int32()), "n_convs": pa.int64(),
                       "conv_id": pa.int64(), "ends_sha256": pa.string()})


def _prefix(depth: str) -> str:
    """Names the trie node at ``depth`` above a row's path."""
    return f"md5(substring(path, 1, {_ID} * ({depth})))"


def _burst(items: DataFrame, most_turns: int) -> DataFrame:
    """``depth`` and ``node`` of every trie head: the nodes whose containers would hold too much."""
    heads, among, depth = None, items, 0
    while True:
        last = depth + LEVELS - 1
        levels = among.where(f"n >= {depth}").select("path", "n", F.explode(F.expr(f"sequence({depth}, least({last}, n))")).alias("depth"))
        found = cut(levels.select("depth", F.expr(_prefix("depth")).alias("node"), F.expr("n - depth + 1").alias("turns"))
                    .groupBy("depth", "node").agg(F.sum("turns").alias("turns"), F.count("*").alias("rows"))
                    .where(f"turns > {most_turns} and rows > {CONTAINER_ROWS}").select("depth", "node"))
        heads = found if heads is None else heads.union(found)
        deepest = found.where(f"depth = {last}").select("node")
        if deepest.isEmpty():
            return heads
        among = items.withColumn("node", F.expr(_prefix(str(last)))).join(deepest, "node", "left_semi").drop("node")
        depth = last + 1


_NODE = pa.schema({
    "conv_id": pa.int64(), "depth": pa.int64(), "parent_conv_id": pa.int64(), "n_convs": pa.int64(),
    "n_children": pa.int64(), "n_leaves": pa.int64(), "saved_tokens": pa.int64(), "ends_sha256": pa.string(),
    "above": pa.binary(), "above_words": pa.list_(pa.int32())})


def _sweep(items: Iterable[tuple], top: int) -> list[tuple]:
    """The nodes from depth ``top`` down of one container's sequences, which come in order."""
    nodes, stack, before = [], [], b""
    for path, counts, n_convs, conv_id, ends in items:
        shared = 0
        while shared < len(before) and before[shared:shared + _ID] == path[shared:shared + _ID]:
            shared += _ID
        del stack[max(shared // _ID + 1 - top, 0):]
        for depth in range(top + len(stack), len(path) // _ID + 1):
            # smallest conversation, depth, parent, conversations, children, leaves, saved words, ends, words
            nodes.append([conv_id, depth, stack[-1] if stack else None, 0, 0, 0, 0, _NOBODY, counts[depth - 1] if depth else 0])
            stack.append(nodes[-1])
        stack[-1][0] = min(stack[-1][0], conv_id)
        stack[-1][3], stack[-1][7], before = n_convs, ends, path
    above = (path[:_ID * (top - 1)], counts[:top - 1]) if top else (None, None)
    for node in reversed(nodes):    # children come after their parents
        node[5] = node[5] or 1
        node[6] += (node[3] - 1) * node[8]
        if node[2]:
            parent = node[2]
            parent[0] = min(parent[0], node[0])
            parent[4] += 1
            for i in (3, 5, 6):
                parent[i] += node[i]
    return [(conv, depth, parent and parent[0], *rest, *((None, None) if parent else above))
            for conv, depth, parent, *rest, _ in nodes]


def _swept(items: DataFrame) -> DataFrame:
    """The nodes of all containers; the topmost ones also carry the path to the head ``above``."""
    def sweep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        done = []
        for (_, top), inside in groupby(rows, key=lambda row: row[:2]):
            done += _sweep((row[2:] for row in inside), top)
            if len(done) >= 10_000:
                yield _batch(done, _NODE)
                done = []
        yield _batch(done, _NODE)

    placed = items.withColumn("container", F.expr(_prefix("top"))).repartition("container").sortWithinPartitions("container", "path")
    return placed.select("container", "top", "path", "words", "n_convs", "conv_id", "ends_sha256").mapInArrow(
        sweep, "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
               "saved_tokens long, ends_sha256 string, above binary, above_words array<int>")


def _head_nodes(parts: DataFrame) -> DataFrame:
    """The nodes of trie heads from what lies below them, with their own and their parents' names.

    Every part counts for all heads on its way to the root.
    """
    ways = parts.withColumn("at", F.explode(F.expr("sequence(0, length(path) div 16)"))).withColumn("here", F.expr(f"at = length(path) div {_ID}"))
    heads = cut(ways.groupBy(F.expr(_prefix("at")).alias("node"), F.col("at").cast("long").alias("depth")).agg(
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.sum("n_leaves").alias("n_leaves"),
        F.sum("saved_tokens").alias("below"), F.count_if(F.col("here") & F.col("is_child")).alias("n_tops"),
        F.max(F.when(F.col("here"), F.col("ends_sha256"))).alias("ends"), F.max(F.expr("get(words, at - 1)")).alias("last_words"),
        F.max(F.expr(f"substring(path, 1, {_ID} * at)")).alias("path")))
    own = F.coalesce((F.col("n_convs") - 1) * F.col("last_words"), F.lit(0))
    saved = heads.select("path", own.alias("own"), F.explode(F.expr("sequence(0, depth)")).alias("at")).groupBy(
        F.expr(_prefix("at")).alias("node")).agg(F.sum("own").alias("own"))
    parent = F.expr(f"if(depth = 0, null, {_prefix('depth - 1')})").alias("parent")
    linked = heads.withColumn("parent", parent)
    children = linked.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_heads"))
    parents = heads.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (linked.join(saved, "node").join(children, "node", "left").join(parents, "parent", "left").select(
        "node", "conv_id", "depth", "parent_conv_id", "n_convs", (F.col("n_tops") + F.coalesce("n_heads", F.lit(0))).alias("n_children"),
        "n_leaves", (F.col("below") + F.col("own")).alias("saved_tokens"), F.coalesce("ends", F.lit(_NOBODY)).alias("ends_sha256")))


def conversation_trie(turns: DataFrame, members: DataFrame | None = None,
                      container_turns: int = CONTAINER_TURNS) -> DataFrame:
    """One row for every distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    Turns are ordered by ``turn``, null first; equal ones by a hash.  A null role or text is empty, and rows
    without ``conv_id`` are left out.  ``members`` may name more conversations, which then have no turns.
    A node is a sequence of ``depth`` turns that some conversation begins with; the root is the empty one,
    and without conversations there is none.  Columns:

    - ``conv_id``: the smallest conversation that begins so; with ``depth`` it names the node
    - ``parent_conv_id``: the same of the node one turn shorter; null for the root
    - ``n_convs``, ``n_children``: conversations that begin so, and nodes one turn longer
    - ``n_leaves``: nodes without children in the subtree, this one included
    - ``saved_tokens``: words that need not be read again in the subtree if each node is read once
    - ``ends_sha256``: hash of the comma-joined ids of the conversations that end here, in order

    A conversation's turn ids, 20 bytes a turn, must fit in a task.
    """
    items = cut(_distinct(_sequences(turns, members)).withColumn("n", F.expr(f"cast(length(path) div {_ID} as int)")))
    heads = _burst(items, container_turns)
    deepest = heads.agg(F.max("depth")).first()[0]
    if deepest is None:     # the root's container holds everything
        return _swept(items.withColumn("top", F.lit(0))).drop("above", "above_words")
    on_way = items.select("conv_id", "path", F.explode(F.expr(f"sequence(0, least(n, {deepest}))")).alias("depth"))
    tops = on_way.select("conv_id", "depth", F.expr(_prefix("depth")).alias("node")).join(heads, ["depth", "node"]).groupBy(
        "conv_id").agg((F.max("depth") + 1).alias("top"))
    items = cut(items.join(tops, "conv_id"))
    nodes = cut(_swept(items.where("n >= top")))
    tops = nodes.where("above is not null").withColumnsRenamed({"above": "path", "above_words": "words"})
    ended = items.where("n < top").select("path", "words", "conv_id", "n_convs", F.lit(0).alias("n_leaves"),
                                          F.lit(0).alias("saved_tokens"), "ends_sha256", F.lit(False).alias("is_child"))
    merged = cut(_head_nodes(ended.unionByName(tops.select(
        "path", "words", "conv_id", "n_convs", "n_leaves", "saved_tokens", F.lit(None).cast("string").alias("ends_sha256"),
        F.lit(True).alias("is_child")))))
    parents = merged.select("node", F.col("conv_id").alias("parent_conv_id"))
    below = tops.drop("parent_conv_id").withColumn("node", F.md5("path")).join(parents, "node")
    columns = [f.name for f in _NODE][:8]
    return nodes.where("above is null").select(columns).union(below.select(columns)).union(merged.select(columns))
