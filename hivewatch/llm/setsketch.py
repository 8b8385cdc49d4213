"""Near-duplicate documents: SetSketch registers, banding, and links confirmed on full sets."""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hivewatch.llm.columns import cut
from hivewatch.llm.components import connected_components
from hivewatch.llm.hashing import joined, mix, run_hashes, text_bytes, word_spans

BANDS, ROWS = 32, 6         # a pair at similarity 0.8 shares no band once in 17,000 times
REGISTERS = BANDS * ROWS
BASE = 1.001                # ratio of neighbouring register values
RATE = 20.0                 # of the exponential values; keeps registers of small sets above 0
NO_ID = -(1 << 63)          # stands for a null id
SLACK = 0.13                # 4.5 standard errors of an estimate at similarity 0.8
HASH_BYTES = 6              # of a shingle in a full set; two of 100,000 are alike once in 50,000 sets
BLOCK = 1024                # sets of a large band that are compared with as many others at a time


@functools.cache
def _factors() -> np.ndarray:
    return np.random.default_rng(2).integers(0, 1 << 63, REGISTERS, np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Each text's distinct runs of ``size`` words, A-Z lower-cased, as sorted hashes.

    A text with fewer words is one run; a text without words has none.
    """
    data, starts = text_bytes(texts)
    for at in range(len(texts)):
        # One text at a time: sets differ in size, and a very long text stays the only one.
        hashes = word_spans(data, starts[at:at + 2], lower=True)[0]
        if len(hashes) >= size:
            yield np.unique(run_hashes(hashes, size)[:len(hashes) - size + 1])
        else:
            yield np.array([functools.reduce(joined, hashes[:, None])[0]] if len(hashes) else [], np.uint64)


def registers(shingles: np.ndarray) -> np.ndarray:
    """A set's SetSketch: minima of exponential values, stored as truncated steps of a power.

    The sketch of a union is the larger of two registers everywhere.
    """
    least = np.full(REGISTERS, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 1024):
        np.minimum(least, (shingles[at:at + 1024, None] * _factors()).min(axis=0), out=least)
    value = -np.log1p(-np.minimum((least + 0.5) / 2.0 ** 64, 1 - 1e-16)) / RATE
    return np.clip(np.floor(1 - np.log(value) / np.log(BASE)), 0, 65535).astype("<u2")


def similarity(left: np.ndarray, right: np.ndarray, n_left: np.ndarray, n_right: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity of sets, given rows of registers and the sets' sizes."""
    more, less = (left > right).sum(axis=1), (left < right).sum(axis=1)
    share = n_left / (n_left + n_right)
    grid = np.linspace(0, 1, 201)[:, None]
    step = lambda x: -np.log1p(-np.clip(x, 1e-9, 1) * (BASE - 1) / BASE) / np.log(BASE)
    above, below = step(share - (1 - share) * grid), step(1 - share - share * grid)
    likelihood = (more * np.log(above) + less * np.log(below)
                  + (left.shape[1] - more - less) * np.log(np.maximum(1 - above - below, 1e-9)))
    possible = grid <= np.minimum(share, 1 - share) / np.maximum(share, 1 - share) + 1e-9
    return grid[np.where(possible, likelihood, -np.inf).argmax(axis=0), 0]


def _sketched(docs: DataFrame, size: int) -> DataFrame:
    """One row per document: id, a fingerprint of its set, the set's size and its registers."""
    docs = docs.select("id", "text", "fingerprint")

    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(int(mix(s).sum(dtype=np.uint64).view(np.int64)), len(s), registers(s).tobytes() if len(s) else None)
                    for s in shingle_sets(batch.column(1), size)]
            node, count, sketches = zip(*rows) if rows else [()] * 3
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(node, pa.int64()), pa.array(count, pa.int64()),
                 pa.array(sketches, pa.binary())], ["id", "fingerprint", "node", "n", "registers"])
    return docs.mapInArrow(sketch, "id long, fingerprint long, node long, n long, registers binary")


def _banded(nodes: DataFrame) -> DataFrame:
    """A row for each band of each set: a hash of the band's number and registers."""
    def spread(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.frombuffer(b"".join(batch.column(1).to_pylist()), "<u2").astype(np.uint64)
            values = values.reshape(-1, BANDS, ROWS)
            hashes = np.broadcast_to(mix(np.arange(1, BANDS + 1, dtype=np.uint64)), values.shape[:2])
            for row in range(ROWS):
                hashes = joined(hashes, values[:, :, row])
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes.ravel().view(np.int64)),
                 pa.array(np.repeat(batch.column(0).to_numpy(zero_copy_only=False), BANDS))], ["band", "node"])
    return nodes.select("node", "registers").mapInArrow(spread, "band long, node long")


def _estimated(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Pairs (a, b) with their similarity as the sketches tell it."""
    def estimate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (np.frombuffer(b"".join(batch.column(c).to_pylist()), "<u2").reshape(-1, REGISTERS)
                           for c in (2, 3))
            n_left, n_right = (batch.column(c).to_numpy(zero_copy_only=False) for c in (4, 5))
            found = [similarity(left[i:i + 4096], right[i:i + 4096], n_left[i:i + 4096], n_right[i:i + 4096])
                     for i in range(0, len(left), 4096)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(np.concatenate([*found, np.zeros(0)]))],
                ["a", "b", "estimate"])
    sides = [nodes.select(F.col("node").alias(c), F.col("registers").alias(f"r{c}"), F.col("n").alias(f"n{c}"))
             for c in "ab"]
    return (pairs.join(sides[0], "a").join(sides[1], "b").select("a", "b", "ra", "rb", "na", "nb")
            .mapInArrow(estimate, "a long, b long, estimate double"))


def _packed(shingles: np.ndarray) -> bytes:
    """A set's hashes, cut to six bytes each."""
    return shingles.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES].tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    whole = np.zeros((len(data) // HASH_BYTES, 8), np.uint8)
    whole[:, :HASH_BYTES] = np.frombuffer(data, np.uint8).reshape(-1, HASH_BYTES)
    return whole.view("<u8").ravel()


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """The size of each two sets' intersection, as a matrix."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, item, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    order = np.argsort(item, kind="stable")
    order = order[times[item[order]] > 1]
    owner, item = owner[order], (np.cumsum(times > 1) - 1)[item[order]]
    both = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int((times > 1).sum()), 4096):
        a, b = np.searchsorted(item, (first, first + 4096))
        held = np.zeros((len(sets), item[b - 1] - first + 1), np.float32)
        held[owner[a:b], item[a:b] - first] = 1
        both += held @ held.T
    both = both.astype(np.int64)
    np.fill_diagonal(both, [len(s) for s in sets])
    return both


def _linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which of the sets are similar enough to which others."""
    both, sizes = overlaps(sets), np.array([len(s) for s in sets])
    return 100 * both >= percent * (sizes[:, None] + sizes - both)


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for left, right in zip(batch.column(2), batch.column(3)):
                left, right = _unpacked(left.as_py()), _unpacked(right.as_py())
                both = len(np.intersect1d(left, right))
                linked.append(100 * both >= percent * (len(left) + len(right) - both))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))
    sides = [sets.select(F.col("node").alias(c), F.col("shingles").alias(f"s{c}")) for c in "ab"]
    return (pairs.select("a", "b").join(sides[0], "a").join(sides[1], "b").select("a", "b", "sa", "sb")
            .mapInArrow(compare, "a long, b long"))


def _joining(members: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of roots that a link between two sets of one slice joins.

    ``members`` has slice, root and shingles.  A task holds one slice at a time.
    """
    def links(rows: list[tuple]) -> pa.RecordBatch:
        roots = np.array([r for r, _ in rows], np.int64)
        a, b = np.nonzero(_linked([_unpacked(s) for _, s in rows], percent) & (roots[:, None] < roots))
        found = np.unique(np.stack([roots[a], roots[b]]), axis=1)
        return pa.RecordBatch.from_arrays([pa.array(found[0]), pa.array(found[1])], ["a", "b"])

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, rows = None, []
        for batch in batches:
            for key, root, shingles in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                if key != current and rows:
                    yield links(rows)
                    rows = []
                current = key
                rows.append((root, shingles.as_py()))
        if rows:
            yield links(rows)
    return (members.select("slice", "root", "shingles").repartition("slice").sortWithinPartitions("slice")
            .mapInArrow(compare, "a long, b long"))


def _links(docs: DataFrame, nodes: DataFrame, size: int, percent: int) -> DataFrame:
    """Components (node, root) of the sets that have a similar one."""
    bands = _banded(nodes)
    shared = bands.groupBy("band").agg(F.count("*").alias("sets"), F.min("node").alias("b")).where("sets > 1")
    bands = cut(bands.join(shared, "band").select("band", "node", "b"))
    # The sets of everything that shares a band, made anew from the texts.
    involved = bands.select("node").distinct().join(nodes.select("node", "id", "fingerprint"), "node")

    def listed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([_packed(s) for s in shingle_sets(batch.column(1), size)], pa.binary())],
                ["node", "shingles"])

    sets = cut(docs.join(involved, ["id", "fingerprint"]).dropDuplicates(["node"])
               .select("node", "text").mapInArrow(listed, "node long, shingles binary"))
    # First every set is held against the likeliest of the sets that lead its bands.
    stars = bands.where("node <> b").select(F.col("node").alias("a"), "b").distinct()
    likely = _estimated(stars, nodes).where(F.col("estimate") >= percent / 100 - SLACK)
    best = likely.groupBy("a").agg(F.max_by("b", F.struct("estimate", "b")).alias("b"))
    found = cut(_confirmed(best, sets, percent))
    # Then all sets of a band are compared, unless they are in one component already.
    placed = bands.select("band", "node").join(connected_components(found), "node", "left").withColumn(
        "root", F.coalesce("root", "node"))
    mixed = placed.groupBy("band").agg(F.count("*").alias("sets"), F.min("root").alias("least"),
                                       F.max("root").alias("most")).where("least < most")
    # Large bands are cut into blocks, and each two blocks meet in a slice.
    blocks = F.ceil(F.col("sets") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda x: (x != F.col("own")) | (F.col("blocks") == 1))
    members = (placed.join(mixed.select("band", blocks.alias("blocks")), "band").withColumn("own", own)
               .withColumn("other", F.explode(others))
               .select("node", "root", F.xxhash64("band", F.least("own", "other"), F.greatest("own", "other")).alias("slice")))
    return connected_components(found.union(_joining(members.join(sets, "node"), percent)))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 5,
                    percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of every document.

    A document's set holds its distinct runs of ``size`` words, A-Z lower-cased; with fewer
    words, their whole sequence.  Documents are linked if their sets' intersection is at least
    ``percent`` of the union; a component takes the smallest id that links reach, and its
    document alone is kept.  Texts that are null or without words have empty sets and stay
    alone.  Null ids come before all others.  Rows that share an id and a set are copies of one document and all kept or not.

    Copies of a set count as one from the start, so large groups of them cost nothing more.
    Every two sets that share a band are either in one component by then or compared in full.
    That work grows with the square of the number of sets in a band only where many of them
    resemble each other without being linked.
    """
    whole = docs.select(F.coalesce(F.col(f"`{doc_id}`").cast("long"), F.lit(NO_ID)).alias("id"),
                        F.col(f"`{text}`").alias("text"), F.xxhash64(F.col(f"`{text}`")).alias("fingerprint"))
    sketches = cut(_sketched(whole, size))
    nodes = cut(sketches.where("n > 0").groupBy("node").agg(
        F.min(F.struct("id", "fingerprint")).alias("first"), F.first("n").alias("n"),
        F.first("registers").alias("registers")).select("node", "first.*", "n", "registers"))
    roots = _links(whole, nodes, size, percent)
    placed = nodes.select("node", "id").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = placed.groupBy("root").agg(F.min("id").alias("component_id"))
    component = placed.join(least, "root").select("node", "component_id")
    return (sketches.drop("registers").join(component, "node", "left")
            .withColumn("component_id", F.coalesce("component_id", "id"))
            .select(F.nullif("id", F.lit(NO_ID)).alias(doc_id), F.col("n").alias("n_shingles"),
                    F.nullif("component_id", F.lit(NO_ID)).alias("component_id"),
                    (F.col("id") == F.col("component_id")).alias("kept")))


def document_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's group of near copies, on pairs of words."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"), size=2)


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 5,
                         percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near copies, that with the smallest id.

    Rows that share an id count as one document, which stays if any of them does.
    """
    judged = near_duplicates(docs, doc_id, text, size, percent).groupBy(doc_id).agg(F.max("kept").alias("kept"))
    dropped = cut(judged.where(~F.col("kept")).select(doc_id))
    return docs.join(dropped, doc_id, "left_anti").select(*[f"`{c}`" for c in docs.columns])
