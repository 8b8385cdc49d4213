"""Exact removal of passages that repeat anywhere in a corpus."""

from __future__ import annotations

import hashlib
import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hivewatch.llm.hashing import run_hashes, text_bytes, word_spans

WINDOW = 20
# A difference cover: for any two places, some shift below the period puts both on it.
PERIOD = 13
COVER = (0, 1, 3, 9)
GROUP_BYTES = 2 << 20       # text handled by one call
BUCKET_BYTES = 5 << 20      # text whose hashes meet in one bucket

_MESSAGE = "bucket long, part long, hashes binary, docs binary, places binary"
_LOWEST = -(1 << 63)


class _Group:
    """The words of a group of documents, in the order of their ids."""

    def __init__(self, table: pa.Table, window: int):
        ids = table["id"].combine_chunks().fill_null(_LOWEST).to_numpy(zero_copy_only=False)
        self.table = table.take(pa.array(np.argsort(ids, kind="stable")))
        self.ids = np.sort(ids, kind="stable")
        self.data, self.starts = text_bytes(self.table["text"])
        self.hashes, self.begins, self.ends, self.first = word_spans(self.data, self.starts)
        self.counts = np.diff(self.first)
        self.doc = np.repeat(np.arange(len(ids)), self.counts)
        self.place = np.arange(len(self.hashes)) - self.first[self.doc]
        # Places where a whole window starts.
        self.open = self.place + window <= self.counts[self.doc]

    def anchors(self, window: int, buckets: int) -> tuple[np.ndarray, np.ndarray]:
        """Cover places and their short hashes, which begin with the bucket."""
        length = window - PERIOD + 1
        on = np.isin(self.place % PERIOD, COVER) & (self.place + length <= self.counts[self.doc])
        on &= self.counts[self.doc] >= window
        hashes = run_hashes(self.hashes, length)[on] if len(on) else self.hashes
        return np.flatnonzero(on), _bucketed(hashes, buckets) << np.uint64(32) | hashes & np.uint64(0xFFFFFFFF)


def _bucketed(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return (hashes >> np.uint64(33)) % np.uint64(buckets)


def _split(keys: np.ndarray):
    """Where runs of equal sorted keys start and end."""
    edges = np.flatnonzero(np.diff(keys)) + 1
    return zip(np.r_[0, edges], np.r_[edges, len(keys)]) if len(keys) else ()


def _messages(rows: list[tuple]) -> pa.Table:
    names = [c.split()[0] for c in _MESSAGE.split(", ")]
    kinds = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary()]
    columns = zip(*rows) if rows else [[]] * len(names)
    return pa.table({n: pa.array(list(c), k) for n, k, c in zip(names, kinds, columns)})


def _numbers(column: pa.ChunkedArray, kind) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _send_anchors(table: pa.Table, window: int, buckets: int) -> pa.Table:
    """The distinct anchor hashes of a group, by bucket."""
    part = table["part"][0].as_py()
    keys = np.unique(_Group(table, window).anchors(window, buckets)[1])
    return _messages([(int(keys[a] >> np.uint64(32)), part, keys[a:b].astype("<u4").tobytes(), b"", b"")
                      for a, b in _split(keys >> np.uint64(32))])


def _shared_anchors(table: pa.Table) -> pa.Table:
    """Tells each group which of its anchors occur in other groups too."""
    bucket = table["bucket"][0].as_py()
    found = [np.frombuffer(x, "<u4") for x in table["hashes"].to_pylist()]
    every = np.sort(np.concatenate(found))
    shared = np.unique(every[1:][every[1:] == every[:-1]])
    answers = [(bucket, part, own[np.isin(own, shared, assume_unique=True)].tobytes(), b"", b"")
               for part, own in zip(table["part"].to_pylist(), found)]
    return _messages([x for x in answers if x[2]])


def _send_windows(docs: pa.Table, answers: pa.Table, window: int, buckets: int) -> pa.Table:
    """Windows around shared anchors, each with its first place in the group."""
    if not docs.num_rows or not answers.num_rows:
        return _messages([])
    group, part = _Group(docs, window), docs["part"][0].as_py()
    shared = np.concatenate([np.frombuffer(h, "<u4").astype(np.uint64) | np.uint64(b << 32) for b, h in zip(
        answers["bucket"].to_pylist(), answers["hashes"].to_pylist())])
    places, keys = group.anchors(window, buckets)
    places = places[np.isin(keys, shared)]
    # A window holds the anchor if it starts at most period - 1 words before it.
    reach = np.zeros(len(group.hashes) + 1, np.int64)
    np.add.at(reach, np.maximum(places - PERIOD + 1, group.first[group.doc[places]]), 1)
    np.add.at(reach, places + 1, -1)
    chosen = np.flatnonzero((np.cumsum(reach)[:-1] > 0) & group.open)
    hashes, first = np.unique(run_hashes(group.hashes, window)[chosen], return_index=True)
    chosen, bucket = chosen[first], _bucketed(hashes, buckets)
    order = np.argsort(bucket, kind="stable")
    hashes, chosen, bucket = hashes[order], chosen[order], bucket[order]
    docs, places = group.ids[group.doc[chosen]], group.place[chosen].astype("<i4")
    return _messages([(int(bucket[a]), part, hashes[a:b].tobytes(), docs[a:b].tobytes(), places[a:b].tobytes())
                      for a, b in _split(bucket)])


def _later_windows(table: pa.Table) -> pa.Table:
    """Tells each group which of its windows start earlier in another group."""
    bucket, parts = table["bucket"][0].as_py(), table["part"].to_pylist()
    hashes, docs, places = (_numbers(table[c], k) for c, k in (
        ("hashes", np.uint64), ("docs", np.int64), ("places", "<i4")))
    owner = np.repeat(np.arange(len(parts)), [len(x) // 8 for x in table["hashes"].to_pylist()])
    order = np.lexsort((places, docs, hashes))
    head = np.r_[True, np.diff(hashes[order]) != 0] if len(order) else np.zeros(0, bool)
    first = order[np.flatnonzero(head)[np.cumsum(head) - 1]] if len(order) else order
    later = order[(docs[order] != docs[first]) | (places[order] != places[first])]
    later = later[np.argsort(owner[later], kind="stable")]
    return _messages([(bucket, parts[owner[later[a]]], hashes[later[a:b]].tobytes(), b"", b"")
                      for a, b in _split(owner[later])])


def _strip(docs: pa.Table, answers: pa.Table, window: int, digest: bool) -> pa.Table:
    """The group's documents without the words of repeated windows."""
    group = _Group(docs, window)
    removed = np.zeros(len(group.hashes), bool)
    starts = np.flatnonzero(group.open)
    if len(starts):
        hashes = run_hashes(group.hashes, window)[starts]
        order = np.argsort(hashes, kind="stable")
        head = np.r_[True, np.diff(hashes[order]) != 0]
        first = order[np.flatnonzero(head)[np.cumsum(head) - 1]]
        # Rows with the same id are the same document, so equal places of theirs are no repeats.
        ids, place = group.ids[group.doc[starts]], group.place[starts]
        later = np.zeros(len(starts), bool)
        later[order] = (ids[order] != ids[first]) | (place[order] != place[first])
        if answers.num_rows:
            later |= np.isin(hashes, _numbers(answers["hashes"], np.uint64))
        cover = np.zeros(len(removed) + 1, np.int64)
        cover[starts[later]] += 1
        np.subtract.at(cover, starts[later] + window, 1)
        removed = np.cumsum(cover)[:-1] > 0
    totals = np.r_[0, np.cumsum(removed)]
    gone = totals[group.first[1:]] - totals[group.first[:-1]]
    texts = []
    for i, (a, b) in enumerate(zip(group.starts[:-1], group.starts[1:])):
        w, v = group.first[i], group.first[i + 1]
        text = group.data[a:b].tobytes()
        if digest:
            kept = itertools.compress(text.split(), (~removed[w:v]).tolist()) if gone[i] else text.split()
            texts.append(hashlib.sha256(b" ".join(kept)).hexdigest())
        elif not gone[i]:
            texts.append(text.decode())
        else:
            # A removed word takes the white space before it along.
            marks = np.zeros(b - a + 1, np.int64)
            out = np.flatnonzero(removed[w:v]) + w
            np.add.at(marks, np.where(out == w, a, group.ends[np.maximum(out - 1, 0)]) - a, 1)
            np.subtract.at(marks, group.ends[out] - a, 1)
            texts.append(group.data[a:b][np.cumsum(marks)[:-1] == 0].tobytes().decode().strip())
    result = {"n_words": pa.array(group.counts, pa.int64()), "n_removed": pa.array(gone, pa.int64()),
              "text": pa.array(texts, pa.string())}
    return pa.table({c: group.table[c] for c in group.table.column_names if c not in ("part", "text", "id")} | result)


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = WINDOW,
                   digest: bool = False) -> DataFrame:
    """``docs`` without words that repeat an earlier passage, with ``n_words`` and ``n_removed``.

    A word goes if it lies in a run of ``window`` words that also starts earlier: in a document
    with a smaller id, or earlier in the same one.  Runs are compared as they stand in the
    input, so of each repeated passage the first occurrence stays whole.  The other columns of
    ``docs`` are kept, except that columns named like the two counts are replaced.  Null texts
    are empty, null ids come first, and rows sharing an id count as one document.  With
    ``digest``, the text is the SHA-256 of its kept words joined by spaces.

    Documents are handled in groups of a few megabytes.  A group sends out short hashes of the
    runs at its difference-cover places, learns which of them other groups have, and only then
    the full windows around those.  Every hash travels once per group however often it occurs.
    """
    if window < PERIOD:
        raise ValueError(f"a window needs {PERIOD} words at least")
    size = docs.agg(F.sum(F.octet_length(F.coalesce(F.col(f"`{text}`"), F.lit(""))))).first()[0] or 0
    parts, buckets = 1 + size // GROUP_BYTES, 1 + size // BUCKET_BYTES
    others = [c for c in docs.columns if c not in (text, "n_words", "n_removed")]
    row = docs.select(F.pmod(F.xxhash64(F.col(f"`{doc_id}`"), F.col(f"`{text}`")), F.lit(parts)).alias("part"),
                      F.struct(*[F.col(f"`{c}`") for c in others]).alias("row"),
                      F.col(f"`{doc_id}`").cast("long").alias("id"), F.col(f"`{text}`").alias("text"))
    answers = (row.groupBy("part").applyInArrow(lambda t: _send_anchors(t, window, buckets), _MESSAGE)
               .groupBy("bucket").applyInArrow(_shared_anchors, _MESSAGE))
    windows = row.groupBy("part").cogroup(answers.groupBy("part")).applyInArrow(
        lambda t, a: _send_windows(t, a, window, buckets), _MESSAGE)
    later = windows.groupBy("bucket").applyInArrow(_later_windows, _MESSAGE)
    schema = row.select("row").schema.add("n_words", "long").add("n_removed", "long").add("text", "string")
    stripped = row.groupBy("part").cogroup(later.groupBy("part")).applyInArrow(
        lambda t, a: _strip(t, a, window, digest), schema)
    order = [F.col("text").alias(text) if c == text else F.col(f"row.`{c}`") for c in docs.columns
             if c not in ("n_words", "n_removed")]
    return stripped.select(*order, "n_words", "n_removed")


def document_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words each document loses to earlier passages, and a digest of what it keeps."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs, digest=True).select(
        "doc_id", "n_words", "n_removed", F.col("text").alias("kept_sha256"))
