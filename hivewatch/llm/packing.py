"""Packing of tokenised documents into training sequences of a fixed length."""

from __future__ import annotations

import bisect
import zlib
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from hivewatch.llm.columns import by_bytes, cut
from hivewatch.llm.tokens import encoder, vocabulary

CAPACITY = 1024
OPEN_WINDOWS = 128      # windows a partition fills at the same time
MERGED_PARTITIONS = 16  # partitions whose leftover windows are filled up together
_BATCH_BYTES = 4 << 20  # of text tokenised and packed at a time


Batches = Iterable[pa.RecordBatch]


def _cutting(docs: DataFrame, ranks: str, doc_id: str, text: str, capacity: int, end_id: int, keep_ids: bool
             ) -> tuple[DataFrame, Callable[[Batches], Iterator[pa.RecordBatch]], str]:
    """The columns that hold ids and texts, what cuts them into pieces, and the pieces' columns."""
    kind = docs.schema[doc_id].dataType.simpleString()
    schema = f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long" + ", ids binary" * keep_ids
    end = end_id.to_bytes(4, "little")

    def cut_up(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in (part for batch in batches for part in by_bytes(batch, _BATCH_BYTES)):
            rows: list[tuple] = []
            for row, ids in enumerate(encoder(ranks).encode(batch.column(1))):
                ids = ids.astype("<u4").tobytes() + end
                total = len(ids) // 4
                for start in range(0, total, capacity):
                    piece = ids[4 * start:4 * (start + capacity)]
                    rows.append((row, start, len(piece) // 4, zlib.crc32(piece), total, piece))
            columns = list(zip(*rows)) if rows else [()] * 6
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(columns[0], pa.int64())),
                 *[pa.array(c, pa.int64()) for c in columns[1:5]],
                 *[pa.array(columns[5], pa.binary())] * keep_ids],
                [c.split()[0] for c in schema.split(", ")])

    return docs.select(F.col(f"`{doc_id}`"), F.col(f"`{text}`")), cut_up, schema


def token_pieces(docs: DataFrame, ranks: str, doc_id: str = "doc_id", text: str = "text",
                 capacity: int = CAPACITY, end_id: int = 0, keep_ids: bool = True) -> DataFrame:
    """Each document's tokens and an end token, cut into pieces of at most ``capacity``.

    One row per piece: ``doc_id``, ``start``, ``length``, ``ids_crc32``, ``doc_tokens`` and, with
    ``keep_ids``, ``ids`` as little-endian 32-bit numbers.  All pieces but a document's last
    are full.  A null text is empty and gives the end token alone.  ``ranks`` is the content of
    a vocabulary file.
    """
    texts, cut_up, schema = _cutting(docs, ranks, doc_id, text, capacity, end_id, keep_ids)
    return texts.mapInArrow(cut_up, schema)


class _Windows:
    """A bounded number of open windows, each piece placed where it leaves the least room."""

    def __init__(self, capacity: int, most: int, first: int):
        self.capacity, self.most, self.next = capacity, most, first
        self.open: list[tuple[int, int]] = []   # room left and number, sorted
        self.held: dict[int, list[tuple]] = {}

    def place(self, row: tuple, length: int) -> list[tuple]:
        """Takes a piece; returns the pieces of a window that had to be closed for it, if any."""
        closed: list[tuple] = []
        at = bisect.bisect_left(self.open, (length, -1))
        if at == len(self.open):
            if len(self.open) == self.most:
                closed = self.held.pop(self.open.pop(0)[1])
            self.open.append((self.capacity, self.next))
            self.held[self.next] = []
            self.next += 1
            at = len(self.open) - 1
        room, number = self.open.pop(at)
        self.held[number].append((*row, number, self.capacity - room))
        if room == length:
            closed = closed + self.held.pop(number)
        else:
            bisect.insort(self.open, (room - length, number))
        return closed


def pack_pieces(pieces: DataFrame, length: str = "length", capacity: int = CAPACITY,
                open_windows: int = OPEN_WINDOWS) -> DataFrame:
    """``pieces`` with the columns ``sequence_id`` and ``offset`` of where each is placed.

    Every partition keeps ``open_windows`` windows open and puts each piece where it fits best.
    If it fits nowhere, the fullest window is closed and a new one opened.  The windows still
    open at the end are emptied and filled again together with those of other partitions,
    largest pieces first.  Pieces must be no longer than ``capacity``.  Columns with the
    results' names are replaced.
    """
    pieces = pieces.drop("sequence_id", "offset", "_partition")
    return _packed(pieces, lambda batches: batches, pieces.schema, length, capacity, open_windows)


def pack_texts(docs: DataFrame, ranks: str, doc_id: str = "doc_id", text: str = "text", capacity: int = CAPACITY,
               end_id: int = 0, keep_ids: bool = True, open_windows: int = OPEN_WINDOWS) -> DataFrame:
    """``pack_pieces`` of ``token_pieces``, with both steps in one Python worker per task."""
    texts, cut_up, schema = _cutting(docs, ranks, doc_id, text, capacity, end_id, keep_ids)
    return _packed(texts, cut_up, StructType.fromDDL(schema), "length", capacity, open_windows)


def _packed(given: DataFrame, pieces_of: Callable[[Batches], Iterable[pa.RecordBatch]], pieces: StructType,
            length: str, capacity: int, open_windows: int) -> DataFrame:
    """Packs the pieces that ``pieces_of`` makes of the batches of ``given``."""
    schema = StructType([*pieces, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    names, at = pieces.names, pieces.names.index(length)

    def table(rows: list[tuple], arrow: pa.Schema, *more: pa.Field) -> pa.RecordBatch:
        fields = [*arrow, pa.field("sequence_id", pa.int64()), pa.field("offset", pa.int64()), *more]
        columns = list(zip(*rows)) if rows else [()] * len(fields)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, fields)], schema=pa.schema(fields))

    def first_pass(batches: Batches) -> Iterator[pa.RecordBatch]:
        partition = TaskContext.get().partitionId()
        windows, flag = _Windows(capacity, open_windows, partition << 32), pa.field("_partition", pa.int64())
        arrow = None
        for batch in pieces_of(batches):
            arrow, done = batch.schema, []
            for row in zip(*[c.to_pylist() for c in batch.columns]):
                done += windows.place(row, row[at])
            yield table([(*r, None) for r in done], arrow, flag)
        if arrow is not None:
            yield table([(*r, partition) for rows in windows.held.values() for r in rows], arrow, flag)

    def fill_up(group: pa.Table) -> pa.Table:
        partition = min(group["_partition"].to_pylist())
        windows, arrow = _Windows(capacity, group.num_rows, (1 << 62) | partition << 32), group.select(names).schema
        rows = sorted(zip(*[c.to_pylist() for c in group.select(names).columns]), key=lambda r: -r[at])
        done = [x for row in rows for x in windows.place(row, row[at])]
        return pa.Table.from_batches([table(done + [r for rows in windows.held.values() for r in rows], arrow)])

    # Both halves below must see the same placement, so it is stored once.
    placed = cut(given.mapInArrow(first_pass, StructType([*schema, StructField("_partition", LongType())])))
    left = placed.where(F.col("_partition").isNotNull()).drop("sequence_id", "offset")
    merged = left.groupBy(F.floor(F.col("_partition") / MERGED_PARTITIONS)).applyInArrow(fill_up, schema)
    return placed.where(F.col("_partition").isNull()).drop("_partition").unionByName(merged)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return pack_texts(docs, vocabulary(), keep_ids=False)
