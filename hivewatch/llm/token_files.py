"""Documents in flat token files that have no index, found by their end-of-document tokens."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hivewatch.llm.columns import cut

BLOCK_TOKENS = 4 << 20


def count_document_tokens(spark: SparkSession, path: str, end_id: int, token_bytes: int = 2,
                          block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """``file``, ``document``, ``start``, ``n_tokens`` and ``ended`` of each document in ``path``.

    The files hold little-endian token ids of ``token_bytes`` bytes and nothing else; a document
    ends at ``end_id``, which does not count.  Documents are numbered from 0 in each file.
    Tokens after the last end are a document that has not ``ended``.  An empty file has none,
    and bytes too few for a last token do not count.
    ``path`` must be in a file system that Arrow can open.

    Files are searched in blocks.  A running total over one small row per block of a file then
    tells each block how many documents precede it and where the one that reaches into it began;
    the ends themselves stay with their blocks.
    """
    kind = np.dtype(f"<u{token_bytes}")

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs
        for batch in batches:
            ends = []
            for name, start in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
                store, place = fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", name))
                with store.open_input_file(place) as file:
                    block = np.frombuffer(file.read_at(block_tokens * token_bytes, start * token_bytes), kind)
                ends.append(np.flatnonzero(block == end_id) + start)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ends, pa.list_(pa.int64()))],
                                             ["file", "tokens", "start", "ends"])

    files = spark.read.format("binaryFile").load(path).where(f"length >= {token_bytes}").select(
        F.col("path").alias("file"), F.expr(f"length div {token_bytes}").alias("tokens"))
    blocks = files.select("file", "tokens", F.explode(F.sequence(
        F.lit(0).cast("long"), F.col("tokens") - 1, F.lit(block_tokens).cast("long"))).alias("start"))
    # Spread over the cluster: the list of files alone is tiny.
    found = cut(blocks.repartition("file", "start").mapInArrow(
        search, "file string, tokens long, start long, ends array<long>"))
    before = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    last = F.when(F.size("ends") > 0, F.element_at("ends", -1))
    totals = found.select("file", "start", F.size("ends").alias("n"), last.alias("last")).select(
        "file", "start", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("documents"),
        (F.coalesce(F.max("last").over(before), F.lit(-1)) + 1).alias("begun"))
    stitched = found.join(totals, ["file", "start"])
    # The file's last block also closes what no token ends.
    open_end = (F.col("start") + block_tokens >= F.col("tokens")) & (
        F.coalesce(last + 1, F.col("begun")) < F.col("tokens"))
    ends = F.when(open_end, F.concat("ends", F.array("tokens"))).otherwise(F.col("ends"))
    each = stitched.select("file", "tokens", "documents", "begun", ends.alias("ends")).select(
        "file", "tokens", "documents", F.explode(F.transform("ends", lambda end, i: F.struct(
            i.alias("i"), end.alias("end"), F.when(i == 0, F.col("begun")).otherwise(
                F.get("ends", i - 1) + 1).alias("start")))).alias("d"))
    return each.select("file", (F.col("documents") + F.col("d.i")).alias("document"), F.col("d.start").alias("start"),
                       (F.col("d.end") - F.col("d.start")).alias("n_tokens"), (F.col("d.end") < F.col("tokens")).alias("ended"))
