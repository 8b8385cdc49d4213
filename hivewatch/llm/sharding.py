"""Stable shards by jump consistent hashing, with gapless row numbers inside each shard."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hivewatch.llm.columns import once

# A key's path of jumps has about ln(shards) steps; a path cut after this many steps would
# still never move a key between two old shards.
MAX_JUMPS = 64


def jump_shard(key: Column, shards: int) -> Column:
    """The shard of a key among ``shards``: 0 to ``shards`` - 1, null keys included.

    A key jumps forward from shard to shard, each jump drawn from a hash of the key and the
    shard it leaves, and stays at the last one inside the range.  Appending a shard therefore
    moves 1/(n+1) of the keys, all of them into the new shard.
    """
    if shards < 1:
        raise ValueError("at least one shard is needed")

    def jump(state: Column, _: Column) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(key, state["next"]), 33) + 1) / F.lit(2.0 ** 31)
        beyond = F.floor((state["next"] + 1) / draw).cast("long")
        return F.when(state["next"] < shards, F.struct(state["next"].alias("shard"),
                                                       beyond.alias("next"))).otherwise(state)

    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    steps = F.sequence(F.lit(1), F.lit(min(shards, MAX_JUMPS)))
    return F.aggregate(steps, start, jump, lambda state: state["shard"].cast("int"))


def number_rows(df: DataFrame, shard: str, slot: str = "slot", block_rows: int = 100_000) -> DataFrame:
    """``df`` with a gapless row number from 0 inside each shard.

    Equal rows are counted before they are shuffled and unfolded again afterwards, and a
    shard's rows are numbered in blocks of about ``block_rows``, so neither a large shard nor
    a row repeated many times ends up in one task.  The order is by a hash of the row.
    """
    columns = [c for c in df.columns if c != slot]
    digest = F.xxhash64(*[F.col(f"`{c}`") for c in columns])
    counted = (df.select(*[f"`{c}`" for c in columns], digest.alias("_digest"))
               .groupBy(*[f"`{c}`" for c in columns], "_digest").agg(F.count("*").alias("_copies")))
    # The number of blocks follows the rows per shard, so a block stays the same size.
    blocks = df.groupBy(F.col(f"`{shard}`").alias("_of")).agg(
        F.ceil(F.count("*") / block_rows).alias("_blocks"))
    placed = (counted.join(blocks, F.col(f"`{shard}`").eqNullSafe(F.col("_of")))
              .withColumn("_block", F.pmod(F.col("_digest"), F.col("_blocks"))))
    inside = Window.partitionBy("_of", "_block").orderBy("_digest", *[f"`{c}`" for c in columns])
    before = Window.partitionBy("_of").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy("_of", "_block").agg(F.sum("_copies").alias("_rows"))
              .withColumn("_start", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
              .select(F.col("_of").alias("_shard"), F.col("_block").alias("_number"), "_start"))
    first = F.sum("_copies").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("_copies")
    return (placed.withColumn("_first", first)
            .join(starts, F.col("_of").eqNullSafe(F.col("_shard")) & (F.col("_block") == F.col("_number")))
            .select(*[f"`{c}`" for c in columns], F.explode(F.sequence(
                F.col("_start") + F.col("_first"),
                F.col("_start") + F.col("_first") + F.col("_copies") - 1)).alias(slot)))


def assign_shards(df: DataFrame, key: str, shards: int) -> DataFrame:
    """``df`` with the columns ``shard`` and ``grown_shard``, the one after a shard is appended.

    Rows with equal keys share a shard; a null key is a key like any other.  Columns of these
    names are replaced.
    """
    column = F.col(f"`{key}`")
    return once(df, shard=jump_shard(column, shards), grown_shard=jump_shard(column, shards + 1))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's shard out of 24, decided by its id and the number of shards alone."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    text = F.coalesce("text", F.lit("")).cast("binary")
    sized = docs.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
                        F.crc32(text).alias("text_crc32"), F.lit("key").alias("law"))
    return number_rows(assign_shards(sized, "doc_id", 24), "shard").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
