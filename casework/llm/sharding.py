"""Assign documents to shards by jump consistent hashing, with DataFrame functions only.

A document's id alone decides where it jumps as the number of shards grows, so
appending a shard moves only the documents that the new shard takes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Jumps followed at most. About ln(shards) happen; stopping early keeps the law that only a new shard gains rows.
MAX_JUMPS = 64


def jump_shard(key: Column, shards: int) -> Column:
    """The shard, from 0, of a key among ``shards``.

    Each step draws a number in (0, 1] from the key and the step's number and jumps from shard b
    to (b + 1) / draw; the last shard reached below ``shards`` is the key's. A null key counts as a value of its own.
    """
    if shards < 1:
        raise ValueError("at least one shard is needed")
    steps = F.sequence(F.lit(1), F.lit(min(shards, MAX_JUMPS)))

    def jump(at: Column, step: Column) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(key, step), 33) + 1) / F.lit(float(1 << 31))
        following = F.floor((at["next"] + 1) / draw).cast("long")
        return F.when(at["next"] < shards, F.struct(at["next"].alias("shard"), following.alias("next"))).otherwise(at)

    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    return F.aggregate(steps, start, jump, lambda at: at["shard"].cast("int"))


def assign_shards(documents: DataFrame, shards: int = 16, blocks: int = 1024) -> DataFrame:
    """One row per document: size, checksum, shard, its shard after one more is added, and its slot in the shard.

    Slots run from 0 without gaps. They are numbered within ``blocks`` parts of
    each shard, which start after the rows of the parts before them, so no task sorts a whole shard.
    A null text has size 1 and the checksum of no bytes; rows with equal ids share a shard and get slots of their own.
    No documents give no rows.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    placed = documents.select(
        F.col("doc_id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).cast("long").alias("text_crc32"),
        jump_shard(F.col("doc_id"), shards).alias("shard"),
        jump_shard(F.col("doc_id"), shards + 1).alias("grown_shard"),
        F.pmod(F.xxhash64(F.col("doc_id"), F.lit("block")), F.lit(blocks)).cast("int").alias("block"),
    )
    counts = placed.groupBy("shard", "block").agg(F.count("*").alias("rows"))
    before = F.coalesce(F.sum("rows").over(Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = counts.select("shard", "block", before.alias("start"))
    inside = F.row_number().over(Window.partitionBy("shard", "block").orderBy("doc_id", "text_crc32", "size")) - 1
    return placed.withColumn("inside", inside).join(starts, ["shard", "block"]).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", (F.col("start") + F.col("inside")).cast("long").alias("slot"), "grown_shard"
    )


def write_shards(documents: DataFrame, path: str, shards: int = 16, files_per_shard: int = 8) -> None:
    """Write whole documents under ``path``, one folder ``shard=N`` for each shard with several files in it."""
    spread = F.pmod(F.xxhash64(F.col("doc_id"), F.lit("file")), F.lit(files_per_shard))
    (
        documents.withColumn("shard", jump_shard(F.col("doc_id"), shards))
        .repartition(shards * files_per_shard, "shard", spread)
        .write.partitionBy("shard").parquet(path)
    )
