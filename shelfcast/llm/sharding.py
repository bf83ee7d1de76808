"""Dealing documents to shards by jump consistent hashing.

The shard follows from the document's id and the number of shards alone; no table of the ring is
kept. One more shard takes its share from all others and moves nothing between them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.llm.common import read_corpus_table, text_bytes
from shelfcast.session import staged

SHARDS = 8
#: Rows of a shard that are numbered together.
NUMBERED_ROWS = 250_000
#: Jumps followed at most. Fewer than 20 are usual for a million shards, and stopping early would still be consistent.
JUMPS = 128


def jump_shard(key: Column, shards: int) -> Column:
    """The shard from 0 to ``shards`` - 1 of a key. From shard b the key next jumps to
    (b + 1) / r, r being a random number that key and b decide; its last jump below the number
    of shards holds it."""
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit(0).cast("long").alias("next"))

    def jump(state: Column, _: Column) -> Column:
        draw = (F.xxhash64(key, state["next"]).bitwiseAND(F.lit((1 << 31) - 1)) + 1) / float(1 << 31)
        onward = F.struct(state["next"].alias("at"), F.floor((state["next"] + 1) / draw).cast("long").alias("next"))
        return F.when(state["next"] < shards, onward).otherwise(state)

    return F.aggregate(F.sequence(F.lit(1), F.lit(min(shards, JUMPS))), start, jump, lambda s: s["at"].cast("int"))


def with_slots(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``slot``, numbering each shard's rows from 0 without gaps. Parts of a shard are
    numbered apart and moved up by the sizes of those before them."""
    part = F.pmod(F.xxhash64(*order), F.lit(1 + rows.count() // NUMBERED_ROWS))
    parted = rows.withColumn("_part", part)
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parted.groupBy("shard", "_part").count().select("shard", "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    number = F.row_number().over(Window.partitionBy("shard", "_part").orderBy(*order)) - 1
    return (parted.withColumn("_number", number).join(starts, ["shard", "_part"])
            .withColumn("slot", (F.col("_start") + F.col("_number")).cast("long")).drop("_part", "_number", "_start"))


def assign_shards(docs: DataFrame, shards: int = SHARDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place every document.

    Returns one row per input row: ``doc_id``, ``size`` (UTF-8 bytes plus 1), ``text_crc32``,
    ``law`` ("key": the id decides), ``shard``, ``slot`` and ``grown_shard``, the shard with one
    more of them. Null texts are empty. Rows that repeat an id share a shard and have slots of
    their own; a null id is an id like others. An empty table gives an empty result; further
    columns are ignored.
    """
    text = text_bytes(F.col(text_col))
    rows = docs.select(F.col(id_col).alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                       F.lit("key").alias("law"), jump_shard(F.col(id_col), shards).alias("shard"),
                       jump_shard(F.col(id_col), shards + 1).alias("grown_shard"))
    placed = with_slots(staged(rows, "shards"), ["doc_id", "text_crc32", "size"])
    return placed.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole ``documents`` table in eight shards."""
    return assign_shards(read_corpus_table(spark, data_dir, "documents"))
