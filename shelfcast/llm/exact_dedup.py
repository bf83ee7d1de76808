"""Exact deduplication by content-defined chunk recipes.

A text is cut where its own content says so (at sentence ends, within a least and a greatest
length), so equal texts always give equal chunks. Each chunk gets a 64-bit identifier, and the
chunk table, one row per distinct chunk, verifies with SHA-256 that an identifier stands for a
single chunk. Texts are equal when their ordered identifier lists are equal. Only identifiers
and digests are shuffled: a long text is read once and never moves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.common import read_corpus_table
from shelfcast.session import staged

#: A chunk ends at the first sentence end after MIN_CHUNK characters, or after MAX_CHUNK characters.
MIN_CHUNK, MAX_CHUNK = 512, 8192


def normalised(text: Column) -> Column:
    """The text with every run of ASCII white space as one space; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " ")


def chunks(text: Column) -> Column:
    """Cut a text into chunks that add up to it."""
    pattern = f"(?s).{{{MIN_CHUNK},{MAX_CHUNK}}}?[.!?] |.{{1,{MAX_CHUNK}}}"
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def chunk_recipes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  identify=F.xxhash64) -> DataFrame:
    """One row per document: ``doc_id``, ``text_sha256``, and for its chunks in order the
    identifiers ``ids`` and SHA-256 digests ``sums``."""
    cut = docs.select(F.col(id_col).alias("doc_id"), normalised(F.col(text_col)).alias("t"))
    return (cut.select("doc_id", F.sha2(F.col("t").cast("binary"), 256).alias("text_sha256"), chunks(F.col("t")).alias("c"))
            .select("doc_id", "text_sha256", F.transform("c", lambda c: identify(c)).alias("ids"),
                    F.transform("c", lambda c: F.unhex(F.sha2(c.cast("binary"), 256))).alias("sums")))


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", identify=F.xxhash64) -> DataFrame:
    """Group documents whose texts are equal up to runs of ASCII white space.

    Returns one row per input row: ``doc_id``, ``keep_id`` (smallest id of the group),
    ``group_size``, ``kept`` and ``text_sha256`` of the normalised text. Null texts equal empty
    ones. Rows that repeat both id and text count one by one and share their ``kept``. A null id
    is kept only in a group without other ids. An empty table gives an empty result; further
    columns are ignored.
    """
    recipes = staged(chunk_recipes(docs, id_col, text_col, identify), "recipes")
    parts = recipes.select("doc_id", F.explode(F.arrays_zip("ids", "sums")).alias("c")).select("doc_id", "c.ids", "c.sums")
    # Written first, so that Spark knows how few they are and broadcasts them: a chunk that most
    # texts share is then no hot key.
    clashes = staged(parts.select("ids", "sums").distinct().groupBy("ids").count().where("count > 1").select("ids"), "clashes")
    # A clashing identifier is told apart by the digests of the chunks, in the texts that hold it.
    doubtful = staged(parts.join(clashes, "ids", "left_semi").select(F.col("doc_id").alias("_id")).distinct().withColumn("doubt", F.lit(True)), "doubtful")
    keyed = (recipes.join(doubtful, F.col("doc_id").eqNullSafe(F.col("_id")), "left")
             .select("doc_id", "text_sha256", "ids", F.when(F.col("doubt"), F.col("sums")).alias("sums")))
    key = F.struct("ids", F.coalesce("sums", F.array().cast("array<binary>")))
    keyed = keyed.select("doc_id", "text_sha256", F.xxhash64(key).alias("bucket"), key.alias("recipe"))
    groups = staged(keyed.groupBy("bucket", "recipe").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")), "copy-groups")
    # Fewer than a thousand groups can hold over a thousandth of all rows each: these are broadcast.
    large, both = F.col("group_size") * 1000 > (groups.agg(F.sum("group_size")).first()[0] or 0), ["bucket", "recipe"]
    frequent = F.broadcast(groups.where(large))
    return (keyed.join(frequent, both).unionByName(keyed.join(frequent, both, "left_anti").join(groups.where(~large), both))
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` without those that ``find_copies`` drops. Of rows that repeat both id
    and text one stays. Rows that share an id with different texts stay together when one of them
    does, so no text is lost with them; rows without an id always stay."""
    ids = staged(find_copies(docs, id_col, text_col).groupBy(F.col("doc_id").alias("_id"))
                 .agg(F.bool_or("kept").alias("kept"), F.count("*").alias("n")).where("_id is not null and (n > 1 or not kept)"), "copied-ids")
    same = docs[id_col] == ids["_id"]
    repeated = ids.where("kept")
    stay = docs.join(ids, same, "left_anti")
    return stay if repeated.isEmpty() else stay.unionByName(docs.join(repeated, same, "left_semi").dropDuplicates([id_col, text_col]))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal texts over the whole ``documents`` table."""
    return find_copies(read_corpus_table(spark, data_dir, "documents"))
