"""Near-duplicates by SimHash, found through an inverted index on byte positions.

Fingerprints of 64 bits have eight byte positions. Two that differ in at most three bits share
at least five bytes in place, hence three bytes among the first four positions or three among
the last four. The index therefore posts each distinct fingerprint under the eight triples of
its two halves. Within a posting list the shared positional bytes of every pair are tallied,
pairs that reach the guaranteed count are kept and their bit distance is verified.

Equal fingerprints are merged first, so a group of copies is one entry. A posting list longer
than ``TILE`` is dealt into tiles whose pairs are compared by separate tasks. Each task reports
its clusters as trees of links, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.common import read_corpus_table, text_bytes, text_slices
from shelfcast.llm.components import connected_components
from shelfcast.session import staged

SEED = 42
POSITIONS = [t for half in (range(4), range(4, 8)) for t in combinations(half, 3)]
#: Fingerprints of one posting list that are compared in a single task, per side.
TILE = 2048


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """SimHash of a text: bit k is 1 when set in over half of the shingles' hashes. Shingles are
    runs of lower-cased words, repeats included; a shorter text is one shingle, none gives 0."""
    words = text.lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(b" ".join(words), SEED)
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-shingle_words])).tolist()
    digest, n = xxhash.xxh64_intdigest, len(starts)
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts, (ends[shingle_words - 1:] - 1).tolist())), np.uint64, n)
    counts = np.zeros(64, np.int64)
    for at in range(0, n, 8192):
        bits = np.unpackbits(hashes[at:at + 8192].view(np.uint8), bitorder="little").reshape(-1, 64)
        counts += bits.sum(axis=0, dtype=np.uint16)
    return int(np.packbits(counts * 2 > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """``(doc_id, print)``: the fingerprint as a signed 64-bit number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            prints = np.array([fingerprint(t, shingle_words) for t in part["text"].to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(prints.view(np.int64))], ["doc_id", "print"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), text_bytes(F.col(text_col)).alias("text"))
    return rows.mapInArrow(run, "doc_id long, print long")


def clusters(prints: np.ndarray, max_bits: int) -> list[np.ndarray]:
    """Index groups of the fingerprints that links join. Works outwards from one print at a time
    and compares it with those not yet reached."""
    found, left = [], np.arange(len(prints))
    columns = prints.view(np.uint8).reshape(-1, 8)
    while len(left) > 1:
        group, edge, left = [left[:1]], left[:1], left[1:]
        while len(edge) and len(left):
            hit = np.zeros(len(left), bool)
            for at in range(0, len(edge), 64):
                some = edge[at:at + 64]
                shared = (columns[some][:, None, :] == columns[left][None, :, :]).sum(axis=2, dtype=np.uint8)
                pairs = np.nonzero(shared >= 8 - max_bits)
                near = np.bitwise_count(prints[some[pairs[0]]] ^ prints[left[pairs[1]]]) <= max_bits
                hit[pairs[1][near]] = True
            edge, left = left[hit], left[~hit]
            group.append(edge)
        if len(group) > 1 and len(group[1]):
            found.append(np.concatenate(group))
    return found


def near_links(prints: DataFrame, max_bits: int = 3, tile: int = TILE) -> DataFrame:
    """Links ``(a, b)`` that join all distinct values of ``print`` at ``max_bits`` or fewer
    differing bits (3 at most), as trees."""
    if not 0 <= max_bits <= 3:
        raise ValueError("the index guarantees matches up to 3 differing bits")
    keys = [sum((F.shiftrightunsigned("print", 8 * p).bitwiseAND(F.lit(255)) * F.lit(256 ** k) for k, p in enumerate(t)), F.lit(i << 24).cast("long"))
            for i, t in enumerate(POSITIONS)]
    posts = prints.select("print", F.explode(F.array(*keys)).alias("key"))
    # Only lists with several entries matter; long ones get a number of tiles.
    lists = (posts.groupBy("key").count().where("count > 1")
             .select("key", F.ceil(F.col("count") / tile).cast("int").alias("tiles")))
    own = F.pmod(F.xxhash64("print"), F.col("tiles")).cast("int")
    other = F.explode(F.when(F.col("tiles") == 1, F.array(F.lit(0))).otherwise(
        F.array_remove(F.sequence(F.lit(0), F.col("tiles") - 1), F.col("own"))))
    groups = (posts.join(lists, "key").withColumn("own", own).withColumn("other", other)
              .groupBy("key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
              .agg(F.collect_list("print").alias("prints")).where(F.size("prints") > 1).select("prints"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = batch["prints"].offsets.to_numpy()
            values = batch["prints"].values.to_numpy(zero_copy_only=False).view(np.uint64)
            pair = np.flatnonzero(np.diff(ends) == 2)
            x, y = values[ends[pair]], values[ends[pair] + 1]
            near = np.bitwise_count(x ^ y) <= max_bits
            a, b = [x[near]], [y[near]]
            for k in np.flatnonzero(np.diff(ends) > 2):
                list_ = np.sort(values[ends[k]:ends[k + 1]])
                for members in clusters(list_, max_bits):
                    a.append(np.repeat(list_[members[:1]], len(members) - 1))
                    b.append(list_[members[1:]])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(s).view(np.int64)) for s in (a, b)], ["a", "b"])

    return groups.mapInArrow(run, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Return one row per input row: ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id that links of at most ``max_bits`` bits reach.

    Null and empty texts have fingerprint zero and link like any other. Repeated rows give
    repeated results. Rows with a null id belong to their component but never name it, unless
    they are alone in it. An empty table gives an empty result; further columns are ignored.
    """
    prints = staged(fingerprints(docs, id_col, text_col, shingle_words), "prints")
    nodes = staged(prints.groupBy("print").agg(F.min("doc_id").alias("low")), "distinct-prints")
    trees = connected_components(near_links(nodes.select("print"), max_bits)).withColumnRenamed("node", "print")
    member = nodes.join(trees, "print", "left").withColumn("root", F.coalesce("root", "print"))
    smallest = member.groupBy("root").agg(F.min("low").alias("component_id"))
    named = member.join(smallest, "root").select("print", "component_id")
    return prints.join(named, "print").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """The rows of ``docs`` without those whose component has a smaller id. Rows that share an id
    stay together when one of them does; rows without an id always stay. The ids to drop are stored
    first: while they are few, they are sent to the texts, which then need not move."""
    found = near_duplicates(docs, id_col, text_col, shingle_words, max_bits)
    dropped = staged(found.groupBy(F.col("doc_id").alias("_dropped_id"))
                     .agg(F.bool_or(F.col("doc_id") == F.col("component_id")).alias("_kept")).where("not _kept").select("_dropped_id"), "dropped")
    return docs.join(dropped, docs[id_col] == dropped["_dropped_id"], "left_anti")


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components over the whole ``documents`` table: three-word shingles, at
    most three differing bits."""
    return near_duplicates(read_corpus_table(spark, data_dir, "documents"))
