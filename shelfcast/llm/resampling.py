"""Importance resampling: documents drawn so that their word runs are distributed as in a target.

Runs of one to three words are hashed into buckets, and the whole corpus and the target texts are
counted by bucket. Each bucket gains the log ratio of the two shares, and a document weighs the
sum of its gains. Random Gumbel terms turn "the highest scores" into draws in proportion to the
weights, without replacement.

The cutoff score is found by bisection: jobs count the stored scores above trial values until one
value separates the draw, and those tied at it are separated by their ids in the same way. Only
the drawn documents are then ordered, in ranges.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.common import read_corpus_table, text_bytes, text_slices
from shelfcast.operators.ordering import POSITION, with_positions
from shelfcast.session import staged

BUCKETS = 10_000
LEAST_WORDS = 20
PERCENT = 5
SEED = 42
#: Trial values that one job counts: four bisection steps at once.
TRIALS = 15
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


def run_buckets(text: bytes, buckets: int = BUCKETS) -> tuple[int, np.ndarray]:
    """Number of words, and the bucket of every run of one to three words. Words are lower-cased
    letters, digits and all characters beyond ASCII."""
    words = WORD.findall(text.lower())
    spaced = [b" " + word for word in words[1:]]
    ones = list(map(crc32, words))
    twos = list(map(crc32, spaced, ones))  # a checksum goes on from that of the run before
    threes = map(crc32, spaced[1:], twos)
    return len(words), np.fromiter((*ones, *twos, *threes), np.int64) % buckets


def bucket_counts(texts: DataFrame, text_col: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """Runs in each bucket over all ``texts``. Each partition sends one row per bucket at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in text_slices(batches):
            for text in batch["text"]:
                total += np.bincount(run_buckets(text.as_py(), buckets)[1], minlength=buckets)
        has = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(has), pa.array(total[has])], ["bucket", "n"])

    rows = (texts.select(text_bytes(F.col(text_col)).alias("text")).mapInArrow(count, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).collect())
    counts = np.zeros(buckets, np.int64)
    for bucket, n in rows:
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share of the target to its share of the corpus."""
    n, m, buckets = int(corpus.sum()), int(target.sum()), len(corpus)
    return np.array([math.floor(1000 * math.log((t + 1) * (n + buckets) / ((s + 1) * (m + buckets))))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def gumbel(doc_id: int | None, seed: int = SEED) -> int:
    """Thousandths of a Gumbel number that depends on the id and the seed alone."""
    drawn = int(sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 4294967296)))


def scored_documents(docs: DataFrame, gains: np.ndarray, seed: int = SEED) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features``, ``weight`` and ``score`` of every ``(doc_id, text)``."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = [run_buckets(text.as_py(), len(gains)) for text in batch["text"]]
            weights = np.array([gains[runs].sum() for _, runs in found], np.int64)
            noise = np.array([gumbel(i, seed) for i in batch["doc_id"].to_pylist()], np.int64)
            columns = [np.array([n for n, _ in found]), np.array([len(runs) for _, runs in found]), weights, weights + noise]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, columns)], ["doc_id", "n_words", "n_features", "weight", "score"])

    return docs.mapInArrow(score, "doc_id long, n_words long, n_features long, weight long, score long")


def nth_smallest(rows: DataFrame, value: Column, n: int) -> int:
    """The ``n``-th smallest of an integer column (from 1), by counting the rows up to trial values."""
    low, high = rows.agg(F.min(value), F.max(value)).first()
    while low < high:
        trials = sorted({low + (high - low) * k // (TRIALS + 1) for k in range(1, TRIALS + 1)})
        counts = rows.agg(*[F.count_if(value <= F.lit(t)) for t in trials]).first()
        reached = [t for t, count in zip(trials, counts) if count >= n]
        missed = [t for t, count in zip(trials, counts) if count < n]
        low, high = missed[-1] + 1 if missed else low, reached[0] if reached else high
    return low


def highest_scores(scored: DataFrame, n: int) -> Column:
    """The condition that holds for the ``n`` highest scores, ties to the smaller id."""
    if not n:
        return F.lit(False)
    cutoff = -nth_smallest(scored, -F.col("score"), n)
    tied = scored.where(F.col("score") == cutoff)
    left = n - scored.where(F.col("score") > cutoff).count()
    known = tied.where("doc_id is not null")
    if left > known.count():
        return F.col("score") >= cutoff
    last = nth_smallest(known, F.col("doc_id"), left)
    return (F.col("score") > cutoff) | ((F.col("score") == cutoff) & F.coalesce(F.col("doc_id") <= last, F.lit(False)))


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS, buckets: int = BUCKETS,
             seed: int = SEED, id_col: str = "doc_id", text_col: str = "text", target_col: str = "text") -> DataFrame:
    """Draw ``percent`` of the documents with ``least_words`` words, so that they resemble ``target``.

    Returns one row per input row: ``doc_id``, ``n_features`` (runs of words), ``weight``, ``score``
    and ``rank``, from 1 for the highest score; null if not drawn. Null and empty texts have no
    features and weigh 0. Rows that repeat the id and score at the cutoff are drawn together, and so
    are those without an id, which come last among ties. An empty target favours no word run of its own;
    an empty table gives an empty result. Further columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), text_bytes(F.col(text_col)).alias("text"))
    gains = bucket_gains(bucket_counts(texts, "text", buckets), bucket_counts(target, target_col, buckets))
    scored = staged(scored_documents(texts, gains, seed), "scores")
    able = F.col("n_words") >= least_words
    drawn = able & highest_scores(scored.where(able), scored.where(able).count() * percent // 100)
    ranked = with_positions(scored.where(drawn).withColumn("_below", -F.col("score")), ["_below", "doc_id"])
    columns = ["doc_id", "n_features", "weight", "score"]
    return (ranked.select(*columns, (F.col(POSITION) + 1).alias("rank"))
            .unionByName(scored.where(~drawn).select(*columns, F.lit(None).cast("long").alias("rank"))))


def target_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw 5 % of the whole ``documents`` table towards the texts of ``benchmark``."""
    return resample(read_corpus_table(spark, data_dir, "documents"), read_corpus_table(spark, data_dir, "benchmark"))
