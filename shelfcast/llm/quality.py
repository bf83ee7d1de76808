"""Text quality scores from document statistics.

Every whole text is reduced to a short vector of statistics. Random Fourier features of that
vector approximate a Gaussian kernel. A ridge regression on them is solved from normal equations
that partitions sum up, and isotonic regression on out-of-fold scores turns its output into a
probability of good quality.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.common import read_corpus_table, text_bytes, text_slices
from shelfcast.session import staged

#: Byte classes whose shares of a text count as statistics.
CLASSES = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b" \t", b"\n\r", b".,;:'\"-()",
           b"!?", b"|", b"#$%&*+/<=>@[\\]^_`{}~", bytes(range(128, 256)))
_CLASS_OF = np.zeros((256, len(CLASSES)))
for _k, _chars in enumerate(CLASSES):
    _CLASS_OF[list(_chars), _k] = 1
N_STATISTICS = len(CLASSES) + 7

N_FEATURES = 192
FOLDS = 5
SUM_PARTITIONS = 8
#: At most about this many labelled rows fit the model; beyond it a hash of the id chooses them.
MAX_TRAINING_ROWS = 200_000
ACCEPTED = 0.3


def statistics(text: bytes) -> list[float]:
    """Statistics of a whole text; zeros for an empty one."""
    words = text.split()
    if not words:
        return [0.0] * N_STATISTICS
    shares = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _CLASS_OF / len(text)
    n, counts, lines = len(words), Counter(words), text.split(b"\n")
    return [*np.sqrt(shares).tolist(), np.log1p(n), np.log(sum(map(len, words)) / n), len(counts) / n, np.log(len(counts)) / np.log(n + 1),
            max(counts.values()) / n, sum(map(eq, words, words[1:])) / n, 1 - len(set(lines)) / len(lines)]


def document_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, stats)`` of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            rows = [statistics(t) for t in part["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(rows, pa.list_(pa.float64()))], ["doc_id", "stats"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), text_bytes(F.col(text_col)).alias("text"))
    return rows.mapInArrow(run, "doc_id long, stats array<double>")


@dataclass
class QualityModel:
    """Kernel features of standardised statistics, ridge weights and calibration steps."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    steps: np.ndarray
    chances: np.ndarray

    def features(self, stats: np.ndarray) -> np.ndarray:
        z = np.clip((stats - self.mean) / self.scale, -8, 8)
        waves = np.sqrt(2 / len(self.phases)) * np.cos(z @ self.directions + self.phases)
        return np.hstack([waves, np.ones((len(stats), 1))])

    def score(self, stats: np.ndarray) -> np.ndarray:
        return np.clip(np.interp(self.features(stats) @ self.weights, self.steps, self.chances), 0, 1)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _solve(gram: np.ndarray, ridge: float) -> np.ndarray:
    """Ridge weights from the sums of x x' (last row and column: x y)."""
    n = len(gram) - 1
    penalty = np.full(n, ridge)
    penalty[-1] = 1e-6
    return np.linalg.solve(gram[:n, :n] + np.diag(penalty), gram[:n, n])


def fit_quality(stats: DataFrame, labels: DataFrame, label_col: str = "quality", ridge: float = 0.3,
                width: float = 4.0, max_rows: int = MAX_TRAINING_ROWS, seed: int = 7) -> QualityModel | None:
    """Fit on the rows of ``labels`` (``doc_id`` and a 0/1 label; null labels are skipped) that
    have statistics. ``width`` is the kernel's. Returns None without such rows."""
    known = staged(stats.join(labels.where(F.col(label_col).isNotNull())
                              .select("doc_id", F.col(label_col).cast("double").alias("label")), "doc_id"), "labelled")
    n = known.count()
    if not n:
        return None
    draw = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 30)) < int(min(1.0, max_rows / n) * (1 << 30))
    known = known.where(draw).withColumn("fold", F.pmod(F.xxhash64("doc_id", F.lit(seed + 1)), F.lit(FOLDS)).cast("int"))
    columns = [F.col("stats")[k] for k in range(N_STATISTICS)]
    moments = known.agg(*map(F.avg, columns), *map(F.stddev_pop, columns)).first()
    if moments[0] is None:
        return None
    rng = np.random.default_rng(seed)
    model = QualityModel(np.array(moments[:N_STATISTICS]), np.maximum(np.array(moments[N_STATISTICS:]), 1e-3),
                         rng.normal(size=(N_STATISTICS, N_FEATURES)) / width, rng.uniform(0, 2 * np.pi, N_FEATURES),
                         np.zeros(N_FEATURES + 1), np.zeros(1), np.zeros(1))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FOLDS, N_FEATURES + 2, N_FEATURES + 2))
        for batch in batches:
            x = np.hstack([model.features(_matrix(batch["stats"])), batch["label"].to_numpy()[:, None]])
            fold = batch["fold"].to_numpy()
            for k in range(FOLDS):
                total[k] += x[fold == k].T @ x[fold == k]
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])

    # One matrix a fold from each of SUM_PARTITIONS tasks: a fixed size, whatever the input.
    parts = known.select("stats", "label", "fold").repartition(SUM_PARTITIONS).mapInArrow(sums, "sums binary").collect()
    grams = sum(np.frombuffer(p.sums).reshape(FOLDS, N_FEATURES + 2, N_FEATURES + 2) for p in parts)
    model.weights = _solve(grams.sum(axis=0), ridge)
    others = np.array([_solve(grams.sum(axis=0) - gram, ridge) for gram in grams])

    def unseen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = (model.features(_matrix(batch["stats"])) * others[batch["fold"].to_numpy()]).sum(axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(raw), batch["label"]], ["features", "label"])

    steps = IsotonicRegression().fit(known.select("stats", "label", "fold").mapInArrow(unseen, "features double, label double"))
    model.steps, model.chances = steps.boundaries.toArray(), steps.predictions.toArray()
    return model


def score_quality(stats: DataFrame, model: QualityModel | None) -> DataFrame:
    """``(doc_id, score)`` with scores from 0 to 1; 0.5 throughout without a model."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                score = model.score(_matrix(batch["stats"])) if model else np.full(batch.num_rows, 0.5)
                yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(score)], ["doc_id", "score"])

    return stats.mapInArrow(run, "doc_id long, score double")


def held_out(doc_id: Column) -> Column:
    """Rows whose labels are never learned from: a fifth of the ids, by CRC-32 of their digits."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def keep_good(docs: DataFrame, labels: DataFrame, accepted: float = ACCEPTED, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose score reaches ``accepted``. Rows are judged by their text alone,
    where they lie: no text is shuffled, and null or repeated ids do no harm."""
    model = fit_quality(document_statistics(docs, text_col=text_col), labels.where(~held_out(F.col("doc_id"))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, text_col):
            texts = part[text_col].cast(pa.binary()).to_pylist()
            yield part.filter(pa.array(model.score(np.array([statistics(t or b"") for t in texts])) >= accepted))

    return docs.mapInArrow(run, docs.schema) if model else docs


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document: ``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from a
    score of 0.3). Null texts score like empty ones; rows that repeat an id are scored one by one;
    an empty table gives an empty result; labels of held-out rows are never read."""
    stats = staged(document_statistics(read_corpus_table(spark, data_dir, "documents")), "statistics")
    labels = read_corpus_table(spark, data_dir, "labels").where(~held_out(F.col("doc_id")))
    scores = score_quality(stats, fit_quality(stats, labels))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= ACCEPTED).cast("int").alias("predicted"))
