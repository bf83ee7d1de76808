"""Mixing sources to target weights by entropy balancing.

Each source gets a target of words. Among all document rates between 0 and ``cap`` copies that
meet the targets, entropy balancing takes those closest to the even rate. They are tilted
exponentially in the document's size, ``cap / (1 + exp(-tilt * size))``, with one multiplier for
each source, which distributed Newton steps find on the convex dual. Rates are then rounded to
whole copies, and a few documents are added or taken back where rounding missed a target.

The table of sources, one row for each, is metadata: it alone is ordered as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.llm.common import read_corpus_table
from shelfcast.session import staged

WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
CAP = 2
NEWTON_STEPS = 60
TOLERANCE = 1e-6
CORRECTIONS = 4


def n_words(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _uniform(*columns: Column) -> Column:
    """A repeatable number from 0 to 1."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 30)) / float(1 << 30)


def source_targets(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, cap: int = CAP) -> DataFrame:
    """Add ``target`` to one row per source (``source``, ``source_size``): ``share`` of all words
    by weights that repeat in code-point order, none above ``cap`` times its source's size."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = staged(sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (rank % len(weights) + 1).cast("int")))
                      .withColumn("most", F.col("source_size") * float(cap)), "sources")
    total = (weighted.agg(F.sum("source_size")).first()[0] or 0) * share
    full, at_limit, level = F.lit(False), -1, 0.0
    while True:
        # Sources at their limit leave the rest to the others, which may bring more of them to theirs.
        n, taken, weight = weighted.agg(F.count_if(full), F.sum(F.when(full, F.col("most")).otherwise(0.0)),
                                        F.sum(F.when(full, 0.0).otherwise(F.col("weight")))).first()
        if n == at_limit or not weight:
            target = F.when(full, F.col("most")).otherwise(F.col("weight") * level)
            return weighted.withColumn("target", target).drop("weight", "most")
        at_limit, level = n, (total - taken) / weight
        full = F.col("weight") * level >= F.col("most")


def _rate(cap: int) -> Column:
    """Copies of a document by its source's tilt; all of them where the target is the limit."""
    bounded = cap / (1 + F.exp(F.greatest(F.lit(-700.0), F.least(F.lit(700.0), -F.col("tilt") * F.col("size") / F.col("mean_size")))))
    return F.when(F.col("target") >= F.col("source_size") * (cap * (1 - 1e-9)), float(cap)).otherwise(bounded)


def balance(counts: DataFrame, targets: DataFrame, cap: int = CAP) -> DataFrame:
    """Add each source's ``tilt`` to ``targets``. ``counts`` has one row per source and document
    size, so a large source is no large task. From an even rate, Newton's steps on this dual
    approach the solution from one side and never pass it."""
    state = staged(targets.withColumn("tilt", F.lit(0.0)), "tilts")
    for _ in range(NEWTON_STEPS):
        words, z, rate = F.col("count") * F.col("size"), F.col("size") / F.col("mean_size"), _rate(cap)
        sums = counts.join(state, "key").groupBy("key").agg(
            F.sum(words * rate).alias("got"), F.sum(words * z * rate * (1 - rate / cap)).alias("slope"))
        miss = F.col("got") - F.col("target")
        far = F.coalesce((F.abs(miss) > TOLERANCE * F.col("target") + 0.5) & (F.col("slope") > 0), F.lit(False))
        state = staged(state.drop("far").join(sums, "key", "left").withColumn("far", far)
                       .withColumn("tilt", F.when(far, F.col("tilt") - miss / F.col("slope")).otherwise(F.col("tilt")))
                       .drop("got", "slope"), "tilts")
        if state.where("far").isEmpty():
            break
    else:
        raise ValueError("a source did not reach its target of words")
    return state.drop("far")


def _corrected(mix: DataFrame, cap: int, turn: int) -> DataFrame:
    """Give or take single copies, in a random order, as long as that brings a source nearer to
    its target. About four times the documents needed are drawn, so what is ordered grows with
    the rounding error of a source, not with its size."""
    missing = mix.groupBy("key").agg((F.first("target") - F.sum(F.col("copies") * F.col("size"))).alias("miss"))
    fits = (F.col("size") > 0) & (F.col("size") <= F.abs("miss")) & F.when(F.col("miss") > 0, F.col("copies") < cap).otherwise(F.col("copies") > 0)
    able = mix.join(missing, "key").groupBy("key", "miss").agg(F.sum(F.when(fits, F.col("size")).otherwise(0)).alias("able"))
    order = _uniform(F.col("doc_id"), F.lit(turn))
    drawn = mix.join(able, "key").withColumn("drawn", F.coalesce(fits & (order * F.col("able") <= 4 * F.abs("miss")), F.lit(False)))
    turned = Window.partitionBy("key").orderBy(order, "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    used = F.sum("size").over(turned) <= F.abs("miss")
    changed = drawn.where("drawn").withColumn("copies", F.col("copies") + F.when(used, F.signum("miss").cast("int")).otherwise(0))
    return staged(changed.unionByName(drawn.where(~F.col("drawn"))).select(*mix.columns), "copies")


def _key(source: Column) -> Column:
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def _drafted(cap: int) -> Column:
    """Whole copies of a document before corrections: they depend on its id, its size and its source's tilt alone."""
    copies = F.floor(_rate(cap) + _uniform(F.col("doc_id"), F.lit(-1))).cast("int")
    return F.when(F.col("size") > 0, F.least(copies, F.lit(cap))).otherwise(0)


def _balanced(docs: DataFrame, weights: tuple[float, ...], share: float, cap: int,
              id_col: str, text_col: str, source_col: str) -> tuple[DataFrame, DataFrame]:
    """One row per document with its copies, as ``drafted`` and as corrected, and the tilts of the sources."""
    sizes = staged(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), n_words(F.col(text_col)).alias("size"))
                   .withColumn("key", _key(F.col("source"))), "sizes")
    counts = staged(sizes.groupBy("key", "source", "size").count(), "size-counts")
    sources = counts.groupBy("key", "source").agg(F.sum(F.col("count") * F.col("size")).alias("source_size"),
                                                  (F.sum(F.col("count") * F.col("size")) / F.sum("count")).alias("mean_size"))
    tilts = balance(counts.where("size > 0"), source_targets(sources, weights, share, cap), cap).drop("source")
    mix = staged(sizes.join(tilts, "key").select("doc_id", "key", "size", "source_size", "target", _drafted(cap).alias("drafted"))
                 .withColumn("copies", F.col("drafted")), "copies")
    for turn in range(CORRECTIONS):
        mix = _corrected(mix, cap, turn)
    return mix, tilts


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, cap: int = CAP,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Number of copies, 0 to ``cap``, that the mix takes of every document.

    Returns one row per input row: ``doc_id``, ``size`` (words), ``source_size``, ``target``,
    ``taken`` (words times copies) and ``copies``. A null source is one source, ordered last; null
    and empty texts have size 0. Rows that repeat an id are counted one by one. Reruns agree. An
    empty table gives an empty result; further columns are ignored.
    """
    mix, _ = _balanced(docs, weights, share, cap, id_col, text_col, source_col)
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def repeat_to_weights(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``docs`` as the mix takes them: each row as often as it has copies; rows that share an id as
    often as the one with most.

    A document's copies are worked out where its text lies. Only those that were corrected, or
    differ among rows with one id, are looked up, so texts need not move to meet their copies.
    """
    mix, tilts = _balanced(docs, WEIGHTS, SHARE, CAP, id_col, "text", "source")
    wanted = mix.groupBy(F.col("doc_id").alias("_mixed_id")).agg(
        F.max("copies").alias("_copies"), F.min("drafted").alias("_least"), F.max("drafted").alias("_most"))
    changed = staged(wanted.where("_copies <> _least or _copies <> _most").select("_mixed_id", "_copies"), "changed-copies")
    rows = docs.select(F.struct(*docs.columns).alias("_doc"), F.col(id_col).alias("doc_id"),
                       n_words(F.col("text")).alias("size"), _key(F.col("source")).alias("key"))
    # One row per source: small enough to broadcast.
    drafted = rows.join(F.broadcast(tilts), "key").select("_doc", "doc_id", _drafted(CAP).alias("_drafted"))
    return (drafted.join(changed, F.col("doc_id").eqNullSafe(F.col("_mixed_id")), "left")
            .withColumn("_copies", F.coalesce("_copies", "_drafted")).where("_copies > 0")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select("_doc.*"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the whole ``documents`` table: sources weigh 5, 2, 1, repeating, and share 150 % of all
    words; no document is taken more than twice."""
    return mix_sources(read_corpus_table(spark, data_dir, "documents")).drop("copies")
