"""Removing passages that an earlier document already has, by super-k-mer partitioning.

A window is ``k`` consecutive words. Its minimiser is the smallest hash among its runs of
``RUN_WORDS`` words, so equal windows have equal minimisers, and neighbouring windows mostly share
one. Windows in a row that share it form a super-k-mer and travel as one packed string to the
bucket of their minimiser. There a sort brings equal windows together, exactly.

Documents are dealt to blocks of bounded size. A block sends each distinct string once, with the
least and greatest id that holds it: a passage found in many documents costs one entry a block.
The windows of buckets that a sample of blocks shows to be large are dealt on by a hash of the whole
window, each distinct one once a block. Buckets answer with the first document of every window that a block must drop, and blocks, cut
in the same way again, remove the words.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.common import read_corpus_table, text_bytes

WINDOW_WORDS = 13
RUN_WORDS = 4
BLOCK_BYTES = 4 << 20
BUCKET_BYTES = 2 << 20
#: Text that one task takes from a bucket; larger buckets are split. One block in so many is measured.
SPLIT_BYTES = 32 << 20
MEASURED = 16
NO_ID = np.iinfo(np.int64).max
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def _rolled(values: np.ndarray, width: int, join) -> np.ndarray:
    """``join`` over every ``width`` consecutive values, from joins of doubling width.
    ``join(left, right, n)`` joins neighbours, the right one ``n`` values wide."""
    done, size = None, 0
    power, span = values, 1
    while True:
        if width & span:
            if done is None:
                done, size = power, span
            else:
                n = len(values) - size - span + 1
                done, size = join(done[:n], power[size:size + n], span), size + span
        if span * 2 > width:
            return done
        n = len(power) - span
        power, span = join(power[:n], power[span:span + n], span), span * 2


def _minimum(left: np.ndarray, right: np.ndarray, _: int) -> np.ndarray:
    return np.minimum(left, right)


def _hashed(left: np.ndarray, right: np.ndarray, n: int) -> np.ndarray:
    return left * np.uint64(pow(int(_MIX), n, 1 << 64)) + right


class Block:
    """Documents of one block, cut into super-k-mers. ``doc``, ``start`` and ``string`` say for
    each one whose it is, where it starts among all words, and which of ``strings`` it is."""

    def __init__(self, table: pa.Table, k: int, buckets: int):
        ids = table["doc_id"].fill_null(NO_ID).to_numpy()
        texts = table["text"].to_pylist()
        order = sorted(range(len(ids)), key=lambda i: (ids[i], texts[i]))  # the same in every run
        self.row, self.ids = order, ids[order]
        self.words = [texts[i].split() for i in order]
        self.n_words = np.fromiter(map(len, self.words), np.int64, len(order))
        flat = list(chain.from_iterable(self.words))
        self.doc = self.start = self.string = np.zeros(0, np.int64)
        self.strings, self.bucket = [], np.zeros(0, np.int64)
        owner = np.repeat(np.arange(len(order)), self.n_words)
        if len(flat) < k or not (inside := owner[:len(flat) - k + 1] == owner[k - 1:]).any():
            return
        coded = pa.array(flat, pa.binary()).dictionary_encode()
        hashes = np.array([xxhash.xxh64_intdigest(w) for w in coded.dictionary.to_pylist()], np.uint64)[coded.indices.to_numpy()]
        low = _rolled(_mixed(_rolled(hashes, RUN_WORDS, _hashed)), k - RUN_WORDS + 1, _minimum)
        at = np.flatnonzero(inside)
        new = np.ones(len(at), bool)
        new[1:] = (np.diff(at) > 1) | (low[at[1:]] != low[at[:-1]])
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(at)) - 1
        begins = np.concatenate(([0], np.cumsum(np.fromiter(map(len, flat), np.int64, len(flat)) + 1)))
        joined = b" ".join(flat)
        strings = [joined[a:b] for a, b in zip(begins[at[first]].tolist(), (begins[at[last] + k] - 1).tolist())]
        coded = pa.array(strings, pa.binary()).dictionary_encode()
        self.start, self.string = at[first], coded.indices.to_numpy().astype(np.int64)
        self.doc, self.strings = owner[self.start], coded.dictionary.to_pylist()
        self.bucket = np.zeros(len(self.strings), np.int64)
        self.bucket[self.string] = (low[self.start] % np.uint64(buckets)).astype(np.int64)

    def by_bucket(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Strings in bucket order, the buckets, and where each one's strings begin."""
        order = np.argsort(self.bucket, kind="stable")
        there, begins = np.unique(self.bucket[order], return_index=True)
        return order, there, np.append(begins, len(order))


def _pack(data: bytes) -> bytes:
    return zstandard.ZstdCompressor(level=3).compress(data)


def _unpack(data: bytes, kind: type | None = None):
    raw = zstandard.ZstdDecompressor().decompress(data)
    return raw if kind is None else np.frombuffer(raw, kind)


def first_seen(strings: list[bytes], first: np.ndarray, last: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every window of the strings that some holder of its string must drop: the string, the
    word it starts at and the first document that has it."""
    words = b" ".join(strings).split(b" ")
    size = np.fromiter((s.count(b" ") for s in strings), np.int64, len(strings)) + 1
    begin = np.cumsum(size) - size
    codes = pa.array(words, pa.binary()).dictionary_encode().indices.to_numpy().astype(np.uint64)
    owner = np.repeat(np.arange(len(strings)), size)
    at = np.flatnonzero(owner[:len(words) - k + 1] == owner[k - 1:])
    key = _rolled(_mixed(codes + _MIX), k, _hashed)[at]
    order = np.argsort(key, kind="stable")
    same = key[order[1:]] == key[order[:-1]]
    a, b = at[order[1:][same]], at[order[:-1][same]]
    if any((codes[a + j] != codes[b + j]).any() for j in range(k)):  # two windows share a hash: sort by the words themselves
        order = np.lexsort([codes[at + j] for j in range(k)])
        same = np.logical_and.reduce([codes[at[order[1:]] + j] == codes[at[order[:-1]] + j] for j in range(k)])
    groups = np.flatnonzero(np.concatenate(([True], ~same)))
    seen = np.empty(len(at), np.int64)
    seen[order] = np.repeat(np.minimum.reduceat(first[owner[at[order]]], groups), np.diff(np.append(groups, len(at))))
    drop = seen < last[owner[at]]
    string = owner[at[drop]]
    return string, at[drop] - begin[string], seen[drop]


def split_windows(strings: list[bytes], first: np.ndarray, last: np.ndarray, k: int, parts: int) -> Iterator[tuple]:
    """Deal the distinct windows of some strings to parts by their hash. Yields for each part: its
    number, the windows, the least and greatest id of their holders, and rows of places: the
    window, the string and the word it starts at."""
    seen: list[dict[bytes, int]] = [{} for _ in range(parts)]
    places: list[list[tuple[int, int, int]]] = [[] for _ in range(parts)]
    for i, string in enumerate(strings):
        words = string.split(b" ")
        for at in range(len(words) - k + 1):
            window = b" ".join(words[at:at + k])
            part = xxhash.xxh64_intdigest(window) % parts
            places[part].append((seen[part].setdefault(window, len(seen[part])), i, at))
    for part, windows in enumerate(seen):
        if windows:
            place = np.array(places[part], np.int64).T
            low, high = np.full(len(windows), NO_ID), np.full(len(windows), np.iinfo(np.int64).min)
            np.minimum.at(low, place[0], first[place[1]])
            np.maximum.at(high, place[0], last[place[1]])
            yield part, list(windows), low, high, place


def drop_repeated_passages(docs: DataFrame, k: int = WINDOW_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove each word covered by a window of ``k`` words that also starts in a document with a
    smaller id. Windows are judged on the input, not on what is left of it.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed`` and ``text``, the kept
    words joined by single spaces. Words lie between ASCII white space. Null texts have none, and
    shorter texts than a window lose nothing. Rows with equal ids keep what they share. A null id
    counts as greater than all others. An empty table gives an empty result; further columns are
    ignored.
    """
    if k < RUN_WORDS:
        raise ValueError(f"a window needs at least {RUN_WORDS} words")
    total = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    blocks, buckets = 1 + total // BLOCK_BYTES, 1 + total // BUCKET_BYTES
    dealt = docs.select(F.col(id_col).cast("long").alias("doc_id"), text_bytes(F.col(text_col)).alias("text"),
                        F.pmod(F.xxhash64(id_col, text_col), F.lit(blocks)).alias("block"))

    def measure(table: pa.Table) -> pa.Table:
        block = Block(table, k, buckets)
        size = np.bincount(block.bucket, np.fromiter(map(len, block.strings), np.int64, len(block.strings)), buckets).astype(np.int64)
        there = np.flatnonzero(size)
        return pa.table({"bucket": there, "size": size[there]})

    step = max(1, min(MEASURED, blocks // MEASURED))
    large = {} if total <= SPLIT_BYTES else {r.bucket: 1 + r.size * step * 4 // SPLIT_BYTES for r in (  # windows overlap: they take more room than strings
        dealt.where(F.col("block") % step == 0).groupBy("block").applyInArrow(measure, "bucket long, size long")
        .groupBy("bucket").agg(F.sum("size").alias("size")).where(F.col("size") * step > SPLIT_BYTES).collect())}

    def send(table: pa.Table) -> pa.Table:
        block = Block(table, k, buckets)
        order, there, begins = block.by_bucket()
        first, last = np.empty(len(order), np.int64), np.empty(len(order), np.int64)
        first[block.string[::-1]], last[block.string] = block.ids[block.doc[::-1]], block.ids[block.doc]
        rows = []
        for bucket, a, b in zip(there.tolist(), begins[:-1], begins[1:]):
            part = order[a:b]
            strings = [block.strings[i] for i in part]
            split = split_windows(strings, first[part], last[part], k, large[bucket]) if bucket in large else [(0, strings, first[part], last[part], None)]
            rows += [(bucket, p, table["block"][0].as_py(), _pack(b"\n".join(s)), _pack(low.tobytes()), _pack(high.tobytes()), None if at is None else _pack(at.tobytes()))
                     for p, s, low, high, at in split]
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 7, [pa.int64()] * 3 + [pa.binary()] * 4)],
                                    ["bucket", "part", "block", "strings", "first", "last", "places"])

    def placed(places: np.ndarray, window: np.ndarray, seen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Drops of single windows, as drops of the strings that they were cut from."""
        by = np.full(places[0].max() + 1, NO_ID)
        by[window] = seen
        hit = by[places[0]] != NO_ID
        return places[1][hit], places[2][hit], by[places[0][hit]]

    def answer(table: pa.Table) -> pa.Table:
        lists = [_unpack(s).split(b"\n") for s in table["strings"].to_pylist()]
        first, last = (np.concatenate([_unpack(x, np.int64) for x in table[c].to_pylist()]) for c in ("first", "last"))
        string, offset, seen = first_seen(list(chain.from_iterable(lists)), first, last, k)
        begins = np.cumsum([0, *map(len, lists)])
        cuts = np.searchsorted(string, begins)
        rows = [(r, string[a:b] - begins[r], offset[a:b], seen[a:b]) for r, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a]
        rows = [(r, *drops) if (places := table["places"][r].as_py()) is None else (r, *placed(_unpack(places, np.int64).reshape(3, -1), drops[0], drops[2]))
                for r, *drops in rows]
        return pa.table({"block": table["block"].take(pa.array([r[0] for r in rows], pa.int64())),
                         "bucket": table["bucket"].take(pa.array([r[0] for r in rows], pa.int64())),
                         "drops": pa.array([_pack(np.concatenate(r[1:]).tobytes()) for r in rows], pa.binary())})

    def clean(table: pa.Table, answers: pa.Table) -> pa.Table:
        block = Block(table, k, buckets)
        order, there, begins = block.by_bucket()
        begin = dict(zip(there.tolist(), begins.tolist()))
        drops = [(order[d[0] + begin[b]], d[1], d[2]) for b, x in zip(answers["bucket"].to_pylist(), answers["drops"].to_pylist())
                 for d in [_unpack(x, np.int64).reshape(3, -1)]]
        removed = np.zeros(block.n_words.sum() + 1, np.int64)
        if drops:
            string, offset, seen = map(np.concatenate, zip(*drops))
            by = np.argsort(string, kind="stable")
            low, high = np.searchsorted(string[by], block.string), np.searchsorted(string[by], block.string, side="right")
            n = high - low
            pick = by[np.arange(n.sum()) + np.repeat(low - np.cumsum(n) + n, n)]
            at = (np.repeat(block.start, n) + offset[pick])[seen[pick] < np.repeat(block.ids[block.doc], n)]
            np.add.at(removed, at, 1)
            np.add.at(removed, at + k, -1)
        kept = np.cumsum(removed)[:-1] == 0
        ends = np.cumsum(block.n_words)
        masks = [kept[e - n:e] for e, n in zip(ends.tolist(), block.n_words.tolist())]
        texts = [b" ".join(compress(w, m.tolist())) for w, m in zip(block.words, masks)]
        return pa.table({"doc_id": table["doc_id"].take(pa.array(block.row)), "n_words": block.n_words,
                         "n_removed": block.n_words - np.array([m.sum() for m in masks], np.int64), "text": pa.array(texts, pa.binary())})

    sent = dealt.groupBy("block").applyInArrow(send, "bucket long, part long, block long, strings binary, first binary, last binary, places binary")
    answers = sent.groupBy("bucket", "part").applyInArrow(answer, "block long, bucket long, drops binary")
    cleaned = dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        clean, "doc_id long, n_words long, n_removed long, text binary")
    return cleaned.withColumn("text", F.col("text").cast("string"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the whole ``documents`` table keeps without 13-word passages of earlier documents:
    ``doc_id``, ``n_words``, ``n_removed`` and ``kept_sha256`` of the kept words."""
    cleaned = drop_repeated_passages(read_corpus_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
