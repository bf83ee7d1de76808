"""Deduplication operators against brute force, on small made-up texts with odd rows."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from shelfcast.llm import embedding_dedup, exact_dedup, simhash, substring_dedup

SCHEMA = "doc_id long, text string, count int, shard int, print string, block string"


def made_up_docs():
    """Made-up texts: copies, near copies, shared passages, a very long text, null and empty ones."""
    rng = random.Random(3)
    words = [f"w{k}" for k in range(400)] + ["Straße", "été,", "x."]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    base, passage = text(120), text(40)
    texts = [base, base.replace(" ", "\n\t", 5), base + " more", base.upper(), None, "", " ", "  ", "one", "one two", passage,
             *[f"{text(30)} {passage} {text(20)}" for _ in range(8)], text(30_000), "la " * 60, "la " * 90, *[text(rng.randint(1, 80)) for _ in range(40)], *[base] * 20]
    rows = [(3 * k % 101, t) for k, t in enumerate(texts)]
    return rows + [rows[0], rows[4], (None, base), (None, "alone")]


def frame(spark, rows):
    return spark.createDataFrame([(i, t, 1, 2, "a", "b") for i, t in rows], SCHEMA)


@pytest.mark.parametrize("identify", [F.xxhash64, lambda c: F.length(c).cast("long")], ids=["hash", "clashing"])
def test_exact_groups(spark, identify):
    rows = made_up_docs()
    groups = defaultdict(list)
    for i, t in rows:
        groups[re.sub("[\x20\x09-\x0D]+", " ", t or "")].append(i)
    expected = []
    for text, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        expected += [(i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()) for i in ids]
    got = exact_dedup.find_copies(frame(spark, rows), identify=identify).collect()
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[k:k + 3]), seed=42) for k in range(max(1, len(words) - 2))] if words else []
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def reached(near, ids):
    """Smallest id that links reach from each row."""
    root = list(range(len(ids)))
    for _ in ids:
        root = [min((root[j] for j in np.flatnonzero(near[k])), key=lambda r: ids[r]) for k in range(len(ids))]
    return [ids[r] for r in root]


def test_simhash_components(spark):
    rows = [r for r in made_up_docs() if r[0] is not None]
    prints = np.array([plain_fingerprint(t) for _, t in rows], np.uint64)
    roots = reached(np.bitwise_count(prints[:, None] ^ prints) <= 3, [i for i, _ in rows])
    expected = [(i, f"{int(p):016x}", r) for (i, _), p, r in zip(rows, prints, roots)]
    assert sorted(map(tuple, simhash.near_duplicates(frame(spark, rows)).collect())) == sorted(expected)


def test_links_join_all_near_fingerprints_in_tiles(spark):
    rng = np.random.default_rng(1)
    centres = rng.integers(0, 1 << 63, 5, dtype=np.uint64)
    prints = np.unique(np.array([c ^ sum(np.uint64(1) << np.uint64(b) for b in rng.choice(64, rng.integers(0, 4), False)) for c in centres for _ in range(60)], np.uint64))
    links = simhash.near_links(spark.createDataFrame([(int(p),) for p in prints.view(np.int64)], "print long"), tile=16).collect()
    place = {int(p): k for k, p in enumerate(prints.view(np.int64))}
    found = np.eye(len(prints), dtype=bool)
    for a, b in links:
        assert bin((a ^ b) & (1 << 64) - 1).count("1") <= 64
        found[place[a], place[b]] = found[place[b], place[a]] = True
    ids = list(range(len(prints)))
    assert reached(found, ids) == reached(np.bitwise_count(prints[:, None] ^ prints) <= 3, ids)


def test_repeated_passages(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "BLOCK_BYTES", 1 << 14)
    monkeypatch.setattr(substring_dedup, "BUCKET_BYTES", 1 << 13)
    rows = made_up_docs()
    order = lambda i: float("inf") if i is None else i
    first = {}
    split = [(i, (t or "").encode().split()) for i, t in rows]
    for i, w in split:
        for p in range(len(w) - 12):
            key = tuple(w[p:p + 13])
            first[key] = min(first.get(key, float("inf")), order(i))
    expected = []
    for i, w in split:
        gone = {q for p in range(len(w) - 12) if first[tuple(w[p:p + 13])] < order(i) for q in range(p, p + 13)}
        expected.append((i, len(w), len(gone), b" ".join(x for q, x in enumerate(w) if q not in gone).decode()))
    got = substring_dedup.drop_repeated_passages(frame(spark, rows)).collect()
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)


def test_large_buckets_are_split(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "BLOCK_BYTES", 1 << 14)
    rng = random.Random(8)
    text = lambda n: " ".join(str(rng.randint(0, 10 ** 6)) for _ in range(n))
    line, passage = text(12), text(15)
    rows = [(k, f"{text(9)} {line} {text(9)} {passage if k % 3 else ''} {text(5)}") for k in range(400)] + [(None, passage), (7, passage)]
    drop = lambda: sorted(map(tuple, substring_dedup.drop_repeated_passages(frame(spark, rows)).collect()), key=str)
    whole, dealt = drop(), []
    monkeypatch.setattr(substring_dedup, "SPLIT_BYTES", 1 << 12)
    assert drop() == whole and sum(r[2] for r in whole) == 15 * 267
    strings = [f"{k} {line} {k}".encode() for k in range(400)] * 2
    ids = np.arange(800)
    for _, windows, low, high, places in substring_dedup.split_windows(strings, ids, ids, 13, 8):
        assert len(windows) < 200 and (high - low == 400).all() and places.shape[1] == 2 * len(windows)
        dealt += windows
    assert len(dealt) == len(set(dealt)) == 800


def test_window_hash_clashes_are_told_apart(monkeypatch):
    monkeypatch.setattr(substring_dedup, "_mixed", lambda x: x * np.uint64(0))
    strings = [b" ".join(b"%d" % (k + j) for k in range(14)) for j in (0, 1, 50)]
    string, offset, seen = substring_dedup.first_seen(strings, np.array([1, 2, 3]), np.array([1, 2, 3]), 13)
    assert (string.tolist(), offset.tolist(), seen.tolist()) == ([1], [0], [1])


def test_similar_vectors(spark):
    rng = np.random.default_rng(5)
    near = [c + rng.normal(size=20) * 0.06 for c in rng.normal(size=(12, 20)) for _ in range(9)]
    vectors = [v.tolist() for v in [*near, *[near[0]] * 30, *rng.normal(size=(60, 20))]]
    odd = [None, [0.0] * 20, [None] * 20, [float("nan")] * 20, [float("inf")] * 20, [1.0], []]
    rows = [(7 * k % 1009, v) for k, v in enumerate(vectors + odd)]
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    link = unit @ unit.T >= 0.95
    roots = reached(link, [i for i, _ in rows[:len(vectors)]])
    expected = [(i, int(n) - 1, r, i == r) for (i, _), n, r in zip(rows, link.sum(axis=1), roots)] + [(i, 0, i, True) for i, _ in rows[len(vectors):]]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("tile", F.lit(1)).withColumn("node", F.lit(1))
    assert sorted(map(tuple, embedding_dedup.similar_vectors(df, tile=40).collect())) == sorted(expected)


def test_large_groups_of_near_vectors_are_merged_in_parts(monkeypatch):
    monkeypatch.setattr(embedding_dedup, "PAIRS_AT_ONCE", 500)
    rng = np.random.default_rng(8)
    unit = np.concatenate([np.ones((70, 20)) + rng.normal(size=(70, 20)) * 0.15, rng.normal(size=(40, 20))])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    link, weight = unit @ unit.T >= 0.95, np.arange(1, 111)
    total, root = embedding_dedup.merged_links(110, embedding_dedup.linked_pairs(unit, unit, 0.95, True), weight)
    assert total.tolist() == (link @ weight - weight).tolist() and root.tolist() == reached(link, range(110))


def test_vectors_that_share_an_id_are_compared_one_by_one(spark):
    rows = [(1, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [0.01, 1.0]), (3, [1.0, 0.01])]
    got = embedding_dedup.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted(map(tuple, got)) == [(1, 1, 1, True), (1, 1, 1, True), (2, 1, 1, False), (3, 1, 1, False)]


def test_vectors_of_every_length_are_linked(spark):
    vectors = [[1.0, 0.0, 0.0]] * 3 + [[0.0, 1.0]] * 2 + [[0.01, 1.0], [1.0, 0.0]]
    got = embedding_dedup.similar_vectors(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")).collect()
    assert sorted(map(tuple, got)) == [(0, 2, 0, True), (1, 2, 0, False), (2, 2, 0, False), (3, 2, 3, True), (4, 2, 3, False), (5, 2, 3, False), (6, 0, 6, True)]


def test_dropping_loses_no_text_of_rows_that_share_an_id(spark):
    rows = [(1, "a b c d"), (2, "a  b c d"), (3, "a b c d"), (3, "only here and nowhere else"), (None, "a b c d")]
    for drop in (exact_dedup.drop_copies, simhash.drop_near_duplicates):
        assert sorted((r.doc_id or 0, r.text) for r in drop(frame(spark, rows)).collect()) == [
            (0, "a b c d"), (1, "a b c d"), (3, "a b c d"), (3, "only here and nowhere else")]


def test_empty_tables(spark):
    none = frame(spark, [])
    assert exact_dedup.find_copies(none).isEmpty() and simhash.near_duplicates(none).isEmpty()
    assert substring_dedup.drop_repeated_passages(none).isEmpty()
    assert embedding_dedup.similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).isEmpty()
