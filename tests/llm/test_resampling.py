"""Importance resampling against a plain version of its definition, on made-up texts."""

import math
import random
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pytest

from shelfcast.llm.resampling import nth_smallest, resample


def features(text):
    text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    runs = [" ".join(words[k:k + n]) for n in (1, 2, 3) for k in range(len(words) - n + 1)]
    return len(words), [crc32(run.encode()) % 10000 for run in runs]


def expected(docs, target, percent):
    corpus, aims = (Counter(b for text in texts for b in features(text)[1]) for texts in ([t for _, t in docs], target))
    n, m, rows = corpus.total(), aims.total(), []
    for i, text in docs:
        n_words, found = features(text)
        weight = sum(math.floor(1000 * math.log((aims[b] + 1) * (n + 10000) / ((corpus[b] + 1) * (m + 10000)))) for b in found)
        h = int(sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        rows.append((i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), n_words))
    able = sorted((r for r in rows if r[4] >= 20), key=lambda r: (-r[3], r[0]))
    rank = {r[0]: k + 1 for k, r in enumerate(able[:len(able) * percent // 100])}
    return {(*r[:4], rank.get(r[0])) for r in rows}


@pytest.mark.parametrize("percent", [5, 37, 100])
def test_matches_definition(spark, percent):
    rng = random.Random(5)
    words = ["Alpha", "beta", "İx", "ß", "naïve", "7up", "zz-top", "x_y", "K", "of", "the"]
    docs = [(k, " ".join(rng.choices(words, k=rng.randrange(60)))) for k in range(300)]
    docs += [(1000, None), (1001, ""), (1002, "  \n"), (1003, "of the " * 200_000), (-4, docs[5][1]), (2**40, "word " * 20)]
    target = ["alpha beta of the", "naïve of the", None]
    frame = spark.createDataFrame([(*d, "clash") for d in docs], "doc_id long, text string, score string")
    got = resample(frame, spark.createDataFrame([(t,) for t in target], "text string"), percent).collect()
    assert {tuple(r) for r in got} == expected(docs, target, percent) and len(got) == len(docs)


def test_odd_ids_and_empty_tables(spark):
    text = "one two three four five six seven eight nine ten " * 3
    docs = spark.createDataFrame([(None, text), (None, text), (3, text), (3, text)], "doc_id long, text string")
    none = docs.where("false")
    got = resample(docs, none.select("text"), 50).collect()
    assert len(got) == 4 and len({r.weight for r in got}) == 1 and sum(r.rank is not None for r in got) == 2
    assert resample(none, docs.select("text")).count() == 0


@pytest.mark.parametrize("n", [1, 2, 57, 100])
def test_bisection_finds_order_statistics(spark, n):
    rng = random.Random(n)
    values = [rng.choice([-10**15, -3, 0, 4, rng.randrange(-99, 99), 10**15]) for _ in range(100)]
    rows = spark.createDataFrame([(v,) for v in values], "v long")
    assert nth_smallest(rows, rows.v, n) == sorted(values)[n - 1]
