"""The prefix trie against a plain version that does rebuild all conversations. All turns are made up."""

import random
import re
from collections import defaultdict
from hashlib import sha256
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from shelfcast.llm.conversation_trie import NUMBERS, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, words string"


def expected(rows, rebuilt):
    own = defaultdict(list)
    for conv_id, turn, role, text in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        own[conv_id].append((role or "", text or ""))
    made = {}
    for c, turns in own.items():
        h = crc32(str(c).encode()) % 4 if rebuilt else 0
        made[c] = tuple(own.get(c - c % 20, [])[:h] + turns[h:])
    members = defaultdict(list)
    for c in sorted(made):
        for d in range(len(made[c]) + 1):
            members[made[c][:d]].append(c)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node, who in members.items():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        leaf = all(len(made[c]) == len(node) for c in who)
        if node:
            children[node[:-1]] += 1
        for d in range(len(node) + 1):
            leaves[node[:d]] += leaf
            saved[node[:d]] += (len(who) - 1) * words
    return {(who[0], len(node), members[node[:-1]][0] if node else None, len(who), children[node], leaves[node], saved[node],
             sha256(",".join(str(c) for c in who if len(made[c]) == len(node)).encode()).hexdigest()) for node, who in members.items()}


def made_up(seed):
    rng, rows = random.Random(seed), []
    for c in rng.sample(range(300), 120):
        for turn in range(rng.choice([1, 1, 2, 4, 9])):
            rows.append((c, rng.choice([turn, turn, None]) if turn == 0 else turn, rng.choice(["user", "bot", None]), rng.choice(["hello there", "yes", "", None, "a b c"])))
    return rows + [(7000 + k, 0, "user", "the same") for k in range(600)] + [(9001, k, "bot", f"turn {k % 3}") for k in range(250)]


def trie(spark, rows, **settings):
    got = prefix_trie(spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA), **settings).collect()
    assert len(set(got)) == len(got)
    return {tuple(r) for r in got}


@pytest.mark.parametrize("rebuilt, settings", [
    (True, {}), (True, {"range_rows": 40, "block": 16}), (False, {"range_rows": 97}), (True, {"numbers": (1, *NUMBERS)})])
def test_matches_rebuilt_conversations(spark, rebuilt, settings):
    rows = made_up(4)
    conv_id = F.col("conv_id")
    plan = {"base": conv_id - conv_id % 20, "head": F.crc32(conv_id.cast("string").cast("binary")) % 4, "longest_head": 3} if rebuilt else {}
    assert trie(spark, rows, **plan, **settings) == expected(rows, rebuilt)


def test_odd_rows(spark):
    rows = [(5, 0, "a", "x"), (5, 0, "a", "x"), (6, 0, "a", "x"), (6, 1, "a", "x"), (7, None, "ax", ""), (8, None, None, "ax"), (9, 3, "a", "é " * 300_000)]
    assert trie(spark, [*rows, (None, 0, "a", "x")]) == expected(rows, False)
    assert trie(spark, []) == set()


def test_colliding_fingerprints_are_noticed(spark):
    with pytest.raises(ValueError, match="equal fingerprints"):
        trie(spark, [(1, 0, "a", "x"), (1, 1, "a", "y"), (2, 0, "a", "y"), (2, 1, "a", "x")], numbers=(1,))
