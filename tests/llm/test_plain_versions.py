"""Shards and URL filters against plain loops over random made-up rows."""

import datetime as dt
import random
import struct
import zlib

import xxhash

from shelfcast.llm import sharding, url_filters


def jump(doc_id, shards):
    """The shard of an id, jump by jump."""
    at, following = 0, 0
    while following < shards:
        at = following
        seed = 42 if doc_id is None else xxhash.xxh64_intdigest(struct.pack("<q", doc_id), 42)
        draw = ((xxhash.xxh64_intdigest(struct.pack("<q", at), seed) & 0x7FFFFFFF) + 1) / 2**31
        following = int((at + 1) / draw)
    return at


def test_shards_follow_from_plain_jumps(spark):
    rng = random.Random(8)
    rows = [(rng.choice([None, k, k, rng.getrandbits(62)]), rng.choice([None, "", "é" * k, "text"])) for k in range(300)]
    got = sharding.assign_shards(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    raw = [(i, (text or "").encode()) for i, text in rows]
    expect = [(i, len(t) + 1, zlib.crc32(t), "key", jump(i, 8), jump(i, 9)) for i, t in raw]
    order = lambda r: (r[0] is None, r[0] or 0, r[1:])
    assert sorted([(r.doc_id, r.size, r.text_crc32, r.law, r.shard, r.grown_shard) for r in got], key=order) == sorted(expect, key=order)
    for shard in range(8):
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots)))


def deciding_rule(host, path, time, entries):
    """The longest rule that covers a page and whose last entry up to ``time`` isn't a removal."""
    active = []
    for rule in {r for r, _, _ in entries}:
        past = [(-at.toordinal(), action) for r, action, at in entries if r == rule and at <= time]
        domain, _, below = rule.partition("/")
        covers = (host == domain and (path + "/").startswith(f"/{below}/")) if below else (f".{host}").endswith(f".{domain}")
        if past and covers and min(past)[1] != "remove":
            active.append((len(rule), rule, min(past)[1]))
    return max(active)[1:] if active else (None, None)


def test_url_filters_equal_a_loop_over_all_rules(spark):
    rng = random.Random(3)
    day = lambda: dt.datetime(2024, 1, rng.randint(1, 28))
    hosts = ["a.org", "x.a.org", "y.x.a.org", "b.org", "ba.org", "org"]
    paths = ["", "/p", "/p/q", "/pq", "/p/q/r", "/r"]
    entries = [(rng.choice(hosts) + rng.choice(paths), rng.choice(["block", "allow", "remove"]), day()) for _ in range(120)]
    pages = [(k, rng.choice(hosts), rng.choice(paths), day()) for k in range(400)]
    captures = spark.createDataFrame([(k, f"http://{host}{path}", at) for k, host, path, at in pages], "page_id long, url string, fetched_at timestamp")
    found = url_filters.filter_urls(captures, spark.createDataFrame(entries, "rule string, action string, listed_at timestamp")).collect()
    expect = {k: deciding_rule(host, path, at, entries) for k, host, path, at in pages}
    assert {r.page_id: (r.rule, r.blocked) for r in found} == {k: (rule, action == "block") for k, (rule, action) in expect.items()}
    assert len({action for _, action in expect.values()}) == 3
