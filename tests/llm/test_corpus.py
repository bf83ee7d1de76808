"""Scoring, mixing, packing, sharding, licences and URL filters on small made-up rows."""

import datetime as dt
import os
import random
import textwrap
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from shelfcast.llm import license_scan, mixing, packing, quality, sharding, url_filters

SCHEMA = "doc_id long, text string, source string, size long, key string, slot int"


def frame(spark, rows):
    return spark.createDataFrame([(i, t, s, 1, "k", 2) for i, t, s in rows], SCHEMA)


def test_quality_separates_unseen_texts(spark):
    rng = random.Random(2)
    words = ["river", "stone", "and", "the", "walked", "over", "light", "seven"]
    rows, labels = [(1000, None), (1001, ""), (1002, "word " * 50_000)], []
    for k in range(400):
        text, good = " ".join(rng.choice(words) for _ in range(rng.randint(20, 200))) + ".", k % 3 != 0
        rows.append((k, text if good else text.upper().replace(" ", "!! ")))
        labels.append((k, int(good)))
    stats = quality.document_statistics(spark.createDataFrame(rows, "doc_id long, text string"))
    known = spark.createDataFrame([*[x for x in labels if x[0] < 300], (5, None)], "doc_id long, quality int")
    scores = dict(map(tuple, quality.score_quality(stats, quality.fit_quality(stats, known)).collect()))
    assert all((scores[i] >= 0.3) == bool(good) for i, good in labels if i >= 300)
    assert len(scores) == 403 and all(0 <= s <= 1 for s in scores.values())
    assert quality.fit_quality(stats, known.limit(0)) is None
    assert {r.score for r in quality.score_quality(stats, None).collect()} == {0.5}


def test_mix_meets_targets(spark):
    rng = random.Random(4)
    rows = [(k, "w " * rng.randint(0, 90), rng.choice(["a"] * 6 + ["b", "c", "é", None])) for k in range(900)] + [(1, None, "a"), (None, "x y", "b"), (1, "x y", "a")]
    got = mixing.mix_sources(frame(spark, rows)).toPandas()
    assert len(got) == len(rows) and (got.taken <= 2 * got["size"]).all() and (got.taken == got.copies * got["size"]).all()
    by = got.groupby(["source_size", "target"]).taken.sum().reset_index()
    assert np.allclose(by.taken, by.target, rtol=0.02) and by.target.sum() == pytest.approx(1.5 * got["size"].sum())
    assert got.sort_values(["doc_id", "size"]).taken.tolist() == mixing.mix_sources(frame(spark, rows)).toPandas().sort_values(["doc_id", "size"]).taken.tolist()
    assert mixing.mix_sources(frame(spark, [])).isEmpty() and mixing.mix_sources(frame(spark, [(1, None, None)])).first().taken == 0


def test_targets_stop_at_the_limit(spark):
    sizes = [("a", 10), ("b", 100), ("c", 1000), (None, 50)]
    got = {r.source: r.target for r in mixing.source_targets(spark.createDataFrame(sizes, "source string, source_size long")).collect()}
    assert got == pytest.approx({"a": 20, "b": 200, "c": 1420, None: 100})


def first_fit(lengths):
    """Number of sequences that first-fit decreasing needs."""
    room = []
    for n in sorted(lengths, reverse=True):
        k = next((k for k, r in enumerate(room) if r >= n), len(room))
        room[k:k + 1] = [(room[k] if k < len(room) else 4096) - n]
    return len(room)


def test_packing_round_trip(spark):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rng = random.Random(6)
    texts = [None, "", "it's WE'LL 'tis x're'sam 12a3 ÁB ñ̃  nb sp ΣΑΣ İst <|endoftext|> a<|startoftext|>b ½²x \x00\x1cz 中文 😀 a_b", "word " * 9000,
             *[" ".join(f"{rng.choice('abcxyz')}{rng.randint(0, 999)}." for _ in range(rng.randint(1, 900))) for _ in range(150)]]
    rows = [(k, t, "s") for k, t in enumerate(texts)] + [(1, "", "s"), (None, "no id", "s")]
    got = packing.pack_documents(frame(spark, rows), path).toPandas()
    plain, expected = Tokenizer.from_file(path), []
    for i, t, _ in rows:
        ids = np.array(plain.encode(t or "", add_special_tokens=False).ids + [1], "<u4")
        expected += [(-1 if i is None else i, k, a, len(ids[a:a + 4096]), zlib.crc32(ids[a:a + 4096].tobytes())) for k, a in enumerate(range(0, len(ids), 4096))]
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    assert sorted(got[columns].fillna(-1).astype(int).itertuples(index=False, name=None)) == sorted(expected)
    for _, s in got.sort_values("offset").groupby("sequence_id"):
        assert s.offset.tolist() == [0, *s.length.cumsum().tolist()[:-1]] and s.length.sum() <= 4096
    assert got.sequence_id.nunique() <= first_fit(got.length) + 1
    assert packing.pack_documents(frame(spark, []), path).isEmpty()


def test_shards_grow_without_moves(spark):
    rows = [(k, "é" * (k % 5) or None, "s") for k in range(3000)] + [(7, "again", "s"), (None, "x", "s")]
    got = sharding.assign_shards(frame(spark, rows)).toPandas()
    assert ((got.grown_shard == got["shard"]) | (got.grown_shard == 8)).all() and 0.08 < (got.grown_shard == 8).mean() < 0.14
    assert got.groupby("shard").size().between(300, 450).all()
    for _, s in got.groupby("shard"):
        assert sorted(s.slot) == list(range(len(s)))
    assert sharding.assign_shards(frame(spark, [])).isEmpty()


def test_licenses_are_found_and_inherited(spark):
    files = [(1, "a/LICENSE", "Released under the MIT License."), (2, "a/b/c/x.py", "code"), (3, "a/b/LICENSE.txt", "x\nLicensed under the Apache License, Version 2.0.\ny"),
             (4, "z.py", None), (5, None, "this work is licensed under the GNU general public license, version 3"), (6, "a/y.py", "see the license for more"), (7, "a/b/c/x.py", "")]
    got = {r.doc_id: (r.license, r.found_in) for r in license_scan.scan_licenses(spark.createDataFrame(files, "doc_id long, path string, text string")).collect()}
    assert got == {1: ("MIT", "a/LICENSE"), 2: ("Apache-2.0", "a/b"), 3: ("Apache-2.0", "a/b/LICENSE.txt"), 4: (None, None),
                   5: ("GPL-3.0-only", None), 6: ("MIT", "a"), 7: ("Apache-2.0", "a/b")}


def test_unknown_licence_files_stop_inheritance(spark):
    # Made-up terms and files.
    files = [("LICENSE", "Released under the MIT License."), ("vendor/LICENSE", "All rights reserved. No permission is given to copy."), ("vendor/x.c", "code"),
             ("vendor/deep/y.c", ""), ("credits/NOTICE", "Thanks to all."), ("credits/z.c", "code"), ("empty/COPYING", None), ("empty/x", "code"), ("top.c", "code"),
             ("a.c", "// SPDX-License-Identifier: MIT"), ("b.c", "/* SPDX-License-Identifier: GPL-2.0-only */\nint x;"), ("c.c", "# SPDX-License-Identifier: LGPL-3.0-or-later"),
             ("d.c", "SPDX-License-Identifier: LicenseRef-Own-Terms"), ("vendor/e.c", "# SPDX-License-Identifier: Apache-2.0")]
    got = license_scan.scan_licenses(spark.createDataFrame([(k, *f) for k, f in enumerate(files)], "doc_id long, path string, text string")).collect()
    assert {r.path: r.license for r in got} == {
        "LICENSE": "MIT", "vendor/LICENSE": "unknown", "vendor/x.c": "unknown", "vendor/deep/y.c": "unknown", "credits/NOTICE": "MIT", "credits/z.c": "MIT",
        "empty/COPYING": "unknown", "empty/x": "unknown", "top.c": "MIT", "a.c": "MIT", "b.c": "GPL-2.0-only", "c.c": "LGPL-3.0-or-later", "d.c": "MIT", "vendor/e.c": "Apache-2.0"}


def test_tokens_are_those_of_the_tokenizer():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    ours, theirs, rng = packing.PartTokenizer(path), Tokenizer.from_file(path), np.random.default_rng(2)
    ranges = [(0, 0x180), (0x20, 0x7F), (0x300, 0x700), (0x900, 0x3100), (0x4E00, 0x5000), (0x10000, 0x20000), (0x2000, 0x2070)]
    texts = ["".join(map(chr, rng.integers(*ranges[k % 7], size=40))) for k in range(7000)] + ["", "It's <|endoftext|> İ ΟΔΟΣ"]
    got = ours.encode([t.encode() for t in texts])
    assert [ids.tolist() for ids in got] == [theirs.encode(t, add_special_tokens=False).ids for t in texts]
    size = len(ours.ids)
    ours.encode([f"<|{k} {'x' * 1000}".encode() for k in range(50)])
    assert len(ours.ids) == size  # such texts are not remembered


def test_copies_lie_in_different_sequences(spark):
    pieces = [(k, 0, 300 + 7 * k, k, c) for k in range(40) for c in range(1 + k % 3)]
    got = packing.pack(spark.createDataFrame(pieces, "doc_id long, piece int, length long, ids_crc32 long, copy int")).collect()
    assert len(got) == len({(r.sequence_id, r.doc_id) for r in got}) == len(pieces)


def test_licence_texts_and_wrapped_headers_are_found(spark):
    read = lambda name: (license_scan.TEXTS / f"{name}.txt").read_text("utf-8")
    wrapped = lambda name, width: "\n".join(f" * {line}" for line in textwrap.wrap(read(name), width))
    files = [("a/LICENSE", read("MIT").replace("<year> <copyright holders>", "2020 A. Writer")), ("a/x.py", "code"), ("b/COPYING", read("GPL-3.0-only")),
             ("b/x.c", f"/* x.c\n * Copyright 2020\n{wrapped('headers/GPL-2.0-or-later', 50)}\n */\nint x;"), ("c/LICENSE.txt", read("BSD-3-Clause")), ("c/x.c", "int x;"),
             ("d/x.js", wrapped("headers/Apache-2.0", 70)), ("d/README", "A tool. This project is licensed under\nthe MIT License. Have fun."), ("d/de.txt", "Released today.\nMit.\nMit uns.")]
    got = license_scan.scan_licenses(spark.createDataFrame([(k, *f) for k, f in enumerate(files)], "doc_id long, path string, text string")).collect()
    assert {r.path: r.license for r in got} == {
        "a/LICENSE": "MIT", "a/x.py": "MIT", "b/COPYING": "GPL-3.0-only", "b/x.c": "GPL-2.0-or-later", "c/LICENSE.txt": "BSD-3-Clause", "c/x.c": "BSD-3-Clause",
        "d/x.js": "Apache-2.0", "d/README": "MIT", "d/de.txt": None}


def test_url_rules_hold_at_fetch_time(spark):
    day = lambda d: dt.datetime(2024, 1, d)
    entries = [("bad.org", "block", day(3)), ("bad.org", "remove", day(9)), ("bad.org/ok/", "allow", day(5)), ("bad.org", "block", day(3)), (None, "block", day(1))]
    urls = [(1, "http://www.BAD.org/x", 2), (2, "http://www.BAD.org/x", 3), (3, "https://bad.org/ok/page?q=1", 4), (4, "https://bad.org/ok/page", 5),
            (5, "https://bad.org/okay", 8), (6, "https://bad.org/", 9), (7, "https://notbad.org/", 5), (8, None, 5), (9, "no url", 5)]
    captures = spark.createDataFrame([(i, u, day(d), "x") for i, u, d in urls], "page_id long, url string, fetched_at timestamp, rule string")
    got = url_filters.filter_urls(captures, spark.createDataFrame(entries, "rule string, action string, listed_at timestamp"))
    assert {r.page_id for r in got.collect() if r.blocked} == {2, 3, 5} and got.count() == 9


def test_url_rules_cover_urls_that_strict_parsers_reject(spark):
    day = dt.datetime(2024, 1, 1)
    blocked = ["http://bad.org/a b", "http://bad.org/x|y", "http://bad.org/?q={1}", "http://my_site.bad.org/", "http://é.bad.org", "https://me:pw@bad.org:8080/x", "//BAD.org.#a",
               "http://bücher.example/x", "http://part.org/no go/{x}"]
    free = ["http://good.org/?u=http://bad.org/", "http://bad.org@good.org/", "http://part.org/no|go", "mailto:a@bad.org", "http:///bad.org", ""]
    entries = spark.createDataFrame([(r, "block", day) for r in ("bad.org", "bücher.example", "part.org/no go")], "rule string, action string, listed_at timestamp")
    captures = spark.createDataFrame([(k, u, day) for k, u in enumerate(blocked + free)], "page_id long, url string, fetched_at timestamp")
    assert {r.url for r in url_filters.filter_urls(captures, entries).collect() if r.blocked} == set(blocked)
