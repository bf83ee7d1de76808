"""Packing documents into token sequences by best-two-fit.

A sequence is filled greedily with the longest pieces that fit. Then its smallest piece is
replaced by two waiting pieces that fill the widened gap more tightly. Tokenising and packing
both run inside tasks; packing groups hold a bounded number of pieces.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.common import read_corpus_table, text_bytes, text_slices
from shelfcast.session import staged

SEQUENCE_TOKENS = 4096
END_OF_TEXT = 1
#: Pieces packed together by one task.
GROUP_PIECES = 50_000
#: Word parts whose token ids a worker remembers.
REMEMBERED_PARTS = 800_000
#: Copies of a piece, as mixing makes them, that never share a sequence.
SEPARATE_COPIES = 8
#: Texts that the rules below split: basic and extended Latin letters and general punctuation.
#: Others go to the tokenizer itself, and so do those that may hold special tokens.
ORDINARY = re.compile("[\x00-\x7f\xa0-\u012f\u0131-\u017f\u2010-\u2027\u2030-\u205e]*")
#: How the vocabulary splits lower-case text, and the same for ASCII alone.
PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
ASCII_PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^\sa-z0-9]+", re.ASCII)


#: Byte-level vocabularies write printable bytes as themselves and the rest as characters from 256 on.
_PRINTABLE = {b for b in range(256) if 33 <= b <= 126 or b >= 161 and b != 173}
BYTE_LETTERS = {b: 256 + k for k, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}


class PartTokenizer(dict):
    """Token ids of whole texts from those of their parts.

    For lower-case BPE with word ends: it drops white space and encodes every part, such as a word
    or a run of signs, by itself. Each part is therefore encoded once and remembered, which suits
    the repetition of language. As a dict it numbers the parts; ``starts`` and ``lengths`` tell
    where the ids of each lie in ``ids``.
    """

    def __init__(self, path: str):
        super().__init__()
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.encode_part = self.tokenizer.model.tokenize
        self.starts, self.lengths, self.ids = array("q"), array("q"), array("I")

    def _learn(self, part: str, ids: list[int]) -> int:
        code = self[part] = len(self.starts)
        self.starts.append(len(self.ids))
        self.lengths.append(len(ids))
        self.ids.extend(ids)
        return code

    def __missing__(self, part: str) -> int:
        return self._learn(part, [t.id for t in self.encode_part(part.encode().decode("latin-1").translate(BYTE_LETTERS))])

    def _parts(self, text: str) -> list[str]:
        if text.isascii():
            return ASCII_PARTS.findall(text.lower())
        return PARTS.findall(text.lower())

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        if len(self) > REMEMBERED_PARTS:
            self.clear()
            self.starts, self.lengths, self.ids = array("q"), array("q"), array("I")
        whole = [t.decode("utf-8", "replace") for t in texts]
        others = [k for k, t in enumerate(whole) if "<|" in t or not (t.isascii() or ORDINARY.fullmatch(t))]
        known = {k: np.array(self.tokenizer.encode(whole[k], add_special_tokens=False).ids, np.uint32) for k in others}
        split = [[] if k in known else self._parts(t) for k, t in enumerate(whole)]
        n_parts = np.array([len(s) for s in split])
        codes = np.fromiter(map(self.__getitem__, chain.from_iterable(split)), np.int64, n_parts.sum())
        lengths = np.frombuffer(self.lengths, np.int64)[codes] if len(codes) else codes
        ends = np.cumsum(lengths)
        at = np.arange(lengths.sum()) + np.repeat(np.array(self.starts, np.int64)[codes] - ends + lengths, lengths)
        found = np.split(np.array(self.ids, np.uint32)[at], np.concatenate(([0], ends))[np.cumsum(n_parts)][:-1])
        return [known.get(k, ids) for k, ids in enumerate(found)]


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> PartTokenizer:
    return PartTokenizer(path)


def token_pieces(docs: DataFrame, tokenizer_path: str, sequence_tokens: int = SEQUENCE_TOKENS,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise whole texts, end each with ``END_OF_TEXT`` and cut those longer than a sequence.
    The tokenizer's file must be readable at the same path on every executor."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            rows = []
            for row, ids in enumerate(_tokenizer(tokenizer_path).encode(part["text"].to_pylist())):
                ids = np.append(ids, np.uint32(END_OF_TEXT)).astype("<u4")
                for k, start in enumerate(range(0, len(ids), sequence_tokens)):
                    piece = ids[start:start + sequence_tokens]
                    rows.append((row, k, start, len(piece), zlib.crc32(piece.tobytes())))
            row, k, start, length, crc = np.array(rows, np.int64).T
            yield pa.RecordBatch.from_arrays([part["doc_id"].take(pa.array(row)), pa.array(k.astype(np.int32)), pa.array(start), pa.array(length), pa.array(crc)],
                                             ["doc_id", "piece", "start", "length", "ids_crc32"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), text_bytes(F.col(text_col)).alias("text"))
    return rows.mapInArrow(run, "doc_id long, piece int, start long, length long, ids_crc32 long")


def best_two_fit(lengths: np.ndarray, room: int) -> list[list[int]]:
    """Pack lengths from 1 to ``room`` into bins; returns the positions in each bin."""
    waiting: dict[int, list[int]] = {}
    for k, length in enumerate(lengths.tolist()):
        waiting.setdefault(length, []).append(k)
    there = sum(1 << length for length in waiting)  # bit n: a piece of length n waits

    def longest(limit: int) -> int:
        return (there & ((2 << limit) - 1)).bit_length() - 1 if limit > 0 else -1

    def take(length: int) -> int:
        nonlocal there
        k = waiting[length].pop()
        if not waiting[length]:
            there ^= 1 << length
        return k

    bins = []
    while there:
        own, gap = [], room
        while (length := longest(gap)) > 0:
            own.append((length, take(length)))
            gap -= length
        if gap and there:
            smallest, k = own[-1]
            wide, best = gap + smallest, (smallest, 0, 0)
            first = longest(wide - 1)
            while first > 0 and 2 * first > best[0] and best[0] < wide:
                second = longest(min(first, wide - first))
                if second == first and len(waiting[first]) < 2:
                    second = longest(first - 1)
                if second > 0 and first + second > best[0]:
                    best = (first + second, first, second)
                first = longest(first - 1)
            if best[1]:
                own[-1:] = [(n, take(n)) for n in best[1:]]
                waiting[smallest].append(k)
                there |= 1 << smallest
        bins.append([k for _, k in own])
    return bins


def pack(pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a table of pieces with a ``length``. Copies of a
    piece go to different sequences, up to ``SEPARATE_COPIES`` of them, so that a model doesn't
    see the same text twice in one context."""
    pieces = staged(pieces, "pieces")
    groups = max(1, -(-pieces.count() // group_pieces))
    schema = pieces.schema.add("sequence_id", "long").add("offset", "long")

    def run(table: pa.Table) -> pa.Table:
        lengths = table["length"].to_numpy()
        copy = table.select(["doc_id", "piece", "ids_crc32"]).to_pandas().groupby(["doc_id", "piece", "ids_crc32"], dropna=False).cumcount()
        bins = []
        for _, rows in pd.RangeIndex(len(lengths)).to_series().groupby(copy.to_numpy() % SEPARATE_COPIES):
            places = rows.to_numpy()
            bins += [places[own] for own in best_two_fit(lengths[places], sequence_tokens)]
        order = np.concatenate(bins).astype(np.int64)
        sizes = np.fromiter(map(len, bins), np.int64, len(bins))
        ends = np.cumsum(lengths[order])
        starts = ends - lengths[order]
        first = np.repeat(starts[np.cumsum(sizes) - sizes], sizes)
        table, group = table.take(pa.array(order)), table["group"][0].as_py()
        return (table.drop_columns("group").append_column("sequence_id", pa.array((group << 32) + np.repeat(np.arange(len(bins)), sizes)))
                .append_column("offset", pa.array(starts - first)))

    group = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups))
    return pieces.withColumn("group", group).groupBy("group").applyInArrow(run, schema)


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack all rows of ``docs``. One row per piece: ``doc_id``, ``piece``, ``start``, ``length``,
    ``ids_crc32``, ``sequence_id``, ``offset``.

    Null and empty texts are the single end token. Rows that repeat an id are packed one by one,
    null ids too. An empty table gives an empty result; further columns are ignored. Without a
    path, the tokenizer is ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(token_pieces(docs, path, id_col=id_col, text_col=text_col))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole ``documents`` table in sequences of at most 4096 tokens."""
    return pack_documents(read_corpus_table(spark, data_dir, "documents"))
