"""Prefix trie of conversations, many of which begin with turns of another one.

A conversation that branches off is stored as its own turns alone. It consists of the first turns
of its base, then of what it goes on with. Neither is copied together: each turn becomes an
element of a monoid, a length with a polynomial hash, and the product over a conversation's start
is known for each of its turns. The fingerprint of a rebuilt start then follows from three such
products, that of the base's head and two of the conversation's own.

Starts with equal fingerprints are one node. Each is checked by what it refers to: the digest of
its last turn and the fingerprint before it must agree among all members, so equality follows from
turn to turn. If they ever differ, the hash is built anew on another base number.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.llm.common import read_corpus_table
from shelfcast.llm.mixing import n_words
from shelfcast.session import staged

MODULUS = (1 << 127) - 1
#: Numbers that hashes are built on, tried in this order.
NUMBERS = tuple(int.from_bytes(hashlib.sha256(b"turn %d" % k).digest()[:15], "big") for k in range(8))
EMPTY = b"\0" * 16
#: Turns sorted in one range, turns of a conversation summed at a time, and ids in a piece of a list of members.
RANGE_ROWS = 1 << 20
BLOCK = 1 << 16
PIECE = 256
PRODUCTS = "conv_id long, part long, i long, product binary, ref binary, words long"
MEMBERS = "conv_id long, depth long, start binary, before binary, ref binary, words long, last boolean"


def _number(element: bytes) -> int:
    return int.from_bytes(element, "big")


def _bytes(number: int) -> bytes:
    return (number % MODULUS).to_bytes(16, "big")


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_(), "string": pa.string()}
    fields = [field.split() for field in schema.split(", ")]
    columns = list(zip(*rows)) or [()] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[kind]) for c, (_, kind) in zip(columns, fields)], [name for name, _ in fields])


def _rows(batch: pa.RecordBatch, *names: str) -> Iterator[tuple]:
    return zip(*(batch[name].to_pylist() for name in names))


def local_products(turns: DataFrame, number: int, range_rows: int) -> DataFrame:
    """Sort turns in ranges and multiply each conversation's turns from where the range begins."""
    keys = ["conv_id", "turn", "role", "ref", "row"]
    parts = max(1, -(-turns.count() // range_rows))

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, conversation, i, product = TaskContext.get().partitionId(), None, 0, 0
        for batch in batches:
            rows = []
            for conv_id, ref, words in _rows(batch, "conv_id", "ref", "words"):
                if conv_id != conversation:
                    conversation, i, product = conv_id, 0, 0
                i, product = i + 1, (product * number + _number(ref)) % MODULUS
                rows.append((conv_id, part, i, _bytes(product), ref, words))
            yield _batch(rows, PRODUCTS)

    ordered = turns.repartitionByRange(parts, *keys).sortWithinPartitions(*keys)
    return staged(ordered.mapInArrow(multiply, PRODUCTS), "local-products")


def turn_products(turns: DataFrame, number: int, range_rows: int) -> DataFrame:
    """The turns of ``PRODUCTS``, numbered from 1 and multiplied from each conversation's first.

    A range can begin within a conversation. What came before is one product for each range, so
    the ranges' last products, carried on from one to the next, complete all turns.
    """
    local = local_products(turns, number, range_rows)
    ends = local.groupBy("part").agg(F.min("conv_id"), F.max(F.struct("conv_id", "i", "product"))).orderBy("part").collect()
    carried, conversation, i, product = {}, None, 0, 0
    for part, first, last in ends:
        if first == conversation:
            carried[part, first] = i, product
        if last.conv_id == conversation:
            i, product = i + last.i, product * pow(number, last.i, MODULUS) + _number(last.product)
        else:
            conversation, i, product = last.conv_id, last.i, _number(last.product)

    def go_on(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conv_id, part, k, own, ref, words in _rows(batch, "conv_id", "part", "i", "product", "ref", "words"):
                if (part, conv_id) in carried:
                    i, product = carried[part, conv_id]
                    k, own = i + k, _bytes(product * pow(number, k, MODULUS) + _number(own))
                rows.append((conv_id, part, k, own, ref, words))
            yield _batch(rows, PRODUCTS)

    return staged(local.mapInArrow(go_on, PRODUCTS), "products")


def memberships(products: DataFrame, number: int, base: Column, head: Column, longest_head: int) -> DataFrame:
    """One row for each rebuilt conversation and each of its starts, from the empty one on: its
    fingerprint, that of the start ``before`` it, and its last turn."""
    first = F.when(F.col("i") <= longest_head, F.struct("i", "product", "ref", "words"))
    known = products.groupBy("conv_id").agg(F.max("i").alias("n"), F.sort_array(F.collect_list(first)).alias("first"))
    bases = known.select(F.col("conv_id").alias("base"), F.col("first").alias("base_first"))
    none = F.array().cast("array<struct<i:bigint,product:binary,ref:binary,words:bigint>>")
    plans = (known.withColumn("base", base).withColumn("head", head.cast("int")).join(bases, "base", "left")
             .withColumn("shared", F.slice(F.coalesce("base_first", none), F.lit(1), F.col("head")))
             .select("conv_id", "n", "head", "shared", F.coalesce(F.get(F.col("first"), F.col("head") - 1)["product"], F.lit(EMPTY)).alias("cut"),
                     F.coalesce(F.get(F.col("shared"), F.size("shared") - 1)["product"], F.lit(EMPTY)).alias("joint")))
    plans = staged(plans, "plans")
    root = F.struct(F.lit(0).cast("long").alias("i"), F.lit(EMPTY).alias("product"), F.lit(EMPTY).alias("ref"), F.lit(0).cast("long").alias("words"))
    heads = (plans.withColumn("steps", F.concat(F.array(root), "shared"))
             .select("conv_id", "n", "head", "steps", F.posexplode("steps").alias("depth", "turn"))
             .select("conv_id", F.col("depth").cast("long"), F.col("turn.product").alias("start"),
                     F.coalesce(F.get(F.col("steps"), F.col("depth") - 1)["product"], F.lit(EMPTY)).alias("before"), "turn.ref", "turn.words",
                     ((F.col("depth") == F.size("steps") - 1) & (F.col("n") <= F.col("head"))).alias("last")))
    inverse = pow(number, -1, MODULUS)

    def join_on(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conv_id, i, own, ref, words, n, head, depth, cut, joint in _rows(
                    batch, "conv_id", "i", "product", "ref", "words", "n", "head", "depth", "cut", "joint"):
                start = _number(own)
                if joint != cut:
                    start += (_number(joint) - _number(cut)) * pow(number, i - head, MODULUS)
                rows.append((conv_id, depth + i - head, _bytes(start), _bytes((start - _number(ref)) * inverse), ref, words, i == n))
            yield _batch(rows, MEMBERS)

    # Joined part by part, so that the turns of a very long conversation don't meet in one task.
    parts = products.select("conv_id", "part").distinct().join(plans.withColumn("depth", F.size("shared").cast("long")).drop("shared"), "conv_id")
    own = products.join(parts, ["conv_id", "part"]).where("i > head").drop("part").mapInArrow(join_on, MEMBERS)
    return staged(heads.unionByName(own), "members")


def sums_to_end(values: DataFrame, columns: list[str], block: int) -> DataFrame:
    """Replace ``columns`` by their sums from each start of a conversation to its longest."""
    placed = values.withColumn("block", F.floor(F.col("depth") / block))
    to_end = Window.partitionBy("conv_id").orderBy(F.col("block").desc()).rowsBetween(Window.unboundedPreceding, 0)
    later = (placed.where(F.col("depth") >= block).groupBy("conv_id", "block").agg(*[F.sum(c).alias(c) for c in columns])
             .select("conv_id", (F.col("block") - 1).alias("block"), *[F.sum(c).over(to_end).alias(f"later_{c}") for c in columns]))
    within = Window.partitionBy("conv_id", "block").orderBy(F.col("depth").desc()).rowsBetween(Window.unboundedPreceding, 0)
    summed = placed.withColumns({c: F.sum(c).over(within) for c in columns}).join(later, ["conv_id", "block"], "left")
    return summed.withColumns({c: F.col(c) + F.coalesce(f"later_{c}", F.lit(0)) for c in columns}).select(*values.columns)


def member_digests(ended: DataFrame) -> DataFrame:
    """SHA-256 of the ascending ids ``conv_id`` of each ``(depth, start)``, joined by commas. Ids
    come in pieces, and a task hashes one after the other, so a long list is never held whole."""
    ids = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",")
    pieces = ended.groupBy("depth", "start", F.floor(F.col("conv_id") / PIECE).alias("piece")).agg(ids.alias("ids"))
    schema = "depth long, start binary, ends_sha256 string"

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node = running = None
        for batch in batches:
            rows = []
            for depth, start, ids in _rows(batch, "depth", "start", "ids"):
                if (depth, start) == node:
                    running.update(b"," + ids.encode())
                else:
                    if node:
                        rows.append((*node, running.hexdigest()))
                    node, running = (depth, start), hashlib.sha256(ids.encode())
            yield _batch(rows, schema)
        if node:
            yield _batch([(*node, running.hexdigest())], schema)

    ordered = pieces.repartition("depth", "start").sortWithinPartitions("depth", "start", "piece")
    return ordered.select("depth", "start", "ids").mapInArrow(digest, schema)


def verified_nodes(turns: DataFrame, base: Column, head: Column, longest_head: int, range_rows: int,
                   numbers: tuple[int, ...]) -> tuple[DataFrame, DataFrame]:
    """Memberships and nodes. A fingerprint whose members differ in their last turn or in the
    start before it stands for several texts; then the next number is tried."""
    for number in numbers:
        members = memberships(turn_products(turns, number, range_rows), number, base, head, longest_head)
        nodes = staged(members.groupBy("depth", "start", "before", "ref").agg(
            F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.count_if("last").alias("n_ends"), F.max("words").alias("words")), "nodes")
        if nodes.groupBy("depth", "start").count().where("count > 1").isEmpty():
            return members, nodes
    raise ValueError("different conversations have equal fingerprints with every number")


def prefix_trie(conversations: DataFrame, base: Column | None = None, head: Column | None = None, longest_head: int = 0,
                range_rows: int = RANGE_ROWS, block: int = BLOCK, numbers: tuple[int, ...] = NUMBERS) -> DataFrame:
    """The trie of all starts of all conversations, each named by its smallest member and its depth.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``. Conversation ``conv_id``
    begins with the first ``head`` turns (``longest_head`` at most) of conversation ``base``, both
    given as expressions over ``conv_id``, and goes on with its own turns after its first ``head``.
    By default each conversation is its own turns.

    Returns one row per node: ``conv_id``, ``depth``, ``parent_conv_id`` (null for the root),
    ``n_convs`` (members), ``n_children``, ``n_leaves`` (childless nodes below it or itself),
    ``saved_tokens`` (words that storing shared turns once saves, in it and below) and
    ``ends_sha256`` of the ids of members that end there.

    Turns are ordered by number, null first; those that share a number by role and digest, and
    repeated rows stay. Null roles and texts are empty. Rows without ``conv_id`` are left out. A
    base that doesn't exist gives no turns. An empty table gives no nodes; further columns are
    ignored.
    """
    if base is None:
        base, head = F.col("conv_id"), F.lit(0)
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    said = F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary")
    turns = staged(conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", role.alias("role"), F.substring(F.unhex(F.sha2(said, 256)), 1, 16).alias("ref"),
        n_words(text).alias("words"), F.monotonically_increasing_id().alias("row")), "turns")
    members, nodes = verified_nodes(turns, base, head, longest_head, range_rows, numbers)
    # Each node counts once, at the member that names it. What lies below a node is then what its
    # members hold from there to their ends.
    named = nodes.select("conv_id", "depth", ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"),
                         (F.col("n_convs") == F.col("n_ends")).cast("long").alias("n_leaves"))
    held = members.select("conv_id", "depth", "start").join(named, ["conv_id", "depth"], "left").fillna(0, ["saved_tokens", "n_leaves"])
    below = (sums_to_end(held, ["saved_tokens", "n_leaves"], block).groupBy("depth", "start")
             .agg(F.sum("saved_tokens").alias("saved_tokens"), F.sum("n_leaves").alias("n_leaves")))
    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("before").alias("start")).agg(F.count("*").alias("n_children"))
    trie = staged(nodes.join(below, ["depth", "start"]).join(children, ["depth", "start"], "left")
                  .join(member_digests(members.where("last")), ["depth", "start"], "left")
                  .fillna(0, ["n_children"]).fillna(hashlib.sha256().hexdigest(), ["ends_sha256"]), "trie")
    return _with_parents(trie).select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def _with_parents(trie: DataFrame) -> DataFrame:
    parents = trie.where("n_children > 0").select((F.col("depth") + 1).alias("_depth"), F.col("start").alias("_start"),
                                                  F.col("conv_id").alias("_parent"), "n_children")
    many = F.col("n_children") * 1000 > trie.count()  # holds for fewer than a thousand nodes
    found = trie.join(F.broadcast(parents.where(many).drop("n_children")), (F.col("depth") == F.col("_depth")) & (F.col("before") == F.col("_start")), "left")
    # Children whose parent is known by now are spread by their own fingerprint.
    found = found.withColumn("_key", F.when(F.col("_parent").isNull(), F.col("before")).otherwise(F.col("start"))).withColumnRenamed("_parent", "_known")
    rest = parents.where(~many).select(F.col("_depth").alias("_next"), F.col("_start").alias("_other"), "_parent")
    return (found.join(rest, (F.col("depth") == F.col("_next")) & (F.col("_key") == F.col("_other")), "left")
            .withColumn("parent_conv_id", F.coalesce("_known", "_parent")))


def rebuilt_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trie of the whole ``conversations`` table, where every conversation begins with up to
    three turns of the first one in its block of twenty ids."""
    head = F.crc32(F.col("conv_id").cast("string").cast("binary")) % 4
    return prefix_trie(read_corpus_table(spark, data_dir, "conversations"), F.col("conv_id") - F.col("conv_id") % 20, head, longest_head=3)
