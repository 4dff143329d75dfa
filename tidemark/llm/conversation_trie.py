"""The prefix trie of conversations, and what sharing its prefixes saves.

Conversations that begin with the same turns share a path from the root.  To
sum over subtrees without walking them, the trie becomes a list, its Euler
tour: every node has an enter and an exit arc, and the tour runs through all
nodes below a node between the two.  The list is ranked distributedly; a
subtree's total is then the difference of two sums along the tour.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.list_ranking import suffix_sums
from tidemark.llm.tables import stored

# A node's children are linked in this many groups, so that a node with very many is split.
SIBLING_BITS = 12


def _prefixes(turns: DataFrame, columns: list[str]) -> DataFrame:
    """One row per turn: the prefix that ends with it, as a pair of hashes, and the one before it."""
    conversation, turn, role, text = columns
    said = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role, text)]
    rows = turns.select(F.col(conversation).alias("id"), F.col(turn).alias("turn"), F.xxhash64(*said).alias("said"),
                        F.xxhash64(F.lit("again"), *said[::-1]).alias("again"), F.length(said[1]).alias("chars"))
    order = Window.partitionBy("id").orderBy("turn", "said", "again")
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    # Hashes hold the position, so that their exclusive or tells sequences apart.
    return (rows.withColumn("depth", F.row_number().over(order))
                .withColumn("last", F.lead("depth").over(order).isNull())
                .withColumn("a0", F.xxhash64("depth", "said", "again"))
                .withColumn("b0", F.xxhash64("again", "said", "depth"))
                .withColumn("a", F.bit_xor("a0").over(upto)).withColumn("b", F.bit_xor("b0").over(upto))
                .select("id", "depth", "last", "a", "b", F.col("a").bitwiseXOR(F.col("a0")).alias("up_a"),
                        F.col("b").bitwiseXOR(F.col("b0")).alias("up_b"), "chars"))


def _tour(nodes: DataFrame) -> DataFrame:
    """The Euler tour as a linked list: arc 2v enters node v, arc 2v + 1 leaves it."""
    siblings = Window.partitionBy("parent", "bucket").orderBy("node")
    groups = nodes.filter("parent is not null").groupBy("parent", "bucket").agg(F.min("node").alias("first"))
    groups = groups.withColumn("following", F.lead("first").over(Window.partitionBy("parent").orderBy("bucket")))
    heads = groups.groupBy(F.col("parent").alias("node")).agg(F.min_by("first", "bucket").alias("child"))
    linked = (nodes.withColumn("beside", F.lead("node").over(siblings))
                   .join(groups.select("parent", "bucket", "following"), ["parent", "bucket"], "left")
                   .join(heads, "node", "left"))
    sibling = F.coalesce("beside", "following")
    node, zero = F.col("node"), F.lit(0).cast("long")
    one = F.lit(1).cast("long")
    enter = F.struct((node * 2).alias("id"), F.coalesce(F.col("child") * 2, node * 2 + 1).alias("next"), one.alias("steps"),
                     F.when(F.col("child").isNull(), one).otherwise(zero).alias("leaves"), F.col("saved").alias("saved"))
    leave = F.struct((node * 2 + 1).alias("id"), F.when(F.col("parent").isNotNull(), F.coalesce(
        sibling * 2, F.col("parent") * 2 + 1)).alias("next"), one.alias("steps"), zero.alias("leaves"), zero.alias("saved"))
    return linked.select(F.explode(F.array(enter, leave)).alias("arc")).select("arc.*")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, conversation_col: str = "conv_id",
                      turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
                      local_rows: int = 1 << 16) -> tuple[DataFrame, DataFrame]:
    """(nodes, ends) of the trie over all conversations.

    ``conversations`` may name, in a column ``conversation_col``, conversations
    that have no turns.

    ``nodes`` has one row per distinct sequence of first turns, the empty one
    included: ``node`` (a number), ``conv_id`` (its smallest conversation),
    ``depth``, ``parent``, ``parent_conv_id``, ``n_convs``, ``n_children``,
    ``n_leaves`` (childless nodes in its subtree), ``saved_tokens`` (characters
    of last turns that sharing spares in its subtree) and ``enter_at`` and
    ``exit_at``, its arcs' positions in the tour: a subtree is the nodes that
    enter between them.  ``ends`` has one row per conversation: ``id`` and the
    ``node`` of all its turns.

    Turns are ordered by number, a missing one first; equal numbers by a hash
    of what is said.  Repeated rows are turns of their own.  Null roles and
    texts are empty.  Rows without a conversation id are one conversation.
    Other columns are ignored; without conversations there are no nodes.
    """
    prefixes = stored(_prefixes(turns, [conversation_col, turn_col, role_col, text_col]), "trie_prefixes")
    ids = prefixes.filter("last").select("id")
    if conversations is not None:
        ids = ids.union(conversations.select(conversation_col)).distinct()
    root = ids.groupBy().agg(F.min("id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).filter("n_convs > 0")
    zero, none = F.lit(0).cast("long"), F.lit(None).cast("long")
    keyed = prefixes.groupBy("a", "b", "depth").agg(
        F.min("id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.max("chars").alias("chars"),
        F.max("up_a").alias("up_a"), F.max("up_b").alias("up_b"))
    keyed = keyed.unionByName(root.select(zero.alias("a"), zero.alias("b"), F.lit(0).alias("depth"), "conv_id", "n_convs",
                                          F.lit(0).alias("chars"), none.alias("up_a"), none.alias("up_b")))
    keyed = stored(keyed.withColumn("node", F.monotonically_increasing_id())
                        .withColumn("bucket", F.shiftright("a", 64 - SIBLING_BITS)), "trie_keys")

    # Siblings meet their parent once per group.
    ups = (keyed.filter("depth > 0").groupBy("up_a", "up_b", "bucket").agg(F.count(F.lit(1)).alias("children"))
                .join(keyed.select(F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("node").alias("parent"),
                                   F.col("conv_id").alias("parent_conv_id")), ["up_a", "up_b"]))
    ups = stored(ups, "trie_parents")
    saved = (F.col("n_convs") - 1) * F.col("chars")
    nodes = stored(keyed.join(ups.drop("children"), ["up_a", "up_b", "bucket"], "left").select(
        "node", "parent", "bucket", "a", "b", "conv_id", "parent_conv_id", "depth", "n_convs", saved.alias("saved")),
        "trie_nodes")

    sums = suffix_sums(_tour(nodes), ["steps", "leaves", "saved"], local_rows)
    leaving = F.col("id") % 2 == 1
    spans = sums.groupBy(F.shiftright("id", 1).alias("node")).agg(*[
        F.sum(F.when(leaving, value).otherwise(other)).alias(name)
        for name, value, other in (("n_leaves", -F.col("leaves"), F.col("leaves")),
                                   ("saved_tokens", -F.col("saved"), F.col("saved")),
                                   ("enter_at", zero, -F.col("steps")), ("exit_at", -F.col("steps"), zero))])
    arcs = 2 * nodes.count()
    children = ups.groupBy(F.col("parent").alias("node")).agg(F.sum("children").alias("n_children"))
    whole = nodes.join(spans, "node").join(children, "node", "left").select(
        "node", "conv_id", F.col("depth").cast("long").alias("depth"), "parent", "parent_conv_id", "n_convs",
        F.coalesce("n_children", zero).alias("n_children"), "n_leaves", "saved_tokens",
        (F.col("enter_at") + arcs).alias("enter_at"), (F.col("exit_at") + arcs).alias("exit_at"))

    last = prefixes.filter("last").select("id", "a", "b").join(nodes.select("node", "a", "b"), ["a", "b"]).select(
        "id", "node")
    if conversations is not None:
        silent = conversations.select(F.col(conversation_col).alias("id")).distinct().join(
            last.select(F.col("id").alias("spoke")), F.col("id").eqNullSafe(F.col("spoke")), "left_anti")
        top = nodes.filter("depth = 0").first()
        last = last.union(silent.select("id", F.lit(top["node"] if top else None).cast("long").alias("node")))
    return whole, last


def end_digests(ends: DataFrame, run_ids: int = 1024) -> DataFrame:
    """(node, ``ends_sha256``): SHA-256 of the ids that end at a node, ascending, joined by commas.

    Ids are sorted and written out in parallel, up to ``run_ids`` of a node at
    a time; hashing, which cannot be split, then streams over these pieces.
    Null ids are left out.
    """
    def join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node, ids = batch.column("node").to_numpy(), batch.column("id").to_pylist()
            i, found = 0, []
            while i < len(ids):
                j = i + 1
                while j < len(ids) and j < i + run_ids and node[j] == node[i]:
                    j += 1
                found.append((node[i], ids[i], ",".join(map(str, ids[i:j]))))
                i = j
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], ["node", "first", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_node, running = None, None
        for batch in batches:
            done = []
            for node, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
                if node != open_node:
                    if running:
                        done.append((open_node, running.hexdigest()))
                    open_node, running = node, hashlib.sha256(ids.encode())
                else:
                    running.update(b"," + ids.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["node", "ends_sha256"])
        if running:
            yield pa.RecordBatch.from_arrays([pa.array([open_node]), pa.array([running.hexdigest()])],
                                             ["node", "ends_sha256"])

    named = ends.filter("id is not null").select("node", "id")
    pieces = (named.repartitionByRange("node", "id").sortWithinPartitions("node", "id")
                   .mapInArrow(join_ids, "node bigint, first bigint, ids string"))
    return (pieces.repartition("node").sortWithinPartitions("node", "first")
                  .mapInArrow(digest, "node bigint, ends_sha256 string"))
