"""A prefix trie of conversations: what they share, and what is saved by storing it once.

Every distinct beginning of a conversation is a node, from the empty root on. Identical conversations
are collapsed into one sequence with a weight before anything else, so however many copies there
are, their turns are counted once. Sequences that begin another one are found by an anti-join; the
rest are the leaves. Then each sequence adds its weight to all its prefixes, in one aggregation.

A prefix is known by 128 bits: hashes of its turns with their places, combined by XOR. So they
are running values, which are computed in blocks of a conversation that are joined by their totals;
a conversation of any length is spread over many tasks.

What a node saves is given to the sequence with its smallest member, added up from the end of each
sequence, and then summed over the sequences that pass a node, which gives the sum over its subtree.

Turns are ordered by ``turn`` (nulls first), equal ones in a fixed order. A null role or text counts
as empty, turns without a conversation are left out, and extra columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobcost.llm.storage import hash_in_order, stored

BLOCK_TURNS = 4096
IDS_PER_PIECE_BITS = 12


def number_turns(turns: DataFrame) -> DataFrame:
    """Turns (conv_id, turn, role, text) as (conv_id, position, a, b, bytes): places from 1 on, 128
    bits for role and text, and the bytes of the text.

    Rows are range-partitioned, numbered within each partition, and moved up by the number of rows
    that the conversation has in earlier ones.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    keyed = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), role, text).alias("b"),
        F.octet_length(text).cast("long").alias("bytes"))
    order = ["turn", "a", "b"]
    dealt = stored(keyed.repartitionByRange("conv_id", *order).withColumn("part", F.spark_partition_id()), "turn-keys")
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    moved = (dealt.groupBy("conv_id", "part").count().select("conv_id", "part", F.sum("count").over(earlier).alias("before"))
             .where("before is not null"))
    place = F.row_number().over(Window.partitionBy("conv_id", "part").orderBy(*order))
    return dealt.withColumn("place", place).join(moved, ["conv_id", "part"], "left").select(
        "conv_id", (F.col("place") + F.coalesce("before", F.lit(0))).alias("position"), "a", "b", "bytes")


def running(rows: DataFrame, names: list[str], total, combine, backwards: bool = False) -> DataFrame:
    """Replaces the columns ``names`` by their running ``total`` over each conversation's ``depth``,
    from its end with ``backwards``. ``combine`` joins the totals of a block and of those before."""
    depth = -F.col("depth") if backwards else F.col("depth")
    block = F.floor(depth / BLOCK_TURNS)
    blocked = rows.withColumn("block", block)
    inside = Window.partitionBy("conv_id", "block").orderBy(depth).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = (blocked.groupBy("conv_id", "block").agg(*[total(n).alias(n) for n in names])
              .select("conv_id", "block", *[total(n).over(earlier).alias(f"{n}_before") for n in names])
              .where(f"{names[0]}_before is not null"))
    summed = [combine(total(n).over(inside), F.lit(0)).alias(n) for n in names]
    kept = [c for c in rows.columns if c not in names]
    return (blocked.select(*kept, "block", *summed).join(before, ["conv_id", "block"], "left")
            .select(*kept, *[combine(F.col(n), F.coalesce(f"{n}_before", F.lit(0))).alias(n) for n in names]))


def _xor(a: Column, b: Column) -> Column:
    return a.bitwiseXOR(b)


def _add(a: Column, b: Column) -> Column:
    return a + b


def prefixes(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """Every prefix of every conversation: (conv_id, depth, node, parent, bytes), with the root."""
    own = [F.xxhash64("depth", "a", "b").alias("own_a"), F.xxhash64("b", "a", "depth").alias("own_b")]
    counted = running(turns.withColumnRenamed("position", "depth").withColumn("n", F.lit(1).cast("long")), ["n"], F.sum, _add)
    placed = counted.drop("depth").withColumnRenamed("n", "depth").select("conv_id", "depth", "bytes", *own)
    keyed = running(placed.select("*", F.col("own_a").alias("a"), F.col("own_b").alias("b")), ["a", "b"], F.bit_xor, _xor)
    nodes = keyed.select(
        "conv_id", "depth", F.struct("a", "b").alias("node"),
        F.struct(_xor(F.col("a"), F.col("own_a")).alias("a"), _xor(F.col("b"), F.col("own_b")).alias("b")).alias("parent"),
        "bytes")
    no_turns = F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))
    return nodes.unionByName(ids.select(
        "conv_id", F.lit(0).cast("long").alias("depth"), no_turns.alias("node"),
        F.lit(None).cast(nodes.schema["parent"].dataType).alias("parent"), F.lit(0).cast("long").alias("bytes")))


def conversation_trie(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """The nodes of the trie over the conversations ``ids`` (conv_id, each once), of which some may
    have no turns. ``turns`` are numbered by ``number_turns``; numbers may be missing.

    Returns (conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens, ends_sha256):
    a node is named by its smallest member and depth. ``saved_tokens`` counts the bytes of text that
    its subtree holds once instead of for every member, and ``ends_sha256`` is the hash of the ids
    that end at the node, in order and with commas.
    """
    every = stored(prefixes(turns, ids), "conversation-prefixes")
    ends = every.groupBy("conv_id").agg(F.max_by("node", "depth").alias("end"))
    sequences = stored(ends.groupBy("end").agg(F.min("conv_id").alias("conv_id"), F.max("conv_id").alias("last"),
                                               F.count("*").alias("weight")), "distinct-conversations")
    paths = every.join(sequences.select("conv_id", "end", "weight"), "conv_id")
    leaves = sequences.join(paths.where("node <> end").select(F.col("node").alias("end")).distinct(), "end", "left_anti")
    paths = stored(paths.join(leaves.select("conv_id", F.lit(1).alias("leaf")), "conv_id", "left"), "weighted-prefixes")
    nodes = stored(paths.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.any_value("depth").alias("depth"), F.any_value("parent").alias("parent"),
        F.sum("weight").alias("n_convs"), F.count("leaf").alias("n_leaves"),
        ((F.sum("weight") - 1) * F.any_value("bytes")).alias("saved")), "trie-nodes")

    given = paths.select("conv_id", "depth", "node").join(nodes.select("conv_id", "depth", "saved"), ["conv_id", "depth"], "left")
    saved = (running(given.fillna(0, "saved"), ["saved"], F.sum, _add, backwards=True)
             .groupBy("node").agg(F.sum("saved").alias("saved_tokens")))
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    at_end = sequences.select("end", F.col("conv_id").alias("first")).join(
        end_hashes(ends, sequences).select(F.col("conv_id").alias("first"), "sha256"), "first").select(
        F.col("end").alias("node"), "sha256")
    return (nodes.drop("saved").join(above, "parent", "left").join(children, "node", "left").join(saved, "node")
            .join(at_end, "node", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
                    "n_leaves", "saved_tokens", F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))


def end_hashes(ends: DataFrame, sequences: DataFrame) -> DataFrame:
    """Hash of the ids of all copies of each distinct conversation, by its smallest id. Ids are
    first joined in pieces of bounded size, so that many copies are few rows to the task that
    hashes them."""
    piece = F.shiftright("conv_id", IDS_PER_PIECE_BITS)
    texts = ends.groupBy("end", piece.alias("piece")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("text"))
    alone = F.shiftright("conv_id", IDS_PER_PIECE_BITS) == F.shiftright("last", IDS_PER_PIECE_BITS)
    return hash_in_order(texts.join(sequences.select("end", "conv_id", alone.alias("alone")), "end")
                         .select("conv_id", "piece", "alone", "text"), ",")
