"""Near-duplicate detection by SimHash fingerprints and BK-trees.

A text's 64-bit fingerprint is the bitwise majority of the hashes of its word shingles. Texts
are linked when their fingerprints differ in few bits, and linked texts form a group.

A BK-tree keeps each fingerprint below a parent under their Hamming distance, so that a search
only follows edges whose distance is within the radius of that to the node. Over the whole
corpus such a search would still visit most nodes, because unrelated fingerprints all lie some
32 bits apart. So fingerprints are first cut into blocks: if at most r bits differ, some blocks
must be equal, and each combination of equal blocks has a tree of its own. A tree has a bounded
number of nodes; where more fingerprints agree on the same blocks they are cut into more and
smaller blocks. Only some thousand that agree on nearly all their bits are spread over several
shard trees, each of which is searched for all of them.

Null and empty texts have fingerprint zero and are linked like any other. Equal fingerprints are
compared once, however many texts have them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from jobcost.llm.storage import stored, unused_name
from jobcost.operators.graph import connected_components
from jobcost.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
SHARD_SIZE = 2000
#: Fingerprints that agree on all but 3 of so many blocks differ in 16 bits at most.
MOST_BLOCKS = 12
CHUNK = 1 << 16

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Bits that are set in over half of the shingles' hashes, repeated shingles included.

    Words are separated by ASCII white space; a text of fewer words is one shingle.
    """
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(shingle_words, len(words))
    spans = list(zip(starts[:len(words) - size + 1].tolist(), ends[size - 1:].tolist()))
    votes = np.zeros(64, np.int64)
    for i in range(0, len(spans), CHUNK):
        hashes = [xxh64_intdigest(joined[a:b], SEED) for a, b in spans[i:i + CHUNK]]
        bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8))
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(spans)).tobytes())


class BKTree:
    """Numbers by Hamming distance: children are keyed by their distance to the parent."""

    def __init__(self) -> None:
        self.root: tuple[int, dict] | None = None

    def add(self, value: int) -> None:
        if self.root is None:
            self.root = (value, {})
            return
        node = self.root
        while True:
            distance = (node[0] ^ value).bit_count()
            if distance not in node[1]:
                node[1][distance] = (value, {})
                return
            node = node[1][distance]

    def near(self, value: int, radius: int) -> Iterator[int]:
        """All values in the tree at most ``radius`` bits from ``value``."""
        nodes = [self.root] if self.root else []
        while nodes:
            own, children = nodes.pop()
            distance = (own ^ value).bit_count()
            if distance <= radius:
                yield own
            for d in range(distance - radius, distance + radius + 1):
                if d in children:
                    nodes.append(children[d])


def link_shard(values: np.ndarray, is_member: np.ndarray, radius: int) -> Iterator[tuple[int, int]]:
    """Links that connect all ``values`` which lie near members of this shard.

    Fewer links than pairs: each value is linked to the first one of its group only.
    """
    tree, first = BKTree(), {}

    def root(v: int) -> int:
        while (up := first.setdefault(v, v)) != v:
            first[v] = first[up]
            v = up
        return v

    rest = []
    for value, member in zip(values.tolist(), is_member.tolist()):
        if member:
            for other in tree.near(value, radius):
                first[root(other)] = root(value)
            tree.add(value)
        else:
            rest.append(value)
    for value in rest:
        for other in tree.near(value, radius):
            first[root(other)] = root(value)
    return ((v, root(v)) for v in list(first) if root(v) != v)


def _block_keys(n_blocks: int, n_equal: int) -> Column:
    """One key for each combination of ``n_equal`` of the blocks, with the bits it covers."""
    cuts = [round(64 * i / n_blocks) for i in range(n_blocks + 1)]
    masks = [sum(((1 << cuts[i + 1] - cuts[i]) - 1) << cuts[i] for i in group)
             for group in combinations(range(n_blocks), n_equal)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    return F.array(*[F.struct(F.lit(k).alias("blocks"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits"))
                     for k, m in enumerate(signed)])


def near_links(prints: DataFrame, radius: int = MAX_BITS, shard_size: int = SHARD_SIZE) -> DataFrame:
    """Links (src, dst) that connect all distinct ``fingerprint`` values within ``radius`` bits.

    With r differing bits, some n - r of n blocks are equal. The more fingerprints there are,
    the more blocks are taken, so that trees stay small. Fingerprints of groups that are still too
    large for one tree are cut into more blocks again, and so meet in smaller groups.
    """
    n_blocks = radius + 1
    count = prints.count()
    while count >> (64 * (n_blocks - radius) // n_blocks) > shard_size:
        n_blocks += 1
    links = None
    while True:
        keyed = prints.select("fingerprint", F.explode(_block_keys(n_blocks, n_blocks - radius)).alias("key"))
        large = stored(keyed.groupBy("key").agg(F.ceil(F.count("*") / shard_size).cast("int").alias("n"))
                       .where("n > 1"), "large-groups")
        is_last = n_blocks >= MOST_BLOCKS or large.isEmpty()
        rest = keyed.join(large, "key", "left").fillna(1, "n") if is_last else \
            keyed.join(large, "key", "left_anti").withColumn("n", F.lit(1))
        found = _search_trees(rest, radius)
        links = found if links is None else links.union(found)
        if is_last:
            return links
        prints = stored(keyed.join(large, "key", "left_semi").select("fingerprint").distinct(), "crowded-fingerprints")
        n_blocks = min(n_blocks + 3, MOST_BLOCKS)


def _search_trees(keyed: DataFrame, radius: int) -> DataFrame:
    """Links within each group of ``keyed`` (key, fingerprint, n), spread over ``n`` trees that are all
    searched for the whole group."""
    own = F.pmod(F.xxhash64("fingerprint"), F.col("n"))
    dealt = (keyed.select("key", "fingerprint", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("shard"))
             .select(F.xxhash64("key", "shard").alias("tree"), "fingerprint",
                     (F.col("own") == F.col("shard")).alias("member")))

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for tree in _runs(batches):
            found = list(link_shard(tree["fingerprint"].to_numpy().view(np.uint64),
                                    tree["member"].to_numpy(), radius))
            if found:
                yield pd.DataFrame(np.array(found, np.uint64).view(np.int64), columns=["src", "dst"])

    return (dealt.repartition("tree").sortWithinPartitions("tree")
            .mapInPandas(link, "src long, dst long"))


def _runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows of each tree that has more than one, from batches sorted by tree."""
    rest = []
    for batch in batches:
        trees = batch["tree"].to_numpy()
        cuts = np.flatnonzero(trees[1:] != trees[:-1]) + 1
        if rest and len(trees) and rest[-1]["tree"].iloc[-1] != trees[0]:
            yield pd.concat(rest)
            rest = []
        if not len(cuts):
            rest.append(batch)
            continue
        yield pd.concat([*rest, batch.iloc[:cuts[0]]])
        for a, b in zip(cuts, cuts[1:]):
            if b - a > 1:
                yield batch.iloc[a:b]
        rest = [batch.iloc[cuts[-1]:]]
    if rest:
        yield pd.concat(rest)


def add_fingerprint(docs: DataFrame, name: str, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with the fingerprint of ``text`` as a signed number in a new last column."""
    @F.pandas_udf("long")
    def compute(texts: pd.Series) -> pd.Series:
        found = [fingerprint(t, shingle_words) for t in texts]
        return pd.Series(np.array(found, np.uint64).view(np.int64))

    return docs.withColumn(name, compute("text"))


def group_fingerprints(prints: DataFrame, radius: int = MAX_BITS) -> DataFrame:
    """(fingerprint, root) for the distinct fingerprints of ``prints`` that have a near one."""
    distinct = stored(prints.select("fingerprint").distinct(), "fingerprints")
    return connected_components(near_links(distinct, radius)).toDF("fingerprint", "root")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    radius: int = MAX_BITS) -> DataFrame:
    """Group of every document: (doc_id, fingerprint, component_id).

    ``component_id`` is the smallest doc_id of the group; null ids count only where a group has
    no other.
    """
    prints = stored(add_fingerprint(docs.select("doc_id", "text"), "fingerprint", shingle_words)
                    .drop("text"), "document-fingerprints")
    groups = group_fingerprints(prints, radius)
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    rooted = (first.join(groups, "fingerprint", "left")
              .select("fingerprint", "doc_id", F.coalesce("root", "fingerprint").alias("root")))
    lowest = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = stored(rooted.join(lowest, "root").select("fingerprint", "component_id"),
                   "fingerprint-groups")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                     radius: int = MAX_BITS) -> DataFrame:
    """One row of each group of near-duplicate texts, with all columns of ``docs``.

    The row with the smallest doc_id stays (null ids come last); of several with that id, one.
    """
    key, row = (unused_name(n, docs.columns) for n in ("fingerprint", "row"))
    marked = stored(add_fingerprint(docs, key, shingle_words)
                    .withColumn(row, F.monotonically_increasing_id()), "fingerprinted-documents")
    best = F.min(F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.col(row).alias("row")))
    first = marked.groupBy(F.col(key).alias("fingerprint")).agg(best.alias("best"))
    groups = group_fingerprints(first, radius)
    kept = (first.join(groups, "fingerprint", "left")
            .groupBy(F.coalesce("root", "fingerprint")).agg(F.min("best").alias("best"))
            .select(F.col("best.row").alias(row)))
    return marked.join(kept, row, "left_semi").drop(key, row)


def document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, tables, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
