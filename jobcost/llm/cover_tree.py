"""Near-duplicate embeddings by a dual traversal of cover trees.

Vectors of one label are linked when their cosine reaches a threshold, and linked vectors form a
component. On the unit sphere that is a search for all pairs within a distance, which cover trees
answer exactly. A tree has nested levels: the nodes of a level lie further apart than its radius,
every node of the next finer level lies within that radius of one of them, and radii halve from
level to level. Two trees are walked together from their roots, and a pair of nodes is dropped
with everything below it when the nodes are further apart than their covering radii allow.

Vectors are range-partitioned by label and by the signs of their first components, and cut into
blocks of bounded size with a tree each, so a label of any size is spread over many trees. Trees
are stored in the shared folder; the pairs of trees that may hold links are dealt to tasks, which
read the two trees. Vectors without structure lie equally far from each other, so that no pair of
trees of a label can be left out: the work then grows with the square of a label's size.

Equal vectors are one node with a count, however many there are. Vectors link with nothing if
their label is null, or if they are null, empty, zero or hold null or non-finite components;
vectors of different lengths don't link with each other. Repeated rows count as vectors of their
own. Null ids never name a component unless it has no other.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobcost.llm.storage import create_file, open_file, sorted_runs, stored
from jobcost.operators.graph import connected_components
from jobcost.session import shared_dir
from jobcost.sources.tables import read_table

MIN_COSINE = 0.98
BLOCK_SIZE = 2048
SIGNS = 16
PAIRS_PER_TASK = 8
MAX_TASKS = 20_000
# Distances are compared with this much room for rounding; pairs are judged by their cosine alone.
ROOM = 1e-6


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length one in double precision, without overflow."""
    v = vectors.astype(np.float64)
    v /= np.abs(v).max(axis=1, keepdims=True)
    return v / np.sqrt((v * v).sum(axis=1, keepdims=True))


def distance(cosine: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def _net(dist: np.ndarray, radius: float) -> np.ndarray:
    """Points further than ``radius`` apart that have all others within it."""
    covered, chosen = np.zeros(len(dist), bool), []
    for i in range(len(dist)):
        if not covered[i]:
            chosen.append(i)
            covered |= dist[i] <= radius
    return np.array(chosen)


class CoverTree:
    """A block of unit vectors in depth-first order of its tree.

    The vectors below a node are neighbours in that order and the first is the node itself, so a
    level needs only the places where its nodes start, and their covering radii. Level 0 holds
    the vectors; the last level has one node.
    """

    def __init__(self, points: np.ndarray, levels: list[tuple[np.ndarray, np.ndarray]]) -> None:
        self.points, self.levels = points, levels

    @staticmethod
    def order_and_levels(points: np.ndarray, finest: float) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
        """The depth-first order of ``points`` and the levels above them. Radii run from 2, which
        covers the sphere, down to the last one above ``finest``."""
        dist = distance(points @ points.T)
        nodes = np.argsort(-points @ points.sum(axis=0), kind="stable")    # a central root
        ups = [np.arange(len(points))]
        radii = [2.0]
        while radii[-1] / 2 > finest:
            radii.append(radii[-1] / 2)
        for radius in reversed(radii):
            centers = nodes[_net(dist[np.ix_(nodes, nodes)], radius)]
            up = np.arange(len(points))
            up[nodes] = centers[dist[np.ix_(nodes, centers)].argmin(axis=1)]
            up[centers] = centers
            ups.append(up[ups[-1]])
            nodes = centers
        keys = [np.where(low == high, -1, low) for low, high in zip(ups, ups[1:])]
        order = np.lexsort([*keys, ups[-1]])
        levels = []
        for up in ups[1:]:
            starts = np.flatnonzero(np.r_[True, up[order][1:] != up[order][:-1]])
            levels.append((starts, np.maximum.reduceat(dist[up[order], order], starts)))
        return order, levels

    def level(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Starts and covering radii of the nodes of level ``k``."""
        return self.levels[k - 1] if k else (np.arange(len(self.points)), np.zeros(len(self.points)))

    def below(self, k: int, nodes: np.ndarray) -> np.ndarray:
        """Numbers of the level ``k - 1`` nodes under these ``nodes`` of level ``k``."""
        starts, finer = self.level(k)[0], self.level(k - 1)[0]
        first = np.searchsorted(finer, np.r_[starts, len(self.points)])
        sizes = first[nodes + 1] - first[nodes]
        skipped = np.repeat(first[nodes] - np.r_[0, sizes.cumsum()[:-1]], sizes)
        return np.arange(sizes.sum()) + skipped


def close_pairs(a: CoverTree, b: CoverTree, min_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``a`` and ``b`` of all pairs of vectors that reach ``min_cosine``."""
    reach = distance(np.float64(min_cosine)) + ROOM
    todo = [(np.zeros(1, int), np.zeros(1, int))]
    for k in range(len(a.levels), 0, -1):
        (at_a, cover_a), (at_b, cover_b) = a.level(k - 1), b.level(k - 1)
        found = []
        for ours, theirs in todo:
            x, y = a.below(k, ours), b.below(k, theirs)
            cosine = a.points[at_a[x]] @ b.points[at_b[y]].T
            if k == 1:
                i, j = np.nonzero(cosine >= min_cosine)
                found.append((x[i], y[j]))
                continue
            near = distance(cosine) <= reach + cover_a[x][:, None] + cover_b[y]
            found += [(x[i:i + 1], y[near[i]]) for i in np.flatnonzero(near.any(axis=1))]
        todo = found
    parts = [np.concatenate(p) for p in zip(*todo)] if todo else [np.zeros(0, int)] * 2
    return parts[0], parts[1]


def smallest_linked(n: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes the smallest node that it reaches over the links."""
    root = np.arange(n)
    while True:
        low, new = np.minimum(root[src], root[dst]), root.copy()
        for ends in (src, dst):
            np.minimum.at(new, root[ends], low)
        while (new[new] != new).any():
            new = new[new]
        if (new == root).all():
            return root
        root = new


def _digest(*columns: str) -> Column:
    """128 bits that stand for the columns' values."""
    return F.struct(F.xxhash64(*columns).alias("a"), F.xxhash64(F.lit(1), *columns).alias("b"))


def plant_trees(nodes: DataFrame, min_cosine: float, block_size: int) -> DataFrame:
    """Stores the cover trees of ``nodes`` (node, label, length, copies, embedding) and returns
    where they are: (tree, label, length, file, start, size, center, radius)."""
    folder = shared_dir(nodes.sparkSession, "cover-trees")
    finest = float(distance(np.float64(min_cosine))) / 2

    def plant(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path, file = f"{folder}/{uuid.uuid4().hex}", None
        for rows, first, end in sorted_runs(batches, ["label", "length"], block_size):
            block = rows[first:end]
            file = file or create_file(path)
            vectors = np.stack(block["embedding"].to_numpy())
            points = unit(vectors)
            order, levels = CoverTree.order_and_levels(points, finest)
            data = io.BytesIO()
            np.savez(data, vectors=vectors[order], nodes=block[["a", "b"]].to_numpy()[order],
                     copies=block["copies"].to_numpy()[order],
                     **{f"{name}{k}": v for k, pair in enumerate(levels) for name, v in zip(("at", "cover"), pair)})
            place = file.tell()
            file.write(data.getbuffer())
            yield pd.DataFrame({
                "tree": [uuid.uuid4().hex], "label": block["label"].iloc[:1], "length": block["length"].iloc[:1],
                "file": [path], "start": [place], "size": [file.tell() - place],
                "center": [points[order[0]]], "radius": [levels[-1][1][0]]}, index=block.index[:1])
        if file:
            file.close()

    signs = F.aggregate(F.slice("embedding", 1, SIGNS), F.lit(0), lambda bits, x: bits * 2 + (x > 0).cast("int"))
    dealt = nodes.select("node.a", "node.b", "label", "length", "copies", "embedding", signs.alias("signs"))
    by = ["label", "length", "signs", "a"]
    return stored(dealt.repartitionByRange(*by).sortWithinPartitions(*by).drop("signs").mapInPandas(
        plant, f"tree string, label {nodes.schema['label'].dataType.simpleString()}, length int, file string, "
               "start long, size long, center array<double>, radius double"), "cover-tree-index")


def _read_tree(file: str, start: int, size: int) -> tuple[CoverTree, np.ndarray, np.ndarray]:
    with open_file(file) as source:
        source.seek(start)
        data = np.load(io.BytesIO(source.read(size)))
    levels = [(data[f"at{k}"], data[f"cover{k}"]) for k in range(sum(name.startswith("at") for name in data.files))]
    return CoverTree(unit(data["vectors"]), levels), data["nodes"], data["copies"]


def tree_links(trees: DataFrame, min_cosine: float) -> DataFrame:
    """For every node that has links, in parts: the number of vectors it is linked with, and a
    node of the same component: (node, links, root)."""
    reach = float(distance(np.float64(min_cosine))) + ROOM
    a, b = (trees.select("label", "length", F.struct("tree", "file", "start", "size").alias(side),
                         F.col("center").alias(f"center_{side}"), F.col("radius").alias(f"radius_{side}"))
            for side in ("a", "b"))
    cosine = F.aggregate(F.zip_with("center_a", "center_b", lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
    apart = F.sqrt(F.greatest(2 - 2 * cosine, F.lit(0.0)))
    pairs = stored(a.join(b, ["label", "length"]).where("a.tree <= b.tree")
                   .where(apart <= F.col("radius_a") + F.col("radius_b") + reach).select("a", "b"), "tree-pairs")

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = None, None
        for batch in batches:
            for ours, theirs in zip(batch["a"], batch["b"]):
                if kept[0] != ours["tree"]:
                    kept = ours["tree"], _read_tree(ours["file"], ours["start"], ours["size"])
                tree, nodes, copies = kept[1]
                same = ours["tree"] == theirs["tree"]
                other, other_nodes, other_copies = kept[1] if same else _read_tree(
                    theirs["file"], theirs["start"], theirs["size"])
                i, j = close_pairs(tree, other, min_cosine)
                if same:
                    i, j = i[i != j], j[i != j]
                else:
                    nodes, j = np.concatenate([nodes, other_nodes]), j + len(copies)
                    copies = np.concatenate([copies, other_copies])
                links = np.bincount(i, copies[j], len(nodes))
                if not same:
                    links += np.bincount(j, copies[i], len(nodes))
                linked = np.flatnonzero(links)
                root = nodes[smallest_linked(len(nodes), i, j)[linked]]
                yield pd.DataFrame({"a": nodes[linked, 0], "b": nodes[linked, 1], "links": links[linked].astype(int),
                                    "root_a": root[:, 0], "root_b": root[:, 1]})

    tasks = min(1 + pairs.count() // PAIRS_PER_TASK, MAX_TASKS)
    found = (pairs.repartition(tasks, "a.tree", F.pmod(F.xxhash64("b.tree"), F.lit(64))).sortWithinPartitions("a.tree")
             .mapInPandas(link, "a long, b long, links long, root_a long, root_b long"))
    return stored(found.select(F.struct("a", "b").alias("node"), "links", F.struct(
        F.col("root_a").alias("a"), F.col("root_b").alias("b")).alias("root")), "vector-links")


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE,
                           block_size: int = BLOCK_SIZE) -> DataFrame:
    """Links and component of every row of ``vectors`` (vec_id, label, embedding): (vec_id,
    n_links, component_id), where ``component_id`` is the smallest vec_id of the component."""
    sound = F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))) \
        & F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull()
    marked = vectors.select("vec_id", "label", "embedding", F.when(sound, _digest("label", "embedding")).alias("node"))
    ids = stored(marked.select("vec_id", "node"), "vector-ids")
    nodes = marked.where("node is not null").groupBy("node").agg(
        F.any_value("label").alias("label"), F.any_value("embedding").alias("embedding"), F.count("*").alias("copies"))
    links = tree_links(plant_trees(nodes.withColumn("length", F.size("embedding")), min_cosine, block_size), min_cosine)
    roots = connected_components(links.select(F.col("node").alias("src"), F.col("root").alias("dst")))
    named = (ids.where("node is not null").groupBy("node").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
             .join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
             .join(roots.toDF("node", "root"), "node", "left")
             .select("node", "first", F.coalesce("root", "node").alias("root"),
                     (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")).where("n_links > 0"))
    named = stored(named, "linked-vectors")
    lowest = named.groupBy("root").agg(F.min("first").alias("component_id"))
    return ids.join(named.join(lowest, "root").select("node", "n_links", "component_id"), "node", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"))


def embedding_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Links, component and whether to keep it, for every stored embedding."""
    return near_duplicate_vectors(read_table(spark, tables, "embeddings")).withColumn(
        "kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
