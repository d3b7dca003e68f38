"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """Components of the undirected graph whose edges are ``links`` (src, dst).

    Returns (node, root): every node that appears in a link between two different nodes, with
    the smallest node of its component. Nodes may be of any type that sorts and hashes,
    structs included.

    Alternates two steps until nothing changes. First each node's larger neighbours are linked
    to the smallest of the node and its neighbours, then its smaller ones are. Trees halve in
    height each time, so the number of rounds grows with the logarithm of the longest chain.
    Links are checkpointed every round into the session's checkpoint folder; with
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` on, Spark removes old rounds.
    """
    ends = links.where("src <> dst")
    links = ends.select(F.greatest("src", "dst").alias("node"),
                        F.least("src", "dst").alias("root")).distinct().checkpoint()
    state = None
    while state != (state := _fingerprint(links)):
        both = links.union(links.select("root", "node"))
        lowest = both.groupBy("node").agg(F.min("root").alias("low"))
        links = (both.join(lowest, "node").where("root > node")
                 .select(F.col("root").alias("node"), F.least("node", "low").alias("root")).distinct())
        lowest = links.groupBy("node").agg(F.min("root").alias("low"))
        links = (links.join(lowest, "node").where("root > low").select("root", "low")
                 .union(lowest).toDF("node", "root").distinct().checkpoint())
    return links.union(links.select("root", "root").distinct())


def _fingerprint(links: DataFrame) -> tuple:
    """Changes when the set of links does."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())
