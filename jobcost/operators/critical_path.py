"""The chain of dependent jobs that sets a workflow's shortest possible run time."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def longest_chains(jobs: DataFrame, links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """For ``jobs`` (node, secs) of which ``links`` (src, dst) let dst start after src has ended:
    the longest chain that ends with each job, (node, secs, path), and the links that are left
    because they lie on a cycle or behind one.

    Jobs are settled in layers: first those that wait for nothing, then those whose last
    predecessor was settled before. A link is dropped with the job it leads to, so each is carried
    from round to round only while its job waits; the rounds are as many as the longest chain has
    jobs. Links are checkpointed every round.
    """
    alone = F.array("node").alias("path")
    settled = jobs.join(links.select(F.col("dst").alias("node")), "node", "left_anti").select("node", "secs", alone).checkpoint()
    waiting = links.distinct().select("src", "dst", F.lit(None).cast(settled.select(
        F.struct("secs", "path")).schema[0].dataType).alias("before")).checkpoint()
    layers = [settled]
    while not settled.isEmpty():
        arrived = settled.select(F.col("node").alias("src"), F.struct("secs", "path").alias("found"))
        waiting = waiting.join(arrived, "src", "left").select("src", "dst", F.coalesce("before", "found").alias("before"))
        ready = waiting.groupBy("dst").agg(F.max("before").alias("before"), F.count("before").alias("n"), F.count("*").alias("of")) \
            .where("n = of").select(F.col("dst").alias("node"), "before")
        settled = ready.join(jobs, "node").select(
            "node", (F.col("secs") + F.col("before.secs")).alias("secs"), F.concat("before.path", F.array("node")).alias("path")).checkpoint()
        waiting = waiting.join(settled.select(F.col("node").alias("dst")), "dst", "left_anti").select("src", "dst", "before").checkpoint()
        layers.append(settled)
    return reduce(DataFrame.unionByName, layers), waiting.select("src", "dst")


def critical_paths(jobs: DataFrame, links: DataFrame, workflows: DataFrame) -> DataFrame:
    """For each of the ``workflows`` (node, root): (root, jobs, cyclic, work_secs, critical_secs, path)."""
    chains, cyclic = longest_chains(jobs, links)
    stuck = cyclic.select(F.col("dst").alias("node")).distinct().withColumn("stuck", F.lit(True))
    return (workflows.join(jobs, "node").join(chains.select("node", F.struct("secs", "path").alias("chain")), "node", "left")
            .join(stuck, "node", "left").groupBy("root")
            .agg(F.count("*").alias("jobs"), (F.count("stuck") > 0).alias("cyclic"), F.sum("secs").alias("work_secs"),
                 F.max("chain").alias("longest"))
            .select("root", "jobs", "cyclic", "work_secs", F.when(~F.col("cyclic"), F.col("longest.secs")).alias("critical_secs"),
                    F.when(~F.col("cyclic"), F.col("longest.path")).alias("path")))
