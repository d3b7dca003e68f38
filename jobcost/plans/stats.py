"""Approximate statistics and learned models over the job table.

Approximate answers use Spark's mergeable sketches (HyperLogLog++ for distinct counts, the
Greenwald-Khanna summary for quantiles), which aggregate partially per task, so one huge
group never has to be held whole.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobcost.functions import parsing as P
from jobcost.operators import records as R
from jobcost.plans.estimate import job_table
from jobcost.sources.tables import read_acct_log

# HyperLogLog++ relative standard deviation; distinct counts stay well within 5%.
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most 1 / accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def approx_distinct_users(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct users per (site, year, month)."""
    jobs = job_table(spark, tables).where(F.col("year").isNotNull() & F.col("month").isNotNull())
    return jobs.groupBy("site", "year", "month").agg(
        F.approx_count_distinct("user", DISTINCT_RSD).cast("double").alias("approx_users"))


def approx_walltime_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile wall seconds per (site, queue)."""
    jobs = job_table(spark, tables).where(F.col("walltime_secs").isNotNull())
    q = F.percentile_approx("walltime_secs", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = jobs.groupBy("site", "queue").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("site", "queue", "n", F.col("_q")[0].cast("bigint").alias("p50"),
                      F.col("_q")[1].cast("bigint").alias("p90"),
                      F.col("_q")[2].cast("bigint").alias("p99"))


def _shape_features(jobs: DataFrame) -> DataFrame:
    usable = jobs.where(F.col("num_cores").isNotNull() & (F.col("num_cores") > 0)
                        & F.col("mem_gb").isNotNull() & F.col("walltime_secs").isNotNull())
    return usable.select("num_cores", "mem_gb",
                         F.log1p("num_cores").alias("f_cores"), F.log1p("mem_gb").alias("f_mem"),
                         F.log1p("walltime_secs").alias("f_wall"))


def job_shape_clusters(spark: SparkSession, tables: str, k: int = 8, seed: int = 7) -> DataFrame:
    """Clusters finished jobs by cores, memory and wall time (log scale, k-means) and
    describes each cluster by its size and the shape that would cover most of its jobs.

    Columns: cluster, jobs, share, center_cores, center_mem_gb, center_wall_hours (cluster
    centres back on the natural scale) and p90_cores, p90_mem_gb (an instance shape covering
    nine in ten of the cluster's jobs).
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    # Scaling, clustering and describing each read the jobs again; the log is read once.
    feats = _shape_features(job_table(spark, tables)).checkpoint()
    vec = VectorAssembler(inputCols=["f_cores", "f_mem", "f_wall"], outputCol="raw").transform(feats)
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(vec)
    scaled = scaler.transform(vec)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(scaled)
    assigned = model.transform(scaled)
    total = F.sum("jobs").over(Window.partitionBy())
    per = assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("jobs"),
        F.expm1(F.avg("f_cores")).alias("center_cores"), F.expm1(F.avg("f_mem")).alias("center_mem_gb"),
        (F.expm1(F.avg("f_wall")) / 3600).alias("center_wall_hours"),
        F.percentile_approx("num_cores", 0.9, QUANTILE_ACCURACY).alias("p90_cores"),
        F.percentile_approx("mem_gb", 0.9, QUANTILE_ACCURACY).alias("p90_mem_gb"))
    return per.select(F.col("cluster").cast("int"), "jobs", (F.col("jobs") / total).alias("share"),
                      "center_cores", "center_mem_gb", "center_wall_hours", "p90_cores", "p90_mem_gb")


def request_features(spark: SparkSession, tables: str) -> DataFrame:
    """Finished jobs with what was known at submission (requested wall time, nodes, CPUs,
    memory, user, queue) and the wall time they used."""
    rec = R.with_attributes(R.finished_records(read_acct_log(spark, tables)))
    a = F.col("attrs")
    return rec.select(
        "site", "id", "job_id", a["user"].alias("user"), a["queue"].alias("queue"),
        P.clock_seconds(a["resource_list_walltime"]).alias("req_secs"),
        P.parse_int(a["resource_list_nodect"]).alias("req_nodes"),
        P.memory_gb_by_unit(a["resource_list_mem"]).alias("req_mem_gb"),
        P.clock_seconds(a["resources_used_walltime"]).alias("used_secs"))


def walltime_from_request_model(spark: SparkSession, tables: str, seed: int = 11,
                                test_fraction: float = 0.2, use_user: bool = False) -> DataFrame:
    """Learns to predict used wall time from the request and queue; returns the held-out jobs
    with their predictions.

    Model: linear regression on log seconds with the log of the requested wall time, nodes
    and memory and the queue one-hot encoded, trained on a seeded random split. The user adds
    nothing on held-out jobs of the given tables (one-hot users over-fit), so it enters only
    with ``use_user``, as the training mean of the user's log seconds shrunk toward the
    overall mean (20 pseudo-jobs), computed with an aggregation and a join.
    Columns: site, id, job_id, req_secs, used_secs, predicted_secs.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
    from pyspark.ml.regression import LinearRegression

    data = request_features(spark, tables).where(F.col("used_secs").isNotNull()).select(
        "*", F.coalesce("user", F.lit("(none)")).alias("u"), F.coalesce("queue", F.lit("(none)")).alias("q"),
        F.log1p(F.coalesce("req_secs", F.lit(0))).alias("l_req"),
        F.log1p(F.coalesce("req_nodes", F.lit(0))).alias("l_nodes"),
        F.log1p(F.coalesce("req_mem_gb", F.lit(0))).alias("l_mem"),
        F.log1p("used_secs").alias("label"))
    train, test = data.randomSplit([1 - test_fraction, test_fraction], seed)
    features = ["l_req", "l_nodes", "l_mem", "q_v"]
    if use_user:
        overall = train.agg(F.avg("label")).first()[0]
        user_mean = train.groupBy("u").agg(
            ((F.sum("label") + F.lit(20.0 * overall)) / (F.count(F.lit(1)) + F.lit(20.0))).alias("u_mean"))
        train = train.join(user_mean, "u", "left").fillna({"u_mean": overall})
        test = test.join(user_mean, "u", "left").fillna({"u_mean": overall})
        features.append("u_mean")
    pipe = Pipeline(stages=[
        StringIndexer(inputCol="q", outputCol="q_i", handleInvalid="keep"),
        OneHotEncoder(inputCol="q_i", outputCol="q_v", handleInvalid="keep"),
        VectorAssembler(inputCols=features, outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="label", maxIter=50),
    ])
    pred = pipe.fit(train).transform(test)
    return pred.select("site", "id", "job_id", "req_secs", "used_secs",
                       F.greatest(F.expm1("prediction"), F.lit(0.0)).alias("predicted_secs"))


def log_error(pred: DataFrame) -> float:
    """Root mean squared error of the predictions in natural-log seconds."""
    e = pred.select(F.avg(F.pow(F.log1p("predicted_secs") - F.log1p("used_secs"), 2))).first()[0]
    return math.sqrt(e) if e is not None else float("nan")
