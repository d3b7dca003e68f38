"""Spend reports over the priced jobs of a region (the estimate rows).

Every report is a partially aggregated ``groupBy`` (or rollup/cube) over the estimate rows,
so the shuffle carries one row per group per task. Repeated job rows count each time, and a
NULL ``job_cost`` adds nothing to a sum. Each report parses the log unless ``jobs_path`` names
a written job table, which it then scans with only the columns it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobcost.functions.pricing import instance_family
from jobcost.plans.estimate import DEFAULT_REGION, estimates

MONEY = "decimal(28,2)"
HOURS = "decimal(28,3)"


def _cost(c="job_cost"):
    """Sum of costs, 0 when nothing is summed."""
    return F.coalesce(F.sum(c), F.lit(0)).cast(MONEY)


def _node_hours():
    nh = F.when(F.col("node_ct").isNotNull(), F.col("node_ct").cast("decimal(10,0)") * F.col("walltime_hrs"))
    return F.coalesce(F.sum(nh), F.lit(0)).cast(HOURS)


def cost_by_user_month(spark: SparkSession, tables: str, region: str = DEFAULT_REGION,
        jobs_path: str | None = None) -> DataFrame:
    """Cost and node hours per (site, user, year, month)."""
    return (estimates(spark, tables, region, jobs_path).groupBy("site", "user", "year", "month")
            .agg(F.count(F.lit(1)).alias("jobs"), _node_hours().alias("node_hours"),
                 _cost().alias("cost")))


def cost_by_queue(spark: SparkSession, tables: str, region: str = DEFAULT_REGION,
        jobs_path: str | None = None) -> DataFrame:
    """Cost and wall hours per (site, queue)."""
    return (estimates(spark, tables, region, jobs_path).groupBy("site", "queue")
            .agg(F.count(F.lit(1)).alias("jobs"),
                 F.coalesce(F.sum("walltime_hrs"), F.lit(0)).cast(HOURS).alias("wall_hours"),
                 _cost().alias("cost")))


def cost_by_site(spark: SparkSession, tables: str, region: str = DEFAULT_REGION,
        jobs_path: str | None = None) -> DataFrame:
    """Cost of each site's workload, the GPU part of it and the number of users."""
    return (estimates(spark, tables, region, jobs_path).groupBy("site")
            .agg(F.count(F.lit(1)).alias("jobs"), F.count_distinct("user").alias("users"),
                 _cost().alias("cost"),
                 _cost(F.when(F.col("num_gpus") > 0, F.col("job_cost"))).alias("gpu_cost")))


def spot_vs_on_demand_savings(spark: SparkSession, tables: str,
                              region: str = DEFAULT_REGION, jobs_path: str | None = None) -> DataFrame:
    """Spot cost against the on-demand cost of the same instances per (site, year, month)."""
    est = estimates(spark, tables, region, jobs_path).where(F.col("node_ct").isNotNull())
    od = F.round(F.col("ondemandprice") * F.col("node_ct").cast("decimal(10,0)") * F.col("walltime_hrs"), 2)
    agg = est.groupBy("site", "year", "month").agg(
        F.count(F.lit(1)).alias("jobs"), _cost().alias("spot_cost"), _cost(od).alias("on_demand_cost"))
    return agg.select("*", (F.col("on_demand_cost") - F.col("spot_cost")).cast(MONEY).alias("savings"))


def instance_type_demand(spark: SparkSession, tables: str, region: str = DEFAULT_REGION,
        jobs_path: str | None = None) -> DataFrame:
    """Jobs, sites, node hours and cost served by each chosen instance type."""
    return (estimates(spark, tables, region, jobs_path).groupBy("instancetype")
            .agg(F.count(F.lit(1)).alias("jobs"), F.count_distinct("site").alias("sites"),
                 _node_hours().alias("node_hours"), _cost().alias("cost")))


def top_users_by_cost(spark: SparkSession, tables: str, region: str = DEFAULT_REGION,
                      k: int = 10, jobs_path: str | None = None) -> DataFrame:
    """The ``k`` users of each site with the highest cost (ties: more jobs, then name).

    Users are aggregated first; the ranking window then sees one row per (site, user), and
    Spark trims each window partition to the top ``k`` before the shuffle.
    """
    per_user = (estimates(spark, tables, region, jobs_path).where(F.col("user").isNotNull())
                .groupBy("site", "user").agg(_cost().alias("cost"), F.count(F.lit(1)).alias("jobs")))
    w = Window.partitionBy("site").orderBy(F.desc("cost"), F.desc("jobs"), F.asc("user"))
    ranked = per_user.select("*", F.row_number().over(w).alias("rank")).where(F.col("rank") <= k)
    return ranked.select("site", F.col("rank").cast("int"), "user", "cost", "jobs")


def daily_cost_running_total(spark: SparkSession, tables: str,
                             region: str = DEFAULT_REGION, jobs_path: str | None = None) -> DataFrame:
    """Daily cost per site with a running total over the site's days."""
    day = F.make_date("year", "month", "day")
    daily = (estimates(spark, tables, region, jobs_path)
             .where(F.col("year").isNotNull() & F.col("month").isNotNull() & F.col("day").isNotNull())
             .groupBy("site", day.alias("date"))
             .agg(F.count(F.lit(1)).alias("jobs"), _cost().alias("day_cost")))
    w = Window.partitionBy("site").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select("site", "date", "jobs", "day_cost",
                        F.sum("day_cost").over(w).cast(MONEY).alias("running_cost"))


def gpu_vs_cpu_spend(spark: SparkSession, tables: str, region: str = DEFAULT_REGION,
        jobs_path: str | None = None) -> DataFrame:
    """Each site's cost split between GPU and CPU jobs, with each class's share."""
    cls = F.when(F.col("num_gpus") > 0, "gpu").otherwise("cpu")
    per = (estimates(spark, tables, region, jobs_path).groupBy("site", cls.alias("job_class"))
           .agg(F.count(F.lit(1)).alias("jobs"), _cost().alias("cost")))
    total = F.sum("cost").over(Window.partitionBy("site"))
    return per.select("site", "job_class", "jobs", "cost",
                      F.when(total != 0, F.col("cost").cast("double") / total.cast("double")).alias("share"))


def failed_job_cost(spark: SparkSession, tables: str, region: str = DEFAULT_REGION,
        jobs_path: str | None = None) -> DataFrame:
    """Cost of jobs that exited with an error, per (site, user), and its share."""
    failed = F.col("exit_status").isNotNull() & (F.col("exit_status") != 0)
    agg = (estimates(spark, tables, region, jobs_path).groupBy("site", "user")
           .agg(F.count(F.lit(1)).alias("jobs"), F.count_if(failed).alias("failed_jobs"),
                _cost().alias("cost"), _cost(F.when(failed, F.col("job_cost"))).alias("failed_cost")))
    return agg.select("*", F.when(F.col("cost") != 0, F.col("failed_cost").cast("double")
                                  / F.col("cost").cast("double")).alias("failed_share"))


def cost_rollup_site_month_day(spark: SparkSession, tables: str,
                               region: str = DEFAULT_REGION, jobs_path: str | None = None) -> DataFrame:
    """Cost rolled up (site, year, month, day) -> (site, year, month) -> (site, year) ->
    (site) -> all, with ``level`` the number of grouping columns."""
    g = (estimates(spark, tables, region, jobs_path).rollup("site", "year", "month", "day")
         .agg(F.count(F.lit(1)).alias("jobs"), _cost().alias("cost"),
              F.grouping_id().alias("_gid")))
    # grouping_id has one bit per column, set when the column is aggregated away.
    level = (4 - F.bit_count(F.col("_gid"))).cast("int")
    return g.select(level.alias("level"), "site", "year", "month", "day", "jobs", "cost")


def cost_cube_queue_family(spark: SparkSession, tables: str,
                           region: str = DEFAULT_REGION, jobs_path: str | None = None) -> DataFrame:
    """Cost by every subset of (queue, instance family), with subtotal flags."""
    est = estimates(spark, tables, region, jobs_path).select(
        "queue", instance_family("instancetype").alias("family"), "job_cost")
    g = est.cube("queue", "family").agg(
        F.count(F.lit(1)).alias("jobs"), _cost().alias("cost"),
        F.grouping("queue").alias("_gq"), F.grouping("family").alias("_gf"))
    return g.select("queue", "family", (F.col("_gq") == 1).alias("queue_total"),
                    (F.col("_gf") == 1).alias("family_total"), "jobs", "cost")
