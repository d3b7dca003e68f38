"""Cost of jobs before they run, of whole array jobs, and of reserving instances for them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobcost.functions import parsing as P
from jobcost.operators import matching as M
from jobcost.operators.offers import hourly_rates
from jobcost.operators.usage import hourly_usage
from jobcost.plans.activity import ARRAY_TASK, node_hours
from jobcost.plans.estimate import DEFAULT_REGION, estimates, job_table, region_catalog
from jobcost.sources.tables import read_table

MONEY = "decimal(28,2)"


def quote_job_requests(spark: SparkSession, tables: str, region: str = DEFAULT_REGION) -> DataFrame:
    """What each submitted job would cost on the cheapest instance that fits its request.

    Requests that cannot be priced stay, without an instance and a cost. A node request that
    names a host instead of a number of nodes counts as one node.
    """
    node = P.node_request("nodes")
    asked = read_table(spark, tables, "job_requests").select(
        "site", "job_id", "requested_at", "user", "queue",
        F.when(F.col("nodes").isNotNull(), F.coalesce(node["req_nodes"], F.lit(1))).alias("node_ct"),
        node["num_cpus"].alias("num_cpus"), node["num_gpus"].alias("num_gpus"),
        P.memory_gb_by_unit("mem").alias("mem_gb"),
        P.hours_3(P.clock_seconds("walltime")).alias("walltime_hrs"))
    priced = M.estimate_costs(asked, region_catalog(spark, tables, region), keep_unpriced=True)
    return priced.select(*asked.columns, "instancetype", "spotprice", F.col("job_cost").alias("quoted_cost"))


def quote_vs_actual_by_user(spark: SparkSession, tables: str, region: str = DEFAULT_REGION) -> DataFrame:
    """Quoted against actual cost of each user's jobs that have both; the highest cost counts
    where a job has several rows."""
    quoted = quote_job_requests(spark, tables, region).groupBy("site", "job_id").agg(
        F.min("user").alias("user"), F.max("quoted_cost").alias("quoted"))
    actual = estimates(spark, tables, region).groupBy("site", "job_id").agg(F.max("job_cost").alias("actual"))
    both = quoted.join(actual, ["site", "job_id"]).where("quoted is not null and actual is not null")
    return both.groupBy("site", "user").agg(
        F.count("*").alias("jobs"), F.sum("quoted").cast(MONEY).alias("quoted_cost"),
        F.sum("actual").cast(MONEY).alias("actual_cost"),
        F.sum(F.col("quoted") - F.col("actual")).cast(MONEY).alias("excess_cost"),
        F.count_if(F.col("actual") > F.col("quoted")).alias("under_quoted"))


def array_job_cost_rollup(spark: SparkSession, tables: str, region: str = DEFAULT_REGION,
                          jobs_path: str | None = None) -> DataFrame:
    """Node hours and estimated cost of each array job over its sub-jobs, priced or not."""
    jobs = job_table(spark, tables, jobs_path).where(F.col("job_id").rlike(ARRAY_TASK))
    priced = M.estimate_costs(jobs, region_catalog(spark, tables, region), region, keep_unpriced=True)
    array_id = F.regexp_replace("job_id", ARRAY_TASK, "$1[]$3")
    return priced.groupBy("site", array_id.alias("array_id")).agg(
        F.count_distinct("job_id").alias("tasks"), F.count("*").alias("job_rows"),
        F.count("instancetype").alias("priced_rows"), node_hours().alias("node_hours"),
        F.coalesce(F.sum("job_cost"), F.lit(0)).cast(MONEY).alias("cost"))


def predict_job_cost(spark: SparkSession, tables: str, region: str = DEFAULT_REGION,
                     cutoff: str = "2026-03-01 00:00:00") -> DataFrame:
    """Predicts run time and cost of jobs requested from ``cutoff`` on.

    Users ask for far more time than they need. What jobs finished before the cutoff used of their
    requested time is learned as a median per queue, which keeps the absolute error low; a queue
    without such jobs takes the overall median. Requests without a time get the median run time.
    """
    at = F.to_timestamp(F.lit(cutoff))
    asked = quote_job_requests(spark, tables, region)
    done = (job_table(spark, tables).where(F.col("end_time") < F.unix_seconds(at))
            .select("site", "job_id", F.col("walltime_hrs").alias("used")).dropna())
    seen = asked.select("site", "job_id", "queue", "walltime_hrs").join(done, ["site", "job_id"])
    share = F.percentile_approx(F.when(F.col("walltime_hrs") > 0, (F.col("used") / F.col("walltime_hrs")).cast("double")), 0.5)
    learned = seen.groupBy("queue").agg(share.alias("queue_share"))
    overall = seen.agg(share.alias("share"), F.percentile_approx(F.col("used").cast("double"), 0.5).alias("hours")).first()
    hours = F.coalesce(F.col("walltime_hrs") * F.coalesce("queue_share", F.lit(overall["share"])),
                       F.lit(overall["hours"]), F.col("walltime_hrs"), F.lit(0)).cast("double")
    return (asked.where(F.col("requested_at") >= at).join(learned, "queue", "left")
            .select("site", "job_id", "instancetype", "spotprice", F.greatest(hours, F.lit(0.0)).alias("predicted_hours"),
                    (F.col("spotprice") * F.col("node_ct") * F.greatest(hours, F.lit(0.0))).alias("predicted_cost")))


def reserved_instance_plan(spark: SparkSession, tables: str, region: str = DEFAULT_REGION,
                           first: str = "2026-01-01", end: str = "2026-04-01") -> DataFrame:
    """How many instances of each type to reserve, judged by the use of ``first`` up to ``end``.

    Reserving one more instance pays as long as the share of hours that would use it exceeds the
    reserved price over the on-demand price. The hourly use at that rank is therefore the best
    number, up to rounding: one of the two whole numbers beside it is the cheapest. Types that cost
    nothing on demand need none.
    """
    begin, finish = (F.unix_seconds(F.to_timestamp(F.lit(d))) for d in (first, end))
    used = estimates(spark, tables, region).where("node_ct > 0").select(
        "site", "id", "instancetype", F.greatest("start_time", begin).alias("begin"),
        F.least("end_time", finish).alias("finish"), F.col("node_ct").alias("amount"),
        (F.col("start_time").isNotNull() & F.col("end_time").isNotNull()).alias("timed")).where("timed").distinct()
    # One value for each hour of the period at most.
    demand = hourly_usage(used, "instancetype").groupBy("instancetype").agg(
        F.sort_array(F.collect_list(F.col("amount_seconds") / F.lit(3600.0)), asc=False).alias("use"))
    period = (finish - begin) / 3600
    rates = hourly_rates(read_table(spark, tables, "price_docs"), read_table(spark, tables, "cloud_regions"), region)
    priced = demand.join(rates, "instancetype").select(
        "*", F.floor(F.try_divide(period * F.col("reserved_usd"), "ondemand_usd")).cast("int").alias("rank"))

    def cost(n):
        extra = F.aggregate("use", F.lit(0.0), lambda total, d: total + F.greatest(d - n, F.lit(0.0)))
        return period * n * F.col("reserved_usd").cast("double") + F.col("ondemand_usd").cast("double") * extra

    level = F.coalesce(F.get("use", F.col("rank")), F.lit(0.0))
    options = F.array(*(F.struct(cost(n).alias("cost"), n.cast("bigint").alias("n")) for n in (F.floor(level), F.ceil(level))))
    return priced.select("*", F.array_min(options).alias("best"), cost(F.lit(0)).alias("on_demand_cost")).select(
        "instancetype", "ondemand_usd", "reserved_usd",
        F.aggregate("use", F.lit(0.0), lambda total, d: total + d).alias("instance_hours"),
        F.col("best.n").alias("reserved"), "on_demand_cost", F.col("best.cost").alias("plan_cost"))
