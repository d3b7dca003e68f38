"""Workload analytics of the accounting log and job table: lifecycles, usage and habits.

All are aggregations or windows keyed by site plus a job, user, host or time bucket; they
aggregate partially before shuffling wherever the result allows it. Those over the job table
parse the log unless ``jobs_path`` names a written job table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobcost.functions import parsing as P
from jobcost.operators import records as R
from jobcost.operators.helpers import evaluate_once
from jobcost.operators.series import discrete_percentile, sessions
from jobcost.operators.usage import hourly_usage
from jobcost.plans.estimate import job_table
from jobcost.sources.tables import read_acct_log

HOURS = "decimal(28,3)"


def node_hours():
    nh = F.when(F.col("node_ct").isNotNull(), F.col("node_ct").cast("decimal(10,0)") * F.col("walltime_hrs"))
    return F.coalesce(F.sum(nh), F.lit(0)).cast(HOURS)


def job_lifecycle(spark: SparkSession, tables: str) -> DataFrame:
    """Queued, started, ended and deleted times of each scheduler job, and its outcome."""
    raw = read_acct_log(spark, tables).where(F.col("col2").isNotNull())
    t = P.parse_log_time("col0")

    def first(kind):
        return F.min(F.when(F.col("col1") == kind, t))

    def has(kind):
        return F.max((F.col("col1") == kind).cast("int")) == 1

    agg = raw.groupBy("site", F.col("col2").alias("job_id")).agg(
        first("Q").alias("queued_at"), first("S").alias("started_at"),
        first("E").alias("ended_at"), first("D").alias("deleted_at"),
        F.count(F.lit(1)).alias("records"),
        has("D").alias("_d"), has("E").alias("_e"), has("S").alias("_s"), has("Q").alias("_q"))
    outcome = (F.when(F.col("_d"), "deleted").when(F.col("_e"), "ended")
               .when(F.col("_s"), "running").when(F.col("_q"), "queued").otherwise("other"))
    return agg.select("site", "job_id", "queued_at", "started_at", "ended_at", "deleted_at",
                      "records", outcome.alias("outcome"))


def jobs_without_end(spark: SparkSession, tables: str) -> DataFrame:
    """Jobs with a start record but no end record."""
    raw = read_acct_log(spark, tables).where(F.col("col2").isNotNull())
    is_s = F.col("col1") == "S"
    agg = raw.groupBy("site", F.col("col2").alias("job_id")).agg(
        F.min(F.when(is_s, P.parse_log_time("col0"))).alias("started_at"),
        F.count_if(is_s).alias("s_records"),
        F.count_if(F.col("col1") == "E").alias("_e"),
        F.max((F.col("col1") == "D").cast("int")).alias("_d"))
    return agg.where((F.col("s_records") > 0) & (F.col("_e") == 0)).select(
        "site", "job_id", "started_at", "s_records", (F.col("_d") == 1).alias("deleted"))


ARRAY_TASK = r"^([^\[\]]+)\[([0-9]+)\](\..*)$"


def array_job_rollup(spark: SparkSession, tables: str,
                     jobs_path: str | None = None) -> DataFrame:
    """Array sub-jobs ``<seq>[<i>].<server>`` rolled up to ``<seq>[].<server>``."""
    jobs = job_table(spark, tables, jobs_path).where(F.col("job_id").rlike(ARRAY_TASK))
    array_id = F.regexp_replace("job_id", ARRAY_TASK, "$1[]$3")
    failed = F.col("exit_status").isNotNull() & (F.col("exit_status") != 0)
    return jobs.groupBy("site", array_id.alias("array_id")).agg(
        F.count_distinct("job_id").alias("tasks"), F.count(F.lit(1)).alias("job_rows"),
        node_hours().alias("node_hours"), F.count_if(failed).alias("failed"))


def exec_host_node_usage(spark: SparkSession, tables: str) -> DataFrame:
    """Jobs and slot-seconds per compute node from the finished records' host lists.

    Each entry ``host/slots`` (slots a number or a range ``a-b``) counts. A record's entries are
    sorted by host, so that the first one of each host counts the job, and long lists cost no
    more per entry than short ones.
    """
    raw = read_acct_log(spark, tables)
    rec = R.with_attributes(R.finished_records(raw)).select(
        "site", F.col("attrs")["exec_host"].alias("hosts"),
        P.clock_seconds(F.col("attrs")["resources_used_walltime"]).alias("secs"))
    rec = rec.where(F.col("hosts").isNotNull() & F.col("secs").isNotNull())

    def entry(e):
        slots_txt = F.substring_index(e, "/", -1)
        lo = F.substring_index(slots_txt, "-", 1).try_cast("bigint")
        hi = F.substring_index(slots_txt, "-", -1).try_cast("bigint")
        slots = F.when(F.instr(slots_txt, "-") > 0, hi - lo + 1).otherwise(F.lit(1).cast("bigint"))
        return F.struct(F.substring_index(e, "/", 1).alias("host"), slots.alias("slots"))

    entries = evaluate_once(rec.select("site", "secs", F.sort_array(F.transform(F.split("hosts", r"\+"), entry)).alias("entries")))

    def with_first(e, i):
        is_first = (i == 0) | (F.get("entries", i - 1)["host"] != e["host"])
        return F.struct(e["host"].alias("host"), e["slots"].alias("slots"), is_first.alias("is_first"))

    rows = entries.select("site", "secs", F.inline(F.transform("entries", with_first)))
    return rows.groupBy("site", "host").agg(
        F.count_if("is_first").alias("jobs"),
        F.coalesce(F.sum(F.col("secs") * F.col("slots")), F.lit(0)).cast("bigint").alias("slot_seconds"))


def queue_wait_stats(spark: SparkSession, tables: str,
                     jobs_path: str | None = None) -> DataFrame:
    """Wait between queueing and start per (site, queue): count, mean, max and 95th percentile.

    The percentile is exact: the smallest wait with at least 95% of waits at or below it. Waits are
    counted per length first, so a busy queue is as many rows as it has different waits.
    """
    jobs = job_table(spark, tables, jobs_path).where(F.col("queued_time").isNotNull() & F.col("start_time").isNotNull())
    group = ["site", "queue"]
    counts = jobs.groupBy(*group, (F.col("start_time") - F.col("queued_time")).alias("wait")).agg(F.count("*").alias("n"))
    totals = counts.groupBy(*group).agg(
        F.sum("n").alias("jobs"), (F.sum(F.col("wait").cast("double") * F.col("n")) / F.sum("n")).alias("avg_wait"),
        F.max("wait").alias("max_wait"))
    p95 = discrete_percentile(counts, group, "wait", 95).toDF("p_site", "p_queue", "p95_wait")
    same = F.col("site").eqNullSafe(F.col("p_site")) & F.col("queue").eqNullSafe(F.col("p_queue"))
    return totals.join(p95, same).select(*group, "jobs", "avg_wait", "max_wait", "p95_wait")


def cpu_efficiency_by_user(spark: SparkSession, tables: str,
                           jobs_path: str | None = None) -> DataFrame:
    """CPU time used against core time reserved, per (site, user)."""
    jobs = job_table(spark, tables, jobs_path).where((F.col("walltime_secs") > 0) & (F.col("num_cores") > 0)
                                          & F.col("cpu_time").isNotNull())
    agg = jobs.groupBy("site", "user").agg(
        F.count(F.lit(1)).alias("jobs"), F.sum("cpu_time").alias("cpu_secs"),
        F.sum(F.col("walltime_secs") * F.col("num_cores")).alias("core_secs"))
    return agg.select("*", (F.col("cpu_secs") / F.col("core_secs")).cast("double").alias("efficiency"))


def hourly_submission_profile(spark: SparkSession, tables: str,
                              jobs_path: str | None = None) -> DataFrame:
    """Submissions per (site, weekday, hour of day) in UTC, Monday = 1."""
    jobs = job_table(spark, tables, jobs_path).where(F.col("queued_time").isNotNull())
    # Whole-number arithmetic takes any epoch second; 1970-01-01 was a Thursday.
    weekday = (F.pmod(F.floor(F.col("queued_time") / 86400) + 3, F.lit(7)) + 1).cast("int")
    hour = F.floor(F.pmod("queued_time", F.lit(86400)) / 3600).cast("int")
    return jobs.groupBy("site", weekday.alias("weekday"), hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("jobs"), F.count_distinct("user").alias("users"))


def core_hours_by_group_month(spark: SparkSession, tables: str,
                              jobs_path: str | None = None) -> DataFrame:
    """Core hours and CPU hours per (site, group, year, month)."""
    ch = F.when(F.col("num_cores").isNotNull(), F.col("num_cores").cast("decimal(20,0)") * F.col("walltime_hrs"))
    return job_table(spark, tables, jobs_path).groupBy("site", "group_name", "year", "month").agg(
        F.count(F.lit(1)).alias("jobs"),
        F.coalesce(F.sum(ch), F.lit(0)).cast("decimal(38,3)").alias("core_hours"),
        F.sum("cpu_time_hrs").cast(HOURS).alias("cpu_hours"))


def walltime_request_accuracy(spark: SparkSession, tables: str) -> DataFrame:
    """Requested against used wall time per (site, user)."""
    rec = R.with_attributes(R.finished_records(read_acct_log(spark, tables))).select(
        "site", F.col("attrs")["user"].alias("user"),
        P.clock_seconds(F.col("attrs")["resource_list_walltime"]).alias("requested"),
        P.clock_seconds(F.col("attrs")["resources_used_walltime"]).alias("used"))
    rec = rec.where(F.col("requested") > 0)
    return rec.groupBy("site", "user").agg(
        F.count(F.lit(1)).alias("jobs"),
        F.avg(F.col("used") / F.col("requested")).cast("double").alias("avg_ratio"),
        F.count_if(F.col("used") > F.col("requested")).alias("over_limit"))


def concurrent_cores_by_hour(spark: SparkSession, tables: str,
                             jobs_path: str | None = None) -> DataFrame:
    """Cores in use per (site, clock hour), each job spread over the hours it ran."""
    jobs = job_table(spark, tables, jobs_path).where(F.col("num_cores").isNotNull())
    used = hourly_usage(jobs.select("site", F.col("start_time").alias("begin"), F.col("end_time").alias("finish"),
                                    F.col("num_cores").alias("amount")), "site")
    return used.select("site", F.timestamp_seconds("hour").alias("hour_start"), F.col("intervals").alias("jobs"),
                       F.col("amount_seconds").alias("core_seconds"),
                       (F.col("amount_seconds") / 3600).cast("double").alias("avg_cores"))


def user_submission_sessions(spark: SparkSession, tables: str, gap: int = 28800,
                             jobs_path: str | None = None) -> DataFrame:
    """Each user's submissions grouped into sessions split by idle gaps over ``gap`` seconds.

    Submissions are first reduced to distinct times with counts, so a burst of identical
    submissions costs one row. Sessions are found per day and then joined.
    """
    jobs = job_table(spark, tables, jobs_path).where(F.col("user").isNotNull() & F.col("queued_time").isNotNull())
    times = jobs.groupBy("site", "user", F.col("queued_time").alias("first")).agg(F.count("*").alias("n"))
    return sessions(times.withColumn("last", F.col("first")), ["site", "user"], gap).select(
        "site", "user", F.col("first").alias("session_start"), F.col("last").alias("session_end"), F.col("n").alias("jobs"))
