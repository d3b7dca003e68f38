"""Runnable Slurm jobs: the accounting export mapped to the job table, and its summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobcost.functions import parsing as P
from jobcost.operators.matching import estimate_costs
from jobcost.operators.normalize import normalize_slurm
from jobcost.session import shared_dir
from jobcost.sources.estimates import read_estimates, write_estimates
from jobcost.sources.logs import read_jobs, read_slurm_export, write_jobs
from jobcost.sources.replace import replace_table
from jobcost.sources.tables import read_table

AS_OF = "2026-03-31"


def slurm_jobs(spark: SparkSession, tables: str, as_of: str = AS_OF) -> DataFrame:
    """Finished Slurm jobs as job-table rows (not written)."""
    return normalize_slurm(read_table(spark, tables, "slurm_acct"), as_of)


def slurm_export_to_jobs(spark: SparkSession, export: str, as_of: str = AS_OF,
                         out: str | None = None) -> DataFrame:
    """Maps the finished jobs of pipe-delimited export files (``sources.logs.read_slurm_export``)
    onto the job table, writes it partitioned by date and returns it. Lines without a readable
    time are kept, their wall time is NULL."""
    out = out or shared_dir(spark, "slurm-jobs")
    write_jobs(normalize_slurm(read_slurm_export(spark, export).where("jobid is not null and state is not null"), as_of), out)
    return read_jobs(spark, out)


def estimate_slurm_export(spark: SparkSession, export: str, card: DataFrame, region: str, as_of: str = AS_OF,
                          out: str | None = None) -> DataFrame:
    """What the jobs of pipe-delimited export files would cost on the offers of ``card``.

    Writes the job table, the estimates and, with their site, the lines that can't be read
    (``quarantine``) below ``out``, and returns the estimates.
    """
    out = out or shared_dir(spark, "slurm-estimate")
    lines = read_slurm_export(spark, export)
    unreadable = lines.where("not readable").select("site", "line")
    replace_table(spark, f"{out}/quarantine", unreadable.write.parquet)
    write_jobs(normalize_slurm(lines.where("readable"), as_of), f"{out}/jobs")
    write_estimates(estimate_costs(read_jobs(spark, f"{out}/jobs"), card, region), f"{out}/estimates")
    return read_estimates(spark, f"{out}/estimates")


def slurm_state_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Jobs, elapsed seconds and core seconds per (site, final state class)."""
    rows = read_table(spark, tables, "slurm_acct").where(~F.col("jobid").contains("."))
    secs = F.coalesce(F.col("elapsedraw"), P.slurm_elapsed_seconds("elapsed"))
    cls = F.substring_index("state", " ", 1)
    return rows.groupBy("site", cls.alias("state_class")).agg(
        F.count(F.lit(1)).alias("jobs"), F.sum(secs).cast("bigint").alias("elapsed_secs"),
        F.sum(F.col("ncpus") * secs).cast("bigint").alias("core_secs"))


def slurm_user_core_hours(spark: SparkSession, tables: str, as_of: str = AS_OF) -> DataFrame:
    """Core seconds and hours of finished Slurm jobs per (site, user)."""
    agg = slurm_jobs(spark, tables, as_of).groupBy("site", "user").agg(
        F.count(F.lit(1)).alias("jobs"),
        F.sum(F.col("num_cpus").cast("bigint") * F.col("walltime_secs")).alias("core_secs"))
    return agg.select("*", F.round(F.col("core_secs").cast("decimal(30,0)") / F.lit(3600), 3)
                      .cast("decimal(12,3)").alias("core_hours"))
