"""Runnable jobs over the accounting log: parsing steps, the job table and log quality.

Every function takes the session and the folder holding the input tables (``acct_log`` ...)
and returns a DataFrame; the ones whose job is to produce a table write it first, under the
session's shared checkpoint folder unless ``out`` is given, and return it read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobcost.operators import normalize as N
from jobcost.operators import records as R
from jobcost.session import shared_dir
from jobcost.sources.logs import read_jobs, write_jobs
from jobcost.sources.tables import read_acct_log


def finished_job_records(spark: SparkSession, tables: str) -> DataFrame:
    """Finished-job records with calendar fields and content key."""
    return R.finished_records(read_acct_log(spark, tables))


def job_attribute_map(spark: SparkSession, tables: str) -> DataFrame:
    """Each finished record's detail as a map of normalised attribute names to raw values."""
    return R.job_attribute_map(read_acct_log(spark, tables))


def node_request_fields(spark: SparkSession, tables: str) -> DataFrame:
    """Node count, CPUs per node and GPU flag of each finished record."""
    return R.node_request_fields(read_acct_log(spark, tables))


def duration_seconds(spark: SparkSession, tables: str) -> DataFrame:
    """Used wall and CPU time of each finished record, in seconds and hours."""
    return R.duration_seconds(read_acct_log(spark, tables))


def memory_gb(spark: SparkSession, tables: str) -> DataFrame:
    """Used memory of each finished record in whole GB, as the estimator compares it."""
    return R.memory_gb(read_acct_log(spark, tables))


def attribute_key_inventory(spark: SparkSession, tables: str) -> DataFrame:
    """Every attribute key of the finished records, with record and site counts."""
    return R.attribute_key_inventory(read_acct_log(spark, tables))


def widen_job_attributes(spark: SparkSession, tables: str) -> DataFrame:
    """Finished records with one string column per attribute key found in the data."""
    return R.widen_attributes(R.job_attribute_map(read_acct_log(spark, tables)))


def torque_jobs(spark: SparkSession, tables: str) -> DataFrame:
    """The typed job table computed from the log (not written)."""
    return N.normalize_torque(read_acct_log(spark, tables))


def torque_log_to_jobs(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Normalises the Torque log into the job table, writes it partitioned by date and returns
    the written table. A rerun to the same ``out`` replaces it."""
    out = out or shared_dir(spark, "jobs")
    write_jobs(torque_jobs(spark, tables), out)
    return read_jobs(spark, out)


def jobs_by_date_range(spark: SparkSession, tables: str, first: str = "2026-02-01",
                       last: str = "2026-02-07", jobs_path: str | None = None) -> DataFrame:
    """Job-table rows dated ``first``..``last`` inclusive, reading only those partitions.

    The range is turned into an explicit list of (year, month, day) so the predicate is on
    partition columns and Spark prunes every other day's folder.
    """
    if jobs_path is None:
        jobs_path = shared_dir(spark, "jobs")
        write_jobs(torque_jobs(spark, tables), jobs_path)
    return read_jobs(spark, jobs_path, where=date_range_predicate(first, last))


def date_range_predicate(first: str, last: str):
    """A predicate on the partition columns matching every day from ``first`` to ``last``."""
    d0, d1 = dt.date.fromisoformat(first), dt.date.fromisoformat(last)
    days = [d0 + dt.timedelta(days=i) for i in range((d1 - d0).days + 1)]
    cond = F.lit(False)
    for d in days:
        cond = cond | ((F.col("year") == d.year) & (F.col("month") == d.month)
                       & (F.col("day") == d.day))
    return cond


def sge_log_to_jobs(spark: SparkSession, tables: str) -> DataFrame:
    """An SGE log in the four-field layout as the wide SGE job table, attributes widened."""
    return R.widen_attributes(N.normalize_sge(read_acct_log(spark, tables)))


def write_sge_job_table(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Writes an SGE log as the wide SGE job table, partitioned by date, and returns its typed
    columns read back. The written table also holds every other attribute as a text column."""
    out = out or shared_dir(spark, "sge-jobs")
    jobs = N.sge_job_table(read_acct_log(spark, tables))
    write_jobs(R.widen_attributes(jobs), out)
    return spark.read.parquet(out).select(*[c for c in jobs.columns if c != "attrs"])
