"""Fixed schemas and column orders of the tables the package reads and writes."""

from __future__ import annotations

from pyspark.sql import types as T

# Accounting log as stored: one row per line, the line split on ';' into four text fields, plus
# the cluster (site) and file it came from and when the file landed.
ACCT_LOG_SCHEMA = T.StructType([
    T.StructField("site", T.StringType()),
    T.StructField("log_file", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("col0", T.StringType()),
    T.StructField("col1", T.StringType()),
    T.StructField("col2", T.StringType()),
    T.StructField("col3", T.StringType()),
])

# Slurm ``sacct`` export (pipe-delimited, one header line).
SLURM_EXPORT_SCHEMA = T.StructType([
    T.StructField("jobid", T.StringType()),
    T.StructField("elapsed", T.StringType()),
    T.StructField("ncpus", T.LongType()),
    T.StructField("state", T.StringType()),
    T.StructField("user", T.StringType()),
    T.StructField("partition", T.StringType()),
    T.StructField("elapsedraw", T.LongType()),
])

# The typed job table every normaliser produces and the estimator prices.
JOB_COLUMNS = [
    ("site", "string"), ("job_id", "string"), ("id", "string"), ("job_status", "string"),
    ("year", "int"), ("month", "int"), ("day", "int"), ("hour", "int"),
    ("user", "string"), ("group_name", "string"), ("job_name", "string"), ("queue", "string"),
    ("owner", "string"), ("exit_status", "int"), ("walltime_secs", "bigint"),
    ("cpu_time", "bigint"), ("mem_gb", "bigint"), ("node_ct", "int"), ("num_cpus", "int"),
    ("num_gpus", "int"), ("gpu_type", "string"), ("queued_time", "bigint"),
    ("start_time", "bigint"), ("created_time", "bigint"), ("etime", "bigint"),
    ("end_time", "bigint"), ("num_cores", "bigint"), ("walltime_hrs", "decimal(12,3)"),
    ("cpu_time_hrs", "decimal(12,3)"), ("attrs", "map<string,string>"),
]
JOB_COLUMN_NAMES = [c for c, _ in JOB_COLUMNS]
JOB_SCHEMA_DDL = ", ".join(f"`{c}` {t}" for c, t in JOB_COLUMNS)

# An instance catalog, columns in alphabetical order as written to CSV.
CATALOG_COLUMNS = [
    ("discount", "bigint"), ("gpu", "bigint"), ("instancetype", "string"), ("memory", "bigint"),
    ("ondemandprice", "decimal(12,5)"), ("spotprice", "decimal(12,5)"), ("vcpu", "bigint"),
]
CATALOG_COLUMN_NAMES = [c for c, _ in CATALOG_COLUMNS]

# A priced job: the job, the chosen offer, the catalog's region and the cost.
ESTIMATE_COLUMN_NAMES = JOB_COLUMN_NAMES + CATALOG_COLUMN_NAMES + ["job_cost", "region"]

PARTITION_COLUMNS = ["year", "month", "day"]
