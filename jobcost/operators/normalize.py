"""Normalisers: scheduler records to the typed job table the estimator prices.

Each normaliser is a chain of narrow projections over the input, so a log is read once and
written once with no shuffle; the only wide step is the date repartition at write time.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobcost.functions import parsing as P
from jobcost.operators.records import NODES_TOKEN, finished_records
from jobcost.schemas import JOB_COLUMNS

# Attribute keys that become job columns or are dropped (session and host details, requested
# limits and the raw node request); everything else stays in ``attrs``.
CONSUMED_KEYS = [
    "user", "queue", "owner", "group", "jobname", "exit_status", "qtime", "start", "ctime",
    "etime", "end", "resource_list_nodect", "resources_used_walltime", "resources_used_cput",
    "resources_used_mem",
]
DROPPED_KEYS = [
    "session", "exec_host", "resources_used_vmem", "resource_list_neednodes",
    "resource_list_walltime", "resource_list_mem", "resource_list_nodes",
]


def _job_projection(node_reader=P.node_request, memory_reader=P.memory_gb_as_kb) -> list:
    a = F.col("attrs")
    req = node_reader(F.col("node_request"))
    walltime = P.clock_seconds(a["resources_used_walltime"])
    cputime = P.clock_seconds(a["resources_used_cput"])
    node_ct = P.parse_int(a["resource_list_nodect"], "int")
    return [
        "site", "job_id", "id", F.lit("E").alias("job_status"),
        "year", "month", "day", "hour",
        a["user"].alias("user"), a["group"].alias("group_name"), a["jobname"].alias("job_name"),
        a["queue"].alias("queue"), a["owner"].alias("owner"),
        P.parse_int(a["exit_status"], "int").alias("exit_status"),
        walltime.alias("walltime_secs"), cputime.alias("cpu_time"),
        memory_reader(a["resources_used_mem"]).alias("mem_gb"),
        node_ct.alias("node_ct"),
        req["num_cpus"].alias("num_cpus"), req["num_gpus"].alias("num_gpus"),
        req["gpu_type"].alias("gpu_type"),
        P.parse_int(a["qtime"]).alias("queued_time"), P.parse_int(a["start"]).alias("start_time"),
        P.parse_int(a["ctime"]).alias("created_time"), P.parse_int(a["etime"]).alias("etime"),
        P.parse_int(a["end"]).alias("end_time"),
        (node_ct.cast("bigint") * req["num_cpus"].cast("bigint")).alias("num_cores"),
        P.hours_3(walltime).alias("walltime_hrs"), P.hours_3(cputime).alias("cpu_time_hrs"),
        a.alias("attrs"),
    ]


def _keep_other_attributes(df: DataFrame) -> DataFrame:
    """Replaces ``attrs`` with the attributes not turned into columns or dropped."""
    drop = F.array(*[F.lit(k) for k in CONSUMED_KEYS + DROPPED_KEYS])
    return df.withColumn("attrs", F.map_filter("attrs", lambda k, v: ~F.array_contains(drop, k)))


def normalize_torque(raw: DataFrame, keep: tuple[str, ...] = (), node_reader=P.node_request,
                     memory_reader=P.memory_gb_as_kb) -> DataFrame:
    """Torque/PBS accounting rows (site, col0..col3) to the typed job table.

    One row per record of type ``E``; identical lines stay separate rows sharing ``id``.
    Dates come from the record time, not the ``end`` attribute. ``node_reader`` and
    ``memory_reader`` swap in the by-name node request or unit-aware memory readings.
    ``keep`` carries extra input columns (``landed_at``, ``log_file``) after the job columns.
    """
    rec = finished_records(raw, keep=keep)
    # Parse the detail once into a map and a raw node request, then project from those.
    parsed = P.with_attribute_map(rec).select(
        "*", P.raw_token_value("detail", NODES_TOKEN).alias("node_request"))
    # The typed columns are computed in one code-generated projection; the higher-order
    # attribute filter, which Spark evaluates without code generation, follows in another.
    typed = parsed.select(*_job_projection(node_reader, memory_reader), *keep)
    return _keep_other_attributes(typed)


# Slurm states of jobs that have not finished; their rows are left out of the job table.
SLURM_UNFINISHED_STATES = ["PENDING", "RUNNING", "SUSPENDED", "REQUEUED"]


def normalize_slurm(export: DataFrame, as_of: str | _dt.date = "2026-03-31") -> DataFrame:
    """Slurm export rows (site, jobid, elapsed, ncpus, state, user, partition, elapsedraw).

    Keeps job rows (no '.' in jobid) of finished states. The export has no dates, memory, node
    or GPU fields, so each job counts as one node, no GPU and 1 GB, dated ``as_of``; wall time
    is ``elapsedraw`` or else the ``elapsed`` text.
    """
    as_of_date = F.lit(str(as_of)).cast("date")
    unfinished = F.lit(False)
    for s in SLURM_UNFINISHED_STATES:
        unfinished = unfinished | F.col("state").startswith(s)
    secs = F.coalesce(F.col("elapsedraw"), P.slurm_elapsed_seconds("elapsed"))
    null = F.lit(None)
    cols = {
        "site": F.col("site"), "job_id": F.col("jobid"), "id": P.content_key("site", "jobid"),
        "job_status": F.col("state"), "year": F.year(as_of_date), "month": F.month(as_of_date),
        "day": F.dayofmonth(as_of_date), "hour": null, "user": F.col("user"),
        "group_name": null, "job_name": null, "queue": F.col("partition"), "owner": null,
        "exit_status": null, "walltime_secs": secs, "cpu_time": null, "mem_gb": F.lit(1),
        "node_ct": F.lit(1), "num_cpus": F.col("ncpus"), "num_gpus": F.lit(0), "gpu_type": null,
        "queued_time": null, "start_time": null, "created_time": null, "etime": null,
        "end_time": null, "num_cores": F.col("ncpus"), "walltime_hrs": P.hours_3(secs),
        "cpu_time_hrs": null,
        "attrs": F.create_map().cast("map<string,string>"),
    }
    return (export.where(~F.col("jobid").contains(".") & ~unfinished)
            .select(*[cols[c].cast(t).alias(c) for c, t in JOB_COLUMNS]))


def normalize_sge(raw: DataFrame) -> DataFrame:
    """An SGE log in the same four-field layout to the wide SGE job table.

    Keeps the record time and date, every attribute under its raw normalised name
    (``resources_used_walltime`` ...), and adds the converted ``resources_used_walltime_secs``,
    ``resources_used_cput_secs``, ``resources_used_mem_gb``, their hours and
    ``resource_list_cores`` (requested nodes times CPUs per node). Unlike a copy of the
    Torque reader, each time field keeps its own value.
    """
    rec = finished_records(raw)
    parsed = P.with_attribute_map(rec).select(
        "*", P.raw_token_value("detail", NODES_TOKEN).alias("node_request"))
    a = F.col("attrs")
    req = P.node_request("node_request")
    wall = P.clock_seconds(a["resources_used_walltime"])
    cput = P.clock_seconds(a["resources_used_cput"])
    return parsed.select(
        "site", "job_id", "id", F.lit("E").alias("job_status"),
        F.col("event_time").alias("o_dt"), F.to_date("event_time").alias("date"),
        "year", "month", "day", "hour", "attrs",
        wall.alias("resources_used_walltime_secs"), cput.alias("resources_used_cput_secs"),
        P.memory_gb_as_kb(a["resources_used_mem"]).alias("resources_used_mem_gb"),
        P.hours_3(wall).alias("resources_used_walltime_hrs"),
        P.hours_3(cput).alias("resources_used_cput_hrs"),
        req["req_nodes"].alias("resource_list_nodes"), req["num_cpus"].alias("resource_list_cpu"),
        req["num_gpus"].alias("resource_list_gpu"), req["gpu_type"].alias("resource_list_gpu_type"),
        (req["req_nodes"].cast("bigint") * req["num_cpus"].cast("bigint")).alias("resource_list_cores"),
    )


def sge_job_table(raw: DataFrame) -> DataFrame:
    """An SGE log as typed job columns under their SGE names, with the attributes that have no
    such column left in ``attrs``."""
    a = F.col("attrs")
    typed = normalize_sge(raw).select(
        "site", "id", "job_status", "o_dt", "date", "year", "month", "day", "hour",
        a["user"].alias("user"), a["group"].alias("group_name"), a["jobname"].alias("jobname"), a["queue"].alias("queue"),
        P.parse_int(a["qtime"]).alias("qtime"), P.parse_int(a["start"]).alias("start"),
        P.parse_int(a["exit_status"], "int").alias("exit_status"),
        P.parse_int(a["resource_list_nodect"], "int").alias("resource_list_nodect"),
        "resource_list_cpu", "resource_list_gpu", "resource_list_gpu_type", "resource_list_cores",
        "resources_used_walltime_secs", F.col("resources_used_cput_secs").alias("resources_used_cput"),
        "resources_used_mem_gb", "resources_used_walltime_hrs", "attrs")
    named = F.array(*[F.lit(c) for c in [*typed.columns, "group"]])
    return typed.withColumn("attrs", F.map_filter("attrs", lambda k, v: ~F.array_contains(named, k)))
