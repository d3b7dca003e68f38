"""Operators over accounting-log records: finished records and the fields parsed from them.

All of them are narrow transformations (no shuffle) except the key inventory, which is a
partially aggregated ``groupBy``. Parsing uses the built-in expressions of
``functions.parsing`` and stays in whole-stage code generation where Spark allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobcost.functions import parsing as P

NODES_TOKEN = "Resource_List.nodes"
MAX_COLUMNS = 2_000


def finished_records(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Records of type exactly ``E`` (finished jobs) with calendar fields and content key.

    ``event_time`` is the record time read in UTC (NULL unless ``MM/dd/yyyy HH:mm:ss``), and
    ``id`` the MD5 of time, job id and detail, so identical lines share an id. Columns named in
    ``keep`` (``log_file``, ``landed_at``) are carried along.
    """
    t = P.parse_log_time("col0")
    return (raw.where(F.col("col1") == "E")
            .select("site", F.col("col2").alias("job_id"), F.col("col3").alias("detail"),
                    t.alias("event_time"), *keep,
                    P.content_key("col0", "col2", "col3").alias("id"))
            .select("site", "job_id", "detail", "event_time",
                    F.year("event_time").alias("year"), F.month("event_time").alias("month"),
                    F.dayofmonth("event_time").alias("day"), F.hour("event_time").alias("hour"),
                    "id", *keep))


def with_attributes(records: DataFrame, detail: str = "detail") -> DataFrame:
    """Adds ``attrs``, the detail text as a map of normalised attribute names to raw values."""
    return P.with_attribute_map(records, detail, "attrs")


def job_attribute_map(raw: DataFrame) -> DataFrame:
    """Finished records as (site, job_id, id, attrs)."""
    return with_attributes(finished_records(raw)).select("site", "job_id", "id", "attrs")


def node_request_fields(raw: DataFrame) -> DataFrame:
    """Node count, CPUs per node and the GPU flag read from each finished record."""
    rec = with_attributes(finished_records(raw)) \
        .withColumn("node_request", P.raw_token_value("detail", NODES_TOKEN))
    req = P.node_request("node_request")
    return rec.select("site", "job_id", "id", "node_request", req["req_nodes"].alias("req_nodes"),
                      P.parse_int(F.col("attrs")["resource_list_nodect"], "int").alias("node_ct"),
                      req["num_cpus"].alias("num_cpus"), req["num_gpus"].alias("num_gpus"),
                      req["gpu_type"].alias("gpu_type"))


def duration_seconds(raw: DataFrame) -> DataFrame:
    """Used wall and CPU time of each finished record in seconds and in hours."""
    rec = with_attributes(finished_records(raw)).select(
        "site", "job_id", "id",
        P.clock_seconds(F.col("attrs")["resources_used_walltime"]).alias("walltime_secs"),
        P.clock_seconds(F.col("attrs")["resources_used_cput"]).alias("cpu_time"))
    return rec.select("*", P.hours_3("walltime_secs").alias("walltime_hrs"),
                      P.hours_3("cpu_time").alias("cpu_time_hrs"))


def memory_gb(raw: DataFrame) -> DataFrame:
    """Used memory of each finished record in whole GB, read as kilobytes."""
    rec = with_attributes(finished_records(raw)).select(
        "site", "job_id", "id", F.col("attrs")["resources_used_mem"].alias("mem_raw"))
    return rec.select("*", P.memory_gb_as_kb("mem_raw").alias("mem_gb"))


def attribute_key_inventory(raw: DataFrame) -> DataFrame:
    """Every attribute key of the finished records: how many records hold it, at how many sites.

    Keys are exploded per record and counted with a partial aggregation, so the shuffle carries
    one row per (key, site) per task rather than one per record.
    """
    keys = job_attribute_map(raw).select("site", F.explode(F.map_keys("attrs")).alias("key"))
    per_site = keys.groupBy("key", "site").agg(F.count(F.lit(1)).alias("records"))
    return per_site.groupBy("key").agg(F.sum("records").cast("bigint").alias("records"),
                                       F.count("site").alias("sites"))


def widen_attributes(records: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One string column per attribute key, NULL where a record lacks the key.

    Without ``keys`` the distinct keys are discovered first, by an extra pass over the records.
    More than ``MAX_COLUMNS`` of them are an error: no table can have a column for each.
    """
    if keys is None:
        found = records.select(F.explode(F.map_keys("attrs")).alias("k")).distinct().limit(MAX_COLUMNS + 1).collect()
        if len(found) > MAX_COLUMNS:
            raise ValueError(f"over {MAX_COLUMNS} attribute keys; name the wanted ones in keys")
        keys = sorted(r[0] for r in found)
    base = [c for c in records.columns if c != "attrs"]
    clash = set(base)
    return records.select(*base, *[F.col("attrs")[k].alias(f"attr_{k}" if k in clash else k)
                                   for k in keys])
