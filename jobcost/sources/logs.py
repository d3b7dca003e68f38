"""Scheduler logs in their raw file formats, and the written job table.

* Torque/PBS (and SGE in the same layout): ``;``-separated lines, no header, no quoting.
* Slurm: ``sacct --parsable2`` export, pipe-separated with one header line.
* Job table: Parquet partitioned by ``year/month/day`` so date filters prune whole folders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobcost.functions.parsing import INTEGER_PATTERN, slurm_elapsed_seconds
from jobcost.schemas import JOB_COLUMN_NAMES, PARTITION_COLUMNS, SLURM_EXPORT_SCHEMA
from jobcost.sources.replace import replace_table

DELIVERY_SCHEMA = "value string, site string, log_file string, landed_at timestamp"


def split_line(line: Column) -> list[Column]:
    """The four fields of an accounting line; text from a fourth ``;`` on belongs to none."""
    parts = F.split(line, ";")
    return [F.get(parts, i).alias(f"col{i}") for i in range(4)]


def read_accounting_log(spark: SparkSession, path: str, site: str | None = None) -> DataFrame:
    """Raw accounting files as (site, log_file, landed_at, col0, col1, col2, col3).

    ``log_file`` is the file name; ``site`` is the given name or the parent folder's name,
    and ``landed_at`` the file's modification time.
    """
    lines = spark.read.format("text").load(path).select(
        "value", F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_modification_time").alias("landed_at"))
    folder = F.element_at(F.split(F.col("_path"), "/"), -2)
    return lines.select(
        (F.lit(site) if site else folder).alias("site"),
        F.element_at(F.split(F.col("_path"), "/"), -1).alias("log_file"),
        "landed_at", *split_line(F.col("value")))


def read_delivered_logs(spark: SparkSession, path: str, stream: bool = False) -> DataFrame:
    """Accounting files stored by delivery, as ``site=../log_file=../landed_at=../<file>``,
    in the same columns; with ``stream`` as a stream of newly landed files."""
    reader = spark.readStream if stream else spark.read
    lines = reader.schema(DELIVERY_SCHEMA).text(path)
    return lines.select("site", "log_file", "landed_at", *split_line(F.col("value")))


def read_slurm_export(spark: SparkSession, path: str) -> DataFrame:
    """Pipe-delimited Slurm exports stored as ``site=<name>/<file>``, each with a header line.

    Returns one row per line: site, the seven typed export columns, the ``line`` itself and whether
    it is ``readable``. Quote marks mean nothing, spaces are kept and an empty field is NULL. A line is
    unreadable without exactly seven fields, without a job id or state, if ``ncpus`` or a given
    ``elapsedraw`` is no integer, or if neither time can be read.
    """
    names = SLURM_EXPORT_SCHEMA.fieldNames()
    lines = (spark.read.schema("value string, site string").text(path)
             .where(F.lower("value") != "|".join(names)))
    fields = F.split("value", r"\|", -1)
    text = {n: F.nullif(F.get(fields, i), F.lit("")) for i, n in enumerate(names)}

    def is_integer(n: str) -> Column:
        return F.coalesce(text[n].rlike(INTEGER_PATTERN) & text[n].try_cast("bigint").isNotNull(), F.lit(False))

    has_time = F.when(text["elapsedraw"].isNull(), slurm_elapsed_seconds(text["elapsed"]).isNotNull()) \
        .otherwise(is_integer("elapsedraw"))
    readable = ((F.size(fields) == len(names)) & text["jobid"].isNotNull() & text["state"].isNotNull()
                & is_integer("ncpus") & has_time)
    return lines.select("site", *[text[f.name].try_cast(f.dataType).alias(f.name) for f in SLURM_EXPORT_SCHEMA],
                        F.col("value").alias("line"), readable.alias("readable"))


def write_slurm_export(export: DataFrame, path: str) -> None:
    """Writes Slurm rows (with ``site``) as one pipe-delimited file with a header for each site,
    line breaks as spaces."""
    names = SLURM_EXPORT_SCHEMA.fieldNames()
    fields = [F.coalesce(F.regexp_replace(F.col(n).cast("string"), "[\r\n]", " "), F.lit("")) for n in names]
    header = export.select("site").distinct().select("site", F.lit(0).alias("place"), F.lit("|".join(names)).alias("value"))
    lines = header.union(export.select("site", F.lit(1), F.concat_ws("|", *fields)))
    lines.repartition("site").sortWithinPartitions("site", "place").drop("place").write.partitionBy("site").text(path)


def write_jobs(jobs: DataFrame, path: str) -> None:
    """Writes the job table as Parquet partitioned by year/month/day at ``path``, in place of an
    earlier one.

    Rows are rebalanced on the date columns first: adaptive execution then merges small days
    into few files and splits a very busy day over several tasks (skew handling of
    ``REBALANCE``), so file sizes follow the data instead of the number of input splits.
    """
    days = jobs.hint("rebalance", *PARTITION_COLUMNS).write.partitionBy(*PARTITION_COLUMNS)
    replace_table(jobs.sparkSession, path, days.parquet)


def read_jobs(spark: SparkSession, path: str, where=None) -> DataFrame:
    """Reads a written job table in its column order; ``where`` is pushed to the scan and
    prunes date partitions when it names year, month or day."""
    df = spark.read.parquet(path)
    if where is not None:
        df = df.where(where)
    return df.select(*JOB_COLUMN_NAMES)
