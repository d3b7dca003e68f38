"""Incremental normalisation of accounting files as they land.

Landed files are read with a file stream source (in arrival order). Each micro-batch keeps
only the first delivery of every file (site, log_file): rows carrying the earliest
``landed_at`` seen for that file. A small registry of (site, log_file, first landing), written
one folder per batch, is the cross-batch state. The batch's jobs are written to
``<table>/year=/month=/day=/batch=<id>``, so a filter on dates skips whole folders.

Exactly once: a replayed batch (after a failure) replaces its own folders, and the registry read
for batch N holds only batches before N, so a replay makes the same decisions. Files appear in
the table only when all of the batch is written. The stream's checkpoint records which files were read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from jobcost.operators.normalize import normalize_torque
from jobcost.schemas import ACCT_LOG_SCHEMA, JOB_COLUMN_NAMES, JOB_SCHEMA_DDL, PARTITION_COLUMNS
from jobcost.sources.logs import read_delivered_logs
from jobcost.sources.replace import path_exists


def first_delivery_rows(spark: SparkSession, batch: DataFrame, registry: str, batch_id: int) -> tuple:
    """The batch rows that belong to first deliveries, and the registry rows to add."""
    seen = None
    if path_exists(spark, registry):
        seen = (spark.read.parquet(registry).where(F.col("batch") < batch_id)
                .select("site", "log_file", "first_landed"))
    in_batch = batch.groupBy("site", "log_file").agg(F.min("landed_at").alias("batch_first"))
    if seen is not None:
        known = in_batch.join(seen, ["site", "log_file"], "left")
    else:
        known = in_batch.withColumn("first_landed", F.lit(None).cast("timestamp"))
    decided = known.select("site", "log_file", F.coalesce("first_landed", "batch_first").alias("keep_at"),
                           F.col("first_landed").isNull().alias("is_new"))
    rows = batch.join(decided, ["site", "log_file"]).where(F.col("landed_at") == F.col("keep_at"))
    new_files = decided.where("is_new").select("site", "log_file",
                                               F.col("keep_at").alias("first_landed"))
    return rows.select(*batch.columns), new_files


def append_jobs(jobs: DataFrame, table: str, batch_id: int) -> None:
    """Adds a batch's jobs to the date-partitioned table; written again, they replace themselves."""
    (jobs.withColumn("batch", F.lit(batch_id).cast("bigint")).hint("rebalance", *PARTITION_COLUMNS)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*PARTITION_COLUMNS, "batch").parquet(table))


def ingest_batch(spark: SparkSession, batch: DataFrame, batch_id: int, table: str, registry: str) -> None:
    """Processes one micro-batch of landed rows (see the module docstring)."""
    reg_out = f"{registry}/batch={batch_id}"
    if path_exists(spark, f"{reg_out}/_SUCCESS"):
        return
    rows, new_files = first_delivery_rows(spark, batch, registry, batch_id)
    append_jobs(normalize_torque(rows), table, batch_id)
    new_files.write.mode("overwrite").parquet(reg_out)


def ingest_new_log_files(spark: SparkSession, landing: str, table: str, state: str,
                         max_files_per_trigger: int | None = None,
                         available_now: bool = True, text: bool = False) -> StreamingQuery:
    """Starts the incremental load of ``landing`` (Parquet files with the accounting-log schema,
    or with ``text`` log files stored by delivery) into the job table at ``table``. ``state`` holds the stream checkpoint and file registry.

    With ``available_now`` the query processes what has landed and stops; rerunning it later
    picks up only new files.
    """
    reader = spark.readStream.schema(ACCT_LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    src = read_delivered_logs(spark, landing, stream=True) if text else reader.parquet(landing)
    registry = f"{state}/files"
    writer = (src.writeStream.option("checkpointLocation", f"{state}/checkpoint")
              .foreachBatch(lambda df, bid: ingest_batch(spark, df, bid, table, registry)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_job_table(spark: SparkSession, table: str) -> DataFrame:
    """The incrementally loaded job table, in job-table column order."""
    return spark.read.schema(f"{JOB_SCHEMA_DDL}, batch bigint").parquet(table).select(*JOB_COLUMN_NAMES)


def job_table_stream(spark: SparkSession, table: str) -> DataFrame:
    """The incrementally loaded job table as a stream of newly written job rows."""
    schema = f"{JOB_SCHEMA_DDL}, batch bigint"
    return (spark.readStream.schema(schema).option("basePath", table).parquet(table)
            .select(*JOB_COLUMN_NAMES))
