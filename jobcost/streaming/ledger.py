"""Loads accounting text files as they land into a job and an estimate table, and keeps a ledger
of what each delivery brought.

A batch writes its jobs, then their estimates, then its part of the ledger. A batch repeated
after a failure finds its ledger part finished and does nothing, or writes its own folders
again. Which files were loaded before is read from the ledger of earlier batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from jobcost.operators import matching as M
from jobcost.operators.helpers import bounded_broadcast
from jobcost.operators.normalize import normalize_torque
from jobcost.schemas import JOB_SCHEMA_DDL
from jobcost.sources.logs import read_delivered_logs
from jobcost.sources.replace import path_exists
from jobcost.streaming.ingest import append_jobs

DELIVERY = ["site", "log_file", "landed_at"]
LEDGER_SCHEMA = ("site string, log_file string, landed_at timestamp, status string, lines bigint, "
                 "jobs bigint, priced bigint, cost decimal(28,2)")


def read_ledger(spark: SparkSession, root: str) -> DataFrame:
    """One row per delivery: loaded or repeat, its lines, and the jobs and cost it added."""
    return spark.read.schema(f"{LEDGER_SCHEMA}, batch bigint").parquet(f"{root}/ledger").drop("batch")


def delivery_status(deliveries: DataFrame, loaded: DataFrame | None) -> DataFrame:
    """Adds ``status``: the first delivery of each file is 'loaded', unless an earlier batch
    ``loaded`` one; all others are 'repeat'."""
    # Structs with equal fields are equal, also where a field is NULL.
    file = F.struct("site", "log_file")
    first = deliveries.groupBy(file.alias("file")).agg(F.min(F.struct("landed_at")).alias("first"))
    if loaded is not None:
        first = first.join(loaded.select(file.alias("file")).distinct(), "file", "left_anti")
    found = deliveries.withColumn("file", file).join(first, "file", "left")
    is_first = F.coalesce(F.struct("landed_at") == F.col("first"), F.lit(False))
    return found.select(*deliveries.columns, F.when(is_first, "loaded").otherwise("repeat").alias("status"))


def load_landed_text(spark: SparkSession, landing: str, root: str, catalog: DataFrame, region: str,
                     available_now: bool = True) -> StreamingQuery:
    """Starts the load of log text stored by delivery below ``landing`` into ``root``, where it
    writes jobs (by date), estimates, the ledger and the stream's checkpoint."""
    delivery = F.struct(*DELIVERY).alias("delivery")

    def load(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        ledger = f"{root}/ledger/batch={batch_id}"
        if path_exists(session, f"{ledger}/_SUCCESS"):
            return
        loaded = None
        if path_exists(session, f"{root}/ledger"):
            loaded = (session.read.schema(f"{LEDGER_SCHEMA}, batch bigint").parquet(f"{root}/ledger")
                      .where((F.col("batch") < batch_id) & (F.col("status") == "loaded")))
        # Kept, so that the text is read once for all uses of the counts. The few deliveries are sent to the
        # lines, which are not shuffled to find those of new files.
        deliveries = batch.groupBy(*DELIVERY).agg(F.count("*").alias("lines")).persist()
        status = delivery_status(deliveries, loaded).select("*", delivery)
        new = bounded_broadcast(status.where(F.col("status") == "loaded").select("delivery"))
        lines = batch.select("*", delivery).join(new, "delivery", "left_semi")
        append_jobs(normalize_torque(lines, keep=("log_file", "landed_at")), f"{root}/jobs", batch_id)
        jobs = (session.read.schema(f"{JOB_SCHEMA_DDL}, log_file string, landed_at timestamp, batch bigint")
                .parquet(f"{root}/jobs").where(F.col("batch") == batch_id).drop("batch"))
        estimates = f"{root}/estimates/batch={batch_id}"
        M.estimate_costs(jobs, catalog, region).write.mode("overwrite").parquet(estimates)
        added = jobs.groupBy(delivery).agg(F.count("*").alias("jobs"))
        priced = session.read.parquet(estimates).groupBy(delivery).agg(
            F.count("*").alias("priced"), F.sum("job_cost").alias("cost"))
        (status.join(added, "delivery", "left").join(priced, "delivery", "left").fillna(0, ["jobs", "priced"])
         .select(*DELIVERY, "status", "lines", "jobs", "priced",
                 F.coalesce("cost", F.lit(0)).cast("decimal(28,2)").alias("cost"))
         .write.mode("overwrite").parquet(ledger))
        deliveries.unpersist()

    writer = (read_delivered_logs(spark, landing, stream=True).writeStream
              .option("checkpointLocation", f"{root}/checkpoint").foreachBatch(load))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()
