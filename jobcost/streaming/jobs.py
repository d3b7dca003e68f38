"""Streams over landed accounting files and the incrementally loaded job table.

* ``estimate_new_jobs`` prices job rows as they are written (stateless, file sink).
* ``user_spend`` keeps running totals per (site, user) as Spark streaming state.
* ``hourly_cost_windows`` sums cost into hourly end-time windows; rows landing over 48
  hours after their window are dropped.
* ``dedupe_records`` drops copies of a line that land within 3 days of its last emitted copy.

Sinks with exactly-once guarantees: the parquet file sink, or ``foreachBatch`` writing one
folder per batch id (a replayed batch overwrites its own folder).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from jobcost.operators import matching as M
from jobcost.operators.helpers import first_per_key
from jobcost.operators.normalize import normalize_torque
from jobcost.schemas import ACCT_LOG_SCHEMA
from jobcost.sources.replace import path_exists
from jobcost.streaming.ingest import job_table_stream

DEDUPE_WINDOW = dt.timedelta(days=3)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")


def landed_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(ACCT_LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing).select(*ACCT_LOG_SCHEMA.fieldNames())


def estimate_new_jobs(spark: SparkSession, table: str, catalog: DataFrame, region: str,
                      out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Prices each job row written to the incrementally loaded ``table`` against ``catalog``
    (fixed for the run) and appends the estimates to the Parquet table at ``out``."""
    priced = M.estimate_costs(job_table_stream(spark, table), catalog, region)
    w = (priced.writeStream.format("parquet").option("path", out)
         .option("checkpointLocation", checkpoint).outputMode("append"))
    return _trigger(w, available_now).start()


def _per_batch_sink(out: str):
    """Writes each batch's rows to ``out/batch=<id>``. A batch replayed after a failure skips a
    folder it already completed and otherwise rewrites only its own unfinished folder."""
    def write(df: DataFrame, batch_id: int) -> None:
        target = f"{out}/batch={batch_id}"
        if not path_exists(df.sparkSession, f"{target}/_SUCCESS"):
            df.write.mode("overwrite").parquet(target)
    return write


def latest_totals(spark: SparkSession, out: str, keys: list[str], cols: list[str]) -> DataFrame:
    """The last emitted row of each key from a per-batch update sink."""
    rows = spark.read.parquet(out)
    return first_per_key(rows, keys, [-F.col("batch")], cols)


def user_spend(spark: SparkSession, table: str, catalog: DataFrame, region: str, out: str,
               checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Running priced-job count and cost per (site, user) over the incrementally loaded job
    table; updated totals are emitted after each batch into ``out/batch=<id>``."""
    priced = M.estimate_costs(job_table_stream(spark, table), catalog, region)
    totals = priced.groupBy("site", "user").agg(
        F.count(F.lit(1)).alias("jobs"),
        F.coalesce(F.sum("job_cost"), F.lit(0)).cast("decimal(28,2)").alias("cost"))
    w = (totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
         .foreachBatch(_per_batch_sink(out)))
    return _trigger(w, available_now).start()


def hourly_cost_windows(spark: SparkSession, landing: str, catalog: DataFrame, region: str,
                        out: str, checkpoint: str, available_now: bool = True,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Estimated cost in hourly windows of job end time per site, as landed files stream in.

    A row counts only if it lands at most 48 hours after its window ends. That depends on the
    row alone, so no state is kept: each batch writes its own sums to ``out/batch=<id>``, and
    ``window_totals`` adds them up.
    """
    def sums(batch: DataFrame, batch_id: int) -> None:
        priced = M.estimate_costs(normalize_torque(batch, keep=("landed_at",)), catalog, region)
        start = F.floor(F.col("end_time") / 3600) * 3600
        closes = (start + 49 * 3600) * 1_000_000
        write(priced.where(F.col("job_cost").isNotNull() & (F.unix_micros("landed_at") <= closes))
              .groupBy("site", F.timestamp_seconds(start).alias("window_start"))
              .agg(F.count("*").alias("jobs"), F.sum("job_cost").cast("decimal(28,2)").alias("cost")),
              batch_id)

    write = _per_batch_sink(out)
    w = (landed_stream(spark, landing, max_files_per_trigger).writeStream
         .option("checkpointLocation", checkpoint).foreachBatch(sums))
    return _trigger(w, available_now).start()


def window_totals(spark: SparkSession, out: str) -> DataFrame:
    """Totals per (site, window_start) over all batches of the hourly window stream."""
    return spark.read.parquet(out).groupBy("site", "window_start").agg(
        F.sum("jobs").alias("jobs"), F.sum("cost").cast("decimal(28,2)").alias("cost"))


def emitted_times(times: Column, last: Column) -> Column:
    """Those of the ascending ``times`` that lie over 3 days after the one emitted before;
    ``last`` is the latest of earlier batches, or NULL."""
    none = F.array().cast("array<timestamp>")
    return F.aggregate(
        times, F.struct(last.alias("last"), none.alias("kept")),
        lambda done, t: F.when(
            done["last"].isNull() | (t > done["last"] + DEDUPE_WINDOW),
            F.struct(t.alias("last"), F.concat(done["kept"], F.array(t)).alias("kept"))).otherwise(done),
        lambda done: done["kept"])


def dedupe_records(spark: SparkSession, landing: str, out: str, checkpoint: str,
                   available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Emits accounting rows as they land, dropping copies of a line (equal site and four
    fields) that land within 3 days of the line's last emitted copy; equal landing times are
    one emission.

    Each batch writes to ``out/batch=<id>``. What earlier batches wrote is all the state there
    is, and only rows from 3 days before the batch's first landing on are read from it. A copy
    that arrives after one with a later landing time counts as a copy of that one.
    """
    fields = ("site", "col0", "col1", "col2", "col3")
    line = F.md5(F.to_json(F.struct(*fields)))
    schema = StructType([*ACCT_LOG_SCHEMA.fields, StructField("batch", LongType())])

    def emit(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        keyed = batch.withColumn("line", line)
        times = keyed.groupBy("line").agg(F.array_sort(F.collect_set("landed_at")).alias("times"))
        first = batch.agg(F.min("landed_at")).first()[0]
        if path_exists(session, out) and first is not None:
            before = session.read.schema(schema).parquet(out).where(
                (F.col("batch") < batch_id) & (F.col("landed_at") >= F.lit(first - DEDUPE_WINDOW)))
            known = before.groupBy(line.alias("line")).agg(F.max("landed_at").alias("last"))
            times = times.join(known, "line", "left")
        else:
            times = times.withColumn("last", F.lit(None).cast("timestamp"))
        kept = times.select("line", F.explode(emitted_times(F.col("times"), F.col("last"))).alias("landed_at"))
        rows = keyed.join(kept, ["line", "landed_at"])
        write(first_per_key(rows, ["line", "landed_at"], [F.col("log_file")]).select(*batch.columns), batch_id)

    write = _per_batch_sink(out)
    w = (landed_stream(spark, landing, max_files_per_trigger).writeStream
         .option("checkpointLocation", checkpoint).foreachBatch(emit))
    return _trigger(w, available_now).start()
