"""Reports jobs that started but have not ended within the wall time they asked for.

A job comes down to its first start and its first end. Each batch sums up its lines that way, adds
what earlier batches remember of jobs, and writes the jobs that changed. When files have landed past
the moment at which an end should have shown, the job is reported. Then, as after an end, only a mark
stays, so that lines delivered again change nothing; it is no longer read when no more files of that
time are expected.

Lines must stream in by landing time; how they are split into batches makes no difference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from jobcost.functions import parsing as P
from jobcost.sources.replace import path_exists
from jobcost.streaming.jobs import _per_batch_sink, _trigger, landed_stream

HOUR = 3_600_000_000
# How long after its due time a job's end may still land.
GRACE = 48 * HOUR
# How long a finished job is remembered, so that no line of it that lands again counts as new.
REMEMBERED = 60 * 24 * HOUR
ENDS = ("E", "D", "A")
# Seconds beyond this are no date; they are cut to it, so that times in microseconds fit a long.
FARTHEST = 4_000_000_000_000

REPORT = ("site string, job_id string, user string, started_at timestamp, limit_secs long, due_at timestamp, "
          "reported_at timestamp")
# What is remembered of a job, times in microseconds: its first start (the least one by these fields), when
# its first end landed, until when the row counts, and up to when files had landed.
JOB = ("site string, job_id string, start struct<landed: long, before: long, limit_before: long, no_user: boolean, user: string>, "
       "ended long, reported boolean, reported_at long, expires long, clock long, batch long")


def job_events(lines: DataFrame) -> DataFrame:
    """Each job of some accounting lines: (site, job_id, start, ended, latest), with its first start that
    has a limit, the landing time of its first end, and that of its last line of either kind."""
    is_end = F.col("col1").isin(*ENDS)
    kept = lines.where(F.col("col2").isNotNull() & (is_end | (F.col("col1") == "S"))).select(
        "site", F.col("col2").alias("job_id"), F.unix_micros("landed_at").alias("landed"), is_end.alias("is_end"),
        F.when(~is_end, F.col("col3")).alias("detail"))
    a = F.col("attrs")
    events = P.with_attribute_map(kept, "detail").select(
        "site", "job_id", "landed", "is_end", P.parse_int(a["start"]).alias("started"),
        P.clock_seconds(a["resource_list_walltime"]).alias("limit_secs"), a["user"].alias("user")).where(
        "is_end or (started is not null and limit_secs > 0)")
    # Of starts that landed together, the latest one counts, then the highest limit.
    start = F.struct("landed", (-F.greatest("started", F.lit(-FARTHEST))).alias("before"), (-F.col("limit_secs")).alias("limit_before"),
                     F.col("user").isNull().alias("no_user"), "user")
    return events.groupBy("site", "job_id").agg(
        F.min(F.when(~F.col("is_end"), start)).alias("start"), F.min(F.when(F.col("is_end"), F.col("landed"))).alias("ended"),
        F.max("landed").alias("latest"))


def follow_jobs(events: DataFrame, known: DataFrame | None, clock: int) -> DataFrame:
    """The jobs that changed now that files have landed up to ``clock``, as in ``JOB``, from new ``events``
    and what is ``known`` of jobs."""
    if known is not None:
        both = events.unionByName(known.select("site", "job_id", "start", "ended"), allowMissingColumns=True)
        events = both.groupBy("site", "job_id").agg(*[F.min(c).alias(c) for c in ("start", "ended")], F.max("latest").alias("latest"))
    farthest = F.lit(FARTHEST)
    due = F.least(-F.col("start.before"), farthest) + F.least(-F.col("start.limit_before"), farthest)
    jobs = events.withColumn("reported_at", F.when(F.col("start").isNotNull(), F.greatest(due * 1_000_000 + GRACE, F.col("start.landed"))))
    has_ended = F.col("ended").isNotNull() & (F.col("start").isNull() | (F.col("ended") <= F.col("reported_at")))
    jobs = jobs.withColumn("has_ended", has_ended).withColumn("reported", ~F.col("has_ended") & (F.col("reported_at") < clock))
    # A mark outlives the rows with the job's start, which count until it would be reported.
    mark = F.greatest(F.greatest("ended", "latest", F.when(F.col("reported"), F.lit(clock))) + REMEMBERED, "reported_at")
    return jobs.where(F.col("latest").isNotNull() | F.col("reported")).select(
        "site", "job_id", F.when(~F.col("has_ended"), F.col("start")).alias("start"),
        F.when(F.col("reported"), F.col("reported_at")).otherwise(F.col("ended")).alias("ended"), "reported", "reported_at",
        F.when(F.col("has_ended") | F.col("reported"), mark).otherwise(F.col("reported_at")).alias("expires"),
        F.lit(clock).cast("long").alias("clock"))


def reports(jobs: DataFrame) -> DataFrame:
    """The reported ones of ``jobs`` as rows of ``REPORT``."""
    started, limit = -F.col("start.before"), -F.col("start.limit_before")
    return jobs.where("reported").select(
        "site", "job_id", "start.user", F.timestamp_seconds(started).alias("started_at"), limit.alias("limit_secs"),
        F.timestamp_seconds(started + limit).alias("due_at"), F.timestamp_micros("reported_at").alias("reported_at"))


def report_overdue_jobs(spark: SparkSession, landing: str, out: str, checkpoint: str, available_now: bool = True,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Appends each overdue job once to ``out`` while accounting files land: (site, job_id, user,
    started_at, limit_secs, due_at, reported_at). ``checkpoint`` holds the stream's progress and the
    jobs that it remembers."""
    remembered = f"{checkpoint}/jobs"
    remember, write = _per_batch_sink(remembered), _per_batch_sink(out)

    def follow(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        clock = batch.agg(F.max(F.unix_micros("landed_at"))).first()[0]
        if clock is None:
            return
        known = None
        if path_exists(session, remembered):
            earlier = session.read.schema(JOB).parquet(remembered).where(F.col("batch") < batch_id)
            landed = earlier.agg(F.max("clock")).first()[0]
            known = earlier.where(F.col("expires") >= landed) if landed is not None else None
        remember(follow_jobs(job_events(batch), known, clock), batch_id)
        write(reports(session.read.schema(JOB).parquet(remembered).where(F.col("batch") == batch_id)), batch_id)

    lines = landed_stream(spark, landing, max_files_per_trigger)
    return _trigger(lines.writeStream.option("checkpointLocation", f"{checkpoint}/stream").foreachBatch(follow), available_now).start()


def read_overdue_jobs(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(REPORT).parquet(out).drop("batch")
