"""Matches submitted jobs with their starts while both stream in, to show how long they waited."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from jobcost.functions import parsing as P
from jobcost.streaming.jobs import _per_batch_sink, _trigger, landed_stream

REQUEST_SCHEMA = "site string, job_id string, requested_at timestamp, user string, queue string, nodes string, mem string, walltime string"
WAIT_SCHEMA = ("site string, job_id string, user string, queue string, requested_at timestamp, started_at timestamp, "
               "wait_secs long")
LONGEST_WAIT_DAYS = 14
LATEST_LANDING_DAYS = 30
# A line lands after the start that it tells of, but for clocks that differ by up to this.
CLOCK_DAYS = 1


def started_jobs(lines: DataFrame) -> DataFrame:
    """Start times in accounting lines: (site, job_id, started_at, landed_at)."""
    starts = P.with_attribute_map(lines.where("col1 = 'S' and col2 is not null"), "col3")
    return starts.select("site", F.col("col2").alias("job_id"), "landed_at",
                         F.timestamp_seconds(P.parse_int(F.col("attrs")["start"])).alias("started_at")).where(
        F.expr(f"landed_at <= started_at + interval {LATEST_LANDING_DAYS} days"))


def match_starts(requests: DataFrame, starts: DataFrame) -> DataFrame:
    """Each request with the starts of its job that follow within the longest wait.

    The last two conditions follow from the others. They relate the two event times, which lets a
    stream drop requests and starts that nothing can match any more.
    """
    r, s = requests.alias("r"), starts.alias("s")
    matches = F.expr(f"""
        r.site = s.site and r.job_id = s.job_id and s.started_at >= r.requested_at
        and s.started_at <= r.requested_at + interval {LONGEST_WAIT_DAYS} days
        and s.landed_at <= r.requested_at + interval {LONGEST_WAIT_DAYS + LATEST_LANDING_DAYS} days
        and s.landed_at >= r.requested_at - interval {CLOCK_DAYS} days""")
    wait = F.floor((F.unix_micros("s.started_at") - F.unix_micros("r.requested_at")) / 1_000_000)
    return r.join(s, matches).select("r.site", "r.job_id", "r.user", "r.queue", "r.requested_at", "s.started_at",
                                     wait.alias("wait_secs"))


def match_requests_to_starts(spark: SparkSession, requests: str, landing: str, out: str, checkpoint: str,
                             available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Appends a row to ``out`` as soon as a request and a start of its job have both arrived, whichever
    stream is ahead. ``requests`` is a folder of request files by request time."""
    reader = spark.readStream.schema(REQUEST_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    asked = reader.parquet(requests).withWatermark("requested_at", "1 millisecond")
    lines = landed_stream(spark, landing, max_files_per_trigger).withWatermark("landed_at", "1 millisecond")
    w = match_starts(asked, started_jobs(lines)).writeStream.option("checkpointLocation", checkpoint)
    return _trigger(w.foreachBatch(_per_batch_sink(out)), available_now).start()


def read_waits(spark: SparkSession, out: str) -> DataFrame:
    """The waits found so far; requests and lines that came more than once count once."""
    return spark.read.schema(WAIT_SCHEMA).parquet(out).drop("batch").distinct()
