"""Overdue jobs and waiting times from streams, against plain versions over the whole input."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from jobcost.schemas import ACCT_LOG_SCHEMA
from jobcost.streaming import overdue, waits

START = dt.datetime(2026, 1, 1)
ACCT = ACCT_LOG_SCHEMA


def seconds(t):
    return int((t - dt.datetime(1970, 1, 1)).total_seconds())


@pytest.fixture(scope="module")
def lines():
    """Made-up log lines by landing time: some jobs never end, some ends land late, lines repeat."""
    rng, rows = random.Random(6), []
    for j in range(150):
        began = START + dt.timedelta(hours=rng.randint(0, 40 * 24))
        limit = rng.choice([1, 10, 100])
        for k in range(rng.choice([1, 1, 2])):
            landed = began + dt.timedelta(days=rng.choice([0, 1, 1, 6]), hours=k)
            detail = rng.choice([f"user=u{j % 7} start={seconds(began)} Resource_List.walltime={limit}:00:00",
                                 f"user=u{j % 7} start={seconds(began) + 60} Resource_List.walltime={limit}:00:00",
                                 f"start={seconds(began)}", f"start=soon Resource_List.walltime={limit}:00:00"])
            rows += [("s", "f", landed, "", "S", f"{j}", detail)] * rng.choice([1, 1, 2])
        if rng.random() < 0.7:
            ended = began + dt.timedelta(hours=rng.choice([0, limit, limit + 47, limit + 49, limit + 200]))
            rows.append(("s", "f", ended, "", rng.choice("EDA"), f"{j}", "x=1"))
        rows.append(("s", "f", began, "", "Q", f"{j}", "queue=q"))
    return sorted(rows, key=lambda r: r[2])


def expected_reports(lines):
    last, found = max(r[2] for r in lines), set()
    for job in {r[5] for r in lines}:
        starts = []
        for *_, landed, _, kind, own, detail in lines:
            attrs = dict(t.split("=") for t in detail.split())
            if own == job and kind == "S" and attrs["start"].isdigit() and "Resource_List.walltime" in attrs:
                limit = int(attrs["Resource_List.walltime"].split(":")[0]) * 3600
                starts.append((landed, -int(attrs["start"]), -limit, attrs["user"]))
        if starts:
            landed, began, limit, user = min(starts)
            due = dt.datetime(1970, 1, 1) + dt.timedelta(seconds=-began - limit)
            reported = max(due + dt.timedelta(hours=48), landed)
            ended = any(r[5] == job and r[4] in "EDA" and r[2] <= reported for r in lines)
            if not ended and last > reported:
                found.add(("s", job, user, due + dt.timedelta(seconds=limit), -limit, due, reported))
    return found


def land(spark, folder, rows, schema, part):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/part={part:04d}")


@pytest.mark.parametrize("parts,stops", [(1, 1), (7, 2), (23, 3)])
def test_overdue_jobs_whatever_the_batches(spark, scratch, lines, parts, stops):
    size = -(-len(lines) // parts)
    for stop in range(stops):    # each stop lands more files and starts the stream again
        for part in range(parts * stop // stops, parts * (stop + 1) // stops):
            land(spark, f"{scratch}/in", lines[part * size:(part + 1) * size], ACCT, part)
        overdue.report_overdue_jobs(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck", max_files_per_trigger=4).awaitTermination()
    rows = [tuple(r) for r in overdue.read_overdue_jobs(spark, f"{scratch}/out").collect()]
    want = expected_reports(lines)
    assert len(rows) == len(set(rows)) and set(rows) == want and len(want) > 10


def test_ended_jobs_with_long_limits_and_starts_beyond_any_date(spark, scratch):
    def line(day, kind, job, detail=""):    # made-up lines
        return "s", "f", START + dt.timedelta(days=day), "", kind, job, detail

    began = f"start={seconds(START)} Resource_List.walltime="
    days = [[line(0, "S", "ended", began + "2400:00:00"), line(0, "S", "open", began + "2400:00:00"),
             line(0, "S", "never due", f"start={10 ** 17} Resource_List.walltime=1:00:00")],
            [line(1, "E", "ended")], [line(90, "Q", "other")], [line(103, "Q", "other")], [line(110, "Q", "other")]]
    for part, rows in enumerate(days):
        land(spark, f"{scratch}/in", rows, ACCT, part)
    overdue.report_overdue_jobs(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck", max_files_per_trigger=1).awaitTermination()
    assert [r.job_id for r in overdue.read_overdue_jobs(spark, f"{scratch}/out").collect()] == ["open"]


@pytest.mark.parametrize("ahead", ["requests", "starts"])
def test_waits_equal_the_batch_join_whichever_stream_is_ahead(spark, scratch, lines, ahead):
    rng = random.Random(8)
    began = {r[5]: r[2] for r in lines if r[4] == "Q"}
    requests = sorted((("s", j, t - dt.timedelta(hours=rng.choice([0, 5, 14 * 24, 14 * 24 + 1, -1]), microseconds=5), f"u{j}", None,
                        None, "1gb", "1") for j, t in began.items() for _ in range(rng.choice([1, 2]))), key=lambda r: r[2])
    r, s = spark.createDataFrame(requests, waits.REQUEST_SCHEMA), spark.createDataFrame(lines, ACCT)
    want = waits.match_starts(r, waits.started_jobs(s)).distinct()
    sides = {"requests": (requests, waits.REQUEST_SCHEMA), "starts": (lines, ACCT)}
    order = [ahead, *(side for side in sides if side != ahead)]
    for part in range(3):
        for side in order if part else order[:1]:
            rows, schema = sides[side]
            size = -(-len(rows) // 3)
            todo = [part] if side == ahead else [[], [0], [1, 2]][part]
            for p in todo:
                land(spark, f"{scratch}/{side}", rows[p * size:(p + 1) * size], schema, p)
        if part:
            waits.match_requests_to_starts(spark, f"{scratch}/requests", f"{scratch}/starts", f"{scratch}/out", f"{scratch}/ck",
                                           max_files_per_trigger=1).awaitTermination()
    got = waits.read_waits(spark, f"{scratch}/out")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0 and want.count() > 20
    assert got.where(F.col("wait_secs") < 0).count() == 0
