"""Incremental ingest and streams on small landing folders built here (rows made up)."""

import datetime as dt
from decimal import Decimal

from jobcost.operators.normalize import normalize_torque
from jobcost.plans.workflows import first_deliveries
from jobcost.schemas import ACCT_LOG_SCHEMA
from jobcost.streaming import ingest as I
from jobcost.streaming import jobs as J

T0 = dt.datetime(2026, 1, 2, 1, 0, 0)


def _line(site, file, landed, seq, detail="user=u Resource_List.nodect=1 Resource_List.nodes=1:ppn=2 resources_used.walltime=01:00:00"):
    return (site, file, landed, "01/01/2026 10:00:00", "E", f"{seq}.srv", detail)


def _land(spark, path, rows):
    spark.createDataFrame(rows, ACCT_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(path)


def test_ingest_keeps_first_delivery_across_restarts(spark, scratch):
    landing, table, state = f"{scratch}/landing", f"{scratch}/jobs", f"{scratch}/state"
    first = [_line("a", "20260101", T0, 1), _line("a", "20260101", T0, 1), _line("a", "20260101", T0, 2)]
    again = [_line("a", "20260101", T0 + dt.timedelta(days=7), 1)]   # a redelivery a week later
    other = [_line("b", "20260101", T0 + dt.timedelta(days=8), 3)]
    _land(spark, landing, first)
    I.ingest_new_log_files(spark, landing, table, state).awaitTermination()
    _land(spark, landing, again + other)
    I.ingest_new_log_files(spark, landing, table, state).awaitTermination()
    I.ingest_new_log_files(spark, landing, table, state).awaitTermination()   # nothing new
    got = I.read_job_table(spark, table)
    everything = spark.createDataFrame(first + again + other, ACCT_LOG_SCHEMA)
    expected = normalize_torque(first_deliveries(everything))
    assert got.count() == 4
    assert got.drop("attrs").exceptAll(expected.drop("attrs")).count() == 0


def test_dedupe_drops_copies_within_three_days(spark, scratch):
    landing, out, ck = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ck"
    day = dt.timedelta(days=1)
    batches = [
        [_line("a", "f1", T0, 1), _line("a", "f1", T0, 1)],          # equal landing: one emission
        [_line("a", "f2", T0 + 2 * day, 1)],                          # within 3 days: dropped
        [_line("a", "f3", T0 + 4 * day, 1)],                          # 4 days after last emitted: emitted
        [_line("a", "f4", T0 + 6 * day, 1)],                          # 2 days after that: dropped
        [_line("a", "f5", T0 + 9 * day + dt.timedelta(seconds=1), 1)],  # over 3 days: emitted
    ]
    for b in batches:
        _land(spark, landing, b)
        J.dedupe_records(spark, landing, out, ck).awaitTermination()
    files = sorted(r["log_file"] for r in spark.read.parquet(out).collect())
    assert files == ["f1", "f3", "f5"]


def test_hourly_windows_drop_late_rows(spark, scratch):
    landing, out, ck = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ck"
    end = int(dt.datetime(2026, 1, 1, 10, 30, tzinfo=dt.timezone.utc).timestamp())
    detail = (f"user=u end={end} Resource_List.nodect=1 Resource_List.nodes=1:ppn=2 "
              "resources_used.walltime=01:00:00")
    window_end = dt.datetime(2026, 1, 1, 11, 0)
    on_time = [_line("a", "f1", window_end + dt.timedelta(hours=47), 1, detail)]
    late = [_line("a", "f2", window_end + dt.timedelta(hours=49), 2, detail)]
    same_time = [_line("a", "f3", window_end + dt.timedelta(hours=47), 3, detail)]
    earlier = [_line("a", "f4", window_end + dt.timedelta(hours=1), 4, detail)]
    cat = spark.createDataFrame([(50, 0, "c5.large", 8, Decimal("1"), Decimal("1"), 4)],
                                "discount bigint, gpu bigint, instancetype string, memory bigint, "
                                "ondemandprice decimal(12,5), spotprice decimal(12,5), vcpu bigint")
    for b in (on_time, late, same_time, earlier):
        _land(spark, landing, b)
        J.hourly_cost_windows(spark, landing, cat, "r", out, ck).awaitTermination()
    rows = J.window_totals(spark, out).collect()
    assert [(r["jobs"], str(r["cost"])) for r in rows] == [(3, "3.00")]
    assert rows[0]["window_start"] == dt.datetime(2026, 1, 1, 10, 0)


def test_dedupe_emits_new_lines_that_land_at_the_same_or_an_earlier_time(spark, scratch):
    landing, out, ck = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ck"
    for name, n, at in (("f1", 1, T0), ("f2", 2, T0), ("f3", 3, T0 - dt.timedelta(hours=1)), ("f4", 1, T0)):
        _land(spark, landing, [_line("a", name, at, n)])
        J.dedupe_records(spark, landing, out, ck).awaitTermination()
    assert sorted(r["log_file"] for r in spark.read.parquet(out).collect()) == ["f1", "f2", "f3"]


def test_spend_per_user_goes_on_after_a_restart(spark, scratch):
    landing, table, out = f"{scratch}/landing", f"{scratch}/jobs", f"{scratch}/spend"
    catalog = spark.createDataFrame(
        [("c1.large", 4, 8, 0, Decimal("2"), Decimal("0.5"), Decimal("75"))],
        "instancetype string, vcpu int, memory int, gpu int, ondemandprice decimal(12,5), spotprice decimal(12,5), discount decimal(5,2)")

    def detail(user, hours, cpus=2):
        return (f"user={user} Resource_List.nodect=1 Resource_List.nodes=1:ppn={cpus} resources_used.mem=1000kb "
                f"resources_used.walltime={hours:02}:00:00")

    steps = [[("ann", 1), ("ann", 3), ("bob", 2), ("eve", 5, 64)], [("ann", 2), ("cy", 4)]]
    for day, jobs in enumerate(steps):
        _land(spark, landing, [_line("a", f"2026010{day + 1}", T0 + dt.timedelta(days=day), 10 * day + i, detail(*job))
                               for i, job in enumerate(jobs)])
        I.ingest_new_log_files(spark, landing, table, f"{scratch}/state").awaitTermination()
        J.user_spend(spark, table, catalog, "r", out, f"{scratch}/checkpoint").awaitTermination()
    found = J.latest_totals(spark, out, ["site", "user"], ["jobs", "cost"]).collect()
    assert {(r.site, r.user, r.jobs, r.cost) for r in found} == {
        ("a", "ann", 3, Decimal("3.00")), ("a", "bob", 1, Decimal("1.00")), ("a", "cy", 1, Decimal("2.00"))}
