"""Reservations, hourly use, predicted run times, the ledger of landed files and the SGE table."""

import os
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from jobcost.operators.usage import hourly_usage
from jobcost.plans import estimate, logs, quotes
from jobcost.operators.normalize import normalize_torque
from jobcost.streaming import ledger
from jobcost.streaming.ledger import load_landed_text, read_ledger
from tests.conftest import data_dir


def test_hourly_usage_equals_brute_force(spark):
    rows = [("a", 0, 3600, 2), ("a", 3599, 3601, 1), ("a", 7200, 40000, 3), ("a", 50000, 50001, 1), ("a", 5, 5, 9),
            (None, 10, 20, 4), (None, 10, 20, 4), ("b", -10, 10, 1)]
    want = defaultdict(lambda: [0, 0])
    for key, begin, finish, amount in rows:
        for h in range(begin // 3600 * 3600, finish, 3600):
            if overlap := max(0, min(finish, h + 3600) - max(begin, h)):
                want[key, h][0] += 1
                want[key, h][1] += amount * overlap
    found = hourly_usage(spark.createDataFrame(rows, "k string, begin long, finish long, amount long"), "k").collect()
    assert len(found) == len(want)
    assert {(r.k, r.hour): [r.intervals, r.amount_seconds] for r in found} == dict(want)


def test_reservations_are_the_cheapest_number(spark):
    tables = data_dir("sf0.001")
    begin, hours = 1767225600, 2160
    use = defaultdict(lambda: [0.0] * hours)
    jobs = {(r.site, r.id): r for r in estimate.estimates(spark, tables).collect()}
    for r in jobs.values():
        if r.node_ct and r.start_time is not None and r.end_time is not None:
            for h in range(hours):
                at = begin + 3600 * h
                use[r.instancetype][h] += r.node_ct * max(0, min(r.end_time, at + 3600) - max(r.start_time, at)) / 3600
    found = quotes.reserved_instance_plan(spark, tables).collect()
    assert found
    for r in found:
        def cost(n):
            return hours * n * float(r.reserved_usd) + float(r.ondemand_usd) * sum(max(0, d - n) for d in use[r.instancetype])
        best = min(range(int(max(use[r.instancetype])) + 2), key=lambda n: (round(cost(n), 6), n))
        assert r.reserved == best and abs(r.plan_cost - cost(best)) < 1e-6 and abs(r.on_demand_cost - cost(0)) < 1e-6


def test_predicted_hours_halve_the_error_of_requests(spark):
    tables = data_dir("sf0.01")
    used = estimate.job_table(spark, tables).select("site", "job_id", F.col("walltime_hrs").alias("used"))
    asked = quotes.quote_job_requests(spark, tables).select("site", "job_id", F.col("walltime_hrs").alias("asked")).distinct()
    error = (quotes.predict_job_cost(spark, tables).join(used, ["site", "job_id"]).join(asked, ["site", "job_id"])
             .agg(F.avg(F.abs(F.col("predicted_hours") - F.col("used"))).alias("predicted"),
                  F.avg(F.abs(F.col("asked") - F.col("used"))).alias("asked")).first())
    assert error.predicted <= float(error.asked) / 2


def land(folder, site, file, landed, lines):
    path = f"{folder}/site={site}/log_file={file}/landed_at={landed}"
    os.makedirs(path)
    with open(f"{path}/part.txt", "w") as f:
        f.writelines(line + "\n" for line in lines)


def test_ledger_across_restarts(spark, scratch):
    # Made-up accounting lines.
    job = "01/01/2026 10:00:00;E;1.s;user=a Resource_List.nodect=2 Resource_List.nodes=2:ppn=2 resources_used.walltime=01:00:00"
    catalog = spark.sql("select 0L discount, 0L gpu, 'c1' instancetype, 8L memory, cast(1 as decimal(12,5)) ondemandprice, "
                        "cast(0.5 as decimal(12,5)) spotprice, 4L vcpu")
    landing, root = f"{scratch}/landing", f"{scratch}/out"

    def load():
        load_landed_text(spark, landing, root, catalog, "r").awaitTermination()
        return {(r.log_file, str(r.landed_at.day)): (r.status, r.lines, r.jobs, r.priced, str(r.cost))
                for r in read_ledger(spark, root).collect()}

    land(landing, "s", "f1", "2026-01-02", [job, job, ";Q;2.s;"])
    land(landing, "s", "f1", "2026-01-03", [job])
    first = load()
    assert first == {("f1", "2"): ("loaded", 3, 2, 2, "2.00"), ("f1", "3"): ("repeat", 1, 0, 0, "0.00")}
    assert load() == first
    land(landing, "s", "f1", "2026-01-09", [job, job])
    land(landing, "s", "f2", "2026-01-09", [job.replace("2:ppn=2", "2:ppn=99")])
    assert load() == first | {("f1", "9"): ("repeat", 2, 0, 0, "0.00"), ("f2", "9"): ("loaded", 1, 1, 0, "0.00")}


def test_lines_of_new_files_are_found_without_a_shuffle(spark, scratch, monkeypatch):
    plans = []

    def normalized(lines, **options):
        plans.append(lines._jdf.queryExecution().executedPlan().toString())
        return normalize_torque(lines, **options)

    monkeypatch.setattr(ledger, "normalize_torque", normalized)
    catalog = spark.sql("select 0L discount, 0L gpu, 'c1' instancetype, 8L memory, cast(1 as decimal(12,5)) ondemandprice, "
                        "cast(0.5 as decimal(12,5)) spotprice, 4L vcpu")
    land(f"{scratch}/landing", "s", "f1", "2026-01-02", ["01/01/2026 10:00:00;E;1.s;user=a"])    # a made-up line
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")    # as if there were much text
    try:
        load_landed_text(spark, f"{scratch}/landing", f"{scratch}/out", catalog, "r").awaitTermination()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    joins = [step for step in plans[0].splitlines() if "Join" in step]
    assert len(plans) == 1 and "BroadcastHashJoin" in joins[0]    # the outermost one, which reads the text


def test_sge_table_holds_the_same_jobs(spark, scratch):
    tables = data_dir("odd")
    same = ["site", "id", "year", "user", "group_name", "queue", "exit_status"]
    sge = logs.write_sge_job_table(spark, tables, out=f"{scratch}/sge").select(
        *same, "resources_used_walltime_secs", "resources_used_cput", "resources_used_mem_gb", "resource_list_nodect", "start")
    jobs = logs.torque_jobs(spark, tables).select(*same, "walltime_secs", "cpu_time", "mem_gb", "node_ct", "start_time")
    assert Counter(map(tuple, sge.collect())) == Counter(map(tuple, jobs.collect()))
