"""Round trips for sinks and readers, and partition pruning of the job table."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from jobcost.operators.normalize import normalize_slurm
from jobcost.plans import catalog, estimate, logs, slurm, workflows
from jobcost.sources.estimates import write_estimates
from jobcost.sources.logs import (read_accounting_log, read_jobs, read_slurm_export, write_jobs,
                                  write_slurm_export)
from jobcost.sources.prices import read_price_catalog, write_price_catalog
from jobcost.sources.tables import read_table
from tests.conftest import data_dir

# Made-up Slurm export rows.
SLURM = """\
JobID|Elapsed|NCPUS|State|User|Partition|ElapsedRaw
201|01:00:00|8|COMPLETED|ann|batch|3600
201.batch|01:00:00|8|COMPLETED|||3600
202|1-02:00:00|4|TIMEOUT|bo|long|
203|00:05:00|2|RUNNING|cy|batch|300
204|00:30:00|16|CANCELLED by 1001|di|batch|1800
"""


def write_export(folder, site, text):
    os.makedirs(f"{folder}/site={site}")
    with open(f"{folder}/site={site}/export.txt", "w", newline="") as f:
        f.write(text)


def test_slurm_export_read_and_normalize(spark, scratch):
    write_export(scratch, "s1", SLURM)
    rows = {r["job_id"]: r for r in normalize_slurm(read_slurm_export(spark, scratch)).collect()}
    assert sorted(rows) == ["201", "202", "204"]
    assert rows["202"]["walltime_secs"] == 93600 and str(rows["202"]["walltime_hrs"]) == "26.000"
    assert rows["204"]["job_status"] == "CANCELLED by 1001" and rows["201"]["num_cores"] == 8
    assert (rows["201"]["site"], rows["201"]["year"], rows["201"]["month"], rows["201"]["day"]) == ("s1", 2026, 3, 31)


def test_slurm_export_round_trip(spark, scratch):
    src = read_table(spark, data_dir("sf0.001"), "slurm_acct")
    write_slurm_export(src, f"{scratch}/exp")
    back = read_slurm_export(spark, f"{scratch}/exp")
    assert back.where("not readable").count() == 0
    back = back.select(*src.columns)
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0


def test_unreadable_slurm_lines_are_kept_apart_and_not_priced(spark, scratch):
    # Made-up lines, good and bad ones in turn.
    good = ['1|01:00:00|8|COMPLETED|"ann|batch|3600', "2|1-02:00:00|4|TIMEOUT| bo ||", "3|junk|4|COMPLETED|cy|q|60"]
    bad = ["4|01:00:00|8|COMPLETED|a|b|c|3600", "5|01:00:00|8|COMPLETED", "|01:00:00|8|COMPLETED|a|b|3600",
           "7|01:00:00|8||a|b|3600", "8|01:00:00|eight|COMPLETED|a|b|3600", "9|01:00:00|8|COMPLETED|a|b|1h",
           "10|1:2|8|COMPLETED|a|b|", "11|01:00:00||COMPLETED|a|b|3600", "12|01:00:00|99999999999999999999|COMPLETED|a|b|1"]
    write_export(f"{scratch}/in", "s1", "\n".join(["JobID|Elapsed|NCPUS|State|User|Partition|ElapsedRaw", *good, *bad, ""]))
    write_export(f"{scratch}/in", "s2", "\r\n".join(["jobid|elapsed|ncpus|state|user|partition|elapsedraw", good[0], good[0]]))
    card = estimate.region_catalog(spark, data_dir("sf0.01"))
    got = slurm.estimate_slurm_export(spark, f"{scratch}/in", card, "nw-east-1", out=f"{scratch}/out")
    assert sorted((r.site, r.job_id, r.user, r.walltime_secs) for r in got.collect()) == [
        ("s1", "1", '"ann', 3600), ("s1", "2", " bo ", 93600), ("s1", "3", "cy", 60), ("s2", "1", '"ann', 3600), ("s2", "1", '"ann', 3600)]
    kept = spark.read.parquet(f"{scratch}/out/quarantine").collect()
    assert sorted(r.line for r in kept) == sorted(bad) and {r.site for r in kept} == {"s1"}
    assert spark.read.parquet(f"{scratch}/out/estimates").count() == 5
    by_name = workflows.estimate_from_logs(spark, data_dir("sf0.01"), " Slurm ", slurm_export=f"{scratch}/in")
    assert by_name.drop("attrs").exceptAll(got.drop("attrs")).count() == 0 and by_name.count() == 5


def test_catalog_csv_round_trip(spark, scratch):
    built = catalog.price_catalog(spark, data_dir("sf0.01"), "nw-east-1").drop("region")
    write_price_catalog(built, f"{scratch}/cat")
    [file] = glob.glob(f"{scratch}/cat/*.csv")
    text = open(file).read().splitlines()
    assert text[0] == "discount,gpu,instancetype,memory,ondemandprice,spotprice,vcpu"
    assert all(len(line.split(",")[4].split(".")[1]) == 5 for line in text[1:])
    back = read_price_catalog(spark, f"{scratch}/cat")
    assert back.exceptAll(built).count() == 0 and built.exceptAll(back).count() == 0


def test_written_tables_are_plain_tables_at_their_path(spark, scratch):
    """Spark reads the given path alone after one run, after a rerun and after a failed run."""
    tables = data_dir("sf0.001")
    jobs = logs.torque_jobs(spark, tables)
    broken = F.raise_error(F.lit("failed on purpose"))
    estimates = estimate.estimates(spark, tables)
    built = catalog.price_catalog(spark, tables, None)
    writers = {
        "jobs": (write_jobs, jobs, "user", spark.read.parquet),
        "estimates": (write_estimates, estimates, "user", spark.read.parquet),
        "catalog": (lambda df, path: write_price_catalog(df, path, by_region=True), built, "instancetype",
                    spark.read.option("header", True).csv),
    }
    for name, (write, table, column, read) in writers.items():
        path = f"{scratch}/{name}"
        write(table, path)
        assert read(path).count() == table.count()
        write(table.limit(3), path)
        assert read(path).count() == 3
        with pytest.raises(Exception, match="failed on purpose"):
            write(table.withColumn(column, broken.cast("string")), path)
        assert read(path).count() == 3
    left = sorted(n.split("-")[0] for n in os.listdir(scratch))
    assert left == ["_replaced"] * 3 + ["catalog", "estimates", "jobs"]


def test_refresh_leaves_nothing_of_the_first_catalog(spark, scratch):
    tables = data_dir("sf0.01")
    every = catalog.price_catalog(spark, tables, None)
    write_price_catalog(every, f"{scratch}/all", by_region=True)
    write_price_catalog(every.where("region = 'nw-east-1'"), f"{scratch}/all", by_region=True)
    assert [d for d in os.listdir(f"{scratch}/all") if d.startswith("region=")] == ["region=nw-east-1"]


def test_sql_tables_follow_a_rewrite(spark, scratch):
    tables = data_dir("sf0.001")
    found = workflows.register_estimator_tables(spark, tables, "rewritten", root=scratch)
    counts = {r["table"]: r["rows"] for r in found.collect()}
    jobs = logs.torque_jobs(spark, tables)
    assert counts["p_hpc"] == jobs.count() and counts["p_estimate"] == estimate.estimates(spark, tables).count()
    assert counts["o_raw"] == read_table(spark, tables, "acct_log").count() and counts["o_pricing"] > 0
    write_estimates(estimate.estimates(spark, tables).limit(2), f"{scratch}/estimates")
    spark.catalog.refreshTable("rewritten.p_estimate")
    assert spark.table("rewritten.p_estimate").count() == 2


def test_job_table_round_trip_and_pruning(spark, scratch):
    tables = data_dir("sf0.01")
    jobs = logs.torque_jobs(spark, tables)
    write_jobs(jobs, f"{scratch}/jobs")
    back = read_jobs(spark, f"{scratch}/jobs")
    assert back.drop("attrs").exceptAll(jobs.drop("attrs")).count() == 0
    assert back.count() == jobs.count()
    ranged = logs.jobs_by_date_range(spark, tables, "2026-02-01", "2026-02-07", jobs_path=f"{scratch}/jobs")
    plan = ranged._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "isnotnull(year" in plan
    expected = jobs.where((F.col("year") == 2026) & (F.col("month") == 2) & (F.col("day") <= 7))
    assert ranged.count() == expected.count()


def test_accounting_text_reader_drops_a_fifth_field(spark, scratch):
    # A made-up line whose detail contains ';'.
    with open(f"{scratch}/20260101", "w") as f:
        f.write("01/01/2026 00:00:01;E;1.srv;user=a jobname=x;y\n")
    row = read_accounting_log(spark, f"{scratch}/20260101", site="s").first()
    assert (row["col1"], row["col2"], row["col3"], row["log_file"]) == ("E", "1.srv", "user=a jobname=x", "20260101")


def test_reports_from_written_job_table(spark, scratch):
    from jobcost.plans import activity, reports
    tables = data_dir("sf0.01")
    write_jobs(logs.torque_jobs(spark, tables), f"{scratch}/jobs")
    for fn in (reports.cost_by_user_month, reports.cost_cube_queue_family,
               activity.queue_wait_stats, activity.concurrent_cores_by_hour):
        a = fn(spark, tables)
        b = fn(spark, tables, jobs_path=f"{scratch}/jobs")
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, fn.__name__


def test_report_over_written_table_prunes_columns(spark, scratch):
    from jobcost.plans import activity
    tables = data_dir("sf0.001")
    write_jobs(logs.torque_jobs(spark, tables), f"{scratch}/jobs")
    plan = activity.queue_wait_stats(spark, tables, jobs_path=f"{scratch}/jobs") \
        ._jdf.queryExecution().executedPlan().toString()
    schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "queued_time" in schema and "start_time" in schema
    assert "attrs" not in schema and "job_name" not in schema
