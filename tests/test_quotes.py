"""Quotes for requested jobs, GPU counts and replaced catalogs."""

from decimal import Decimal

from pyspark.sql import functions as F

from jobcost.operators import matching as M
from jobcost.plans import catalog, estimate, quotes
from tests.conftest import data_dir

OFFERS = "discount long, gpu long, instancetype string, memory long, ondemandprice decimal(12,5), " \
         "spotprice decimal(12,5), vcpu long"


def offers(spark):
    rows = [("m1", None, 8, "0.10"), ("p1", 1, 64, "0.50"), ("p4", 4, 64, "2.00"), ("pn", None, 64, "0.01")]
    return spark.createDataFrame([(0, gpu, name, memory, Decimal(9), Decimal(spot), 16)
                                  for name, gpu, memory, spot in rows], OFFERS)


def test_gpu_jobs_need_as_many_gpus_as_they_ask_for(spark):
    jobs = spark.createDataFrame([(g, 4, 8, 1, Decimal(1)) for g in (0, 1, 2, 5, None)],
                                 "num_gpus int, num_cpus int, mem_gb long, node_ct int, walltime_hrs decimal(12,3)")
    found = M.estimate_costs(jobs, offers(spark), count_gpus=True).collect()
    assert {r.num_gpus: r.instancetype for r in found} == {0: "pn", 1: "p1", 2: "p4"}


def test_quotes_read_every_kind_of_request(spark, monkeypatch):
    rows = [("a", "2:ppn=8", "4gb", "10:00:00"), ("b", "cn01:ppn=4", "7500MB", "1800"), ("c", None, "1gb", "01:00:00"),
            ("d", "1:ppn=4:gpus=2", "60gb", "00:30:00"), ("e", "1:ppn=99", "1gb", "01:00:00"), ("a", "2:ppn=8", "4gb", "10:00:00")]
    asked = spark.createDataFrame(rows, "job_id string, nodes string, mem string, walltime string").selectExpr(
        "'s' site", "*", "timestamp'2026-01-01' requested_at", "'u' user", "'q' queue")
    monkeypatch.setattr(quotes, "read_table", lambda *_: asked)
    monkeypatch.setattr(quotes, "region_catalog", lambda *_: offers(spark).where("instancetype <> 'pn'"))
    found = [(r.job_id, r.node_ct, r.num_cpus, r.mem_gb, r.instancetype, r.quoted_cost)
             for r in quotes.quote_job_requests(spark, "").orderBy("job_id").collect()]
    assert found == [("a", 2, 8, 4, "m1", Decimal("2.00")), ("a", 2, 8, 4, "m1", Decimal("2.00")),
                     ("b", 1, 4, 8, "m1", Decimal("0.05")), ("c", None, None, 1, None, None),
                     ("d", 1, 4, 60, "p1", Decimal("0.25")), ("e", 1, 99, 1, None, None)]


def test_quoted_and_actual_costs_of_the_same_jobs(spark):
    tables = data_dir("odd")
    quoted, actual, users = {}, {}, {}
    for r in quotes.quote_job_requests(spark, tables).collect():
        key = r.site, r.job_id
        users[key] = min((u for u in (users.get(key), r.user) if u is not None), default=None)
        if r.quoted_cost is not None:
            quoted[key] = max(r.quoted_cost, quoted.get(key, r.quoted_cost))
    for r in estimate.estimates(spark, tables).where("job_cost is not null").collect():
        actual[r.site, r.job_id] = max(r.job_cost, actual.get((r.site, r.job_id), r.job_cost))
    want = {}
    for key in quoted.keys() & actual.keys() - {k for k in quoted if None in k}:
        row = want.setdefault((key[0], users[key]), [0, 0, 0, 0, 0])
        for i, n in enumerate((1, quoted[key], actual[key], quoted[key] - actual[key], actual[key] > quoted[key])):
            row[i] += n
    found = quotes.quote_vs_actual_by_user(spark, tables).collect()
    assert {(r.site, r.user): list(r)[2:] for r in found} == want and want


def test_refreshed_catalog_leaves_nothing_of_the_old_one(spark):
    tables = data_dir("sf0.01")
    rows = catalog.refresh_price_catalog(spark, tables)
    new = catalog.all_region_catalog(spark, tables)
    assert rows.count() == new.count() and rows.select(new.columns).exceptAll(new).count() == 0
    counts = {r.change: r.n for r in rows.groupBy("change").agg(F.count("*").alias("n")).collect()}
    assert counts.keys() <= {"new", "changed", "same"} and counts.get("same", 0) > 0
    assert rows.where("change = 'same' and not (previous_ondemandprice <=> ondemandprice "
                      "and previous_spotprice <=> spotprice)").count() == 0
