"""Whole estimates, from price data and logs to costs, against a plain search for each job."""

import json
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F
from jobcost.plans import catalog, estimate, workflows
from jobcost.sources.logs import read_jobs
from jobcost.sources.tables import read_acct_log, read_table
from tests.conftest import data_dir

TABLES = "sf0.001"


def cheapest(job, offers):
    """The cheapest offer that fits a job, and the job's cost on it."""
    if None in (job.num_gpus, job.num_cpus, job.mem_gb):
        return None, None
    fitting = [o for o in offers if None not in (o.spotprice, o.vcpu, o.memory)
               and o.vcpu >= job.num_cpus and o.memory >= job.mem_gb
               and (job.num_gpus == 0 or o.instancetype.startswith("p"))]
    if not fitting:
        return None, None
    best = min(fitting, key=lambda o: (o.spotprice, o.instancetype))
    if job.node_ct is None or job.walltime_hrs is None:
        return best, None
    return best, (best.spotprice * job.node_ct * job.walltime_hrs).quantize(Decimal("0.01"), ROUND_HALF_UP)


def priced(jobs, offers):
    found = [(j, *cheapest(j, offers)) for j in jobs]
    return Counter((j.id, o.instancetype, cost) for j, o, cost in found if o)


def test_customer_estimate_prices_each_job_on_its_cheapest_instance(spark, scratch):
    tables = data_dir(TABLES)
    found = workflows.customer_cost_estimate(spark, tables, out=scratch).collect()
    jobs = read_jobs(spark, f"{scratch}/jobs").collect()
    assert found and {j.site for j in jobs} == {"korvane"}
    assert {r.region for r in found} == {estimate.DEFAULT_REGION}
    offers = catalog.price_catalog(spark, tables, estimate.DEFAULT_REGION).collect()
    assert Counter((r.id, r.instancetype, r.job_cost) for r in found) == priced(jobs, offers)


def test_catalogs_side_by_side(spark):
    tables = data_dir(TABLES)
    jobs = estimate.job_table(spark, tables).collect()
    sides = {"catalog": catalog.price_catalog(spark, tables, None).collect(),
             "card": catalog.typed_rate_card(spark, tables).collect()}
    want = Counter()
    for region in {o.region for offers in sides.values() for o in offers}:
        near = [[o for o in offers if o.region == region] for offers in sides.values()]
        for job in jobs:
            (a, a_cost), (b, b_cost) = (cheapest(job, offers) for offers in near)
            if a or b:
                difference = None if None in (a_cost, b_cost) else a_cost - b_cost
                want[job.id, region, a and a.instancetype, a_cost, b and b.instancetype, b_cost, difference] += 1
    found = estimate.estimate_by_region_catalog(spark, tables).select(
        "id", "region", "catalog_instancetype", "catalog_cost", "card_instancetype", "card_cost", "cost_difference")
    assert Counter(map(tuple, found.collect())) == want


def test_delivered_files_give_the_estimate_of_the_stored_tables(spark, scratch):
    tables = data_dir(TABLES)
    log = read_acct_log(spark, tables).where("site = 'korvane'")
    few = log.select("log_file").distinct().orderBy("log_file").limit(5)
    log = log.join(few, "log_file").where("col3 is not null and not contains(col3, ';')")
    keys = ["site", "log_file", "landed_at"]
    fields = [F.coalesce(c, F.lit("")) for c in ("col0", "col1", "col2", "col3")]
    log.select(*keys, F.concat_ws(";", *fields).alias("value")).write.partitionBy(*keys).text(f"{scratch}/logs")
    for name in ("price_docs", "spot_quotes"):
        read_table(spark, tables, name).write.json(f"{scratch}/{name}")
    found = workflows.estimate_from_files(
        spark, f"{scratch}/logs", f"{scratch}/price_docs", f"{scratch}/spot_quotes", read_table(spark, tables, "cloud_regions"),
        read_table(spark, tables, "cloud_zones"), database="delivered_files", out=f"{scratch}/out").collect()
    jobs = workflows.normalize_torque(log).collect()
    offers = catalog.price_catalog(spark, tables, estimate.DEFAULT_REGION).collect()
    assert found and Counter((r.id, r.instancetype, r.job_cost) for r in found) == priced(jobs, offers)
    rows = {name: spark.table(f"delivered_files.{name}").count() for name in ("o_raw", "o_pricing", "p_hpc", "p_estimate")}
    assert rows == {"o_raw": log.count(), "o_pricing": len(offers), "p_hpc": len(jobs), "p_estimate": len(found)}
