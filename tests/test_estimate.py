"""The estimate on a small hand-made log and catalog, large catalogs, plan shape and
properties on the regular tables. Log lines, users and prices are made up for the tests."""

from decimal import Decimal

from pyspark.sql import functions as F

from jobcost.operators import matching as M
from jobcost.operators.normalize import normalize_torque
from jobcost.plans import estimate
from jobcost.sources.logs import read_accounting_log
from jobcost.sources.prices import read_price_catalog
from tests.conftest import data_dir

LOG = """\
03/01/2019 10:15:30;E;101.head;user=ann group=chem jobname=MD queue=batch ctime=1551430800 qtime=1551430860 etime=1551430920 start=1551431730 end=1551435330 owner=ann@login exec_host=n1/0 session=11 Exit_status=0 Resource_List.neednodes=2:ppn=8 Resource_List.nodect=2 Resource_List.nodes=2:ppn=8 resources_used.cput=15:30:00 resources_used.mem=12500000kb resources_used.walltime=01:00:00
03/01/2019 11:00:00;E;102.head;user=bo Resource_List.nodect=3 Resource_List.nodes=3 resources_used.walltime=30:00
03/01/2019 12:00:00;E;103.head;user=bo Resource_List.nodect=1 Resource_List.nodes=1:ppn=4:gpus=2 resources_used.mem=2000000kb resources_used.walltime=02:00:00
03/01/2019 23:59:59;E;104.head;user=cy Exit_status=-11 Resource_List.nodect=1 Resource_List.nodes=1:gpus=2 resources_used.mem=1000001kb resources_used.walltime=10:00:00
03/02/2019 00:00:00;E;105.head;user=cy Resource_List.nodect=1 Resource_List.nodes=1:ppn=4:bigmem resources_used.mem=100000000kb resources_used.walltime=01:00:00
03/02/2019 01:00:00;E;106.head;user=di resources_used.walltime=00:10:00
03/02/2019 02:00:00;E;107.head;user=di Resource_List.nodect=1 Resource_List.nodes=1:ppn=128 resources_used.walltime=100:00:00
03/02/2019 03:00:00;E;108.head;user=di Resource_List.nodect=1 Resource_List.nodes=1:ppn=32 resources_used.mem=0kb resources_used.walltime=00:00:09
03/02/2019 04:00:00;Q;109.head;queue=batch
"""

CATALOG = """\
discount,gpu,instancetype,memory,ondemandprice,spotprice,vcpu
60,0,c5.xlarge,8,0.17000,0.06800,4
64,0,m5.xlarge,16,0.19200,0.06800,4
61,0,c5.2xlarge,16,0.34000,0.13000,8
61,0,c5.4xlarge,32,0.68000,0.26000,16
70,0,r5.4xlarge,128,1.00800,0.30000,16
69,1,p3.2xlarge,61,3.06000,0.92000,8
69,4,p3.8xlarge,244,12.24000,3.68000,32
"""

EXPECTED = {
    "101.head": ("c5.2xlarge", "0.26"), "102.head": ("c5.4xlarge", "0.39"),
    "103.head": ("p3.2xlarge", "1.84"), "104.head": ("c5.xlarge", "0.68"),
    "105.head": ("p3.8xlarge", "3.68"), "108.head": ("p3.8xlarge", "0.01"),
}


def _inputs(spark, scratch):
    (open(f"{scratch}/site1.log", "w")).write(LOG)
    with open(f"{scratch}/catalog.csv", "w") as f:
        f.write(CATALOG)
    jobs = normalize_torque(read_accounting_log(spark, f"{scratch}/site1.log", site="site1"))
    return jobs, read_price_catalog(spark, f"{scratch}/catalog.csv")


def test_golden_log_estimate(spark, scratch):
    jobs, cat = _inputs(spark, scratch)
    assert jobs.count() == 8
    got = {r["job_id"]: (r["instancetype"], str(r["job_cost"]))
           for r in M.estimate_costs(jobs, cat, "r").collect()}
    assert got == EXPECTED
    assert sum(Decimal(c) for _, c in got.values()) == Decimal("6.86")


def test_golden_log_job_fields(spark, scratch):
    jobs, _ = _inputs(spark, scratch)
    rows = {r["job_id"]: r for r in jobs.collect()}
    r = rows["101.head"]
    assert (r["node_ct"], r["num_cpus"], r["num_gpus"], r["mem_gb"], str(r["walltime_hrs"])) == (2, 8, 0, 13, "1.000")
    assert r["user"] == "ann" and r["queued_time"] == 1551430860 and r["exit_status"] == 0
    assert r["attrs"] == {}
    assert rows["102.head"]["num_cpus"] == 12 and rows["102.head"]["mem_gb"] == 1
    assert (rows["105.head"]["num_gpus"], rows["105.head"]["gpu_type"]) == (1, "bigmem")
    assert rows["106.head"]["num_cpus"] is None and str(rows["106.head"]["walltime_hrs"]) == "0.167"
    assert (rows["104.head"]["year"], rows["104.head"]["hour"]) == (2019, 23)


def test_free_offer_wins(spark, scratch):
    jobs, cat = _inputs(spark, scratch)
    free = spark.createDataFrame([(0, 0, "x9.big", 64, Decimal("1.00000"), Decimal("0.00000"), 16)], cat.schema)
    got = {r["job_id"]: r["job_cost"] for r in M.estimate_costs(jobs, cat.unionByName(free), "r").collect()}
    assert got["101.head"] == got["102.head"] == got["104.head"] == Decimal("0.00")


def test_keep_unpriced_and_on_demand_fallback(spark, scratch):
    jobs, cat = _inputs(spark, scratch)
    assert M.estimate_costs(jobs, cat, "r", keep_unpriced=True).count() == 8
    free = spark.createDataFrame([(0, 0, "x9.big", 64, Decimal("0.01000"), Decimal("0.00000"), 16)], cat.schema)
    got = {r["job_id"]: (r["instancetype"], r["spotprice"])
           for r in M.estimate_costs(jobs, cat.unionByName(free), "r", price="on_demand_fallback").collect()}
    assert got["101.head"] == ("x9.big", Decimal("0.01000"))


def test_nothing_cheaper_fits(spark):
    tables = data_dir("sf0.01")
    a = estimate.estimates(spark, tables).drop("attrs")
    card = estimate.region_catalog(spark, tables).where(F.col("spotprice").isNotNull())
    cheaper = a.alias("e").join(card.alias("o"), (F.col("o.vcpu") >= F.col("e.num_cpus"))
                                & (F.col("o.memory") >= F.col("e.mem_gb"))
                                & ((F.col("e.num_gpus") == 0) | F.col("o.instancetype").startswith("p"))
                                & (F.col("o.spotprice") < F.col("e.spotprice")))
    assert cheaper.count() == 0


def test_priced_plus_unpriced_is_everything(spark):
    tables = data_dir("odd")
    jobs = estimate.job_table(spark, tables).count()
    assert estimate.estimates(spark, tables).count() + estimate.unpriced_jobs(spark, tables).count() == jobs


def test_estimate_plan_has_no_python_no_cartesian_no_key_shuffle(spark):
    plan = estimate.estimates(spark, data_dir("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
                "hashpartitioning", "SortMergeJoin"):
        assert bad not in plan, bad


def test_scan_prunes_columns_and_pushes_filter(spark):
    plan = estimate.estimates(spark, data_dir("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(col1), EqualTo(col1,E)]" in plan
    assert "log_file" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_quoted_spot_skips_unquoted_offers(spark, scratch):
    jobs, cat = _inputs(spark, scratch)
    free = spark.createDataFrame([(0, 0, "x9.big", 64, Decimal("0.01000"), Decimal("0.00000"), 16)], cat.schema)
    got = {r["job_id"]: r["instancetype"]
           for r in M.estimate_costs(jobs, cat.unionByName(free), "r", price="quoted_spot").collect()}
    assert got == {k: v[0] for k, v in EXPECTED.items()}


def test_slurm_jobs_estimate(spark, scratch):
    from jobcost.operators.normalize import normalize_slurm
    from jobcost.sources.logs import read_slurm_export
    from tests.test_sources import SLURM, write_export
    write_export(f"{scratch}/exports", "s1", SLURM)
    with open(f"{scratch}/catalog.csv", "w") as f:
        f.write(CATALOG)
    jobs = normalize_slurm(read_slurm_export(spark, f"{scratch}/exports"))
    got = {r["job_id"]: (r["instancetype"], str(r["job_cost"]))
           for r in M.estimate_costs(jobs, read_price_catalog(spark, f"{scratch}/catalog.csv"), "r").collect()}
    assert got == {"201": ("c5.2xlarge", "0.13"), "202": ("c5.xlarge", "1.77"), "204": ("c5.4xlarge", "0.13")}


def test_large_catalog_equals_brute_force(spark):
    # A made-up catalog of 100,000 offers in 600 sizes.
    catalog = spark.range(100_000).selectExpr(
        "0L discount", "id % 3 gpu", "concat(if(id % 7 = 0, 'p', 'c'), id) instancetype", "id % 50 * 4 memory",
        "cast(9 as decimal(12,5)) ondemandprice", "cast(pmod(hash(id), 999983) / 1000 as decimal(12,5)) spotprice",
        "id % 12 * 2 vcpu")
    shapes = [(g, c, m) for g in (0, 1, None) for c in (1, 7, 22, 23, None) for m in (1, 100, 196, 200)]
    jobs = spark.createDataFrame([(f"{i}", *s, 1, Decimal(1)) for i, s in enumerate(shapes)],
                                 "id string, num_gpus int, num_cpus int, mem_gb long, node_ct int, walltime_hrs decimal(12,3)") \
        .selectExpr("'s' site", "id job_id", "*")
    offers = catalog.collect()
    fitting = {str(i): sorted((o.spotprice, o.instancetype) for o in offers
                              if None not in s and o.vcpu >= s[1] and o.memory >= s[2]
                              and (s[0] == 0 or o.instancetype.startswith("p"))) for i, s in enumerate(shapes)}
    found = {r.id: (r.spotprice, r.instancetype) for r in M.estimate_costs(jobs, catalog).collect()}
    assert found == {i: f[0] for i, f in fitting.items() if f}
    counts = {(r.job_class, r.num_cpus, r.mem_gb): r.offers for r in M.shape_offer_counts(jobs, catalog).collect()}
    assert counts == {("gpu" if g else "cpu", c, m): len(fitting[str(i)])
                      for i, (g, c, m) in enumerate(shapes) if g is not None}
