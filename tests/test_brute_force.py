"""Queries without reference SQL, checked against straightforward Python versions."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from jobcost.operators.normalize import CONSUMED_KEYS, DROPPED_KEYS
from jobcost.plans import logs, stats, workflows
from jobcost.sources.tables import read_acct_log
from tests.conftest import data_dir


def attribute_map(detail):
    out = {}
    for token in (detail or "").split(" "):
        if "=" not in token:
            continue
        key, rest = token.split("=", 1)
        out[key.lower().replace(".", "_")] = rest.split("=", 1)[0]
    return out


@pytest.mark.parametrize("sf", ["odd"])
def test_attribute_maps_and_job_attrs(spark, sf):
    raw = read_acct_log(spark, data_dir(sf))
    want = defaultdict(int)
    for r in raw.where(F.col("col1") == "E").select("site", "col2", "col3").collect():
        want[(r[0], r[1], tuple(sorted(attribute_map(r[2]).items())))] += 1
    got = defaultdict(int)
    for r in logs.job_attribute_map(spark, data_dir(sf)).collect():
        got[(r["site"], r["job_id"], tuple(sorted(r["attrs"].items())))] += 1
    assert got == want
    drop = set(CONSUMED_KEYS + DROPPED_KEYS)
    kept = defaultdict(int)
    for (site, job, items), n in want.items():
        kept[(site, job, tuple(kv for kv in items if kv[0] not in drop))] += n
    jobs = defaultdict(int)
    for r in logs.torque_jobs(spark, data_dir(sf)).select("site", "job_id", "attrs").collect():
        jobs[(r[0], r[1], tuple(sorted(r[2].items())))] += 1
    assert jobs == kept


def test_dependency_components_match_union_find(spark):
    tables = data_dir("odd")
    rows = logs.torque_jobs(spark, tables).select(
        "site", "job_id", F.col("attrs")["depend"].alias("dep"), "node_ct", "walltime_hrs").collect()
    present = {(r["site"], r["job_id"]) for r in rows if r["job_id"] is not None}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    linked = set()
    for r in rows:
        if r["dep"] is None or r["job_id"] is None:
            continue
        for dst in r["dep"].split(":")[1:]:
            if (r["site"], dst) in present and dst != r["job_id"]:
                a, b = (r["site"], r["job_id"]), (r["site"], dst)
                parent[find(a)] = find(b)
                linked.update((a, b))
    members = defaultdict(set)
    for n in linked:
        members[find(n)].add(n)
    hours = defaultdict(lambda: 0)
    comp_of = {n: c for c, ns in members.items() for n in ns}
    for r in rows:
        k = (r["site"], r["job_id"])
        if k in comp_of and r["node_ct"] is not None and r["walltime_hrs"] is not None:
            hours[comp_of[k]] += r["node_ct"] * r["walltime_hrs"]
    want = {(min(ns)[0], min(n[1] for n in ns)): (len(ns), hours[c]) for c, ns in members.items()}
    got = {(r["site"], r["root_job_id"]): (r["jobs"], r["node_hours"])
           for r in workflows.dependency_chain_usage(spark, tables).collect()}
    assert got == want


def test_approx_distinct_users_within_five_percent(spark):
    tables = data_dir("sf0.01")
    exact = {(r[0], r[1], r[2]): r[3] for r in logs.torque_jobs(spark, tables)
             .where(F.col("year").isNotNull() & F.col("month").isNotNull())
             .groupBy("site", "year", "month").agg(F.count_distinct("user")).collect()}
    approx = {(r[0], r[1], r[2]): r[3] for r in stats.approx_distinct_users(spark, tables).collect()}
    assert exact.keys() == approx.keys()
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.05 * n


def test_approx_quantiles_rank_error(spark):
    tables = data_dir("sf0.01")
    values = defaultdict(list)
    for r in logs.torque_jobs(spark, tables).where(F.col("walltime_secs").isNotNull()) \
            .select("site", "queue", "walltime_secs").collect():
        values[(r[0], r[1])].append(r[2])
    for r in stats.approx_walltime_quantiles(spark, tables).collect():
        v = sorted(values[(r["site"], r["queue"])])
        assert r["n"] == len(v)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo = sum(1 for x in v if x < r[col])
            hi = sum(1 for x in v if x <= r[col])
            target = q * len(v)
            assert lo - 0.01 * len(v) - 1 <= target <= hi + 0.01 * len(v) + 1


def test_walltime_model_beats_mean(spark):
    tables = data_dir("sf0.01")
    pred = stats.walltime_from_request_model(spark, tables).collect()
    assert len(pred) > 100
    logs_used = [math.log1p(r["used_secs"]) for r in pred]
    mean = sum(logs_used) / len(logs_used)
    base = math.sqrt(sum((x - mean) ** 2 for x in logs_used) / len(logs_used))
    err = math.sqrt(sum((math.log1p(r["predicted_secs"]) - math.log1p(r["used_secs"])) ** 2
                        for r in pred) / len(pred))
    assert err < base


def test_shape_clusters_cover_all_jobs(spark):
    tables = data_dir("sf0.01")
    rows = stats.job_shape_clusters(spark, tables, k=6).collect()
    assert len(rows) == 6
    assert abs(sum(r["share"] for r in rows) - 1.0) < 1e-9
    usable = logs.torque_jobs(spark, tables).where(
        (F.col("num_cores") > 0) & F.col("mem_gb").isNotNull() & F.col("walltime_secs").isNotNull()).count()
    assert sum(r["jobs"] for r in rows) == usable


def _last_nodes_request(detail):
    found = None
    for token in (detail or "").split(" "):
        if "=" in token and token.split("=", 1)[0] == "Resource_List.nodes":
            found = token.split("=", 1)[1]
    return found


def _named(request):
    if request is None:
        return None, None
    segs = [s for part in request.split("+") for s in part.split(":")]

    def largest(prefix):
        vals = []
        for s in segs:
            if s.startswith(prefix):
                rest = s[len(prefix):].strip()
                vals.append(int(rest) if rest.lstrip("+-").isdigit() else None)
        good = [v for v in vals if v is not None]
        return max(good) if good else None

    cpus = largest("ppn=") if any(s.startswith("ppn=") for s in segs) else 1
    gpus = largest("gpus=") if any(s.startswith("gpus=") for s in segs) else 0
    return cpus, gpus


UNITS = {"b": 1e-9, "kb": 1e-6, "mb": 1e-3, "gb": 1.0, "tb": 1e3}


def _mem_by_unit(text):
    import re
    from decimal import Decimal
    if text is None or text == "":
        return 1
    m = re.fullmatch(r"([0-9]+(\.[0-9]+)?)([A-Za-z]+)", text)
    if not m or m.group(3).lower() not in UNITS:
        return None
    size = Decimal(m.group(1)) * Decimal(str(UNITS[m.group(3).lower()]))
    return math.ceil(size)


def test_named_request_and_unit_memory_readings(spark):
    from jobcost.functions import parsing as P
    from jobcost.operators.normalize import normalize_torque
    raw = read_acct_log(spark, data_dir("odd"))
    want = defaultdict(int)
    for r in raw.where(F.col("col1") == "E").select("site", "col2", "col3").collect():
        cpus, gpus = _named(_last_nodes_request(r[2]))
        mem = _mem_by_unit(attribute_map(r[2]).get("resources_used_mem"))
        want[(r[0], r[1], cpus, gpus, mem)] += 1
    got = defaultdict(int)
    jobs = normalize_torque(raw, node_reader=P.named_node_request, memory_reader=P.memory_gb_by_unit)
    for r in jobs.select("site", "job_id", "num_cpus", "num_gpus", "mem_gb").collect():
        got[tuple(r)] += 1
    assert got == want


def test_late_file_reload_equals_full_load_and_keeps_other_days(spark, scratch):
    import os
    from jobcost.operators.normalize import normalize_torque
    tables = data_dir("sf0.01")
    out = f"{scratch}/jobs"
    got = workflows.late_file_partition_reload(spark, tables, out=out)
    want = normalize_torque(workflows.first_deliveries(read_acct_log(spark, tables)))
    assert got.count() == want.count()
    assert got.drop("attrs").exceptAll(want.drop("attrs")).count() == 0
    # An early day no late file touches keeps the files of the first load: every file in its
    # folder predates every file of a rebuilt day.
    days = sorted(os.listdir(f"{out}/year=2026/month=1"))
    late = sorted(os.listdir(f"{out}/year=2026/month=3"))
    first_mtime = max(os.path.getmtime(os.path.join(f"{out}/year=2026/month=1/{days[0]}", f))
                      for f in os.listdir(f"{out}/year=2026/month=1/{days[0]}"))
    rebuilt_mtime = max(os.path.getmtime(os.path.join(f"{out}/year=2026/month=3/{d}", f))
                        for d in late for f in os.listdir(f"{out}/year=2026/month=3/{d}"))
    assert first_mtime < rebuilt_mtime


def test_a_long_chain_is_one_component_after_few_rounds(spark):
    from jobcost.operators import graph
    rounds = []
    count, graph._fingerprint = graph._fingerprint, lambda links: rounds.append(1) or count(links)
    try:
        links = spark.range(1000).selectExpr("(id * 7919) % 100003 src", "((id + 1) * 7919) % 100003 dst")
        rows = graph.connected_components(links).collect()
    finally:
        graph._fingerprint = count
    assert len(rows) == 1001 and {r.root for r in rows} == {0} and len(rounds) <= 14
