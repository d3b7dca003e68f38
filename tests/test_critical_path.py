"""Critical paths against a plain search on random graphs."""

import random

from jobcost.operators.critical_path import critical_paths
from jobcost.operators.graph import connected_components
from jobcost.plans import workflows
from tests.conftest import data_dir


def plain(secs, links, members):
    """Longest chain of the jobs in ``members``, or None where they have a cycle."""
    before = {n: {a for a, b in links if b == n} for n in members}
    best, open_now = {}, set()

    def longest(n):
        if n in open_now:
            raise RecursionError
        if n not in best:
            open_now.add(n)
            best[n] = secs[n] + max((longest(m) for m in before[n]), default=0)
            open_now.discard(n)
        return best[n]
    try:
        return max(longest(n) for n in members)
    except RecursionError:
        return None


def test_critical_paths_equal_a_plain_search(spark):
    rng = random.Random(11)
    secs = {n: rng.choice([0, 5, 60, 61, 600]) for n in range(300)}
    links = {(b + i, b + j) for b in range(0, 300, 10) for i in range(10) for j in range(10)
             if rng.random() < 0.15 and (i < j or (b % 40 == 0 and rng.random() < 0.3))}
    jobs = spark.createDataFrame(list(secs.items()), "node long, secs long")
    df = spark.createDataFrame(sorted(links) * 2, "src long, dst long")
    roots = connected_components(df)
    members = {}
    for node, root in roots.collect():
        members.setdefault(root, set()).add(node)
    rows = critical_paths(jobs, df, roots).collect()
    assert {r.root for r in rows} == set(members) and any(r.cyclic for r in rows) and not all(r.cyclic for r in rows)
    for r in rows:
        want = plain(secs, links, members[r.root])
        assert r.cyclic == (want is None) and r.critical_secs == want
        assert r.jobs == len(members[r.root]) and r.work_secs == sum(secs[n] for n in members[r.root])
        if want is not None:
            assert sum(secs[n] for n in r.path) == want and all(p in links for p in zip(r.path, r.path[1:]))


def test_workflows_are_those_of_the_usage_report(spark):
    for sf in ("sf0.01", "odd"):
        usage = workflows.dependency_chain_usage(spark, data_dir(sf)).select("site", "root_job_id", "jobs")
        paths = workflows.workflow_critical_path(spark, data_dir(sf))
        same = paths.select("site", "root_job_id", "jobs")
        assert usage.exceptAll(same).count() == 0 and same.exceptAll(usage).count() == 0
        assert paths.where("not cyclic and (critical_secs > work_secs or size(critical_path) > jobs)").count() == 0
