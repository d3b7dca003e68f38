"""Shared instances against an exhaustive search, and the rules every plan keeps."""

import random
import time
from collections import defaultdict
from decimal import Decimal

import numpy as np

from jobcost.operators.sharing import Offers, plan_load
from jobcost.plans import estimate
from tests.conftest import data_dir

# Made-up offers: price, CPUs, memory, GPUs.
OFFERS = [(0.0, 1, 1, 0), (0.1, 2, 4, 0), (0.15, 4, 8, 0), (0.5, 8, 16, 0), (0.55, 16, 64, 0), (0.9, 8, 61, 1), (3.0, 32, 244, 4)]


def splits(items):
    """Every way to split a list into groups."""
    if not items:
        yield []
        return
    for rest in splits(items[1:]):
        yield [[items[0]], *rest]
        for i in range(len(rest)):
            yield [*rest[:i], [items[0], *rest[i]], *rest[i + 1:]]


def price(group, offers=OFFERS):
    need = [sum(x) for x in zip(*group)]
    return min((round(o[0] * 100_000) for o in offers if all(n <= s for n, s in zip(need, o[1:]))), default=10 ** 12)


def instances(load, plan):
    """Contents of each planned instance, checking that every place is dealt once."""
    held, seen = defaultdict(list), defaultdict(set)
    for p in plan:
        size = (p["num_cpus"], p["mem_gb"], p["num_gpus"])
        for k in range(p["places"]):
            held[p["first_instance"] + k // p["each"], p["offer"]].append(size)
            assert p["first_place"] + k not in seen[size]
            seen[size].add(p["first_place"] + k)
    assert {s: set(range(n)) for *s, n in load for s in [tuple(s)]} == seen
    return held


def test_small_loads_cost_the_least_possible():
    rng, offers = random.Random(1), Offers(OFFERS)
    for _ in range(150):
        places = [(rng.randint(0, 8), rng.choice([0, 1, 8, 30]), rng.choice([0, 0, 0, 1])) for _ in range(rng.randint(1, 6))]
        load = [(*s, places.count(s)) for s in sorted(set(places))]
        held = instances(load, plan_load(load, offers))
        assert sum(price(g) for g in held.values()) == min(sum(map(price, s)) for s in splits(places))


def test_no_two_instances_of_a_large_load_could_be_one_cheaper():
    rng, offers = random.Random(2), Offers(OFFERS)
    for _ in range(40):
        sizes = {(rng.randint(1, 8), rng.choice([1, 8, 30]), rng.choice([0, 0, 0, 1])) for _ in range(5)}
        load = [(*s, rng.randint(2, 40)) for s in sorted(sizes)]
        held = instances(load, plan_load(load, offers))
        groups = list(held.values())
        for (_, offer), group in held.items():
            assert round(OFFERS[offer][0] * 100_000) == price(group)
        assert all(price(a + b) >= price(a) + price(b) for i, a in enumerate(groups) for b in groups[:i])
        assert sum(map(price, groups)) <= sum(price([s[:3]]) * s[3] for s in load)


def test_planning_time_of_loads_with_many_sizes():
    rng, offers = random.Random(3), Offers(OFFERS)
    sizes = {(rng.randint(1, 16), rng.randint(1, 120), rng.choice([0, 0, 0, 1])) for _ in range(600)}
    load = [(*s, rng.randint(1, 12)) for s in sorted(sizes)]
    began = time.process_time()
    held = instances(load, plan_load(load, offers))
    assert time.process_time() - began < 2
    assert sum(map(price, held.values())) < 0.9 * sum(price([s[:3]]) * s[3] for s in load)


def test_offers_of_any_size_are_found():
    rng = random.Random(4)
    rows = sorted((rng.random(), rng.randint(1, 9), rng.choice([3, 50, 10 ** 12]), rng.randint(0, 2)) for _ in range(30))
    sizes = [(rng.randint(0, 10), rng.choice([0, 3, 4, 51, 10 ** 12, 10 ** 12 + 1]), rng.randint(0, 3)) for _ in range(300)]
    want = [next((i for i, r in enumerate(rows) if all(n <= s for n, s in zip(size, r[1:]))), len(rows)) for size in sizes]
    assert Offers(rows).cheapest(np.array(sizes)).tolist() == want


def test_every_running_node_has_a_place(spark):
    tables = data_dir("sf0.001")
    got = estimate.share_instances_between_jobs(spark, tables).toPandas()
    jobs = {(r.site, r.id): r for r in estimate.gpu_type_aware_estimate(spark, tables).collect() if r.node_ct and r.node_ct > 0}
    want = {(s, h * 3600, i, n + 1) for (s, i), r in jobs.items() if r.start_time < r.end_time
            for h in range(max(r.start_time, 1767225600) // 3600, (min(r.end_time, 1775001600) - 1) // 3600 + 1)
            for n in range(r.node_ct)}
    hours = got["hour_start"].astype("datetime64[s]").astype(np.int64)
    assert len(got) == len(want) and set(zip(got["site"], hours, got["id"], got["node"])) == want
    card = {r.instancetype: r for r in estimate.region_catalog(spark, tables).collect()}
    for (site, hour, _), rows in got.groupby(["site", "hour_start", "instance"]):
        held, offer = [jobs[site, i] for i in rows["id"]], card[rows["instancetype"].iloc[0]]
        assert rows["instancetype"].nunique() == 1 and sum(j.num_cpus for j in held) <= offer.vcpu
        assert sum(j.mem_gb for j in held) <= offer.memory
        gpus = sum(j.num_gpus for j in held)
        assert gpus == 0 or (offer.instancetype.startswith("p") and gpus <= offer.gpu)
        assert rows["price"].iloc[0] == (offer.spotprice or offer.ondemandprice) > Decimal(0)
