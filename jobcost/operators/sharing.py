"""Which jobs share instances in each hour, so that fewer are paid for than one per node.

Every node of a job that runs in an hour needs a place, and places of one site and hour may share
an instance if it fits the sum of what they ask for. Places that ask for the same are
interchangeable, so an hour is known by its load: how many places of each size it has. Loads
recur from hour to hour; each distinct one is planned once, from counts alone, and places are then
dealt to the planned instances by their rank.

A load of up to six places is planned at the lowest price. A larger one starts with an instance for
each place, and joins pairs of instances, those that save most first, until no two can be replaced by
a cheaper one. So the price is never above that of one instance per place.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobcost.operators.matching import cheapest_by_size, usable_offers

EXACT_PLACES = 6
LOADS_PER_TASK = 500
# Prices are compared as whole numbers of this part of a dollar.
PRICE_UNITS = 100_000
# With how many others an instance may be joined between two comparisons of all pairs.
PARTNERS = 16
# Sizes below this are looked up in a table, others searched for.
LARGEST_TABLE = 1_000_000
PLAN = ("array<struct<num_cpus: long, mem_gb: long, num_gpus: long, first_place: long, places: long, each: long, "
        "first_instance: long, offer: int>>")
SIZE = ["num_cpus", "mem_gb", "num_gpus"]


class Offers:
    """Offers by price, then name, to look up the cheapest one for many sizes at once.

    Which offers fit changes only where a size passes that of an offer. So the first fit is found once
    for each range of CPUs, memory and GPUs between such steps, and then read from that grid.
    """

    def __init__(self, rows: list[tuple]) -> None:
        """``rows``: (price, vcpu, memory, GPUs that jobs may use). Offers that are no larger than one
        before them are never the first to fit, and left out of the search."""
        sizes = np.array([r[1:] for r in rows], np.int64).reshape(-1, 3)
        useful = [i for i, size in enumerate(sizes) if not (sizes[:i] >= size).all(axis=1).any()]
        self.size = sizes[useful]
        self.steps = [np.unique(np.append(column, 0)) for column in self.size.T]
        grid = np.full([len(s) + 1 for s in self.steps], len(rows))
        for i in reversed(useful):
            grid[tuple(slice(np.searchsorted(s, v) + 1) for s, v in zip(self.steps, sizes[i]))] = i
        self.strides = [stride // grid.itemsize for stride in grid.strides]
        self.tables = [np.searchsorted(s, np.arange(s[-1] + 2)) if s[-1] < LARGEST_TABLE else None for s in self.steps]
        # The last number is no offer, and nobody can pay it.
        price = np.array([*(round(r[0] * PRICE_UNITS) for r in rows), np.iinfo(np.int64).max // 4], np.int64)
        self.number, self.price = grid.ravel(), price[grid.ravel()]

    def cell(self, sizes: Sequence[np.ndarray]) -> np.ndarray:
        """Where in the grid CPUs, memory and GPUs, given as three arrays, lie."""
        return sum(stride * (np.searchsorted(step, size) if table is None else table.take(size, mode="clip"))
                   for stride, step, table, size in zip(self.strides, self.steps, self.tables, sizes))

    def lowest_price(self, sizes: np.ndarray) -> np.ndarray:
        return self.price[self.cell(np.moveaxis(sizes, -1, 0))]

    def lowest_price_of_pairs(self, sizes: np.ndarray) -> np.ndarray:
        return self.price.take(self.cell([np.add.outer(c, c) for c in sizes.T]))

    def cheapest(self, sizes: np.ndarray) -> np.ndarray:
        """Numbers in ``rows`` of the cheapest offers that fit."""
        return self.number[self.cell(np.moveaxis(sizes, -1, 0))]


def plan_exactly(places: np.ndarray, offers: Offers) -> list[Counter]:
    """The cheapest way to split a few places: for each instance how many of each size it holds."""
    n = len(places)
    sets = (np.arange(1 << n)[:, None] >> np.arange(n)) & 1
    price = offers.lowest_price(sets @ places).tolist()
    best = [(0, 0)] + [None] * ((1 << n) - 1)
    for whole in range(1, 1 << n):
        lowest, part, options = whole & -whole, whole, []
        while part:
            if part & lowest:
                options.append((price[part] + best[whole ^ part][0], part))
            part = (part - 1) & whole
        best[whole] = min(options)
    instances, left = [], (1 << n) - 1
    while left:
        part = best[left][1]
        instances.append(Counter(tuple(places[i].tolist()) for i in range(n) if part >> i & 1))
        left ^= part
    return instances


def plan_by_joining(sizes: np.ndarray, counts: np.ndarray, offers: Offers) -> list[tuple[Counter, int]]:
    """Instances of a load as (content, how many alike), joined while that saves money.

    Each round compares all pairs once, and joins the best few partners of each instance, those that
    save most first, as long as both are still there.
    """
    kinds, total, number = [{i: 1} for i in range(len(sizes))], sizes, counts
    while True:
        own = offers.lowest_price(total)
        saved = np.add.outer(own, own) - offers.lowest_price_of_pairs(total)
        np.fill_diagonal(saved, np.where(number > 1, saved.diagonal(), 0))
        few = min(PARTNERS, len(own))
        partners = np.argpartition(saved, -few, axis=1)[:, -few:]
        gain = np.take_along_axis(saved, partners, axis=1).ravel()
        order = np.argsort(-gain, kind="stable")[:np.count_nonzero(gain > 0)]
        if not len(order):
            break
        left, joined = number.tolist(), []
        for i, j in zip((order // few).tolist(), partners.ravel()[order].tolist()):
            n = left[i] // 2 if i == j else min(left[i], left[j])
            if n:
                left[i] -= n
                left[j] -= n
                joined.append((i, j, n))
                kinds.append({s: kinds[i].get(s, 0) + kinds[j].get(s, 0) for s in kinds[i] | kinds[j]})
        first, second, n = np.array(joined).T
        number = np.append(left, n)
        total = np.vstack([total, total[first] + total[second]])[number > 0]
        kinds = [kind for kind, n in zip(kinds, number.tolist()) if n]
        number = number[number > 0]
    names = [tuple(s) for s in sizes.tolist()]
    return [(Counter({names[s]: k for s, k in kind.items()}), n) for kind, n in zip(kinds, number.tolist())]


def plan_load(load: list[tuple[int, int, int, int]], offers: Offers) -> list[dict]:
    """Plans a load of (CPUs, memory, GPUs, places). Returns which places, by their rank among those
    of their size, go to which instances, ``each`` to one."""
    sizes, counts = np.array([r[:3] for r in load], np.int64), np.array([r[3] for r in load], np.int64)
    if counts.sum() <= EXACT_PLACES:
        instances = [(content, 1) for content in plan_exactly(sizes.repeat(counts, axis=0), offers)]
    else:
        instances = plan_by_joining(sizes, counts, offers)
    plan, dealt, first = [], Counter(), 1
    totals = [[sum(s[d] * k for s, k in content.items()) for d in range(3)] for content, _ in instances]
    for (content, n), offer in zip(instances, offers.cheapest(np.array(totals)).tolist()):
        for size, each in content.items():
            plan.append({**dict(zip(SIZE, size)), "first_place": dealt[size], "places": each * n, "each": each,
                         "first_instance": first, "offer": offer})
            dealt[size] += each * n
        first += n
    return plan


def share_instances(jobs: DataFrame, catalog: DataFrame, price: str = "on_demand_fallback") -> DataFrame:
    """Plans the places of ``jobs`` (site, id, node_ct, num_cpus, mem_gb, num_gpus, hours), where ``hours``
    is an array of the clock hours in which a job runs.

    Returns (site, hour_start, id, node, instance, instancetype, price). Jobs that no offer fits are left
    out. Only the cheapest offer of each size is taken to the driver; instances come in few sizes.
    """
    found = cheapest_by_size(usable_offers(catalog, price)).select("offer.*").orderBy("price", "instancetype").collect()
    offers = Offers([(r.price, r.vcpu, r.memory, (r.gpu or 0) if r.instancetype.startswith("p") else 0) for r in found])
    names = jobs.sparkSession.createDataFrame(
        [(i, r.instancetype, r.price) for i, r in enumerate(found)], "offer int, instancetype string, price decimal(12,5)")

    fits = F.lit(False)
    for vcpu, memory, gpus in offers.size.tolist():
        fits = fits | ((F.col("num_cpus") <= vcpu) & (F.col("mem_gb") <= memory) & (F.col("num_gpus") <= gpus))
    size = [F.greatest(F.col(c).cast("long"), F.lit(0)).alias(c) for c in SIZE]
    running = (jobs.where(fits & (F.col("node_ct") > 0)).select("site", "id", "node_ct", *size, F.explode("hours").alias("hour_start"))
               .checkpoint())
    group = ["site", "hour_start"]
    loads = (running.groupBy(*group, *SIZE).agg(F.sum("node_ct").alias("places"))
             .groupBy(*group).agg(F.sort_array(F.collect_list(F.struct(*SIZE, "places"))).alias("load")).checkpoint())

    def plan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            plans = [plan_load([tuple(map(int, (r[c] for c in (*SIZE, "places")))) for r in load], offers) for load in batch["load"]]
            yield batch.assign(plan=plans)

    tasks = 1 + loads.count() // LOADS_PER_TASK    # a load is a short row that takes long
    plans = loads.select("load").distinct().repartition(tasks, "load").mapInPandas(plan, f"load {loads.schema['load'].dataType.simpleString()}, plan {PLAN}")
    dealt = loads.join(plans, "load").select(*group, F.inline("plan"))
    before = Window.partitionBy(*group, *SIZE).orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    places = (running.withColumn("rank", F.coalesce(F.sum("node_ct").over(before), F.lit(0)))
              .select("*", F.explode(F.sequence(F.lit(1), "node_ct")).alias("node"))
              .withColumn("rank", F.col("rank") + F.col("node") - 1))
    at = F.col("rank") - F.col("first_place")
    return (places.join(dealt, [*group, *SIZE]).where((at >= 0) & (at < F.col("places")))
            .withColumn("instance", F.col("first_instance") + F.floor(at / F.col("each")))
            .join(F.broadcast(names), "offer").select(*group, "id", F.col("node").cast("int").alias("node"), "instance", "instancetype", "price"))
