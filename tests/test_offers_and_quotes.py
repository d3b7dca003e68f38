"""The frontier of offers and the survival of bids, against plain Python versions."""

import datetime as dt
import math
import random
from decimal import Decimal

from jobcost.operators.matching import estimate_costs
from jobcost.operators.offers import offers_worth_having
from jobcost.plans import catalog, estimate
from tests.conftest import data_dir


def test_frontier_equals_comparison_of_all_offers(spark):
    rng = random.Random(4)
    rows = [(rng.choice("ab"), f"{rng.choice('mp')}{i}", rng.choice([1, 2, 4, 8, None]), rng.choice([2, 4, 8]),
             Decimal(rng.choice([1, 2, 3, 4, 0])) if i % 9 else None, 1) for i in range(150)]
    offers = spark.createDataFrame(rows, "region string, instancetype string, vcpu long, memory long, spotprice decimal(12,5), gpu long")
    got = {(r[0], r[1]): r[5] for r in offers_worth_having(offers).collect()}
    usable = [r for r in rows if None not in r[:5]]

    def beats(a, b):
        same = (a[1][0] == "p") == (b[1][0] == "p") and a[2:5] == b[2:5]
        return a[0] == b[0] and a[2] >= b[2] and a[3] >= b[3] and a[4] <= b[4] and (a[1][0] == "p" or b[1][0] != "p") and not same

    best = [a for a in usable if not any(beats(b, a) for b in usable)]
    want = {(r[0], r[1]): min(((a[4], a[1]) for a in best if beats(a, r)), default=(None, None))[1] for r in usable}
    assert got == want


def test_estimates_need_only_the_offers_worth_having(spark):
    tables = data_dir("sf0.01")
    card = estimate.region_catalog(spark, tables)
    worth = catalog.offers_worth_having(spark, tables).where("region = 'nw-east-1' and beaten_by is null")
    jobs = estimate.job_table(spark, tables)
    whole, some = (estimate_costs(jobs, c).select("site", "id", "job_id", "job_cost")
                   for c in (card, card.join(worth.select("instancetype"), "instancetype", "left_semi")))
    assert whole.exceptAll(some).count() == 0 and some.exceptAll(whole).count() == 0


def survival(series, hours):
    """Kaplan-Meier estimate over lists of (time, price)."""
    latest = max(t for s in series for t, _ in s)
    lengths = []
    for s in series:
        for t, price in s:
            end = next((u for u, p in s if u > t and p > price * Decimal("1.1")), None)
            lengths.append(((end or latest) - t, end is not None))
    span = dt.timedelta(hours=hours)
    kept = 1.0
    for t in {n for n, lost in lengths if lost and n <= span}:
        kept *= 1 - lengths.count((t, True)) / sum(n >= t for n, _ in lengths)
    return len(lengths), sum(n >= span for n, _ in lengths), kept
