"""Classes of job shapes: catalogs are compared once for each class, with the same result as for each job."""

from collections import Counter
from decimal import Decimal

from jobcost.operators.matching import compare_catalogs

OFFER = "region string, instancetype string, vcpu long, memory long, gpu long, discount long, ondemandprice decimal(12,5), spotprice decimal(12,5)"
JOB = "site string, id string, job_id string, num_cpus int, mem_gb long, num_gpus int, node_ct int, walltime_hrs decimal(12,3)"


def test_each_job_gets_the_offer_of_its_class(spark):
    # Made-up offers and jobs.
    sizes = {"m.small": (2, 4, 1), "m.big": (8, 16, 4), "p.big": (8, 32, 9)}

    def offers(*names):
        return spark.createDataFrame([("r", n, *sizes[n][:2], 0, 0, None, Decimal(sizes[n][2])) for n in names], OFFER)

    shapes = {"edge": (2, 4, 0), "between": (3, 4, 0), "memory": (1, 17, 0), "gpu": (1, 1, 1), "too large": (9, 1, 0),
              "no request": (1, 1, None), "no size": (None, 1, 0), "zero": (0, 0, 0)}
    jobs = spark.createDataFrame([("s", n, n, *shape, 1, None) for n, shape in shapes.items()] * 2, JOB)
    compared = compare_catalogs(jobs, offers("m.small", "m.big"), offers("m.big", "p.big"))
    found = Counter((r.id, r.catalog_instancetype, r.card_instancetype) for r in compared.collect())
    want = [("between", "m.big", "m.big"), ("edge", "m.small", "m.big"), ("gpu", None, "p.big"), ("memory", None, "p.big"),
            ("zero", "m.small", "m.big")]
    assert found == Counter(want * 2)
    # Regions and their offers are looked up by class, not gone through for each job.
    assert "Join Inner" in compared._jdf.queryExecution().optimizedPlan().toString()
