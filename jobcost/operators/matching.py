"""Matching jobs to catalog offers: the cheapest fitting instance and its cost.

An offer fits a job when ``vcpu >= num_cpus`` and ``memory >= mem_gb``; CPU jobs may use any
offer, GPU jobs only ``p`` instance types. GPU counts are matched only on request, and a job whose
GPU flag is NULL (no node request) is not priced.

Whether an offer fits depends only on its size (CPUs, memory, GPUs, ``p`` type), so a catalog is
first reduced to the cheapest offer of each size. Instances come in few sizes, however many
offers there are. Those few are sorted by (price, instancetype) and folded into the plan as a
constant; each job takes the first that fits. Jobs are never shuffled, so the plan is a single
scan and runs unchanged on streams.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobcost.operators.helpers import bounded_broadcast, evaluate_once, evaluated_once

OFFER_FIELDS = ["price", "instancetype", "discount", "gpu", "memory", "ondemandprice",
                "spotprice", "vcpu"]
# Job shapes, each with the offers that fit it, of which so many are sent to every executor.
MOST_SHAPES_SENT = 20_000


def usable_offers(catalog: DataFrame, price: str = "spot") -> DataFrame:
    """Offers that can be matched, with the ranking ``price`` column.

    ``price='spot'`` ranks and charges the spot price, where 0 (no spot quote) is a valid,
    winning price. ``price='on_demand_fallback'`` charges the on-demand price for offers
    without a spot quote (spot 0) and drops those that have neither. ``price='quoted_spot'``
    drops offers without a spot quote.
    """
    base = catalog.where(F.col("spotprice").isNotNull() & F.col("vcpu").isNotNull()
                         & F.col("memory").isNotNull())
    if price == "spot":
        p = F.col("spotprice")
    elif price == "on_demand_fallback":
        p = F.when(F.col("spotprice") == 0, F.col("ondemandprice")).otherwise(F.col("spotprice"))
    elif price == "quoted_spot":
        p = F.when(F.col("spotprice") != 0, F.col("spotprice"))
    else:
        raise ValueError(f"unknown price rule {price!r}")
    return base.withColumn("price", p).where(F.col("price").isNotNull())


def fits(o: Column, num_cpus: Column, mem_gb: Column, num_gpus: Column,
         count_gpus: bool = False) -> Column:
    """Whether offer struct ``o`` fits a job of the given shape; with ``count_gpus`` it must
    also have as many GPUs as the job asks for."""
    gpu_offer = o["instancetype"].startswith("p")
    if count_gpus:
        gpu_offer = gpu_offer & (o["gpu"] >= num_gpus)
    return (o["vcpu"] >= num_cpus) & (o["memory"] >= mem_gb) & ((num_gpus == 0) | gpu_offer)


def job_cost(price: Column, node_ct: Column, walltime_hrs: Column) -> Column:
    """Exact ``price * node_ct * hours`` rounded half-up to cents; NULL when a factor is."""
    return F.round(price * node_ct.cast("decimal(10,0)") * walltime_hrs, 2).try_cast("decimal(18,2)")


def is_gpu_type(instancetype: Column) -> Column:
    return instancetype.startswith("p")


def cheapest_by_size(offers: DataFrame, *by: str) -> DataFrame:
    """The cheapest offer of each size as the struct ``offer``, for each value of the columns
    ``by``. Its field ``offers`` counts the offers of that size."""
    best = offers.groupBy(*by, "vcpu", "memory", "gpu", is_gpu_type(F.col("instancetype")).alias("p")).agg(
        F.min(F.struct(*OFFER_FIELDS)).alias("best"), F.count("*").alias("offers"))
    return best.select(*by, F.struct("best.*", "offers").alias("offer"))


def sorted_list(value: Column) -> Column:
    """Aggregates ``value`` into a sorted array, leaving out NULLs."""
    return F.sort_array(F.collect_list(value))


def as_constant(one_row: DataFrame, column: str) -> Column:
    """The value of ``column`` in the only row of ``one_row`` as a constant. It travels as JSON
    text, from which Spark restores the exact type."""
    text = one_row.select(F.to_json(column)).first()[0]
    return F.from_json(F.lit(text), one_row.schema[column].dataType)


def fitting_offers(offers: Column, count_gpus: bool = False) -> Column:
    """Those of the sorted ``offers`` that fit the job in the row, cheapest first; NULL when its
    GPU flag is."""
    shape = F.col("num_cpus"), F.col("mem_gb"), F.col("num_gpus")
    return F.when(F.col("num_gpus").isNotNull(), F.filter(offers, lambda o: fits(o, *shape, count_gpus)))


def size_constant(offers: DataFrame) -> Column:
    """The cheapest offer of each size, sorted by price, as a constant array."""
    return as_constant(cheapest_by_size(offers).agg(sorted_list(F.col("offer")).alias("offers")), "offers")


def choose_offers(jobs: DataFrame, offers: DataFrame, count_gpus: bool = False) -> DataFrame:
    """Adds ``best``, the cheapest fitting offer struct, or NULL when none fits."""
    best = F.get(fitting_offers(size_constant(offers), count_gpus), 0)
    return jobs.select("*", evaluated_once(best).alias("best"))


def estimate_costs(jobs: DataFrame, catalog: DataFrame, region: str | Column | None = None,
                   price: str = "spot", keep_unpriced: bool = False,
                   count_gpus: bool = False) -> DataFrame:
    """Prices each job row on its cheapest fitting offer: job columns, offer columns,
    ``job_cost`` and ``region``.

    Rows that cannot be priced (no node request, or nothing fits) are dropped unless
    ``keep_unpriced``. Repeated job rows are each priced. The ``spotprice`` column shows the
    price charged. With ``count_gpus`` an offer needs as many GPUs as the job asks for.
    """
    chosen = choose_offers(jobs, usable_offers(catalog, price), count_gpus)
    if not keep_unpriced:
        chosen = chosen.where(F.col("best").isNotNull())
    region_col = region if isinstance(region, Column) else F.lit(region).cast("string")
    return chosen.select(
        *jobs.columns, "best.discount", "best.gpu", "best.instancetype", "best.memory",
        "best.ondemandprice", F.col("best.price").alias("spotprice"), "best.vcpu",
        job_cost(F.col("best.price"), F.col("node_ct"), F.col("walltime_hrs")).alias("job_cost"),
        region_col.alias("region"))


def feasible_pairs(jobs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every job row with every offer it fits, ranked by (spot price, instancetype).

    The output is the pairs themselves, so its size is inherent. Offers are found and ranked
    once for each distinct job shape, by way of the sizes that fit it. The few job columns are
    checkpointed, since both the shapes and the pairs come from them.
    """
    offers = usable_offers(catalog).withColumn("p", is_gpu_type(F.col("instancetype")))
    shape = ["is_gpu", "num_cpus", "mem_gb"]
    shaped = (jobs.withColumn("is_gpu", F.col("num_gpus") > 0).dropna(subset=shape)
              .select("site", "id", "job_id", *shape).checkpoint())
    sizes = (shaped.select(*shape).distinct()
             .select("*", F.col("is_gpu").cast("int").alias("num_gpus"))
             .select(*shape, F.explode(fitting_offers(size_constant(offers))).alias("o"))
             .select(*shape, "o.vcpu", "o.memory", is_gpu_type(F.col("o.instancetype")).alias("p")).distinct())
    ranked = (sizes.join(offers, ["vcpu", "memory", "p"]).groupBy(*shape)
              .agg(sorted_list(F.struct("spotprice", "instancetype")).alias("offers")).checkpoint())
    return shaped.join(bounded_broadcast(ranked, MOST_SHAPES_SENT), shape).select(
        "site", "id", "job_id", F.posexplode("offers").alias("place", "o")).select(
        "site", "id", "job_id", "o.instancetype", "o.spotprice", (F.col("place") + 1).alias("rank"))


def shape_offer_counts(jobs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per distinct (job_class, num_cpus, mem_gb): job rows, fitting offers, the cheapest."""
    gpu = (F.col("num_gpus") > 0).cast("int")
    shapes = (jobs.where(F.col("num_gpus").isNotNull())
              .groupBy(gpu.alias("num_gpus"), "num_cpus", "mem_gb").agg(F.count("*").alias("job_rows")))
    fit = shapes.select("*", evaluated_once(fitting_offers(size_constant(usable_offers(catalog)))).alias("fit"))
    return fit.select(
        F.when(F.col("num_gpus") > 0, "gpu").otherwise("cpu").alias("job_class"),
        "num_cpus", "mem_gb", "job_rows",
        F.aggregate("fit", F.lit(0).cast("bigint"), lambda n, o: n + o["offers"]).alias("offers"),
        F.get("fit", 0)["instancetype"].alias("cheapest_instancetype"),
        F.get("fit", 0)["spotprice"].alias("cheapest_spotprice"))


def cheapest_regions(jobs: DataFrame, offers: DataFrame) -> DataFrame:
    """For each job row, the region whose offers price it lowest, ties to the lower price, then
    to the first region by name, and how many regions have an offer that fits."""
    per_region = (cheapest_by_size(offers, "region").groupBy("region")
                  .agg(sorted_list(F.col("offer")).alias("offers"))
                  .agg(sorted_list(F.struct("region", "offers")).alias("regions")))

    def option(r: Column) -> Column:
        best = F.get(fitting_offers(r["offers"]), 0)
        return F.struct(r["region"].alias("region"), best.alias("best"))

    def ranked(x: Column) -> Column:
        cost = job_cost(x["best"]["price"], F.col("node_ct"), F.col("walltime_hrs"))
        return F.struct(cost.isNull().alias("no_cost"), cost.alias("job_cost"),
                        x["best"]["price"].alias("spotprice"), x["region"].alias("region"),
                        x["best"]["instancetype"].alias("instancetype"))

    options = F.filter(F.transform(as_constant(per_region, "regions"), option), lambda x: x["best"].isNotNull())
    found = jobs.select("site", "id", "job_id", "node_ct", "walltime_hrs", evaluated_once(options).alias("options"))
    return (found.where(F.size("options") > 0)
            .select("site", "id", "job_id", F.size("options").cast("bigint").alias("regions_fitting"),
                    F.array_min(F.transform("options", ranked)).alias("w"))
            .select("site", "id", "job_id", "regions_fitting", "w.region", "w.instancetype",
                    "w.spotprice", "w.job_cost"))


def size_classes(offers: DataFrame) -> tuple[DataFrame, dict[str, Column]]:
    """Job shapes that stand for all others: (num_cpus, mem_gb, num_gpus) at the CPU counts and memory
    sizes that ``offers`` have. Also the columns that give a job's class; the same offers fit a job
    and its class, and none fit a job without one."""
    sizes = offers.agg(F.struct(F.sort_array(F.collect_set("vcpu")).alias("num_cpus"),
                                F.sort_array(F.collect_set("memory")).alias("mem_gb")).alias("sizes"))
    classes = (sizes.select("sizes", F.explode("sizes.num_cpus").alias("num_cpus"))
               .select("num_cpus", F.explode("sizes.mem_gb").alias("mem_gb"))
               .select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias("num_gpus")))
    steps = as_constant(sizes, "sizes")

    def least_size(c: str) -> Column:
        return F.get(F.filter(steps[c], lambda size: size >= F.col(c)), 0)

    return classes, {"num_cpus": least_size("num_cpus"), "mem_gb": least_size("mem_gb"),
                     "num_gpus": (F.col("num_gpus") != 0).cast("int")}


def compare_catalogs(jobs: DataFrame, catalog: DataFrame, card: DataFrame) -> DataFrame:
    """Prices each job row in every region from two sets of offers, side by side, where at least
    one has an offer that fits. Offers are chosen once for each class of job shapes."""
    sides = {"catalog": catalog, "card": card}
    both = None
    for name, offers in sides.items():
        part = cheapest_by_size(usable_offers(offers), "region").withColumn("side", F.lit(name))
        both = part if both is None else both.unionByName(part)
    both = both.checkpoint()
    regions = both.groupBy("region").agg(
        *[sorted_list(F.when(F.col("side") == s, F.col("offer"))).alias(s) for s in sides])
    classes, class_of_job = size_classes(both.select("offer.*"))
    chosen = classes.crossJoin(F.broadcast(regions)).select(
        *[F.col(c).alias(f"class_{c}") for c in class_of_job], "region",
        *[F.get(fitting_offers(F.col(s)), 0).alias(s) for s in sides]).select(
        *[f"class_{c}" for c in class_of_job], "region",
        *[F.col(f"{s}.{c}").alias(f"{s}_{c}") for s in sides for c in ("instancetype", "price")]).where(
        F.col("catalog_price").isNotNull() | F.col("card_price").isNotNull()).checkpoint()
    read = evaluate_once(jobs.select("site", "id", "job_id", "node_ct", "walltime_hrs", *class_of_job))
    sized = read.select("*", *[value.alias(f"class_{c}") for c, value in class_of_job.items()])
    priced = sized.join(bounded_broadcast(chosen), [f"class_{c}" for c in class_of_job]).select(
        "site", "id", "job_id", "region", *[c for s in sides for c in (
            F.col(f"{s}_instancetype"), F.col(f"{s}_price").alias(f"{s}_spotprice"),
            job_cost(F.col(f"{s}_price"), F.col("node_ct"), F.col("walltime_hrs")).alias(f"{s}_cost"))])
    return priced.select("*", (F.col("catalog_cost") - F.col("card_cost")).cast("decimal(18,2)").alias("cost_difference"))


def unpriced_jobs(jobs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Job rows an estimate drops, with the reason: no_request, no_size or no_fit."""
    chosen = choose_offers(jobs, usable_offers(catalog)).where(F.col("best").isNull())
    reason = (F.when(F.col("num_gpus").isNull(), "no_request")
              .when(F.col("num_cpus").isNull() | F.col("mem_gb").isNull(), "no_size")
              .otherwise("no_fit"))
    return chosen.select("site", "id", "job_id", "num_cpus", "num_gpus", "mem_gb",
                         reason.alias("reason"))
