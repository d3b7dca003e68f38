"""Instance catalog from price documents and spot-price history.

The catalog of a region has one row per standard instance type sold there: its size, the
on-demand price of its Linux, shared-tenancy, current-generation product and the lowest of
the latest spot quotes across the region's zones, with the discount spot gives. All regions
are built in one plan: documents are matched to regions by location and quotes by zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobcost.functions import parsing as P
from jobcost.functions import pricing as PR
from jobcost.operators.helpers import (bounded_broadcast, evaluate_once, first_per_key,
                                       latest_first, nulls_last)

# Price documents are parsed with opaque keys kept as maps: attribute names vary in case
# and the term and rate keys are product-specific ids.
PRICE_DOC_SCHEMA = (
    "product struct<attributes: map<string,string>>, "
    "terms struct<OnDemand: map<string, struct<priceDimensions: "
    "map<string, struct<pricePerUnit: struct<USD: string>>>>>>")

RESERVED_TERMS_SCHEMA = (
    "terms struct<Reserved: map<string, struct<termAttributes: map<string,string>, priceDimensions: "
    "map<string, struct<unit: string, pricePerUnit: struct<USD: string>>>>>>")

# Attributes read from a document, as (output column, attribute name matched without case).
DOC_ATTRIBUTES = [
    ("instancetype", "instanceType"), ("operating_system", "operatingSystem"),
    ("location", "location"), ("pre_installed_sw", "preInstalledSw"), ("tenancy", "tenancy"),
    ("capacity_status", "capacityStatus"), ("current_generation", "currentGeneration"),
]

def attribute_of(entries: str, name: str):
    hit = F.filter(F.col(entries), lambda e: F.lower(e["key"]) == name.lower())
    return F.get(hit, 0)["value"]


def parsed_documents(docs: DataFrame) -> DataFrame:
    """Documents with their attribute entries and the raw on-demand USD price text."""
    j = F.from_json("doc", PRICE_DOC_SCHEMA)
    parsed = evaluate_once(docs.select("sku", "fetched_at", "doc", j.alias("_j")))
    first_term = F.get(F.map_values("_j.terms.OnDemand"), 0)
    first_rate = F.get(F.map_values(first_term["priceDimensions"]), 0)
    return evaluate_once(parsed.select(
        "sku", "fetched_at", "doc",
        F.map_entries("_j.product.attributes").alias("_entries"),
        first_rate["pricePerUnit"]["USD"].alias("usd_text")))


def price_document_fields(docs: DataFrame, *more: Column) -> DataFrame:
    """Instance attributes and on-demand hourly price of each price document row, and ``more``
    columns read from ``doc``."""
    p = parsed_documents(docs)
    return p.select(
        "sku", "fetched_at",
        *[attribute_of("_entries", name).alias(col) for col, name in DOC_ATTRIBUTES],
        P.parse_int(attribute_of("_entries", "vcpu")).alias("vcpu"),
        PR.memory_gib(attribute_of("_entries", "memory")).alias("memory"),
        F.when(attribute_of("_entries", "gpu").isNull(), F.lit(0).cast("bigint"))
         .otherwise(P.parse_int(attribute_of("_entries", "gpu"))).alias("gpu"),
        P.parse_decimal("usd_text", "decimal(38,10)").try_cast("decimal(20,10)").alias("ondemand_usd"),
        *more)


def _norm(c: str):
    return F.lower(F.trim(F.col(c)))


def priced_offers(fields: DataFrame, regions: DataFrame) -> DataFrame:
    """Documents of Linux, no pre-installed software, shared tenancy, used capacity and current
    generation, with the known region they are for."""
    ok = ((_norm("operating_system") == "linux") & (_norm("pre_installed_sw") == "na")
          & (_norm("tenancy") == "shared") & (_norm("capacity_status") == "used")
          & (_norm("current_generation") == "yes"))
    return fields.where(ok).join(bounded_broadcast(regions.select("region", "location")), "location")


def eligible_offers(fields: DataFrame, regions: DataFrame) -> DataFrame:
    """The priced offers, one row per (region, sku), the latest fetch winning (ties to the lower
    on-demand price)."""
    located = priced_offers(fields, regions)
    cols = ["instancetype", "vcpu", "memory", "gpu", "ondemand_usd", "fetched_at"]
    best = first_per_key(located, ["region", "sku"],
                         [latest_first(F.col("fetched_at")), *nulls_last(F.col("ondemand_usd")),
                          *nulls_last(F.col("instancetype"))], cols)
    return best.select("region", "sku", "instancetype", "vcpu", "memory", "gpu",
                       "ondemand_usd", "fetched_at")


def reserved_rate(doc: str) -> Column:
    """The lowest hourly price of a document's one-year reservations without upfront payment."""
    terms = F.map_values(F.from_json(doc, RESERVED_TERMS_SCHEMA)["terms"]["Reserved"])
    yearly = F.filter(terms, lambda t: (t["termAttributes"]["LeaseContractLength"] == "1yr")
                      & (t["termAttributes"]["PurchaseOption"] == "No Upfront"))
    rates = F.filter(F.flatten(F.transform(yearly, lambda t: F.map_values(t["priceDimensions"]))),
                     lambda rate: F.lower(rate["unit"]).startswith("h"))
    return F.array_min(F.transform(rates, lambda rate: rate["pricePerUnit"]["USD"].try_cast("decimal(20,10)")))


def hourly_rates(docs: DataFrame, regions: DataFrame, region: str) -> DataFrame:
    """On-demand and reserved price of each instance type in ``region``, from its latest document
    (ties to the lower prices); types without either price are left out."""
    fields = price_document_fields(docs, reserved_rate("doc").alias("reserved_usd"))
    best = first_per_key(priced_offers(fields, regions.where(F.col("region") == region)), ["instancetype"],
                         [latest_first(F.col("fetched_at")), *nulls_last(F.col("ondemand_usd")),
                          *nulls_last(F.col("reserved_usd"))], ["ondemand_usd", "reserved_usd"])
    return best.dropna()


def standard_instance_families(fields: DataFrame) -> DataFrame:
    """Each distinct instance type with whether the catalog keeps its family."""
    types = fields.where(F.col("instancetype").isNotNull()).select("instancetype").distinct()
    return types.select("instancetype", PR.is_standard_instance("instancetype").alias("kept"))


def zone_quotes(quotes: DataFrame, zones: DataFrame, region: str | None = None) -> DataFrame:
    """Linux spot quotes tagged with the region of their zone; quotes from zones not in the
    zone table (retired zones) are dropped. ``region`` limits them to one region."""
    z = zones.select("zone", "region")
    if region is not None:
        z = z.where(F.col("region") == region)
    linux = quotes.where(F.col("product") == PR.LINUX_SPOT_PRODUCT)
    return linux.join(bounded_broadcast(z), "zone") \
        .select("region", "instancetype", "zone", "product", "price", "ts")


def latest_quotes(zq: DataFrame) -> DataFrame:
    """The latest quote of each (region, instancetype, zone), ties to the lower price.

    A partial ``min`` per key, so a busy instance type is reduced in every task first.
    """
    return first_per_key(zq, ["region", "instancetype", "zone"],
                         [latest_first(F.col("ts")), F.col("price")], ["price", "ts"])


def lowest_spot(latest: DataFrame) -> DataFrame:
    """Per (region, instancetype): the lowest latest-zone price and the zones having one.

    Prices of 99 and more are placeholders and are ignored.
    """
    return (latest.where(F.col("price") < PR.ABSURD_SPOT_PRICE)
            .groupBy("region", "instancetype")
            .agg(F.min("price").alias("spot"), F.count(F.lit(1)).alias("zones")))


def build_catalog(fields: DataFrame, regions: DataFrame, zones: DataFrame, quotes: DataFrame,
                  region: str | None = None) -> DataFrame:
    """The instance catalog of one region, or of every region (``region=None``).

    Columns: discount, gpu, instancetype, memory, ondemandprice, spotprice, vcpu, region.
    Offers without any quote get spot price 0 and discount 0 (such an offer wins every job it
    fits in the spot estimate; ``estimate_on_demand_fallback`` charges on-demand instead).
    """
    offers = eligible_offers(fields, regions)
    if region is not None:
        offers = offers.where(F.col("region") == region)
    offers = offers.where(F.col("instancetype").isNotNull()
                          & PR.is_standard_instance("instancetype"))
    per_type = first_per_key(offers, ["region", "instancetype"],
                             [latest_first(F.col("fetched_at")),
                              *nulls_last(F.col("ondemand_usd")), F.col("sku")],
                             ["vcpu", "memory", "gpu", "ondemand_usd"])
    spot = lowest_spot(latest_quotes(zone_quotes(quotes, zones, region)))
    joined = per_type.join(spot, ["region", "instancetype"], "left")
    return joined.select(
        PR.discount_percent("ondemand_usd", "spot").alias("discount"),
        "gpu", "instancetype", "memory",
        F.round("ondemand_usd", 5).cast("decimal(12,5)").alias("ondemandprice"),
        F.round(F.coalesce(F.col("spot"), F.lit(0)), 5).cast("decimal(12,5)").alias("spotprice"),
        "vcpu", "region")


def catalog_differences(built: DataFrame, card: DataFrame) -> DataFrame:
    """Rows of two catalogs keyed by (region, instancetype) that are not identical.

    'added' only in ``built``, 'removed' only in ``card``, 'changed' when any of vcpu, memory,
    gpu, ondemandprice or spotprice differ (NULL differs from any value).
    """
    cols = ["vcpu", "memory", "gpu", "ondemandprice", "spotprice"]
    b = built.select("region", "instancetype", F.lit(True).alias("_b"),
                     *[F.col(c).alias(f"b_{c}") for c in cols])
    c = card.select("region", "instancetype", F.lit(True).alias("_c"),
                    *[F.col(x).alias(f"c_{x}") for x in cols])
    j = b.join(c, ["region", "instancetype"], "full_outer")
    differs = F.lit(False)
    for x in cols:
        differs = differs | ~F.col(f"b_{x}").eqNullSafe(F.col(f"c_{x}"))
    status = (F.when(F.col("_c").isNull(), "added").when(F.col("_b").isNull(), "removed")
              .when(differs, "changed"))
    return j.select("region", "instancetype", status.alias("status"),
                    F.col("b_spotprice").alias("built_spotprice"),
                    F.col("c_spotprice").alias("card_spotprice")) \
        .where(F.col("status").isNotNull())


OS_COLUMNS = ["linux", "windows", "rhel", "suse"]


def on_demand_by_os(fields: DataFrame, regions: DataFrame) -> DataFrame:
    """On-demand price per (region, instancetype) pivoted by operating system.

    Each cell takes the latest fetch, ties to the lower price; the pivot values are fixed so
    the plan is one aggregation.
    """
    ok = ((_norm("tenancy") == "shared") & (_norm("pre_installed_sw") == "na")
          & (_norm("capacity_status") == "used"))
    rows = (fields.where(ok).join(bounded_broadcast(regions.select("region", "location")), "location")
            .select("region", "instancetype", _norm("operating_system").alias("os"),
                    "fetched_at", "ondemand_usd"))
    cell = F.min(F.struct(latest_first(F.col("fetched_at")).alias("t"),
                          F.col("ondemand_usd").isNull().alias("n"),
                          F.col("ondemand_usd").alias("p")))
    pivoted = rows.groupBy("region", "instancetype").pivot("os", OS_COLUMNS).agg(cell)
    return pivoted.select("region", "instancetype", *[F.col(o)["p"].alias(o) for o in OS_COLUMNS])


def offers_worth_having(offers: DataFrame) -> DataFrame:
    """Each typed offer (region, instancetype, vcpu, memory, spotprice) with the better offer that
    makes it pointless, or NULL.

    An offer beats another of its region that is no larger and no cheaper, and takes GPU jobs
    (``p`` types) only if the better one does too. Of those that beat an offer and are beaten by
    none themselves, ``beaten_by`` names the cheapest. Offers are compared with the cheapest of
    each size, of which a region has few, not with each other.
    """
    usable = offers.dropna(subset=["spotprice", "vcpu", "memory"]).select(
        "region", "instancetype", "vcpu", "memory", "spotprice", F.col("instancetype").startswith("p").alias("p"))
    size = ["vcpu", "memory", "p"]
    cheapest = usable.groupBy("region", *size).agg(F.min(F.struct("spotprice", "instancetype")).alias("best"))
    by_region = cheapest.groupBy("region").agg(F.collect_list(F.struct("best.*", *size)).alias("sizes"))

    def beats(a: Column, b) -> Column:
        no_worse = (a["vcpu"] >= b["vcpu"]) & (a["memory"] >= b["memory"]) & (a["spotprice"] <= b["spotprice"]) & (a["p"] | ~b["p"])
        equal = F.lit(True)
        for c in (*size, "spotprice"):
            equal = equal & (a[c] == b[c])
        return no_worse & ~equal

    unbeaten = F.filter("sizes", lambda b: ~F.exists("sizes", lambda a: beats(a, b)))
    frontier = by_region.select("region", unbeaten.alias("frontier"))
    own = {c: F.col(c) for c in (*size, "spotprice")}
    best = F.array_min(F.filter("frontier", lambda a: beats(a, own)))
    return usable.join(frontier, "region").select("region", "instancetype", "vcpu", "memory", "spotprice",
                                                  best["instancetype"].alias("beaten_by"))
