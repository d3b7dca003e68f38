"""Runnable catalog jobs: price documents and spot quotes to per-region instance catalogs.

Inputs are the tables ``price_docs`` (sku, fetched_at, doc), ``spot_quotes``,
``cloud_regions``, ``cloud_zones`` and the uploaded ``rate_card``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobcost.operators import offers as O
from jobcost.operators.ratecard import rate_card_versions as _versions
from jobcost.operators.ratecard import typed_rate_card as _typed
from jobcost.session import shared_dir
from jobcost.sources.prices import read_price_catalog, write_price_catalog
from jobcost.sources.tables import read_table

DEFAULT_REGION = "nw-east-1"


def _fields(spark: SparkSession, tables: str) -> DataFrame:
    return O.price_document_fields(read_table(spark, tables, "price_docs"))


def _regions(spark, tables):
    return read_table(spark, tables, "cloud_regions")


def _zones(spark, tables):
    return read_table(spark, tables, "cloud_zones")


def _quotes(spark, tables):
    return read_table(spark, tables, "spot_quotes")


def check_region(spark: SparkSession, tables: str, region: str) -> None:
    """Raises ``ValueError`` for a region code missing from ``cloud_regions``."""
    if _regions(spark, tables).where(F.col("region") == region).limit(1).count() == 0:
        raise ValueError(f"unknown region code {region!r}")


def price_document_fields(spark: SparkSession, tables: str) -> DataFrame:
    """Instance attributes and on-demand price of every price document row."""
    return _fields(spark, tables)


def eligible_price_offers(spark: SparkSession, tables: str) -> DataFrame:
    """Linux, shared-tenancy, current-generation offers of every known region."""
    return O.eligible_offers(_fields(spark, tables), _regions(spark, tables))


def standard_instance_families(spark: SparkSession, tables: str) -> DataFrame:
    """Every instance type of the documents with whether the catalog keeps its family."""
    return O.standard_instance_families(_fields(spark, tables))


def region_zone_quotes(spark: SparkSession, tables: str, region: str = DEFAULT_REGION) -> DataFrame:
    """Linux spot quotes from the zones of ``region``."""
    return O.zone_quotes(_quotes(spark, tables), _zones(spark, tables), region)


def latest_quote_per_zone(spark: SparkSession, tables: str,
                          region: str = DEFAULT_REGION) -> DataFrame:
    """The latest Linux spot quote of each instance type in each zone of ``region``."""
    latest = O.latest_quotes(O.zone_quotes(_quotes(spark, tables), _zones(spark, tables), region))
    return latest.select("instancetype", "zone", "price", "ts")


def lowest_spot_price(spark: SparkSession, tables: str, region: str = DEFAULT_REGION) -> DataFrame:
    """Each instance type's lowest latest-zone spot price in ``region``."""
    latest = O.latest_quotes(O.zone_quotes(_quotes(spark, tables), _zones(spark, tables), region))
    return O.lowest_spot(latest).select("instancetype", "spot", "zones")


def price_catalog(spark: SparkSession, tables: str, region: str | None = DEFAULT_REGION) -> DataFrame:
    """The catalog built from price data (not written); every region when ``region`` is None."""
    if region is not None:
        check_region(spark, tables, region)
    return O.build_catalog(_fields(spark, tables), _regions(spark, tables),
                           _zones(spark, tables), _quotes(spark, tables), region)


def build_price_catalog(spark: SparkSession, tables: str, region: str = DEFAULT_REGION,
                        out: str | None = None) -> DataFrame:
    """Builds ``region``'s catalog, replaces its CSV file and returns the file read back."""
    out = out or shared_dir(spark, f"catalog-{region}")
    write_price_catalog(price_catalog(spark, tables, region).drop("region"), out)
    return read_price_catalog(spark, out)


def all_region_catalog(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Builds every region's catalog in one run, one CSV file per region, and returns them."""
    out = out or shared_dir(spark, "catalogs")
    write_price_catalog(price_catalog(spark, tables, None), out, by_region=True)
    return read_price_catalog(spark, out)


def refresh_price_catalog(spark: SparkSession, tables: str,
                          new_since: str = "2026-03-30 00:00:00") -> DataFrame:
    """Publishes every region's catalog from the price data before ``new_since``, replaces it
    with the one from all data, and returns that with each type's previous prices and whether
    it is new, changed or the same."""
    published, since = shared_dir(spark, "published-catalogs"), F.to_timestamp(F.lit(new_since))
    docs, quotes = read_table(spark, tables, "price_docs"), _quotes(spark, tables)
    before = O.build_catalog(O.price_document_fields(docs.where(F.col("fetched_at") < since)),
                             _regions(spark, tables), _zones(spark, tables), quotes.where(F.col("ts") < since), None)
    kept = shared_dir(spark, "previous-catalogs")
    before.write.parquet(kept)
    earlier = spark.read.schema(before.schema).parquet(kept)
    write_price_catalog(earlier, published, by_region=True)
    write_price_catalog(price_catalog(spark, tables, None), published, by_region=True)
    previous = earlier.select("region", "instancetype", F.lit(True).alias("known"), *(
        F.col(c).cast("decimal(12,5)").alias(f"previous_{c}") for c in ("ondemandprice", "spotprice")))
    same = (F.col("ondemandprice").eqNullSafe(F.col("previous_ondemandprice"))
            & F.col("spotprice").eqNullSafe(F.col("previous_spotprice")))
    change = F.when(F.col("known").isNull(), "new").when(same, "same").otherwise("changed")
    return read_price_catalog(spark, published).join(previous, ["region", "instancetype"], "left").select(
        "region", "instancetype", "discount", "gpu", "memory", "ondemandprice", "spotprice", "vcpu",
        "previous_ondemandprice", "previous_spotprice", change.alias("change"))


def typed_rate_card(spark: SparkSession, tables: str) -> DataFrame:
    """The current version of each uploaded rate-card row, typed."""
    return _typed(read_table(spark, tables, "rate_card"))


def catalog_vs_rate_card_diff(spark: SparkSession, tables: str) -> DataFrame:
    """Differences between the catalogs built from price data and the uploaded rate card."""
    return O.catalog_differences(price_catalog(spark, tables, None), typed_rate_card(spark, tables))


def offers_worth_having(spark: SparkSession, tables: str) -> DataFrame:
    """Which rate-card offers no other of their region beats, and what beats the rest."""
    return O.offers_worth_having(typed_rate_card(spark, tables))


def rate_card_versions(spark: SparkSession, tables: str) -> DataFrame:
    """The full upload history of the rate card with validity intervals."""
    return _versions(read_table(spark, tables, "rate_card"))


def on_demand_price_by_os(spark: SparkSession, tables: str) -> DataFrame:
    """On-demand prices per region and instance type, one column per operating system."""
    return O.on_demand_by_os(_fields(spark, tables), _regions(spark, tables))
