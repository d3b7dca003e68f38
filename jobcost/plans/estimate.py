"""Runnable estimate jobs: price finished jobs on the cheapest fitting instance.

The catalog is either an uploaded rate card (``typed_rate_card``) or one built from price
documents and spot quotes (``plans.catalog``). Jobs come from the Torque log unless a written
job table is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobcost.functions import parsing as P
from jobcost.operators import matching as M
from jobcost.operators import normalize as N
from jobcost.operators.ratecard import typed_rate_card as _typed_rate_card
from jobcost.operators.sharing import share_instances
from jobcost.plans.catalog import price_catalog
from jobcost.session import shared_dir
from jobcost.sources.estimates import read_estimates, write_estimates
from jobcost.sources.logs import read_jobs
from jobcost.sources.tables import read_acct_log, read_table

DEFAULT_REGION = "nw-east-1"

STAGE_COUNTS_SCHEMA = ("raw_rows bigint, job_rows bigint, gpu_jobs bigint, cpu_jobs bigint, "
                       "offers bigint, gpu_offers bigint, cpu_pairs bigint, gpu_pairs bigint, priced bigint")


def typed_rate_card(spark: SparkSession, tables: str) -> DataFrame:
    """The current, typed version of each instance type per region from the rate card."""
    return _typed_rate_card(read_table(spark, tables, "rate_card"))


def region_catalog(spark: SparkSession, tables: str, region: str = DEFAULT_REGION) -> DataFrame:
    """The rate-card catalog of one region."""
    return typed_rate_card(spark, tables).where(F.col("region") == region)


def job_table(spark: SparkSession, tables: str, jobs_path: str | None = None,
              node_reader=P.node_request, memory_reader=P.memory_gb_as_kb) -> DataFrame:
    if jobs_path is not None:
        return read_jobs(spark, jobs_path)
    return N.normalize_torque(read_acct_log(spark, tables), node_reader=node_reader,
                              memory_reader=memory_reader)


def estimates(spark: SparkSession, tables: str, region: str = DEFAULT_REGION,
              jobs_path: str | None = None, price: str = "spot",
              node_reader=P.node_request, memory_reader=P.memory_gb_as_kb) -> DataFrame:
    """The priced job rows (not written): input of the cost reports."""
    jobs = job_table(spark, tables, jobs_path, node_reader, memory_reader)
    return M.estimate_costs(jobs, region_catalog(spark, tables, region), region, price=price)


def _written(spark: SparkSession, df: DataFrame, out: str | None, name: str) -> DataFrame:
    out = out or shared_dir(spark, name)
    write_estimates(df, out)
    return read_estimates(spark, out)


def estimate_job_costs(spark: SparkSession, tables: str, region: str = DEFAULT_REGION,
                       out: str | None = None, jobs_path: str | None = None) -> DataFrame:
    """Prices every finished job on the region's cheapest fitting offer and writes the
    estimate table (unpartitioned Parquet)."""
    return _written(spark, estimates(spark, tables, region, jobs_path), out, "estimates")


def estimate_on_demand_fallback(spark: SparkSession, tables: str,
                                region: str = DEFAULT_REGION) -> DataFrame:
    """As the estimate, but offers without a spot quote charge their on-demand price."""
    return estimates(spark, tables, region, price="on_demand_fallback")


def estimate_named_node_request(spark: SparkSession, tables: str,
                                region: str = DEFAULT_REGION) -> DataFrame:
    """As the estimate, with CPUs and GPUs read from the named ppn and gpus fields."""
    return estimates(spark, tables, region, node_reader=P.named_node_request)


def gpu_type_aware_estimate(spark: SparkSession, tables: str, region: str = DEFAULT_REGION) -> DataFrame:
    """As with named node requests, but a GPU job only fits instances with at least as many
    GPUs as it asked for."""
    jobs = job_table(spark, tables, node_reader=P.named_node_request)
    return M.estimate_costs(jobs, region_catalog(spark, tables, region), region, count_gpus=True)


def share_instances_between_jobs(spark: SparkSession, tables: str, region: str = DEFAULT_REGION, first: str = "2026-01-01",
                                 end: str = "2026-04-01") -> DataFrame:
    """Plans which jobs share instances in each clock hour from day ``first`` to before day ``end``, so
    that a site pays for fewer instances than one per node."""
    start, stop = (F.unix_seconds(F.to_timestamp(F.lit(day))) for day in (first, end))
    first_hour = F.floor(F.greatest("start_time", start) / 3600) * 3600
    last_hour = F.floor((F.least("end_time", stop) - 1) / 3600) * 3600
    hours = F.transform(F.sequence(first_hour, last_hour, F.lit(3600)), F.timestamp_seconds)
    jobs = (gpu_type_aware_estimate(spark, tables, region).where(F.greatest("start_time", start) < F.least("end_time", stop))
            .select("site", "id", "node_ct", "num_cpus", "mem_gb", "num_gpus", hours.alias("hours")).dropDuplicates(["site", "id"]))
    return share_instances(jobs, region_catalog(spark, tables, region))


def estimate_memory_units(spark: SparkSession, tables: str,
                          region: str = DEFAULT_REGION) -> DataFrame:
    """As the estimate, with used memory converted by its unit suffix."""
    return estimates(spark, tables, region, memory_reader=P.memory_gb_by_unit)


def feasible_job_offer_pairs(spark: SparkSession, tables: str, region: str = DEFAULT_REGION) -> DataFrame:
    """Every job row with every offer it fits, ranked by spot price."""
    return M.feasible_pairs(job_table(spark, tables), region_catalog(spark, tables, region))


def job_shape_offer_counts(spark: SparkSession, tables: str, region: str = DEFAULT_REGION) -> DataFrame:
    """Per distinct job shape: job rows, fitting offers and the cheapest one."""
    return M.shape_offer_counts(job_table(spark, tables), region_catalog(spark, tables, region))


def unpriced_jobs(spark: SparkSession, tables: str, region: str = DEFAULT_REGION) -> DataFrame:
    """Job rows the estimate drops, with the reason."""
    return M.unpriced_jobs(job_table(spark, tables), region_catalog(spark, tables, region))


def estimate_stage_counts(spark: SparkSession, tables: str,
                          region: str = DEFAULT_REGION) -> DataFrame:
    """Row counts at each stage of an estimate run, in one row (three small count jobs)."""
    raw = read_acct_log(spark, tables)
    catalog = region_catalog(spark, tables, region)
    chosen = M.choose_offers(job_table(spark, tables), M.usable_offers(catalog))
    # One pass over the jobs gives every job count; the catalog and the raw log are counted
    # separately, and pair counts are products, never materialised.
    jobs = chosen.agg(F.count(F.lit(1)).alias("job_rows"),
                      F.count_if(F.col("num_gpus") > 0).alias("gpu_jobs"),
                      F.count_if(F.col("num_gpus") == 0).alias("cpu_jobs"),
                      F.count_if(F.col("best").isNotNull()).alias("priced")).first()
    offers = catalog.agg(F.count(F.lit(1)).alias("offers"),
                         F.count_if(F.col("instancetype").startswith("p")).alias("gpu_offers")).first()
    raw_rows = raw.count()
    row = [(raw_rows, jobs["job_rows"], jobs["gpu_jobs"], jobs["cpu_jobs"], offers["offers"],
            offers["gpu_offers"], jobs["cpu_jobs"] * offers["offers"],
            jobs["gpu_jobs"] * offers["gpu_offers"], jobs["priced"])]
    return spark.createDataFrame(row, STAGE_COUNTS_SCHEMA)


def cheapest_region_per_job(spark: SparkSession, tables: str) -> DataFrame:
    """For each job row with a node count, the region whose rate card prices it lowest."""
    jobs = job_table(spark, tables).where(F.col("node_ct").isNotNull())
    return M.cheapest_regions(jobs, M.usable_offers(typed_rate_card(spark, tables)))


def estimate_by_region_catalog(spark: SparkSession, tables: str, jobs_path: str | None = None) -> DataFrame:
    """Prices each job in every region from the catalog built from price data and from the
    uploaded rate card, side by side."""
    return M.compare_catalogs(job_table(spark, tables, jobs_path), price_catalog(spark, tables, None),
                              typed_rate_card(spark, tables))
