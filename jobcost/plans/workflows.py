"""Multi-step jobs: a customer's whole estimate, scheduler dispatch, partition reloads,
re-pricing merges, SQL table registration and dependency workflows.

Steps exchange data through written tables, so each step's output survives the loss of
executors and later steps read only what they need (date partitions, columns).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobcost.operators import matching as M
from jobcost.operators.critical_path import critical_paths
from jobcost.operators.graph import connected_components
from jobcost.operators.helpers import first_per_key
from jobcost.operators.normalize import normalize_torque
from jobcost.operators.offers import build_catalog, price_document_fields
from jobcost.operators.ratecard import typed_rate_card as _typed
from jobcost.plans.catalog import price_catalog
from jobcost.plans.estimate import DEFAULT_REGION
from jobcost.plans.slurm import AS_OF, estimate_slurm_export, slurm_jobs
from jobcost.schemas import CATALOG_COLUMNS, JOB_SCHEMA_DDL, PARTITION_COLUMNS
from jobcost.session import shared_dir
from jobcost.sources.estimates import read_estimates, write_estimates
from jobcost.sources.logs import read_delivered_logs, read_jobs, write_jobs
from jobcost.sources.prices import (read_price_catalog, read_price_documents, read_spot_history,
                                    write_price_catalog)
from jobcost.sources.replace import replace_table
from jobcost.sources.tables import read_acct_log, read_table, table_path

SCHEDULERS = ("torque", "sge", "slurm")


def customer_cost_estimate(spark: SparkSession, tables: str, site: str = "korvane",
                           region: str = DEFAULT_REGION, out: str | None = None) -> DataFrame:
    """A customer's whole estimate: build and write the region's catalog from price data,
    normalise and write the site's Torque log partitioned by date, then price the written
    jobs against the written catalog and write the estimate table."""
    log = read_acct_log(spark, tables).where(F.col("site") == site)
    return _write_estimate(spark, normalize_torque(log), price_catalog(spark, tables, region), region,
                           out or shared_dir(spark, f"customer-{site}"))


def estimate_from_logs(spark: SparkSession, tables: str, scheduler: str = "torque",
                       region: str = DEFAULT_REGION, out: str | None = None,
                       slurm_export: str | None = None) -> DataFrame:
    """Estimates costs straight from a raw log, choosing reader and normaliser by scheduler name
    ('torque', 'sge' or 'slurm', any case); writes the jobs, then the estimates. Slurm jobs come
    from the pipe-delimited files at ``slurm_export`` if given, else from the stored table."""
    name = scheduler.strip().lower()
    if name not in SCHEDULERS:
        raise ValueError(f"unknown scheduler {scheduler!r}; expected one of {SCHEDULERS}")
    out = out or shared_dir(spark, f"estimate-{name}")
    card = _typed(read_table(spark, tables, "rate_card")).where(F.col("region") == region)
    if name == "slurm" and slurm_export:
        return estimate_slurm_export(spark, slurm_export, card, region, out=out)
    jobs = slurm_jobs(spark, tables, AS_OF) if name == "slurm" else \
        normalize_torque(read_acct_log(spark, tables))
    write_jobs(jobs, f"{out}/jobs")
    write_estimates(M.estimate_costs(read_jobs(spark, f"{out}/jobs"), card, region), f"{out}/estimates")
    return read_estimates(spark, f"{out}/estimates")


def first_deliveries(raw: DataFrame) -> DataFrame:
    """Rows of the first delivery of each file (site, log_file): those carrying its earliest
    ``landed_at``. Later redeliveries of the same file are dropped.

    The earliest landing per file is a small aggregate joined back on the file key; adaptive
    execution splits a very large file's rows over several tasks.
    """
    first = raw.groupBy("site", "log_file").agg(F.min("landed_at").alias("_first"))
    return raw.join(first, ["site", "log_file"]).where(F.col("landed_at") == F.col("_first")) \
        .drop("_first")


def late_file_partition_reload(spark: SparkSession, tables: str,
                               cutoff: str = "2026-03-15 00:00:00", out: str | None = None) -> DataFrame:
    """Loads the job table from files landed before ``cutoff``, then rebuilds only the date
    partitions that files landed at or after it touch, and returns the final table.

    The first load creates the table; the rebuild then replaces days of that same table with
    dynamic partition overwrite, so untouched days keep their files.
    """
    out = out or shared_dir(spark, "jobs-reload")
    rows = first_deliveries(read_acct_log(spark, tables))
    t = F.to_timestamp(F.lit(cutoff))
    write_jobs(normalize_torque(rows.where(F.col("landed_at") < t)), out)
    late_days = (normalize_torque(rows.where(F.col("landed_at") >= t))
                 .select(*PARTITION_COLUMNS).distinct())
    all_jobs = normalize_torque(rows)
    on_days = F.lit(True)
    for c in PARTITION_COLUMNS:
        on_days = on_days & all_jobs[c].eqNullSafe(late_days[c])
    rebuilt = all_jobs.join(late_days, on_days, "left_semi")
    (rebuilt.hint("rebalance", *PARTITION_COLUMNS).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*PARTITION_COLUMNS)
     .parquet(out))
    return read_jobs(spark, out)


def _estimate_by_id(jobs: DataFrame, card: DataFrame, region: str) -> DataFrame:
    est = M.estimate_costs(jobs, card.where(F.col("region") == region), region)
    # Identical lines share an id and a price; one deterministic row per id.
    return first_per_key(est, ["id"], [F.col("site"), F.col("job_id")],
                         ["site", "job_id", "instancetype", "spotprice", "job_cost"])


def repricing_merge_upsert(spark: SparkSession, tables: str, region: str = DEFAULT_REGION,
                           first_cutoff: str = "2026-03-31 00:00:00", out: str | None = None) -> DataFrame:
    """Prices jobs with the rate card as it was before ``first_cutoff`` (run 1, written), then
    merges the pricing with the full card into it by id: changed ids updated, new ids
    inserted, ids no longer priced deleted.

    Without a transactional table format the merged table is written whole and then takes the
    place of the first one.
    """
    out = out or shared_dir(spark, "estimates-by-id")
    jobs = normalize_torque(read_acct_log(spark, tables))
    card = read_table(spark, tables, "rate_card")
    run1 = _estimate_by_id(jobs, _typed(card.where(F.col("uploaded_at") < F.to_timestamp(F.lit(first_cutoff)))), region)
    replace_table(spark, out, run1.withColumn("updated", F.lit(True)).write.parquet)
    old = spark.read.parquet(out)
    new = _estimate_by_id(jobs, _typed(card), region)
    o = old.select("id", *[F.col(c).alias(f"o_{c}") for c in ("instancetype", "spotprice", "job_cost")])
    merged = new.join(o, "id", "left")
    # An id absent from run 1 (inserted) has no old offer; priced rows always have one.
    inserted = F.col("o_instancetype").isNull()
    changed = ~(F.col("instancetype").eqNullSafe(F.col("o_instancetype"))
                & F.col("spotprice").eqNullSafe(F.col("o_spotprice"))
                & F.col("job_cost").eqNullSafe(F.col("o_job_cost")))
    merged = merged.select("id", "site", "job_id", "instancetype", "spotprice", "job_cost",
                           (inserted | changed).alias("updated"))
    replace_table(spark, out, merged.write.parquet)
    return spark.read.schema(merged.schema).parquet(out)


def register_tables(spark: SparkSession, database: str, raw_log: str, root: str) -> DataFrame:
    """Registers the job table, catalog and estimates written below ``root`` as external tables
    of ``database``, with the raw log (given as a table definition); returns (table, rows).

    Partitioned tables get their partitions recovered, so filters in SQL prune folders.
    """
    prices = ", ".join(f"{name} {kind}" for name, kind in CATALOG_COLUMNS)
    specs = {
        "o_raw": raw_log,
        "o_pricing": f"({prices}) USING csv OPTIONS (header 'true') LOCATION '{root}/catalog'",
        "p_hpc": f"({JOB_SCHEMA_DDL}) USING parquet PARTITIONED BY (year, month, day) LOCATION '{root}/jobs'",
        "p_estimate": f"USING parquet LOCATION '{root}/estimates'",
    }
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{root}/db'")
    counts = None
    for name, spec in specs.items():
        table = f"`{database}`.`{name}`"
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        spark.sql(f"CREATE TABLE {table} {spec}")
        if "PARTITIONED BY" in spec:
            spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
        rows = spark.table(table).agg(F.count("*").alias("rows")).select(F.lit(name).alias("table"), "rows")
        counts = rows if counts is None else counts.unionByName(rows)
    return counts


def register_estimator_tables(spark: SparkSession, tables: str, database: str = "jobcost",
                              region: str = DEFAULT_REGION, root: str | None = None) -> DataFrame:
    """Writes the job table, catalog and estimates and registers them, with the raw log, as
    external tables of ``database`` for SQL users; returns (table, rows) for each."""
    root = root or shared_dir(spark, "warehouse")
    card = _typed(read_table(spark, tables, "rate_card")).where(F.col("region") == region)
    _write_estimate(spark, normalize_torque(read_acct_log(spark, tables)), card, region, root)
    return register_tables(spark, database, f"USING parquet LOCATION '{table_path(tables, 'acct_log')}'", root)


def _write_estimate(spark: SparkSession, jobs: DataFrame, catalog: DataFrame, region: str, root: str) -> DataFrame:
    """Writes the catalog and the jobs, prices the written jobs with the written catalog, writes
    the estimates and returns them."""
    write_price_catalog(catalog, f"{root}/catalog")
    write_jobs(jobs, f"{root}/jobs")
    write_estimates(M.estimate_costs(read_jobs(spark, f"{root}/jobs"), read_price_catalog(spark, f"{root}/catalog"),
                                     region), f"{root}/estimates")
    return read_estimates(spark, f"{root}/estimates")


def estimate_from_files(spark: SparkSession, logs: str, price_docs: str, spot_quotes: str, regions: DataFrame,
                        zones: DataFrame, region: str = DEFAULT_REGION, database: str = "jobcost_files",
                        out: str | None = None) -> DataFrame:
    """A whole estimate from files as customers deliver them: log text stored by delivery (see
    ``sources.logs.read_delivered_logs``) and JSON-lines dumps of price documents and spot quotes.

    Writes catalog, jobs and estimates and registers them with the raw log in ``database``.
    """
    out = out or shared_dir(spark, "estimate-files")
    catalog = build_catalog(price_document_fields(read_price_documents(spark, price_docs)), regions, zones,
                            read_spot_history(spark, spot_quotes), region)
    found = _write_estimate(spark, normalize_torque(read_delivered_logs(spark, logs)), catalog, region, out)
    register_tables(spark, database, f"(col0 string, col1 string, col2 string, col3 string, site string, "
                    f"log_file string, landed_at timestamp) USING csv OPTIONS (sep ';', quote '') "
                    f"PARTITIONED BY (site, log_file, landed_at) LOCATION '{logs}'", out)
    return found


def dependency_links(jobs: DataFrame) -> DataFrame:
    """Which job names which other in its ``depend`` attribute, as structs (site, job_id): (src, dst),
    where src depends on dst and both are in the job table."""
    nodes = jobs.select(F.struct("site", "job_id").alias("dst")).where("dst.job_id is not null").distinct()
    named = (jobs.where(F.col("attrs")["depend"].isNotNull() & F.col("job_id").isNotNull())
             .select("site", "job_id", F.posexplode(F.split(F.col("attrs")["depend"], ":")))
             .where("pos > 0"))   # the first part names the kind of dependency
    return (named.select(F.struct("site", "job_id").alias("src"), F.struct("site", F.col("col").alias("job_id")).alias("dst"))
            .join(nodes, "dst", "left_semi"))


def dependency_chain_usage(spark: SparkSession, tables: str) -> DataFrame:
    """Jobs linked by ``depend`` attributes grouped into workflows (connected components),
    with each workflow's size and node hours.

    Only jobs that take part in a link enter the iteration.
    """
    jobs = normalize_torque(read_acct_log(spark, tables))
    comp = connected_components(dependency_links(jobs)).select("node.*", F.col("root.job_id").alias("root"))
    per_job = jobs.join(comp, ["site", "job_id"])
    nh = F.when(F.col("node_ct").isNotNull(), F.col("node_ct").cast("decimal(10,0)") * F.col("walltime_hrs"))
    return per_job.groupBy("site", F.col("root").alias("root_job_id")).agg(
        F.count_distinct("job_id").alias("jobs"),
        F.coalesce(F.sum(nh), F.lit(0)).cast("decimal(28,3)").alias("node_hours"))


def workflow_critical_path(spark: SparkSession, tables: str) -> DataFrame:
    """Each workflow's chain of dependent jobs with the longest run time, or whether its dependencies
    form a cycle. A job runs as long as its longest record says."""
    jobs = normalize_torque(read_acct_log(spark, tables))
    links = dependency_links(jobs).distinct().checkpoint()
    roots = connected_components(links).checkpoint()
    run = (jobs.groupBy(F.struct("site", "job_id").alias("node")).agg(F.coalesce(F.max("walltime_secs"), F.lit(0)).alias("secs"))
           .join(roots.select("node"), "node", "left_semi").checkpoint())
    paths = critical_paths(run, links.select(F.col("dst").alias("src"), F.col("src").alias("dst")), roots)
    return paths.select("root.site", F.col("root.job_id").alias("root_job_id"), "jobs", "cyclic", "work_secs", "critical_secs",
                        F.col("path.job_id").alias("critical_path"))
