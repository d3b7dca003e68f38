"""Price data: raw price documents, spot-price history and written instance catalogs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobcost.schemas import CATALOG_COLUMNS
from jobcost.sources.replace import replace_table

PRICE_DUMP_SCHEMA = "sku string, fetched_at timestamp, doc string"

SPOT_QUOTE_SCHEMA = T.StructType([
    T.StructField("instancetype", T.StringType()),
    T.StructField("zone", T.StringType()),
    T.StructField("product", T.StringType()),
    T.StructField("price", T.DecimalType(18, 10)),
    T.StructField("ts", T.TimestampType()),
])


def read_price_documents(spark: SparkSession, path: str) -> DataFrame:
    """JSON-lines dumps of price documents as (sku, fetched_at, doc) with ``doc`` kept as text.
    Parsing is left to ``operators.offers``."""
    return spark.read.schema(PRICE_DUMP_SCHEMA).json(path)


def read_spot_history(spark: SparkSession, path: str, fmt: str = "json") -> DataFrame:
    """Spot-price history records with a fixed schema (JSON lines or Parquet)."""
    return spark.read.schema(SPOT_QUOTE_SCHEMA).format(fmt).load(path)


def write_price_catalog(catalog: DataFrame, path: str, by_region: bool = False) -> None:
    """Writes a catalog as CSV with a header, columns alphabetical, prices with 5 decimals,
    in place of an earlier one at ``path``.

    With ``by_region`` one file is written per region under ``region=<code>/``.
    """
    cols = [F.col(c).cast(t).alias(c) if t.startswith("decimal") else F.col(c)
            for c, t in CATALOG_COLUMNS]
    w = catalog.select(*cols, *(["region"] if by_region else []))
    files = w.repartition("region").write.partitionBy("region") if by_region else w.coalesce(1).write
    replace_table(catalog.sparkSession, path, files.option("header", True).csv)


def read_price_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Reads a catalog CSV by header name and types its seven columns.

    A folder written ``by_region`` also yields the ``region`` column.
    """
    df = spark.read.option("header", True).option("inferSchema", False).csv(path)
    typed = [F.trim(F.col(c)).try_cast(t).alias(c) if t != "string" else F.col(c)
             for c, t in CATALOG_COLUMNS]
    extra = ["region"] if "region" in df.columns else []
    return df.select(*typed, *[F.col(c).cast("string") for c in extra])
