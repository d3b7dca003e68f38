"""Input tables stored as Parquet, one folder or file per table under a base path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobcost.operators.helpers import spread
from jobcost.schemas import ACCT_LOG_SCHEMA


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Reads table ``name`` (``<base>/<name>.parquet``)."""
    return spark.read.parquet(table_path(base, name))


def read_acct_log(spark: SparkSession, base: str) -> DataFrame:
    """The stored accounting log with its fixed seven-column schema, spread over all cores
    where it is stored in fewer parts."""
    df = spread(read_table(spark, base, "acct_log"))
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in ACCT_LOG_SCHEMA])
