"""The estimate table: priced jobs as unpartitioned Parquet, replaced by each run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobcost.schemas import ESTIMATE_COLUMN_NAMES
from jobcost.sources.replace import replace_table


def write_estimates(estimates: DataFrame, path: str) -> None:
    """Writes the estimate table at ``path`` in place of an earlier one."""
    replace_table(estimates.sparkSession, path, estimates.select(*ESTIMATE_COLUMN_NAMES).write.parquet)


def read_estimates(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*ESTIMATE_COLUMN_NAMES)
