"""All attributes of a job in one typed column, whatever keys a site's scheduler writes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobcost.functions.parsing import clock_seconds
from jobcost.operators.records import job_attribute_map
from jobcost.session import shared_dir
from jobcost.sources.replace import replace_table
from jobcost.sources.tables import read_acct_log

# Kinds of values in the order in which they are tried; any other value is text.
KINDS = {
    "integer": r"^-?[0-9]+\z",
    "decimal": r"^-?[0-9]+\.[0-9]+\z",
    "duration": r"^[0-9]+(:[0-9]+){1,3}\z",
    "size": r"^[0-9]+[kmgtKMGT]?[bB]\z",
}
UNIT_BYTES = {"b": 1.0, "kb": 1e3, "mb": 1e6, "gb": 1e9, "tb": 1e12}


def value_kind(value: Column) -> Column:
    kind = F.lit("text")
    for name, pattern in reversed(KINDS.items()):
        kind = F.when(value.rlike(pattern), name).otherwise(kind)
    return kind


def value_number(value: Column, kind: Column) -> Column:
    """A value as a number: durations in seconds, sizes in bytes, NULL for text."""
    unit = F.lower(F.regexp_extract(value, "[A-Za-z]+$", 0))
    size = F.create_map(*[F.lit(x) for pair in UNIT_BYTES.items() for x in pair])[unit]
    return (F.when(kind.isin("integer", "decimal"), value.try_cast("double"))
            .when(kind == "duration", clock_seconds(value).cast("double"))
            .when(kind == "size", F.regexp_extract(value, "^[0-9]+", 0).try_cast("double") * size))


def typed_attributes(attrs: Column) -> Column:
    """A map of attribute texts as one variant object, in which whole and decimal numbers are numbers.
    Numbers too long for Spark's types stay text."""
    def typed(_, value: Column) -> Column:
        whole, exact = value.try_cast("bigint"), value.try_cast("decimal(38,10)")
        return (F.when(value.rlike(KINDS["integer"]) & whole.isNotNull(), whole.cast("variant"))
                .when(value.rlike(KINDS["decimal"]) & (exact.cast("double") == value.try_cast("double")), exact.cast("variant"))
                .otherwise(value.cast("variant")))

    return F.to_variant_object(F.transform_values(attrs, typed))


def load_typed_attributes(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Writes finished records as (site, job_id, id, attributes), and reports the kinds of values that
    each attribute holds, with their range.

    One attribute is read by its name alone: ``variant_get(attributes, '$.queue', 'string')``.
    """
    out = out or shared_dir(spark, "typed-attributes")
    records = job_attribute_map(read_acct_log(spark, tables))
    replace_table(spark, out, records.select(
        "site", "job_id", "id", typed_attributes(F.col("attrs")).alias("attributes")).write.parquet)
    values = records.select(F.explode("attrs").alias("key", "value")).withColumn("kind", value_kind(F.col("value")))
    number = value_number(F.col("value"), F.col("kind"))
    return values.groupBy("key", "kind").agg(F.count("*").alias("records"), F.min(number).alias("min_value"),
                                             F.max(number).alias("max_value"))
