"""Stored user summaries and typed attributes, against plain Python versions."""

import datetime as dt
import re
from collections import defaultdict

from pyspark.sql import functions as F

from jobcost.operators.records import job_attribute_map
from jobcost.plans import attributes, logs
from jobcost.sources.tables import read_acct_log
from tests.conftest import data_dir


def plain_kind(value):
    for kind, pattern in (("integer", "-?[0-9]+"), ("decimal", r"-?[0-9]+\.[0-9]+"), ("duration", "[0-9]+(:[0-9]+){1,3}"),
                          ("size", "(?i:[0-9]+(b|kb|mb|gb|tb))")):
        if re.fullmatch(pattern, value):
            return kind
    return "text"


def test_typed_attributes(spark, scratch):
    tables = data_dir("odd")
    report = attributes.load_typed_attributes(spark, tables, out=f"{scratch}/typed")
    values = job_attribute_map(read_acct_log(spark, tables)).select("id", "attrs").collect()
    want = defaultdict(int)
    for r in values:
        for key, value in r.attrs.items():
            want[key, plain_kind(value)] += 1
    assert {(r.key, r.kind): r.records for r in report.collect()} == want
    inventory = {r.key: r.records for r in logs.attribute_key_inventory(spark, tables).collect()}
    assert {r.key: r.n for r in report.groupBy("key").agg(F.sum("records").alias("n")).collect()} == inventory
    written = spark.read.parquet(f"{scratch}/typed")
    assert written.count() == len(values)
    queues = written.select("id", F.try_variant_get("attributes", "$.queue", "string").alias("q")).collect()
    assert sorted((r.id, r.q or "") for r in queues) == sorted((r.id, r.attrs.get("queue") or "") for r in values)


def test_numbers_are_kept_as_numbers(spark):
    # Made-up values with the kind, number and stored type expected of each.
    cases = {"12": ("integer", 12.0, "BIGINT"), "-7.50": ("decimal", -7.5, "DECIMAL"), "1:00:05": ("duration", 3605.0, "STRING"),
             "3KB": ("size", 3000.0, "STRING"), "": ("text", None, "STRING"), " 5": ("text", None, "STRING"),
             "5\n": ("text", None, "STRING"), "9" * 50: ("integer", 1e50, "STRING"), "1:2:3:4:5": ("text", None, "STRING")}
    df = spark.createDataFrame([(v,) for v in cases], "v string")
    kind = attributes.value_kind(F.col("v"))
    stored = attributes.typed_attributes(F.create_map(F.lit("k"), "v"))
    rows = df.select("v", kind.alias("kind"), attributes.value_number(F.col("v"), kind).alias("n"),
                     F.schema_of_variant(F.try_variant_get(stored, "$.k", "variant")).alias("t")).collect()
    assert {r.v: (r.kind, r.n, r.t.split("(")[0]) for r in rows} == cases
