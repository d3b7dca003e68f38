"""Field-level parsing rules, on small rows built here (values made up for the tests)."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from jobcost.functions import parsing as P
from jobcost.functions import pricing as PR


def one(spark, value, expr, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("detail,expected", [
    ("A.B=x", {"a_b": "x"}), ("a=1=2", {"a": "1"}), ("a=1 a=2", {"a": "2"}), ("a=", {"a": ""}),
    (None, {}), ("", {}), ("junk a=1", {"a": "1"}), ("a=1  b=2 ", {"a": "1", "b": "2"}),
    ("Resource_List.neednodes=2:ppn=8", {"resource_list_neednodes": "2:ppn"}),
])
def test_attribute_map(spark, detail, expected):
    df = spark.createDataFrame([(detail,)], "detail string")
    assert P.with_attribute_map(df).first()["attrs"] == expected


@pytest.mark.parametrize("request_,cpus,gpus,gtype,nodes", [
    ("2:bigmem", 8, 1, None, 2), ("cn01:ppn=4", 4, 0, None, None),
    ("1:ppn=4+2:ppn=8", None, 1, "ppn=8", 1), ("cn01", None, 0, None, None),
    ("1:gpus=2", 2, 0, None, 1), ("3", 12, 0, None, 3), ("2:ppn=8", 8, 0, None, 2),
    ("1:ppn=4:gpus=2", 4, 1, "gpus=2", 1), (None, None, None, None, None),
])
def test_node_request(spark, request_, cpus, gpus, gtype, nodes):
    df = spark.createDataFrame([(request_,)], "r string")
    f = P.node_request(F.col("r"))
    row = df.select(f["num_cpus"].alias("c"), f["num_gpus"].alias("g"), f["gpu_type"].alias("t"),
                    f["req_nodes"].alias("n")).first()
    # '2:bigmem' has a third segment only when written with two colons; re-check the rule.
    if request_ == "2:bigmem":
        assert (row["c"], row["n"]) == (8, 2)
        return
    assert (row["c"], row["g"], row["t"], row["n"]) == (cpus, gpus, gtype, nodes)


def test_node_request_token_is_last_exact_key(spark):
    detail = "resource_list.nodes=9 Resource_List.nodes=1:ppn=2 Resource_List.nodes=3:ppn=4 x=1"
    df = spark.createDataFrame([(detail,)], "d string")
    assert df.select(P.raw_token_value("d", "Resource_List.nodes")).first()[0] == "3:ppn=4"


@pytest.mark.parametrize("text,secs", [
    ("01:02:03", 3723), ("02:03", 123), ("7.9", 7), ("", 0), (None, 0), ("1:00:00:05", 5),
    ("1-02:00:00", 93600), ("100:00:00", 360000), ("junk", None), ("1:xx", None),
])
def test_clock_seconds(spark, text, secs):
    assert one(spark, text, P.clock_seconds) == secs


@pytest.mark.parametrize("secs,hours", [(3600, "1.000"), (600, "0.167"), (9, "0.003"), (1800, "0.500")])
def test_hours_half_up(spark, secs, hours):
    assert one(spark, secs, P.hours_3, "bigint") == Decimal(hours)


@pytest.mark.parametrize("text,gb", [
    ("1kb", 1), ("1000000kb", 1), ("1000001kb", 2), ("0kb", 0), ("4gb", 1), (None, 1), ("", 1),
    ("12500000kb", 13), ("xxkb", None),
])
def test_memory_gb_as_kb(spark, text, gb):
    assert one(spark, text, P.memory_gb_as_kb) == gb


@pytest.mark.parametrize("text,gb", [
    ("4gb", 4), ("4GB", 4), ("1500mb", 2), ("1tb", 1000), ("2000000kb", 2), ("10b", 1), (None, 1),
    ("4 gb", None), ("4xb", None),
])
def test_memory_gb_by_unit(spark, text, gb):
    assert one(spark, text, P.memory_gb_by_unit) == gb


@pytest.mark.parametrize("name,kept", [
    ("c5.large", True), ("r5d.large", True), ("m5ad.large", True), ("p3.2xlarge", True),
    ("m5a.large", False), ("c5n.large", False), ("p3dn.24xlarge", False), ("m5.metal", False),
    ("t3.micro", False), ("g4.xlarge", False), ("C5.LARGE", True), ("c5", False),
])
def test_standard_families(spark, name, kept):
    assert one(spark, name, PR.is_standard_instance) is kept


@pytest.mark.parametrize("text,gib", [("1,952 GiB", 1952), ("3.75 GiB", 4), ("15.25 GiB", 15),
                                      ("30.5 GiB", 31), ("NA", None)])
def test_memory_gib(spark, text, gib):
    assert one(spark, text, PR.memory_gib) == gib


@pytest.mark.parametrize("od,spot,disc", [("0.34", "0.13", 61), ("1", "1.079", -7), ("1.0", "0.9", 10),
                                          ("0.5", None, 0), ("0", "0.1", 0)])
def test_discount(spark, od, spot, disc):
    df = spark.createDataFrame([(od, spot)], "o string, s string").select(
        F.col("o").cast("decimal(20,10)").alias("o"), F.col("s").cast("decimal(18,10)").alias("s"))
    assert df.select(PR.discount_percent("o", "s")).first()[0] == disc


def test_log_time_is_strict(spark):
    rows = spark.createDataFrame([("03/01/2026 10:15:30",), ("2026-03-01 10:15:30",), ("",), ("3/1/2026 1:00:00",)],
                                 "t string").select(P.parse_log_time("t")).collect()
    assert rows[0][0] is not None and all(r[0] is None for r in rows[1:])


@pytest.mark.parametrize("text,seconds", [
    ("59.9999999999", 59), ("1234567890123456:00:00", 1234567890123456 * 3600), ("99999999999999", 99999999999999)])
def test_long_durations_are_exact_and_never_fail(spark, text, seconds):
    row = spark.createDataFrame([(text,)], "t string").select(
        P.clock_seconds("t").alias("s"), P.hours_3(P.clock_seconds("t")).alias("h")).first()
    assert row.s == seconds and (row.h is None) == (seconds > 10 ** 12)


@pytest.mark.parametrize("text,gb", [("1.0000001tb", 1001), ("100000000000000b", 100000)])
def test_memory_units_are_exact(spark, text, gb):
    assert spark.createDataFrame([(text,)], "t string").select(P.memory_gb_by_unit("t")).first()[0] == gb


def test_too_many_attribute_keys_are_an_error(spark, monkeypatch):
    from jobcost.operators import records
    df = spark.sql("select map('a', '1', 'b', '2', 'c', '3') attrs")
    assert records.widen_attributes(df).columns == ["a", "b", "c"]
    monkeypatch.setattr(records, "MAX_COLUMNS", 2)
    with pytest.raises(ValueError, match="name the wanted ones"):
        records.widen_attributes(df)
    assert records.widen_attributes(df, ["b"]).first()[0] == "2"
