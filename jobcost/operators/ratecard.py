"""Uploaded rate cards: text rows typed by column name, current versions and history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobcost.functions import parsing as P
from jobcost.operators.helpers import first_per_key, latest_first, nulls_last

PRICE_TYPE = "decimal(12,5)"


def price_5(text) -> "F.Column":
    """Price text to ``decimal(12,5)``, rounded half-up; empty or junk gives NULL."""
    return P.parse_decimal(text, "decimal(38,10)").try_cast(PRICE_TYPE)


def typed_rows(card: DataFrame) -> DataFrame:
    """Every rate-card row with text trimmed and numbers typed; columns found by name."""
    return card.select(
        F.trim("region").alias("region"), F.trim("instancetype").alias("instancetype"),
        "uploaded_at",
        P.parse_int("discount").alias("discount"), P.parse_int("gpu").alias("gpu"),
        P.parse_int("memory").alias("memory"),
        price_5("ondemandprice").alias("ondemandprice"), price_5("spotprice").alias("spotprice"),
        P.parse_int("vcpu").alias("vcpu"))


VALUE_COLUMNS = ["discount", "gpu", "memory", "ondemandprice", "spotprice", "vcpu"]


def _version_order() -> list:
    # Among rows of one upload time: lowest spot price, then lowest on-demand price, NULLs
    # last; the remaining fields only make the choice deterministic.
    return [*nulls_last(F.col("spotprice")), *nulls_last(F.col("ondemandprice")),
            *[x for c in ("vcpu", "memory", "gpu", "discount") for x in nulls_last(F.col(c))]]


def typed_rate_card(card: DataFrame) -> DataFrame:
    """The current version of each (region, instancetype): its latest upload, typed."""
    rows = typed_rows(card)
    return first_per_key(rows, ["region", "instancetype"],
                         [latest_first(F.col("uploaded_at")), *_version_order()],
                         ["uploaded_at", *VALUE_COLUMNS]) \
        .select("region", "instancetype", "uploaded_at", *VALUE_COLUMNS)


def rate_card_versions(card: DataFrame) -> DataFrame:
    """Every upload of every (region, instancetype) with its validity interval.

    ``valid_to`` is the next upload of the same type in the region; the latest is current.
    The window runs over the distinct uploads of one type, which stay few.
    """
    versions = first_per_key(typed_rows(card), ["region", "instancetype", "uploaded_at"],
                             _version_order(), VALUE_COLUMNS)
    w = Window.partitionBy("region", "instancetype").orderBy("uploaded_at")
    nxt = F.lead("uploaded_at").over(w)
    return versions.select(
        "region", "instancetype", F.col("uploaded_at").alias("valid_from"),
        nxt.alias("valid_to"), nxt.isNull().alias("is_current"), *VALUE_COLUMNS)
