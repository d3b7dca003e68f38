"""How much was in use in each clock hour, from intervals of use."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR = 3600


def hourly_usage(intervals: DataFrame, *keys: str) -> DataFrame:
    """Adds up intervals (``keys``, begin, finish, amount; epoch seconds, finish excluded) per
    clock hour: (``keys``, hour, intervals, amount_seconds), for hours that any overlaps.

    Only where an interval begins and where it finishes become rows, and these are summed per
    hour before any ordering. The hours between follow from running sums, so long intervals
    cost no more than short ones.
    """
    # A finish on the full hour belongs to the hour before.
    edges = F.array(F.struct(F.col("begin").alias("at"), F.floor(F.col("begin") / HOUR).alias("h"), F.lit(1).alias("sign")),
                    F.struct(F.col("finish").alias("at"), F.floor((F.col("finish") - 1) / HOUR).alias("h"),
                             F.lit(-1).alias("sign")))
    change = F.col("sign") * F.col("amount")
    per_hour = (intervals.where("begin < finish").select(*keys, "amount", F.inline(edges))
                .groupBy(*keys, "h").agg(
                    F.count_if(F.col("sign") > 0).alias("begun"), F.sum("sign").alias("more"),
                    F.sum(change * ((F.col("h") + 1) * HOUR - F.col("at"))).alias("within"),
                    F.sum(change).alias("change")))
    by_hour = Window.partitionBy(*keys).orderBy("h")
    so_far = by_hour.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = per_hour.select("*", F.sum("more").over(so_far).alias("open"), F.sum("change").over(so_far).alias("level"),
                              F.lead("h").over(by_hour).alias("next"))
    until_next = F.when((F.col("open") > 0) & (F.col("next") > F.col("h")), F.sequence("h", F.col("next") - 1)) \
        .otherwise(F.array("h"))
    hours = running.select("*", F.explode(until_next).alias("hour"))
    first = F.col("hour") == F.col("h")
    return hours.select(
        *keys, (F.col("hour") * HOUR).alias("hour"),
        F.when(first, F.col("open") - F.col("more") + F.col("begun")).otherwise(F.col("open")).alias("intervals"),
        F.when(first, (F.col("level") - F.col("change")) * HOUR + F.col("within"))
        .otherwise(F.col("level") * HOUR).alias("amount_seconds"))
