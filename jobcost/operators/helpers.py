"""Small generic DataFrame helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Upper bound on rows for a side we broadcast explicitly; beyond it Spark's own planning
# (adaptive execution with runtime statistics) decides between broadcast and shuffle joins.
BROADCAST_MAX_ROWS = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast only after checking that ``df`` has at most ``max_rows`` rows."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def latest_first(ts: Column) -> Column:
    """Order key that sorts a timestamp column from the latest to the earliest."""
    return -F.unix_micros(ts)


def nulls_last(c: Column) -> list[Column]:
    """Order keys that sort ``c`` ascending with NULLs after all values."""
    return [c.isNull(), c]


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                  payload: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row that sorts first by ``order`` (ascending struct order).

    Implemented as ``min(struct(order..., row...))`` so Spark aggregates partially on the map
    side before the shuffle; a hot key is reduced in every task instead of landing whole in
    one. Payload columns join the struct, so full ties resolve deterministically; payload
    must therefore be orderable (no maps).
    """
    payload = [c for c in (payload or df.columns) if c not in keys]
    ordered = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)],
                       *[F.col(c).alias(c) for c in payload])
    best = df.groupBy(*keys).agg(F.min(ordered).alias("_best"))
    return best.select(*keys, *[F.col("_best")[c].alias(c) for c in payload])


def evaluate_once(df: DataFrame) -> DataFrame:
    """Re-emits the rows of ``df`` through a one-element generator.

    Catalyst substitutes projected expressions into filters it pushes down. For cheap
    expressions that is what we want; for the attribute map, whose lambdas read arrays built
    from the whole detail text, a substituted copy would re-parse the text for every token.
    Filters cannot be pushed below a generator, so downstream filters read the parsed columns
    instead and the parse runs exactly once per record. Column pruning still applies.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(f"`{c}`") for c in df.columns]))))


def evaluated_once(value: Column) -> Column:
    """``value`` passed through a one-element generator, so that each use of the new column
    reads it instead of computing it again. Other columns pass beside it and can be pruned."""
    return F.explode(F.array(value))


def spread(df: DataFrame) -> DataFrame:
    """Spreads rows over the session's default parallelism when the scan yields fewer
    partitions (a small table stored in a few row groups), so CPU-heavy parsing uses every
    core. On large inputs the scan already has more splits than cores and nothing changes.
    """
    if df.isStreaming:
        return df
    target = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df
