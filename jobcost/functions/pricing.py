"""Column expressions for prices, instance names and price documents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobcost.functions.parsing import col_, parse_decimal

# Spot quotes at or above this price are placeholders, not prices, and are ignored.
ABSURD_SPOT_PRICE = 99
# The spot product the catalog prices.
LINUX_SPOT_PRODUCT = "Linux/UNIX (VPC)"
# Instance families the catalog keeps: names starting with one of these letters.
STANDARD_FAMILY_LETTERS = ["c", "m", "r", "p"]


def is_standard_instance(instancetype: Column | str) -> Column:
    """Whether an instance type belongs to the standard families the catalog keeps.

    On the lower-cased name, family is the text before the first '.', size the text after it.
    Not kept: no '.', a family ending in 'a' or 'n', a size ending in 'metal', or a first
    letter other than c, m, r or p. ``m5ad.large`` is kept; ``m5a.large`` is not.
    """
    name = F.lower(col_(instancetype))
    family = F.substring_index(name, ".", 1)
    size = F.substr(name, F.instr(name, ".") + 1)
    return ((F.instr(name, ".") > 0)
            & ~family.endswith("a") & ~family.endswith("n") & ~size.endswith("metal")
            & F.substring(name, 1, 1).isin(*STANDARD_FAMILY_LETTERS))


def instance_family(instancetype: Column | str) -> Column:
    """Instance type up to its first '.' (``c5.xlarge`` -> ``c5``)."""
    return F.substring_index(col_(instancetype), ".", 1)


def memory_gib(text: Column | str) -> Column:
    """Memory text such as ``1,952 GiB`` or ``30.5 GiB``: the first number after removing
    commas, rounded half-up to an integer; NULL when there is no number."""
    digits = F.regexp_extract(F.replace(col_(text), F.lit(","), F.lit("")), r"([0-9]+(\.[0-9]+)?)", 1)
    return F.round(parse_decimal(digits, "decimal(38,10)"), 0).try_cast("bigint")


def discount_percent(on_demand: str, spot: str) -> Column:
    """``100 * (on_demand - spot) / on_demand`` truncated toward zero, computed exactly.

    Arguments are column names. Uses SQL's integral ``div`` on decimals, which has no
    intermediate rounding. 0 when there is no spot quote or the on-demand price is 0; may be
    negative.
    """
    exact = F.expr(f"(100 * (`{on_demand}` - `{spot}`)) div `{on_demand}`")
    return (F.when(F.col(spot).isNull() | (F.col(on_demand) == 0), F.lit(0).cast("bigint"))
            .otherwise(exact.cast("bigint")))
