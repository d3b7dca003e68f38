"""Parsing of raw accounting-log text into typed values.

Every function returns a ``Column`` built from Spark's built-in expressions (string functions,
``try_*`` casts and higher-order array functions), so parsing runs inside the JVM with no
Python worker. Bad text never fails a job: it yields NULL, and the quality reports in
``operators.quality`` say why.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobcost.operators.helpers import evaluated_once

# Record time format of Torque/PBS accounting lines, e.g. ``03/01/2026 10:15:30``.
LOG_TIME_FORMAT = "MM/dd/yyyy HH:mm:ss"
LOG_TIME_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}$"

INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# ``[D-]F[:F]...`` where each field F may be decimal; used by used-time attributes.
CLOCK_PATTERN = r"^([0-9]+-)?[0-9]+(\.[0-9]+)?(:[0-9]+(\.[0-9]+)?)*$"
# The same without days or fractions, parsed with integer arithmetic. At most 18 digits per
# field keeps the weighted sum within a bigint.
INT_CLOCK_PATTERN = r"^[0-9]{1,14}(:[0-9]{1,14})*$"
# Slurm's elapsed time, strictly ``[D-]HH:MM:SS``.
SLURM_ELAPSED_PATTERN = r"^([0-9]+-)?[0-9]+:[0-9]{2}:[0-9]{2}$"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_log_time(text: Column | str) -> Column:
    """``MM/dd/yyyy HH:mm:ss`` in UTC; any other form (ISO, empty, junk) gives NULL."""
    t = col_(text)
    return F.when(t.rlike(LOG_TIME_PATTERN),
                  F.try_to_timestamp(t, F.lit(LOG_TIME_FORMAT)))


def content_key(*parts: Column | str) -> Column:
    """Lower-case hex MD5 of the parts joined with ';', NULL parts skipped.

    Identical log lines share the key, which makes it stable across reruns and sites.
    """
    return F.md5(F.concat_ws(";", *[col_(p) for p in parts]))


def parse_int(text: Column | str, cast: str = "bigint") -> Column:
    """Signed integer text (surrounding spaces allowed) to ``cast``; anything else NULL.

    ``try_cast`` from string to an integral type already trims spaces and returns NULL for
    fractions, exponents, junk and overflow, so no pattern check is needed.
    """
    return col_(text).try_cast(cast)


def parse_decimal(text: Column | str, cast: str = "decimal(38,10)") -> Column:
    """Plain decimal text (``12``, ``0.085``, ``.5``) to ``cast``; anything else NULL."""
    t = F.trim(col_(text))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast(cast))


def attribute_tokens(detail: Column | str) -> Column:
    """The ``key=value`` tokens of a detail text: split at single spaces, tokens without '='
    (including the empty ones of double spaces) skipped; NULL detail gives no tokens."""
    return F.filter(F.split(F.coalesce(col_(detail), F.lit("")), " "),
                    lambda t: F.instr(t, "=") > 0)


def attribute_key(token: Column) -> Column:
    """Key of a token: text before the first '=', lower-cased, '.' turned into '_'."""
    return F.replace(F.lower(F.substring_index(token, "=", 1)), F.lit("."), F.lit("_"))


def attribute_value(token: Column) -> Column:
    """Value of a token: text after the first '=' up to the next '=' or the end."""
    return F.substring_index(F.substr(token, F.instr(token, "=") + 1), "=", 1)


# A ``key=value`` token: starts the text or follows a space; the key runs to the first '=',
# the value to the next '=' or the end of the token, and the rest of the token is skipped.
TOKEN_PATTERN = r"(?:^| )([^ =]*)=([^ =]*)[^ ]*"


def with_attribute_map(df: DataFrame, detail: str = "detail", name: str = "attrs") -> DataFrame:
    """Adds ``name``, the detail text ``k=v k=v ...`` as a ``map<string,string>``.

    Keys and values follow ``attribute_key`` and ``attribute_value``; a key that occurs twice
    keeps its later value; NULL or empty detail gives an empty map. Keys and values are pulled
    out with two native regular-expression passes, and keys are normalised on the joined key
    list (keys hold no spaces), so records without a repeated key (nearly all) need no
    per-token lambda. The parsed record is emitted through ``evaluated_once``.
    """
    text = F.coalesce(F.col(detail), F.lit(""))
    raw_keys = F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 1)
    keys = F.when(F.size(raw_keys) == 0, raw_keys).otherwise(
        F.split(F.replace(F.lower(F.array_join(raw_keys, " ")), F.lit("."), F.lit("_")), " "))
    kv = df.select("*", F.reverse(keys).alias("_rk"),
                   F.reverse(F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 2)).alias("_rv"))
    uniq = kv.select("*", F.array_distinct("_rk").alias("_uk"))
    # In the reversed arrays the first occurrence of a key is its last token.
    values = F.transform("_uk", lambda k: F.element_at("_rv", F.array_position("_rk", k).cast("int")))
    attrs = F.when(F.size("_uk") == F.size("_rk"), F.map_from_arrays("_rk", "_rv")) \
        .otherwise(F.map_from_arrays("_uk", values))
    return uniq.select(*df.columns, evaluated_once(attrs).alias(name))


def raw_token_value(detail: Column | str, key: str) -> Column:
    """Text after the first '=' of the last token whose key is exactly ``key`` (case-sensitive).

    Unlike the attribute map this keeps later '=' signs, which the node request needs. A token
    is a run of non-space characters; the greedy prefix makes the match the last such token.
    """
    d = col_(detail)
    k = re.escape(key)
    return F.when(d.rlike(f"(^| ){k}="),
                  F.regexp_extract(d, f"(?s)^(?:.* )?{k}=([^ ]*)", 1))


def node_request(request: Column | str) -> dict[str, Column]:
    """Positional reading of a node request such as ``2:ppn=8`` or ``1:ppn=4:gpus=2``.

    Segment 1 is the node count; the value after '=' of segment 2 is CPUs per node, and when
    segment 2 is missing or has no '=' the CPUs are guessed as four per requested node. Any
    third segment marks a GPU job and is kept raw as the GPU type. Without a request all are
    NULL.
    """
    r = col_(request)
    segs = F.split(r, ":")
    req_nodes = parse_int(F.get(segs, 0), "int")
    seg2 = F.get(segs, 1)
    cpus = F.when(seg2.isNotNull() & (F.instr(seg2, "=") > 0),
                  parse_int(F.substr(seg2, F.instr(seg2, "=") + 1), "int")) \
        .otherwise(F.try_multiply(F.lit(4), req_nodes))
    seg3 = F.get(segs, 2)
    return {
        "req_nodes": req_nodes,
        "num_cpus": F.when(r.isNotNull(), cpus).cast("int"),
        "num_gpus": F.when(r.isNotNull(), F.when(seg3.isNotNull(), F.lit(1)).otherwise(F.lit(0))),
        "gpu_type": F.when(r.isNotNull(), seg3),
    }


def named_node_request(request: Column | str) -> dict[str, Column]:
    """Reading of a node request by field name: the largest ``ppn=`` and ``gpus=`` values.

    The request is split on '+' and each part on ':'. CPUs default to 1 and GPUs to 0 when the
    fields are absent; other segments (``bigmem``) are ignored.
    """
    r = col_(request)
    segs = F.flatten(F.transform(F.split(r, r"\+"), lambda p: F.split(p, ":")))

    def largest(prefix: str) -> Column:
        vals = F.transform(F.filter(segs, lambda s: s.startswith(prefix)),
                           lambda s: parse_int(F.substr(s, F.lit(len(prefix) + 1)), "int"))
        return F.array_max(vals)

    has_ppn = F.exists(segs, lambda s: s.startswith("ppn="))
    has_gpus = F.exists(segs, lambda s: s.startswith("gpus="))
    return {
        "num_cpus": F.when(r.isNotNull(), F.when(has_ppn, largest("ppn=")).otherwise(F.lit(1))).cast("int"),
        "num_gpus": F.when(r.isNotNull(), F.when(has_gpus, largest("gpus=")).otherwise(F.lit(0))).cast("int"),
        "gpu_type": F.lit(None).cast("string"),
    }


def clock_seconds(text: Column | str) -> Column:
    """``[D-][[HH:]MM:]SS`` to whole seconds.

    The rightmost three ':' fields weigh 1, 60 and 3600 seconds; fields further left are
    ignored; fields may be decimal and the sum is truncated toward zero. A leading ``D-`` adds
    D days. Missing or empty text gives 0, any other text NULL. Hours may exceed 24.
    """
    t = col_(text)
    # Fast exact path for the usual all-integer ``[[H:]M:]S`` text.
    ints = F.reverse(F.split(t, ":"))

    def int_field(i: int) -> Column:
        return F.coalesce(F.get(ints, i).try_cast("bigint"), F.lit(0).cast("bigint"))

    int_total = int_field(0) + int_field(1) * 60 + int_field(2) * 3600
    has_days = F.instr(t, "-") > 0
    days = F.when(has_days, F.substring_index(t, "-", 1).try_cast("decimal(15,0)")) \
        .otherwise(F.lit(0).cast("decimal(15,0)"))
    clock = F.when(has_days, F.substr(t, F.instr(t, "-") + 1)).otherwise(t)
    fields = F.reverse(F.split(clock, ":"))

    # Whole parts and fractions are summed apart, so neither long numbers nor long fractions
    # are rounded; digits beyond the 18th of a fraction cannot change the whole seconds.
    def whole(i: int) -> Column:
        return F.coalesce(F.substring_index(F.get(fields, i), ".", 1).try_cast("decimal(20,0)"), F.lit(0))

    def fraction(i: int) -> Column:
        digits = F.regexp_extract(F.get(fields, i), r"\.([0-9]{1,18})", 1)
        return F.coalesce(F.concat(F.lit("0."), digits).try_cast("decimal(19,18)"), F.lit(0))

    part = fraction(0) + fraction(1) * 60 + fraction(2) * 3600
    total = days * 86400 + whole(0) + whole(1) * 60 + whole(2) * 3600 + F.floor(part)
    return (F.when(t.isNull() | (t == ""), F.lit(0).cast("bigint"))
            .when(t.rlike(INT_CLOCK_PATTERN), int_total)
            .when(t.rlike(CLOCK_PATTERN), total.try_cast("bigint")))


def slurm_elapsed_seconds(text: Column | str) -> Column:
    """Slurm ``[D-]HH:MM:SS`` to seconds; any other text gives NULL."""
    t = col_(text)
    return F.when(t.rlike(SLURM_ELAPSED_PATTERN), clock_seconds(t))


def hours_3(seconds: Column | str) -> Column:
    """Seconds to hours, rounded half-up to 3 places, as ``decimal(12,3)``; NULL if too many."""
    return F.round(col_(seconds).cast("decimal(20,0)") / F.lit(3600), 3).try_cast("decimal(12,3)")


def memory_gb_as_kb(text: Column | str) -> Column:
    """Used-memory text to whole GB, always reading the number as kilobytes.

    The last two characters are dropped whatever the unit, so ``4gb`` counts as 4 kB and gives
    1. The result is ``ceil(kb / 1,000,000)``; missing or empty gives 1, text that is not a
    number gives NULL. ``0kb`` gives 0.
    """
    t = col_(text)
    number = F.substring(t, F.lit(1), F.length(t) - 2)
    kb = parse_decimal(number, "decimal(38,10)")
    # ceil(x / n) == ceil(ceil(x) / n) for an integer n, which keeps the division exact.
    gb = F.ceil(F.ceil(kb) / F.lit(1000000))
    return (F.when(t.isNull() | (t == ""), F.lit(1).cast("bigint"))
            .otherwise(gb.cast("bigint")))


# Decimal memory units and their size in GB, as accepted by ``memory_gb_by_unit``.
MEMORY_UNIT_GB = {"b": "0.000000001", "kb": "0.000001", "mb": "0.001", "gb": "1", "tb": "1000"}


def memory_gb_by_unit(text: Column | str) -> Column:
    """Used-memory text ``<number><unit>`` (b, kb, mb, gb, tb in any case) to whole GB.

    Missing or empty gives 1; any other text NULL.
    """
    t = col_(text)
    m = F.regexp_extract(t, r"^([0-9]+(\.[0-9]+)?)([A-Za-z]+)$", 1)
    unit = F.lower(F.regexp_extract(t, r"^([0-9]+(\.[0-9]+)?)([A-Za-z]+)$", 3))
    factor = F.create_map(*[x for k, v in MEMORY_UNIT_GB.items()
                            for x in (F.lit(k), F.lit(v).cast("decimal(13,9)"))])[unit]
    size = m.try_cast("decimal(30,10)") * factor
    return (F.when(t.isNull() | (t == ""), F.lit(1).cast("bigint"))
            .when((m != "") & factor.isNotNull(), F.ceil(size).cast("bigint")))
