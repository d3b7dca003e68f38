"""Repairs the turn structure of conversations at the lowest cost.

A sound conversation is empty or alternates between user and assistant, after an optional system
turn: ``(s?(ua)+)?`` in role initials. Turns are kept (K) for nothing, given the other of these two
roles (R) for 2 or deleted (D) for 3, and empty turns are inserted (I) for 2. Blank turns and
repeated ones must go; a truncated turn that stays costs 1 more. Of the cheapest repairs the one
whose letters sort first is taken.

The cheapest way from a turn to the end depends on one of four states, so a conversation is solved
from its end by a vector of four costs (Viterbi). Long conversations are cut into chunks that are
solved side by side: each starts from a guessed vector, and is solved again from the vector that the
next chunk found, until these differ from the ones used by a constant only. Such vectors lead to
the same choices, and converge after a few turns. The constants add up to the total cost. Choices
are then traced forwards through each chunk from every state, and the chunks' exits are chained.

Turns are ordered by ``turn`` (nulls first), equal ones by role and text. A null role or text
counts as one space. Rows without a conversation are left out, extra columns are ignored. A conversation that is deleted whole has an audit of
Ds and no repaired turns.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobcost.llm.storage import hash_in_order, sorted_runs, stored

CHUNK_TURNS = 256
CHUNKS_PER_BATCH = 500
SPACES = " \t\n\x0b\x0c\r"
ROLES = "sua"
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
LEGAL = {("s", "u"), ("u", "a"), ("a", "u")}

# States: at the start, after the system turn, after a user turn, after an assistant turn.
AFTER = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
# The one turn that an inserted or changed role can be in each state, and the state it leads to.
FITTING = (("user", 2), ("user", 2), ("assistant", 3), ("user", 2))
AT_END = (0, 4, 2, 0)
GUESS = (0, 0, 0, 0)
Costs = tuple[int, ...]


def _options(code: int, state: int, after: Costs) -> list[tuple[str, int, int]]:
    """Letter, cost to the end and next state of the ways to treat a turn, in order of letters."""
    role, fault = ROLES[code // 4:code // 4 + 1], code % 4
    found = [("D", 3 + after[state], state)]
    if fault not in (BLANK, DUPLICATE):
        extra = int(fault == TRUNCATED)
        if role in AFTER[state]:
            found.append(("K", extra + after[AFTER[state][role]], AFTER[state][role]))
        found.append(("R", 2 + extra + after[FITTING[state][1]], FITTING[state][1]))
    return found


@cache
def costs_before(code: int, after: Costs) -> tuple[Costs, int]:
    """Costs in each state before a turn, less the smallest, and that one."""
    costs = [min(cost for _, cost, _ in _options(code, s, after)) for s in range(4)]
    for _ in range(2):
        costs = [min(own, 2 + costs[FITTING[s][1]]) for s, own in enumerate(costs)]
    low = min(costs)
    return tuple(c - low for c in costs), low


@cache
def edits(code: int, after: Costs, state: int) -> tuple[str, int]:
    """The first letters of a cheapest repair up to and with this turn, and the next state."""
    costs, low = costs_before(code, after)
    inserted = ""
    while True:
        by_letter = _options(code, state, after)
        by_letter.insert(1, ("I", 2 + costs[FITTING[state][1]] + low, FITTING[state][1]))
        letter, _, state = next(o for o in by_letter if o[1] == costs[state] + low)
        inserted += letter
        if letter != "I":
            return inserted, state


def backward(codes: bytes, end: Costs) -> tuple[list[Costs], int]:
    """Relative costs after each turn of a chunk, last first, then before its first turn; and
    the constant by which the latter differ from ``end``."""
    vectors, total = [end], 0
    for code in reversed(codes):
        costs, low = costs_before(code, vectors[-1])
        vectors.append(costs)
        total += low
    return vectors, total


def trace(codes: bytes, end: Costs, state: int, last: bool) -> tuple[str, int]:
    """Letters of the repair of a chunk entered in ``state``, and the state it is left in."""
    letters = []
    for code, after in zip(codes, reversed(backward(codes, end)[0][:-1])):
        found, state = edits(code, after, state)
        letters.append(found)
    if last:
        letters.append("I" * (AT_END[state] // 2))
    return "".join(letters), state


def repaired(audit: str, state: int, roles: list[str], texts: list[str]) -> Iterator[dict[str, str]]:
    """The turns of a chunk after its repair."""
    turns = zip(roles, texts)
    for letter in audit:
        role, text = (None, "") if letter == "I" else next(turns)
        if letter == "D":
            continue
        if letter == "K":
            state = AFTER[state][role[0]]
        else:
            role, state = FITTING[state]
        yield {"role": role, "text": text}


def cut_into_chunks(turns: DataFrame, chunk_turns: int = CHUNK_TURNS) -> DataFrame:
    """Conversations as stored chunks (conv_id, piece, codes, roles, texts), where ``piece`` sorts
    the chunks and ``codes`` holds a byte for each turn: its role times 4, plus its fault."""
    filled = turns.where("conv_id is not null").select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    key = F.struct(F.xxhash64("role", "text"), F.xxhash64(F.lit(1), "role", "text"))
    marked = filled.withColumn("key", key)
    place = F.struct(F.col("turn").isNotNull(), F.col("turn"))
    repeats = stored(marked.groupBy("conv_id", "key").agg(F.min(place).alias("first"), F.count("*").alias("n"))
                     .where("n > 1").drop("n"), "repeated-turns")
    visible = F.rtrim("text", F.lit(SPACES))
    fault = (F.when(visible == "", BLANK).when(place > F.col("first"), DUPLICATE)
             .when(~F.right(visible, F.lit(1)).isin(".", "!", "?"), TRUNCATED).otherwise(SOUND))
    role = F.lit(len(ROLES))
    for i, initial in enumerate(ROLES):
        role = F.when(F.col("role").startswith(initial), i).otherwise(role)
    coded = (marked.join(repeats, ["conv_id", "key"], "left")
             .select("conv_id", "turn", "role", "text", "key", (role * 4 + fault).alias("code"),
                     F.when(F.col("first").isNotNull(), F.xxhash64("role", "text", "turn")).alias("repeated")))

    def chunk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["conv_id", "number", "codes", "roles", "texts"]
        last, number, out = None, 0, []
        for rows, first, end in sorted_runs(batches, ["conv_id"], chunk_turns):
            conv, codes = rows["conv_id"].iloc[first], rows["code"].to_numpy()[first:end].astype("uint8")
            keys = rows["repeated"].to_numpy()[first:end]
            for i in np.flatnonzero(~pd.isna(keys)):    # equal rows of one turn are neighbours
                if last == (last := (conv, keys[i])) and codes[i] % 4 != BLANK:
                    codes[i] += DUPLICATE - codes[i] % 4
            out.append((conv, number, codes.tobytes(), *(rows[c].to_numpy()[first:end] for c in ("role", "text"))))
            number += 1
            if len(out) == CHUNKS_PER_BATCH:
                yield pd.DataFrame(out, columns=names)
                out = []
        if out:
            yield pd.DataFrame(out, columns=names)

    by = ["conv_id", "turn", "role", "key"]
    chunks = coded.repartitionByRange(*by).sortWithinPartitions(*by).drop("key", "turn") \
        .mapInPandas(chunk, "conv_id long, number long, codes binary, roles array<string>, texts array<string>")
    piece = F.shiftleft(F.spark_partition_id().cast("long"), 40) + F.col("number")
    return stored(chunks.select("conv_id", piece.alias("piece"), "codes", "roles", "texts"), "conversation-chunks")


def solve(chunks: DataFrame) -> DataFrame:
    """Chunks (conv_id, piece, codes) with the next one, ``end``, the relative costs after the last
    turn, ``start``, those before the first one, and ``cost``, the constant between them."""
    by_piece = Window.partitionBy("conv_id").orderBy("piece")
    vector = F.array(*[F.when(F.col("next").isNull(), a).otherwise(b) for a, b in zip(AT_END, GUESS)])
    todo = (chunks.select("conv_id", "piece", "codes", F.lead("piece").over(by_piece).alias("next"),
                          F.lag("piece").over(by_piece).isNull().alias("is_first"))
            .select("*", vector.alias("end"), F.lit(None).cast("array<int>").alias("start"), F.lit(0).alias("cost")))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i, (codes, end, start) in enumerate(zip(batch["codes"], batch["end"], batch["start"])):
                if start is None:
                    vectors, cost = backward(codes, tuple(map(int, end)))
                    batch.at[i, "start"], batch.at[i, "cost"] = list(vectors[-1]), cost
            yield batch

    while True:
        solved = stored(todo.mapInPandas(run, todo.schema), "solved-chunks")
        found = solved.select("conv_id", F.col("piece").alias("next"), F.col("start").alias("found"))
        used_other = F.col("found").isNotNull() & (F.col("found") != F.col("end"))
        checked = solved.where("next is not null").join(found, ["conv_id", "next"], "left")
        if checked.where(used_other).isEmpty():
            return solved
        todo = solved.join(found, ["conv_id", "next"], "left").select(
            "conv_id", "piece", "codes", "next", "is_first", F.coalesce("found", "end").alias("end"),
            F.when(~used_other, F.col("start")).alias("start"), "cost")


def trace_chunks(solved: DataFrame) -> DataFrame:
    """The repair of every chunk: (conv_id, piece, alone, state, audit), with the state it is entered
    in, and ``alone`` where it is the conversation's only one."""
    def from_all_states(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ways = [[trace(codes, tuple(map(int, end)), s, last) for s in range(1 if first else 4)]
                    for codes, end, last, first in zip(batch["codes"], batch["end"], batch["last"], batch["is_first"])]
            yield batch[["conv_id", "piece"]].assign(
                alone=batch["is_first"] & batch["last"], audits=[[a for a, _ in w] for w in ways],
                exits=[[s for _, s in w] for w in ways])

    def chain(rows: pd.DataFrame) -> pd.DataFrame:
        rows, states = rows.sort_values("piece"), [0]
        for exits in rows["exits"]:
            states.append(exits[states[-1]])
        return rows[["conv_id", "piece"]].assign(state=states[:-1])

    traced = stored(solved.select("conv_id", "piece", "codes", "end", F.col("next").isNull().alias("last"), "is_first")
                    .mapInPandas(from_all_states, "conv_id long, piece long, alone boolean, audits array<string>, "
                                                  "exits array<int>"), "traced-chunks")
    states = (traced.where("not alone").select("conv_id", "piece", "exits").groupBy("conv_id")
              .applyInPandas(chain, "conv_id long, piece long, state int"))
    chained = traced.where("not alone").join(states, ["conv_id", "piece"])
    return traced.where("alone").withColumn("state", F.lit(0)).unionByName(chained).select(
        "conv_id", "piece", "alone", "state", F.get("audits", "state").alias("audit"))


def repair_chunks(chunks: DataFrame, traces: DataFrame) -> DataFrame:
    """The repaired turns of every chunk: (conv_id, piece, alone, turns)."""
    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            turns = [list(repaired(*row)) for row in zip(*(batch[c] for c in ("audit", "state", "roles", "texts")))]
            yield batch[["conv_id", "piece", "alone"]].assign(turns=turns)

    return chunks.drop("codes").join(traces, ["conv_id", "piece"]).mapInPandas(
        apply, "conv_id long, piece long, alone boolean, turns array<struct<role: string, text: string>>")


def text_hashes(pieces: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's turns as lines ``role:text``: (conv_id, sha256)."""
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    return hash_in_order(pieces.select("conv_id", "piece", "alone", F.when(F.size("turns") > 0, lines).alias("text")), "\n")


def repair_conversations(turns: DataFrame, chunk_turns: int = CHUNK_TURNS) -> tuple[DataFrame, DataFrame]:
    """Repairs ``turns`` (conv_id, turn, role, text).

    Returns a report of each conversation, (conv_id, gaps, blank, duplicate, truncated, illegal,
    cost, audit), and the repaired turns in chunks, (conv_id, piece, alone, turns), where ``alone``
    tells that a conversation has one chunk only. ``gaps`` counts the missing turn numbers.
    """
    chunks = cut_into_chunks(turns, chunk_turns)
    solved = solve(chunks.select("conv_id", "piece", "codes"))
    traces = stored(trace_chunks(solved), "repairs")

    @F.pandas_udf("blank long, duplicate long, truncated long, illegal long, opening string, closing string")
    def count_faults(codes: pd.Series) -> pd.DataFrame:
        rows = []
        for code in codes:
            faults = [c % 4 for c in code]
            roles = [ROLES[c // 4:c // 4 + 1] for c in code]
            rows.append((faults.count(BLANK), faults.count(DUPLICATE), faults.count(TRUNCATED),
                         sum(pair not in LEGAL for pair in zip(roles, roles[1:])), roles[0], roles[-1]))
        return pd.DataFrame(rows, columns=["blank", "duplicate", "truncated", "illegal", "opening", "closing"])

    counted = solved.select("conv_id", "piece", "cost", "is_first", F.get("start", 0).alias("start"),
                            count_faults("codes").alias("n")).select("*", "n.*")
    before = F.lag("closing").over(Window.partitionBy("conv_id").orderBy("piece"))
    seam = before.isNotNull() & ~F.concat(before, "opening").isin(["".join(p) for p in LEGAL])
    counted = counted.withColumn("illegal", F.col("illegal") + seam.cast("int"))
    faults = counted.groupBy("conv_id").agg(
        *[F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated", "illegal")],
        F.sum(F.col("cost") + F.when(F.col("is_first"), F.col("start")).otherwise(0)).alias("cost"))
    letters = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("piece", "audit"))), lambda p: p["audit"]), "")
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long")
    report = (turns.groupBy("conv_id").agg(gaps.alias("gaps")).join(faults, "conv_id")
              .join(traces.groupBy("conv_id").agg(letters.alias("audit")), "conv_id"))
    return report, repair_chunks(chunks, traces)
