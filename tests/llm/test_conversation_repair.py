"""Repairs against a search over all edits of made-up conversations."""

import hashlib
import heapq
import random
import re

from jobcost.llm.conversation_repair import repair_conversations, text_hashes

SCHEMA = "conv_id long, turn int, role string, text string, codes string"


def faults(rows):
    seen, found = set(), []
    for role, text in rows:
        visible = text.strip(" \t\n\x0b\x0c\r")
        found.append("blank" if not visible else "duplicate" if (role, text) in seen
                     else "truncated" if visible[-1] not in ".!?" else "")
        seen.add((role, text))
    return found


def cheapest(rows):
    """Cheapest (cost, letters, result) by trying every edit, cheapest first, then by letters."""
    kinds, sound = faults(rows), re.compile(r"(s?(ua)+)?")
    partial = re.compile(r"s?(ua)*u?")
    todo = [(0, "", 0, ())]
    while True:
        cost, letters, i, done = heapq.heappop(todo)
        initials = "".join(r[:1] or "-" for r, _ in done)
        if i == len(rows) and sound.fullmatch(initials):
            return cost, letters, done
        new = [(cost + 2, letters + "I", i, (*done, (r, ""))) for r in ("user", "assistant")]
        if i < len(rows):
            new.append((cost + 3, letters + "D", i + 1, done))
            if kinds[i] in ("", "truncated"):
                extra = int(kinds[i] == "truncated")
                new.append((cost + extra, letters + "K", i + 1, (*done, rows[i])))
                new += [(cost + extra + 2, letters + "R", i + 1, (*done, (r, rows[i][1]))) for r in ("user", "assistant")]
        for option in new:
            if partial.fullmatch("".join(r[:1] or "-" for r, _ in option[3])):
                heapq.heappush(todo, option)


def expected(turns):
    rows = [(r[2] if r[2] is not None else " ", r[3] if r[3] is not None else " ") for r in
            sorted(turns, key=lambda r: (r[1] is not None, r[1] or 0))]
    numbers = [r[1] for r in turns if r[1] is not None]
    kinds = faults(rows)
    cost, letters, done = cheapest(rows)
    illegal = sum((a[0][:1] + b[0][:1]) not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    text = "\n".join(f"{r}:{t}" for r, t in done)
    return (gaps, *(kinds.count(k) for k in ("blank", "duplicate", "truncated")), illegal, cost, letters,
            hashlib.sha256(text.encode()).hexdigest())


def repair(df, **options):
    report, pieces = repair_conversations(df, **options)
    return {r[0]: tuple(r)[1:] for r in report.join(text_hashes(pieces), "conv_id").collect()}


def test_repairs_equal_a_search_over_all_edits(spark):
    rng = random.Random(7)
    texts = ["Fine.", "Good!", "cut off", " \t", "", None, "One more.", "Ünïcode?"]
    rows = []
    for conv in range(120):
        turn = 0
        for _ in range(rng.randint(1, 7)):
            turn += rng.choice((1, 1, 1, 2))
            row = (conv, turn, rng.choice(["user", "assistant", "system", "tool", None, "user", "assistant", ""]),
                   rng.choice(texts) if rng.random() < 0.5 else f"Text {turn}.", "x")
            rows += [row] * rng.choice((1, 1, 1, 2))
    rows += [(900, None, "user", "No number.", ""), (901, 3, None, None, ""), (None, 1, "user", "No conversation.", "")]
    df = spark.createDataFrame(rows, SCHEMA).repartition(4)
    want = {c: expected([r for r in rows if r[0] == c]) for c in {r[0] for r in rows} - {None}}
    for size in (1, 2, 256):
        assert repair(df, chunk_turns=size) == want


def test_long_conversation_in_chunks_equals_one_chunk(spark):
    rng = random.Random(3)
    rows = [(1, t, rng.choice(["user", "assistant"]), rng.choice([f"Text {t}.", f"cut {t}", ""]), "") for t in range(900)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(4)
    assert repair(df, chunk_turns=16) == repair(df, chunk_turns=1000)


def test_no_turns(spark):
    assert repair(spark.createDataFrame([], SCHEMA)) == {}
