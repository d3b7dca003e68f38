"""The trie against one built turn by turn from made-up conversations."""

import hashlib
import random

import jobcost.llm.conversation_trie as trie

SCHEMA = "conv_id long, turn int, role string, text string, node string"


def expected(conversations):
    """``conversations``: id -> list of (role, text)."""
    members = {}
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    rows = set()
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        childless = [n for n in below if not any(len(m) > len(n) and m[:len(n)] == n for m in below)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        rows.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
                  sum(len(n) == len(node) + 1 for n in below), len(childless), saved,
                  hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def build(spark, rows, more_ids=()):
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    ids = df.select("conv_id").where("conv_id is not null").union(
        spark.createDataFrame([(i,) for i in more_ids], "conv_id long")).distinct()
    return trie.conversation_trie(trie.number_turns(df), ids)


def test_trie_equals_one_built_turn_by_turn(spark, monkeypatch):
    rng = random.Random(5)
    conversations = {i * 700: [(rng.choice(["user", "bot"]), rng.choice(["", "ä", "abc"])) for _ in range(rng.randint(1, 6))]
                     for i in range(90)}
    conversations |= {100_000 + 50 * i: conversations[700] for i in range(100)}    # copies
    rows = [(c, t, role, text or None, "x") for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    rows.append((None, 1, "user", "no conversation", None))
    conversations |= {7: [], 8: []}
    for block in (2, 4096):
        monkeypatch.setattr(trie, "BLOCK_TURNS", block)
        got = build(spark, rows, (7, 8)).collect()
        assert len(got) == len(set(map(tuple, got))) and set(map(tuple, got)) == expected(conversations)


def test_a_conversation_over_many_partitions_keeps_its_order(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbered = trie.number_turns(spark.range(5000).selectExpr("1L conv_id", "id turn", "'user' role", "cast(id as string) text"))
        places = dict(numbered.select("position", "a").collect())
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    want = spark.range(5000).selectExpr("id + 1", "xxhash64('user', cast(id as string))").collect()
    assert places == dict(map(tuple, want))


def test_missing_numbers_change_nothing(spark):
    rows = [(c, t, "user", str(t), "") for c in (1, 2, 3) for t in range(5)]
    numbered = trie.number_turns(spark.createDataFrame(rows, SCHEMA))
    ids = numbered.select("conv_id").distinct()
    apart = numbered.withColumn("position", numbered.position * numbered.conv_id)
    assert trie.conversation_trie(apart, ids).exceptAll(trie.conversation_trie(numbered, ids)).count() == 0


def test_no_conversations_and_equal_turns(spark):
    assert build(spark, []).count() == 0
    same = [(1, None, "user", "a", ""), (1, None, "user", "a", ""), (2, 1, "user", "a", ""), (2, 1, "user", "a", "")]
    assert sorted((r.depth, r.n_convs) for r in build(spark, same).collect()) == [(0, 2), (1, 2), (2, 2)]
