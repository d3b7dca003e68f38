"""Cover trees against plain comparison of all pairs."""

import numpy as np

from jobcost.llm.cover_tree import CoverTree, close_pairs, distance, near_duplicate_vectors, unit

SCHEMA = "vec_id long, label int, embedding array<float>, note string"


def clustered(rng, n, size=8, spread=0.05):
    centers = rng.normal(size=(max(n // 10, 1), size))
    return (centers[rng.integers(len(centers), size=n)] + rng.normal(size=(n, size)) * spread).astype(np.float32)


def test_tree_levels_are_nested_nets():
    points = unit(clustered(np.random.default_rng(1), 300))
    order, levels = CoverTree.order_and_levels(points, 0.1)
    assert sorted(order) == list(range(300)) and len(levels[-1][0]) == 1
    points = points[order]
    radius = 2 / 2 ** (len(levels) - 1)
    for (starts, cover), finer in zip(levels, [np.arange(300), *(s for s, _ in levels)]):
        assert set(starts) <= set(finer)
        between = distance(points[starts] @ points[starts].T) + 9 * np.eye(len(starts))
        assert between.min() > radius
        for start, end, reach in zip(starts, [*starts[1:], 300], cover):
            assert np.isclose(distance(points[start:end] @ points[start]).max(), reach, atol=1e-6)
            under = finer[(finer >= start) & (finer < end)]
            assert distance(points[under] @ points[start]).max() <= radius + 1e-6
        radius *= 2


def test_dual_traversal_finds_every_close_pair():
    rng = np.random.default_rng(2)
    for spread in (0.02, 0.1, 1.0):
        trees, raw = [], []
        for n in (1, 150, 400):
            p = unit(clustered(np.random.default_rng(5), n, spread=spread))
            order, levels = CoverTree.order_and_levels(p, 0.1)
            trees.append(CoverTree(p[order], levels))
            raw.append(p[order])
        for a, x in zip(trees, raw):
            for b, y in zip(trees, raw):
                i, j = close_pairs(a, b, 0.98)
                want = np.argwhere(x @ y.T >= 0.98)
                assert sorted(zip(i.tolist(), j.tolist())) == sorted(map(tuple, want.tolist()))


def brute_force(rows, threshold=0.98):
    links = {r[0]: set() for r in rows}

    def sound(r):
        v = r[2]
        return r[1] is not None and v and all(x is not None and np.isfinite(x) for x in v) and any(v)

    good = [(r[0], r[1], np.array(r[2], np.float32).astype(float)) for r in rows if sound(r)]
    for k, (i, p, x) in enumerate(good):
        for j, q, y in good[:k]:
            if p == q and len(x) == len(y) and x @ y / np.sqrt((x @ x) * (y @ y)) >= threshold:
                links[i].add(j)
                links[j].add(i)
    result = {}
    for i in links:
        seen, todo = {i}, [i]
        while todo:
            new = links[todo.pop()] - seen
            seen |= new
            todo += new
        result[i] = (len(links[i]), min(seen))
    return result


def test_components_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = clustered(rng, 600, spread=0.08).tolist()
    rows = [(i, int(rng.integers(2)), v, "x") for i, v in enumerate(vectors)]
    rows += [(1000 + i, 1, vectors[7], None) for i in range(80)]                    # equal vectors
    rows += [(2000, 1, [2 * x for x in vectors[7]], ""), (2001, None, vectors[7], ""), (2002, 1, None, ""),
             (2003, 1, [], ""), (2004, 1, [0.0] * 8, ""), (2005, 1, [float("nan")] * 8, ""),
             (2006, 1, [None, *vectors[7][1:]], ""), (2007, 1, vectors[7][:4], ""), (2008, 5, [1e-30] * 8, ""),
             (2009, 1, [float("inf")] * 8, ""), (2010, 5, [1e30] * 8, "")]
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    for size in (50, 2048):
        got = {r[0]: (r[1], r[2]) for r in near_duplicate_vectors(df, block_size=size).collect()}
        assert got == brute_force(rows)


def test_no_vectors_and_repeated_rows(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    twice = spark.createDataFrame([(4, 1, [1.0, 2.0], "a")] * 2 + [(None, 1, [1.0, 2.0], "a")], SCHEMA)
    assert [tuple(r) for r in near_duplicate_vectors(twice).collect()].count((4, 2, 4)) == 2
