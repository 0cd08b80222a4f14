import random

from quotelake.operators.components import connected_components


def brute(edges):
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in edges:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {x: find(x) for x in root}


def components(spark, edges):
    rows = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert len({r.node for r in rows}) == len(rows)
    return {r.node: r.component for r in rows}


def test_long_chain(spark):
    assert set(components(spark, [(i, i + 1) for i in range(300)]).values()) == {0}


def test_random_graph_star_and_repeated_links(spark):
    rng = random.Random(3)
    edges = [(rng.randrange(200), rng.randrange(200, 400)) for _ in range(170)]
    edges += [(1000, 1000 + i) for i in range(1, 60)] + edges[:20]
    assert components(spark, edges) == brute(edges)


def test_no_links_and_odd_links(spark):
    assert components(spark, []) == {}
    assert components(spark, [(None, 1), (2, 2), (5, 4)]) == {4: 4, 5: 4}
