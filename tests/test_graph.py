import random

from cobasket.operators.graph import connected_components


def _expected(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {x: find(x) for x in list(parent)}


def _actual(spark, edges):
    rows = connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()
    assert len({r.vertex for r in rows}) == len(rows)
    sizes = {}
    for r in rows:
        sizes[r.component] = sizes.get(r.component, 0) + 1
    assert all(r["size"] == sizes[r.component] for r in rows)
    return {r.vertex: r.component for r in rows}


def test_long_shuffled_chain(spark):
    order = list(range(300))
    random.Random(5).shuffle(order)
    edges = list(zip(order, order[1:]))
    assert _actual(spark, edges) == _expected(edges)


def test_hub_random_graph_and_self_loop(spark):
    rng = random.Random(6)
    edges = [(1000, i) for i in range(1001, 1100)] + [(5000, 5000)]
    edges += [(rng.randrange(200), rng.randrange(200)) for _ in range(120)]
    assert _actual(spark, edges) == _expected(edges)


def test_no_edges(spark):
    assert _actual(spark, []) == {}
