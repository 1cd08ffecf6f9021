"""Route-network algorithms against brute-force versions. Edges are made up for the tests."""

from collections import defaultdict, deque

import numpy as np

from skytrace.operators import graph

EDGES = [
    ("AAA", "BBB", 3), ("BBB", "CCC", 1), ("CCC", "AAA", 2), ("AAA", "DDD", 5),
    ("EEE", "FFF", 1), ("GGG", "EEE", 2), ("HHH", "III", 1), ("DDD", "JJJ", 1),
]


def _edges(spark):
    return spark.createDataFrame(EDGES, "src string, dst string, flights bigint")


def test_components_match_union_find(spark):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b, _ in EDGES:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {n for a, b, _ in EDGES for n in (a, b)}
    want = {n: min(m for m in nodes if find(m) == find(n)) for n in nodes}
    got = {r.airport_iata: r.component for r in graph.connected_components(_edges(spark)).collect()}
    assert got == want


def test_pagerank_matches_dense_power_iteration(spark):
    nodes = sorted({n for a, b, _ in EDGES for n in (a, b)})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for a, b, c in EDGES:
        w[idx[a], idx[b]] += c
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        dangling = r[out == 0].sum()
        nxt = 0.15 / n + 0.85 * ((r[out > 0] / out[out > 0]) @ w[out > 0] + dangling / n)
        if np.abs(nxt - r).sum() < 1e-13:
            r = nxt
            break
        r = nxt
    got = {row.airport_iata: row.pagerank for row in graph.pagerank(_edges(spark)).collect()}
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for name, i in idx.items():
        assert abs(got[name] - r[i]) < 1e-9


def test_min_hops_match_breadth_first_search(spark):
    adj = defaultdict(set)
    out = defaultdict(int)
    for a, b, c in EDGES:
        adj[a].add(b)
        out[a] += c
    hub = sorted(out, key=lambda k: (-out[k], k))[0]
    dist, q = {hub: 0}, deque([hub])
    while q:
        x = q.popleft()
        for y in adj[x]:
            if y not in dist:
                dist[y] = dist[x] + 1
                q.append(y)
    got = {r.airport_iata: r.hops for r in graph.min_hops_from_hub(_edges(spark)).collect()}
    assert got == dist
