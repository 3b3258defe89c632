"""Graph reports against brute-force solutions computed in plain Python/numpy
from the same current flights (read through DuckDB)."""

from __future__ import annotations

from collections import Counter, deque

import numpy as np
import pytest

from contrail.operators import network
from contrail.operators.flights import CURRENT_FLIGHTS_SQL
from contrail.plans import reports


def _routes(duck, src):
    _, rows = duck(src, f"SELECT origin, destination FROM ({CURRENT_FLIGHTS_SQL}) c")
    return rows


def _pagerank_exact(routes, d=0.85):
    w = Counter((o, t) for o, t in routes if o != t)
    nodes = sorted({a for e in w for a in e})
    idx = {a: i for i, a in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    out = Counter()
    for (o, t), c in w.items():
        out[o] += c
    for (o, t), c in w.items():
        m[idx[t], idx[o]] += c / out[o]
    dangling = np.array([1.0 if out[a] == 0 else 0.0 for a in nodes])
    # r = d M r + d (dangling . r)/n + (1-d)/n, with sum r = 1.
    a = np.eye(n) - d * m - d * np.outer(np.ones(n), dangling) / n
    r = np.linalg.solve(a, np.full(n, (1 - d) / n))
    return dict(zip(nodes, r / r.sum()))


def test_pagerank_matches_linear_solve(spark, data_dir, duck):
    src = f"{data_dir}/sf0.001"
    got = {r.airport: r.rank for r in reports.airport_pagerank(spark, src).collect()}
    want = _pagerank_exact(_routes(duck, src))
    assert set(got) == set(want)
    assert max(abs(got[k] - want[k]) for k in want) < 1e-9
    assert abs(sum(got.values()) - 1) < 1e-9


def _components_exact(routes):
    parent = {}

    def find(a):
        parent.setdefault(a, a)
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    for o, t in routes:
        if o is None or t is None:
            continue
        ra, rb = find(o), find(t)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {a for e in routes if None not in e for a in e}
    groups = {}
    for a in nodes:
        groups.setdefault(find(a), []).append(a)
    out = {}
    for members in groups.values():
        label = min(m.encode() for m in members).decode()
        for m in members:
            out[m] = (label, len(members))
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_components_match_union_find(spark, data_dir, duck, scale):
    src = f"{data_dir}/{scale}"
    got = {r.airport: (r.component, r.component_size) for r in reports.airport_components(spark, src).collect()}
    assert got == _components_exact(_routes(duck, src))


def _hops_exact(routes):
    count = Counter(o for o, _ in routes if o is not None)
    top = max(count.values())
    source = min((o for o, c in count.items() if c == top), key=lambda s: s.encode())
    adj = {}
    for o, t in routes:
        adj.setdefault(o, set()).add(t)
    dist = {source: 0}
    q = deque([source])
    while q:
        a = q.popleft()
        for b in adj.get(a, ()):
            if b not in dist:
                dist[b] = dist[a] + 1
                q.append(b)
    return dist


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_hop_distance_matches_bfs(spark, data_dir, duck, scale):
    src = f"{data_dir}/{scale}"
    got = {r.airport: r.hops for r in reports.airport_hop_distance(spark, src).collect()}
    assert got == _hops_exact(_routes(duck, src))


def test_small_graph_edge_cases(spark):
    # A -> B -> C, C has no outgoing edge (dangling), D <-> E is isolated,
    # F only flies back to itself: a node of its own, but no PageRank node.
    edges = spark.createDataFrame(
        [("A", "B", 2), ("B", "C", 1), ("A", "C", 1), ("D", "E", 1), ("E", "D", 3), ("F", "F", 5)],
        "src string, dst string, w bigint",
    )
    comps = {r.airport: (r.component, r.component_size) for r in network.connected_components(edges).collect()}
    assert comps["C"] == ("A", 3) and comps["E"] == ("D", 2) and comps["F"] == ("F", 1)
    ranks = {r.airport: r.rank for r in network.pagerank(edges).collect()}
    routes = [("A", "B")] * 2 + [("B", "C"), ("A", "C"), ("D", "E")] + [("E", "D")] * 3
    want = _pagerank_exact(routes)
    assert max(abs(ranks[k] - want[k]) for k in want) < 1e-9
    hops = {r.airport: r.hops for r in network.hop_distance(edges, "A").collect()}
    assert hops == {"A": 0, "B": 1, "C": 1}
