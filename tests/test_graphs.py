"""Graph queries against brute-force answers on small made-up graphs and real links."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from qalake.operators.graph import connected_components, pagerank, resolve_roots
from qalake.plans import graphs
from qalake.plans.curated import load_curated
from tests.conftest import data_root


def union_find_components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comp = {}
    for x in list(parent):
        comp[x] = find(x)
    mins = {}
    for x, r in comp.items():
        mins[r] = min(mins.get(r, x), x)
    return {x: mins[r] for x, r in comp.items()}


def test_components_small(spark):
    edges = [(1, 2), (2, 3), (10, 11), (12, 12), (3, 1), (20, 19), (19, 5)]
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r[0]: r[1] for r in connected_components(df).collect()}
    assert got == union_find_components(edges)


def test_components_long_chain(spark):
    edges = [(i, i + 1) for i in range(200, 0, -1)]
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r[0]: r[1] for r in connected_components(df).collect()}
    assert set(got.values()) == {1} and len(got) == 201


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_link_components_match_union_find(spark, scale):
    raw = os.path.join(data_root(), scale)
    links = load_curated(spark, raw, "postlinks").collect()
    dup = [(r["post_id"], r["related_post_id"]) for r in links if r["link_type_id"] == 3]
    want = union_find_components(dup)
    got = {r[0]: (r[1], r[2]) for r in graphs.duplicate_question_clusters_job(spark, raw)
           .collect()}
    sizes = {}
    for c in want.values():
        sizes[c] = sizes.get(c, 0) + 1
    assert got == {p: (c, sizes[c]) for p, c in want.items()}
    allw = union_find_components([(r["post_id"], r["related_post_id"]) for r in links])
    comp = {r[0]: (r[1], r[3]) for r in graphs.linked_post_components_job(spark, raw).collect()}
    dups = {}
    for r in links:
        if r["link_type_id"] == 3:
            c = allw[r["post_id"]]
            dups[c] = dups.get(c, 0) + 1
    assert comp == {p: (c, dups.get(c, 0)) for p, c in allw.items()}


def numpy_pagerank(edges, d=0.85):
    nodes = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    out = np.zeros(n)
    for a, b, w in edges:
        m[idx[b], idx[a]] += w
        out[idx[a]] += w
    dangling = out == 0
    m[:, ~dangling] /= out[~dangling]
    pr = np.full(n, 1.0 / n)
    for _ in range(1000):
        new = (1 - d) / n + d * (m @ pr + pr[dangling].sum() / n)
        if np.abs(new - pr).max() < 1e-15:
            break
        pr = new
    return {nodes[i]: pr[i] for i in range(n)}


def test_pagerank_matches_power_iteration(spark):
    raw = os.path.join(data_root(), "sf0.01")
    g = graphs.answer_graph(load_curated(spark, raw, "posts"))
    edges = [(r[0], r[1], r[2]) for r in g.collect()]
    want = numpy_pagerank(edges)
    got = {r[0]: r[1] for r in pagerank(g).collect()}
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1.0) < 1e-6
    for k, v in want.items():
        assert abs(got[k] - v) <= 1e-3 * v


def brute_roots(parent):
    out = {}
    for start in parent:
        seen, order, x = set(), [], start
        while x is not None and x not in seen:
            seen.add(x)
            order.append(x)
            x = parent.get(x)
        if x is None:
            out[start] = (order[-1], len(order) - 1)
        else:
            cycle = order[order.index(x):]
            out[start] = (min(cycle), len(order) - 1)
    return out


def test_roots_with_chains_and_cycles(spark):
    # A made-up parent forest: chains, a self-loop, a 3-cycle with a tail, a 2-cycle.
    parent = {1: None, 2: 1, 3: 2, 4: 3, 5: 5, 6: 7, 7: 8, 8: 6, 9: 6, 10: 9, 11: 12,
              12: 11, 13: None}
    df = spark.createDataFrame(list(parent.items()), "id long, parent long")
    got = {r[0]: (r[1], r[2]) for r in resolve_roots(df).collect()}
    assert got == brute_roots(parent)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_thread_roots_on_posts(spark, scale):
    raw = os.path.join(data_root(), scale)
    posts = load_curated(spark, raw, "posts")
    ids = {r[0] for r in posts.select("id").collect()}
    parent = {r[0]: (r[1] if r[1] in ids else None)
              for r in posts.select("id", "parent_id").collect()}
    got = {r[0]: (r[1], r[2]) for r in graphs.thread_root_resolution_job(spark, raw).collect()}
    assert got == brute_roots(parent)


def test_tag_communities_cover_linked_tags(spark):
    raw = os.path.join(data_root(), "sf0.01")
    posts = load_curated(spark, raw, "posts")
    out = graphs.tag_communities(posts)
    edges = graphs.tag_graph(posts)
    tags = {r[0] for r in edges.select(F.col("src")).union(edges.select("dst")).collect()}
    rows = out.collect()
    assert {r["tag"] for r in rows} == tags
    sizes = {}
    for r in rows:
        sizes[r["community"]] = sizes.get(r["community"], 0) + 1
    assert all(sizes[r["community"]] == r["community_size"] for r in rows)
