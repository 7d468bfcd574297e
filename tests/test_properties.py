"""Laws and brute-force checks over the real tables and generated rows."""

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strata.operators.documents import nest, unnest
from strata.operators.ranking import dense_index
from strata.plans import citations as P
from strata.plans import communities as C
from tests.helpers import data_root


def dense_simrank(edges, rounds=None, decay=0.9, tol=1e-4, max_rounds=1000):
    """Plain NumPy SimRank over the vertices at either end of an edge."""
    ids = sorted({v for e in edges for v in e})
    pos = {v: i for i, v in enumerate(ids)}
    n = len(ids)
    w = np.zeros((n, n))
    indeg = {}
    for _, d in edges:
        indeg[d] = indeg.get(d, 0) + 1
    for s, d in edges:
        w[pos[s], pos[d]] = 1.0 / indeg[d]
    s = np.eye(n)
    for r in range(1, (rounds or max_rounds) + 1):
        nxt = decay * w.T @ s @ w
        np.fill_diagonal(nxt, 1.0)
        change = np.abs(nxt - s).max()
        s = nxt
        if rounds is None and change < tol:
            break
    return ids, s, r


@pytest.fixture(scope="module")
def small_edges(spark):
    return P.citation_edges(spark, data_root("sf0.001"))


def as_map(df):
    return {(r.a, r.b): r.score for r in df.collect()}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_pruned_simrank_error_contract(spark, scale):
    root = data_root(scale)
    exact = as_map(P.simrank_five_rounds(spark, root))
    approx = as_map(P.simrank_pruned(spark, root))
    assert all(approx[(b, a)] == v for (a, b), v in approx.items())
    for k, v in approx.items():
        assert exact.get(k, 0) > 0
        assert abs(v - exact[k]) <= 0.1 * exact[k]
    assert all(k in approx for k, v in exact.items() if v >= 0.05)


def union_find_components(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {v: find(v) for v in list(parent)}


def test_components_match_union_find(spark):
    # Thin the real network into many pieces with a deterministic hash filter.
    edges = C.social_edges(spark, data_root("sf0.01")).where(F.abs(F.hash("src", "dst")) % 20 == 0)
    labels, _ = C.components(edges)
    got = {r.id: r.label for r in labels.collect()}
    want = union_find_components([tuple(r) for r in edges.collect()])
    assert got == want
    assert len(set(got.values())) > 1


def test_components_on_repeated_rows_and_self_loops(spark):
    edges = C.social_edges(spark, data_root("odd"))
    labels, _ = C.components(edges)
    got = {r.id: r.label for r in labels.collect()}
    assert got == union_find_components([tuple(r) for r in edges.collect()])


def test_results_do_not_depend_on_partitions(spark):
    edges = C.social_edges(spark, data_root("sf0.001"))
    base = {r.id: r.label for r in C.label_propagation(edges)[0].collect()}
    spread = {r.id: r.label for r in C.label_propagation(edges.repartition(5))[0].collect()}
    assert base == spread


def test_dense_index_many_partitions(spark):
    ids = spark.range(0, 5000, 7).select((F.col("id") * 3 + 11).alias("id"))
    got = sorted((r.idx, r.id) for r in dense_index(ids, partitions=6).collect())
    assert [i for i, _ in got] == list(range(len(got)))
    assert [v for _, v in got] == sorted(v for _, v in got)


rows_strategy = st.lists(st.tuples(st.sampled_from(["x", "y", " x", None]), st.one_of(st.none(), st.integers(-5, 5)),
                                   st.one_of(st.none(), st.sampled_from(["S1", "s1", "S2"]))), max_size=30)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy)
def test_nest_then_unnest_is_identity(spark, rows):
    df = spark.createDataFrame(rows, "k string, roll_no long, semester string")
    docs = nest(df, "k", ["roll_no", "semester"], "items")
    back = unnest(docs, ["k"], "items")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_array_order_top_k_matches_full_sort(spark, scale):
    from strata.plans import university as U
    root = data_root(scale)
    docs = U.course_documents(spark, root)
    full = (docs.orderBy(F.col("enrollments").desc(), F.col("code").asc()).limit(10)
            .select("code", "name", F.size("enrollments").cast("long")))
    assert [tuple(r) for r in U.top_enrolled_courses_by_array(spark, root).collect()] == [tuple(r) for r in full.collect()]
