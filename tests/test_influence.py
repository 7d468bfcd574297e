"""PageRank, co-citation, bad edge ids and reported community results."""

import logging

import pytest
from strata.plans import citations, communities
from strata.sources.edges import read_edges, reject_null_ids
from tests.helpers import assert_same, data_root, duck


def test_one_citation_ranks(spark):
    edges = spark.createDataFrame([(1, 2)], "src bigint, dst bigint")
    ranks = {r.id: r.rank for r in citations.pagerank(edges).collect()}
    assert ranks == pytest.approx({1: 0.701754, 2: 1.298246}, abs=1e-6)


def test_ranks_solve_their_equation(spark):
    pairs = [(1, 2), (2, 3), (3, 1), (3, 4), (5, 4), (6, 6), (6, 4)]
    rank = {r.id: r.rank for r in citations.pagerank(spark.createDataFrame(pairs, "src bigint, dst bigint")).collect()}
    out = {u: sum(s == u for s, _ in pairs) for u in rank}
    spread = sum(rank[u] for u in rank if not out[u]) / len(rank)
    for v in rank:
        assert rank[v] == pytest.approx(0.15 + 0.85 * (spread + sum(rank[s] / out[s] for s, d in pairs if d == v)), rel=1e-3)


def test_co_cited_papers(spark):
    root = data_root("sf0.001")
    assert_same(citations.co_cited_papers(spark, root), duck(root), citations.CO_CITED_PAPERS_SQL)


def test_missing_edge_id_fails_every_read(spark):
    edges = reject_null_ids(spark.createDataFrame([(1, 2), (3, None)], "src bigint, dst bigint"))
    for read in (edges.count, edges.select("dst").collect, edges.select("src").collect):
        with pytest.raises(Exception, match="missing vertex id"):
            read()


def test_bad_csv_edge_id_fails_every_read(spark, tmp_path):
    (tmp_path / "edges.csv").write_text("src,dst\n1,2\nx,3\n")
    edges = read_edges(spark, str(tmp_path / "edges.csv"))
    for read in (edges.count, edges.select("dst").collect):
        with pytest.raises(Exception, match="MALFORMED|Malformed"):
            read()


def test_community_jobs_report_and_write(spark, tmp_path, caplog):
    (tmp_path / "edges.csv").write_text("src,dst\n1,2\n2,3\n1,3\n4,5\n5,6\n4,6\n3,4\n")
    with caplog.at_level(logging.INFO):
        found = communities.detect_communities_lpa(spark, str(tmp_path / "edges.csv"), str(tmp_path / "labels"))
        communities.detect_communities_min_label(spark, str(tmp_path / "edges.csv"), header=True)
    label = {r.id: r.label for r in found.labels.collect()}
    inside = sum(label[a] == label[b] for a, b in [(1, 2), (2, 3), (1, 3), (4, 5), (5, 6), (4, 6), (3, 4)])
    assert f"{inside} edges lie inside communities" in caplog.text and "modularity is" in caplog.text
    written = spark.read.csv(str(tmp_path / "labels"), header=True)
    assert {int(r.id): int(r.label) for r in written.collect()} == label
