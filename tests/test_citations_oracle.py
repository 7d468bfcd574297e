"""Citation jobs against the same results stated in DuckDB SQL."""

import pytest

from strata.plans import citations as P
from tests.helpers import assert_close, assert_same, data_root, duck

CASES = [
    (P.normalized_citation_records, P.NORMALIZED_CITATION_RECORDS_SQL),
    (P.citation_edges, P.CITATION_EDGES_SQL),
    (P.paper_vertices, P.PAPER_VERTICES_SQL),
    (P.citation_adjacency, P.CITATION_ADJACENCY_SQL),
    (P.paper_in_degrees, P.PAPER_IN_DEGREES_SQL),
    (P.most_cited_papers, P.MOST_CITED_PAPERS_SQL),
    (P.isolated_papers, P.ISOLATED_PAPERS_SQL),
    (P.citation_transition_matrix, P.CITATION_TRANSITION_MATRIX_SQL),
    (P.two_hop_transitions, P.TWO_HOP_TRANSITIONS_SQL),
    (P.paper_dense_index, P.PAPER_DENSE_INDEX_SQL),
    (P.citation_graph_upsert, P.CITATION_EDGES_SQL),
    (P.mutual_citations, P.MUTUAL_CITATIONS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, scale, job, sql):
    root = data_root(scale)
    assert_same(job(spark, root), duck(root), sql)


def test_simrank_five_rounds_small(spark):
    root = data_root("sf0.001")
    assert_close(P.simrank_five_rounds(spark, root), duck(root), P.SIMRANK_FIVE_ROUNDS_SQL, keys=2)
