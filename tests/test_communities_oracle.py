"""Community jobs against the same results stated in DuckDB SQL (rounds unrolled)."""

import pytest

from strata.plans import communities as C
from tests.helpers import assert_same, data_root, duck

CASES = [
    (C.social_edge_load, C.SOCIAL_EDGE_LOAD_SQL),
    (C.developer_vertices, C.DEVELOPER_VERTICES_SQL),
    (C.developer_degrees, C.DEVELOPER_DEGREES_SQL),
    (C.total_degree, C.TOTAL_DEGREE_SQL),
    (C.label_propagation_communities, C.LABEL_PROPAGATION_COMMUNITIES_SQL),
    (C.community_sizes, C.COMMUNITY_SIZES_SQL),
    (C.largest_communities, C.LARGEST_COMMUNITIES_SQL),
    (C.distinct_community_count, C.DISTINCT_COMMUNITY_COUNT_SQL),
    (C.edge_label_triplets, C.EDGE_LABEL_TRIPLETS_SQL),
    (C.cross_community_edges, C.CROSS_COMMUNITY_EDGES_SQL),
    (C.intra_community_edges, C.INTRA_COMMUNITY_EDGES_SQL),
    (C.community_stats, C.COMMUNITY_STATS_SQL),
    (C.partition_modularity, C.PARTITION_MODULARITY_SQL),
    (C.community_members, C.COMMUNITY_MEMBERS_SQL),
    (C.min_label_communities, C.MIN_LABEL_COMMUNITIES_SQL),
    (C.min_label_modularity, C.MIN_LABEL_MODULARITY_SQL),
    (C.membership_diffusion, C.MEMBERSHIP_DIFFUSION_SQL),
    (C.community_conductance, C.COMMUNITY_CONDUCTANCE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, scale, job, sql):
    root = data_root(scale)
    assert_same(job(spark, root), duck(root), sql)
