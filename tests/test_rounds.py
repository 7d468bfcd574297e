"""What iterative jobs move in every round."""

import pytest

from strata.operators import iterate
from strata.plans import citations, communities


@pytest.fixture
def round_plans(spark, monkeypatch):
    """The plans of all states that rounds keep, the start first; joins never broadcast, as with large tables."""
    plans, keep = [], iterate.materialize_by
    monkeypatch.setattr(iterate, "materialize_by", lambda df, by: plans.append(df._jdf.queryExecution().executedPlan().toString()) or keep(df, by))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield plans
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_ranks_shuffle_only_what_is_passed_on(spark, round_plans):
    ranks = citations.pagerank(spark.createDataFrame([(1, 2), (2, 3), (1, 3)], "src bigint, dst bigint"))
    assert ranks.count() == 3 and not spark.catalog.listTables()
    assert len(round_plans) > 2 and {plan.count("Exchange") for plan in round_plans[1:]} == {1}


def test_ranks_of_a_chain_are_exact(spark):
    chain = spark.createDataFrame([(n, n + 1) for n in range(5)], "src bigint, dst bigint")
    exact = citations.pagerank(chain, change=0.0)
    got = {r.id: r.rank for r in citations.pagerank(chain).collect()}
    assert got == pytest.approx({r.id: r.rank for r in exact.collect()}, rel=1e-9)


def test_memberships_shuffle_only_sums(spark, round_plans):
    edges = spark.createDataFrame([(1, 2), (2, 3)], "src bigint, dst bigint")
    assert communities.membership_diffusion_vectors(edges, rounds=3).count() == 3
    assert [plan.count("Exchange") for plan in round_plans[1:]] == [1, 1, 1]
