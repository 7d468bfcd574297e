"""Physical plans: built-in expressions only, and predicates reach the scan."""

import pytest

from strata.plans import citations as P
from strata.plans import communities as C
from strata.plans import university as U
from tests.helpers import data_root

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [U.course_documents, U.offering_class_sizes, U.core_coverage_by_department,
                                 P.two_hop_transitions, P.citation_transition_matrix,
                                 C.label_propagation_communities, C.partition_modularity, C.membership_diffusion])
def test_no_python_in_plan(spark, job):
    text = plan_text(job(spark, data_root("sf0.001")))
    assert not any(node in text for node in PYTHON_NODES)


def test_predicates_and_columns_reach_the_scan(spark):
    text = plan_text(U.course_enrollment_rows(spark, data_root("sf0.001")))
    assert "PushedFilters: [IsNotNull(course_id), EqualTo(course_id,GEN1001)]" in text
    assert "registered_at" not in text.split("ReadSchema")[1].split("\n")[0]


def test_top_k_is_not_a_full_sort(spark):
    text = plan_text(U.top_enrolled_courses(spark, data_root("sf0.001")))
    assert "TakeOrderedAndProject" in text


def test_semester_filter_is_pushed(spark):
    text = plan_text(U.semester_enrollments(spark, data_root("sf0.001")))
    assert "EqualTo(semester,2019-Autumn)" in text


@pytest.mark.parametrize("job", [C.label_propagation_communities, C.community_stats, C.membership_diffusion,
                                 C.edge_label_triplets, P.paper_in_degrees, P.two_hop_transitions,
                                 U.course_documents, U.offering_class_sizes])
def test_no_single_partition_exchange(spark, job):
    """A single-partition exchange may only carry partial aggregates (one row per task)."""
    lines = plan_text(job(spark, data_root("sf0.001"))).splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            assert "partial_" in lines[i + 1], "\n".join(lines[i:i + 3])


def test_top_k_per_paper_is_a_group_limit(spark):
    pairs = spark.createDataFrame([(1, 2, 0.5), (1, 3, 0.4), (2, 1, 0.5)], "paper long, similar long, score double")
    from pyspark.sql import functions as F
    from strata.operators.ranking import top_k_per_group
    ranked = top_k_per_group(pairs, "paper", [F.col("score").desc(), F.col("similar").asc()], 1)
    text = plan_text(ranked)
    assert "WindowGroupLimit" in text and "SinglePartition" not in text
