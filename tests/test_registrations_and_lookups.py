"""Registrations that are misspelled, late or streamed; scores for listed papers; the network's profile."""

from datetime import datetime

import pytest

from strata.operators.ranking import max_before
from strata.plans import citations, communities, registrations
from strata.streaming import registrations as stream
from tests.helpers import assert_same, data_root, duck, spark_rows

CASES = [
    (registrations.enrollment_repair, registrations.ENROLLMENT_REPAIR_SQL),
    (registrations.late_registrations, registrations.LATE_REGISTRATIONS_SQL),
    (stream.live_enrollment_counts, stream.LIVE_ENROLLMENT_COUNTS_SQL),
    (communities.developer_network_profile, communities.DEVELOPER_NETWORK_PROFILE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, scale, job, sql):
    root = data_root(scale)
    assert_same(job(spark, root), duck(root), sql)


def test_repair_keeps_codes_and_quarantines_choices(spark):
    courses = spark.createDataFrame([("AB1", "2020-Winter"), ("X", "2020-Winter"), ("x", "2021-Summer")], "code string, semester string")
    rows = [(1, " ab1\n", "2020-winter", None), (2, "X", None, None), (3, "X ", "2020-Winter", None), (None, "AB2", "soon", None), (4, "AB1", "soon", None)]
    enrollments = spark.createDataFrame(rows, "roll_no bigint, course_id string, semester string, registered_at timestamp")
    repaired, unknown = registrations.repair(enrollments, courses)
    assert {tuple(r)[:3] for r in repaired.collect()} == {(1, "AB1", "2020-Winter"), (2, "X", None), (4, "AB1", "soon")}
    assert {tuple(r)[:3] for r in unknown.collect()} == {(3, "X ", "2020-Winter"), (None, "AB2", "soon")}
    assert spark_rows(registrations.repair(repaired, courses)[0]) == spark_rows(repaired)


def test_max_before_crosses_ranges(spark):
    values = [5, None, 3, 9, 1, None, 2, 12, 4]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)][::-1], "i bigint, v bigint")
    got = {r.i: r.top for r in max_before(df, "i", "v", "top", partitions=4).collect()}
    assert got == {i: max((v for v in values[:i] if v is not None), default=None) for i in range(len(values))}


def test_restarted_head_counts_repeat_nothing(spark, tmp_path):
    source, totals, progress = (str(tmp_path / name) for name in ("log", "totals", "progress"))
    for day in (1, 2):
        rows = [(day * 10 + k, roll, "AB1", None, datetime(2020, 1, day)) for k, roll in enumerate((7, 7, None, day))]
        spark.createDataFrame(rows, stream.ENROLLMENT_LOG).coalesce(1).write.mode("append").parquet(source)
        stream.start_head_counts(spark, source, totals, progress, "*.parquet").awaitTermination()
        stream.start_head_counts(spark, source, totals, progress, "*.parquet").awaitTermination()
    assert [tuple(r) for r in stream.read_head_counts(spark, totals).collect()] == [("AB1", None, 8, 3)]


def test_head_counts_are_put_together(spark, tmp_path):
    source, totals, progress = (str(tmp_path / name) for name in ("log", "totals", "progress"))
    rows = [(k, k % 4, f"AB{k % 3}", None, datetime(2020, 1, 1)) for k in range(50)]
    spark.createDataFrame(rows, stream.ENROLLMENT_LOG).repartition(5).write.parquet(source)
    stream.start_head_counts(spark, source, totals, progress, "*.parquet", files_per_trigger=1, compact_every=2).awaitTermination()
    assert {tuple(r) for r in stream.read_head_counts(spark, totals).collect()} == {("AB0", None, 17, 4), ("AB1", None, 17, 4), ("AB2", None, 16, 4)}
    assert {r.id for r in spark.read.parquet(f"{totals}/complete").collect()} == {1, 3}
    # What was put together is all that is left to read of the first four batches.
    for batch in range(4):
        assert (tmp_path / "totals" / "changes" / f"batch={batch}").exists()
        (tmp_path / "totals" / "changes" / f"batch={batch}").rename(tmp_path / f"unused-{batch}")
    assert sum(r.registrations for r in stream.read_head_counts(spark, totals).collect()) == 50


def test_head_counts_of_a_log_in_parts(spark, tmp_path):
    whole = data_root("sf0.001")
    spark.read.parquet(f"{whole}/uni_enrollment_log.parquet").repartition(3).write.parquet(str(tmp_path / "uni_enrollment_log.parquet"))
    want = spark_rows(stream.live_enrollment_counts(spark, whole))
    assert want and spark_rows(stream.live_enrollment_counts(spark, str(tmp_path))) == want


def test_scores_for_listed_papers_equal_all_pairs(spark):
    root = data_root("sf0.001")
    listed = {r.paper for r in citations.paper_queries(spark, root).collect()}
    want = {(r.a, r.b): r.score for r in citations.simrank_five_rounds(spark, root).collect() if {r.a, r.b} <= listed}
    got = {(r.a, r.b): r.score for r in citations.simrank_for_papers(spark, root).collect()}
    assert want and got == pytest.approx(want, abs=1e-12)


def test_lookups_are_answered_from_stored_scores(spark, tmp_path):
    root, out = data_root("sf0.001"), str(tmp_path / "lookups")
    got = {tuple(r) for r in citations.similar_paper_lookups(spark, root, out).collect()}
    best = citations.similar_papers_all(spark, root).collect()
    requests = citations.paper_queries(spark, root).collect()
    assert got == {(q.query_id, *r) for q in requests for r in best if r.paper == q.paper} and got
    known = {r.id for r in citations.graph_vertices(citations.citation_edges(spark, root)).collect()}
    rejected = {tuple(r) for r in spark.read.parquet(f"{out}/rejected").collect()}
    assert rejected == {tuple(q) for q in requests if q.paper not in known}
