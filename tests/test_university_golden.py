"""Hand-checked answers of the university jobs on a tiny registry."""

import pytest

from strata.plans import university as U
from tests.tables import registry_root


@pytest.fixture(scope="module")
def root(spark):
    return registry_root(spark)


def test_instructor_documents(spark, root):
    docs = {r.id: r.courses for r in U.instructor_documents(spark, root).collect()}
    assert set(docs) == {10, 11, 12}
    assert [tuple(e) for e in docs[10]] == [("A", "S1"), ("B", "S1")]
    assert [tuple(e) for e in docs[11]] == [("A", "S2")]
    assert docs[12] is None


def test_course_documents(spark, root):
    docs = {r.code: r for r in U.course_documents(spark, root).collect()}
    assert set(docs) == {"A", "B", "C"}
    assert docs["A"].name == "a" and len(docs["A"].enrollments) == 3
    assert [tuple(e) for e in docs["A"].enrollments] == [(1, "S1"), (1, "S2"), (2, "S1")]
    assert docs["B"].enrollments == []
    assert len(docs["C"].enrollments) == 1


def test_roster(spark, root):
    assert sorted(r.roll_no for r in U.course_roster(spark, root, "A").collect()) == [1, 1, 2]
    assert sorted(r.roll_no for r in U.course_roster_distinct(spark, root, "A").collect()) == [1, 2]
    assert U.course_roster(spark, root, "nope").count() == 0


def test_students_per_department(spark, root):
    got = {r.dept_id: r.students for r in U.students_per_department(spark, root).collect()}
    assert got == {1: 2, 2: 1}


def test_mean_class_size(spark, root):
    got = {r.id: r.mean_size for r in U.instructor_mean_class_size(spark, root).collect()}
    assert got == {10: 1.0, 11: 1.0, 12: None}


def test_division(spark, root):
    assert sorted(r.id for r in U.instructors_teaching_all_core(spark, root, "CSE").collect()) == [10]
    # ECE has no core course, so every instructor qualifies.
    assert sorted(r.id for r in U.instructors_teaching_all_core(spark, root, "ECE").collect()) == [10, 11, 12]
    cover = sorted((r.dept_id, r.id) for r in U.core_coverage_by_department(spark, root).collect())
    assert cover == [(1, 10), (2, 10), (2, 11), (2, 12)]


def test_top_enrolled(spark, root):
    assert [r.code for r in U.top_enrolled_courses(spark, root).collect()] == ["A", "C", "B"]
    assert [r.code for r in U.top_enrolled_courses_by_array(spark, root).collect()] == ["C", "A", "B"]


def test_orphans(spark, root):
    assert [r.course_id for r in U.orphan_enrollments(spark, root).collect()] == ["Z"]
    assert [r.professor_id for r in U.orphan_offerings(spark, root).collect()] == [99]


def test_migration_writes_once(spark, root, scratch_dir):
    out = f"{scratch_dir}/migration"
    counts = {r.collection: r.documents for r in U.migrate(spark, root, out).collect()}
    assert counts == {"departments": 2, "students": 3, "instructors": 3, "courses": 3}
    with pytest.raises(Exception):
        U.migrate(spark, root, out)
    again = {r.collection: r.documents for r in U.migrate(spark, root, f"{scratch_dir}/migration-json", "json").collect()}
    assert again == counts
