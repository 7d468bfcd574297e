"""University jobs against the same results stated in DuckDB SQL over the same tables."""

import pytest

from strata.plans import university as U
from tests.helpers import assert_same, data_root, duck

CASES = [
    (U.department_documents, U.DEPARTMENT_DOCUMENTS_SQL),
    (U.student_documents, U.STUDENT_DOCUMENTS_SQL),
    (U.instructor_documents, U.INSTRUCTOR_DOCUMENTS_SQL),
    (U.first_offering_per_course, U.FIRST_OFFERING_PER_COURSE_SQL),
    (U.course_enrollment_lists, U.COURSE_ENROLLMENT_LISTS_SQL),
    (U.course_documents, U.COURSE_DOCUMENTS_SQL),
    (U.flattened_enrollments, U.FLATTENED_ENROLLMENTS_SQL),
    (U.orphan_enrollments, U.ORPHAN_ENROLLMENTS_SQL),
    (U.orphan_offerings, U.ORPHAN_OFFERINGS_SQL),
    (U.course_enrollment_rows, U.COURSE_ENROLLMENT_ROWS_SQL),
    (U.course_roster, U.COURSE_ROSTER_SQL),
    (U.course_roster_distinct, U.COURSE_ROSTER_DISTINCT_SQL),
    (U.offering_class_sizes, U.OFFERING_CLASS_SIZES_SQL),
    (U.instructor_mean_class_size, U.INSTRUCTOR_MEAN_CLASS_SIZE_SQL),
    (U.instructor_offering_counts, U.INSTRUCTOR_OFFERING_COUNTS_SQL),
    (U.department_courses, U.DEPARTMENT_COURSES_SQL),
    (U.students_per_department, U.STUDENTS_PER_DEPARTMENT_SQL),
    (U.core_courses_of_department, U.CORE_COURSES_OF_DEPARTMENT_SQL),
    (U.instructors_teaching_all_core, U.INSTRUCTORS_TEACHING_ALL_CORE_SQL),
    (U.core_coverage_by_department, U.CORE_COVERAGE_BY_DEPARTMENT_SQL),
    (U.top_enrolled_courses, U.TOP_ENROLLED_COURSES_SQL),
    (U.semester_enrollments, U.SEMESTER_ENROLLMENTS_SQL),
    (U.current_enrollments, U.CURRENT_ENROLLMENTS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, scale, job, sql):
    root = data_root(scale)
    assert_same(job(spark, root), duck(root), sql)
