"""University registry: five flat tables become four document collections, then queries.

Collections:

* ``departments`` and ``students``: the rows as they are;
* ``instructors``: each instructor with ``courses``, the sorted
  ``(code, semester)`` of every offering row naming them as professor
  (NULL when there is none);
* ``courses``: one document per course code with the attributes of the code's
  first offering (by semester, professor, name, department, core flag; NULLs
  first) and ``enrollments``, the sorted ``(roll_no, semester)`` of every
  enrollment row whose ``course_id`` equals the code exactly.

Only the jobs whose output *is* a nested collection build the arrays. Queries
that read through a collection (sizes, rosters, top-k, unnesting) compute the
same answer from the flat rows with partial aggregation and semi-joins, so a
course holding a large share of all enrollments is never gathered into a
single array or task just to be counted or exploded again.

Every public job takes ``(spark, root)``, where ``root`` is a folder holding
``uni_*.parquet`` tables. Each ``*_SQL`` constant states the same result in
DuckDB SQL over views named after the tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.documents import divide, divide_by_group, empty_array, first_per_key, nest
from strata.session import scratch_path
from strata.sources import tables
from strata.sources.collections import read_collection, write_collection

OFFERING_ORDER = ["semester", "professor_id", "name", "dept_id", "is_core"]
ENROLLMENT_DDL = "struct<roll_no:bigint,semester:string>"


# ---------------------------------------------------------------------------
# Building blocks over DataFrames
# ---------------------------------------------------------------------------

def first_offerings(course: DataFrame) -> DataFrame:
    """One offering row per course code: the first by semester, professor, name, department, core flag."""
    return first_per_key(course, "code", OFFERING_ORDER)


def enrollment_lists(enrollment: DataFrame) -> DataFrame:
    """Each stored ``course_id`` with its sorted ``(roll_no, semester)`` array, repeats kept."""
    return nest(enrollment, "course_id", ["roll_no", "semester"], "enrollments")


def build_course_documents(course: DataFrame, enrollment: DataFrame) -> DataFrame:
    """Course documents: first-offering attributes plus every exactly matching enrollment."""
    heads = first_offerings(course).select("code", "name", "dept_id", "is_core")
    lists = enrollment_lists(enrollment)
    return (heads.join(lists, heads.code == lists.course_id, "left")
            .select("code", "name", "dept_id", "is_core",
                    F.coalesce("enrollments", empty_array(ENROLLMENT_DDL)).alias("enrollments")))


def teaching_rows(course: DataFrame, instructor: DataFrame) -> DataFrame:
    """``(id, code, semester)`` for every offering row whose professor is a known instructor."""
    return (course.join(instructor.select(F.col("id").alias("professor_id")), "professor_id", "left_semi")
            .select(F.col("professor_id").alias("id"), "code", "semester"))


def build_instructor_documents(instructor: DataFrame, course: DataFrame) -> DataFrame:
    """Instructor documents with their sorted ``courses`` array, NULL when they taught nothing."""
    taught = nest(course.where(F.col("professor_id").isNotNull()),
                  "professor_id", ["code", "semester"], "courses")
    return (instructor.join(taught, instructor.id == taught.professor_id, "left")
            .select("id", "name", "dept_id", "courses"))


def course_codes(course: DataFrame) -> DataFrame:
    return course.select("code").distinct()


def core_codes(course: DataFrame, department: DataFrame, dept_name: str) -> DataFrame:
    """Codes of core course documents of the departments whose name equals ``dept_name`` exactly."""
    named = department.where(F.col("name") == F.lit(dept_name)).select(F.col("id").alias("dept_id"))
    return (first_offerings(course).where(F.col("is_core"))
            .join(named, "dept_id", "left_semi").select("code"))


def offering_sizes(course: DataFrame, instructor: DataFrame, enrollment: DataFrame) -> DataFrame:
    """Class size of every taught offering: enrollments of its code in its own semester."""
    counts = (enrollment.where(F.col("semester").isNotNull())
              .groupBy(F.col("course_id").alias("code"), "semester")
              .agg(F.count(F.lit(1)).alias("size")))
    return (teaching_rows(course, instructor).join(counts, ["code", "semester"], "left")
            .select("id", "code", "semester", F.coalesce("size", F.lit(0)).cast("long").alias("size")))


def roster_rows(course: DataFrame, enrollment: DataFrame, code: str) -> DataFrame:
    """The enrollment elements of one course document, read straight from the flat rows.

    Both filters reach the Parquet scans as pushed predicates.
    """
    known = course.where(F.col("code") == F.lit(code)).select(F.col("code").alias("course_id")).limit(1)
    return (enrollment.where(F.col("course_id") == F.lit(code))
            .join(known, "course_id", "left_semi").select("roll_no", "semester"))


# ---------------------------------------------------------------------------
# Jobs over a folder of tables
# ---------------------------------------------------------------------------

def department_documents(spark: SparkSession, root: str) -> DataFrame:
    """Department rows as documents, values unchanged."""
    return tables.departments(spark, root).select("id", "name")


DEPARTMENT_DOCUMENTS_SQL = "SELECT id, name FROM uni_department"


def student_documents(spark: SparkSession, root: str) -> DataFrame:
    """Student rows as documents, values unchanged."""
    return tables.students(spark, root).select("roll_no", "name", "dept_id")


STUDENT_DOCUMENTS_SQL = "SELECT roll_no, name, dept_id FROM uni_student"


def instructor_documents(spark: SparkSession, root: str) -> DataFrame:
    """Instructors with the ``(code, semester)`` of every offering row they taught."""
    return build_instructor_documents(tables.instructors(spark, root), tables.courses(spark, root))


INSTRUCTOR_DOCUMENTS_SQL = """
SELECT i.id, i.name, i.dept_id, t.courses
FROM uni_instructor i
LEFT JOIN (SELECT professor_id,
                  list({'code': code, 'semester': semester}
                       ORDER BY code NULLS FIRST, semester NULLS FIRST) AS courses
           FROM uni_course WHERE professor_id IS NOT NULL GROUP BY professor_id) t
  ON t.professor_id = i.id
"""


def first_offering_per_course(spark: SparkSession, root: str) -> DataFrame:
    """The first offering row of every course code."""
    return first_offerings(tables.courses(spark, root))


FIRST_OFFERING_CTE = """
first_offering AS (
  SELECT code, name, dept_id, professor_id, semester, is_core FROM (
    SELECT *, row_number() OVER (
      PARTITION BY code
      ORDER BY semester NULLS FIRST, professor_id NULLS FIRST, name NULLS FIRST,
               dept_id NULLS FIRST, is_core NULLS FIRST) AS rn
    FROM uni_course) WHERE rn = 1)
"""

FIRST_OFFERING_PER_COURSE_SQL = f"""
WITH {FIRST_OFFERING_CTE}
SELECT code, name, dept_id, professor_id, semester, is_core FROM first_offering
"""


def course_enrollment_lists(spark: SparkSession, root: str) -> DataFrame:
    """Every stored ``course_id`` with its sorted enrollment array, known course or not."""
    return enrollment_lists(tables.enrollments(spark, root))


ENROLLMENT_LISTS_CTE = """
lists AS (
  SELECT course_id,
         list({'roll_no': roll_no, 'semester': semester}
              ORDER BY roll_no NULLS FIRST, semester NULLS FIRST) AS enrollments
  FROM uni_enrollment GROUP BY course_id)
"""

COURSE_ENROLLMENT_LISTS_SQL = f"WITH {ENROLLMENT_LISTS_CTE} SELECT course_id, enrollments FROM lists"


def course_documents(spark: SparkSession, root: str) -> DataFrame:
    """One document per course code with its first offering's attributes and all its enrollments."""
    return build_course_documents(tables.courses(spark, root), tables.enrollments(spark, root))


COURSE_DOCUMENTS_CTE = f"""
{FIRST_OFFERING_CTE}, {ENROLLMENT_LISTS_CTE},
course_documents AS (
  SELECT f.code, f.name, f.dept_id, f.is_core,
         coalesce(l.enrollments,
                  CAST([] AS STRUCT(roll_no BIGINT, semester VARCHAR)[])) AS enrollments
  FROM first_offering f LEFT JOIN lists l ON l.course_id = f.code)
"""

COURSE_DOCUMENTS_SQL = f"""
WITH {COURSE_DOCUMENTS_CTE}
SELECT code, name, dept_id, is_core, enrollments FROM course_documents
"""


def flattened_enrollments(spark: SparkSession, root: str) -> DataFrame:
    """The course documents unnested to one row per enrollment element.

    Equal, as a multiset, to the enrollment rows whose course_id is a course
    code, so it is computed as that semi-join rather than by building and
    exploding the arrays.
    """
    enrollment = tables.enrollments(spark, root)
    # Repeats don't matter here, and without a distinct() Spark can split a popular course.
    codes = tables.courses(spark, root).select(F.col("code").alias("course_id"))
    return (enrollment.join(codes, "course_id", "left_semi")
            .select(F.col("course_id").alias("code"), "roll_no", "semester"))


FLATTENED_ENROLLMENTS_SQL = f"""
WITH {COURSE_DOCUMENTS_CTE}
SELECT code, e.roll_no, e.semester
FROM (SELECT code, unnest(enrollments) AS e FROM course_documents)
"""


def orphan_enrollments(spark: SparkSession, root: str) -> DataFrame:
    """Enrollment rows whose course_id equals no course code exactly; kept aside, unchanged."""
    enrollment = tables.enrollments(spark, root)
    codes = tables.courses(spark, root).select(F.col("code").alias("course_id"))
    return enrollment.join(codes, "course_id", "left_anti").select(*enrollment.columns)


ORPHAN_ENROLLMENTS_SQL = """
SELECT roll_no, course_id, semester, registered_at FROM uni_enrollment e
WHERE NOT EXISTS (SELECT 1 FROM uni_course c WHERE c.code = e.course_id)
"""


def orphan_offerings(spark: SparkSession, root: str) -> DataFrame:
    """Offering rows whose professor is NULL or unknown, so no instructor document receives them."""
    course = tables.courses(spark, root)
    ids = tables.instructors(spark, root).select(F.col("id").alias("professor_id"))
    return course.join(ids, "professor_id", "left_anti").select(*course.columns)


ORPHAN_OFFERINGS_SQL = """
SELECT code, name, dept_id, professor_id, semester, is_core FROM uni_course c
WHERE professor_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM uni_instructor i WHERE i.id = c.professor_id)
"""


def course_enrollment_rows(spark: SparkSession, root: str, code: str = "GEN1001") -> DataFrame:
    """The enrollments array of one course document as rows."""
    return roster_rows(tables.courses(spark, root), tables.enrollments(spark, root), code)


COURSE_ENROLLMENT_ROWS_SQL = """
SELECT roll_no, semester FROM uni_enrollment
WHERE course_id = 'GEN1001' AND EXISTS (SELECT 1 FROM uni_course WHERE code = 'GEN1001')
"""


def course_roster(spark: SparkSession, root: str, code: str = "GEN1001") -> DataFrame:
    """One row per enrollment of the course whose student is known, with the student's details."""
    rows = roster_rows(tables.courses(spark, root), tables.enrollments(spark, root), code)
    student = tables.students(spark, root)
    return rows.join(student, "roll_no").select("roll_no", "name", "dept_id", "semester")


COURSE_ROSTER_SQL = """
SELECT s.roll_no, s.name, s.dept_id, e.semester
FROM uni_enrollment e JOIN uni_student s ON s.roll_no = e.roll_no
WHERE e.course_id = 'GEN1001' AND EXISTS (SELECT 1 FROM uni_course WHERE code = 'GEN1001')
"""


def course_roster_distinct(spark: SparkSession, root: str, code: str = "GEN1001") -> DataFrame:
    """Each student of the course once, however often they enrolled."""
    rows = roster_rows(tables.courses(spark, root), tables.enrollments(spark, root), code)
    student = tables.students(spark, root)
    return student.join(rows.select("roll_no"), "roll_no", "left_semi").select("roll_no", "name", "dept_id")


COURSE_ROSTER_DISTINCT_SQL = """
SELECT s.roll_no, s.name, s.dept_id FROM uni_student s
WHERE EXISTS (SELECT 1 FROM uni_enrollment e
              WHERE e.course_id = 'GEN1001' AND e.roll_no = s.roll_no)
  AND EXISTS (SELECT 1 FROM uni_course WHERE code = 'GEN1001')
"""


def offering_class_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Class size of every offering element of every instructor document."""
    return offering_sizes(tables.courses(spark, root), tables.instructors(spark, root),
                          tables.enrollments(spark, root))


OFFERING_SIZES_CTE = """
offering_sizes AS (
  SELECT c.professor_id AS id, c.code, c.semester,
         CAST(coalesce(n.size, 0) AS BIGINT) AS size
  FROM uni_course c
  JOIN uni_instructor i ON i.id = c.professor_id
  LEFT JOIN (SELECT course_id, semester, count(*) AS size FROM uni_enrollment
             WHERE semester IS NOT NULL GROUP BY course_id, semester) n
    ON n.course_id = c.code AND n.semester = c.semester)
"""

OFFERING_CLASS_SIZES_SQL = f"WITH {OFFERING_SIZES_CTE} SELECT id, code, semester, size FROM offering_sizes"


def instructor_mean_class_size(spark: SparkSession, root: str) -> DataFrame:
    """Each instructor's mean class size over their offerings, empty ones included; NULL if none."""
    sizes = offering_class_sizes(spark, root).groupBy("id").agg(F.avg("size").alias("mean_size"))
    return tables.instructors(spark, root).join(sizes, "id", "left").select("id", "mean_size")


INSTRUCTOR_MEAN_CLASS_SIZE_SQL = f"""
WITH {OFFERING_SIZES_CTE}
SELECT i.id, m.mean_size FROM uni_instructor i
LEFT JOIN (SELECT id, avg(size)::DOUBLE AS mean_size FROM offering_sizes GROUP BY id) m ON m.id = i.id
"""


def instructor_offering_counts(spark: SparkSession, root: str) -> DataFrame:
    """Number of offering rows each instructor taught; 0 for none."""
    course = tables.courses(spark, root)
    counts = course.groupBy(F.col("professor_id").alias("id")).agg(F.count(F.lit(1)).alias("offerings"))
    return (tables.instructors(spark, root).join(counts, "id", "left")
            .select("id", F.coalesce("offerings", F.lit(0)).cast("long").alias("offerings")))


INSTRUCTOR_OFFERING_COUNTS_SQL = """
SELECT i.id, CAST(coalesce(n.offerings, 0) AS BIGINT) AS offerings FROM uni_instructor i
LEFT JOIN (SELECT professor_id, count(*) AS offerings FROM uni_course GROUP BY professor_id) n
  ON n.professor_id = i.id
"""


def department_courses(spark: SparkSession, root: str, dept_id: int = 1) -> DataFrame:
    """Code and name of the course documents of one department."""
    heads = first_offerings(tables.courses(spark, root))
    return heads.where(F.col("dept_id") == F.lit(dept_id)).select("code", "name")


DEPARTMENT_COURSES_SQL = f"""
WITH {FIRST_OFFERING_CTE}
SELECT code, name FROM first_offering WHERE dept_id = 1
"""


def students_per_department(spark: SparkSession, root: str) -> DataFrame:
    """Head count per stored dept_id value, NULL and unknown ids included."""
    return (tables.students(spark, root).groupBy("dept_id")
            .agg(F.count(F.lit(1)).alias("students")))


STUDENTS_PER_DEPARTMENT_SQL = "SELECT dept_id, count(*) AS students FROM uni_student GROUP BY dept_id"


def core_courses_of_department(spark: SparkSession, root: str, dept_name: str = "CSE") -> DataFrame:
    """Codes of the core courses of the department(s) with this exact name."""
    return core_codes(tables.courses(spark, root), tables.departments(spark, root), dept_name)


CORE_COURSES_OF_DEPARTMENT_SQL = f"""
WITH {FIRST_OFFERING_CTE}
SELECT code FROM first_offering
WHERE is_core AND dept_id IN (SELECT id FROM uni_department WHERE name = 'CSE')
"""


def instructors_teaching_all_core(spark: SparkSession, root: str, dept_name: str = "CSE") -> DataFrame:
    """Relational division: instructors who taught every core course of the named department."""
    course = tables.courses(spark, root)
    instructor = tables.instructors(spark, root)
    required = core_codes(course, tables.departments(spark, root), dept_name)
    return divide(instructor.select("id"), teaching_rows(course, instructor), required)


INSTRUCTORS_TEACHING_ALL_CORE_SQL = f"""
WITH {FIRST_OFFERING_CTE},
required AS (SELECT DISTINCT code FROM first_offering
             WHERE is_core AND dept_id IN (SELECT id FROM uni_department WHERE name = 'CSE')),
taught AS (SELECT DISTINCT professor_id AS id, code FROM uni_course WHERE code IN (SELECT code FROM required))
SELECT i.id FROM uni_instructor i
WHERE (SELECT count(*) FROM taught t WHERE t.id = i.id) = (SELECT count(*) FROM required)
"""


def core_coverage_by_department(spark: SparkSession, root: str) -> DataFrame:
    """Relational division for every department: (dept_id, id) of instructors covering its core courses."""
    course = tables.courses(spark, root)
    instructor = tables.instructors(spark, root)
    department = tables.departments(spark, root).select(F.col("id").alias("dept_id"))
    required = (first_offerings(course).where(F.col("is_core"))
                .join(department, "dept_id", "left_semi").select("dept_id", "code"))
    return divide_by_group(department, instructor.select("id"), teaching_rows(course, instructor),
                           required)


CORE_COVERAGE_BY_DEPARTMENT_SQL = f"""
WITH {FIRST_OFFERING_CTE},
required AS (SELECT DISTINCT dept_id, code FROM first_offering
             WHERE is_core AND dept_id IN (SELECT id FROM uni_department)),
need AS (SELECT d.id AS dept_id, (SELECT count(*) FROM required r WHERE r.dept_id = d.id) AS n
         FROM uni_department d),
taught AS (SELECT DISTINCT c.professor_id AS id, c.code FROM uni_course c
           JOIN uni_instructor i ON i.id = c.professor_id),
hits AS (SELECT r.dept_id, t.id, count(*) AS h FROM required r JOIN taught t ON t.code = r.code
         GROUP BY r.dept_id, t.id)
SELECT n.dept_id, i.id FROM need n CROSS JOIN uni_instructor i
LEFT JOIN hits h ON h.dept_id = n.dept_id AND h.id = i.id
WHERE coalesce(h.h, 0) = n.n
"""


def top_enrolled_courses(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` course documents with the most enrollments, ties by code.

    Counts come from a partial aggregation of the flat rows, and the top-k is
    a ``TakeOrderedAndProject``: no array is built and no full sort is run.
    """
    heads = first_offerings(tables.courses(spark, root)).select("code", "name")
    counts = (tables.enrollments(spark, root).groupBy(F.col("course_id").alias("code"))
              .agg(F.count(F.lit(1)).alias("enrollment_count")))
    return (heads.join(counts, "code", "left")
            .select("code", "name", F.coalesce("enrollment_count", F.lit(0)).cast("long").alias("enrollment_count"))
            .orderBy(F.col("enrollment_count").desc(), F.col("code").asc()).limit(k))


TOP_ENROLLED_COURSES_SQL = f"""
WITH {FIRST_OFFERING_CTE}
SELECT f.code, f.name, CAST(coalesce(n.c, 0) AS BIGINT) AS enrollment_count
FROM first_offering f
LEFT JOIN (SELECT course_id, count(*) AS c FROM uni_enrollment GROUP BY course_id) n ON n.course_id = f.code
ORDER BY enrollment_count DESC, f.code LIMIT 10
"""


def top_enrolled_courses_by_array(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The first ``k`` course documents ordered descending by the enrollments array itself.

    Arrays compare element by element (NULL fields lowest), a prefix before
    its extensions, an empty array lowest; ties by code.

    Descending array order is decided first by each array's first (smallest)
    element. So the k-th largest first element is found from a map-side
    combined ``min`` per code, and full arrays are built only for the codes
    whose first element reaches it: the exact answer, without gathering the
    arrays of the other courses (a hot course's NULL roll numbers sort lowest).
    """
    course = tables.courses(spark, root)
    enrollment = tables.enrollments(spark, root)
    heads = first_offerings(course).select("code", "name")
    element = F.struct("roll_no", "semester")
    firsts = (enrollment.groupBy(F.col("course_id").alias("code")).agg(F.min(element).alias("_first"))
              .join(heads.select("code"), "code", "right"))
    cut = firsts.orderBy(F.col("_first").desc_nulls_last()).limit(k).agg(F.min("_first")).scalar()
    # Codes without enrollments (NULL first element) cost nothing to keep; a
    # NULL cut means empty arrays reach the top k, so every code competes.
    candidates = firsts.where(F.col("_first").isNull() | cut.isNull() | (F.col("_first") >= cut)).select("code")
    chosen = course.join(candidates, "code", "left_semi")
    picked = enrollment.join(candidates.withColumnRenamed("code", "course_id"), "course_id", "left_semi")
    docs = build_course_documents(chosen, picked)
    return (docs.orderBy(F.col("enrollments").desc(), F.col("code").asc()).limit(k)
            .select("code", "name", F.size("enrollments").cast("long").alias("enrollment_count")))


def semester_enrollments(spark: SparkSession, root: str, semester: str = "2019-Autumn") -> DataFrame:
    """Course documents with their enrollments filtered to one semester, empty arrays kept.

    The semester filter is applied to the flat rows, so it reaches the scan
    and only matching rows are gathered.
    """
    codes = course_codes(tables.courses(spark, root))
    rows = tables.enrollments(spark, root).where(F.col("semester") == F.lit(semester))
    lists = enrollment_lists(rows)
    return (codes.join(lists, codes.code == lists.course_id, "left")
            .select("code", F.coalesce("enrollments", empty_array(ENROLLMENT_DDL)).alias("enrollments")))


SEMESTER_ENROLLMENTS_SQL = f"""
WITH {COURSE_DOCUMENTS_CTE}
SELECT code, list_filter(enrollments, lambda e: e.semester = '2019-Autumn') AS enrollments
FROM course_documents
"""


# ---------------------------------------------------------------------------
# The whole migration
# ---------------------------------------------------------------------------

COLLECTIONS = ("departments", "students", "instructors", "courses")


def migrate(spark: SparkSession, root: str, out_dir: str, fmt: str = "parquet") -> DataFrame:
    """Write the four collections under ``out_dir`` and return their document counts.

    Each collection is created with ``errorifexists``: one that already exists
    is left as it is and the job fails, so a rerun never duplicates or
    overwrites documents. The counts are read back from what was written.
    """
    department = tables.departments(spark, root)
    student = tables.students(spark, root)
    instructor = tables.instructors(spark, root)
    course = tables.courses(spark, root)
    enrollment = tables.enrollments(spark, root)
    docs = {
        "departments": department.select("id", "name"),
        "students": student.select("roll_no", "name", "dept_id"),
        "instructors": build_instructor_documents(instructor, course),
        "courses": build_course_documents(course, enrollment),
    }
    out = out_dir.rstrip("/")
    for name in COLLECTIONS:
        write_collection(docs[name], f"{out}/{name}", fmt)
    counts = [read_collection(spark, f"{out}/{name}", fmt)
              .agg(F.count(F.lit(1)).cast("long").alias("documents"))
              .select(F.lit(name).alias("collection"), "documents")
              for name in COLLECTIONS]
    result = counts[0]
    for part in counts[1:]:
        result = result.unionByName(part)
    return result


def university_migration(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The whole migration into ``out_dir``, by default a fresh folder under the session's shared checkpoint folder."""
    return migrate(spark, root, out_dir or scratch_path(spark, "collections"))


UNIVERSITY_MIGRATION_SQL = """
SELECT 'departments' AS collection, count(*) AS documents FROM uni_department
UNION ALL SELECT 'students', count(*) FROM uni_student
UNION ALL SELECT 'instructors', count(*) FROM uni_instructor
UNION ALL SELECT 'courses', count(DISTINCT code) FROM uni_course
"""


def current_enrollments(spark: SparkSession, root: str) -> DataFrame:
    """The registry's enrollment list with repeats and re-registrations collapsed.

    One row per distinct ``(roll_no, course_id, semester)`` as stored (NULLs
    form their own key values): how many rows registered it and the first and
    last registration times. A two-phase aggregation, so a course holding a
    large share of all rows is combined map-side.
    """
    return (tables.enrollments(spark, root).groupBy("roll_no", "course_id", "semester")
            .agg(F.count(F.lit(1)).alias("registrations"),
                 F.min("registered_at").alias("first_registered_at"),
                 F.max("registered_at").alias("last_registered_at")))


CURRENT_ENROLLMENTS_SQL = """
SELECT roll_no, course_id, semester, count(*) AS registrations,
       min(registered_at) AS first_registered_at, max(registered_at) AS last_registered_at
FROM uni_enrollment GROUP BY roll_no, course_id, semester
"""
