"""Explicit schemas of every input and collection.

Reading with a declared schema skips inference (no extra pass over the data)
and makes a type drift fail loudly instead of silently changing results.
"""

from pyspark.sql import types as T

DEPARTMENT = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
])

STUDENT = T.StructType([
    T.StructField("roll_no", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("dept_id", T.LongType()),
])

INSTRUCTOR = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("dept_id", T.LongType()),
])

COURSE = T.StructType([
    T.StructField("code", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("dept_id", T.LongType()),
    T.StructField("professor_id", T.LongType()),
    T.StructField("semester", T.StringType()),
    T.StructField("is_core", T.BooleanType()),
])

ENROLLMENT = T.StructType([
    T.StructField("roll_no", T.LongType()),
    T.StructField("course_id", T.StringType()),
    T.StructField("semester", T.StringType()),
    T.StructField("registered_at", T.TimestampType()),
])

ENROLLMENT_LOG = T.StructType([T.StructField("arrival_no", T.LongType()), *ENROLLMENT.fields])

ENROLLMENT_ELEMENT = T.StructType([
    T.StructField("roll_no", T.LongType()),
    T.StructField("semester", T.StringType()),
])

TEACHING_ELEMENT = T.StructType([
    T.StructField("code", T.StringType()),
    T.StructField("semester", T.StringType()),
])

INSTRUCTOR_DOCUMENT = T.StructType(INSTRUCTOR.fields + [
    T.StructField("courses", T.ArrayType(TEACHING_ELEMENT)),
])

COURSE_DOCUMENT = T.StructType([
    T.StructField("code", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("dept_id", T.LongType()),
    T.StructField("is_core", T.BooleanType()),
    T.StructField("enrollments", T.ArrayType(ENROLLMENT_ELEMENT)),
])

CITATION_RECORD = T.StructType([
    T.StructField("paper", T.LongType()),
    T.StructField("reference", T.ArrayType(T.LongType())),
])

PAPER_QUERY = T.StructType([
    T.StructField("query_id", T.LongType()),
    T.StructField("paper", T.LongType()),
])

EDGE = T.StructType([
    T.StructField("src", T.LongType()),
    T.StructField("dst", T.LongType()),
])

# Registry tables by their stored names.
REGISTRY = {
    "uni_department": DEPARTMENT,
    "uni_student": STUDENT,
    "uni_instructor": INSTRUCTOR,
    "uni_course": COURSE,
    "uni_enrollment": ENROLLMENT,
}
