"""Registrations as they arrive: repair misspelled ones before the migration, and find late ones.

Jobs take ``(spark, root)`` with ``root`` a folder holding ``uni_*.parquet``; ``*_SQL``
constants state the same results in DuckDB SQL for the tests.
"""

from __future__ import annotations

import logging
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.iterate import materialize
from strata.operators.ranking import max_before
from strata.session import scratch_path
from strata.sources import tables
from strata.sources.schemas import ENROLLMENT_LOG

LOG = logging.getLogger(__name__)

LATE_DAYS = 30


def plain_spelling(text: Column) -> Column:
    """``text`` without outer spaces, tabs and line breaks, and with A-Z as a-z."""
    return F.translate(F.btrim(text, F.lit(" \t\r\n")), ascii_uppercase, ascii_lowercase)


def respellings(values: DataFrame, valid: DataFrame) -> DataFrame:
    """``(value, repaired)`` for every distinct value of the one-column table ``values``.

    A value of ``valid`` stays as it is. Any other becomes the only valid value that is
    spelled like it, or NULL where there is none or a choice. The table is stored, so
    that a join with it can split the rows of a very common value.
    """
    valid = valid.toDF("value").where("value is not null").distinct()
    alike = (valid.groupBy(plain_spelling(F.col("value")).alias("_plain"))
             .agg(F.min("value").alias("_only"), F.count("*").alias("_n")).where("_n = 1"))
    found = (values.toDF("value").where("value is not null").distinct()
             .join(valid.withColumn("_valid", F.lit(True)), "value", "left")
             .withColumn("_plain", plain_spelling(F.col("value"))).join(alike, "_plain", "left"))
    return materialize(found.select("value", F.when(F.col("_valid"), F.col("value")).otherwise(F.col("_only")).alias("repaired")))


def repair(enrollment: DataFrame, course: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split enrollments into repaired ones and, unchanged, those of unknown courses."""
    codes = respellings(enrollment.select("course_id"), course.select("code")).toDF("course_id", "_code")
    semesters = respellings(enrollment.select("semester"), course.select("semester")).toDF("semester", "_semester")
    judged = enrollment.join(codes, "course_id", "left")
    repaired = judged.where("_code is not null").join(semesters, "semester", "left").select(
        "roll_no", F.col("_code").alias("course_id"), F.coalesce("_semester", "semester").alias("semester"), "registered_at")
    return repaired, judged.where("_code is null").select(enrollment.columns)


def enrollment_repair(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Repair course codes and semesters that are only spelled differently.

    Enrollments of unknown courses are written to the new folder ``quarantine``, by
    default one in the checkpoint folder.
    """
    repaired, unknown = repair(tables.enrollments(spark, root), tables.courses(spark, root))
    path = quarantine or scratch_path(spark, "unknown-course-enrollments")
    unknown.write.parquet(path)
    LOG.info("enrollments of unknown courses are in %s", path)
    return repaired


ENROLLMENT_REPAIR_SQL = f"""
WITH plain AS (
  SELECT *, translate(trim(value, E' \\t\\r\\n'), '{ascii_uppercase}', '{ascii_lowercase}') AS spelling
  FROM (SELECT DISTINCT 'code' AS kind, code AS value FROM uni_course
        UNION ALL SELECT DISTINCT 'semester', semester FROM uni_course)),
alike AS (SELECT kind, spelling, min(value) AS value FROM plain GROUP BY ALL HAVING count(*) = 1),
rows AS (
  SELECT *, translate(trim(course_id, E' \\t\\r\\n'), '{ascii_uppercase}', '{ascii_lowercase}') AS course_spelling,
         translate(trim(semester, E' \\t\\r\\n'), '{ascii_uppercase}', '{ascii_lowercase}') AS semester_spelling
  FROM uni_enrollment)
SELECT r.roll_no, coalesce(c.value, ca.value) AS course_id, coalesce(s.value, sa.value, r.semester) AS semester, r.registered_at
FROM rows r
LEFT JOIN plain c ON c.kind = 'code' AND c.value = r.course_id
LEFT JOIN alike ca ON ca.kind = 'code' AND ca.spelling = r.course_spelling
LEFT JOIN plain s ON s.kind = 'semester' AND s.value = r.semester
LEFT JOIN alike sa ON sa.kind = 'semester' AND sa.spelling = r.semester_spelling
WHERE coalesce(c.value, ca.value) IS NOT NULL
"""


def late_registrations(spark: SparkSession, root: str, days: int = LATE_DAYS) -> DataFrame:
    """Registrations more than ``days`` times 24 hours older than the newest one that arrived before them."""
    log = tables.read_table(spark, tables.table_path(root, "uni_enrollment_log"), ENROLLMENT_LOG)
    behind = F.unix_micros("newest_before") - F.unix_micros("registered_at")
    return max_before(log, "arrival_no", "registered_at", "newest_before").where(behind > days * 86_400_000_000)


LATE_REGISTRATIONS_SQL = f"""
SELECT * FROM (
  SELECT arrival_no, roll_no, course_id, semester, registered_at,
         max(registered_at) OVER (ORDER BY arrival_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
  FROM uni_enrollment_log)
WHERE epoch_us(newest_before) - epoch_us(registered_at) > {LATE_DAYS} * 86400000000
"""
