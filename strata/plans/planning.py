"""Degree checks and exam planning for the registrar, over the five registry tables."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.iterate import materialize, release
from strata.operators.ranking import top_k_per_group
from strata.plans.registrations import enrollment_repair
from strata.plans.university import FIRST_OFFERING_CTE, first_offerings
from strata.sources import tables

#: Exams of one semester that are given slots together, in one task.
BLOCK_EXAMS = 1000


def audit_core_courses(student: DataFrame, course: DataFrame, enrollment: DataFrame) -> DataFrame:
    """How many core courses of their department each student has taken, and which are missing.

    Only enrollments in core courses are compared with students, so no list is longer than a department's core.
    """
    core = first_offerings(course).where("is_core and dept_id is not null").select("dept_id", "code")
    taken = (enrollment.select("roll_no", F.col("course_id").alias("code")).join(core, "code").select("roll_no", "dept_id", "code").distinct()
             .groupBy("roll_no", "dept_id").agg(F.collect_set("code").alias("done")))
    required = core.groupBy("dept_id").agg(F.sort_array(F.collect_set("code")).alias("required"))
    none = F.array().cast("array<string>")
    rows = student.join(required, "dept_id", "left").join(taken, ["roll_no", "dept_id"], "left").select(
        "roll_no", "dept_id", F.coalesce("required", none).alias("required"), F.coalesce("done", none).alias("done"))
    return rows.select("roll_no", "dept_id", F.size("required").cast("bigint").alias("required"), F.size("done").cast("bigint").alias("taken"),
                       F.array_except("required", "done").alias("missing"))


def core_course_audit(spark: SparkSession, root: str) -> DataFrame:
    """The degree check of every student."""
    return audit_core_courses(tables.students(spark, root), tables.courses(spark, root), tables.enrollments(spark, root))


CORE_COURSE_AUDIT_SQL = f"""
WITH {FIRST_OFFERING_CTE},
checks AS (
  SELECT s.roll_no, s.dept_id, f.code,
         EXISTS (SELECT 1 FROM uni_enrollment e WHERE e.roll_no = s.roll_no AND e.course_id = f.code) AS taken
  FROM uni_student s LEFT JOIN first_offering f ON f.dept_id = s.dept_id AND f.is_core)
SELECT roll_no, dept_id, count(code) AS required, count(code) FILTER (taken) AS taken,
       coalesce(list(code ORDER BY code) FILTER (code IS NOT NULL AND NOT taken), []) AS missing
FROM checks GROUP BY roll_no, dept_id
"""


def _assign_slots(exams: pd.DataFrame) -> pd.DataFrame:
    """Give each exam, in order, the first slot that no earlier exam it clashes with has."""
    exams, slots = exams.sort_values("place"), {}
    for place, taken, beside in zip(exams["place"], exams["taken"], exams["beside"], strict=True):
        used = {*([] if taken is None else taken), *(slots[p] for p in ([] if beside is None else beside))}
        slots[place] = next(s for s in range(1, len(used) + 2) if s not in used)
    return pd.DataFrame({"semester": exams["semester"], "place": exams["place"], "slot": exams["place"].map(slots).astype("int32")})


def timetable(enrollment: DataFrame) -> DataFrame:
    """``(semester, code, slot, students)`` for ``enrollment(semester, code, roll_no)``: no student has two exams at once.

    Exams with more clashes choose first, and each takes the first slot that is free of clashes. They choose in blocks of
    ``BLOCK_EXAMS``: a task holds one block of one semester and the slots that earlier blocks took, never a whole semester's clashes.

    Tables of exams compress so well that Spark takes them for small ones. They are joined by merging, as they
    would otherwise be sent whole to every machine, by way of the driver.
    """
    spark = enrollment.sparkSession
    taking = materialize(enrollment.where("semester is not null and roll_no is not null").select("semester", "roll_no", "code").distinct())
    clashes = materialize(taking.join(taking.withColumnRenamed("code", "other").hint("merge"), ["semester", "roll_no"]).where("code != other")
                          .select("semester", "code", "other").distinct())
    exams = taking.groupBy("semester", "code").agg(F.count("*").alias("students"))
    counted = exams.join(clashes.groupBy("semester", "code").agg(F.count("*").alias("n_clashes")).hint("merge"), ["semester", "code"], "left")
    order = [F.desc(F.coalesce("n_clashes", F.lit(0))), F.asc("code")]
    ranked = materialize(top_k_per_group(counted, "semester", order, 2**31 - 1, "place").select("semester", "code", "place", "students"))
    places = ranked.select("semester", "code", "place")
    earlier = materialize(clashes.join(places.hint("merge"), ["semester", "code"])
                          .join(places.toDF("semester", "other", "before").hint("merge"), ["semester", "other"])
                          .where("before < place").select("semester", "place", "before"))
    last = ranked.agg(F.max("place")).first()[0] or 0
    slots = materialize(spark.createDataFrame([], "semester string, place int, slot int"))
    for start in range(1, last + 1, BLOCK_EXAMS):
        block = F.col("place").between(start, start + BLOCK_EXAMS - 1)
        mine = earlier.where(block)
        beside = mine.where(F.col("before") >= start).groupBy("semester", "place").agg(F.collect_list("before").alias("beside"))
        taken = (mine.where(F.col("before") < start).join(slots.withColumnRenamed("place", "before").hint("merge"), ["semester", "before"])
                 .groupBy("semester", "place").agg(F.collect_set("slot").alias("taken")))
        rows = places.where(block).join(beside.hint("merge"), ["semester", "place"], "left").join(taken.hint("merge"), ["semester", "place"], "left")
        chosen = rows.groupBy("semester").applyInPandas(_assign_slots, slots.schema)
        before, slots = slots, materialize(slots.unionByName(chosen))
        release(spark, before)
    result = materialize(ranked.join(slots.hint("merge"), ["semester", "place"]).select("semester", "code", "slot", "students"))
    for done in (taking, clashes, ranked, earlier, slots):
        release(spark, done)
    return result


def exam_timetable(spark: SparkSession, root: str) -> DataFrame:
    """Exam slots for every course of every semester, from the repaired enrollments."""
    return timetable(enrollment_repair(spark, root).withColumnRenamed("course_id", "code"))
