"""Small hand-made tables written as Parquet folders, shaped like the real inputs."""

from __future__ import annotations

import os
import tempfile

from strata.sources import schemas

# Made-up registry rows for the tests.
DEPARTMENT = [(1, "CSE"), (2, "ECE")]
STUDENT = [(1, "s1", 1), (2, "s2", 1), (3, "s3", 2)]
INSTRUCTOR = [(10, "i10", 1), (11, "i11", 1), (12, "i12", 2)]
COURSE = [("A", "a", 1, 10, "S1", True), ("A", "a2", 1, 11, "S2", True),
          ("B", "b", 1, 10, "S1", True), ("C", "c", 2, 99, "S1", False)]
ENROLLMENT = [(1, "A", "S1", None), (2, "A", "S1", None), (1, "A", "S2", None),
              (3, "C", "S1", None), (3, "Z", "S1", None)]

CITATIONS = [(1, [2, 3, 3]), (2, [4]), (3, [4, 5]), (2982615777, None)]

# Two triangles joined by the edge 3-4.
TRIANGLES = [(1, 2), (1, 3), (2, 3), (3, 4), (4, 5), (4, 6), (5, 6)]


def write_root(spark, **tables) -> str:
    """Write each named table as ``<root>/<name>.parquet`` and return the root."""
    root = tempfile.mkdtemp(prefix="strata-root-", dir="/tmp")
    known = dict(schemas.REGISTRY, citation_records=schemas.CITATION_RECORD, social_edges=schemas.EDGE)
    for name, rows in tables.items():
        spark.createDataFrame(rows, known[name]).coalesce(1).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


def registry_root(spark) -> str:
    return write_root(spark, uni_department=DEPARTMENT, uni_student=STUDENT, uni_instructor=INSTRUCTOR,
                      uni_course=COURSE, uni_enrollment=ENROLLMENT)
