"""Operators on small made-up inputs: sparse matrices, nested filters, lookups and I/O round trips."""

import pytest
from pyspark.sql import functions as F
from strata.operators.documents import filter_elements, lookup_nested, nest
from strata.plans import university as U
from strata.sources.collections import read_collection, write_collection
from strata.sources.edges import read_edges
from strata.sources.schemas import COURSE_DOCUMENT
from tests.helpers import data_root


def entries(df):
    return {(r.i, r.j): r.value for r in df.collect()}


@pytest.fixture(scope="module")
def mats(spark):
    a = spark.createDataFrame([(1, 1, 2.0), (1, 2, 1.0), (2, 2, 0.0)], "i long, j long, value double")
    b = spark.createDataFrame([(1, 1, 1.0), (2, 1, 3.0)], "i long, j long, value double")
    return a, b


def test_nested_filter_matches_flat_semester_job(spark):
    root = data_root("sf0.01")
    docs = U.course_documents(spark, root)
    nested = filter_elements(docs, "enrollments", lambda e: e.semester == F.lit("2019-Autumn")).select(
        "code", "enrollments")
    flat = U.semester_enrollments(spark, root)
    key = lambda df: sorted((r.code, tuple(map(tuple, r.enrollments))) for r in df.collect())
    assert key(nested) == key(flat)


def test_lookup_nested_matches_roster_rows(spark):
    root = data_root("sf0.001")
    docs = U.course_documents(spark, root)
    looked = sorted(map(tuple, lookup_nested(docs, "code", "GEN1001", "enrollments").collect()), key=repr)
    assert looked == sorted(map(tuple, U.course_enrollment_rows(spark, root).collect()), key=repr)


@pytest.mark.parametrize("fmt", ["json", "parquet"])
def test_collection_round_trip(spark, scratch_dir, fmt):
    docs = U.course_documents(spark, data_root("sf0.001"))
    path = f"{scratch_dir}/courses-{fmt}"
    write_collection(docs, path, fmt)
    back = read_collection(spark, path, fmt, COURSE_DOCUMENT)
    canon = lambda df: sorted((r.code, r.name, r.dept_id, r.is_core, tuple(map(tuple, r.enrollments)))
                              for r in df.collect())
    assert canon(back) == canon(docs)
    with pytest.raises(Exception):
        write_collection(docs, path, fmt)


def test_edge_csv_round_trip_and_failures(spark, scratch_dir):
    edges = spark.createDataFrame([(1, 2), (2, 2), (1, 2)], "src long, dst long")
    edges.write.csv(f"{scratch_dir}/edges-h", header=True)
    edges.write.csv(f"{scratch_dir}/edges-n", header=False)
    for path, header in ((f"{scratch_dir}/edges-h", True), (f"{scratch_dir}/edges-n", False)):
        assert sorted(map(tuple, read_edges(spark, path, "csv", header).collect())) == [(1, 2), (1, 2), (2, 2)]
    # Made-up broken edge lists: a non-integer id and a missing id.
    with open(f"{scratch_dir}/bad1.csv", "w") as fh:
        fh.write("src,dst\n1,x\n")
    with open(f"{scratch_dir}/bad2.csv", "w") as fh:
        fh.write("src,dst\n1,\n")
    for bad in ("bad1.csv", "bad2.csv"):
        with pytest.raises(Exception):
            read_edges(spark, f"{scratch_dir}/{bad}", "csv", True).collect()


def test_nest_sorts_nulls_first(spark):
    rows = spark.createDataFrame([("k", 2, "b"), ("k", None, "z"), ("k", 2, None)], "k string, r long, s string")
    got = nest(rows, "k", ["r", "s"], "items").first().items
    assert [tuple(e) for e in got] == [(None, "z"), (2, None), (2, "b")]


def test_add_children_appends_sorted(spark):
    from strata.operators.documents import add_children
    from strata.plans import university as U
    from tests.tables import COURSE, INSTRUCTOR
    from strata.sources import schemas
    instructors = spark.createDataFrame(INSTRUCTOR, schemas.INSTRUCTOR)
    course = spark.createDataFrame(COURSE, schemas.COURSE)
    docs = U.build_instructor_documents(instructors, course.where("code <> 'B'"))
    new = course.where("code = 'B'").unionByName(
        spark.createDataFrame([("D", "d", 2, 12, "S3", False), ("E", "e", 2, 55, "S3", False)], schemas.COURSE))
    got = {r.id: r.courses for r in add_children(docs, "id", new, "professor_id", ["code", "semester"], "courses").collect()}
    want = {r.id: r.courses for r in U.build_instructor_documents(
        instructors, course.unionByName(new.where("code <> 'B'"))).collect()}
    assert got == want
    assert [tuple(e) for e in got[12]] == [("D", "S3")]


def test_min_label_fixed_point_is_components(spark):
    from strata.plans import communities as C
    edges = C.social_edges(spark, data_root("sf0.001")).where(F.abs(F.hash("src", "dst")) % 4 == 0)
    labels, _ = C.components(edges)
    propagated, rounds = C.min_label_components(edges)
    fixed = C.min_label_propagation(edges, rounds)
    assert sorted(map(tuple, fixed.collect())) == sorted(map(tuple, labels.collect()))
    assert sorted(map(tuple, propagated.collect())) == sorted(map(tuple, labels.collect()))


def test_star_contraction_on_long_chain(spark):
    from strata.plans import communities as C
    # A 400-vertex path whose ids are scrambled along it, a 3-cycle with a
    # repeated, reversed edge, and a vertex with only a self-loop.
    n = 400
    ids = [(i * 7919) % 1009 + 1 for i in range(n)]
    rows = [(ids[i], ids[i + 1]) for i in range(n - 1)]
    rows += [(2000, 2001), (2001, 2002), (2002, 2000), (2001, 2000), (3000, 3000)]
    edges = spark.createDataFrame(rows, "src long, dst long")
    labels, rounds = C.components(edges)
    got = {r.id: r.label for r in labels.collect()}
    want = {v: min(ids) for v in ids} | {2000: 2000, 2001: 2000, 2002: 2000, 3000: 3000}
    assert got == want
    assert rounds <= 20
