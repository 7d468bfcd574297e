"""Suggestions, type predictions, degree checks, exam slots and citation lineage."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from strata.plans import citations, communities, planning
from tests.helpers import data_root, duck


def duck_parts(root):
    con = duck("")
    con.execute(f"CREATE VIEW social_edges AS SELECT * FROM read_parquet('{root}/social_edges.parquet/*.parquet')")
    return con


@pytest.mark.parametrize("block", [3, 1000])
def test_exam_slots(spark, monkeypatch, block):
    monkeypatch.setattr(planning, "BLOCK_EXAMS", block)
    pick = random.Random(5)
    rows = [(pick.choice(["S1", "S2"]), f"c{min(pick.randrange(14), pick.randrange(14))}", pick.randrange(40)) for _ in range(150)]
    rows += [("S3", "A", 1), ("S3", "B", 1), ("S3", "B", 2), ("S3", "C", 2), ("S3", "C", 2), (None, "A", 1), ("S1", "c0", None)]
    got = {(r.semester, r.code): r for r in planning.timetable(spark.createDataFrame(rows, "semester string, code string, roll_no bigint")).collect()}
    takers = {}
    for semester, code, roll_no in rows:
        if semester and roll_no is not None:
            takers.setdefault((semester, code), set()).add(roll_no)
    assert {k: r.students for k, r in got.items()} == {k: len(v) for k, v in takers.items()}
    clashes = {k: [o for o in takers if o != k and o[0] == k[0] and takers[o] & takers[k]] for k in takers}
    for exam, others in clashes.items():
        slot, used = got[exam].slot, {got[o].slot for o in others}
        assert slot not in used and set(range(1, slot)) <= used
        assert slot <= 1 + sum(len(clashes[o]) >= len(others) for o in others)
    assert [got["S3", c].slot for c in "BAC"] == [1, 2, 2]


def test_no_exams_and_no_requests(spark):
    assert planning.timetable(spark.createDataFrame([], "semester string, code string, roll_no bigint")).count() == 0
    edges = spark.createDataFrame([(1, 2), (2, 1), (2, 3)], "src bigint, dst bigint")
    papers = spark.createDataFrame([(1,), (1,), (None,), (9,)], "id bigint")
    assert sorted(map(tuple, citations.lineage(edges, papers).collect())) == [(1, 2, 1), (1, 3, 2)]
    assert citations.lineage(edges, papers.where(F.lit(False))).count() == 0


def test_label_changes_of_each_round(spark):
    root = data_root("sf0.001")
    edges = communities.social_edges(spark, root)
    pairs = [tuple(r) for r in edges.collect()]
    labels, changes = {i: i for pair in pairs for i in pair}, []
    for _ in range(5):
        votes = {i: {} for i in labels}
        for a, b in pairs:
            for me, other in ((a, b), (b, a)):
                votes[me][labels[other]] = votes[me].get(labels[other], 0) + 1
        new = {i: min(v, key=lambda label: (-v[label], label)) for i, v in votes.items()}
        changes.append(sum(new[i] != labels[i] for i in labels))
        labels = new
    assert [r.changed for r in communities.label_propagation_round_changes(spark, root).orderBy("round").collect()] == changes


def test_no_table_of_exams_is_sent_whole_to_every_task(spark, monkeypatch):
    plans, write = [], planning.materialize
    monkeypatch.setattr(planning, "materialize", lambda df, *by: plans.append(df._jdf.queryExecution().executedPlan().toString()) or write(df, *by))
    rows = [("S1", "A", 1), ("S1", "B", 1), ("S1", "B", 2), ("S1", "C", 2)]
    exams = planning.timetable(spark.createDataFrame(rows, "semester string, code string, roll_no bigint"))
    assert {r.code: r.slot for r in exams.collect()} == {"B": 1, "A": 2, "C": 2}
    assert plans and not any("Broadcast" in plan for plan in plans)
