"""Hand-checked answers of the citation and community jobs on tiny graphs."""

import json
import os

import pytest
from strata.plans import citations as P
from strata.plans import communities as C
from tests.tables import CITATIONS, TRIANGLES, write_root


@pytest.fixture(scope="module")
def cite_root(spark):
    return write_root(spark, citation_records=CITATIONS)


@pytest.fixture(scope="module")
def tri_root(spark):
    return write_root(spark, social_edges=TRIANGLES)


def test_citation_graph(spark, cite_root):
    assert P.paper_vertices(spark, cite_root).count() == 6
    assert sorted(tuple(r) for r in P.citation_edges(spark, cite_root).collect()) == [
        (1, 2), (1, 3), (2, 4), (3, 4), (3, 5)]
    assert [r.id for r in P.isolated_papers(spark, cite_root).collect()] == [2982615777]


def test_simrank_small(spark, cite_root):
    result = P.scores(spark, cite_root)
    got = {(r.a, r.b): round(r.score, 9) for r in result.pairs.collect()}
    assert got == {(2, 3): 0.9, (3, 2): 0.9, (4, 5): 0.855, (5, 4): 0.855}
    assert result.rounds == 3 and result.trace[-1] == 0.0
    top = [(r.paper, r.score, r.rank) for r in P.similar_papers(spark, cite_root, 4).collect()]
    assert top == [(5, 0.855, 1)]
    padded = [(r.paper, r.score, r.rank) for r in P.similar_papers_padded(spark, cite_root, 4, 3).collect()]
    assert sorted(padded, key=lambda x: x[2]) == [(5, 0.855, 1), (1, 0.0, 2), (2, 0.0, 3)]
    with pytest.raises(ValueError):
        P.similar_papers(spark, cite_root, 2982615777)


def test_a_second_lookup_scores_nothing(spark, cite_root, tmp_path, monkeypatch):
    store = str(tmp_path / "scores")
    first = P.similar_papers(spark, cite_root, 4, store=store).collect()
    changes = [(1, 0.9), (2, 0.405), (3, 0.0)]
    monkeypatch.setattr(P, "simrank", None)
    assert P.similar_papers(spark, cite_root, 4, store=store).collect() == first
    assert [(r[0], round(r[1], 9)) for r in P.simrank_round_changes(spark, cite_root).collect()] == changes
    # Another graph, or an unfinished run, is not taken for this one.
    finished = next(os.scandir(next(os.scandir(store))))
    os.rename(f"{finished.path}/rounds/_SUCCESS", f"{finished.path}/rounds/_started")
    with pytest.raises(TypeError):
        P.similar_papers(spark, cite_root, 4, store=store)


def test_citation_json_failfast(spark, scratch_dir):
    good = os.path.join(scratch_dir, "records.jsonl")
    with open(good, "w") as fh:
        for paper, refs in CITATIONS:
            fh.write(json.dumps({"paper": paper, "reference": refs} if refs else {"paper": paper}) + "\n")
    from strata.sources.citations import read_citation_records
    rows = read_citation_records(spark, good, "json")
    assert rows.count() == 4
    # A deliberately malformed record, made up for the test.
    bad = os.path.join(scratch_dir, "bad.jsonl")
    with open(bad, "w") as fh:
        fh.write('{"paper": 1, "reference": [2]}\n{"paper": "x", "reference": [\n')
    with pytest.raises(Exception):
        read_citation_records(spark, bad, "json").collect()


def test_label_propagation_rounds(spark, tri_root):
    edges = C.social_edges(spark, tri_root)
    expected = {1: [2, 1, 1, 3, 4, 4], 5: [1, 1, 1, 3, 3, 3]}
    for rounds, labels in expected.items():
        got, _ = C.label_propagation(edges, rounds)
        assert [r.label for r in got.orderBy("id").collect()] == labels
    mod = C.partition_modularity(spark, tri_root).first()
    assert mod.newman == pytest.approx(5 / 14) and mod.half == pytest.approx(-1 / 14)
    assert C.intra_community_edges(spark, tri_root).first().intra_edges == 6


def test_min_label_rounds(spark, tri_root):
    edges = C.social_edges(spark, tri_root)
    expected = {1: [1, 1, 1, 3, 4, 4], 2: [1, 1, 1, 1, 3, 3], 3: [1] * 6}
    for rounds, labels in expected.items():
        got = C.min_label_propagation(edges, rounds)
        assert [r.label for r in got.orderBy("id").collect()] == labels
    mod = C.min_label_modularity(spark, tri_root).first()
    assert mod.newman == pytest.approx(0.0) and mod.half == pytest.approx(-0.5)
    labels, rounds = C.components(edges)
    assert {r.label for r in labels.collect()} == {1}


def test_diffusion_single_edge(spark):
    edges = spark.createDataFrame([(1, 2)], "src long, dst long")
    start = {r.id: r.membership for r in C.membership_diffusion_vectors(edges, rounds=0).collect()}
    one = {r.id: r.membership for r in C.membership_diffusion_vectors(edges, rounds=1).collect()}
    for v, other in ((1, 2), (2, 1)):
        total = sum(start[other])
        assert one[v] == pytest.approx([x / total for x in start[other]])
    # Seeded start: first 8 hex digits of md5('42:1:0') over 2^32.
    import hashlib
    want = int(hashlib.md5(b"42:1:0").hexdigest()[:8], 16) / 2 ** 32
    assert start[1][0] == pytest.approx(want)
