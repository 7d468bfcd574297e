"""Similar documents, repeated passages and similar embeddings against brute force."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import embedding_dedup, similarity_join, substring_dedup, words


def components(items, linked):
    label = {i: i for i in items}
    for _ in items:
        for a in items:
            for b in items:
                if a < b and linked(a, b):
                    label[a] = label[b] = min(label[a], label[b])
    return label


@pytest.mark.parametrize(("n", "percent"), [(4, 85), (5, 80)])
def test_similar_documents(documents, n, percent):
    sets = {}
    for r in documents.collect():
        words = (r.text or "").lower().split()
        sets[r.doc_id] = {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()
    label = components(list(sets), lambda a, b: sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]))
    got = similarity_join.similar_documents(documents, n, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {k: (len(s), label[k]) for k, s in sets.items()}


def without_repeats(documents):
    """Text, words, removed words and the column ``id`` of every document, window by window."""
    seen, expected = set(), {}
    for r in documents.orderBy("doc_id").collect():
        own = (r.text or "").split()
        windows = [tuple(own[i:i + 50]) for i in range(len(own) - 49)]
        gone = {k for i, w in enumerate(windows) if w in seen for k in range(i, i + 50)}
        seen.update(windows)
        expected[r.doc_id] = (" ".join(w for k, w in enumerate(own) if k not in gone) if gone else r.text, len(own), len(gone), r.id)
    return expected


def test_repeated_passages_go(documents):
    expected = without_repeats(documents)
    got = substring_dedup.deduplicated(documents).collect()
    assert {r.doc_id: (r.text, r.n_words, r.n_removed, r.id) for r in got} == expected
    assert sum(e[2] > 0 for e in expected.values()) >= 4


def test_a_crowded_anchor_is_split(spark, monkeypatch):
    pick = random.Random(6)
    shared = [f"s{k}" for k in range(48)]

    def around(n):
        return [f"r{pick.randrange(10**9)}" for _ in range(n)]

    # A passage just too short for a window stands in every text, between other words; some texts share those as well.
    texts = [" ".join(around(30) + shared + around(30)) for _ in range(60)]
    texts += [" ".join(t.split()[20:90]) for t in texts[:7]]
    table = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id bigint, text string, id string")
    # With no counts to go by, anchors are chosen as if all sequences were equally rare.
    monkeypatch.setattr(substring_dedup, "common_sequences", lambda *_: np.zeros(words.COUNTERS, np.uint8))
    monkeypatch.setattr(substring_dedup, "SHARD_PASSAGES", 20)
    split = []
    original = substring_dedup._split_crowded
    monkeypatch.setattr(substring_dedup, "_split_crowded", lambda *a: split.append((a[1], original(*a))) or split[-1][1])
    got = substring_dedup.deduplicated(table).collect()
    assert {r.doc_id: (r.text, r.n_words, r.n_removed, r.id) for r in got} == without_repeats(table)
    assert sum(r.n_removed > 0 for r in got) == 7
    before, after = split[0]
    largest = [t.groupBy("anchor").agg(F.countDistinct("digest").alias("n")).agg(F.max("n")).first()[0] for t in (before, after)]
    assert largest[0] > 20 >= largest[1] and after.select("anchor").distinct().count() > 20


def test_no_documents(documents):
    none = documents.limit(0)
    assert substring_dedup.deduplicated(none).count() == 0
    assert similarity_join.similar_documents(none, 4, 85).count() == 0


def test_similar_embeddings(spark):
    draw = np.random.default_rng(1)
    base = draw.standard_normal((12, 16))
    vectors = [(base[k % 12] + 0.12 * draw.standard_normal(16)).tolist() for k in range(150)] + [[1.0] * 16] * 5
    rows = [(k, v, k % 2) for k, v in enumerate(vectors)]
    rows += [(900, None, 0), (901, [0.0] * 16, 0), (902, [float("nan")] * 16, 0), (903, [None] * 16, 0), (904, vectors[0], None), (905, [1.0, 2.0], 0)]
    unit = {k: np.array(v) / np.linalg.norm(v) for k, v, _ in rows if k < 900}

    def linked(a, b):
        return a in unit and b in unit and a % 2 == b % 2 and unit[a] @ unit[b] >= 0.98

    label = components([r[0] for r in rows], linked)
    expected = {k: (sum(linked(k, o) for o in unit if o != k), label[k], label[k] == k) for k, _, _ in rows}
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")
    got = embedding_dedup.near_duplicate_vectors(table).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == expected
    assert any(n for n, _, _ in expected.values())


def test_hashes_grow_with_the_table():
    for n in (0, 1, 10**4, 10**6, 10**12):
        tables, planes = embedding_dedup.hash_tables(n, 0.98)
        agree = (1 - np.arccos(0.98) / np.pi) ** planes
        assert (1 - agree) ** tables <= 1e-5 < (1 - agree) ** (tables - 1)
        assert n / 2**planes <= 4 or planes == 30
    assert embedding_dedup.hash_tables(100, 1.0) == (1, 8)
