"""Merkle proofs against trees built one node at a time."""

import hashlib

from pyspark.sql import functions as F

from strata.llm import merkle


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def grow(nodes):
    """The last node, and for every leaf its siblings with their side, or None where it has none."""
    paths = [[] for _ in nodes]
    for level in range((len(nodes) - 1).bit_length()):
        for k, path in enumerate(paths):
            other = (k >> level) ^ 1
            path.append((other & 1, nodes[other]) if other < len(nodes) else None)
        nodes = [sha(*nodes[k:k + 2]) for k in range(0, len(nodes), 2)]
    return nodes[0], paths


def test_every_proof_leads_to_the_root(spark):
    # Made-up records in trees of 1 to 700 leaves; some share an id, some have none, and a few copies were changed.
    rows = [(k if k % 50 else None, lang, f"text {k}", k % 9 == 0) for lang, size in (("b", 700), ("a", 1), (None, 3), ("é", 257)) for k in range(size)]
    rows += [(5, "b", "text 5", False), (5, "b", "other", False)]
    table = spark.createDataFrame(rows, "doc_id bigint, lang string, text string, changed boolean")
    digest = merkle.record_digest(F.col("doc_id"), F.col("text"))
    received = merkle.record_digest(F.col("doc_id"), F.when(F.col("changed"), F.concat("text", F.lit("!"))).otherwise(F.col("text")))
    got = merkle.audit(table.select("doc_id", "lang", digest.alias("digest"), received.alias("received"))).collect()

    def leaf(doc_id, text):
        return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, text)))

    trees = {}
    for doc_id, lang, text, changed in rows:
        trees.setdefault(lang, []).append((doc_id is not None, doc_id or 0, leaf(doc_id, text), leaf(doc_id, text + "!" * changed)))
    order = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    grown = {lang: grow([t[2] for t in sorted(trees[lang])]) for lang in order}
    root, above = grow([grown[lang][0] for lang in order])
    expected = []
    for lang, top in zip(order, above, strict=True):
        for (known, doc_id, original, copy), path in zip(sorted(trees[lang]), grown[lang][1], strict=True):
            folded = copy
            for step in path + top:
                folded = sha(folded) if step is None else sha(folded, step[1]) if step[0] else sha(step[1], folded)
            proof = sha(*(step[1] for step in path + top if step))
            expected.append((doc_id if known else None, original, grown[lang][0], root, proof, folded, copy == original))
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, expected))


def test_one_document_and_none(spark):
    table = spark.createDataFrame([(7, None, "x", 1)], "doc_id bigint, lang string, root string, up int")
    leaves = table.withColumn("digest", merkle.record_digest(F.col("root"))).withColumnRenamed("root", "position")
    row = merkle.manifest(leaves).first()
    assert row.root == row.subroot == row.digest and row.proof == [] and (row.position, row.up) == ("x", 1)
    assert merkle.manifest(leaves.limit(0)).count() == 0
