"""A Merkle manifest: one digest for a whole dataset, and a short proof for every document.

Documents are the leaves of a tree for each language, in order of their ids. Two
neighbours are hashed together until one digest, the subroot, is left; the last node of an
odd row is hashed alone. The subroots, by language, are the leaves of the last tree.

1. Blocks of 2**``LEVELS`` neighbours are hashed together, then blocks of their results,
   and so on. Each node keeps the siblings on its way to the top of its block.
2. Proofs grow by pointer jumping. A node knows an ancestor and the siblings up to it. A
   join with that ancestor appends the ancestor's siblings and doubles the distance, so a
   few joins take every leaf to the root.

Null languages and ids come first. Documents with equal ids are ordered by digest, and each
keeps its own proof. An empty table has an empty manifest.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.groups import map_groups
from strata.operators.iterate import materialize, release
from strata.operators.ranking import row_positions

LEVELS = 8
#: Steps of nodes above the subroots count from here; more than any tree of documents has.
ABOVE = 64
#: A proof step starts with the side of the sibling. An empty step has no sibling.
LEFT, RIGHT = b"L", b"R"


def record_digest(*fields: Column) -> Column:
    """SHA-256 of a record: each field as ``-`` if null, else its size in bytes, a colon and its value."""
    values = [f.cast("string") for f in fields]
    return F.unhex(F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values)), 256))


def hex_text(digest: Column) -> Column:
    return F.lower(F.hex(digest))


def _hash_nodes(nodes: list[bytes]) -> bytes:
    return hashlib.sha256(b"".join(n.hex().encode() for n in nodes)).digest()


def _hash_blocks(step: int):
    """Add the siblings of every node within its block, and to the block's first node the ``top`` of the block."""
    def run(table: pa.Table, bounds: np.ndarray) -> pa.Table:
        block = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        table = table.take(np.lexsort((table["place"].to_numpy(), block)))
        digests, sizes = table["digest"].to_pylist(), table["size"].to_numpy()
        siblings: list[list[bytes]] = []
        tops: list[bytes | None] = [None] * len(digests)
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            nodes, paths = digests[a:b], [[] for _ in range(a, b)]
            for level in range(min(LEVELS, (int(sizes[a]) - 1).bit_length() - LEVELS * step)):
                steps = [(LEFT if k % 2 else RIGHT) + nodes[k ^ 1] if k ^ 1 < len(nodes) else b"" for k in range(len(nodes))]
                for k, path in enumerate(paths):
                    path.append(steps[k >> level])
                nodes = [_hash_nodes(nodes[k:k + 2]) for k in range(0, len(nodes), 2)]
            siblings += paths
            tops[a] = nodes[0]
        return table.append_column("siblings", pa.array(siblings, pa.list_(pa.binary()))).append_column("top", pa.array(tops, pa.binary()))
    return run


def _grow(leaves: DataFrame, largest: int) -> list[DataFrame]:
    """Hash trees with up to ``largest`` leaves ``(start, size, place, digest)``; a table for each step of ``LEVELS`` levels."""
    steps, nodes = [], leaves
    while not steps or largest > 1 << (LEVELS * len(steps)):
        step = len(steps)
        blocks = nodes.withColumn("block", F.col("start") + F.shiftleft(F.shiftright("place", LEVELS), LEVELS * (step + 1)))
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in blocks.schema) + ", siblings array<binary>, top binary"
        steps.append(materialize(map_groups(blocks, "block", _hash_blocks(step), schema)))
        nodes = steps[-1].where(F.col("top").isNotNull() & (F.col("size") > 1 << (LEVELS * (step + 1)))).select(
            "start", "size", F.shiftright("place", LEVELS).alias("place"), F.col("top").alias("digest"))
    return steps


def _tops(steps: list[DataFrame]) -> DataFrame:
    """The last digest of every tree."""
    found = [s.where(F.col("top").isNotNull() & (F.col("size") <= 1 << (LEVELS * (k + 1)))).select("start", "top") for k, s in enumerate(steps)]
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def _pointers(steps: list[DataFrame], first: int, own: Column, beyond: Column) -> list[DataFrame]:
    """Name every node and the ancestor that its siblings lead to: ``beyond`` from the last step of a tree.

    A node's name is its step and the place of its first leaf; ``own`` names those of the first step.
    """
    out = []
    for k, nodes in enumerate(steps):
        at = own if k == 0 else F.col("start") + F.shiftleft("place", LEVELS * k)
        up = F.when(F.col("size") > 1 << (LEVELS * (k + 1)), F.struct(F.lit(first + k + 1).alias("step"), F.col("block").alias("at"))).otherwise(beyond)
        out.append(nodes.withColumn("node", F.struct(F.lit(first + k).alias("step"), at.alias("at"))).withColumn("up", up))
    return out


def _jump(nodes: DataFrame, ancestors: DataFrame) -> DataFrame:
    """Move every pointer on to where the ancestor points, and take the ancestor's siblings along."""
    further = ancestors.select(F.col("node").alias("up"), F.col("up").alias("_up"), F.col("siblings").alias("_more"))
    return nodes.join(further, "up", "left").withColumn("up", F.col("_up")).withColumn(
        "siblings", F.when(F.col("_more").isNull(), F.col("siblings")).otherwise(F.concat("siblings", "_more"))).drop("_up", "_more")


def manifest(leaves: DataFrame) -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to ``leaves(doc_id, lang, digest)``; other columns stay.

    ``proof`` has a step for every level from the leaf to the root; see ``follow``.
    """
    spark = leaves.sparkSession
    stored = materialize(leaves.select("doc_id", "lang", "digest", F.struct(F.lit(0).alias("_"), *leaves.columns).alias("row")))
    ordered = row_positions(stored.orderBy(F.asc_nulls_first("lang"), F.asc_nulls_first("doc_id"), "digest"), "position")
    trees = materialize(ordered.groupBy("lang").agg(F.min("position").alias("start"), F.count("*").alias("size")).withColumnRenamed("lang", "_lang"))
    n_trees, largest = trees.agg(F.count("*"), F.max("size")).first()
    placed = ordered.join(trees, F.col("lang").eqNullSafe(F.col("_lang"))).select(
        "start", "size", (F.col("position") - F.col("start")).alias("place"), "digest", "row")
    steps = _grow(placed, largest or 0)
    subroots = materialize(_tops(steps))
    numbered_rows = row_positions(subroots.orderBy("start"), "place")
    numbered = numbered_rows.select(
        F.lit(0).cast("bigint").alias("start"), F.lit(n_trees).cast("bigint").alias("size"), "place", F.col("top").alias("digest"),
        F.col("start").alias("tree"))
    last = _grow(numbered, n_trees)
    root = _tops(last).first()

    nothing = F.lit(None).cast("struct<step: int, at: bigint>")
    documents, *inner = _pointers(steps, 0, F.col("start") + F.col("place"), F.struct(F.lit(ABOVE).alias("step"), F.col("start").alias("at")))
    documents = documents.select("row", "start", "up", "siblings")
    upper = None
    for nodes in [*inner, *_pointers(last, ABOVE, F.col("tree"), nothing)]:
        nodes = nodes.select("node", "up", "siblings")
        upper = nodes if upper is None else upper.unionByName(nodes)
    reached, distance = 1, len(steps) + len(last)
    while reached < distance:
        # Pointers now lead at least ``reached`` steps up, to few nodes even if one tree has most of the leaves.
        ancestors, before = upper.where(F.col("node.step") >= reached), (documents, upper)
        documents, upper = materialize(_jump(documents, ancestors)), materialize(_jump(upper, ancestors))
        for done in before:
            release(spark, done)
        reached *= 2
    for done in (stored, ordered, trees, upper, numbered_rows, *steps, *last):
        release(spark, done)
    return documents.join(subroots, "start").select(
        *(F.col("row")[c].alias(c) for c in leaves.columns), F.col("top").alias("subroot"),
        F.lit(root.top if root else None).cast("binary").alias("root"), F.col("siblings").alias("proof"))


def follow(digest: Column, proof: Column) -> Column:
    """The root that a document's digest leads to along its proof, as hexadecimal text."""
    def up(node: Column, step: Column) -> Column:
        other = hex_text(F.substring(step, 2, 32))
        return F.sha2(F.when(F.length(step) == 0, node).when(F.substring(step, 1, 1) == F.lit(LEFT), F.concat(other, node))
                      .otherwise(F.concat(node, other)), 256)

    return F.aggregate(proof, hex_text(digest), up)


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all siblings of a proof, from the leaf up."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: hex_text(F.substring(step, 2, 32))), ""), 256)


def audit(leaves: DataFrame) -> DataFrame:
    """Check received documents against the manifest of the originals, all digests as hexadecimal text.

    ``leaves(doc_id, lang, digest, received)`` holds the digest of each original and of its received copy.
    """
    checked = manifest(leaves).select("doc_id", hex_text(F.col("digest")).alias("leaf"), hex_text(F.col("subroot")).alias("subroot"),
                                      hex_text(F.col("root")).alias("root"), proof_digest(F.col("proof")).alias("proof_sha256"),
                                      follow(F.col("received"), F.col("proof")).alias("folded_root"))
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))
