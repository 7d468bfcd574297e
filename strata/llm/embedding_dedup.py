"""Find near-duplicate embeddings by sign hashing, exact cosines and connected components.

Each distinct vector gets a sign hash from random hyperplanes in each of several
tables. Vectors that share a hash in any table are compared exactly, and each pair
counts once, in the first table where its hashes agree. Hashes get longer as the table
grows, so that the vectors that share one by chance stay few, and longer hashes get more
tables: two vectors just at the threshold always miss each other in all of them with a
probability of at most 1 in 100,000.

Equal vectors are compared once and weighted by their number. A crowded hash is cut
into parts of bounded size, and every two parts meet in a task of their own.

Only vectors with the same non-null label and as many components are compared. A
vector that is null, zero, or has a null or non-finite component links with nothing.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.groups import local_components, map_groups
from strata.operators.iterate import materialize, release
from strata.plans.communities import components

#: Vectors that may share a hash by chance, and how often a pair at the threshold may be missed.
CHANCE_VECTORS, MISS_RATE = 4, 1e-5
#: Vectors of one hash that are compared in one task; more are split into parts.
PART_VECTORS = 1000
#: Vectors of a group that is compared pair by pair, and pairs handled together; this only bounds memory.
TINY_GROUP, PAIRS_AT_ONCE = 32, 50_000


def hash_tables(n_vectors: int, threshold: float) -> tuple[int, int]:
    """How many tables, and planes for each hash, suit ``n_vectors`` that are compared with each other."""
    planes = min(30, max(8, math.ceil(math.log2(max(1, n_vectors) / CHANCE_VECTORS))))
    agree = (1 - math.acos(threshold) / math.pi) ** planes
    return (math.ceil(math.log(MISS_RATE) / math.log1p(-agree)) if agree < 1 else 1), planes


def sign_hashes(vectors: np.ndarray, tables: int, planes: int) -> np.ndarray:
    """A hash for each vector and table: on which side of each random hyperplane it lies."""
    normals = np.random.default_rng(7).standard_normal((tables * planes, vectors.shape[1]))
    sides = (vectors @ normals.T > 0).reshape(len(vectors), tables, planes)
    return (sides @ (1 << np.arange(planes))).astype(np.int32)


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _linkable(vector: Column) -> Column:
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~bad & F.exists(vector, lambda x: x != 0)


def _close_pairs(unit: np.ndarray, bounds: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Both rows of every pair within a group whose cosine reaches the threshold. Most groups are tiny, so those go together."""
    sizes = np.diff(bounds)
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for a, b in zip(bounds[:-1][sizes > TINY_GROUP], bounds[1:][sizes > TINY_GROUP], strict=True):
        left, right = np.nonzero(np.triu(unit[a:b] @ unit[a:b].T >= threshold, 1))
        found.append((a + left, a + right))
    rows = np.arange(len(unit))
    n_after = np.where(np.repeat(sizes, sizes) <= TINY_GROUP, np.repeat(bounds[1:], sizes) - rows - 1, 0)
    for part in np.array_split(rows, 1 + n_after.sum() // PAIRS_AT_ONCE):
        left = np.repeat(part, n_after[part])
        right = left + 1 + np.arange(len(left)) - np.repeat(np.cumsum(n_after[part]) - n_after[part], n_after[part])
        close = np.einsum("ij,ij->i", unit[left], unit[right]) >= threshold
        found.append((left[close], right[close]))
    left, right = map(np.concatenate, zip(*found, strict=True))
    return left, right


def _compare(threshold: float):
    def run(table: pa.Table, bounds: np.ndarray) -> pa.Table:
        lengths = pc.list_value_length(table["vector"]).to_numpy()
        if lengths.min() != lengths.max():  # every group has one length
            own = lengths[bounds[:-1]]
            return pa.concat_tables(run(table.take(pa.array(np.flatnonzero(lengths == n))),
                                        np.concatenate([[0], np.cumsum(np.diff(bounds)[own == n])])) for n in np.unique(own))
        ids, copies, place, part, first, second = (table[c].to_numpy() for c in ("id", "copies", "place", "part", "first", "second"))
        hashes, unit = _matrix(table["hashes"]), _matrix(table["vector"])
        unit /= np.abs(unit).max(axis=1, keepdims=True)
        unit /= np.sqrt((unit * unit).sum(axis=1, keepdims=True))
        left, right = _close_pairs(unit, bounds, threshold)
        fresh = (first[left] == second[left]) | (part[left] != part[right])
        for k in range(0, len(left), PAIRS_AT_ONCE):
            a, b = left[k:k + PAIRS_AT_ONCE], right[k:k + PAIRS_AT_ONCE]
            earlier = np.arange(hashes.shape[1]) < place[a][:, None]
            fresh[k:k + PAIRS_AT_ONCE] &= ~((hashes[a] == hashes[b]) & earlier).any(axis=1)
        left, right = left[fresh], right[fresh]
        links = np.bincount(left, copies[right], len(ids)) + np.bincount(right, copies[left], len(ids))
        found = np.flatnonzero(links)
        root = local_components(len(ids), left, right)
        return pa.table({"id": ids[found], "n_links": links[found].astype(np.int64), "linked_id": ids[root[found]]})
    return run


def near_duplicate_vectors(embeddings: DataFrame, threshold: float = 0.98) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for ``embeddings(vec_id, embedding, label)``.

    ``n_links`` counts the other vectors with a cosine of at least ``threshold``;
    ``component_id`` is the smallest id reachable over such links.
    """
    vector = F.col("embedding")
    usable = F.col("label").isNotNull() & _linkable(vector)
    key = [F.when(usable, F.xxhash64(F.lit(k), vector)).alias(f"key{k}") for k in range(2)]
    rows = embeddings.select("vec_id", "label", "embedding", *key)
    distinct = materialize(rows.where(F.col("key0").isNotNull()).groupBy("label", "key0", "key1").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("embedding").alias("vector")))

    largest = distinct.groupBy("label").count().agg(F.max("count")).first()[0]
    tables, planes = hash_tables(largest or 0, threshold)

    def hashed(batches):
        for batch in batches:
            sizes = np.asarray(pc.list_value_length(batch.column(1)))
            for size in np.unique(sizes):
                rows = batch.take(pa.array(np.flatnonzero(sizes == size)))
                hashes = sign_hashes(_matrix(rows.column(1)), tables, planes)
                yield pa.RecordBatch.from_pydict({"id": rows.column(0), "hashes": pa.array(list(hashes), pa.list_(pa.int32()))})

    hashes = materialize(distinct.select("id", "vector").mapInArrow(hashed, "id bigint, hashes array<int>").join(distinct, "id"))
    bucket = F.xxhash64("label", F.size("vector"), "place", "hash")
    placed = hashes.select("id", F.posexplode("hashes").alias("place", "hash"), "label", "vector").select(
        "id", "place", bucket.alias("bucket"))
    crowded = materialize(placed.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
                          .select("bucket", F.ceil(F.col("n") / PART_VECTORS).alias("parts")))
    part = F.pmod(F.xxhash64("id"), F.col("parts"))
    met = placed.join(crowded, "bucket").withColumn("part", part).withColumn("other", F.explode(F.expr("sequence(0, parts - 1)")))
    met = met.withColumn("first", F.least("part", "other")).withColumn("second", F.greatest("part", "other"))
    tasks = met.select("id", "place", "part", "first", "second", F.xxhash64("bucket", "first", "second").alias("task"))
    found = materialize(map_groups(tasks.join(hashes.select("id", "copies", "hashes", "vector"), "id"), "task",
                                   _compare(threshold), "id bigint, n_links bigint, linked_id bigint"))
    component, _ = components(found.select(F.col("id").alias("src"), F.col("linked_id").alias("dst")))
    links = found.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    classes = materialize(distinct.select("label", "key0", "key1", "id", "copies").join(links, "id", "left").join(component.withColumnRenamed("label", "root"), "id", "left")
                          .select("label", "key0", "key1", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                                  F.coalesce("root", "id").alias("component_id")))
    for done in (distinct, hashes, crowded, found, component):
        release(embeddings.sparkSession, done)
    return (rows.drop("embedding").join(classes, ["label", "key0", "key1"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
