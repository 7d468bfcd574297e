"""Find documents whose word sequences overlap: an exact set-similarity join by groups.

A document's set holds its distinct sequences of ``n`` words. Two documents link when
their Jaccard similarity reaches a threshold. Linked sets share one of their first
sequences, counted from the rarest, so only those are looked up.

1. Equal sets are found by digest; one document stands for each.
2. Of the first sequences that a document shares with others, the most common one names
   its group. Similar documents mostly get the same one.
3. A matrix of sequences and groups says how many of a document's first sequences each
   group holds. The document is sent only to groups that hold enough of them.
4. Documents and members are screened by parity bitmaps before any text moves: each bit says
   whether a document has an odd number of sequences with that hash. Two sets differ at least
   as much as their bitmaps do, so nothing that could link is lost.
5. A group knows the union of its members' sequences. Its overlap with a document
   bounds that of every member, so the group is opened only if the bound suffices.
   Members are then compared exactly, on whole texts.

Large groups are cut into parts, and documents meet each part in a task of its own.
A group returns a forest of links, never all pairs.

A document with fewer than ``n`` words has one sequence, all its words. One without
words, or with a null text, has none and links with nothing. Ids must be unique.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.groups import local_components, map_groups, with_ids, without_ids
from strata.llm.words import chunks, common_sequences, rare_first, words_of
from strata.operators.iterate import materialize, release
from strata.plans.communities import components

#: Members of a group, and documents sent to it, that are compared in one task.
PART_DOCUMENTS = 500


def _sets(texts: pa.Array, n: int, lower: bool, levels: np.ndarray) -> list[np.ndarray]:
    """The distinct sequences of every text, rarest first."""
    hashes, bounds = words_of(texts, lower).sequences(n, whole_if_short=True)
    ids = rare_first(hashes, levels)
    return [np.unique(ids[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]


def _least_overlap(size, percent: int):
    """Sequences that a set of ``size`` shares at least with any set it links to."""
    return -(-percent * size // 100)


def _sure_matches(size, percent: int):
    """First sequences that two linked sets have in common at least, if the smaller has ``size``.

    The ``k`` rarest common sequences of two linked sets are among the first
    ``size - _least_overlap(size) + k`` of each. ``k`` grows with the size, so a few
    chance matches between long texts aren't enough.
    """
    return 1 + size * (100 - percent) // 300


def _parities(ids: np.ndarray) -> bytes:
    """A bitmap with at least a bit for each sequence, set where an odd number of them falls."""
    bits = max(64, 1 << (len(ids) - 1).bit_length()) if len(ids) else 64
    return np.packbits(np.bincount(ids & (bits - 1), minlength=bits) & 1 == 1).tobytes()


def _folded(bitmap: bytes, size: int) -> np.ndarray:
    """The same bitmap with ``size`` bytes: both halves of a longer one laid over each other."""
    return np.bitwise_xor.reduce(np.frombuffer(bitmap, np.uint64).reshape(-1, size // 8), axis=0)


def _screen(percent: int):
    """Keep the rows of each task that could link with one of the other side."""
    def run(table: pa.Table, bounds: np.ndarray) -> pa.Table:
        ids, member, sizes = table["id"].to_numpy(), table["member"].to_numpy(), table["n_shingles"].to_numpy()
        bitmaps = table["parities"].to_pylist()
        lengths = np.array([len(b) for b in bitmaps])
        possible = np.zeros(len(ids), bool)
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            rows = np.arange(a, b)
            if member[rows].all() or not member[rows].any():
                continue
            for length in np.unique(lengths[rows]).tolist():
                # Sets that can link have bitmaps of the same length, or one has twice the other's.
                near = rows[(lengths[rows] == length) | (lengths[rows] == 2 * length)]
                folded = np.stack([_folded(bitmaps[k], length) for k in near])
                inside = np.flatnonzero(member[near])
                others, other_maps = near[inside], folded[inside]
                for k, bitmap in zip(near, folded, strict=True):
                    if member[k]:
                        continue
                    differ = np.bitwise_count(other_maps ^ bitmap).sum(axis=1)
                    found = others[((100 + percent) * differ <= (100 - percent) * (sizes[k] + sizes[others])) & (ids[others] != ids[k])]
                    possible[found] = True
                    possible[k] |= len(found) > 0
        kept = pa.array(np.flatnonzero(possible))
        return table.select(["id", "member", "task"]).take(kept)
    return run


def _open_groups(n: int, lower: bool, levels: np.ndarray, percent: int):
    def compare(members: list[np.ndarray], queries: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        sizes = np.array([len(m) for m in members])
        union = np.concatenate(members)
        order = np.argsort(union, kind="stable")
        union, owner = union[order], np.repeat(np.arange(len(members)), sizes)[order]
        left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for k, query in enumerate(queries):
            low, high = np.searchsorted(union, query), np.searchsorted(union, query, side="right")
            if np.count_nonzero(high > low) < _least_overlap(len(query), percent):
                continue
            counts = high - low
            at = np.arange(counts.sum()) + np.repeat(low - np.cumsum(counts) + counts, counts)
            shared = np.bincount(owner[at], minlength=len(members))
            found = np.flatnonzero(100 * shared >= percent * (len(query) + sizes - shared))
            left.append(np.full(len(found), k))
            right.append(found)
        return np.concatenate(left), np.concatenate(right)

    def run(table: pa.Table, bounds: np.ndarray) -> pa.Table:
        ids, member = table["id"].to_numpy(), table["member"].to_numpy()
        out = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            inside, asking = a + np.flatnonzero(member[a:b]), a + np.flatnonzero(~member[a:b])
            if not len(inside) or not len(asking):
                continue
            sets = _sets(table["text"][a:b].combine_chunks(), n, lower, levels)
            left, right = compare([sets[k - a] for k in inside], [sets[k - a] for k in asking])
            different = ids[asking[left]] != ids[inside[right]]
            rows = np.concatenate([asking[left[different]], inside[right[different]]]) - a
            names, places = np.unique(ids[a + rows], return_inverse=True)
            half = len(places) // 2
            root = names[local_components(len(names), places[:half], places[half:])]
            out.append((names[root != names], root[root != names]))
        return pa.table(dict(zip(("src", "dst"), map(np.concatenate, zip(*out, strict=True)), strict=True)))
    return run


def similar_documents(documents: DataFrame, n: int, percent: int, lower: bool = True) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for ``documents(doc_id, text)``.

    Documents link at a similarity of at least ``percent`` hundredths;
    ``component_id`` is the smallest id reachable over links.
    """
    documents = documents.select("doc_id", "text")
    levels = common_sequences(documents.select("text"), n, lower)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            sets = _sets(chunk.column(1), n, lower, levels)
            first = [s[:len(s) - _least_overlap(len(s), percent) + _sure_matches(len(s), percent)] for s in sets]
            needed = [_sure_matches(_least_overlap(len(s), percent), percent) for s in sets]
            yield pa.RecordBatch.from_pydict({
                "doc_id": chunk.column(0), "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "digest": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets],
                "first": pa.array(first, pa.list_(pa.int64())), "needed": pa.array(needed, pa.int32()),
                "parities": [_parities(s) for s in sets]})

    described = materialize(documents.mapInArrow(
        describe, "doc_id bigint, n_shingles bigint, digest binary, first array<bigint>, needed int, parities binary"))
    distinct = materialize(described.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("id"), F.count("*").alias("n_copies")))
    copies = materialize(described.select("doc_id", "digest").join(distinct.where("n_copies > 1"), "digest").where("doc_id != id").select("doc_id"))
    looked_up = without_ids(described.where("n_shingles > 0").select("doc_id", "first"), "doc_id", copies, "doc_id").select(
        F.col("doc_id").alias("id"), F.explode("first").alias("sequence")).repartition("sequence")
    # Both sides of this join use the same columns, so that Spark deals the rows by sequence only once.
    common = looked_up.groupBy("sequence").agg(F.count("*").alias("n_documents"), F.min("id").alias("low"), F.max("id").alias("high"))
    shared = materialize(looked_up.join(common.where("low < high"), "sequence").select("id", "sequence", "n_documents"))

    most_common = F.max(F.struct("n_documents", "sequence")).over(Window.partitionBy("id")).sequence
    grouped = materialize(shared.select("id", "sequence", most_common.alias("group")))
    matrix = materialize(grouped.select("sequence", F.col("group").alias("other")).distinct())
    matches = (grouped.join(matrix, "sequence").where(F.col("other") <= F.col("group"))
               .groupBy("id", F.col("other").alias("group")).agg(F.count("*").alias("matches")))
    sent = matches.join(described.select(F.col("doc_id").alias("id"), "needed"), "id").where("matches >= needed").select(
        "id", "group", F.lit(False).alias("member"))
    members = grouped.select("id", "group", F.lit(True).alias("member")).distinct()
    sides = materialize(members.unionByName(sent))
    parts = materialize(sides.groupBy("group").agg(*(
        F.ceil(F.count(F.when(F.col("member") == side, 1)) / PART_DOCUMENTS).alias(name)
        for name, side in (("member_parts", True), ("sent_parts", False)))).where("sent_parts > 0"))
    own = F.pmod(F.xxhash64("id"), F.when(F.col("member"), F.col("member_parts")).otherwise(F.col("sent_parts")))
    across = F.explode(F.expr("sequence(0, if(member, sent_parts, member_parts) - 1)"))
    tasks = sides.join(parts, "group").select("id", "member", "group", own.alias("own"), across.alias("across"))
    task = F.when(F.col("member"), F.xxhash64("group", "own", "across")).otherwise(F.xxhash64("group", "across", "own"))
    screened = tasks.select("id", "member", task.alias("task")).join(
        described.select(F.col("doc_id").alias("id"), "n_shingles", "parities"), "id")
    wanted = materialize(map_groups(screened, "task", _screen(percent), "id bigint, member boolean, task bigint"))
    opened = wanted.join(with_ids(documents, "doc_id", wanted, "id").withColumnRenamed("doc_id", "id"), "id")
    links = materialize(map_groups(opened, "task", _open_groups(n, lower, levels, percent), "src bigint, dst bigint"))

    linked, _ = components(links)
    classes = materialize(distinct.join(linked, "id", "left").select("digest", F.coalesce("label", "id").alias("component_id")))
    for done in (distinct, copies, shared, grouped, matrix, sides, parts, wanted, links, linked):
        release(documents.sparkSession, done)
    return described.select("doc_id", "n_shingles", "digest").join(classes, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
