"""Remove passages that an earlier document already has, word for word.

A window is ``window`` consecutive words of one document. Words are removed if a
window that covers them also stands in a document with a smaller id.

1. Each window has an anchor: its rarest short sequence. Equal windows have equal
   anchors. Neighbouring windows with one anchor form a passage.
2. Passages whose anchor occurs in one document only are settled. Of the others, equal
   ones are searched once.
3. Passages are dealt to shards by anchor. A shard builds a compressed FM-index
   over its passages and streams them through it by backward search. Matches of full
   window length report the smallest document that has them.
4. Documents drop the words that these matches cover.

Common passages seldom crowd a shard: windows that reach beyond them have a rarer anchor
of their own, and the rest are equal. Where an anchor still has more than ``SHARD_PASSAGES``
different passages, each of their windows becomes a passage with itself as the anchor. Those
that stand in one document only are then settled, and the rest spread over all shards.

A text shorter than a window, empty or null loses nothing. What is left of a text is
joined by single spaces; a text that loses nothing is returned as it was by
``deduplicated``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.fm_index import FMIndex
from strata.llm.groups import map_groups, with_ids
from strata.llm.words import chunks, common_sequences, range_hashes, rare_first, words_of
from strata.operators.iterate import materialize, release

#: Words of an anchor, windows of a passage at most, and passages of a shard on average; no anchor has more.
ANCHOR, PASSAGE_WINDOWS, SHARD_PASSAGES = 8, 100, 10_000
PASSAGES = "doc_id bigint, anchor bigint, digest bigint, start int, n int"


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` values in a row, from running minima of blocks of that size."""
    n = len(values) - width + 1
    if n <= 0:
        return values[:0]
    padded = np.append(values, np.full(-len(values) % width, np.iinfo(values.dtype).max, values.dtype)).reshape(-1, width)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    back = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:n], ahead[width - 1:width - 1 + n])


def _passages(levels: np.ndarray, window: int):
    """Rows for each passage: document, anchor, digest of its words, first window and number of windows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            words = words_of(chunk.column(1))
            sizes = np.diff(words.first)
            windows = np.maximum(sizes - window + 1, 0)
            if not windows.any():
                continue
            hashes = range_hashes(words.hashes, at := np.arange(len(words.hashes) - ANCHOR + 1), at + ANCHOR)
            anchors = sliding_minimum(rare_first(hashes, levels), window - ANCHOR + 1)
            bounds = np.concatenate([[0], np.cumsum(windows)])
            at = np.arange(bounds[-1]) + np.repeat(words.first[:-1] - bounds[:-1], windows)
            own = anchors[at]
            text = np.repeat(np.arange(len(sizes)), windows)
            new = np.append(True, (own[1:] != own[:-1]) | (text[1:] != text[:-1]))
            runs = np.flatnonzero(new)
            inside = np.arange(len(own)) - np.repeat(runs, np.diff(np.append(runs, len(own))))
            runs = np.flatnonzero(inside % PASSAGE_WINDOWS == 0)
            n = np.diff(np.append(runs, len(own)))
            yield pa.RecordBatch.from_pydict({
                "doc_id": chunk.column(0).take(pa.array(text[runs])), "anchor": own[runs],
                "digest": range_hashes(words.hashes, at[runs], at[runs] + n + window - 1).view(np.int64),
                "start": (at[runs] - words.first[text[runs]]).astype(np.int32), "n": n.astype(np.int32)})
    return run


def _single_windows(window: int):
    """Rows for each window of the given passages, as in ``_passages``, with the window's digest as anchor."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            words = words_of(chunk.column(1))
            rows, starts = [], []
            for k, passages in enumerate(chunk.column(2).to_pylist()):
                for p in passages:
                    rows.append(np.full(p["n"], k))
                    starts.append(np.arange(p["start"], p["start"] + p["n"]))
            row, start = np.concatenate(rows), np.concatenate(starts)
            at = words.first[row] + start
            digest = range_hashes(words.hashes, at, at + window).view(np.int64)
            yield pa.RecordBatch.from_pydict({"doc_id": chunk.column(0).take(pa.array(row)), "anchor": digest, "digest": digest,
                                              "start": start.astype(np.int32), "n": np.ones(len(row), np.int32)})
    return run


def _held_by_several(passages: DataFrame) -> DataFrame:
    """The passages whose anchor occurs in two documents or more."""
    anchors = materialize(passages.groupBy("anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
                          .where("low < high").select("anchor"))
    held = materialize(passages.join(anchors, "anchor"))
    release(passages.sparkSession, anchors)
    return held


def _split_crowded(documents: DataFrame, passages: DataFrame, window: int) -> DataFrame:
    """Cut the passages of crowded anchors into single windows."""
    crowded = materialize(passages.groupBy("anchor", "digest").agg(F.lit(1)).groupBy("anchor").agg(F.count("*").alias("n_passages"))
                          .where(F.col("n_passages") > SHARD_PASSAGES).select("anchor"))
    if crowded.isEmpty():
        return passages
    chosen = materialize(passages.join(crowded, "anchor").groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("chosen")))
    single = with_ids(documents, "doc_id", chosen, "doc_id").join(chosen, "doc_id").select("doc_id", "text", "chosen").mapInArrow(
        _single_windows(window), PASSAGES)
    windows = _held_by_several(materialize(single))
    return materialize(passages.join(crowded, "anchor", "left_anti").unionByName(windows))


def _cut_passages(window: int):
    """The text of the chosen passages of each document, with the document as their owner."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            rows = []
            for doc_id, text, chosen in zip(*(c.to_pylist() for c in chunk.columns), strict=True):
                words = text.encode().split()
                rows += [(p["shard"], p["anchor"], p["digest"], doc_id, b" ".join(words[p["start"]:p["start"] + p["n"] + window - 1]))
                         for p in chosen]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), [*[pa.int64()] * 4, pa.binary()], strict=True)],
                ["shard", "anchor", "digest", "owner", "words"])
    return run


def _search_shards(window: int):
    """Index each shard and stream its passages through: spans of windows with their smallest document."""
    def run(table: pa.Table, bounds: np.ndarray) -> pa.Table:
        owner, out = table["owner"].to_numpy(), []
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            words = words_of(table["words"][a:b].combine_chunks().cast(pa.string()))
            sizes = np.diff(words.first)
            _, symbols = np.unique(words.hashes, return_inverse=True)
            ended = np.insert(symbols + 1, words.first[1:], 0)
            index = FMIndex(ended, np.repeat(owner[a:b], sizes + 1), window)
            found = index.smallest_owners(symbols + 1, words.first)
            windows = sizes - window + 1
            passage = np.repeat(np.arange(b - a), windows)
            place = np.arange(len(passage)) - np.repeat(np.cumsum(windows) - windows, windows)
            holder = found[words.first[passage] + place]
            new = np.flatnonzero(np.append(True, (holder[1:] != holder[:-1]) | (passage[1:] != passage[:-1])))
            out.append((a + passage[new], place[new], place[np.append(new[1:], len(place)) - 1] + window, holder[new]))
        rows, first, last, holder = map(np.concatenate, zip(*out, strict=True))
        return pa.table({"anchor": table["anchor"].take(rows), "digest": table["digest"].take(rows),
                         "first": first.astype(np.int32), "last": last.astype(np.int32), "holder": holder})
    return run


def repeated_spans(documents: DataFrame, window: int = 50) -> DataFrame:
    """``(doc_id, spans)``: word ranges of every document that an earlier one has, for documents with any."""
    documents = documents.select("doc_id", "text")
    levels = common_sequences(documents.select("text"), ANCHOR)
    passages = materialize(documents.mapInArrow(_passages(levels, window), PASSAGES))
    repeated = _split_crowded(documents, _held_by_several(passages), window)
    release(documents.sparkSession, passages)
    shards = max(1, repeated.count() // SHARD_PASSAGES)
    distinct = repeated.groupBy("anchor", "digest").agg(F.min(F.struct("doc_id", "start", "n")).alias("p")).select(
        "p.doc_id", F.struct(F.pmod(F.xxhash64("anchor"), F.lit(shards)).alias("shard"), "anchor", "digest", "p.start", "p.n").alias("p"))
    chosen = distinct.groupBy("doc_id").agg(F.collect_list("p").alias("chosen"))
    cut = with_ids(documents, "doc_id", repeated, "doc_id").join(chosen, "doc_id").select("doc_id", "text", "chosen").mapInArrow(
        _cut_passages(window), "shard bigint, anchor bigint, digest bigint, owner bigint, words binary")
    held = materialize(map_groups(cut, "shard", _search_shards(window),
                                  "anchor bigint, digest bigint, first int, last int, holder bigint"))
    return (repeated.join(held, ["anchor", "digest"]).where("holder < doc_id").groupBy("doc_id")
            .agg(F.collect_list(F.struct((F.col("start") + F.col("first")).alias("first"), (F.col("start") + F.col("last")).alias("last")))
                 .alias("spans")))


def deduplicated(documents: DataFrame, window: int = 50) -> DataFrame:
    """Documents without repeated passages, with ``n_words`` before and ``n_removed``.

    Other columns stay; columns that already have these two names are replaced.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            texts, counts, removed = [], [], []
            for text, spans in zip(chunk.column(1).to_pylist(), chunk.column(2).to_pylist(), strict=True):
                words = (text or "").encode().split()
                kept, done = [], 0
                for span in sorted(spans or [], key=lambda s: s["first"]):
                    kept += words[done:max(done, span["first"])]
                    done = max(done, span["last"])
                kept += words[done:]
                texts.append(b" ".join(kept).decode() if spans else text)
                counts.append(len(words))
                removed.append(len(words) - len(kept))
            yield pa.RecordBatch.from_pydict({
                "doc_id": chunk.column(0), "text": pa.array(texts, pa.string()), "n_words": pa.array(counts, pa.int64()),
                "n_removed": pa.array(removed, pa.int64()), "other": chunk.column(3)})

    spans = repeated_spans(documents, window).toDF("_doc_id", "_spans")
    others = [c for c in documents.columns if c not in ("doc_id", "text", "n_words", "n_removed")]
    rows = documents.join(spans, F.col("doc_id") == F.col("_doc_id"), "left").select(
        "doc_id", "text", "_spans", F.struct(F.lit(0).alias("_"), *others).alias("other"))
    kind = rows.schema["other"].dataType.simpleString()
    done = rows.mapInArrow(run, f"doc_id bigint, text string, n_words bigint, n_removed bigint, other {kind}")
    return done.select("doc_id", "text", *(F.col("other")[c].alias(c) for c in others), "n_words", "n_removed")
