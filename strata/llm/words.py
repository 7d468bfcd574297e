"""Words and word sequences of whole batches of texts, as arrays.

A word is a run of anything but ASCII white space. Words and sequences are known by
64-bit hashes of their bytes, which are the same on every machine. A null or empty
text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from strata.llm.groups import map_groups

#: Bytes of text handled together; this only bounds memory. A longer text comes alone.
CHUNK_BYTES = 2_000_000
#: Counters of a frequency sketch, and parts that it is summed in.
COUNTERS, PARTS = 1 << 20, 64


@cache
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2**64, for 2**bits positions."""
    base = 0x9E3779B97F4A7C15
    out = []
    for b in (base, pow(base, -1, 2**64)):
        p = np.empty(1 << bits, np.uint64)
        p[0] = 1
        for k in range(bits):
            p[1 << k:2 << k] = p[:1 << k] * np.uint64(pow(b, 1 << k, 2**64))
        out.append(p)
    return out[0], out[1]


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of ``values[start:end]`` for every range; equal ranges have equal hashes."""
    up, down = _powers(max(10, int(len(values)).bit_length()))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:len(values)], out=sums[1:])
    h = (sums[ends] - sums[starts]) * down[starts]
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


@cache
def _byte_values(lower: bool) -> np.ndarray:
    values = np.random.default_rng(5).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    if lower:
        values[65:91] = values[97:123]
    return values


@dataclass
class Words:
    """Words of several texts in a row. The words of text ``k`` are ``first[k]`` to ``first[k + 1]``."""

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray

    def sequences(self, n: int, whole_if_short: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of every ``n`` words in a row within a text, and where those of each text begin.

        With ``whole_if_short`` a text of fewer words has one sequence, all its words.
        """
        sizes = np.diff(self.first)
        counts = np.maximum(sizes - n + 1, (sizes > 0) if whole_if_short else 0)
        bounds = np.concatenate([[0], np.cumsum(counts)])
        at = np.arange(bounds[-1]) + np.repeat(self.first[:-1] - bounds[:-1], counts)
        return range_hashes(self.hashes, at, np.minimum(at + n, np.repeat(self.first[1:], counts))), bounds


def words_of(texts: pa.Array, lower: bool = False) -> Words:
    """Split texts into words. ``lower`` takes A-Z as a-z."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    solid = (data != 32) & ((data < 9) | (data > 13))
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before, after = np.append(False, solid), np.append(solid, False)
    starts = np.flatnonzero(after & (~before | edge))
    ends = np.flatnonzero(before & (~after | edge))
    return Words(range_hashes(_byte_values(lower)[data], starts, ends), np.searchsorted(starts, offsets), starts, ends, data)


def chunks(batches: Iterator[pa.RecordBatch], text: int = 1) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with about ``CHUNK_BYTES`` of text in column ``text``."""
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        begin = 0
        while begin < batch.num_rows:
            base = sizes[begin - 1] if begin else 0
            end = max(begin + 1, int(np.searchsorted(sizes, base + CHUNK_BYTES, side="right")))
            yield batch.slice(begin, end - begin)
            begin = end


def common_sequences(texts: DataFrame, n: int, lower: bool = False) -> np.ndarray:
    """How common sequences of ``n`` words are in the corpus, by hash: a level for each of ``COUNTERS`` counters.

    Level 0 is usual; each further level is twice as frequent. All sequences of
    all texts are counted. The result has the same size for any corpus, so it may go to
    every task. Sequences that share a counter share its level: use it to
    prefer rare sequences, never to drop common ones.
    """
    width = COUNTERS // PARTS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for chunk in chunks(batches, 0):
            hashes, _ = words_of(chunk.column(0), lower).sequences(n, whole_if_short=True)
            total += np.bincount(hashes & np.uint64(COUNTERS - 1), minlength=COUNTERS)
        if total.any():
            yield pa.RecordBatch.from_pydict({"part": np.arange(PARTS), "counts": [x.tobytes() for x in total.reshape(PARTS, width)]})

    def add(table: pa.Table, bounds: np.ndarray) -> pa.Table:
        counts = np.stack([np.frombuffer(x, np.int64) for x in table["counts"].to_pylist()])
        return pa.table({"part": table["part"].to_numpy()[bounds[:-1]], "counts": [x.tobytes() for x in np.add.reduceat(counts, bounds[:-1])]})

    schema = "part bigint, counts binary"
    summed = map_groups(texts.mapInArrow(count, schema), "part", add, schema).collect()
    counts = np.zeros((PARTS, width), np.int64)
    for row in summed:
        counts[row.part] = np.frombuffer(row.counts, np.int64)
    share = (counts.ravel() + 1) / (counts.mean() + 1)
    return np.clip(np.log2(share), 0, 31).astype(np.uint8)


def rare_first(hashes: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """Ids of sequences that sort rare ones first: the level, then the hash."""
    level = levels[hashes & np.uint64(COUNTERS - 1)].astype(np.uint64)
    return ((level << np.uint64(58)) | (hashes >> np.uint64(6))).astype(np.int64)
