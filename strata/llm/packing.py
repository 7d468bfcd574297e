"""Pack tokenized documents into fixed-length training sequences with little padding.

A document longer than a sequence fills whole sequences first; what is left over,
and every shorter document, is one piece. Pieces are dealt at random into groups
of bounded size, and each group is packed on its own by first-fit decreasing. A
tournament tree over the free space of the open sequences finds the first that
fits in logarithmic time.

Ties in length go by document and start. A null or empty text is its end id alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from strata.llm.bpe import LibraryEncoder, per_text

#: Documents that are packed together, on average. More leave less padding, at more memory.
GROUP_DOCUMENTS = 4000
PIECES = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
SEQUENCES = ("sequence_id bigint, n_tokens bigint, ids binary, pieces array<struct<doc_id: bigint, start: bigint, "
             "offset: bigint, length: bigint, doc_tokens: bigint>>")
#: Pieces or sequences handed over together; it only bounds memory.
BATCH_ROWS = 256


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of every piece. ``lengths`` must already descend."""
    leaves = 1 << max(1, len(lengths) - 1).bit_length()
    free = [capacity] * (2 * leaves)  # a node holds the most free space below it
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for k, need in enumerate(lengths.tolist()):
        node = 1
        while node < leaves:
            node *= 2
            if free[node] < need:
                node += 1
        bins[k], offsets[k] = node - leaves, capacity - free[node]
        free[node] -= need
        while node > 1:
            node //= 2
            free[node] = max(free[2 * node], free[2 * node + 1])
    return bins, offsets


def document_pieces(documents: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Cut each tokenized document, with its end id, into pieces of at most ``capacity`` ids."""
    def rows(keys: list, encoded: list[np.ndarray]) -> dict[str, list]:
        out: dict[str, list] = {c.split()[0]: [] for c in PIECES.split(", ")}
        for key, ids in zip(keys, encoded, strict=True):
            whole = np.append(ids, end_id).astype("<u4")
            for start in range(0, len(whole), capacity):
                piece = whole[start:start + capacity]
                for name, value in zip(out, (key, start, len(piece), len(whole), piece.tobytes()), strict=True):
                    out[name].append(value)
        return out

    return per_text(documents, PIECES, LibraryEncoder, tokenizer, rows)


def pack(pieces: DataFrame, capacity: int, n_documents: int, padding_id: int, seed: int = 0) -> DataFrame:
    """Join the pieces into sequences of ``capacity`` ids, little-endian uint32, the last of them padding.

    ``n_tokens`` counts the ids before the padding, and ``pieces`` says what they are.
    ``n_documents`` only sets how many groups there are.
    """
    groups = max(1, -(-n_documents // GROUP_DOCUMENTS))
    padding = np.array([padding_id], "<u4").tobytes()
    fields = to_arrow_schema(StructType.fromDDL(SEQUENCES))

    def sequence(number: int, parts: list[tuple[dict, int]]) -> dict:
        ids = b"".join(piece["ids"] for piece, _ in parts)
        placed = [{"doc_id": piece["doc_id"], "start": piece["start"], "offset": offset, "length": piece["length"],
                   "doc_tokens": piece["doc_tokens"]} for piece, offset in parts]
        return {"sequence_id": number, "n_tokens": len(ids) // 4, "ids": ids + padding * (capacity - len(ids) // 4), "pieces": placed}

    def one_group(group: int, rows: Iterator[dict]) -> Iterator[dict]:
        """Whole sequences pass through; only the shorter pieces, one a document at most, are held together."""
        number, short = group * 2**32, []
        for piece in rows:
            if piece["length"] == capacity:
                yield sequence(number, [(piece, 0)])
                number += 1
            else:
                short.append(piece)
        bins, offsets = first_fit_decreasing(np.array([piece["length"] for piece in short], np.int64), capacity)
        filled: dict[int, list[tuple[dict, int]]] = {}
        for piece, place, offset in zip(short, bins.tolist(), offsets.tolist(), strict=True):
            filled.setdefault(place, []).append((piece, offset))
        for place, parts in filled.items():
            yield sequence(number + place, parts)

    def join_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for k in range(0, batch.num_rows, BATCH_ROWS) for row in batch.slice(k, BATCH_ROWS).to_pylist())
        made = (done for group, members in groupby(rows, itemgetter("bin_group")) for done in one_group(group, members))
        while some := list(islice(made, BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(some, schema=fields)

    group = F.pmod(F.xxhash64("doc_id", "start", F.lit(seed)), F.lit(groups))
    return (pieces.withColumn("bin_group", group).repartition("bin_group")
            .sortWithinPartitions("bin_group", F.desc("length"), "doc_id", "start").mapInArrow(join_pieces, SEQUENCES))


def placements(sequences: DataFrame) -> DataFrame:
    """Where each piece of each document lies, and the checksum of the ids that stand there."""
    found = F.expr("""transform(pieces, p -> struct(p.doc_id as doc_id, p.start as start, p.length as length,
        crc32(substring(ids, cast(4 * p.offset + 1 as int), cast(4 * p.length as int))) as ids_crc32,
        p.doc_tokens as doc_tokens, sequence_id as sequence_id, p.offset as offset))""")
    return sequences.select(F.inline(found))
