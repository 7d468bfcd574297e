"""Token-id files: documents compressed one by one with a shared zstandard dictionary.

A token file set is a folder with two Parquet tables, so that any store Spark
reaches can hold it and a lost task leaves nothing half written:

* ``dictionary``: one row with the zstandard dictionary and its SHA-256.
* ``blocks``: runs of documents in ascending key order. A row holds the keys, an
  index of byte offsets and id counts, and the compressed documents in a row. It
  names the dictionary it needs by hash. ``block`` numbers it, since documents with one
  and the same key may fill several blocks. ``first_key`` and ``last_key`` let the
  scan skip every other block when one document is asked for.

Each document is its own zstandard frame of little-endian unsigned 32-bit ids, so
a short document is read without its neighbours. The dictionary is trained on at
most ``SAMPLE_DOCUMENTS`` documents, taken by hash of the key, and on the first
``SAMPLE_IDS`` ids of each. With too little to train on it is empty, and frames
then stand alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.bpe import LibraryEncoder, per_text, text_chunks

SAMPLE_DOCUMENTS, SAMPLE_IDS, DICTIONARY_BYTES = 1000, 1024, 32768
#: A block ends with the document that brings it to so many compressed bytes or documents.
BLOCK_BYTES, BLOCK_DOCUMENTS = 4 << 20, 4096
BLOCKS = ("block bigint, first_key bigint, last_key bigint, n_ids bigint, dictionary_sha256 string, keys binary, offsets binary, "
          "counts binary, frames binary")


def encoded(documents: DataFrame, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, ids)``: the ids of every text and ``end_id``, as little-endian uint32."""
    def rows(keys: list, ids: list[np.ndarray]) -> dict[str, list]:
        return {"key": keys, "ids": [np.append(i, end_id).astype("<u4").tobytes() for i in ids]}

    return per_text(documents, "key bigint, ids binary", LibraryEncoder, tokenizer, rows, key, text)


def encoded_rows(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int) -> Iterator[tuple[int, np.ndarray]]:
    """Key and ids, with ``end_id``, of every text in batches of keys and texts."""
    own = LibraryEncoder(tokenizer)
    for batch in batches:
        for keys, texts in text_chunks(batch.column(0), batch.column(1)):
            ids, counts = own.encode(texts)
            for key, part in zip(keys, np.split(ids, np.cumsum(counts)[:-1]), strict=True):
                yield key, np.append(part, end_id).astype("<u4")


def train_dictionary(documents: DataFrame, tokenizer: str, end_id: int) -> bytes:
    """Choose the sample by id alone, so that only its own texts are read into tasks."""
    ids = documents.select("doc_id").where("doc_id is not null").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCUMENTS)
    sample = documents.where(F.col("doc_id").isin([r.doc_id for r in ids.collect()]))
    rows = encoded(sample, tokenizer, end_id).select(F.substring("ids", 1, 4 * SAMPLE_IDS)).collect()
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [bytes(r[0]) for r in rows]).as_bytes()
    except zstandard.ZstdError:
        return b""


@cache
def _codec(dictionary: bytes) -> tuple[zstandard.ZstdCompressor, zstandard.ZstdDecompressor]:
    shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    if shared:
        shared.precompute_compress(level=3)
    return zstandard.ZstdCompressor(level=3, dict_data=shared), zstandard.ZstdDecompressor(dict_data=shared)


def write_token_files(documents: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Write the ids of ``documents(doc_id, text)`` to a new folder ``path``. A null or empty text is ``end_id`` alone."""
    spark = documents.sparkSession
    dictionary = train_dictionary(documents.select("doc_id", "text"), tokenizer, end_id)
    digest = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(digest, dictionary)], "sha256 string, dictionary binary").write.parquet(f"{path}/dictionary")

    def block(number: int, rows: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
        keys, counts, frames = zip(*rows, strict=True)
        offsets = np.cumsum([0, *map(len, frames)])
        values = [number, keys[0], keys[-1], sum(counts), digest, np.array(keys, "<i8").tobytes(), offsets.astype("<i8").tobytes(),
                  np.array(counts, "<i8").tobytes(), b"".join(frames)]
        names = [c.split()[0] for c in BLOCKS.split(", ")]
        return pa.RecordBatch.from_pydict({n: [v] for n, v in zip(names, values, strict=True)})

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size, number = [], 0, TaskContext.get().partitionId() << 32
        for key, ids in encoded_rows(batches, tokenizer, end_id):
            rows.append((key, len(ids), _codec(dictionary)[0].compress(ids.tobytes())))
            size += len(rows[-1][2])
            if size >= BLOCK_BYTES or len(rows) >= BLOCK_DOCUMENTS:
                yield block(number, rows)
                rows, size, number = [], 0, number + 1
        if rows:
            yield block(number, rows)

    # Texts are sorted before they are encoded: finding the ranges reads the input twice, which is cheap only for texts.
    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(write, BLOCKS).write.parquet(f"{path}/blocks")


def _dictionary(spark: SparkSession, path: str) -> tuple[str, bytes]:
    row = spark.read.parquet(f"{path}/dictionary").first()
    if hashlib.sha256(bytes(row.dictionary)).hexdigest() != row.sha256:
        raise ValueError(f"the dictionary of {path} does not match its hash")
    return row.sha256, bytes(row.dictionary)


def read_token_files(spark: SparkSession, path: str, key: int | None = None) -> DataFrame:
    """``(doc_id, start, ids)`` of every document, or of those whose id is ``key``.

    ``start`` counts the ids of all documents before it. Only the block index is
    summed for that, a row for thousands of documents.
    """
    digest, dictionary = _dictionary(spark, path)
    blocks = spark.read.parquet(f"{path}/blocks")
    before = F.sum("n_ids").over(Window.orderBy("first_key", "last_key", "block").rowsBetween(Window.unboundedPreceding, -1))
    starts = blocks.select("block", F.coalesce(before, F.lit(0)).alias("start"))
    if key is not None:
        blocks = blocks.where((F.col("first_key") <= key) & (F.col("last_key") >= key))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = _codec(dictionary)[1]
        for batch in batches:
            for row in batch.to_pylist():
                if row["dictionary_sha256"] != digest:
                    raise ValueError(f"a block of {path} needs the dictionary {row['dictionary_sha256']}")
                keys, offsets, counts = (np.frombuffer(row[c], "<i8") for c in ("keys", "offsets", "counts"))
                starts = row["start"] + np.cumsum(counts) - counts
                for part in np.array_split(np.arange(len(keys)), max(1, len(row["frames"]) >> 20)):
                    part = part if key is None else part[keys[part] == key]
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": pa.array(keys[part]), "start": pa.array(starts[part]),
                        "ids": pa.array([read.decompress(row["frames"][offsets[k]:offsets[k + 1]]) for k in part], pa.binary())})

    return blocks.join(starts, "block").mapInArrow(unpack, "doc_id bigint, start bigint, ids binary")


def id_checksums(ids: DataFrame) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of documents read back from token files."""
    return ids.select("doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
                      F.crc32("ids").alias("ids_crc32"))
