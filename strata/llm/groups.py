"""Work through sorted partitions group by group, many groups to a batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits that say which ids are wanted, 2 MB at any number of ids.
FILTER_BITS = 1 << 24


def _whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of complete groups, with the bounds of each group's rows."""
    held: list[pa.RecordBatch] = []

    def out() -> tuple[pa.Table, np.ndarray]:
        table = pa.Table.from_batches(held).combine_chunks()
        keys = table[key].to_numpy()
        return table, np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])

    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch[key].to_numpy(zero_copy_only=False)
        new = np.flatnonzero(keys != (held[-1][key][-1].as_py() if held else keys[0]))
        if not held or not len(new):
            new_at = 0
        else:
            new_at = int(new[0])
            held += [batch.slice(0, new_at)] if new_at else []
            yield out()
            held, batch, keys = [], batch.slice(new_at), keys[new_at:]
        last = int(np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))[-1])
        if not held and last:
            held = [batch.slice(0, last)]
            yield out()
            held, batch = [], batch.slice(last)
        held.append(batch)
    if held:
        yield out()


def map_groups(rows: DataFrame, key: str, function: Callable[[pa.Table, np.ndarray], pa.Table | None], schema: str) -> DataFrame:
    """Bring the rows of each ``key`` (a bigint, never null) together and map them.

    ``function`` gets a table of one or more whole groups and the bounds between
    them. That spares the cost of a call for every small group. A group has to fit
    into memory, so callers split large ones by a further part of the key.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in _whole_groups(batches, key):
            made = function(table, bounds)
            if made is not None and made.num_rows:
                yield from made.to_batches()

    return rows.repartition(key).sortWithinPartitions(key).mapInArrow(run, schema)


def local_components(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest index that each of ``n`` items reaches over the links ``left``-``right``."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        new = new[new]
        if np.array_equal(new, label):
            return label
        label = new


def _marked(rows: DataFrame, key: str, ids: DataFrame, id_column: str) -> DataFrame:
    """Add ``_marked``: whether ``key`` may be among the ids. It is false for most others and true for each of them."""
    def bit(column: str):
        return F.pmod(F.xxhash64(column), F.lit(FILTER_BITS))

    bitmaps = ids.select(bit(id_column).alias("_bit")).groupBy(F.bitmap_bucket_number("_bit").alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("_bit")).alias("_bitmap"))
    place = F.bitmap_bit_position(bit(key))
    byte = F.conv(F.hex(F.substring("_bitmap", F.shiftright(place, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 1, F.lit(False))
    return rows.join(F.broadcast(bitmaps), F.bitmap_bucket_number(bit(key)) == F.col("_bucket"), "left").withColumn("_marked", marked)


def with_ids(rows: DataFrame, key: str, wanted: DataFrame, id_column: str) -> DataFrame:
    """The rows whose ``key`` may be among the wanted ids, and only few others: use it before a join.

    A bitmap of hashed ids goes to every task, so most other rows are dropped before they are shuffled.
    """
    return _marked(rows, key, wanted, id_column).where("_marked").select(rows.columns)


def without_ids(rows: DataFrame, key: str, unwanted: DataFrame, id_column: str) -> DataFrame:
    """The rows whose ``key`` isn't among the unwanted ids. Only rows that may be are shuffled to find out."""
    marked = _marked(rows, key, unwanted, id_column)
    unsure = marked.where("_marked").select(rows.columns).join(unwanted.select(F.col(id_column).alias(key)), key, "left_anti")
    return marked.where("not _marked").select(rows.columns).unionByName(unsure.select(rows.columns))
