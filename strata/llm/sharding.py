"""Deal records to weighted shards by rendezvous hashing of a stable key.

Every shard draws a score from the key and its own number; the highest score wins.
A new shard therefore only takes records to itself, and a removed one only gives
its own away. A shard's share follows its weight. Records with equal keys, null
included, always share a shard; ties in score go to the higher shard number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.iterate import materialize


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """Number of the shard, from 0, that ``key`` belongs to. A weight of 0 takes nothing."""
    def score(shard: int) -> Column:
        mixed = F.xxhash64(F.xxhash64(key, F.lit(shard)), F.lit(shard))
        uniform = (F.shiftrightunsigned(mixed, 11).cast("double") + 0.5) / float(2**53)
        return F.struct((F.lit(float(weights[shard])) / -F.log(uniform)).alias("score"), F.lit(shard).alias("shard"))

    usable = [s for s, w in enumerate(weights) if w > 0]
    if not usable:
        raise ValueError("at least one shard needs a positive weight")
    best = F.greatest(*map(score, usable)) if len(usable) > 1 else score(usable[0])
    return best.shard


def number_in_shards(rows: DataFrame, key: str, shard: str = "shard", slot: str = "slot") -> DataFrame:
    """Number the rows of every shard from 0 without gaps.

    Each shard is cut by key hash into as many parts as there are shuffle
    partitions. Parts are numbered side by side and moved up by the sizes of the
    parts before them, a table of shards times parts.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cut = rows.withColumn("_part", F.pmod(F.hash(F.lit("slot"), key), F.lit(parts)))
    sizes = cut.groupBy(shard, "_part").agg(F.count("*").alias("_size"))
    before = Window.partitionBy(shard).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(shard, "_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy(shard, "_part").orderBy(key)) - 1
    return (cut.withColumn("_place", place).join(starts, [shard, "_part"])
            .withColumn(slot, F.col("_start") + F.col("_place")).drop("_part", "_place", "_start"))


def fill_shards(documents: DataFrame, n_shards: int) -> DataFrame:
    """Store the documents, with all their columns, in one folder per shard, and return what the shards hold.

    ``shard`` and ``slot`` say where a document is, ``grown_shard`` where it would be with one shard more;
    columns of the documents that already have these names are replaced.
    """
    added = ["shard", "grown_shard", "slot"]
    own = [c for c in documents.columns if c not in added]
    dealt = documents.select("doc_id", F.struct(*own).alias("document"), rendezvous_shard(F.col("doc_id"), [1.0] * n_shards).alias("shard"),
                             rendezvous_shard(F.col("doc_id"), [1.0] * (n_shards + 1)).alias("grown_shard"))
    return materialize(number_in_shards(dealt, "doc_id").select("document.*", *added), "shard")


def shard_documents(documents: DataFrame, n_shards: int) -> DataFrame:
    """Fill the shards; return shard, slot and checksum of every document in them, and its shard with one shard more.

    A null text has no bytes. ``size`` counts one byte more than the text, for a separator.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return fill_shards(documents, n_shards).select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"), "shard", "slot", "grown_shard")
