"""Top-k and dense ranking without funnelling data through one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.iterate import hand_over, materialize

POSITION_BITS = 33  # monotonically_increasing_id keeps the partition id above bit 33


def top_k_per_group(df: DataFrame, group: str, order: Sequence[Column], k: int,
                    rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of every group under ``order``, numbered 1..k.

    A ``row_number() <= k`` filter over a partitioned window is planned as a
    ``WindowGroupLimit``, which trims every group map-side before the shuffle,
    so a hot group never ships more than ``k`` rows per task.
    """
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)


def dense_index(df: DataFrame, column: str = "id", index: str = "idx",
                partitions: int | None = None) -> DataFrame:
    """Give each distinct ``column`` value its rank 0..n-1 in ascending order.

    Values are range-partitioned and sorted within partitions; a row's index
    is its position in its partition plus the number of rows in all earlier
    partitions. The per-partition counts are the only global step: one row
    per partition, small by construction. The sorted data is checkpointed
    first, so the counts and positions come from the same partitioning.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    local = materialize(
        df.select(column).distinct().repartitionByRange(n, column).sortWithinPartitions(column)
        .select(column, F.spark_partition_id().alias("_part"),
                F.monotonically_increasing_id().alias("_mid")))
    local = local.select(column, "_part",
                         (F.col("_mid") - F.shiftleft(F.col("_part").cast("long"), POSITION_BITS)).alias("_pos"))
    counts = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"))
    return (local.join(F.broadcast(offsets), "_part")
            .select(column, (F.col("_offset") + F.col("_pos")).cast("long").alias(index)))


def row_positions(df: DataFrame, index: str = "_row") -> DataFrame:
    """Number the rows of ``df`` 0..n-1 in scan order, as a checkpointed table.

    Same construction as ``dense_index`` without the sort: positions within
    each input partition plus per-partition offsets.
    """
    written = materialize(df.select("*", F.spark_partition_id().alias("_part"),
                                    F.monotonically_increasing_id().alias("_mid")))
    local = written.withColumn(
        "_pos", F.col("_mid") - F.shiftleft(F.col("_part").cast("long"), POSITION_BITS))
    counts = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"))
    return hand_over(written, local.join(F.broadcast(offsets), "_part")
                     .withColumn(index, (F.col("_offset") + F.col("_pos")).cast("long"))
                     .drop("_part", "_mid", "_pos", "_offset"))


def max_before(df: DataFrame, order: str, value: str, result: str, partitions: int | None = None) -> DataFrame:
    """Add the largest non-NULL ``value`` among all rows with a smaller ``order``, a whole number.

    Rows are stored in ranges of ``order``. A row's answer is the larger of the maximum
    of all earlier ranges and that of the earlier rows of its own range, so only one row
    per range is ever gathered.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = materialize(df.repartitionByRange(n, order).withColumn("_part", F.spark_partition_id()))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = ranges.groupBy("_part").agg(F.max(value).alias("_top")).select("_part", F.max("_top").over(before).alias("_earlier"))
    within = Window.partitionBy("_part").orderBy(order).rangeBetween(Window.unboundedPreceding, -1)
    return hand_over(ranges, ranges.join(F.broadcast(earlier), "_part").select(
        *df.columns, F.greatest("_earlier", F.max(value).over(within)).alias(result)))
