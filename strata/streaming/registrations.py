"""Head counts of courses, kept current while registrations arrive in any order and however late.

The stream counts registrations per course, semester and student; its state is spread
by all three, so a crowded course burdens no single task. Every micro-batch appends the
new totals of what changed. Totals only grow, so the largest one counts, and a batch
that is replayed after a failure changes nothing. From time to time the totals so far are
put together, and from then on only these and later batches are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import scratch_path
from strata.sources.schemas import ENROLLMENT_LOG
from strata.sources.tables import stream_path, table_path

KEYS = ["course_id", "semester", "roll_no"]
#: Totals of single batches, totals put together up to a batch, and the batches for which that is complete.
CHANGES, TOGETHER, COMPLETE = "changes", "together", "complete"


def start_head_counts(spark: SparkSession, source: str, totals: str, checkpoint: str, pattern: str = "*",
                      files_per_trigger: int = 1000, available_now: bool = True, compact_every: int = 50):
    """Start counting the registrations in the files of ``source`` whose names match ``pattern``.

    A later start with the same ``totals`` and ``checkpoint`` goes on where the last one ended. After every
    ``compact_every`` micro-batches, the totals are put together.
    """
    log = (spark.readStream.schema(ENROLLMENT_LOG).option("maxFilesPerTrigger", files_per_trigger)
           .option("pathGlobFilter", pattern).parquet(source))
    counts = log.groupBy(*KEYS).agg(F.count("*").alias("registrations"))
    none = spark.createDataFrame([], counts.schema)
    for part in (CHANGES, TOGETHER):
        _append(none, 0, f"{totals}/{part}")
    spark.range(0).write.mode("append").parquet(f"{totals}/{COMPLETE}")

    def store(batch: DataFrame, batch_id: int) -> None:
        _append(batch, batch_id, f"{totals}/{CHANGES}")
        if (batch_id + 1) % compact_every == 0:
            _append(_latest(spark, totals), batch_id, f"{totals}/{TOGETHER}")
            spark.range(batch_id, batch_id + 1).write.mode("append").parquet(f"{totals}/{COMPLETE}")

    writer = counts.writeStream.outputMode("update").foreachBatch(store).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def _append(counts: DataFrame, batch_id: int, path: str) -> None:
    counts.withColumn("batch", F.lit(batch_id).cast("bigint")).write.partitionBy("batch").mode("append").parquet(path)


def _latest(spark: SparkSession, totals: str) -> DataFrame:
    """Registrations of every course, semester and student, as of now."""
    last = spark.read.schema("id bigint").parquet(f"{totals}/{COMPLETE}").agg(F.coalesce(F.max("id"), F.lit(-1))).first()[0]
    schema = "course_id string, semester string, roll_no bigint, registrations bigint, batch bigint"
    together, changes = (spark.read.schema(schema).parquet(f"{totals}/{part}") for part in (TOGETHER, CHANGES))
    rows = together.where(F.col("batch") == last).unionByName(changes.where(F.col("batch") > last))
    return rows.groupBy(*KEYS).agg(F.max("registrations").alias("registrations"))


def read_head_counts(spark: SparkSession, totals: str) -> DataFrame:
    """Registrations and distinct students of every course and semester, as of now."""
    return _latest(spark, totals).groupBy("course_id", "semester").agg(
        F.sum("registrations").alias("registrations"), F.count("roll_no").alias("students"))


def live_enrollment_counts(spark: SparkSession, root: str) -> DataFrame:
    """Stream the whole intake log and return the head counts after it."""
    totals = scratch_path(spark, "head-counts")
    log = stream_path(spark, table_path(root, "uni_enrollment_log"))
    start_head_counts(spark, log, totals, scratch_path(spark, "head-counts-progress")).awaitTermination()
    return read_head_counts(spark, totals)


LIVE_ENROLLMENT_COUNTS_SQL = """
SELECT course_id, semester, count(*) AS registrations, count(DISTINCT roll_no) AS students
FROM uni_enrollment_log GROUP BY course_id, semester
"""
