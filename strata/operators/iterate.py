"""Round-based iteration with lineage cut every round.

Each round's state is written as a Parquet table in a fresh folder under the
session's shared checkpoint folder and read back: the plan of round r never
contains round r - 1's plan, a lost executor only costs recomputing from the
last written round, and the next round plans against real file sizes. (An
eager ``Dataset.checkpoint()`` of an uncached plan would compute every round
twice: once to count it and once more to write it.) Only per-round scalars
(a change count, a largest change) reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from strata.session import scratch_path

#: The folder written for each DataFrame that ``materialize`` returned.
_WRITTEN: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
#: The catalog's name for each DataFrame that ``materialize_by`` returned.
_TABLES: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def materialize(df: DataFrame, *partitions: str) -> DataFrame:
    """Write ``df`` to a fresh Parquet folder in the shared checkpoint folder and read it back.

    With ``partitions``, a filter on these columns reads only the files of matching rows.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "state")
    df.write.partitionBy(*partitions).parquet(path)
    out = spark.read.schema(df.schema).parquet(path)
    _WRITTEN[out] = path
    return out


def materialize_by(df: DataFrame, column: str) -> DataFrame:
    """As ``materialize``, but dealt into buckets by ``column``.

    Joins and sums by that column take the rows as they lie, so a table that every round reads is shuffled only once.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "state")
    name = path.rsplit("/", 1)[1].replace("-", "_")
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.repartition(n, column).write.bucketBy(n, column).option("path", path).saveAsTable(name, format="parquet")
    out = spark.table(name)
    _WRITTEN[out], _TABLES[out] = path, name
    return out


def hand_over(state: DataFrame, derived: DataFrame) -> DataFrame:
    """Return ``derived``, which reads ``state``; releasing it now deletes what was written for ``state``."""
    if path := _WRITTEN.pop(state, None):
        _WRITTEN[derived] = path
    return derived


def _forget(spark: SparkSession, state: DataFrame) -> None:
    """Take the table of ``state`` out of the catalog; its files stay."""
    if name := _TABLES.pop(state, None):
        spark.sql(f"DROP TABLE {name}")


def release(spark: SparkSession, state: DataFrame) -> None:
    """Delete the folder ``materialize`` or ``materialize_by`` wrote for ``state``; other DataFrames are left alone."""
    _forget(spark, state)
    path = _WRITTEN.pop(state, None)
    if path is None:
        return
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def run_rounds(state: DataFrame, step: Callable[[DataFrame, int], DataFrame], rounds: int,
               measure: Callable[[DataFrame, DataFrame], float] | None = None,
               stop: Callable[[float], bool] | None = None, by: str | None = None) -> tuple[DataFrame, list]:
    """Apply ``step`` up to ``rounds`` times, writing every new state.

    ``measure(previous, current)`` returns one scalar per round (kept in the
    returned trace); when ``stop(value)`` holds the loop ends after that
    round. A round's folder is removed once the next round is written and
    measured. States are kept in buckets by the column ``by``, if given, so that
    joins by it don't shuffle them. Returns the last state and the trace.
    """
    spark = state.sparkSession
    trace: list = []

    def keep(df: DataFrame) -> DataFrame:
        return materialize_by(df, by) if by else materialize(df)

    current = keep(state)
    for r in range(1, rounds + 1):
        nxt = keep(step(current, r))
        value = measure(current, nxt) if measure is not None else None
        release(spark, current)
        current = nxt
        if measure is not None:
            trace.append(value)
            if stop is not None and stop(value):
                break
    if by:
        _forget(spark, current)
        current = hand_over(current, spark.read.schema(current.schema).parquet(_WRITTEN[current]))
    return current, trace
