"""Edge lists of an undirected graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.schemas import EDGE
from strata.sources.tables import read_table


def read_edges(spark: SparkSession, path: str, fmt: str = "csv", header: bool = True) -> DataFrame:
    """Read ``(src, dst)`` edges with an explicit BIGINT schema, keeping every row.

    CSV is read in ``FAILFAST`` mode, so a non-integer id aborts the load; a
    missing id (an empty field, which FAILFAST lets through as NULL) aborts it
    too, through ``raise_error`` in a filter, which no choice of columns skips.
    """
    if fmt == "csv":
        df = read_table(spark, path, EDGE, "csv", header=str(header).lower(), mode="FAILFAST")
    else:
        df = read_table(spark, path, EDGE, fmt)
    return reject_null_ids(df)


def reject_null_ids(edges: DataFrame) -> DataFrame:
    """Fail the job on an edge with a NULL end, instead of dropping or keeping it."""
    bad = F.col("src").isNull() | F.col("dst").isNull()
    missing = F.raise_error(F.lit("edge list holds a missing vertex id")).cast("boolean")
    return edges.select("src", "dst").where(F.when(bad, missing).otherwise(F.lit(True)))


def with_unit_weight(edges: DataFrame) -> DataFrame:
    """Attach the constant edge weight 1.0 that the community jobs assume."""
    return edges.select("src", "dst", F.lit(1.0).alias("weight"))


def write_labels_csv(labels: DataFrame, path: str) -> None:
    """Write ``(id, label)`` rows as CSV with a header line; fails if ``path`` exists."""
    labels.select("id", "label").write.mode("errorifexists").csv(path, header=True)
