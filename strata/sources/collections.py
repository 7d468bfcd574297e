"""Document collections: nested DataFrames stored as Parquet or JSON Lines folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_collection(docs: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Create a collection; an existing one is never overwritten or appended to."""
    docs.write.format(fmt).mode("errorifexists").save(path)


def read_collection(spark: SparkSession, path: str, fmt: str = "parquet",
                    schema: T.StructType | None = None) -> DataFrame:
    """Load a collection, with a declared schema when one is given."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)
