"""Readers for flat tables stored as one Parquet dataset per table under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from strata.sources import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def stream_path(spark: SparkSession, path: str) -> str:
    """``path`` as a file stream takes it: a folder of part files as it is, a single file only as a glob."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return f"{path[:-1]}[{path[-1]}]" if files.isFile(hpath) else path


def read_table(spark: SparkSession, path: str, schema: T.StructType,
               fmt: str = "parquet", **options: str) -> DataFrame:
    """Scan a table with a declared schema; filters and projections push down to the scan."""
    return spark.read.format(fmt).schema(schema).options(**options).load(path)


def read_jdbc_table(spark: SparkSession, url: str, table: str, names: list[str],
                    partition_column: str | None = None, lower: int = 0, upper: int = 0,
                    partitions: int = 1, **properties: str) -> DataFrame:
    """Scan a relational table over JDBC, naming its columns by position.

    With ``partition_column`` the scan is split into ``partitions`` parallel
    range queries; a ``where`` on the result is pushed into the SQL sent to
    the database rather than interpolated into it.
    """
    reader = spark.read.options(**properties)
    if partition_column:
        df = reader.jdbc(url, table, column=partition_column, lowerBound=lower,
                         upperBound=upper, numPartitions=partitions)
    else:
        df = reader.jdbc(url, table)
    return df.toDF(*names)


def finished_tables(spark: SparkSession, pattern: str) -> list[str]:
    """Folders that match ``pattern`` and hold a table whose writing was completed."""
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    found = marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marker)
    return sorted(status.getPath().getParent().toString() for status in found or [])


def registry_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One of the five registry tables (``uni_department`` ... ``uni_enrollment``)."""
    return read_table(spark, table_path(root, name), schemas.REGISTRY[name])


def departments(spark: SparkSession, root: str) -> DataFrame:
    return registry_table(spark, root, "uni_department")


def students(spark: SparkSession, root: str) -> DataFrame:
    return registry_table(spark, root, "uni_student")


def instructors(spark: SparkSession, root: str) -> DataFrame:
    return registry_table(spark, root, "uni_instructor")


def courses(spark: SparkSession, root: str) -> DataFrame:
    return registry_table(spark, root, "uni_course")


def enrollments(spark: SparkSession, root: str) -> DataFrame:
    return registry_table(spark, root, "uni_enrollment")
