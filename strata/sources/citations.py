"""Citation records: ``paper`` and the ordered list of ids it cites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.sources.schemas import CITATION_RECORD
from strata.sources.tables import read_table


def read_citation_records(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read citation records with an explicit schema.

    JSON Lines is read in ``FAILFAST`` mode, so one malformed record aborts the
    whole load instead of turning into a row of NULLs. Parquet is checked
    against the declared schema by the scan itself.
    """
    if fmt == "json":
        return read_table(spark, path, CITATION_RECORD, "json", mode="FAILFAST")
    return read_table(spark, path, CITATION_RECORD, fmt)
