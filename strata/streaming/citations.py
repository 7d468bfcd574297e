"""Streaming graph load: citation records arrive as files and each micro-batch is upserted.

The upsert is idempotent, so Structured Streaming's at-least-once delivery
to ``foreachBatch`` is enough: a micro-batch replayed after a failure adds
nothing, and the checkpoint location keeps the source offsets, so a restart
resumes where the last committed batch ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.sources.graph_store import read_graph, upsert_records
from strata.sources.schemas import CITATION_RECORD


def start_graph_stream(spark: SparkSession, source: str, store: str, checkpoint: str,
                       fmt: str = "parquet", files_per_trigger: int = 1000, available_now: bool = True,
                       pattern: str = "*"):
    """Start the stream from the files in ``source`` whose names match ``pattern`` into the stored graph."""
    stream = (spark.readStream.format(fmt).schema(CITATION_RECORD)
              .option("maxFilesPerTrigger", files_per_trigger).option("pathGlobFilter", pattern).load(source))

    def upsert(batch: DataFrame, _batch_id: int) -> None:
        upsert_records(spark, batch, store)

    writer = stream.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def stream_load_graph(spark: SparkSession, source: str, store: str, checkpoint: str,
                      fmt: str = "parquet", pattern: str = "*") -> DataFrame:
    """Run the stream over everything available now and return the stored edge table."""
    query = start_graph_stream(spark, source, store, checkpoint, fmt, pattern=pattern)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return read_graph(spark, store)[1]
