"""Graph operators over edge tables ``(src, dst)`` and vertex state tables ``(id, ...)``.

Algorithms work on edge rows, never on per-vertex neighbour lists, so a hub
vertex becomes many rows spread over tasks (joins split by AQE's skew
handling, aggregations combined map-side) instead of one huge array.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def vertices(edges: DataFrame) -> DataFrame:
    """Every id at either end of an edge, once."""
    return edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()


def arcs(edges: DataFrame) -> DataFrame:
    """Both directions of every undirected edge row: ``(src, dst)`` means dst hears src.

    Repeated rows give repeated arcs, and a self-loop gives two arcs from the
    vertex to itself, so neighbour multisets count every row.
    """
    e = edges.select("src", "dst")
    return e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def degrees(edges: DataFrame) -> DataFrame:
    """Degree per vertex: each edge row counts at both ends, a self-loop twice."""
    return (edges.select(F.explode(F.array("src", "dst")).alias("id"))
            .groupBy("id").agg(F.count(F.lit(1)).alias("degree")))


def messages(arcs_df: DataFrame, state: DataFrame, value: Column | str) -> DataFrame:
    """Send a value computed from the sender's state along every arc: rows ``(id=receiver, msg)``."""
    sender = state.withColumnRenamed("id", "src")
    val = F.col(value) if isinstance(value, str) else value
    return arcs_df.join(sender, "src").select(F.col("dst").alias("id"), val.alias("msg"))


def label_triplets(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Every edge row with the labels of both ends."""
    src = labels.select(F.col("id").alias("src"), F.col("label").alias("src_label"))
    dst = labels.select(F.col("id").alias("dst"), F.col("label").alias("dst_label"))
    return edges.select("src", "dst").join(src, "src").join(dst, "dst").select(
        "src", "dst", "src_label", "dst_label")
