"""A stored citation graph: a vertex table and an edge table, loaded by idempotent upserts.

Each batch appends only ids and pairs not stored yet (a left anti-join with
the stored table; missing ids count as equal), vertices before edges. Replaying a batch, or the whole
input, therefore adds nothing, and a load interrupted between the two
appends is repaired by replaying the same batch. One writer at a time is
assumed.

Both tables are split into ``PARTS`` folders by hash of the id, edges by that of
the citing paper. A batch is compared only with the parts that its own ids fall
into, so a small one doesn't read the whole store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.iterate import materialize, release
from strata.operators.ranking import row_positions

PARTS = 16
#: Batches that a bulk load appends in one job.
BATCHES_PER_JOB = 50
VERTEX_SCHEMA = T.StructType([T.StructField("id", T.LongType())])
EDGE_SCHEMA = T.StructType([T.StructField("src", T.LongType()), T.StructField("dst", T.LongType())])


def vertices_path(store: str) -> str:
    return f"{store.rstrip('/')}/vertices"


def edges_path(store: str) -> str:
    return f"{store.rstrip('/')}/edges"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (possibly remote) filesystem."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def _with_part(rows: DataFrame) -> DataFrame:
    """Add the part of the store that each row belongs to, by its first column."""
    return rows.withColumn("part", F.pmod(F.xxhash64(rows.columns[0]), F.lit(PARTS)).cast("int"))


def _append(rows: DataFrame, path: str) -> None:
    """Add rows with their ``part``, one file for each part."""
    rows.repartition("part").write.partitionBy("part").mode("append").parquet(path)


def _append_batches(rows: DataFrame, path: str, first: int, last: int) -> None:
    """Add the rows of the batches ``first`` to ``last``; each batch is written by a task of its own, to its own files."""
    some = rows.where(F.col("_batch").between(first, last)).repartitionByRange(last - first + 1, "_batch")
    some.drop("_batch").write.partitionBy("part").mode("append").parquet(path)


def _ensure_table(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Create an empty table at ``path`` unless one is there already."""
    if not path_exists(spark, path):
        _append(_with_part(spark.createDataFrame([], schema)), path)


def record_vertices(records: DataFrame) -> DataFrame:
    """Every id in a set of records, citing papers and cited ids, with the first batch that has it."""
    cited = records.select("_batch", F.explode("reference").alias("id"))
    ids = records.select("_batch", F.col("paper").alias("id")).unionByName(cited)
    return ids.groupBy("id").agg(F.min("_batch").alias("_batch"))


def record_edges(records: DataFrame) -> DataFrame:
    """Every citing -> cited pair ``(src, dst)`` of a set of records, with the first batch that has it."""
    pairs = records.select("_batch", F.col("paper").alias("src"), F.explode("reference").alias("dst"))
    return pairs.groupBy("src", "dst").agg(F.min("_batch").alias("_batch"))


def _unseen(rows: DataFrame, path: str, schema: T.StructType, small: bool) -> DataFrame:
    """The rows whose ids the table at ``path`` doesn't hold, with their part of it. ``small`` reads only those parts."""
    rows = _with_part(rows)
    by_part = T.StructType([*schema.fields, T.StructField("part", T.IntegerType())])
    stored = rows.sparkSession.read.schema(by_part).parquet(path)
    if small:
        stored = stored.where(F.col("part").isin([r.part for r in rows.select("part").distinct().collect()]))
    same = [rows[c].eqNullSafe(stored[c]) for c in stored.columns]
    return rows.join(stored, same, "left_anti")


def upsert_records(spark: SparkSession, records: DataFrame, store: str) -> None:
    """Add one batch of records to the stored graph: unseen vertices first, then unseen edges."""
    records = records.withColumn("_batch", F.lit(0))
    for rows, path, schema in ((record_vertices(records), vertices_path(store), VERTEX_SCHEMA),
                               (record_edges(records), edges_path(store), EDGE_SCHEMA)):
        _ensure_table(spark, path, schema)
        _append(_unseen(rows.drop("_batch"), path, schema, small=True), path)


def load_graph(spark: SparkSession, records: DataFrame, store: str, batch_size: int = 10_000) -> None:
    """Upsert ``records`` into the store in batches of ``batch_size`` records, in scan order.

    One pass finds the first batch of every id and pair, and one comparison with
    the stored tables leaves the new ones, stored by batch. Then the batches are
    appended, ``BATCHES_PER_JOB`` side by side: first their vertices, then their edges.
    So the work grows with the records, not with records times batches, and it isn't
    held up by the fixed cost of a job for each batch. Loading again after an
    interruption adds what is missing. The result does not depend on the batch order or size.
    """
    _ensure_table(spark, vertices_path(store), VERTEX_SCHEMA)
    _ensure_table(spark, edges_path(store), EDGE_SCHEMA)
    numbered = row_positions(records.select("paper", "reference"))
    batched = numbered.withColumn("_batch", F.floor(F.col("_row") / batch_size))
    new_vertices, new_edges = (
        materialize(_unseen(rows, path, schema, small=False).repartitionByRange("_batch", *schema.names), "_batch")
        for rows, path, schema in ((record_vertices(batched), vertices_path(store), VERTEX_SCHEMA),
                                   (record_edges(batched), edges_path(store), EDGE_SCHEMA)))
    release(spark, numbered)
    last = new_vertices.select("_batch").union(new_edges.select("_batch")).agg(F.max("_batch")).first()[0]
    for first in range(0, -1 if last is None else last + 1, BATCHES_PER_JOB):
        for rows, path in ((new_vertices, vertices_path(store)), (new_edges, edges_path(store))):
            _append_batches(rows, path, first, min(first + BATCHES_PER_JOB - 1, last))
    release(spark, new_vertices)
    release(spark, new_edges)


def read_graph(spark: SparkSession, store: str) -> tuple[DataFrame, DataFrame]:
    """The stored ``(vertices, edges)`` tables."""
    return (spark.read.schema(VERTEX_SCHEMA).parquet(vertices_path(store)).select(VERTEX_SCHEMA.names),
            spark.read.schema(EDGE_SCHEMA).parquet(edges_path(store)).select(EDGE_SCHEMA.names))
