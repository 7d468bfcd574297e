"""The stored citation graph: idempotent batch loads and a restartable stream."""

import os
import tempfile
from collections import Counter

from strata.plans import citations as P
from strata.plans import communities
from strata.session import checkpoint_root
from strata.sources import graph_store
from strata.sources.graph_store import load_graph, read_graph, upsert_records
from strata.streaming.citations import start_graph_stream, stream_load_graph
from tests.helpers import data_root


def table_rows(df):
    return sorted(map(tuple, df.collect()))


def fresh(name):
    return tempfile.mkdtemp(prefix=f"strata-{name}-", dir="/tmp")


def test_load_is_idempotent_and_order_free(spark):
    root = data_root("sf0.001")
    recs = P.records(spark, root)
    want_v = table_rows(P.paper_vertices(spark, root))
    want_e = table_rows(P.citation_edges(spark, root))
    store = fresh("store") + "/g"
    load_graph(spark, recs, store, batch_size=100)
    v, e = read_graph(spark, store)
    assert table_rows(v) == want_v and table_rows(e) == want_e
    load_graph(spark, recs, store, batch_size=1000)
    upsert_records(spark, recs.limit(50), store)
    v, e = read_graph(spark, store)
    assert table_rows(v) == want_v and table_rows(e) == want_e
    other = fresh("store") + "/g"
    load_graph(spark, recs.orderBy("paper", ascending=False), other, batch_size=77)
    assert table_rows(read_graph(spark, other)[1]) == want_e


def test_many_batches_take_few_jobs(spark):
    recs = spark.createDataFrame([(n, [n + 1]) for n in range(120)], "paper bigint, reference array<bigint>")
    store = fresh("store") + "/g"
    spark.sparkContext.setJobGroup("many-batches", "a load in batches of one record")
    try:
        load_graph(spark, recs, store, batch_size=1)
        jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("many-batches")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(jobs) < 120
    vertices, edges = read_graph(spark, store)
    assert table_rows(vertices) == [(n,) for n in range(121)] and table_rows(edges) == [(n, n + 1) for n in range(120)]


def test_replay_adds_nothing_for_missing_ids(spark):
    recs = spark.createDataFrame([(1, [2, None]), (None, [2]), (3, None), (1, [2, 2])], "paper bigint, reference array<bigint>")
    store = fresh("store") + "/g"
    for _ in range(2):
        load_graph(spark, recs, store, batch_size=1)
        upsert_records(spark, recs, store)
    vertices, edges = read_graph(spark, store)
    assert Counter(map(tuple, vertices.collect())) == Counter([(1,), (2,), (3,), (None,)])
    assert Counter(map(tuple, edges.collect())) == Counter([(1, 2), (1, None), (None, 2)])


def test_jobs_leave_only_their_result_in_the_checkpoint_folder(spark):
    root = checkpoint_root(spark).removeprefix("file:")
    os.makedirs(root, exist_ok=True)
    before = set(os.listdir(root))
    load_graph(spark, P.records(spark, data_root("sf0.001")), fresh("store") + "/g")
    assert set(os.listdir(root)) == before
    edges = spark.createDataFrame([(1, 2), (2, 3), (4, 5)], "src bigint, dst bigint")
    for job in (communities.label_propagation, communities.min_label_propagation, communities.membership_diffusion_vectors):
        before = set(os.listdir(root))
        result = job(edges)
        assert len(set(os.listdir(root)) - before) == 1, job.__name__
        del result


def test_stream_resumes_after_restart(spark):
    root = data_root("sf0.001")
    recs = P.records(spark, root)
    source = fresh("source")
    parts = recs.randomSplit([0.5, 0.5], seed=7)
    parts[0].write.mode("append").parquet(source)
    store, ckpt = fresh("store") + "/g", fresh("ckpt")
    q = start_graph_stream(spark, source, store, ckpt)
    q.awaitTermination()
    first = read_graph(spark, store)[1].count()
    # New files arrive; the restarted stream picks up only those.
    parts[1].write.mode("append").parquet(source)
    edges = stream_load_graph(spark, source, store, ckpt)
    assert table_rows(edges) == table_rows(P.citation_edges(spark, root))
    assert first <= edges.count()
    # A replayed micro-batch adds nothing.
    upsert_records(spark, parts[1], store)
    assert table_rows(read_graph(spark, store)[1]) == table_rows(P.citation_edges(spark, root))
    assert os.path.isdir(os.path.join(ckpt, "offsets"))


def test_stream_takes_many_files_at_once(spark):
    root, source, store, progress = data_root("sf0.001"), fresh("source"), fresh("store") + "/g", fresh("ckpt")
    P.records(spark, root).repartition(50).write.mode("append").parquet(source)
    assert table_rows(stream_load_graph(spark, source, store, progress)) == table_rows(P.citation_edges(spark, root))
    assert len([f for f in os.listdir(f"{progress}/commits") if f.isdigit()]) <= 2


def test_a_small_batch_reads_only_its_parts(spark):
    store = fresh("store") + "/g"
    load_graph(spark, P.records(spark, data_root("sf0.001")), store)
    paper = 77
    part = f"part={graph_store._with_part(spark.createDataFrame([(paper,)], 'id bigint')).first().part}"
    # Files that aren't Parquet in all other parts: reading one of them would fail.
    for other in os.listdir(f"{store}/edges"):
        if other.startswith("part=") and other != part:
            with open(f"{store}/edges/{other}/broken.parquet", "w") as file:
                file.write("made up for the test")
    upsert_records(spark, spark.createDataFrame([(paper, [paper])], "paper bigint, reference array<bigint>"), store)
    new = spark.read.schema("src bigint, dst bigint").parquet(f"{store}/edges/{part}").where(f"src = {paper}")
    assert table_rows(new) == [(paper, paper)]
