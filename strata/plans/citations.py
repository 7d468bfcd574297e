"""Citation graph: records to a distinct directed graph, matrices, SimRank and similar papers.

``citation_records(paper, reference)`` lists, for a citing paper, the ids it
cites; lists may be NULL or empty, repeat ids, cite the paper itself, and a
paper may have several records. The graph is the set of distinct
``(src = citing, dst = cited)`` pairs; self-citations are kept.

Jobs take ``(spark, root)`` with ``root`` a folder holding
``citation_records.parquet``; ``*_SQL`` constants state the same results in
DuckDB SQL for the tests.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import rounded_score
from strata.operators import graph, matrix, ranking
from strata.operators.iterate import materialize, materialize_by, release, run_rounds
from strata.operators.simrank import PAIR_SCHEMA, SimRankResult, simrank
from strata.operators.spread import joined_rows, spread
from strata.session import checkpoint_root, scratch_path
from strata.sources.citations import read_citation_records
from strata.sources.graph_store import load_graph, read_graph
from strata.sources.schemas import PAPER_QUERY
from strata.sources.tables import finished_tables, read_table, table_path

DECAY = 0.9
TOLERANCE = 1e-4
MAX_ROUNDS = 1000
ROUND_CHANGES = "round int, max_change double"
QUERY_PAPER = 402118733
TOP_K = 5
# Pruned SimRank reports scores of at least REPORT_FROM, at most MAX_ERROR too low. That is
# under 10 % of any reported score, and a pair whose exact score reaches 0.05 keeps at least 0.0459.
MAX_ERROR = 0.0041
REPORT_FROM = 0.042


def records(spark: SparkSession, root: str) -> DataFrame:
    return read_citation_records(spark, table_path(root, "citation_records"))


def normalize(records_df: DataFrame) -> DataFrame:
    """A missing reference list becomes an empty one; order and repeats inside lists are kept."""
    return records_df.select("paper", F.coalesce("reference", F.array().cast("array<bigint>")).alias("reference"))


def edges_of(records_df: DataFrame) -> DataFrame:
    """Distinct citing -> cited pairs; NULL and empty lists give none."""
    return records_df.select(F.col("paper").alias("src"), F.explode("reference").alias("dst")).distinct()


def vertices_of(records_df: DataFrame) -> DataFrame:
    """Papers with a record plus every cited id."""
    cited = records_df.select(F.explode("reference").alias("id"))
    return records_df.select(F.col("paper").alias("id")).unionByName(cited).distinct()


def in_degrees(edges: DataFrame) -> DataFrame:
    return edges.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("in_degree"))


def transition(edges: DataFrame) -> DataFrame:
    """Column-normalised adjacency ``W[i, j] = 1 / in_degree(j)`` for every edge ``i -> j``."""
    adj = edges.select(F.col("src").alias("i"), F.col("dst").alias("j"), F.lit(1.0).alias("value"))
    return matrix.normalize_columns(adj)


# ---------------------------------------------------------------------------
# Graph construction
# ---------------------------------------------------------------------------

def normalized_citation_records(spark: SparkSession, root: str) -> DataFrame:
    return normalize(records(spark, root))


NORMALIZED_CITATION_RECORDS_SQL = """
SELECT paper, coalesce(reference, CAST([] AS BIGINT[])) AS reference FROM citation_records
"""


def citation_edges(spark: SparkSession, root: str) -> DataFrame:
    return edges_of(records(spark, root))


EDGES_CTE = "e AS (SELECT DISTINCT paper AS src, unnest(reference) AS dst FROM citation_records)"

CITATION_EDGES_SQL = f"WITH {EDGES_CTE} SELECT src, dst FROM e"


def paper_vertices(spark: SparkSession, root: str) -> DataFrame:
    return vertices_of(records(spark, root))


PAPER_VERTICES_SQL = """
SELECT paper AS id FROM citation_records
UNION SELECT unnest(reference) FROM citation_records
"""


def citation_adjacency(spark: SparkSession, root: str) -> DataFrame:
    """Sorted out-neighbours of every citing paper (bounded by its record lists)."""
    e = citation_edges(spark, root)
    return e.groupBy(F.col("src").alias("node")).agg(F.sort_array(F.collect_list("dst")).alias("neighbors"))


CITATION_ADJACENCY_SQL = f"WITH {EDGES_CTE} SELECT src AS node, list(dst ORDER BY dst) AS neighbors FROM e GROUP BY src"


def paper_in_degrees(spark: SparkSession, root: str) -> DataFrame:
    return in_degrees(citation_edges(spark, root))


PAPER_IN_DEGREES_SQL = f"WITH {EDGES_CTE} SELECT dst AS id, count(*) AS in_degree FROM e GROUP BY dst"


def most_cited_papers(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return (paper_in_degrees(spark, root)
            .orderBy(F.col("in_degree").desc(), F.col("id").asc()).limit(k))


MOST_CITED_PAPERS_SQL = (f"WITH {EDGES_CTE} SELECT dst AS id, count(*) AS in_degree FROM e "
                         f"GROUP BY dst ORDER BY in_degree DESC, id LIMIT 10")


def isolated_papers(spark: SparkSession, root: str) -> DataFrame:
    """Papers with records but no edge at either end."""
    recs = records(spark, root)
    e = edges_of(recs)
    ends = e.select(F.explode(F.array("src", "dst")).alias("id"))
    return vertices_of(recs).join(ends, "id", "left_anti")


ISOLATED_PAPERS_SQL = f"""
WITH {EDGES_CTE}
SELECT id FROM (SELECT paper AS id FROM citation_records UNION SELECT unnest(reference) FROM citation_records)
WHERE id NOT IN (SELECT src FROM e) AND id NOT IN (SELECT dst FROM e)
"""


def citation_transition_matrix(spark: SparkSession, root: str) -> DataFrame:
    return transition(citation_edges(spark, root))


TRANSITION_CTE = (f"{EDGES_CTE}, w AS (SELECT src AS i, dst AS j, "
                  f"1.0::DOUBLE / count(*) OVER (PARTITION BY dst) AS value FROM e)")

CITATION_TRANSITION_MATRIX_SQL = f"WITH {TRANSITION_CTE} SELECT i, j, value FROM w"


def two_hop_transitions(spark: SparkSession, root: str) -> DataFrame:
    w = materialize(citation_transition_matrix(spark, root))
    return matrix.multiply(w, w).select("i", F.col("j").alias("k"), "value")


TWO_HOP_TRANSITIONS_SQL = f"""
WITH {TRANSITION_CTE}
SELECT x.i, y.j AS k, sum(x.value * y.value) AS value FROM w x JOIN w y ON y.i = x.j GROUP BY x.i, y.j
"""


def paper_dense_index(spark: SparkSession, root: str) -> DataFrame:
    return ranking.dense_index(paper_vertices(spark, root), "id", "idx")


PAPER_DENSE_INDEX_SQL = f"""
SELECT id, row_number() OVER (ORDER BY id) - 1 AS idx
FROM ({PAPER_VERTICES_SQL})
"""


# ---------------------------------------------------------------------------
# The stored graph
# ---------------------------------------------------------------------------

def citation_graph_upsert(spark: SparkSession, root: str, store: str | None = None,
                          batch_size: int = 10_000) -> DataFrame:
    """Load the records into a stored graph in batches of ``batch_size``; return the stored edges."""
    target = store or scratch_path(spark, "citation-graph")
    load_graph(spark, records(spark, root), target, batch_size)
    return read_graph(spark, target)[1]


# ---------------------------------------------------------------------------
# SimRank and similar papers
# ---------------------------------------------------------------------------

def fingerprint(edges: DataFrame, *settings: object) -> str:
    """A name for distinct ``edges`` and some settings; other edges or settings get another name."""
    code = F.xxhash64("src", "dst")
    sums = edges.agg(F.count("*"), F.bit_xor(code), F.sum(code.cast("decimal(38,0)")), F.bit_xor(F.xxhash64("dst", "src"))).first()
    return hashlib.sha256(repr((*sums, *settings)).encode()).hexdigest()[:32]


def scored_graph(spark: SparkSession, edges: DataFrame, store: str | None = None) -> SimRankResult:
    """SimRank with decay 0.9 until the first round whose largest change is below 1e-4, scored once for each graph.

    Scores are kept in ``store``, by default in the checkpoint folder, below a name that stands for the
    graph and the settings. A later call for the same graph reads them instead of scoring again.
    An unfinished run leaves nothing that is read.
    """
    home = f"{store or checkpoint_root(spark) + '/simrank'}/{fingerprint(edges, DECAY, MAX_ROUNDS, TOLERANCE)}"
    found = finished_tables(spark, f"{home}/*/rounds")
    if found:
        run = found[0].rsplit("/", 1)[0]
    else:
        run = f"{home}/{uuid.uuid4().hex}"
        result = simrank(edges, DECAY, MAX_ROUNDS, TOLERANCE)
        result.upper.write.parquet(f"{run}/scores")
        release(spark, result.upper)
        # The rounds are written last, so a run that has them has its scores too.
        spark.createDataFrame(list(enumerate(result.trace, 1)), ROUND_CHANGES).write.parquet(f"{run}/rounds")
    rounds = spark.read.schema(ROUND_CHANGES).parquet(f"{run}/rounds").orderBy("round").collect()
    return SimRankResult(spark.read.schema(PAIR_SCHEMA).parquet(f"{run}/scores"), [r.max_change for r in rounds], len(rounds))


def scores(spark: SparkSession, root: str, store: str | None = None) -> SimRankResult:
    return scored_graph(spark, citation_edges(spark, root), store)


def simrank_scores(spark: SparkSession, root: str) -> DataFrame:
    return scores(spark, root).pairs


def simrank_five_rounds(spark: SparkSession, root: str) -> DataFrame:
    return simrank(citation_edges(spark, root), DECAY, 5, tolerance=None).pairs


def simrank_round_changes(spark: SparkSession, root: str) -> DataFrame:
    """The largest score change of every round."""
    return spark.createDataFrame(list(enumerate(scores(spark, root).trace, 1)), ROUND_CHANGES)


def simrank_pruned(spark: SparkSession, root: str, rounds: int = 5, report_from: float = REPORT_FROM,
                   max_error: float = MAX_ERROR) -> DataFrame:
    """Five-round SimRank of the pairs that score at least ``report_from``, at most ``max_error`` too low."""
    if max_error > 0.099 * report_from or 0.05 - max_error < report_from:
        raise ValueError("allowed error too large for the reporting threshold")
    return simrank(citation_edges(spark, root), DECAY, rounds, tolerance=None, min_score=report_from, max_error=max_error).pairs


def graph_vertices(edges: DataFrame) -> DataFrame:
    return edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()


def require_vertex(edges: DataFrame, query: int) -> None:
    """Raise ``ValueError`` when ``query`` is at neither end of any edge."""
    hit = edges.where((F.col("src") == query) | (F.col("dst") == query)).limit(1).count()
    if hit == 0:
        raise ValueError(f"paper {query} is not a vertex of the citation graph")


def ranked_for(pairs: DataFrame, query: int, k: int) -> DataFrame:
    """The ``k`` papers with the highest positive rounded score against ``query``, ties by id."""
    mine = (pairs.where(F.col("a") == F.lit(query))
            .select(F.col("b").alias("paper"), rounded_score(F.col("score")).alias("score"))
            .where(F.col("score") > 0))
    top = mine.orderBy(F.col("score").desc(), F.col("paper").asc()).limit(k)
    return ranking.top_k_per_group(top.withColumn("_q", F.lit(query)), "_q",
                                   [F.col("score").desc(), F.col("paper").asc()], k).select(
        "paper", "score", F.col("rank").cast("int").alias("rank"))


def similar_papers(spark: SparkSession, root: str, query: int = QUERY_PAPER, k: int = TOP_K, store: str | None = None) -> DataFrame:
    """Records -> distinct graph -> SimRank to its stopping round -> the k most similar papers.

    Only the first lookup in a graph scores it; see ``scored_graph``.
    """
    edges = citation_edges(spark, root)
    require_vertex(edges, query)
    return ranked_for(scored_graph(spark, edges, store).pairs, query, k)


def similar_papers_padded(spark: SparkSession, root: str, query: int = QUERY_PAPER,
                          k: int = TOP_K, store: str | None = None) -> DataFrame:
    """As ``similar_papers``, filled up to k rows with zero-score papers in ascending id order."""
    edges = citation_edges(spark, root)
    require_vertex(edges, query)
    top = ranking.materialize(ranked_for(scored_graph(spark, edges, store).pairs, query, k))
    have = top.count()
    if have >= k:
        return top
    fill = (graph_vertices(edges).where(F.col("id") != F.lit(query))
            .join(top.select(F.col("paper").alias("id")), "id", "left_anti")
            .orderBy("id").limit(k - have))
    padded = fill.select(F.col("id").alias("paper"), F.lit(0.0).alias("score"))
    padded = ranking.top_k_per_group(padded.withColumn("_q", F.lit(0)), "_q", [F.col("paper").asc()], k - have)
    return top.unionByName(padded.select("paper", "score", (F.col("rank") + F.lit(have)).cast("int").alias("rank")))


def similar_papers_all(spark: SparkSession, root: str, k: int = TOP_K) -> DataFrame:
    """The k most similar papers of every paper at once."""
    pairs = scores(spark, root).pairs.select(
        F.col("a").alias("paper"), F.col("b").alias("similar"), rounded_score(F.col("score")).alias("score"))
    ranked = ranking.top_k_per_group(pairs.where(F.col("score") > 0), "paper",
                                     [F.col("score").desc(), F.col("similar").asc()], k)
    return ranked.select("paper", "similar", "score", F.col("rank").cast("int").alias("rank"))


def _simrank_ctes(rounds: int) -> str:
    parts = [EDGES_CTE,
             "w AS (SELECT src, dst, 1.0::DOUBLE / count(*) OVER (PARTITION BY dst) AS w FROM e)",
             "s0 AS (SELECT 0::BIGINT AS a, 0::BIGINT AS b, 0.0::DOUBLE AS score WHERE false)"]
    for r in range(1, rounds + 1):
        p = f"s{r - 1}"
        parts.append(
            f"t{r} AS (SELECT a, j, sum(v) AS t FROM ("
            f"SELECT w.dst AS a, f.b AS j, w.w * f.score AS v FROM w JOIN "
            f"(SELECT a, b, score FROM {p} UNION ALL SELECT b, a, score FROM {p}) f ON f.a = w.src "
            f"UNION ALL SELECT dst, src, w FROM w) GROUP BY a, j)")
        parts.append(
            f"s{r} AS (SELECT t.a, o.dst AS b, 0.9 * sum(t.t * o.w) AS score "
            f"FROM t{r} t JOIN w o ON o.src = t.j WHERE t.a < o.dst GROUP BY t.a, o.dst)")
    return ",\n".join(parts)


SIMRANK_FIVE_ROUNDS_SQL = f"""
WITH {_simrank_ctes(5)}
SELECT a, b, score FROM s5 UNION ALL SELECT b, a, score FROM s5
"""


def mutual_citations(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of distinct papers that cite each other, ``a < b``: two-cycles of the citation graph.

    Citations should point back in time, so a mutual pair flags suspect
    records (or preprint revisions); such cycles are also what keeps SimRank
    from settling after a fixed number of rounds.
    """
    e = citation_edges(spark, root)
    back = e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    return (e.where(F.col("src") < F.col("dst")).join(back, ["src", "dst"], "left_semi")
            .select(F.col("src").alias("a"), F.col("dst").alias("b")))


MUTUAL_CITATIONS_SQL = f"""
WITH {EDGES_CTE}
SELECT x.src AS a, x.dst AS b FROM e x JOIN e y ON y.src = x.dst AND y.dst = x.src WHERE x.src < x.dst
"""


def pagerank(edges: DataFrame, damping: float = 0.85, change: float = 1e-5, max_rounds: int = 1000) -> DataFrame:
    """``(id, rank)`` over distinct ``edges(src, dst)``; ranks sum to the number of vertices.

    Papers that cite nothing spread their rank evenly, which only scales all ranks.
    So influence is passed along the citations alone, and scaled at the end. A paper passes on
    what has arrived since it last did, once that is more than the share ``change`` of all it
    got. Most papers soon have nothing to pass on, and the rounds end when none has.
    """
    cited = edges.groupBy("src").agg(F.count("*").alias("_out"))
    shares = materialize_by(edges.join(cited, "src").select("src", "dst", (F.lit(damping) / F.col("_out")).alias("share")), "src")
    start = graph.vertices(edges).select("id", F.lit(1.0).alias("waiting"), F.lit(1.0).alias("total"))
    due = F.col("waiting") > F.lit(change) * F.col("total")

    def step(state: DataFrame, _r: int) -> DataFrame:
        senders = state.where(due).select(F.col("id").alias("src"), "waiting")
        heard = shares.join(senders, "src").groupBy(F.col("dst").alias("id")).agg(F.sum(F.col("share") * F.col("waiting")).alias("_new"))
        new = F.coalesce("_new", F.lit(0.0))
        return state.join(heard, "id", "left").select("id", (F.when(due, 0.0).otherwise(F.col("waiting")) + new).alias("waiting"),
                                                      (F.col("total") + new).alias("total"))

    state, _ = run_rounds(start, step, max_rounds, measure=lambda _, now: now.where(due).limit(1).count(),
                          stop=lambda n_due: n_due == 0, by="id")
    release(edges.sparkSession, shares)
    sums = state.agg(F.count("*").alias("n"), F.sum("total").alias("sum")).first()
    return state.select("id", (F.col("total") * F.lit(sums.n / (sums.sum or 1.0))).alias("rank"))


def paper_pagerank(spark: SparkSession, root: str) -> DataFrame:
    """PageRank of every paper that cites or is cited."""
    return pagerank(citation_edges(spark, root))


def co_cited_papers(spark: SparkSession, root: str) -> DataFrame:
    """For every two papers that some paper cites together, the number of papers that cite both."""
    edges = materialize(citation_edges(spark, root))
    other = edges.select("src", F.col("dst").alias("b"))
    together = edges.withColumnRenamed("dst", "a").join(other, "src").where("a < b").select("a", "b")
    return spread(together, joined_rows(edges, edges, "src") // 2, "a", "b").groupBy("a", "b").agg(F.count("*").alias("citing_both"))


CO_CITED_PAPERS_SQL = f"""
WITH edges AS ({CITATION_EDGES_SQL})
SELECT x.dst AS a, y.dst AS b, count(*) AS citing_both
FROM edges x JOIN edges y ON x.src = y.src AND x.dst < y.dst GROUP BY ALL
"""


def paper_queries(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, table_path(root, "paper_queries"), PAPER_QUERY)


def simrank_between(edges: DataFrame, papers: DataFrame, rounds: int = 5) -> DataFrame:
    """Exact SimRank of ``rounds`` rounds for all pairs among ``papers(id)``.

    A score depends on the papers that cite either paper, those that cite them, and so on,
    one step per round. All other papers are left out of the scoring.
    """
    papers = papers.where("id is not null").distinct()

    def with_citing(known: DataFrame, _r: int) -> DataFrame:
        citing = edges.join(known.withColumnRenamed("id", "dst"), "dst", "left_semi").select(F.col("src").alias("id"))
        return known.unionByName(citing).distinct()

    needed, _ = run_rounds(papers, with_citing, rounds - 1)
    pairs = simrank(edges.join(needed.withColumnRenamed("id", "dst"), "dst", "left_semi").select("src", "dst"),
                    DECAY, rounds, tolerance=None).pairs
    for end in ("a", "b"):
        pairs = pairs.join(papers.withColumnRenamed("id", end), end, "left_semi")
    return pairs.where("a != b and score > 0").select("a", "b", "score")


def simrank_for_papers(spark: SparkSession, root: str) -> DataFrame:
    """Five-round SimRank between the papers of the lookup list."""
    return simrank_between(citation_edges(spark, root), paper_queries(spark, root).select(F.col("paper").alias("id")))


def answer_lookups(requests: DataFrame, stored: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` most similar papers for every request ``(query_id, paper)``, from stored ``(a, b, score)``."""
    asked = requests.select(F.col("paper").alias("a")).distinct()
    scored = stored.join(asked, "a", "left_semi").select(F.col("a").alias("paper"), F.col("b").alias("similar"),
                                                         rounded_score(F.col("score")).alias("score"))
    best = ranking.top_k_per_group(scored.where("score > 0"), "paper", [F.col("score").desc(), F.col("similar").asc()], k)
    return requests.join(best, "paper").select("query_id", "paper", "similar", "score", F.col("rank").cast("int").alias("rank"))


def similar_paper_lookups(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Score the citation graph once, store the scores, and answer every lookup from them.

    ``out_dir``, by default a new folder in the checkpoint folder, receives ``scores``, sorted
    by paper for later lookups with ``answer_lookups``, and ``rejected``: requests for no
    paper or for one outside the graph.
    """
    out = out_dir or scratch_path(spark, "paper-lookups")
    edges, requests = citation_edges(spark, root), paper_queries(spark, root)
    scored_graph(spark, edges).pairs.repartitionByRange("a").sortWithinPartitions("a").write.parquet(f"{out}/scores")
    known = graph.vertices(edges).withColumnRenamed("id", "paper")
    requests.join(known, "paper", "left_anti").select("query_id", "paper").write.parquet(f"{out}/rejected")
    return answer_lookups(requests.join(known, "paper", "left_semi"), spark.read.parquet(f"{out}/scores"))


def lineage(edges: DataFrame, papers: DataFrame) -> DataFrame:
    """``(paper, source, distance)``: all that each of ``papers(id)`` cites, directly or through others.

    Each round follows the citations of what the last one found. Only new sources go on, so loops end.
    """
    spark = edges.sparkSession
    edges = materialize(edges.where("src != dst"))
    newest = materialize(papers.where("id is not null").distinct().select(F.col("id").alias("paper"), F.col("id").alias("source"),
                                                                          F.lit(0).alias("distance")))
    parts = [newest]
    while not newest.isEmpty():
        cited = newest.withColumnRenamed("source", "src").join(edges, "src").select("paper", F.col("dst").alias("source")).distinct()
        seen = parts[0]
        for part in parts[1:]:
            seen = seen.unionByName(part)
        newest = materialize(cited.where("source is not null").join(seen, ["paper", "source"], "left_anti").withColumn("distance", F.lit(len(parts))))
        parts.append(newest)
    found = materialize(seen.unionByName(newest).where("distance > 0") if len(parts) > 1 else newest)
    for done in (edges, *parts):
        release(spark, done)
    return found


def citation_lineage(spark: SparkSession, root: str) -> DataFrame:
    """Everything that the papers of the lookup list build on, with the fewest citations that lead there."""
    return lineage(citation_edges(spark, root), paper_queries(spark, root).select(F.col("paper").alias("id")))


CITATION_LINEAGE_SQL = f"""
WITH RECURSIVE edges AS ({CITATION_EDGES_SQL}),
steps AS (
  SELECT DISTINCT paper, paper AS source, 0 AS distance FROM paper_queries WHERE paper IS NOT NULL
  UNION SELECT s.paper, e.dst, s.distance + 1 FROM steps s JOIN edges e ON e.src = s.source WHERE s.distance < 40)
SELECT paper, source, min(distance) AS distance FROM steps WHERE source <> paper GROUP BY paper, source
"""
