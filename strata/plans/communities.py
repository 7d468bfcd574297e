"""Communities of the undirected developer network ``social_edges(src, dst)``.

Every edge row counts: repeated rows, reversed repeats and self-loops all
stay, as the degree and modularity definitions require. Neighbour multisets
come from ``arcs`` (both directions of every row). Iterative algorithms run a
fixed number of synchronous rounds, each a join of arcs with the previous
labels and a two-phase aggregation, checkpointed every round.

Jobs take ``(spark, root)`` with ``root`` a folder holding
``social_edges.parquet``; ``*_SQL`` constants state the same results in
DuckDB SQL (iterations unrolled) for the tests.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.columns import normalize_vector, same_label, seeded_vector
from strata.operators import graph
from strata.operators.iterate import materialize, materialize_by, release, run_rounds
from strata.sources import edges as edge_io
from strata.sources.schemas import EDGE
from strata.sources.tables import read_table, table_path

LOG = logging.getLogger(__name__)

LPA_ROUNDS = 5
MIN_LABEL_ROUNDS = 5
DIFFUSION_ROUNDS = 10
DIFFUSION_K = 5
DIFFUSION_SEED = 42


def social_edges(spark: SparkSession, root: str) -> DataFrame:
    """The developer edge list with its declared schema; a NULL id fails the job."""
    return edge_io.reject_null_ids(read_table(spark, table_path(root, "social_edges"), EDGE))


# ---------------------------------------------------------------------------
# Algorithms over DataFrames
# ---------------------------------------------------------------------------

def initial_labels(edges: DataFrame) -> DataFrame:
    """Every vertex labelled with its own id."""
    return graph.vertices(edges).select("id", F.col("id").alias("label"))


def count_changes(before: DataFrame, after: DataFrame) -> int:
    """Number of vertices whose label differs between two labelings."""
    old = before.select("id", F.col("label").alias("_old"))
    return after.join(old, "id").where(F.col("label") != F.col("_old")).count()


def label_propagation(edges: DataFrame, rounds: int = LPA_ROUNDS,
                      trace: bool = False) -> tuple[DataFrame, list[int]]:
    """Synchronous majority label propagation.

    Each round every vertex takes the label most frequent among its
    neighbours' previous labels (each arc counted), ties to the smallest
    label. Its own label counts only through self-loops. Runs exactly
    ``rounds`` rounds; with ``trace`` the number of changed vertices per round
    is returned too.
    """
    arcs = materialize(graph.arcs(edges))

    def step(labels: DataFrame, _r: int) -> DataFrame:
        votes = (graph.messages(arcs, labels, "label")
                 .groupBy("id", "msg").agg(F.count(F.lit(1)).alias("votes")))
        best = votes.groupBy("id").agg(F.max(F.struct(F.col("votes"), (-F.col("msg")).alias("neg"))).alias("b"))
        return best.select("id", (-F.col("b.neg")).alias("label"))

    measure = count_changes if trace else None
    labels, changes = run_rounds(initial_labels(edges), step, rounds, measure=measure)
    release(edges.sparkSession, arcs)
    return labels, changes


def min_label_propagation(edges: DataFrame, rounds: int = MIN_LABEL_ROUNDS) -> DataFrame:
    """Each vertex takes the minimum of its own and its neighbours' labels, ``rounds`` times.

    After r rounds a vertex holds the smallest id within r undirected hops.
    The own label joins the neighbours' as one more message, so a round is a
    single join and one map-side-combined ``min``.
    """
    arcs = materialize(graph.arcs(edges))

    def step(labels: DataFrame, _r: int) -> DataFrame:
        own = labels.select("id", F.col("label").alias("msg"))
        heard = graph.messages(arcs, labels, "label")
        return heard.unionByName(own).groupBy("id").agg(F.min("msg").alias("label"))

    labels, _ = run_rounds(initial_labels(edges), step, rounds)
    release(edges.sparkSession, arcs)
    return labels


def _star_parents(links: DataFrame) -> DataFrame:
    """Per vertex that is the larger end of a link, its smallest linked vertex: ``(id, m)``."""
    return links.groupBy(F.col("hi").alias("id")).agg(F.min("lo").alias("m"))


def _large_star(links: DataFrame, parents: DataFrame) -> DataFrame:
    """Link every vertex to the smallest neighbour of each smaller neighbour.

    For a link ``hi > lo`` the smallest vertex around ``lo`` (itself
    included) is ``m(lo)``; the link is replaced by ``(hi, m(lo))``. ``parents``
    are the stored minima: late rounds link nearly everything to one vertex, and
    Spark splits its rows only if no aggregation stands between shuffle and join.
    """
    return (links.join(parents.withColumnRenamed("id", "lo"), "lo", "left")
            .select("hi", F.coalesce(F.col("m"), F.col("lo")).alias("lo"))
            .distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Hang every vertex and its smaller neighbours on the smallest of them.

    With ``m(hi)`` the smallest neighbour below ``hi``, each link ``(hi, lo)``
    becomes ``(lo, m(hi))`` (dropped when ``lo`` is ``m(hi)``), and ``hi``
    links to ``m(hi)``. Both come from the one joined row, so the minima are
    aggregated once; the repeats of ``(hi, m(hi))`` are combined map-side by
    the ``distinct``, since the join already grouped the rows by ``hi``.
    """
    parents = _star_parents(links).withColumnRenamed("id", "hi")
    moved = F.struct(F.col("lo").alias("hi"), F.col("m").alias("lo"))
    hung = F.struct(F.col("hi"), F.col("m").alias("lo"))
    return (links.join(parents, "hi")
            .select(F.explode(F.array(moved, hung)).alias("e"))
            .select("e.hi", "e.lo").where(F.col("hi") != F.col("lo"))
            .distinct())


def _unsettled(links: DataFrame) -> bool:
    """Whether ``links`` is not yet a forest of stars, each hung on its smallest vertex.

    Settled means: every vertex has at most one smaller link partner, and a
    vertex that others hang on hangs on nobody.
    """
    ends = (links.select(F.col("hi").alias("id"), F.lit(1).alias("up"))
            .unionByName(links.select(F.col("lo").alias("id"), F.lit(0).alias("up"))))
    per_vertex = ends.groupBy("id").agg(F.sum("up").alias("ups"), F.count(F.lit(1)).alias("ends"))
    return per_vertex.where((F.col("ups") > 1) | ((F.col("ups") == 1) & (F.col("ends") > 1))).limit(1).count() > 0


def components(edges: DataFrame, max_rounds: int = 1_000) -> tuple[DataFrame, int]:
    """Connected components, each labelled by its smallest id, by star contraction.

    Alternates the large-star and small-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (SoCC 2014), over the
    distinct links ``(hi, lo)`` with ``hi > lo``, until the links form
    stars hung on each component's smallest vertex. The number of rounds is
    at most O(log^2 n) for n vertices, whatever the diameter, so long chains
    settle in a few dozen rounds rather than one round per hop. Every step is
    a two-phase ``min`` aggregation, one equi-join and a ``distinct`` over
    link rows; no vertex's neighbours are ever gathered into one row.
    Vertices with only self-loops are their own component. Returns the
    labels and the number of rounds run.
    """
    spark = edges.sparkSession
    links = materialize(edges.where(F.col("src") != F.col("dst"))
                        .select(F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo"))
                        .distinct())
    rounds = 0
    while _unsettled(links):
        if rounds == max_rounds:
            raise RuntimeError(f"components did not settle within {max_rounds} rounds")
        rounds += 1
        parents = materialize(_star_parents(links))
        large = materialize(_large_star(links, parents))
        release(spark, parents)
        release(spark, links)
        links = materialize(_small_star(large))
        release(spark, large)
    hung = links.select(F.col("hi").alias("id"), F.col("lo").alias("label"))
    labels = (graph.vertices(edges).join(hung, "id", "left")
              .select("id", F.coalesce(F.col("label"), F.col("id")).alias("label")))
    return labels, rounds


def min_label_components(edges: DataFrame, max_rounds: int = 100_000) -> tuple[DataFrame, int]:
    """Connected components by minimum-label propagation run to its fixed point.

    Only vertices whose label dropped in the previous round send messages,
    so late rounds touch only the still-moving frontier. The number of rounds
    is the largest component diameter (plus the round that sees no change),
    which makes this the check for ``min_label_propagation`` rather than the
    way to label components of long chains. Returns the labels and the
    number of rounds run.
    """
    arcs = materialize(graph.arcs(edges))
    state = materialize(initial_labels(edges).withColumn("moved", F.lit(True)))
    for r in range(1, max_rounds + 1):
        frontier = state.where("moved").select("id", "label")
        best = graph.messages(arcs, frontier, "label").groupBy("id").agg(F.min("msg").alias("msg"))
        nxt = materialize(
            state.join(best, "id", "left").select(
                "id",
                F.least(F.col("label"), F.coalesce(F.col("msg"), F.col("label"))).alias("label"),
                F.coalesce(F.col("msg") < F.col("label"), F.lit(False)).alias("moved")))
        release(state.sparkSession, state)
        state = nxt
        if state.where("moved").limit(1).count() == 0:
            release(state.sparkSession, arcs)
            return state.select("id", "label"), r
    raise RuntimeError(f"components did not settle within {max_rounds} rounds")


def membership_diffusion_vectors(edges: DataFrame, k: int = DIFFUSION_K, seed: int = DIFFUSION_SEED,
                                 rounds: int = DIFFUSION_ROUNDS) -> DataFrame:
    """Soft memberships diffused over the network.

    Start: ``k`` seeded uniform weights per vertex, not normalised. Each
    round a vertex's vector becomes the element-wise sum of its neighbours'
    previous vectors (each arc counted), divided by its component sum when
    that sum is positive.
    """
    arcs = materialize_by(graph.arcs(edges), "src")
    start = graph.vertices(edges).select("id", seeded_vector(seed, F.col("id"), k).alias("membership"))

    def step(state: DataFrame, _r: int) -> DataFrame:
        heard = graph.messages(arcs, state, "membership")
        summed = heard.groupBy("id").agg(
            F.array(*[F.sum(F.col("msg")[c]) for c in range(k)]).alias("total"))
        return summed.select("id", normalize_vector(F.col("total")).alias("membership"))

    state, _ = run_rounds(start, step, rounds, by="id")
    release(edges.sparkSession, arcs)
    return state


def community_sizes_of(labels: DataFrame) -> DataFrame:
    return labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))


def stats_of(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Per community: internal edge rows, degree sum and Newman's modularity term.

    One pass over the labelled edges: each row contributes one degree unit to
    the label of each end, and a row inside a community contributes two
    units of ``same`` to it, hence the halving. Communities without internal
    edges keep a row with 0.
    """
    tri = graph.label_triplets(edges, labels)
    per_end = tri.select(F.explode(F.array("src_label", "dst_label")).alias("label"),
                         same_label(F.col("src_label"), F.col("dst_label")).alias("same"))
    m = edges.agg(F.count(F.lit(1)).cast("double")).scalar()
    agg = per_end.groupBy("label").agg(
        (F.sum("same") / 2).cast("long").alias("internal_edges"),
        F.count(F.lit(1)).alias("degree_sum"))
    return agg.select("label", "internal_edges", "degree_sum",
                      (F.col("internal_edges") / m - F.pow(F.col("degree_sum") / (2 * m), 2)).alias("term"))


def modularity_of(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """One row: Newman's modularity and the variant that halves the internal-edge term.

    ``m`` is recovered as half the total degree, so the whole score is one
    aggregation over the per-community statistics.
    """
    stats = stats_of(edges, labels).select("label", "internal_edges", "degree_sum")
    tot = stats.agg(F.sum("internal_edges").cast("double").alias("l"),
                    (F.sum("degree_sum") / 2).cast("double").alias("m"),
                    F.sum(F.pow(F.col("degree_sum").cast("double"), 2)).alias("d2"))
    return tot.select(
        (F.col("l") / F.col("m") - F.col("d2") / (4 * F.col("m") * F.col("m"))).alias("newman"),
        (F.col("l") / (2 * F.col("m")) - F.col("d2") / (4 * F.col("m") * F.col("m"))).alias("half"))


# ---------------------------------------------------------------------------
# Jobs over a folder of tables
# ---------------------------------------------------------------------------

def lpa_labels(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    edges = social_edges(spark, root)
    labels, _ = label_propagation(edges)
    return edges, labels


def social_edge_load(spark: SparkSession, root: str) -> DataFrame:
    """Every edge row with weight 1.0; a missing id fails the load."""
    return edge_io.with_unit_weight(social_edges(spark, root))


SOCIAL_EDGE_LOAD_SQL = "SELECT src, dst, 1.0::DOUBLE AS weight FROM social_edges"


def developer_vertices(spark: SparkSession, root: str) -> DataFrame:
    return graph.vertices(social_edges(spark, root))


DEVELOPER_VERTICES_SQL = "SELECT src AS id FROM social_edges UNION SELECT dst FROM social_edges"


def developer_degrees(spark: SparkSession, root: str) -> DataFrame:
    return graph.degrees(social_edges(spark, root))


DEVELOPER_DEGREES_SQL = """
SELECT id, count(*) AS degree
FROM (SELECT src AS id FROM social_edges UNION ALL SELECT dst FROM social_edges) GROUP BY id
"""


def total_degree(spark: SparkSession, root: str) -> DataFrame:
    return social_edges(spark, root).agg(F.count(F.lit(1)).alias("edges")).select(
        "edges", (F.col("edges") * 2).alias("total_degree"))


TOTAL_DEGREE_SQL = "SELECT count(*) AS edges, 2 * count(*) AS total_degree FROM social_edges"


def label_propagation_communities(spark: SparkSession, root: str) -> DataFrame:
    """Five rounds of majority label propagation; one row per vertex."""
    return lpa_labels(spark, root)[1]


def label_propagation_round_changes(spark: SparkSession, root: str) -> DataFrame:
    """How many vertices change label in each of the five rounds."""
    _, changes = label_propagation(social_edges(spark, root), trace=True)
    schema = T.StructType([T.StructField("round", T.IntegerType()), T.StructField("changed", T.LongType())])
    return spark.createDataFrame([(i + 1, int(c)) for i, c in enumerate(changes)], schema)


def community_sizes(spark: SparkSession, root: str) -> DataFrame:
    return community_sizes_of(lpa_labels(spark, root)[1])


def largest_communities(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    sizes = community_sizes_of(lpa_labels(spark, root)[1])
    return sizes.orderBy(F.col("size").desc(), F.col("label").asc()).limit(k)


def distinct_community_count(spark: SparkSession, root: str) -> DataFrame:
    labels = lpa_labels(spark, root)[1]
    return labels.agg(F.countDistinct("label").alias("communities"))


def edge_label_triplets(spark: SparkSession, root: str) -> DataFrame:
    edges, labels = lpa_labels(spark, root)
    return graph.label_triplets(edges, labels)


def cross_community_edges(spark: SparkSession, root: str) -> DataFrame:
    edges, labels = lpa_labels(spark, root)
    return graph.label_triplets(edges, labels).where(F.col("src_label") != F.col("dst_label"))


def intra_community_edges(spark: SparkSession, root: str) -> DataFrame:
    edges, labels = lpa_labels(spark, root)
    tri = graph.label_triplets(edges, labels)
    return tri.agg(F.sum(same_label(F.col("src_label"), F.col("dst_label"))).cast("long").alias("intra_edges"))


def community_stats(spark: SparkSession, root: str) -> DataFrame:
    edges, labels = lpa_labels(spark, root)
    return stats_of(edges, labels)


def partition_modularity(spark: SparkSession, root: str) -> DataFrame:
    edges, labels = lpa_labels(spark, root)
    return modularity_of(edges, labels)


def community_members(spark: SparkSession, root: str, member: int = 1204) -> DataFrame:
    """Members of the community holding ``member``, each with its degree."""
    edges, labels = lpa_labels(spark, root)
    target = labels.where(F.col("id") == F.lit(member)).select("label")
    members = labels.join(target, "label", "left_semi").select("id")
    return members.join(graph.degrees(edges), "id").select("id", "degree")


def min_label_communities(spark: SparkSession, root: str) -> DataFrame:
    return min_label_propagation(social_edges(spark, root))


def min_label_modularity(spark: SparkSession, root: str) -> DataFrame:
    edges = social_edges(spark, root)
    return modularity_of(edges, min_label_propagation(edges))


def connected_components(spark: SparkSession, root: str) -> DataFrame:
    return components(social_edges(spark, root))[0]


def component_sizes(spark: SparkSession, root: str) -> DataFrame:
    return community_sizes_of(components(social_edges(spark, root))[0])


def membership_diffusion(spark: SparkSession, root: str) -> DataFrame:
    return membership_diffusion_vectors(social_edges(spark, root))


# ---------------------------------------------------------------------------
# Whole jobs from an edge-list file
# ---------------------------------------------------------------------------

@dataclass
class LpaReport:
    labels: DataFrame
    intra_edges: int
    written_to: str


@dataclass
class MinLabelReport:
    sizes: DataFrame
    newman: float
    half: float


def detect_communities_lpa(spark: SparkSession, edges_path: str, out_path: str,
                           fmt: str = "csv", header: bool = True,
                           rounds: int = LPA_ROUNDS) -> LpaReport:
    """Edge list -> label propagation -> intra-community edge count -> labels written as CSV."""
    edges = edge_io.read_edges(spark, edges_path, fmt, header)
    labels, _ = label_propagation(edges, rounds)
    tri = graph.label_triplets(edges, labels)
    intra = tri.agg(F.sum(same_label(F.col("src_label"), F.col("dst_label")))).first()[0] or 0
    LOG.info("%d edges lie inside communities", intra)
    edge_io.write_labels_csv(labels, out_path)
    return LpaReport(labels, int(intra), out_path)


def detect_communities_min_label(spark: SparkSession, edges_path: str, fmt: str = "csv",
                                 header: bool = False,
                                 rounds: int = MIN_LABEL_ROUNDS) -> MinLabelReport:
    """Edge list -> minimum-label propagation -> community sizes and modularity."""
    edges = edge_io.read_edges(spark, edges_path, fmt, header)
    labels = min_label_propagation(edges, rounds)
    score = modularity_of(edges, labels).first()
    LOG.info("modularity is %.6f (halved formula: %.6f)", score["newman"], score["half"])
    return MinLabelReport(community_sizes_of(labels), float(score["newman"]), float(score["half"]))


# ---------------------------------------------------------------------------
# The same results in DuckDB SQL, iterations unrolled
# ---------------------------------------------------------------------------

ARCS_CTE = "arcs AS (SELECT src AS s, dst AS d FROM social_edges UNION ALL SELECT dst, src FROM social_edges)"


def _lpa_ctes(rounds: int) -> str:
    parts = [ARCS_CTE, "l0 AS (SELECT DISTINCT s AS id, s AS label FROM arcs)"]
    for r in range(1, rounds + 1):
        parts.append(
            f"l{r} AS (SELECT id, label FROM ("
            f"SELECT a.d AS id, p.label, row_number() OVER (PARTITION BY a.d ORDER BY count(*) DESC, p.label) AS rn "
            f"FROM arcs a JOIN l{r - 1} p ON p.id = a.s GROUP BY a.d, p.label) WHERE rn = 1)")
    return ",\n".join(parts)


def _min_label_ctes(rounds: int) -> str:
    parts = [ARCS_CTE, "l0 AS (SELECT DISTINCT s AS id, s AS label FROM arcs)"]
    for r in range(1, rounds + 1):
        parts.append(
            f"l{r} AS (SELECT id, min(label) AS label FROM ("
            f"SELECT a.d AS id, p.label FROM arcs a JOIN l{r - 1} p ON p.id = a.s "
            f"UNION ALL SELECT id, label FROM l{r - 1}) GROUP BY id)")
    return ",\n".join(parts)


def _stats_ctes(labels: str) -> str:
    return f"""
tri AS (SELECT e.src, e.dst, a.label AS src_label, b.label AS dst_label
        FROM social_edges e JOIN {labels} a ON a.id = e.src JOIN {labels} b ON b.id = e.dst),
mm AS (SELECT count(*)::DOUBLE AS m FROM social_edges),
deg AS (SELECT label, count(*) AS d FROM (SELECT src_label AS label FROM tri UNION ALL SELECT dst_label FROM tri)
        GROUP BY label),
inside AS (SELECT src_label AS label, count(*) AS l FROM tri WHERE src_label = dst_label GROUP BY 1),
stats AS (SELECT deg.label, CAST(coalesce(inside.l, 0) AS BIGINT) AS internal_edges,
                 CAST(deg.d AS BIGINT) AS degree_sum
          FROM deg LEFT JOIN inside ON inside.label = deg.label)"""


LPA_CTES = _lpa_ctes(LPA_ROUNDS)
MIN_LABEL_CTES = _min_label_ctes(MIN_LABEL_ROUNDS)

LABEL_PROPAGATION_COMMUNITIES_SQL = f"WITH {LPA_CTES}\nSELECT id, label FROM l{LPA_ROUNDS}"

COMMUNITY_SIZES_SQL = f"WITH {LPA_CTES}\nSELECT label, count(*) AS size FROM l{LPA_ROUNDS} GROUP BY label"

LARGEST_COMMUNITIES_SQL = (f"WITH {LPA_CTES}\nSELECT label, count(*) AS size FROM l{LPA_ROUNDS} "
                           f"GROUP BY label ORDER BY size DESC, label LIMIT 10")

DISTINCT_COMMUNITY_COUNT_SQL = (f"WITH {LPA_CTES}\n"
                                f"SELECT count(DISTINCT label) AS communities FROM l{LPA_ROUNDS}")

EDGE_LABEL_TRIPLETS_SQL = f"""WITH {LPA_CTES},{_stats_ctes(f"l{LPA_ROUNDS}")}
SELECT src, dst, src_label, dst_label FROM tri"""

CROSS_COMMUNITY_EDGES_SQL = f"""WITH {LPA_CTES},{_stats_ctes(f"l{LPA_ROUNDS}")}
SELECT src, dst, src_label, dst_label FROM tri WHERE src_label <> dst_label"""

INTRA_COMMUNITY_EDGES_SQL = f"""WITH {LPA_CTES},{_stats_ctes(f"l{LPA_ROUNDS}")}
SELECT CAST(count(*) AS BIGINT) AS intra_edges FROM tri WHERE src_label = dst_label"""

COMMUNITY_STATS_SQL = f"""WITH {LPA_CTES},{_stats_ctes(f"l{LPA_ROUNDS}")}
SELECT label, internal_edges, degree_sum,
       internal_edges / m - pow(degree_sum / (2 * m), 2) AS term
FROM stats, mm"""

PARTITION_MODULARITY_SQL = f"""WITH {LPA_CTES},{_stats_ctes(f"l{LPA_ROUNDS}")}
SELECT sum(internal_edges / m - pow(degree_sum / (2 * m), 2)) AS newman,
       sum(internal_edges / (2 * m) - pow(degree_sum / (2 * m), 2)) AS half
FROM stats, mm"""

COMMUNITY_MEMBERS_SQL = f"""WITH {LPA_CTES}
SELECT l.id, d.degree FROM l{LPA_ROUNDS} l
JOIN (SELECT id, count(*) AS degree FROM (SELECT src AS id FROM social_edges UNION ALL
      SELECT dst FROM social_edges) GROUP BY id) d ON d.id = l.id
WHERE l.label IN (SELECT label FROM l{LPA_ROUNDS} WHERE id = 1204)"""

MIN_LABEL_COMMUNITIES_SQL = f"WITH {MIN_LABEL_CTES}\nSELECT id, label FROM l{MIN_LABEL_ROUNDS}"

MIN_LABEL_MODULARITY_SQL = f"""WITH {MIN_LABEL_CTES},{_stats_ctes(f"l{MIN_LABEL_ROUNDS}")}
SELECT sum(internal_edges / m - pow(degree_sum / (2 * m), 2)) AS newman,
       sum(internal_edges / (2 * m) - pow(degree_sum / (2 * m), 2)) AS half
FROM stats, mm"""

COMMUNITY_DETECTION_LPA_SQL = LABEL_PROPAGATION_COMMUNITIES_SQL

COMMUNITY_DETECTION_MIN_LABEL_SQL = (f"WITH {MIN_LABEL_CTES}\n"
                                     f"SELECT label, count(*) AS size FROM l{MIN_LABEL_ROUNDS} GROUP BY label")


def _diffusion_ctes(rounds: int, k: int, seed: int) -> str:
    start = ", ".join(
        f"CAST('0x' || substr(md5(concat_ws(':', {seed}, id, {c})), 1, 8) AS BIGINT) / 4294967296"
        for c in range(k))
    parts = [ARCS_CTE,
             f"v0 AS (SELECT id, [{start}] AS membership FROM (SELECT DISTINCT s AS id FROM arcs))"]
    for r in range(1, rounds + 1):
        sums = ", ".join(f"sum(p.membership[{c + 1}])" for c in range(k))
        parts.append(
            f"t{r} AS (SELECT a.d AS id, [{sums}] AS total FROM arcs a JOIN v{r - 1} p ON p.id = a.s GROUP BY a.d)")
        parts.append(
            f"v{r} AS (SELECT id, CASE WHEN list_sum(total) > 0 "
            f"THEN list_transform(total, lambda x: x / list_sum(total)) ELSE total END AS membership FROM t{r})")
    return ",\n".join(parts)


MEMBERSHIP_DIFFUSION_SQL = (f"WITH {_diffusion_ctes(DIFFUSION_ROUNDS, DIFFUSION_K, DIFFUSION_SEED)}\n"
                            f"SELECT id, membership FROM v{DIFFUSION_ROUNDS}")


def community_conductance(spark: SparkSession, root: str) -> DataFrame:
    """Per majority-label-propagation community: cut edges, volume and conductance.

    ``cut_edges`` counts edge rows with exactly one end inside (degree sum
    minus twice the internal rows); conductance is ``cut / min(volume,
    2m - volume)``, NULL when that minimum is 0 (a community holding every
    edge end). Lower is a better separated community.
    """
    edges, labels = lpa_labels(spark, root)
    stats = stats_of(edges, labels)
    total = edges.agg((F.count(F.lit(1)) * 2).alias("v")).scalar()
    cut = F.col("degree_sum") - 2 * F.col("internal_edges")
    smaller = F.least(F.col("degree_sum"), total - F.col("degree_sum"))
    return stats.select("label", cut.alias("cut_edges"), F.col("degree_sum").alias("volume"),
                        F.when(smaller > 0, cut / smaller).alias("conductance"))


COMMUNITY_CONDUCTANCE_SQL = f"""WITH {LPA_CTES},{_stats_ctes(f"l{LPA_ROUNDS}")}
SELECT label, degree_sum - 2 * internal_edges AS cut_edges, degree_sum AS volume,
       CASE WHEN least(degree_sum, 2 * m - degree_sum) > 0
            THEN (degree_sum - 2 * internal_edges) / least(degree_sum, 2 * m - degree_sum) END AS conductance
FROM stats, mm"""


def network_profile(edges: DataFrame) -> DataFrame:
    """One row: nodes, distinct links, density, triangles and transitivity.

    Each link points from its end with fewer links to the other, so that even a hub
    starts few of the two-link paths that a third link may close.
    """
    links = materialize(edges.where("src != dst").select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct())
    degrees = materialize(graph.degrees(links))
    ends = (links.join(degrees.toDF("src", "_s"), "src").join(degrees.toDF("dst", "_d"), "dst")
            .select(F.struct("_s", "src").alias("s"), F.struct(F.col("_d").alias("_s"), F.col("dst").alias("src")).alias("d")))
    pointed = materialize(ends.select(F.least("s", "d").src.alias("start"), F.greatest("s", "d").src.alias("src")))
    paths = pointed.join(pointed.withColumnRenamed("src", "dst"), "start").where("src < dst")
    counts = [graph.vertices(edges).agg(F.count("*").alias("nodes")), links.agg(F.count("*").alias("edges")),
              paths.join(links, ["src", "dst"], "left_semi").agg(F.count("*").alias("triangles")),
              degrees.agg(F.sum(F.expr("degree * (degree - 1) div 2")).alias("paths"))]
    row = counts[0]
    for count in counts[1:]:
        row = row.unionByName(count, allowMissingColumns=True)
    row = row.agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in row.columns))

    def ratio(part: str, whole: str) -> Column:
        return F.coalesce(F.try_divide(F.expr(part).cast("double"), F.expr(whole).cast("double")), F.lit(0.0))

    return row.select("nodes", "edges", ratio("2 * edges", "nodes * (nodes - 1)").alias("density"),
                      "triangles", ratio("3 * triangles", "paths").alias("transitivity"))


def developer_network_profile(spark: SparkSession, root: str) -> DataFrame:
    """Size, density and transitivity of the developer network."""
    return network_profile(social_edges(spark, root))


DEVELOPER_NETWORK_PROFILE_SQL = """
WITH links AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM social_edges WHERE src != dst),
degrees AS (SELECT id, count(*) AS d FROM (SELECT a AS id FROM links UNION ALL SELECT b FROM links) GROUP BY id),
counts AS (SELECT
  (SELECT count(*) FROM (SELECT src FROM social_edges UNION SELECT dst FROM social_edges)) AS nodes,
  (SELECT count(*) FROM links) AS edges,
  (SELECT count(*) FROM links x JOIN links y ON y.a = x.b JOIN links z ON z.a = x.a AND z.b = y.b) AS triangles,
  (SELECT sum(d * (d - 1) / 2) FROM degrees) AS paths)
SELECT nodes, edges, coalesce(2.0::DOUBLE * edges / nullif(nodes * (nodes - 1), 0), 0) AS density,
       triangles, coalesce(3.0::DOUBLE * triangles / nullif(paths, 0), 0) AS transitivity
FROM counts
"""
