"""strata: nested documents and graph analytics as Spark DataFrame jobs.

Three areas of work, each a set of ``DataFrame -> DataFrame`` operators plus
jobs that read whole tables:

* university registry: flat tables become nested document collections, which
  are then queried (rosters, class sizes, relational division, top-k);
* citation graph: records become a distinct directed graph, a sparse
  transition matrix and SimRank similarity scores;
* developer network: label propagation, minimum-label propagation, connected
  components, membership diffusion and modularity scoring.

Subpackages: ``sources`` (readers and writers), ``functions`` (column
expressions), ``operators`` (reusable relational, matrix and graph steps),
``plans`` (whole jobs over a folder of tables) and ``streaming``.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
