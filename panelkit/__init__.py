"""panelkit: distributed analytics for entity-by-day panels on Spark.

Reshape and merge wide daily series, compute rates, rankings, daily changes
and rolling features, join places by distance, analyse the proximity graph
(hops, PageRank), and fit correlations, densities and regressions, all as
DataFrame operators that run on a Spark cluster.
"""

__version__ = "0.1.0"
