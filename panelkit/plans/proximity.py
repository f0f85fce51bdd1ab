"""The country proximity graph and its analyses.

Edges are ordered pairs of countries whose latest centroids lie under a
threshold apart, found with the spatial cell join (no cross join). The graph
jobs (hops, PageRank, neighbourhoods) run as iterated joins on the stored edge
table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.functions.measures import per_capita
from panelkit.operators.graph import edge_weights, pagerank, shortest_hops
from panelkit.operators.joins import distance_join
from panelkit.operators.ranking import top_k
from panelkit.plans.cases import latest_rows
from panelkit.plans.panel import panel
from panelkit.session import workspace

DEFAULT_COUNTRY = "New Valdoria"


def snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_rows(panel(spark, data_dir))


def build_country_edges(latest: DataFrame, max_km: float = 700) -> DataFrame:
    """Ordered country pairs with ``1 <= whole km < max_km`` between latest centroids."""
    return distance_join(
        latest, "Country", "Lat", "Long", max_km, out=("Country1", "Country2", "Distance")
    )


def country_edges(spark: SparkSession, data_dir: str, max_km: float = 700) -> DataFrame:
    """Build the proximity graph and store it as the newest edge table."""
    built = build_country_edges(snapshot(spark, data_dir), max_km)
    return workspace(spark).store(built, "country_edges", scope=f"{data_dir}|{max_km}")


def edges(spark: SparkSession, data_dir: str, max_km: float = 700) -> DataFrame:
    """The stored edge table of this session, built on first use."""
    stored = workspace(spark).current("country_edges", scope=f"{data_dir}|{max_km}")
    return stored if stored is not None else country_edges(spark, data_dir, max_km)


def _graph(spark: SparkSession, data_dir: str) -> DataFrame:
    return edges(spark, data_dir).select(F.col("Country1").alias("src"), F.col("Country2").alias("dst"))


def _landmarks(spark: SparkSession, names: list[str]) -> DataFrame:
    return spark.createDataFrame([(n,) for n in names], "landmark string")


def per_thousand_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshot(spark, data_dir).select(
        "Country", per_capita("Confirmed", "Population").alias("NumInfectionsPer1000")
    )


def nearby_countries(spark: SparkSession, data_dir: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """One country's neighbours in the proximity graph, nearest first."""
    return (
        edges(spark, data_dir)
        .where(F.col("Country1") == country)
        .select(F.col("Country2").alias("Country"), "Distance")
        .orderBy("Distance", "Country")
    )


def k_hop_neighbors(
    spark: SparkSession, data_dir: str, landmark: str = DEFAULT_COUNTRY, k: int = 2
) -> DataFrame:
    """Countries that reach the landmark in at most k edges, with the least such number."""
    hops = shortest_hops(_graph(spark, data_dir), _landmarks(spark, [landmark]), max_hops=k)
    return hops.select(F.col("vertex").alias("Country"), F.col("hops").cast("int").alias("hops"))


def neighborhood_exposure(
    spark: SparkSession, data_dir: str, landmark: str = DEFAULT_COUNTRY, max_hops: int = 2
) -> DataFrame:
    """Infections per 1,000 in the countries within ``max_hops`` of a landmark."""
    near = k_hop_neighbors(spark, data_dir, landmark, max_hops)
    return near.join(per_thousand_by_country(spark, data_dir), "Country", "left").select(
        "Country", "hops", "NumInfectionsPer1000"
    )


def hops_to_landmarks(
    spark: SparkSession, data_dir: str, landmarks: list[str] | None = None
) -> DataFrame:
    """Least hops from every country to each landmark it can reach."""
    hops = shortest_hops(_graph(spark, data_dir), _landmarks(spark, landmarks or [DEFAULT_COUNTRY]))
    return hops.select(
        F.col("vertex").alias("Country"), "landmark", F.col("hops").cast("int").alias("hops")
    )


def all_pairs_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hop distance between every ordered pair of connected countries.

    A breadth-first search from every vertex at once; its size is the number
    of connected pairs, which is the size of the answer.
    """
    g = _graph(spark, data_dir)
    everyone = g.select(F.col("src").alias("landmark")).distinct()
    hops = shortest_hops(g, everyone)
    return hops.where(F.col("vertex") != F.col("landmark")).select(
        F.col("vertex").alias("src"), F.col("landmark").alias("dst"), F.col("hops").cast("int").alias("hops")
    )


def _two_hop(spark: SparkSession, data_dir: str) -> DataFrame:
    """(Country, other, hops) for every other vertex at one or two hops."""
    g = _graph(spark, data_dir)
    everyone = g.select(F.col("src").alias("landmark")).distinct()
    return (
        shortest_hops(g, everyone, max_hops=2)
        .where(F.col("hops") > 0)
        .select(F.col("vertex").alias("Country"), F.col("landmark").alias("other"), "hops")
    )


def two_hop_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country: other countries at exactly one hop and at one or two hops."""
    return _two_hop(spark, data_dir).groupBy("Country").agg(
        F.count(F.when(F.col("hops") == 1, 1)).alias("within1"),
        F.count(F.lit(1)).alias("within2"),
    )


def exposure_all_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country: size and mean / max infection level of its two-hop neighbourhood."""
    level = per_thousand_by_country(spark, data_dir).select(
        F.col("Country").alias("other"), "NumInfectionsPer1000"
    )
    return (
        _two_hop(spark, data_dir)
        .join(level, "other", "left")
        .groupBy("Country")
        .agg(
            F.count(F.lit(1)).alias("n_neighbours"),
            F.avg("NumInfectionsPer1000").alias("mean_per_1000"),
            F.max("NumInfectionsPer1000").alias("max_per_1000"),
        )
    )


def country_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of every country in the proximity graph, stored for reuse in the session."""
    return workspace(spark).store(pagerank(_graph(spark, data_dir)), "country_pagerank", scope=data_dir)


def _ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    stored = workspace(spark).current("country_pagerank", scope=data_dir)
    return stored if stored is not None else country_pagerank(spark, data_dir)


def country_centrality(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most central countries by PageRank."""
    ranked = top_k(_ranks(spark, data_dir), [F.col("pagerank").desc(), F.col("id").asc()], k, "position")
    return ranked.select("position", "id", "pagerank")


def country_edge_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transition weight 1 / outdegree of every edge."""
    return edge_weights(_graph(spark, data_dir))


def proximity_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Degree and nearest neighbour of every country of the snapshot, isolated ones included."""
    stats = edges(spark, data_dir).groupBy(F.col("Country1").alias("Country")).agg(
        F.count(F.lit(1)).alias("degree"),
        F.min(F.struct("Distance", "Country2")).alias("_near"),
    )
    return (
        snapshot(spark, data_dir)
        .select("Country")
        .join(stats, "Country", "left")
        .select(
            "Country",
            F.coalesce(F.col("degree"), F.lit(0)).cast("bigint").alias("degree"),
            F.col("_near.Distance").alias("nearest"),
            F.col("_near.Country2").alias("nearest_country"),
        )
    )


def edge_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every edge with both end countries' latest Confirmed and Population."""
    snap = snapshot(spark, data_dir).select("Country", "Confirmed", "Population")
    end1 = snap.select(F.col("Country").alias("Country1"), F.col("Confirmed").alias("Confirmed1"),
                       F.col("Population").alias("Population1"))
    end2 = snap.select(F.col("Country").alias("Country2"), F.col("Confirmed").alias("Confirmed2"),
                       F.col("Population").alias("Population2"))
    return (
        edges(spark, data_dir)
        .join(end1, "Country1", "left")
        .join(end2, "Country2", "left")
        .select("Country1", "Country2", "Distance", "Confirmed1", "Population1", "Confirmed2", "Population2")
    )
