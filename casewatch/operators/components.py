"""Connected components by randomised contraction.

Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020): each node's
representative is the minimum of itself and its neighbours in a pseudo-random order, and nodes with
the same representative are merged. Each iteration removes a constant fraction of the nodes and never
adds an edge, so a chain of any length converges in O(log n) iterations over shrinking tables.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewatch.operators.joins import look_up
from casewatch.session import materialize, staging


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (`node`, `component`, `size`) for each node with a neighbour, given undirected edges (`a`, `b`).

    A component is identified by its smallest node.
    """
    with staging(edges.sparkSession) as stage:
        edges = stage(_normalize_edges(edges))
        mappings = []
        while not mappings or not edges.isEmpty():
            mappings.append(stage(_select_representatives(edges, len(mappings))))
            edges = stage(_contract_edges(edges, mappings[-1]))

        representatives = mappings.pop()
        for mapping in reversed(mappings):
            representatives = _compose_mappings(mapping, representatives)
        representatives = stage(representatives)
        components = representatives.groupBy("leader").agg(
            F.min("node").alias("component"), F.count("*").alias("size")
        )
        return materialize(
            look_up(representatives, components, "leader").select(
                "node", "component", "size"
            )
        )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = [F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")]
    return edges.filter(F.col("a") != F.col("b")).select(*endpoints).distinct()


def _select_representatives(edges: DataFrame, iteration: int) -> DataFrame:
    """Map nodes to representatives. Iteration 0 uses natural order, collapsing a star centred on its smallest node."""

    def build_candidate(endpoint: str):
        priority = F.xxhash64(endpoint, F.lit(iteration)) if iteration else F.lit(0)
        return F.struct(priority.alias("lot"), F.col(endpoint).alias("node"))

    return (
        edges.select(
            F.explode(F.array("a", "b")).alias("node"),
            F.least(build_candidate("a"), build_candidate("b")).alias("pick"),
        )
        .groupBy("node")
        .agg(F.min("pick")["node"].alias("leader"))
    )


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    """Replace each edge's endpoints with their representatives, dropping self-loops and duplicates."""
    joined = edges
    for endpoint in ("a", "b"):
        joined = look_up(
            joined,
            representatives.toDF(endpoint, f"{endpoint}_leader"),
            endpoint,
            sampled=edges,
        )
    return _normalize_edges(
        joined.select(F.col("a_leader").alias("a"), F.col("b_leader").alias("b"))
    )


def _compose_mappings(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Map the nodes of an earlier iteration to their final representatives."""
    final_mapping = later.select(
        F.col("node").alias("leader"), F.col("leader").alias("final")
    )
    return look_up(earlier, final_mapping, "leader", "left").select(
        "node", F.coalesce("final", "leader").alias("leader")
    )
