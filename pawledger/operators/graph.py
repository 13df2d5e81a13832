"""Graph algorithms as iterative joins. Each iteration is written to shared scratch storage to truncate lineage."""

from __future__ import annotations

import math
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pawledger.operators.groups import stack
from pawledger.operators.skew import PrepartitionedTable, hot_key_join, measured_join
from pawledger.storage import materialize, new_scratch_path

ROWS_PER_PARTITION = 2_000_000

# Repartitioning the hubs costs about as much as this many search iterations.
STEPS_BETWEEN_PRUNING = 6


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each connected ``node`` with its ``component`` (the smallest node in it) and the ``component_size``.

    ``edges`` has two columns of the same type. Each iteration assigns every node to the minimum of itself and its
    neighbours, then contracts the graph to those groups. This collapses stars and cliques in one iteration. If an
    iteration fails to halve the edge count, the next compares nodes by hash instead (randomised contraction; see
    Bögeholz, Brand and Todor, 2020), so even a long path needs only a logarithmic number of iterations. The edges
    of a high-degree node and the nodes of a very large group are spread across many tasks to avoid skew.
    """
    edges_df = _deduplicate_edges(edges.toDF("one", "other"))
    group_mappings = []
    edge_counts = [math.inf, edges_df.count()]
    while not group_mappings or edge_counts[-1]:
        groups_df = _assign_contraction_groups(
            edges_df,
            seed=(
                None if 2 * edge_counts[-1] <= edge_counts[-2] else len(group_mappings)
            ),
        )
        group_mappings.append(groups_df.drop("degree"))
        edges_df = _deduplicate_edges(_contract_edges(edges_df, groups_df))
        edge_counts.append(edges_df.count())
    final_groups_df = materialize(
        reduce(_compose_group_mappings, reversed(group_mappings)), "components"
    )
    components_df = final_groups_df.groupBy("group").agg(
        F.min("node").alias("component"), F.count("*").alias("component_size")
    )
    return measured_join(
        final_groups_df, components_df, ["group"], size="component_size"
    ).drop("group")


def find_nearest_sources(hubs_df: DataFrame, sources_df: DataFrame) -> DataFrame:
    """Return each reachable ``node`` with its nearest ``source`` and the ``distance``. Ties go to the smallest source.

    This is a multi-source breadth-first search. ``hubs_df`` has the columns node, hub and side; nodes on opposite
    sides of a hub are neighbours. Sources propagate through hubs, so the node pairs of a large hub are never
    enumerated. The hubs are partitioned once, and again only after half of their nodes have been visited, so each
    iteration shuffles only its frontier.
    """
    spark = hubs_df.sparkSession
    scratch_path = new_scratch_path(hubs_df.sparkSession, "rings")

    def checkpoint_frontier(df: DataFrame, distance: int) -> tuple[DataFrame, int]:
        df.write.parquet(f"{scratch_path}/distance={distance}")
        stored_df = spark.read.schema(df.schema).parquet(
            f"{scratch_path}/distance={distance}"
        )
        return stored_df, stored_df.count()

    frontier_df, frontier_size = checkpoint_frontier(
        sources_df.toDF("node").distinct().withColumn("source", F.col("node")), 0
    )
    index = _HubIndex(hubs_df.toDF("node", "hub", "side"))
    previous_df = frontier_df
    visited_since_pruning = 0
    for distance in count(1):
        if not frontier_size:
            break
        # Neighbours of a frontier are in the previous, current or next one, so older frontiers need not be excluded.
        next_frontier_df = index.neighbours(frontier_df).join(
            stack(previous_df, frontier_df), "node", "left_anti"
        )
        previous_df = frontier_df
        visited_since_pruning = visited_since_pruning + frontier_size
        frontier_df, frontier_size = checkpoint_frontier(next_frontier_df, distance)
        if (
            frontier_size
            and distance % STEPS_BETWEEN_PRUNING == 0
            and 2 * visited_since_pruning > index.nodes
        ):
            visited_df = (
                spark.read.schema(frontier_df.schema)
                .parquet(scratch_path)
                .filter(F.col("distance") < distance)
            )
            index = _HubIndex(index.released().join(visited_df, "node", "left_anti"))
            visited_since_pruning = 0
    index.released()
    return spark.read.schema(f"{frontier_df.schema.toDDL()}, distance int").parquet(
        scratch_path
    )


class _HubIndex:
    """Materialized hubs, cached twice: partitioned by node and by hub. Lost partitions are reloaded from storage."""

    def __init__(self, hubs_df: DataFrame) -> None:
        self.stored = materialize(hubs_df, "hubs")
        self.nodes, row_count = self.stored.agg(
            F.approx_count_distinct("node"), F.count("*")
        ).first()
        num_partitions = max(
            hubs_df.sparkSession.sparkContext.defaultParallelism,
            row_count // ROWS_PER_PARTITION,
        )
        self.by_node, self.by_hub = (
            PrepartitionedTable(self.stored, key, num_partitions)
            for key in ("node", "hub")
        )

    def neighbours(self, frontier_df: DataFrame) -> DataFrame:
        """Return each neighbour of the frontier with the smallest source that reaches it."""
        min_source = F.min("source").alias("source")
        hub_sources_df = (
            self.by_node.join(frontier_df)
            .groupBy("hub", F.col("side").alias("from_side"))
            .agg(min_source)
        )
        return (
            self.by_hub.join(hub_sources_df)
            .filter("side != from_side")
            .groupBy("node")
            .agg(min_source)
        )

    def released(self) -> DataFrame:
        """Unpersist both cached copies and return the materialized hubs."""
        for table in (self.by_node, self.by_hub):
            table.rows.unpersist()
        return self.stored


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    canonical_df = edges.filter(F.col("one") != F.col("other")).select(
        F.least("one", "other").alias("one"), F.greatest("one", "other").alias("other")
    )
    return materialize(canonical_df.distinct(), "links")


def _assign_contraction_groups(edges: DataFrame, seed: int | None) -> DataFrame:
    """Return each ``node`` with its ``degree`` and ``group``, chosen by seeded hash, or by value if ``seed`` is None."""
    group = F.min("one").alias("group")
    if seed is not None:
        one_hash, other_hash = (
            F.xxhash64(endpoint, F.lit(seed)) for endpoint in ("one", "other")
        )
        min_hash_endpoint = F.when(one_hash <= other_hash, F.col("one")).otherwise(
            F.col("other")
        )
        group = F.min_by(min_hash_endpoint, F.least(one_hash, other_hash)).alias(
            "group"
        )
    endpoints_df = edges.withColumn("node", F.explode(F.array("one", "other")))
    return materialize(
        endpoints_df.groupBy("node").agg(group, F.count("*").alias("degree")), "groups"
    )


def _contract_edges(edges: DataFrame, groups_df: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with their groups."""
    for endpoint in ("one", "other"):
        mapping_df = groups_df.select(F.col("node").alias(endpoint), "group")
        joined_df = hot_key_join(
            edges, mapping_df, [endpoint], sizes=groups_df.select("node", "degree")
        )
        edges = joined_df.withColumn(endpoint, F.col("group")).drop("group")
    return edges


def _compose_group_mappings(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """Map the groups of an earlier iteration to their final groups from later iterations."""
    joined_df = hot_key_join(
        earlier, later.toDF("group", "final_group"), ["group"], "left"
    )
    return joined_df.select("node", F.coalesce("final_group", "group").alias("group"))
