"""Graph algorithms over users connected by a shared attribute.

The input is a membership table of ``user_id`` and ``link``: users with the same link are connected.
User pairs are never enumerated, so a link shared by millions costs one row per member. Each
iteration is materialized to shared storage, which truncates lineage and survives executor loss.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipewatch.operators.skew import skew_join
from swipewatch.sources.scratch import materialize, new_scratch_path


def _get_shared_memberships(memberships: DataFrame) -> DataFrame:
    """Return distinct memberships of multi-user links, with the minimum user id as ``least_user``."""
    shared_links_df = (
        memberships.groupBy("link")
        .agg(
            F.min("user_id").alias("least_user"),
            F.max("user_id").alias("greatest_user"),
        )
        .filter(F.col("least_user") != F.col("greatest_user"))
        .drop("greatest_user")
    )
    return skew_join(
        memberships.select("user_id", "link"), shared_links_df, ["link"], "inner"
    ).distinct()


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Repoint edges, each from a ``child`` to a smaller ``parent`` id, at still smaller user ids."""
    parent = F.col("parent")
    min_parent = F.col("least")
    min_parent_agg = F.min("parent").alias("least")

    grandparents_df = (
        edges.groupBy("child").agg(min_parent_agg).withColumnRenamed("child", "parent")
    )
    large_star_df = skew_join(edges, grandparents_df, ["parent"]).select(
        "child", F.coalesce(min_parent, parent).alias("parent")
    )
    # Small-star step: attach each child and its other parents to its minimum parent.
    small_star_df = skew_join(
        large_star_df, large_star_df.groupBy("child").agg(min_parent_agg), ["child"]
    ).select(
        F.when(parent == min_parent, F.col("child")).otherwise(parent).alias("child"),
        min_parent.alias("parent"),
    )
    return small_star_df.distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child has exactly one parent and is not itself a parent."""
    endpoints_df = edges.select(
        F.posexplode(F.array("parent", "child")).alias("is_child", "user_id")
    )
    degrees_df = endpoints_df.groupBy("user_id").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("n")
    )
    return degrees_df.filter((F.col("is_child") == 1) & (F.col("n") > 1)).isEmpty()


def connected_components(memberships: DataFrame) -> DataFrame:
    """Label each linked user with its ``component`` (the minimum user id in it) and its ``size``.

    Implements the alternating large-star and small-star algorithm of Kiveris et al., "Connected
    Components in MapReduce and Beyond" (2014). The number of iterations grows logarithmically with
    path length.
    """
    edges = materialize(
        _get_shared_memberships(memberships)
        .filter(F.col("user_id") != F.col("least_user"))
        .select(F.col("user_id").alias("child"), F.col("least_user").alias("parent"))
    )
    while not _is_star_forest(edges):
        edges = materialize(_contract_edges(edges))

    children_df = edges.select(
        F.col("child").alias("user_id"), F.col("parent").alias("component")
    )
    sizes_df = children_df.groupBy("component").agg((F.count("*") + 1).alias("size"))
    roots_df = sizes_df.withColumn("user_id", F.col("component"))
    return skew_join(children_df, sizes_df, ["component"], "inner").unionByName(
        roots_df
    )


def find_nearest_sources(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each user reachable from ``sources``, with ``hops`` and ``source_user_id``.

    Runs a breadth-first search until no new user is found. Ties go to the smallest source id. Each
    link is traversed once and its memberships are then pruned, so each iteration reads only the
    unexplored part of the graph.
    """
    spark = memberships.sparkSession
    levels_path = new_scratch_path(spark, "hops")
    unexplored_df = materialize(_get_shared_memberships(memberships).drop("least_user"))
    source_id = F.col("source_user_id")
    min_source_agg = F.min(source_id).alias("source_user_id")

    seeds_df = sources.select(
        "user_id", F.col("user_id").alias("source_user_id")
    ).distinct()
    frontier_df = materialize(seeds_df, f"{levels_path}/hops=0")
    for hops in count(1):
        if frontier_df.isEmpty():
            break
        frontier_links_df = (
            unexplored_df.join(frontier_df, "user_id")
            .groupBy("link")
            .agg(min_source_agg)
        )
        labeled_df = materialize(skew_join(unexplored_df, frontier_links_df, ["link"]))
        reached_df = (
            labeled_df.filter(source_id.isNotNull())
            .groupBy("user_id")
            .agg(min_source_agg)
        )
        # Users from earlier levels have no links left, so only the frontier can be revisited.
        frontier_df = materialize(
            reached_df.join(frontier_df, "user_id", "anti"),
            f"{levels_path}/hops={hops}",
        )
        unexplored_df = labeled_df.filter(source_id.isNull()).drop("source_user_id")

    visited_df = spark.read.schema(
        "user_id string, source_user_id string, hops int"
    ).parquet(levels_path)
    return visited_df.select("user_id", "hops", "source_user_id")
