"""Clustering operations for fixed centres: assignment, a single k-means step, profiles and silhouette scores.

A cluster id is the index of its centre in the list. Centres are embedded in the query plan as
literals, so assignment is a projection and each summary is one aggregation with a row per centre.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    try_divide,
    var_pop,
    when,
)

from fitloom.execution import cached, run_concurrently
from fitloom.functions.literals import array_literal
from fitloom.functions.vectors import squared_distance_to_point
from fitloom.operators.cleaning import with_placeholder_rows
from fitloom.sources.tables import create_local_table

Centres = list[list[float]]


@dataclass(frozen=True)
class ClusterStats:
    """A cluster's row count, sum of squared distances to its centre, and mean (the centre itself if empty)."""

    members: int
    cost: float
    mean: list[float]


def assign(points: DataFrame, columns: Sequence[str], centres: Centres) -> DataFrame:
    """Add the nearest centre's index as ``cluster``, and its ``squared_distance``. Ties go to the lowest index."""
    distances = array(
        *(squared_distance_to_point(columns, centre) for centre in centres)
    ).cast("array<double>")
    min_distance = array_min("_distances")
    assignment = {
        "cluster": (array_position("_distances", min_distance) - 1).cast("int"),
        "squared_distance": min_distance,
    }
    return (
        points.withColumn("_distances", distances)
        .withColumns(assignment)
        .drop("_distances")
    )


def lookup_centre(cluster_id: Column, centres: Centres) -> Column:
    """Return the coordinates of the given cluster's centre."""
    return array_literal(centres, "array<double>")[cluster_id]


def cluster_totals(
    points: DataFrame, columns: Sequence[str], centres: Centres
) -> list[ClusterStats]:
    """Assign points and compute per-cluster statistics. The means are the centres for the next k-means iteration."""
    grouped = assign(points, columns, centres).groupBy("cluster")
    summary_df = grouped.agg(
        count("*"), F.sum("squared_distance"), array(*map(avg, columns))
    )
    stats_by_id = {
        cluster_id: ClusterStats(*totals)
        for cluster_id, *totals in summary_df.collect()
    }
    return [
        stats_by_id.get(cluster_id, ClusterStats(0, 0.0, centre))
        for cluster_id, centre in enumerate(centres)
    ]


def clustering_costs(
    points: DataFrame, columns: Sequence[str], candidates: Sequence[Centres]
) -> list[float]:
    """The within-cluster sum of squares under each set of centres."""
    with cached(points.select(*columns)) as features_df:

        def compute_cost(centres: Centres) -> float:
            return (
                assign(features_df, columns, centres)
                .agg(F.sum("squared_distance"))
                .first()[0]
                or 0.0
            )

        return run_concurrently(points.sparkSession, compute_cost, candidates)


def cluster_profile(
    assigned_df: DataFrame, centres: Centres, extra_aggs: Sequence[Column] = ()
) -> DataFrame:
    """Return ``members``, ``cost``, ``centre`` and any extra aggregates for each cluster, including empty ones."""
    aggs = [
        count("squared_distance").alias("members"),
        F.sum("squared_distance").alias("cost"),
    ]
    profile_df = (
        with_placeholder_rows(assigned_df, "cluster", range(len(centres)))
        .groupBy("cluster")
        .agg(*aggs, *extra_aggs)
    )
    return profile_df.fillna(0.0, "cost").withColumn(
        "centre", lookup_centre(col("cluster"), centres)
    )


def cluster_overlap(
    points: DataFrame,
    columns: Sequence[str],
    first_centres: Centres,
    second_centres: Centres,
) -> DataFrame:
    """Count the ``members`` shared by each pair of ``first`` and ``second`` clusters, including zero counts."""
    assigned_df = assign(
        assign(points, columns, first_centres).withColumnRenamed("cluster", "first"),
        columns,
        second_centres,
    )
    zero_counts = [
        (a, b, 0) for a in range(len(first_centres)) for b in range(len(second_centres))
    ]
    zero_counts_df = create_local_table(
        points.sparkSession, zero_counts, "first int, second int, members int"
    )
    pairs_df = zero_counts_df.union(assigned_df.select("first", "cluster", lit(1)))
    return pairs_df.groupBy("first", "second").agg(F.sum("members").alias("members"))


def silhouette_scores(
    points: DataFrame, columns: Sequence[str], centres: Centres
) -> DataFrame:
    """Return ``members`` and mean ``silhouette`` for each non-empty cluster, using squared Euclidean distance.

    A point's mean squared distance to a cluster's points equals its squared distance to the cluster
    mean plus the cluster variance. This gives the exact score in two passes, without pairwise comparisons.
    """
    assigned_df = assign(points, columns, centres)
    summary_df = assigned_df.groupBy("cluster").agg(
        count("*").alias("members"),
        array(*map(avg, columns)).alias("mean"),
        sum(map(var_pop, columns)).alias("variance"),
    )
    cluster_stats = summary_df.collect()

    silhouette = lit(None).cast("double")
    if len(cluster_stats) > 1:
        intra_distances, inter_distances = [], []
        for stats in cluster_stats:
            is_member = col("cluster") == stats.cluster
            distance = squared_distance_to_point(columns, stats.mean) + stats.variance
            # Exclude the point itself from its mean intra-cluster distance, which is null for singleton clusters.
            intra_distances.append(
                when(
                    is_member,
                    try_divide(distance * stats.members, lit(stats.members - 1)),
                )
            )
            inter_distances.append(when(~is_member, distance))
        assigned_df = assigned_df.withColumns(
            {"_own": coalesce(*intra_distances), "_other": least(*inter_distances)}
        )
        ratio = try_divide(col("_other") - col("_own"), greatest("_own", "_other"))
        silhouette = coalesce(ratio, lit(0.0))
    return assigned_df.groupBy("cluster").agg(
        count("*").alias("members"), avg(silhouette).alias("silhouette")
    )
