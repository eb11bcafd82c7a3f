"""K-means clustering: fit from scratch with Spark ML, or iteratively refine given initial centres."""

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit

from fitloom.execution import (
    PartitionRowLimits,
    cached,
    checkpoint,
    run_concurrently,
    repartition_deterministically,
)
from fitloom.functions.literals import array_literal
from fitloom.functions.vectors import squared_array_distance
from fitloom.operators.centres import (
    Centres,
    ClusterStats,
    lookup_centre,
    cluster_totals,
)
from fitloom.operators.splitting import SEED
from fitloom.sources.folders import Journal

MAX_ITERATIONS = 20
TOLERANCE = 1e-4
ROWS_PER_TASK = PartitionRowLimits(least=25_000, most=1_000_000)
# Step counts to try for k-means|| initialisation. More are needed only when a few points are heavily duplicated.
INIT_STEPS = (2, 8, 32)


@dataclass(frozen=True)
class Clustering:
    """A fitted k-means result. ``numbers`` maps each of the model's cluster IDs to its index in ``centres``."""

    centres: Centres
    model: KMeansModel | None
    numbers: list[int | None]

    def assign(self, points_df: DataFrame) -> DataFrame:
        """Add ``cluster`` and ``squared_distance`` to the training rows, based on their ``features``."""
        if self.model is None:
            assigned_df = points_df.withColumn("cluster", lit(None).cast("int"))
        else:
            cluster_index = array_literal(self.numbers, "int")[col("cluster")]
            assigned_df = self.model.transform(points_df).withColumn(
                "cluster", cluster_index
            )
        squared_distance = squared_array_distance(
            vector_to_array(col("features")),
            lookup_centre(col("cluster"), self.centres),
        )
        return assigned_df.withColumn("squared_distance", squared_distance)


def with_features(points_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Assemble the numeric columns into a dense ML vector column, ``features``."""
    return points_df.withColumn("features", array_to_vector(array(*columns)))


def fit_clusterings(
    points_df: DataFrame,
    key: str,
    row_count: int,
    k_values: Sequence[int],
    sort_axis: int = 0,
) -> list[Clustering]:
    """Cluster the ``features`` vectors for each k, ordering the centres by their ``sort_axis`` coordinate.

    Results are deterministic for the same input. There are fewer than k centres only if there are fewer
    than k distinct vectors. All fits share one checkpoint of the vectors and run concurrently.
    """
    if row_count == 0:
        return [Clustering([], None, []) for _ in k_values]
    num_partitions = ROWS_PER_TASK.tasks_for(row_count)
    partitioned_df = repartition_deterministically(
        points_df.select(key, "features"), [key], num_partitions
    )
    vectors_df = checkpoint(
        partitioned_df.select("features").withMetadata("features", {})
    )
    return run_concurrently(
        points_df.sparkSession,
        lambda k: _fit_kmeans(vectors_df, k, sort_axis),
        k_values,
        num_partitions,
    )


def refine_centres(
    points_df: DataFrame,
    columns: Sequence[str],
    start: Centres,
    journal: Journal,
    max_iterations: int = MAX_ITERATIONS,
    tolerance: float = TOLERANCE,
) -> list[list[ClusterStats]]:
    """Run k-means from ``start`` until no centre moves more than ``tolerance``; return per-iteration cluster stats.

    Each completed iteration is appended to the journal, so a later call resumes from the last entry.
    Spark ML's ``KMeans`` supports neither custom initial centres nor resuming.
    """
    entries = journal.entries()
    if entries and (
        len(entries[0]["from"]) != len(start)
        or max_centre_shift(entries[0]["from"], start) > 1e-9
    ):
        raise ValueError(
            "The stored iterations began at other centres or another scale; use a new folder."
        )

    iterations, centres = [], start
    with cached(points_df.select(*columns)) as coordinates_df:
        while len(iterations) < max_iterations:
            if len(iterations) < len(entries):
                cluster_stats = [
                    ClusterStats(**cluster)
                    for cluster in entries[len(iterations)]["clusters"]
                ]
            else:
                cluster_stats = cluster_totals(coordinates_df, columns, centres)
                journal.append(
                    {
                        "from": centres,
                        "clusters": [asdict(cluster) for cluster in cluster_stats],
                    }
                )
            iterations.append(cluster_stats)
            previous_centres, centres = centres, [
                cluster.mean for cluster in cluster_stats
            ]
            if max_centre_shift(previous_centres, centres) <= tolerance:
                break
    return iterations


def max_centre_shift(before: Centres, after: Centres) -> float:
    return max(map(math.dist, before, after), default=0.0)


def _fit_kmeans(vectors_df: DataFrame, k: int, sort_axis: int) -> Clustering:
    # The block solver, which Spark may pick by default, fails when it finds fewer than k initial centres.
    kmeans = KMeans(
        k=k,
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
        seed=SEED,
        solver="row",
        predictionCol="cluster",
    )
    for init_steps in INIT_STEPS:
        model = kmeans.setInitSteps(init_steps).fit(vectors_df)
        non_empty_clusters = [
            cluster
            for cluster, size in enumerate(model.summary.clusterSizes)
            if size > 0
        ]
        if len(non_empty_clusters) == k or model.summary.trainingCost < 1e-9:
            break
    centres = [centre.tolist() for centre in model.clusterCenters()]
    non_empty_clusters.sort(
        key=lambda cluster: (centres[cluster][sort_axis], centres[cluster])
    )
    cluster_indexes = [
        non_empty_clusters.index(cluster) if cluster in non_empty_clusters else None
        for cluster in range(k)
    ]
    return Clustering(
        [centres[cluster] for cluster in non_empty_clusters], model, cluster_indexes
    )
