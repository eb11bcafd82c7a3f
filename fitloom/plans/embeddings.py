"""Scaling and clustering of precomputed embeddings."""

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import forall, size

from fitloom.execution import spread
from fitloom.functions.numbers import is_finite
from fitloom.operators.centres import cluster_profile
from fitloom.operators.kmeans import fit_clusterings
from fitloom.operators.scaling import ArrayScaler
from fitloom.report import Report
from fitloom.sources.tables import read_table


def embedding_kmeans(
    spark: SparkSession,
    data_dir: str,
    report: Report | None = None,
    dimensions: int = 64,
    k: int = 4,
) -> DataFrame:
    """Scale valid embeddings, run k-means, and return each one's cluster and squared distance to its centre.

    An embedding is valid if it has exactly ``dimensions`` elements, all finite. Cluster sizes and centres
    are written to the report.
    """
    is_valid = (size("embedding") == dimensions) & forall("embedding", is_finite)
    valid_df = read_table(spark, data_dir, "embeddings").filter(is_valid)
    scaler = ArrayScaler.fit(valid_df, "embedding")
    features_df = spread(valid_df).select(
        "vec_id", array_to_vector(scaler.scaled("embedding")).alias("features")
    )

    (clustering,) = fit_clusterings(features_df, "vec_id", scaler.row_count, [k])
    assignments_df = clustering.assign(features_df).select(
        "vec_id", "cluster", "squared_distance"
    )
    profile_df = cluster_profile(assignments_df, clustering.centres)
    (report or Report()).table(
        "Cluster sizes and centres", profile_df.orderBy("cluster")
    )
    return assignments_df
