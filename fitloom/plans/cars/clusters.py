"""K-means clustering of cars without predefined initial centres, and diagnostics for choosing k."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fitloom.operators.centres import lookup_centre, cluster_overlap, clustering_costs
from fitloom.plans.cars.prepare import MEAN_COLUMNS, CarPoints
from fitloom.sources.tables import create_local_table

NUM_CAR_CLUSTERS = 4
CANDIDATE_KS = range(2, 9)


def car_cluster_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit four clusters, numbered by ascending car weight, and return their size, cost, scaled centre and raw means."""
    cars = CarPoints.read(spark, data_dir)
    (centres,) = cars.find_centres([NUM_CAR_CLUSTERS])
    return cars.profile(centres).select(
        "cluster", cars.kept_cars, "members", "cost", "centre", *MEAN_COLUMNS
    )


def car_choose_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the centres and cost for k from 2 to 8, along with the single-cluster baseline cost.

    ``cost`` and ``base_cost`` are sums of squared distances in scaled units. A good k lies at the
    elbow, beyond which the cost barely decreases.
    """
    cars = CarPoints.read(spark, data_dir)
    centres_per_k = cars.find_centres(CANDIDATE_KS)
    costs = clustering_costs(cars.rows, cars.axes, centres_per_k)
    # For a feature with unit sample variance, the sum of squares about the mean is row_count - 1.
    num_varying_features = sum(stddev > 0 for stddev in cars.scaler.deviations.values())
    base_cost = float(num_varying_features * (cars.scaler.row_count - 1))
    rows = [
        (k, centres, cost, base_cost)
        for k, centres, cost in zip(CANDIDATE_KS, centres_per_k, costs)
    ]
    return create_local_table(
        spark,
        rows,
        "k int, centres array<array<double>>, cost double, base_cost double",
    )


def car_three_vs_four_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the k=4 and k=3 assignments to show which clusters merge.

    Returns one row per cluster pair with its count of shared ``members``. Clusters are numbered by
    ascending car weight.
    """
    cars = CarPoints.read(spark, data_dir)
    centres_k4, centres_k3 = cars.find_centres([4, 3])
    return cluster_overlap(cars.rows, cars.axes, centres_k4, centres_k3).select(
        col("first").alias("cluster_of_4"),
        col("second").alias("cluster_of_3"),
        cars.kept_cars,
        "members",
        lookup_centre(col("first"), centres_k4).alias("centre_of_4"),
        lookup_centre(col("second"), centres_k3).alias("centre_of_3"),
    )
