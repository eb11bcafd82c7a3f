"""End-to-end car clustering job: profile, impute, scale, fit k-means and assign clusters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fitloom.operators.centres import lookup_centre
from fitloom.plans.cars.clusters import NUM_CAR_CLUSTERS
from fitloom.plans.cars.explore import column_profile
from fitloom.plans.cars.prepare import CarPoints
from fitloom.report import Report
from fitloom.sources.inputs import read_input
from fitloom.sources.schemas import CAR_FEATURES
from fitloom.sources.tables import table_path


def run_car_job(
    spark: SparkSession,
    location: str,
    input_format: str = "parquet",
    report: Report | None = None,
    k: int = NUM_CAR_CLUSTERS,
) -> DataFrame:
    """Profile, impute and scale the car features, then group the cars into k clusters.

    Returns each retained car's imputed horsepower, its cluster (0 has the lowest car weight), that
    cluster's centre in scaled units and the squared distance to it.
    """
    report = report or Report()
    raw_df = read_input(spark, "cars", location, input_format, report)
    cars = CarPoints(raw_df)
    row_count = cars.statistics.row_count
    report.preview("First rows", raw_df)
    report.value("Rows", row_count)
    report.schema("Schema", raw_df)
    report.table("Raw column profiles", column_profile(raw_df))
    report.value(
        "Missing horsepower values", row_count - cars.statistics.horsepower.count
    )
    report.value("Horsepower filled in", cars.statistics.horsepower_fill)
    report.value("Cars dropped", row_count - cars.scaler.row_count)

    (centres,) = cars.find_centres([k])
    profile_df = cars.profile(centres).drop("centre")
    clusters = sorted(profile_df.collect())
    report.value(
        "Within-cluster sum of squares", sum(cluster.cost for cluster in clusters)
    )
    report.rows("Cluster sizes and means in raw units", profile_df.columns, clusters)
    centre_rows = [(cluster, *centre) for cluster, centre in enumerate(centres)]
    report.rows(
        "Cluster centres in scaled units", ["cluster", *CAR_FEATURES], centre_rows
    )

    centre = lookup_centre(col("cluster"), centres).alias("centre")
    return cars.assign(centres).select(
        "car_id", "horsepower", "cluster", centre, "squared_distance"
    )


def car_clustering_job(
    spark: SparkSession, data_dir: str, report: Report | None = None
) -> DataFrame:
    """Run the end-to-end clustering job on the cars table."""
    return run_car_job(spark, table_path(data_dir, "cars"), report=report)
