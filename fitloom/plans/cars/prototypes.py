"""Segment cars by hand-picked prototypes, evaluate the segments, and initialise k-means from the prototypes."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    asc,
    col,
    desc,
    get,
    lit,
    zip_with,
)

from fitloom.execution import collect_bounded
from fitloom.functions.literals import array_literal
from fitloom.operators.centres import Centres, lookup_centre, silhouette_scores
from fitloom.operators.kmeans import refine_centres
from fitloom.operators.ordered import top_per_group
from fitloom.operators.scaling import ColumnScaler
from fitloom.plans.cars.prepare import MEAN_COLUMNS, CarPoints
from fitloom.sources.folders import Journal, resolve_job_folder
from fitloom.sources.schemas import CAR_FEATURES
from fitloom.sources.tables import create_local_table, read_table

MAX_PROTOTYPES = 1_000
OUTLIERS_PER_SEGMENT = 10


@dataclass(frozen=True)
class Prototypes:
    """Prototype ids and raw feature values, sorted by id so that distance ties resolve to the lowest id."""

    ids: list[int]
    points: Centres

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Prototypes":
        prototypes_df = read_table(spark, data_dir, "car_prototypes").select(
            "prototype_id", *CAR_FEATURES
        )
        rows = sorted(collect_bounded(prototypes_df, MAX_PROTOTYPES, "prototypes"))
        return cls([row[0] for row in rows], [list(row[1:]) for row in rows])

    def centres(self, scaler: ColumnScaler) -> Centres:
        return [scaler.scale_point(point) for point in self.points]

    def id_of_cluster(self) -> Column:
        return array_literal(self.ids, "bigint")[col("cluster")].alias("prototype_id")


def car_nearest_prototype(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each retained car's nearest prototype and the squared distance to it in scaled units."""
    cars = CarPoints.read(spark, data_dir)
    prototypes = Prototypes.read(spark, data_dir)
    return cars.assign(prototypes.centres(cars.scaler)).select(
        "car_id", prototypes.id_of_cluster(), "squared_distance"
    )


def car_segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, sum of squared distances and raw feature means of each prototype's segment.

    ``cost`` is in scaled units and ``total_cost`` is its sum over all prototypes. An empty segment
    has cost 0 and null means.
    """
    cars = CarPoints.read(spark, data_dir)
    prototypes = Prototypes.read(spark, data_dir)
    profile_df = cars.profile(prototypes.centres(cars.scaler))
    total_cost = F.sum("cost").over(Window.partitionBy()).alias("total_cost")
    return profile_df.select(
        prototypes.id_of_cluster(), "members", "cost", total_cost, *MEAN_COLUMNS
    )


def car_segment_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean silhouette score of each prototype's segment. A low score suggests overlapping segments.

    ``silhouette`` uses squared distances and ranges from -1 to 1. Empty segments are omitted, and
    the score is null if only one segment is non-empty.
    """
    cars = CarPoints.read(spark, data_dir)
    prototypes = Prototypes.read(spark, data_dir)
    silhouette_df = silhouette_scores(
        cars.rows, cars.axes, prototypes.centres(cars.scaler)
    )
    return silhouette_df.select(prototypes.id_of_cluster(), "members", "silhouette")


def car_segment_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's ten cars farthest from the prototype, with the feature that deviates most.

    Even a few outliers can shift a cluster centre.
    """
    cars = CarPoints.read(spark, data_dir)
    prototypes = Prototypes.read(spark, data_dir)
    centres = prototypes.centres(cars.scaler)
    order_by = [desc("squared_distance"), asc("car_id")]
    outliers_df = top_per_group(
        cars.assign(centres),
        ["cluster"],
        order_by,
        OUTLIERS_PER_SEGMENT,
        "outlier_rank",
    )

    abs_diffs = zip_with(
        array(*cars.axes),
        lookup_centre(col("cluster"), centres),
        lambda x, centre: F.abs(x - centre),
    )
    main_feature = get(
        lit(list(CAR_FEATURES)), array_position(abs_diffs, array_max(abs_diffs)) - 1
    ).alias("main_feature")
    return outliers_df.select(
        prototypes.id_of_cluster(),
        "outlier_rank",
        "car_id",
        "squared_distance",
        main_feature,
    )


def car_kmeans_from_prototypes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run k-means initialised from the prototypes and return one row per iteration and cluster.

    ``members`` and ``cost`` are measured before the update step, and ``centre`` after it. Each completed
    iteration is checkpointed, so rerunning with the same ``output_dir`` resumes an interrupted run.
    """
    cars = CarPoints.read(spark, data_dir)
    prototypes = Prototypes.read(spark, data_dir)
    journal = Journal(
        spark, f"{resolve_job_folder(spark, output_dir)}/kmeans_iterations"
    )
    iterations = refine_centres(
        cars.rows, cars.axes, prototypes.centres(cars.scaler), journal
    )
    history_rows = [
        (iteration, prototype_id, cluster.members, cluster.cost, cluster.mean)
        for iteration, clusters in enumerate(iterations, start=1)
        for prototype_id, cluster in zip(prototypes.ids, clusters)
    ]
    schema = "iteration int, prototype_id bigint, members bigint, cost double, centre array<double>"
    return create_local_table(spark, history_rows, schema)
