"""Save the car clustering model and assign incoming cars to its clusters without refitting."""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, size

from fitloom.functions.delimited import split_fields, strip_carriage_return
from fitloom.operators.centres import Centres, assign, lookup_centre
from fitloom.operators.cleaning import all_not_null, fill_missing, cast_to_doubles
from fitloom.operators.scaling import ColumnScaler
from fitloom.plans.cars.clusters import NUM_CAR_CLUSTERS
from fitloom.plans.cars.prepare import CarPoints
from fitloom.report import Report
from fitloom.sources.csv_files import read_lines
from fitloom.sources.folders import Journal, resolve_job_folder
from fitloom.sources.schemas import CAR_SCHEMA, CAR_FEATURES
from fitloom.sources.stored import StoredTable
from fitloom.sources.tables import read_table


@dataclass(frozen=True)
class CarModel:
    """Cluster centres in ascending order of car weight, with the imputation value and scaler used to fit them."""

    horsepower_fill: float | None
    scaler: ColumnScaler
    centres: Centres

    @classmethod
    def fit(cls, cars: CarPoints, k: int = NUM_CAR_CLUSTERS) -> "CarModel":
        return cls(
            cars.statistics.horsepower_fill, cars.scaler, cars.find_centres([k])[0]
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CarModel":
        model_data = Journal(spark, path).require_latest()
        return cls(**model_data | {"scaler": ColumnScaler(**model_data["scaler"])})

    def save(self, spark: SparkSession, path: str) -> None:
        Journal(spark, path).append(asdict(self))

    def assign(self, cars: DataFrame) -> DataFrame:
        """Impute and scale the raw features, then assign each car to its nearest centre.

        Adds an ``assigned`` flag. ``cluster``, ``centre`` and ``squared_distance`` are null where it is false.
        """
        imputed_df = fill_missing(
            cast_to_doubles(cars, CAR_FEATURES), {"horsepower": self.horsepower_fill}
        )
        # A null feature makes every distance null, so the cluster is null too.
        clustered_df = assign(
            self.scaler.transform(imputed_df), self.scaler.scaled_names, self.centres
        )
        assignment_columns = {
            "assigned": all_not_null(CAR_FEATURES),
            "centre": lookup_centre(col("cluster"), self.centres),
        }
        return clustered_df.withColumns(assignment_columns)


def car_delivery_assignment_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    report: Report | None = None,
) -> DataFrame:
    """Fit a four-cluster model, save it as ``car_model``, then reload it to assign the incoming cars.

    Returns one row per archived data line with nine fields. Cars missing a feature other than
    horsepower stay unassigned. The result is also written to ``car_assignments``.
    """
    folder = resolve_job_folder(spark, output_dir)
    CarModel.fit(CarPoints.read(spark, data_dir)).save(spark, f"{folder}/car_model")
    lines = read_table(spark, data_dir, "csv_lines").filter(col("dataset") == "cars")
    return _assign_lines(
        lines, CarModel.load(spark, f"{folder}/car_model"), folder, report or Report()
    )


def assign_car_files(
    spark: SparkSession,
    model_dir: str,
    csv_dir: str,
    output_dir: str | None = None,
    report: Report | None = None,
) -> DataFrame:
    """Apply a saved model to a directory of car CSV files with headers, and write the assignments as a table."""
    model = CarModel.load(spark, model_dir)
    folder = resolve_job_folder(spark, output_dir)
    return _assign_lines(read_lines(spark, csv_dir), model, folder, report or Report())


def _assign_lines(
    lines: DataFrame, model: CarModel, folder: str, report: Report
) -> DataFrame:
    fields = split_fields(strip_carriage_return(col("raw_line")))
    records_df = lines.filter(col("line_no") > 1).withColumn("fields", fields)
    feature_columns = [
        col("fields")[index].alias(name) for index, name in enumerate(CAR_FEATURES)
    ]
    clustered_df = model.assign(
        records_df.filter(size("fields") == len(CAR_SCHEMA)).select(
            "file_name", "line_no", *feature_columns
        )
    )

    table = StoredTable(lines.sparkSession, f"{folder}/car_assignments")
    assignments_df = table.replace(
        clustered_df.select(
            "file_name",
            "line_no",
            "horsepower",
            "assigned",
            "cluster",
            "centre",
            "squared_distance",
        )
    )
    parsed_count, unassigned_count = assignments_df.agg(
        count("*"), count_if(~col("assigned"))
    ).first()
    report.value(
        "Lines skipped for their number of fields", records_df.count() - parsed_count
    )
    report.value("Cars left unassigned", unassigned_count)
    return assignments_df
