"""Streaming jobs for car data: running statistics over incoming CSV files, and incremental k-means."""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, count, get, size
from pyspark.sql.streaming import DataStreamWriter

from fitloom.execution import cached
from fitloom.operators.centres import Centres
from fitloom.operators.cleaning import cast_to_doubles
from fitloom.operators.kmeans import MAX_ITERATIONS, TOLERANCE, max_centre_shift
from fitloom.operators.profiling import numeric_profile
from fitloom.plans.cars.prepare import MEAN_COLUMNS, CarPoints, CarStatistics
from fitloom.plans.cars.prototypes import Prototypes
from fitloom.sources.csv_files import stream_fields
from fitloom.sources.folders import Journal, resolve_job_folder
from fitloom.sources.schemas import CAR_SCHEMA, CAR_FEATURES, to_ddl
from fitloom.sources.stored import StoredTable
from fitloom.sources.tables import create_local_table, stream_table
from fitloom.streaming.job import StreamJob


class CarFileProfile(StreamJob):
    """Track means and standard deviations for imputation and scaling, skipping rows with the wrong field count."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = StoredTable(spark, f"{folder}/table")

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return (
            self._profile(stream_df)
            .writeStream.outputMode("complete")
            .foreachBatch(self._store)
        )

    def result(self) -> DataFrame:
        if self.table.exists():
            return self.table.read()
        return self._profile(create_local_table(self.spark, [], "fields array<string>"))

    def _store(self, profile: DataFrame, batch_id: int) -> None:
        self.table.replace(profile, batch_id=batch_id)

    @staticmethod
    def _profile(lines: DataFrame) -> DataFrame:
        raw_fields = [
            get("fields", position).alias(name)
            for position, name in enumerate(CAR_SCHEMA)
        ]
        return numeric_profile(
            lines.filter(size("fields") == len(CAR_SCHEMA)).select(*raw_fields),
            CAR_FEATURES,
        )


@dataclass(frozen=True)
class CarClusterState:
    """Clustering state after a micro-batch. Centres are unscaled, so they stay valid when the scaler changes."""

    batch_id: int
    statistics: CarStatistics
    members: list[int]
    centres: Centres


class IncrementalCarClustering(StreamJob):
    """Incremental k-means: each centre is the mean of all cars assigned to it so far.

    Centres are initialized from the prototypes. Each micro-batch first updates the horsepower mean and
    the scaler, then alternates assignment and centre updates until convergence or ``max_passes``, as
    in the batch jobs. Previously processed cars are never reassigned or reread.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        prototypes: Prototypes,
        max_passes: int = MAX_ITERATIONS,
    ):
        super().__init__(spark, folder)
        self.prototypes = prototypes
        self.max_passes = max_passes
        self.journal = Journal(spark, f"{folder}/centres")

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return (
            cast_to_doubles(stream_df, CAR_FEATURES)
            .select(*CAR_FEATURES)
            .writeStream.foreachBatch(self._absorb)
        )

    def result(self) -> DataFrame:
        """Return each prototype's cluster size (``members``), scaled ``centre`` and unscaled feature means."""
        state = self._known()
        rows = [
            (
                prototype_id,
                cluster_size,
                state.statistics.scaler.scale_point(centre),
                *centre,
            )
            for prototype_id, cluster_size, centre in zip(
                self.prototypes.ids, state.members, state.centres
            )
        ]
        columns = {
            "prototype_id": "bigint",
            "members": "bigint",
            "centre": "array<double>",
        }
        return create_local_table(
            self.spark, rows, to_ddl(columns | dict.fromkeys(MEAN_COLUMNS, "double"))
        )

    def _known(self) -> CarClusterState:
        entry = self.journal.latest()
        initial_centres = self.prototypes.points
        if entry is None:
            return CarClusterState(
                -1, CarStatistics(), [0] * len(initial_centres), initial_centres
            )
        return CarClusterState(
            **entry | {"statistics": CarStatistics.from_dict(entry["statistics"])}
        )

    def _absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        state = self._known()
        if state.batch_id < batch_id:
            with cached(batch_df) as cached_df:
                cars = CarPoints(
                    cached_df, state.statistics + CarStatistics.of(cached_df)
                )
                cluster_sizes, centres = self._moved(state, cars)
            self.journal.append(
                asdict(
                    CarClusterState(batch_id, cars.statistics, cluster_sizes, centres)
                )
            )

    def _moved(
        self, state: CarClusterState, cars: CarPoints
    ) -> tuple[list[int], Centres]:
        scaled_centres = [cars.scaler.scale_point(centre) for centre in state.centres]
        for _ in range(self.max_passes):
            cluster_sizes, centres = list(state.members), list(state.centres)
            cluster_stats = (
                cars.assign(scaled_centres)
                .groupBy("cluster")
                .agg(count("*"), array(*map(avg, CAR_FEATURES)))
            )
            for cluster, batch_count, batch_means in cluster_stats.collect():
                cluster_sizes[cluster] += batch_count
                batch_weight = batch_count / cluster_sizes[cluster]
                centres[cluster] = [
                    old + batch_weight * (new - old)
                    for old, new in zip(centres[cluster], batch_means)
                ]
            previous_centres = scaled_centres
            scaled_centres = [cars.scaler.scale_point(centre) for centre in centres]
            if max_centre_shift(previous_centres, scaled_centres) <= TOLERANCE:
                break
        return cluster_sizes, centres


def profile_car_files(
    spark: SparkSession,
    csv_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Profile the seven car features across all CSV files (with headers) in a landing folder."""
    job = CarFileProfile(
        spark, f"{resolve_job_folder(spark, output_dir)}/car_file_profile"
    )
    return job.run(stream_fields(spark, csv_dir), interval)


def stream_car_kmeans(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    max_passes: int = MAX_ITERATIONS,
) -> DataFrame:
    """Run incremental k-means on the cars stream, starting from the four car type prototypes.

    Returns one row per prototype with its cluster size (``members``), scaled ``centre`` and unscaled
    feature means.
    """
    folder = f"{resolve_job_folder(spark, output_dir)}/car_types"
    job = IncrementalCarClustering(
        spark, folder, Prototypes.read(spark, data_dir), max_passes
    )
    return job.run(stream_table(spark, data_dir, "cars"), interval)
