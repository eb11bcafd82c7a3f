"""Feature preprocessing shared by all car clustering jobs. Rows are not deduplicated.

Missing horsepower is imputed with the mean over all cars. Cars that still have a missing feature are
dropped, and each feature is divided by its sample standard deviation over the retained cars.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, lit, when

from fitloom.operators.centres import Centres, assign, cluster_profile
from fitloom.operators.cleaning import all_not_null, fill_missing, cast_to_doubles
from fitloom.operators.kmeans import fit_clusterings, with_features
from fitloom.operators.moments import Moments, column_moments
from fitloom.operators.scaling import ColumnScaler
from fitloom.sources.schemas import CAR_FEATURES
from fitloom.sources.tables import read_table

# Marks a missing horsepower value in the source data.
MISSING_VALUE_SENTINEL = "?"
MEAN_COLUMNS = [f"mean_{name}" for name in CAR_FEATURES]


@dataclass(frozen=True)
class CarStatistics:
    """Statistics for imputation and scaling, computed in one pass and mergeable across batches with ``+``.

    ``horsepower`` covers all cars. ``features`` holds the pre-imputation moments of cars with no
    missing feature other than horsepower.
    """

    row_count: int = 0
    horsepower: Moments = Moments()
    features: tuple[Moments, ...] = (Moments(),) * len(CAR_FEATURES)

    @classmethod
    def of(cls, cars: DataFrame) -> "CarStatistics":
        has_required_features = all_not_null(
            name for name in CAR_FEATURES if name != "horsepower"
        )
        masked_features = [
            when(has_required_features, col(name)).alias(f"kept_{name}")
            for name in CAR_FEATURES
        ]
        values_df = cast_to_doubles(cars, CAR_FEATURES).select(
            "horsepower", *masked_features
        )
        row_count, (horsepower, *features) = column_moments(
            values_df, values_df.columns
        )
        return cls(row_count, horsepower, tuple(features))

    @classmethod
    def from_dict(cls, data: dict) -> "CarStatistics":
        features = tuple(Moments(**moments) for moments in data["features"])
        return cls(data["row_count"], Moments(**data["horsepower"]), features)

    def __add__(self, other: "CarStatistics") -> "CarStatistics":
        features = tuple(
            left + right for left, right in zip(self.features, other.features)
        )
        return CarStatistics(
            self.row_count + other.row_count,
            self.horsepower + other.horsepower,
            features,
        )

    @property
    def horsepower_fill(self) -> float | None:
        return self.horsepower.mean if self.horsepower.count else None

    @property
    def scaler(self) -> ColumnScaler:
        """The scaler for the retained cars. Imputed values are identical, so their moments follow from their count."""
        if self.horsepower_fill is None:
            return ColumnScaler(dict.fromkeys(CAR_FEATURES, 0.0), 0)
        feature_moments = dict(zip(CAR_FEATURES, self.features))
        retained_count = max(moments.count for moments in self.features)
        feature_moments["horsepower"] += Moments(
            retained_count - feature_moments["horsepower"].count, self.horsepower_fill
        )
        return ColumnScaler(
            {name: moments.deviation for name, moments in feature_moments.items()},
            retained_count,
        )


class CarPoints:
    """Preprocessed cars: ``rows`` holds their raw and scaled features, and ``axes`` names the scaled columns."""

    def __init__(self, cars: DataFrame, statistics: CarStatistics | None = None):
        self.statistics = statistics or CarStatistics.of(cars)
        self.scaler = self.statistics.scaler
        self.axes = self.scaler.scaled_names
        imputed_df = fill_missing(
            cast_to_doubles(cars, CAR_FEATURES),
            {"horsepower": self.statistics.horsepower_fill},
        )
        self.rows = self.scaler.transform(imputed_df.filter(all_not_null(CAR_FEATURES)))

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "CarPoints":
        return cls(read_table(spark, data_dir, "cars"))

    @property
    def kept_cars(self) -> Column:
        return lit(self.scaler.row_count).cast("bigint").alias("kept_cars")

    def find_centres(self, k_values: Sequence[int]) -> list[Centres]:
        """Fit k-means for each k and return its centres in ascending order of car weight."""
        features_df = with_features(self.rows, self.axes)
        weight_index = CAR_FEATURES.index("weight")
        return [
            fit.centres
            for fit in fit_clusterings(
                features_df,
                "car_id",
                self.scaler.row_count,
                k_values,
                sort_axis=weight_index,
            )
        ]

    def assign(self, centres: Centres) -> DataFrame:
        return assign(self.rows, self.axes, centres)

    def profile(self, centres: Centres) -> DataFrame:
        """Return each cluster's size, cost and feature means in raw units (``mean_<feature>``)."""
        means = [
            avg(feature).alias(name)
            for feature, name in zip(CAR_FEATURES, MEAN_COLUMNS)
        ]
        return cluster_profile(self.assign(centres), centres, means)
