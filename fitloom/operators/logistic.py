"""Logistic regression for text classification."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp

from fitloom.execution import PartitionRowLimits, checkpoint
from fitloom.functions.vectors import sparse_dot
from fitloom.operators.classifiers import Classifier, Trainer
from fitloom.operators.hashing import HashedTfidf
from fitloom.operators.vocabulary import Vocabulary

# A feature extractor that adds a sparse ``features`` vector computed from the ``terms`` column.
TextFeatures = Vocabulary | HashedTfidf

DOCUMENTS_PER_TASK = PartitionRowLimits(least=25_000, most=600_000)


@dataclass(frozen=True)
class Penalty:
    """An elastic-net penalty on standardised features: ridge at an L1 ratio of 0, lasso at 1."""

    l1_share: float
    strength: float


@dataclass(frozen=True)
class TextClassifier(Classifier):
    """A fitted logistic regression text classifier. Weights are on the original, unstandardised feature scale."""

    features: TextFeatures
    weights: list[float]
    intercept: float
    penalty: Penalty

    @classmethod
    def from_dict(cls, data: dict) -> "TextClassifier":
        extractor = (HashedTfidf if "idf" in data["features"] else Vocabulary)(
            **data["features"]
        )
        return cls(
            extractor, data["weights"], data["intercept"], Penalty(**data["penalty"])
        )

    def prepares_like(self, other: Classifier | None) -> bool:
        return isinstance(other, TextClassifier) and other.features is self.features

    def prepare(self, df: DataFrame) -> DataFrame:
        return self.features.transform(df)

    def probability(self) -> Column:
        return 1 / (
            1 + exp(-(sparse_dot(col("features"), self.weights) + self.intercept))
        )


class TextTrainer(Trainer):
    """Extracts text features once from rows with ``terms`` and ``label``, then fits a model per penalty."""

    def __init__(
        self,
        train_df: DataFrame,
        fit_features: Callable[[DataFrame], TextFeatures],
        rows_per_task: PartitionRowLimits = DOCUMENTS_PER_TASK,
    ):
        row_count = train_df.count()
        self.is_empty = row_count == 0
        self.features = Vocabulary([], []) if self.is_empty else fit_features(train_df)
        num_partitions = rows_per_task.tasks_for(
            row_count, wave=train_df.sparkSession.sparkContext.defaultParallelism
        )
        vectors_df = (
            self.features.transform(train_df)
            .select("label", "features")
            .coalesce(num_partitions)
        )
        # Truncate the lineage so the vocabulary and per-feature metadata are not serialised with every task of every pass.
        self.examples = checkpoint(vectors_df.withMetadata("features", {}))

    def fit(self, params: Penalty) -> TextClassifier:
        if self.is_empty:
            return TextClassifier(self.features, [], 0.0, params)
        estimator = LogisticRegression(
            family="binomial", elasticNetParam=params.l1_share, regParam=params.strength
        )
        model = estimator.fit(self.examples)
        return TextClassifier(
            self.features,
            model.coefficients.toArray().tolist(),
            model.intercept,
            params,
        )
