"""What all two-class models have in common. Training rows carry a ``label`` of 0 or 1."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

THRESHOLD = 0.5


def predicted_label(probability: Column) -> Column:
    """1 if the probability exceeds one half, else 0."""
    return (probability > THRESHOLD).cast("int")


class Classifier(ABC):
    """A fitted model with its feature preparation. Scoring is a projection, so it also fits streams."""

    @abstractmethod
    def prepare(self, rows: DataFrame) -> DataFrame:
        """Add the columns that ``probability`` reads."""

    @abstractmethod
    def probability(self) -> Column:
        """The estimate for label 1, over prepared rows."""

    def prepares_like(self, other: "Classifier | None") -> bool:
        """Whether rows that the other model has prepared serve this one too."""
        return other is self

    def score(self, rows: DataFrame, prefix: str = "") -> DataFrame:
        """Add ``probability`` and ``prediction``, with a prefix where several models meet."""
        scored = self.prepare(rows).select(
            *rows.columns, self.probability().alias(f"{prefix}probability")
        )
        return scored.withColumn(
            f"{prefix}prediction", predicted_label(scored[f"{prefix}probability"])
        )


class Trainer(ABC):
    """Features learnt from one set of training rows, computed once for any number of fits."""

    examples: DataFrame

    @property
    def tasks(self) -> int:
        """How many tasks each pass of a fit takes."""
        return self.examples.rdd.getNumPartitions()

    @abstractmethod
    def fit(self, setting) -> Classifier:
        """A model under one setting."""

    def families(self, settings: Sequence) -> list[list]:
        """The settings in groups whose fits share their work."""
        return [[setting] for setting in settings]

    def fit_family(self, family: Sequence) -> list[Classifier]:
        """A model for each setting of one such group."""
        return [self.fit(setting) for setting in family]
