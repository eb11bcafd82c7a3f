"""Binary classification metrics for 0/1 predictions. Class 1 is always the positive class."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, count_if, lit, try_divide, when

from fitloom.functions.numbers import fraction_sort_key

CONFUSION_COLUMNS = ("label0_pred0", "label0_pred1", "label1_pred0", "label1_pred1")


def is_binary(value: Column) -> Column:
    """Return whether the value is 0 or 1, or null for null input."""
    return value.isin(0, 1)


@dataclass(frozen=True)
class Confusion:
    """A binary confusion matrix and its derived metrics, as column expressions.

    Cells are named by label and prediction to avoid ambiguity about the positive class.
    Metrics are null when the denominator is zero, unless documented otherwise.
    """

    label0_pred0: Column
    label0_pred1: Column
    label1_pred0: Column
    label1_pred1: Column

    @classmethod
    def counting(cls, label: Column, prediction: Column) -> "Confusion":
        """Build the matrix from aggregate expressions so that all metrics are computed in a single pass."""
        return cls(
            *(
                count_if((label == actual) & (prediction == pred))
                for actual in (0, 1)
                for pred in (0, 1)
            )
        )

    @classmethod
    def from_columns(cls, prefix: str = "") -> "Confusion":
        """Build the matrix from precomputed counts in the optionally prefixed ``CONFUSION_COLUMNS``."""
        return cls(*(col(prefix + name) for name in CONFUSION_COLUMNS))

    def cells(self) -> list[Column]:
        return [getattr(self, name).alias(name) for name in CONFUSION_COLUMNS]

    def hits(self, label: int) -> Column:
        return self.label1_pred1 if label else self.label0_pred0

    def support(self, label: int) -> Column:
        """Return the number of rows whose true class is ``label``."""
        return self.hits(label) + (self.label1_pred0 if label else self.label0_pred1)

    def predicted(self, label: int) -> Column:
        """Return the number of rows whose predicted class is ``label``."""
        return self.hits(label) + (self.label0_pred1 if label else self.label1_pred0)

    def correct(self) -> Column:
        return self.label0_pred0 + self.label1_pred1

    def wrong(self) -> Column:
        return self.label0_pred1 + self.label1_pred0

    def total(self) -> Column:
        return self.correct() + self.wrong()

    def accuracy(self) -> Column:
        return try_divide(self.correct(), self.total())

    def recall(self, label: int) -> Column:
        return try_divide(self.hits(label), self.support(label))

    def precision(self, label: int) -> Column:
        """Return the precision for ``label``, or 0 if it is never predicted."""
        return coalesce(try_divide(self.hits(label), self.predicted(label)), lit(0.0))

    def f1(self, label: int) -> Column:
        return try_divide(
            2 * self.hits(label), self.support(label) + self.predicted(label)
        )

    def balanced_accuracy(self) -> Column:
        """Return the mean per-class recall, which equals ROC AUC for 0/1 predictions."""
        return (self.recall(0) + self.recall(1)) / 2

    def balanced_accuracy_order(self) -> Column:
        """Return an exact sort key for balanced accuracy, so rounding error cannot break ties between models."""
        negatives, positives = (
            self.support(label).cast("decimal(18,0)") for label in (0, 1)
        )
        return fraction_sort_key(
            self.hits(0) * positives + self.hits(1) * negatives,
            2 * positives * negatives,
        )

    def precision_recall_area(self) -> Column:
        """Return the area under the precision-recall curve, which has one interior point for 0/1 predictions."""
        recall = self.recall(1)
        precision = self.precision(1)
        base_rate = try_divide(self.support(1), self.total())
        area = recall * precision + (1 - recall) * (precision + base_rate) / 2
        return when(
            self.support(1) > 0, when(self.predicted(1) == 0, base_rate).otherwise(area)
        )
