"""Random forests on numeric and categorical columns, trained with Spark ML on the full training set."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from fitloom.execution import (
    PartitionRowLimits,
    checkpoint,
    repartition_deterministically,
)
from fitloom.operators.classifiers import Classifier, Trainer
from fitloom.operators.cleaning import all_not_null
from fitloom.operators.encoding import CategoryEncoder
from fitloom.operators.pruning import prune_to_depth
from fitloom.operators.splitting import SEED
from fitloom.sources.folders import Journal

MAX_BINS = 32
MAX_CATEGORIES = 100_000
ROWS_PER_TASK = PartitionRowLimits(least=5_000, most=500_000)


@dataclass(frozen=True)
class ForestParams:
    max_depth: int = 10
    trees: int = 50


@dataclass(frozen=True)
class Forest(Classifier):
    """A fitted forest and its input features. With an empty training set there is no model and every probability is 0.

    Rows with a missing numeric feature get a null probability. Null is treated as a category, and
    unseen categories map to the most frequent one.
    """

    numbers: list[str]
    encoder: CategoryEncoder
    model: RandomForestClassificationModel | None

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Forest":
        """Load the latest version saved under ``path``."""
        metadata = Journal(spark, path).require_latest()
        folder = f"{path}/{metadata['folder']}"
        model = (
            RandomForestClassificationModel.load(f"{folder}/trees")
            if metadata["has_trees"]
            else None
        )
        index_df = (
            spark.read.parquet(f"{folder}/categories")
            if metadata["has_table"]
            else None
        )
        return cls(
            metadata["numbers"],
            CategoryEncoder(metadata["sizes"], metadata["listed"], index_df),
            model,
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save a new version under ``path``, committing it only after all files are written."""
        folder = f"forest-{uuid.uuid4().hex}"
        encoder = self.encoder
        manifest = {
            "folder": folder,
            "has_trees": self.model is not None,
            "has_table": encoder.table is not None,
        }
        if manifest["has_trees"]:
            self.model.save(f"{path}/{folder}/trees")
        if manifest["has_table"]:
            encoder.table.write.parquet(f"{path}/{folder}/categories")
        Journal(spark, path).append(
            manifest
            | {
                "numbers": self.numbers,
                "sizes": encoder.sizes,
                "listed": encoder.listed,
            }
        )

    def with_inputs(self, df: DataFrame) -> DataFrame:
        """Add the ``_inputs`` feature vector: numeric features followed by category indexes."""
        index_cols = {
            f"_level_{i}": _with_nominal_metadata(
                coalesce(self.encoder.index(name), lit(0)), f"_level_{i}", cardinality
            )
            for i, (name, cardinality) in enumerate(self.encoder.sizes.items())
        }
        assembler = VectorAssembler(
            inputCols=[*self.numbers, *index_cols],
            outputCol="_inputs",
            handleInvalid="keep",
        )
        return assembler.transform(
            self.encoder.transform(df).select("*", *index_cols.values())
        )

    def prepare(self, df: DataFrame) -> DataFrame:
        return df if self.model is None else self.model.transform(self.with_inputs(df))

    def probability(self) -> Column:
        positive_probability = (
            0.0 if self.model is None else vector_to_array(col("_class_shares"))[1]
        )
        return when(all_not_null(self.numbers), positive_probability)

    def importances(self) -> dict[str, float]:
        """Return normalised impurity-based feature importances, or all zeros if no tree splits."""
        feature_names = [*self.numbers, *self.encoder.sizes]
        if self.model is None:
            return dict.fromkeys(feature_names, 0.0)
        return dict(
            zip(feature_names, self.model.featureImportances.toArray().tolist())
        )


class ForestTrainer(Trainer):
    """Prepares labelled data once and reuses it to train multiple forests. Numeric features must not be missing.

    Rows are repartitioned deterministically by their unique ``key``, so training is reproducible.
    Every node tracks counts per category, so columns exceeding ``max_categories`` are rejected.
    """

    def __init__(
        self,
        train_df: DataFrame,
        key: str,
        numbers: Sequence[str],
        categories: Sequence[str] = (),
        max_categories: int = MAX_CATEGORIES,
        rows_per_task: PartitionRowLimits = ROWS_PER_TASK,
    ):
        self.row_count = train_df.count()
        self._untrained = Forest(
            list(numbers),
            CategoryEncoder.fit(train_df, categories, with_null=True),
            None,
        )
        self._bins = max([MAX_BINS, *self._untrained.encoder.sizes.values()])
        for name, cardinality in self._untrained.encoder.sizes.items():
            if cardinality > max_categories:
                raise ValueError(
                    f"{name} has {cardinality:,} categories; raise max_categories or leave it out."
                )
        vectors_df = self._untrained.with_inputs(train_df).select(
            key, "_inputs", _with_nominal_metadata(col("label"), "label", 2)
        )
        self.examples = checkpoint(
            repartition_deterministically(
                vectors_df, [key], rows_per_task.tasks_for(self.row_count)
            ).drop(key)
        )

    def fit(self, params: ForestParams = ForestParams()) -> Forest:
        if self.row_count == 0:
            return self._untrained
        estimator = RandomForestClassifier(
            impurity="gini",
            maxDepth=params.max_depth,
            numTrees=params.trees,
            featureSubsetStrategy="auto",
            maxBins=self._bins,
            seed=SEED,
            cacheNodeIds=True,
            checkpointInterval=-1,
            featuresCol="_inputs",
            probabilityCol="_class_shares",
            rawPredictionCol="",
            predictionCol="_class",
        )
        return replace(self._untrained, model=estimator.fit(self.examples))

    def families(self, param_grid: Sequence[ForestParams]) -> list[list[ForestParams]]:
        """Group parameter sets by tree count, descending. Changing the tree count changes the bootstrap samples."""
        tree_counts = sorted({params.trees for params in param_grid}, reverse=True)
        return [
            [params for params in param_grid if params.trees == num_trees]
            for num_trees in tree_counts
        ]

    def fit_family(self, param_group: Sequence[ForestParams]) -> list[Forest]:
        """Fit the deepest forest once and prune it to obtain the shallower ones.

        Trees grow level by level, so each result matches ``fit``, unless cardinality is so high that
        a level takes multiple passes. That level's nodes then sample different feature subsets.
        """
        deepest_params = max(param_group, key=lambda params: params.max_depth)
        forest = self.fit(deepest_params)

        def prune_forest(params: ForestParams) -> Forest:
            return replace(
                forest,
                model=prune_to_depth(
                    self.examples.sparkSession, forest.model, params.max_depth
                ),
            )

        return [
            (
                forest
                if params == deepest_params or forest.model is None
                else prune_forest(params)
            )
            for params in param_group
        ]


def _with_nominal_metadata(column: Column, name: str, cardinality: int) -> Column:
    """Attach Spark ML nominal metadata to a column with multiple categories. Spark ML rejects a single category."""
    metadata = (
        {"ml_attr": {"type": "nominal", "num_vals": cardinality}}
        if cardinality > 1
        else {}
    )
    return column.cast("double").alias(name, metadata=metadata)
