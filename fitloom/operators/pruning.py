"""Prune a fitted random forest to a smaller depth without another pass over the training data."""

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import SparkSession

from fitloom.sources.folders import new_scratch_folder
from fitloom.sources.tables import create_local_table

NO_CHILD = -1
LEAF_FIELDS = {
    "gain": -1.0,
    "leftChild": NO_CHILD,
    "rightChild": NO_CHILD,
    "split": {"featureIndex": -1, "leftCategoriesOrThreshold": [], "numCategories": -1},
}


def prune_to_depth(
    spark: SparkSession, model: RandomForestClassificationModel, depth: int
) -> RandomForestClassificationModel:
    """Return the forest that would result if training had stopped at ``depth``.

    Class counts for internal nodes are only exposed in a saved model, so pruning works on a saved copy.
    """
    full_path = new_scratch_folder(spark)
    pruned_path = new_scratch_folder(spark)
    model.copy({model.maxDepth: depth}).save(full_path)
    nodes_df = spark.read.parquet(f"{full_path}/data")
    trees = {}
    for tree_id, node in nodes_df.collect():
        trees.setdefault(tree_id, {})[node.id] = node.asDict(recursive=True)

    pruned_rows = [
        (tree_id, node)
        for tree_id, nodes_by_id in trees.items()
        for node in _prune_subtree(nodes_by_id, depth)
    ]
    create_local_table(spark, pruned_rows, nodes_df.schema.toDDL()).coalesce(
        1
    ).write.parquet(f"{pruned_path}/data")
    spark.read.parquet(f"{full_path}/treesMetadata").write.parquet(
        f"{pruned_path}/treesMetadata"
    )
    spark.read.text(f"{full_path}/metadata").write.text(f"{pruned_path}/metadata")
    return RandomForestClassificationModel.load(pruned_path)


def _prune_subtree(
    nodes_by_id: dict[int, dict], depth: int, root_id: int = 0, first_id: int = 0
) -> list[dict]:
    """Prune a subtree to ``depth`` and renumber it. As in training, merge sibling leaves with the same prediction."""
    node = nodes_by_id[root_id] | {"id": first_id}
    if depth == 0 or node["leftChild"] == NO_CHILD:
        return [node | LEAF_FIELDS]
    left = _prune_subtree(nodes_by_id, depth - 1, node["leftChild"], first_id + 1)
    right = _prune_subtree(
        nodes_by_id, depth - 1, node["rightChild"], first_id + 1 + len(left)
    )
    if len(left) == len(right) == 1 and left[0]["prediction"] == right[0]["prediction"]:
        return [node | LEAF_FIELDS]
    return [
        node | {"leftChild": left[0]["id"], "rightChild": right[0]["id"]},
        *left,
        *right,
    ]
