"""Tests that random forests differing only in max depth share one fit and match independently trained forests."""

from collections import Counter
from functools import partial

import pytest

from fitloom.functions.metrics import Confusion
from fitloom.operators.forest import ForestParams, ForestTrainer
from fitloom.operators.tuning import grid_search, evaluate_models
from tests.support import index_by_key, collect_rows


@pytest.fixture
def examples(spark):
    def random_int_sql(seed, upper_bound):
        return f"pmod(xxhash64(id, {seed}), {upper_bound})"

    feature_exprs = [
        f"{random_int_sql(1, 100)} AS width",
        f"{random_int_sql(2, 100)} AS height",
        f"string({random_int_sql(3, 5)}) AS kind",
    ]
    df = spark.range(2_000).selectExpr("id", "id % 2 AS fold", *feature_exprs)
    return df.selectExpr(
        "*",
        f"int({random_int_sql(4, 300)} < width + height + 50 * int(kind IN ('1', '3'))) AS label",
    )


def test_pruned_forest_matches_forest_trained_to_same_depth(examples):
    trainer = ForestTrainer(examples, "id", ["width", "height"], ["kind"])
    pruned, deep = trainer.fit_family([ForestParams(4, 12), ForestParams(8, 12)])
    standalone = trainer.fit(ForestParams(4, 12))
    assert pruned.model.totalNumNodes < deep.model.totalNumNodes
    assert (pruned.model.getMaxDepth(), deep.model.getMaxDepth()) == (4, 8)
    assert (
        pruned.model.toDebugString.splitlines()[1:]
        == standalone.model.toDebugString.splitlines()[1:]
    )
    assert pruned.importances() == pytest.approx(standalone.importances())
    assert index_by_key(collect_rows(pruned.score(examples)), "id") == index_by_key(
        collect_rows(standalone.score(examples)), "id"
    )


def test_grid_search_fits_only_the_deepest_forests_per_fold(examples, monkeypatch):
    param_grid = [
        ForestParams(depth, num_trees) for depth in (2, 4) for num_trees in (3, 5)
    ]
    make_trainer = partial(ForestTrainer, key="id", numbers=["width", "height"])
    trainer = make_trainer(examples.filter("fold != 1"))
    expected = evaluate_models(
        [trainer.fit(params) for params in param_grid],
        examples.filter("fold = 1"),
        Confusion.accuracy,
    )

    original_fit = ForestTrainer.fit
    fitted_params = []
    monkeypatch.setattr(
        ForestTrainer,
        "fit",
        lambda self, params: fitted_params.append(params) or original_fit(self, params),
    )
    search = grid_search(
        examples, make_trainer, param_grid, Confusion.accuracy, folds=2
    )
    assert [trial.fold_scores[1] for trial in search.trials] == expected
    assert Counter(fitted_params[:-1]) == {ForestParams(4, 3): 2, ForestParams(4, 5): 2}
    assert fitted_params[-1] == search.best.setting
