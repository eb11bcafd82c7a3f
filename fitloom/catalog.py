"""Registry of queries that can be run by name on a directory of input tables."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from fitloom.plans import embeddings
from fitloom.plans.cars import assignment, clusters, prototypes
from fitloom.plans.cars import explore as car_explore
from fitloom.plans.cars import job as car_job
from fitloom.plans.churn import explore as churn_explore
from fitloom.plans.churn import features as churn_features
from fitloom.plans.churn import job as churn_job
from fitloom.plans.churn import models as churn_models
from fitloom.plans.churn import retraining, updates
from fitloom.plans.intake import deliveries, overview
from fitloom.plans.predictions import quality
from fitloom.plans.tweets import features as tweet_features
from fitloom.plans.tweets import feed
from fitloom.plans.tweets import job as tweet_job
from fitloom.plans.tweets import models as tweet_models
from fitloom.streaming import cars, customers, posts, predictions

Query = Callable[..., DataFrame]

QUERY_MODULES = (
    *(overview, deliveries),
    *(churn_job, churn_explore, churn_features, churn_models, updates, retraining),
    *(car_job, car_explore, prototypes, clusters, assignment, embeddings),
    *(tweet_job, tweet_features, tweet_models, feed),
    quality,
    *(customers, cars, posts, predictions),
)


def discover_queries() -> dict[str, Query]:
    """Return the public ``(spark, data_dir) -> DataFrame`` functions in ``QUERY_MODULES``, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and _is_query_function(function)
    }


def _is_query_function(function: Callable) -> bool:
    signature = inspect.signature(function)
    return (
        list(signature.parameters)[:2] == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )
