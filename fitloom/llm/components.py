"""Distributed connected components, computed without collecting the graph to the driver."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    explode,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from fitloom.llm.tasks import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the edges (``source``, ``target``) to its ``component``, given as a representative node.

    Each iteration contracts every node into the neighbour (or itself) with the smallest hash, using
    a new seed each time. This shrinks even a long chain by a constant factor, so the number of
    iterations is logarithmic and each processes less data. The minimum is computed with partial
    aggregation, so high-degree nodes do not cause skew.
    """
    mappings = []
    edges = stored(_deduplicate_edges(edges))
    for iteration in count():
        if mappings and edges.isEmpty():
            break
        endpoints = array("source", "target")
        neighbours = edges.withColumn("node", explode(endpoints)).withColumn(
            "neighbour", explode(endpoints)
        )
        representative = min_by("neighbour", xxhash64("neighbour", lit(iteration)))
        mapping = stored(
            neighbours.groupBy("node").agg(representative.alias("component"))
        )
        mappings.append(mapping)
        for column in ("source", "target"):
            edges = (
                edges.join(mapping.toDF(column, "merged"), column)
                .drop(column)
                .withColumnRenamed("merged", column)
            )
        edges = stored(_deduplicate_edges(edges))

    components = mappings.pop()
    for mapping in reversed(mappings):
        joined = mapping.join(
            components.toDF("component", "final"), "component", "left"
        )
        components = joined.select(
            "node", coalesce("final", "component").alias("component")
        )
    return components


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    min_node = least("source", "target")
    max_node = greatest("source", "target")
    return (
        edges.filter("source != target")
        .select(min_node.alias("source"), max_node.alias("target"))
        .distinct()
    )
