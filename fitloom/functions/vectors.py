"""Distances and dot products between rows and constant vectors, such as centroids and model weights."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, arrays_zip, expr, lit, unwrap_udt, zip_with

from fitloom.functions.literals import array_literal, quote_identifier


def array_sum(numbers: Column) -> Column:
    """Sum an array of doubles, returning 0 for an empty array."""
    return aggregate(numbers, lit(0.0), lambda acc, x: acc + x)


def squared_distance_to_point(columns: Sequence[str], point: Sequence[float]) -> Column:
    """Return the squared Euclidean distance from the named columns to a point."""
    diffs = [
        f"({quote_identifier(name)} - {float(value)!r}D)"
        for name, value in zip(columns, point, strict=True)
    ]
    return expr(" + ".join(f"{diff} * {diff}" for diff in diffs))


def squared_array_distance(left: Column, right: Column) -> Column:
    """Return the squared Euclidean distance between two arrays of equal length."""
    return array_sum(zip_with(left, right, lambda x, y: (x - y) * (x - y)))


def sparse_dot(vector: Column, weights: Sequence[float]) -> Column:
    """Return the dot product of a sparse ML vector and constant weights, visiting only stored entries."""
    vector_struct = unwrap_udt(vector)
    weight_array = array_literal(weights, "double")
    return array_sum(
        zip_with(
            vector_struct["values"],
            vector_struct["indices"],
            lambda x, i: x * weight_array[i],
        )
    )


def sparse_entries(vector: Column) -> Column:
    """Return a sparse ML vector's entries as an array of (index, value) structs in ascending index order."""
    vector_struct = unwrap_udt(vector)
    return arrays_zip(
        vector_struct["indices"].alias("index"), vector_struct["values"].alias("value")
    )


def vector_sum(vector: Column) -> Column:
    """Sum the elements of an ML vector."""
    return array_sum(unwrap_udt(vector)["values"])
