"""Vector expressions over ``ARRAY<DOUBLE>`` columns, evaluated inside the JVM.

Distances are squared Euclidean, summed from 0.0 over dimensions in order as
``(x - c) * (x - c)``: no square root, no weights and no ``x*x - 2xc + c*c``
expansion, so every path of the library computes bit-identical distances.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sq_dist(a: Column, b: Column) -> Column:
    """Squared Euclidean distance between two equal-length arrays."""
    return F.aggregate(
        F.zip_with(a, b, lambda x, y: (x - y) * (x - y)),
        F.lit(0.0).cast("double"),
        lambda acc, v: acc + v,
    )


def dist_list(features: Column, centroids: Column) -> Column:
    """Array of squared distances from ``features`` to each centroid of an array of centroids."""
    return F.transform(centroids, lambda c: sq_dist(features, c))


def argmin(values: Column) -> Column:
    """0-based position of the smallest value; exact ties go to the lowest position."""
    return (F.array_position(values, F.array_min(values)) - 1).cast("int")


def second_min(values: Column) -> Column:
    """Second smallest value of an array, equal to the smallest when it occurs twice."""
    return F.when(F.size(values) >= 2, F.element_at(F.array_sort(values), 2)).otherwise(
        F.array_min(values)
    )


def all_finite(arr: Column) -> Column:
    """True when every element is non-null, not NaN and not infinite."""
    return F.forall(
        arr,
        lambda x: x.isNotNull()
        & ~F.isnan(x)
        & (x != F.lit(float("inf")))
        & (x != F.lit(float("-inf"))),
    )


def has_null(arr: Column) -> Column:
    return F.exists(arr, lambda x: x.isNull())


def has_non_finite(arr: Column) -> Column:
    return F.exists(
        arr,
        lambda x: F.isnan(x) | (x == F.lit(float("inf"))) | (x == F.lit(float("-inf"))),
    )


def divide(arr: Column, by: Column) -> Column:
    return F.transform(arr, lambda x: x / by)


def array_sums(col_name: str, width: int) -> list[Column]:
    """Per-position sum aggregates of an array column (positions beyond a row's length add nothing)."""
    return [F.sum(F.get(F.col(col_name), i)).alias(f"_s{i}") for i in range(width)]


def gather_sums(width: int, length: Column) -> Column:
    """Rebuild the array of per-position sums produced by :func:`array_sums`."""
    return F.slice(F.array(*[F.col(f"_s{i}") for i in range(width)]), 1, length)


def round6(c: Column) -> Column:
    """Round half up to six decimals, identically in Spark and DuckDB (for reports)."""
    return F.floor(c * F.lit(1e6) + F.lit(0.5)) / F.lit(1e6)
