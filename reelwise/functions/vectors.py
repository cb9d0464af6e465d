"""Arithmetic on feature arrays, in double precision.

The sums are written out term by term because higher-order functions are interpreted, not compiled.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def dot(left: str, right: str, rank: int) -> Column:
    """The dot product of two array columns."""
    return F.expr(
        " + ".join(f"double({left}[{i}]) * {right}[{i}]" for i in range(rank))
    )


def l2_norm(vector: str, rank: int) -> Column:
    """The Euclidean length of an array column."""
    return F.sqrt(dot(vector, vector, rank))


def distance(left: str, right: str, rank: int) -> Column:
    """The Euclidean distance between two array columns."""
    return F.sqrt(
        F.expr(
            " + ".join(
                f"pow(double({left}[{i}]) - {right}[{i}], 2)" for i in range(rank)
            )
        )
    )


def divide_by_scalar(vector: str, divisor: str, rank: int) -> Column:
    """An array column with every value divided by a number column."""
    return F.expr(
        "array({})".format(
            ", ".join(f"double({vector}[{i}]) / {divisor}" for i in range(rank))
        )
    )


def mean_vector(vector: str, rank: int) -> Column:
    """Aggregate: the mean of an array column, position by position."""
    return F.expr(
        "array({})".format(", ".join(f"avg({vector}[{i}])" for i in range(rank)))
    )
