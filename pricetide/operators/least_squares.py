"""Row-wise solver for small least-squares problems, using only column expressions."""

from collections.abc import Sequence
from math import prod

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, try_divide

from pricetide.functions.numeric import total


def solve_normal_equations(df: DataFrame, size: int) -> DataFrame:
    """Solve ``gram * solution = moments`` in each row, adding ``solution`` and ``determinant``.

    ``gram`` is an array of ``size`` arrays; ``moments`` and ``solution`` are arrays. A Gram matrix
    is positive semi-definite, so Gauss-Jordan elimination needs no row swaps. If it is singular,
    the determinant is null or zero up to rounding error, and the solution is invalid.
    """
    augmented = [[f"_cell_{i}_{j}" for j in range(size + 1)] for i in range(size)]
    system = df.withColumns(
        {augmented[i][j]: col("gram")[i][j] for i in range(size) for j in range(size)}
        | {augmented[i][size]: col("moments")[i] for i in range(size)}
    )
    for pivot in range(size):
        updates = {}
        for j in range(pivot + 1, size + 1):
            scaled = try_divide(augmented[pivot][j], augmented[pivot][pivot])
            updates[augmented[pivot][j]] = scaled
            for row in augmented[:pivot] + augmented[pivot + 1 :]:
                updates[row[j]] = col(row[j]) - col(row[pivot]) * scaled
        system = system.withColumns(updates)
    return system.select(
        *df.columns,
        array(*[row[size] for row in augmented]).alias("solution"),
        prod(col(augmented[pivot][pivot]) for pivot in range(size)).alias(
            "determinant"
        ),
    )


def fitted_value(terms: Sequence[Column]) -> Column:
    """Return the dot product of ``terms`` and the coefficients in ``solution``."""
    return total(col("solution")[i] * term for i, term in enumerate(terms))
