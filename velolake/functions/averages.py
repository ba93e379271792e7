"""Averages that must come out identical on every engine and partitioning.

Floating-point sums depend on summation order, so a mean rounded to one place
can flip near a tie.  Distances carry exactly two decimal places, so they are
summed as whole hundredths (exact 64-bit integers) and the rounded mean is
computed with integer arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hundredths(c: str) -> str:
    """SQL for a 2-place value as a whole number of hundredths."""
    return f"cast(round(`{c}` * 100) as bigint)"


def exact_mean_one_place(c: str) -> Column:
    """Mean of non-negative 2-place values, rounded half up to one place; NULL if none.

    ``(sum + 5n) div 10n`` over whole hundredths is the mean in tenths rounded
    half up, computed with exact 64-bit integers.
    """
    h = hundredths(c)
    return F.expr(
        f"CASE WHEN count({h}) > 0 THEN "
        f"cast((sum({h}) + 5 * count({h})) div (10 * count({h})) as double) / 10 END"
    )


def truncated_mean_minutes(seconds: str) -> Column:
    """(sum of each duration in whole minutes, truncated) divided by the row count, truncated.

    Integer ``div`` keeps every step exact; ``seconds`` names an integer column.
    """
    return F.expr(f"sum(`{seconds}` div 60) div count(*)")
