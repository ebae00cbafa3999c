"""Exact decimal rounding of a ratio."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def mean_half_even(total: Column, count: Column, scale: int = 2, precision: int = 12) -> Column:
    """``total / count`` rounded half to even to ``scale`` places, computed exactly.

    ``total`` is an exact decimal sum. The quotient of the scaled integer
    ``total * 10^scale`` by ``count`` is formed with integer arithmetic and a
    remainder, so no intermediate rounding can create or hide a tie.
    NULL when ``count`` is 0 or ``total`` is NULL.
    """
    scaled = (total * F.lit(10 ** scale)).cast("decimal(38,0)")
    n = count.cast("decimal(38,0)")
    mag = F.abs(scaled)
    q0 = F.floor(mag / n).cast("decimal(38,0)")
    r0 = mag - q0 * n
    q1 = F.when(r0 < 0, q0 - 1).when(r0 >= n, q0 + 1).otherwise(q0)
    r1 = mag - q1 * n
    twice = r1 * 2
    q = (F.when(twice > n, q1 + 1)
         .when((twice == n) & (F.pmod(q1, F.lit(2)) == 1), q1 + 1)
         .otherwise(q1))
    signed = F.when(scaled < 0, -q).otherwise(q)
    return F.when(n > 0, (signed / F.lit(10 ** scale)).cast(f"decimal({precision},{scale})"))
