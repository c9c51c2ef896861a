"""Numeric expressions."""

from __future__ import annotations

import math
import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

_EXPANSION_TERMS = 60


def total(terms: Iterable[Column]) -> Column:
    """Return the row-wise sum of the given columns."""
    return reduce(operator.add, terms)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with a logical AND."""
    return reduce(operator.and_, conditions)


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def is_finite(value: Column) -> Column:
    """Return false for NaN and infinite values. Relies on Spark ordering NaN above infinity."""
    return F.abs(value.cast("double")) < math.inf


def finite_or_zero(value: Column) -> Column:
    """Cast to double, replacing null, NaN and infinite values with 0."""
    return F.when(is_finite(value), value.cast("double")).otherwise(0.0)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null if ``denominator`` is 0. Decimal division would lose precision."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def harmonic_mean(first: Column, second: Column) -> Column:
    """Return the harmonic mean of two ratios, or 0 if both are 0."""
    return null_to_zero(safe_divide(2 * first * second, first + second))


def evaluate_polynomial(value: Column, coefficients: Sequence[float]) -> Column:
    """Evaluate a polynomial using Horner's method. ``coefficients`` starts with the constant term."""
    return reduce(
        lambda acc, coefficient: acc * value + coefficient,
        reversed(coefficients),
        F.lit(0.0),
    )


def bucketize(value: Column, thresholds: Sequence[float]) -> Column:
    """Return the number of ascending ``thresholds`` that the value strictly exceeds. Null and NaN map to bucket 0.

    ``Bucketizer`` is unsuitable because it assigns boundary values to the upper bucket and rejects duplicate splits.
    """
    result = F.when(F.isnan(value), 0)
    for bucket in range(len(thresholds), 0, -1):
        result = result.when(value > thresholds[bucket - 1], bucket)
    return result.otherwise(0)


def chi_squared_tail(statistic: Column) -> Column:
    """Return the upper-tail probability of ``statistic`` under a chi-squared distribution with one degree of freedom.

    Computed as twice the normal tail, using a power series near 0 and Laplace's continued fraction elsewhere
    (Abramowitz and Stegun, 26.2.11 and 26.2.14). Accurate to about 1e-15.
    """
    z = F.sqrt(statistic)
    twice_density = F.exp(-statistic / 2) * math.sqrt(2 / math.pi)
    term_indices = F.sequence(F.lit(_EXPANSION_TERMS), F.lit(1))
    series = F.aggregate(
        term_indices, F.lit(1.0), lambda acc, n: 1 + acc * statistic / (2 * n + 1)
    )
    continued_fraction = F.aggregate(
        term_indices, z, lambda acc, n: z + F.try_divide(n, acc)
    )
    return F.when(z < 3, 1 - twice_density * z * series).otherwise(
        F.try_divide(twice_density, continued_fraction)
    )


def normal_cdf(value: Column) -> Column:
    """Evaluate the standard normal cumulative distribution function at ``value``."""
    tail = chi_squared_tail(value * value) / 2
    return F.when(value < 0, tail).otherwise(1 - tail)
