"""Mean, standard deviation and z-score of integers, computed from order-independent sums.

Integer counts often lie exactly two standard deviations from their mean, where floating-point error
would make a threshold check depend on row order. The sums are therefore exact decimals, falling
back to doubles only beyond 38 digits. As plain sums, they work in grouped, windowed and streaming
aggregations.
"""

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

EXACT_DECIMAL_TYPE = "decimal(38,0)"
_EXACT_DECIMAL_LIMIT = 9e37


def moment_terms(value: Column) -> dict[str, Column]:
    """Return the per-row term of each sum. Aggregate with ``try_sum`` and keep these names."""
    as_decimal = value.cast(EXACT_DECIMAL_TYPE)
    as_double = value.cast("double")
    return {
        "_n": F.lit(1).cast("long"),
        "_total": as_decimal,
        "_squares": as_decimal * as_decimal,
        "_rough_squares": as_double * as_double,
    }


def moment_sums(value: Column, frequency: Column | None = None) -> list[Column]:
    """Return the aggregates that ``Deviation`` needs, optionally weighted by ``frequency``."""
    return [
        F.try_sum(term if frequency is None else F.try_multiply(term, frequency)).alias(
            name
        )
        for name, term in moment_terms(value).items()
    ]


class Deviation:
    """The deviation of ``value`` from the mean of a sample that includes it.

    ``get_sum`` looks up the sample's sums by name; by default they are columns of the same row.
    """

    def __init__(self, value: Column, get_sum: Callable[[str], Column] = F.col):
        value = value.cast(EXACT_DECIMAL_TYPE)
        self._n = get_sum("_n")
        self._total = get_sum("_total")
        # Center the sums on the value itself so that large counts lose no precision.
        self._offset = self._total - self._n * value
        shift = self._total + self._offset
        self._squares = F.when(
            get_sum("_rough_squares") < _EXACT_DECIMAL_LIMIT,
            F.try_subtract(get_sum("_squares"), F.try_multiply(value, shift)),
        )
        self._rough_squares = get_sum("_rough_squares") - value.cast(
            "double"
        ) * shift.cast("double")

    def mean(self) -> Column:
        """Return the sample mean."""
        return self._total.cast("double") / self._n

    def std(self) -> Column:
        """Return the sample standard deviation, or null for a single value."""
        sum_squares = F.coalesce(self._squares.cast("double"), self._rough_squares)
        centered_sum_squares = (
            sum_squares - F.pow(self._offset.cast("double"), 2) / self._n
        )
        return F.sqrt(
            F.try_divide(F.greatest(centered_sum_squares, F.lit(0.0)), self._n - 1)
        )

    def z_score(self) -> Column:
        """Return the absolute z-score, or 0 if the sample has no variance."""
        distance = F.abs(self._offset.cast("double")) / self._n
        return F.coalesce(F.try_divide(distance, self.std()), F.lit(0.0))

    def exceeds(self, threshold: float) -> Column:
        """Return whether the z-score exceeds ``threshold``, exactly unless the decimals overflow.

        With d the sum of differences from the value and q the sum of their squares, z > t is
        equivalent to d^2 (n - 1 + t^2 n) > t^2 n^2 q.
        """
        numerator, denominator = (Fraction(str(threshold)) ** 2).as_integer_ratio()
        n = self._n.cast(EXACT_DECIMAL_TYPE)
        weight = n * (numerator + denominator) - denominator
        left = F.try_multiply(F.try_multiply(self._offset, self._offset), weight)
        right = F.try_multiply(self._squares, n * n * numerator)
        return F.coalesce(left > right, self.z_score() > threshold)
