"""Column expressions that Spark lacks: let bindings, regex match offsets, tail probabilities."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, however often ``body`` references it, even inside lambdas."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def total(values: Column, data_type: str = "double") -> Column:
    """Sum the elements of an array."""
    return F.aggregate(values, F.lit(0).cast(data_type), lambda acc, x: acc + x)


def locate_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as structs of ``start`` and ``value``.

    ``start`` is an offset in code points: the total length of all preceding matches and gaps. This
    prefix sum is computed in blocks, because growing an array one element at a time would be
    quadratic in the number of matches.
    """

    def attach_offsets(values: Column, deltas: Column) -> Column:
        size = F.ceil(F.sqrt(F.size(deltas))).cast("int")
        starts = F.sequence(F.lit(1), F.size(deltas), size)
        block_sums = F.transform(
            starts, lambda start: total(F.slice(deltas, start, size), "int")
        )

        def build_match(sums: Column, value: Column, index: Column) -> Column:
            offset = index % size
            preceding = F.slice(sums, 1, F.floor(index / size).cast("int"))
            end = total(
                F.concat(preceding, F.slice(deltas, index - offset + 1, offset + 1)),
                "int",
            )
            return F.struct(
                (end - F.length(value)).alias("start"), value.alias("value")
            )

        return let(
            block_sums,
            lambda sums: F.transform(values, lambda x, i: build_match(sums, x, i)),
        )

    def locate_values(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        deltas = F.zip_with(
            gaps, values, lambda gap, value: F.length(gap) + F.length(value)
        )
        matches = let(deltas, lambda bound: attach_offsets(values, bound))
        return F.when(F.size(values) > 0, matches).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_values)


def normal_tail(z: Column) -> Column:
    """Approximate P(Z > z) to within 0.3% for any z (Börjesson and Sundberg, 1979)."""

    def approximate_tail(x: Column) -> Column:
        divisor = 0.661 * F.abs(x) + 0.339 * F.sqrt(x * x + 5.51)
        upper_tail = F.exp(-x * x / 2) / (math.sqrt(2 * math.pi) * divisor)
        return F.when(x >= 0, upper_tail).otherwise(1 - upper_tail)

    return let(z, approximate_tail)


def chi_squared_tail(statistic: Column, dof: Column) -> Column:
    """Approximate P(X > statistic) using the Wilson-Hilferty (1931) cube-root transformation."""
    variance = 2 / (9 * dof)
    return normal_tail((F.cbrt(statistic / dof) - 1 + variance) / F.sqrt(variance))
