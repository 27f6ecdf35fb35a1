"""Row-level expressions that complement Spark's built-in array functions."""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array, expr, get, size, transform, when


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating `value` once even if `body` uses it inside a loop."""
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Return the inclusive prefix scan of an array (running totals by default).

    The stride doubles with every pass, giving O(n log n) work. Appending the totals one by one
    would copy the array n times.
    """
    strides = expr("transform(sequence(0, 30), power -> shiftleft(1, power))")

    def scan_pass(acc: Column, stride: Column) -> Column:
        def combine_at(x: Column, i: Column) -> Column:
            return when(i >= stride, combine(get(acc, i - stride), x)).otherwise(x)

        return transform(acc, combine_at)

    def scan(items: Column) -> Column:
        return aggregate(
            F.filter(strides, lambda stride: stride < size(items)), items, scan_pass
        )

    return let(values, scan)
