"""32-bit integer arithmetic with two's-complement wrap-around."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def int_difference(a: Column, b: Column) -> Column:
    """``a - b`` for int columns, wrapping around on 32-bit overflow.

    Distances and durations are differences of extremes; with unchecked input
    values they can exceed the int range, where the rules specify the
    wrapped 32-bit result rather than an error.
    """
    wide = a.cast("long") - b.cast("long")
    return (F.pmod(wide + F.lit(2**31), F.lit(2**32)) - F.lit(2**31)).cast("int")
