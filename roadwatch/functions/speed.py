"""Average speed of a traversal, with the numeric behaviour the rules fix.

The quotient distance / duration is taken in 32-bit float: both operands are
converted to float and the quotient is rounded to float before it becomes a
double and is scaled from m/s to mph.  Plain double division changes the
rounded result in a few percent of cases (15854 m in 360 s gives 98.5123 mph,
not 98.5124).  Spark divides floats in double; since double carries more than
twice float's precision, rounding that quotient back to float yields exactly
the float32 quotient.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadwatch.defaults import MPS_TO_MPH

# Rounding an infinite speed saturates at the largest long before the
# division by 10000; this is that value as a double.
SATURATED_SPEED = 9.223372036854776e14


def traversal_mph(distance: Column, duration: Column) -> Column:
    """Speed in mph of ``distance`` metres covered in ``duration`` seconds.

    A zero duration gives +infinity for a positive distance (-infinity for a
    negative one) and null when the distance is zero too, never an error.
    """
    quotient = (distance.cast("float") / duration.cast("float")).cast("float")
    return (
        F.when(duration != 0, quotient.cast("double") * F.lit(MPS_TO_MPH))
        .when(distance > 0, F.lit(float("inf")))
        .when(distance < 0, F.lit(float("-inf")))
    )


def round_speed(mph: Column) -> Column:
    """Round to four decimals, halves up: ``floor(mph * 10000 + 0.5) / 10000``.

    Infinite speeds saturate to +/-9.223372036854776E14; null stays null.
    """
    finite = F.floor(mph * F.lit(10000.0) + F.lit(0.5)).cast("double") / F.lit(10000.0)
    return (
        F.when(mph == F.lit(float("inf")), F.lit(SATURATED_SPEED))
        .when(mph == F.lit(float("-inf")), F.lit(-SATURATED_SPEED))
        .otherwise(finite)
    )
