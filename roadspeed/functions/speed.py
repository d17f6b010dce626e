"""Speed arithmetic shared by the minute table, features and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Width of one speed class in km/h and the top, open class (11 classes, 0-10).
CLASS_WIDTH = 10
TOP_CLASS = 10
NUM_CLASSES = TOP_CLASS + 1
# Classes counted as congested: average below 20 km/h.
CONGESTED_CLASSES = (0, 1)


def _as_float(col: Column) -> Column:
    """``col`` rounded to 32-bit float, kept as a float expression.

    Catalyst folds ``cast(cast(x as float) as double)`` into ``cast(x as
    double)``, which would skip the rounding for integers above 2**24;
    ``nanvl`` (never NaN here) is an expression it does not fold.
    """
    return F.nanvl(col.cast("float"), F.lit(0.0).cast("float"))


def avg_speed(speed_sum: Column, vehicle_count: Column) -> Column:
    """Average speed divided in 32-bit floating point and widened to double.

    88 over 3 gives 29.33333396911621.  Both operands are rounded to float
    first.  Spark divides in double; rounding the double quotient to float
    equals dividing in float, because double carries more than twice the
    float precision.
    """
    quotient = _as_float(speed_sum).cast("double") / _as_float(vehicle_count).cast("double")
    return quotient.cast("float").cast("double")


def speed_class(avg: Column) -> Column:
    """Class of an average speed: integer part divided by the class width.

    Both divisions truncate toward zero and the result is capped at the top
    class: 9.99 gives 0, 29.99 gives 2, 100 and more give 10, -9.9 gives 0
    and -10 gives -1.  Averages below the 32-bit range saturate as an integer
    conversion does.
    """
    whole = F.greatest(F.least(avg, F.lit(1000.0)), F.lit(-2147483648.0)).cast("int")
    return F.when(avg >= CLASS_WIDTH * TOP_CLASS, F.lit(TOP_CLASS)).otherwise(_div(whole))


def _div(whole: Column) -> Column:
    """Integer division by the class width toward zero, capped at the top class."""
    quotient = ((whole - whole % CLASS_WIDTH) / CLASS_WIDTH).cast("int")
    return F.least(quotient, F.lit(TOP_CLASS))


def speed_band(speed: Column) -> Column:
    """Band of a raw speed: speed divided by 10 toward zero, capped at 10."""
    return _div(speed.cast("int"))


def is_congested(cls: Column) -> Column:
    """True for the congested classes (average below 20 km/h)."""
    return cls.isin(*CONGESTED_CLASSES)
