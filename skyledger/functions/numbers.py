"""Exact decimal arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count, try_divide
from pyspark.sql.types import DecimalType

# Monetary totals need more precision than individual prices.
MONEY_TOTAL_TYPE = DecimalType(20, 2)


def exact_mean(column: Column | str, precision: int, scale: int) -> Column:
    """Compute the mean of a decimal column, rounded once, half away from zero.

    ``avg`` keeps only four more decimal places than its input, so rounding its result again can be
    off by one in the last digit.
    """
    return try_divide(F.sum(column), count(column)).cast(DecimalType(precision, scale))
