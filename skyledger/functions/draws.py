"""Deterministic pseudo-random values derived from a row key, a seed and a salt.

``rand`` depends on partitioning, so task retries or cluster resizing can change its output. Hashing
the key gives each row the same value on every run.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, xxhash64

_PROBABILITY_RESOLUTION = 1 << 40


def uniform_int(key: Column | str, seed: int, salt: str, num_values: int) -> Column:
    """Sample an integer in ``[0, num_values)``. Different salts give independent samples."""
    return pmod(xxhash64(lit(f"{salt}/{seed}"), key), lit(num_values))


def uniform_amount(
    key: Column | str, seed: int, salt: str, low: float, high: float
) -> Column:
    """Sample an amount with two decimal places between ``low`` and ``high``, inclusive."""
    min_cents = round(low * 100)
    max_cents = round(high * 100)
    if min_cents > max_cents:
        raise ValueError(f"the band from {low} to {high} is empty")
    cents = uniform_int(key, seed, salt, max_cents - min_cents + 1) + min_cents
    return (cents.cast("decimal(10,0)") * lit(Decimal("0.01"))).cast("decimal(10,2)")


def bernoulli(key: Column | str, seed: int, salt: str, probability: float) -> Column:
    """Sample a boolean that is true with the given probability."""
    return uniform_int(key, seed, salt, _PROBABILITY_RESOLUTION) < round(
        probability * _PROBABILITY_RESOLUTION
    )
