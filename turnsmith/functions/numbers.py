"""Division-by-zero-safe ratios, exact integer division and deterministic random values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


def percent(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a percentage, or null if the denominator is zero."""
    return F.try_divide(numerator * 100.0, denominator)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or zero if the denominator is zero or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient of non-negative numbers without casting to floating point."""
    return F.call_function("div", dividend, F.lit(divisor))


def total(values: Column | str) -> Column:
    """Sum a column, returning zero instead of null for empty input."""
    return F.coalesce(F.sum(values), F.lit(0))


def seeded_hash(salt: str, seed: int, *keys: Column | str) -> Column:
    """Return a 64-bit hash of the keys. Different salts give independent hashes for the same seed."""
    return F.xxhash64(F.lit(f"{salt}:{seed}"), *keys)


def seeded_uniform(salt: str, seed: int, *keys: Column | str) -> Column:
    """Return a uniform value in [0, 1) that depends only on the salt, seed and keys.

    Unlike ``rand``, it is deterministic regardless of partitioning, row order or task retries.
    """
    return F.shiftrightunsigned(seeded_hash(salt, seed, *keys), 11) / float(2**53)
