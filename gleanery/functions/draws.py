"""Deterministic pseudorandom values derived from a seed and a row's key columns.

Unlike ``rand``, the results are stable across repartitioning and task retries.
``salt`` keeps different random values for the same row independent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gleanery.functions.binding import ColumnOrName

DEFAULT_SEED = 42


def random_bits(seed: int, salt: str, *key_cols: ColumnOrName) -> Column:
    """Return 64 pseudorandom bits as a bigint."""
    return F.xxhash64(F.lit(f"{salt}:{seed}"), *key_cols)


def random_int_below(
    bound: ColumnOrName | int, seed: int, salt: str, *key_cols: ColumnOrName
) -> Column:
    """Return a pseudorandom bigint in ``[0, bound)``."""
    return F.pmod(
        random_bits(seed, salt, *key_cols),
        F.lit(bound) if isinstance(bound, int) else bound,
    )


def random_fraction(seed: int, salt: str, *key_cols: ColumnOrName) -> Column:
    """Return a pseudorandom double in ``[0, 1)``."""
    return F.shiftrightunsigned(random_bits(seed, salt, *key_cols), 11) / float(2**53)
