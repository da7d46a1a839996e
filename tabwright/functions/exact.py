"""Exact arithmetic on counts whose products overflow 64 bits."""

from pyspark.sql import Column
from pyspark.sql.functions import array, call_function

EXACT_INTEGER_TYPE = "decimal(38,0)"
_LIMB_BASE = 10**12
_N_LIMBS = 5


def to_exact_integer(count: Column) -> Column:
    """Cast a count to a 38-digit decimal so that multiplying it by another count stays exact."""
    return count.cast(EXACT_INTEGER_TYPE)


def fraction_sort_key(numerator: Column, denominator: Column) -> Column:
    """A sort key that orders fractions between 0 and 1 exactly, equal ones alike.

    The key is the first 60 decimals, found by long division. That tells apart any two fractions
    with denominators below 10**26, where a double stops being able to at about 10**8.
    """
    remainder = to_exact_integer(numerator)
    denominator = to_exact_integer(denominator)
    limbs = []
    for _ in range(_N_LIMBS):
        shifted = remainder * _LIMB_BASE
        limbs.append(call_function("div", shifted, denominator))
        remainder = shifted % denominator
    return array(*limbs)
