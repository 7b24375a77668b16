"""Column expressions that validate the check digits of account numbers."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The digit sum of 2 * d, indexed by digit d.
_LUHN_DOUBLED_DIGITS = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)
# Digit weights for bank routing numbers, repeating from the rightmost digit.
_ROUTING_WEIGHTS = (1, 7, 3)


def _passes_mod10(
    number: Column, term_fn: Callable[[Column, Column], Column]
) -> Column:
    """Check that ``term_fn(digit, index)`` sums to 0 mod 10. Index 0 is the rightmost digit."""
    digits = F.regexp_extract_all(F.reverse(number), F.lit("[0-9]"), 0).cast(
        "array<int>"
    )
    return (
        F.aggregate(F.transform(digits, term_fn), F.lit(0), lambda acc, x: acc + x) % 10
        == 0
    )


def passes_luhn(number: Column) -> Column:
    """Return whether the digits in a string pass the Luhn check used by payment cards."""
    doubled = F.lit(list(_LUHN_DOUBLED_DIGITS))
    return _passes_mod10(
        number,
        lambda digit, index: F.when(index % 2 == 1, doubled[digit]).otherwise(digit),
    )


def passes_routing_check(number: Column) -> Column:
    """Return whether the digits in a string pass the ABA routing number checksum."""
    weights = F.lit(list(_ROUTING_WEIGHTS))
    return _passes_mod10(number, lambda digit, index: digit * weights[index % 3])


def passes_mod97(iban: Column) -> Column:
    """Return whether an IBAN passes the mod-97 check.

    With its first four characters moved to the end and A-Z read as 10-35, it must be 1 modulo 97.
    """

    def update_remainder(remainder: Column, char: Column) -> Column:
        return F.concat(remainder.cast("string"), F.conv(char, 36, 10)).cast("int") % 97

    rotated = F.concat(F.substr(iban, F.lit(5)), F.left(iban, F.lit(4)))
    return (
        F.aggregate(
            F.regexp_extract_all(rotated, F.lit("[A-Z0-9]"), 0),
            F.lit(0),
            update_remainder,
        )
        == 1
    )
