"""Text-to-number repairs that never raise.

Spark 4 runs with ANSI mode on, where a plain cast of dirty text throws.
All parsers here use ``try_cast`` so an unparseable value becomes NULL
under either ANSI setting.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact decimal types for money arithmetic; doubles would round 7% of 100 up to 8.
# An amount times a quantity or a rate fills the 38 digits that a decimal can have.
AMOUNT = "decimal(27,8)"
RATE = "decimal(10,4)"

INT_TEXT = r"^\s*[+-]?[0-9]+\s*$"
NUMBER_TEXT = r"^\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$"


def cast_int(c: Column) -> Column:
    """Integer text to int; ``01`` is 1, anything else (``1.5``, ``two``) is NULL."""
    return F.when(c.rlike(INT_TEXT), c.try_cast("int"))


def cast_number(c: Column, to: str = "double") -> Column:
    """Number text to a floating type; ``22d`` and ``NaN``, which casts accept, are NULL."""
    return F.when(c.rlike(NUMBER_TEXT), c.try_cast(to))


def strip_unit(c: Column, unit: str = "g") -> Column:
    """Remove every occurrence of ``unit`` (case-sensitive), then read an int: ``305g`` -> 305."""
    return cast_int(F.replace(c, F.lit(unit), F.lit("")))


def decimal_comma(c: Column) -> Column:
    """Turn every ``,`` into ``.`` and read a float: ``22,5`` -> 22.5, ``1,234.5`` -> NULL."""
    return cast_number(F.translate(c, ",", "."), "float")


def number_words(c: Column, words: Mapping[str, int] | None = None) -> Column:
    """Exact number words (``Two``) to ints, otherwise integer text; ``two`` is NULL."""
    words = {"Two": 2} if words is None else words
    out = cast_int(c)
    for word, value in words.items():
        out = F.when(c == F.lit(word), F.lit(value)).otherwise(out)
    return out


def strip_currency(c: Column, symbols: str = "$") -> Column:
    """``$12.50`` -> 12.5; ``1,299.00`` stays unparseable."""
    return cast_number(F.translate(c, symbols, ""))


def strip_percent(c: Column) -> Column:
    """``21%`` -> 21, still on a 0-100 scale."""
    return cast_number(F.translate(c, "%", ""))


def keep_numeric(c: Column) -> Column:
    """Keep only digits, ``.`` and ``-``: ``tax 3.10`` -> 3.1, ``1,5`` -> 15, ``Rs. 5`` -> 0.5."""
    return cast_number(F.regexp_replace(c, r"[^0-9.\-]", ""))


def abs_or_zero(c: Column) -> Column:
    """Absolute value with NULL as 0; the smallest int, whose negation overflows, becomes NULL."""
    return F.coalesce(F.abs(F.when(c != F.lit(-2147483648), c)), F.lit(0))
