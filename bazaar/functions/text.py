"""String repairs as native Column expressions.

Every function maps a Column to a Column, so Spark keeps the work inside
whole-stage code generation and NULL in gives NULL out.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_text(c: Column) -> Column:
    """Remove leading and trailing spaces (tabs and inner text are kept)."""
    return F.trim(c)


def strip_punctuation(c: Column) -> Column:
    """Keep only ASCII letters, digits and whitespace: ``B-032-grcy#`` -> ``B032grcy``."""
    return F.regexp_replace(c, r"[^A-Za-z0-9\s]", "")


def upper_code(c: Column) -> Column:
    """Trim spaces, then upper-case a code."""
    return F.upper(F.trim(c))


def normalize_token(c: Column, case: str = "lower") -> Column:
    """Trim spaces, then fold case; ``case`` is ``"lower"`` or ``"upper"``."""
    trimmed = F.trim(c)
    if case == "lower":
        return F.lower(trimmed)
    if case == "upper":
        return F.upper(trimmed)
    raise ValueError(f"case must be 'lower' or 'upper', not {case!r}")


def title_case(c: Column) -> Column:
    """First letter of each word upper case, the rest lower: ``MONDAY`` -> ``Monday``."""
    return F.initcap(c)


def quarter_label(quarter: Column, year: Column) -> Column:
    """``Q3-2025``; NULL when either part is NULL."""
    return F.concat(F.lit("Q"), quarter.cast("string"), F.lit("-"), year.cast("string"))


def week_label(week: Column, year: Column) -> Column:
    """``Week31-2025`` from a possibly negated ISO week; not zero-padded, NULL when a part is.

    The smallest int, whose absolute value overflows, counts as missing.
    """
    safe_week = F.abs(F.when(week != F.lit(-2147483648), week))
    return F.concat(F.lit("Week"), safe_week.cast("string"), F.lit("-"), year.cast("string"))


def replace_whole(c: Column, mapping: Mapping[str, str]) -> Column:
    """Whole-value, case-sensitive replacement; values not in ``mapping`` and NULL pass through."""
    cases = None
    for old, new in mapping.items():
        hit = c == F.lit(old)
        cases = F.when(hit, F.lit(new)) if cases is None else cases.when(hit, F.lit(new))
    return c if cases is None else cases.otherwise(c)


# Whole-value repairs of the brand feed's long category aliases.
CATEGORY_ALIASES = {"GROCERY": "GRCY", "BOOKS": "BKS", "TOYS": "TOY"}

# Whole-value, case-sensitive spelling repairs of product materials.
MATERIAL_FIXES = {"Coton": "Cotton", "Alumium": "Aluminum", "Ruber": "Rubber"}

# Sales channel recoding; other values, including 'Web', pass through unchanged.
CHANNEL_NAMES = {"web": "Website", "app": "Mobile"}
