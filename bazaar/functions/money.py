"""Order-line money arithmetic in exact decimals.

Amounts keep 8 decimals and rates 4, and percentages as many as they have.
Every product below fits in 38 digits without losing scale, so rounding up
with ``ceil`` is exact (7% of 100 is 7, not 8).
A NULL operand gives NULL, and so does an amount too large for its type
(``try_cast``), under ANSI mode or not.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from bazaar.functions.numbers import AMOUNT, RATE

# INR per unit of each currency, a fixed snapshot dated 2025-10-15.
INR_RATES = {
    "INR": "1.00",
    "AED": "24.18",
    "AUD": "57.55",
    "CAD": "62.93",
    "GBP": "117.98",
    "SGD": "68.18",
    "USD": "88.29",
}


# Types of an amount and a percentage whose product is exact. Usual values fit the first pair; the others
# are for percentages of many decimals, and for large amounts, which have few or none.
FACTORS = (
    ("decimal(24,8)", "decimal(13,8)"), ("decimal(19,8)", "decimal(18,16)"), ("decimal(27,8)", "decimal(10,2)"),
    ("decimal(26,0)", "decimal(11,8)"), ("decimal(20,0)", "decimal(17,16)"),
)


def gross_amount(quantity: Column, unit_price: Column) -> Column:
    """quantity x unit price."""
    return quantity.cast("decimal(10,0)") * unit_price.try_cast(AMOUNT)


def discount_amount(gross: Column, pct: Column) -> Column:
    """Smallest whole unit >= gross x pct / 100 (-1.5 gives -1)."""
    out = F.lit(None).cast("bigint")
    for amount, percent in reversed(FACTORS):
        exact, share = gross.try_cast(amount), pct.try_cast(percent)
        hundredfold = F.ceil(exact * share)  # rounding up twice is rounding up once
        rounded = F.ceil(hundredfold * F.lit(0.01).cast("decimal(2,2)")).try_cast("bigint")
        out = F.when((exact == gross) & (share.cast("double") == pct), rounded).otherwise(out)
    return out


def net_amount(gross: Column, discount: Column, tax: Column) -> Column:
    """gross - discount + tax."""
    return gross.try_cast("decimal(36,8)") - discount.try_cast("decimal(20,0)") + tax.try_cast(AMOUNT)


def currency_code(currency: Column) -> Column:
    """The currency without padding, in upper case."""
    return F.upper(F.trim(currency))


def rate_for(currency: Column, rates: Mapping[str, str] | None = None) -> Column:
    """Rate for a trimmed, upper-cased currency code; NULL for unknown or NULL codes.

    The lookup is a literal map evaluated inside the projection, so the
    conversion needs no join, no broadcast and no shuffle at any scale.
    """
    rates = INR_RATES if rates is None else rates
    table = F.create_map(
        *[x for code, rate in rates.items() for x in (F.lit(code), F.lit(rate).cast(RATE))]
    )
    return F.try_element_at(table, currency_code(currency))


def convert_currency(net: Column, rate: Column) -> Column:
    """Smallest whole rupee >= net x rate."""
    return F.ceil(net.try_cast(AMOUNT) * rate.try_cast(RATE)).try_cast("bigint")
