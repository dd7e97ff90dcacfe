"""Column repairs on small hand-made rows, with ANSI mode on and off.

The values are invented for the tests to exercise each repair's edge cases.
"""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from bazaar.functions import dates, lookups, money, numbers, text
from bazaar.plans import gold, silver


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def session(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield spark
    spark.conf.set("spark.sql.ansi.enabled", before)


def one_column(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {kind}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_strip_punctuation(session):
    assert one_column(session, ["AB-1#", "a_b c", None], text.strip_punctuation) == ["AB1", "ab c", None]


def test_whole_value_repairs(session):
    def fix(c):
        return text.replace_whole(c, text.CATEGORY_ALIASES)

    def recode(c):
        return text.replace_whole(c, text.CHANNEL_NAMES)

    assert one_column(session, ["BOOKS", "books", "ZZZ", None], fix) == ["BKS", "books", "ZZZ", None]
    assert one_column(session, ["web", "Web", "app", None], recode) == ["Website", "Web", "Mobile", None]


def test_unit_and_comma_numbers(session):
    weights = one_column(session, ["305g", "305G", "1kg", "1.5g", "30.5g", None],
                         lambda c: numbers.strip_unit(c, "g"))
    assert weights == [305, None, None, None, None, None]
    lengths = one_column(session, ["22,5", "1,234.5", "7.5", None], numbers.decimal_comma)
    assert lengths == [22.5, None, 7.5, None]


def test_quantity_price_percent_tax(session):
    assert one_column(session, ["Two", "3", "two", "-1", "01", None], numbers.number_words) == [2, 3, None, -1, 1, None]
    prices = one_column(session, ["$12.50", "$1,200", "10.00"], numbers.strip_currency)
    assert prices == [12.5, None, 10.0]
    assert one_column(session, ["21%", "7.5%", "0"], numbers.strip_percent) == [21.0, 7.5, 0.0]
    taxes = one_column(session, ["-3.25 USD", "1,5", "Rs. 5", "n/a", "tax 3.10"], numbers.keep_numeric)
    assert taxes == [-3.25, 15.0, 0.5, None, 3.1]


def test_dates_and_times(session):
    parsed = one_column(session, ["02-08-2025", "31-02-2025", "3-2-2025", "2025/02/03"],
                        lambda c: dates.date_from_text(c, dates.CALENDAR_DATE))
    assert parsed == [date(2025, 8, 2), None, None, None]
    keys = one_column(session, ["02-08-2025"], lambda c: dates.date_key(dates.date_from_text(c, dates.CALENDAR_DATE)))
    assert keys == [20250802]
    names = one_column(session, ["02-08-2025"], lambda c: dates.month_name(dates.date_from_text(c, dates.CALENDAR_DATE)))
    assert names == ["August"]
    stamps = one_column(session, ["2025-03-04 05:06:07", "04-03-2025 05:06", "2025/03/04 05:06:07"],
                        dates.timestamp_from_text)
    assert stamps == [datetime(2025, 3, 4, 5, 6, 7), datetime(2025, 3, 4, 5, 6), None]


def test_labels_and_flags(session):
    df = session.createDataFrame([(-31, 2025, 3, "SATURDAY"), (5, None, None, None)],
                                 "w int, y int, q int, d string")
    rows = df.select(text.week_label(F.col("w"), F.col("y")), text.quarter_label(F.col("q"), F.col("y")),
                     text.title_case(F.col("d"))).collect()
    assert [tuple(r) for r in rows] == [("Week31-2025", "Q3-2025", "Saturday"), (None, None, None)]
    assert one_column(session, [-4, None, 7], numbers.abs_or_zero, "int") == [4, 0, 7]


def test_coupon_tokens(session):
    assert one_column(session, ["SAVE10  ", " ", "NOËL15", None],
                      lambda c: text.normalize_token(c, "lower")) == ["save10", "", "noël15", None]


def test_regions(session):
    df = session.createDataFrame(
        [("Australia", "WA"), ("United States", "WA"), ("Canada", None), ("Canada", "IL"), ("India", "MH ")],
        "country string, state string")
    got = [r[0] for r in df.select(lookups.region_for(F.col("country"), F.col("state"))).collect()]
    assert got == ["West", "Other", "Other", "Other", "Other"]
    matched = [r[0] for r in df.select(lookups.region_matched(F.col("country"), F.col("state"))).collect()]
    assert matched == [True, False, False, True, False]


MONEY_CASES = [
    # quantity, price, discount, tax, currency -> gross, discount, net, net INR
    ("3", "19.99", "10%", "2", "INR", 59.97, 6, 55.97, 56),
    ("Two", "$50", "7%", "4.50", "usd", 100.0, 7, 97.5, 8609),
    ("-1", "15", "10%", "0", "INR", -15.0, -1, -14.0, -14),
    ("1", "200", "0%", "10", "EUR", 200.0, 0, 210.0, None),
    ("1", "200", None, "10", "GBP", 200.0, None, None, None),
    ("3", "12.34567", "33.33333%", "0", "INR", 37.03701, 13, 24.03701, 25),
    ("1", "300000000000000.5", "200000%", "0", "EUR", 300000000000000.5, 600000000000001000, -599700000000000999.5, None),
    ("1", "100", "0.000000001%", "0", "INR", 100.0, 1, 99.0, 99),
    ("12", "20000000000000000", "7%", "0", "INR", 2.4e17, 16800000000000000, 2.232e17, 223200000000000000),
    ("1", "20000000000000000", "0.000000000000001%", "0.25", "INR", 2e16, 1, 2e16, 20000000000000000),
]


def _typed_money(session, cases):
    rows = [(q, p, d, t, c) for q, p, d, t, c, *_ in cases]
    raw = session.createDataFrame(rows, "quantity string, unit_price string, discount_pct string, "
                                        "tax_amount string, unit_price_currency string")
    return raw.select(
        numbers.number_words(F.col("quantity")).alias("quantity"),
        numbers.strip_currency(F.col("unit_price")).alias("unit_price"),
        numbers.strip_percent(F.col("discount_pct")).alias("discount_pct"),
        numbers.keep_numeric(F.col("tax_amount")).alias("tax_amount"),
        "unit_price_currency",
        F.lit(None).cast("date").alias("dt"), F.lit(None).cast("timestamp").alias("order_ts"),
        F.lit("o").alias("order_id"), F.lit(1).alias("item_seq"), F.lit("p").alias("product_id"),
        F.lit("c").alias("customer_id"), F.lit("web").alias("channel"), F.lit(None).cast("string").alias("coupon_code"),
    )


def test_money_is_exact(session):
    got = gold.fact_order_items(_typed_money(session, MONEY_CASES)).select(
        "gross_amount", "discount_amount", "net_amount", "net_amount_inr").collect()
    assert [tuple(r) for r in got] == [tuple(case[5:]) for case in MONEY_CASES]


def test_discount_rounds_up_exactly(session):
    df = session.createDataFrame([(Decimal("100"), Decimal("7")), (Decimal("-15"), Decimal("10")),
                                  (Decimal("-1.5"), Decimal("100"))], "g decimal(20,4), p decimal(9,4)")
    assert [r[0] for r in df.select(money.discount_amount(F.col("g"), F.col("p"))).collect()] == [7, -1, -1]


def test_order_line_key_keeps_padding_apart(session):
    rows = [("7", "1", datetime(2025, 1, 1)), ("7", "1", datetime(2025, 1, 2)), ("7", "01", datetime(2025, 1, 1))]
    raw = session.createDataFrame(rows, "order_id string, item_seq string, landed_at timestamp")
    for name in ("dt", "order_ts", "customer_id", "product_id", "quantity", "unit_price_currency", "unit_price",
                 "discount_pct", "tax_amount", "channel", "coupon_code"):
        raw = raw.withColumn(name, F.lit(None).cast("string"))
    out = silver.latest_order_lines(raw).orderBy("item_seq").collect()
    assert [(r.item_seq, r.landed_at.day) for r in out] == [("01", 1), ("1", 2)]


def test_oversized_amounts_become_null_not_errors(session):
    # Made-up extreme values that overflow the amount types.
    case = [("2000000000", "99999999999999999.99", "10%", "1", "INR", 2e26, None, None, None)]
    got = gold.fact_order_items(_typed_money(session, case)).select(
        "gross_amount", "discount_amount", "net_amount", "net_amount_inr").collect()
    assert [tuple(r) for r in got] == [(2e26, None, None, None)]


def test_only_number_text_is_a_number(session):
    lengths = ["22,5", "22d", "22.5f", "NaN", "Infinity", "1,234.5", " 7 ", ".5", "1e2", "", None]
    assert one_column(session, lengths, numbers.decimal_comma) == [22.5, None, None, None, None, None, 7.0, 0.5, 100.0, None, None]
    assert one_column(session, ["33.33333%", "100000%"], numbers.strip_percent) == [33.33333, 100000.0]
