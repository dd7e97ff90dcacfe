"""Sequences, price response, unusual days and customer value on rows the tests make."""

import datetime as dt
import itertools
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from bazaar.jobs import star_schema
from bazaar.plans import customers, lifetime, patterns
from tests.compare import data_dir

DAY = dt.date(2024, 3, 1)


def test_sequences_equal_an_exhaustive_count(spark):
    draws = random.Random(4)
    rows = [
        (f"c{c}", draws.choice("aaabbcd"), DAY + dt.timedelta(days=draws.randint(0, 5)), draws.choice([1, 2, -1, None]))
        for c in range(60) for _ in range(draws.randint(1, 9))
    ]
    rows += [(None, "a", DAY, 1), ("c1", None, DAY, 1), ("c1", "a", None, 1), *[(f"x{i}", "rare", DAY, 1) for i in range(9)]]
    histories = {}
    for customer, product, day, quantity in rows:
        if None not in (customer, product, day) and (quantity or 0) > 0:
            histories.setdefault(customer, {}).setdefault(day, set()).add(product)
    counts = Counter()
    for days in histories.values():
        ordered = [days[d] for d in sorted(days)]
        followed = {p for n in range(2, 7) for chosen in itertools.combinations(ordered, n) for p in itertools.product(*chosen)}
        counts.update(followed)
    fewest = max(10, len(histories) / 20)
    fact = spark.createDataFrame(rows, "customer_id string, product_id string, transaction_date date, quantity int")
    found = patterns.purchase_sequences(fact, least=10)
    assert {tuple(r.products): (r.customers, r.share) for r in found.collect()} == {
        p: (n, n / len(histories)) for p, n in counts.items() if n >= fewest
    }
    assert patterns.purchase_sequences(fact, least=1000).count() == patterns.purchase_sequences(fact.limit(0)).count() == 0


def test_price_response_equals_least_squares(spark):
    draws = np.random.default_rng(2)
    rows = [("p", int(draws.integers(1, 9)), float(draws.integers(50, 900)), float(draws.integers(0, 60)), c) for c in ["INR", " usd ", "USD", "EUR"] * 40]
    rows += [("flat", 2, 10.0, 0.0, "INR"), ("flat", 3, 10.0, 0.0, "INR"), ("two", 1, 10.0, 0.0, "INR"), ("two", 4, 5.0, 0.0, "INR")]
    skipped = [("p", 0, 5.0, 0.0, "INR"), ("p", 1, 5.0, 100.0, "INR"), ("p", 1, 5.0, 0.0, None), (None, 1, 5.0, 0.0, "INR")]
    fact = spark.createDataFrame([*rows, *skipped], "product_id string, quantity int, unit_price double, discount_percent double, unit_price_currency string")
    found = {r.product_id: tuple(r)[1:] for r in patterns.price_response(fact).collect()}
    own = [r for r in rows if r[0] == "p"]
    names = sorted({r[4].strip().upper() for r in own})
    design = np.array([[np.log(r[2] * (1 - r[3] / 100)), *(r[4].strip().upper() == n for n in names)] for r in own], float)
    target = np.log([r[1] for r in own])
    fit, rest, _, _ = np.linalg.lstsq(design, target, rcond=None)
    error = np.sqrt(rest[0] / (len(own) - len(names) - 1) * np.linalg.inv(design.T @ design)[0, 0])
    assert found["p"] == (len(own), pytest.approx(fit[0], abs=1e-6), pytest.approx(error, abs=1e-6))
    assert found["flat"] == (2, None, None)
    assert found["two"] == (2, -2.0, None)


def test_planted_days_are_found_and_no_others(spark):
    draws = random.Random(6)
    planted = {("toys", DAY + dt.timedelta(days=100)): 400, (None, DAY + dt.timedelta(days=31)): -50}
    rows = []
    for name in ("toys", None):
        for k in range(200):
            day = DAY + dt.timedelta(days=k)
            rows.append((name, day, planted.get((name, day), 100 + 40 * (day.weekday() > 4) + draws.randint(-9, 9))))
    daily = spark.createDataFrame(rows, "category_name string, transaction_date date, units bigint")
    assert {(r.category_name, r.transaction_date): r.units for r in patterns.unusual_sales_days(daily).collect()} == planted
    assert patterns.unusual_sales_days(daily.limit(0)).count() == 0


def test_expected_value_beats_the_customers_own_past(spark):
    fact = star_schema(spark, data_dir("sf0.01")).fact.checkpoint()
    cut = fact.agg(F.max("transaction_date")).first()[0] - dt.timedelta(days=180)
    past = fact.where(F.col("transaction_date") <= F.lit(cut)).checkpoint()
    last = past.agg(F.max("transaction_date")).first()[0]
    expected = lifetime.lifetime_value(past)
    summary = customers.customer_purchase_summary(past).where("last_order_date is not null")
    assert expected.count() == summary.count()
    came = fact.where(F.col("transaction_date") > F.lit(cut)).groupBy("customer_id").agg(
        F.countDistinct("transaction_id").alias("came"), F.sum("net_amount_inr").alias("spent")
    )
    share = F.lit(180) / (F.datediff(F.lit(last), "first_order_date") + 1)
    rows = summary.join(expected, "customer_id").join(came, "customer_id", "left").fillna(0, ["came", "spent", "net_amount_inr"])

    def error(guess, truth):
        return F.sqrt(F.avg((guess - F.col(truth)) * (guess - F.col(truth))))

    orders, own_orders, spend, own_spend, low = rows.agg(
        error(F.col("expected_orders"), "came"), error(F.col("orders") * share, "came"),
        error(F.col("expected_spend_inr"), "spent"), error(F.col("net_amount_inr") * share, "spent"),
        F.least(F.min("expected_orders"), F.min("expected_spend_inr")),
    ).first()
    assert orders < own_orders
    assert spend < own_spend
    assert low >= 0


def test_value_of_few_customers_or_none(spark):
    schema = "customer_id string, transaction_id string, transaction_date date, net_amount_inr bigint"
    few = spark.createDataFrame([("a", "o1", DAY, 10), ("b", None, DAY, None), ("c", "o2", None, 5), (None, "o3", DAY, 1)], schema)
    found = {r.customer_id: tuple(r)[1:] for r in lifetime.lifetime_value(few).collect()}
    assert set(found) == {"a", "b"}
    assert all(v is not None and v >= 0 for pair in found.values() for v in pair)
    assert lifetime.lifetime_value(few.limit(0)).count() == 0


def test_value_reads_the_order_lines_once(spark):
    schema = "customer_id string, transaction_id string, transaction_date date, net_amount_inr bigint"
    lines = spark.createDataFrame([("a", "o1", DAY, 10), ("b", "o2", DAY, 7), (None, "o3", DAY, 1)], schema)
    seen = spark.sparkContext.accumulator(0)

    def read(day):
        seen.add(1)
        return day

    lifetime.lifetime_value(lines.withColumn("transaction_date", F.udf(read, "date")("transaction_date"))).collect()
    assert seen.value == 3
