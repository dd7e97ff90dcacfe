"""Model jobs have no single right answer; these tests check their contracts and quality."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from bazaar.jobs import insights
from bazaar.plans import models, reports
from bazaar.plans.star import Star
from tests.compare import data_dir


@pytest.fixture(scope="module")
def star(spark):
    return Star(spark, data_dir("sf0.01"))


def counting_reads(rows):
    """``rows`` in one partition, and a folder that gets a file each time they are computed."""
    folder = tempfile.mkdtemp(prefix="reads-", dir="/tmp")

    def read(batches):
        os.close(tempfile.mkstemp(dir=folder)[0])
        yield from batches

    return rows.coalesce(1).mapInPandas(read, rows.schema), folder


def test_segments_compute_their_input_once(spark):
    customers = spark.range(60).selectExpr(
        "concat('C', id) as customer_id", "cast(id % 50 as int) as recency_days", "id % 7 + 1 as frequency", "id * 100 as monetary"
    )
    rows, folder = counting_reads(customers)
    assert models.customer_segments(rows.repartition(2)).count() == 60
    assert len(os.listdir(folder)) == 1


def test_product_performance_computes_the_fact_once(spark):
    fact = spark.range(60).selectExpr(
        "concat('P', id % 9) as product_id", "concat('C', id % 5) as customer_id", "cast(id % 3 as int) as quantity",
        "id as net_amount_inr", "date'2025-01-01' as transaction_date"
    )
    rows, folder = counting_reads(fact)
    products = spark.createDataFrame([("P1", "Toys"), ("P2", "Toys")], "product_id string, category_name string")
    assert reports.product_performance(rows, products).count() == 9
    assert len(os.listdir(folder)) == 1


def test_segments_cover_every_scored_customer(spark):
    out = insights.customer_segments(spark, data_dir("sf0.01"))
    rows = out.collect()
    ids = [r.customer_id for r in rows]
    assert len(ids) == len(set(ids)) > 0
    assert {r.segment for r in rows} <= {1, 2, 3, 4}
    spend = {s: v for s, v in out.groupBy("segment").agg(F.avg("monetary")).collect()}
    assert [spend[s] for s in sorted(spend)] == sorted(spend.values())


def test_forecast_beats_last_week_on_held_out_weeks(star):
    daily = models.daily_category_units(star.fact, star.dim_products).cache()
    cutoff = daily.agg(F.max("transaction_date")).first()[0] - dt.timedelta(days=28)
    forecast = {(r.category_name, r.forecast_date): r.forecast_units
                for r in models.category_demand_forecast(daily, horizon=28, as_of=cutoff).collect()}
    units = {(r.category_name, r.transaction_date): r.units or 0 for r in daily.collect()}
    names = {name for name, _ in units}
    assert None in names and {name for name, _ in forecast} == names
    ours = last_week = 0.0
    for (name, day), guess in forecast.items():
        actual = units.get((name, day), 0)
        weeks_ahead = (day - cutoff).days // 7 + ((day - cutoff).days % 7 > 0)
        ours += abs(guess - actual)
        last_week += abs(units.get((name, day - dt.timedelta(days=7 * weeks_ahead)), 0) - actual)
    assert ours < last_week


def test_forecast_of_known_weeks(spark):
    monday = dt.date(2025, 3, 3)
    rows = [(None, monday, 4), (None, monday + dt.timedelta(days=7), 8), ("a", monday + dt.timedelta(days=7), 6)]
    daily = spark.createDataFrame(rows, "category_name string, transaction_date date, units bigint")
    out = models.category_demand_forecast(daily, horizon=7, half_life_weeks=1).collect()
    assert len(out) == 14
    mondays = {r.category_name: r.forecast_units for r in out if r.forecast_date == monday + dt.timedelta(days=14)}
    assert mondays == {None: pytest.approx((8 + 4 * 0.5) / 1.5), "a": pytest.approx(6.0)}
    assert sum(r.forecast_units for r in out) == pytest.approx(sum(mondays.values()))


PURCHASES = "transaction_id string, customer_id string, product_id string, quantity int"


def test_recommendations_find_held_out_purchases_that_best_sellers_miss(spark):
    # Made-up shoppers of four tastes, with twelve products each; everyone lacks three products of their taste.
    rows, held_out = [], set()
    for shopper in range(80):
        taste = shopper % 4
        missing = {(shopper // 4 + step) % 12 for step in (0, 4, 8)}
        held_out |= {(f"c{shopper}", f"p{taste}-{n}") for n in missing}
        bought = [n for n in range(12) if n not in missing]
        rows += [(f"o{shopper}-{at // 3}", f"c{shopper}", f"p{taste}-{n}", 1) for at, n in enumerate(bought)]
    fact = spark.createDataFrame(rows, PURCHASES)
    recs = models.product_recommendations(fact, k=12, rank=4, iterations=5)
    found = {(r.customer_id, r.product_id) for r in recs.collect()}
    buyers = fact.groupBy("product_id").agg(F.countDistinct("customer_id").alias("n")).orderBy(F.desc("n"), "product_id")
    popular = {r.product_id for r in buyers.limit(12).collect()}
    assert len(found & held_out) > 0.9 * len(held_out) > 2 * sum(p in popular for _, p in held_out)


def test_recommendations_do_not_score_every_customer_with_every_product(spark):
    rows = [(f"o{n // 2}", f"c{n // 4}", f"p{n % 7}", 1) for n in range(40)]
    recs = models.product_recommendations(spark.createDataFrame(rows, PURCHASES), k=2, rank=2, iterations=1)
    plan = recs._jdf.queryExecution().toString()
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan


def test_partners_that_cannot_be_recommended_are_dropped_when_scored(spark):
    own = spark.createDataFrame([(1, 10, [1.0, 2.0]), (2, 10, [0.0, 1.0])], "user int, item int, taste array<float>")
    near = spark.createDataFrame([(10, 11), (10, 12), (10, 13)], "item int, near int")
    traits = spark.createDataFrame([(11, [1.0, 1.0]), (12, [2.0, 0.0]), (13, [0.5, 0.5])], "item int, traits array<float>")
    best = spark.createDataFrame([(1, 10, 9.0, 1), (1, 14, 2.0, 2), (2, 10, 9.0, 1)], "user int, item int, score double, rank int")
    kept = models.partners_within_reach(own, near, traits, best, k=2, rank=2)
    # The first user's second best scores 2; the second user has only one product yet.
    assert {tuple(r) for r in kept.collect()} == {(1, 11, 3.0), (1, 12, 2.0), (2, 11, 1.0), (2, 12, 0.0), (2, 13, 0.5)}


def test_returns_are_no_purchases(spark):
    rows = [("o1", "c1", "p1", 2), ("o1", "c1", "p2", -1), ("o2", "c2", "p1", 1), ("o2", "c2", "p3", 1)]
    fact = spark.createDataFrame(rows, PURCHASES)
    found = models.product_recommendations(fact, k=3, rank=2, iterations=2).collect()
    assert "p2" not in {r.product_id for r in found}


def test_recommendations_are_ten_distinct_known_products(spark, star):
    recs = models.product_recommendations(star.fact, k=10, iterations=5)
    per_customer = recs.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("product_id").alias("d"),
        F.min("rank").alias("lo"), F.max("rank").alias("hi"))
    assert per_customer.where("n != d OR n != 10 OR lo != 1 OR hi != 10").count() == 0
    known = star.fact.select("product_id").distinct()
    assert recs.join(known, "product_id", "left_anti").count() == 0
