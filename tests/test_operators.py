"""Loaders, mergers, history, graph components and ranking on small made-up rows."""

import random
import uuid
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from bazaar.operators.dedupe import keep_latest, keep_latest_of_few, split_repeated
from bazaar.operators.graph import bipartite_components, connected_components
from bazaar.operators.ranking import global_position
from bazaar.plans.history import dated_versions, fact_customer_as_of_order
from bazaar.session import run_folder
from bazaar.sources.feeds import ORDER_ITEM_FIELDS, ORDER_ITEMS_LANDED
from bazaar.sources.storage import Lakehouse

NOW = datetime(2026, 1, 1, tzinfo=timezone.utc)


def lines(spark, rows):
    """Order lines built for the tests: (file, landed day, order, seq, quantity)."""
    full = []
    for landing_file, day, order, seq, qty in rows:
        values = {f: None for f in ORDER_ITEM_FIELDS}
        values.update(order_id=order, item_seq=seq, quantity=qty, dt="2025-01-01", unit_price="10.00",
                      discount_pct="0%", tax_amount="1.00", unit_price_currency="INR")
        full.append(tuple(values[f] for f in ORDER_ITEM_FIELDS) + (landing_file, datetime(2025, 1, day)))
    return spark.createDataFrame(full, ORDER_ITEMS_LANDED)


@pytest.fixture
def lake(spark):
    return Lakehouse(spark, run_folder(spark, "operators"), namespace=f"o{uuid.uuid4().hex[:8]}_")


def test_versions_follow_exports(spark):
    jan, feb, mar, apr = (date(2025, m, 1) for m in range(1, 5))
    rows = [("c1", "MH", jan), ("c1", "MH", feb), ("c1", "GJ", mar), ("c1", "MH", apr), ("c2", None, jan), ("c2", "KA", feb),
            ("c2", "KA", apr), ("c3", "Z", mar), ("c3", "A", mar), ("c3", "A", mar), (None, "A", jan)]
    versions = dated_versions(spark.createDataFrame(rows, "customer_id string, state string, day date"), "customer_id", "day", ["state"])
    assert sorted(map(tuple, versions.collect()), key=repr) == sorted([
        ("c1", "MH", jan, mar, False), ("c1", "GJ", mar, apr, False), ("c1", "MH", apr, None, True),
        ("c2", None, jan, feb, False), ("c2", "KA", feb, None, True), ("c3", "A", mar, None, True),
    ], key=repr)

    places = versions.withColumns({"country": F.lit("India"), "region": F.lit("West")})
    lines = [("o1", "c1", date(2024, 12, 31)), ("o2", "c1", jan), ("o3", "c1", date(2025, 3, 31)), ("o4", "c1", date(2026, 1, 1)),
             ("o5", None, jan), ("o6", "c2", None), ("o7", "c2", jan), ("o8", "x", jan)]
    fact = spark.createDataFrame(lines, "transaction_id string, customer_id string, transaction_date date")
    fact = fact.withColumns({"seq_no": F.lit(1), "net_amount_inr": F.lit(1)})
    found = {r.transaction_id: (r.customer_valid_from, r.state) for r in fact_customer_as_of_order(fact, places).collect()}
    assert found == {"o1": (None, None), "o2": (jan, "MH"), "o3": (mar, "GJ"), "o4": (apr, "MH"), "o5": (None, None),
                     "o6": (None, None), "o7": (jan, None), "o8": (None, None)}


def test_components_follow_long_chains(spark):
    # A path c0 - p0 - c1 - p1 - ... of 300 customers; plus two loners.
    size = 300
    links = [(f"c{(i * 7) % size:03d}", f"p{i}") for i in range(size - 1)]
    links += [(f"c{((i + 1) * 7) % size:03d}", f"p{i}") for i in range(size - 1)]
    nodes = spark.createDataFrame([(f"c{i:03d}",) for i in range(size)] + [("x",), ("y",)], "customer_id string")
    edges = spark.createDataFrame(links + [("x", "q"), ("y", None)], "customer_id string, phone string")
    out = {r.customer_id: r.component_id for r in bipartite_components(nodes, edges, "customer_id", "phone").collect()}
    assert all(out[f"c{i:03d}"] == "c000" for i in range(size))
    assert out["x"] == "x" and out["y"] == "y"


def test_components_match_a_union_find(spark):
    random.seed(5)
    edges = [(random.randrange(400), random.randrange(400)) for _ in range(260)] + [(3, None), (9, 9)]
    parent = list(range(400))

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        if b is not None:
            a, b = sorted((root(a), root(b)))
            parent[b] = a
    linked = {x for a, b in edges if b is not None and a != b for x in (a, b)}
    got = connected_components(spark.createDataFrame(edges, "p long, q long"), "p", "q").collect()
    assert sorted(map(tuple, got)) == sorted((x, root(x)) for x in linked)


def test_global_position_is_an_exact_total_order(spark):
    random.seed(3)
    rows = [(f"k{i:03d}", random.randint(0, 5)) for i in range(200)]
    df = spark.createDataFrame(rows, "id string, score int").repartition(7)
    got = {r.id: r.position for r in global_position(df, [F.col("score").desc(), F.col("id")], "position").collect()}
    want = {id_: i for i, (id_, _) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])))}
    assert got == want


def test_only_lines_that_can_have_a_repeat_are_ranked(spark):
    key = ["order_id", "item_seq"]
    once = [("f1", 1, f"O{i}", "1", "1") for i in range(500)]
    several = [("f1", 1, "A", "1", "1"), ("f2", 5, "A", "1", "3"), ("f1", 1, None, "1", "1"), ("f1", 2, None, "1", "2"), ("f1", 2, None, None, "2")]
    path = run_folder(spark, "repeats")
    lines(spark, once + several).write.parquet(path)
    stored = spark.read.parquet(path)
    alone, others = split_repeated(stored, key)
    assert alone.count() + others.count() == len(once + several) and others.count() < 10
    assert others.where("order_id = 'A' or order_id is null and item_seq = '1'").count() == 4
    got, want = (keep(stored, key, "landed_at", ORDER_ITEM_FIELDS) for keep in (keep_latest_of_few, keep_latest))
    assert got.count() == want.count() == 503
    assert got.exceptAll(want).count() == 0
