"""Matched returns against a queue of purchases walked in plain Python."""

import datetime as dt
import random
from collections import Counter, deque

import pytest

from bazaar.jobs import star_schema
from bazaar.plans.returns import match_returns
from tests.compare import data_dir

LINES = "customer_id string, product_id string, transaction_ts timestamp, transaction_id string, seq_no int, quantity int"


def by_hand(rows):
    found, pairs = Counter(), {}
    for row in rows:
        pairs.setdefault(row[:2], []).append(row)
    last = (1, "")
    for (customer, product), lines in pairs.items():
        lines = [x for x in lines if x[5] and (x[5] < 0 or None not in x[:4])]
        lines.sort(key=lambda x: (x[2] is None, x[2] or dt.datetime.min, x[5] < 0, last if x[3] is None else (0, x[3]), x[4] is None, x[4] or 0))
        queue = deque()
        for _, _, at, order, seq, quantity in lines:
            if quantity > 0:
                queue.append([order, seq, quantity])
                continue
            left = -quantity
            while left and queue and None not in (customer, product, at):
                taken = min(left, queue[0][2])
                found[order, seq, customer, product, queue[0][0], queue[0][1]] += taken
                left -= taken
                queue[0][2] -= taken
                if not queue[0][2]:
                    queue.popleft()
            if left:
                found[order, seq, customer, product, None, None] += left
    return found


def same(fact):
    rows = [tuple(r) for r in fact.select(*[c.split()[0] for c in LINES.split(", ")]).collect()]
    got = {tuple(r)[:6]: r.units for r in match_returns(fact).collect()}
    assert got == by_hand(rows)
    return got


@pytest.mark.parametrize("seed", range(3))
def test_made_up_lines_equal_a_queue(spark, seed):
    draws = random.Random(seed)
    start = dt.datetime(2024, 1, 1)
    rows = [
        (draws.choice(["c1", "c2", None]), draws.choice(["p1", "p1", "p2", None]), draws.choice([start + dt.timedelta(hours=draws.randint(0, 40))] * 9 + [None]),
         draws.choice([f"o{i // 3}", f"o{i // 3}", None]), draws.choice([i % 3, None]), draws.choice([1, 2, 3, 7, -1, -2, -4, 0, None]))
        for i in range(400)
    ]
    # Lines that agree in all but quantity have no order of their own; one of each stays.
    rows = list({r[:5]: r for r in rows}.values())
    assert len(same(spark.createDataFrame(rows, LINES).repartition(5))) > 100


def test_returns_of_the_feeds_equal_a_queue(spark):
    for scale in ("sf0.01", "odd"):
        fact = star_schema(spark, data_dir(scale)).fact.checkpoint()
        assert sum(same(fact).values()) == -fact.where("quantity < 0").selectExpr("sum(quantity)").first()[0]


def test_no_lines_match_nothing(spark):
    assert match_returns(spark.createDataFrame([], LINES)).count() == 0
