"""Results do not depend on row order or partitioning."""

from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bazaar.plans import silver
from bazaar.sources.feeds import ORDER_ITEMS_LANDED

KEYS = st.sampled_from(["A", "B", None])
SEQS = st.sampled_from(["1", "01", "2", None])
TEXT = st.sampled_from(["x", "y", "", None])


@st.composite
def order_lines(draw):
    rows = []
    for _ in range(draw(st.integers(1, 25))):
        landed = datetime(2025, 1, 1) + timedelta(hours=draw(st.integers(0, 3)))
        rows.append((draw(TEXT), draw(TEXT), draw(TEXT), draw(KEYS), draw(SEQS), draw(TEXT), draw(TEXT),
                     draw(TEXT), draw(TEXT), draw(TEXT), draw(TEXT), draw(TEXT), draw(TEXT), "f", landed))
    return rows


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=order_lines(), seed=st.integers(0, 1000))
def test_dedupe_ignores_order_and_partitioning(spark, rows, seed):
    """Small made-up order lines; the survivor of each key is the same however rows arrive."""
    df = spark.createDataFrame(rows, ORDER_ITEMS_LANDED)
    shuffled = df.orderBy(F.rand(seed)).repartition(3)
    a = sorted(map(repr, silver.latest_order_lines(df).collect()))
    b = sorted(map(repr, silver.latest_order_lines(shuffled).collect()))
    assert a == b
    keys = {(r[3], r[4]) for r in rows}
    assert len(a) == len(keys)
