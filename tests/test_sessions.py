"""Visits in batch and as a stream."""

import datetime as dt
import random

import pytest

from bazaar.streaming import sessions

START = dt.datetime(2024, 1, 1, 23, 0)
EVENTS = "event_id bigint, ts timestamp, user_id bigint, event_type string"


def by_hand(rows):
    visits = []
    for event, at, user, kind in sorted((r for r in set(rows) if r[1] and r[2] is not None), key=lambda r: (r[2], r[1])):
        if not visits or visits[-1][0] != user or at - visits[-1][2] > dt.timedelta(minutes=30):
            visits.append([user, at, at, set(), set()])
        visits[-1][2] = at
        visits[-1][3].add(event)
        if kind == "purchase":
            visits[-1][4].add(event)
    return sorted((u, a, b, len(e), len(p)) for u, a, b, e, p in visits)


@pytest.fixture(scope="module")
def rows():
    draws = random.Random(8)
    minutes = [0, 30, 60, 61, 92, 150]  # exactly half an hour belongs together, a minute more doesn't
    made = [(i, START + dt.timedelta(minutes=m), 1, "view") for i, m in enumerate(minutes)]
    made += [(9, START + dt.timedelta(minutes=122, microseconds=1), 1, "purchase")]
    for i in range(10, 300):
        at = START + dt.timedelta(seconds=draws.randint(0, 200_000))
        made += [(i, at, draws.randint(2, 5), draws.choice(["view", "purchase", "Purchase", None]))] * draws.choice([1, 1, 2])
    return [*made, (10, START, 1, "view"), (400, None, 1, "view"), (401, START, None, "view")]


def test_batch_equals_a_walk_through_the_events(spark, rows):
    found = sessions.event_sessions(spark.createDataFrame(rows, EVENTS).repartition(5))
    assert sorted(map(tuple, found.collect())) == by_hand(rows)
    assert sessions.event_sessions(spark.createDataFrame([], EVENTS)).count() == 0


def test_stream_gives_the_same_visits_in_any_batches(spark, rows, tmp_path):
    mixed = random.Random(3).sample(rows, len(rows))
    for number in range(3):  # events land out of order, and the stream restarts for each file
        spark.createDataFrame(mixed[number::3], EVENTS).coalesce(1).write.mode("append").parquet(f"{tmp_path}/landing")
        sessions.start_sessions(sessions.event_stream(spark, f"{tmp_path}/landing", 1), f"{tmp_path}/visits", f"{tmp_path}/ck").awaitTermination()
    assert sorted(map(tuple, spark.read.parquet(f"{tmp_path}/visits").collect())) == by_hand(rows)


def test_visits_behind_the_watermark_are_appended_and_final(spark, rows, tmp_path):
    later = [(1000, START + dt.timedelta(days=9), 1, "view")]
    for batch in (rows, later):
        spark.createDataFrame(batch, EVENTS).coalesce(1).write.mode("append").parquet(f"{tmp_path}/landing")
        stream = sessions.event_stream(spark, f"{tmp_path}/landing")
        sessions.start_sessions(stream, f"{tmp_path}/visits", f"{tmp_path}/ck", lateness="1 day").awaitTermination()
    assert sorted(map(tuple, spark.read.parquet(f"{tmp_path}/visits").collect())) == by_hand(rows)
