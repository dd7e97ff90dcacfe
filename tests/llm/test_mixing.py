"""Mixing sources: targets worked out by hand, and sums near them."""

from collections import defaultdict

import pytest

from bazaar.llm import mixing

SCHEMA = "doc_id long, source string, text string"


def shared_targets(sizes, weights=(5, 2, 1), cap=3):
    """Targets by the rule itself: share all words, cut at the cap, share what is over again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, left, free = dict.fromkeys(sizes, 0.0), float(sum(sizes.values())), set(sizes)
    while left > 1e-9 and free:
        total = sum(weight[s] for s in free)
        for s in free:
            target[s] += left * weight[s] / total
        left = sum(max(0, target[s] - cap * sizes[s]) for s in free)
        for s in list(free):
            if target[s] >= cap * sizes[s]:
                target[s] = cap * sizes[s]
                free.discard(s)
    return target


@pytest.fixture
def rows():
    made = [(i, f"s{i % 7}", " ".join(["word"] * (i % 23 + 1))) for i in range(1200) if i % 7 != 3 or i % 5 == 0]
    made += [(5000 + i, "tiny", " one\ttwo\n three\x0b") for i in range(4)]
    return [*made, (None, None, "a b"), (7000, None, None), (7001, "empty", ""), (7002, "empty", None)]


def test_sources_come_near_their_targets(spark, rows):
    out = mixing.mix_report(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    assert len(out) == len(rows)
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in out:
        sizes[r.source] += r.size
        taken[r.source] += r.size * r.copies
        target[r.source] = r.target
        assert 0 <= r.copies <= 3
    want = shared_targets(sizes)
    assert target == pytest.approx(want)
    assert {r.source: r.source_size for r in out} == dict(sizes)
    for source, words in taken.items():
        assert abs(words - want[source]) <= max(3, 0.05 * want[source]), source


def test_reruns_agree_and_rows_are_whole(spark, rows):
    table = spark.createDataFrame([(*r, "k", 2) for r in rows], SCHEMA + ", copies string, target int")
    first, again = mixing.mix_sources(table), mixing.mix_sources(table.repartition(9))
    assert first.columns == table.columns
    assert sorted(map(str, first.collect())) == sorted(map(str, again.collect()))
    known = {str(r) for r in table.collect()}
    assert {str(r) for r in first.collect()} <= known
    assert mixing.mix_sources(table.limit(0)).count() == 0


def test_a_mix_runs_no_python(spark, rows):
    plan = mixing.mix_sources(spark.createDataFrame(rows, SCHEMA))._jdf.queryExecution().toString()
    assert "Arrow" not in plan and "Pandas" not in plan and "BatchEvalPython" not in plan
