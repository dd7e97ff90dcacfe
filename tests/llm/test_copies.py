"""Exact and near copies, against brute force on small rows and documents of the test data."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from bazaar.llm import exact_dedup, near_dedup
from bazaar.operators import key_filter

LONG = " ".join(f"w{i * 7919 % 10007}" for i in range(20_000))
ROWS = [
    (1, "same text here"), (2, "same text here"), (2, "same text here"), (3, None), (4, ""), (None, "alone"),
    (None, "same text here"), (5, LONG), (6, LONG), (7, LONG + "."), (8, " "), (9, "Same text here"),
]
SCHEMA = "doc_id long, text string"


def test_exact_copies_keep_one_row_per_text(spark):
    rows = spark.createDataFrame(ROWS, SCHEMA).repartition(5)
    out = exact_dedup.exact_copies(rows).collect()
    assert len(out) == len(ROWS)
    groups = {}
    for doc_id, text in ROWS:
        groups.setdefault(text or "", []).append(doc_id)
    for text, ids in groups.items():
        own = [r for r in out if r.text_sha256 == hashlib.sha256(text.encode()).hexdigest()]
        largest = max((i for i in ids if i is not None), default=None)
        assert len(own) == len(ids) and {r.group_size for r in own} == {len(ids)}
        assert {r.keep_id for r in own} == {largest}
        assert [r.doc_id for r in own if r.kept] == [largest]


def test_clashing_short_identifiers_fall_back_to_digests(spark):
    rows = spark.createDataFrame([(i, f"text {i % 40}") for i in range(80)], SCHEMA)
    out = exact_dedup.exact_copies(rows, identifier_bytes=1).collect()
    assert {r.group_size for r in out} == {2}


def test_chunks_follow_the_content():
    draws = np.random.default_rng(1)
    text = draws.integers(97, 123, 60_000, np.uint8)
    moved = np.concatenate([draws.integers(97, 123, 999, np.uint8), text])

    def chunks(data):
        ends = [0, *exact_dedup.chunk_ends(exact_dedup.cut_points(data), 0, len(data))]
        return [data[a:b].tobytes() for a, b in zip(ends, ends[1:], strict=False)]

    first, second = chunks(text), chunks(moved)
    assert b"".join(second) == moved.tobytes() and min(map(len, first[:-1])) >= exact_dedup.SHORTEST
    assert len(set(first) & set(second)) >= len(first) - 2


def test_dropping_exact_copies_keeps_all_columns(spark):
    rows = spark.createDataFrame([(*r, "x", 1) for r in ROWS], SCHEMA + ", text_sha256 string, row int")
    out = exact_dedup.drop_exact_copies(rows)
    assert out.columns == rows.columns
    assert sorted(r.text or "" for r in out.collect()) == sorted({t or "" for _, t in ROWS})
    assert exact_dedup.drop_exact_copies(rows.limit(0)).count() == 0


def test_only_copies_are_moved_to_look_them_up(spark):
    texts = spark.range(0, 2000, 1, 4).select(
        F.col("id").alias("doc_id"), F.concat(F.lit("text "), F.least("id", F.lit(1989))).alias("text"), F.spark_partition_id().alias("place")
    )
    rows = texts.localCheckpoint()
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the list were too long to broadcast
    try:
        out = exact_dedup.drop_exact_copies(rows).withColumn("now", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert sorted(r.doc_id for r in out) == [*range(1989), 1999]
    assert all(r.now == r.place for r in out)


def shingles(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def groups_by_brute_force(rows):
    """Smallest id that can be reached over links of three quarters of the union."""
    sets = {i: shingles(t) for i, t in rows}
    least = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= 75 * len(sets[a] | sets[b]) and least[b] < least[a]:
                    least[a], changed = least[b], True
    return least, sets


def edited_copies(seed, count):
    draws = random.Random(seed)
    base = [draws.choice("abcdefghij") + str(draws.randrange(900)) for _ in range(120)]
    rows = []
    for i in range(count):
        words = list(base)
        for _ in range(draws.randrange(0, 6)):
            words[draws.randrange(len(words))] = f"edit{i}"
        rows.append(" ".join(words))
    return rows


def test_near_copies_match_brute_force(spark):
    texts = edited_copies(1, 60) + edited_copies(2, 12)
    texts += [None, "", "  ", "one two", "ONE two", "one two three", "É a", "é a", LONG, LONG + " more"]
    rows = list(enumerate(texts, start=5))
    want, sets = groups_by_brute_force(rows)
    out = near_dedup.near_copies(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert {r.doc_id: (r.component_id, r.n_shingles, r.kept) for r in out} == {
        i: (want[i], len(sets[i]), want[i] == i) for i in want
    }


def test_leftover_members_are_compared_over_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "_nearest", lambda candidates: candidates.selectExpr("node as a", "first as b").limit(0))
    monkeypatch.setattr(near_dedup, "BLOCK", 3)
    rows = list(enumerate(edited_copies(4, 50)))
    want, _ = groups_by_brute_force(rows)
    out = near_dedup.near_copies(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: r.component_id for r in out} == want


def test_near_copies_of_odd_tables(spark):
    rows = spark.createDataFrame([(None, "a b c"), (4, "a b c"), (4, "a b c"), (None, "d e")], SCHEMA)
    out = sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in near_dedup.near_copies(rows).collect())
    assert out == [(0, 0, True), (0, 4, False), (4, 4, True), (4, 4, True)]
    clashing = rows.withColumns({"bands": F.lit(1), "key": F.lit("k")})
    assert near_dedup.drop_near_copies(clashing).columns == clashing.columns
    assert near_dedup.near_copies(rows.limit(0)).count() == 0


def test_one_near_copy_stays_where_ids_are_shared_or_missing(spark):
    shared, unnamed = ([" ".join(f"{own}{k}" for k in range(60)) + f" end{i}" for i in range(n)] for own, n in (("a", 4), ("b", 3)))
    rows = [(4, t) for t in shared[:3]] + [(9, shared[3])] + [(None, t) for t in unnamed] + [(None, "alone"), (4, "other")]
    assert len(set(rows)) == len(rows)
    left = [r.text for r in near_dedup.drop_near_copies(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert len(left) == 4 and {"alone", "other"} < set(left)
    assert len(set(left) & set(shared[:3])) == len(set(left) & set(unnamed)) == 1


@pytest.mark.parametrize("folder", ["sf0.001"])
def test_near_copies_of_documents(spark, folder):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], folder, "documents.parquet"))
    want, _ = groups_by_brute_force([(r.doc_id, r.text) for r in docs.collect()])
    assert {r.doc_id: r.component_id for r in near_dedup.near_copies(docs).collect()} == want


def test_the_key_filter_misses_no_listed_row(spark):
    rows = spark.range(40_000).withColumn("key", F.unhex(F.md5(F.col("id").cast("string"))))
    out = key_filter.with_possible(rows, "key", rows.where("id % 20 = 0").select("key")).where("__possible")
    assert out.columns == ["id", "key", "__possible"]
    assert out.where("id % 20 = 0").count() == 2000 and out.count() < 2100
    assert key_filter.with_possible(rows, "key", rows.limit(0)).where("__possible").count() == 0
