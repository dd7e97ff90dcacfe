"""Fingerprints: equality, insertion and deletion, and likeness against word pairs counted in Python."""

import hashlib
import math
import random
from collections import Counter

from pyspark.sql import functions as F

from bazaar.llm import fingerprints

ROWS = "doc_id long, text string, row string, key int"


def prints(spark, texts):
    part = F.array(F.struct("text", F.lit(1).alias("own")))
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    return fingerprints.fingerprint_texts(rows, ["id"], part, ["own"])


def test_paragraphs_can_be_reordered_put_in_and_taken_out(spark):
    found = {r.id: r.own for r in prints(spark, ["a b\nc\n\nd e f", "d e f\nc\na b\n", "c\nd e f", "a b\n", "a b\nc\nd e f\n ", ""]).collect()}
    assert found[0] == found[1] != found[4]
    pair = spark.createDataFrame([(found[2], found[3], found[0])], "one array<long>, other array<long>, whole array<long>")
    row = pair.select(fingerprints.with_added(F.col("one"), F.col("other")), fingerprints.with_removed(F.col("whole"), F.col("other"))).first()
    assert row[0] == found[0]
    assert row[1] == found[2]


def test_likeness_is_near_the_cosine_of_word_pairs(spark):
    draws = random.Random(5)
    words = ["".join(draws.choices("abcdefgh", k=4)) for _ in range(300)]
    base = draws.choices(words, k=400)
    texts = [" ".join(base[:k] + draws.choices(words, k=400 - k)) for k in range(0, 401, 20)]

    def pairs(text):
        w = text.split(" ")
        return Counter(zip(["", *w], [*w, ""], strict=True))

    rows = prints(spark, [" ".join(base), *texts])
    first = rows.where("id = 0").select(F.col("own").alias("first"))
    near = {r.id: r.near for r in rows.crossJoin(first).select("id", fingerprints.likeness(F.col("own"), F.col("first")).alias("near")).collect()}
    whole = pairs(" ".join(base))
    errors = []
    for i, text in enumerate(texts, 1):
        other = pairs(text)
        cosine = sum(whole[p] * other[p] for p in whole) / math.sqrt(sum(v * v for v in whole.values()) * sum(v * v for v in other.values()))
        errors.append(near[i] - cosine)
    assert near[0] == near[21] == 1.0
    assert max(map(abs, errors)) < 0.4
    assert math.sqrt(sum(e * e for e in errors) / len(errors)) < 0.15


def test_report_covers_every_row(spark):
    texts = ["one two three four five six seven\neight nine ten", "", None, "é" * 9, "x", "\n\na b c\n", "y " * 3000, "same", "same"]
    rows = [*((i, t, "own", i) for i, t in enumerate(texts)), (2, "other text of id two", "own", 1), (None, "without an id", "own", 1), (7, "same", "own", 1)]
    found = fingerprints.edit_report(spark.createDataFrame(rows, ROWS).repartition(5)).collect()
    assert len(found) == len(rows)
    ring = sorted({(r[0] is None, r[0] or 0, r[1] or "") for r in rows})
    edits = {}
    for at, (_, _, text) in enumerate(ring):
        following, size = ring[(at + 1) % len(ring)][2], len(text) // 4
        edits[text] = edits.get(text, set()) | {hashlib.sha256((text[: len(text) - size] + following[:size]).encode()).hexdigest()}
    own = {(r[0], len(r[1] or "")): r[1] or "" for r in rows}
    by_text = {}
    for r in found:
        text = own[r.doc_id, r.n_chars]
        if r.doc_id not in (1, 2):  # two texts of one id follow each other in the order of their hashes
            assert r.edited_sha256 in edits[text]
        assert 0 <= r.near_edited <= 1 >= r.near_next >= 0
        assert (r.fingerprint == r.edited_fingerprint) == (hashlib.sha256(text.encode()).hexdigest() == r.edited_sha256)
        assert by_text.setdefault(text, r.fingerprint) == r.fingerprint
    assert len(set(by_text.values())) == len(by_text)


def test_one_document_and_none(spark):
    alone = spark.createDataFrame([(1, "abcdefgh", "", 1)], ROWS)
    row = fingerprints.edit_report(alone).first()
    assert row.edited_sha256 == hashlib.sha256(b"abcdefab").hexdigest()
    assert row.near_next == 1.0
    assert fingerprints.edit_report(alone.limit(0)).count() == 0
