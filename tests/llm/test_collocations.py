"""Phrases against a count of every phrase in plain Python."""

import random
import re
from collections import Counter, defaultdict

import pytest

from bazaar.llm import collocations

ROWS = "doc_id long, text string, lang string, phrase string"


def by_hand(rows, longest, least, top, covered):
    counts, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            found = re.findall(r"[^ \t]+", piece)
            words[lang or "und"] += len(found)
            counts[lang or "und"].update(tuple(found[i : i + k]) for k in range(1, longest + 1) for i in range(len(found) - k + 1))
    out = []
    for lang, f in counts.items():
        around = Counter()
        for phrase, a in f.items():
            for k in range(2, len(phrase)):
                for i in range(len(phrase) - k + 1):
                    around[phrase[i : i + k]] = max(around[phrase[i : i + k]], a if a >= least else 0)
        scored = []
        for phrase, a in f.items():
            if len(phrase) > 1 and a >= least and 100 * around[phrase] < covered * a:
                score, k = min((10**6 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase)))
                scored.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, words[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize(("longest", "shards", "top"), [(3, 3, 2000), (4, 1, 7), (2, 5, 2000)])
def test_phrases_equal_a_full_count(spark, longest, shards, top):
    draws = random.Random(longest)
    words = ["of", "The", "the", "new", "York", "city", "ÉTÉ", "a\xa0b", "x" * 300]
    texts = ["".join(draws.choice(words) + draws.choice([" "] * 9 + ["\t", "  ", ". ", "\n", ","]) for _ in range(draws.randint(0, 60))) for _ in range(120)]
    rows = [(i % 100, t, draws.choice(["en", "fr", None]), "own") for i, t in enumerate([*texts, None, "", " .,\n", *texts[:5]])]
    found = collocations.collocations(spark.createDataFrame(rows, ROWS).repartition(7), longest, 10, top, 50, shards)
    assert sorted(map(tuple, found.collect())) == by_hand([(r[2], r[1]) for r in rows], longest, 10, top, 50)


def test_long_texts_are_cut_between_pieces_only(monkeypatch):
    data = collocations.utf8_bytes(collocations.pa.array(["one two three. four five\nsix seven eight nine ten eleven twelve; end\n"]))[0]
    monkeypatch.setattr(collocations, "SLICE_BYTES", 8)
    assert [bytes(p) for p in collocations._slices(data)] == [
        b"one two three.", b" four five\n", b"six seven eight nine ten eleven twelve;", b" end\n"
    ]


def test_counts_past_64_bits_stay_exact(spark):
    big = 3_000_000_019
    rows = [("en", "a", 1, big + 7), ("en", "b", 1, big + 2), ("en", "a b", 2, big)]
    cut = collocations._weakest_cut(spark.createDataFrame(rows, "lang string, phrase string, size int, times long")).first()
    assert cut.score == 10**6 * big * big // ((big + 7) * (big + 2))


def test_nothing_frequent_gives_no_rows(spark):
    few = spark.createDataFrame([(1, "only once here", "en", "")], ROWS)
    assert collocations.collocations(few).count() == 0
    assert collocations.collocations(few.limit(0)).count() == 0
