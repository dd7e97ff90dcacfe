"""Token alignment against both tokenizer libraries and a plain count of all links."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from bazaar.llm import alignment

FOLDER = os.environ["TOKENIZER_DIR"]
ROWS = "doc_id long, text string, part int, data string"


def by_hand(texts):
    first = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    out, counts = [], Counter()
    for text in texts:
        a, b, groups, links = [], [], [], []
        if text:
            coded = first.encode(" " + text, add_special_tokens=False)
            a = [(i, bytes(letters[c] for c in t)) for i, t in zip(coded.ids, coded.tokens, strict=True)]
            b = [(i, bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()) for i in second.encode(text) for p in [second.id_to_piece(i)]]
            if not b"".join(s for _, s in a) == b"".join(s for _, s in b) == b" " + text.encode():
                a, b = [], []
        rest_a, rest_b = iter(a), iter(b)
        for token in rest_a:
            own, other = [token], [next(rest_b)]
            while (sizes := [sum(len(s) for _, s in side) for side in (own, other)])[0] != sizes[1]:
                own, other = (own + [next(rest_a)], other) if sizes[0] < sizes[1] else (own, other + [next(rest_b)])
            groups.append("|".join(",".join(str(i) for i, _ in side) for side in (own, other)))
            links.append((own[-1][0], other[-1][0]))
        counts.update(links)
        out.append((len(a), len(b), links, hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""))
    highest = Counter()
    for (_, b), times in counts.items():
        highest[b] = max(highest[b], times)
    return [(a, b, len(x), len(x), sum(counts[p] == highest[p[1]] for p in x), sum(counts[p] for p in x), s) for a, b, x, s in out]


def test_documents_equal_a_plain_count(spark):
    draws = random.Random(3)
    odd = [None, "", " ", "<|endoftext|> <s> </s>", "a▁b", "Häuser  über\n\n\tx🙂", "漢字 かな", "the " * 3000, "\x00", "don't I'LL 12345"]
    made = ["".join(draws.choice(["the ", "of ", "ing", "tion", "é", " q", "\n", "."]) for _ in range(draws.randint(1, 80))) for _ in range(80)]
    texts = [*odd, *made, *made[:5]]
    rows = spark.createDataFrame([(i if i else None, t, 1, "own") for i, t in enumerate(texts)], ROWS)
    found = alignment.align_documents(rows.repartition(6), alignment.load_tokenizers()).collect()
    assert [tuple(r)[1:] for r in sorted(found, key=lambda r: r.doc_id or 0)] == by_hand(texts)
    assert alignment.align_documents(rows.limit(0), alignment.load_tokenizers()).count() == 0


def test_merging_many_runs_holds_few_and_loses_none(monkeypatch):
    monkeypatch.setattr(alignment, "OPEN_RUNS", 4)
    draws, merger, counts = np.random.default_rng(1), alignment.Merger(), Counter()
    for _ in range(150):
        pairs = np.unique(draws.integers(0, 5, 9) << 32 | draws.integers(0, 9, 9))
        times = draws.integers(1, 50, len(pairs))
        counts.update(dict(zip(pairs.tolist(), times.tolist(), strict=True)))
        merger.add(alignment._packed(pairs, times))
        assert all(len(g) < 4 for g in merger.generations)
    pairs, times, best = merger.total()
    assert dict(zip(pairs.tolist(), times.tolist(), strict=True)) == counts
    assert best.tolist() == [int(t == max(v for q, v in counts.items() if q >> 32 == p >> 32)) for p, t in zip(pairs.tolist(), times.tolist(), strict=True)]
