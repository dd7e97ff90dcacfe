"""Piece encoding against the sentencepiece library, exhaustive search and round trips."""

import itertools
import os
import random

import pyarrow as pa
import pytest
import sentencepiece

from bazaar.llm import pieces

ODD = [
    "", " ", "   ", "  a  b\n\n Häß\tq🙂 ", "a    b                      c", "\x00a", "aaaaaaaaaaaaaaaaaaaaa bbbbbbbbb",
    "....!!!!!! ----------", "漢字かな交じり文 한국어", "The quick   brown ", "x" * 5000,
]


@pytest.fixture(scope="module")
def vocabulary():
    return pieces.load_vocabulary()


def test_merge_encoding_equals_the_library(vocabulary):
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    draws = random.Random(2)
    texts = ODD + ["".join(draws.choice("abcdeinstr .,éß") for _ in range(80)) for _ in range(500)]
    found, offsets = pieces.encode_texts(pieces.Encoder(vocabulary), pa.array(texts))
    assert [found[a:b].tolist() for a, b in zip(offsets, offsets[1:], strict=False)] == library.encode(texts)
    assert [t.decode() for t in pieces.decode_texts(vocabulary, found, offsets)] == texts


def test_seams_are_judged_without_merging_both_pieces_again(vocabulary, monkeypatch):
    encoder, draws = pieces.Encoder(vocabulary), random.Random(3)
    ids = list(encoder.ids.values())
    marks = [i for i in ids if not vocabulary.pieces[i].strip(pieces.SPACE)]
    pairs = [(draws.choice(ids), draws.choice(ids)) for _ in range(3000)] + list(itertools.product(marks, marks))
    pairs += [(encoder.ids[p[:k]], encoder.ids[p[k:]]) for p in draws.sample(sorted(encoder.ids), 2000) for k in range(1, len(p)) if p[:k] in encoder.ids and p[k:] in encoder.ids]
    merged = [encoder._merged(vocabulary.pieces[a] + vocabulary.pieces[b]) == [vocabulary.pieces[a], vocabulary.pieces[b]] for a, b in pairs]
    assert [encoder._stays_apart(a, b) for a, b in pairs] == merged
    ordered = [(a, b) for a, b in pairs if a not in marks and b not in marks]
    monkeypatch.setattr(encoder, "_merged", None)  # each piece's own merges are known by now
    assert any(encoder._stays_apart(a, b) for a, b in ordered)


def test_unigram_encoding_finds_the_best_segmentation():
    known = {"▁": -3.0, "a": -2.0, "b": -2.5, "ab": -3.1, "▁a": -2.8, "ba": -3.0, "aba": -6.0, "▁ab": -5.5, "bb": -4.0}
    own = pieces.Vocabulary(list(known), list(known.values()), [], merges=False)

    def best(word):
        cuts = itertools.product([0, 1], repeat=len(word) - 1)
        splits = ("".join(c + "|" * k for c, k in zip(word, [*cut, 0], strict=True)).split("|") for cut in cuts)
        return max(sum(known[p] for p in s) for s in splits if all(p in known for p in s))

    words = sorted("▁" + "".join(w) for n in range(1, 7) for w in itertools.product("ab", repeat=n))
    found, counts = pieces.Encoder(own).encode_words(words)
    at = 0
    for word, count in zip(words, counts, strict=True):
        own_pieces = [own.pieces[i] for i in found[at : at + count]]
        at += count
        assert "".join(own_pieces) == word
        assert sum(known[p] for p in own_pieces) == pytest.approx(best(word))


def test_documents_come_back_from_their_pieces(spark, vocabulary):
    rows = spark.createDataFrame([*enumerate(ODD), (99, None), (99, "same"), (None, "same")], "doc_id long, text string")
    encoded = pieces.encode_documents(rows.selectExpr("*", "1 as pieces"), vocabulary)
    assert all(r.restored and r.n_pieces == len(r.pieces) for r in encoded.collect())
    back = pieces.decode_documents(encoded, vocabulary)
    assert sorted((r.doc_id or -1, r.text) for r in back.collect()) == sorted((r.doc_id or -1, r.text or "") for r in rows.collect())
    assert pieces.encode_documents(rows.limit(0), vocabulary).count() == 0
