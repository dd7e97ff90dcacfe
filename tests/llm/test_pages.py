"""Web archives and main text: round trips, merged order, and pages with known text."""

import gzip
import hashlib
import random
import re
import time
from base64 import b32encode
from pathlib import Path

import pytest

from bazaar.llm import main_text, warc
from bazaar.llm.layouts import MAIN, example_pages
from bazaar.session import run_folder

PAGES = [
    (1, "http://www.b.example/x", "<p>same</p>"), (2, "http://a.b.example/Y?q=1", "<p>same</p>"), (7, "http://b.example/x", "<p>same</p>"),
    (7, "http://b.example/x", "<p>same</p>"), (3, None, None), (4, "bad url\r\nX: y", ""), (None, "http://[bad", "<p>same</p>"),
    (5, "http://a.example", "é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"), (6, "http://a.example/long", "wort " * 200_000),
]
SCHEMA = "page_id long, url string, html string"


def test_archives_are_read_back_whole(spark):
    folder = run_folder(spark, "archives")
    warc.write_archives(spark.createDataFrame(PAGES, SCHEMA).repartition(3), folder, pages_per_file=2)
    out = warc.capture_history(spark, folder).collect()
    assert [(r.url_key, r.captured_at) for r in out] == sorted((r.url_key, r.captured_at) for r in out)

    def text(value):
        return None if value is None else str(value)

    want = []
    for page, _, html in PAGES:
        payload = (html or "").encode()
        last = max((p for p, _, h in PAGES if (h or "") == (html or "") and p is not None), default=None)
        kind = ("response", None) if page == last else ("revisit", text(last))
        want.append((text(page), len(payload), b32encode(hashlib.sha1(payload).digest()).decode(), *kind))
    found = [(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in out]
    assert sorted(found, key=str) == sorted(want, key=str)


def test_small_payloads_are_never_revisits(spark):
    folder = run_folder(spark, "archives")
    warc.write_archives(spark.createDataFrame(PAGES, SCHEMA), folder, least_bytes=12)
    assert {r.record_type for r in warc.capture_history(spark, folder).collect()} == {"response"}


def test_an_empty_table_gives_no_captures(spark):
    folder = run_folder(spark, "archives")
    warc.write_archives(spark.createDataFrame([], SCHEMA), folder)
    assert warc.capture_history(spark, folder).count() == 0


def test_archives_may_be_packed_by_record(spark, tmp_path):
    folder = run_folder(spark, "archives")
    warc.write_archives(spark.createDataFrame(PAGES, SCHEMA).coalesce(1), folder)
    want = warc.capture_history(spark, folder).collect()
    (archive,) = Path(folder.removeprefix("file:")).glob("*.gz")
    records = re.split(rb"(?<=\r\n\r\n)(?=WARC/1.1\r\nWARC)", gzip.decompress(archive.read_bytes()))
    assert len(records) == len(PAGES)
    (tmp_path / "again.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    assert warc.capture_history(spark, str(tmp_path)).collect() == want


def test_damaged_archives_are_refused():
    def blocks(data):
        pieces = data.split(b"\r\n\r\n")
        return [block for _, block in warc.parse_records(pieces if pieces[-1] else pieces[:-1])]

    record = b"WARC/1.1\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n"
    assert blocks(b"".join(record % (len(b), b) for b in (b"hi", b"", b"a\r\n\r\n", b"\r\n", b"\r\n\r\n\r\n"))) == [b"hi", b"", b"a\r\n\r\n", b"\r\n", b"\r\n\r\n\r\n"]
    with pytest.raises(ValueError, match="doesn't end"):
        blocks(record % (1, b"hi"))
    with pytest.raises(ValueError, match="cut short"):
        blocks(record % (9, b"hi"))


def test_large_pages_and_many_small_runs(spark, monkeypatch):
    monkeypatch.setattr(warc, "RANGE_CAPTURES", 7)
    large = [(k, f"http://site{k % 3}.example/{k}", f"{k}\r\n\r\n" + f"line {k} é\r\n" * 300_000 + "\r" * (k % 4)) for k in range(8)]
    pages = spark.createDataFrame(large + [(100 + k, f"http://site{k % 5}.example/", f"<p>{k % 20}") for k in range(60)], SCHEMA)
    folder = run_folder(spark, "archives")
    warc.write_archives(pages.repartition(4), folder, pages_per_file=3)
    out = warc.capture_history(spark, folder).collect()
    assert [(r.url_key, r.captured_at) for r in out] == sorted((r.url_key, r.captured_at) for r in out)
    sizes = {r.page_id: r.payload_bytes for r in out}
    assert len(out) == 68 and all(sizes[str(k)] == len(html.encode()) for k, _, html in large)
    assert sum(r.record_type == "revisit" for r in out) == 40


@pytest.mark.parametrize("count", [0, 1, 2, 5, 8, 13])
def test_loser_tree_merges_any_number_of_runs(count):
    draws = random.Random(count)
    runs = [
        sorted(({"url_key": draws.choice("abc"), "captured_at": str(draws.randrange(9)), "page_id": None, "run": 0} for _ in range(draws.randrange(12))), key=warc._order)
        for _ in range(count)
    ]
    assert list(warc.merge_runs(runs)) == sorted((c for run in runs for c in run), key=warc._order)


def known_text(html):
    page = main_text.Page(html)
    holders = {element for element, _, text in page.texts if MAIN in text}
    return main_text.assemble(page, [k in holders for k in range(len(page.tags))]).replace(MAIN, "")


def test_main_text_of_unseen_layouts():
    pages = example_pages(200, seed=77)
    found = main_text.main_texts(main_text.fitted_model(), [p.replace(MAIN, "") for p in pages])
    assert sum(a == known_text(p) for a, p in zip(found, pages, strict=True)) >= 170


def test_main_text_of_hand_made_pages(spark):
    rows = [
        (1, "u", '<nav><a href="/">Home</a></nav><article><h1>Title</h1><p>One &amp;\n two<br>three&nbsp;<b>four</b>.'
                 '<div class="ad">Buy now</div><p>Last</article><footer>&copy; us</footer>'),
        (2, None, None), (3, "u", ""), (3, "u", ""), (None, "u", "<script>var t='</p>'</script><style>p{}</style>"),
    ]
    table = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA + ", text string")
    out = main_text.with_length(main_text.extract_main_text(table)).collect()
    assert sorted(r.n_chars for r in out) == [0, 0, 0, 0, 34]
    assert {r.text for r in out} == {"", "Title\n\nOne & two three four.\n\nLast"}
    assert main_text.extract_main_text(table.limit(0)).count() == 0


@pytest.mark.parametrize("end", ["</head><body>", "<body>", ""])
def test_a_head_may_lack_its_end_tag(end):
    html = f"<html><head><title>Name</title><meta charset=utf-8>\n<style>p{{}}</style>{end}<article><h1>Title</h1><p>One two three.</p></article>"
    assert main_text.main_texts(main_text.fitted_model(), [html]) == ["Title\n\nOne two three."]


def test_text_after_a_drawing_without_an_end_tag_stays():
    page = main_text.Page("<body><article><p>One.</p><svg><path d='M0'><title>icon</title><p>Two.</p><div>Three.</div></article>")
    assert "".join(t for _, _, t in page.texts) == "One.Two.Three."


def test_deep_nesting_takes_time_in_proportion():
    start = time.process_time()
    page = main_text.Page("<div>" * 16_000 + "deep" + "</div>" * 16_000)
    assert time.process_time() - start < 1
    assert len(page.tags) == 16_001
