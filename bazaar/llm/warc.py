"""Web archives (WARC 1.1): write pages, read captures back, merge their index.

Archives are written by Spark's text sink, whose line separator is the blank
line that ends a record, so they reach any store and survive lost tasks. Of
pages with equal payloads one is stored as a response; the others are revisit
records that refer to it.

Reading streams each archive through Spark's text source, one record at a
time, and stores sorted runs of captures. The runs are dealt out by ranges of
URL key and time, and each task merges its parts of all runs with a loser
tree. There are as many ranges as it takes to keep each one small. The tasks'
results in order are the capture history of every URL.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterable, Iterator
from itertools import count, groupby, islice
from operator import itemgetter
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm.arrays import row_blocks
from bazaar.session import shared_folder, stored

RECORD_END = "\r\n\r\n"
PAGE_URN = "urn:page:"
PAGES_PER_FILE = 10_000
RUN_CAPTURES = 10_000
RANGE_CAPTURES = 200_000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURES = (
    "page_id string, url string, url_key string, captured_at string, record_type string, refers_to string, "
    "payload_bytes long, payload_digest string, run long"
)
ROW_TYPES = pa.schema([
    (name, pa.int64() if kind == "long" else pa.string()) for name, kind in (c.split() for c in CAPTURES.split(", "))
])


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 of a text's UTF-8 bytes in upper-case base 32, without a prefix."""
    digits = F.sha1(payload.cast("binary"))
    eights = [F.lpad(F.conv(F.substring(digits, at, 10), 16, 32), 8, "0") for at in range(1, 41, 10)]
    return F.translate(F.concat(*eights), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _lines(*fields: tuple[str, Column]) -> Column:
    return F.concat(*[part for name, value in fields for part in (F.lit(f"{name}: "), value, F.lit("\r\n"))])


def _record_name(page: Column) -> Column:
    return F.concat(F.lit(f"<{PAGE_URN}"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))


def _records(pages: DataFrame, least_bytes: int) -> DataFrame:
    """One record per page, without the blank line that ends it."""
    known = pages.withColumns({"digest": base32_sha1(F.col("html")), "size": F.octet_length("html").cast("long")})
    repeated = (
        known.where(F.col("size") >= least_bytes).groupBy(F.col("digest").alias("same"))
        .agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("many"))
        .where("many > 1").drop("many")
    )
    rows = known.join(stored(repeated, "repeated_payloads"), (F.col("digest") == F.col("same")) & (F.col("size") >= least_bytes), "left")
    revisit = F.col("same").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("original"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\n"), _lines(("Content-Type", F.lit("text/html; charset=utf-8")), ("Content-Length", F.col("size").cast("string"))), F.lit("\r\n"))
    length = F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("size"))
    shared = (
        ("WARC-Record-ID", _record_name(F.col("page_id"))),
        ("WARC-Date", F.date_format("captured_at", "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        ("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        ("Content-Type", F.lit("application/http; msgtype=response")),
        ("Content-Length", length.cast("string")),
    )
    kind = F.when(revisit, _lines(("WARC-Type", F.lit("revisit")), ("WARC-Profile", F.lit(REVISIT_PROFILE)), ("WARC-Refers-To", _record_name(F.col("original")))))
    head = F.concat(F.lit("WARC/1.1\r\n"), F.coalesce(kind, F.lit("WARC-Type: response\r\n")), _lines(*shared), F.lit("\r\n"), http)
    return rows.select(F.concat(head, F.when(revisit, "").otherwise(F.col("html"))).alias("value"))


def write_archives(
    pages: DataFrame, folder: str, captured_at: Column | None = None, least_bytes: int = 0, pages_per_file: int = PAGES_PER_FILE
) -> None:
    """Write ``page_id, url, html`` as compressed archives into a new folder.

    Null html is an empty payload. Of payloads of ``least_bytes`` or more that
    are equal, the page with the largest id is the response, and the rest
    revisit it. Rows that repeat that id are responses too; a null id is
    smaller than any other. Without a capture time, a page is dated by its id
    in seconds after the start of 2024.
    """
    shared_folder(pages.sparkSession)
    start = F.timestamp_seconds(F.lit(1_704_067_200) + F.pmod(F.coalesce("page_id", F.lit(0)), F.lit(10**9)))
    rows = pages.select(
        "page_id", F.coalesce("url", F.lit("")).alias("url"), F.coalesce("html", F.lit("")).alias("html"),
        (start if captured_at is None else captured_at).alias("captured_at"),
    )
    writer = _records(rows, least_bytes).write.option("lineSep", RECORD_END).option("compression", "gzip")
    writer.option("maxRecordsPerFile", pages_per_file).text(folder)


def url_key(url: str) -> str:
    """The key that sorts a site's pages together: the host's parts backwards, then the path, in lower case."""
    try:
        parts = urlsplit(url.lower())
        host = ",".join(reversed((parts.hostname or "").removeprefix("www.").split(".")))
    except ValueError:
        return url.lower()
    return f"{host}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "")


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(b":") for line in head.split(b"\r\n")[1:])
    return {name.decode().lower(): value.strip().decode() for name, _, value in pairs}


def parse_records(pieces: Iterable[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record of one archive, given as what stands between its blank lines.

    Blocks are taken by their stated length, as a payload may hold blank lines
    itself. No more than one record is held at a time.
    """
    blank = RECORD_END.encode()
    fields, held, missing = None, [], 0
    for piece in pieces:
        if fields is not None:
            held += [piece, blank]
            missing -= len(piece) + len(blank)
            if missing > 0:
                continue
            data = b"".join(held)
            end = len(data) + missing
            if data[end - len(blank) : end] != blank:
                raise ValueError(f"the record {fields.get('warc-record-id')} doesn't end where its header says")
            yield fields, data[: end - len(blank)]
            # A block that ends in line ends shifts the blank line; the next header then came with it.
            fields, held, piece = None, [], data[end : -len(blank)]
        if piece:
            fields = _fields(piece)
            missing = int(fields["content-length"]) + len(blank)
    if fields is not None:
        raise ValueError(f"the record {fields.get('warc-record-id')} is cut short")


def _page_of(fields: dict[str, str], name: str) -> str | None:
    return fields.get(name, "").strip("<>").removeprefix(PAGE_URN) or None


def _capture(fields: dict[str, str], block: bytes) -> dict[str, object]:
    http, _, payload = block.partition(b"\r\n\r\n")
    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    if fields["warc-type"] == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"the payload of page {_page_of(fields, 'warc-record-id')} doesn't match its digest")
    return {
        "page_id": _page_of(fields, "warc-record-id"), "url": fields["warc-target-uri"], "url_key": url_key(fields["warc-target-uri"]),
        "captured_at": fields["warc-date"], "record_type": fields["warc-type"], "refers_to": _page_of(fields, "warc-refers-to"),
        "payload_bytes": int(_fields(http)["content-length"]), "payload_digest": digest,
    }


def _order(capture: dict[str, object]) -> tuple[object, ...]:
    return capture["url_key"], capture["captured_at"], capture["page_id"] or "", capture["run"]


def _lines_by_file(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    for batch in batches:
        for path, piece in zip(batch.column("path"), batch.column("value"), strict=True):
            yield path.as_py(), piece.as_py()


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted runs of at most ``RUN_CAPTURES`` captures; files follow each other whole."""
    for path, lines in groupby(_lines_by_file(batches), key=itemgetter(0)):
        captures = (_capture(*record) for record in parse_records(piece for _, piece in lines))
        for number in count():
            name = zlib.crc32(path.encode()) << 24 | number
            run = [c | {"run": name} for c in islice(captures, RUN_CAPTURES)]
            if not run:
                break
            yield pa.RecordBatch.from_pylist(sorted(run, key=_order), ROW_TYPES)


def merge_runs(runs: list[Iterable[dict[str, object]]]) -> Iterator[dict[str, object]]:
    """Merge sorted runs with a loser tree.

    Each inner node keeps the run that lost there, so the next capture is
    found by replaying one path from leaf to root.
    """
    streams = [iter(run) for run in runs]
    heads = [next(s, None) for s in streams]
    keys = [(h is None, _order(h) if h else ()) for h in heads]
    size = len(runs)
    losers = [-1] * size
    for leaf in range(size):
        winner, node = leaf, (leaf + size) // 2
        while node and losers[node] >= 0:
            if keys[losers[node]] < keys[winner]:
                winner, losers[node] = losers[node], winner
            node //= 2
        losers[node] = winner
    while size and not keys[losers[0]][0]:
        winner = losers[0]
        yield heads[winner]
        heads[winner] = next(streams[winner], None)
        keys[winner] = (heads[winner] is None, _order(heads[winner]) if heads[winner] else ())
        node = (winner + size) // 2
        while node:
            if keys[losers[node]] < keys[winner]:
                winner, losers[node] = losers[node], winner
            node //= 2
        losers[0] = winner


def _captures(parts: list[pa.RecordBatch]) -> Iterator[dict[str, object]]:
    """The captures of one run's slices, unpacked a few at a time."""
    for part in parts:
        for at in range(0, part.num_rows, 64):
            yield from part.slice(at, 64).to_pylist()


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge a range's parts of all runs, which come sorted by run and place."""
    runs = [_captures(run.to_batches()) for run in row_blocks(batches, ("run",))]
    merged = merge_runs(runs)
    while held := list(islice(merged, RUN_CAPTURES)):
        yield pa.RecordBatch.from_pylist(held, ROW_TYPES)


def capture_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every capture in the gzip archives of a folder, ordered by URL key, time and page id over all partitions.

    Payload size and digest are those of the full payload, also for revisits.
    Archives may be compressed as a whole or record by record; either way one
    task reads an archive from start to end. A damaged archive raises an error.
    """
    lines = spark.read.option("lineSep", RECORD_END).text(folder)
    pieces = lines.select(F.col("_metadata.file_path").alias("path"), F.col("value").cast("binary").alias("value"))
    runs = stored(pieces.mapInArrow(_runs, CAPTURES), "capture_runs")
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-runs.count() // RANGE_CAPTURES))
    order = ("url_key", "captured_at", "page_id", "run")
    dealt = runs.repartitionByRange(parts, *order).sortWithinPartitions("run", *order[:3])
    return dealt.mapInArrow(_merged, CAPTURES).drop("run")
